"""Models trained on the data lake: churn, purchases, segments, preferences, traffic and anomalies."""
