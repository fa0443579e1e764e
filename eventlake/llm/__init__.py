"""Operators that turn web pages, documents and chat logs into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks run by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
