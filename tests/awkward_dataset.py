"""A synthetic dataset of a few thousand rows, covering edge cases that commonly break queries.

Timestamps cluster around minute, half-hour, day and week boundaries. Low-cardinality user, page and
product IDs produce many ties. One hot user has a third of the rows, and any column may be null.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from eventlake.schemas import DAILY_TOTAL, EVENT_TYPES
from tests.building import make_event, make_message, write_dataset

USER_IDS = [7] * 6 + [-(2**31), -1, 0, 1, 2, 3, 4, 5, 6, 8, 2**31 - 1, None]
INVALID_EVENT_TYPES = ["VIEW", " click", "", 'é\t"\\', DAILY_TOTAL, None]
WEIGHTED_EVENT_TYPES = [*EVENT_TYPES * 4, *["view", "click"] * 6, *INVALID_EVENT_TYPES]
PAGE_IDS = [-5, 0, 1, 1, 2, 2, 3, 4, 5, 6, 2**31 - 1, None]
PRODUCT_IDS = [-(2**31), *range(25), 2**20, 2**31 - 1, None]
DAYS = [
    *(date(1969, 12, 31), date(1970, 1, 1), date(2024, 12, 2), date(2024, 12, 18)),
    *(
        date(2024, 12, 29) + timedelta(n)
        for n in (0, 1, 2, 3, 6, 8, 14, 15, 17, 18, 30, 31, 33)
    ),
    *(date(2025, 3, 9), date(2036, 2, 7)),
]
SECONDS_OF_DAY = [
    boundary + shift
    for boundary in (0, 60, 600, 1800, 3600, 5400, 2 * 3600 + 1800, 86400 - 1800, 86400)
    for shift in (-1, 0, 1)
]
DELAYS = [
    0,
    0,
    0,
    0.999,
    5,
    599,
    3600,
    3600.001,
    -3600,
    -3600.001,
    26 * 3600,
    14 * 86400,
]

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025-01-15",
    "2025-01-15 10:00:00",
    "2025-01-15T10:00:00.123456789Z",
    "2025-01-15T10:00:00.1234567890",
    "2025-01-15T00:30:00+14:00",
    "2025-01-15T00:30:00+14:01",
    "2025-01-15T23:30:00-05:30",
    "2025-01-15T10:00:00+02:60",
    "2025-01-15T24:00:00",
    "2025-01-15T10:00:60",
    "2025-02-30T10:00:00",
    "2025-01-15t10:00:00",
    "2025-01-15T10:00:00\n",
    "1736935200",
    "173693520",
]

# Synthetic payloads that are deliberately malformed.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"[{}]",
    b"plain text",
    b"\x00\xff\xfe",
    b'{"user_id": 7, "timestamp": "2025-01-15T10:00:00"',
    b'{"user_id": "7", "page_id": 1.0, "timestamp": "2025-01-15T10:00:00"}',
    b'{"user_id": 7, "user_id": "seven", "timestamp": "2025-01-15T10:00:00"}',
    b'{"user_id": "seven", "user_id": 7, "timestamp": "2025-01-15T10:00:00"}',
    b'{"user_id": 2147483648, "event_type": true, "timestamp": "2025-01-15T10:00:00"}',
    b'{"USER_ID": 7, "timestamp": 1736935200, "": null, "tags": ["a"], "tags": {"k": 1, "k": 2}}',
    b'{"note": "it\'s \\"quoted\\" \\\\", "number": "12", "flag": "true", "event_type": 5}',
]


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    """Write all tables to ``data_dir``. The rows are deterministic for a given seed."""
    rng = random.Random(seed)
    raw_events = _generate_raw_events(rng)
    lake_files = _generate_lake_files(rng)
    return write_dataset(
        data_dir,
        raw_events=raw_events,
        topic_messages=_generate_messages(rng, raw_events),
        app_events=_generate_app_events(rng),
        metrics_history=_generate_metrics_history(rng),
        lake_files=lake_files,
        sink_commits=_generate_sink_commits(rng, lake_files),
        run_requests=_generate_run_requests(rng),
    )


def _generate_timestamp(rng: random.Random, days: list[date] = DAYS) -> datetime:
    midnight = datetime.combine(rng.choice(days), datetime.min.time(), UTC)
    return midnight + timedelta(seconds=rng.choice(SECONDS_OF_DAY))


def _generate_event_fields(rng: random.Random, user_id: int | None) -> dict:
    session_ids = [f"sess_{user_id}{n}" for n in (0, 0, 0, 1, 2, rng.randrange(40))] + [
        "",
        None,
    ]
    return {
        "page_id": rng.choice(PAGE_IDS),
        "product_id": rng.choice(PRODUCT_IDS),
        "session_id": rng.choice(session_ids),
    }


def _generate_raw_events(rng: random.Random) -> list[dict]:
    rows = []
    for user_id in rng.choices(USER_IDS, k=2400) + rng.choices(range(100, 160), k=200):
        row = make_event(
            user_id,
            rng.choice(WEIGHTED_EVENT_TYPES),
            _generate_timestamp(rng),
            **_generate_event_fields(rng, user_id),
        )
        rows.append({name: value for name, value in row.items() if rng.random() > 0.02})
    rows += [
        make_event(9, "view", None, event_timestamp=text)
        for text in EDGE_CASE_TIMESTAMPS
    ]
    for n in range(6):
        rows.append(
            make_event(1 + n // 2, "login", None, session_id=f"shared {(n + 1) // 2}")
        )
    before_midnight = datetime(2025, 1, 15, 23, 59, 30, tzinfo=UTC)
    for user_id, span_seconds in ((20, 59), (21, 60)):
        rows += [make_event(user_id, "click", before_midnight)] * 29
        rows += [
            make_event(
                user_id, "click", before_midnight + timedelta(seconds=span_seconds)
            )
        ]
    return rows + rng.choices(rows, k=150)


def _generate_messages(rng: random.Random, raw_events: list[dict]) -> list[dict]:
    rows = []
    for user_id in rng.choices([*USER_IDS, 9, 20, 100, 101, 102, 900], k=1200):
        event_ts = _generate_timestamp(rng, [DAYS[0], *DAYS[-5:]])
        sent_at = event_ts + timedelta(seconds=rng.choice(DELAYS))
        fields = _generate_event_fields(rng, user_id)
        rows.append(
            make_message(
                0,
                user_id,
                rng.choice(WEIGHTED_EVENT_TYPES),
                event_ts,
                sent_at,
                **fields,
            )
        )
    rows += [
        make_message(0, user, "view", _generate_timestamp(rng, DAYS[-5:]))
        for user in range(110, 170)
    ]
    for row in [row for row in raw_events if "event_ts" in row][:40]:
        fields = {
            name: row.get(name) for name in ("page_id", "product_id", "session_id")
        }
        user_id = row.get("user_id")
        event_type = row.get("event_type")
        rows.append(make_message(0, user_id, event_type, row["event_ts"], **fields))
    rows += [
        make_message(0, 7, "view", _generate_timestamp(rng), timestamp=text)
        for text in EDGE_CASE_TIMESTAMPS
    ]
    rows += [rows[0] | {"value": value} for value in MALFORMED_PAYLOADS]
    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)

    messages, offset_no = [], 2**32
    for row in rows:
        offset_no += rng.choice([1] * 20 + [2, 16_383, 16_384, 100_000])
        partition_no = rng.choice([0] * 8 + [1, 2])
        messages.append(row | {"partition_no": partition_no, "offset_no": offset_no})
    return [*messages, messages[0] | {"partition_no": 3, "key": None, "value": None}]


def _generate_app_events(rng: random.Random) -> list[dict]:
    rows = [
        {
            "user_id": rng.choice(USER_IDS),
            "event_type": rng.choice(WEIGHTED_EVENT_TYPES),
            "event_time": _generate_timestamp(rng)
            + timedelta(microseconds=rng.choice([0, 999_999])),
            "page_id": rng.choice(PAGE_IDS),
            "product_id": rng.choice(PRODUCT_IDS),
            "session_no": rng.choice([0, -3, 2**40, None]),
        }
        for _ in range(400)
    ]
    return [*rows, rows[0], {}, {"user_id": 1}]


def _generate_metrics_history(rng: random.Random) -> list[dict]:
    rows = [
        {
            "process_date": rng.choice([date(2020, 1, 1), *DAYS[-7:-4]]),
            "event_type": rng.choice([DAILY_TOTAL, DAILY_TOTAL, "click", "", None]),
            "event_count": rng.choice([0, 1, 2, 2]),
            "unique_users": rng.choice([-1, 0, 1, 1, 1]),
            "processed_at": _generate_timestamp(rng, DAYS[-4:-2]),
        }
        for _ in range(400)
    ]
    inactive_day = {"process_date": date(2020, 1, 2), "event_type": DAILY_TOTAL}
    return [
        *rows,
        *rows[:10],
        rows[0] | inactive_day | {"event_count": 0, "unique_users": 0},
    ]


def _generate_lake_files(rng: random.Random) -> list[dict]:
    directories = [
        *(
            f"/data/raw/user_events/year=2025/month=1/day={day}"
            for day in (1, 9, 15, "09", "")
        ),
        "/data/raw/user_events/year=2025/month=1",
        "/data/raw/user_events copy/year=2025/month=1/day=9",
        "/data/processed/daily_metrics/process_date=2025-01-01",
        "/data/processed/daily_metrics/process_date=2025-1-2",
        "/data/processed/daily_metrics/_temporary/process_date=2025-01-03",
    ]
    names = [
        "a.parquet",
        "b\n.parquet",
        ".parquet",
        "c.PARQUET",
        "d.parquet\n",
        "deep/e.parquet",
    ]
    file_sizes = {
        f"{directory}/{name}": rng.choice([0, 2**20 - 1, 2**20, 2**27, 2**27 + 1])
        for directory in directories
        for name in names
    }
    file_sizes[
        "/data/processed/daily_metrics/process_date=2025-01-04/empty.parquet"
    ] = 0
    file_sizes[
        "/data/processed/daily_metrics/process_date=2025-01-05/.a.parquet.crc"
    ] = 8
    file_sizes["/data/processed/daily_metrics/process_date=2025-01-06"] = 8
    return [
        {"file_path": path, "size_bytes": size, "modified_at": _generate_timestamp(rng)}
        for path, size in file_sizes.items()
    ]


def _generate_sink_commits(rng: random.Random, lake_files: list[dict]) -> list[dict]:
    rows = [
        file
        | {
            "size_bytes": file["size_bytes"] + rng.choice([0, 0, 1]),
            "batch_id": n**2 // 50,
        }
        for n, file in enumerate(rng.sample(lake_files, 45))
    ]
    missing_file = {
        "file_path": "/data/raw/user_events/lost.parquet",
        "size_bytes": 1,
        "batch_id": 99_999,
    }
    return [*rows, *rows[:10], missing_file, missing_file]


def _generate_run_requests(rng: random.Random) -> list[dict]:
    date_strings = [
        None,
        "",
        "2025-01-16",
        "2025-1-1",
        "2025-03-01",
        "2025-02-29",
        "2025-01-16 ",
    ]
    date_strings += [
        "2025-01-16\n",
        "2025/01/16",
        "25-01-16",
        "2025-01",
        "2025-01-16T00:00:00",
    ]
    requests = [
        (origin, text)
        for origin in ("scheduled", "manual", "Scheduled")
        for text in date_strings
    ]
    return [
        {
            "request_id": n,
            "origin": origin,
            "date_text": text,
            "requested_at": _generate_timestamp(rng),
        }
        for n, (origin, text) in enumerate(requests)
    ]
