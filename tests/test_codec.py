"""Encoding and decoding of messages. The broken payloads here are made up for the tests."""

import json
import random
from collections import Counter
from contextlib import suppress
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.operators.codec import decode_messages, encode_events, to_raw_rows
from eventlake.quality.conformance import profile_fields
from eventlake.schemas import APP_EVENTS, EVENT_TYPES, MESSAGES
from tests.building import (
    NOON,
    make_timestamp,
    make_df,
    make_message,
    make_messages_with_values,
    format_timestamp,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows

LONG_TEXT = b"line\\n" * 50_000

# value: (user_id, event_type, is_object, has_bad_field)
PAYLOADS = {
    b'{"user_id": 1, "event_type": " Click "}': (1, " Click ", True, False),
    b"{'user_id': 1, 'event_type': 'a\"b'} and more": (1, 'a"b', True, False),
    b"{'user_id': '1', 'event_type': 'a\"b'} it's": (None, 'a"b', True, True),
    b'{"user_id": -2147483648, "other": {"user_id": 5}}': (-(2**31), None, True, False),
    b'{"USER_ID": 1, "event_type": null}': (None, None, True, False),
    b'{"user\\u005fid": 3, "event_type": "\\u00e9"}': (3, "é", True, False),
    b'{"user_id": 1, "user_id": 2}': (2, None, True, False),
    b'{"user_id": 1, "user_id": null}': (None, None, True, False),
    b'{"user_id": 1, "user_id": "2"}': (None, None, True, True),
    b'{"user_id": "2", "user_id": 1}': (1, None, True, False),
    b'{"user_id": "", "event_type": "view"}': (None, "view", True, True),
    b'{"user_id": 1.5, "event_type": "view"}': (None, "view", True, True),
    b'{"user_id": 1e2, "event_type": 5}': (None, "5", True, True),
    b'{"user_id": 2147483648, "event_type": true}': (None, "true", True, True),
    b'{"user_id": [1], "event_type": {"a":[1]}}': (None, '{"a":[1]}', True, True),
    b'{"user_id": 1, "_rejected": "a member like any other"}': (1, None, True, False),
    b'{"trace": "%s", "page_id": "x", "user_id": 4}' % LONG_TEXT: (4, None, True, True),
    b'{"user_id": 1, "event_type": 1e3}': (1, "1000.0", True, False),
    b'{"user_id": NaN, "event_type": "view"}': (None, None, False, False),
    b'{"other": Infinity, "user_id": 1}': (None, None, False, False),
    b'{"user_id": 1, "event_type": -Infinity}': (None, None, False, False),
    b"{}": (None, None, True, False),
    b'{"user_id": 1, "event_type": "vi': (None, None, False, False),
    b'{"user_id": 1, "event_type": "a\\q}': (None, None, False, False),
    b'{"user_id": "x", "event_type": "view"': (None, None, False, False),
    b'[{"user_id": 1}]': (None, None, False, False),
    b"null": (None, None, False, False),
    b"\x00\xff\xfe": (None, None, False, False),
    b"": (None, None, False, False),
    None: (None, None, False, False),
}

UNPARSEABLE_TIMESTAMPS = [
    "2025-01-10T10:00:00.123",
    "2025-01-10T10:00:00Z",
    "2025-01-10T10:00:00\n",
    " 2025-01-10T10:00:00",
    "2025-01-10 10:00:00",
    "2025-1-1T1:00:00",
    "2025-02-30T10:00:00",
    "2025-01-10T24:00:00",
    "2025-01-10T23:59:60",
    "0000-01-01T00:00:00",
    "２０２５-01-10T10:00:00",
    "",
    None,
]


def nullable(strategy):
    return st.none() | strategy


IDS = nullable(st.integers(-(2**31), 2**31 - 1))
APP_EVENT_STRATEGY = st.fixed_dictionaries(
    {
        "user_id": IDS,
        "event_type": nullable(st.sampled_from(EVENT_TYPES) | st.text()),
        "event_time": nullable(st.datetimes(timezones=st.just(UTC))),
        "page_id": IDS,
        "product_id": IDS,
        "session_no": nullable(st.integers(-(2**63), 2**63 - 1)),
    }
)


def test_payloads_decode_to_expected_values(spark):
    decoded_df = decode_messages(
        make_df(spark, make_messages_with_values(PAYLOADS), MESSAGES)
    )
    assert_rows_equal(
        decoded_df.select(
            "offset_no", "user_id", "event_type", "is_object", "has_bad_field"
        ),
        [(n, *expected) for n, expected in enumerate(PAYLOADS.values())],
    )


def test_unparseable_timestamps_keep_raw_text_and_parse_to_null(spark):
    rows = [
        make_message(0, 1, "view", NOON, timestamp=text)
        for text in UNPARSEABLE_TIMESTAMPS
    ]
    raw_df = to_raw_rows(decode_messages(make_df(spark, rows, MESSAGES)))
    assert_rows_equal(
        raw_df.select(
            "event_timestamp", "event_ts", "event_date", "year", "month", "day"
        ),
        [(text, *[None] * 5) for text in UNPARSEABLE_TIMESTAMPS],
    )


@pytest.mark.parametrize(
    "instant",
    [
        datetime(2025, 3, 9, 2, 30, 0, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
        datetime(9999, 12, 31, 23, 59, 59, 0, UTC),
    ],
)
def test_edge_case_events_round_trip(spark, instant):
    event = {
        "user_id": -1,
        "event_type": 'é"\\\n',
        "event_time": instant,
        "session_no": 2**40,
    }
    raw_df = to_raw_rows(
        decode_messages(encode_events(make_df(spark, [event], APP_EVENTS)))
    )
    assert_rows_equal(
        raw_df.select(
            "key", "user_id", "event_type", "session_id", "event_ts", "event_date"
        ),
        [
            (
                "-1",
                -1,
                'é"\\\n',
                f"sess_{2**40}",
                instant.replace(microsecond=0),
                instant.date(),
            )
        ],
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(sent=st.lists(APP_EVENT_STRATEGY, min_size=25, max_size=50))
def test_arbitrary_events_round_trip(spark, sent):
    def build_expected_row(
        user_id, event_type, event_time, page_id, product_id, session_no
    ):
        return (
            user_id,
            event_type,
            event_time and format_timestamp(event_time),
            page_id if event_type in ("click", "view") else None,
            product_id if event_type == "purchase" else None,
            None if session_no is None else f"sess_{session_no}",
            event_time and event_time.replace(microsecond=0),
            event_time and event_time.date(),
        )

    raw_df = to_raw_rows(
        decode_messages(encode_events(make_df(spark, sent, APP_EVENTS)))
    )
    assert_rows_equal(
        raw_df.drop("key", "year", "month", "day"),
        [build_expected_row(**event) for event in sent],
    )


def test_encoding_includes_only_fields_for_event_type(spark):
    base_event = {
        "user_id": 4,
        "event_time": NOON,
        "page_id": 2,
        "product_id": 3,
        "session_no": 9,
    }
    rows = [
        base_event | {"event_type": event_type}
        for event_type in ("view", "purchase", "VIEW")
    ]
    json_prefix = b'{"user_id":4,"event_type":"%s","timestamp":"2025-01-15T12:00:00",'
    assert_rows_equal(
        encode_events(make_df(spark, [*rows, {}], APP_EVENTS)),
        [
            (b"4", json_prefix % b"view" + b'"page_id":2,"session_id":"sess_9"}'),
            (
                b"4",
                json_prefix % b"purchase" + b'"product_id":3,"session_id":"sess_9"}',
            ),
            (b"4", json_prefix % b"VIEW" + b'"session_id":"sess_9"}'),
            (None, b"{}"),
        ],
    )


def test_invalid_utf8_key_decodes_with_replacement_character(spark):
    rows = [make_message(0, 1, "view", make_timestamp(-12 * 3600)) | {"key": b"1\xff"}]
    raw_df = to_raw_rows(decode_messages(make_df(spark, rows, MESSAGES)))
    assert collect_sorted_rows(raw_df.select("key", "event_date")) == [
        ("1\ufffd", date(2025, 1, 15))
    ]


def test_profile_counts_fields_by_json_type(spark):
    payloads = [
        b'{"user_id": "7", "user_id": 7, "a": {"b": 1, "b": 2}, "c": "{", "d": "true"}',
        b"{'user_id': '7', 'a': [], 'c': null, 'd': false} trailing",
        b'{"user_id": -7e400, "a": "\\"", "": 123456789012345678901234567890123456789012}',
        b'{"user_id": 7, "cut": ',
        b'[{"user_id": 7}]',
    ]
    profile_df = profile_fields(
        make_df(spark, make_messages_with_values(payloads), MESSAGES)
    )
    assert_rows_equal(
        profile_df.select("field_name", "json_kind", "messages", "declared"),
        [
            ("user_id", "number", 2, True),
            ("user_id", "string", 1, False),
            ("", "number", 1, False),
            *(
                ("a", json_type, 1, False)
                for json_type in ("object", "array", "string")
            ),
            *(("c", json_type, 1, False) for json_type in ("string", "null")),
            *(("d", json_type, 1, False) for json_type in ("string", "boolean")),
        ],
    )


def test_masking_values_preserves_field_names_and_types(spark):
    """Compare with Python's JSON parser on random objects, some with one character deleted."""
    rng = random.Random(7)
    strings = ["", "a", "7", ":", '":"', '", "x": "', "\\", "\n", "é", "{", "true"]
    values = [
        *strings,
        0,
        -0.5,
        12,
        -345,
        1e30,
        10**25,
        True,
        None,
        [1, "]"],
        {"a": {"b": "}"}},
    ]
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    payloads, expected = [], Counter()
    for _ in range(3000):
        fields = {
            rng.choice(strings): rng.choice(values) for _ in range(rng.randrange(6))
        }
        text = json.dumps(fields, separators=rng.choice([(",", ":"), (", ", " : ")]))
        drop_index = rng.randrange(3 * len(text))
        payloads.append(text[:drop_index] + text[drop_index + 1 :])
        with suppress(ValueError):
            parsed, _ = json.JSONDecoder().raw_decode(payloads[-1])
            if isinstance(parsed, dict):
                expected.update(
                    (name, json_types.get(type(v), "number"))
                    for name, v in parsed.items()
                )
    profile_df = profile_fields(
        make_df(spark, make_messages_with_values(map(str.encode, payloads)), MESSAGES)
    )
    assert_rows_equal(
        profile_df.select("field_name", "json_kind", "messages"),
        [(*field, message_count) for field, message_count in expected.items()],
    )
