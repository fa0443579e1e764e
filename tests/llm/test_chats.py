"""Only maximal conversations are rendered. All chat turns here are made up for the tests."""

import random
from collections import defaultdict

from eventlake.llm.chats import ChatTemplate, format_chats, formatted_chats
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    generate_text,
    read_sample_rows,
    table,
)
from tests.observing import settings, watching_tasks

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(before_role="", after_role=":", after_text=";")


def find_maximal_chats_brute_force(rows: list[tuple]) -> list[tuple]:
    chats = defaultdict(tuple)
    conv_ids_by_turns = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        chats[conv_id] += (f"<|im_start|>{role}\n{text}<|im_end|>\n",)
    for conv_id, turns in chats.items():
        conv_ids_by_turns[turns].append(conv_id)
    return [
        (min(ids), 0, len(turns), len(ids), "".join(turns))
        for turns, ids in conv_ids_by_turns.items()
        if not any(
            other != turns and other[: len(turns)] == turns
            for other in conv_ids_by_turns
        )
    ]


def test_sample_conversations(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    chats_df = formatted_chats(spark, sample_dir)
    assert_rows_equal(
        chats_df.drop("trained_spans"), find_maximal_chats_brute_force(rows)
    )
    span_texts = [
        row.text[start:stop]
        for row in chats_df.collect()
        for start, stop in row.trained_spans
    ]
    assistant_texts = [
        f"{text}<|im_end|>\n" for _, _, role, text in rows if role == "assistant"
    ]
    assert sorted(span_texts) == sorted(assistant_texts)


def test_drops_prefixes_and_duplicates_but_keeps_branches(spark):
    rng = random.Random(3)
    rows = [
        (
            conv_id,
            conv_id % 3 + 2 * turn,
            rng.choice(["user", "assistant"]),
            rng.choice("ab"),
        )
        for conv_id in range(400)
        for turn in range(rng.randint(1, 4))
    ]
    expected = find_maximal_chats_brute_force(rows)
    assert len(expected) < 200 and {n_turns for _, _, n_turns, _, _ in expected} >= {
        3,
        4,
    }
    assert_rows_equal(
        format_chats(table(spark, TURNS_SCHEMA, rows)).drop("trained_spans"), expected
    )


def test_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [
        (1, 1, "user", "a"),
        (None, -4, "user", "no id"),
        (2, 0, "user", long_text),
    ]
    rows += [(3, 0, "us", "erx"), (4, 0, "user", "x"), (4, 1, "user", "")]
    actual_df = format_chats(table(spark, TURNS_SCHEMA, rows), PLAIN_TEMPLATE).select(
        "conv_id", "part", "text"
    )
    expected = [
        (1, 0, "unknown:;user:a;user:b;"),
        (1, 1, "user:last;"),
        (None, 0, "user:no id;"),
    ]
    expected += [
        (2, 0, f"user:{long_text};"),
        (3, 0, "us:erx;"),
        (4, 0, "user:x;user:;"),
    ]
    assert_rows_equal(actual_df, expected)
    assert format_chats(table(spark, TURNS_SCHEMA, [])).isEmpty()


def test_long_conversation_and_common_prefix_do_not_cause_skew(spark):
    texts = ["hello", *map(str, range(1, 20_000))]
    rows = [(0, turn, "user", text) for turn, text in enumerate(texts)]
    rows += [(1, turn + 500, "user", text) for turn, text in enumerate(texts[:3_000])]
    rows += [(conv_id, 0, "user", "hello") for conv_id in range(2, 20_000)]
    with settings(spark, MANY_PARTITIONS_CONF), watching_tasks(spark) as tasks:
        parts = sorted(
            format_chats(table(spark, TURNS_SCHEMA, rows), PLAIN_TEMPLATE).collect()
        )
    assert [(row.conv_id, row.part) for row in parts] == [
        (0, part) for part in range(20)
    ]
    assert "".join(row.text for row in parts) == "".join(
        f"user:{text};" for text in texts
    )
    assert max(task.received for task in tasks) < len(texts) / 2
