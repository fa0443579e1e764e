"""Tests for shard balance, contiguous slots, and co-locating linked documents by label propagation."""

import random
import zlib
from collections import Counter, defaultdict

from eventlake.llm.sharding import (
    BalanceConfig,
    assign_shards,
    build_balanced_shards,
    shard_documents,
)
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    table,
)
from tests.observing import settings, watching_tasks

SIZES = "doc_id long, size long"
LINKS = "source long, target long"


def assert_shards_balanced_and_contiguous(
    assignments: dict, config: BalanceConfig = BalanceConfig()
) -> None:
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments.values():
        loads[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
    mean_load = loads.total() / config.shards
    max_deviation = max(
        config.tolerance * mean_load, *(row["size"] for row in assignments.values())
    )
    assert set(loads) <= set(range(config.shards))
    assert all(
        abs(loads[shard] - mean_load) <= max_deviation for shard in range(config.shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_shards_colocate_duplicate_texts(spark, sample_dir):
    assignments = collect_by_id(build_balanced_shards(spark, sample_dir))
    shards_by_content = defaultdict(set)
    rows = read_sample_rows(sample_dir, "documents")
    assert len(assignments) == len(rows)
    assert_shards_balanced_and_contiguous(assignments)
    for row in rows:
        assignment = assignments[row["doc_id"]]
        content = row["text"].encode()
        assert (assignment["size"], assignment["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        shards_by_content[content].add(assignment["shard"])
    assert all(len(shards) == 1 for shards in shards_by_content.values())


def test_label_propagation_reduces_edge_cut_of_initial_assignment(spark):
    rng = random.Random(2)
    links = [(n, n - n % 40 + rng.randrange(40)) for n in range(800) for _ in range(4)]
    links += [(rng.randrange(800), rng.randrange(800)) for _ in range(100)]
    sizes_df = table(spark, SIZES, [(n, rng.randint(50, 150)) for n in range(800)])
    edge_cuts = []
    for max_steps in (0, 1, 8):
        config = BalanceConfig(shards=4, tolerance=0.05, most_steps=max_steps)
        assignments = collect_by_id(
            assign_shards(sizes_df, table(spark, LINKS, links), config)
        )
        assert_shards_balanced_and_contiguous(assignments, config)
        edge_cuts.append(
            sum(
                assignments[src]["shard"] != assignments[dst]["shard"]
                for src, dst in links
            )
        )
    assert (
        edge_cuts[0] > edge_cuts[1] > edge_cuts[2] and edge_cuts[2] < edge_cuts[0] / 2
    )


def test_large_duplicate_group_is_distributed_across_shards_and_tasks(spark):
    rows = [
        (n, generate_text(n, 3) if n % 3 else "the same text") for n in range(24_000)
    ]
    with settings(spark, MANY_PARTITIONS_CONF), watching_tasks(spark) as tasks:
        assignments = collect_by_id(shard_documents(make_documents_df(spark, rows)))
    assert_shards_balanced_and_contiguous(assignments)
    assert len({assignments[n]["shard"] for n in range(0, len(rows), 3)}) in (3, 4)
    assert max(task.received for task in tasks) < len(rows) / 4


def test_unlinked_documents_do_not_split_groups_near_shard_capacity(spark):
    rows = [(n, f"text {n % 3 if n < 300 else n:04d}") for n in range(880)]
    assignments = collect_by_id(shard_documents(make_documents_df(spark, rows)))
    assert_shards_balanced_and_contiguous(assignments)
    assert len({(n % 3, assignments[n]["shard"]) for n in range(300)}) == 3


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "x" * 2_000_000),
        (21, "ab"),
        (21, "ab"),
        (None, "abc"),
    ]
    assignments = collect_by_id(shard_documents(make_documents_df(spark, rows)))
    assert_shards_balanced_and_contiguous(assignments)
    assert set(assignments) == {doc_id for doc_id, _ in rows}
    assert [assignments[doc_id]["size"] for doc_id in (0, 1, 21, None)] == [1, 1, 6, 4]
    assert assignments[0]["text_crc32"] == 0
    assert shard_documents(make_documents_df(spark, [])).isEmpty()


def test_ignores_invalid_and_duplicate_links(spark):
    sizes_df = table(spark, SIZES, [(1, None), (2, 0), (3, 1), (4, 1)])
    links_df = table(spark, LINKS, [(1, 1), (2, None), (3, 99), (3, 4), (4, 3), (3, 4)])
    assignments = collect_by_id(
        assign_shards(sizes_df, links_df, BalanceConfig(shards=2, tolerance=0.5))
    )
    assert [row["size"] for row in assignments.values()] == [1] * 4
    assert assignments[3]["shard"] == assignments[4]["shard"]
