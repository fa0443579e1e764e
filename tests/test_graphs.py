"""Tests comparing graph algorithms with brute-force solutions on worst-case inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from eventlake.analytics.page_graph import (
    page_purchase_probability,
    page_rank,
    compute_purchase_probabilities,
)
from eventlake.operators import graphs
from eventlake.operators.baskets import find_copurchased_pairs
from eventlake.operators.fixed_point import solve_fixed_point
from eventlake.operators.graphs import connected_components, hop_distances, wired
from eventlake.operators.journeys import SESSION_ROWS_SQL
from eventlake.workspace import get_shared_root
from tests.building import make_timestamp, make_event, make_df, table
from tests.comparing import assert_rows_equal, collect_sorted_rows, fetch_sql_rows

EDGES_SCHEMA = "source int, target int"


def load_session_journeys(data_dir):
    """Return each session's sorted distinct ``(time, page)`` views and first purchase time."""
    views = defaultdict(set)
    purchases = defaultdict(list)
    columns = "user_id, session_id, event_type, event_ts, page_id"
    for *session_key, event_type, event_ts, page in fetch_sql_rows(
        data_dir, f"SELECT {columns} FROM ({SESSION_ROWS_SQL})"
    ):
        if event_type == "view" and page is not None:
            views[tuple(session_key)].add((event_ts, page))
        elif event_type == "purchase":
            purchases[tuple(session_key)].append(event_ts)
    return [
        (sorted(page_views), min(purchases[session_key], default=None))
        for session_key, page_views in views.items()
    ]


def count_transitions(walks, states):
    state_index = {state: n for n, state in enumerate(states)}
    counts = np.zeros((len(states), len(states)))
    for walk in walks:
        for source, target in pairwise(walk):
            counts[state_index[source], state_index[target]] += 1
    return counts


def test_page_rank_matches_dense_solution(spark, any_dir):
    walks = [[page for _, page in views] for views, _ in load_session_journeys(any_dir)]
    pages = sorted({page for walk in walks for page in walk})
    counts = count_transitions(walks, pages)
    np.fill_diagonal(counts, 0)
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(pages)) - 0.85 * transition_matrix.T, np.full(len(pages), 0.15)
    )
    assert_rows_equal(
        page_rank(spark, any_dir), zip(pages, scores / len(pages), strict=True)
    )


def test_purchase_probability_matches_dense_solution(spark, any_dir):
    walks = [
        [
            page
            for event_ts, page in views
            if purchase_ts is None or event_ts <= purchase_ts
        ]
        + ["exit" if purchase_ts is None else "buy"]
        for views, purchase_ts in load_session_journeys(any_dir)
    ]
    pages = sorted({page for walk in walks for page in walk[:-1]})
    counts = count_transitions(walks, [*pages, "buy", "exit"])[:-2]
    views = counts.sum(axis=1)
    probabilities = np.linalg.solve(np.diag(views) - counts[:, :-2], counts[:, -2])
    assert_rows_equal(
        page_purchase_probability(spark, any_dir),
        zip(pages, views.astype(int), probabilities, strict=True),
    )


def test_probability_is_exactly_zero_when_purchase_is_unreachable(spark):
    rows = [
        make_event(1, "view", make_timestamp(n), page_id=1 + n % 2) for n in range(40)
    ]
    rows += [
        make_event(2, "view", make_timestamp(n), page_id=page)
        for n, page in enumerate([3, 3, 4, 1])
    ]
    rows += [make_event(2, "purchase", make_timestamp(2))]
    assert collect_sorted_rows(
        compute_purchase_probabilities(make_df(spark, rows))
    ) == [
        (1, 20, 0.0),
        (2, 20, 0.0),
        (3, 2, 1.0),
        (4, 1, 1.0),
    ]


def test_fixed_point_converges_on_cycle_with_low_exit_probability(spark):
    size, exit_prob = 16, 2**-16
    terms = [((n + 1) % size, n, 1.0, 0.0) for n in range(1, size)] + [
        (1, 0, 1 - exit_prob, exit_prob / 4)
    ]
    solution_df = solve_fixed_point(
        table(spark, terms, f"{EDGES_SCHEMA}, weight double, base double")
    )
    assert_rows_equal(solution_df, [(n, 0.25) for n in range(size)])


@pytest.mark.usefixtures("without_broadcasts")
def test_skewed_edges_are_spread_across_partitions_and_joined_once(spark):
    edges = [(0, n) for n in range(1, 600)] + [(n, 0) for n in range(1, 200)]
    nodes_df = table(spark, [(n,) for n in range(600)], "node int")
    with wired(table(spark, edges, EDGES_SCHEMA), edges_per_task=100) as join_edges:
        joined_rows = collect_sorted_rows(
            join_edges(nodes_df).select("source", "target", spark_partition_id())
        )
    assert [(source, target) for source, target, _ in joined_rows] == sorted(edges)
    assert (
        max(Counter(partition_id for *_, partition_id in joined_rows).values())
        < len(edges) / 2
    )


def test_hop_distances_span_multiple_queries_and_respect_edge_direction(spark):
    edges = [(n, n + 1) for n in range(19)] + [(19, 0), (0, 0), (2, 4), (50, 3)]
    distances_df = hop_distances(
        table(spark, edges, EDGES_SCHEMA), table(spark, [(0,)], "node int")
    )
    assert_rows_equal(distances_df, [(n, n if n < 4 else n - 1) for n in range(20)])


def test_hop_distances_solve_long_path_with_shortcuts_in_few_steps(spark, monkeypatch):
    """Simulate a crawler's path whose second half is bidirectional, like a paginated list."""
    path = random.Random(5).sample(range(1500), 1500)
    edges = [*pairwise(path), (path[300], path[420]), (path[900], path[100])]
    edges += pairwise(reversed(path[750:]))
    expected, frontier = {path[0]: 0}, [path[0]]
    for node in frontier:
        unvisited = {
            target for source, target in edges if source == node
        } - expected.keys()
        expected |= dict.fromkeys(unvisited, expected[node] + 1)
        frontier += unvisited

    search_spy = Mock(wraps=graphs._search)
    monkeypatch.setattr(graphs, "_search", search_spy)
    distances_df = hop_distances(
        table(spark, edges, EDGES_SCHEMA), table(spark, [(path[0],)], "node int")
    )
    assert_rows_equal(distances_df, expected.items())
    assert sum(call.args[2] for call in search_spy.call_args_list) <= 10


def test_hop_distances_clean_up_intermediate_files_and_preserve_caller_session(spark):
    shared_root = Path(get_shared_root(spark))
    existing_paths = set(shared_root.iterdir())
    distances_df = hop_distances(
        table(spark, [(0, 1)], EDGES_SCHEMA), table(spark, [(0,)], "node int")
    )
    [result_dir] = set(shared_root.iterdir()) - existing_paths
    assert all(result_dir.name in file for file in distances_df.inputFiles())
    assert distances_df.sparkSession is spark
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = [(n, n + 1) for n in range(500)]
    star = [(2**31 - 1, n) for n in range(1000, 1200)]
    pairs = [(-(2**31), 2000), (2000, -(2**31)), (3000, 3000)]
    expected = [(n, 0, 501) for n in range(501)]
    expected += [(n, 1000, 201) for n in [*range(1000, 1200), 2**31 - 1]]
    expected += [(n, -(2**31), 2) for n in (-(2**31), 2000)]
    assert_rows_equal(
        connected_components(table(spark, chain + star + pairs, EDGES_SCHEMA)), expected
    )


@pytest.mark.parametrize("block_products", [4, 256])
def test_copurchased_pairs_match_brute_force(spark, block_products):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(90), size) for size in [80, 50, 50, 12, *[1, 2, 3, 5] * 10]
    ]
    baskets += [[100, 101], [100, 101], [102, 103]]
    buyer_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    purchases = [
        (user, product) for user, basket in enumerate(baskets) for product in basket
    ]
    assert_rows_equal(
        find_copurchased_pairs(
            table(spark, purchases, "user_id int, product_id int"), block_products
        ),
        [
            (a, b, n, buyer_counts[a], buyer_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= 2
        ],
    )


def test_large_basket_avoids_quadratic_pair_expansion(spark):
    reseller_df = spark.range(200_000).selectExpr(
        "0 AS user_id", "int(id) AS product_id"
    )
    other_buyers_df = table(
        spark, [(1, 5), (1, 6), (1, -1), (2, 5), (2, 6)], "user_id int, product_id int"
    )
    assert_rows_equal(
        find_copurchased_pairs(reseller_df.union(other_buyers_df)), [(5, 6, 3, 3, 3)]
    )
