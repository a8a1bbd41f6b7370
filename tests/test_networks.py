"""Tests for connected components, PageRank, households and card overlap against brute-force results."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import purchases, table
from tillbook.operators.graphs import connected_components, pagerank
from tillbook.reports.networks import households, count_shared_cards, shop_flow_rank
from tillbook.schemas import ID, LEDGER_SCHEMA, make_schema


def exact_stationary_distribution(nodes: list, weights: dict) -> dict:
    adjacency = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        float,
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0]))


def test_connected_components_handles_long_paths(spark):
    path = random.Random(2).sample(range(80), 80)
    edges = [
        *itertools.pairwise(path),
        *[(100, leaf) for leaf in range(101, 140)],
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    assignments = connected_components(
        table(spark, make_schema(a=ID, b=ID), *edges)
    ).collect()
    components = {
        frozenset(
            node for node, node_component in assignments if node_component == component
        )
        for _, component in assignments
    }
    assert components == {
        frozenset(nodes) for nodes in (range(80), range(100, 140), (200, 201), (300,))
    }
    assert len(assignments) == 123


def test_pagerank_converges_within_tolerance_with_dangling_nodes(spark):
    weights = {(1, 2): 3, (1, 3): 1, (2, 1): 1, (4, 1): 2}
    edges_df = table(
        spark,
        make_schema(source=ID, target=ID, weight=ID),
        *[(*edge, weight) for edge, weight in weights.items()],
    )
    nodes_df = table(spark, make_schema(node=ID), *[(node,) for node in range(1, 6)])
    scores = dict(pagerank(nodes_df, edges_df, tolerance=1e-6).collect())
    assert scores == pytest.approx(
        exact_stationary_distribution([1, 2, 3, 4, 5], weights), rel=1e-6
    )


def test_flow_rank_uses_transitions_between_consecutive_card_purchases(
    spark, chain, odd_dir
):
    sales = [
        (p.card_number, p.event_time, p.shop_id)
        for p in chain.purchases.collect()
        if p.event_time
    ]
    consecutive_sales = itertools.pairwise(sorted(sales))
    transitions = Counter(
        (prev[2], curr[2])
        for prev, curr in consecutive_sales
        if prev[0] == curr[0] and prev[2] != curr[2]
    )
    ranked_shops = shop_flow_rank(spark, odd_dir).collect()
    shop_ids = sorted({sale[2] for sale in sales})
    assert {row.shop_id: row.score for row in ranked_shops} == pytest.approx(
        exact_stationary_distribution(shop_ids, transitions), rel=1e-7
    )
    for row in ranked_shops:
        assert row.moves_in == sum(
            count for (_, target), count in transitions.items() if target == row.shop_id
        )
        assert row.moves_out == sum(
            count for (source, _), count in transitions.items() if source == row.shop_id
        )


def test_households_exclude_high_degree_cards_and_their_edges(spark):
    baskets = [
        [f"a{i:02d}" for i in range(21)],
        [f"b{i:02d}" for i in range(22)],
        ["b00", "c1", "c2"],
        *[["house", f"d{i:02d}"] for i in range(21)],
        ["d00", "d01"],
    ]
    purchase_rows = [
        (1, doc_id, card, None, 1)
        for doc_id, basket in enumerate(baskets)
        for card in basket
    ]
    ledger_df = table(
        spark,
        LEDGER_SCHEMA,
        ("c1", 6e6, 1, "01-01"),
        ("c2", 4e6, 2, "01-01"),
        ("house", 1e9, 1, "01-01"),
    )
    expected = [(card, "a00", 21, 0, False) for card in baskets[0]]
    expected += [(card, "c1", 2, 10**7, True) for card in ("c1", "c2")]
    expected += [(card, "d00", 2, 0, False) for card in ("d00", "d01")]
    assert_same_rows(households(purchases(spark, *purchase_rows), ledger_df), expected)


def test_shared_card_counts_sum_across_matrix_blocks(chain):
    card_shop_pairs = {
        (row.card_number, row.shop_id)
        for row in chain.ledger.collect()
        if row.card_number is not None
    }
    shared_counts = Counter(
        (shop_a, shop_b)
        for card_a, shop_a in card_shop_pairs
        for card_b, shop_b in card_shop_pairs
        if card_a == card_b and shop_a <= shop_b
    )
    assert_same_rows(
        count_shared_cards(chain.ledger, block_rows=3),
        [(*pair, n) for pair, n in shared_counts.items()],
    )
