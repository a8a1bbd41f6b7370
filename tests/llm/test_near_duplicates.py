"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.conftest import get_test_data_dir
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    edited,
    create_edge_case_documents,
    generate_text,
    load_sample_texts,
    with_edge_case_texts,
)
from tillbook.llm.near_duplicates import (
    required_band_count,
    compute_min_max_signatures,
    near_duplicate_groups,
)
from tillbook.llm.queries import near_duplicate_documents

COLUMNS = ("n_shingles", "component_id", "kept")


def test_groups_spanning_multiple_blocks_match_brute_force(spark, as_if_huge):
    rng = random.Random(1)
    base_text = generate_text(rng, 100)
    shared_prefix = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(edited(rng, edit_chain[-1], 2))
    variants = [edited(rng, base_text, rng.randint(0, 4)) for _ in range(120)]
    prefixed_texts = [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 25))}" for _ in range(60)
    ]
    texts = with_edge_case_texts(
        rng.sample([*edit_chain, *variants, *prefixed_texts], 193)
    )
    result_df = near_duplicate_groups(
        create_edge_case_documents(spark, texts), 3, 0.85, block_documents=8
    )
    assert collect_by_id(result_df, *COLUMNS) == brute_force.near_duplicates(
        texts, 3, "0.85"
    )


def test_groups_pair_at_threshold_but_not_below(spark):
    def make_numbered_words(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{index}" for index in range(count))

    texts = {
        1: make_numbered_words("a", 24),
        2: make_numbered_words("a", 20),
        3: make_numbered_words("b", 25),
        4: make_numbered_words("b", 20),
    }
    actual = collect_by_id(
        near_duplicate_groups(documents(spark, texts)), "n_shingles", "component_id"
    )
    assert actual == {1: (20, 1), 2: (16, 1), 3: (21, 3), 4: (16, 4)}


def test_sample_corpus_matches_brute_force(spark):
    actual = collect_by_id(
        near_duplicate_documents(spark, get_test_data_dir("sf0.001")), *COLUMNS
    )
    assert actual == brute_force.near_duplicates(load_sample_texts(), 3, "0.85")
    assert not all(is_kept for _, _, is_kept in actual.values())


def test_min_and_max_hashes_estimate_jaccard_and_bands_collide_at_expected_rate():
    elements = np.random.default_rng(0).integers(0, 2**63, (400, 200)).astype(np.uint64)
    pairs = np.hstack((elements[:, :185], elements[:, 15:])).ravel()
    signatures = compute_min_max_signatures(pairs, np.full(800, 185), 90)
    collisions = signatures[:, :, ::2] == signatures[:, :, 1::2]
    assert collisions.mean(axis=(0, 2)) == pytest.approx([0.85, 0.85], abs=0.01)
    assert collisions.reshape(30, 6, -1).all(axis=1).mean() == pytest.approx(
        0.85**6, abs=0.02
    )
    assert (required_band_count(0.85, 1e-6), required_band_count(1.0, 1e-6)) == (30, 1)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, {})).collect() == []
