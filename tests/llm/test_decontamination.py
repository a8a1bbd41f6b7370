"""Tests for the suffix-array search for benchmark text, checked against a brute-force n-gram scan."""

from __future__ import annotations

import hashlib
import random
from difflib import SequenceMatcher

import numpy as np
import pytest

from tests.conftest import get_test_data_dir
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    create_df,
    create_edge_case_documents,
    generate_text,
    load_sample_rows,
    load_sample_texts,
    with_edge_case_texts,
)
from tillbook.llm.decontamination import find_contamination, build_suffix_array
from tillbook.llm.queries import benchmark_contamination

ITEMS_SCHEMA = "item_id long, text string"
COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


@pytest.mark.parametrize("alphabet", [1, 2, 50])
def test_suffix_array_sorts_all_suffixes(alphabet):
    symbols = [*random.Random(alphabet).choices(range(alphabet), k=300), alphabet]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(301), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_hits_match_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(2)
    long_items = [generate_text(rng, 30) for _ in range(4)]
    overlapping_item = " ".join(long_items[0].split()[10:] + long_items[1].split()[:5])
    items = [
        *enumerate(long_items),
        (10, overlapping_item),
        (9, long_items[2]),
        (9, long_items[2]),
        (9, "Two, WORDS"),
        (11, "ha " * 20),
    ]
    items += [(None, "nameless item"), (12, None), (13, " ... ")]
    texts_with_overlap = [
        f"{generate_text(rng, 9)} {long_items[0].upper()} {long_items[1]}",
        f"{long_items[2].replace(' ', ', ')} {generate_text(rng, 570)}",
        f"{long_items[2]} {generate_text(rng, 571)}",
        " ".join(long_items[3].split()[:12]),
        " ".join(long_items[3].split()[12:24]),
        "two-words and a nameless item",
        "ha " * 50,
    ]
    texts = with_edge_case_texts(texts_with_overlap)
    result_df = find_contamination(
        create_edge_case_documents(spark, texts),
        create_df(spark, ITEMS_SCHEMA, items),
        block_bytes=block_bytes,
    )
    actual = collect_by_id(result_df, *COLUMNS)
    assert actual == brute_force.compute_contamination(texts, items)
    assert [actual[doc_id][3] for doc_id in range(7)] == [
        True,
        True,
        False,
        False,
        False,
        True,
        True,
    ]


def test_reports_longest_match_and_its_offsets(spark):
    rng = random.Random(3)
    item_words = generate_text(rng, 80).split()
    excerpts_by_doc = {
        1: [item_words[5:25], item_words[30:75]],
        2: [item_words[:12]],
        3: [item_words[60:], item_words[10:30]],
    }
    texts = {
        doc_id: " zz ".join(["start", *map(" ".join, excerpts)])
        for doc_id, excerpts in excerpts_by_doc.items()
    }
    result_df = find_contamination(
        documents(spark, texts),
        create_df(spark, ITEMS_SCHEMA, [(7, " ".join(item_words))]),
    )
    for doc_id, (match,) in collect_by_id(result_df, "longest_match").items():
        start, item_start, size = SequenceMatcher(
            None, texts[doc_id].split(), item_words, False
        ).find_longest_match()
        assert match == ((size, start, "7", item_start) if size >= 13 else None)


def test_sample_corpus_matches_brute_force(spark):
    items = [
        (row["item_id"], row["text"]) for row in load_sample_rows("benchmark", "sf0.01")
    ]
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, (
            n_words,
            n_hit,
            item_ids,
            is_contaminated,
        ) in brute_force.compute_contamination(
            load_sample_texts("sf0.01"), items
        ).items()
    }
    result_df = benchmark_contamination(spark, get_test_data_dir("sf0.01"))
    assert (
        collect_by_id(
            result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for *_, is_contaminated in expected.values())


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, {}), create_df(spark, ITEMS_SCHEMA, [(1, "a b")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, {1: "a b", 2: None}), create_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_by_id(result_df, *COLUMNS) == {
        1: (2, 0, [], False),
        2: (0, 0, [], False),
    }
