"""Test difference-cover suffix sorting against Python's sort, and span removal against brute-force window counts."""

from __future__ import annotations

import hashlib
import itertools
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
from tillbook.llm.difference_cover import COVER, PERIOD, SuffixSorter
from tillbook.llm.queries import repeated_passages
from tillbook.llm.repeated_spans import remove_repeated_spans

COLUMNS = ("n_bytes", "removed", "kept")


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("depth", [8, 21, 32, 37, 63, 100, 400])
def test_buckets_are_in_suffix_order_with_ties_flagged(depth):
    rng = random.Random(depth)
    blocks = [
        bytes(rng.choices(b"\x00a\xff", k=rng.randint(1, depth))) for _ in range(3)
    ] + [b"a" * depth]
    text = b"".join(rng.choices(blocks, k=4000 // depth + 12))
    starts = np.array(
        sorted(rng.sample(range(len(text) - depth + 1), (len(text) - depth) * 3 // 4))
    )
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8), depth).sorted_buckets(
            starts, bucket_suffixes=256
        )
    )
    suffixes, differs_from_prev = (
        np.concatenate(parts).tolist() for parts in zip(*buckets)
    )
    prefixes = [text[start : start + depth] for start in suffixes]
    assert len(buckets) > 1 and sorted(suffixes) == starts.tolist()
    assert prefixes == sorted(prefixes)
    assert differs_from_prev == [
        True,
        *(prev != curr for prev, curr in itertools.pairwise(prefixes)),
    ]


@pytest.mark.parametrize(("width", "hot_segments"), [(400, 3), (50, 1024)])
def test_removes_exactly_the_repeated_bytes_regardless_of_group_splitting(
    spark, as_if_huge, width, hot_segments
):
    rng = random.Random(width)
    passage, base, exact, short = (
        generate_text(rng, 150, lang) for lang in ("ru", "de", "en", "en")
    )
    synthetic_texts = [
        *[
            f"{generate_text(rng, rng.randint(0, 60))} {passage} {generate_text(rng, rng.randint(0, 60))}"
            for _ in range(25)
        ],
        *[edited(rng, base, rng.randint(0, 3)) for _ in range(25)],
        *[f"{delimiter}{exact[:width]}{delimiter}" for delimiter in "12"],
        *[f"{delimiter}{short[: width - 1]}{delimiter}" for delimiter in "12"],
        exact[: width // 2],
        exact[width // 2 : width],
        "q" * width,
        "z" * (width + 1),
        "abc" * width,
    ]
    texts = with_edge_case_texts(synthetic_texts)
    actual = collect_by_id(
        remove_repeated_spans(
            create_edge_case_documents(spark, texts), width, hot_segments
        ),
        *COLUMNS,
    )
    assert actual == brute_force.repeated_spans(texts, width)
    assert [len(actual[doc_id][1]) for doc_id in range(50, 59)] == [
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        1,
        1,
    ]


def test_sample_corpus_matches_brute_force(spark):
    expected = {
        doc_id: (size, size - len(kept), len(removed), hashlib.sha256(kept).hexdigest())
        for doc_id, (size, removed, kept) in brute_force.repeated_spans(
            load_sample_texts(), 400
        ).items()
    }
    result_df = repeated_passages(spark, get_test_data_dir("sf0.001"))
    assert (
        collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_input_without_a_full_window_is_unchanged(spark):
    assert remove_repeated_spans(documents(spark, {})).collect() == []
    result_df = remove_repeated_spans(documents(spark, {1: None, 2: "é"}))
    assert collect_by_id(result_df, *COLUMNS) == {
        1: (0, [], b""),
        2: (2, [], "é".encode()),
    }
