"""Test vectorised tokenisation and the array helpers against Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tillbook.llm.arrays import merge_spans, batch_slices, sorted_unique_per_run
from tillbook.llm.words import ALPHANUMERIC_TABLE, NON_SPACE_TABLE, WordSpans

TEXT_FRAGMENTS = st.sampled_from(
    [*"aAbZ9_-.é \t\n\v\x00\x1f\x7f 中", "longer" * 3, "x" * 33]
)
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), max_size=6)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS)
def test_tokens_match_regex_and_hash_by_content(texts):
    for lookup_table, pattern in (
        (NON_SPACE_TABLE, brute_force.NON_SPACE),
        (ALPHANUMERIC_TABLE, brute_force.ALPHANUMERIC),
    ):
        spans = WordSpans.of(pa.array(["sliced off", *texts])[1:], lookup_table)
        expected = [brute_force.words(text, pattern) for text in texts]
        tokens = spans.spellings().to_pylist()
        hashes = spans.hashes().tolist()
        assert spans.counts.tolist() == list(map(len, expected))
        assert tokens == [word.encode() for doc_words in expected for word in doc_words]
        assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 5))))
def test_sorts_and_deduplicates_each_run_independently(runs):
    values, sizes = sorted_unique_per_run(
        np.array(sum(runs, []), int), np.array(list(map(len, runs)), int)
    )
    assert values.tolist() == [value for run in runs for value in sorted(set(run))]
    assert sizes.tolist() == [len(set(run)) for run in runs]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    starts, ends = merge_spans(starts, starts + sizes)
    covered = sorted(
        {position for start, size in spans for position in range(start, start + size)}
    )
    assert [
        position for start, end in zip(starts, ends) for position in range(start, end)
    ] == covered
    assert (starts[1:] > ends[:-1]).all()


@hypothesis_settings
@given(st.lists(st.integers(0, 30)))
def test_batches_cover_all_items_within_size_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in batch_slices(np.array(sizes, int), 10)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch[:-1]) < 10 for batch in batches)
