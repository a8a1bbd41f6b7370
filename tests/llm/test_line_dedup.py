"""Tests for the filtered set-similarity join, checked by comparing every line with all earlier lines."""

from __future__ import annotations

import random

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
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.queries import deduplicated_lines

COLUMNS = ("text", "n_lines", "removed_lines")


def generate_near_threshold_lines(rng: random.Random) -> list[str]:
    """Generate variants of lines of different lengths, with many pairs on either side of the similarity threshold."""
    lines = []
    for num_words, num_variants in [
        (2, 20),
        (5, 60),
        (12, 700),
        (55, 60),
        (62, 60),
        (190, 40),
        (700, 20),
    ]:
        base_line = generate_text(rng, num_words)
        for _ in range(num_variants):
            words = edited(rng, base_line, rng.randint(0, 1 + num_words // 6)).split()
            lines.append(
                " ".join(rng.sample(words, len(words) - rng.randint(0, num_words // 5)))
            )
    return rng.sample([*lines, "", " ", ""], len(lines) + 3)


@pytest.mark.parametrize(
    ("threshold", "token_slots", "list_postings"),
    [("0.8", 1 << 16, 4096), ("0.7", 512, 20)],
)
def test_removes_exactly_the_lines_with_an_earlier_match(
    spark, as_if_huge, threshold, token_slots, list_postings
):
    lines = generate_near_threshold_lines(random.Random(token_slots))
    texts = with_edge_case_texts(
        "\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)
    )
    result_df = dedup_lines(
        create_edge_case_documents(spark, texts),
        float(threshold),
        token_slots,
        list_postings,
    )
    assert collect_by_id(result_df, *COLUMNS) == brute_force.deduplicate_lines(
        texts, threshold
    )


def test_removed_lines_still_match_later_lines_and_threshold_is_inclusive(spark):
    texts = {
        1: "a b c d\n\nD C B A a",
        2: "a b c d e\na b c d e f\r\nx",
        3: "a b c\nx\n",
    }
    expected = {1: ("a b c d\n", 2, [2]), 2: ("x", 3, [0, 1]), 3: ("a b c\n", 2, [1])}
    assert collect_by_id(dedup_lines(documents(spark, texts)), *COLUMNS) == expected


def test_sample_corpus_matches_brute_force(spark):
    expected = brute_force.deduplicate_lines(load_sample_texts(), "0.8")
    actual = collect_by_id(
        deduplicated_lines(spark, get_test_data_dir("sf0.001")),
        "text",
        "n_lines",
        "n_removed",
    )
    assert actual == {
        doc_id: (text, n_lines, len(removed_lines))
        for doc_id, (text, n_lines, removed_lines) in expected.items()
    }


def test_empty_or_blank_input_is_unchanged(spark):
    assert dedup_lines(documents(spark, {})).collect() == []
    assert collect_by_id(
        dedup_lines(documents(spark, {1: None, 2: " \n"})), *COLUMNS
    ) == {1: (None, 0, []), 2: (" \n", 0, [])}
