"""Test quality metrics against a Python reference, plus rule cascade ordering and short-circuiting."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import array_repeat, lit, raise_error

from tests.conftest import get_test_data_dir
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    create_edge_case_documents,
    get_physical_plan,
    generate_text,
    load_sample_rows,
    load_sample_texts,
    with_edge_case_texts,
)
from tillbook.llm.quality import (
    REPETITIVE,
    RULES,
    TOO_SHORT,
    Rule,
    evaluate_quality,
    filter_by_quality,
    plan_cascade,
)
from tillbook.llm.queries import document_quality

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_match_python_reference(spark):
    rng = random.Random(5)
    noisy_texts = [
        "".join(
            rng.choices(["a ", "b ", "a\n", "\n", "#😀\t"], [9, 9, 1, 1, 1], k=size)
        )
        for size in range(90)
    ]
    docs = create_edge_case_documents(
        spark,
        with_edge_case_texts(
            [*noisy_texts, "x " * 8, "x " * 9, "one\r\none\none\n \n "]
        ),
    )
    rows = evaluate_quality(docs, report=METRIC_COLUMNS).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(
            row[name] for name in METRIC_COLUMNS
        ) == brute_force.compute_quality_metrics(row.text)
        assert (row["words"], row["row"], row.kept) == (
            "own words",
            "own row",
            row.rejected_by is None,
        )


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic texts, deliberately corrupted to trigger each rule.
    rng = random.Random(6)
    clean_text = generate_text(rng, 60)
    texts_by_rule = {
        None: f"home\n{clean_text}\nhome\nhome",
        "too_short": generate_text(rng, 19),
        "repetitive": f"{clean_text} {clean_text}",
        "repeated_lines": clean_text.replace(" ", "\nread more\n", 20),
        "stuttering": " ".join(f"{word} {word} {word}" for word in clean_text.split()),
        "many_symbols": clean_text.replace(" ", "$ "),
        "odd_word_length": " ".join(word * 9 for word in clean_text.split()),
        "few_letters": " ".join([clean_text, *map(str, range(100, 140))]),
        "shouting": clean_text.upper(),
    }
    docs = documents(spark, dict(enumerate(texts_by_rule.values())))
    assert collect_by_id(evaluate_quality(docs), "rejected_by") == {
        doc_id: (name,) for doc_id, name in enumerate(texts_by_rule)
    }
    assert filter_by_quality(docs).collect() == [(0, texts_by_rule[None])]


def test_existing_words_column_does_not_affect_rules(spark):
    docs = documents(spark, {1: generate_text(random.Random(6), 60)}).withColumn(
        "words", array_repeat(lit("a"), 60)
    )
    assert collect_by_id(evaluate_quality(docs), "words", "kept") == {
        1: (["a"] * 60, True)
    }


def test_cascade_orders_rules_by_rejection_rate_per_cost(spark):
    rng = random.Random(7)
    docs = documents(
        spark,
        {
            doc_id: f"{generate_text(rng, 2000)} " * (1 + doc_id % 2)
            for doc_id in range(60)
        },
    )
    too_long = Rule("too_long", lambda metric: metric("n_words") > 3000)
    plan = plan_cascade(docs.coalesce(1), [TOO_SHORT, REPETITIVE, too_long])
    assert [(step.rule, step.rejection_rate) for step in plan] == [
        (too_long, 0.5),
        (REPETITIVE, 0.5),
        (TOO_SHORT, 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda metric: raise_error(metric("word_chars").cast("string")).cast("boolean"),
    )
    result_df = evaluate_quality(
        documents(spark, {1: "short"}), [TOO_SHORT, raising_rule], sample_rows=0
    )
    assert collect_by_id(result_df, "rejected_by") == {1: ("too_short",)}


def test_sample_corpus_matches_reference_without_python_udfs_or_shuffle(spark):
    result_df = document_quality(spark, get_test_data_dir("sf0.01"))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    actual = collect_by_id(result_df, *METRIC_COLUMNS, "base_failed", "kept")
    for doc_id, text in load_sample_texts("sf0.01").items():
        n_words, *_, n_repeat_words = metrics = brute_force.compute_quality_metrics(
            text
        )
        failed = n_words < 20 or 100 * n_repeat_words > 30 * n_words
        assert actual[doc_id][:-1] == (*metrics, failed) and not (
            failed and actual[doc_id][-1]
        )

    labels = [
        (row["quality"], *actual[row["doc_id"]][-2:])
        for row in load_sample_rows("labels", "sf0.01")
    ]
    label_matches = [
        kept == bool(quality) for quality, failed, kept in labels if not failed
    ]
    assert sum(label_matches) >= 0.9 * len(label_matches)


def test_empty_input_preserves_rule_order(spark):
    assert [step.rule for step in plan_cascade(documents(spark, {}))] == list(RULES)
    assert evaluate_quality(documents(spark, {})).collect() == []
