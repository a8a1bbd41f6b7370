"""End-to-end pipeline tests on a corpus with a targeted case for each stage, plus edge-case rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, concat, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_id,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.frames import materialize
from tillbook.llm.queries import get_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(16)
    texts = {doc_id: generate_text(rng, 120) for doc_id in range(20)}
    benchmark_text = generate_text(rng, 40)
    texts |= {
        20: None,
        21: "",
        22: "1234 5678",
        23: texts[0],
        24: f"{texts[1]}\n{generate_text(rng, 50)}",
        # This duplicate has different line breaks, so line deduplication does not catch it.
        25: texts[2].replace(" ", "\n", 1).replace(" ", "\t", 59).replace(" ", "\n", 1),
        26: f"{generate_text(rng, 90)} {benchmark_text}",
        27: generate_text(rng, 20_000),
    }
    rows = [(doc_id, text, "en", "web", None) for doc_id, text in texts.items()]
    rows += [
        rows[3],
        (None, generate_text(rng, 30), "en", None, 1),
        (28, generate_text(rng, 30), None, None, None),
    ]
    docs = input_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    create_df(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    remaining_ids = {row[0] for row in rows}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21, 22}, {None, 23}, {25}, {26}]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, str(tmp_path)), name),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == input_df.dtypes
        actual = {(row.doc_id, row.kept, row.score) for row in docs.collect()}
        assert actual == {(doc_id, "own kept", "own score") for doc_id in remaining_ids}

    texts |= {24: texts[24].split("\n")[1], 28: rows[-1][1]}
    assert collect_by_id(docs, "text", "n_chars") == {
        doc_id: (texts[doc_id], len(texts[doc_id])) for doc_id in remaining_ids
    }
    chunks = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert {chunk.doc_id for chunk in chunks} == remaining_ids
    assert all(
        len(chunk.token_ids) == 4 * chunk.length <= 4 * (4096 - chunk.offset)
        for chunk in chunks
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df(spark, "item_id long, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    create_df(spark, DOCUMENTS_SCHEMA, [(1, "one two", "en", "web", 7)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    stage_calls = []

    def lengthen(spark, docs, sf_dir):
        stage_calls.append("lengthen")
        return docs.withColumn("text", concat("text", lit(" three")))

    def fail_once(spark, docs, sf_dir):
        stage_calls.append("fail_once")
        return (
            docs
            if stage_calls.count("fail_once") > 1
            else docs.filter(assert_true(col("doc_id") < 0).isNull())
        )

    stages = [
        ("lengthen", lengthen),
        ("fail_once", fail_once),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    argv = [
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/sequences",
        "--work",
        f"{tmp_path}/work",
    ]
    with pytest.raises(PySparkException):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)

    assert stage_calls == ["lengthen", "fail_once", "fail_once"]
    [sequence] = spark.read.parquet(f"{tmp_path}/sequences").collect()
    expected_ids = (
        Tokenizer.from_file(get_tokenizer_path())
        .encode("one two three", add_special_tokens=False)
        .ids
    )
    assert (sequence.doc_ids, np.frombuffer(sequence.token_ids, "<u4").tolist()) == (
        [1],
        [*expected_ids, 1],
    )
