"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All but the last preserve the input schema, including any extra
columns. Every stage accepts an empty table and nulls in any column. From the second stage on, rows with
a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``, keeping the maximum ``text``.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillbook.llm.decontamination import decontaminate
from tillbook.llm.frames import load_or_materialize
from tillbook.llm.language_id import filter_by_language_score, train_language_profiles
from tillbook.llm.line_dedup import drop_repeated_lines
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.packing import assemble_sequences, pack_documents
from tillbook.llm.queries import read_table, get_tokenizer_path
from tillbook.session import build_session, new_scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no dominant language, using profiles trained on the labelled ones."""
    return filter_by_language_score(docs, train_language_profiles(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are similar to an earlier line, and drop documents that lose all their lines."""
    deduplicated_df = drop_repeated_lines(docs)
    return (
        deduplicated_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Documents with no words are always kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text matches the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence."""
    return pack_documents(docs, get_tokenizer_path()).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing the output of each as Parquet.

    Checkpoints are written to ``work_dir``, which defaults to a new shared scratch directory. Rerunning with the
    same ``work_dir`` resumes after the last completed stage, so new input requires a new directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = load_or_materialize(
            spark, f"{work_dir.rstrip('/')}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the sequences, one Parquet row each",
    )
    parser.add_argument(
        "--work",
        help="folder for the result of each stage; name it again to resume a run",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("tillbook-corpus")
    assemble_sequences(run(spark, args.input, args.work)).write.parquet(args.output)


if __name__ == "__main__":
    main()
