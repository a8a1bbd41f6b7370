"""Queries that run each corpus operator with its production settings on a full table in a data directory.

The results are compact reports: large outputs such as texts and token ids are reduced to counts and digests,
which can be used to compare two runs or two corpora.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.llm.chat import format_conversations, parse_windows, section_for_turn
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.language_id import identify_languages, train_language_profiles
from tillbook.llm.language_model import score_documents, train_language_model
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.near_duplicates import near_duplicate_groups
from tillbook.llm.packing import chunk_documents, assign_pieces_to_sequences
from tillbook.llm.quality import REPETITIVE, TOO_SHORT, evaluate_quality
from tillbook.llm.repeated_spans import remove_repeated_spans
from tillbook.llm.url_filter import ALLOW, BLOCK, classify_urls

TOKENIZER_FILENAME = "word_bpe_49k.json"

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def _is_held_out(num_folds: int) -> Column:
    """Flag documents in the one fold out of ``num_folds`` that is held out from training."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def _array_size(col_name: str) -> Column:
    return size(col_name).cast("long")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the matched items and the position of the longest match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce("longest_match.words", lit(0)).alias("longest_match_words"),
        col("longest_match.start").alias("longest_match_start"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus from each document."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", _array_size("removed_lines").alias("n_removed"), "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES`` and the deciding rule. Unmatched pages are allowed."""
    rules = spark.range(1).select(
        inline(array(*[struct(*map(lit, rule)) for rule in URL_RULES]))
    )
    return classify_urls(
        read_table(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        report=metrics,
    )
    base_failed = TOO_SHORT.rejects(col) | REPETITIVE.rejects(col)
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and report each piece's position and token id checksum."""
    pieces = chunk_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(tokenizer_dir)
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 6/7 of the corpus and with a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language count, using profiles trained on 3/4 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out,
        "lang_pred",
        "score",
        _array_size("mixture").alias("n_languages"),
    )


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format the conversations, then compute counts and digests of their turns and loss targets from the windows.

    A single-section conversation is hashed in the partition where it was formatted. Only multi-section
    conversations shuffle their text again.
    """
    turn_texts = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    text_cols = {"turns": array_join(turn_texts, ""), "loss": array_join("targets", "")}
    count_cols = {
        "n_turns": size("turns"),
        "formatted_chars": length("text"),
        "n_windows": lit(1),
    }
    windows = parse_windows(format_conversations(conversations)).withColumns(
        text_cols | count_cols
    )

    sums = [F.sum(name).alias(name) for name in count_cols]
    concatenated_cols = {name: array_join(col("parts")[name], "") for name in text_cols}
    digests = struct(
        sha2("turns", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
    )

    def collect_sorted(part: Column) -> Column:
        return sort_array(collect_list(part)).alias("parts")

    section = section_for_turn(col("turn").cast("long"))
    section_bounds = conversations.groupBy("conv_id").agg(
        F.min(section).alias("section"), F.max(section).alias("last")
    )
    sections = (
        windows.groupBy("conv_id", "section")
        .agg(collect_sorted(struct("place", *text_cols)), *sums)
        .withColumns(concatenated_cols)
    )
    is_single_section = col("section").eqNullSafe(col("last"))
    precomputed_digests = F.max(when(is_single_section, digests)).alias("early")
    shuffled_text = when(~is_single_section, struct("section", *text_cols))
    sections_with_bounds = sections.join(section_bounds, ["conv_id", "section"], "left")
    aggregated = sections_with_bounds.groupBy("conv_id").agg(
        precomputed_digests, collect_sorted(shuffled_text), *sums
    )
    with_digests = aggregated.withColumns(concatenated_cols).withColumn(
        "digests", coalesce("early", digests)
    )
    return with_digests.select(
        "conv_id", "n_turns", "digests.*", "formatted_chars", "n_windows"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated passages of at least 400 bytes, with a digest of the rest."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
