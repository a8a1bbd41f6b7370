"""Score documents by their probability under a neural language model trained on the corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Tokens are identified
by a 64-bit hash. The most frequent tokens (the shortlist) are symbols of a ``log_bilinear`` model. Every
other token is assigned to a class by its first two bytes. The class is a symbol, and its probability is
divided among its tokens by their add-one smoothed counts, with one pseudo-count for all unseen tokens.
Each context therefore yields a distribution over all tokens that sums to 1.

The counts of all distinct tokens are kept in a DataFrame. Only a fixed number of them are broadcast; the
rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    pmod,
    xxhash64,
)

from tillbook.llm.arrays import to_list_array, sizes_to_offsets
from tillbook.llm.frames import get_document_texts, materialize, sum_over_partitions
from tillbook.llm.log_bilinear import LogBilinear
from tillbook.llm.words import WordSpans, sliding_int_view, rebatch_by_text_size

NUM_CLASSES = 256
# For the context two positions back, only this many top tokens keep their own symbol; the rest use their class.
LONG_CONTEXT_TOKENS = 256

# Texts are hashed into 16 buckets. Each stage trains on a range of buckets, then averages the weights across tasks.
_TRAINING_STAGES = (range(0, 1), range(1, 4), range(4, 16))
_END_TOKEN = 0
_BATCHES_PER_COUNT = 24
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, score double, unlisted array<long>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds ``(token, count)``, with ``distinct`` rows whose counts sum to ``tokens``."""

    counts: DataFrame
    tokens: int
    distinct: int
    vocabulary: Broadcast
    weights: Broadcast


def train_language_model(
    docs: DataFrame,
    shortlist: int = 8192,
    dimensions: int = 15,
    listed: int = 1 << 19,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in the ``text`` column and train on them for one epoch.

    Each task trains a model replica on its own partition, and the replicas are averaged. The top ``shortlist``
    tokens get embeddings of size ``dimensions``, and the counts of the top ``listed`` tokens are broadcast, with
    ties broken by hash. The weights depend on ``seed`` and on the input partitioning; the counts do not.

    A null text is treated as empty and contains only the end token. Duplicate rows are counted each time, and
    other columns are ignored. An empty input returns a model that is uniform over the classes.
    """
    texts_df = docs.select(col("text").cast("string"))
    sc = docs.sparkSession.sparkContext
    counts_df = materialize(_count_tokens(texts_df), "token-counts")
    class_stats = (
        counts_df.groupBy(pmod("token", lit(NUM_CLASSES)))
        .agg(F.sum("count"), count("*"))
        .collect()
    )
    class_counts = np.ones(NUM_CLASSES)
    for class_id, num_tokens, num_distinct in class_stats:
        class_counts[class_id] += num_tokens + num_distinct
    top_tokens = _get_top_tokens(counts_df, max(listed, shortlist))
    vocab_args = (
        top_tokens["token"].to_numpy(),
        top_tokens["count"].to_numpy(),
        class_counts,
        shortlist,
    )
    vocab_bc = sc.broadcast(vocab_args)
    unigram = _Vocabulary(*vocab_args).unigram

    state = LogBilinear.initial_state(len(unigram), dimensions, seed)
    bucket = pmod(xxhash64("text"), 16)
    for stage in _TRAINING_STAGES:
        state = _train_one_pass(
            texts_df.where(bucket.isin(*stage)), vocab_bc, state, (seed, stage.start)
        )
    weights_bc = sc.broadcast(
        (
            state,
            LogBilinear(state, unigram).log_normalisers(
                NUM_CLASSES + LONG_CONTEXT_TOKENS
            ),
        )
    )
    return LanguageModel(
        counts_df,
        sum(row[1] for row in class_stats),
        sum(row[2] for row in class_stats),
        vocab_bc,
        weights_bc,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for each ``(doc_id, text)`` document.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the same under
    an add-one smoothed unigram baseline. ``n_known`` is the number of tokens that were seen in training.

    A null or empty text contains only the end token. Rows with a null ``doc_id`` are dropped, and duplicate IDs
    keep the text that sorts last. Other columns are ignored, and an empty input returns an empty result.
    """
    partial_df = materialize(
        _compute_partial_scores(
            get_document_texts(docs), model.vocabulary, model.weights
        ),
        "partial-scores",
    )
    unlisted_counts_df = partial_df.select(
        "doc_id", explode("unlisted").alias("token")
    ).join(model.counts, "token")
    corrections_df = unlisted_counts_df.groupBy("doc_id").agg(
        count("*").alias("found"), F.sum(log10(col("count") + 1)).alias("gain")
    )
    joined_df = partial_df.join(corrections_df, "doc_id", "left").fillna(
        0, ["found", "gain"]
    )

    log_denominator = math.log10(model.tokens + model.distinct + 1)
    scores_df = joined_df.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + col("found")).alias("n_known"),
        (col("log_counts") + col("gain") - col("n_tokens") * log_denominator).alias(
            "base_score"
        ),
        (col("score") + col("gain")).alias("score"),
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count per text. A token's low byte is its class."""
    words = WordSpans.of(texts)
    tokens = words.hashes().view(np.int64)
    tokens.view(np.uint8)[::8] = (
        sliding_int_view(words.data, "<u2")[words.starts] * np.uint16(0x9E37) >> 8
    )
    return np.insert(tokens, np.cumsum(words.counts), _END_TOKEN), words.counts + 1


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_arrays = (
            _tokenize(batch["text"])[0] for batch in rebatch_by_text_size(batches)
        )
        for chunk in batched(token_arrays, _BATCHES_PER_COUNT):
            yield pa.record_batch(
                list(np.unique(np.concatenate(chunk), return_counts=True)),
                ["token", "count"],
            )

    return (
        texts_df.mapInArrow(count_partition, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _get_top_tokens(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent tokens, prefiltering with a count histogram so that fewer rows reach the final task."""
    histogram = counts_df.groupBy(floor(log2("count"))).count().collect()
    min_log_count, num_selected = 0, 0
    for log_count, num_tokens in sorted(histogram, reverse=True):
        if num_selected < limit:
            min_log_count = log_count
            num_selected = num_selected + num_tokens
    return (
        counts_df.where(log2("count") >= min_log_count)
        .orderBy(desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


class _Vocabulary:
    """The broadcast tokens, by descending count. Symbol IDs cover the classes first, then the shortlisted tokens."""

    def __init__(
        self,
        tokens: np.ndarray,
        counts: np.ndarray,
        class_counts: np.ndarray,
        shortlist: int,
    ) -> None:
        self._places = pd.Index(tokens)
        self._shortlist = shortlist
        # Unlisted tokens map to index -1, which holds a placeholder count of 0.
        self.log_counts = np.log10(np.append(counts, 0) + 1)
        shortlist_counts = counts[:shortlist] + 1
        residual_counts = class_counts - np.bincount(
            tokens[:shortlist] % NUM_CLASSES, shortlist_counts, NUM_CLASSES
        )
        symbol_counts = np.concatenate((residual_counts, shortlist_counts))
        self.log_shares = np.log10(symbol_counts)
        self.unigram = symbol_counts / symbol_counts.sum()

    def examples(
        self, tokens: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's vocabulary index, symbol and context. Contexts are left-padded with end tokens."""
        indices = self._places.get_indexer(tokens)
        classes = tokens & (NUM_CLASSES - 1)
        symbols = np.where(
            (indices >= 0) & (indices < self._shortlist), NUM_CLASSES + indices, classes
        )
        coarse_symbols = np.where(
            symbols < NUM_CLASSES + LONG_CONTEXT_TOKENS, symbols, classes
        )
        contexts = np.column_stack((np.roll(symbols, 1), np.roll(coarse_symbols, 2)))
        contexts[sizes_to_offsets(sizes)[:-1], 1] = coarse_symbols[-1]
        return indices, symbols, contexts


def _train_one_pass(
    texts_df: DataFrame, vocab_bc: Broadcast, state: np.ndarray, seed: tuple[int, ...]
) -> np.ndarray:
    """Train for one pass over the texts and return the mean of the per-task states, weighted by token count."""
    initial_state_bc = texts_df.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        vocab = _Vocabulary(*vocab_bc.value)
        num_tokens = 0
        # A plain copy would keep the unpickled dtype object, which sends NumPy's scatter-add down a much slower path.
        model = LogBilinear(initial_state_bc.value.astype(np.float32), vocab.unigram)
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in rebatch_by_text_size(batches):
            _, symbols, contexts = vocab.examples(*_tokenize(batch["text"]))
            model.train(contexts, symbols, rng)
            num_tokens += len(symbols)
        return num_tokens * np.append(model.state - initial_state_bc.value, 1.0)

    weighted_sums = sum_over_partitions(texts_df, train_partition, (state.size + 1,))
    initial_state_bc.destroy()
    return state + (weighted_sums[:-1] / max(weighted_sums[-1], 1)).astype(
        np.float32
    ).reshape(state.shape)


def _compute_partial_scores(
    texts_df: DataFrame, vocab_bc: Broadcast, weights_bc: Broadcast
) -> DataFrame:
    """Score texts, treating ``unlisted`` tokens as unseen. Each later adds ``log10(count + 1)`` to both scores."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, (state, normalisers) = _Vocabulary(*vocab_bc.value), weights_bc.value
        model = LogBilinear(state, vocab.unigram)
        for batch in rebatch_by_text_size(batches):
            tokens, sizes = _tokenize(batch["text"])
            indices, symbols, contexts = vocab.examples(tokens, sizes)
            log_counts = vocab.log_counts[indices]
            starts = sizes_to_offsets(sizes)[:-1]
            symbol_log_probs = model.log_probabilities(
                contexts, symbols, normalisers
            ) / math.log(10)
            n_known = np.add.reduceat(indices >= 0, starts, dtype=np.int64)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": sizes,
                "n_known": n_known,
                "log_counts": np.add.reduceat(log_counts, starts),
                "score": np.add.reduceat(
                    log_counts - vocab.log_shares[symbols] + symbol_log_probs, starts
                ),
                "unlisted": to_list_array(tokens[indices < 0], sizes - n_known),
            }
            yield pa.record_batch(columns)

    return texts_df.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)
