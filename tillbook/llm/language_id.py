"""Language identification with support for multilingual documents.

A document is modelled as a mixture: each short span is in a single language, drawn from the
document's own language proportions. Expectation-maximisation (EM) estimates those proportions from byte
n-gram likelihoods, and a language is added only if it improves the log likelihood by more than a penalty
(based on Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents", 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, lit, struct, when

from tillbook.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from tillbook.llm.frames import sum_over_partitions
from tillbook.llm.words import (
    alphabet,
    sliding_int_view,
    rebatch_by_text_size,
    iter_text_slices,
    translate_texts,
)

UNDETERMINED = "und"

NGRAM_BYTES = 4
NGRAMS_PER_SPAN = 32
EM_STEPS = 15

# Smoothing weight of the distribution pooled over all languages, which covers n-grams unseen in a language.
_POOLED_SHARE = 0.01
_MAX_SLOT_BITS = 18
_BATCH_CELLS = 1 << 22
_LETTERS = alphabet(code for code in range(128) if not chr(code).isalpha())
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log priors and log probabilities of each n-gram hash slot."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_profiles(
    docs: DataFrame, model_cells: int = 1 << 23
) -> LanguageProfiles:
    """Train language profiles from n-gram counts over the full ``text`` of every row labelled with a ``lang``.

    N-grams are hashed into as many slots per language as fit in a model of ``model_cells`` values,
    which bounds the broadcast size. Rows with a null text or language are ignored, duplicate rows are
    counted each time, and an empty input returns profiles with no languages.
    """
    labelled_df = docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    doc_counts = dict(sorted(labelled_df.groupBy("lang").count().collect()))
    languages = list(doc_counts)
    if not languages:
        return LanguageProfiles([], np.zeros(0), np.zeros((0, 2), np.float32))
    num_slots = 1 << int(
        np.clip(np.log2(model_cells / len(languages)), 1, _MAX_SLOT_BITS)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(len(languages) * num_slots, np.int64)
        for batch in rebatch_by_text_size(batches):
            ngram_slots, sizes = _hash_ngrams(batch["text"], num_slots)
            lang_idx = pc.index_in(
                batch["lang"], pa.array(languages, batch["lang"].type)
            ).to_numpy()
            np.add.at(
                counts,
                np.repeat(lang_idx * np.int64(num_slots), sizes) + ngram_slots,
                1,
            )
        return counts

    counts = sum_over_partitions(labelled_df, count_ngrams, (len(languages), num_slots))
    probs = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _POOLED_SHARE) * probs + _POOLED_SHARE * (
        probs.mean(axis=0) + 1 / num_slots
    ) / 2
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageProfiles(
        languages, np.log(priors), np.log(smoothed).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 2.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``mixture`` columns, computed only from each row's full ``text``.

    ``mixture`` lists the selected languages by descending share, and ``lang_pred`` is the first. ``score``
    is its share or, for a monolingual text, its posterior probability. Each additional language must
    improve the log likelihood by more than ``penalty`` times the log of the text length.

    A text that is null or has no letters gets ``und``, score 0 and an empty mixture, as does every text if
    the profiles are empty. Ties go to the language that sorts first. Rows are scored independently, including
    duplicates and rows with nulls in other columns. Existing columns with one of the three output names are
    replaced; all others pass through.
    """
    predictions_df = docs.drop("lang_pred", "score", "mixture").select(
        struct("*").alias("row"),
        _predict_language(docs.sparkSession, profiles, penalty).alias("prediction"),
    )
    return predictions_df.select("row.*", "prediction.*")


def filter_by_language_score(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.5,
    penalty: float = 2.0,
) -> DataFrame:
    """Return the rows, unchanged, whose ``identify_languages`` score is at least ``min_score``.

    Texts with no letters are always dropped. Empty profiles cannot score the remaining rows, so all are kept.
    """
    if not profiles.languages:
        return docs.filter(_has_letter())
    return docs.filter(
        _has_letter()
        & (
            _predict_language(docs.sparkSession, profiles, penalty)["score"]
            >= min_score
        )
    )


def _has_letter() -> Column:
    return col("text").cast("string").rlike(r"\p{L}")


def _predict_language(
    spark: SparkSession, profiles: LanguageProfiles, penalty: float
) -> Column:
    undetermined = struct(lit(UNDETERMINED), lit(0.0), array()).cast(
        f"struct<{_PREDICTION_SCHEMA}>"
    )
    if not profiles.languages:
        return undetermined
    profiles_bc = spark.sparkContext.broadcast(vars(profiles))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        local_profiles = LanguageProfiles(**profiles_bc.value)
        chunks = iter_text_slices(
            texts, _BATCH_CELLS // max(len(local_profiles.languages), 4)
        )
        return pa.concat_arrays(
            [_predict(texts[chunk], local_profiles, penalty) for chunk in chunks]
        )

    return when(_has_letter(), predict(col("text").cast("string"))).otherwise(
        undetermined
    )


def _hash_ngrams(texts: pa.Array, num_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash slot and the n-gram count per text. Padding stops n-grams from spanning two texts."""
    data, sizes = translate_texts(texts, _LETTERS, gap=NGRAM_BYTES - 1)
    hashes = sliding_int_view(data, f"<u{NGRAM_BYTES}")[: sizes.sum()] * np.uint32(
        0x9E3779B1
    )
    return (hashes >> (33 - num_slots.bit_length())).astype(np.intp), sizes


def _predict(texts: pa.Array, profiles: LanguageProfiles, penalty: float) -> pa.Array:
    ngram_slots, sizes = _hash_ngrams(texts, profiles.log_likelihoods.shape[1])
    span_counts = -(-sizes // NGRAMS_PER_SPAN)
    span_starts = np.repeat(
        sizes_to_offsets(sizes)[:-1], span_counts
    ) + NGRAMS_PER_SPAN * concat_ranges(0, span_counts)
    span_ll = np.array(
        [
            np.add.reduceat(profile[ngram_slots], span_starts)
            for profile in profiles.log_likelihoods
        ],
        float,
    )
    # N-grams overlap, so rescale the log likelihoods to count each byte once.
    span_ll = (span_ll - span_ll.max(axis=0)) / NGRAM_BYTES
    shares, scores = _select_mixtures(
        span_ll, span_counts, profiles.log_priors, penalty * np.log(sizes)
    )

    text_idx, lang_idx = np.nonzero(shares.T)
    order = np.lexsort((-shares[lang_idx, text_idx], text_idx))
    labels = pa.array(profiles.languages)
    components = pa.StructArray.from_arrays(
        [labels.take(lang_idx[order]), shares[lang_idx, text_idx][order]],
        ["lang", "share"],
    )
    columns = [
        labels.take(shares.argmax(axis=0)),
        scores,
        to_list_array(components, np.count_nonzero(shares, axis=0)),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "mixture"])


def _select_mixtures(
    span_ll: np.ndarray,
    span_counts: np.ndarray,
    log_priors: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return mixture shares (languages x texts) and scores, given span log likelihoods (languages x spans).

    Uses greedy forward selection. Each text starts with its best single language, then adds languages one at
    a time, ranked by their share in a mixture of all languages, while the log likelihood gain exceeds the penalty.
    """
    span_offsets = sizes_to_offsets(span_counts)[:-1]
    likelihoods = np.exp(span_ll)
    monolingual_ll = np.add.reduceat(span_ll, span_offsets, axis=1)
    log_joint = monolingual_ll + log_priors[:, None]
    active = np.arange(len(span_counts))
    best_lang = log_joint.argmax(axis=0)
    shares = np.zeros_like(monolingual_ll)
    best_ll = monolingual_ll[best_lang, active]
    shares[best_lang, active] = 1
    scores = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)

    full_shares, _ = _fit_mixtures(
        likelihoods, span_counts, np.ones_like(monolingual_ll)
    )
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    for k in range(2, len(log_priors) + 1):
        active_spans = concat_ranges(span_offsets[active], span_counts[active])
        new_shares, new_ll = _fit_mixtures(
            likelihoods.take(active_spans, axis=1),
            span_counts[active],
            ranks[:, active] < k,
        )
        improved = new_ll - best_ll[active] > penalties[active]
        active = active[improved]
        if not len(active):
            break
        shares[:, active], best_ll[active], scores[active] = (
            new_shares[:, improved],
            new_ll[improved],
            new_shares[:, improved].max(axis=0),
        )
    return shares, scores


def _fit_mixtures(
    likelihoods: np.ndarray, span_counts: np.ndarray, lang_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised EM over the languages in ``lang_mask`` and return each text's shares and log likelihood."""
    span_offsets = sizes_to_offsets(span_counts)[:-1]
    shares = lang_mask / lang_mask.sum(axis=0)
    for _ in range(EM_STEPS):
        joint = np.repeat(shares, span_counts, axis=1)
        joint *= likelihoods
        marginals = joint.sum(axis=0)
        joint /= marginals
        shares = np.add.reduceat(joint, span_offsets, axis=1) / span_counts
    return shares, np.add.reduceat(np.log(marginals), span_offsets)
