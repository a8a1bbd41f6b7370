"""Remove long passages that occur more than once in a corpus, using suffix arrays.

A suffix array over the full corpus does not fit on one machine, so suffixes are sharded by content. Each
window of the minimum passage length has an *anchor* (a minimizer): a shorter substring determined only by the
window's bytes. Consecutive windows with the same anchor form a *segment*. Identical windows have identical
anchors, so only segments with a recurring anchor are shuffled, and all potential matches land in the same
shard. Within a shard, ``difference_cover`` sorts the suffixes, and adjacent suffixes that match on a full
window are repeats.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    ODD_MULTIPLIER,
    from_binary_array,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
)
from tillbook.llm.difference_cover import SuffixSorter
from tillbook.llm.frames import (
    TempWorkspace,
    get_document_texts,
    prefilter_by_ids,
    get_shuffle_partitions,
    materialize,
    with_group_totals,
)
from tillbook.llm.words import sliding_int_view

SHARD_BYTES = 1 << 20
HOT_SEGMENTS = 1024

_SCAN_BYTES = 1 << 17
_SPANS_SCHEMA = "doc_id long, start long, end long"
_REMOVAL_SCHEMA = "removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, hot_key_threshold: int = HOT_SEGMENTS
) -> DataFrame:
    """Remove repeated passages from each ``(doc_id, text)`` row, returning ``(doc_id, n_bytes, removed, kept)``.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` that also occurs at any
    other position in the input, in the same document or another, overlapping or not. All occurrences are
    removed, including the first. ``removed`` lists the maximal removed ranges as half-open byte spans.
    ``kept`` is binary because a span may end inside a multi-byte character.

    To limit skew from common passages, a group with more than ``hot_key_threshold`` distinct segments is split
    on progressively longer shared substrings. This affects only performance, never the result.

    A null text is treated as empty, and texts are never truncated. Rows with a null ``doc_id`` are dropped,
    and duplicate ``doc_id`` rows resolve to the maximum text. Other columns are ignored, and empty input
    returns an empty result.
    """
    if min_bytes < 8:
        raise ValueError("a repeated passage has at least eight bytes")
    texts = get_document_texts(docs).select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    with TempWorkspace(docs.sparkSession, "repeated-spans") as workspace:
        spans = _find_repeated_spans(
            _find_recurring_segments(texts, min_bytes, workspace),
            min_bytes,
            hot_key_threshold,
            workspace,
        )
        spans_by_doc = spans.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias("spans")
        )
        materialized_spans = materialize(spans_by_doc, "repeated-spans")
    removal = arrow_udf(_remove_spans, _REMOVAL_SCHEMA)("text", "spans").alias("cut")
    results = texts.join(materialized_spans, "doc_id", "left").select(
        "doc_id", length("text").cast("long").alias("n_bytes"), removal
    )
    return results.select("doc_id", "n_bytes", "cut.*")


def _find_recurring_segments(
    texts: DataFrame, window_size: int, workspace: TempWorkspace
) -> DataFrame:
    """Return ``(doc_id, start, lead, core, text)`` for segments whose anchor occurs more than once.

    ``lead`` is the anchor's offset in the segment. ``core`` is the grouping key, a hash of bytes common to all
    of the segment's windows.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, sizes = from_binary_array(batch["text"])
            offsets = sizes_to_offsets(sizes)
            for chunk_start in range(0, len(data) - window_size + 1, _SCAN_BYTES):
                chunk = data[chunk_start : chunk_start + _SCAN_BYTES + window_size - 1]
                doc_indices, segments = _extract_segments(
                    chunk, offsets - chunk_start, window_size
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].take(doc_indices), **segments}
                )

    positions = workspace.store(
        texts.mapInArrow(
            scan_batches, "doc_id long, start long, size long, lead long, core long"
        ),
        "places",
    )
    recurring = with_group_totals(positions, ["core"], count=count("*")).filter(
        "count > 1"
    )
    segment_list = collect_list(struct("start", "size", "lead", "core")).alias("wanted")
    segments_by_doc = workspace.store(
        recurring.groupBy("doc_id").agg(segment_list), "wanted"
    )
    segment_text = col("text").substr(col("start") + 1, col("size")).alias("text")
    exploded = (
        prefilter_by_ids(texts, segments_by_doc)
        .join(segments_by_doc, "doc_id")
        .select("doc_id", "text", inline("wanted"))
    )
    return workspace.store(
        exploded.select("doc_id", "start", "lead", "core", segment_text), "segments"
    )


def _extract_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the document index and columns of each segment in ``data``. ``offsets`` are the document boundaries."""
    anchor_bytes = max(window_size // 32, 1) * 8
    byte_ngrams = sliding_int_view(data, "<u8")
    num_candidates = window_size - anchor_bytes + 1
    # Pack the hash into the high bits and the position into the low bits, so the minimum is the leftmost smallest hash.
    minimizers = byte_ngrams * ODD_MULTIPLIER & np.uint64(
        0xFFFFFFFF00000000
    ) | np.arange(len(byte_ngrams), dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    num_windows = len(data) - window_size + 1
    starts = np.union1d(
        find_runs(minimizers[:num_windows])[0],
        offsets[(offsets >= 0) & (offsets < num_windows)],
    )
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], num_windows) + window_size - 1, offsets[doc_indices + 1]
    )
    has_full_window = ends - starts >= window_size
    starts = starts[has_full_window]
    ends = ends[has_full_window]
    doc_indices = doc_indices[has_full_window]

    anchor_starts = minimizers[starts].astype(np.uint32).astype(np.int64)
    anchor_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, anchor_bytes, 8):
        anchor_hashes = mix64(anchor_hashes ^ byte_ngrams[anchor_starts + offset])
    positions = {"start": starts - offsets[doc_indices], "size": ends - starts}
    return doc_indices, {
        **positions,
        "lead": anchor_starts - starts,
        "core": anchor_hashes.view(np.int64),
    }


def _find_repeated_spans(
    segments: DataFrame,
    window_size: int,
    hot_key_threshold: int,
    workspace: TempWorkspace,
) -> DataFrame:
    """Return ``(doc_id, start, end)`` spans whose union covers exactly the repeated windows.

    Identical segments are deduplicated before sharding. Each is a repeat in its entirety, and one copy with a
    null ``doc_id`` is retained so that other segments can match parts of it. At a stride of 1, ``core`` hashes
    a full window, so no group needs further splitting.
    """
    duplicate_span_dfs = []
    candidate_dfs = []
    candidate_bytes = 0
    for stride in (max(window_size // 12, 1), 1, None):
        segment_counts = segments.groupBy("core", "lead", "text").agg(
            when(count("*") == 1, F.min("doc_id")).alias("doc_id"),
            F.min("start").alias("start"),
            count("*").alias("copies"),
        )
        distinct_segments = workspace.store(segment_counts, "variants")
        duplicate_span_dfs.append(
            _find_duplicate_segment_spans(
                segments, distinct_segments.filter("copies > 1")
            )
        )

        is_hot = col("count") > hot_key_threshold if stride else lit(False)
        candidates = with_group_totals(
            distinct_segments.drop("copies"), ["core"], count=count("*")
        ).filter("count > 1")
        candidates = workspace.store(
            candidates.withColumns({"hot": is_hot, "bytes": length("text")}), "rivals"
        )
        bytes_by_hot_flag = dict(candidates.groupBy("hot").sum("bytes").collect())
        candidate_dfs.append(candidates.filter("NOT hot"))
        candidate_bytes += bytes_by_hot_flag.get(False, 0)
        if True not in bytes_by_hot_flag:
            break
        segments = _split_by_anchor_offset(
            candidates.filter("hot"), window_size, stride
        )

    num_shards = max(
        4 * get_shuffle_partitions(segments.sparkSession),
        math.ceil(candidate_bytes / SHARD_BYTES),
    )
    matched_spans = workspace.store(
        _find_repeats_in_shards(
            reduce(DataFrame.union, candidate_dfs), window_size, num_shards
        ),
        "matched",
    )
    return reduce(DataFrame.union, [matched_spans, *duplicate_span_dfs]).filter(
        "doc_id IS NOT NULL"
    )


def _find_duplicate_segment_spans(
    segments: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return the spans of segments whose text appears in ``duplicates``."""
    digest = unhex(sha2("text", 256)).alias("digest")
    spans = segments.select(
        "doc_id", "start", (col("start") + length("text")).alias("end"), digest
    )
    return spans.join(duplicates.select(digest), "digest", "left_semi").drop("digest")


def _split_by_anchor_offset(
    segments: DataFrame, window_size: int, stride: int
) -> DataFrame:
    """Split segments by the anchor's offset within their windows, with ``stride`` offsets per subsegment.

    Identical windows have their anchor at the same offset. The windows of a subsegment share all but
    ``stride - 1`` of their bytes, and the shared bytes are hashed into its new ``core`` key.
    """
    text, anchor_offset = col("text"), col("lead")
    min_anchor_offset = anchor_offset - (length(text) - window_size)

    def build_subsegment(index: Column) -> Column:
        max_offset = least(anchor_offset, index * stride + stride - 1)
        min_offset = greatest(min_anchor_offset, index * stride)
        shared_bytes = text.substr(
            anchor_offset - index * stride + 1, lit(window_size - stride + 1)
        )
        return struct(
            (col("start") + anchor_offset - max_offset).alias("start"),
            max_offset.alias("lead"),
            xxhash64("core", index, shared_bytes).alias("core"),
            text.substr(
                anchor_offset - max_offset + 1, max_offset - min_offset + window_size
            ).alias("text"),
        )

    indices = sequence(floor(min_anchor_offset / stride), floor(anchor_offset / stride))
    return segments.select("doc_id", inline(transform(indices, build_subsegment)))


def _find_repeats_in_shards(
    segments: DataFrame, window_size: int, num_shards: int
) -> DataFrame:
    """Return the spans of windows that match an adjacent entry in their shard's suffix array."""

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        data, sizes = from_binary_array(shard["text"].combine_chunks())
        offsets = sizes_to_offsets(sizes)[:-1]
        is_repeated = np.zeros(len(data) + 1, bool)
        for suffixes, differs in SuffixSorter(data, window_size).sorted_buckets(
            concat_ranges(offsets, sizes - window_size + 1)
        ):
            is_repeated[1 + suffixes[~(differs & np.roll(differs, -1))]] = True
        run_starts, run_ends = (
            np.flatnonzero(is_repeated[1:] != is_repeated[:-1]).reshape(-1, 2).T
        )
        segment_indices = np.searchsorted(offsets, run_starts, "right") - 1
        starts = (
            shard["start"].to_numpy()[segment_indices]
            + run_starts
            - offsets[segment_indices]
        )
        ends = starts + run_ends - run_starts + window_size - 1
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(segment_indices),
                "start": starts,
                "end": ends,
            }
        )

    sharded = segments.select(
        pmod("core", lit(num_shards)).alias("shard"), "doc_id", "start", "text"
    )
    # Sorting costs far more than the compressed shuffle size suggests, so stop AQE from coalescing these partitions.
    repartitioned = sharded.repartition(
        get_shuffle_partitions(segments.sparkSession), "shard"
    )
    return repartitioned.groupBy("shard").applyInArrow(
        find_shard_repeats, _SPANS_SCHEMA
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_offsets = sizes_to_offsets(
        spans.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    all_starts, all_ends = (field.to_numpy() for field in spans.flatten().flatten())
    results = []
    for text, low, high in zip(texts.to_pylist(), span_offsets, span_offsets[1:]):
        starts = ends = ()
        if low < high:
            starts, ends = (
                bounds.tolist()
                for bounds in merge_spans(all_starts[low:high], all_ends[low:high])
            )
            text = b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
        results.append((list(zip(starts, ends)), text))
    removed_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    return pa.array(results, pa.struct({"removed": removed_type, "kept": texts.type}))
