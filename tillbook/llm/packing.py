"""Pack tokenized documents into training sequences, splitting only documents that exceed the capacity.

A sequence holds at most two pieces longer than a third of its capacity, so assigning those is a matching
problem, which is solved greedily. The remaining pieces are then packed with best-fit decreasing.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm.arrays import to_binary_array, sizes_to_run_ids, concat_ranges
from tillbook.llm.frames import get_document_texts, materialize
from tillbook.llm.tokenizing import Encoder
from tillbook.llm.words import rebatch_by_text_size

PIECES_PER_SHARD = 20_000

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENTS_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, eos_token_id: int = 1
) -> DataFrame:
    """Split documents with ``chunk_documents`` and pack the pieces with ``assign_pieces_to_sequences``."""
    return assign_pieces_to_sequences(
        chunk_documents(docs, tokenizer_path, capacity, eos_token_id), capacity
    )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, eos_token_id: int = 1
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split the result into pieces of ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, token_ids)``. Only a document's last piece can be shorter.
    ``start`` is the piece's token offset in the document, and ``token_ids`` holds little-endian unsigned
    32-bit integers.

    A null or empty text yields only ``eos_token_id``. Rows with a null ``doc_id`` are dropped, and duplicate
    ``doc_id`` rows resolve to the maximum text. Other columns are ignored, and empty input yields no pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in rebatch_by_text_size(batches):
            token_ids, sizes = tokenizer_broadcast.value["encoder"].encode(
                batch["text"]
            )
            token_ids = np.insert(token_ids, np.cumsum(sizes), eos_token_id).astype(
                "<u4", copy=False
            )
            piece_counts = sizes // capacity + 1
            doc_indices = sizes_to_run_ids(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                sizes[doc_indices] + 1 - piece_indices * capacity, capacity
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                piece_indices.astype(np.int32),
                piece_indices * capacity,
                lengths,
            ]
            yield pa.record_batch(
                [*columns, to_binary_array(token_ids, lengths)],
                ["doc_id", "piece", "start", "length", "token_ids"],
            )

    return get_document_texts(docs).mapInArrow(chunk_batches, _PIECES_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = 4096, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece ``(doc_id, piece, length)`` a ``sequence_id`` and an ``offset``, contiguous from 0.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, so each shard reflects the corpus's
    length distribution and packs about as tightly as the full corpus would. Only ids and lengths are sent to
    the shards. Ties on length are broken by id, so the result does not depend on the input partitioning.
    Other columns pass through; existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bins, offsets = pack_bins(shard["length"].to_pylist(), capacity)
        sequence_ids = np.array(bins) * num_shards + shard["shard"][0].as_py()
        columns = [shard["doc_id"], shard["piece"], sequence_ids, offsets]
        return pa.table(columns, ["doc_id", "piece", "sequence_id", "offset"])

    sharded = pieces.select(
        "doc_id",
        "piece",
        "length",
        pmod(xxhash64("doc_id", "piece"), num_shards).alias("shard"),
    )
    return pieces.join(
        sharded.groupBy("shard").applyInArrow(pack_shard, _PLACEMENTS_SCHEMA),
        ["doc_id", "piece"],
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into ``(sequence_id, doc_ids, offsets, length, token_ids)`` rows."""
    piece = struct("offset", "doc_id", "token_ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "length",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
    )


def pack_bins(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin index and offset within that bin. ``lengths`` must be sorted in descending order."""
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def add_to_bin(item: int, bin_index: int) -> None:
        if bin_index == len(bin_loads):
            bin_loads.append(0)
        bins[item], offsets[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]

    num_large = sum(3 * length > capacity for length in lengths)
    unmatched = list(reversed(range(num_large)))
    while unmatched:
        add_to_bin(unmatched.pop(), len(bin_loads))
        if num_fitting := bisect_right(
            unmatched, capacity - bin_loads[-1], key=lengths.__getitem__
        ):
            add_to_bin(unmatched.pop(num_fitting - 1), len(bin_loads) - 1)

    free_space = sorted(
        (capacity - load, bin_index) for bin_index, load in enumerate(bin_loads)
    )
    for item in range(num_large, len(lengths)):
        best_fit = bisect_left(free_space, (lengths[item], 0))
        bin_index = (
            free_space.pop(best_fit)[1]
            if best_fit < len(free_space)
            else len(bin_loads)
        )
        add_to_bin(item, bin_index)
        insort(free_space, (capacity - bin_loads[bin_index], bin_index))
    return bins, offsets
