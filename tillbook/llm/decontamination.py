"""Detect benchmark text in a training corpus using suffix arrays, and remove contaminated documents.

Each task builds a word-level suffix array over one shard of its documents at a time, and binary-searches it
for every suffix of every benchmark item. Only the match results are shuffled, not the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_sort,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    to_list_array,
    run_start_mask,
    merge_spans,
    sizes_to_offsets,
    sizes_to_run_ids,
    batch_slices,
    concat_ranges,
)
from tillbook.llm.frames import (
    TempWorkspace,
    get_document_texts,
    materialize,
    exclude_ids,
)
from tillbook.llm.words import ALPHANUMERIC_TABLE, WordSpans, rebatch_by_text_size

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 4 << 20

_NO_WORD = -1
_PAIR_BATCH_SIZE = 1 << 20
_MATCHES_SCHEMA = (
    "doc_id long, n_words long, hits array<struct<start: long, end: long>>, item_ids array<string>, "
    "longest_match struct<words: long, start: long, item_id: string, item_start: long>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    hit_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each ``(doc_id, text)`` document's verbatim overlap with the ``(item_id, text)`` benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``ngram_size`` consecutive words of an item, or the whole item if shorter. Positions are zero-based word offsets.

    - ``n_words``: the document's word count.
    - ``n_hit`` and ``hits``: the number of words covered by matching n-grams, and their half-open spans.
    - ``item_ids``: the sorted, distinct IDs of the items with a matching n-gram, as strings.
    - ``longest_match``: the length and the document and item positions of the longest verbatim match that
      contains an n-gram, or null. Ties go to the earliest match in the document.
    - ``contaminated``: whether at least one word, and at least ``hit_percent`` percent of all words, matched.

    The benchmark is broadcast in blocks of at most ``block_bytes`` plus one item. Each block costs one corpus scan.

    Null and empty texts have no words, and long texts are never truncated. An item with a null ID still
    matches but is omitted from ``item_ids``. Rows with a null ``doc_id`` are dropped, and duplicate IDs keep
    the lexicographically greatest text. Other columns are ignored. An empty benchmark produces no matches.
    """
    if ngram_size < 1:
        raise ValueError("a window has at least one word")
    texts_df = get_document_texts(docs)
    with TempWorkspace(docs.sparkSession, "benchmark") as workspace:
        blocks = _iter_benchmark_blocks(benchmark, block_bytes, workspace)
        matches_df = reduce(
            DataFrame.union,
            [
                materialize(_search(texts_df, block, ngram_size), "findings")
                for block in blocks
            ],
        )

    match = col("longest_match")
    sort_key = when(
        match.isNotNull(), struct((-match["words"]).alias("shortness"), match)
    )
    merged_df = matches_df.groupBy("doc_id", "n_words").agg(
        array_sort(flatten(collect_list("hits"))).alias("hits"),
        array_sort(
            array_distinct(array_compact(flatten(collect_list("item_ids"))))
        ).alias("item_ids"),
        F.min(sort_key)["longest_match"].alias("longest_match"),
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= hit_percent * col("n_words")
    )
    return merged_df.withColumn("n_hit", _covered_length(col("hits"))).withColumn(
        "contaminated", is_contaminated
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 13, hit_percent: int = 5
) -> DataFrame:
    """Return the documents not flagged by ``find_contamination``, deduplicated by ID and with all their columns."""
    return exclude_ids(
        docs,
        find_contamination(docs, benchmark, ngram_size, hit_percent).filter(
            "contaminated"
        ),
    )


def _covered_length(spans: Column) -> Column:
    """Count the positions covered by the sorted spans. Spans from different blocks may overlap."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        added_length = max_end - greatest(acc["reach"], span["start"])
        return struct(
            max_end.alias("reach"), (acc["covered"] + added_length).alias("covered")
        )

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("reach"), zero.alias("covered")), add_span
    )["covered"]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int, workspace: TempWorkspace
) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items in blocks. An empty benchmark yields one empty block."""
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 1
    # Hash items into buckets of about 80% of a block, then use a running sum to split any that overflow.
    bucket = pmod(
        xxhash64("item_id", "text"), math.ceil(1.25 * total_bytes / block_bytes)
    )
    byte_offset = (
        F.sum(item_bytes).over(Window.partitionBy(bucket).orderBy("item_id", "text"))
        - item_bytes
    )
    bucketed_df = workspace.store(
        items_df.withColumns(
            {"group": bucket, "part": floor(byte_offset / block_bytes)}
        ),
        "items",
    )
    for bucket_id, part in bucketed_df.select("group", "part").distinct().collect() or [
        (0, 0)
    ]:
        block_df = bucketed_df.filter(
            (col("group") == bucket_id) & (col("part") == part)
        ).select("item_id", "text")
        yield block_df.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )


def _search(texts_df: DataFrame, block: pa.Table, ngram_size: int) -> DataFrame:
    broadcast_block = texts_df.sparkSession.sparkContext.broadcast(block)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = broadcast_block.value["item_id"].combine_chunks()
        items = _EncodedTexts.of(broadcast_block.value["text"].combine_chunks())
        for shard in rebatch_by_text_size(batches, SHARD_BYTES):
            match_columns = _ShardSearch(
                _EncodedTexts.of(shard["text"]), items, ngram_size
            ).findings(item_ids)
            yield pa.record_batch({"doc_id": shard["doc_id"], **match_columns})

    return texts_df.mapInArrow(search_shards, _MATCHES_SCHEMA)


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts dictionary-encoded into a single array of word IDs. Each text ends with a unique sentinel."""

    vocabulary: pa.Array
    symbols: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _EncodedTexts:
        words = WordSpans.of(texts, ALPHANUMERIC_TABLE)
        encoded = words.spellings().dictionary_encode()
        sentinels = len(encoded.dictionary) + np.arange(len(texts))
        symbols = np.insert(
            encoded.indices.to_numpy(), np.cumsum(words.counts), sentinels
        )
        sizes = words.counts + 1
        return cls(
            encoded.dictionary,
            symbols,
            words.counts,
            sizes_to_offsets(sizes)[:-1],
            sizes_to_run_ids(sizes),
        )

    def in_terms_of(self, other: _EncodedTexts) -> np.ndarray:
        """Re-encode the symbols with ``other``'s vocabulary. Sentinels and unknown words map to ``_NO_WORD``."""
        id_mapping = (
            pc.index_in(self.vocabulary, other.vocabulary)
            .fill_null(_NO_WORD)
            .to_numpy()
        )
        return np.append(id_mapping, np.full(len(self.counts), _NO_WORD))[self.symbols]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique."""
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks, prefix_length = symbols.astype(np.int64), 1
    while len(tied):
        starts = suffix_array[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + prefix_length, mode="clip")
        by_key = np.argsort(keys)
        suffix_array[tied], is_group_start = starts[by_key], run_start_mask(
            keys[by_key]
        )
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        prefix_length = 2 * prefix_length
    return suffix_array


class _ShardSearch:
    """Searches one shard's suffix array for every suffix in a block of benchmark items."""

    def __init__(
        self, shard: _EncodedTexts, items: _EncodedTexts, ngram_size: int
    ) -> None:
        self.shard, self.items = shard, items
        self.order = build_suffix_array(shard.symbols)
        self.widths = np.minimum(items.counts, ngram_size)[items.owners]

    def findings(self, item_ids: pa.Array) -> dict[str, pa.Array]:
        """Compute every column of ``_MATCHES_SCHEMA`` except ``doc_id``."""
        match_lengths, item_positions = np.zeros((2, len(self.order)), np.int64)
        pairs = np.zeros(0, np.int64)
        for length, suffixes, low, high in self._matches():
            hit_indices = np.flatnonzero(self.widths[suffixes] <= length)
            unique_indices = hit_indices[
                np.unique(low[hit_indices], return_index=True)[1]
            ]
            positions, range_indices = self._occurrences(
                low[unique_indices], high[unique_indices]
            )
            match_lengths[positions], item_positions[positions] = (
                length,
                suffixes[unique_indices][range_indices],
            )
            if (is_ngram := self.widths[suffixes] == length).any():
                pairs = reduce(
                    np.union1d,
                    self._pairs(suffixes[is_ngram], low[is_ngram], high[is_ngram]),
                    pairs,
                )

        num_docs = len(self.shard.counts)
        return {
            "n_words": pa.array(self.shard.counts),
            "hits": self._hits(match_lengths),
            "item_ids": to_list_array(
                item_ids.take(pairs & 0xFFFFFFFF),
                np.bincount(pairs >> 32, minlength=num_docs),
            ),
            "longest_match": self._longest(match_lengths, item_positions, item_ids),
        }

    def _matches(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, yield the item suffixes that match that many words and their suffix array ranges."""
        query = self.items.in_terms_of(self.shard)
        suffixes = np.flatnonzero(query != _NO_WORD)
        bucket_offsets = sizes_to_offsets(np.bincount(self.shard.symbols))
        low = bucket_offsets[query[suffixes]]
        high = bucket_offsets[query[suffixes] + 1]
        length = 1
        while len(suffixes):
            yield length, suffixes, low, high
            low = self._first_row_from(query[suffixes + length], length, low, high)
            high = self._first_row_from(query[suffixes + length] + 1, length, low, high)
            has_match = low < high
            suffixes = suffixes[has_match]
            low = low[has_match]
            high = high[has_match]
            length = length + 1

    def _first_row_from(
        self, symbols: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized binary search for each symbol's lower bound in its range, comparing words at ``depth``."""
        low, high, active = low.copy(), high.copy(), np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self.shard.symbols[self.order[middle] + depth] < symbols[active]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            active = active[low[active] < high[active]]
        return low

    def _occurrences(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand suffix array ranges into shard positions, and return the range index of each position too."""
        return self.order[concat_ranges(low, high - low)], sizes_to_run_ids(high - low)

    def _pairs(
        self, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield packed ``document << 32 | item`` pairs for every occurrence of the n-grams starting at ``suffixes``."""
        item_indices = self.items.owners[suffixes]
        _, unique_indices = np.unique(low << 32 | item_indices, return_index=True)
        for batch in batch_slices((high - low)[unique_indices], _PAIR_BATCH_SIZE):
            batch_indices = unique_indices[batch]
            positions, range_indices = self._occurrences(
                low[batch_indices], high[batch_indices]
            )
            yield self.shard.owners[positions] << 32 | item_indices[batch_indices][
                range_indices
            ]

    def _hits(self, match_lengths: np.ndarray) -> pa.Array:
        positions = np.flatnonzero(match_lengths)
        starts, ends = merge_spans(positions, positions + match_lengths[positions])
        doc_indices = self.shard.owners[starts]
        doc_offsets = self.shard.starts[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        return to_list_array(
            spans, np.bincount(doc_indices, minlength=len(self.shard.counts))
        )

    def _longest(
        self, match_lengths: np.ndarray, item_positions: np.ndarray, item_ids: pa.Array
    ) -> pa.Array:
        positions = (
            np.minimum.reduceat(
                -match_lengths << 32 | np.arange(len(match_lengths)), self.shard.starts
            )
            & 0xFFFFFFFF
        )
        has_match = match_lengths[positions] > 0
        positions, item_indices = (
            positions[has_match],
            self.items.owners[item_positions[positions[has_match]]],
        )
        columns = {
            "words": match_lengths[positions],
            "start": positions - self.shard.starts[has_match],
            "item_id": item_ids.take(item_indices),
            "item_start": item_positions[positions] - self.items.starts[item_indices],
        }
        return (
            pa.record_batch(columns)
            .to_struct_array()
            .take(pa.array(np.cumsum(has_match) - 1, mask=~has_match))
        )
