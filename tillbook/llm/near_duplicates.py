"""Group near-duplicate documents using min-max hashing and LSH banding.

Each permutation of the shingles yields two signature values, its minimum and its maximum. Two sets match on
either value with probability equal to their Jaccard similarity, so a signature needs half the permutations
of plain MinHash and has slightly lower variance (Ji et al., "Min-max hash for Jaccard similarity", 2013).
Documents that match on an entire band of the signature share a bucket.

Candidate pairs are never materialized. Documents that share buckets are partitioned into small blocks. Each
task compares two blocks (a *tile*) on their full shingle sets and returns only a spanning forest of the
similarity graph. The first pass compares each block with one other block, which connects even a very large
near-duplicate cluster in linear time. The second pass compares documents that share a bucket but are not yet
connected, so no edge is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    pmod,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    ODD_MULTIPLIER,
    to_list_array,
    digests,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    mix64,
    sorted_unique_per_run,
)
from tillbook.llm.frames import (
    TempWorkspace,
    get_document_texts,
    prefilter_by_ids,
    materialize,
    with_group_totals,
    exclude_ids,
)
from tillbook.llm.similarity import Jaccard
from tillbook.llm.words import WordSpans, rebatch_by_text_size
from tillbook.operators.graphs import connected_components

PERMUTATIONS_PER_BAND = 3
DOCUMENTS_PER_BLOCK = 512

# A document with more shingles than this counts as multiple documents when sizing blocks.
_SHINGLES_PER_DOCUMENT = 1024
_COLUMN_BATCH_SIZE = 4096


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each input document ``(doc_id, text)``.

    Each document is represented as a set of shingles of ``shingle_words`` words, split on ASCII whitespace
    with A-Z lowercased; a shorter text is a single shingle. Documents with a Jaccard similarity of at least
    ``threshold`` are joined by an edge. ``component_id`` is the smallest id in the connected component, and
    that document is marked ``kept``. Every edge is verified on the full sets of 64-bit shingle hashes. The
    band count is chosen so that a pair exactly at the threshold is missed with probability at most
    ``false_negative_rate``; more similar pairs are missed far less often.

    A text that is null or has no words has no shingles and matches nothing. Texts are never truncated. Rows
    with a null ``doc_id`` are dropped, and duplicate ``doc_id`` rows resolve to the maximum text. Other
    columns are ignored, and empty input returns an empty result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    jaccard = Jaccard(threshold)
    texts = get_document_texts(docs)
    with TempWorkspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.store(
            _sketches(
                texts,
                shingle_words,
                required_band_count(threshold, false_negative_rate),
            ),
            "sketches",
        )
        canonical_id = when(col("n_shingles") > 0, col("original")).otherwise(
            col("doc_id")
        )
        exact_groups = with_group_totals(
            sketches, ["digest"], original=F.min("doc_id")
        ).withColumn("original", canonical_id)
        exact_groups = workspace.store(exact_groups.drop("digest"), "copies")

        canonical_docs = exact_groups.filter("doc_id = original AND n_shingles > 0")
        components = _ComponentFinder(
            workspace, shingle_words, jaccard, block_documents
        ).components(canonical_docs, texts)
        labeled_components = with_group_totals(
            components, ["component"], smallest=F.min("node")
        )
        grouped = exact_groups.join(
            labeled_components, col("original") == col("node"), "left"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("smallest", "original").alias("component_id"),
        )
        return materialize(
            grouped.withColumn("kept", col("doc_id") == col("component_id")),
            "near-duplicate-groups",
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one document per group found by ``near_duplicate_groups``, preserving all columns."""
    return exclude_ids(
        docs, near_duplicate_groups(docs, shingle_words, threshold).filter("NOT kept")
    )


def required_band_count(threshold: float, false_negative_rate: float) -> int:
    """Return the number of bands needed to miss a pair at ``threshold`` with at most ``false_negative_rate``."""
    band_match_prob = threshold ** (2 * PERMUTATIONS_PER_BAND)
    return (
        math.ceil(math.log(false_negative_rate) / math.log1p(-band_match_prob))
        if band_match_prob < 1
        else 1
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the shingle count per text."""
    words = WordSpans.of(texts)
    # Zero padding stops shingles from spanning two texts and completes the single shingle of a short text.
    starts = sizes_to_offsets(words.counts + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    shingles = padded[: starts[-1]].copy()
    for step in range(1, shingle_words):
        shingles *= ODD_MULTIPLIER
        shingles += padded[step : step + starts[-1]]
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    return sorted_unique_per_run(
        mix64(shingles[concat_ranges(starts[:-1], counts)]), counts
    )


def compute_min_max_signatures(
    shingles: np.ndarray, sizes: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return the minimum and maximum of each set under each permutation, with shape (permutations, 2, sets)."""
    signatures = np.zeros((num_permutations, 2, len(sizes)), np.uint32)
    non_empty = np.flatnonzero(sizes)
    starts = sizes_to_offsets(sizes)[non_empty]
    values = shingles.astype(np.uint32)
    seeds = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64))
        .view(np.uint32)
        .reshape(-1, 2)
    )
    permuted = np.empty_like(values)
    for signature, (mask, factor) in zip(signatures, seeds):
        np.bitwise_xor(values, mask, out=permuted)
        permuted *= factor | 1
        signature[:, non_empty] = np.minimum.reduceat(
            permuted, starts
        ), np.maximum.reduceat(permuted, starts)
    return signatures


def _sketches(texts: DataFrame, shingle_words: int, num_bands: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], shingle_words)
            signatures = compute_min_max_signatures(
                shingles, sizes, num_bands * PERMUTATIONS_PER_BAND
            ).astype(np.uint64)
            buckets = mix64(np.arange(num_bands, dtype=np.uint64))[:, None]
            for packed_min_max in (signatures[:, 0] << 32 | signatures[:, 1]).reshape(
                PERMUTATIONS_PER_BAND, num_bands, -1
            ):
                buckets = mix64(buckets ^ packed_min_max)
            bucket_lists = to_list_array(
                buckets.T.ravel().view(np.int64), np.full(len(sizes), num_bands)
            )
            columns = [batch["doc_id"], sizes, digests(shingles, sizes), bucket_lists]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "buckets"]
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


@dataclass(frozen=True)
class _ComponentFinder:
    """Finds connected components of similar documents that share LSH buckets.

    A document's ``hub`` is a low document id that it shares a bucket with. Partitioning by hub co-locates most
    of a bucket in a few blocks. This affects only the number of comparisons, not which edges are found.
    """

    work: TempWorkspace
    shingle_words: int
    jaccard: Jaccard
    block_documents: int

    def components(self, canonical_docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``(node, component)`` for every document with at least one edge."""
        weight = ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT).alias("weight")
        doc_buckets = canonical_docs.select(
            "doc_id", weight, explode("buckets").alias("bucket")
        )
        collisions = with_group_totals(
            doc_buckets, ["bucket"], hub=F.min("doc_id"), size=count("*")
        ).filter("size > 1")
        members = self.work.store(collisions.drop("size"), "members")

        documents = members.groupBy("doc_id", "weight").agg(F.min("hub").alias("hub"))
        blocks = self._in_blocks(documents, col("hub"))
        candidates = self.work.store(
            blocks.join(prefilter_by_ids(texts, members), "doc_id"), "candidates"
        )
        # A hub's blocks form a binary tree. Each block is compared with its parent in a tile keyed by the child.
        parts = array_distinct(array("part", 2 * col("part"), 2 * col("part") + 1))
        tiles = transform(
            F.filter(parts, lambda part: part < col("parts")),
            lambda part: xxhash64("hub", part),
        )
        components = connected_components(
            self._links(candidates.withColumn("tile", explode(tiles)))
        )

        unresolved = self.work.store(
            self._unsettled(members, candidates, components), "unsettled"
        )
        if unresolved.isEmpty():
            return components
        edges = self._links(
            self._remaining_tiles(unresolved, candidates.select("doc_id", "text"))
        )
        return connected_components(edges.union(components.select("node", "component")))

    def _in_blocks(self, documents: DataFrame, group_key: Column) -> DataFrame:
        """Hash-partition each group into ``parts`` blocks, adding each document's ``part`` and ``block`` id."""
        num_parts = ceil(F.sum("weight") / self.block_documents)
        with_part_counts = with_group_totals(
            documents.withColumn("group", group_key), ["group"], parts=num_parts
        )
        part = pmod(xxhash64("doc_id"), col("parts"))
        return with_part_counts.withColumns(
            {"part": part, "block": xxhash64("group", part)}
        )

    @staticmethod
    def _unsettled(
        members: DataFrame, candidates: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return the members of buckets that span both multiple components and multiple blocks."""
        assignments = candidates.join(
            components, col("doc_id") == col("node"), "left"
        ).select(
            "doc_id",
            "block",
            col("hub").alias("own_hub"),
            coalesce("component", "doc_id").alias("component"),
        )
        is_split = (F.min("component") != F.max("component")) & (
            F.min("block") != F.max("block")
        )
        assigned_members = members.drop("hub").join(assignments, "doc_id")
        flagged = with_group_totals(
            assigned_members, ["bucket"], divided=is_split, hub=F.min("own_hub")
        )
        return flagged.filter("divided").select(
            "bucket", "doc_id", "weight", "component", "hub"
        )

    def _remaining_tiles(self, unresolved: DataFrame, texts: DataFrame) -> DataFrame:
        """Build a tile for each pair of blocks that share a bucket, unless both belong to one component.

        A large component gets dedicated blocks so that it is never compared with itself again.
        """
        documents = unresolved.groupBy("doc_id", "weight", "component").agg(
            F.min("hub").alias("hub")
        )
        with_large_flag = with_group_totals(
            documents,
            ["hub", "component"],
            large=F.sum("weight") >= self.block_documents,
        )
        tagged = with_large_flag.withColumn(
            "whole_of", when(col("large"), col("component"))
        )
        blocks = self._in_blocks(tagged, xxhash64("hub", "whole_of")).select(
            "doc_id", "block", "whole_of"
        )
        blocks = self.work.store(blocks.join(texts, "doc_id"), "blocks")

        bucket_blocks = (
            unresolved.join(blocks, "doc_id")
            .select("bucket", "block", "whole_of")
            .distinct()
        )
        block_pairs = bucket_blocks.join(
            bucket_blocks.toDF("bucket", "other", "other_whole_of"), "bucket"
        )
        pairs_to_compare = block_pairs.filter(
            "block <= other AND (whole_of = other_whole_of) IS NOT TRUE"
        ).select("block", "other")
        tiles = pairs_to_compare.distinct().select(
            xxhash64("block", "other").alias("tile"),
            explode(array_distinct(array("block", "other"))).alias("block"),
        )
        return blocks.join(tiles, "block")

    def _links(self, tiled_docs: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` that preserve the connected components of each ``tile``'s similarity graph."""
        shingle_words = self.shingle_words
        jaccard = self.jaccard

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            shingles, sizes = compute_shingle_sets(
                tile["text"].combine_chunks(), shingle_words
            )
            adjacency = _pairwise_intersection_sizes(
                shingles, sizes
            ) >= jaccard.least_overlap(sizes[:, None], sizes)
            ids = tile["doc_id"].to_numpy()
            roots = ids[_label_components(adjacency)]
            return pa.table({"a": roots[roots != ids], "b": ids[roots != ids]})

        forests = (
            tiled_docs.select("tile", "doc_id", "text")
            .groupBy("tile")
            .applyInArrow(build_spanning_forest, "a long, b long")
        )
        return self.work.store(forests, "links")


def _pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every pair of sets as a product of incidence matrices."""
    _, columns, doc_frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies > 1
    shared_mask = is_shared[columns]
    rows = sizes_to_run_ids(sizes)[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[columns[shared_mask]]
    overlaps = np.zeros((len(sizes), len(sizes)))
    num_columns = is_shared.sum()
    for batch_start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        in_batch = (columns >= batch_start) & (
            columns < batch_start + _COLUMN_BATCH_SIZE
        )
        incidence = np.zeros(
            (len(sizes), min(_COLUMN_BATCH_SIZE, num_columns - batch_start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - batch_start] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels
