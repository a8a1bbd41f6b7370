"""Remove lines that are near-duplicates of an earlier line in the corpus, using an exact set-similarity join.

Identical token sets are deduplicated first. The remaining sets are sorted rarest token first and filtered
as described in ``set_join``. One earlier match is enough to remove a line, so the first pass verifies only
each line's best candidate, which keeps the cost linear for large clusters of near-duplicates. The second
pass compares the few unresolved lines with all their candidates, in groups of bounded size. The full set of
pairs is never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    run_start_mask,
    digests,
    from_binary_array,
    concat_ranges,
    find_runs,
    mix64,
    sorted_unique_per_run,
)
from tillbook.llm.frames import (
    TempWorkspace,
    deduplicate_by_id,
    prefilter_by_ids,
    get_shuffle_partitions,
    materialize,
    sum_over_partitions,
)
from tillbook.llm.set_join import (
    Pairs,
    PostingLists,
    Sketcher,
    posting_list_keys,
    posting_dtype,
    verify_groups,
)
from tillbook.llm.similarity import Jaccard
from tillbook.llm.words import WordSpans, rebatch_by_text_size

TOKEN_SLOTS = 1 << 20
MAX_LIST_POSTINGS = 4096

_POSTINGS_PER_BUCKET = 250_000
_LINES_PER_BUCKET = 10_000
_LINE_KEY = ["doc_id", "line"]
_MATCH_KEY = ["match_doc_id", "match_line"]
_CANDIDATES_SCHEMA = "doc_id long, line int, match_doc_id long, match_line int, distance long, has_more boolean"
_MEMBERS_SCHEMA = "group long, doc_id long, line int, asks boolean"
_REWRITTEN_SCHEMA = "text string, n_lines long, removed_lines array<int>"


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    token_slots: int = TOKEN_SLOTS,
    list_postings: int = MAX_LIST_POSTINGS,
) -> DataFrame:
    """Remove near-duplicate lines from each document and return ``(doc_id, text, n_lines, removed_lines)``.

    Texts are split on line feeds. Each line is treated as a set of words, split on ASCII whitespace with A-Z
    lowercased. A line is removed if its Jaccard similarity with any earlier line, removed or not, is at least
    ``threshold``. Lines are ordered by ``doc_id``, then by line number. ``n_lines`` counts the non-blank
    lines, and ``removed_lines`` holds zero-based indices into all lines, including blank ones.

    Tokens are counted in ``token_slots`` hashed counters, which bounds the broadcast size, and posting lists
    longer than ``list_postings`` are split. Both settings affect only performance, never the result.

    Blank lines are kept, so a null or empty text is unchanged. Lines and texts are never truncated. Rows
    with a null ``doc_id`` are dropped, and duplicate IDs keep the text that sorts last.
    Other columns are ignored, and an empty input returns an empty result.
    """
    return _rewrite_documents(
        docs, Jaccard(threshold), token_slots, list_postings
    ).select("doc_id", "rewritten.*")


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Apply ``dedup_lines`` to ``text``, keeping all columns. Drop documents that lose all their non-blank lines."""
    rewritten_df = _rewrite_documents(
        docs, Jaccard(threshold), TOKEN_SLOTS, MAX_LIST_POSTINGS
    ).select("row", "rewritten.*")
    all_lines_removed = (col("n_lines") > 0) & (size("removed_lines") == col("n_lines"))
    return (
        rewritten_df.filter(~all_lines_removed)
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _rewrite_documents(
    docs: DataFrame, jaccard: Jaccard, token_slots: int, list_postings: int
) -> DataFrame:
    """Return ``(doc_id, row, rewritten)``, pairing each input row with its deduplicated text."""
    rows_df = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    text = col("row.text").cast("string")
    with TempWorkspace(docs.sparkSession, "line-dedup") as workspace:
        similarity_join = _LineSimilarityJoin(
            rows_df.select("doc_id", text.alias("text")),
            workspace,
            jaccard,
            token_slots,
            list_postings,
        )
        kept_lines_df = materialize(
            similarity_join.surviving_lines()
            .groupBy("doc_id")
            .agg(collect_list("line").alias("kept")),
            "kept-lines",
        )
    # Mark the UDF nondeterministic so that Catalyst does not evaluate it again for a filter on its result.
    rewrite_udf = arrow_udf(_keep_lines, _REWRITTEN_SCHEMA).asNondeterministic()
    return rows_df.join(kept_lines_df, "doc_id", "left").select(
        "doc_id", "row", rewrite_udf(text, "kept").alias("rewritten")
    )


def _keep_lines(texts: pa.Array, kept_lines: pa.Array) -> pa.Array:
    results = []
    for text, kept_indices in zip(
        texts.cast(pa.large_binary()).to_pylist(), kept_lines.to_pylist()
    ):
        lines, kept_indices = (text or b"").split(b"\n"), set(kept_indices or ())
        removed_indices = {
            i for i, line in enumerate(lines) if i not in kept_indices and line.strip()
        }
        if removed_indices:
            text = b"\n".join(
                [line for i, line in enumerate(lines) if i not in removed_indices]
            )
        results.append(
            (text, len(kept_indices) + len(removed_indices), sorted(removed_indices))
        )
    fields = {
        "text": texts.type,
        "n_lines": pa.int64(),
        "removed_lines": pa.list_(pa.int32()),
    }
    return pa.array(results, pa.struct(fields))


@dataclass(frozen=True)
class _LineSimilarityJoin:
    """Similarity self-join that matches each line of ``texts`` against all earlier lines."""

    texts: DataFrame
    work: TempWorkspace
    jaccard: Jaccard
    token_slots: int
    list_postings: int

    def surviving_lines(self) -> DataFrame:
        """Return ``(doc_id, line)`` for the non-blank lines that match no earlier line."""
        first_occurrence = F.min(struct(*_LINE_KEY, "size", "prefix", "bitmap")).alias(
            "first"
        )
        lines_df = self.work.store(
            self._sketches().groupBy("digest").agg(first_occurrence).select("first.*"),
            "lines",
        )
        posting_counts = self._loads(lines_df)

        nearest_df = self.work.store(
            self._nearest_candidates(lines_df, posting_counts), "nearest"
        )
        pairs_df = nearest_df.dropna(subset=_MATCH_KEY).withColumn(
            "group", xxhash64(*_LINE_KEY)
        )
        probes_df = pairs_df.select("group", *_LINE_KEY, lit(True).alias("asks"))
        matched_df = self._verified(
            probes_df.union(pairs_df.select("group", *_MATCH_KEY, lit(False)))
        )
        unresolved_df = self.work.store(
            nearest_df.filter("has_more")
            .join(matched_df, _LINE_KEY, "left_anti")
            .select(_LINE_KEY),
            "doubts",
        )
        if not unresolved_df.isEmpty():
            unresolved_lines_df = self.work.store(
                lines_df.join(unresolved_df, _LINE_KEY, "left_semi"), "askers"
            )
            candidates_df = self.work.store(
                self._all_candidates(unresolved_lines_df, lines_df, posting_counts),
                "candidates",
            )
            matched_df = matched_df.union(self._verified(candidates_df))
        return lines_df.select(_LINE_KEY).join(matched_df, _LINE_KEY, "left_anti")

    def _rarity(self) -> np.ndarray:
        """Return the log-scaled corpus frequency of each token slot as one byte. Lower values are rarer."""
        num_slots = self.token_slots

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros(num_slots, np.int64)
            for batch in rebatch_by_text_size(batches):
                np.add.at(
                    counts,
                    _hashes_to_slots(WordSpans.of(batch["text"]).hashes(), num_slots),
                    1,
                )
            return counts

        return (
            5
            * np.log2(
                1
                + sum_over_partitions(
                    self.texts.select("text"), count_tokens, (num_slots,)
                )
            )
        ).astype(np.uint8)

    def _sketches(self) -> DataFrame:
        """Return one sketch per non-blank line. A token's top byte holds its log frequency, so rare tokens sort first."""
        log_freq_bc = self.texts.sparkSession.sparkContext.broadcast(self._rarity())
        sketcher = Sketcher(self.jaccard)

        def sketch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                lines = pc.split_pattern(batch["text"], "\n")
                words = WordSpans.of(lines.flatten())
                tokens = words.hashes()
                tokens.view(np.uint8)[7::8] = log_freq_bc.value[
                    _hashes_to_slots(tokens, len(log_freq_bc.value))
                ]
                non_blank_idx = np.flatnonzero(words.counts)
                tokens, sizes = sorted_unique_per_run(
                    tokens, words.counts[non_blank_idx]
                )
                key_columns = {
                    "doc_id": batch["doc_id"].take(
                        lines.value_parent_indices().take(non_blank_idx)
                    ),
                    "line": concat_ranges(
                        0, lines.value_lengths().fill_null(0).to_numpy()
                    )[non_blank_idx].astype(np.int32),
                }
                set_columns = {
                    "size": sizes.astype(np.int32),
                    "digest": digests(tokens, sizes),
                }
                yield pa.record_batch(
                    {**key_columns, **set_columns, **sketcher.sketch(tokens, sizes)}
                )

        schema = "doc_id long, line int, size int, digest binary, prefix binary, bitmap binary"
        return self.texts.mapInArrow(sketch_partition, schema)

    def _loads(self, lines_df: DataFrame) -> np.ndarray:
        """Count the postings of the given lines in each token slot."""
        num_slots = self.token_slots

        def count_postings(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros(num_slots, np.int64)
            for batch in batches:
                np.add.at(
                    counts,
                    _hashes_to_slots(
                        from_binary_array(batch["prefix"], "<u4")[0], num_slots
                    ),
                    1,
                )
            return counts

        return sum_over_partitions(
            lines_df.select("prefix"), count_postings, (num_slots,)
        )

    def _parts(self, posting_counts: np.ndarray) -> np.ndarray:
        """Return the number of splits for each slot's posting lists, or 0 for an empty slot.

        The median count is subtracted because a typical slot holds many short lists, which need no splitting.
        """
        return np.maximum(
            np.ceil((posting_counts - np.median(posting_counts)) / self.list_postings),
            posting_counts > 0,
        ).astype(np.uint32)

    def _nearest_candidates(
        self, lines_df: DataFrame, posting_counts: np.ndarray
    ) -> DataFrame:
        """Return each line's best earlier candidate, if any. ``has_more`` flags lines that may have other candidates."""
        splits_bc = lines_df.sparkSession.sparkContext.broadcast(
            self._parts(posting_counts)
        )

        def assign_tiles(postings: np.ndarray) -> np.ndarray:
            num_splits = splits_bc.value[
                _hashes_to_slots(postings["token"], len(splits_bc.value))
            ]
            split_idx = np.flatnonzero(num_splits > 1)
            postings["tile"][split_idx] = 1 + _assign_list_parts(
                postings.take(split_idx), num_splits[split_idx]
            )
            return postings

        def find_candidates(posting_lists: PostingLists) -> Iterator[pa.RecordBatch]:
            pairs, has_more = posting_lists.nearest_pairs()
            yield _build_candidate_batch(
                posting_lists.postings, pairs, has_more[pairs[0]]
            )
            # A line in a split posting list has not been compared with the lines in the other splits.
            split_idx = np.flatnonzero(posting_lists.postings["tile"])
            yield _build_candidate_batch(
                posting_lists.postings,
                (split_idx, split_idx, split_idx),
                np.ones(len(split_idx), bool),
            )

        candidates_df = self._search(
            lines_df.withColumn("asks", lit(True)),
            posting_counts.sum(),
            assign_tiles,
            find_candidates,
            _CANDIDATES_SCHEMA,
        )
        candidate = when(
            col("match_doc_id").isNotNull(), struct("distance", *_MATCH_KEY)
        )
        has_more = bool_or("has_more") | (F.min(candidate) != F.max(candidate))
        best_df = candidates_df.groupBy(_LINE_KEY).agg(
            F.min(candidate).alias("best"), has_more.alias("has_more")
        )
        return best_df.select(*_LINE_KEY, "best.*", "has_more")

    def _all_candidates(
        self, probes_df: DataFrame, lines_df: DataFrame, posting_counts: np.ndarray
    ) -> DataFrame:
        """Return candidate groups that co-locate each probe line with every earlier line that may match it.

        A group holds the lines that pass the filters in one tile: one split of a token's probes crossed with
        one split of its indexed lines.
        """
        probe_splits = self._parts(self._loads(probes_df))
        line_splits = self._parts(posting_counts)
        splits_bc = lines_df.sparkSession.sparkContext.broadcast(
            np.column_stack((probe_splits, line_splits))
        )

        def assign_tiles(postings: np.ndarray) -> np.ndarray:
            grid_rows, grid_cols = splits_bc.value.take(
                _hashes_to_slots(postings["token"], len(splits_bc.value)), axis=0
            ).T
            num_replicas = np.where(postings["asks"], grid_cols, grid_rows).astype(
                np.int64
            )
            postings, grid_rows, grid_cols = (
                np.repeat(values, num_replicas)
                for values in (postings, grid_rows, grid_cols)
            )
            is_probe = postings["asks"]
            replica_id = concat_ranges(0, num_replicas)
            split_id = _assign_list_parts(
                postings, np.where(is_probe, grid_rows, grid_cols)
            )
            postings["tile"] = np.where(
                is_probe,
                split_id * grid_cols + replica_id,
                replica_id * grid_cols + split_id,
            )
            return postings

        def find_candidates(posting_lists: PostingLists) -> Iterator[pa.RecordBatch]:
            is_paired = np.zeros(len(posting_lists.postings), bool)
            for later, earlier, _ in posting_lists.all_pairs(
                posting_lists.postings["asks"]
            ):
                is_paired[later] = is_paired[earlier] = True
            members = {
                name: posting_lists.postings[name][is_paired]
                for name in (*_LINE_KEY, "asks")
            }
            yield pa.record_batch(
                {
                    "group": posting_list_keys(posting_lists.postings)[is_paired],
                    **members,
                }
            )

        combined_df = probes_df.withColumn("asks", lit(True)).unionByName(
            lines_df.withColumn("asks", lit(False))
        )
        return self._search(
            combined_df,
            2 * posting_counts @ probe_splits,
            assign_tiles,
            find_candidates,
            _MEMBERS_SCHEMA,
        )

    def _search(
        self,
        lines_df: DataFrame,
        expected_postings: float,
        assign_tiles: Callable[[np.ndarray], np.ndarray],
        find_candidates: Callable[[PostingLists], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Tile the postings with ``assign_tiles``, shuffle them into buckets and run ``find_candidates`` on each.

        Postings are shuffled as packed byte planes, which compress much better than one row per posting.
        """
        jaccard = self.jaccard
        sketcher = Sketcher(self.jaccard)
        num_buckets = max(
            4 * get_shuffle_partitions(lines_df.sparkSession),
            math.ceil(expected_postings / _POSTINGS_PER_BUCKET),
        )

        def pack_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tier, postings in (
                tier_postings
                for batch in batches
                for tier_postings in sketcher.postings(batch)
            ):
                postings = assign_tiles(postings)
                bucket_ids = _hashes_to_slots(posting_list_keys(postings), num_buckets)
                order = np.argsort(bucket_ids)
                byte_planes = (
                    postings.take(order).view(np.uint8).reshape(-1, postings.itemsize).T
                )
                starts, sizes = find_runs(bucket_ids[order])
                payloads = [
                    byte_planes[:, start:end].tobytes()
                    for start, end in zip(starts, starts + sizes)
                ]
                columns = [
                    bucket_ids[order[starts]],
                    np.full(len(starts), tier),
                    pa.array(payloads, pa.binary()),
                ]
                yield pa.record_batch(columns, ["bucket", "tier", "postings"])

        def search_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bucket = pa.Table.from_batches(batches)
            for tier in bucket["tier"].unique().to_pylist():
                dtype, payloads = (
                    posting_dtype(tier),
                    bucket["postings"]
                    .filter(pc.equal(bucket["tier"], tier))
                    .to_pylist(),
                )
                byte_planes = np.hstack(
                    [
                        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
                        for payload in payloads
                    ]
                )
                yield from find_candidates(
                    PostingLists(byte_planes.T.ravel().view(dtype), jaccard)
                )

        packed_df = lines_df.mapInArrow(
            pack_postings, "bucket long, tier long, postings binary"
        )
        return packed_df.groupBy("bucket").applyInArrow(search_bucket, schema)

    def _verified(self, members_df: DataFrame) -> DataFrame:
        """Return ``(doc_id, line)`` for probe lines whose full token set matches an earlier line in their group."""
        jaccard = self.jaccard
        num_buckets = max(
            4 * get_shuffle_partitions(members_df.sparkSession),
            math.ceil(members_df.count() / _LINES_PER_BUCKET),
        )

        def verify_bucket(bucket: pa.Table) -> pa.Table:
            # A line can appear twice in a group. Deduplicate to avoid a self-match, keeping the probe row.
            bucket = bucket.sort_by(
                [
                    *[(name, "ascending") for name in ("group", *_LINE_KEY)],
                    ("asks", "descending"),
                ]
            )
            bucket = bucket.filter(
                run_start_mask(
                    *[bucket[name].to_numpy() for name in ("group", *_LINE_KEY)]
                )
            )
            words = WordSpans.of(bucket["words"].combine_chunks())
            token_sets = sorted_unique_per_run(words.hashes(), words.counts)
            is_matched = verify_groups(
                bucket["group"].to_numpy(),
                bucket["asks"].to_numpy(),
                *token_sets,
                jaccard,
            )
            return bucket.select(_LINE_KEY).filter(is_matched)

        with_text_df = members_df.join(
            self._contents(members_df), _LINE_KEY
        ).withColumn("bucket", pmod("group", lit(num_buckets)))
        return self.work.store(
            with_text_df.groupBy("bucket").applyInArrow(
                verify_bucket, "doc_id long, line int"
            ),
            "matched",
        )

    def _contents(self, line_keys_df: DataFrame) -> DataFrame:
        """Look up the text of each requested line and return ``(doc_id, line, words)``."""

        def extract_line(line_number: Column) -> Column:
            return struct(
                line_number.alias("line"), col("lines")[line_number].alias("words")
            )

        line_numbers_df = line_keys_df.groupBy("doc_id").agg(
            collect_set("line").alias("numbers")
        )
        docs_df = prefilter_by_ids(self.texts, line_keys_df).join(
            line_numbers_df, "doc_id"
        )
        # Explode a single-element array so that Catalyst does not split the text again for each requested line.
        split_df = docs_df.withColumn("lines", explode(array(split("text", "\n"))))
        return self.work.store(
            split_df.select("doc_id", inline(transform("numbers", extract_line))),
            "contents",
        )


def _hashes_to_slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    """Map the low 32 bits of each hash to a slot in ``[0, num_slots)``."""
    return hashes.astype(np.uint32).astype(np.int64) * num_slots >> 32


def _assign_list_parts(postings: np.ndarray, num_splits: np.ndarray) -> np.ndarray:
    """Assign each posting to a split of its posting list by hashing its line key and token."""
    line_hashes = mix64(postings["doc_id"].astype(np.uint64)) + postings["line"].astype(
        np.uint64
    )
    return (mix64(line_hashes ^ postings["token"]) % num_splits).astype(np.int64)


def _build_candidate_batch(
    postings: np.ndarray, pairs: Pairs, has_more: np.ndarray
) -> pa.RecordBatch:
    """Build a ``_CANDIDATES_SCHEMA`` batch. A posting paired with itself marks a line with no candidate."""
    later, earlier, distance = pairs
    line_columns = [postings[name][later] for name in _LINE_KEY]
    match_columns = [
        pa.array(postings[name][earlier], mask=later == earlier) for name in _LINE_KEY
    ]
    return pa.record_batch(
        [*line_columns, *match_columns, distance, has_more],
        [*_LINE_KEY, *_MATCH_KEY, "distance", "has_more"],
    )
