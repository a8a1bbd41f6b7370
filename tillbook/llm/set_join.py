"""Candidate filters for an exact set-similarity self-join (Xiao et al., "Efficient similarity joins for
near-duplicate detection", 2008), applied to lines of text.

Under a global token order, similar sets share at least one prefix token. Each line is therefore indexed
by its prefix tokens only, and each posting list is pruned with the length and positional filters.
A posting also carries a parity bitmap of its set. The Hamming distance between two bitmaps is a lower bound
on the size of the sets' symmetric difference, which prunes nearly all false positives without shuffling the
sets (Sandes, Teodoro and Melo, "Bitmap filter", 2020). None of the filters produces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    to_binary_array,
    from_binary_array,
    sizes_to_offsets,
    sizes_to_run_ids,
    batch_slices,
    concat_ranges,
    find_runs,
    mix64,
)
from tillbook.llm.similarity import Jaccard

_PAIR_BATCH_SIZE = 1 << 17
_LONG_LIST_THRESHOLD = 256
_TIER_BITS = 64 << np.arange(26)

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def posting_dtype(tier: int) -> np.dtype:
    """Return the structured dtype of a posting, the index entry for one line and one token.

    Lines are compared only within the same ``tile`` of a token's posting list, and only if one of them is a
    query (``asks`` is set).
    """
    return np.dtype(
        [
            ("bitmap", "<u8", (1 << tier,)),
            ("doc_id", "<i8"),
            ("line", "<i4"),
            ("token", "<u4"),
            ("tile", "<u4"),
            ("size", "<i4"),
            ("position", "<i4"),
            ("asks", "?"),
        ],
        align=True,
    )


def posting_list_keys(postings: np.ndarray) -> np.ndarray:
    """Hash each posting's token and tile into a well-distributed 64-bit key."""
    return mix64(postings["tile"].astype(np.uint64) << 32 | postings["token"]).view(
        np.int64
    )


class Sketcher:
    """Computes set sketches (prefix and bitmap) and builds postings from them.

    Larger sets need wider bitmaps. A set in tier ``k`` has a bitmap of ``2 ** k`` 64-bit words. A pair is
    compared in the tier of its smaller set, with the other bitmap XOR-folded to that width.
    """

    def __init__(self, jaccard: Jaccard) -> None:
        self.jaccard = jaccard
        # Unrelated bitmaps differ in half their bits. Similar sets must stay five standard deviations below that.
        max_distances = _TIER_BITS / 2 - 2.5 * np.sqrt(_TIER_BITS)
        self._largest_sizes = (
            max_distances * jaccard.part / max(jaccard.whole - jaccard.part, 1)
        ).astype(np.int64)

    def _tiers(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._largest_sizes, sizes)

    def sketch(self, tokens: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
        """Compute the ``prefix`` and ``bitmap`` of each non-empty, ordered set of 64-bit tokens."""
        prefix_lengths = sizes - self.jaccard.smallest_partner(sizes) + 1
        prefixes = tokens[
            concat_ranges(sizes_to_offsets(sizes)[:-1], prefix_lengths)
        ].astype("<u4")
        widths = _TIER_BITS[self._tiers(sizes)]
        bit_offsets = sizes_to_offsets(widths)
        bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
            tokens.view(np.int64) & np.repeat(widths - 1, sizes)
        )
        bitmaps = np.packbits(
            np.bincount(bit_indices, minlength=bit_offsets[-1]).astype(np.uint8) & 1
        )
        return {
            "prefix": to_binary_array(prefixes, prefix_lengths),
            "bitmap": to_binary_array(bitmaps, widths // 8),
        }

    def postings(self, lines: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(tier, postings)`` for sketched lines ``(doc_id, line, size, prefix, bitmap, asks)``."""
        sizes = lines["size"].to_numpy().astype(np.int64)
        prefixes, prefix_lengths = from_binary_array(lines["prefix"], "<u4")
        bitmaps, widths = from_binary_array(lines["bitmap"], "<u8")
        min_tiers = self._tiers(self.jaccard.smallest_partner(sizes))
        max_tiers = self._tiers(sizes)
        for tier in range(max_tiers.max(initial=-1) + 1):
            rows = np.flatnonzero((min_tiers <= tier) & (tier <= max_tiers))
            templates = np.zeros(len(rows), posting_dtype(tier))
            for name in ("doc_id", "line", "size", "asks"):
                templates[name] = lines[name].to_numpy(zero_copy_only=False)[rows]
            bitmap_chunks = bitmaps[
                concat_ranges(sizes_to_offsets(widths)[rows], widths[rows])
            ].reshape(-1, 1 << tier)
            templates["bitmap"] = np.bitwise_xor.reduceat(
                bitmap_chunks, sizes_to_offsets(widths[rows] >> tier)[:-1]
            )
            postings = np.repeat(templates, prefix_lengths[rows])
            postings["position"] = concat_ranges(0, prefix_lengths[rows])
            postings["token"] = prefixes[
                concat_ranges(
                    sizes_to_offsets(prefix_lengths)[rows], prefix_lengths[rows]
                )
            ]
            yield tier, postings


class PostingLists:
    """Complete posting lists for one tier, each sorted by set size.

    Candidate pairs are returned as ``(later, earlier, distance)``: the indices of the later and the earlier
    posting in corpus order, and the Hamming distance between their bitmaps.
    """

    def __init__(self, postings: np.ndarray, jaccard: Jaccard) -> None:
        list_ids = (
            pa.array(posting_list_keys(postings)).dictionary_encode().indices.to_numpy()
        )
        keys = list_ids.astype(np.int64) << 32 | postings["size"]
        order = np.argsort(keys)
        self.postings = postings.take(order)
        self._keys = keys[order]
        self._jaccard = jaccard
        self._sizes = self.postings["size"].astype(np.int64)
        self._remaining = self._sizes - self.postings["position"]
        self._bitmaps = np.ascontiguousarray(self.postings["bitmap"].T)

    def all_pairs(self, is_query: np.ndarray) -> Iterator[Pairs]:
        """Yield every pair that passes the filters and whose later posting is a query."""
        # The smaller set of a pair has a shared token within an even shorter prefix, so only that is indexed.
        is_indexed = self._remaining >= self._jaccard.least_overlap(
            self._sizes, self._sizes
        )
        for probe_mask, index_mask in (
            (is_query, is_indexed),
            (~is_query, is_indexed & is_query),
        ):
            for later, earlier, distance in self._probe(
                np.flatnonzero(probe_mask), np.flatnonzero(index_mask)
            ):
                query_mask = is_query[later]
                yield later[query_mask], earlier[query_mask], distance[query_mask]

    def nearest_pairs(self) -> tuple[Pairs, np.ndarray]:
        """Return the closest candidate pair found for each posting, and a mask of postings that may have more.

        A long posting list is likely a cluster of near-duplicates. Its postings are first compared with a few
        of its earliest lines and stop early if they find a candidate, which keeps the work on such a list linear.
        """
        no_match = np.iinfo(np.int64).max
        best = np.full(len(self._keys), no_match)
        candidate_counts = np.zeros(len(self._keys), np.int64)
        later, earlier, distance = self._early_pairs()
        np.minimum.at(best, later, distance << 32 | earlier)
        stopped_early = best != no_match
        for later, earlier, distance in self.all_pairs(~stopped_early):
            np.minimum.at(best, later, distance << 32 | earlier)
            np.add.at(candidate_counts, later, 1)
        later = np.flatnonzero(best != no_match)
        return (later, best[later] & 0xFFFFFFFF, best[later] >> 32), stopped_early | (
            candidate_counts > 1
        )

    def _early_pairs(self) -> Pairs:
        """Pair each posting in a long list with the list's 1st, 2nd, 4th, 8th ... line in corpus order."""
        starts, sizes = find_runs(self._keys >> 32)
        starts = starts[sizes > _LONG_LIST_THRESHOLD]
        sizes = sizes[sizes > _LONG_LIST_THRESHOLD]
        members = concat_ranges(starts, sizes)
        ranks = concat_ranges(0, sizes)
        doc_ids = self.postings["doc_id"][members]
        lines = self.postings["line"][members]
        members = members[np.lexsort((lines, doc_ids, sizes_to_run_ids(sizes)))]
        pivot_counts = np.frexp(ranks)[1]
        pivots = (
            np.repeat(np.arange(len(members)) - ranks, pivot_counts)
            + (1 << concat_ranges(0, pivot_counts))
            - 1
        )
        return self._filtered(np.repeat(members, pivot_counts), members[pivots])

    def _probe(self, probes: np.ndarray, index: np.ndarray) -> Iterator[Pairs]:
        """Pair each probe with the preceding indexed postings that pass the length and positional filters."""
        sizes = self._sizes[probes]
        index_keys = self._keys[index]
        base_keys = self._keys[probes] - sizes
        max_sizes = np.clip(
            self._jaccard.largest_partner(sizes, self._remaining[probes]), 0, sizes
        )
        low = np.searchsorted(
            index_keys, base_keys + self._jaccard.smallest_partner(sizes)
        )
        high = np.minimum(
            np.searchsorted(index_keys, base_keys + max_sizes, "right"),
            np.searchsorted(index, probes),
        )
        counts = np.maximum(high - low, 0)
        for batch in batch_slices(counts, _PAIR_BATCH_SIZE):
            yield self._filtered(
                np.repeat(probes[batch], counts[batch]),
                index[concat_ranges(low[batch], counts[batch])],
            )

    def _filtered(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        distance = np.zeros(len(left), np.int64)
        for words in self._bitmaps:
            distance += np.bitwise_count(words[left] ^ words[right])
        numer = self._jaccard.part
        denom = self._jaccard.whole
        candidates = np.flatnonzero(
            distance * (denom + numer)
            <= (self._sizes[left] + self._sizes[right]) * (denom - numer)
        )
        left = left[candidates]
        right = right[candidates]
        distance = distance[candidates]

        min_overlap = self._jaccard.least_overlap(self._sizes[left], self._sizes[right])
        is_feasible = (
            np.minimum(self._remaining[left], self._remaining[right]) >= min_overlap
        )
        left_later = is_feasible & self._follows(left, right)
        right_later = is_feasible & self._follows(right, left)
        return (
            np.concatenate((left[left_later], right[right_later])),
            np.concatenate((right[left_later], left[right_later])),
            np.concatenate((distance[left_later], distance[right_later])),
        )

    def _follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        doc_ids = self.postings["doc_id"]
        lines = self.postings["line"]
        return np.where(
            doc_ids[left] == doc_ids[right],
            lines[left] > lines[right],
            doc_ids[left] > doc_ids[right],
        )


def verify_groups(
    group_ids: np.ndarray,
    is_query: np.ndarray,
    tokens: np.ndarray,
    sizes: np.ndarray,
    jaccard: Jaccard,
) -> np.ndarray:
    """Return a mask of the query sets that are similar to an earlier set in the same run of ``group_ids``.

    Each round checks twice as many candidates per set, and a set is skipped once it has a match.
    """
    keys = np.sort(
        sizes_to_run_ids(sizes) << 32
        | pa.array(tokens).dictionary_encode().indices.to_numpy()
    )
    offsets = sizes_to_offsets(sizes)
    num_candidates = concat_ranges(0, find_runs(group_ids)[1])
    matched = np.zeros(len(sizes), bool)
    num_checked = 0
    while len(
        rows := np.flatnonzero(is_query & ~matched & (num_candidates > num_checked))
    ):
        counts = np.minimum(num_candidates[rows] - num_checked, num_checked + 1)
        for batch in batch_slices(counts * sizes[rows], _PAIR_BATCH_SIZE):
            later = np.repeat(rows[batch], counts[batch])
            earlier = concat_ranges(
                rows[batch] - num_candidates[rows[batch]] + num_checked, counts[batch]
            )
            lookup_keys = keys[concat_ranges(offsets[later], sizes[later])] + np.repeat(
                (earlier - later) << 32, sizes[later]
            )
            found = (
                keys.take(np.searchsorted(keys, lookup_keys), mode="clip")
                == lookup_keys
            )
            overlap = np.add.reduceat(
                found, sizes_to_offsets(sizes[later])[:-1], dtype=np.int64
            )
            matched[
                later[overlap >= jaccard.least_overlap(sizes[later], sizes[earlier])]
            ] = True
        num_checked = 2 * num_checked + 1
    return matched
