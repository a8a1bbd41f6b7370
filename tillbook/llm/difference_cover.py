"""Fixed-depth blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space by
blockwise suffix sorting", 2007).

Suffixes that start at cover positions are ranked up front. For any two positions, some shift smaller than the
period moves both onto the cover, so suffixes still tied after one period can be ordered by comparing two ranks.
The remaining suffixes are sorted one bucket at a time, so the full suffix array is never held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from tillbook.llm.arrays import run_start_mask, concat_ranges, find_runs, mix64
from tillbook.llm.words import sliding_int_view

# Every residue modulo the period is the difference of two elements of the cover.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)

BUCKET_SUFFIXES = 1 << 16

_ON_COVER = np.isin(np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER)
_SHIFTS = (_ON_COVER[:, None, :] & _ON_COVER[None, :, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))

SortKey = Callable[[np.ndarray], np.ndarray]


class SuffixSorter:
    """Sorts suffixes of ``text`` by their first ``depth`` bytes. ``depth`` must be at least 8."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._depth = depth
        # Ranks cover as many whole periods as fit within the depth after any shift.
        self._reach = max(depth - PERIOD + 1, 0) // PERIOD * PERIOD
        num_periods = len(text) // PERIOD + 2
        self._eights = sliding_int_view(
            np.pad(text, (0, (num_periods + 1) * PERIOD - len(text))), "<u8"
        )
        self._ranks = self._rank_sample(
            np.add.outer(np.arange(num_periods) * PERIOD, COVER).ravel()
        )

    def sorted_buckets(
        self, starts: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sorted suffixes by bucket, with a mask marking those that differ from their predecessor.

        Every suffix must be at least ``depth`` bytes long. Bucket boundaries are sampled from 8-byte prefixes.
        """
        prefixes = self._bytes_at(0)(starts)
        splitters = np.unique(
            np.sort(prefixes[:: max(bucket_suffixes // 64, 1)])[64::64]
        )
        bucket_ids = np.searchsorted(splitters, prefixes, "right")
        for bucket_id in range(len(splitters) + 1):
            yield self._sort_bucket(starts[bucket_ids == bucket_id])

    def _bytes_at(self, offset: int) -> SortKey:
        return lambda starts: self._eights[offset:][starts].byteswap()

    def _bytes_between(self, start: int, end: int) -> list[SortKey]:
        return [self._bytes_at(min(offset, end - 8)) for offset in range(start, end, 8)]

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by their first ``_reach`` bytes using prefix doubling."""
        ranks = np.zeros(len(sample), np.int64)
        if not self._reach:
            return ranks
        order = _PartialOrder(sample).refine(self._bytes_between(0, PERIOD))
        order.items, prefix_length = _sample_index(order.items), PERIOD
        ranks[order.items] = np.cumsum(order.opens)
        while prefix_length < self._reach:
            step = min(prefix_length, self._reach - prefix_length)
            order.refine([np.roll(ranks, -step // PERIOD * len(COVER)).take])
            ranks[order.items], prefix_length = (
                np.cumsum(order.opens),
                prefix_length + step,
            )
        return ranks

    def _sort_bucket(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first period of bytes, then resolve the remaining ties with a vectorized quicksort."""
        order = _PartialOrder(starts).refine(
            self._bytes_between(0, min(PERIOD, self._depth))
        )
        tied = order.tied(np.arange(len(starts)))
        while len(tied):
            suffixes = order.items[tied]
            group_starts = np.flatnonzero(order.opens[tied])
            sizes = np.diff(group_starts, append=len(tied))
            pivot_offsets = (mix64(suffixes[group_starts].view(np.uint64)) >> 1).view(
                np.int64
            ) % sizes
            signs = self._compare(
                suffixes, np.repeat(suffixes[group_starts + pivot_offsets], sizes)
            )
            tied = order.tied(tied[order.split(tied, signs) != 0])
        return order.items, order.opens

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes that share their first period by sample rank, then remaining bytes. Returns -1, 0 or 1."""
        shifts = _SHIFTS[left & (PERIOD - 1), right & (PERIOD - 1)]
        signs = np.sign(
            self._ranks[_sample_index(left + shifts)]
            - self._ranks[_sample_index(right + shifts)]
        )
        tied = np.flatnonzero((signs == 0) & (left != right))
        for key in self._bytes_between(max(self._reach, PERIOD), self._depth):
            left_keys = key(left[tied])
            right_keys = key(right[tied])
            differs = left_keys != right_keys
            signs[tied[differs]] = np.where(
                left_keys[differs] < right_keys[differs], -1, 1
            )
            tied = tied[~differs]
        return signs


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _COVER_INDEX[positions & (PERIOD - 1)]


class _PartialOrder:
    """Partially sorted items. ``opens`` marks the first item of each group of ties."""

    def __init__(self, items: np.ndarray) -> None:
        self.items = items.copy()
        self.opens = np.arange(len(items)) == 0

    def tied(self, indices: np.ndarray) -> np.ndarray:
        """Return the indices that belong to groups of two or more. ``indices`` must cover whole groups."""
        is_group_start = self.opens[indices]
        return indices[~(is_group_start & np.roll(is_group_start, -1))]

    def refine(self, keys: Iterable[SortKey]) -> _PartialOrder:
        indices = np.arange(len(self.items))
        for key in keys:
            indices = self.tied(indices)
            self.split(indices, key(self.items[indices]))
        return self

    def split(self, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sort and split the groups at ``indices`` by ``values``, and return the reordered values."""
        is_group_start = self.opens[indices]
        group_starts = np.flatnonzero(is_group_start)
        change_group_ids = (
            np.searchsorted(
                group_starts, np.flatnonzero(run_start_mask(values) & ~is_group_start)
            )
            - 1
        )
        groups_to_sort = change_group_ids[find_runs(change_group_ids)[0]]
        sizes = np.diff(group_starts, append=len(indices))[groups_to_sort]
        targets = concat_ranges(group_starts[groups_to_sort], sizes)
        # Two unstable sorts, by value and then by (group, position), are several times faster than a stable sort.
        by_value = np.argsort(values[targets])
        by_group = (
            np.sort(
                np.repeat(groups_to_sort, sizes)[by_value] << 32
                | np.arange(len(targets))
            )
            & 0xFFFFFFFF
        )
        sources = targets[by_value[by_group]]
        self.items[indices[targets]], values[targets] = (
            self.items[indices[sources]],
            values[sources],
        )
        self.opens[indices[targets]] |= run_start_mask(values[targets])
        return values
