"""Split a batch of texts into words and hash them, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm.arrays import (
    ODD_MULTIPLIER,
    from_binary_array,
    sizes_to_offsets,
    batch_slices,
    mix64,
)

BATCH_BYTES = 1 << 20
SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SHORT_WORD_BYTES = 32


def alphabet(separators: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases ASCII letters and maps every separator to a space."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = SPACE
    return bytes(table)


# Words are delimited either by ASCII whitespace or by any non-alphanumeric ASCII character.
NON_SPACE_TABLE = alphabet(b" \t\n\v\f\r")
ALPHANUMERIC_TABLE = alphabet(code for code in range(128) if not chr(code).isalnum())


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_text_slices(batch["text"], target_bytes)
        )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def translate_texts(
    texts: pa.Array, table: bytes, gap: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each preceded by ``gap`` spaces, and translate the bytes with ``table``.

    Returns the bytes and the size of each text including its gap. The array is padded with eight trailing
    spaces so that an 8-byte read is safe at any text offset. Null texts are treated as empty.
    """
    empty, spaces = (pa.scalar(value, pa.large_binary()) for value in (b"", b" " * gap))
    data, sizes = from_binary_array(
        pc.binary_join_element_wise(
            empty, texts.cast(empty.type).fill_null(b""), spaces
        )
    )
    return np.frombuffer(b"".join((data, b" " * 8)).translate(table), np.uint8), sizes


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of contiguous bytes whose element ``i`` is the integer starting at byte ``i``."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts, in order, as byte spans of ``data``. Text ``i`` has ``counts[i]`` words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = NON_SPACE_TABLE) -> WordSpans:
        data, sizes = translate_texts(texts, table)
        in_word = data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data,
            starts,
            ends,
            np.diff(np.searchsorted(starts, sizes_to_offsets(sizes))),
        )

    def spellings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the bytes of the words at ``indices``."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(offsets) - 1, 2)[indices])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        uint64_view = sliding_int_view(self.data, "<u8")
        lengths = self.ends - self.starts
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        hashes = mix64(first_chunk ^ (lengths.view(np.uint64) * ODD_MULTIPLIER))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = uint64_view[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
            for i in pending
        ]
        return hashes
