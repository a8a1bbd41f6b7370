"""Encode batches of texts as token IDs using a ``tokenizers`` definition file."""

from __future__ import annotations

import os
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.arrays import sizes_to_offsets, concat_ranges
from tillbook.llm.words import WordSpans

_KEEP_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_CACHE_SLOTS = 1 << 21
_IDS_PER_SLOT = 8
_TEXTS_AT_ONCE = 4096
_PROBE = "It's  a\ttest:\r\n\n 12 345 café ́x ΟΔΟΣ ( 中文 ) ... 's\v\fEnd. "


class Encoder:
    """Produces the same token IDs as ``Tokenizer.encode`` without special tokens, truncation or padding.

    A tokenizer that discards whitespace encodes each word independently. If a probe string confirms this,
    words are looked up by 64-bit hash in a fixed-size cache, and only cache misses are encoded.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._encode_each([_PROBE])[0], self._encode_each(_PROBE.split())[0]
        )
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._cached_words = np.zeros(_CACHE_SLOTS, np.uint64)
        self._cached_sizes = np.zeros(_CACHE_SLOTS, np.uint8)
        self._cached_ids = np.zeros(_CACHE_SLOTS * _IDS_PER_SLOT, id_dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each text. Null texts have no tokens."""
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        words = WordSpans.of(texts, _KEEP_CASE)
        encoded_hashes = pa.array(words.hashes()).dictionary_encode()
        codes = encoded_hashes.indices.to_numpy()
        word_indices = np.empty(len(encoded_hashes.dictionary), np.int64)
        word_indices[codes] = np.arange(len(codes))
        ids, starts, sizes = self._encode_words(
            encoded_hashes.dictionary.to_numpy(), words, word_indices
        )
        word_sizes = sizes[codes]
        return ids[concat_ranges(starts[codes], word_sizes)], np.diff(
            sizes_to_offsets(word_sizes)[sizes_to_offsets(words.counts)]
        )

    def _encode_words(
        self, hashes: np.ndarray, words: WordSpans, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, plus the start offset and token count of each distinct word."""
        slots = (hashes % _CACHE_SLOTS).astype(np.int64)
        is_cached = self._cached_words[slots] == hashes
        misses = np.flatnonzero(~is_cached)
        new_ids, new_sizes = self._encode_each(
            words.spellings(word_indices[misses]).cast(pa.large_string()).to_pylist()
        )

        sizes = self._cached_sizes[slots].astype(np.int64)
        sizes[misses] = new_sizes
        starts = sizes_to_offsets(sizes)[:-1]
        ids = np.empty(sizes.sum(), np.uint32)
        cache_indices = concat_ranges(
            slots[is_cached] * _IDS_PER_SLOT, sizes[is_cached]
        )
        ids[concat_ranges(starts[is_cached], sizes[is_cached])] = self._cached_ids[
            cache_indices
        ]
        ids[concat_ranges(starts[misses], new_sizes)] = new_ids

        cacheable = misses[new_sizes <= _IDS_PER_SLOT]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        inserts = cacheable[first_indices]
        self._cached_words[target_slots], self._cached_sizes[target_slots] = (
            hashes[inserts],
            sizes[inserts],
        )
        self._cached_ids[
            concat_ranges(target_slots * _IDS_PER_SLOT, sizes[inserts])
        ] = ids[concat_ranges(starts[inserts], sizes[inserts])]
        return ids, starts, sizes

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for batch in batched(texts, _TEXTS_AT_ONCE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )
