"""Tests that token ids match the reference tokenizer and that packed sequences round-trip exactly."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.conftest import get_test_data_dir
from tests.llm.corpora import (
    documents,
    create_edge_case_documents,
    generate_text,
    load_sample_texts,
    with_edge_case_texts,
)
from tillbook.llm import tokenizing
from tillbook.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_bins,
    pack_documents,
    assign_pieces_to_sequences,
)
from tillbook.llm.queries import packed_pieces, get_tokenizer_path


def expected_token_ids(texts: dict) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 64)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(8)
    encoder = tokenizing.Encoder(tokenizer.to_str())
    fragments = [
        *"   \n\t\v\x1c\x00  é'sΣİ7.😀中",
        "The",
        "'ll",
        "<|endoftext|>",
        "zq" * 20,
    ]
    for _ in range(5):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randint(1, 60)))
                for _ in range(100)
            ),
        ]
        token_ids, lengths = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (token_ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_pack_bins_pairs_large_items_and_uses_best_fit_for_small_items():
    bins, offsets = pack_bins([100, 70, 60, 50, 45, 40, 35, 33, 30, 5, 4], 100)
    assert bins == [0, 1, 2, 3, 3, 2, 4, 4, 1, 3, 4]
    assert offsets == [0, 0, 0, 0, 50, 60, 0, 35, 70, 95, 68]


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(9)
    texts = with_edge_case_texts(
        [
            "a " * 63,
            "a " * 64,
            *(generate_text(rng, rng.randint(0, 50)) for _ in range(200)),
        ]
    )
    packed_df = assign_pieces_to_sequences(
        chunk_documents(
            create_edge_case_documents(spark, texts), get_tokenizer_path(), 64
        ),
        64,
        shard_pieces=300,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = defaultdict(list)
    for chunk in packed_df.orderBy("piece").collect():
        assert chunk.start == len(reconstructed[chunk.doc_id]) == 64 * chunk.piece
        reconstructed[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ].tolist()
    assert reconstructed == expected_token_ids(texts)
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, reconstructed.values()))


def test_sample_corpus_packing_is_near_optimal(spark):
    token_ids_by_doc = expected_token_ids(load_sample_texts("sf0.01"))
    sequence_lengths = defaultdict(int)
    chunks = (
        packed_pieces(spark, get_test_data_dir("sf0.01")).orderBy("offset").collect()
    )
    for chunk in chunks:
        expected_ids = token_ids_by_doc[chunk.doc_id][4096 * chunk.piece :][:4096]
        assert (chunk.length, chunk.ids_crc32) == (
            len(expected_ids),
            zlib.crc32(np.array(expected_ids, "<u4")),
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert (
        sum(sequence_lengths.values()) == total_tokens
        and max(sequence_lengths.values()) == 4096
    )
    assert len(sequence_lengths) <= math.ceil(total_tokens / 4096) + 1


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, {}), get_tokenizer_path())
        ).collect()
        == []
    )
