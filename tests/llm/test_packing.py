import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer, normalizers

from crewledger.llm.packing import (
    BestFitPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from crewledger.llm.queries import packed_pieces, read_table
from crewledger.llm.tokenizing import TextEncoder, read_tokenizer
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df

FRAGMENTS = [
    *"ab1.é'sя漢😀",
    " ",
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> TextEncoder:
    return TextEncoder(tokenizer)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(pieces: list[Row]) -> list[int]:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=2))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    encoded = [token_ids.tolist() for token_ids in encoder.encode(pa.array(texts)[1:])]
    assert encoded == [encode_text(tokenizer, text) for text in texts[1:]]


def test_tokenizer_with_normalizer_falls_back_to_full_text_encoding():
    strip_tokenizer = Tokenizer.from_str(read_tokenizer())
    strip_tokenizer.normalizer = normalizers.Strip()
    assert next(
        TextEncoder(strip_tokenizer).encode(pa.array([" a b c"]))
    ).tolist() == encode_text(strip_tokenizer, " a b c")


def test_packer_selects_best_fit_window_and_emits_fullest():
    def get_packed_lengths(max_padding: int) -> list[list[list[int]]]:
        packer = BestFitPacker(capacity=10, windows=2, max_padding=max_padding)
        emitted = list(
            packer.pack(
                Piece(0, 0, length, bytes(4 * length)) for length in (5, 7, 1, 6, 24)
            )
        )
        return [
            [[piece.length for piece in pieces] for pieces in windows]
            for windows in (emitted, packer.leftovers())
        ]

    assert get_packed_lengths(max_padding=2) == [[[7, 1], [10], [10], [6, 4]], [[5]]]
    assert get_packed_lengths(max_padding=1) == [[[7, 1, 2], [10], [10]], [[5, 4], [4]]]


def test_packs_each_sample_token_once_with_bounded_padding(
    spark, sample_dir, tokenizer
):
    pieces = packed_pieces(spark, sample_dir).orderBy("start").collect()
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in (
        read_table(spark, sample_dir).select("doc_id", "text").collect()
    ):
        token_ids = np.array([*encode_text(tokenizer, text), 1], "<u4")
        offset = 0
        for piece in pieces_by_doc.pop(doc_id):
            assert (piece.start, piece.doc_tokens) == (offset, len(token_ids))
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[offset : (offset := offset + piece.length)]
            )
        assert offset == len(token_ids)
    lengths = sequence_lengths(pieces)
    assert not pieces_by_doc and 2040 <= lengths[1] <= lengths[-1] == 2048


def test_edge_case_rows_round_trip_through_assembled_sequences(
    odd_documents, tokenizer
):
    packed_df = pack_documents(odd_documents, capacity=100, windows=3)
    pieces = packed_df.collect()
    sequences = assemble_sequences(packed_df, capacity=100, pad_id=70_000).collect()
    token_ids = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    actual = Counter(
        (
            piece.doc_id,
            piece.start + index,
            token_ids[piece.sequence_id][piece.offset + index],
        )
        for piece in pieces
        for index in range(piece.length)
    )
    assert actual == Counter(
        (row.doc_id, *token)
        for row in EDGE_CASE_DOCUMENTS
        for token in enumerate([*encode_text(tokenizer, row.text), 1])
    )
    assert sequence_lengths(pieces)[1] >= 92
    assert all(
        token_ids[row.sequence_id][row.length :] in ([], [70_000] * (100 - row.length))
        for row in sequences
    )


def test_skips_padding_for_power_of_two_length_and_handles_empty_input(no_documents):
    assert (
        len(
            assemble_sequences(pack_documents(make_documents_df([None] * 4)))
            .first()
            .ids
        )
        == 4 * 4
    )
    assert (
        len(assemble_sequences(pack_documents(make_documents_df([""] * 3))).first().ids)
        == 4 * 2048
    )
    assert pack_documents(no_documents).isEmpty()
