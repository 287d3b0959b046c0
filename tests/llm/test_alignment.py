import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crewledger.llm import alignment
from crewledger.llm.alignment import TokenAligner, Groups, align_tokens, link_tokens
from crewledger.llm.queries import read_table, token_alignment_report
from crewledger.llm.tokenizing import read_piece_model, read_tokenizer
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import rows_of

EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces  ",
    "ends with a space ",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "a▁b",
    "\n\n\tx\r\n",
    "😀漢字 é́   \x00 ﻿ �",
    "=" * 3000,
    "x" + "-" * 3001 + " " * 70 + "." * 999,
    "ab" * 2000,
    "12345.678",
]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_str(read_tokenizer())
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_proto=read_piece_model())


@cache
def aligner() -> TokenAligner:
    return TokenAligner(read_tokenizer(), read_piece_model())


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    byte_tokenizer, sp_tokenizer = tokenizers()
    if not text:
        return []
    encoded = byte_tokenizer.encode(" " + text, add_special_tokens=False)
    ids_b = sp_tokenizer.encode(text)
    bytes_b = [
        (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in sp_tokenizer.id_to_piece(ids_b)
    ]
    if b"".join(bytes_b) != (" " + text).encode():
        return []
    boundaries_a = {
        end: count
        for count, end in enumerate(accumulate(map(len, encoded.tokens), initial=0))
    }
    boundaries_b = {
        end: count for count, end in enumerate(accumulate(map(len, bytes_b), initial=0))
    }
    shared_boundaries = sorted(boundaries_a.keys() & boundaries_b.keys())
    ids_a = encoded.ids
    return [
        (
            ids_a[boundaries_a[start] : boundaries_a[end]],
            ids_b[boundaries_b[start] : boundaries_b[end]],
        )
        for start, end in zip(shared_boundaries, shared_boundaries[1:], strict=False)
    ]


def brute_force_alignment(documents: list) -> tuple[Counter, Counter]:
    groups = [plain_groups(document.text) for document in documents]
    links = [
        [pair for a, b in doc_groups for pair in product(a, b)] for doc_groups in groups
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    rows = Counter()
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    for document, doc_groups, pairs in zip(documents, groups, links, strict=True):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in doc_groups
        )
        sizes = (
            sum(len(a) for a, _ in doc_groups),
            sum(len(b) for _, b in doc_groups),
            len(doc_groups),
            len(pairs),
        )
        link_stats = sum(counts[pair] == max_counts[pair[0]] for pair in pairs), sum(
            counts[pair] for pair in pairs
        )
        rows[
            document.doc_id,
            *sizes,
            *link_stats,
            hashlib.sha256(serialized.encode()).hexdigest() if doc_groups else "",
        ] += 1
    return rows, Counter(
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    )


def listed(stretches: list[Groups]) -> list[tuple[list[int], list[int]]]:
    def split_by_sizes(ids: np.ndarray, sizes: np.ndarray) -> list[list[int]]:
        return [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]

    return [
        group
        for chunk in stretches
        for group in zip(
            split_by_sizes(chunk.ids_a, chunk.sizes_a),
            split_by_sizes(chunk.ids_b, chunk.sizes_b),
            strict=True,
        )
    ]


def test_alignment_report_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    report = token_alignment_report(spark, input_dir)
    assert report.columns == [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert (
        rows_of(report)
        == brute_force_alignment(read_table(spark, input_dir).collect())[0]
    )


def test_edge_case_documents_match_brute_force(odd_documents):
    links, (scores, pairs) = link_tokens(odd_documents), brute_force_alignment(
        EDGE_CASE_DOCUMENTS
    )
    assert rows_of(links.scores()) == scores
    assert rows_of(links.pairs()) == pairs
    assert (
        scores[1, 0, 0, 0, 0, 0, 0, ""]
        == scores[2, 0, 0, 0, 0, 0, 0, ""]
        == scores[9, 0, 0, 0, 0, 0, 0, ""]
        == 1
    )


def test_pairs_over_broadcast_limit_fall_back_to_join():
    documents = make_documents_df(
        [*EDGE_CASE_TEXTS, None, *(generate_text(seed % 5, 80) for seed in range(8))]
    )
    links, (expected, _) = link_tokens(documents), brute_force_alignment(
        documents.collect()
    )
    for broadcast_pairs in (0, 50, 10**6):
        assert rows_of(links.scores(broadcast_pairs)) == expected


def test_align_tokens_returns_token_groups():
    texts = [*EDGE_CASE_TEXTS, None, "", generate_text(1, 200)]
    aligned = {
        row.doc_id: list(map(tuple, row.groups))
        for row in align_tokens(make_documents_df(texts)).collect()
    }
    assert aligned == dict(enumerate(map(plain_groups, texts)))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from(" \n'sab1.=é ▁漢😀") | st.characters(codec="utf-8")),
        min_size=1,
    )
)
def test_word_cache_does_not_change_groups(texts):
    assert list(map(listed, aligner().align(pa.array(texts)))) == list(
        map(plain_groups, texts)
    )


@pytest.mark.parametrize("tail", ["", " ", " ▁"])
def test_long_texts_are_aligned_in_chunks(monkeypatch, tail):
    monkeypatch.setattr(alignment, "BATCH_BYTES", 50)
    texts = [
        "short",
        generate_text(3, 300) + "=" * 400 + "   é " + generate_text(4, 50) + tail,
        "end",
    ]
    aligned = list(aligner().align(pa.array(texts)))
    assert list(map(listed, aligned)) == list(map(plain_groups, texts))
    assert len(aligned[1]) > 20 or "▁" in tail
    documents = make_documents_df(texts)
    assert (
        rows_of(link_tokens(documents).scores())
        == brute_force_alignment(documents.collect())[0]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([*" \n'sa1.=é漢。😀\xa0", "'re", "<|endoftext|>"])
        | st.characters(codec="utf-8")
    )
)
def test_splitting_at_every_allowed_boundary_does_not_change_groups(fragments):
    text = "".join(fragments)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "BATCH_BYTES", alignment.MAX_CHARACTER_BYTES)
        assert listed(*aligner().align(pa.array([text]))) == plain_groups(text)


@pytest.mark.parametrize(
    "unit", ["漢字の文。", "한국어 문장 ", "line\n", '{"id":12},', "aGVsbG8/d29y+bGQ1"]
)
def test_long_texts_are_chunked_regardless_of_script_or_spaces(monkeypatch, unit):
    monkeypatch.setattr(alignment, "BATCH_BYTES", 200)
    (chunks,) = aligner().align(pa.array([unit * 300]))
    assert listed(chunks) == plain_groups(unit * 300)
    assert max(len(chunk.ids_a) for chunk in chunks) <= 200


def test_oversized_group_is_counted_without_expanding_links():
    ids = np.arange(10**6, dtype=np.uint32) % 2
    ends = np.arange(1, 10**6 + 1) * 2
    groups = Groups.at_common_ends(
        ids, ends, ids + 7, np.append(ends[:-1] + 1, ends[-1])
    )
    assert [link_counts.tolist() for _, link_counts in groups.links()] == [
        [],
        [(10**6 // 2) ** 2] * 4,
    ]


def test_empty_input_returns_empty_output(no_documents):
    links = link_tokens(no_documents)
    assert (
        links.scores().isEmpty()
        and links.pairs().isEmpty()
        and align_tokens(no_documents).isEmpty()
    )
