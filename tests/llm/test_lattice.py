import base64
import math
import random
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crewledger.llm import lattice
from crewledger.llm.columns import in_fold
from crewledger.llm.lattice import (
    PieceTrie,
    expected_piece_counts,
    read_piece_weights,
    score_documents,
    word_log_probabilities,
)
from crewledger.llm.queries import document_likelihoods, read_table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    measure_peak_memory,
    words_of,
)

WEIGHTS = {
    b" ": 0.1,
    b"a": 0.2,
    b"b": 0.1,
    b" a": 0.15,
    b"ab": 0.2,
    b"aba": 0.1,
    b" abab": 0.05,
    "é".encode(): 0.1,
}


def enumerate_segmentations(word: bytes, pieces: dict) -> Iterator[list[bytes]]:
    if not word:
        yield []
    for piece in pieces:
        if word.startswith(piece):
            yield from (
                [piece, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


@pytest.mark.parametrize(
    "sizes",
    [
        *({"RUN_BYTES": run_bytes} for run_bytes in (1, 3, 256)),
        {"RUN_BYTES": 2, "SLICE_BYTES": 3},
        *(
            {"LONG_RUN_BLOCKS": 0, "BLOCK_BYTES": block_bytes, "BLOCKS_AT_ONCE": 2}
            for block_bytes in (1, 3, 7, 64)
        ),
        {"RUN_BYTES": 4, "LONG_RUN_BLOCKS": 2, "BLOCK_BYTES": 2},
    ],
)
def test_forward_backward_matches_sum_over_all_segmentations(sizes, monkeypatch):
    for name, size in sizes.items():
        monkeypatch.setattr(lattice, name, size)
    words = ["abab", "a", "babaababa", "éab", "bb", "ababbéabaaéébab", "ab" * 9]
    counts = np.array([3, 1, 2, 5, 1, 4, 2])
    probabilities, piece_counts = [], Counter()
    for word, count in zip(words, counts, strict=True):
        paths = [
            (math.prod(map(WEIGHTS.get, path)), path)
            for path in enumerate_segmentations(f" {word}".encode(), WEIGHTS)
        ]
        probabilities.append(sum(probability for probability, _ in paths))
        for probability, path in paths:
            for piece in path:
                piece_counts[piece] += count * probability / probabilities[-1]
    model = PieceTrie.of(list(WEIGHTS)), np.log(list(WEIGHTS.values()))
    assert word_log_probabilities(pa.array(words), *model) == pytest.approx(
        np.log(probabilities)
    )
    assert expected_piece_counts(pa.array(words), counts, *model) == pytest.approx(
        [piece_counts[piece] for piece in WEIGHTS]
    )


def test_splits_text_without_spaces_into_short_runs():
    trie = PieceTrie.of([piece for piece in read_piece_weights() if b"\n" not in piece])
    rng = random.Random(0)
    ideographs = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(100_000))
    for word in (base64.b64encode(rng.randbytes(300_000)), ideographs.encode()):
        runs = trie.independent_runs(word)
        assert b"".join(runs) == word and max(map(len, runs)) < 2 * lattice.RUN_BYTES


@pytest.fixture(scope="module")
def real_model() -> tuple[PieceTrie, np.ndarray]:
    trie, prior = lattice._build_prior(read_piece_weights())
    return trie, np.log(prior)


def test_blockwise_recursion_matches_sequential_recursion(real_model, monkeypatch):
    words = pa.array(
        [
            "=" * 12_345,
            "".join(random.Random(1).choices("acgt", k=20_000)),
            "short",
            "abc" * 4000,
        ]
    )

    def compute_log_probs_and_counts() -> np.ndarray:
        return np.append(
            word_log_probabilities(words, *real_model),
            expected_piece_counts(words, np.arange(1, 5), *real_model),
        )

    blockwise_result = compute_log_probs_and_counts()
    monkeypatch.setattr(lattice, "LONG_RUN_BLOCKS", 1000)
    np.testing.assert_allclose(
        blockwise_result, compute_log_probs_and_counts(), rtol=1e-6
    )


def test_peak_memory_is_bounded_for_long_repeated_character_run(real_model):
    line = "=" * 10_000_000
    assert measure_peak_memory(
        lambda: expected_piece_counts(pa.array([line]), np.ones(1), *real_model)
    ) < 6 * len(line)


def test_document_probability_is_product_of_word_and_eos_probabilities():
    pieces = {
        bytes([byte]): 0.05 for byte in range(256) if not bytes([byte]).isspace()
    } | WEIGHTS
    eos_weight = sum(pieces.values()) / len(pieces)
    total = sum(pieces.values()) + eos_weight
    texts = [None, "ABab\n\téab a", "😀"]
    for row in score_documents(make_documents_df(texts), WEIGHTS, em_steps=0).collect():
        paths = enumerate_segmentations(
            "".join(f" {word}" for word in words_of(texts[row.doc_id])).encode(), pieces
        )
        probability = (
            sum(math.prod(pieces[piece] / total for piece in path) for path in paths)
            * eos_weight
            / total
        )
        assert row.score == pytest.approx(math.log10(probability))


def test_edge_case_counts_are_exact_regardless_of_broadcast_limit(odd_documents):
    training = [
        row for row in EDGE_CASE_DOCUMENTS if row.doc_id is not None and row.doc_id < 10
    ]
    counts = Counter(token for row in training for token in [*words_of(row.text), None])
    denominator = counts.total() + len(counts) + 1
    expected = []
    for row in EDGE_CASE_DOCUMENTS:
        token_counts = [counts[token] for token in [*words_of(row.text), None]]
        baseline_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        expected.append(
            (
                row.doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                pytest.approx(baseline_score),
            )
        )

    scores = []
    for limit in (0, 100, 100_000):
        rows = score_documents(
            odd_documents, WEIGHTS, col("doc_id") < 10, 1, broadcast_words=limit
        ).collect()
        rows.sort(key=lambda row: repr(row[:2]))
        assert [row[:5] for row in rows] == sorted(
            expected, key=lambda row: repr(row[:2])
        )
        scores.append([row.score for row in rows])
    assert scores[0] == pytest.approx(scores[1]) and scores[0] == pytest.approx(
        scores[2]
    )
    assert all(-math.inf < score < 0 for score in scores[0])


def test_training_improves_held_out_likelihood(spark, sample_dir):
    trained_rows = document_likelihoods(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in trained_rows
    )
    assert {row.train_tokens for row in trained_rows} == {
        sum(row.n_tokens for row in trained_rows if not row.held_out)
    }
    untrained_df = score_documents(
        read_table(spark, sample_dir).filter(in_fold(7, 2)),
        read_piece_weights(),
        em_steps=0,
    )
    assert (
        0.7 * untrained_df.agg(F.sum("score")).first()[0]
        < sum(row.score for row in trained_rows if row.held_out)
        < 0
    )
    vocabulary_scores = {
        row.doc_id: row.vocabulary_score for row in trained_rows if row.held_out
    }
    assert vocabulary_scores == pytest.approx(
        dict(untrained_df.select("doc_id", "score").collect())
    )


def test_handles_empty_input_and_empty_training_set(no_documents):
    assert score_documents(no_documents, WEIGHTS).isEmpty()
    untrained_row = score_documents(
        make_documents_df(["a b"]), WEIGHTS, lit(False)
    ).first()
    assert untrained_row[:5] == (0, 3, 0, 0, 0)
    assert untrained_row.score == pytest.approx(
        score_documents(make_documents_df(["a b"]), WEIGHTS, em_steps=0).first().score
    )
