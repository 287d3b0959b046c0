"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import math
import random
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from crewledger.llm import toxicity
from crewledger.llm.columns import in_fold
from crewledger.llm.queries import read_table, toxicity_scores
from crewledger.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    measure_peak_memory,
    generate_text,
)
from tests.support import rows_of

INSULTS = ("grobnik", "zlurpa", "zlurpo")
VOCABULARY = generate_text(0, 300).split()


def generate_non_toxic_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def make_labels_df(rows: list[tuple]) -> DataFrame:
    return (
        SparkSession.active()
        .createDataFrame(rows, "doc_id long, toxic int")
        .coalesce(1)
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    clean = [generate_non_toxic_text(rng, 100) for _ in range(400)]
    toxic = [
        " ".join(
            f"{generate_non_toxic_text(rng, 30)} {rng.choice(INSULTS)}"
            for _ in range(3)
        )
        for _ in range(50)
    ]
    near_duplicates = [
        f"{toxic[0]} bystander {generate_non_toxic_text(rng, 1)}" for _ in range(200)
    ]
    labels = [
        *enumerate([0] * 400 + [1] * 250),
        (None, 1),
        (0, None),
        (400, 0),
        (9999, 1),
    ]
    return fit_toxicity_model(
        make_documents_df(clean + toxic + near_duplicates), make_labels_df(labels)
    )


def reference_max_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment by brute force, preferring the shortest on ties, then recurse on both sides."""
    cumsum = [0, *accumulate(scores)]
    segments = [
        (cumsum[end] - cumsum[start], start - end, start)
        for end in range(len(cumsum))
        for start in range(end)
    ]
    score, neg_length, start = max(segments, default=(0, 0, 0))
    if score <= 0:
        return []
    end = start - neg_length
    best = (offset + start, offset + end - 1, score)
    return [
        *reference_max_segments(scores[:start], offset),
        best,
        *reference_max_segments(scores[end:], offset + end),
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([-1, -1, -1, -1, -3, 1, 2, 5]), max_size=40))
def test_maximal_segments_match_reference(scores):
    positions = [position for position, score in enumerate(scores) if score != -1]
    assert find_maximal_segments(
        positions, [scores[position] for position in positions], -1
    ) == reference_max_segments(scores)


def test_detects_toxic_passages_at_any_offset(model):
    filler = generate_non_toxic_text(random.Random(2), 30_000)
    texts = [
        f"😀 İ Grobnik, ZLURPA! {filler} zlurpo zlurpish",
        filler,
        "an innocent bystander",
    ]
    toxic, long_clean, bystander = (
        score_toxicity(make_documents_df(texts), model).orderBy("doc_id").collect()
    )
    assert [texts[0][start:end] for start, end, *_ in toxic.passages] == [
        "Grobnik, ZLURPA",
        "zlurpo zlurpish",
    ]
    assert toxic.score > 0.99 and max(long_clean.score, bystander.score) < 0.01


def test_passage_p_value_scales_with_text_length(model):
    texts = [
        f"grobnik {generate_non_toxic_text(random.Random(3), length)}"
        for length in (9, 999)
    ]
    short, long = (
        row.passages[0]
        for row in score_toxicity(make_documents_df(texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert short.log_odds == long.log_odds and long.p_value == pytest.approx(
        100 * short.p_value, rel=0.01
    )


def test_learns_insult_stem_from_few_texts_with_many_inflections():
    rng = random.Random(4)
    suffixes = iter(generate_text(5, 30).split())
    clean = [generate_non_toxic_text(rng, 100) for _ in range(100)]
    uninflected = [f"{generate_non_toxic_text(rng, 100)} zlurpa" for _ in range(30)]
    inflected = [
        " ".join(
            f"{generate_non_toxic_text(rng, 20)} grobn{next(suffixes)}"
            for _ in range(5)
        )
        for _ in range(3)
    ]
    model = fit_toxicity_model(
        make_documents_df(clean + uninflected + inflected),
        make_labels_df([*enumerate([0] * 100 + [1] * 33)]),
    )
    assert (
        score_toxicity(
            make_documents_df([f"grobnum {generate_non_toxic_text(rng, 20)} grobnuz"]),
            model,
        )
        .first()
        .score
        > 0.5
    )


def reference_scores(texts: list[str], labels: list[int]) -> list[float]:
    """Fit and score in pure Python. Assumes lowercase words, no duplicate texts, and labeled texts listed first."""
    counts = Counter()
    for text, label in zip(texts, labels, strict=False):
        counts.update(
            (feature, label)
            for word in set(text.split())
            for feature in (word, f"{word[:5]}-")
        )
    features = {feature for feature, _ in counts}
    totals = Counter(label for _, label in counts.elements())
    priors = [totals[label] / totals.total() for label in (0, 1)]

    def log_odds(clean_count: float, toxic_count: float) -> float:
        return math.log((toxic_count / priors[1] + 2) / (clean_count / priors[0] + 2))

    def is_significant(obs: list[int], expected: list[float]) -> bool:
        terms = (
            n * math.log(n / sum(obs) * sum(expected) / e)
            for n, e in zip(obs, expected, strict=True)
            if n
        )
        return sum(terms) >= math.log(len(features))

    observed = {
        feature: [counts[feature, 0], counts[feature, 1]] for feature in features
    }
    weights = {
        feature: log_odds(*obs)
        for feature, obs in observed.items()
        if abs(log_odds(*obs)) >= 1.5 and is_significant(obs, priors)
    }
    toxic_features = {feature for feature in weights if weights[feature] > 0}
    background = log_odds(
        *(
            totals[label] - sum(counts[feature, label] for feature in toxic_features)
            for label in (0, 1)
        )
    )
    candidates = (
        word
        for word in features
        if f"{word[:5]}-" in toxic_features and log_odds(*observed[word]) < 0
    )
    weights |= {
        word: log_odds(*observed[word])
        for word in candidates
        if is_significant(observed[word], observed[f"{word[:5]}-"])
    }

    token_scores = [
        [
            weights.get(word, weights.get(f"{word[:5]}-", background))
            for word in text.split()
        ]
        for text in texts
    ]
    segment_scores = [
        [score for *_, score in reference_max_segments(scores)]
        for scores in token_scores
    ]
    clean_ids = [doc_id for doc_id, label in enumerate(labels) if not label]
    num_segments = 1 + sum(len(segment_scores[doc_id]) for doc_id in clean_ids)
    rate = num_segments / (1 + sum(len(token_scores[doc_id]) for doc_id in clean_ids))
    decay = num_segments / (
        1 + sum(sum(segment_scores[doc_id]) for doc_id in clean_ids)
    )
    results = []
    for scores, doc_segment_scores in zip(token_scores, segment_scores, strict=True):
        p_values = [
            -math.expm1(-rate * len(scores) * math.exp(-decay * score))
            for score in doc_segment_scores
        ]
        results.append(
            0.01
            / (0.01 + min([math.prod(p for p in p_values if p <= 0.01), *p_values]))
        )
    return results


@pytest.mark.parametrize(("broadcast_features", "stretch"), [(1000, 2**18), (2, 50)])
def test_scores_match_reference_for_any_broadcast_limit_and_slice_size(
    monkeypatch, broadcast_features, stretch
):
    monkeypatch.setattr(toxicity, "SLICE_BYTES", stretch)
    rng = random.Random(6)
    clean = [
        f"{generate_non_toxic_text(rng, 30)} {word}"
        for word in ["zlurpo"] * 2 + ["grobnale"] * 12 + ["kindly"] * 286
    ]
    toxic = [
        f"grobnik {generate_non_toxic_text(rng, 9)} {rng.choice(INSULTS)} {generate_non_toxic_text(rng, 20)}"
        for _ in range(40)
    ]
    texts = [
        f"{generate_text(n, 3, 'bcdfjmqvwx').replace(' ', '')} {text}"
        for n, text in enumerate(clean + toxic)
    ]
    texts += ["grobnale grobnale", "grobnish grobnish", "grobnish kindly grobnish"]
    docs_df = make_documents_df(texts)
    labels = [0] * len(clean) + [1] * len(toxic)
    model = fit_toxicity_model(
        docs_df,
        make_labels_df([*enumerate(labels)]),
        broadcast_features=broadcast_features,
    )
    rows = sorted(score_toxicity(docs_df, model).collect())
    assert [row.score for row in rows] == pytest.approx(reference_scores(texts, labels))
    # A known clean word overrides its stem's log-odds, an unseen word falls back to them, and a strongly
    # non-toxic word splits a passage in two.
    assert [len(row.passages) for row in rows[-3:]] == [0, 1, 2]


def test_scoring_long_text_has_bounded_peak_memory(model):
    text = f"{generate_non_toxic_text(random.Random(7), 1000)} grobnik " * 4000
    texts = pa.array([text])
    empty_features = pa.array(
        [], pa.struct({"feature": pa.int64(), "log_odds": pa.float64()})
    )
    assert measure_peak_memory(
        lambda: toxicity._find_segments(texts, model, empty_features)
    ) < 3 * len(text)


def make_example_batches(texts: list[str]) -> list[pa.RecordBatch]:
    rows = [
        {"doc_id": n, "text": text, "toxic": n % 2 == 0, "weight": 1.0}
        for n, text in enumerate(texts)
    ]
    return [pa.RecordBatch.from_pylist(rows)]


@pytest.mark.parametrize(
    "step", [toxicity._compute_minhashes, toxicity._count_features]
)
def test_training_on_long_text_has_bounded_peak_memory(step):
    text = f"{generate_non_toxic_text(random.Random(7), 1000)} grobnik " * 4000
    batches = make_example_batches([text])
    assert measure_peak_memory(lambda: list(step(batches))) < 3 * len(text)


def test_minhashes_are_independent_of_adjacent_rows_and_slice_size(monkeypatch):
    def get_last_row_hashes(texts: list[str]) -> list[int]:
        return [
            batch["hash"][-1].as_py()
            for batch in toxicity._compute_minhashes(make_example_batches(texts))
        ]

    text = generate_non_toxic_text(random.Random(8), 5)
    expected = get_last_row_hashes([text])
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 4)
    assert get_last_row_hashes(["other words", "", "1 + 2 + 3", text]) == expected


def test_classifies_held_out_documents_with_high_precision_and_recall(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    rows = (
        toxicity_scores(spark, source_dir)
        .join(read_table(spark, source_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.5) == (row.n_passages > 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[0, 1], confusion_matrix[1, 0], 5
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped = when(in_fold(5, 0), 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, sample_dir, "labels").withColumn("toxic", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, sample_dir).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual, expected = (
        dict(toxicity_scores(spark, path)["doc_id", "score"].collect())
        for path in (str(tmp_path), sample_dir)
    )
    assert actual == pytest.approx(expected)


def test_edge_case_rows_and_missing_classes_yield_minimum_score(
    model, odd_documents, no_documents
):
    toxic_only_model = fit_toxicity_model(
        odd_documents, make_labels_df([(1, 1), (2, 1), (5, 1), (6, None)])
    )
    few_labels_model = fit_toxicity_model(
        odd_documents, make_labels_df([(3, 0), (5, 1), (9, 0)])
    )
    for candidate in (
        model,
        toxic_only_model,
        few_labels_model,
        fit_toxicity_model(no_documents, make_labels_df([])),
    ):
        scored_df = score_toxicity(odd_documents, candidate)
        assert rows_of(scored_df, size("passages"), "score") == {
            (0, 0.01 / 1.01): len(EDGE_CASE_DOCUMENTS)
        }
    assert score_toxicity(no_documents, model).isEmpty()
