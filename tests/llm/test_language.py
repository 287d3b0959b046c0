import math
import re
import string
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from crewledger.llm import language
from crewledger.llm.language import (
    NUM_BUCKETS,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from crewledger.llm.queries import document_languages, read_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    Document,
    make_documents_df,
    measure_peak_memory,
    generate_text,
)
from tests.support import rows_of


def count_ngrams(text: str) -> Counter:
    padded = "   " + re.sub(r"[\W\d_]", " ", text.lower()) + "    "
    ngrams = (
        padded[end - length : end]
        for length in (1, 2, 3, 4)
        for end in range(4, len(padded) + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    training = [("de", "der die das"), ("de", "Über den"), ("en", "the, then; they 42")]
    texts = ["die", "The den", "über they", "he", "xyz"]
    counts = {
        lang: sum(
            (count_ngrams(t) for label, t in training if label == lang), Counter()
        )
        for lang in ("de", "en")
    }
    model = fit_language_model(
        spark.createDataFrame(training, "lang string, text string"), smoothing=0.5
    )
    for row in identify_languages(make_documents_df(texts), model).collect():
        ngrams = [
            ngram
            for ngram in count_ngrams(row.text).elements()
            if any(ngram in lang_counts for lang_counts in counts.values())
        ]
        log_joint = {
            lang: math.log(sum(label == lang for label, _ in training))
            + sum(
                math.log(
                    (lang_counts[ngram] + 0.5)
                    / (lang_counts.total() + 0.5 * (NUM_BUCKETS - 1))
                )
                for ngram in ngrams
            )
            for lang, lang_counts in counts.items()
        }
        odds = math.exp(
            -abs(log_joint["de"] - log_joint["en"])
            / math.sqrt(4 * sum(map(str.isalpha, row.text)))
        )
        assert (row.lang_pred, row.score) == (
            max(log_joint, key=log_joint.get),
            pytest.approx(1 / (1 + odds), abs=1e-5),
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents = read_table(spark, sample_dir)
    predictions = document_languages(spark, sample_dir)
    rows = predictions.join(documents.drop("text"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 200

    corrupted_label = when(col("held_out"), "xx").otherwise(col("lang"))
    relabelled_df = (
        documents.join(predictions, "doc_id")
        .withColumn("lang", corrupted_label)
        .select(*documents.columns)
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert rows_of(document_languages(spark, str(tmp_path))) == rows_of(predictions)


def test_scores_full_text_and_breaks_ties_alphabetically(spark):
    training = [
        Document(0, "zzz", "b"),
        Document(1, "zzz", "a"),
        Document(2, "ooo", "c"),
    ]
    model = fit_language_model(spark.createDataFrame(training, DOCUMENTS_SCHEMA))
    documents = make_documents_df(
        ["zzz " * 100_000 + "ooo " * 100_001, "zzz " * 50, "ooo " * 50, "123"]
    )
    assert rows_of(
        identify_languages(documents, model), "doc_id", "lang_pred"
    ) == Counter(enumerate(["c", "a", "c", "und"]))
    assert rows_of(filter_by_language(documents, model), "doc_id") == {(2,): 1}
    assert rows_of(
        filter_by_language(documents, model, min_score=0, languages=["a"]), "doc_id"
    ) == {(1,): 1}


def test_edge_case_rows_are_classified_unless_they_have_no_letters(odd_documents):
    rows = identify_languages(
        odd_documents, fit_language_model(odd_documents)
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("en", "fr") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_predicts_undetermined_for_empty_training_set(odd_documents, no_documents):
    model = fit_language_model(no_documents)
    assert rows_of(identify_languages(odd_documents, model), "lang_pred", "score") == {
        ("und", 0): len(EDGE_CASE_DOCUMENTS)
    }
    assert identify_languages(no_documents, fit_language_model(odd_documents)).isEmpty()


def test_distinguishes_500_languages(spark):
    rows = [
        Document(n, generate_text(n, 12, string.ascii_lowercase), str(n))
        for n in range(500)
    ]
    documents = spark.createDataFrame(rows * 2, DOCUMENTS_SCHEMA).coalesce(2)
    predictions = identify_languages(documents, fit_language_model(documents))
    assert rows_of(predictions, col("lang_pred") == col("lang")) == {(True,): 1000}


def test_scores_are_independent_of_slice_size(spark, monkeypatch):
    short_rows = [row for row in EDGE_CASE_DOCUMENTS if len(row.text or "") < 1000]
    documents = spark.createDataFrame(short_rows, DOCUMENTS_SCHEMA).coalesce(1)
    expected = identify_languages(documents, fit_language_model(documents)).collect()
    monkeypatch.setattr(language, "SLICE_BYTES", 7)
    actual = identify_languages(documents, fit_language_model(documents)).collect()
    assert [(row.lang_pred, row.score) for row in actual] == [
        (row.lang_pred, pytest.approx(row.score)) for row in expected
    ]


def test_peak_memory_is_bounded_for_long_text(odd_documents):
    model = fit_language_model(odd_documents)
    text = generate_text(1, 1000) * 4000
    texts = pa.array([text])
    assert measure_peak_memory(
        lambda: language._classify(
            texts, model.log_priors, language._LogProbabilityMatrix(model)
        )
    ) < 3 * len(text)
