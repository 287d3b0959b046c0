"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts in one pass. The model is a sparse language-by-bucket matrix with a
fixed number of buckets regardless of corpus size, so it can be broadcast and prediction needs no shuffle. Texts are
processed in fixed-size chunks, with totals accumulated across chunks.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, sort_array, struct

from crewledger.llm.arrays import (
    SLICE_BYTES,
    concat_lowercase,
    to_letter_code_points,
    slice_by_bytes,
)
from crewledger.llm.columns import sanitized_text

UNDETERMINED = "und"
# Maximum number of languages whose dense bucket rows a task caches. Rows for the rest are rebuilt on each use.
MAX_DENSE_LANGUAGES = 64
BUCKET_BITS = 17
NUM_BUCKETS = 2**BUCKET_BITS
# Odd hash multipliers: one per n-gram order, starting at 1, and one for the rolling hash.
ORDER_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
ROLLING_MULTIPLIER = 0x2C1B3C6D
# Maximum number of characters that precede the last character of an n-gram.
CONTEXT_LENGTH = len(ORDER_MULTIPLIERS) - 1
# N-grams without letters hash to this bucket. It carries no language signal, so training stores the text count in it.
BLANK_BUCKET = 0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Naive Bayes priors and bucket probabilities for each language, in alphabetical order.

    Attributes:
        buckets: the buckets observed for each language, aligned with ``log_probabilities``.
        log_unseen: each language's log probability for a bucket not observed in that language.
        is_known: whether a bucket was observed in any language. Unknown buckets are ignored because they would favour
            the language with the least training text.
    """

    languages: list[str]
    log_priors: np.ndarray
    buckets: list[np.ndarray]
    log_probabilities: list[np.ndarray]
    log_unseen: np.ndarray
    is_known: np.ndarray


def fit_language_model(
    training_data: DataFrame, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the full ``text`` and the ``lang`` label of each row. Any number of languages is supported.

    Rows with a null label or no letters are skipped, and duplicate rows all count. Empty input gives an empty model.
    """
    language_counts = (
        training_data.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), sanitized_text())
        .mapInArrow(_count_ngrams, "lang string, bucket long, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct(col("bucket").cast("int"), "count"))).alias(
                "seen"
            )
        )
        .toArrow()
        .sort_by("lang")
    )
    text_counts = []
    buckets = []
    log_probabilities = []
    log_unseen = []
    is_known = np.zeros(NUM_BUCKETS, bool)
    for bucket_counts in language_counts["seen"]:
        bucket_ids, counts = map(np.asarray, bucket_counts.values.flatten())
        total = counts[1:].sum() + smoothing * (NUM_BUCKETS - 1)
        text_counts.append(counts[BLANK_BUCKET])
        buckets.append(bucket_ids[1:])
        log_probabilities.append(
            np.log((counts[1:] + smoothing) / total).astype(np.float32)
        )
        log_unseen.append(np.log(smoothing / total))
        is_known[bucket_ids[1:]] = True
    log_priors = np.log(np.divide(text_counts, sum(text_counts)))
    return LanguageModel(
        language_counts["lang"].to_pylist(),
        log_priors,
        buckets,
        log_probabilities,
        np.array(log_unseen, np.float32),
        is_known,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, predicting from the full ``text`` only.

    The score is the posterior of the most likely language, tempered by the square root of the n-gram count because
    overlapping n-grams are far from independent. Ties are broken alphabetically. Null texts and texts without letters
    get ``und`` with score 0, as do all texts if the model is empty.
    """
    predictions = documents.withColumn("lang_pred", _predict_language(documents, model))
    return predictions.withColumns(
        {"lang_pred": col("lang_pred.language"), "score": col("lang_pred.score")}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows predicted as one of ``languages`` with a score of at least ``min_score``, unchanged.

    By default, any language except ``und`` is accepted. See ``identify_languages`` for how rows are scored.
    """
    prediction = _predict_language(documents, model)
    is_allowed = (
        prediction.language != UNDETERMINED
        if languages is None
        else prediction.language.isin(*languages)
    )
    return documents.filter(is_allowed & (prediction.score >= min_score))


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
    labels = pa.array([*model.languages, UNDETERMINED])

    @arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        label_indices = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        matrix = _LogProbabilityMatrix(LanguageModel(**broadcast_model.value))
        for rows in slice_by_bytes(
            texts,
            SLICE_BYTES * MAX_DENSE_LANGUAGES // max(len(labels), MAX_DENSE_LANGUAGES),
        ):
            label_indices[rows], scores[rows] = _classify(
                texts[rows], matrix.model.log_priors, matrix
            )
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), scores], ["language", "score"]
        )

    return predict(sanitized_text())


class _LogProbabilityMatrix:
    """An iterable over a model's log probabilities, with one dense row per language."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._held = list(
            map(self._row, range(len(model.languages))[:MAX_DENSE_LANGUAGES])
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return chain(
            self._held,
            map(self._row, range(len(self._held), len(self.model.languages))),
        )

    def _row(self, language: int) -> np.ndarray:
        row = self.model.is_known * self.model.log_unseen[language]
        row[self.model.buckets[language]] = self.model.log_probabilities[language]
        return row


def _classify(
    texts: pa.Array, log_priors: np.ndarray, matrix: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index and score by multiplying the sparse text-by-bucket matrix by the model."""
    log_joint = np.tile(log_priors[:, None], len(texts))
    ngram_counts = np.zeros(len(texts), np.int64)
    for rows, starts, letters, buckets in _iter_ngram_chunks(texts):
        for totals, log_probs in zip(log_joint, matrix, strict=True):
            totals[rows] += sum(
                np.add.reduceat(log_probs.take(ids), starts, dtype=np.float64)
                for ids in buckets
            )
        ngram_counts[rows] += np.add.reduceat(
            letters > 0, starts, dtype=np.int64
        ) * len(ORDER_MULTIPLIERS)
    scores = 1 / np.exp(
        (log_joint - log_joint.max(axis=0)) / np.sqrt(ngram_counts.clip(1))
    ).sum(axis=0)
    return np.where(
        ngram_counts > 0, log_joint.argmax(axis=0), len(log_priors)
    ), np.where(ngram_counts > 0, scores, 0)


def _iter_ngram_chunks(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Yield the row slice, row offsets, letter code points and n-gram buckets for each chunk of concatenated text."""
    joined, starts = concat_lowercase(texts, gap=CONTEXT_LENGTH + 1)
    for start in range(0, len(joined), SLICE_BYTES):
        end = start + SLICE_BYTES
        letters = to_letter_code_points(
            joined[max(start - CONTEXT_LENGTH, 0) : start].rjust(CONTEXT_LENGTH)
            + joined[start:end]
        )
        rows = slice(
            starts.searchsorted(start, side="right") - 1, starts.searchsorted(end)
        )
        yield rows, (starts[rows] - start).clip(0), letters[CONTEXT_LENGTH:], list(
            _hash_ngrams(letters)
        )


def _hash_ngrams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the buckets of the n-grams ending after the first ``CONTEXT_LENGTH`` positions."""
    hashes = np.zeros_like(letters)
    for multiplier in ORDER_MULTIPLIERS:
        hashes = np.roll(hashes, 1) * np.uint32(ROLLING_MULTIPLIER) + letters
        yield (
            hashes[CONTEXT_LENGTH:] * np.uint32(multiplier) >> (32 - BUCKET_BITS)
        ).astype(np.intp)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush_counts(language: str) -> pa.RecordBatch:
        buckets = np.flatnonzero(counts := totals.pop(language))
        return pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": counts[buckets],
            }
        )

    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(NUM_BUCKETS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in slice_by_bytes(texts):
                _accumulate_ngram_counts(texts[rows], totals[language])
            if len(totals) > MAX_DENSE_LANGUAGES:
                yield flush_counts(language)
    yield from map(flush_counts, list(totals))


def _accumulate_ngram_counts(texts: pa.Array, counts: np.ndarray) -> None:
    has_letter = np.zeros(len(texts), bool)
    for rows, starts, letters, buckets in _iter_ngram_chunks(texts):
        has_letter[rows] |= np.maximum.reduceat(letters, starts) > 0
        for ids in buckets:
            counts[BLANK_BUCKET + 1 :] += np.bincount(ids, minlength=NUM_BUCKETS)[
                BLANK_BUCKET + 1 :
            ]
    counts[BLANK_BUCKET] += has_letter.sum()
