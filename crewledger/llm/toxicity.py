"""Detect toxic passages as maximal-scoring segments (Ruzzo and Tompa, 1999).

Each token is scored by the toxic-versus-clean log-odds of its word, falling back to its stem, smoothed with a neutral
Dirichlet prior. Significant log-odds of either sign are used, and all other tokens get a slightly negative background
score. A linear scan finds every maximal segment. In clean text the maximum score follows an extreme-value distribution
(Karlin and Altschul, 1990), which is fitted to the clean examples and gives each segment a p-value adjusted for text
length.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrow_udf,
    bool_or,
    broadcast,
    col,
    collect_set,
    desc,
    least,
    lit,
    log,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from crewledger.llm.arrays import (
    SLICE_BYTES,
    concat_lowercase,
    to_letter_code_points,
    splitmix64,
    slice_by_bytes,
    split_batches,
)
from crewledger.llm.columns import cast_to_long, sanitized_text
from crewledger.llm.sampling import bounded_sample
from crewledger.operators.joins import skew_join
from crewledger.sources.scratch import materialize

STEM_LENGTH = 5
# An odd base for the polynomial hash of a token.
HASH_BASE = 0x9E3779B97F4A7C15
# Number of MinHashes over token trigrams. Examples that share any of them are treated as near-duplicates.
NUM_MINHASHES = 4
COUNT_BATCH_BYTES = 2**21
NON_LETTER_PATTERN = re.compile(r"[\W\d_]")

FEATURE_COUNT_COLUMNS = ["feature", "stem", "toxic", "clean"]
PASSAGE_TYPE = pa.struct(
    [
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("log_odds", pa.float64()),
        ("p_value", pa.float64()),
    ]
)
FEATURES_TYPE = "array<struct<feature long, log_odds double>>"
SCAN_SCHEMA = "tokens long, segments array<struct<start int, end int, log_odds double, p_value double>>"


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted word and stem hashes with their log-odds, the background score, and the extreme-value parameters.

    A clean text of ``n`` tokens is expected to contain ``rate * n * exp(-decay * s)`` segments scoring at least ``s``.
    Features beyond the broadcast limit are kept in the ``further`` DataFrame.
    """

    features: np.ndarray
    log_odds: np.ndarray
    background: float
    rate: float = 1.0
    decay: float = 1.0
    further: DataFrame | None = None


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    broadcast_features: int = 1_000_000,
    prior: float = 2.0,
    min_log_odds: float = 1.5,
) -> ToxicityModel:
    """Fit a model on the full text of the labelled documents. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Null labels and ids are skipped, and an id with several labels is toxic if any of them is. Duplicates and
    near-duplicates share the weight of one example, and a word counts once per text, so repetition cannot make a word
    toxic. A stem pools the counts of its words, so rare forms are learned together, but a word that is significantly
    cleaner than its stem uses its own counts. If either class has no examples, the model is empty and detects nothing.

    Args:
        max_examples: maximum number of labels to use; larger sets are sampled by a hash of the id.
        broadcast_features: maximum number of words and stems to broadcast, most frequent first. The rest are joined
            to the texts, which gives the same scores.
        prior: Dirichlet pseudo-count per feature, split between the classes in proportion to their sizes.
        min_log_odds: minimum absolute log-odds; weaker features are dropped regardless of significance.
    """
    valid_labels = labels.select(
        cast_to_long(), (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    sample = materialize(
        bounded_sample(valid_labels, "doc_id", max_examples), "toxicity_labels"
    )
    texts = documents.select(cast_to_long(), sanitized_text())
    weights = materialize(
        _compute_example_weights(texts.join(broadcast(sample), "doc_id")),
        "toxicity_weights",
    )
    examples = texts.join(broadcast(weights), "doc_id")

    model = _fit_lexicon(examples, broadcast_features, prior, min_log_odds)
    clean_scans = _with_scan_results(
        examples.filter("NOT toxic"), model, "scan"
    ).select("weight", "scan.*")
    total_score = aggregate(
        "segments.log_odds", lit(0.0), lambda acc, score: acc + score
    )
    weighted_sums = (
        F.sum(col("weight") * metric)
        for metric in (col("tokens"), size("segments"), total_score)
    )
    # Add-one smoothing keeps the fit defined and shrinks the decay towards 1, its value for true log-odds.
    token_count, segment_count, score_sum = (
        (total or 0) + 1 for total in clean_scans.agg(*weighted_sums).first()
    )
    return replace(
        model, rate=segment_count / token_count, decay=segment_count / score_sum
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add or replace the ``passages`` and ``score`` columns, based only on each row's full ``text``.

    ``passages`` (start, end, log_odds, p_value; offsets in code points) are the segments with a p-value of at most
    ``significance``. ``score`` is derived from the product of their p-values. It lies between 0 and 1 and is at least
    0.5 if and only if there is such a passage; below that, texts are ranked by their best segment. Null or empty text
    gets the lowest score. Ties between segments go to the shortest. Identical texts get identical results, and empty
    input gives empty output. Long texts are processed in chunks, and passages can span chunk boundaries.
    """
    scanned = _with_scan_results(documents, model, "passages").withColumn(
        "passages", col("passages.segments")
    )
    passages = F.filter("passages", lambda segment: segment.p_value <= significance)
    combined_p_value = aggregate(
        passages, lit(1.0), lambda acc, passage: acc * passage.p_value
    )
    p_value = least(combined_p_value, array_min("passages.p_value"))
    return scanned.withColumns(
        {"passages": passages, "score": significance / (significance + p_value)}
    )


def find_maximal_segments(
    positions: list[int], scores: list[float], background: float
) -> list[tuple[int, int, float]]:
    """Return all maximal segments (first, last, score) of a sequence scoring ``background`` except at ``positions``.

    Each stack entry points to the nearest earlier segment that starts at a lower cumulative score, which keeps the
    scan linear.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    total, prev_position = 0.0, -1
    for position, score in zip(positions, scores, strict=True):
        first, low = position, total + (position - prev_position - 1) * background
        total = low + score
        prev_position = position
        lower_index = len(stack) - 1
        if score <= 0:
            continue
        while True:
            while lower_index >= 0 and stack[lower_index][2] >= low:
                lower_index = stack[lower_index][4]
            if lower_index < 0 or stack[lower_index][3] >= total:
                break
            del stack[lower_index + 1 :]
            first, _, low, _, lower_index = stack.pop()
        stack.append((first, position, low, total, lower_index))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


class _Tokens(NamedTuple):
    """The tokens (runs of letters) in a batch of texts. Word hashes are even and stem hashes are odd."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    stems: np.ndarray

    @classmethod
    def once_per_stretch(cls, texts: pa.Array) -> "_Tokens":
        """Tokenize the texts, deduplicating each text's words within each chunk."""
        deduplicated = []
        for tokens in cls.by_stretch(texts):
            first_indices = np.unique(tokens.words + tokens.rows, return_index=True)[1]
            deduplicated.append([column[first_indices] for column in tokens])
        return cls(*map(np.concatenate, zip(*deduplicated, strict=True)))

    @classmethod
    def by_stretch(cls, texts: pa.Array) -> Iterator["_Tokens"]:
        (joined, text_starts), start = concat_lowercase(texts, gap=1), 0
        while start < len(joined):
            end = NON_LETTER_PATTERN.search(
                joined, min(start + SLICE_BYTES, len(joined) - 1)
            ).end()
            yield cls._among(
                to_letter_code_points(joined[start:end]), text_starts - start
            )
            start = end

    @classmethod
    def _among(cls, letters: np.ndarray, text_starts: np.ndarray) -> "_Tokens":
        starts, ends = (
            np.flatnonzero(np.diff(letters > 0, prepend=False)).reshape(-1, 2).T
        )
        # A token's hash is a difference of prefix sums, rescaled so that it does not depend on the token's position.
        powers = np.cumprod(np.full(len(letters), HASH_BASE, np.uint64))
        prefix_sums, scale = (
            np.cumulative_sum(letters * powers, include_initial=True),
            powers[::-1][starts],
        )
        scale *= np.uint64(pow(HASH_BASE, -len(letters), 2**64))
        words, stems = (
            splitmix64((prefix_sums[stop] - prefix_sums[starts]) * scale)
            for stop in (ends, np.minimum(ends, starts + STEM_LENGTH))
        )
        rows = np.repeat(
            np.arange(len(text_starts)),
            np.diff(starts.searchsorted(text_starts), append=len(starts)),
        )
        offsets = text_starts[rows]
        return cls(
            rows,
            starts - offsets,
            ends - offsets,
            words.view(np.int64) & ~1,
            stems.view(np.int64) | 1,
        )


def _compute_example_weights(examples: DataFrame) -> DataFrame:
    """Return each example's ``doc_id``, label and ``weight``, the inverse of its near-duplicate count."""
    minhashes = materialize(
        examples.mapInArrow(
            _compute_minhashes, "doc_id long, toxic boolean, hash long"
        ),
        "example_hashes",
    )
    with_counts = skew_join(
        minhashes,
        minhashes.groupBy("hash", "toxic").count(),
        ["hash", "toxic"],
        "inner",
    )
    return with_counts.groupBy("doc_id", "toxic").agg(
        (1 / F.max("count")).alias("weight")
    )


def _compute_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the MinHashes of each text's trigrams. The last two tokens of a chunk carry over to the next."""
    for batch in split_batches(batches):
        signatures = np.full((NUM_MINHASHES, len(batch)), 2**64 - 1, np.uint64)
        has_token = np.zeros(len(batch), bool)
        words = np.zeros(2, np.uint64)
        rows = np.full(2, -1)
        for tokens in _Tokens.by_stretch(batch["text"]):
            words = np.append(words[-2:], tokens.words.view(np.uint64))
            rows = np.append(rows[-2:], tokens.rows)
            hashes = words[2:]
            for lag_slice in (slice(1, -1), slice(0, -2)):
                hashes = splitmix64(hashes) + words[lag_slice] * (
                    rows[lag_slice] == tokens.rows
                )
            has_token[tokens.rows] = True
            for minhashes in signatures:
                np.minimum.at(minhashes, tokens.rows, hashes := splitmix64(hashes))
        for minhashes in signatures.view(np.int64):
            yield batch.select(["doc_id", "toxic"]).append_column(
                "hash", minhashes
            ).filter(has_token)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's weighted document frequency in toxic and clean texts. A stem gets the sum over its words."""
    for batch in split_batches(batches, COUNT_BATCH_BYTES):
        tokens, weights = (
            _Tokens.once_per_stretch(batch["text"]),
            batch["weight"].to_numpy(),
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        words = pa.array(tokens.words).dictionary_encode()
        codes, stems = words.indices.to_numpy().astype(np.int64), np.empty(
            len(words.dictionary), np.int64
        )
        stems[codes] = tokens.stems
        pairs = np.sort(codes * len(batch) + tokens.rows)
        codes, rows = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], len(batch))
        word_counts = [
            np.bincount(codes, (weights * class_mask)[rows]).astype(np.float64)
            for class_mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch(
            [words.dictionary, stems, *word_counts], FEATURE_COUNT_COLUMNS
        )
        stems, stem_indices = np.unique(stems, return_inverse=True)
        stem_counts = (
            np.bincount(stem_indices, class_counts).astype(np.float64)
            for class_counts in word_counts
        )
        yield pa.record_batch([stems, stems, *stem_counts], FEATURE_COUNT_COLUMNS)


def _fit_lexicon(
    examples: DataFrame, broadcast_features: int, prior: float, min_log_odds: float
) -> ToxicityModel:
    counts = examples.mapInArrow(
        _count_features, "feature long, stem long, toxic double, clean double"
    )
    counts = (
        counts.groupBy("feature", "stem")
        .sum("toxic", "clean")
        .toDF(*FEATURE_COUNT_COLUMNS)
    )
    counts = materialize(counts, "toxicity_counts")
    total_toxic, total_clean, num_features = counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    if not total_toxic or not total_clean:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    base_rate = total_toxic / (total_toxic + total_clean)
    toxic = col("toxic")
    clean = col("clean")

    def differs_significantly_from(toxic_share: Column | float) -> Column:
        """Apply a likelihood-ratio test. By the Chernoff bound, under one feature is expected to pass by chance."""
        log_likelihood_ratio = sum(
            when(
                count > 0,
                count * log(try_divide(count, expected_share * (toxic + clean))),
            ).otherwise(0)
            for count, expected_share in (
                (toxic, toxic_share),
                (clean, 1 - toxic_share),
            )
        )
        return F.round(log_likelihood_ratio, 6) >= math.log(num_features)

    log_odds = log((toxic / base_rate + prior) / (clean / (1 - base_rate) + prior))
    is_strong = (F.abs(log_odds) >= min_log_odds) & differs_significantly_from(
        base_rate
    )
    toxic_features = counts.filter(is_strong & (log_odds > 0))
    hits_in_toxic, hits_in_clean = (
        total or 0
        for total in toxic_features.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    background = math.log(
        ((total_toxic - hits_in_toxic) / base_rate + prior)
        / ((total_clean - hits_in_clean) / (1 - base_rate) + prior)
    )

    stems = toxic_features.select(
        col("feature").alias("stem"), (toxic / (toxic + clean)).alias("stem_share")
    )
    is_cleaner_than_stem = (log_odds < 0) & differs_significantly_from(
        col("stem_share")
    )
    lexicon = skew_join(counts, stems, "stem").filter(is_strong | is_cleaner_than_stem)
    lexicon = materialize(
        lexicon.withColumns({"log_odds": log_odds, "texts": toxic + clean}), "lexicon"
    )
    most_frequent = lexicon.orderBy(desc("texts"), "feature").limit(broadcast_features)
    broadcast_table = most_frequent.toArrow().sort_by("feature")
    further = (
        lexicon.join(most_frequent, "feature", "left_anti")
        if broadcast_table.num_rows == broadcast_features
        else None
    )
    return ToxicityModel(
        broadcast_table["feature"].to_numpy(),
        broadcast_table["log_odds"].to_numpy(),
        background,
        further=further,
    )


def _with_scan_results(
    documents: DataFrame, model: ToxicityModel, name: str
) -> DataFrame:
    """Add or replace the column ``name`` with each text's scan result, a ``SCAN_SCHEMA`` struct."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        vars(replace(model, further=None))
    )

    @arrow_udf(SCAN_SCHEMA)
    def scan(texts: pa.Array, further: pa.Array) -> pa.Array:
        local_model = ToxicityModel(**broadcast_model.value)
        return pa.concat_arrays(
            [
                _find_segments(texts[rows], local_model, further[rows].flatten())
                for rows in slice_by_bytes(texts)
            ]
        )

    if model.further is None:
        return documents.withColumn(
            name, scan(sanitized_text(), array().cast(FEATURES_TYPE))
        )
    keyed = documents.select(
        struct("*").alias("row"), sanitized_text(), xxhash64("text").alias("key")
    )
    text_features = keyed.drop("row").mapInArrow(
        _extract_features, "key long, feature long"
    )
    text_features = skew_join(text_features, model.further, "feature", "inner").groupBy(
        "key"
    )
    keyed = skew_join(
        keyed,
        text_features.agg(collect_set(struct("feature", "log_odds")).alias("further")),
        "key",
    )
    return keyed.select(
        col("row").withField(name, scan("text", "further")).alias("row")
    ).select("row.*")


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for tokens in _Tokens.by_stretch(batch["text"]):
            keys = batch["key"].take(np.tile(tokens.rows, 2))
            features = np.concatenate([tokens.words, tokens.stems])
            text_features = pa.table({"key": keys, "feature": features})
            yield from text_features.group_by(
                text_features.column_names, use_threads=False
            ).aggregate([]).to_batches()


def _find_segments(
    texts: pa.Array, model: ToxicityModel, further: pa.StructArray
) -> pa.StructArray:
    lookup_tables = [
        (model.features, model.log_odds),
        tuple(map(np.asarray, further.sort(by="feature").flatten())),
    ]
    lookup_tables, token_counts, hits = (
        [table for table in lookup_tables if len(table[0])],
        np.zeros(len(texts), np.int64),
        [],
    )
    for tokens in _Tokens.by_stretch(texts):
        scores = np.zeros(len(tokens.rows))
        for features, (vocabulary, log_odds) in product(
            (tokens.stems, tokens.words), lookup_tables
        ):
            indices = vocabulary.searchsorted(features).clip(max=len(vocabulary) - 1)
            scores = np.where(
                vocabulary[indices] == features, log_odds[indices], scores
            )
        hit_indices = np.flatnonzero(scores)
        hits.append(
            [
                hit_indices + token_counts.sum(),
                scores[hit_indices],
                tokens.rows[hit_indices],
                tokens.starts[hit_indices],
                tokens.ends[hit_indices],
            ]
        )
        token_counts += np.bincount(tokens.rows, minlength=len(texts))

    positions, scores, rows, starts, ends = map(np.concatenate, zip(*hits, strict=True))
    segments: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row in np.unique(rows[scores > 0]):
        row_slice = slice(*rows.searchsorted([row, row + 1]))
        offset = positions[row_slice.start]
        for *bounds, score in find_maximal_segments(
            (positions[row_slice] - offset).tolist(),
            scores[row_slice].tolist(),
            model.background,
        ):
            first, last = positions.searchsorted(offset + bounds)
            p_value = -math.expm1(
                -model.rate * token_counts[row] * math.exp(-model.decay * score)
            )
            segments[row].append((starts[first], ends[last], score, p_value))
    return pa.StructArray.from_arrays(
        [token_counts, pa.array(segments, pa.list_(PASSAGE_TYPE))],
        ["tokens", "segments"],
    )
