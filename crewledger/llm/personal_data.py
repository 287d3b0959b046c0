"""PII detection by bootstrapped contextual extraction (after Agichtein and Gravano, 2000).

Validated emails, IP addresses, card numbers and phone numbers are the seeds. Every other identifier-like string is a
candidate. The words around each mention define its context patterns, and patterns and values form a bipartite graph
that Spark scores iteratively: a pattern is trusted if most of its distinct values are known PII, at a rate
significantly above the baseline. Candidates in trusted patterns are then promoted to known PII wherever they occur. A
value that matches a seed regex but fails validation is a negative example and only ever counts against a pattern.

The texts are read once. Only offsets and hashes are written to shared storage, never the raw values.
"""

import re
from collections.abc import Callable, Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    product,
    sort_array,
    sqrt,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger.functions.numbers import or_zero
from crewledger.llm.arrays import split_batches
from crewledger.llm.columns import cast_to_long, sanitized_text
from crewledger.operators.joins import skew_join
from crewledger.sources.scratch import materialize

CARD_NUMBER_LENGTHS = range(13, 20)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_valid_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_valid_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return len(digits) in CARD_NUMBER_LENGTHS and sum(luhn_terms) % 10 == 0


# The regex and validator for each seed kind. In the first two regexes, the second alternative consumes a run that
# cannot start a match, so a long run is not rescanned from each of its characters.
SEED_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"), _is_valid_ipv4),
    "card": (re.compile(r"([0-9](?:[\x20-]?[0-9])++)"), _is_valid_card_number),
    "phone": (
        re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}
DISCOVERED, REJECTED = "identifier", "rejected"
SPAN_KINDS = (*SEED_DETECTORS, DISCOVERED)

# Matches groups of digits, or a single token containing a digit or an at sign.
CANDIDATE_PATTERN = re.compile(
    r"(?<![\w@.%+/-])(?:\(?[0-9]{2,}+(?:[ ).-]{1,2}[0-9]{2,}+\b)+|(?=[\w.%+/-]*?[0-9@])[\w@.%+/-]*\w)"
)
MIN_CANDIDATE_LENGTH = 6
CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")
CONTEXT_CHARACTERS = 60
# Convergence threshold: bootstrapping stops when an iteration raises the total confidence by less than this.
MIN_GAIN = 0.01
# Minimum z-score of a pattern's known-value count, relative to the count expected by chance.
MIN_DEVIATIONS = 3
ANY_SHAPE = "any"

MENTIONS_SCHEMA = """
    doc_id long,
    mentions array<struct<
        kind string, start int, end int, value long, patterns array<struct<pattern long, fits string>>>>
"""


def find_personal_data(
    documents: DataFrame,
    min_confidence: float = 0.6,
    min_support: int = 3,
    iterations: int = 3,
    damping: float = 0.9,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (kind, start, end, confidence) for each input row.

    Spans are sorted in ``SPAN_KINDS`` order, then by start. Seeds have confidence 1. Discovered values have kind
    ``identifier`` and never overlap a seed. Null or empty text has no spans, and rows with null or duplicate ids are
    scanned normally. Evidence is counted over distinct values, so duplicate documents add none. Empty input returns
    an empty result.

    Args:
        min_confidence: minimum confidence-weighted fraction of a pattern's values that must be known PII.
        min_support: minimum number of known values a pattern must occur with.
        iterations: maximum number of rounds of pattern scoring and value promotion.
        damping: upper bound on a discovered value's confidence, which limits drift in later iterations.
    """
    schema = to_arrow_schema(StructType.fromDDL(MENTIONS_SCHEMA))
    scanned = documents.select(cast_to_long(), sanitized_text()).mapInArrow(
        lambda batches: _scan(batches, schema), MENTIONS_SCHEMA
    )
    scanned = materialize(
        scanned.withColumn("row", monotonically_increasing_id()), "mentions"
    )
    mentions = scanned.select("row", inline("mentions"))
    pii_values = _bootstrap_personal_values(
        mentions, min_confidence, min_support, iterations, damping
    )

    kind_rank = array_position(lit(list(SPAN_KINDS)), col("kind")).alias("rank")
    spans_by_row = (
        skew_join(mentions.where(col("kind") != REJECTED), pii_values, "value", "inner")
        .groupBy("row")
        .agg(
            sort_array(
                collect_list(struct(kind_rank, "kind", "start", "end", "confidence"))
            ).alias("spans")
        )
    )
    spans = coalesce(transform("spans", lambda span: span.dropFields("rank")), array())
    return scanned.join(spans_by_row, "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def _bootstrap_personal_values(
    mentions: DataFrame,
    min_confidence: float,
    min_support: int,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Expand the seed set iteratively and return each PII ``value`` with its ``confidence``."""
    edges = mentions.select(
        "value", (col("kind") == DISCOVERED).alias("is_open"), inline("patterns")
    )
    edges = edges.groupBy("value", "pattern", "fits").agg(
        bool_or("is_open").alias("is_open")
    )
    edges = materialize(edges, "pattern_graph")
    pii_values = (
        mentions.where(col("kind").isin(*SEED_DETECTORS))
        .select("value", lit(1.0).alias("confidence"))
        .distinct()
    )
    total = pii_values.count()
    for _ in range(iterations):
        trusted_patterns = _select_trusted_patterns(
            skew_join(edges, pii_values, "value"), min_confidence, min_support
        )
        promoted = skew_join(
            edges.where("is_open"), trusted_patterns, "pattern", "inner"
        )
        promoted = promoted.groupBy("value").agg(damping * _noisy_or("trust"))
        pii_values = (
            pii_values.union(promoted)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        pii_values = materialize(pii_values, "personal_values")
        previous_total = total
        if (
            total := pii_values.agg(F.sum("confidence")).first()[0] or 0
        ) < previous_total + MIN_GAIN:
            break
    return pii_values


def _select_trusted_patterns(
    edges: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Return the patterns that meet the confidence, support and significance thresholds, with their ``trust``.

    Each pattern's baseline is the PII rate among values of a compatible shape that do not occur with it.
    """
    counts = struct(
        or_zero(F.sum("confidence")).alias("known"), count("*").alias("values")
    )
    shape_totals = (
        edges.select("fits", "value", "confidence")
        .distinct()
        .groupBy("fits")
        .agg(counts.alias("all"))
    )
    patterns = edges.groupBy("pattern", "fits").agg(
        counts.alias("own"), count("confidence").alias("support")
    )
    num_known = col("own.known")
    num_values = col("own.values")
    base_rate = (col("all.known") - num_known + 1) / (
        col("all.values") - num_values + 2
    )
    is_significant = num_known - num_values * base_rate >= MIN_DEVIATIONS * sqrt(
        num_values * base_rate * (1 - base_rate)
    )
    scored = patterns.join(broadcast(shape_totals), "fits").withColumn(
        "trust", num_known / (num_values + 1)
    )
    return scored.where(
        (F.round("trust", 9) >= min_confidence)
        & (col("support") >= min_support)
        & is_significant
    )


def _noisy_or(probability_col: str) -> Column:
    return 1 - product(1 - col(probability_col))


def _scan(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = zip(
            batch["text"],
            pc.match_substring_regex(batch["text"], "[0-9@]").to_pylist(),
            strict=True,
        )
        mentions = [
            list(_extract_mentions(text.as_py())) if needs_scan else []
            for text, needs_scan in texts
        ]
        yield pa.record_batch([batch["doc_id"], mentions], schema=schema)


def _extract_mentions(text: str) -> Iterator[tuple]:
    seeds, invalid_spans = [], []
    for kind, (pattern, is_valid) in SEED_DETECTORS.items():
        for match in filter(itemgetter(1), pattern.finditer(text)):
            if is_valid(match[1]):
                seeds.append((kind, *match.span()))
            elif (
                kind != "card" or len(_extract_digits(match[1])) in CARD_NUMBER_LENGTHS
            ):
                invalid_spans.append(match.span())
    seeds_masked = _mask_spans(text, [(start, end) for _, start, end in seeds])
    invalid_masked = _mask_spans(text, invalid_spans)
    candidates = (
        (
            (
                REJECTED
                if "\0" in invalid_masked[match.start() : match.end()]
                else DISCOVERED
            ),
            *match.span(),
        )
        for match in CANDIDATE_PATTERN.finditer(seeds_masked)
        if len(match[0]) >= MIN_CANDIDATE_LENGTH
    )
    for kind, start, end in [*seeds, *candidates]:
        value = text[start:end].lower()
        before, after = (
            seeds_masked[max(start - CONTEXT_CHARACTERS, 0) : start],
            seeds_masked[end : end + CONTEXT_CHARACTERS],
        )
        patterns = [
            (_hash(pattern), shape)
            for pattern, shape in _extract_context_patterns(before, value, after)
        ]
        yield kind, start, end, _hash(value), patterns


def _mask_spans(text: str, spans: list[tuple[int, int]]) -> str:
    segments, cursor = [], 0
    for start, end in sorted(spans):
        segments += [text[cursor:start], "\0" * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]


def _extract_context_patterns(
    before: str, value: str, after: str
) -> Iterator[tuple[str, str]]:
    """Yield (pattern, shape) pairs from the words around a value.

    Two-word patterns apply to any value. One-word patterns are less specific, so they only apply to the same shape.
    """
    left = CONTEXT_WORD_PATTERN.findall(before.lower())[-2:]
    right = CONTEXT_WORD_PATTERN.findall(after.lower())[:1]
    if left:
        shape = (
            "address"
            if "@" in value
            else "code" if CONTEXT_WORD_PATTERN.search(value) else "number"
        )
        yield f"{left[-1]} <{shape}>", shape
    if len(left) == 2:
        yield f"{left[0]} {left[1]} _", ANY_SHAPE
    if left and right:
        yield f"{left[-1]} _ {right[0]}", ANY_SHAPE


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63
