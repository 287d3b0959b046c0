"""Detect secrets in text and link related credential parts, using only built-in Spark functions.

Strong matches are identifiable by their format or by the name they are assigned to. Weak matches, such as a
random-looking token, a username or a URL, are ambiguous on their own and are reported only if a complementary part
occurs nearby in the same scope. A scope ends at a blank line or a ``[section]`` header. Secrets complement identifiers
and endpoints. A URL containing a username and a password counts as three parts.
"""

from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crewledger.llm.columns import let
from crewledger.llm.spans import redact
from crewledger.operators.joins import skew_join
from crewledger.sources.scratch import materialize

# The separator between a name and its assigned value. IS also matches an optional opening quote.
ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*"""
IS = rf"""{ASSIGNMENT_OPERATOR_PATTERN}["']?"""
SECRET_NAME_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
PLAIN_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
# Secrets that are reported regardless of context.
BASE_PATTERNS = {
    "assign": f"{SECRET_NAME_PATTERN}{IS}({PLAIN_CHAR_PATTERN}+)",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
# An assigned secret containing special characters, matched up to its closing quote or, failing that, whitespace.
QUOTED_VALUE_PATTERN = "|".join(
    rf"{quote}(?=[^{quote}\n]{{6}}){PLAIN_CHAR_PATTERN}*+[^{quote}\n]++(?={quote})"
    for quote in "\"'"
)
UNQUOTED_VALUE_PATTERN = (
    rf"""["']?+(?=[^\s"']{{5}}[^\s"',;]){PLAIN_CHAR_PATTERN}*+[^\s"']*[^\s"',;]"""
)
STRONG_PATTERNS = {
    **BASE_PATTERNS,
    "value": f"{SECRET_NAME_PATTERN}{ASSIGNMENT_OPERATOR_PATTERN}(?:{QUOTED_VALUE_PATTERN}|{UNQUOTED_VALUE_PATTERN})",
}
# The username and password in a URL. Digits followed by a query or fragment are a port, not a password.
URL_USER_PATTERN = r"""[^\s"'/:@]{0,128}"""
URL_PASSWORD_PATTERN = r"""(?![0-9]+[?#])[^\s"'/]+(?=@)"""
URL_REMAINDER_PATTERN = r"""[^\s"'<>,;)]*[A-Za-z0-9/]"""
# Parts that need a complementary match: URLs and hosts, user and client ids, and generically named or random values.
WEAK_PATTERNS = {
    "endpoint": (
        rf"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]{{1,20}}+://(?!{URL_USER_PATTERN}:{URL_PASSWORD_PATTERN}){URL_REMAINDER_PATTERN}"
        rf"|(?<=@)(?<=://{URL_USER_PATTERN}:[^\s/]{{1,256}}@)(?![^\s/]*@){URL_REMAINDER_PATTERN}"
        rf"|(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){IS}[A-Za-z0-9-]++[.:][A-Za-z0-9.:-]*[A-Za-z0-9]"
    ),
    "identifier": (
        r"(?<![A-Za-z])(?i:(?:client|app|account|key)[_-]?s?id|user(?:[_-]?name)?|login|uid)"
        rf"{IS}(?<!://{URL_USER_PATTERN}:)[A-Za-z0-9_.@-]{{3,}}"
        rf"|(?<=://)(?!:){URL_USER_PATTERN}(?=:{URL_PASSWORD_PATTERN})"
    ),
    "secret": (
        rf"(?<=:)(?<=://{URL_USER_PATTERN}:){URL_PASSWORD_PATTERN}"
        rf"""|(?<![A-Za-z])(?i:pwd|pass|passphrase|key|auth|credential){ASSIGNMENT_OPERATOR_PATTERN}(?:{QUOTED_VALUE_PATTERN}|["']?[^\s"',;]{{6,}})"""
        r"|(?<![A-Za-z0-9+/_-])(?!//)(?=[A-Za-z0-9+/_-]{20})"
        r"(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]++={0,2}"
    ),
}
SPAN_KINDS = (*STRONG_PATTERNS, *WEAK_PATTERNS)
SECRET_KINDS = ("assign", "hex", "value", "secret")
SCOPE_END_PATTERN = (
    r"\n[\x20\t\r]*+(?:\n[\x20\t\r\n]*+|(?=\[[\w .-]{1,80}\][\x20\t\r]*+\n))"
)


def find_secrets(documents: DataFrame, reach: int = 200) -> DataFrame:
    """Add or replace a ``spans`` column of (kind, start, end), ordered by start and then by ``SPAN_KINDS``.

    Matches of the same kind are leftmost and non-overlapping. A weak part is reported if it is within ``reach``
    characters of a non-overlapping complementary part, unless it is a weak secret that overlaps a strong one.
    Null or empty text has no spans. Rows with null or duplicate ids are scanned normally, and parts are never
    linked across rows. Empty input returns an empty DataFrame.
    """
    joined = _with_spans(documents, documents.filter(_may_contain_secret()), reach)
    input_columns = [
        col("row")[name].alias(name) for name in documents.drop("spans").columns
    ]
    return joined.select(*input_columns, "spans")


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "<redacted>",
    reach: int = 200,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the ``text`` spans reported by ``find_secrets`` with a placeholder, keeping all rows and columns.

    If given, ``length_column`` is updated for redacted rows. Only the few texts that may contain a secret are shuffled.
    They are written unredacted to the shared scratch directory, so it needs the same access controls as the corpus.
    """
    candidates = materialize(documents.filter(_may_contain_secret()), "suspect_texts")
    row, spans = col("row"), col("spans")
    redacted = _with_spans(candidates, candidates, reach)
    redacted = redacted.withColumn(
        "row", row.withField("text", redact(row.text, spans, placeholder))
    )
    if length_column:
        length = when(size(spans) > 0, F.length(row.text)).otherwise(row[length_column])
        redacted = redacted.withColumn("row", row.withField(length_column, length))
    return documents.filter(~_may_contain_secret()).union(redacted.select("row.*"))


def _may_contain_secret() -> Column:
    """Build a prefilter: any finding needs a strong part, or a weak secret near a part containing ``:`` or ``=``."""
    text = col("text")
    is_assigned = (text.contains(":") | text.contains("=")) & text.rlike(
        f"{SECRET_NAME_PATTERN}{ASSIGNMENT_OPERATOR_PATTERN}|{WEAK_PATTERNS['secret']}"
    )
    return coalesce(
        is_assigned | text.contains("AKIA") | text.rlike(STRONG_PATTERNS["hex"]),
        lit(False),
    )


def _with_spans(documents: DataFrame, candidates: DataFrame, reach: int) -> DataFrame:
    """Return each document as a ``row`` struct with its ``spans``, scanning only ``candidates``."""
    key = struct("doc_id", xxhash64("text").alias("hash")).alias("key")
    parts = materialize(
        _extract_credential_parts(candidates.select(key, "text")), "credential_parts"
    )
    reported = parts.filter(col("kind").isin(*STRONG_PATTERNS)).union(
        _linked(parts, reach)
    )

    kind_rank = array_position(lit(list(SPAN_KINDS)), col("kind"))
    sorted_spans = sort_array(collect_list(struct("start", kind_rank, "kind", "end")))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    spans_by_key = reported.groupBy("key").agg(spans.alias("spans"))
    joined = skew_join(
        documents.select(key, struct("*").alias("row")), spans_by_key, "key"
    )
    return joined.select("row", coalesce("spans", array()).alias("spans"))


def _extract_credential_parts(texts: DataFrame) -> DataFrame:
    """Return one row per match, with ``key``, ``scope``, ``kind``, ``start`` and ``end``.

    Spark does not return match offsets, so they are computed as a running sum of match and gap lengths.
    Scopes only apply to weak parts, so scope detection is skipped for texts with no weak matches.
    """
    strong, weak = (
        concat(*starmap(_extract_matches, patterns.items()))
        for patterns in (STRONG_PATTERNS, WEAK_PATTERNS)
    )
    scope_ends = _extract_matches("scope_end", SCOPE_END_PATTERN)
    scoped_weak = let(
        weak,
        lambda parts: when(size(parts) > 0, concat(parts, scope_ends)).otherwise(parts),
    )
    matches = texts.select("key", inline(concat(strong, scoped_weak))).distinct()
    end = (
        F.sum(col("gap") + col("length"))
        .over(Window.partitionBy("key", "kind").orderBy("number"))
        .cast("int")
    )
    with_offsets = (
        matches.repartition("key")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
    )
    is_scope_end = col("kind") == "scope_end"
    scoped = with_offsets.withColumn(
        "scope", count_if(is_scope_end).over(Window.partitionBy("key").orderBy("start"))
    )
    return scoped.filter(col("is_valid") & ~is_scope_end).select(
        "key", "scope", "kind", "start", "end"
    )


def _extract_matches(kind: str, pattern: str) -> Column:
    def to_struct(match: Column, index: Column, gaps: Column) -> Column:
        is_valid = (
            F.length(regexp_extract(match, pattern, 1)) >= MIN_ASSIGNED_LENGTH
            if kind == "assign"
            else True
        )
        fields = {
            "kind": kind,
            "number": index,
            "gap": F.length(gaps[index]),
            "length": F.length(match),
        }
        return struct(
            *(
                lit(value).alias(name)
                for name, value in {**fields, "is_valid": is_valid}.items()
            )
        )

    def build_match_structs(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split("text", pattern))
        return let(
            gaps,
            lambda gaps: transform(
                matches, lambda match, index: to_struct(match, index, gaps)
            ),
        )

    return let(regexp_extract_all("text", lit(pattern), 0), build_match_structs)


def _linked(parts: DataFrame, reach: int) -> DataFrame:
    """Return weak parts with a nearby complementary part, excluding weak secrets that overlap a strong match.

    This is a range join on bins of ``reach`` characters. Parts of the same kind do not overlap, so each bin holds a
    bounded number of them and the cost is linear in text length, regardless of the number of parts.
    """

    def explode_bins(margin: int) -> Column:
        first = (col("start") - margin) / max(reach, 1)
        last = (col("end") + margin) / max(reach, 1)
        return explode(sequence(floor(first), floor(last))).alias("cell")

    weak_parts = parts.filter(col("kind").isin(*WEAK_PATTERNS)).select(
        "*", explode_bins(reach)
    )
    other_parts = parts.select(
        "key", "scope", explode_bins(0), struct("kind", "start", "end").alias("other")
    )
    gap = greatest(col("other.start") - col("end"), col("start") - col("other.end"))
    is_complement = col("kind").isin(*SECRET_KINDS) != col("other.kind").isin(
        *SECRET_KINDS
    )
    overlaps_strong = (
        (col("kind") == "secret") & col("other.kind").isin(*STRONG_PATTERNS) & (gap < 0)
    )
    return (
        weak_parts.join(other_parts, ["key", "scope", "cell"])
        .groupBy(*parts.columns)
        .agg(
            (
                bool_or(is_complement & gap.between(0, reach))
                & ~bool_or(overlaps_strong)
            ).alias("is_reported")
        )
        .filter("is_reported")
        .drop("is_reported")
    )
