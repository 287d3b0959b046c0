"""Fuzzy matching of accounts on support tickets, quiz results and postal addresses.

Matches are counted without generating user pairs. A text, quiz history or address shared by a third of all accounts,
or a template that each fills in with their own details, therefore costs no more than a few joins.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from crewledger.functions.numbers import or_zero
from crewledger.functions.text import (
    ASCII_SEPARATORS,
    ascii_digits,
    ascii_lower,
    remove_separators,
)
from crewledger.marts.fraud.sharing import with_ring_stats
from crewledger.operators.edits import count_similar_strings, link_similar_strings
from crewledger.operators.graph import connected_components
from crewledger.operators.joins import skew_join
from crewledger.operators.similarity import (
    link_scores,
    link_sets,
    match_scores,
    match_sets,
)
from crewledger.operators.stars import to_star_edges
from crewledger.operators.union import union_tables
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.sources.scratch import materialize

MIN_TICKET_WORDS = 10
SHINGLE_SIZE = 3
MIN_TICKET_SIMILARITY = Fraction(7, 10)
MAX_SCORE_GAP = 3
MIN_SHARED_QUIZZES = 2
MIN_QUIZ_OVERLAP_RATIO = Fraction(1, 2)
MAX_STREET_EDIT_DISTANCE = 2
ADDRESS_BLOCKING_KEYS = ("postal_country", "postal_code", "house_digits")


def _extract_ticket_shingles(tickets: DataFrame) -> DataFrame:
    words = array_remove(split(ascii_lower("body"), ASCII_SEPARATORS), "").alias(
        "words"
    )
    tokenized = tickets.select("ticket_id", "user_id", words).filter(
        size("words") >= MIN_TICKET_WORDS
    )
    start_positions = sequence(lit(1), size("words") - SHINGLE_SIZE + 1)
    shingles = transform(
        start_positions,
        lambda start: array_join(F.slice("words", start, SHINGLE_SIZE), " "),
    )
    return tokenized.select("ticket_id", "user_id", shingles).toDF(
        "record", "owner", "items"
    )


def _extract_quiz_scores(contributors: DataFrame) -> DataFrame:
    attempts = contributors.select("user_id", inline("quiz_attempts"))
    return attempts.select("user_id", "quiz_id", "score").toDF("owner", "item", "score")


@model("support_tickets", table="similar_tickets")
def match_tickets(tickets: DataFrame) -> DataFrame:
    """Match users whose tickets share most of their three-word shingles."""
    return match_sets(_extract_ticket_shingles(tickets), MIN_TICKET_SIMILARITY).select(
        col("owner").alias("user_id"),
        col("matched").alias("matched_tickets"),
        col("others").alias("other_users"),
        col("similarity").alias("best_similarity"),
        col("closest").alias("closest_user_id"),
    )


@model("contributors", table="similar_quiz_histories")
def match_quiz_histories(contributors: DataFrame) -> DataFrame:
    """Match users with similar scores, in any attempt, on at least half of the quizzes either took (minimum two)."""
    return match_scores(
        _extract_quiz_scores(contributors),
        MAX_SCORE_GAP,
        MIN_SHARED_QUIZZES,
        MIN_QUIZ_OVERLAP_RATIO,
    ).select(
        col("owner").alias("user_id"),
        col("others").alias("other_users"),
        col("items").alias("shared_quizzes"),
        col("closest").alias("closest_user_id"),
        "most_shared",
    )


def normalize_address() -> dict[str, Column]:
    """Return expressions for ``ADDRESS_BLOCKING_KEYS`` and ``street``, lowercased and stripped of punctuation."""
    normalized = {
        name: remove_separators(ascii_lower(name))
        for name in ("postal_country", "postal_code", "street")
    }
    return {**normalized, "house_digits": ascii_digits("street")}


def _deduplicate_addresses(details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct addresses and a user-to-address mapping. An address's ``id`` is its lowest user ID."""
    is_complete = "postal_country != '' AND postal_code != '' AND street != ''"
    normalized = (
        details.withColumns(normalize_address())
        .filter(is_complete)
        .withColumnRenamed("street", "text")
    )
    addresses = normalized.groupBy(*ADDRESS_BLOCKING_KEYS, "text").agg(
        F.min("user_id").alias("id"), count("*").alias("users")
    )
    addresses = materialize(addresses, "addresses")
    user_addresses = materialize(
        skew_join(normalized, addresses, [*ADDRESS_BLOCKING_KEYS, "text"]).select(
            "user_id", "id", "users"
        ),
        "residents",
    )
    return addresses.withColumnRenamed("users", "weight"), user_addresses


@model("account_details", table="similar_postal_addresses")
def match_addresses(details: DataFrame) -> DataFrame:
    """Match users with the same country, postal code and house number whose streets are within two edits."""
    addresses, user_addresses = _deduplicate_addresses(details)
    fuzzy_matches = count_similar_strings(
        addresses, ADDRESS_BLOCKING_KEYS, MAX_STREET_EDIT_DISTANCE
    )
    second_user_ids = (
        user_addresses.filter("user_id != id")
        .groupBy("id")
        .agg(F.min("user_id").alias("second"))
    )
    exact_match_user_id = when(col("user_id") == col("id"), col("second")).otherwise(
        col("id")
    )
    return skew_join(
        user_addresses, fuzzy_matches.join(second_user_ids, "id", "full"), "id", "inner"
    ).select(
        "user_id",
        (col("users") - 1 + or_zero("others")).alias("other_users"),
        (col("users") - 1).alias("same_street_users"),
        coalesce(exact_match_user_id, "closest").alias("closest_user_id"),
        when(col("users") > 1, 0).otherwise(col("edits")).alias("fewest_edits"),
    )


@model("support_tickets")
def link_by_tickets(tickets: DataFrame) -> DataFrame:
    return link_sets(_extract_ticket_shingles(tickets), MIN_TICKET_SIMILARITY)


@model("contributors")
def link_by_quizzes(contributors: DataFrame) -> DataFrame:
    return link_scores(
        _extract_quiz_scores(contributors),
        MAX_SCORE_GAP,
        MIN_SHARED_QUIZZES,
        MIN_QUIZ_OVERLAP_RATIO,
    )


@model("account_details")
def link_by_addresses(details: DataFrame) -> DataFrame:
    addresses, user_addresses = _deduplicate_addresses(details)
    exact_match_edges = user_addresses.filter("user_id != id").select("user_id", "id")
    return link_similar_strings(
        addresses, ADDRESS_BLOCKING_KEYS, MAX_STREET_EDIT_DISTANCE
    ).union(exact_match_edges)


@model(link_by_tickets, link_by_quizzes, link_by_addresses, "contributors")
def find_lookalike_rings(
    by_ticket: DataFrame,
    by_quiz: DataFrame,
    by_address: DataFrame,
    contributors: DataFrame,
) -> DataFrame:
    """Group accounts into rings: connected components over all match types, identified by their lowest user ID.

    Someone who runs many accounts rarely reuses one attribute on all of them, so a ring extends beyond any single
    account's direct matches. The ``by_`` columns flag the types of direct match that each account has.
    """
    edges_by_kind = {
        "by_ticket": by_ticket,
        "by_quiz": by_quiz,
        "by_address": by_address,
    }
    edges = materialize(
        union_tables(edges_by_kind, source_column="kind"), "lookalike_links"
    )
    endpoints = edges.select(explode(array("node", "other")).alias("user_id"), "kind")
    match_flags = endpoints.groupBy("user_id").agg(
        *(bool_or(col("kind") == kind).alias(kind) for kind in edges_by_kind)
    )
    members = connected_components(to_star_edges(edges.select("node", "other")))
    return with_ring_stats(members, contributors).join(match_flags, "user_id")


def similar_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return accounts with near-duplicate support tickets and the number of other accounts each one matches."""
    return Run(spark, source_dir).compute(match_tickets)


def similar_quiz_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return accounts with near-duplicate quiz results, tolerating extra attempts, along with their shared quizzes."""
    return Run(spark, source_dir).compute(match_quiz_histories)


def similar_postal_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return accounts with near-duplicate postal addresses, tolerating typos and ignoring case and punctuation."""
    return Run(spark, source_dir).compute(match_addresses)


def lookalike_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rings of accounts linked by similar tickets, quiz results or addresses, with malicious member counts."""
    return Run(spark, source_dir).compute(find_lookalike_rings)
