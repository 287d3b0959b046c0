"""Denormalised candidate profiles for recruiter search."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewledger.marts.dimensions.contributors import describe_persons
from crewledger.marts.recruiting.candidates import list_candidates
from crewledger.operators.joins import skew_join
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.vocabulary import DEFAULT_RUN_TIME

SEARCH_COLUMNS = (
    "contributor_name",
    "age",
    "gender",
    "language_code",
    "dialect",
    "locale_country",
    "spoken_fluency",
    "written_fluency",
    "is_unsubscribed",
    "tenant",
    "days_in_status",
)


@model(list_candidates, describe_persons, "contributors", table="candidate_profiles")
def profile_candidates(
    candidates: DataFrame, persons: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Enrich candidates with person and account attributes, combined into one row per user to avoid join fan-out."""
    accounts = contributors.select(
        "user_id",
        "phone",
        col("date_created").alias("registered_at"),
        col("date_updated").alias("updated_at"),
    )
    return skew_join(
        candidates,
        persons.select("user_id", *SEARCH_COLUMNS).join(accounts, "user_id"),
        "user_id",
    )


def candidate_profiles(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish candidate profiles with name, age, phone, language, tenant, opt-out status, projects and earnings."""
    return Run(spark, source_dir, output_dir, run_time).publish(profile_candidates)
