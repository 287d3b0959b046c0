"""Hiring targets (headcount) per project."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, posexplode

from crewledger.functions.text import full_name
from crewledger.marts.lookups import locales
from crewledger.operators.joins import skew_join, hint_no_broadcast
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.vocabulary import is_enabled

GRAIN = ("project_id", "locale_code", "hiring_country", "owner_name", "priority")


@model("projects", table="hiring_target_fact")
def list_targets(projects: DataFrame) -> DataFrame:
    return projects.select(
        "project_id",
        "customer_id",
        "project_status",
        posexplode("hiring_targets").alias("target_no", "target"),
    ).select("project_id", "target_no", "customer_id", "project_status", "target.*")


@model(list_targets, "contributors", "lookups", table="hiring_target_totals")
def total_targets(
    targets: DataFrame, contributors: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Sum open headcount, resolving each owner email to its oldest account to avoid join fan-out on shared emails."""
    owners = contributors.groupBy(col("email").alias("owner_email")).agg(
        min_by(full_name(), "user_id").alias("owner_name")
    )
    return (
        skew_join(
            targets.filter(is_enabled() & (col("headcount") > 0)),
            hint_no_broadcast(owners),
            "owner_email",
        )
        .groupBy(*GRAIN)
        .agg(F.sum("headcount").alias("headcount"))
        .join(locales(lookups), "locale_code", "left")
        .select(
            *GRAIN,
            "locale_id",
            "locale_name",
            "language_code",
            "locale_country",
            "headcount"
        )
    )


def hiring_target_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every hiring target as entered, with its project's customer and status."""
    return Run(spark, source_dir).compute(list_targets)


def hiring_target_totals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish enabled projects' open targets by locale, country, owner and priority, plus the detail fact table."""
    return Run(spark, source_dir, output_dir).publish(total_targets, list_targets)
