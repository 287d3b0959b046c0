"""The team dimension, including each team's organization."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    count,
    explode,
    lit,
    nullif,
)

from crewledger.functions.text import surrogate_key
from crewledger.plans.model import RUN_TIME, model
from crewledger.plans.run import Run
from crewledger.quality.rules import unique
from crewledger.vocabulary import DEFAULT_RUN_TIME, to_business_time


@model("contributors", RUN_TIME, table="team_dim", checks=[unique("team_key")])
def describe_teams(contributors: DataFrame, run_time: datetime) -> DataFrame:
    """Derive teams from memberships, their only source, with one row per organization (tenant) and team type."""
    memberships = contributors.select(
        nullif("tenant", lit("")).alias("organization"),
        explode(array_distinct(array_compact("team_types"))).alias("team_type"),
    )
    teams = memberships.groupBy("organization", "team_type").agg(
        count("*").alias("member_count")
    )
    return teams.select(
        surrogate_key("organization", "team_type").alias("team_key"),
        "*",
        to_business_time(run_time).alias("loaded_at"),
    )


def team_dim(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish each organization's teams with their member count and a load timestamp."""
    return Run(spark, source_dir, output_dir, run_time).publish(describe_teams)
