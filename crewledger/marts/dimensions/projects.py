"""Dimensions for the project, customer and client hierarchy: projects belong to customers, and customers to clients."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from crewledger.functions.dates import month_start
from crewledger.functions.text import find_first_keyword
from crewledger.operators.union import union_tables
from crewledger.plans.model import RUN_TIME, model
from crewledger.plans.run import Run
from crewledger.quality.rules import not_null, unique
from crewledger.vocabulary import DEFAULT_RUN_TIME, to_business_time

# Keywords for each label in priority order; a keyword must precede any keyword that is a substring of it.
NOTE_KEYWORDS = {
    "work_mode": ("Auditor", "Not Managed", "Managed"),
    "vertical": ("Map Search", "Search", "Speech", "AI"),
}
DEFAULT_LABEL = "Needs Updating"


def _with_audit_columns(members: DataFrame, run_time: datetime) -> DataFrame:
    renamed = members.toDF("member_id", "member_name", "parent_id", "month_created")
    return renamed.withColumns(
        {
            "month_created": month_start("month_created"),
            "loaded_at": to_business_time(run_time),
        }
    )


def _build_parent_dimension(
    projects: DataFrame, key_column: str, name_column: str, parent_id: Column
) -> DataFrame:
    """Derive customers or clients, which exist only as project columns, using the highest project id's attributes."""
    return (
        projects.filter(col(key_column).isNotNull())
        .groupBy(key_column)
        .agg(
            max_by(name_column, "project_id"),
            max_by(parent_id, "project_id"),
            F.min("date_created"),
        )
    )


@model("projects", RUN_TIME, table="project_dim")
def describe_projects(projects: DataFrame, run_time: datetime) -> DataFrame:
    return _with_audit_columns(
        projects.select("project_id", "project_name", "customer_id", "date_created"),
        run_time,
    )


@model(
    "projects",
    RUN_TIME,
    table="customer_dim",
    checks=[not_null("member_id"), unique("member_id")],
)
def describe_customers(projects: DataFrame, run_time: datetime) -> DataFrame:
    return _with_audit_columns(
        _build_parent_dimension(
            projects, "customer_id", "customer_name", col("client_id")
        ),
        run_time,
    )


@model("projects", RUN_TIME, table="client_dim")
def describe_clients(projects: DataFrame, run_time: datetime) -> DataFrame:
    return _with_audit_columns(
        _build_parent_dimension(
            projects, "client_id", "client_name", lit(None).cast("bigint")
        ),
        run_time,
    )


HIERARCHY_MODELS = {
    "project": describe_projects,
    "customer": describe_customers,
    "client": describe_clients,
}


@model("projects", table="project_note_labels")
def label_projects(projects: DataFrame) -> DataFrame:
    labels = (
        find_first_keyword("internal_notes", keywords, DEFAULT_LABEL).alias(name)
        for name, keywords in NOTE_KEYWORDS.items()
    )
    return projects.select("project_id", "project_name", "customer_id", *labels)


def project_customer_client_dims(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the project, customer and client dimensions and return their union, labeled by ``dim_name``."""
    run = Run(spark, source_dir, output_dir, run_time)
    run.publish(*HIERARCHY_MODELS.values())
    dimensions = {
        name: run.table(dimension_model.table).read()
        for name, dimension_model in HIERARCHY_MODELS.items()
    }
    return union_tables(dimensions, source_column="dim_name")


def project_note_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's work mode and vertical, derived from keywords in its free-text notes."""
    return Run(spark, source_dir).compute(label_projects)
