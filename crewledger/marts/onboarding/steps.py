"""Registration and qualification steps and their durations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    desc,
    explode,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from crewledger.functions.dates import count_period_boundaries
from crewledger.functions.numbers import holds, or_zero
from crewledger.functions.parsing import parse_digits, json_value
from crewledger.marts.invoicing.lines import date_payments
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.joins import skew_join, hint_no_broadcast
from crewledger.operators.ordered import with_previous
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.quality.rules import not_null
from crewledger.sources.scratch import materialize
from crewledger.vocabulary import (
    USER_PROJECT_KEY,
    USER_PROJECT_LOCALE_KEY,
    WORKING_STATUSES,
    has_account_status,
    has_assignment_status,
)

MAX_ID_DIGITS = 18
PROCESS_KEYS = ("user_id", "process_id")
STEP_COLUMNS = (
    "step_id",
    "process_id",
    *USER_PROJECT_LOCALE_KEY,
    "step_name",
    "step_order",
    "step_status",
)


def _compute_step_durations(
    steps: DataFrame,
    assignments: DataFrame,
    process_type: str,
    partition_keys: Sequence[str],
) -> DataFrame:
    """Return the steps of ``process_type`` that match an assignment, with their project, locale and duration.

    A process creates all its steps at once, so only the first is timed from its creation. Later steps are timed from
    the previous step's ``date_updated``, partitioned by ``partition_keys``.
    """
    process_assignments = assignments.groupBy(
        "user_id", col(f"{process_type.lower()}_process_id").alias("process_id")
    ).agg(
        min_by("project_id", "assignment_id").alias("project_id"),
        min_by("locale_id", "assignment_id").alias("locale_id"),
    )
    steps = steps.filter(col("process_type") == process_type)
    steps_with_previous = with_previous(
        skew_join(steps, hint_no_broadcast(process_assignments), PROCESS_KEYS, "inner"),
        partition_keys,
        ["date_created", "step_order", "step_id"],
        ["date_updated"],
        key_source=steps.select("user_id"),
    ).withColumn("previous_updated_at", col("previous.date_updated"))
    step_order = col("step_order")
    started_at = when(step_order == 1, col("date_created")).when(
        step_order > 1, col("previous_updated_at")
    )
    duration_seconds = when(
        col("step_status") == "COMPLETE",
        count_period_boundaries("second", started_at, "date_updated"),
    )
    return steps_with_previous.withColumn("duration_seconds", duration_seconds)


@model("process_steps", "assignments", "contributors", table="qualification_steps")
def time_qualification(
    steps: DataFrame, assignments: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Compute the duration and document signature state of each qualification step.

    Steps are ordered per user and project, so the sequence continues from one process to the next.
    """
    document_code = when(col("attribute_name") == "document", col("attribute_value"))
    step_durations = _compute_step_durations(
        steps.withColumn("document_code", document_code),
        assignments,
        "QUALIFICATION",
        USER_PROJECT_KEY,
    )
    signatures_by_document = (
        contributors.select("user_id", explode("signatures").alias("document_code"))
        .groupBy("user_id", "document_code")
        .agg(count("*").cast("int").alias("signatures"))
    )
    signature_count = or_zero("signatures")
    signature_state = (
        when(signature_count == 0, "NOT_SIGNED")
        .when(signature_count == 1, "SIGNED")
        .otherwise("COSIGNED")
    )
    return skew_join(
        step_durations,
        hint_no_broadcast(signatures_by_document),
        ["user_id", "document_code"],
    ).select(
        *STEP_COLUMNS,
        "previous_updated_at",
        "duration_seconds",
        "document_code",
        signature_count.alias("signature_count"),
        signature_state.alias("signature_state"),
    )


@model(
    "process_steps",
    "assignments",
    "contributors",
    table="registration_steps",
    checks=[not_null(*USER_PROJECT_KEY)],
)
def time_registration(
    steps: DataFrame, assignments: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Compute the duration of each registration step and add its latest quiz attempt.

    Steps are ordered per process. A quiz step stores its quiz ID in the first element of a JSON array.
    """
    quiz_mapping = when(col("attribute_name") == "quiz_mapping", col("attribute_value"))
    quiz_id = parse_digits(
        json_value(quiz_mapping, "$[0].quizId"), MAX_ID_DIGITS, "bigint"
    )
    step_durations = _compute_step_durations(
        steps.withColumn("quiz_id", quiz_id), assignments, "REGISTRATION", PROCESS_KEYS
    )
    latest_attempt = F.max(
        struct(
            "attempt.date_created", "position", "attempt.quiz_result", "attempt.score"
        )
    )
    attempt_summary = (
        contributors.select(
            "user_id", posexplode("quiz_attempts").alias("position", "attempt")
        )
        .groupBy("user_id", "attempt.quiz_id")
        .agg(
            count("*").cast("int").alias("attempt_count"),
            latest_attempt.alias("latest"),
        )
    )
    return skew_join(
        step_durations, hint_no_broadcast(attempt_summary), ["user_id", "quiz_id"]
    ).select(
        *STEP_COLUMNS,
        "duration_seconds",
        "quiz_id",
        "attempt_count",
        "latest.quiz_result",
        col("latest.score").alias("quiz_score"),
    )


def _get_last_two_paying_projects(payments: DataFrame) -> DataFrame:
    """Return the project and time of each user's latest payment, and the latest payment time on any other project."""
    latest_payments = payments.groupBy(*USER_PROJECT_KEY).agg(
        F.max("last_paid_at").alias("paid_at")
    )
    return (
        top_n_per_key(
            latest_payments, ["user_id"], [desc("paid_at"), "project_id"], count=2
        )
        .groupBy("user_id")
        .agg(
            max_by("project_id", "paid_at").alias("last_payer"),
            F.max("paid_at").alias("paid_last"),
            when(count("*") == 2, F.min("paid_at")).alias("paid_by_another"),
        )
    )


@model(
    "process_steps",
    "assignments",
    "contributors",
    date_payments,
    table="registration_summary",
    checks=[not_null(*USER_PROJECT_KEY)],
)
def summarise_registrations(
    steps: DataFrame,
    assignments: DataFrame,
    contributors: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Summarise each assignment's registration duration, readiness and latest payments.

    The latest payment on another project always comes from one of the user's two most recently paid projects,
    which avoids a self-join across projects.
    """
    payments = materialize(payments, "payments")
    processes = (
        steps.filter(col("process_type") == "REGISTRATION")
        .groupBy(*PROCESS_KEYS)
        .agg(
            F.min("date_created").alias("started_at"),
            F.max("date_updated").alias("finished_at"),
            bool_and(col("step_status") == "COMPLETE").alias("is_complete"),
        )
    )
    applications = assignments.withColumnRenamed(
        "registration_process_id", "process_id"
    )
    registrations = skew_join(
        applications, hint_no_broadcast(processes), PROCESS_KEYS, "inner"
    )
    with_project_payments = skew_join(
        registrations, hint_no_broadcast(payments), USER_PROJECT_LOCALE_KEY
    )
    with_user_payments = skew_join(
        with_project_payments,
        hint_no_broadcast(_get_last_two_paying_projects(payments)),
        "user_id",
    )
    is_last_paid_project = col("last_payer") == col("project_id")
    other_project_paid_at = when(
        is_last_paid_project, col("paid_by_another")
    ).otherwise(col("paid_last"))
    duration_seconds = when(
        col("is_complete"),
        count_period_boundaries("second", "started_at", "finished_at"),
    )
    return with_user_payments.join(
        hint_no_broadcast(contributors.select("user_id", "user_status")),
        "user_id",
        "left",
    ).select(
        "assignment_id",
        "process_id",
        *USER_PROJECT_LOCALE_KEY,
        "started_at",
        "is_complete",
        duration_seconds.alias("duration_seconds"),
        holds(
            has_assignment_status("ACTIVE") & has_account_status(*WORKING_STATUSES)
        ).alias("is_ready"),
        col("last_paid_at").alias("last_paid_here"),
        other_project_paid_at.alias("last_paid_elsewhere"),
    )


def qualification_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the duration and document signature state of each qualification step."""
    return Run(spark, source_dir).compute(time_qualification)


def registration_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each registration step's duration and the latest attempt at the quiz referenced in its JSON attribute."""
    return Run(spark, source_dir).compute(time_registration)


def registration_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each registration's duration, readiness flag and latest payment times on its own and other projects."""
    return Run(spark, source_dir).compute(summarise_registrations)
