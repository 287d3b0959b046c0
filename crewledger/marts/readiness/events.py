"""Build the readiness events fact table from the raw status log: who gained or lost readiness on each project."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from crewledger.functions.dates import add_interval
from crewledger.functions.numbers import holds
from crewledger.operators.joins import (
    skew_join,
    null_safe_join,
    hint_no_broadcast,
    salted_join,
)
from crewledger.operators.ordered import with_previous
from crewledger.operators.timeline import state_changes
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.quality.rules import not_null
from crewledger.sources.scratch import materialize
from crewledger.vocabulary import (
    ACCOUNT_STATUSES,
    ASSIGNMENT_STATUSES,
    LOG_ORDER_COLUMNS,
    USER_PROJECT_KEY,
    USER_PROJECT_LOCALE_KEY,
    WORKING_STATUSES,
)

GAIN_ACTIONS = ("project_on", "account_on")
LOSS_ACTIONS = ("project_off", "account_off", "project_rejected")
EVENT_COLUMNS = ("action_type", "new_status", "date_created")
GRACE_SECONDS = 1


def is_gain() -> Column:
    return col("action_type").isin(*GAIN_ACTIONS)


@model("status_changes")
def find_switches(status_changes: DataFrame) -> DataFrame:
    """Extract the on/off transitions of accounts and project assignments from the status log.

    Rows with a null ``project_id`` are account-level. Statuses that are not valid for a row's level are ignored.
    """
    status = col("new_status")
    is_account = col("project_id").isNull()
    is_valid = when(is_account, status.isin(*ACCOUNT_STATUSES)).otherwise(
        status.isin(*ASSIGNMENT_STATUSES)
    )
    is_on = when(is_account, status.isin(*WORKING_STATUSES)).otherwise(
        status == "ACTIVE"
    )
    status_log = status_changes.filter(is_valid).select(
        "change_id", *USER_PROJECT_KEY, "new_status", "date_created"
    )
    transitions = state_changes(
        status_log.withColumn("is_on", is_on),
        USER_PROJECT_KEY,
        LOG_ORDER_COLUMNS,
        "is_on",
    )
    action = concat(
        when(is_account, "account").otherwise("project"),
        when(is_on, "_on").otherwise("_off"),
    )
    return transitions.withColumn("action_type", action).select(
        "change_id", *USER_PROJECT_KEY, *EVENT_COLUMNS
    )


def _add_grace_period(project_off_time: Column) -> Column:
    """Add a grace period so an account closure is not masked by the project removals logged just before it."""
    return add_interval(project_off_time, GRACE_SECONDS, "second")


@model(find_switches)
def mark_series(switches: DataFrame) -> DataFrame:
    """Aggregate each account's or assignment's transitions into the boundary timestamps used for reconciliation.

    The rules only check whether *any* transition precedes or follows a given time, so a min or max is enough.
    This avoids comparing transitions pairwise, however often the status changes.
    """
    event_time = col("date_created")
    first_off = col("first_off")
    last_off = col("last_off")
    off_bounds = (
        switches.filter(~is_gain())
        .groupBy(*USER_PROJECT_KEY)
        .agg(F.min(event_time).alias("first_off"), F.max(event_time).alias("last_off"))
    )
    return (
        null_safe_join(
            switches.filter(is_gain()),
            hint_no_broadcast(off_bounds),
            USER_PROJECT_KEY,
            "left",
        )
        .groupBy(*USER_PROJECT_KEY, "last_off")
        .agg(
            F.min(event_time).alias("first_on"),
            F.min(when(event_time > first_off, event_time)).alias("on_again"),
            F.min(when(event_time > _add_grace_period(first_off), event_time)).alias(
                "on_after_grace"
            ),
            F.min(when(event_time >= last_off, event_time)).alias("on_for_good"),
        )
    )


def _is_null_or_after_event(off_time: Column) -> Column:
    return off_time.isNull() | (off_time > col("date_created"))


def _when_action_type(**conditions: Column) -> Column:
    return coalesce(
        *(
            when(col("action_type") == action, holds(cond))
            for action, cond in conditions.items()
        )
    )


@model(find_switches, mark_series)
def reconcile_levels(switches: DataFrame, series: DataFrame) -> DataFrame:
    """Keep the transitions that occurred while the other level (account or project) was active.

    Account transitions fan out to each of the user's projects. A level counts as active if it had been activated
    and either was never deactivated, was last deactivated after the event, or had already been reactivated.
    """
    series = materialize(series, "series")
    is_account = col("project_id").isNull()
    event_time, first_on, last_off, on_again = map(
        col, ["date_created", "first_on", "last_off", "on_again"]
    )
    is_project_active = _when_action_type(
        account_on=(first_on < event_time)
        & (_is_null_or_after_event(last_off) | (on_again < event_time)),
        account_off=(first_on <= event_time)
        & (
            _is_null_or_after_event(_add_grace_period(last_off))
            | (col("on_after_grace") <= event_time)
        ),
    )
    passes_account_check = _when_action_type(
        project_on=(first_on <= event_time)
        & (_is_null_or_after_event(last_off) | (on_again <= event_time)),
        project_off=(first_on <= event_time)
        & (_is_null_or_after_event(last_off) | (col("on_for_good") <= event_time)),
        account_on=(first_on == event_time) | (on_again <= event_time),
        account_off=lit(True),
    )

    columns = ["change_id", "project_id", "user_id", *EVENT_COLUMNS]
    account_events = salted_join(
        switches.filter(is_account).drop("project_id"),
        series.filter(~is_account),
        "user_id",
    )
    candidates = (
        account_events.filter(is_project_active)
        .select(*columns)
        .unionByName(switches.filter(~is_account))
    )
    accounts = series.filter(is_account).drop("project_id")
    return (
        skew_join(candidates, hint_no_broadcast(accounts), "user_id", "inner")
        .filter(passes_account_check)
        .select(*columns)
    )


@model(
    reconcile_levels,
    "assignments",
    table="readiness_events",
    checks=[not_null(*USER_PROJECT_KEY)],
)
def record_events(reconciled: DataFrame, assignments: DataFrame) -> DataFrame:
    """Deduplicate losses across levels, distinguish rejections from revocations, and emit each event per locale."""
    action = col("action_type")
    prev_action = col("previous.action_type")
    is_duplicate_loss = holds(
        action.isin(*LOSS_ACTIONS)
        & prev_action.isin(*LOSS_ACTIONS)
        & (action != prev_action)
    )
    reconciled = materialize(reconciled, "reconciled")
    events = with_previous(
        reconciled,
        USER_PROJECT_KEY,
        LOG_ORDER_COLUMNS,
        ["action_type"],
        where=~is_duplicate_loss,
    )
    is_rejection = (action == "project_off") & (col("new_status") != "REVOKED")
    labelled = events.withColumn(
        "action_type", when(is_rejection, "project_rejected").otherwise(action)
    )
    return skew_join(
        labelled,
        hint_no_broadcast(assignments.select(*USER_PROJECT_LOCALE_KEY).distinct()),
        USER_PROJECT_KEY,
    ).select("change_id", "project_id", "locale_id", "user_id", *EVENT_COLUMNS)


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the on/off transitions from the account and project status logs as a single timeline."""
    return Run(spark, source_dir).compute(find_switches)


def readiness_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the transitions that count as a user gaining or losing readiness to work on a project."""
    return Run(spark, source_dir).compute(reconcile_levels)


def readiness_events(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish readiness, revocation and rejection events by user, project and locale."""
    return Run(spark, source_dir, output_dir).publish(record_events)
