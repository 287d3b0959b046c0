"""Predefined data quality audits for the raw tables and the readiness fact table."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, lit, to_date

from crewledger.functions.dates import timestamp_ago, hour_start, add_interval
from crewledger.functions.numbers import or_zero
from crewledger.marts.readiness.events import GAIN_ACTIONS, LOSS_ACTIONS, record_events
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.union import union_by_name, union_tables
from crewledger.plans.model import model
from crewledger.plans.run import CHECK_REPORT, Run
from crewledger.quality import comparisons, rules
from crewledger.quality.report import (
    find_row_violations,
    check_report,
    with_passed_flag,
)
from crewledger.quality.sequences import GAP_POLICIES, range_violations, sequence_breaks
from crewledger.sources.raw import Sources, declared_schema
from crewledger.vocabulary import (
    DEFAULT_RUN_TIME,
    LOG_ORDER_COLUMNS,
    USER_PROJECT_KEY,
    USER_PROJECT_LOCALE_KEY,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RuleTarget:
    """The raw table, optional column and row filter that a rule applies to."""

    table: str
    column: str | None = None
    where: str = rules.ALL_ROWS

    def read(self, sources: Sources) -> DataFrame:
        return sources.read(self.table).filter(self.where)

    def countable(self, sources: Sources) -> DataFrame:
        """Return the filtered rows, or the distinct values of ``column`` if set. Unused columns may be missing."""
        df = sources.read_intact_columns(self.table).filter(self.where)
        return df.select(self.column).distinct() if self.column else df


ACTIVE_ACCOUNTS = "user_status = 'ACTIVE'"
CONTRIBUTOR_RULES = {
    "not_null": rules.not_null("email"),
    "unique": rules.unique("email"),
    "not_null_where": rules.not_null("payee_code", where=ACTIVE_ACCOUNTS),
    "unique_where": rules.unique("email", where=ACTIVE_ACCOUNTS),
    "accepted_values": rules.accepted_values(
        "tenant", ["open-crowd", "managed-crowd", "agency"]
    ),
    "not_accepted_values": rules.not_accepted_values("country", ["ZZ", ""]),
    "not_empty_string": rules.not_empty_string("first_name"),
    "at_least_one": rules.at_least_one("termination_reason"),
    "not_constant": rules.not_constant("user_status"),
    "not_null_proportion": rules.not_null_proportion("phone", at_least=0.9),
}

COUNT_RULES: dict[
    str, tuple[Callable[[DataFrame, DataFrame], DataFrame], RuleTarget, RuleTarget]
] = {
    "log_delivered_once": (
        comparisons.equal_row_count,
        RuleTarget("activity_log"),
        RuleTarget("activity_log", "log_id"),
    ),
    "accounts_logged": (
        comparisons.equal_row_count,
        RuleTarget("contributors"),
        RuleTarget("status_changes", "user_id", "project_id IS NULL"),
    ),
    "invoices_below_lines": (
        comparisons.fewer_rows_than,
        RuleTarget("invoices"),
        RuleTarget("invoice_lines"),
    ),
    "assignments_below_contributors": (
        comparisons.fewer_rows_than,
        RuleTarget("assignments"),
        RuleTarget("contributors"),
    ),
}

MAX_AGE_DAYS = 1
FRESHNESS_RULES = {
    "activity_fresh": RuleTarget("activity_log", "date_created"),
    "projects_fresh": RuleTarget("projects", "date_created"),
}
TABLE_RULE_COLUMNS = {
    "left_count": "bigint",
    "right_count": "bigint",
    "most_recent": "timestamp_ntz",
    "failures": "bigint",
}

# Row-level rules per table. The target's column is the row ID.
ROW_RULES = {
    RuleTarget("invoice_lines", "line_id"): [
        rules.expression_holds("work_end >= work_start", where="NOT is_special").named(
            "work_in_order"
        ),
        rules.accepted_range("units", 0, 1000).named("units_range"),
        rules.accepted_range("dollar_amount", 0, 140, inclusive=False).named(
            "dollar_range"
        ),
    ],
    RuleTarget("invoices", "invoice_id"): [
        rules.equal_columns(
            "amount_paid", "amount_authorized", "invoice_status = 'PAID'"
        ).named("paid_as_authorized"),
        rules.accepted_range("amount_paid", low=0).named("paid_minimum"),
    ],
}

# Foreign key relationships, as (child rows, eligible parent rows).
RELATIONSHIPS = {
    "assignment_user": (
        RuleTarget("assignments", "user_id"),
        RuleTarget("contributors", "user_id"),
    ),
    "active_assignment_project": (
        RuleTarget("assignments", "project_id", "assignment_status = 'ACTIVE'"),
        RuleTarget("projects", "project_id", "project_status = 'ENABLED'"),
    ),
    "assignment_locale": (
        RuleTarget("assignments", "locale_id"),
        RuleTarget("lookups", "lookup_id", "kind = 'locale'"),
    ),
    "activity_user": (
        RuleTarget("activity_log", "user_id"),
        RuleTarget("contributors", "user_id"),
    ),
    "line_invoice": (
        RuleTarget("invoice_lines", "invoice_id"),
        RuleTarget("invoices", "invoice_id"),
    ),
    "line_assignment": (
        RuleTarget("invoice_lines", "assignment_id", "NOT is_special"),
        RuleTarget("assignments", "assignment_id", "effective_rate IS NOT NULL"),
    ),
    "quality_login": (
        RuleTarget("ip_feed", "login_id", "feed_name = 'quality'"),
        RuleTarget("activity_log", "log_id", "activity_type = 'LOGIN'"),
    ),
}

FIRST_YEAR_DAYS = 365
# Maps each readiness action to the assignment date column that implies it. Other actions have an expected count of 0.
EXPECTED_DATE_COLUMNS = {"project_on": "active_date", "project_off": "revoked_date"}


@model(record_events, "contributors", "assignments")
def compare_first_year_events(
    events: DataFrame, contributors: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return each account's first-year readiness event counts that differ from those its assignment dates imply."""
    windows_df = contributors.select(
        "user_id",
        col("date_created").alias("window_start"),
        add_interval("date_created", FIRST_YEAR_DAYS, "day").alias("window_end"),
    )
    expected_counts_df = (
        assignments.join(windows_df, "user_id")
        .groupBy("user_id")
        .agg(
            *(
                count_if(
                    (col(date_col) > col("window_start"))
                    & (col(date_col) < col("window_end"))
                ).alias(action)
                for action, date_col in EXPECTED_DATE_COLUMNS.items()
            )
        )
    )
    count_cols = [
        (or_zero(action) if action in EXPECTED_DATE_COLUMNS else lit(0)).alias(action)
        for action in (*GAIN_ACTIONS, *LOSS_ACTIONS)
    ]
    expectations_df = windows_df.join(expected_counts_df, "user_id", "left").unpivot(
        windows_df.columns, count_cols, "action_type", "expected_count"
    )
    mismatches_df = comparisons.event_count_mismatches(
        events, expectations_df, ["user_id", "action_type"], "date_created"
    )
    return mismatches_df.select(
        "user_id", "action_type", "expected_count", "actual_count"
    )


def check_column_rules(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the column rules on the contributors table as delivered and write each rule's failure count."""
    run = Run(spark, source_dir, output_dir)
    column_rules = [rule.named(name) for name, rule in CONTRIBUTOR_RULES.items()]
    column_rules.append(rules.columns_match(declared_schema("contributors").names))
    report_table = run.table("check_column_rules")
    report_table.replace(
        check_report(run.sources.read_as_found("contributors"), column_rules)
    )
    return report_table.read()


def _apply_table_rule(name: str, sources: Sources, run_time: datetime) -> DataFrame:
    if name in COUNT_RULES:
        compare, left, right = COUNT_RULES[name]
        return compare(left.countable(sources), right.countable(sources))
    target = FRESHNESS_RULES[name]
    df = sources.read_intact_columns(target.table).filter(target.where)
    return comparisons.check_freshness(
        df, target.column, timestamp_ago(run_time, MAX_AGE_DAYS, "day")
    )


def check_table_rules(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the row count and freshness checks and write the results.

    A rule whose table or column is missing fails with null counts; the remaining rules still run.
    """
    run = Run(spark, source_dir, output_dir)
    null_result_df = spark.range(1).select(
        *(
            lit(None).cast(dtype).alias(name)
            for name, dtype in TABLE_RULE_COLUMNS.items()
        )
    )
    results = {}
    for name in (*COUNT_RULES, *FRESHNESS_RULES):
        try:
            results[name] = _apply_table_rule(name, run.sources, run_time)
        except (AnalysisException, FileNotFoundError) as error:
            log.warning(
                "Check %s cannot be evaluated: %s", name, str(error).splitlines()[0]
            )
            results[name] = null_result_df
    columns = ["check_name", *TABLE_RULE_COLUMNS]
    report_table = run.table("check_table_rules")
    report_table.replace(
        with_passed_flag(
            union_tables(results, source_column="check_name").select(*columns)
        )
    )
    return report_table.read()


def check_row_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the invoices and invoice lines that violate an expression, range or expected-value rule."""
    sources = Sources(spark, source_dir)
    return union_by_name(
        find_row_violations(target.read(sources), row_rules, target.column)
        for target, row_rules in ROW_RULES.items()
    )


def check_table_equality(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile assignments with their latest logged status and write the differences and a companion failure score."""
    run = Run(spark, source_dir, output_dir)
    current_df = run.sources.read("assignments").select(
        *USER_PROJECT_KEY, col("assignment_status").alias("compared_status")
    )
    changes_df = run.sources.read("status_changes").filter(
        col("project_id").isNotNull()
    )
    latest_df = top_n_per_key(
        changes_df, USER_PROJECT_KEY, [desc(column) for column in LOG_ORDER_COLUMNS]
    )
    logged_df = latest_df.withColumnRenamed("new_status", "compared_status")

    diff_table = run.table("check_table_equality")
    diff_table.replace(comparisons.table_differences(current_df, logged_df))
    diff_table.companion(CHECK_REPORT).replace(
        with_passed_flag(comparisons.difference_failures(diff_table.read()))
    )
    return diff_table.read()


def check_cardinality_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the users whose registration counts differ between ``assignments`` and ``process_steps``."""
    sources = Sources(spark, source_dir)
    assignments_df = sources.read("assignments").filter(
        col("registration_process_id").isNotNull()
    )
    first_steps_df = sources.read("process_steps").filter(
        "process_type = 'REGISTRATION' AND step_order = 1"
    )
    diff_df = comparisons.cardinality_differences(
        assignments_df,
        first_steps_df,
        "user_id",
        labels=("assignments", "process_steps"),
    )
    return diff_df.withColumnRenamed("which_diff", "side")


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check referential integrity and return the foreign key values that have no eligible parent row."""
    sources = Sources(spark, source_dir)
    orphans_by_check = {
        name: comparisons.find_orphan_keys(
            child.read(sources), child.column, parent.read(sources), parent.column
        )
        for name, (child, parent) in RELATIONSHIPS.items()
    }
    return union_tables(orphans_by_check, source_column="check_name")


def check_exclusive_ranges(
    spark: SparkSession,
    source_dir: str,
    gap_policies: Sequence[str] = tuple(GAP_POLICIES),
) -> DataFrame:
    """Return, per gap policy, the billed work intervals that are invalid or conflict with the assignment's next one."""
    lines_df = Sources(spark, source_dir).read("invoice_lines")
    intervals_df = lines_df.filter(
        "NOT is_special AND (work_start IS NOT NULL OR work_end IS NOT NULL)"
    )
    return range_violations(
        intervals_df,
        "work_start",
        "work_end",
        "line_id",
        partition_by=["assignment_id"],
        gap_policies=gap_policies,
    )


def check_sequential_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gaps and duplicates in the activity log's IDs, and gaps in its hourly coverage."""
    activity_df = Sources(spark, source_dir).read("activity_log")
    hours_df = activity_df.select(hour_start("date_created").alias("hour")).distinct()
    id_breaks_df = sequence_breaks(activity_df, "log_id")
    hour_breaks_df = sequence_breaks(
        hours_df, "hour", unit="hour", segment=to_date("hour")
    )
    breaks_by_check = {
        "log_id": id_breaks_df.toDF("previous_id", "log_id"),
        "hour": hour_breaks_df.toDF("previous_hour", "log_hour"),
    }
    return union_tables(breaks_by_check, source_column="check_name")


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the duplicate (user, project, locale) keys in ``assignments``."""
    return rules.unique_combination(*USER_PROJECT_LOCALE_KEY).violations(
        Sources(spark, source_dir).read("assignments")
    )


def check_expected_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the (contributor, action) pairs whose first-year readiness event count differs from the expected count."""
    return Run(spark, source_dir).compute(compare_first_year_events)
