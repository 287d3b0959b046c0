"""Running lists of rules."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from crewledger.operators.union import union_by_name
from crewledger.quality.rules import RowRule, Rule, TableRule

log = logging.getLogger(__name__)


def check_report(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``check_name``, its number of ``failures`` and whether it ``passed``.

    All rules that are a single aggregate share one scan. A rule that cannot be evaluated, for instance because
    its column is gone, fails with a null count and does not keep the others from running.
    """
    in_one_scan: list[RowRule | TableRule] = []
    results: list[DataFrame] = []
    for rule in rules:
        try:
            violations = rule.violations(rows)
        except AnalysisException as error:
            log.warning(
                "Check %s cannot be evaluated: %s", rule.name, error.getCondition()
            )
            results.append(
                rows.sparkSession.range(1).select(
                    _outcomes(_build_result_struct(rule, lit(None)))
                )
            )
            continue
        if isinstance(rule, RowRule | TableRule):
            in_one_scan.append(rule)
        else:
            results.append(
                violations.agg(_outcomes(_build_result_struct(rule, count("*"))))
            )
    if in_one_scan:
        needs_all_rows = any(isinstance(rule, TableRule) for rule in in_one_scan)
        scanned = rows if needs_all_rows else _filter_failing_rows(rows, in_one_scan)
        results.append(
            scanned.agg(
                _outcomes(
                    *(
                        _build_result_struct(rule, rule.failure_count())
                        for rule in in_one_scan
                    )
                )
            )
        )
    return with_passed_flag(union_by_name(results).select(inline("outcomes")))


def find_row_violations(
    rows: DataFrame, rules: Sequence[RowRule], row_id: str
) -> DataFrame:
    """``check_name`` and ``row_id`` for every rule that a row breaks, from one scan."""
    broken = array_compact(
        array(*(when(expr(rule.broken), rule.name) for rule in rules))
    )
    return _filter_failing_rows(rows, rules).select(
        explode(broken).alias("check_name"), col(row_id).alias("row_id")
    )


def with_passed_flag(results: DataFrame) -> DataFrame:
    return results.withColumn("passed", col("failures").eqNullSafe(0))


def _filter_failing_rows(rows: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """As a filter, the rules reach the files, whose statistics often show that no row can break them."""
    return rows.filter(" OR ".join(f"({rule.broken})" for rule in rules))


def _build_result_struct(rule: Rule, failures: Column) -> Column:
    return struct(
        lit(rule.name).alias("check_name"), failures.cast("bigint").alias("failures")
    )


def _outcomes(*outcomes: Column) -> Column:
    return array(*outcomes).alias("outcomes")
