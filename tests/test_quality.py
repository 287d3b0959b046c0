from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from crewledger.plans.run import CHECK_REPORT
from crewledger.quality import comparisons, rules
from crewledger.quality.audits import (
    check_column_rules,
    check_exclusive_ranges,
    check_table_equality,
)
from crewledger.quality.report import check_report
from crewledger.quality.sequences import GAP_POLICIES, range_violations, sequence_breaks
from crewledger.sources.raw import Sources
from tests.support import rows_of, read_stored_table

# Passing and failing cases across all rule types, with expected failure counts for the `rows` fixture.
EXPECTED_FAILURES = [
    (rules.not_null("name", "size"), 2),
    (rules.not_null("name", where="id < 4"), 0),
    (rules.not_empty_string("name"), 1),
    (rules.not_empty_string("kind"), 0),
    (rules.expression_holds("size > id"), 1),
    (rules.equal_columns("id", "size", where="id = 1"), 0),
    (rules.accepted_range("size", 1, 9), 0),
    (rules.accepted_range("size", 1, 9, inclusive=False), 2),
    (rules.accepted_range("size", high=4), 2),
    (rules.unique("name"), 1),
    (rules.unique("name", where="id > 1"), 0),
    (rules.unique_combination("name", "size"), 1),
    (rules.unique_combination("id", "kind"), 0),
    (rules.accepted_values("name", ["it's"]), 1),
    (rules.accepted_values("size", [1, 5, 9]), 0),
    (rules.not_accepted_values("name", ["it's", "\\"]), 1),
    (rules.not_accepted_values("id", [0]), 0),
    (rules.at_least_one("nothing"), 1),
    (rules.at_least_one("name"), 0),
    (rules.not_constant("kind"), 1),
    (rules.not_constant("nothing"), 0),
    (rules.not_null_proportion("size", at_least=0.6), 0),
    (rules.not_null_proportion("size", at_least=0.61), 1),
    (rules.not_null_proportion("size", at_least=0, at_most=0.5), 1),
    (rules.columns_match(["NOTHING", "kind", "size", "name", "id"]), 0),
    (rules.columns_match(["id"]), 1),
]


@pytest.fixture
def rows(spark):
    records = [
        (1, "it's", 1),
        (2, "it's", 5),
        (3, "", 9),
        (4, None, None),
        (5, None, None),
    ]
    df = spark.createDataFrame(records, "id int, name string, size int").coalesce(1)
    return df.withColumns({"kind": lit("x"), "nothing": lit(None).cast("int")})


def test_report_counts_failures_per_rule(rows):
    numbered_rules = [
        rule.named(str(index)) for index, (rule, _) in enumerate(EXPECTED_FAILURES)
    ]
    expected = [
        (str(index), failures, failures == 0)
        for index, (_, failures) in enumerate(EXPECTED_FAILURES)
    ]
    assert rows_of(check_report(rows, numbered_rules)) == Counter(expected)


def test_rule_returns_one_violation_per_failure(rows):
    assert [
        (rule, rule.violations(rows).count()) for rule, _ in EXPECTED_FAILURES
    ] == EXPECTED_FAILURES


def test_missing_column_fails_only_dependent_rules(spark, sample_dir, tmp_path):
    Sources(spark, sample_dir).read("contributors").drop("tenant").write.parquet(
        str(tmp_path / "contributors.parquet")
    )
    report = {
        name: tuple(result)
        for name, *result in check_column_rules(spark, str(tmp_path)).collect()
    }
    assert len(report) == 11
    assert report["accepted_values"] == (None, False)
    assert report["columns_match"] == (1, False)
    assert report["not_constant"] == (0, True)


@pytest.mark.parametrize(
    ("left", "unequal", "not_fewer"), [(0, 3, 0), (3, 0, 1), (7, 4, 4)]
)
def test_row_count_comparisons(spark, left, unequal, not_fewer):
    assert comparisons.equal_row_count(spark.range(left), spark.range(3)).first() == (
        left,
        3,
        unequal,
    )
    assert comparisons.fewer_rows_than(spark.range(left), spark.range(3)).first() == (
        left,
        3,
        not_fewer,
    )


def test_table_differences_ignores_duplicates_and_is_null_safe(spark):
    left_df = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,), (None,)], "v int")
    right_df = spark.createDataFrame([(1,), (4,), (None,)], "v int")
    diff_df = comparisons.table_differences(left_df, right_df)
    assert rows_of(diff_df) == Counter(
        [("a_minus_b", 2), ("a_minus_b", 3), ("b_minus_a", 4)]
    )
    assert comparisons.difference_failures(diff_df).first().failures == 4


def test_table_equality_check_writes_failure_count(spark, odd_dir, output_dir):
    diff_counts = rows_of(
        check_table_equality(spark, odd_dir, output_dir), "which_diff"
    )
    report_df = read_stored_table(output_dir, "check_table_equality", CHECK_REPORT)
    assert rows_of(report_df) == {(2 * max(diff_counts.values()), False): 1}


def test_range_violations_for_each_gap_policy(spark):
    ranges_df = spark.createDataFrame(
        [(1, 0, 2), (2, 2, 5), (3, 4, 6), (4, 8, 8)], "id int, lo int, hi int"
    )
    violations_df = range_violations(
        ranges_df, "lo", "hi", "id", gap_policies=list(GAP_POLICIES), allow_empty=True
    )
    assert rows_of(violations_df, "gap_policy", "id") == Counter(
        [
            ("allowed", 2),
            ("not_allowed", 2),
            ("not_allowed", 3),
            ("required", 1),
            ("required", 2),
        ]
    )
    assert rows_of(
        range_violations(ranges_df, "lo", "hi", "id"), "id", "bad_range"
    ) == Counter([(2, False), (4, True)])


def test_rejects_unknown_gap_policy(spark, sample_dir):
    with pytest.raises(ValueError, match="sometimes"):
        check_exclusive_ranges(spark, sample_dir, ["allowed", "sometimes"])


def test_sequence_breaks_with_custom_step_and_unit(spark):
    max_long = 2**63 - 1
    numbers_df = spark.createDataFrame(
        [(4,), (0,), (2,), (2,), (None,), (max_long,), (max_long,)], "v bigint"
    )
    assert rows_of(sequence_breaks(numbers_df, "v", step=2)) == Counter(
        [(2, 2), (4, max_long), (max_long, max_long)]
    )
    months_df = spark.createDataFrame(
        [(date(2024, month, 1),) for month in (1, 2, 3, 5)], "v date"
    )
    assert rows_of(sequence_breaks(months_df, "v", unit="month")) == {
        (date(2024, 3, 1), date(2024, 5, 1)): 1
    }
