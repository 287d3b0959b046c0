"""Check that skew-aware operators match their plain Spark equivalents and distribute hot keys across tasks."""

import random
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    greatest,
    lag,
    lead,
    lit,
    nullif,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from crewledger.functions.dates import timestamp_ntz_literal
from crewledger.marts.dimensions.contributors import describe_contributors
from crewledger.marts.fraud.logins import measure_travel
from crewledger.marts.onboarding.steps import time_qualification, time_registration
from crewledger.marts.readiness.events import record_events
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.joins import (
    skew_join,
    left_join_skewed_right,
    null_safe_semi_join,
    null_safe_anti_join,
    salted_join,
)
from crewledger.operators.layout import file_position_hash, sort_for_write
from crewledger.operators.ordered import with_next, with_previous
from crewledger.operators.series import repeat_rows
from crewledger.plans.run import Run
from crewledger.sources.raw import Sources
from crewledger.sources.scratch import materialize
from tests.support import simulate_shuffle_loss, rows_of

ROWS = 60_000
MAX_TASK_SHARE = 0.2


@pytest.fixture(autouse=True)
def as_on_a_large_cluster(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.minPartitionNum": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(ROWS, numPartitions=8).select(
        "id", key.alias("key"), xxhash64("id").alias("noise")
    )


def largest_task_share(df: DataFrame) -> float:
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("segmented_by_value", [True, False])
@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("operator", "plain"), [(with_previous, lag), (with_next, lead)]
)
def test_with_previous_and_with_next_match_lag_and_lead(
    spark, operator, plain, keys, segmented_by_value
):
    rng = random.Random(1)
    records = [
        (rng.choice([1, 1, 2, None]), rng.choice([None, 7, 7, 7, *range(40)]))
        for _ in range(300)
    ]
    df = spark.createDataFrame(records, "key int, at int")
    order = [asc_nulls_last("at"), "key"]
    segment = floor(col("at") / 5) if segmented_by_value else None
    expected_df = df.withColumn(
        "other",
        plain(struct("at")).over(Window.partitionBy(*keys, lit(0)).orderBy(*order)),
    )
    value_changed = ~col("at").eqNullSafe(col("other.at"))

    assert rows_of(
        operator(df, keys, order, ["at"], segment=segment, name="other")
    ) == rows_of(expected_df)
    filtered_df = operator(
        df, keys, order, ["at"], segment=segment, name="other", where=value_changed
    )
    assert rows_of(filtered_df) == rows_of(expected_df.filter(value_changed))


def test_with_previous_splits_hot_key_across_tasks(skewed):
    by_value_df = with_previous(
        skewed, ["key"], ["id"], ["noise"], segment=floor(col("id") / 500)
    )
    by_size_df = with_previous(skewed, ["key"], ["id"], ["noise"])
    baseline_df = skewed.withColumn(
        "previous", lag(struct("noise")).over(Window.partitionBy("key").orderBy("id"))
    )
    assert rows_of(by_value_df) == rows_of(by_size_df) == rows_of(baseline_df)
    assert largest_task_share(baseline_df) >= 0.5
    assert largest_task_share(by_value_df) < MAX_TASK_SHARE
    assert largest_task_share(by_size_df) < MAX_TASK_SHARE
    assert (
        largest_task_share(with_previous(skewed, [], ["id"], ["noise"]))
        < MAX_TASK_SHARE
    )
    assert (
        largest_task_share(
            with_previous(skewed.select("key").coalesce(1), [], ["key"], ["key"])
        )
        < MAX_TASK_SHARE
    )


def test_with_previous_uses_one_window_and_shuffle_without_skew(skewed):
    plan = (
        with_previous(skewed.filter("key != 0"), ["key"], ["id"], ["noise"])
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (plan.toString().count("Window ["), plan.toString().count("Exchange")) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    "query", [time_registration, time_qualification, record_events, measure_travel]
)
def test_hot_key_with_identical_timestamps_is_split_across_tasks(
    spark, empty_dir, monkeypatch, query
):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    burst_df = spark.range(ROWS, numPartitions=8).select(
        *(
            col("id").alias(name)
            for name in (
                "step_id",
                "change_id",
                "quality_id",
                "assignment_id",
                "step_order",
            )
        ),
        *(
            skewed_key.alias(f"{name}_id")
            for name in ("user", "project", "locale", "process")
        ),
        *(
            skewed_key.alias(f"{name}_process_id")
            for name in ("registration", "qualification")
        ),
        *(
            timestamp_ntz_literal(datetime(2024, 1, 1)).alias(name)
            for name in ("date_created", "date_updated", "login_at")
        ),
        *(lit(0.0).alias(name) for name in ("latitude", "longitude")),
        *(
            lit("").alias(name)
            for name in (
                "step_name",
                "step_status",
                "attribute_name",
                "attribute_value",
            )
        ),
        *(lit("").alias(name) for name in ("action_type", "new_status")),
        lit("REGISTRATION" if query is time_registration else "QUALIFICATION").alias(
            "process_type"
        ),
    )
    contributors_df = Sources(spark, empty_dir).read("contributors")
    steps_df = burst_df.drop("project_id", "locale_id")
    captured = []
    inputs = {
        "contributors": contributors_df,
        "process_steps": steps_df,
        "assignments": burst_df,
    }
    patch_target = f"{query.transform.__module__}.with_previous"
    monkeypatch.setattr(
        patch_target,
        lambda *args, **kwargs: captured.append(with_previous(*args, **kwargs))
        or captured[0],
    )
    query(
        *(
            inputs.get(dependency, burst_df.drop("locale_id"))
            for dependency in query.reads
        )
    )
    assert largest_task_share(captured[0].select("previous")) < MAX_TASK_SHARE


def test_skew_join_splits_hot_key_unlike_plain_join(skewed):
    aggregated_df = skewed.groupBy("key").agg(F.max("noise").alias("top"))
    assert largest_task_share(skewed.join(aggregated_df, "key", "left")) >= 0.5
    assert largest_task_share(skew_join(skewed, aggregated_df, "key")) < MAX_TASK_SHARE


def test_left_join_skewed_right_matches_left_join_and_splits_hot_key(spark, skewed):
    left_df = spark.createDataFrame(
        [(0, "a"), (1, "b"), (1, "c"), (2, "d"), (None, "e")], "key bigint, name string"
    )
    assert rows_of(left_join_skewed_right(left_df, skewed, "key")) == rows_of(
        left_df.join(skewed, "key", "left")
    )
    assert (
        largest_task_share(left_join_skewed_right(left_df, skewed, "key"))
        < MAX_TASK_SHARE
    )


def test_left_join_skewed_right_uses_one_join_without_skew_and_never_broadcasts(
    spark, skewed, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    left_df = spark.createDataFrame(
        [("a", 0), ("b", 1), ("b", 1), ("d", 2), ("e", None)], "name string, key bigint"
    )
    no_hot_key_df = skewed.withColumn("key", nullif("key", lit(0)))
    for right_df, join_count in ((no_hot_key_df, 1), (skewed, 2)):
        joined_df = left_join_skewed_right(left_df, right_df, "key")
        plan = joined_df._jdf.queryExecution().sparkPlan().toString()
        assert re.findall(r"\w+Join\b", plan) == ["SortMergeJoin"] * join_count
        assert rows_of(joined_df) == rows_of(
            left_df.join(right_df, "key", "left"), "name", "key", "id", "noise"
        )


@pytest.mark.parametrize(
    ("hot_left", "hot_right"), [(500, 400), (2, 100_000), (100_000, 2)]
)
def test_salted_join_splits_hot_key_across_tasks(spark, hot_left, hot_right):
    key = nullif(greatest("id", lit(-1)), lit(7)).alias("key")
    left_df = spark.range(-hot_left, 50).select(key, col("id").alias("a"))
    right_df = spark.range(-hot_right, 50).select(key, col("id").alias("b"))
    joined_df = salted_join(left_df, right_df, "key")
    assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key"))
    assert largest_task_share(joined_df) < MAX_TASK_SHARE


def test_null_safe_semi_and_anti_joins_treat_nulls_as_equal(spark):
    left_df = spark.createDataFrame([(1, None), (1, 2), (None, None)], "a int, b int")
    right_df = spark.createDataFrame([(1, None), (1, None)], "a int, b int")
    assert rows_of(null_safe_semi_join(left_df, right_df, ["a", "b"])) == Counter(
        [(1, None)]
    )
    assert rows_of(null_safe_anti_join(left_df, right_df, ["a", "b"])) == Counter(
        [(1, 2), (None, None)]
    )


def test_repeat_rows_splits_large_repeat_count_across_tasks(spark):
    df = spark.createDataFrame(
        [("a", 100_001), ("b", 1), ("c", 0), ("d", None)], "name string, times bigint"
    )
    repeated_df = repeat_rows(df, "times")
    assert rows_of(repeated_df, "name") == {("a",): 100_001, ("b",): 1}
    assert largest_task_share(repeated_df) < MAX_TASK_SHARE


def test_sort_for_write_splits_hot_key_and_duplicate_rows(skewed):
    single_file_duplicates_df = materialize(skewed.select("key").coalesce(1), "copies")
    assert largest_task_share(sort_for_write(skewed, ["key"])) < MAX_TASK_SHARE
    assert (
        largest_task_share(
            sort_for_write(single_file_duplicates_df, ["key"], file_position_hash())
        )
        < MAX_TASK_SHARE
    )


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed, capsys):
    top_n_per_key(skewed, ["key"], ["noise"]).explain()
    assert "Partial" in capsys.readouterr().out.partition("Exchange")[2]


def test_contributor_dimension_scans_activity_log_twice(spark, sample_dir):
    dimension_df = Run(spark, sample_dir).compute(describe_contributors)
    dimension_df.collect()
    final_plan = (
        dimension_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        len(re.findall(r"FileScan parquet \[\S*ip_address\S*date_created", final_plan))
        == 2
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_previous(
            df.repartition(8).select("key"), ["key"], ["key"], ["key"]
        ),
        lambda df: with_previous(df.repartition(8), [], ["noise"], ["id"]),
        lambda df: sort_for_write(df.repartition(8), ["key"]),
    ],
)
def test_sampled_range_boundaries_give_same_rows_after_shuffle_loss(
    spark, skewed, operator
):
    rdd = operator(skewed).rdd
    expected = Counter(rdd.collect())
    simulate_shuffle_loss(spark, rdd._jrdd.rdd())
    assert Counter(rdd.collect()) == expected
