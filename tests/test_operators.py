import operator
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit

from crewledger.operators.columns import columns_except, empty_strings_to_null
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.histogram import histogram
from crewledger.operators.nested import child_rows
from crewledger.operators.reshape import (
    column_names,
    frequent_values,
    melt,
    pivot_columns,
)
from crewledger.operators.series import date_spine, number_series
from crewledger.operators.timeline import daily_balance
from crewledger.operators.union import union_tables
from tests.support import rows_of


def test_top_n_per_key_keeps_whole_rows_with_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, None), (None, 1, "b"), (None, 3, "c")],
        "k int, v int, x string",
    )
    assert rows_of(top_n_per_key(df, ["k"], [desc("v")])) == Counter(
        [(1, 2, None), (None, 3, "c")]
    )


def test_column_helpers_derive_columns_from_schema(spark):
    df = spark.createDataFrame(
        [(0, "", " ", "x")], "id int, `a.b` string, c string, Secret string"
    )
    result_df = empty_strings_to_null(df).select(
        columns_except(df, ["SECRET"], prefix="p_", suffix="_s")
    )
    assert result_df.first().asDict() == {"p_id_s": 0, "p_a.b_s": None, "p_c_s": " "}


@pytest.fixture
def tables(spark):
    return {
        "old": spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string"),
        "new": spark.createDataFrame([(3, True)], "ID bigint, active boolean"),
    }


def test_union_matches_columns_by_name(tables):
    union_df = union_tables(tables, where="id > 1")
    assert union_df.dtypes == [
        ("source_table", "string"),
        ("id", "bigint"),
        ("name", "string"),
        ("active", "boolean"),
    ]
    assert rows_of(union_df) == Counter([("old", 2, "b", None), ("new", 3, None, True)])


def test_union_selects_and_casts_columns(tables):
    union_df = union_tables(
        tables, include=["Id"], types={"id": "string"}, source_column=None
    )
    assert rows_of(union_df) == Counter([("1",), ("2",), ("3",)])


def test_union_rejects_invalid_arguments(tables):
    with pytest.raises(ValueError, match="either"):
        union_tables(tables, include=["id"], exclude=["name"])
    with pytest.raises(ValueError, match="No column"):
        union_tables(tables, exclude=["id", "name", "active"])
    with pytest.raises(ValueError, match="no tables"):
        union_tables({})


def test_frequent_values_breaks_ties_by_value(spark):
    df = spark.createDataFrame(
        [("b",), ("a",), ("Z",), ("c",), ("c",), (None,), (None,), (None,)], "v string"
    )
    assert frequent_values(df, "v", 3) == ["c", "Z", "a"]


def test_generated_column_names_never_collide():
    names = column_names(["a b", "a_b_3", "A-B", "", "é", "it's"], prefix="n_")
    assert names == ["n_a_b", "n_a_b_3", "n_a_b_3_3", "n_blank", "n_blank_5", "n_it_s"]


def test_pivot_with_custom_comparisons_and_aggregates(spark):
    df = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "size int, owner string")
    pivoted_df = df.agg(
        *pivot_columns(
            "size",
            [2, 9],
            count_distinct,
            "owner",
            compare=operator.le,
            prefix="up_to_",
        ),
        *pivot_columns("owner", ["y", "z"], F.sum, "size", otherwise=0),
    )
    assert pivoted_df.first().asDict() == {"up_to_2": 1, "up_to_9": 2, "y": 3, "z": 0}


def test_melt_keeps_nulls(spark):
    df = spark.createDataFrame(
        [(1, True, None, "x")], "id int, flag boolean, size int, junk string"
    )
    assert rows_of(melt(df, ["id"], remove=["JUNK"])) == Counter(
        [(1, "flag", "true"), (1, "size", None)]
    )


def test_number_series(spark):
    assert rows_of(number_series(spark, 3)) == Counter([(1,), (2,), (3,)])
    with pytest.raises(ValueError, match="1 or later"):
        number_series(spark, 0)


@pytest.mark.parametrize(
    ("unit", "end", "days"),
    [
        ("day", datetime(2024, 2, 2), [(1, 31), (2, 1)]),
        ("week", datetime(2024, 2, 8), [(1, 31), (2, 7)]),
        ("month", datetime(2024, 4, 1), [(1, 31), (2, 29), (3, 31)]),
        ("day", datetime(2024, 1, 1), []),
    ],
)
def test_date_spine_is_end_exclusive(spark, unit, end, days):
    spine_df = date_spine(spark, unit, datetime(2024, 1, 31), end)
    assert rows_of(spine_df) == Counter((datetime(2024, *day),) for day in days)


def test_histogram_includes_empty_and_out_of_range_buckets(spark):
    df = spark.createDataFrame([(-1,), (0,), (4,), (15,), (None,)], "v int")
    assert rows_of(histogram(df, "v", 0, 15, 3)) == Counter(
        [
            (0, None, 0, 1, -1),
            (1, 0, 5, 2, 4),
            (2, 5, 10, 0, 0),
            (3, 10, 15, 0, 0),
            (4, 15, None, 1, 15),
        ]
    )


def test_child_rows_include_array_index_for_each_level(spark):
    documents_df = spark.createDataFrame(
        [(1, [(["a", None],), None, ([],), (["b"],)]), (2, None)],
        "id int, parts array<struct<tags: array<string>>>",
    )
    actual = rows_of(
        child_rows(documents_df, ["parts", "tags"]), "id", "ix0", "ix1", "element"
    )
    assert actual == Counter([(1, 0, 0, "a"), (1, 0, 1, None), (1, 3, 0, "b")])


def test_daily_balance_includes_opening_balance_and_excludes_later_events(spark):
    events_df = spark.createDataFrame(
        [
            ("a", date(2020, 1, 1), 5),
            ("a", date(2024, 1, 2), -1),
            ("b", date(2024, 1, 3), 1),
        ],
        "k string, day date, n int",
    )
    balance_df = daily_balance(
        events_df,
        ["k"],
        col("day"),
        col("n"),
        lit(date(2024, 1, 1)),
        lit(date(2024, 1, 3)),
    )
    actual = rows_of(
        balance_df.withColumn("day", F.day("calendar_date")),
        "k",
        "day",
        "net",
        "balance",
    )
    assert actual == Counter(
        [("a", 1, 0, 5), ("a", 2, -1, 4), ("b", 1, 0, 0), ("b", 2, 0, 0)]
    )
