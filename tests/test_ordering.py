"""Tests for row positions, running totals and lookup joins, including on skewed keys."""

import random

import pytest
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from pixloom.operators.joins import lookup_join
from pixloom.operators.ordering import with_position, with_preceding_totals
from tests.comparing import assert_same_rows, get_executed_plan


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    groups = rng.choices(["hot", "hot", "hot", "cold", "é", None], k=900)
    return [
        (group, number, rng.choice([None, *range(-9, 9)]))
        for number, group in enumerate(groups, -400)
    ]


def table(spark, rows):
    return spark.createDataFrame(
        rows, "group STRING, number BIGINT, value INT"
    ).repartition(5)


def group_rows(rows):
    return [
        [row for row in rows if row[0] == group] for group in {row[0] for row in rows}
    ]


def largest_partition_share(df, column):
    sizes = [
        row.n
        for row in df.groupBy(spark_partition_id())
        .agg(count(column).alias("n"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("slices", [None, "0", "shiftright(number, 3)"])
def test_positions_are_independent_of_bucketing(spark, rows, slices):
    indexed_df = with_position(
        table(spark, rows), ["number"], ["group"], slices and expr(slices)
    )
    assert_same_rows(
        indexed_df,
        [
            (*row, position, len(group))
            for group in group_rows(rows)
            for position, row in enumerate(group)
        ],
    )


def test_global_positions_sort_nulls_first(spark, rows):
    sorted_rows = sorted(rows, key=lambda row: (row[2] is not None, row[2], row[1]))
    expected = [(*row, position, len(rows)) for position, row in enumerate(sorted_rows)]
    assert_same_rows(with_position(table(spark, rows), ["value", "number"]), expected)


def test_running_totals_cover_exactly_the_preceding_rows(spark, rows):
    expected = []
    for group in group_rows(rows):
        for position, row in enumerate(group):
            preceding = [value for _, _, value in group[:position] if value is not None]
            expected.append(
                (
                    *row,
                    sum(preceding),
                    max(preceding, default=None),
                    min(preceding, default=None),
                )
            )
    aggregations = {
        "total": ("sum", "value"),
        "high": ("max", "value"),
        "low": ("min", "value"),
    }
    assert_same_rows(
        with_preceding_totals(table(spark, rows), aggregations, ["number"], ["group"]),
        expected,
    )


def test_large_group_is_numbered_across_multiple_partitions(spark, as_if_large):
    indexed_df = with_position(
        spark.range(40_000).withColumn("group", col("id") < 0), ["id"], ["group"]
    )
    assert largest_partition_share(indexed_df, "position") < 0.3
    assert "SinglePartition" not in get_executed_plan(indexed_df.filter("position < 3"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join(spark, rows, as_if_large, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("é", 2), ("unused", 3), (None, 4)], "group STRING, code INT"
    )
    joined_df = lookup_join(table(spark, rows), lookup_df, ["group"], ["number"], how)
    assert_same_rows(
        joined_df, table(spark, rows).join(lookup_df, "group", how).collect()
    )


def test_lookup_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(40_000).select(
        "id", greatest(col("id") - 36_000, lit(0)).alias("key")
    )
    lookup_df = spark.range(4000).select(
        col("id").alias("key"), (-col("id")).alias("code")
    )
    assert (
        largest_partition_share(
            lookup_join(skewed_df, lookup_df, ["key"], ["id"]), "code"
        )
        < 0.3
    )


@pytest.mark.parametrize("first", [0, 3999], ids=["copies", "nulls"])
def test_lookup_distributes_duplicate_rows_and_null_keys(spark, as_if_large, first):
    duplicates_df = spark.range(0, 4000, numPartitions=100).select(
        when(col("id") >= first, 0).alias("id")
    )
    assert (
        largest_partition_share(
            lookup_join(duplicates_df, spark.range(10), ["id"], ["id"]), "*"
        )
        < 0.35
    )


def test_lookup_broadcasts_only_small_tables(spark):
    large_df = spark.range(10**10).withColumn("other", -col("id"))

    def get_optimized_plan(lookup_df):
        return (
            lookup_join(large_df, lookup_df, ["id"], ["other"])
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )

    assert "_salt" not in get_optimized_plan(spark.range(10))
    assert "_salt" in get_optimized_plan(spark.range(10**9))


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "salted"])
@pytest.mark.parametrize("key", ["key", "_salts", "_rows"])
def test_lookup_avoids_column_name_collisions_for_each_join_strategy(
    spark, settings_of, threshold, key
):
    settings_of("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = spark.range(200).selectExpr(
        f"id % 2 AS {key}", "id", "-id AS _salt", "'mine' AS _SALTS_", "1 AS `a.b`"
    )
    lookup_df = spark.range(3).selectExpr(f"id AS {key}", "id + 7 AS _salt_")
    joined_df = lookup_join(df, lookup_df, [key], ["id", "_salt"])
    expected_df = df.join(lookup_df, key, "left")
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df.collect())
