"""Tests for group sizes and lookup joins on skewed data, where one key has a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from deckwash.operators import joins
from deckwash.operators.joins import find_hot_keys, join_lookup, with_group_size
from deckwash.workspace import pin, stage
from tests.helpers import assert_same_rows, physical_plan, values

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id DIV 7) END"
    return stage(
        spark.range(NUM_ROWS, numPartitions=8).selectExpr("id", f"{key_expr} AS key")
    )


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing, which would hide skew in small test datasets."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def sizes_by_brute_force(rows):
    counts = Counter(key for _, key in rows if key is not None)
    return [(row_id, key, counts.get(key)) for row_id, key in rows]


def test_null_keys_are_grouped_only_when_enabled(table):
    df = table("key string", ["a", "a", "A", "", None, None])
    expected = [("a", 2), ("a", 2), ("A", 1), ("", 1)]
    assert_same_rows(
        with_group_size(df, ["key"], "n").collect(), expected + [(None, None)] * 2
    )
    result_df = with_group_size(df, ["key"], "n", null_is_group=True)
    assert_same_rows(result_df.collect(), expected + [(None, 2)] * 2)


def test_detects_hot_keys(skewed):
    hot_df = skewed.filter(find_hot_keys(skewed, ["key"]))
    assert set(values(hot_df.select("key").distinct())) == {"hot", None}


@pytest.mark.parametrize("max_hot_keys", [1, joins.MAX_HOT_KEYS])
def test_group_sizes_are_exact_regardless_of_hot_key_limit(
    skewed, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    result_df = with_group_size(skewed, ["key"], "n")
    assert_same_rows(result_df.collect(), sizes_by_brute_force(skewed.collect()))


def test_group_size_deduplicates_without_partition_skew(
    spark, skewed, fixed_partitions
):
    duplicates_df = spark.range(NUM_ROWS).selectExpr("2L AS id", "'0' AS key")
    df = skewed.union(skewed.filter("id < 100")).union(duplicates_df)
    result_df = with_group_size(df, ["key"], "n", distinct_on=["id"])
    actual = result_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in actual], sizes_by_brute_force(skewed.collect())
    )
    assert max(Counter(row.task for row in actual).values()) < NUM_ROWS / 10


def test_deduplication_and_group_size_share_one_shuffle_and_sort_without_hot_keys(
    skewed,
):
    df = skewed.filter("key != 'hot'")
    plan = physical_plan(with_group_size(df, ["key"], "n", distinct_on=df.columns))
    assert (plan.count("Exchange "), plan.count("Sort "), plan.count("FileScan ")) == (
        1,
        1,
        1,
    )


def test_each_branch_scans_source_once_with_hot_keys(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(joins, "stage", lambda df: staged_dfs.append(df) or stage(df))
    source_df = spark.range(NUM_ROWS).selectExpr(
        "id DIV 2 AS id", "if(id < 9000, -1, id DIV 6) AS key"
    )
    result_df = with_group_size(
        source_df, ["key"], "n", distinct_on=["id"], may_store=True
    )
    assert [physical_plan(df).count("Range (") for df in (*staged_dfs, result_df)] == [
        1,
        1,
    ]
    assert_same_rows(
        result_df.collect(), sizes_by_brute_force(source_df.distinct().collect())
    )


def test_lookup_join_leaves_null_and_unknown_keys_unmatched(
    skewed, table, any_table_size
):
    entries = {"hot": 1, "5": 2, "unused": 3}
    lookup_df = table("key string, found bigint", [*entries.items(), (None, 4)])
    expected = [(row_id, key, entries.get(key)) for row_id, key in skewed.collect()]
    assert_same_rows(join_lookup(skewed, pin(lookup_df), ["key"]).collect(), expected)
