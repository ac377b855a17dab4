"""Test that broadcast and shuffle lookup joins return the same rows and handle skewed keys."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import get_physical_plan, collect_sorted_rows, settings, table
from visitcast.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    join_lookups,
    build_lookup,
    with_membership_flag,
)


def test_lookup_join_preserves_all_rows_and_is_null_safe(spark, either_join):
    df = table(
        spark, "key string", [("hot",)] * 7 + [(None,)] * 5 + [("",), ("absent",)]
    ).repartition(3)
    lookup_df = table(
        spark, "key string, value int", [("hot", 1), (None, 2), ("", 3), ("unused", 4)]
    )
    expected = [(None, 2)] * 5 + [("", 3), ("absent", None)] + [("hot", 1)] * 7
    assert (
        collect_sorted_rows(join_lookups(df, build_lookup(lookup_df, "key")))
        == expected
    )


def test_composite_join_keys_do_not_collide(spark, either_join):
    lookup_rows = [("x", None, 1), (None, "x", 2)]
    lookup_df = table(spark, "a string, b string, value int", lookup_rows)
    df = table(spark, "a string, b string", [row[:2] for row in lookup_rows] * 4)
    assert (
        collect_sorted_rows(join_lookups(df, build_lookup(lookup_df, "a", "b")))
        == [lookup_rows[1]] * 4 + [lookup_rows[0]] * 4
    )


def test_empty_lookup_returns_nulls(spark):
    lookup = build_lookup(table(spark, "key string, value int", []), "key")
    assert collect_sorted_rows(
        join_lookups(table(spark, "key string", [("a",)]), lookup)
    ) == [("a", None)]


def test_membership_flag_does_not_duplicate_rows(spark, either_join):
    df = table(spark, "id string", [("7",), ("007",)])
    members_df = table(spark, "id string", [("7",), ("7",)])
    assert collect_sorted_rows(
        with_membership_flag(df, members_df, ["id"], "known")
    ) == [("007", False), ("7", True)]


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df = table(spark, "key int", [(1,)])
    lookup = build_lookup(
        table(spark, "key int, text string", [(1, "x" * 1_000)]), "key"
    )
    assert lookup.size > 1_000
    with settings(spark, {BROADCAST_BYTES_SETTING: lookup.size}):
        assert "SortMergeJoin" not in get_physical_plan(join_lookups(df, lookup))
    with settings(spark, {BROADCAST_BYTES_SETTING: lookup.size - 1}):
        assert "SortMergeJoin" in get_physical_plan(join_lookups(df, lookup))


def test_skewed_key_is_balanced_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id AS row_id", "IF(id % 3 = 0, -1, id) AS key")
    lookup = build_lookup(
        spark.range(-1, 30_000).selectExpr("id AS key", "id AS value"), "key"
    )
    skew_join_conf = {
        BROADCAST_BYTES_SETTING: 0,
        HOT_KEY_ROWS_SETTING: 50,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_lookups(df, lookup).withColumn("task", spark_partition_id())
        partition_sizes = [
            count
            for _, count in joined_df.groupBy("task").agg(F.count("value")).collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 1.25 * 30_000 / len(partition_sizes)


def test_rows_with_dominant_keys_are_not_shuffled(spark):
    keys = [None] * 9 + ["hot"] * 5 + ["hot but absent"] * 3 + ["a", "b", "absent"]
    values_by_key = {"hot": 1, "a": 2, "b": 3, "unused": 4}
    df = table(spark, "row_id bigint, key string", list(enumerate(keys)))
    lookup = build_lookup(
        table(spark, "key string, value int", list(values_by_key.items())), "key"
    )
    with settings(
        spark, {BROADCAST_BYTES_SETTING: lookup.size - 1, HOT_KEY_ROWS_SETTING: 2}
    ):
        joined_df = join_lookups(df, lookup)
    assert "LeftAnti" in get_physical_plan(
        joined_df
    ) and "_piece" not in get_physical_plan(joined_df).replace("_pieces", "")
    assert collect_sorted_rows(joined_df) == [
        (row_id, key, values_by_key.get(key)) for row_id, key in enumerate(keys)
    ]


def test_large_lookups_on_same_join_key_shuffle_input_once(spark, as_if_huge):
    df = spark.range(10).selectExpr("id AS key")
    lookup_a, lookup_b = (
        build_lookup(df.selectExpr("key", f"key AS {name}"), "key") for name in "ab"
    )
    assert (
        get_physical_plan(join_lookups(df, lookup_a, lookup_b)).count(
            "hashpartitioning"
        )
        == 3
    )
