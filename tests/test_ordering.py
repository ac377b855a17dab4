"""Test that distributed row numbering matches an in-memory sort."""

import random
from collections import Counter

from tests.support import collect_column, collect_sorted_rows, sessions, settings, table
from visitcast.columns import VISIT_START_TIME
from visitcast.operators.ordering import (
    number_rows,
    number_within_groups,
    preview,
    top_per_group,
    with_row_ids,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def shuffled(values):
    return random.Random(1).sample(values, len(values))


def test_row_numbers_are_consecutive_across_partitions(spark):
    texts = [f"{number:x}" for number in range(500)] + ["", "Ａ", "\U0001f600"]
    with settings(spark, NO_COALESCE_CONF):
        numbered_df, row_count = number_rows(
            table(spark, "text string", shuffled([(t,) for t in texts])), ["text"], "no"
        )
    assert row_count == len(texts)
    assert collect_sorted_rows(numbered_df, "no", "text") == list(
        enumerate(sorted(texts))
    )


def test_row_numbers_restart_in_each_section(spark):
    section_sizes = {"b": 90, "a": 1, "it's": 40}
    rows = [
        (section, value)
        for section, size in section_sizes.items()
        for value in range(size)
    ]
    with settings(spark, NO_COALESCE_CONF):
        result = number_rows(
            table(spark, "section string, value int", shuffled(rows)),
            ["value"],
            "no",
            "section",
        )
    assert collect_sorted_rows(result.rows) == sorted(
        (section, value, value) for section, value in rows
    )


def test_number_rows_handles_empty_input(spark):
    numbered_df, row_count = number_rows(table(spark, "value int", []), ["value"], "no")
    assert (numbered_df.collect(), row_count) == ([], 0)


def test_large_and_small_groups_are_numbered_consistently(spark, either_join):
    groups = shuffled(["hot"] * 60 + [None] * 30 + ["pair"] * 2 + ["single"])
    running_counts, expected = Counter(), []
    for row_id, group in enumerate(groups):
        running_counts[group] += 1
        expected.append((row_id, running_counts[group], groups.count(group)))
    df = table(spark, "row_id bigint, group string", shuffled(list(enumerate(groups))))
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = number_within_groups(df, ["group"], ["row_id"], "no", "size")
        assert collect_sorted_rows(numbered_df, "row_id", "no", "size") == expected


def test_sessions_without_row_ids_are_numbered_in_time_order(spark):
    df = sessions(
        spark, {VISIT_START_TIME: 9}, {VISIT_START_TIME: 5}, {VISIT_START_TIME: 5}
    ).drop("row_id")
    assert collect_sorted_rows(with_row_ids(df), "row_id", VISIT_START_TIME) == [
        (0, 5),
        (1, 5),
        (2, 9),
    ]


def test_returns_top_n_rows_per_group(spark):
    df = table(
        spark, "group string, value int", [("a", 3), ("a", 1), ("a", 2), ("b", 9)]
    )
    assert collect_sorted_rows(top_per_group(df, ["group"], ["value"], 2)) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", 9, 1),
    ]


def test_preview_returns_first_five_rows(spark):
    df = table(spark, "row_id int", shuffled([(row_id,) for row_id in range(20)]))
    assert collect_column(preview(df, ["row_id"]), "row_id") == [0, 1, 2, 3, 4]


def test_preview_sorts_nulls_first_and_handles_fewer_rows_than_limit(spark):
    df = table(spark, "start int, row_id int", [(7, 1), (None, 3), (None, 2)])
    assert collect_column(preview(df, ["start", "row_id"], rows=1), "row_id") == [2]
    assert collect_column(preview(df, ["start", "row_id"]), "row_id") == [1, 2, 3]
    assert preview(df.filter("false"), ["start"]).isEmpty()
