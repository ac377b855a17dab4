"""Row numbering and ranking without moving a whole table or large group into a single partition."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from visitcast.columns import ROW_ID, VISIT_START_TIME, VISIT_ID, VISITOR_ID
from visitcast.functions.sql import bigint_array_sql, quoted, string_array_sql
from visitcast.operators.lookup import join_lookups, hot_key_rows, build_lookup
from visitcast.operators.schema import require_columns
from visitcast.scratch import checkpoint, stage_to_parquet

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """Numbered rows and their total count."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order: Order, output_col: str, restart_at: str | None = None
) -> NumberedRows:
    """Add ``output_col``, a consecutive zero-based row number in ``order``.

    The rows are range-sorted once and checkpointed, so the numbers are stable across reads. Each number is the row's
    index within its partition plus the sizes of all preceding partitions; only those sizes are collected.
    ``order`` should be unique, since tied rows end up in the same partition.

    ``restart_at`` names a low-cardinality, non-null string column, such as the column names of a long-format table.
    Numbering restarts for each value. For an arbitrary number of groups, see :func:`number_within_groups`.
    """
    group_key = col(restart_at) if restart_at else lit("")
    sorted_df = df.orderBy(*([restart_at] if restart_at else []), *order)
    indexed = checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_sql = f"int(shiftright({quoted(output_col)}, {_ROW_BITS}))"

    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_id, group_name, row_count in (
        indexed.groupBy(expr(partition_sql), group_key).count().collect()
    ):
        partition_sizes[partition_id] += row_count
        group_sizes[group_name] += row_count

    offsets = accumulate(
        (partition_sizes[i] for i in range(max(partition_sizes, default=0))), initial=0
    )
    position = f"{bigint_array_sql(offsets)}[{partition_sql}] + ({quoted(output_col)} & {(1 << _ROW_BITS) - 1})"
    if restart_at:
        groups = sorted(group_sizes)
        group_offsets = bigint_array_sql(
            accumulate((group_sizes[group] for group in groups), initial=0)
        )
        position += f" - {group_offsets}[int(array_position({string_array_sql(groups)}, {quoted(restart_at)})) - 1]"
    return NumberedRows(
        indexed.withColumn(output_col, expr(position)), partition_sizes.total()
    )


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str, size_col: str
) -> DataFrame:
    """Add ``output_col``, the one-based row number within each group, and ``size_col``, the group's row count.

    Small groups use a window function. Groups too large for one task are range-sorted across the cluster instead.
    """
    group_sizes = df.groupBy(*keys).agg(count("*").alias(size_col))
    large_groups = checkpoint(
        group_sizes.filter(col(size_col) > hot_key_rows(df.sparkSession))
    )
    window = Window.partitionBy(*keys).orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        output_col: row_number().over(window).cast("bigint"),
        size_col: count("*").over(full_window),
    }
    if large_groups.isEmpty():
        return df.withColumns(window_exprs)

    joined = join_lookups(df, build_lookup(large_groups, *keys))
    small_group_rows = (
        joined.filter(col(size_col).isNull()).drop(size_col).withColumns(window_exprs)
    )
    large_group_rows = number_rows(
        joined.filter(col(size_col).isNotNull()), [*keys, *order], output_col
    ).rows
    offsets = checkpoint(
        large_group_rows.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    )
    renumbered = join_lookups(
        large_group_rows, build_lookup(offsets, *keys)
    ).withColumn(output_col, col(output_col) - col("_first") + 1)
    return small_group_rows.unionByName(renumbered.drop("_first"))


def with_row_ids(sessions: DataFrame) -> DataFrame:
    """Add ``row_id`` in start-time order if it is missing. It is the tiebreaker for order-dependent operations."""
    if ROW_ID in sessions.columns:
        return sessions
    require_columns(
        sessions, [VISIT_START_TIME, VISITOR_ID, VISIT_ID], "The session table"
    )
    # Only exact duplicates tie on the content hash. They are interchangeable, so any salt is safe for spreading them.
    salted = sessions.withColumns(
        {"_content": xxhash64("*"), "_salt": spark_partition_id()}
    )
    numbered = number_rows(
        salted, [VISIT_START_TIME, VISITOR_ID, VISIT_ID, "_content", "_salt"], ROW_ID
    ).rows
    return stage_to_parquet(numbered.drop("_content", "_salt"), "numbered")


def top_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with a one-based ``rank_no``. Spark trims groups before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= limit)


def preview(df: DataFrame, order: Sequence[str], rows: int = 5) -> DataFrame:
    """Return the first few rows in ``order`` without a full sort.

    An initial scan of the leading sort column finds an upper bound that lets the full-width scan skip most of the data.
    """
    sort_col = col(order[0])
    ((upper_bound,),) = (
        df.select(sort_col).orderBy(sort_col).limit(rows).agg(F.max(sort_col)).collect()
    )
    return (
        df.filter(sort_col.isNull() | (sort_col <= upper_bound))
        .orderBy(*order)
        .limit(rows)
    )
