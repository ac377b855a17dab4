"""Parquet and CSV I/O for session tables."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import EXPORT_TYPES, REJECTED
from visitcast.concurrency import map_concurrently
from visitcast.functions.sql import build_schema_ddl
from visitcast.sources.folders import get_size_in_bytes
from visitcast.sources.runs import resolve_latest

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's minimum input split size is 4 MiB, but 64 KiB is already enough work to justify a separate task.
_BYTES_PER_SPLIT = 4 << 20
_BYTES_PER_TASK = 64 << 10


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the table ``name`` from ``data_dir``; see :func:`load_table`."""
    return load_table(spark, get_table_path(data_dir, name), spread=spread)


def load_table(spark: SparkSession, path: str, *, spread: bool = False) -> DataFrame:
    """Read a Parquet table, or a raw CSV export if ``path`` has a CSV extension.

    Use ``<output>/latest/<table>`` to read a job's current output. Set ``spread`` before expensive per-row work
    such as JSON parsing; see :func:`repartition_if_small`.
    """
    path = resolve_latest(spark, path)
    df = (
        read_export_csv(spark, path)
        if is_csv(path)
        else spark.read.parquet(path).drop(REJECTED)
    )
    return repartition_if_small(df, path) if spread else df


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table stored at ``path`` to increase parallelism if it is small.

    Large tables already have enough input splits and are not shuffled.
    """
    spark = df.sparkSession
    size_bytes = get_size_in_bytes(spark, path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * math.ceil(size_bytes / _BYTES_PER_SPLIT)
        else df
    )


def save_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` as Parquet and read it back. ``path`` must not already exist."""
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def save_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Write tables concurrently to ``<output_dir>/<name>``. Pass a callable if building a table triggers Spark jobs."""

    def save(name: str) -> DataFrame:
        table = tables[name]
        return save_table(
            table if isinstance(table, DataFrame) else table(), f"{output_dir}/{name}"
        )

    return dict(zip(tables, map_concurrently(spark, save, tables)))


def is_csv(path: str) -> bool:
    """Return whether ``path`` has a plain or compressed CSV extension."""
    return path.endswith((".csv", ".csv.gz", ".csv.bz2"))


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV export, reading only its header line."""
    return spark.read.options(**CSV_DIALECT).csv(path).columns


def read_export_csv(
    spark: SparkSession, path: str, rows: int | None = None
) -> DataFrame:
    """Read well-formed CSV files that share a header, using the declared types and an optional ``rows`` limit.

    Visitor IDs are read as strings, and multiline records are not supported. A type or header mismatch fails the read;
    use :mod:`visitcast.plans.deliveries` for deliveries with mixed schemas or unreliable data quality.
    """
    schema = build_schema_ddl(
        {
            name: EXPORT_TYPES.get(name, "string")
            for name in read_csv_header(spark, path)
        }
    )
    export_df = (
        spark.read.options(**CSV_DIALECT, mode="FAILFAST", enforceSchema=False)
        .schema(schema)
        .csv(path)
    )
    return export_df if rows is None else export_df.limit(rows)
