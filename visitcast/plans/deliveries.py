"""Ingest delivered CSV files, either as a one-off load or as incremental upserts into a session store."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, nullif, struct
from pyspark.sql.types import StructType

from visitcast.columns import (
    CAMPAIGN_CODE,
    MONTH,
    ROW_ID,
    SESSION_TYPES,
    VISIT_START_TIME,
)
from visitcast.concurrency import run_concurrently
from visitcast.functions.dates import utc_month
from visitcast.functions.sql import build_schema_ddl
from visitcast.operators.cleaning import fill_flags, fill_measures, placeholders_to_null
from visitcast.operators.discovery import discover_leaves
from visitcast.operators.flatten import Screened, merge_declared_leaves
from visitcast.operators.ordering import top_per_group
from visitcast.operators.records import (
    LINE_ORDER,
    PLAIN_FIELDS,
    SESSION_KEY,
    Records,
    parse_records,
)
from visitcast.operators.schema import union_by_name
from visitcast.sources.runs import new_run
from visitcast.sources.stores import KeyedStore, PartitionStore
from visitcast.sources.tables import save_table

# Base schema of the session store. Deliveries may add more columns.
_STORED_TYPES = {
    "file_name": "string",
    "line_no": "bigint",
    **{name: data_type for name, data_type in SESSION_TYPES.items() if name != ROW_ID},
    **{name: "string" for name in PLAIN_FIELDS if name not in SESSION_TYPES},
    MONTH: "string",
}

# Partition value for sessions whose start time is outside the supported date range.
_UNKNOWN_MONTH = "unknown"


def validate_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write each invalid line to ``quarantine`` unchanged, along with its rejection reason."""
    with new_run(lines.sparkSession, output) as folder:
        return save_table(
            parse_records(lines, leaves=[], plain_fields=[]).rejected,
            f"{folder}/quarantine",
        )


def parse_all_columns(lines: DataFrame, *, strict: bool = False) -> Screened:
    """Parse all JSON leaves and all header columns except the hits payload. Standard columns are always included."""
    records = Records.of(lines)
    discovered, fields = run_concurrently(
        lines.sparkSession,
        lambda: discover_leaves(records.raw_rows()),
        records.plain_fields,
    )
    leaves = merge_declared_leaves(discovered, [*SESSION_TYPES, CAMPAIGN_CODE])
    return records.parse(
        leaves, list(dict.fromkeys([*PLAIN_FIELDS, *fields])), strict=strict
    )


def ingest_lines(lines: DataFrame, output: str, *, strict: bool = False) -> DataFrame:
    """Write valid records to the flattened, uncleaned ``sessions`` table and rejected lines to ``quarantine``."""
    records = parse_all_columns(lines, strict=strict)
    with new_run(lines.sparkSession, output) as folder:
        return records.store(f"{folder}/sessions", f"{folder}/quarantine")


def merge_deliveries(lines: DataFrame, store_path: str) -> DataFrame:
    """Upsert cleaned records into a store partitioned by month and return all stored sessions.

    Records are deduplicated by session key, keeping the greatest file name and line number. The merge is therefore
    idempotent, independent of delivery order and safe to retry. Only the month partitions present in ``lines`` are
    read and rewritten. Columns or JSON keys added by later deliveries are null for earlier sessions.
    """
    spark = lines.sparkSession
    records = parse_all_columns(lines).transform(_clean_with_month).staged()
    session_store = _session_store(spark, store_path)
    quarantine_store = KeyedStore(
        spark, f"{store_path}/quarantine", records.rejected.schema, LINE_ORDER
    )

    def upsert_sessions() -> None:
        months = {
            row[MONTH] for row in records.accepted.select(MONTH).distinct().collect()
        }
        combined_df = union_by_name([session_store.read(months), records.accepted])
        keyed_df = combined_df.select(*SESSION_KEY, struct("*").alias("record"))
        latest_df = top_per_group(
            keyed_df, SESSION_KEY, [desc(f"record.{name}") for name in LINE_ORDER], 1
        )
        session_store.replace(latest_df.select("record.*"))

    run_concurrently(
        spark, upsert_sessions, lambda: quarantine_store.upsert(records.rejected)
    )
    return read_merged_sessions(spark, store_path)


def read_merged_sessions(
    spark: SparkSession, store_path: str, months: Collection[str] | None = None
) -> DataFrame:
    """Read the sessions written by :func:`merge_deliveries`, optionally filtered to ``months`` (``yyyy-MM``)."""
    return (
        _session_store(spark, store_path)
        .read(months)
        .withColumn(MONTH, nullif(MONTH, lit(_UNKNOWN_MONTH)))
    )


def _session_store(spark: SparkSession, store_path: str) -> PartitionStore:
    return PartitionStore(
        spark,
        f"{store_path}/sessions",
        StructType.fromDDL(build_schema_ddl(_STORED_TYPES)),
        MONTH,
    )


def _clean_with_month(records: DataFrame) -> DataFrame:
    cleaned_df = placeholders_to_null(
        fill_flags(fill_measures(records)), excluding=[*SESSION_KEY, *LINE_ORDER]
    )
    return cleaned_df.withColumn(
        MONTH, coalesce(utc_month(col(VISIT_START_TIME)), lit(_UNKNOWN_MONTH))
    )
