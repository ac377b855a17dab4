"""Streaming jobs that each read a directory of incoming Parquet files and maintain one output table.

A stream's location contains its ``checkpoint`` and ``table`` directories. Writes are idempotent, so a batch replayed
after a restart is stored only once. There are no watermarks: late rows are always included, and visitor state never
expires.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visitcast.columns import (
    EXPORT_TYPES,
    HITS_PAYLOAD,
    MONTH,
    REJECTED,
    REVENUE,
    SESSION_TYPES,
    VISIT_START_TIME,
    VISITOR_ID,
)
from visitcast.functions.dates import utc_month
from visitcast.functions.numbers import to_log, total
from visitcast.functions.sql import build_schema_ddl
from visitcast.models.trees import TreeEnsemble
from visitcast.operators.cleaning import clean
from visitcast.operators.flatten import declared_leaves, flatten, with_revenue
from visitcast.operators.revenue import daily_counts
from visitcast.operators.scoring import log_total_revenue
from visitcast.sources.prediction_files import HEADERS
from visitcast.sources.runs import get_latest_run
from visitcast.sources.stores import KeyedStore

_EXPORT_COLUMNS = {
    name: data_type for name, data_type in EXPORT_TYPES.items() if name != HITS_PAYLOAD
}


@dataclass(frozen=True)
class FileSource:
    """An input directory that is scanned recursively, with a limit on the number of files per micro-batch."""

    path: str
    files_per_batch: int = 1_000

    def read(self, spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the given ``column_types``."""
        reader = spark.readStream.schema(build_schema_ddl(column_types))
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        ).parquet(self.path)


@dataclass(frozen=True)
class TableStream:
    """A stream writer paired with a function that reads its output table."""

    writer: DataStreamWriter
    location: str
    read_table: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the last checkpoint.

        Trigger every ``interval``, such as ``1 minute``. If it is omitted, process all available files and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer.option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available files, blocking until the query stops."""
        self.start().awaitTermination()


def session_stream(
    spark: SparkSession, inbox: FileSource, location: str
) -> TableStream:
    """Append flattened and cleaned export rows to the ``status=accepted`` partition.

    Rows with invalid JSON do not fail the stream. They are written to ``status=quarantined`` in the same commit.
    """
    flattened = flatten(
        inbox.read(spark, _EXPORT_COLUMNS), declared_leaves(SESSION_TYPES)
    ).transform(clean)
    status = when(col(REJECTED).isNull(), "accepted").otherwise("quarantined")
    sessions_df = flattened.rows.withColumns(
        {MONTH: utc_month(col(VISIT_START_TIME)), "status": status}
    )
    path = f"{location}/table"

    def read_accepted() -> DataFrame:
        return (
            spark.read.schema(sessions_df.schema)
            .parquet(path)
            .filter("status = 'accepted'")
            .drop("status", REJECTED)
        )

    writer = (
        sessions_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", path)
    )
    return TableStream(writer, location, read_accepted)


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw rows quarantined by :func:`session_stream`, with their rejection reason."""
    return (
        spark.read.parquet(f"{location}/table")
        .filter("status = 'quarantined'")
        .select(f"{REJECTED}.*")
    )


def daily_activity_stream(
    spark: SparkSession, inbox: FileSource, location: str
) -> TableStream:
    """Count all export rows and rows with revenue per shop-local date."""
    return _build_upsert_stream(
        daily_counts(with_revenue(inbox.read(spark, _EXPORT_COLUMNS))),
        ["visit_date"],
        location,
    )


def visitor_revenue_stream(
    spark: SparkSession, inbox: FileSource, location: str
) -> TableStream:
    """Aggregate export rows into session counts and revenue totals per visitor."""
    by_visitor = with_revenue(inbox.read(spark, _EXPORT_COLUMNS)).groupBy(VISITOR_ID)
    totals_df = by_visitor.agg(
        count("*").alias("sessions"),
        F.max(VISIT_START_TIME).alias("last_start"),
        total(REVENUE).alias("revenue"),
    )
    return _build_upsert_stream(
        totals_df.withColumn("log_revenue", to_log(col("revenue"))),
        [VISITOR_ID],
        location,
    )


def visitor_score_stream(
    spark: SparkSession, inbox: FileSource, location: str, nodes: DataFrame
) -> TableStream:
    """Score cleaned sessions with the models in ``nodes``, and aggregate the predicted revenue per visitor.

    The models must split only on stored session columns, since full-table features are not available in a stream.
    """
    scored_df = TreeEnsemble(nodes).with_mean_prediction(
        inbox.read(spark, SESSION_TYPES)
    )
    prediction_col = log_total_revenue().alias(HEADERS["log_total_revenue"])
    return _build_upsert_stream(
        scored_df.groupBy(VISITOR_ID).agg(count("*").alias("sessions"), prediction_col),
        [VISITOR_ID],
        location,
    )


def _build_upsert_stream(
    totals_df: DataFrame, key_columns: Sequence[str], location: str
) -> TableStream:
    """Build a stream that keeps running totals in Spark's state store and upserts only the rows each batch updates."""
    table = KeyedStore(
        totals_df.sparkSession, f"{location}/table", totals_df.schema, key_columns
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        latest_run = get_latest_run(table.spark, table.path)
        if latest_run and latest_run.label == label:
            # This replayed batch is already written, but its rows must still be consumed for the state store to commit.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, label)

    return TableStream(
        totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        location,
        table.read,
    )
