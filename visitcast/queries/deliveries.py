"""Inspect, validate and ingest delivered CSV files, archived as one row per line in the ``csv_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from visitcast.columns import (
    AMOUNT_COLUMNS,
    BROWSER,
    CHANNEL,
    CITY,
    COUNT_COLUMNS,
    COUNTRY,
    HITS,
    KEYWORD,
    MONTH,
    REFERRAL_PATH,
    REVENUE,
    SESSION_ID,
    VISITOR_ID,
)
from visitcast.concurrency import map_concurrently
from visitcast.operators.flatten import declared_leaves
from visitcast.operators.profiling import column_profile
from visitcast.operators.records import (
    LINE_ORDER,
    SESSION_KEY,
    first_records,
    header_inventory,
)
from visitcast.operators.schema import append_tables, columns_except
from visitcast.plans.deliveries import ingest_lines, merge_deliveries, validate_lines
from visitcast.plans.preparation import prepare_exports
from visitcast.plans.rescoring import score_delivered_files
from visitcast.scratch import new_scratch_path
from visitcast.sources.deliveries import read_lines, restore_files
from visitcast.sources.prediction_files import HEADERS
from visitcast.sources.tables import read_table, get_table_path

TRIAL_RECORDS = 5_000
FIRST_TEST_DELIVERY = "sessions_2019"


def csv_header_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's header fields and whether each field appears in all files.

    Only header lines are parsed, so this detects schema drift cheaply before ingestion.
    """
    return header_inventory(read_table(spark, data_dir, "csv_lines"))


def csv_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 valid records as a deterministic sample for trial runs.

    Records are ordered by file name and line number. Invalid lines do not count toward the limit.
    """
    lines = read_table(spark, data_dir, "csv_lines", spread=True)
    records = first_records(lines, declared_leaves([HITS]), TRIAL_RECORDS)
    return records.select("record_no", *LINE_ORDER, *SESSION_KEY, HITS)


def csv_delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return the location and rejection reason of each.

    The reason is the first failed check among ``blank``, ``fields``, ``key`` and ``json``. Every non-header line is
    either valid or listed here.
    """
    lines = read_table(spark, data_dir, "csv_lines", spread=True)
    return validate_lines(lines, new_scratch_path(spark, "validation")).select(
        *LINE_ORDER, "reason", "column_name"
    )


def csv_session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the deliveries as CSV files and ingest them into one flat table.

    Each file is parsed with its own header, visitor IDs keep their leading zeros, and invalid lines are quarantined.
    """
    scratch_dir = new_scratch_path(spark, "deliveries")
    restore_files(read_table(spark, data_dir, "csv_lines"), f"{scratch_dir}/files")
    sessions = ingest_lines(
        read_lines(spark, f"{scratch_dir}/files", ["delivery"]), f"{scratch_dir}/loaded"
    )
    leaf_columns = [
        BROWSER,
        CITY,
        COUNTRY,
        HITS,
        REVENUE,
        KEYWORD,
        REFERRAL_PATH,
        "trafficSource_adwordsClickInfo_slot",
    ]
    return sessions.selectExpr(
        "coalesce(delivery, '') AS file_name",
        *SESSION_KEY,
        SESSION_ID,
        CHANNEL,
        *leaf_columns,
    )


def session_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a session store from the earlier deliveries, upsert the latest delivery, and return the stored sessions.

    Sessions can be redelivered with corrected totals, so the latest record per session is kept. Only the month
    partitions affected by a delivery are rewritten.
    """
    lines = read_table(spark, data_dir, "csv_lines", spread=True)
    ((latest_file,),) = (
        read_table(spark, data_dir, "csv_lines").agg(F.max("file_name")).collect()
    )
    store_path = new_scratch_path(spark, "session-store")
    merge_deliveries(lines.filter(col("file_name") != latest_file), store_path)
    sessions = merge_deliveries(
        lines.filter(col("file_name") == latest_file), store_path
    )
    return sessions.select(*SESSION_KEY, MONTH, *LINE_ORDER, HITS, REVENUE)


def prepare_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the deliveries before 2019 as train and the rest as test, then profile the output columns.

    The schema is inferred: every header column and JSON key in a valid record is discovered, however rare.
    """
    lines = read_table(spark, data_dir, "csv_lines")
    scratch_dir = new_scratch_path(spark, "deliveries")
    is_train = col("file_name") < FIRST_TEST_DELIVERY
    lines_by_path = {
        f"{scratch_dir}/train": lines.filter(is_train),
        f"{scratch_dir}/test": lines.filter(~is_train),
    }
    map_concurrently(
        spark, lambda path: restore_files(lines_by_path[path], path), lines_by_path
    )

    prepared_dfs = prepare_exports(
        spark, *lines_by_path, f"{scratch_dir}/prepared", delivered=True
    )._asdict()
    sum_columns = [*COUNT_COLUMNS, *AMOUNT_COLUMNS]
    profiles = {
        name: column_profile(df, columns_except(df, LINE_ORDER), sum_columns)
        for name, df in prepared_dfs.items()
    }
    return append_tables(profiles).filter("row_count > 0")


def score_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the delivered files with the saved models, publish one prediction file and read it back.

    ``rmse_mean`` and ``rmse_std`` summarize the models' revenue prediction error on these sessions.
    """
    scratch_dir = new_scratch_path(spark, "deliveries")
    prediction_column = HEADERS["log_score_sum"]
    restore_files(read_table(spark, data_dir, "csv_lines"), f"{scratch_dir}/files")
    models_path = get_table_path(data_dir, "tree_nodes")
    visitors, predictions = score_delivered_files(
        spark,
        f"{scratch_dir}/files",
        models_path,
        f"{scratch_dir}/scored",
        single_file=True,
    )
    joined_df = visitors.drop(prediction_column).join(predictions, VISITOR_ID)
    return joined_df.select(
        VISITOR_ID,
        "sessions",
        prediction_column,
        "log_total_revenue",
        "rmse_mean",
        "rmse_std",
    )
