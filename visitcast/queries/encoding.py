"""Fit category dictionaries on the stored sessions and encode their categorical columns."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import (
    CATEGORICAL_COLUMNS,
    CITY,
    COUNTRY,
    DATASET,
    DEVICE_CATEGORY,
    FLAG_DEFAULTS,
    IS_TRUE_DIRECT,
    NETWORK_DOMAIN,
    REFERRAL_PATH,
    REGION,
    ROW_ID,
    UNKNOWN_LOCATION,
)
from visitcast.concurrency import run_concurrently
from visitcast.operators.encoding import (
    Dictionary,
    fit_first_seen,
    fit_sorted,
    fit_with_unknown_level,
)
from visitcast.operators.features import with_calendar
from visitcast.operators.one_hot import encode_binary, fit_one_hot
from visitcast.operators.profiling import sessions_per_dataset
from visitcast.operators.schema import append_tables, columns_matching
from visitcast.queries.inputs import read_train_test
from visitcast.scratch import new_scratch_path
from visitcast.sources.tables import read_table, save_table

# The referral path is excluded because its cardinality is too high for encoding to be useful.
CODED_CATEGORIES = tuple(name for name in CATEGORICAL_COLUMNS if name != REFERRAL_PATH)
CODED_TEXTS = tuple(name for name in CODED_CATEGORIES if name not in FLAG_DEFAULTS)
ONE_HOT_COLUMNS = (CITY, REGION, COUNTRY, DEVICE_CATEGORY, IS_TRUE_DIRECT)


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a sorted dictionary per categorical column on train and test combined, and return the entries.

    Codes start at 0 in code-point order. Booleans are labelled ``True`` and ``False``, and null is labelled ``nan``.
    """
    datasets = read_train_test(spark, data_dir, "reduced")
    dictionary = fit_sorted(
        append_tables(datasets), CODED_CATEGORIES, *sessions_per_dataset(*datasets)
    )
    entries = dictionary.save(new_scratch_path(spark, "dictionary")).entries
    return entries.select(
        "column_name", "label", "code", "train_sessions", "test_sessions"
    )


def label_encode_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode train and test sessions with a shared sorted dictionary.

    The codes match :func:`label_dictionary` and are never null.
    """
    sessions = append_tables(read_train_test(spark, data_dir, "reduced")).select(
        DATASET, ROW_ID, *CODED_CATEGORIES
    )
    return fit_sorted(sessions, CODED_CATEGORIES).encode(sessions)


def first_seen_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save dictionaries that index each string column's values by first occurrence in train, and return the entries.

    Unlike sorted codes, these are stable when rows are appended. Null has no entry.
    """
    dictionary = fit_first_seen(
        read_table(spark, data_dir, "reduced_train"), CODED_TEXTS
    )
    entries = dictionary.save(new_scratch_path(spark, "dictionary")).entries
    return entries.selectExpr(
        "column_name", "label AS category", "code", "first_row_id"
    )


def first_seen_encode_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode test sessions with the first-seen dictionaries saved from train; unseen and null values map to -1.

    As at inference time, test values are never added to a dictionary. The encoded train table is also written.
    """
    train, test = (
        df.select(ROW_ID, *CODED_TEXTS)
        for df in read_train_test(spark, data_dir, "reduced").values()
    )
    scratch_dir = new_scratch_path(spark, "first-seen")
    fit_first_seen(train, CODED_TEXTS).save(f"{scratch_dir}/dictionary")
    dictionary = Dictionary.load(spark, f"{scratch_dir}/dictionary")
    _, encoded_test = run_concurrently(
        spark,
        lambda: save_table(dictionary.encode(train), f"{scratch_dir}/train"),
        lambda: dictionary.encode(test),
    )
    return encoded_test


def one_hot_encode_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each session's location, device category and direct-visit flag.

    City cardinality is too high for dense columns, so the output is sparse: one row per session and non-null value.
    """
    sessions = read_table(spark, data_dir, "reduced_train")
    return fit_one_hot(sessions, ONE_HOT_COLUMNS).sparse(sessions, [ROW_ID])


def calendar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each session's month, day of month and weekday, with one 0/1 column per observed value."""
    date_parts = ["month", "day", "weekday"]
    sessions = with_calendar(
        read_table(spark, data_dir, "reduced_train"), date_parts
    ).select(ROW_ID, *date_parts)
    return fit_one_hot(sessions, date_parts).dense(sessions)


def binary_encode_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categorical columns with at most two distinct values as 0/1, returning one row per session and column."""
    encoded_df, binary_columns = encode_binary(
        read_table(spark, data_dir, "reduced_train"), CATEGORICAL_COLUMNS
    )
    return encoded_df.unpivot(ROW_ID, binary_columns, "column_name", "code")


def geo_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes for the geography columns, with the last level reserved for unknown locations.

    The codes are verified to round-trip, because a code predicted by a model must decode to exactly one location.
    """
    sessions = read_table(spark, data_dir, "reduced_train")
    geo_columns = columns_matching(sessions, "geoNetwork", excluding=[NETWORK_DOMAIN])
    dictionary = fit_with_unknown_level(sessions, geo_columns, UNKNOWN_LOCATION)
    dictionary.verify(sessions)
    return dictionary.entries.select("column_name", "label", "code", "sessions")
