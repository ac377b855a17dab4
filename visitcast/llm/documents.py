"""Column expressions and DataFrame helpers shared by the operators. None of them needs a Python worker."""

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    from_json,
    get,
    inline,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from visitcast.functions.sql import quoted
from visitcast.operators.lookup import join_lookups, build_lookup
from visitcast.scratch import checkpoint, new_scratch_path
from visitcast.sources.folders import get_size_in_bytes
from visitcast.sources.tables import save_table

DOC_ID = "doc_id"
TEXT = "text"
SOURCE = "source"

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MATERIALIZED_BYTES_PER_TASK = 4 << 20


def document_id() -> Column:
    """Return the document id cast to a 64-bit integer."""
    return col(DOC_ID).cast("bigint").alias(DOC_ID)


def sanitize_text(column: str = TEXT) -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col(DOC_ID).cast("string")) % n_folds).eqNullSafe(fold)


def uniform_hash(*values: Column) -> Column:
    """Hash ``values`` to a uniform number in [0, 1). The result is deterministic, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for every element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def array_literal(value: list, data_type: str) -> Column:
    """Convert a list, which may be long or nested, to a single array literal."""
    return from_json(lit(json.dumps(value)), data_type)


def constant_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame of literal rows that can be read without a Python worker."""
    return checkpoint(
        spark.range(1, numPartitions=1).select(
            inline(array_literal(rows, f"array<struct<{schema}>>"))
        )
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a narrow intermediate DataFrame to the shared scratch directory and read it back, coalesced by size.

    This truncates its lineage. Unlike a checkpoint, it also gives Spark accurate size statistics, which iterative
    joins need.
    """
    path = new_scratch_path(df.sparkSession, "step")
    saved_df = save_table(df, path)
    return saved_df.coalesce(
        math.ceil(
            (get_size_in_bytes(df.sparkSession, path) + 1)
            / _MATERIALIZED_BYTES_PER_TASK
        )
    )


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(quoted, df.columns)).alias("row")


def join_lookup(
    docs_df: DataFrame, lookup_df: DataFrame, **join_keys: Column
) -> DataFrame:
    """Left join documents, each packed into a ``row`` struct, to a materialised ``lookup_df`` on ``join_keys``.

    The lookup table is broadcast if its measured size is small enough. Otherwise skewed keys are split across tasks.
    """
    keyed_df = docs_df.select(
        *(value.alias(name) for name, value in join_keys.items()), row_struct(docs_df)
    )
    return join_lookups(keyed_df, build_lookup(lookup_df, *join_keys))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_range_bucket(docs_df: DataFrame, n_buckets: int) -> Column:
    """Assign each row to one of ``n_buckets`` ascending id ranges with similar row counts. Null ids go to bucket 0.

    Only the id column is scanned to find the boundaries. They are embedded in the plan as literals, so cannot change.
    """
    quantiles = [i / n_buckets for i in range(1, n_buckets)]
    bounds = (
        sorted(
            set(
                docs_df.select(document_id()).approxQuantile(
                    DOC_ID, quantiles, 0.05 / n_buckets
                )
            )
        )
        if quantiles
        else []
    )
    bounds_array = array_literal(bounds, "array<double>")
    step_sizes = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def binary_search_step(bucket: Column, step: Column) -> Column:
        return when(
            get(bounds_array, bucket + step - 1) < col(DOC_ID).cast("double"),
            bucket + step,
        ).otherwise(bucket)

    return aggregate(step_sizes, lit(0), binary_search_step)
