"""Column profiling: missing values, constants, cardinalities and types. Each report takes a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, try_divide, when

from visitcast.columns import DATASET, HITS_PAYLOAD, JSON_COLUMNS
from visitcast.functions.names import exact_name
from visitcast.functions.numbers import percent_to_one_decimal, total
from visitcast.functions.sql import quoted, string_array_sql, text_literal
from visitcast.operators.discovery import leaf_types
from visitcast.operators.ordering import top_per_group
from visitcast.operators.schema import append_tables, constant_rows

_SAMPLE_ROWS = 100


def value_counts(
    df: DataFrame, label_exprs: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Unpivot columns and aggregate to one row per ``column_name`` and ``label``, including null labels.

    ``label_exprs`` maps column names to string-valued SQL. Rows are partially aggregated before a single shuffle.
    """
    melted = df.selectExpr(
        "*", f"posexplode({_string_array_sql(label_exprs)}) AS (_column_no, _label)"
    )
    counts = melted.groupBy("_column_no", "_label").agg(*aggregates)
    return counts.selectExpr(
        f"{string_array_sql(label_exprs)}[_column_no] AS column_name",
        "_label AS label",
        *map(quoted, counts.columns[2:]),
    )


def _string_array_sql(exprs: Mapping[str, str]) -> str:
    return f"CAST(array({', '.join(exprs.values())}) AS array<string>)"


def string_expressions(columns: Sequence[str]) -> dict[str, str]:
    """Map each column name to SQL that casts it to string, for use with :func:`value_counts`."""
    return {name: f"CAST({quoted(name)} AS string)" for name in columns}


def _aggregate_per_column(df: DataFrame, aggs: Mapping[str, str]) -> DataFrame:
    """Aggregate in a single pass and return one row per column. ``aggs`` maps column names to aggregate SQL."""
    structs = ", ".join(
        f"struct({text_literal(exact_name(name))} AS column_name, {sql})"
        for name, sql in aggs.items()
    )
    return df.selectExpr(f"array({structs}) AS per_column").selectExpr(
        "inline(per_column)"
    )


def non_null_counts(df: DataFrame) -> DataFrame:
    """Return the total ``row_count`` and non-null count (``filled``) per column. NaN is treated as null."""

    def nan_to_null(name: str, data_type: str) -> str:
        return (
            f"nanvl({quoted(name)}, NULL)"
            if data_type in ("float", "double")
            else quoted(name)
        )

    aggs = {
        name: f"count(*) AS row_count, count({nan_to_null(name, dtype)}) AS filled"
        for name, dtype in df.dtypes
    }
    return _aggregate_per_column(df, aggs)


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rank each dataset's columns by missing value count, omitting fully populated columns."""
    counts = append_tables(
        {name: non_null_counts(table) for name, table in tables.items()}
    )
    missing_count = col("row_count") - col("filled")
    missing_stats = counts.filter(missing_count > 0).select(
        DATASET,
        "column_name",
        missing_count.alias("missing_values"),
        percent_to_one_decimal(missing_count, col("row_count")).alias(
            "missing_percent"
        ),
    )
    max_columns = max(len(table.columns) for table in tables.values())
    return top_per_group(
        missing_stats, [DATASET], [desc("missing_values"), "column_name"], max_columns
    )


def constant_values(df: DataFrame) -> DataFrame:
    """Return each constant column and its ``constant_value`` as a string. Null counts as a value.

    A small sample rules out most columns. The remaining candidates are checked against every row without a shuffle.
    """
    exprs = string_expressions(df.columns)
    samples = zip(*df.selectExpr(*exprs.values()).take(_SAMPLE_ROWS))
    candidates = {
        name: text_literal(values[0])
        for name, values in zip(exprs, samples)
        if len(set(values)) == 1
    }
    if not candidates:
        return constant_rows(
            df.sparkSession, "'' AS column_name", "'' AS constant_value"
        ).filter("false")
    aggs = {
        name: f"{value} AS constant_value, every({exprs[name]} <=> {value}) AS is_constant"
        for name, value in candidates.items()
    }
    return _aggregate_per_column(df, aggs).filter("is_constant").drop("is_constant")


def constant_column_names(df: DataFrame) -> list[str]:
    """Return the column names from :func:`constant_values`, suitable for passing to ``drop``."""
    return [
        row.column_name for row in constant_values(df).select("column_name").collect()
    ]


def _pad_missing_columns(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a placeholder row per column so that a report on an empty table still lists every column."""
    placeholders = constant_rows(
        counts.sparkSession, f"explode({string_array_sql(columns)}) AS column_name"
    )
    return counts.unionByName(placeholders, allowMissingColumns=True)


def column_profile(
    df: DataFrame, columns: Sequence[str], sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each column's type and exact row, null and distinct counts, plus the ``total`` for ``sum_columns``."""
    counts = _pad_missing_columns(
        value_counts(df, string_expressions(columns), count("*").alias("rows")), columns
    )
    frequency, label = col("rows"), col("label")
    is_summed = col("column_name").isin(list(sum_columns))
    profile = counts.groupBy("column_name").agg(
        total(frequency).alias("row_count"),
        total(when(label.isNull(), frequency)).alias("null_count"),
        count(label).alias("distinct_count"),
        F.sum(when(is_summed, label.try_cast("double") * frequency)).alias("total"),
    )
    index_sql = f"int(array_position({string_array_sql(columns)}, column_name)) - 1"
    names = string_array_sql(map(exact_name, columns))
    types = string_array_sql(dict(df.dtypes)[name] for name in columns)
    metadata_exprs = [
        f"{names}[{index_sql}] AS column_name",
        f"{types}[{index_sql}] AS data_type",
    ]
    return profile.selectExpr(*metadata_exprs, *profile.columns[1:])


def cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact distinct count, including null, and flag those with at most two values."""
    profile = column_profile(df, columns).selectExpr(
        "column_name",
        "data_type",
        "distinct_count + int(null_count > 0) AS distinct_values",
        "null_count > 0 AS has_null",
    )
    return profile.withColumn("is_binary", col("distinct_values") <= 2)


def unseen_categories(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count, per column, the ``test`` values and sessions that an encoder fitted on ``train`` could not encode."""
    combined = append_tables(
        {"train": train.select(*columns), "test": test.select(*columns)}
    )
    counts = value_counts(
        combined, string_expressions(columns), *sessions_per_dataset("train", "test")
    )
    in_train = col("train_sessions") > 0
    in_test = col("test_sessions") > 0
    is_not_null = col("label").isNotNull()
    unseen_sessions = total(when(is_not_null & ~in_train, col("test_sessions")))
    null_sessions = total(when(~is_not_null, col("test_sessions")))
    return (
        _pad_missing_columns(counts, columns)
        .groupBy("column_name")
        .agg(
            count_if(is_not_null & in_train).alias("train_values"),
            count_if(is_not_null & in_test).alias("test_values"),
            count_if(is_not_null & ~in_train).alias("unseen_values"),
            unseen_sessions.alias("unseen_sessions"),
            null_sessions.alias("null_sessions"),
            try_divide(unseen_sessions + null_sessions, F.sum("test_sessions")).alias(
                "uncoded_share"
            ),
        )
    )


def sessions_per_dataset(*datasets: str) -> list[Column]:
    """Build a row-count aggregate named ``<dataset>_sessions`` for each dataset."""
    return [
        count_if(col(DATASET) == name).alias(f"{name}_sessions") for name in datasets
    ]


def type_counts(df: DataFrame) -> DataFrame:
    """Count columns by data type."""
    return _column_types(df).groupBy("data_type").agg(count("*").alias("column_count"))


def flat_type_counts(raw: DataFrame) -> DataFrame:
    """Count columns by data type in the flattened schema of a raw export."""
    types = _column_types(raw.drop(*JSON_COLUMNS, HITS_PAYLOAD)).union(
        leaf_types(raw).select("data_type")
    )
    return types.groupBy("data_type").agg(count("*").alias("column_count"))


def _column_types(df: DataFrame) -> DataFrame:
    types = string_array_sql(data_type for _, data_type in df.dtypes)
    return constant_rows(df.sparkSession, f"explode({types}) AS data_type")
