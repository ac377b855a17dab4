"""Helpers for selecting columns, aligning schemas and combining DataFrames. None of them triggers a Spark action."""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from visitcast.columns import DATASET
from visitcast.functions.names import exact_name, resolve_column_names
from visitcast.functions.sql import quoted


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Fail fast with a ``ValueError`` if ``df`` is missing a required column."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by literal name, without treating dots as nested field access."""
    return df.selectExpr(*map(quoted, names))


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Set columns from SQL expressions, replacing existing columns in place and appending new ones."""
    names = dict.fromkeys([*df.columns, *expressions])
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in names
        )
    )


def columns_of_type(
    df: DataFrame, types: Collection[str], excluding: Collection[str] = ()
) -> list[str]:
    """Return the names of columns whose data type, such as ``string``, is in ``types``."""
    return [
        name
        for name, data_type in df.dtypes
        if data_type in types and name not in excluding
    ]


def columns_matching(
    df: DataFrame, pattern: str, excluding: Collection[str] = ()
) -> list[str]:
    """Return the column names that match the regular expression ``pattern``, anchored at the start."""
    return [
        name for name in df.columns if re.match(pattern, name) and name not in excluding
    ]


def columns_except(df: DataFrame, excluded: Collection[str]) -> list[str]:
    """Return the column names not in ``excluded``, in schema order. Pass another table's columns to diff schemas."""
    excluded_names = set(map(exact_name, excluded))
    return [name for name in df.columns if exact_name(name) not in excluded_names]


def align_columns(
    left_df: DataFrame, right_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Restrict both DataFrames to their common columns, in the column order of ``left_df``."""
    left_df, right_df = _widen_to_string(_align_column_names([left_df, right_df]))
    right_columns = set(right_df.columns)
    common_columns = [name for name in left_df.columns if name in right_columns]
    return select_columns(left_df, common_columns), select_columns(
        right_df, common_columns
    )


def constant_rows(spark: SparkSession, *expressions: str) -> DataFrame:
    """Build a DataFrame from constant SQL expressions, for adding schema metadata to a report."""
    return spark.range(1, numPartitions=1).selectExpr(*expressions)


def append_tables(tables: Mapping[str, DataFrame], origin: str = DATASET) -> DataFrame:
    """Combine tables with :func:`union_by_name`, recording each row's source table in the ``origin`` column."""
    return union_by_name(
        [df.select(lit(name).alias(origin), "*") for name, df in tables.items()]
    )


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by exact column name, filling missing columns with null."""
    aligned_dfs = _widen_to_string(_align_column_names(tables))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )


def rename_all(df: DataFrame, name_mapping: Mapping[str, str]) -> DataFrame:
    """Rename every column by looking up its exact name in ``name_mapping``."""
    new_names = [name_mapping[exact_name(column)] for column in df.columns]
    return df if new_names == df.columns else df.toDF(*new_names)


def _align_column_names(tables: Sequence[DataFrame]) -> list[DataFrame]:
    """Rename columns so that they match across tables by exact, case-sensitive name."""
    name_mapping = resolve_column_names(
        exact_name(column) for df in tables for column in df.columns
    )
    return [rename_all(df, name_mapping) for df in tables]


def _widen_to_string(tables: Sequence[DataFrame]) -> list[DataFrame]:
    """Cast a column to string in all tables if it is a string in any, to handle JSON keys that change type."""
    string_columns = {name for df in tables for name in columns_of_type(df, ["string"])}

    def cast_to_string(df: DataFrame) -> DataFrame:
        casts = {
            name: f"string({quoted(name)})"
            for name, dtype in df.dtypes
            if name in string_columns and dtype != "string"
        }
        return replace_columns(df, casts) if casts else df

    return [cast_to_string(df) for df in tables]
