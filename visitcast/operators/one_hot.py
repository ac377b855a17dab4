"""Categorical encodings: 0/1 for binary columns and one-hot for the rest."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, when

from visitcast.functions.sql import quoted, string_array_sql, text_literal
from visitcast.operators.encoding import NULL_LABEL, fit_sorted, label_sql
from visitcast.operators.lookup import join_lookups, build_lookup
from visitcast.operators.ordering import number_rows
from visitcast.operators.profiling import cardinalities, value_counts
from visitcast.operators.schema import columns_except

MAX_DENSE_WIDTH = 2_000


@dataclass(frozen=True)
class OneHotModel:
    """Fitted ``indicators`` that map each ``column_name`` and ``label`` to ``indicator_name`` and ``indicator_no``."""

    indicators: DataFrame
    columns: tuple[str, ...]
    width: int
    missing_as_level: bool

    def sparse(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the active indicator per input row and column in long format, omitting all-zero encodings."""
        labels = ", ".join(label_sql(df, self.columns).values())
        melted = df.selectExpr(
            *map(quoted, keys), f"posexplode(array({labels})) AS (_column_no, label)"
        )
        melted = melted.withColumn(
            "column_name", expr(f"{string_array_sql(self.columns)}[_column_no]")
        )
        if not self.missing_as_level:
            melted = melted.dropna(subset="label")
        active = join_lookups(
            melted, build_lookup(self.indicators, "column_name", "label")
        ).dropna(subset="indicator_no")
        return active.selectExpr(
            *map(quoted, keys),
            "column_name",
            "indicator_name",
            "indicator_no",
            f"{self.width}L AS width",
        )

    def dense(self, df: DataFrame) -> DataFrame:
        """Replace the encoded columns with a 0/1 column per indicator."""
        if self.width > MAX_DENSE_WIDTH:
            raise ValueError(
                f"{self.width} indicators are too many for columns of their own; use the sparse form"
            )
        labels = label_sql(df, self.columns)
        other_cols = columns_except(df, self.columns)
        levels = self.indicators.orderBy("indicator_no").collect()
        exprs = [
            f"int({labels[row.column_name]} <=> {text_literal(row.label)})"
            for row in levels
        ]
        return df.selectExpr(*map(quoted, other_cols), *exprs).toDF(
            *other_cols, *(row.indicator_name for row in levels)
        )


def fit_one_hot(
    df: DataFrame, columns: Sequence[str], *, missing_as_level: bool = False
) -> OneHotModel:
    """Fit a one-hot encoder, indexing the levels of ``columns`` in column order, then in code-point order.

    Indicators are named ``<column>_<level>``. Columns with at most two values, including null, use the level's index
    instead of its label. With ``missing_as_level``, a column containing nulls gets a final ``<column>_nan`` indicator.
    """
    levels = value_counts(
        df, label_sql(df, columns), count("*").alias("sessions")
    ).drop("sessions")
    is_null = col("label").isNull()
    column_no = expr(f"array_position({string_array_sql(columns)}, column_name)")
    # Nulls without an indicator sort last, so they leave no index gaps but still count toward cardinality.
    order = (
        [column_no, is_null, "label"]
        if missing_as_level
        else [is_null, column_no, "label"]
    )
    indexed = number_rows(levels, order, "indicator_no").rows

    stats_df = indexed.groupBy("column_name").agg(
        count("*").alias("values"),
        count("label").alias("levels"),
        F.min("indicator_no").alias("first"),
    )
    column_stats = stats_df.collect()
    suffix = when(is_null, NULL_LABEL)
    for stats in column_stats:
        if stats["values"] <= 2:
            level_no = (col("indicator_no") - stats.first).cast("string")
            suffix = suffix.when(col("column_name") == stats.column_name, level_no)
    named = indexed.withColumn(
        "indicator_name",
        concat("column_name", lit("_"), suffix.otherwise(col("label"))),
    )
    width = sum(
        stats["values" if missing_as_level else "levels"] for stats in column_stats
    )
    return OneHotModel(
        named.filter(col("indicator_no") < width),
        tuple(columns),
        width,
        missing_as_level,
    )


def binary_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` with at most two distinct values, including null."""
    binary_cols = {
        row.column_name
        for row in cardinalities(df, columns).filter("is_binary").collect()
    }
    return [name for name in columns if name in binary_cols]


def encode_binary(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Encode any binary ``columns`` as 0/1 in label order. Return the result and the encoded column names."""
    binary_cols = binary_columns(df, columns)
    return fit_sorted(df, binary_cols).encode(df), binary_cols
