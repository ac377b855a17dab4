"""Dictionary encoding for categorical columns.

Dictionaries are DataFrames because the cardinality of domains and click ids grows with the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from visitcast.columns import ROW_ID
from visitcast.functions.numbers import total
from visitcast.functions.sql import quoted, string_array_sql, text_literal
from visitcast.operators.lookup import Lookup
from visitcast.operators.ordering import number_rows
from visitcast.operators.profiling import value_counts
from visitcast.operators.schema import constant_rows, replace_columns
from visitcast.operators.translation import ValueMapping
from visitcast.sources.tables import load_table, save_tables

# The code for values missing from a dictionary, and the label that represents null in sorted dictionaries.
UNKNOWN_CODE = -1
NULL_LABEL = "nan"


@dataclass(frozen=True)
class Dictionary:
    """A label-to-code mapping for multiple categorical columns.

    ``entries`` has one row per ``column_name`` and ``label`` with its ``code``. Nulls get the code of ``null_label``;
    if that is None, nulls have no entry.
    """

    entries: DataFrame
    columns: tuple[str, ...]
    null_label: str | None = None

    def encode(self, df: DataFrame, *lookups: Lookup) -> DataFrame:
        """Replace the values of the dictionary's columns with their codes, or with -1 where there is no entry.

        Any ``lookups`` are joined first, on the unencoded values, and share the shuffles of large dictionaries.
        """
        encoded = self._to_codes.apply(
            replace_columns(df, label_sql(df, self.columns)), *lookups
        )
        return replace_columns(
            encoded,
            {
                name: f"coalesce({quoted(name)}, {UNKNOWN_CODE})"
                for name in self.columns
            },
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace codes with their labels, or with null where there is no entry."""
        pairs = self.entries.selectExpr("column_name", "code AS key", "label AS value")
        codes = replace_columns(
            df, {name: f"bigint({quoted(name)})" for name in self.columns}
        )
        return ValueMapping(pairs, self.columns).apply(codes)

    def verify(self, df: DataFrame) -> None:
        """Raise ``ValueError`` unless an encode/decode round trip preserves every label in ``df``."""
        labels = label_sql(df, self.columns, self.null_label)
        before = df.selectExpr(
            *map(quoted, self.columns),
            f"array({', '.join(labels.values())}) AS _before",
        )
        after = self.decode(self.encode(before))
        mismatch_count = after.filter(
            f"NOT _before <=> array({', '.join(map(quoted, self.columns))})"
        ).count()
        if mismatch_count:
            raise ValueError(
                f"{mismatch_count} rows hold labels that the dictionary does not give back"
            )

    def save(self, path: str) -> "Dictionary":
        """Save the entries and the list of encoded columns, and return a dictionary backed by the saved entries."""
        spark = self.entries.sparkSession
        metadata = constant_rows(spark, f"{string_array_sql(self.columns)} AS columns")
        metadata = metadata.withColumn(
            "null_label", lit(self.null_label).cast("string")
        )
        return replace(
            self,
            entries=save_tables(
                spark, {"entries": self.entries, "columns": metadata}, path
            )["entries"],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Dictionary":
        """Load a dictionary written by :meth:`save`."""
        (metadata,) = load_table(spark, f"{path}/columns").collect()
        return cls(
            load_table(spark, f"{path}/entries"),
            tuple(metadata.columns),
            metadata.null_label,
        )

    @cached_property
    def _to_codes(self) -> ValueMapping:
        pairs = self.entries.selectExpr("column_name", "label AS key", "code AS value")
        if self.null_label is not None:
            pairs = pairs.union(
                pairs.filter(col("key") == self.null_label).withColumn("key", lit(None))
            )
        return ValueMapping(pairs, self.columns)


def label_sql(
    df: DataFrame, columns: Sequence[str], null_label: str | None = None
) -> Mapping[str, str]:
    """Build SQL that casts each column to a string, using ``True``/``False`` for booleans and ``null_label`` for null."""
    dtypes = dict(df.dtypes)

    def build_label_expr(name: str) -> str:
        expr = f"CAST({quoted(name)} AS string)"
        if dtypes[name] == "boolean":
            expr = f"CASE WHEN {quoted(name)} THEN 'True' WHEN NOT {quoted(name)} THEN 'False' END"
        return (
            expr
            if null_label is None
            else f"coalesce({expr}, {text_literal(null_label)})"
        )

    return {name: build_label_expr(name) for name in columns}


def fit_sorted(
    df: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    null_label: str | None = NULL_LABEL,
) -> Dictionary:
    """Assign zero-based codes to each column's labels in code-point order. Union tables first to share codes.

    The entries include ``aggregates`` computed per label, which default to the row count as ``sessions``.
    """
    labels = value_counts(
        df, label_sql(df, columns, null_label), *(aggregates or [_sessions()])
    )
    entries = number_rows(
        labels.dropna(subset="label"), ["label"], "code", restart_at="column_name"
    ).rows
    return Dictionary(entries, tuple(columns), null_label)


def fit_first_seen(
    df: DataFrame, columns: Sequence[str], order_by: str = ROW_ID
) -> Dictionary:
    """Assign zero-based codes to each column's values by first occurrence, ordered by the unique column ``order_by``.

    Appending later rows therefore never changes an existing code. Nulls get no code.
    """
    first_seen_column = f"first_{order_by}"
    labels = value_counts(
        df, label_sql(df, columns), F.min(order_by).alias(first_seen_column)
    ).dropna(subset="label")
    return Dictionary(
        number_rows(labels, [first_seen_column], "code", restart_at="column_name").rows,
        tuple(columns),
    )


def fit_with_unknown_level(
    df: DataFrame, columns: Sequence[str], unknown_label: str
) -> Dictionary:
    """Like :func:`fit_sorted`, but reserve each column's last code for ``unknown_label``, which represents null."""
    labels = value_counts(df, label_sql(df, columns, unknown_label), _sessions())
    placeholders = constant_rows(
        df.sparkSession,
        f"explode({string_array_sql(columns)})",
        text_literal(unknown_label),
        "0L",
    )
    levels = (
        labels.union(placeholders)
        .groupBy("column_name", "label")
        .agg(total("sessions").alias("sessions"))
    )
    entries = number_rows(
        levels,
        [col("label") == unknown_label, "label"],
        "code",
        restart_at="column_name",
    ).rows
    return Dictionary(entries, tuple(columns), unknown_label)


def _sessions() -> Column:
    return count("*").alias("sessions")
