"""Replace the values of many columns at once, using a separate mapping per column.

One join per column would either produce a plan too large for the JVM to compile or copy each row once per column.
Mappings that fit in a single broadcast are therefore applied together in an Arrow UDF. Only the rest are joined.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from visitcast.functions.sql import quoted
from visitcast.operators.lookup import (
    Lookup,
    join_lookups,
    broadcast_limit,
    estimate_lookup_sizes,
)
from visitcast.operators.schema import replace_columns

_FOUND = "_found"


class ValueMapping:
    """Value mappings for ``columns``, read from a materialized table with one ``value`` per ``column_name`` and ``key``.

    Keys may be null. Unmapped values become null.
    """

    def __init__(self, mapping_df: DataFrame, columns: Sequence[str]):
        spark = mapping_df.sparkSession
        sizes = dict.fromkeys(columns, 0) | estimate_lookup_sizes(
            mapping_df.filter(col("column_name").isin(list(columns)))
        )
        self._small = _select_columns_within_limit(sizes, broadcast_limit(spark))
        self._joined = {
            f"{_FOUND}_{column}": Lookup(
                _mapping_for_column(mapping_df, column), (column,), sizes[column]
            )
            for column in columns
            if column not in self._small
        }

        arrow_table = (
            mapping_df.filter(col("column_name").isin(self._small))
            .select("column_name", "key", "value")
            .toArrow()
        )
        mappings: dict[str, dict] = {column: {} for column in self._small}
        for column, key, value in zip(*arrow_table.to_pydict().values()):
            mappings[column][key] = value
        self._mappings = spark.sparkContext.broadcast(list(mappings.values()))
        self._sql_type = dict(mapping_df.dtypes)["value"]
        self._arrow_type = arrow_table["value"].type

    def apply(self, df: DataFrame, *lookups: Lookup) -> DataFrame:
        """Apply the mappings to ``df``. Extra ``lookups`` are joined first so they can share the same shuffles."""
        joined_df = join_lookups(df, *lookups, *self._joined.values())
        replacements = {
            lookup.keys[0]: quoted(value_column)
            for value_column, lookup in self._joined.items()
        }
        if self._small:
            joined_df = joined_df.withColumn(_FOUND, self._look_up_small())
            replacements |= {
                column: f"{_FOUND}.field_{i}" for i, column in enumerate(self._small)
            }
        return replace_columns(joined_df, replacements).drop(_FOUND, *self._joined)

    def _look_up_small(self) -> Column:
        mappings = self._mappings
        arrow_type = self._arrow_type
        fields = [f"field_{i}" for i in range(len(self._small))]

        @arrow_udf(", ".join(f"{field} {self._sql_type}" for field in fields))
        def translate(keys: pa.Array) -> pa.Array:
            mapped_arrays = []
            for column, mapping in zip(keys.flatten(), mappings.value):
                encoded = column.dictionary_encode(null_encoding="encode")
                values = pa.array(
                    [mapping.get(key) for key in encoded.dictionary.to_pylist()],
                    arrow_type,
                )
                mapped_arrays.append(values.take(encoded.indices))
            return pa.StructArray.from_arrays(mapped_arrays, fields)

        keys = ", ".join(
            f"{quoted(column)} AS {field}" for column, field in zip(self._small, fields)
        )
        return translate(expr(f"struct({keys})"))


def _mapping_for_column(mapping_df: DataFrame, column: str) -> DataFrame:
    return (
        mapping_df.filter(col("column_name") == column)
        .select("key", "value")
        .toDF(column, f"{_FOUND}_{column}")
    )


def _select_columns_within_limit(sizes: Mapping[str, int], limit: int) -> list[str]:
    """Select columns, smallest first, while their combined size stays within ``limit``."""
    selected, remaining = [], limit
    for column in sorted(sizes, key=sizes.__getitem__):
        remaining -= sizes[column]
        if remaining >= 0:
            selected.append(column)
    return selected
