"""Shared test data builders and assertion helpers. All session data is synthetic."""

import io
import json
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitcast.columns import EXPORT_TYPES, JSON_COLUMNS, SESSION_TYPES
from visitcast.functions.sql import build_schema_ddl
from visitcast.sources.tables import load_table

NEW_YEAR_2017 = 1_483_228_800


def table(spark, schema, rows):
    """Create a DataFrame from a DDL schema and rows given as tuples or dicts."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def export(spark, *overrides):
    """Create a raw export with one row per dict in ``overrides``, serializing dict values in JSON columns."""
    base_row = {
        "fullVisitorId": "1",
        "visitId": 1,
        "visitNumber": 1,
        "visitStartTime": NEW_YEAR_2017,
        "date": 20170101,
    }
    rows = [
        base_row | dict.fromkeys(JSON_COLUMNS, {}) | override for override in overrides
    ]
    for row in rows:
        row |= {
            column: json.dumps(row[column])
            for column in JSON_COLUMNS
            if isinstance(row[column], dict)
        }
    return table(spark, build_schema_ddl(EXPORT_TYPES), rows)


def sessions(spark, *overrides):
    """Create cleaned sessions with one row per dict in ``overrides`` and ``row_id`` starting at 1."""
    defaults_by_type = {
        "bigint": 0,
        "int": 20170101,
        "double": 0.0,
        "boolean": False,
        "string": None,
    }
    base_row = {
        column: defaults_by_type[data_type]
        for column, data_type in SESSION_TYPES.items()
    }
    base_row |= {"fullVisitorId": "1", "visitStartTime": NEW_YEAR_2017}
    rows = [
        base_row | {"row_id": row_id} | override
        for row_id, override in enumerate(overrides, 1)
    ]
    return table(spark, build_schema_ddl(SESSION_TYPES), rows)


def write_parquet(df, path):
    """Write ``df`` as Parquet and return the path as a string."""
    df.write.parquet(str(path))
    return str(path)


def read_latest_output(spark, output_dir, table_name):
    """Read an output table from a job's latest run."""
    return load_table(spark, f"{output_dir}/latest/{table_name}")


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples sorted with nulls first, selecting only ``columns`` if given."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df, column, order="row_id"):
    """Collect the values of one column, sorted by ``order``."""
    return [row[column] for row in df.orderBy(order).collect()]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that Arrow tables have the same column names, types and rows, in any order and within float tolerance."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (column, "ascending")
        for column in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.column_names:
        if column in float_columns:
            assert (
                actual[column].is_null().to_pylist()
                == expected[column].is_null().to_pylist()
            ), column
            np.testing.assert_allclose(
                actual[column], expected[column], rtol=1e-9, atol=1e-11, err_msg=column
            )
        else:
            assert actual[column].to_pylist() == expected[column].to_pylist(), column


def auc(is_positive, scores):
    """Compute ROC AUC: the probability that a positive outranks a negative, counting ties as 0.5."""
    is_positive = np.asarray(is_positive)
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def rmse(actual, predicted):
    """Compute the root mean squared error."""
    return float(
        np.sqrt(np.mean(np.square(np.asarray(actual) - np.asarray(predicted))))
    )
