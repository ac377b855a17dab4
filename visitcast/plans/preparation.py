"""Flatten raw exports and write them as session tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from visitcast.columns import CAMPAIGN_CODE, DATASET, HITS_PAYLOAD
from visitcast.concurrency import map_concurrently, run_concurrently
from visitcast.functions.sql import string_array_sql
from visitcast.operators.cleaning import clean
from visitcast.operators.discovery import Inspection, discover_leaves, inspect_export
from visitcast.operators.flatten import Screened, flatten, merge_declared_leaves
from visitcast.operators.profiling import non_null_counts
from visitcast.operators.records import Records, leading_lines
from visitcast.operators.schema import (
    align_columns,
    append_tables,
    columns_except,
    constant_rows,
    select_columns,
)
from visitcast.scratch import stage_to_parquet
from visitcast.sources.deliveries import holds_deliveries, read_lines
from visitcast.sources.folders import get_input_fingerprint
from visitcast.sources.runs import new_run, resolve_latest, write_manifest
from visitcast.sources.tables import is_csv, load_table, save_table, save_tables


class TrainTestPair(NamedTuple):
    """A train table and its test table."""

    train: DataFrame
    test: DataFrame


class _InspectedSource(NamedTuple):
    """The schema discovery result for an input, and a function that flattens selected leaf fields."""

    found: Inspection
    flatten: Callable[..., Screened]


def prepare_exports(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    *,
    strict: bool = False,
    keep: Sequence[str] = (),
    rows: int | None = None,
    delivered: bool = False,
) -> TrainTestPair:
    """Flatten, clean and write the train and test exports, dropping columns that are constant in train.

    An export is a Parquet table, a well-formed CSV file, or a directory of deliveries, whose files may have different
    headers and malformed lines. Set ``delivered`` if their names do not end in ``.csv``. The first pass discovers all
    columns, JSON keys and constant train columns, and the second writes each row once.

    Writes ``train``, ``test``, ``constant_columns`` and ``quarantine``. With ``strict``, invalid JSON fails the job.
    Columns in ``keep`` are written even if they are constant or absent. ``rows`` limits each input for a trial run.
    """

    def inspect_source(path: str) -> _InspectedSource:
        if delivered or holds_deliveries(spark, path):
            return _inspect_deliveries(spark, path, rows)
        return _inspect_table(spark, path, rows)

    metadata = preparation_metadata(spark, train_path, test_path, keep, rows)
    train, test = map_concurrently(spark, inspect_source, [train_path, test_path])
    constants = {
        name: value
        for name, value in train.found.constants.items()
        if name not in (*keep, CAMPAIGN_CODE)
    }
    constants_sql = f"inline(arrays_zip({string_array_sql(constants)}, {string_array_sql(constants.values())}))"
    constants_df = constant_rows(
        spark, f"{constants_sql} AS (column_name, constant_value)"
    )

    with new_run(spark, output_path) as run_dir:

        def write_dataset(name: str, source: _InspectedSource) -> DataFrame:
            cleaned = source.flatten(
                merge_declared_leaves(source.found.leaves, keep), strict=strict
            ).transform(clean)
            pruned = cleaned.transform(
                lambda df: select_columns(df, columns_except(df, constants))
            )
            return pruned.store(f"{run_dir}/{name}", f"{run_dir}/quarantine/{name}")

        *saved_dfs, _ = run_concurrently(
            spark,
            partial(write_dataset, "train", train),
            partial(write_dataset, "test", test),
            partial(save_table, constants_df, f"{run_dir}/constant_columns"),
        )
        write_manifest(spark, run_dir, metadata)
    return TrainTestPair(*saved_dfs)


def preparation_metadata(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    keep: Sequence[str],
    rows: int | None,
) -> dict:
    """Return the input fingerprints and options that determine the prepared tables, as recorded in the run manifest."""
    fingerprints = [
        get_input_fingerprint(spark, resolve_latest(spark, path))
        for path in (train_path, test_path)
    ]
    return {"inputs": fingerprints, "keep": sorted(keep), "rows": rows}


def append_editions(
    spark: SparkSession, paths: Mapping[str, str], output_path: str
) -> DataFrame:
    """Write exports with different schemas to one flat ``sessions`` table, with each row's source in ``edition``."""
    exports = load_flat(spark, paths)
    sessions = append_tables(
        {name: export.accepted for name, export in exports.items()}, origin="edition"
    )
    with new_run(spark, output_path) as run_dir:
        return save_tables(
            spark, {"sessions": sessions} | quarantine_tables(exports), run_dir
        )["sessions"]


def align_exports(
    spark: SparkSession, train_path: str, test_path: str, output_path: str
) -> DataFrame:
    """Write ``train`` and ``test`` with only their shared flattened columns, and return a schema comparison."""
    exports = load_flat(spark, {"train": train_path, "test": test_path})
    flat_dfs = {name: export.accepted for name, export in exports.items()}
    with new_run(spark, output_path) as run_dir:
        save_tables(
            spark,
            dict(zip(flat_dfs, align_columns(*flat_dfs.values())))
            | quarantine_tables(exports),
            run_dir,
        )

    counts_df = append_tables(
        {name: non_null_counts(df) for name, df in flat_dfs.items()}
    )
    pivoted_df = counts_df.groupBy("column_name").agg(
        *(
            F.max(when(col(DATASET) == name, col("filled"))).alias(f"{name}_values")
            for name in flat_dfs
        )
    )
    in_train = col("train_values").isNotNull()
    in_test = col("test_values").isNotNull()
    return pivoted_df.select(
        "column_name",
        in_train.alias("in_train"),
        in_test.alias("in_test"),
        (in_train & in_test).alias("kept"),
        "train_values",
        "test_values",
    )


def flatten_all(raw_df: DataFrame, *, strict: bool = False) -> Screened:
    """Flatten every leaf field in the export, without cleaning."""
    return flatten(raw_df, discover_leaves(raw_df), strict=strict)


def load_flat(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, Screened]:
    """Flatten and stage exports concurrently, returning them under the same keys as ``paths``."""

    def flatten_and_stage(path: str) -> Screened:
        return flatten_all(_load_export(spark, path)).staged()

    return dict(zip(paths, map_concurrently(spark, flatten_and_stage, paths.values())))


def quarantine_tables(exports: Mapping[str, Screened]) -> dict[str, DataFrame]:
    """Return each export's rejected rows, keyed by the table name ``quarantine/<name>``."""
    return {f"quarantine/{name}": export.rejected for name, export in exports.items()}


def _load_export(spark: SparkSession, path: str, rows: int | None = None) -> DataFrame:
    """Load an export for repeated scans. CSV scans cannot skip the hits payload, so CSV is staged without it first."""
    raw_df = load_table(spark, path, spread=rows is None).drop(HITS_PAYLOAD)
    if rows is not None:
        return stage_to_parquet(raw_df.limit(rows), "trial")
    return stage_to_parquet(raw_df, "export") if is_csv(path) else raw_df


def _inspect_table(
    spark: SparkSession, path: str, rows: int | None
) -> _InspectedSource:
    raw_df = _load_export(spark, path, rows)
    return _InspectedSource(inspect_export(raw_df), partial(flatten, raw_df))


def _inspect_deliveries(
    spark: SparkSession, deliveries_dir: str, rows: int | None
) -> _InspectedSource:
    lines = read_lines(spark, deliveries_dir)
    records = Records.of(lines if rows is None else leading_lines(lines, rows))
    fields = records.plain_fields()
    leaves, constants = inspect_export(records.raw_rows(fields))
    # A header only contributes columns if its file has at least one valid record.
    unused_fields = [
        name
        for index, name in enumerate(fields)
        if constants.pop(f"_has_{index}", None) == "false"
    ]
    inspection = Inspection(
        leaves,
        {name: value for name, value in constants.items() if name not in unused_fields},
    )
    return _InspectedSource(
        inspection,
        partial(
            records.parse,
            plain_fields=[name for name in fields if name not in unused_fields],
        ),
    )
