"""Mutable Parquet tables. Every write is committed as a run, so it is atomic to readers.

Each run's manifest lists the directories that are active as of that run, so readers and writers never need to inspect
older runs. A store written without manifests falls back to a directory listing until its next write creates one.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from visitcast.operators.schema import union_by_name
from visitcast.sources.folders import list_dir, exists
from visitcast.sources.runs import (
    iter_finished_runs,
    read_latest_manifest,
    new_run,
    write_manifest,
)


@dataclass(frozen=True)
class PartitionStore:
    """A table updated by partition overwrite. Each partition is read from the latest run that wrote it.

    The table has at least the columns in ``schema``. Columns added by one run are null in other runs' partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
        partition_runs, schemas = self._live()
        with new_run(self.spark, self.path) as run_dir:
            rows.write.partitionBy(self.partition).parquet(f"{run_dir}/rows")
            run_name = run_dir.rpartition("/")[2]
            partition_runs |= dict.fromkeys(self._written_by(run_name), run_name)
            schemas[run_name] = rows.schema.jsonValue()
            manifest = {
                "partitions": partition_runs,
                "schemas": {run: schemas[run] for run in partition_runs.values()},
            }
            write_manifest(self.spark, run_dir, manifest)

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Read the current table, optionally limited to the partition values in ``only``."""
        partition_runs, schemas = self._live()
        dfs = [_create_empty_df(self.spark, self.schema)]
        for run_name, schema in schemas.items():
            base_path = f"{self.path}/{run_name}/rows"
            values = [
                value
                for value, run in partition_runs.items()
                if run == run_name and (only is None or value in only)
            ]
            reader = self.spark.read.schema(StructType.fromJson(schema)).option(
                "basePath", base_path
            )
            if values:
                dfs.append(
                    reader.parquet(
                        *(f"{base_path}/{self.partition}={value}" for value in values)
                    )
                )
        return union_by_name(dfs)

    def _live(self) -> tuple[dict[str, str], dict[str, dict]]:
        """Return the current partition-to-run mapping and the schema of each referenced run."""
        manifest = read_latest_manifest(self.spark, self.path)
        if manifest:
            return manifest["partitions"], manifest["schemas"]
        runs_oldest_first = sorted(iter_finished_runs(self.spark, self.path))
        partition_runs = {
            value: run.name
            for run in runs_oldest_first
            for value in self._written_by(run.name)
        }
        return partition_runs, dict.fromkeys(
            partition_runs.values(), self.schema.jsonValue()
        )

    def _written_by(self, run_name: str) -> list[str]:
        prefix = f"{self.partition}="
        names = list_dir(self.spark, f"{self.path}/{run_name}/rows")
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


@dataclass(frozen=True)
class KeyedStore:
    """A merge-on-read table with one row per key.

    A run normally writes only the changed rows. Periodically, a run compacts the table into a full snapshot instead,
    so readers never have to merge more than ``snapshot_every`` runs.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    snapshot_every: int = 20

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert or replace ``rows``, which must have unique keys."""
        layers = self._layers()
        with new_run(self.spark, self.path, label) as run_dir:
            layer_type = "changes"
            if len(layers) >= self.snapshot_every:
                layer_type, rows, layers = (
                    "snapshot",
                    self._merge([rows, *map(self._scan, layers)]),
                    [],
                )
            rows.write.parquet(f"{run_dir}/{layer_type}")
            write_manifest(
                self.spark,
                run_dir,
                {"layers": [f"{run_dir.rpartition('/')[2]}/{layer_type}", *layers]},
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merge([self._scan(layer) for layer in self._layers()])

    def _layers(self) -> list[str]:
        """Return the relative paths of the latest snapshot and all subsequent changes, newest first."""
        manifest = read_latest_manifest(self.spark, self.path)
        if manifest:
            return manifest["layers"]
        layers = []
        for run in iter_finished_runs(self.spark, self.path):
            if exists(self.spark, f"{run.folder}/snapshot"):
                return [*layers, f"{run.name}/snapshot"]
            layers.append(f"{run.name}/changes")
        return layers

    def _scan(self, layer: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{layer}")

    def _merge(self, dfs_newest_first: Sequence[DataFrame]) -> DataFrame:
        if len(dfs_newest_first) < 2:
            return (
                dfs_newest_first[0]
                if dfs_newest_first
                else _create_empty_df(self.spark, self.schema)
            )
        layer_dfs = [
            df.withColumn("_age", lit(age)) for age, df in enumerate(dfs_newest_first)
        ]
        # Each window partition contains at most one row per layer.
        row_number = F.row_number().over(Window.partitionBy(*self.keys).orderBy("_age"))
        return (
            reduce(DataFrame.unionByName, layer_dfs)
            .withColumn("_age", row_number)
            .filter("_age = 1")
            .drop("_age")
        )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    # Reading zero paths with an explicit schema returns an empty DataFrame.
    return spark.read.schema(schema).parquet()
