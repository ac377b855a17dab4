"""Locate and read the ``<prefix>_train`` and ``<prefix>_test`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.sources.tables import read_table, get_table_path

_DATASETS = ("train", "test")


def get_train_test_paths(data_dir: str, prefix: str) -> list[str]:
    """Return the paths of the train and test tables with the given name prefix."""
    return [get_table_path(data_dir, f"{prefix}_{dataset}") for dataset in _DATASETS]


def read_train_test(
    spark: SparkSession, data_dir: str, prefix: str, *, spread: bool = False
) -> dict[str, DataFrame]:
    """Read the tables with the given name prefix into a dict keyed by ``train`` and ``test``."""
    return {
        dataset: read_table(spark, data_dir, f"{prefix}_{dataset}", spread=spread)
        for dataset in _DATASETS
    }
