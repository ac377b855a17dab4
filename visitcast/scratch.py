"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir`` so they outlive any executor."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from visitcast.sources.folders import locate
from visitcast.sources.tables import save_table, repartition_if_small

_SCRATCH_DIR_LOCK = threading.Lock()
_PROCESS_DIR_NAME = f"visitcast-{uuid.uuid4().hex}"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SCRATCH_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                resolve_checkpoint_root(
                    spark.conf.get("spark.checkpoint.dir", None), sc.master
                )
            )
        return sc.getCheckpointDir()


def resolve_checkpoint_root(configured_dir: str | None, master: str) -> str:
    """Return the configured directory or, if unset in local mode, a temporary one that is deleted on exit."""
    if configured_dir:
        return configured_dir
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="visitcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{_PROCESS_DIR_NAME}/{prefix}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch files. DataFrames backed by those files can no longer be read."""
    fs, scratch_dir = locate(spark, f"{get_shared_dir(spark)}/{_PROCESS_DIR_NAME}")
    fs.delete(scratch_dir, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Best for results with few columns that are read in full."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, prefix: str, *, spread: bool = False) -> DataFrame:
    """Materialize ``df`` as Parquet. Best for wide results whose readers benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    staged_df = save_table(df, path)
    return repartition_if_small(staged_df, path) if spread else staged_df
