"""SparkSession setup with the recommended configuration for these jobs."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# None of these settings affect results. Master, memory and partition counts are left to be set at submit time.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-visitor streaming state never expires, so it must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "visitcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the recommended defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's helpers with the tasks that call them, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
