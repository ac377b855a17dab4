"""Tests for cluster readiness: jobs must tolerate executor loss and not need this package installed on executors."""

import subprocess
import sys

import pytest

from visitcast.models import trees
from visitcast.scratch import (
    checkpoint,
    resolve_checkpoint_root,
    get_shared_dir,
    stage_to_parquet,
)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    assert resolve_checkpoint_root("hdfs:///shared", master) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_checkpoint_root(None, master)


def test_intermediate_results_are_written_to_shared_dir(spark):
    shuffled_df = spark.range(10).repartition(2)
    lineage = checkpoint(shuffled_df).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage

    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert [
        shared_dir in path
        for path in stage_to_parquet(shuffled_df, "test").inputFiles()
    ] == [True, True]
