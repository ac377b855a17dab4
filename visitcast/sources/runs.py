"""Versioned run directories that make every job safe to interrupt and rerun.

A job writes all its tables to a new directory under its output path, such as ``run-000003``, and commits by writing a
completion marker. The latest finished run is the job's current output. A rerun therefore replaces all tables
atomically, readers never see an interrupted run, and no table is overwritten or deleted. Each output path supports
only one writer at a time.

A small pointer file records the latest runs, so lookup cost does not grow with the run history. It is only a hint: if
it is missing, partially written or stale, lookup falls back to a directory listing. A run may store metadata in a
manifest.
"""

import json
import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from visitcast.sources.folders import (
    list_dir,
    exists,
    make_dirs,
    create_marker_file,
    read_text,
    write_text,
)

logger = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"
POINTER_FILE = "_NEWEST_RUNS.json"
_MANIFEST = "_MANIFEST.json"
_RUN_DIR_PATTERN = re.compile(r"run-(\d+)(?:-([\w.-]+))?", re.ASCII)


class Run(NamedTuple):
    """A single job attempt. ``label`` identifies the input, for jobs that must not process the same input twice."""

    number: int
    label: str
    folder: str

    @property
    def name(self) -> str:
        """The name of the run directory."""
        return self.folder.rpartition("/")[2]


@contextmanager
def new_run(spark: SparkSession, output: str, label: str = "") -> Iterator[str]:
    """Yield an empty run directory under ``output``, and mark it as finished if the block exits without an error."""
    last_started, last_finished = _get_last_started_and_finished_runs(spark, output)
    run_number = last_started.number + 1 if last_started else 1
    name = f"run-{run_number:06d}-{label}" if label else f"run-{run_number:06d}"
    if not _RUN_DIR_PATTERN.fullmatch(name):
        raise ValueError(
            f"A label may hold only letters, digits, '_', '.' and '-', unlike {label!r}"
        )
    run_dir = f"{output}/{name}"
    write_text(
        spark,
        f"{output}/{POINTER_FILE}",
        json.dumps([name, last_finished.name] if last_finished else [name]),
    )
    make_dirs(spark, run_dir)
    yield run_dir
    create_marker_file(spark, f"{run_dir}/{FINISHED_MARKER}")
    logger.info("Finished %s", run_dir)


def get_latest_run(spark: SparkSession, output: str) -> Run | None:
    """Return the latest finished run, or None if no run has finished."""
    return _get_last_started_and_finished_runs(spark, output)[1]


def iter_finished_runs(spark: SparkSession, output: str) -> Iterator[Run]:
    """Iterate over finished runs, newest first. This lists the entire output directory, so avoid routine use."""
    return _filter_finished_runs(spark, _list_runs(spark, output))


def write_manifest(spark: SparkSession, run_dir: str, manifest: dict) -> None:
    """Write the manifest of an in-progress run."""
    write_text(spark, f"{run_dir}/{_MANIFEST}", json.dumps(manifest))


def read_latest_manifest(spark: SparkSession, output: str) -> dict | None:
    """Return the latest finished run's manifest, an empty dict if it has none, or None if no run has finished."""
    run = get_latest_run(spark, output)
    if run is None:
        return None
    path = f"{run.folder}/{_MANIFEST}"
    return json.loads(read_text(spark, path)) if exists(spark, path) else {}


def resolve_latest(spark: SparkSession, path: str) -> str:
    """Resolve ``<output>/latest/<table>`` to that table in the latest finished run. Return other paths unchanged."""
    output, separator, table = path.rpartition("/latest/")
    run = get_latest_run(spark, output) if separator else None
    return f"{run.folder}/{table}" if run else path


def _get_last_started_and_finished_runs(
    spark: SparkSession, output: str
) -> tuple[Run | None, Run | None]:
    """Return the most recently started run and the most recently finished run."""
    pointer_runs = _parse_runs(output, _read_pointer(spark, output))
    last_finished = next(_filter_finished_runs(spark, pointer_runs), None)
    if last_finished:
        return pointer_runs[0], last_finished
    runs = _list_runs(spark, output)
    return next(iter(runs), None), next(_filter_finished_runs(spark, runs), None)


def _read_pointer(spark: SparkSession, output: str) -> list[str]:
    try:
        return (
            json.loads(read_text(spark, f"{output}/{POINTER_FILE}"))
            if exists(spark, f"{output}/{POINTER_FILE}")
            else []
        )
    except (ValueError, Py4JJavaError):
        logger.warning("Listing the runs of %s, as its pointer cannot be read", output)
        return []


def _filter_finished_runs(spark: SparkSession, runs: list[Run]) -> Iterator[Run]:
    return (run for run in runs if exists(spark, f"{run.folder}/{FINISHED_MARKER}"))


def _list_runs(spark: SparkSession, output: str) -> list[Run]:
    return _parse_runs(output, list_dir(spark, output))


def _parse_runs(output: str, dir_names: list[str]) -> list[Run]:
    """Parse directory names into runs, newest first, skipping names that do not match the run pattern."""
    matches = filter(None, map(_RUN_DIR_PATTERN.fullmatch, dir_names))
    return sorted(
        (
            Run(int(match[1]), match[2] or "", f"{output}/{match[0]}")
            for match in matches
        ),
        reverse=True,
    )
