"""File and directory utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = locate(spark, path)
    if not fs.createNewFile(hadoop_path):
        raise FileExistsError(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def concat_files(
    spark: SparkSession, sources: Iterable[str], target: str, header: str
) -> None:
    """Concatenate files that each start with ``header`` into a new file with a single header."""
    fs, target_path = locate(spark, target)
    with closing(fs.create(target_path, False)) as output_stream:
        output_stream.write(header.encode())
        for source in sources:
            source_fs, source_path = locate(spark, source)
            with closing(source_fs.open(source_path)) as input_stream:
                input_stream.seek(len(header.encode()))
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, 1 << 20
                )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, source_path = locate(spark, source)
    if not fs.rename(source_path, locate(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def work_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """Yield a unique staging path next to ``beside``. Anything not moved out of it is deleted on exit."""
    staging_path = f"{beside}.work-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        fs, hadoop_path = locate(spark, staging_path)
        fs.delete(hadoop_path, True)


def get_size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all paths matching the glob ``pattern``, including subdirectories."""
    fs, hadoop_path = locate(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def get_input_fingerprint(spark: SparkSession, pattern: str) -> dict:
    """Return an input's path, size and latest modification time, for change detection."""
    fs, hadoop_path = locate(spark, pattern)
    last_modified = max(
        (status.getModificationTime() for status in fs.globStatus(hadoop_path) or []),
        default=0,
    )
    return {
        "path": pattern,
        "bytes": get_size_in_bytes(spark, pattern),
        "changed": last_modified,
    }
