"""File and directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelrank.errors import PathExistsError


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``PathExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise PathExistsError(
            f"nothing was saved: {path} already exists and is left as it is"
        )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write one line of metadata to a new file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file, such as one from ``write_note``, and strip surrounding whitespace."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode().strip()
    finally:
        stream.close()


@contextmanager
def staged(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block succeeds.

    A failed job therefore leaves no partial output at ``path``. With ``replace``, existing data is
    backed up to ``<path>.previous-<token>`` so that it can be restored.
    """
    if not replace:
        require_absent(spark, path)
    _, hadoop_path = resolve_hadoop_path(spark, path)
    token = uuid.uuid4().hex[:12]
    staging_path = f"{hadoop_path.getParent().toString() or '.'}/_draft-{hadoop_path.getName()}-{token}"
    yield staging_path
    if replace and exists(spark, path):
        _rename(spark, path, f"{hadoop_path.toString()}.previous-{token}")
    _rename(spark, staging_path, path)


def write_table(
    frame: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Atomically write a new Parquet table and return a DataFrame that reads from it."""
    with staged(frame.sparkSession, path) as staging_path:
        frame.write.options(**(options or {})).parquet(staging_path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    require_absent(spark, target)
    fs, source_path = resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")
