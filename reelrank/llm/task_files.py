"""Write files from tasks to any pyarrow-supported file system, for formats that Spark has no writer for."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from reelrank.sources.files import resolve_hadoop_path


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return a fully qualified URI that resolves to the same location on every executor."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``name`` when the block exits successfully.

    A failed task leaves no partial output visible to readers, and a retried task overwrites its own file.
    """
    file_system, path = FileSystem.from_uri(folder)
    temp_path = posixpath.join(path, f"_draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, posixpath.join(path, name))
