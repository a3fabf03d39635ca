"""Scratch storage in the cluster's shared checkpoint directory.

Data written here survives executor loss. Each application creates its own subdirectory of
``spark.checkpoint.dir``. Only that subdirectory and the checkpoints created by this module are deleted
when the application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelrank.errors import ReelrankError
from reelrank.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_folder_lock = threading.Lock()
_app_folders: dict[tuple[str, str], str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "made_in_scope", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, enabling Spark checkpointing if needed.

    The directory may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not root and not sc.master.startswith("local"):
            raise ReelrankError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(root or _create_temp_folder(spark, tempfile.gettempdir()))
    return root or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory."""
    with _folder_lock:
        root = checkpoint_root(spark)
        app_key = (spark.sparkContext.applicationId, root)
        if app_key not in _app_folders:
            _app_folders[app_key] = _create_temp_folder(spark, root)
    return f"{_app_folders[app_key]}/{prefix}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a job's output path: ``<output_dir>/<name>``, or a scratch path if ``output_dir`` is unset."""
    return (
        f"{output_dir.rstrip('/')}/{name}" if output_dir else scratch_path(spark, name)
    )


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch table.

    Unlike a checkpoint, the table is compressed, supports column pruning and has accurate size statistics.
    It is read back in the DataFrame's own session unless ``read_session`` is given.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    table = (read_session or df.sparkSession).read.schema(df.schema).parquet(path)
    _table_paths[table] = path
    if (tracked_tables := _scoped_tables.get()) is not None:
        tracked_tables.append(table)
    return table


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, like ``materialize``, but preserve its partitioning and use row-based storage."""
    checkpoint_root(df.sparkSession)
    checkpointed = df.checkpoint()
    # Spark creates a dedicated directory for this checkpoint and would not delete it on application exit.
    fs, hadoop_path = resolve_hadoop_path(
        df.sparkSession, checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    fs.deleteOnExit(hadoop_path)
    return checkpointed


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            fs, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release tables created by ``materialize`` in the block, so they don't accumulate in loops and streams.

    Yields a function that retains a table by transferring it to the enclosing scope, if any.
    """
    parent_tables = _scoped_tables.get()
    tracked_tables = []

    def retain(table: DataFrame) -> DataFrame:
        if table in tracked_tables:
            tracked_tables.remove(table)
            if parent_tables is not None:
                parent_tables.append(table)
        return table

    token = _scoped_tables.set(tracked_tables)
    try:
        yield retain
    finally:
        _scoped_tables.reset(token)
    release(*tracked_tables)


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/reelrank-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
