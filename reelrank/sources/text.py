"""Read and write text files as DataFrames with one row per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    decode,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    when,
)

from reelrank.sources.files import staged

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a text file or directory into the columns ``line_no``, ``file_name`` and ``line``.

    ``line_no`` is a struct sort key that orders lines by file, then by position in the file. Unlike a
    sequential index, it needs no extra pass. Invalid UTF-8 bytes are replaced with U+FFFD; legacy files
    can be read as ``ISO-8859-1``.
    """
    position = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(
        position.alias("line_no"), "_metadata.file_name", _decode_line(encoding)
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    encoding: str = "UTF-8",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read text files arriving in a directory as a stream of ``file_name`` and ``line``."""
    files = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
    return files.select("_metadata.file_name", _decode_line(encoding))


def write_lines(
    lines: DataFrame,
    path: str,
    order_by: Sequence[str] = ("line_no",),
    files: int | None = None,
) -> None:
    """Write the ``line`` column to a new directory of UTF-8 files, globally sorted when read in file name order.

    Lines with the same value in the first ``order_by`` column go to the same file. Spark chooses the
    number of files from the data size unless ``files`` is given.
    """
    partitioned = (
        lines.repartitionByRange(files, order_by[0])
        if files
        else lines.repartitionByRange(order_by[0])
    )
    # Readers strip a file's leading byte order mark (BOM), so add another if the first line starts with one.
    is_first_line = monotonically_increasing_id() % (1 << _ROW_BITS) == 0
    extra_bom = when(
        is_first_line & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    with staged(lines.sparkSession, path) as staging_path:
        partitioned.sortWithinPartitions(*order_by).select(
            concat_ws("", extra_bom, "line")
        ).write.text(staging_path)


def _decode_line(encoding: str) -> Column:
    if encoding.upper() == "UTF-8":
        return make_valid_utf8("value").alias("line")
    return decode(col("value").cast("binary"), encoding).alias("line")
