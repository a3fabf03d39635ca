"""Read WARC archives and reassemble segmented records, which may span multiple files.

Corrupt data never fails the job and is never silently dropped. It is reported in ``status``, which is ``ok`` or one
of ``damaged archive``, ``missing segment``, ``wrong length``, ``bad framing``, ``wrong digest`` and
``missing original``. Each corrupt region of an archive produces one row, and subsequent records are still read.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    sequence,
    size,
    struct,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm.warc_format import (
    FramingError,
    extract_response_payload,
    salvage_records,
)
from reelrank.llm.warc_writer import payload_digest
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.sizes import store
from reelrank.sources.scratch import materialize

OK = "ok"

# Maps column names to WARC header fields.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "original_id": "warc-refers-to",
}
_SEGMENT_FIELDS = {
    "origin_id": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_FIELDS, "archive", "status"], pa.string()),
        "payload": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    [*_RECORD_SCHEMA, *pa.schema(dict.fromkeys(_SEGMENT_FIELDS, pa.string()))]
)

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path``, returning one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``content_type``,
    ``stated_digest``, ``original_id`` (for revisits), ``archive``, ``status``, ``payload`` and
    ``payload_digest``. Missing fields and unrecoverable payloads are null. The payload is the dechunked body for
    HTTP messages and the content block for other records. Duplicate records are preserved. Each task loads one
    archive at a time, and only segmented records are shuffled.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files = files.select("path", "content")
    unsegmented = files.mapInArrow(
        lambda batches: _extract_payloads(_scan_archives(batches, segmented=False)),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    segments = files.mapInArrow(
        lambda batches: _scan_archives(batches, segmented=True),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    records = unsegmented.union(
        _reassemble_segments(segments).mapInArrow(
            _extract_payloads, from_arrow_schema(_RECORD_SCHEMA)
        )
    )
    records = records.withColumn("payload_digest", payload_digest(col("payload")))
    expected_digest = regexp_extract(upper("stated_digest"), "^SHA1:([A-Z2-7]{32})$", 1)
    digest_mismatch = (expected_digest != "") & (
        expected_digest != col("payload_digest")
    )
    status = when(digest_mismatch, "wrong digest").otherwise(col("status"))
    return records.withColumns(
        {"page_id": col("page_id").try_cast("long"), "status": status}
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload", "payload_digest")
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original record, and add the original's page id as ``refers_to``.

    The input is materialized first, so drop unneeded columns before calling.
    """
    records = materialize(records.drop("refers_to"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*columns)
    valid = records.where(~is_revisit & (col("status") == OK))
    originals = valid.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *columns
    )
    referenced = lookup_join(
        originals, revisits.select("original_id").distinct(), "original_id", "semi"
    )
    lookup = store(
        referenced.dropDuplicates(["original_id"]).withColumn("_found", lit(True))
    )
    status = when(isnull("_found"), "missing original").otherwise(col("status"))
    resolved = (
        lookup_join(revisits, lookup, "original_id", "left")
        .withColumn("status", status)
        .drop("_found")
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, checking for missing segments and length mismatches."""
    number = col("number").try_cast("int")
    grouped = segments.groupBy(
        coalesce("origin_id", "record_id").alias("record_id")
    ).agg(
        F.min(when(number == 1, struct(*_FIELDS))).alias("head"),
        F.min("archive").alias("archive"),
        count_if(number == 1).alias("copies"),
        F.max(col("total_length").try_cast("long")).alias("total_length"),
        array_sort(collect_set(struct(number.alias("number"), "payload"))).alias(
            "parts"
        ),
    )
    is_contiguous = col("parts.number") == sequence(lit(1), size("parts"))
    length = aggregate(
        "parts.payload", lit(0).cast("long"), lambda acc, part: acc + octet_length(part)
    )
    status = (
        when(~is_contiguous | isnull("total_length"), "missing segment")
        .when(length != col("total_length"), "wrong length")
        .otherwise(OK)
    )
    # Casting between binary and string preserves the raw bytes.
    block = array_join(col("parts.payload").cast("array<string>"), "").cast("binary")
    records = grouped.withColumns(
        {name: col("head")[name] for name in _FIELDS if name != "record_id"}
    )
    records = records.withColumn("status", status).withColumn(
        "payload", when(col("status") == OK, block)
    )
    copy_number = explode(sequence(lit(1), greatest("copies", lit(1))))
    return records.withColumn("copy", copy_number).select(*_RECORD_SCHEMA.names)


def _scan_archives(
    batches: Iterator[pa.RecordBatch], segmented: bool
) -> Iterator[pa.RecordBatch]:
    """Yield batches of segments if ``segmented``, otherwise of all other records, with raw blocks as payloads."""
    schema = _SEGMENT_SCHEMA if segmented else _RECORD_SCHEMA
    rows = []
    buffered_bytes = 0
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            for row in _read_archive(path.as_py(), content.as_py()):
                if (row.get("number") is not None) == segmented:
                    rows.append(row)
                    buffered_bytes += len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_archive(path: str, content: bytes) -> Iterator[dict]:
    for record in salvage_records(content, zipped=path.endswith(".gz")):
        if record is None:
            yield {"archive": path, "status": "damaged archive"}
        else:
            headers, block = record
            row = {
                name: headers.get(field)
                for name, field in (_FIELDS | _SEGMENT_FIELDS).items()
            }
            yield row | {"archive": path, "status": OK, "payload": block}


def _extract_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.select(
            ["record_type", "content_type", "status", "payload"]
        ).to_pylist()
        for row in rows:
            if row["record_type"] == "revisit":
                row["payload"] = None
            elif row["status"] == OK and (row["content_type"] or "").startswith(
                "application/http"
            ):
                try:
                    row["payload"] = extract_response_payload(row["payload"])
                except FramingError:
                    row.update(status="bad framing", payload=None)
        updated_columns = {
            name: [row[name] for row in rows] for name in ("status", "payload")
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | updated_columns,
            _RECORD_SCHEMA,
        )
