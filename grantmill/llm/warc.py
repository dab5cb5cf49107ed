"""Write pages as WARC files, and read WARC files with recovery from corruption.

Tasks stream files through PyArrow filesystems, so any location accessible to both PyArrow and Spark is supported.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from grantmill.llm.arrays import slices_by_bytes
from grantmill.llm.runtime import ship_library
from grantmill.llm.warc_records import (
    Gap,
    digest_label,
    serialize_record,
    recover_records,
)
from grantmill.operators.skew import salted_join
from grantmill.scratch import materialize
from grantmill.sources import files

_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BYTES_PER_BATCH = 8 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "gap_reason": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1_000,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row to a new or empty directory, and return each `archive` with its `records` count.

    The payload is `html` encoded as UTF-8, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the row with the largest `page_id` becomes a response and the rest become revisits of it. Smaller
    payloads are always responses, as are all rows tied for the largest id; null ids sort lowest. Record ids are derived
    from the page id and payload, so duplicate rows share one. A null `url` is omitted, and no other columns are read.

    Each task writes one file with one gzip member per record, compressed at `level`. The file is written to a
    temporary path and renamed on completion, and a retried task overwrites it.
    """
    spark = pages.sparkSession
    ship_library(spark)
    if files.glob_names(spark, f"{output_dir}/*"):
        raise FileExistsError(f"{output_dir} is not empty")
    files.make_folder(spark, output_dir)
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, output_dir)
    output_uri = hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(output_uri)
        task, record_count = TaskContext.get(), 0
        filename = f"part-{task.partitionId():06d}.warc.gz"
        temp_path = f"{path}/_{filename}.{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for rows in (
                batch[chunk]
                for batch in batches
                for chunk in slices_by_bytes(batch["payload"])
            ):
                for row in rows.to_pylist():
                    archive.write(
                        zlib.compress(
                            _serialize_page_record(row, warc_date),
                            level,
                            zlib.MAX_WBITS | 16,
                        )
                    )
                record_count += len(rows)
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {"archive": [f"{output_uri}/{filename}"], "records": [record_count]}
        )

    return materialize(
        _plan_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, "archive string, records long"
        )
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives under a path or glob pattern. Each row has `archive`, `offset` and `length`, plus:

    - for a valid record, its header `fields` keyed by lower-case name, and its `payload`;
    - for a quarantined byte range, the `gap_reason`: the check that failed at the start of the range.

    Validation covers each gzip member's stream and checksum, and each record's version line, header, mandatory fields,
    length, trailing blank line and block digest. Only corrupt records are lost, and every byte of a file belongs to a
    record or a gap. The exception is a gzip member with multiple records, where those after the corruption are also
    lost. Each file is streamed by a single task; an empty file or directory yields no rows.
    """
    ship_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            fs, file_path = FileSystem.from_uri(uri)
            with fs.open_input_file(file_path) as archive:
                for item in recover_records(archive):
                    entry = {
                        "archive": uri,
                        "offset": item.offset,
                        "length": item.length,
                    }
                    if isinstance(item, Gap):
                        entry["gap_reason"] = item.reason
                    else:
                        entry |= {
                            "fields": list(item.fields.items()),
                            "payload": item.payload,
                        }
                        buffered_bytes += len(item.block) + 100 * len(item.fields)
                    entries.append(entry)
                    if buffered_bytes > _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                        entries, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    file_paths = (
        spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    )
    return file_paths.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))


def archive_index(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build an index of responses and revisits, and a log of gaps, in one pass over the `read_archives` output.

    Each index row has `page_id`, the `payload_bytes` and hex SHA-1 `payload_digest` of the full payload,
    `record_type`, `refers_to` (the original page of a revisit), `url`, `archive`, `offset` and `length`. A revisit
    whose response is missing is kept, with nulls in the columns that come from the response.
    """
    headers = F.col("fields")
    location_cols = ["archive", "offset", "length"]
    is_revisit = headers["warc-type"] == "revisit"
    summary = materialize(
        entries.select(
            headers[_PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            F.when(is_revisit, headers["warc-refers-to"])
            .otherwise(headers["warc-record-id"])
            .alias("response_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "gap_reason",
            *location_cols,
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = summary.where("record_type = 'response'").withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    originals = responses.selectExpr(
        "response_id", "page_id AS refers_to", *payload_cols
    ).dropDuplicates(["response_id"])
    revisits = salted_join(
        summary.where("record_type = 'revisit'").drop(*payload_cols),
        originals,
        ["response_id"],
        "left",
    )
    pages = responses.unionByName(revisits).select(
        "page_id", *payload_cols, "record_type", "refers_to", "url", *location_cols
    )
    return pages, summary.where("gap_reason IS NOT NULL").select(
        *location_cols, "gap_reason"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its `payload`, `record_id` and, for revisits, the original record's id in `refers_to`."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    by_digest = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    return salted_join(
        rows, materialize(duplicates.drop("copies")), ["digest"], "left"
    ).select(
        F.col("page_id").cast("string"),
        F.make_valid_utf8("url").alias("url"),
        "payload",
        _record_id("page_id").alias("record_id"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
    )


def _record_id(page_id_col: str) -> Column:
    id_hash = F.md5(F.concat_ws(" ", page_id_col, F.hex("digest")))
    return F.regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_page_record(page: dict, warc_date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Payload-Digest": digest_label(payload),
        _PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )
