"""Input table schemas and readers. Each table is a `<table>.parquet` file or directory in a shared data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from grantmill.operators.specs import InvalidSpecError, Spec
from grantmill.operators.terms import WatchList
from grantmill.schemas import ALL_FIELDS, TABLES, Table, document_schema, string_struct


def release_schema(fields: Iterable[str] = ALL_FIELDS) -> StructType:
    """Return the schema of a release: its sequence number and timestamp, followed by the given document fields."""
    metadata_fields = [
        StructField("doc_seq", LongType()),
        StructField("released_at", TimestampNTZType()),
    ]
    return StructType([*metadata_fields, *document_schema(fields)])


SCHEMAS = {
    "patent_docs": release_schema(),
    "reply_pages": StructType(
        [
            StructField("page_id", LongType()),
            StructField("request_id", LongType()),
            StructField("page_no", IntegerType()),
            StructField("run_date", DateType()),
            StructField("window_end", DateType()),
            StructField("fetched_at", TimestampNTZType()),
            StructField("http_status", IntegerType()),
            StructField("body", StringType()),
        ]
    ),
    "query_specs": string_struct(["spec_name", "spec_json"]),
    "watch_terms": string_struct(["term"]),
    **{
        f"stored_{table.name}s": StructType(
            [StructField("row_id", LongType()), *string_struct(table.columns)]
        )
        for table in TABLES
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read an input table as a file stream. Files are never skipped because of their age."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )
    # A plain path must be a directory. A glob pattern also matches a single file with the same name.
    return reader.parquet(f"{data_dir}/{name}[.]parquet")


def read_releases(
    spark: SparkSession, data_dir: str, fields: Iterable[str] = ALL_FIELDS
) -> DataFrame:
    """Read every release of every patent document, with its sequence number and timestamp.

    Spark prunes most unused fields automatically. Specify `fields` when whole array elements are passed downstream.
    """
    return spark.read.schema(release_schema(fields)).parquet(
        f"{data_dir}/patent_docs.parquet"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every page fetch attempt with its raw response."""
    return read_table(spark, data_dir, "reply_pages")


def read_stored(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the rows previously appended to a target table. `row_id` increases in insertion order."""
    return read_table(spark, data_dir, f"stored_{table.name}s")


def read_all_stored(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    """Read the rows previously appended to each of the four target tables."""
    return {table: read_stored(spark, data_dir, table) for table in TABLES}


def read_watch_list(spark: SparkSession, data_dir: str) -> WatchList:
    """Read the organisation watch list."""
    return WatchList(read_table(spark, data_dir, "watch_terms"))


def read_spec(spark: SparkSession, data_dir: str, name: str) -> Spec:
    """Load a stored spec by name. Raises InvalidSpecError if it is missing or invalid."""
    spec_row = (
        read_table(spark, data_dir, "query_specs")
        .filter(F.col("spec_name") == name)
        .first()
    )
    if spec_row is None:
        raise InvalidSpecError(f"no stored spec is named {name!r}")
    return Spec.from_json(spec_row.spec_json)
