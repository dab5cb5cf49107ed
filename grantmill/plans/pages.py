"""Jobs that validate, compact and concatenate the raw responses of paginated requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantmill.operators.ordered import with_preceding_stats
from grantmill.operators.reshape import explode_list
from grantmill.operators.skew import salted_join
from grantmill.schemas import document_schema
from grantmill.sources import files
from grantmill.sources.landing import IncompleteBatch
from grantmill.sources.replies import (
    get_latest_usable_attempts,
    document_count,
    parse_replies,
)

QUARANTINE_STATUSES = ("http_error", "unreadable")


def validate_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Parse responses once, write them once to a new folder partitioned by status, and return a per-page summary.

    ``status=ok`` holds one row per document. ``status=empty`` holds one row per page, as do the quarantine
    partitions ``status=http_error`` and ``status=unreadable``, which also keep the response body.
    """
    status = (
        F.when(
            F.col("http_status").isNull() | (F.col("http_status") >= 400), "http_error"
        )
        .when(~F.col("readable") | F.col("misshapen"), "unreadable")
        .when(document_count() == 0, "empty")
        .otherwise("ok")
    )
    is_valid = ~F.col("status").isin(*QUARANTINE_STATUSES)
    classified_pages = (
        parse_replies(pages, document_schema())
        .withColumn("status", status)
        .withColumns(
            {
                "body": F.when(~is_valid, F.col("body")),
                **{
                    name: F.when(is_valid, F.col(name))
                    for name in ("patents", "stated_count", "stated_total")
                },
            }
        )
    )
    rows = classified_pages.select(
        *pages.columns,
        "status",
        document_count().alias("documents"),
        "stated_count",
        "stated_total",
        F.posexplode_outer("patents").alias("position", "document"),
    )
    rows.write.partitionBy("status").parquet(folder)
    written = pages.sparkSession.read.schema(rows.schema).parquet(folder)
    first_row_per_page = written.filter(F.coalesce("position", F.lit(0)) == 0)
    return first_row_per_page.select(
        "page_id", "status", "documents", "stated_count", "stated_total"
    )


def compact_replies(pages: DataFrame, folder: str) -> None:
    """Write response documents as Parquet partitioned by window, overwriting only the windows in the input.

    A window whose responses contain no documents is left empty.
    Raises IncompleteBatch if the written and input document counts differ for these windows, and
    FileExistsError if the folder is a landing zone, whose raw responses would otherwise be overwritten.
    """
    if files.glob_last_path(pages.sparkSession, f"{folder}/window_end=*/run_date=*"):
        raise FileExistsError(f"{folder} is a landing zone")
    input_metrics = Observation()
    parsed = (
        parse_replies(pages, document_schema())
        .select("window_end", "page_id", "patents")
        .observe(
            input_metrics,
            F.sum(document_count()).alias("documents"),
            F.collect_set("window_end").alias("windows"),
            F.collect_set(F.when(document_count() > 0, F.col("window_end"))).alias(
                "filled"
            ),
        )
    )
    documents = explode_list(parsed, "patents", keep=["window_end", "page_id"])
    writer = documents.write.partitionBy("window_end")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)
    expected_count = input_metrics.get["documents"] or 0
    windows = input_metrics.get["windows"]
    for empty_window in set(windows) - set(input_metrics.get["filled"]):
        documents.drop("window_end").limit(0).write.mode("overwrite").parquet(
            f"{folder}/window_end={empty_window}"
        )

    written_count = (
        read_compacted(pages.sparkSession, folder)
        .filter(F.col("window_end").isin(windows))
        .count()
    )
    if written_count != expected_count:
        raise IncompleteBatch(
            f"{folder} holds {written_count} documents of these windows, but the replies hold {expected_count}"
        )


def read_compacted(
    spark: SparkSession, folder: str, window_end: date | None = None
) -> DataFrame:
    """Read the documents written by `compact_replies`, for one window or all of them."""
    schema = (
        f"page_id bigint, position int, {document_schema().toDDL()}, window_end date"
    )
    reader = spark.read.schema(schema).option("basePath", folder)
    return reader.parquet(f"{folder}/window_end={window_end}" if window_end else folder)


def concat_pages(pages: DataFrame) -> DataFrame:
    """Return each request's documents, numbered from 0 in page order, with the counts reported by its page 1.

    Only the pages are sorted. A document's position is its page's offset plus its index within the page, which
    avoids shuffling all documents of a request into one partition.
    """
    usable_pages = get_latest_usable_attempts(pages).filter("usable")
    pages_with_offsets = with_preceding_stats(
        usable_pages, ["request_id"], ["page_no"], totals={"offset": document_count()}
    )
    first_pages = pages_with_offsets.filter(F.col("page_no") == 1).select(
        "request_id",
        F.col("stated_count").alias("reply_count"),
        F.col("stated_total").alias("reply_total"),
    )
    pages_with_counts = salted_join(
        pages_with_offsets, first_pages, ["request_id"], "left"
    )
    documents = explode_list(
        pages_with_counts,
        "patents",
        keep=["request_id", "offset", "page_no", "reply_count", "reply_total"],
    )
    return documents.selectExpr(
        "request_id",
        "offset + position AS position",
        "page_no",
        "patent_number",
        "reply_count",
        "reply_total",
    )
