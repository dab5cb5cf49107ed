"""Audits of source deliveries: pagination completeness, schema drift and missing patents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from grantmill.functions.quarters import quarter_end
from grantmill.operators.ordered import with_preceding_stats
from grantmill.operators.releases import grant_date
from grantmill.schemas import document_schema
from grantmill.scratch import materialize
from grantmill.sources.replies import (
    get_latest_usable_attempts,
    document_count,
    parse_replies,
    explode_documents,
)


def page_completeness(pages_df: DataFrame) -> DataFrame:
    """Sum the document counts of each request's usable pages and check them against the total reported on page 1.

    A merged response reports only its first page's count, so a request is complete if either the reported or the
    actual count reaches the total.
    """
    documents_df = get_latest_usable_attempts(pages_df).select(
        "*",
        document_count().alias("length"),
        F.posexplode_outer("patents.patent_number").alias("position", "number"),
    )

    def sum_once_per_page(value: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(F.coalesce("position", F.lit(0)) == 0, value)), F.lit(0)
        )

    requests_df = documents_df.groupBy("request_id").agg(
        sum_once_per_page(F.col("usable").cast("int")).alias("pages"),
        sum_once_per_page(F.col("stated_count")).alias("counted"),
        sum_once_per_page(F.col("length")).alias("received"),
        F.count_distinct("number").alias("distinct_patents"),
        F.max(F.when(F.col("page_no") == 1, F.col("stated_total"))).alias("expected"),
    )
    return requests_df.withColumn(
        "complete",
        (F.greatest("counted", "received") >= F.col("expected")).eqNullSafe(True),
    )


def missing_pages(pages_df: DataFrame) -> DataFrame:
    """Return each request's page ranges that have no usable attempt, as `first_page` to `last_page`.

    The expected page count is derived from the reported total and the size of page 1, and covers at least every
    attempted page. Gaps are detected between adjacent usable pages, so even a hugely inflated total adds only one row.
    """
    attempts_df = materialize(
        get_latest_usable_attempts(pages_df).withColumn("patents", document_count())
    )
    expected_pages = F.when(
        F.col("page_no") == 1, F.ceil(F.try_divide("stated_total", "patents"))
    )
    sentinel_page = F.greatest(F.max("page_no"), F.max(expected_pages), F.lit(1)) + 1
    sentinels_df = attempts_df.groupBy("request_id").agg(sentinel_page.alias("page_no"))
    boundaries_df = (
        attempts_df.filter("usable AND page_no > 0")
        .select("request_id", "page_no")
        .unionByName(sentinels_df)
    )
    gaps_df = with_preceding_stats(
        boundaries_df,
        ["request_id"],
        ["page_no"],
        previous={"page_before": F.col("page_no")},
    ).selectExpr(
        "request_id",
        "coalesce(page_before, 0) + 1 AS first_page",
        "page_no - 1 AS last_page",
    )
    return gaps_df.filter("first_page <= last_page")


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def _json_type(value: Column) -> Column:
    """Return the JSON type of a variant. Any Spark type missing from the mapping is numeric."""
    spark_to_json = {
        "VOID": "null",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    json_type = _map_lookup(
        spark_to_json, F.substring_index(F.schema_of_variant(value), "<", 1)
    )
    return F.when(value.isNull(), "null").otherwise(
        F.coalesce(json_type, F.lit("number"))
    )


def schema_drift(pages_df: DataFrame) -> DataFrame:
    """Count documents by window, top-level key and JSON type, and flag drift from the declared schema.

    Documents are pre-aggregated by observed schema, so only the few distinct schemas need to be exploded.
    """
    declared_types = {
        field.name: field.dataType.typeName() for field in document_schema()
    }
    declared_fields = F.lit(list(declared_types))

    parsed_df = parse_replies(
        pages_df, MapType(StringType(), VariantType()), fractions_as_text=False
    )
    documents_df = parsed_df.select(
        "window_end", F.explode("patents").alias("document")
    ).filter("document IS NOT NULL")
    schema_counts_df = documents_df.groupBy(
        "window_end",
        F.map_keys("document").alias("field"),
        F.transform(F.map_values("document"), _json_type).alias("json_type"),
    ).count()

    missing_fields = F.transform(
        F.array_except(declared_fields, "field"),
        lambda name: F.struct(name.alias("field"), F.lit("absent").alias("json_type")),
    )
    fields_df = schema_counts_df.select(
        "window_end",
        "count",
        F.inline(F.array_union(F.arrays_zip("field", "json_type"), missing_fields)),
    )
    report_df = fields_df.groupBy("window_end", "field", "json_type").agg(
        F.sum("count").alias("documents")
    )
    expected_type = _map_lookup(declared_types, F.col("field"))
    return report_df.withColumn(
        "drift",
        expected_type.isNull() | ~F.col("json_type").isin(F.lit("null"), expected_type),
    )


def missed_patents(releases_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return patents from fetched quarters that are missing from every response.

    The `reason` is `late` if the patent was first released after its quarter ended, and `lost` otherwise.
    """
    patents_df = (
        releases_df.dropna(subset=["patent_number"])
        .groupBy("patent_number")
        .agg(
            F.max_by(grant_date(), "doc_seq").alias("grant_date"),
            F.min("released_at").alias("first_released_at"),
        )
    )
    fetched_windows = [
        row.window_end for row in pages_df.select("window_end").distinct().collect()
    ]
    expected_df = patents_df.withColumn("window_end", quarter_end("grant_date")).filter(
        F.col("window_end").isin(fetched_windows)
    )
    delivered_df = (
        explode_documents(pages_df, ["patent_number"])
        .select("patent_number")
        .distinct()
    )
    is_late = F.col("first_released_at").cast("date") >= F.col("window_end")
    return expected_df.join(delivered_df, "patent_number", "left_anti").select(
        "patent_number",
        "grant_date",
        "window_end",
        "first_released_at",
        F.when(is_late, "late").otherwise("lost").alias("reason"),
    )
