"""Hash bucketing, so that updating a few keys in a large table reads and writes only the affected parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.sources.warehouse import Part, Warehouse

ROWS_PER_BUCKET = 250_000


def bucket_count(rows: int) -> int:
    """Return the bucket count for a row count. It is a power of two, so a growing table is rarely rebucketed."""
    return 1 << (rows // ROWS_PER_BUCKET).bit_length()


def stage_buckets(
    warehouse: Warehouse, name: str, rows: DataFrame, key: Column, buckets: int
) -> list[Part]:
    """Hash-partition `rows` by `key` and stage one part per bucket."""
    if buckets == 1:
        return [warehouse.stage(name, rows)]
    bucketed = rows.withColumn("bucket", _bucket_id(key, buckets)).hint(
        "rebalance", "bucket"
    )
    staged = warehouse.stage(name, bucketed, "bucket")
    sizes = warehouse.scan([staged]).groupBy("bucket").count().collect()
    schema = rows.schema.toNullable().toDDL()
    parts = [
        Part(f"{staged.folder}/bucket={bucket}", size, schema, bucket, buckets)
        for bucket, size in sorted(sizes)
    ]
    return parts or [Part(staged.folder, 0, schema, 0, buckets)]


def prune_parts(parts: Sequence[Part], keys: DataFrame) -> list[Part]:
    """Return the parts that may contain a value from single-column `keys`. Only distinct bucket IDs are collected."""
    bucket_counts = {part.buckets for part in parts}
    if bucket_counts <= {1}:
        return list(parts)
    bucket_ids = (
        keys.select(_bucket_id(keys[0], max(bucket_counts))).distinct().collect()
    )
    matching_buckets = {
        (bucket % count, count) for (bucket,) in bucket_ids for count in bucket_counts
    }
    return [part for part in parts if (part.bucket, part.buckets) in matching_buckets]


def _bucket_id(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), buckets).cast("int")
