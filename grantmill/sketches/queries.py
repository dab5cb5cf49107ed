"""Approximate queries that read their input from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.schemas import PATENT
from grantmill.scratch import new_path
from grantmill.sketches import estimates
from grantmill.sketches.bloom import BloomFilter
from grantmill.sources.replies import explode_documents
from grantmill.sources.tables import (
    read_pages,
    read_releases,
    read_stored,
    read_watch_list,
)
from grantmill.sources.warehouse import Warehouse


def approx_distinct_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct inventors for every combination of section and grant year from stored HyperLogLog sketches.

    One row per section and year, plus total rows in which the rolled-up dimensions are null. The standard
    error is under 1%.
    """
    warehouse = Warehouse(spark, new_path(spark, "warehouse"))
    warehouse.append(
        "inventor_sketches", estimates.inventor_sketches(read_releases(spark, data_dir))
    )
    return estimates.estimate_distinct_inventors(warehouse.read("inventor_sketches"))


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate citation percentiles per CPC group using a quantile sketch.

    One row per group, with its exact patent count and the citation counts at the 50th, 90th and 99th percentiles.
    """
    return estimates.estimate_citation_quantiles(read_releases(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys before a load, using a frequent-items sketch over all raw rows.

    One row per assignee, inventor or CPC group that accounts for at least 0.2% of its entity type's mentions.
    """
    return estimates.estimate_frequent_keys(read_releases(spark, data_dir))


def approx_shared_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate inventor overlap between watched organisations, using one theta sketch per term.

    One row per pair of watch terms that have inventors, with the estimated counts `in_either` and `in_both`.
    """
    return estimates.estimate_shared_inventors(
        read_releases(spark, data_dir), read_watch_list(spark, data_dir)
    )


def approx_known_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming patents as definitely new or possibly stored, using a Bloom filter of the stored keys.

    One row per landed patent number. `maybe_stored` has no false negatives and a false positive rate of about 0.5%.
    """
    bloom = BloomFilter.build(
        read_stored(spark, data_dir, PATENT), PATENT.key, new_path(spark, "key-summary")
    )
    incoming = explode_documents(read_pages(spark, data_dir), [PATENT.key]).dropna(
        subset=[PATENT.key]
    )
    return bloom.probe(
        incoming.groupBy(PATENT.key).agg(F.count("*").alias("documents")),
        PATENT.key,
        "maybe_stored",
    )
