"""Spark session setup and utilities."""

from __future__ import annotations

import contextvars
import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # A single merge of the four tables generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults. Master and resources come from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName("grantmill")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimiser's size estimate for `df` is within the auto-broadcast join threshold.

    PySpark only prints this estimate, in ``explain("cost")``, so it is read directly from the JVM.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def create_literal_df(
    spark: SparkSession, rows: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of records without requiring a Python worker to read it."""
    records = F.from_json(
        F.lit(json.dumps(rows, default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so small jobs can use task slots that large jobs leave idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(job),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]
