"""Audits of target tables before deduplication. Row order in each table is defined by `row_id`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.functions.values import fingerprint
from grantmill.operators.dedupe import drop_superseded, last_per_key, union_all
from grantmill.operators.skew import salted_join
from grantmill.schemas import ENTITY_TABLES, PATENT, Table
from grantmill.scratch import materialize


def _fingerprint_rows(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Union the rows with non-null keys from all tables, replacing their values with a content hash."""
    return union_all(
        df.dropna(subset=[table.key]).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("key_value"),
            "row_id",
            fingerprint(*table.columns).alias("content"),
        )
        for table, df in table_dfs.items()
    )


def duplicate_keys(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct versions."""
    key_stats_df = (
        _fingerprint_rows(table_dfs)
        .groupBy("table_name", "key_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("content").alias("n_versions"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    return key_stats_df.filter(F.col("n_rows") > 1)


def superseded_rows(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each row that deduplication would delete, with its replacement's ID and whether the two are identical.

    Each row is joined only to the latest row for its key, so a key with n rows needs n comparisons.
    """
    keys = ["table_name", "key_value"]
    hashed_df = materialize(_fingerprint_rows(table_dfs))
    latest_df = last_per_key(hashed_df, keys, ["row_id"]).toDF(
        *keys, "kept_row_id", "kept_content"
    )
    superseded_df = salted_join(hashed_df, latest_df, keys).filter(
        F.col("row_id") < F.col("kept_row_id")
    )
    return superseded_df.selectExpr(
        "table_name",
        "row_id",
        "key_value",
        "kept_row_id",
        "content = kept_content AS identical",
    )


def find_orphan_references(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return orphaned foreign keys (first assignee, inventor or CPC class) in the deduplicated patent table."""

    def unpivot_foreign_keys(patents_df: DataFrame) -> DataFrame:
        renamed_df = patents_df.withColumnsRenamed(
            {table.pointer: table.name for table in ENTITY_TABLES}
        )
        target_names = [table.name for table in ENTITY_TABLES]
        unpivoted_df = renamed_df.unpivot(
            ["row_id", "patent_number"], target_names, "target", "missing_key"
        )
        return unpivoted_df.dropna(subset=["missing_key"])

    join_keys = ["target", "missing_key"]
    entity_keys_df = union_all(
        table_dfs[table].select(F.lit(table.name), table.key).toDF(*join_keys)
        for table in ENTITY_TABLES
    )
    foreign_keys_df = unpivot_foreign_keys(
        drop_superseded(table_dfs[PATENT], PATENT.key, ["row_id"])
    )
    orphans_df = salted_join(
        foreign_keys_df,
        entity_keys_df.distinct(),
        join_keys,
        "left_anti",
        heavy=unpivot_foreign_keys(table_dfs[PATENT]),
    )
    return orphans_df.select("row_id", "target", "patent_number", "missing_key")
