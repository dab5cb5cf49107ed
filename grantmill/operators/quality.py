"""Data quality check that each table's non-null keys are unique."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from grantmill.functions.values import exact_column
from grantmill.operators.dedupe import union_all
from grantmill.schemas import Table
from grantmill.session import create_literal_df


class RepeatedKeys(RuntimeError):
    """Raised when a table contains duplicate non-null keys."""


def count_rows_per_key(**versions: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows per table and key in each named version of the tables, using a single shuffle of the keys.

    Every table gets a null-key row so that empty tables still appear in the result.
    """

    def select_tagged_keys(version: str, table: Table, df: DataFrame) -> DataFrame:
        version_flags = [f"{int(name == version)} AS {name}" for name in versions]
        keys_df = df.select(exact_column(table.key).cast("string").alias("key_value"))
        return keys_df.selectExpr(
            f"'{table.name}' AS table_name", "key_value", *version_flags
        )

    key_dfs = [
        select_tagged_keys(version, *entry)
        for version, tables in versions.items()
        for entry in tables.items()
    ]
    table_names = sorted(
        {table.name for tables in versions.values() for table in tables}
    )
    placeholders_df = create_literal_df(
        key_dfs[0].sparkSession,
        [{"table_name": name} for name in table_names],
        "table_name string, key_value string",
    )
    all_keys_df = union_all(
        [*key_dfs, placeholders_df.withColumns({name: F.lit(0) for name in versions})]
    )
    return all_keys_df.groupBy("table_name", "key_value").agg(
        *[F.sum(name).alias(name) for name in versions]
    )


def build_quality_report(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per table with its row and key counts and whether it passes the uniqueness check.

    `gate_value` is the row count of the most duplicated key, or 0 if there is none. Null keys never fail the check.
    """
    is_duplicate = F.col("key_value").isNotNull() & (F.col("rows") > 1)
    return (
        count_rows_per_key(rows=tables)
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum(F.when(F.col("key_value").isNull(), F.col("rows"))).alias(
                "null_key_rows"
            ),
            F.count_if(is_duplicate).alias("repeated_keys"),
            F.max(F.when(is_duplicate, F.col("rows")).otherwise(0)).alias("gate_value"),
            (F.count_if(is_duplicate) == 0).alias("passed"),
        )
    )


def get_quality_failures(
    report: Iterable[Row], tables: Iterable[Table]
) -> dict[Table, str]:
    """Return an error message for each table with duplicate keys, given a report with one row per table."""
    duplicate_counts = {row.table_name: row.repeated_keys for row in report}
    return {
        table: f"table {table.name} repeats {duplicate_counts[table.name]} value(s) of its key {table.key}"
        for table in tables
        if duplicate_counts[table.name]
    }


def require_passing(report: Iterable[Row], tables: Iterable[Table]) -> None:
    """Raise RepeatedKeys if a precomputed report shows duplicate keys in any of the tables."""
    if failures := get_quality_failures(report, tables):
        raise RepeatedKeys("; ".join(failures.values()))


def require_unique_keys(tables: Mapping[Table, DataFrame]) -> None:
    """Raise RepeatedKeys if any table contains duplicate non-null keys."""
    require_passing(build_quality_report(tables).collect(), tables)
