"""Query wrappers that run the batch jobs against a data directory.

Each query runs its job end to end in scratch storage and returns rows read back from the job's output. To run a
job against a persistent landing zone or warehouse, use the CLI or call the job's function directly.

Throughout, a batch is all data landed for one `window_end`, keys are compared exactly, and null keys never match.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.operators.dedupe import drop_superseded, union_all
from grantmill.operators.releases import deduplicate_releases
from grantmill.operators.reshape import explode_list, project_fields
from grantmill.operators.skew import salted_join
from grantmill.plans import (
    derived,
    drill,
    extract,
    load,
    merge,
    open_schema,
    pages,
    withdraw,
)
from grantmill.schemas import (
    ASSIGNEE,
    CPC,
    ENTITY_TABLES,
    INVENTOR,
    PATENT,
    TABLES,
    Table,
)
from grantmill.scratch import materialize, new_path
from grantmill.session import create_literal_df
from grantmill.sources.export import export_json, read_export
from grantmill.sources.landing import Landing
from grantmill.sources.replies import get_latest_attempts
from grantmill.sources.tables import (
    read_all_stored,
    read_pages,
    read_releases,
    read_spec,
    read_stored,
    read_table,
)
from grantmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

QUARTERLY_SPEC = "watchlist"
QUARTER_START = date(2021, 1, 1)
QUARTER_END = date(2021, 4, 1)
# Tables built from additional document arrays: table name -> (array name, field prefix, key columns).
EXTRA_CHILD_LISTS = {
    "ipc": ("ipcs", "ipc_", ("section", "class")),
    "uspc": ("uspcs", "uspc_", ("mainclass_id",)),
    "examiner": ("examiners", "examiner_", ("id",)),
}


def _new_landing(spark: SparkSession) -> Landing:
    return Landing(spark, new_path(spark, "landing"))


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_path(spark, "warehouse"))


def _warehouse_from_stored(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    stored_dfs = {table: read_stored(spark, data_dir, table) for table in tables}
    return load.bootstrap_warehouse(new_path(spark, "warehouse"), stored_dfs)


def _land_replies(
    spark: SparkSession, data_dir: str, window_end: date | None = None
) -> Landing:
    landing = _new_landing(spark)
    landing.land(read_pages(spark, data_dir), window_end)
    return landing


def _publish_and_read(table_name: str, df: DataFrame) -> DataFrame:
    warehouse = _new_warehouse(df.sparkSession)
    warehouse.append(table_name, df)
    return warehouse.read(table_name)


# Extraction


def extract_window(
    spark: SparkSession,
    data_dir: str,
    spec_name: str = QUARTERLY_SPEC,
    start: date = QUARTER_START,
    end: date = QUARTER_END,
) -> DataFrame:
    """Extract one window of releases matching a stored spec to the landing zone as JSON pages.

    Redelivered releases are deduplicated. Distinct releases of a patent are all kept, with all their child records.
    Returns one row per landed document, with its array sizes.
    """
    landing = _new_landing(spark)
    spec = read_spec(spark, data_dir, spec_name)
    extract.extract_window(read_releases(spark, data_dir), spec, start, end, landing)
    output_cols = ["patent_number", "patent_date", "patent_title"]
    landed_df = landing.documents(
        end, fields=[*output_cols, "assignee_id", "inventor_id", "cpc_group_id"]
    )
    size_cols = [
        F.array_size(name).alias(f"n_{name}")
        for name in ("assignees", "inventors", "cpcs")
    ]
    return landed_df.select("window_end", *output_cols, *size_cols)


def _count_landed_per_quarter(landing: Landing) -> DataFrame:
    landed_df = landing.documents(fields=["patent_number", "inventor_id"])
    return landed_df.groupBy(
        F.add_months("window_end", -3).alias("window_start"), "window_end"
    ).agg(
        F.count("*").alias("documents"),
        F.count_distinct("patent_number").alias("patents"),
        F.sum(F.coalesce(F.array_size("inventors"), F.lit(0))).alias(
            "inventor_mentions"
        ),
    )


def backfill_windows(
    spark: SparkSession, data_dir: str, spec_name: str = QUARTERLY_SPEC
) -> DataFrame:
    """Backfill a new landing zone with the full history of a stored spec, partitioned by calendar quarter.

    Returns one row per non-empty quarter, with counts of documents, distinct patents and inventor mentions.
    """
    landing = _new_landing(spark)
    extract.extract_all_quarters(
        read_releases(spark, data_dir), read_spec(spark, data_dir, spec_name), landing
    )
    return _count_landed_per_quarter(landing)


def catch_up_late_releases(
    spark: SparkSession, data_dir: str, spec_name: str = QUARTERLY_SPEC
) -> DataFrame:
    """Extract late-arriving releases, which the quarterly runs missed because they arrived after their grant quarter.

    Each is written to its grant quarter's window. Returns one row of counts per affected quarter.
    """
    landing = _new_landing(spark)
    extract.extract_late_releases(
        read_releases(spark, data_dir), read_spec(spark, data_dir, spec_name), landing
    )
    return _count_landed_per_quarter(landing)


def paginate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest release of every patent as JSON pages of 10,000, ordered by patent number.

    The deterministic order lets clients paginate without gaps or duplicates. Returns each patent's page number,
    its zero-based position in the page, and the counts reported by the page.
    """
    output_path = new_path(spark, "catalogue")
    extract.write_catalogue(read_releases(spark, data_dir), output_path)
    schema = "page_no int, patents array<struct<patent_number string>>, count bigint, total_patent_count bigint"
    pages_df = spark.read.schema(schema).json(output_path)
    patents_df = explode_list(
        pages_df, "patents", keep=["page_no", "count", "total_patent_count"]
    )
    return patents_df.selectExpr(
        "patent_number",
        "page_no",
        "position",
        "count AS page_count",
        "total_patent_count",
    )


def run_all_specs(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2017, 1, 1),
    end: date = date(2023, 1, 1),
) -> DataFrame:
    """Evaluate all stored specs against one window in a single scan of the releases.

    Returns one row per spec and matching release. Invalid specs are logged with the reason and skipped, without
    affecting the others.
    """
    valid_specs, rejected_specs = extract.validate_specs(
        read_table(spark, data_dir, "query_specs")
    )
    for name, reason in rejected_specs.items():
        logger.warning("spec %s is rejected: %s", name, reason)
    return extract.match_specs(read_releases(spark, data_dir), valid_specs, start, end)


def project_spec_fields(
    spark: SparkSession, data_dir: str, spec_name: str = "slim"
) -> DataFrame:
    """Project every release onto the fields of a stored spec, without applying the spec's filter.

    Arrays preserve their length, order and null elements; arrays with no selected fields are dropped.
    """
    fields = read_spec(spark, data_dir, spec_name).fields
    return deduplicate_releases(
        read_releases(spark, data_dir, fields), *project_fields(fields)
    )


# Raw API responses


def read_pages_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw responses: store documents from valid ones and quarantine invalid ones with their bodies.

    Returns one row per attempt. Its `status` is `http_error`, `unreadable`, `empty` or `ok`; the last two include
    the counts reported in the response.
    """
    return pages.validate_pages(
        read_pages(spark, data_dir), new_path(spark, "screened")
    )


def concat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the pages of each paginated request, using the latest valid attempt for each page.

    Returns one row per document, with its zero-based index across the request and the counts reported by page 1.
    """
    return pages.concat_pages(read_pages(spark, data_dir))


def land_pages_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw responses byte for byte, partitioned by window and run date.

    Only the latest attempt per page and day is kept. The latest window is then landed again to simulate a rerun.
    Returns one row per landed page, with the size and SHA-256 of its body.
    """
    landing = _new_landing(spark)
    attempts_df = get_latest_attempts(read_pages(spark, data_dir))
    landing.land(attempts_df)
    if windows := landing.windows():
        landing.land(attempts_df, windows[-1])
    return landing.replies().select(
        "run_date",
        "window_end",
        "request_id",
        "page_no",
        "page_id",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw responses into Parquet, partitioned by window, so downstream jobs avoid parsing JSON.

    Rows are not deduplicated. Returns one row per stored document, with the ids from its three main arrays.
    """
    output_path = new_path(spark, "compacted")
    pages.compact_replies(read_pages(spark, data_dir), output_path)
    return pages.read_compacted(spark, output_path).selectExpr(
        "window_end",
        "page_id",
        "position",
        "patent_number",
        "patent_title",
        "assignees.assignee_id AS assignee_ids",
        "inventors.inventor_id AS inventor_ids",
        "cpcs.cpc_group_id AS cpc_group_ids",
    )


# Append and deduplicate


def _load_and_read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = _new_warehouse(spark)
    load.load_table(_land_replies(spark, data_dir), table, warehouse)
    return warehouse.read(table.name).select("window_end", *table.columns)


def load_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every landed document and append it to the patent table, including duplicates.

    The arrays are replaced by three columns holding the ids of the first assignee, inventor and CPC class.
    """
    return _load_and_read(spark, data_dir, PATENT)


def load_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch's inventors to the inventor table, keeping the last occurrence of each id.

    Field prefixes are stripped. Records with a null id collapse to one row per batch.
    """
    return _load_and_read(spark, data_dir, INVENTOR)


def load_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch's assignees to the assignee table, keeping the last occurrence of each id.

    Field prefixes are stripped. Records with a null id collapse to one row per batch.
    """
    return _load_and_read(spark, data_dir, ASSIGNEE)


def load_cpcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch's CPC classes to the CPC table, deduplicated by (group, section).

    Null is treated as a regular value in both columns.
    """
    return _load_and_read(spark, data_dir, CPC)


def load_child_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the IPC classes, USPC classes and examiners of the landed documents into separate tables.

    Examiners have no declared schema, so it is inferred from the batches. Returns one row per table, batch and
    distinct key, treating null as a regular value. Columns missing from a table are filled with null.
    """
    landing = _land_replies(spark, data_dir)
    warehouse = _new_warehouse(spark)
    for table_name, (list_name, prefix, keys) in EXTRA_CHILD_LISTS.items():
        open_schema.load_child_list(
            landing, list_name, prefix, keys, warehouse, table_name
        )

    def read_child_table(table_name: str) -> DataFrame:
        df = warehouse.read(table_name)
        columns = ["section", "class", "mainclass_id", "mainclass_title", "id"]
        missing_cols = {
            column: F.lit(None).cast("string")
            for column in columns
            if column not in df.columns
        }
        return df.withColumns(missing_cols).select(
            F.lit(table_name).alias("table_name"), "window_end", *columns
        )

    return union_all(map(read_child_table, EXTRA_CHILD_LISTS))


def evolve_patent_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batches chronologically to a patent table, evolving its schema as new source fields appear.

    Nested fields are flattened to underscore-separated names. Returns every non-null cell of the final table;
    `added_in` is the batch that introduced its column, or null for columns in the declared schema.
    """
    landing = _land_replies(spark, data_dir)
    warehouse = _new_warehouse(spark)
    table_name = "evolving_patent"
    for window_end in landing.windows():
        open_schema.append_evolving(landing, window_end, warehouse, table_name)
    if not warehouse.has(table_name):
        return create_literal_df(
            spark,
            [],
            "page_id bigint, position int, column_name string, value string, added_in date",
        )
    return open_schema.get_non_null_cells(warehouse, table_name)


def clean_and_gate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the four stored tables, keeping the latest row per key.

    All null-key rows are kept. The tables are published only if all four then pass the uniqueness check. Returns
    the table, `row_id` and key of each remaining row.
    """
    warehouse = _warehouse_from_stored(spark, data_dir, *TABLES)
    load.deduplicate_tables(warehouse)
    return union_all(
        warehouse.read(table.name).selectExpr(
            f"'{table.name}' AS table_name", "row_id", f"{table.key} AS key_value"
        )
        for table in TABLES
    )


def duplicate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four stored tables for duplicate keys without deduplicating, and publish only those that pass.

    Returns one row per table. `gate_value` is the row count of its most duplicated key, or 0 if it passes.
    """
    return load.publish_passing(_new_warehouse(spark), read_all_stored(spark, data_dir))


def database_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened patent rows to a new database table over JDBC, with one atomic append per batch.

    Returns the table read back from the database. If GRANTMILL_JDBC_URL is unset, an embedded Derby database is
    used, which is accessible only from a single-process session.
    """
    landing = _land_replies(spark, data_dir)
    with load.trial_tables(spark) as (database, prefix):
        for window_end in landing.windows() or [None]:
            load.load_table(landing, PATENT, database, window_end, prefix)
        return materialize(database.read(prefix + PATENT.name).select(*PATENT.columns))


def database_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches into four new database tables, deduplicate them in the database, and check key uniqueness.

    Returns each remaining row's table and key, and its title, name or section as `label`. If GRANTMILL_JDBC_URL is
    unset, an embedded Derby database is used, which is accessible only from a single-process session.
    """
    with load.trial_tables(spark) as (database, prefix):
        load.merge_into_database(
            _land_replies(spark, data_dir), database, prefix=prefix
        )
        return materialize(
            union_all(
                database.read(prefix + table.name).selectExpr(
                    f"'{table.name}' AS table_name",
                    f"{table.key} AS key_value",
                    f"{table.label} AS label",
                )
                for table in TABLES
            )
        )


# Merging


def transform_window(
    spark: SparkSession, data_dir: str, window_end: date = QUARTER_END
) -> DataFrame:
    """Merge one landed batch into the four stored tables, validate them and publish them atomically.

    Returns one row per table, with row counts (before, appended, deleted, after) and the uniqueness check result.
    """
    landing = _land_replies(spark, data_dir, window_end)
    warehouse = _warehouse_from_stored(spark, data_dir, *TABLES)
    return merge.transform_window(landing, window_end, warehouse).selectExpr(
        "table_name",
        "rows_before",
        "rows_appended",
        "rows_deleted",
        "rows_after",
        "null_key_rows",
        "repeated_keys = 0 AS gate_passed",
    )


def quarterly_run(
    spark: SparkSession,
    data_dir: str,
    spec_name: str = QUARTERLY_SPEC,
    start: date = QUARTER_START,
    end: date = QUARTER_END,
) -> DataFrame:
    """Run the quarterly pipeline: extract, verify the landed files, and merge them into the four stored tables.

    Returns one row per table, with the number of keys the batch inserted, replaced and left untouched.
    """
    releases_df = read_releases(spark, data_dir)
    spec = read_spec(spark, data_dir, spec_name)
    warehouse = _warehouse_from_stored(spark, data_dir, *TABLES)
    return merge.run_window(
        releases_df, spec, start, end, _new_landing(spark), warehouse
    ).select(
        "table_name",
        "keys_inserted",
        "keys_replaced",
        "keys_untouched",
        "null_key_rows",
        "rows_after",
    )


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: load all batches into empty tables, fail partway through one, and resume.

    Returns the load log, one row per batch and table, which matches that of an uninterrupted run.
    """
    warehouse = drill.load_with_simulated_failure(
        _land_replies(spark, data_dir), new_path(spark, "warehouse")
    )
    schema = "window_end date, table_name string, rows_appended bigint, rows_after bigint, null_key_rows bigint"
    empty_df = create_literal_df(spark, [], schema)
    return (
        warehouse.read(merge.LOAD_LOG).select(*empty_df.columns)
        if warehouse.has(merge.LOAD_LOG)
        else empty_df
    )


def withdraw_batch(
    spark: SparkSession, data_dir: str, window_end: date = date(2022, 1, 1)
) -> DataFrame:
    """Load all batches into the four stored tables, then roll back one batch.

    Returns the table, key and lineage of each remaining row. `restored` flags keys whose row was rolled back.
    """
    landing = _land_replies(spark, data_dir)
    warehouse = _warehouse_from_stored(spark, data_dir, *TABLES)
    for table in TABLES:
        load.load_table(landing, table, warehouse)
    load.deduplicate_tables(warehouse)

    def read_lineage() -> DataFrame:
        return union_all(
            warehouse.read(table.name).selectExpr(
                f"'{table.name}' AS table_name",
                f"{table.key} AS key_value",
                "window_end",
                "row_id",
            )
            for table in TABLES
        )

    join_keys = ["table_name", "key_value"]
    batch_df = (
        read_lineage()
        .filter(F.col("window_end") == window_end)
        .select(*join_keys, F.lit(True).alias("restored"))
    )
    withdraw.roll_back_window(warehouse, window_end)
    return salted_join(read_lineage(), batch_df, join_keys, "left").fillna(
        {"restored": False}
    )


def _run_upsert(spark: SparkSession, data_dir: str, table: Table) -> Warehouse:
    warehouse = _warehouse_from_stored(spark, data_dir, table)
    merge.upsert(warehouse, table, read_pages(spark, data_dir))
    return warehouse


def upsert_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches into the stored patent table and return it.

    A patent's latest row, by window, page and position, fully replaces earlier ones. Null-key rows are kept.
    """
    return (
        _run_upsert(spark, data_dir, PATENT).read(PATENT.name).select(*PATENT.columns)
    )


def upsert_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches into the stored inventor table and return it.

    An id's latest record fully replaces earlier ones. Stored null-id rows are kept, and each batch adds at most one.
    """
    return (
        _run_upsert(spark, data_dir, INVENTOR)
        .read(INVENTOR.name)
        .select(*INVENTOR.columns)
    )


def upsert_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches into the stored assignee table and return it with each row's source batch.

    `window_end` is null for pre-existing rows. Rows record their source batch, so batches can be merged in any order.
    """
    return (
        _run_upsert(spark, data_dir, ASSIGNEE)
        .read(ASSIGNEE.name)
        .select("window_end", *ASSIGNEE.columns)
    )


def upsert_cpcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches into the stored CPC table and return it.

    The table has one row per group, so only one section is kept. `sections_seen` counts the group's distinct sections.
    """
    return merge.classes_with_section_counts(_run_upsert(spark, data_dir, CPC))


# Derived tables and exports


def build_link_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the many-to-many link tables between patents and their inventors, assignees and CPC groups.

    The patent table references only the first of each. Returns one row per link in a patent's latest release.
    """
    warehouse = _new_warehouse(spark)
    releases_df = read_releases(spark, data_dir)
    link_dfs = {
        f"patent_{table.name}": derived.build_patent_links(releases_df, table)
        for table in ENTITY_TABLES
    }
    warehouse.publish(warehouse.stage_all(link_dfs))
    return union_all(
        warehouse.read(name).select(F.lit(table.name).alias("link_type"), "*")
        for name, table in zip(link_dfs, ENTITY_TABLES)
    )


def typed_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the releases with fields cast to dates and integers, and quarantine those that fail validation.

    Returns every release. `problems` lists which of `no_number`, `bad_date`, `bad_count`, `wrong_year` and
    `wrong_sum` apply, and is empty for valid releases.
    """
    warehouse = _new_warehouse(spark)
    derived.publish_typed(read_releases(spark, data_dir), warehouse)
    valid_df = warehouse.read(derived.TYPED_PATENTS).withColumn("problems", F.lit(""))
    return valid_df.unionByName(warehouse.read(derived.QUARANTINED_PATENTS).drop("raw"))


def assignee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an SCD Type 2 assignee dimension, with a new version for each change of name or location.

    A version is valid from release `from_seq` (inclusive) to `to_seq` (exclusive, null for the current version).
    """
    return _publish_and_read(
        "assignee_history", derived.assignee_history(read_releases(spark, data_dir))
    )


def patent_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one denormalised row per stored patent, so that dashboards need no joins.

    Includes the names and countries of the first assignee and inventor and the section of the first CPC class.
    Each value comes from the latest row for its join key, and is null if there is no match.
    """
    return _publish_and_read(
        "wide_patents", derived.wide_patents(read_all_stored(spark, data_dir))
    )


def export_json_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored assignees as JSON Lines, then overwrite the export with the deduplicated table.

    Returns the final contents of the output directory: only the second export, with all values preserved.
    """
    stored_df = read_stored(spark, data_dir, ASSIGNEE)
    output_path = new_path(spark, "export")
    export_json(stored_df, output_path)
    export_json(drop_superseded(stored_df, ASSIGNEE.key, ["row_id"]), output_path)
    return read_export(spark, output_path, stored_df.schema)
