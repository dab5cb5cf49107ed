"""Read-only audit queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantmill.audits import changes, deliveries, documents, tables
from grantmill.schemas import PATENT
from grantmill.sources.tables import (
    read_all_stored,
    read_pages,
    read_releases,
    read_stored,
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that would make a stored table fail the uniqueness check.

    One row per table and duplicate key. `n_versions` is 1 for exact duplicates and greater if the rows conflict.
    """
    return tables.duplicate_keys(read_all_stored(spark, data_dir))


def superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview deduplication of the stored tables.

    One row per record that would be deleted, with the `kept_row_id` for its key and whether the two are `identical`.
    """
    return tables.superseded_rows(read_all_stored(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity for the three foreign keys of the deduplicated patent table.

    One row per patent row and `target` table that lacks the referenced key. Null foreign keys are ignored.
    """
    return tables.find_orphan_references(read_all_stored(spark, data_dir))


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the upsert of all batches into the stored patent table.

    One row per landed patent number. Its `action` is `insert`, `unchanged`, or `update` with the `changed_fields`.
    """
    return changes.change_report(
        read_stored(spark, data_dir, PATENT), read_pages(spark, data_dir)
    )


def stale_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed patents that have since changed at the source and should be refetched.

    One row per patent whose latest release is newer than the landed record a load would keep, with the fields that
    differ.
    """
    return changes.stale_patents(
        read_releases(spark, data_dir), read_pages(spark, data_dir)
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and maximum length of each document field.

    One row for each of the 52 leaf fields. A child field has one value per list element, and redeliveries count once.
    """
    return documents.field_profile(read_releases(spark, data_dir))


def entity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity IDs with conflicting names, locations, types or sections.

    One row per ID and field with multiple values, including the most frequent one. A load keeps only one value.
    """
    return documents.entity_conflicts(read_releases(spark, data_dir))


def first_child_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the patent table's assumption that the first listed inventor or assignee is the primary one.

    One row per patent and role in which another element has the lowest sequence number.
    """
    return documents.first_child_audit(read_releases(spark, data_dir))


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each request's document count with the total reported on its first page.

    One row per request, using the latest usable attempt for each page. Fewer `distinct_patents` than `received`
    documents suggests overlapping pages.
    """
    return deliveries.page_completeness(read_pages(spark, data_dir))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that must be refetched to complete each request.

    One row per range of consecutive missing, failed or unparseable pages.
    """
    return deliveries.missing_pages(read_pages(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source schema drift that reading with a declared schema would hide.

    One row per batch, top-level key and JSON type. `drift` flags unknown keys, missing keys and unexpected types.
    """
    return deliveries.schema_drift(read_pages(spark, data_dir))


def missed_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patents that belong to a fetched quarter but are missing from every response.

    The `reason` is `late` if the source first released the patent after that quarter, and `lost` otherwise.
    """
    return deliveries.missed_patents(
        read_releases(spark, data_dir), read_pages(spark, data_dir)
    )
