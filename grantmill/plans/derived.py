"""Derived tables that complement the four flat tables: complete links, typed columns, history and a wide view."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.functions.lists import select_element_fields
from grantmill.functions.values import whole_number
from grantmill.operators.dedupe import first_per_key, last_per_key
from grantmill.operators.ordered import with_preceding_stats
from grantmill.operators.releases import (
    deduplicate_releases,
    grant_date,
    get_latest_patents,
)
from grantmill.operators.reshape import explode_list
from grantmill.operators.skew import salted_join
from grantmill.schemas import ASSIGNEE, ASSIGNEES, CPC, INVENTOR, PATENT, Table
from grantmill.scratch import materialize, short_lived_tables
from grantmill.sources.warehouse import Warehouse

TYPED_PATENTS = "typed_patents"
QUARANTINED_PATENTS = "quarantined_patents"

_COUNT_FIELDS = {
    "claims": "patent_num_claims",
    "processing_days": "patent_processing_time",
    "cited_by": "patent_num_cited_by_us_patents",
    "citations_made": "patent_num_combined_citations",
}
_CITATION_KINDS = (
    "patent_num_foreign_citations",
    "patent_num_us_application_citations",
    "patent_num_us_patent_citations",
)
_WIDE_COLUMNS = {
    ASSIGNEE: ("organization", "country"),
    INVENTOR: ("first_name", "last_name", "country"),
    CPC: ("section_id",),
}


def build_patent_links(releases: DataFrame, table: Table) -> DataFrame:
    """Return one row per patent and distinct `table` key it references, with the key's first position and count."""
    patents_df = get_latest_patents(
        releases, F.col(table.children.path(table.key)).alias("ids")
    )
    exploded_df = patents_df.select(
        "patent_number", F.posexplode("ids").alias("position", "entity_id")
    ).dropna()
    return exploded_df.groupBy("patent_number", "entity_id").agg(
        F.min("position").alias("position"), F.count("*").cast("int").alias("mentions")
    )


def convert_types(releases: DataFrame) -> DataFrame:
    """Cast each release's values and list failed checks, comma-separated, in `problems`. Invalid rows also get `raw`."""
    parsed_date = grant_date()
    reported_total = whole_number(_COUNT_FIELDS["citations_made"])
    checks = {
        "no_number": F.col("patent_number").isNull(),
        "bad_date": parsed_date.isNull(),
        "bad_count": reduce(
            operator.or_,
            [
                F.col(field).isNotNull() & whole_number(field).isNull()
                for field in _COUNT_FIELDS.values()
            ],
        ),
        "wrong_year": whole_number("patent_year") != F.year(parsed_date),
        "wrong_sum": sum(
            whole_number(field).cast("bigint") for field in _CITATION_KINDS
        )
        != reported_total,
    }
    problems = F.concat_ws(
        ",", *[F.when(failed, name) for name, failed in checks.items()]
    )
    raw_fields = [
        "patent_date",
        "patent_year",
        *_COUNT_FIELDS.values(),
        *_CITATION_KINDS,
    ]
    typed_df = deduplicate_releases(releases, "patent_number", *raw_fields).select(
        "*",
        parsed_date,
        *[whole_number(field).alias(name) for name, field in _COUNT_FIELDS.items()],
        problems.alias("problems"),
    )
    return typed_df.withColumn(
        "raw", F.when(F.col("problems") != "", F.struct(*raw_fields))
    ).drop(*raw_fields)


def publish_typed(releases: DataFrame, warehouse: Warehouse) -> None:
    """Publish valid releases to the typed table and invalid ones to the quarantine table."""
    with short_lived_tables(warehouse.spark):
        typed_df = materialize(convert_types(releases))
        is_valid = F.col("problems") == ""
        warehouse.publish(
            warehouse.stage_all(
                {
                    TYPED_PATENTS: typed_df.filter(is_valid).drop("problems", "raw"),
                    QUARANTINED_PATENTS: typed_df.filter(~is_valid),
                }
            )
        )


def assignee_history(releases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each assignee's name and location, over contiguous ranges of release numbers.

    Each release contributes one observation per assignee, taken from the first element with that id. Consecutive
    identical observations form one version.
    """
    assignee_lists_df = releases.select(
        "doc_seq",
        "released_at",
        select_element_fields(ASSIGNEES, "id", "organization", "location_id").alias(
            "assignees"
        ),
    )
    assignees_df = explode_list(
        assignee_lists_df, "assignees", keep=["doc_seq", "released_at"]
    ).dropna(subset=["id"])
    state = F.struct("organization", "location_id")
    observations_df = with_preceding_stats(
        first_per_key(assignees_df, ["doc_seq", "id"], ["position"]).drop("position"),
        ["id"],
        ["doc_seq"],
        totals={"index": F.lit(1)},
        previous={"last_state": state},
    )

    # Each version ends where the next starts. An extra boundary row after the last observation closes the final one.
    starts_df = observations_df.filter(~state.eqNullSafe(F.col("last_state"))).drop(
        "last_state"
    )
    ends_df = observations_df.groupBy("id").agg(F.count("*").alias("index"))
    boundaries_df = with_preceding_stats(
        starts_df.unionByName(ends_df, allowMissingColumns=True),
        ["id"],
        ["index"],
        totals={"version": F.lit(1)},
        previous={
            "start": F.struct(
                "organization", "location_id", "doc_seq", "released_at", "index"
            )
        },
    )
    return boundaries_df.filter(F.col("version") > 0).selectExpr(
        "id AS assignee_id",
        "int(version) AS version",
        "start.organization",
        "start.location_id",
        "start.doc_seq AS from_seq",
        "doc_seq AS to_seq",
        "start.released_at AS valid_from",
        "index - start.index AS observations",
    )


def wide_patents(source_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Denormalize to one row per patent with its first assignee, inventor and class. Inputs may contain duplicates."""

    def get_latest_rows(table: Table) -> DataFrame:
        return last_per_key(
            source_tables[table].dropna(subset=[table.key]), [table.key], ["row_id"]
        )

    columns = ["patent_number", "patent_date", "patent_title"]
    wide_df = get_latest_rows(PATENT).select(
        *columns, *[table.pointer for table in _WIDE_COLUMNS]
    )
    for table, attributes in _WIDE_COLUMNS.items():
        aliases = [
            table.pointer,
            *[table.children.prefix + attribute for attribute in attributes],
        ]
        entities_df = (
            get_latest_rows(table).select(table.key, *attributes).toDF(*aliases)
        )
        wide_df = salted_join(
            wide_df, entities_df, [table.pointer], "left", heavy=source_tables[PATENT]
        )
        columns += aliases
    return wide_df.select(*columns)
