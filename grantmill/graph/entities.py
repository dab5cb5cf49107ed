"""Group assignee ids into organisations and inventor locations into regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.functions.geo import place, unit_vector
from grantmill.functions.lists import select_element_fields
from grantmill.functions.text import organization_name
from grantmill.graph.components import components_by_shared_key
from grantmill.graph.proximity import cluster_by_distance
from grantmill.operators.releases import get_latest_patents
from grantmill.operators.skew import salted_join
from grantmill.schemas import ASSIGNEES, INVENTORS
from grantmill.scratch import materialize


def assignee_name_groups(releases: DataFrame) -> DataFrame:
    """Transitively group assignee ids that ever shared a name, ignoring case, punctuation and legal form."""
    variants = (
        releases.select(
            F.inline(select_element_fields(ASSIGNEES, "id", "organization"))
        )
        .dropna(subset=["id"])
        .distinct()
    )
    names = variants.select(
        F.col("id").alias("node"), organization_name("organization").alias("key")
    )
    return components_by_shared_key(names).toDF("assignee_id", "group_id", "group_size")


def invention_regions(releases: DataFrame, km: float = 25.0) -> DataFrame:
    """Cluster inventor locations within `km` of each other into regions, and count their locations and patents.

    A location with conflicting coordinates uses its minimum coordinate pair.
    """
    patents = get_latest_patents(
        releases,
        select_element_fields(INVENTORS, "location_id", "latitude", "longitude").alias(
            "homes"
        ),
    )
    locations = materialize(
        patents.select("patent_number", F.inline("homes"))
        .select(
            "patent_number",
            F.col("location_id").alias("node"),
            place("latitude", "longitude").alias("place"),
        )
        .dropna()
    )
    regions = materialize(
        cluster_by_distance(
            locations.groupBy("node").agg(unit_vector(F.min("place")).alias("at")), km
        )
    )
    with_region = salted_join(locations.drop("place"), regions.drop("size"), ["node"])
    patent_counts = with_region.groupBy("group").agg(
        F.count_distinct("patent_number").alias("region_patents")
    )
    return salted_join(regions, patent_counts, ["group"]).selectExpr(
        "node AS location_id",
        "group AS region_id",
        "size AS region_places",
        "region_patents",
    )
