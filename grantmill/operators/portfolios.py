"""Assignee patent portfolios aggregated by CPC classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.functions.lists import distinct_values
from grantmill.operators.releases import holders, get_latest_patents
from grantmill.schemas import CPCS


def build_portfolio_matrix(releases_df: DataFrame, cpc_level: str) -> DataFrame:
    """Return one row per `assignee_id` and class at `cpc_level` (``section_id`` or ``group_id``).

    `uses` counts the assignee's patents in the class. `as_first` counts those that list the class first, so summing
    it gives the assignee's number of classified patents without a distinct count.
    """
    patents_df = get_latest_patents(
        releases_df, holders(), distinct_values(CPCS, cpc_level).alias("classes")
    )
    return (
        patents_df.select(F.explode("holders").alias("assignee_id"), "classes")
        .select("assignee_id", F.posexplode("classes").alias("place", cpc_level))
        .groupBy("assignee_id", cpc_level)
        .agg(
            F.count("*").alias("uses"),
            F.count_if(F.col("place") == 0).alias("as_first"),
        )
    )
