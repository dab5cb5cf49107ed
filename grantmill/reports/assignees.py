"""Assignee portfolio reports. A patent counts once for each assignee it lists; the first assignee is its owner."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantmill.functions.counts import most_frequent
from grantmill.functions.lists import select_element_fields
from grantmill.operators.dedupe import top_per_key
from grantmill.operators.portfolios import build_portfolio_matrix
from grantmill.operators.releases import (
    citations,
    dated_patents,
    holders,
    main_section,
    owner,
)
from grantmill.operators.skew import salted_join
from grantmill.schemas import ASSIGNEES
from grantmill.scratch import materialize
from grantmill.session import shuffle_partitions


def top_assignees_per_year(releases_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's top assignees by grant count, including ties, with their share and most frequent name."""
    patents_df = dated_patents(
        releases_df,
        select_element_fields(ASSIGNEES, "id", "organization").alias("listed"),
    )
    exploded_df = patents_df.selectExpr(
        "grant_year", "listed.id AS ids", "posexplode_outer(listed) AS (place, one)"
    )
    # Count each patent once per assignee (first occurrence of the id) and once in the yearly total (first row).
    name_counts_df = exploded_df.groupBy(
        "grant_year", F.col("one.id").alias("assignee_id"), "one.organization"
    ).agg(
        F.count("*").alias("mentions"),
        F.expr("count_if(array_position(ids, one.id) = place + 1)").alias("held"),
        F.expr("count_if(coalesce(place, 0) = 0)").alias("granted"),
    )
    assignees_df = materialize(
        name_counts_df.groupBy("grant_year", "assignee_id").agg(
            most_frequent("organization", "mentions").alias("organization"),
            F.sum("held").alias("patents"),
            F.sum("granted").alias("granted"),
        )
    )
    year_totals_df = assignees_df.groupBy("grant_year").agg(
        F.sum("granted").alias("year_total")
    )
    rank = F.rank().over(Window.partitionBy("grant_year").orderBy(F.desc("patents")))
    top_df = (
        assignees_df.dropna(subset=["assignee_id"])
        .withColumn("year_rank", rank)
        .filter(F.col("year_rank") <= top_n)
    )
    return top_df.join(year_totals_df, "grant_year").selectExpr(
        "grant_year",
        "assignee_id",
        "organization",
        "patents",
        "year_rank",
        "patents / year_total AS share",
    )


def portfolios_as_of(releases_df: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return each owner's patent and citation counts as of the start of each date. All dates share one shuffle."""
    versions_df = releases_df.dropna(subset=["patent_number"]).select(
        "patent_number",
        "doc_seq",
        F.col("released_at").cast("date").alias("released_on"),
        F.struct(owner(), citations()).alias("state"),
    )

    def build_snapshot(as_of_date: date) -> Column:
        state = F.max_by(
            "state", F.when(F.col("released_on") < as_of_date, F.col("doc_seq"))
        )
        return F.struct(F.lit(as_of_date).alias("as_of"), state.alias("state"))

    patents_df = versions_df.groupBy("patent_number").agg(
        F.array(*map(build_snapshot, as_of_dates)).alias("views")
    )
    snapshots_df = patents_df.select(F.inline("views")).filter(
        "state.owner IS NOT NULL"
    )
    return snapshots_df.groupBy("as_of", F.col("state.owner").alias("assignee_id")).agg(
        F.count("*").alias("patents"),
        F.expr("coalesce(sum(state.citations), 0)").alias("citations"),
    )


def compute_citation_impact(releases_df: DataFrame) -> DataFrame:
    """Compute each assignee's citation count, h-index, and citation impact normalised by grant year and section."""
    cited_df = dated_patents(
        releases_df, main_section(), citations(), holders()
    ).dropna(subset=["citations"])
    patents_df = materialize(
        cited_df.select(
            F.struct("grant_year", "section_id").alias("cohort"), "citations", "holders"
        )
    )
    cohort_means_df = materialize(
        patents_df.groupBy("cohort").agg(F.avg("citations").alias("cohort_mean"))
    )
    assignee_patents_df = salted_join(patents_df, cohort_means_df, ["cohort"]).select(
        F.explode("holders").alias("assignee_id"),
        "citations",
        F.try_divide("citations", "cohort_mean").alias("impact"),
    )
    histogram_df = assignee_patents_df.groupBy("assignee_id", "citations").agg(
        F.count("*").alias("patents"),
        F.sum("impact").alias("impact"),
        F.count("impact").alias("rated"),
    )
    # The window runs over an assignee's distinct citation counts rather than individual patents.
    cumulative_patents = F.sum("patents").over(
        Window.partitionBy("assignee_id").orderBy(F.desc("citations"))
    )
    return (
        histogram_df.withColumn("h", F.least("citations", cumulative_patents))
        .groupBy("assignee_id")
        .agg(
            F.sum("patents").alias("patents"),
            F.expr("sum(citations * patents)").alias("citations"),
            F.max("h").cast("int").alias("h_index"),
            F.try_divide(F.sum("impact"), F.sum("rated")).alias("relative_impact"),
        )
    )


def find_competitors(
    releases_df: DataFrame, num_leaders: int = 100, top_n: int = 5, min_patents: int = 5
) -> DataFrame:
    """Find the `top_n` competitors of each of the largest assignees by cosine similarity of patents per CPC group.

    Each matrix entry joins to at most `num_leaders` others, so the cost is linear in matrix size, not quadratic.
    """
    counts_df = build_portfolio_matrix(releases_df, "group_id")
    matrix_df = materialize(
        counts_df.selectExpr(
            "assignee_id AS id", "group_id", "double(uses) AS weight", "as_first"
        )
    )
    norms_df = matrix_df.groupBy("id").agg(
        F.sum("as_first").alias("patents"), F.expr("sqrt(sum(weight * weight)) AS norm")
    )
    candidates_df = norms_df.filter(F.col("patents") >= min_patents)
    leaders_df = candidates_df.orderBy(F.desc("patents"), "id").limit(num_leaders)

    # The next join fans out, so repartition across all shuffle partitions even if the input is small.
    shuffled_df = matrix_df.repartition(
        shuffle_partitions(matrix_df.sparkSession), "id"
    )
    left_df = shuffled_df.join(candidates_df, "id").selectExpr(
        "group_id", "id AS competitor_id", "weight / norm AS theirs"
    )
    right_df = matrix_df.join(leaders_df, "id").selectExpr(
        "group_id", "id AS assignee_id", "weight / norm AS ours"
    )
    joined_df = salted_join(left_df, right_df, ["group_id"], heavy=matrix_df).filter(
        "assignee_id != competitor_id"
    )
    pairs_df = joined_df.groupBy("assignee_id", "competitor_id").agg(
        F.expr("sum(ours * theirs)").alias("similarity"),
        F.count("*").cast("int").alias("shared_groups"),
    )
    similarity_order = [F.round("similarity", 9).desc(), "competitor_id"]
    return top_per_key(
        pairs_df, ["assignee_id"], similarity_order, top_n, "competitor_rank"
    )
