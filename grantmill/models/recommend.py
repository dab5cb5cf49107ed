"""Recommend the CPC groups an assignee is likely to enter next.

The model consists of two tables: group co-occurrence strength and group popularity. A recommendation's score
combines both, weighting the assignee's existing groups by their share of its portfolio.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.operators.dedupe import top_per_key, union_all
from grantmill.operators.ordered import with_row_index
from grantmill.operators.releases import cpc_groups, dated_patents, holders
from grantmill.operators.skew import salted_join
from grantmill.scratch import materialize
from grantmill.session import shuffle_partitions
from grantmill.sources.warehouse import Warehouse

LEADS = "group_leads"
POPULARITY = "group_popularity"
_POPULARITY_WEIGHT = 0.3
# Added to a group's patent count when computing co-occurrence strength, to downweight evidence from rare groups.
_SHRINKAGE = 2


def get_holdings_before(releases_df: DataFrame, cutoff: date) -> DataFrame:
    """Return `holders` and `groups` for each patent granted before `cutoff` where both are non-empty."""
    patents_df = dated_patents(releases_df, holders(), cpc_groups())
    is_eligible = (
        (F.col("grant_date") < cutoff)
        & (F.size("holders") > 0)
        & (F.size("groups") > 0)
    )
    return materialize(patents_df.filter(is_eligible).select("holders", "groups"))


def train(holdings_df: DataFrame, model_store: Warehouse) -> None:
    """Compute and publish the co-occurrence and popularity tables. Two groups co-occur when a patent lists both."""
    group_counts_df = materialize(
        holdings_df.select(F.explode("groups").alias("group_id"))
        .groupBy("group_id")
        .count()
    )
    ranked_df = with_row_index(
        group_counts_df.withColumn("rarity", -F.col("count")),
        [],
        ["rarity", "group_id"],
        "place",
    )
    share = F.col("count") / group_counts_df.select(F.sum("count")).scalar()
    popularity_df = ranked_df.select("group_id", "place", share.alias("share"))

    pair_counts_df = (
        holdings_df.selectExpr("groups", "explode(groups) AS group_id")
        .selectExpr("group_id", "explode(array_remove(groups, group_id)) AS suggestion")
        .groupBy("group_id", "suggestion")
        .agg(F.count("*").alias("shared"))
    )
    strength = F.col("shared") / (F.col("count") + _SHRINKAGE)
    cooccurrence_df = pair_counts_df.join(group_counts_df, "group_id").select(
        "group_id", "suggestion", strength.alias("strength")
    )
    model_store.publish(
        model_store.stage_all({LEADS: cooccurrence_df, POPULARITY: popularity_df})
    )


def recommend_groups(
    holdings_df: DataFrame, model_store: Warehouse, top_k: int = 5
) -> DataFrame:
    """Return the `top_k` highest-scoring groups that are not yet in each assignee's portfolio.

    For an assignee with n groups, the candidates are all co-occurring groups plus the n + `top_k` most popular ones.
    Any other group scores on popularity alone and is outranked by at least `top_k` candidates, so pruning it gives
    the same result as scoring every group.
    """
    exploded_df = holdings_df.withColumn(
        "assignee_id", F.explode("holders")
    ).withColumn("group_id", F.explode("groups"))
    usage_df = materialize(exploded_df.groupBy("assignee_id", "group_id").count())
    totals_df = usage_df.groupBy("assignee_id").agg(
        F.count("*").alias("groups"), F.sum("count").alias("total")
    )

    # The co-occurrence join fans out, so repartition first even if the input is small.
    repartitioned_df = usage_df.repartition(
        shuffle_partitions(usage_df.sparkSession), "assignee_id"
    ).join(totals_df, "assignee_id")
    related_df = salted_join(
        repartitioned_df, model_store.read(LEADS), ["group_id"], heavy=usage_df
    )
    ranks_df = totals_df.withColumn(
        "place", F.expr(f"explode(sequence(0L, groups + {top_k - 1}))")
    )
    popular_df = salted_join(ranks_df, model_store.read(POPULARITY), ["place"])
    contributions_df = union_all(
        [
            related_df.selectExpr(
                "assignee_id",
                "suggestion",
                "strength * count / total AS score",
                "false AS used",
            ),
            popular_df.selectExpr(
                "assignee_id", "group_id AS suggestion", "0D AS score", "false AS used"
            ),
            usage_df.selectExpr(
                "assignee_id", "group_id AS suggestion", "0D AS score", "true AS used"
            ),
        ]
    )
    candidates_df = contributions_df.groupBy(
        "assignee_id", F.col("suggestion").alias("group_id")
    ).agg(F.sum("score").alias("led"), F.bool_or("used").alias("used"))
    scored_df = salted_join(
        candidates_df.filter("NOT used"),
        model_store.read(POPULARITY),
        ["group_id"],
        heavy=usage_df,
    ).withColumn(
        "score", F.round(F.col("led") + _POPULARITY_WEIGHT * F.col("share"), 12)
    )
    recommendations_df = top_per_key(
        scored_df,
        ["assignee_id"],
        [F.desc("score"), "group_id"],
        top_k,
        "suggestion_rank",
    )
    return recommendations_df.select(
        "assignee_id", "suggestion_rank", "group_id", "score"
    )
