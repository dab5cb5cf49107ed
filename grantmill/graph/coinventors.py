"""The co-inventor graph. A team is a patent's distinct inventor ids; each pair of members shares an edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.functions.lists import distinct_values
from grantmill.graph.components import symmetrize_edges, connected_components
from grantmill.operators.dedupe import union_all
from grantmill.operators.releases import grant_date, get_latest_patents
from grantmill.operators.skew import repeated_join
from grantmill.schemas import INVENTORS
from grantmill.scratch import materialize, materialize_and_count
from grantmill.session import shuffle_partitions

_MEMBERS_PER_CHUNK = 100
# Above this limit, older BFS frontiers are compacted into one table to keep the final query plan small.
_MAX_FRONTIERS = 32


def distinct_teams(releases: DataFrame) -> DataFrame:
    """Return each distinct sorted `team` with its patent count, date range and minimum patent number as `team_id`.

    Deduplicating means that a team appearing on many patents is exploded only once.
    """
    patents = get_latest_patents(
        releases,
        F.sort_array(distinct_values(INVENTORS, "id")).alias("team"),
        grant_date(),
    )
    return (
        patents.filter(F.size("team") > 0)
        .groupBy("team")
        .agg(
            F.count("*").alias("patents"),
            F.min("patent_number").alias("team_id"),
            F.min("grant_date").alias("first_date"),
            F.max("grant_date").alias("last_date"),
        )
    )


def inventors(teams: DataFrame) -> DataFrame:
    """Return the distinct inventor ids as `node`."""
    return teams.select(F.explode("team").alias("node")).distinct()


def collaborations(teams: DataFrame) -> DataFrame:
    """Return one row per pair of co-inventors. Each patent adds 1 / (team size - 1) to their `strength`.

    Pairs are generated by exploding each team rather than by a self-join, so a prolific inventor adds only linear
    work. Large teams are split into chunks and spread across tasks, and each member is paired with all earlier ones.
    """
    pairs = (
        teams.filter(F.size("team") > 1)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.size("team"), F.lit(_MEMBERS_PER_CHUNK))),
        )
        .repartition(shuffle_partitions(teams.sparkSession), "team_id", "start")
        .select(
            "*",
            F.posexplode(F.slice("team", "start", _MEMBERS_PER_CHUNK)).alias(
                "offset", "inventor_b"
            ),
        )
        .withColumn(
            "inventor_a",
            F.explode(F.slice("team", 1, F.col("start") + F.col("offset") - 1)),
        )
    )
    return pairs.groupBy("inventor_a", "inventor_b").agg(
        F.sum("patents").alias("patents"),
        F.expr("sum(patents / (size(team) - 1))").alias("strength"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def build_network(releases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the graph's nodes and symmetric edges (`node`, `neighbour`, and shared patent count as `weight`).

    Each node has its neighbour count as `degree` and the sum of its edge weights as `total_weight`.
    """
    teams = materialize(distinct_teams(releases))
    pairs = collaborations(teams).selectExpr(
        "inventor_a AS node", "inventor_b AS neighbour", "patents AS weight"
    )
    edges = materialize(symmetrize_edges(pairs, "weight"))
    endpoints = edges.unionByName(
        inventors(teams.filter(F.size("team") == 1)), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("neighbour").alias("degree"), F.sum("weight").alias("total_weight")
    )
    return materialize(nodes), edges


def inventor_components(teams: DataFrame) -> DataFrame:
    """Return components as `node`, `group` and `size`. A star per team gives the same connectivity as a clique."""
    return connected_components(
        teams.select(
            F.explode("team").alias("node"), F.get("team", 0).alias("neighbour")
        )
    )


def distances_from_most_prolific(teams: DataFrame) -> DataFrame:
    """Return each `node` with its `distance` from the inventor with the most patents and its predecessor `via`.

    Runs a breadth-first search over the bipartite inventor-team graph, which avoids generating pairs. Each
    iteration materializes only its own frontier, and only the last two frontiers need checking for visited nodes.
    """
    teams = materialize(teams.select("team_id", "team", "patents"))
    members = teams.select("team_id", F.explode("team").alias("node"), "patents")
    patent_counts = members.groupBy("node").agg(F.sum("patents").alias("patents"))
    source = patent_counts.orderBy(F.desc("patents"), "node").limit(1)
    frontier, frontier_size = materialize_and_count(
        source.selectExpr("node", "0 AS distance", "string(null) AS via")
    )

    frontiers, distance = [frontier], 0
    with (
        repeated_join(members.drop("patents"), ["node"]) as join_teams,
        repeated_join(teams.drop("patents"), ["team_id"]) as join_members,
    ):
        while frontier_size:
            distance += 1
            frontier_teams = (
                join_teams(frontier.select("node"))
                .groupBy("team_id")
                .agg(F.min("node").alias("via"))
            )
            candidates = join_members(frontier_teams).select(
                F.explode("team").alias("node"), "via"
            )
            visited = union_all(frontiers[-2:]).selectExpr("node", "true AS known")
            reached = (
                candidates.unionByName(visited, allowMissingColumns=True)
                .groupBy("node")
                .agg(F.min("via").alias("via"), F.count("known").alias("known"))
            )
            frontier, frontier_size = materialize_and_count(
                reached.filter("known = 0").select(
                    "node", F.lit(distance).alias("distance"), "via"
                )
            )
            frontiers.append(frontier)
            if len(frontiers) > _MAX_FRONTIERS:
                frontiers[:-2] = [materialize(union_all(frontiers[:-2]))]
    return inventors(teams).join(union_all(frontiers), "node", "left")
