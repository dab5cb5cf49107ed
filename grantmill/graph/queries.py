"""Graph analytics queries over a data directory.

In the co-inventor graph, two inventor ids share an edge if the latest release of any patent lists both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantmill.graph import coinventors, entities, people
from grantmill.graph.communities import detect_communities
from grantmill.graph.cores import core_numbers
from grantmill.graph.pagerank import pagerank
from grantmill.sources.tables import read_releases


def _load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return coinventors.distinct_teams(read_releases(spark, data_dir))


def _load_network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return coinventors.build_network(read_releases(spark, data_dir))


def coinventor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edges of the co-inventor graph.

    One row per inventor pair, with their shared patent count and first and last grant dates. Patents with larger
    teams contribute less to `strength`.
    """
    return coinventors.collaborations(_load_teams(spark, data_dir))


def coinventor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-inventor graph.

    One row per inventor. A component is identified by its smallest id; isolated inventors form components of size 1.
    """
    components = coinventors.inventor_components(_load_teams(spark, data_dir))
    return components.toDF("inventor_id", "component_id", "component_size")


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances, in hops, from the inventor with the most patents.

    One row per inventor. `via` is the predecessor on a shortest path; both it and `distance` are null for
    unreachable inventors.
    """
    return coinventors.distances_from_most_prolific(_load_teams(spark, data_dir)).toDF(
        "inventor_id", "distance", "via"
    )


def inventor_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score inventor centrality with 20 iterations of PageRank, weighting edges by shared patent count.

    One row per inventor, with the number of `collaborators`. The scores sum to 1.
    """
    return pagerank(*_load_network(spark, data_dir)).toDF(
        "inventor_id", "score", "collaborators"
    )


def coinventor_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core decomposition of the co-inventor graph.

    One row per inventor. `core_number` is the largest k such that the inventor belongs to a subgraph in which
    everyone has at least k collaborators.
    """
    return core_numbers(*_load_network(spark, data_dir)).toDF(
        "inventor_id", "core_number", "collaborators"
    )


def inventor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the co-inventor graph by greedy modularity maximisation.

    One row per inventor. Each community is connected and identified by its smallest id. Results are deterministic.
    """
    return detect_communities(*_load_network(spark, data_dir)).toDF(
        "inventor_id", "community_id", "community_size"
    )


def assignee_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assignee ids that refer to the same organisation.

    Ids match if they share a name across any releases, ignoring case, punctuation and legal form. One row per
    id, with the smallest id and the size of its group.
    """
    return entities.assignee_name_groups(read_releases(spark, data_dir))


def invention_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster inventor locations into regions by transitively connecting those within 25 km of each other.

    One row per inventor location, with its region and that region's location and distinct patent counts.
    """
    return entities.invention_regions(read_releases(spark, data_dir))


def disambiguate_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve inventor mentions to people, handling people with multiple ids and mentions with no id.

    One row per mention, with its `person_id` and whether its id was `kept` or `merged`, or it had no id and was
    matched to a known one (`placed`) or not (`unplaced`).
    """
    return people.disambiguate_inventors(read_releases(spark, data_dir))
