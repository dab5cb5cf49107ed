"""Cluster assignees by the distribution of their patents across CPC sections."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from grantmill.operators.ordered import with_row_index
from grantmill.operators.portfolios import build_portfolio_matrix
from grantmill.operators.skew import salted_join
from grantmill.scratch import materialize, materialize_and_count


def segment_assignees(
    releases_df: DataFrame, num_clusters: int = 8, min_patents: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster assignees by patent share per section using k-means, and add each one's `distance` from its centroid."""
    profiles_df, num_profiles = materialize_and_count(
        _build_profiles(releases_df).filter(F.col("patents") >= min_patents)
    )
    if not num_profiles:
        return profiles_df.selectExpr(
            "assignee_id", "patents", "0 AS segment", "0D AS distance"
        )

    clustered_df = materialize(
        _assign_clusters(_vectorize_profiles(profiles_df), num_clusters, seed).drop(
            "point"
        )
    )
    squared_diffs = "map_values(map_zip_with(profile, mean, (section, a, b) -> pow(coalesce(a, 0D) - b, 2)))"
    return salted_join(
        clustered_df, materialize(_compute_centroids(clustered_df)), ["segment"]
    ).selectExpr(
        "assignee_id",
        "patents",
        "segment",
        f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)) AS distance",
    )


def _build_profiles(releases_df: DataFrame) -> DataFrame:
    """Return each assignee's patent count and `profile`, a map from section to share whose values sum to 1."""
    portfolios_df = (
        build_portfolio_matrix(releases_df, "section_id")
        .groupBy("assignee_id")
        .agg(
            F.sum("as_first").alias("patents"),
            F.sum("uses").alias("total"),
            F.map_from_entries(F.collect_list(F.struct("section_id", "uses"))).alias(
                "uses"
            ),
        )
    )
    shares = F.transform_values("uses", lambda _, count: count / F.col("total"))
    return portfolios_df.select("assignee_id", "patents", shares.alias("profile"))


def _vectorize_profiles(profiles_df: DataFrame) -> DataFrame:
    """Add `point`, a struct that encodes the profile in sparse vector layout with one dimension per section."""
    shares_df = profiles_df.select(
        "assignee_id", F.explode("profile").alias("section", "share")
    )
    section_index_df, num_sections = materialize_and_count(
        with_row_index(shares_df.select("section").distinct(), [], ["section"], "axis")
    )
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("axis").cast("int").alias("axis"), "share"))
    )
    points_df = (
        salted_join(shares_df, section_index_df, ["section"])
        .groupBy("assignee_id")
        .agg(entries.alias("entries"))
        .selectExpr(
            "assignee_id",
            f"struct(0Y AS type, {num_sections} AS size, entries.axis AS indices, entries.share AS values) AS point",
        )
    )
    return materialize(profiles_df.join(points_df, "assignee_id"))


def _assign_clusters(points_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add the cluster ID as `segment`. With at most `num_clusters` distinct points, each gets its own cluster."""
    distinct_points = sorted(
        point
        for (point,) in points_df.select(F.to_json("point"))
        .distinct()
        .take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        return points_df.withColumn(
            "segment",
            F.array_position(F.lit(distinct_points), F.to_json("point")).cast("int")
            - 1,
        )
    # No built-in function creates a sparse vector, but the struct matches its Parquet layout, so read it back as one.
    schema = StructType(
        [*points_df.drop("point").schema, StructField("point", VectorUDT())]
    )
    vectors_df = points_df.sparkSession.read.schema(schema).parquet(
        *points_df.inputFiles()
    )
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        tol=0.005,
        featuresCol="point",
        predictionCol="segment",
    )
    return kmeans.fit(vectors_df).transform(vectors_df)


def _compute_centroids(clustered_df: DataFrame) -> DataFrame:
    """Compute each cluster's `mean` profile. Profiles sum to 1, so a cluster's total share equals its member count."""
    shares_df = clustered_df.select(
        "segment", F.explode("profile").alias("section", "share")
    )
    section_totals_df = shares_df.groupBy("segment", "section").agg(
        F.sum("share").alias("share")
    )
    clusters_df = section_totals_df.groupBy("segment").agg(
        F.map_from_entries(F.collect_list(F.struct("section", "share"))).alias("sums"),
        F.round(F.sum("share")).alias("members"),
    )
    centroid = F.transform_values("sums", lambda _, total: total / F.col("members"))
    return clusters_df.select("segment", centroid.alias("mean"))
