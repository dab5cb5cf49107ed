"""Reports on inventor mobility, cohort retention and the geographic spread of teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.functions.geo import great_circle_km, place, unit_vector
from grantmill.functions.lists import select_element_fields
from grantmill.operators.ordered import with_preceding_stats
from grantmill.operators.releases import dated_patents, get_latest_patents, owner, team
from grantmill.schemas import INVENTORS
from grantmill.scratch import materialize


def inventor_moves(releases_df: DataFrame) -> DataFrame:
    """Aggregate moves per (from, to) owner pair. A move is an owner change between an inventor's consecutive patents."""
    patents_df = dated_patents(releases_df, owner(), team()).dropna(subset=["owner"])
    lagged_df = with_preceding_stats(
        patents_df.select(
            F.explode("team").alias("inventor_id"),
            "grant_date",
            "patent_number",
            "owner",
        ),
        ["inventor_id"],
        ["grant_date", "patent_number"],
        previous={"from_assignee": F.col("owner"), "last_grant": F.col("grant_date")},
    )
    return (
        lagged_df.filter("from_assignee != owner")
        .groupBy("from_assignee", F.col("owner").alias("to_assignee"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("inventor_id").alias("inventors"),
            F.avg(F.datediff("grant_date", "last_grant")).alias("mean_gap_days"),
            F.max("grant_date").alias("last_move"),
        )
    )


def cohort_retention(releases_df: DataFrame) -> DataFrame:
    """Group inventors into cohorts by first grant year, and count those granted a patent in each later year."""
    patents_df = dated_patents(releases_df, team())
    # Keep patents without inventors in a null cohort, because they can also determine the last year.
    inventors_df = patents_df.withColumn("id", F.explode_outer("team"))
    inventor_years_df = inventors_df.groupBy("id").agg(
        F.collect_set("grant_year").alias("years")
    )
    cohort_year = F.when(F.col("id").isNotNull(), F.array_min("years")).alias(
        "cohort_year"
    )
    active_years_df = inventor_years_df.select(
        cohort_year, F.explode("years").alias("year")
    )
    counts_df = materialize(active_years_df.groupBy("cohort_year", "year").count())

    cohorts_df = counts_df.filter("year = cohort_year").select(
        "cohort_year",
        F.col("count").alias("cohort_size"),
        counts_df.select(F.max("year")).scalar().alias("last_year"),
    )
    year_spine_df = cohorts_df.withColumn(
        "year", F.explode(F.sequence("cohort_year", "last_year"))
    )
    return (
        year_spine_df.join(counts_df, ["cohort_year", "year"], "left")
        .fillna({"count": 0})
        .selectExpr(
            "cohort_year",
            "year - cohort_year AS years_since",
            "cohort_size",
            "count AS active",
            "count / cohort_size AS retention",
        )
    )


def team_spread(releases_df: DataFrame) -> DataFrame:
    """Compute the mean and maximum pairwise distance between geolocated inventors, for patents with at least two.

    Distances are aggregated within each patent's row, which avoids exploding inventor pairs into rows.
    """

    def attach_location(inventor: Column) -> Column:
        location = place(inventor["latitude"], inventor["longitude"])
        member = F.struct(inventor["id"].alias("id"), location.alias("home"))
        return F.when(inventor["id"].isNotNull() & location.isNotNull(), member)

    def is_first_occurrence(inventor: Column, index: Column) -> Column:
        return F.array_position("located.id", inventor["id"]) == index + 1

    def accumulate_distances(acc: Column, index: Column) -> Column:
        def add_distance(stats: Column, km: Column) -> Column:
            return F.struct(
                (stats["total"] + km).alias("total"),
                F.greatest(stats["longest"], km).alias("longest"),
            )

        distances = F.transform(
            F.slice("homes", 1, index),
            lambda point: great_circle_km(point, F.get("homes", index)),
        )
        return F.aggregate(distances, acc, add_distance)

    inventors = select_element_fields(INVENTORS, "id", "latitude", "longitude")
    df = get_latest_patents(
        releases_df,
        F.array_compact(F.transform(inventors, attach_location)).alias("located"),
    )
    points = F.transform(F.filter("located", is_first_occurrence)["home"], unit_vector)
    teams_df = df.filter(F.size(F.array_distinct("located.id")) >= 2).select(
        "patent_number", points.alias("homes")
    )
    initial_stats = F.expr("struct(0D AS total, 0D AS longest)")
    distance_stats = F.aggregate(
        F.sequence(F.lit(1), F.size("homes") - 1), initial_stats, accumulate_distances
    )
    return teams_df.select(
        "patent_number", F.size("homes").alias("members"), distance_stats.alias("km")
    ).selectExpr(
        "patent_number",
        "members",
        "2 * km.total / members / (members - 1) AS mean_km",
        "km.longest AS max_km",
    )
