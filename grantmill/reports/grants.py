"""Reports on patent grant counts, processing times and trend forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantmill.functions.quarters import quarter_number, start_of_numbered_quarter
from grantmill.functions.values import whole_number
from grantmill.operators.releases import cpc_groups, dated_patents, main_section
from grantmill.scratch import materialize


def grants_per_quarter(releases_df: DataFrame) -> DataFrame:
    """Count patents per type and quarter, zero-filling gaps, with rolling totals and the year-over-year ratio."""
    patents_df = dated_patents(releases_df, "patent_type")
    counts_df = patents_df.groupBy(
        "patent_type", quarter_number("grant_date").alias("seen")
    ).count()

    # After aggregation each type has at most one row per quarter, so the window partitions are small.
    next_observed_quarter = F.lead("seen").over(
        Window.partitionBy("patent_type").orderBy("seen")
    )
    quarters_df = (
        counts_df.withColumn("last", F.coalesce(next_observed_quarter - 1, "seen"))
        .withColumn("quarter", F.explode(F.sequence("seen", "last")))
        .withColumn(
            "patents",
            F.when(F.col("quarter") == F.col("seen"), F.col("count")).otherwise(0),
        )
    )
    quarter_window = Window.partitionBy("patent_type").orderBy("quarter")
    return quarters_df.select(
        "patent_type",
        start_of_numbered_quarter("quarter").alias("quarter_start"),
        "patents",
        F.sum("patents").over(quarter_window.rowsBetween(-3, 0)).alias("patents_4q"),
        F.sum("patents").over(quarter_window).alias("patents_to_date"),
        F.try_divide("patents", F.lag("patents", 4).over(quarter_window)).alias(
            "yoy_ratio"
        ),
    )


def processing_time_percentiles(releases_df: DataFrame) -> DataFrame:
    """Compute the mean, exact median, 90th percentile and maximum days to grant, per main section and year.

    Patents are pre-aggregated into a histogram, so only each group's distinct durations are sorted.
    """
    group_cols = ["section_id", "grant_year"]
    durations_df = dated_patents(
        releases_df,
        main_section(),
        whole_number("patent_processing_time").alias("days"),
    )
    histogram_df = (
        durations_df.dropna(subset=["days"])
        .groupBy(*group_cols, "days")
        .count()
        .withColumns(
            {
                "up_to_here": F.sum("count").over(
                    Window.partitionBy(*group_cols).orderBy("days")
                ),
                "total": F.sum("count").over(Window.partitionBy(*group_cols)),
            }
        )
    )

    def interpolate_percentile(quantile: float) -> Column:
        def get_days_at(index: Column) -> Column:
            return F.min(F.when(F.col("up_to_here") > index, F.col("days")))

        position = quantile * (F.col("total") - 1)
        lower = get_days_at(F.floor(position))
        upper = get_days_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return histogram_df.groupBy(*group_cols).agg(
        F.sum("count").alias("patents"),
        F.expr("sum(double(days) * count) / sum(count)").alias("mean_days"),
        interpolate_percentile(0.5).alias("p50_days"),
        interpolate_percentile(0.9).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def forecast_grants(releases_df: DataFrame, horizon: int = 4) -> DataFrame:
    """Forecast each CPC group's quarterly grants for `horizon` quarters using least-squares linear regression.

    All groups are fitted over the same range, from the first to the last quarter with any patent. Empty quarters
    contribute zero to the regression sums, so no gap filling is needed.
    """
    patents_df = dated_patents(releases_df, cpc_groups())
    groups_df = patents_df.select(
        quarter_number("grant_date").alias("quarter"),
        F.explode_outer("groups").alias("group_id"),
    )
    counts_df = materialize(groups_df.groupBy("group_id", "quarter").count())
    min_quarter, max_quarter = (
        bound or 0
        for bound in counts_df.agg(F.min("quarter"), F.max("quarter")).first()
    )
    num_quarters = max_quarter - min_quarter + 1
    mean_quarter = (min_quarter + max_quarter) / 2
    sum_squared_deviations = num_quarters * (num_quarters**2 - 1) / 12

    trends_df = (
        counts_df.dropna(subset=["group_id"])
        .groupBy("group_id")
        .agg(
            (F.sum("count") / num_quarters).alias("mean"),
            (
                F.sum((F.col("quarter") - mean_quarter) * F.col("count"))
                / (sum_squared_deviations or 1)
            ).alias("slope"),
        )
    )
    future_df = trends_df.withColumn(
        "quarter",
        F.explode(F.sequence(F.lit(max_quarter + 1), F.lit(max_quarter + horizon))),
    )
    forecast = F.col("mean") + F.col("slope") * (F.col("quarter") - mean_quarter)
    return future_df.select(
        "group_id",
        start_of_numbered_quarter("quarter").alias("quarter_start"),
        F.round("slope", 9).alias("slope"),
        F.round(F.greatest(forecast, F.lit(0.0)), 9).alias("forecast"),
    )
