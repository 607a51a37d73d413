"""Summaries of the enriched activity table (gold).

Each takes silver and optional extra grouping keys (`by`), so the same
definition serves the all-athletes tables and per-athlete views. Means are
plain per-activity means, not ratios of totals. All are hash aggregations with
map-side partial aggregation, so hot keys are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_summary(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return silver.groupBy(*by, "day").agg(
        F.count(F.lit(1)).alias("num_activities"),
        F.sum("distance_km").alias("total_distance_km"),
        F.sum("moving_time_min").alias("total_time_min"),
        F.avg("avg_speed_kmh").alias("avg_speed_kmh"),
        F.avg("pace_min_per_km").alias("avg_pace"),
    )


def monthly_summary(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return silver.groupBy(*by, "year", "month").agg(
        F.sum("distance_km").alias("total_distance_km"),
        F.count(F.lit(1)).alias("num_activities"),
        F.avg("pace_min_per_km").alias("avg_pace"),
        F.sum("total_elevation_gain").alias("total_elevation"),
    )


def type_summary(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per `sport_type` exactly as landed: case and spaces make separate groups."""
    return silver.groupBy(*by, "sport_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("distance_km").alias("total_distance_km"),
        F.avg("avg_speed_kmh").alias("avg_speed"),
    )


def personal_records(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extremes: longest distance, highest average speed, lowest pace, biggest climb.

    With no keys there is exactly one row, all NULL for empty input.
    """
    aggs = [
        F.max("distance_km").alias("longest_distance"),
        F.max("avg_speed_kmh").alias("max_speed"),
        F.min("pace_min_per_km").alias("best_pace"),
        F.max("total_elevation_gain").alias("max_elevation"),
    ]
    return silver.groupBy(*by).agg(*aggs) if by else silver.agg(*aggs)


def _argmax(value: str, sign: float) -> F.Column:
    # Best (value, smallest activity_id) pair; `sign` -1 turns a minimum into a maximum.
    v = F.col(value)
    return F.max(
        F.when(v.isNotNull(), F.struct((v * F.lit(sign)).alias("v"), (-F.col("activity_id")).alias("i")))
    )


def personal_records_with_activities(silver: DataFrame, by: Sequence[str] = ("athlete_id",)) -> DataFrame:
    """Records per key with the activity holding each; ties go to the smallest activity_id."""
    specs = [
        ("longest_distance", "longest_activity_id", "distance_km", 1.0),
        ("max_speed", "max_speed_activity_id", "avg_speed_kmh", 1.0),
        ("best_pace", "best_pace_activity_id", "pace_min_per_km", -1.0),
        ("max_elevation", "max_elevation_activity_id", "total_elevation_gain", 1.0),
    ]
    agg = silver.groupBy(*by).agg(*[_argmax(src, s).alias(name) for name, _, src, s in specs])
    cols = []
    for name, id_name, _, sign in specs:
        cols += [(F.col(f"{name}.v") * F.lit(sign)).alias(name), (-F.col(f"{name}.i")).alias(id_name)]
    return agg.select(*by, *cols)
