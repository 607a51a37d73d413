"""Workout sessions: overlapping or back-to-back recordings joined into one.

Recordings are compared within one day of one athlete, with the latest end
reached on earlier days carried in, so no task ever holds an athlete's whole
history. Only the day's parts of sessions, few per day by nature, are then put
together per athlete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def workout_sessions(silver: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per session of an athlete.

    A recording joins the session when it starts at most `gap_seconds` after the
    latest end so far. `recorded_min` adds up all recordings; `covered_min`
    counts overlaps once and pauses not at all. Rows without an athlete, a start
    or a non-negative duration are left out.
    """
    start = F.unix_seconds("start_date")
    rows = silver.where("athlete_id IS NOT NULL AND start_date IS NOT NULL AND elapsed_time >= 0").select(
        "athlete_id", "day", start.alias("start"), (start + F.col("elapsed_time")).alias("end"))
    earlier_days = Window.partitionBy("athlete_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("athlete_id", "day").agg(F.max("end").alias("day_end")).select(
        "athlete_id", "day", F.max("day_end").over(earlier_days).alias("carried_end"))

    in_day = Window.partitionBy("athlete_id", "day").orderBy("start", "end")
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(carried, ["athlete_id", "day"]).withColumn(
        "reached", F.greatest(F.max("end").over(before), F.col("carried_end")))
    opens = F.col("reached").isNull() | (F.col("start") > F.col("reached") + gap_seconds)
    uncovered = F.col("end") - F.greatest("start", "reached")
    parts = (
        placed.withColumn("part", F.sum(opens.cast("int")).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("athlete_id", "day", "part")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("activities"),
             F.sum(F.col("end") - F.col("start")).alias("recorded"),
             F.sum(F.greatest(uncovered, F.lit(0))).alias("covered"))
    )
    # Part 0 of a day carries on the session of an earlier day.
    in_order = Window.partitionBy("athlete_id").orderBy("day", "part").rowsBetween(Window.unboundedPreceding, 0)
    return (
        parts.withColumn("session", F.sum((F.col("part") > 0).cast("int")).over(in_order))
        .groupBy("athlete_id", "session")
        .agg(F.timestamp_seconds(F.min("start")).alias("session_start"),
             F.timestamp_seconds(F.max("end")).alias("session_end"),
             F.sum("activities").alias("activities"),
             (F.sum("recorded") / 60.0).alias("recorded_min"),
             (F.sum("covered") / 60.0).alias("covered_min"))
        .drop("session")
    )
