"""Energy burned, estimated from sport, speed, moving time and body weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Body weight assumed where a profile gives none, in kg.
DEFAULT_WEIGHT_KG = 70.0
# Metabolic equivalents (kcal per kg and hour) of sports with a steady effort.
SPORT_MET = {
    "walk": 3.5, "hike": 6.0, "swim": 5.8, "yoga": 2.5, "weighttraining": 5.0, "workout": 5.0,
    "rowing": 7.0, "nordicski": 9.0, "alpineski": 5.3, "ebikeride": 4.5,
}
OTHER_MET = 5.0
# Cycling: equivalents up to each speed in km/h, and above the last.
RIDE_MET = [(16.0, 4.0), (19.0, 6.8), (22.5, 8.0), (25.7, 10.0), (30.6, 12.0)]
FAST_RIDE_MET = 15.8


def metabolic_equivalent(sport_type: Column, speed_kmh: Column) -> Column:
    """kcal per kg of body weight and hour. Running costs about 1 kcal per kg and km."""
    sport = F.lower(F.regexp_replace(sport_type, r"\s", ""))
    ride = F.lit(FAST_RIDE_MET)
    for limit, met in reversed(RIDE_MET):
        ride = F.when(speed_kmh < limit, F.lit(met)).otherwise(ride)
    out = (F.when(speed_kmh.isNotNull() & sport.endswith("run"), speed_kmh)
           .when(speed_kmh.isNotNull() & sport.isin("ride", "gravelride", "mountainbikeride", "virtualride"), ride))
    for name, met in SPORT_MET.items():
        out = out.when(sport == name, F.lit(met))
    return out.otherwise(F.lit(OTHER_MET))


def calories_burned(silver: DataFrame, athletes: DataFrame) -> DataFrame:
    """Energy per athlete and day in kcal.

    The effort of a day is added up first, so the weights join few rows.
    `weight_assumed` marks athletes whose profile names no weight.
    """
    hours = F.col("moving_time_min") / 60.0
    effort = silver.where("athlete_id IS NOT NULL AND day IS NOT NULL").groupBy("athlete_id", "day").agg(
        F.count(F.lit(1)).alias("activities"), F.sum("moving_time_min").alias("moving_min"),
        F.coalesce(F.sum(metabolic_equivalent(F.col("sport_type"), F.col("avg_speed_kmh")) * hours), F.lit(0.0)).alias("_effort"))
    weight = F.col("weight").try_cast("double")
    known = athletes.select("athlete_id", F.when(weight > 0, weight).alias("_kg"))
    return effort.join(known, "athlete_id", "left").select(
        "athlete_id", "day", "activities", "moving_min",
        (F.col("_effort") * F.coalesce("_kg", F.lit(DEFAULT_WEIGHT_KG))).alias("calories_kcal"),
        F.col("_kg").isNull().alias("weight_assumed"))
