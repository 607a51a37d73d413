"""The enriched activity table (silver).

Landed activities are filtered to positive distances and deduplicated (latest
landed copy per id, after the filter so that a valid copy beats a zero-distance
re-fetch), enriched with metrics, calendar parts and flags, and joined with the
athlete and gear dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.functions import (
    calendar_parts,
    convert_units,
    elevation_per_km,
    has_gps,
    is_fast_activity,
    is_long_activity,
    pace_min_per_km,
    parse_utc_instant,
)
from activity_lake.functions.metrics import FAST_ACTIVITY_KMH, LONG_ACTIVITY_KM, classify_gear
from activity_lake.operators.bronze import (
    conform_athletes,
    copy_order,
    copy_ties,
    flatten_activity,
    landing_order,
    latest_gear,
)
from activity_lake.operators.dedup import latest_in_place, latest_landed
from activity_lake.schemas import SILVER_ATHLETE_COLUMNS, SILVER_COLUMNS

ENRICHED_METRIC_COLUMNS = [
    "activity_id", "distance_km", "moving_time_min", "elapsed_time_min", "avg_speed_kmh",
    "max_speed_kmh", "elevation_gain_km", "pace_min_per_km", "elevation_per_km", "year",
    "month", "week", "day", "has_gps", "is_long_activity", "is_fast_activity",
]


def surviving_activities(landed: DataFrame, reads: str | None = None) -> DataFrame:
    """One landed copy per activity id: positive distance first, then the latest landed.

    The filter is on the raw `distance`, so it reaches the Parquet scan. With
    `reads` naming a tie tier, same-instant copies are told apart by that
    tier and those before it only: the caller may then read only those
    fields, which hold the same values as with all fields compared.
    """
    valid = landed.where(F.col("distance") > 0)
    return latest_landed(valid, "id", *copy_order(), ties=copy_ties(reads))


def enrich(activities: DataFrame, long_km: float = LONG_ACTIVITY_KM,
           fast_kmh: float = FAST_ACTIVITY_KMH) -> DataFrame:
    """Add metrics, calendar parts and flags to flattened activities."""
    return (
        activities.withColumns({"activity_id": F.col("id"), **convert_units()})
        .withColumns(
            {
                "pace_min_per_km": pace_min_per_km(),
                "elevation_per_km": elevation_per_km(),
                **calendar_parts("start_date"),
                "has_gps": has_gps(),
                "is_long_activity": is_long_activity(long_km),
                "is_fast_activity": is_fast_activity(fast_kmh),
            }
        )
    )


def enriched_activities(landed: DataFrame, long_km: float = LONG_ACTIVITY_KM,
                        fast_kmh: float = FAST_ACTIVITY_KMH, reads: str | None = None) -> DataFrame:
    """Surviving activities, flattened and enriched, before the dimension joins.

    `reads` is the last tie tier whose fields the caller uses (see
    `surviving_activities`); fields outside those tiers may then come from
    either of two copies landed at the same instant.
    """
    return enrich(flatten_activity(surviving_activities(landed, reads)), long_km, fast_kmh)


def athlete_attributes(bronze_athletes: DataFrame) -> DataFrame:
    """Athlete attributes keyed by `athlete_id`, from the bronze athlete table."""
    return bronze_athletes.select(F.col("id").alias("athlete_id"), *SILVER_ATHLETE_COLUMNS)


def athlete_dimension(landed_athletes: DataFrame) -> DataFrame:
    """Athlete attributes keyed by `athlete_id`, one row per athlete (latest profile)."""
    return athlete_attributes(conform_athletes(landed_athletes))


def gear_dimension(landed_gear: DataFrame) -> DataFrame:
    """Gear attributes keyed by `gear_id`, one row per gear (latest record)."""
    return gear_attributes(latest_gear(landed_gear))


def gear_attributes(gear: DataFrame) -> DataFrame:
    """Gear attributes keyed by `gear_id`, from records unique by id.

    The lifetime distance is kept in metres as recorded.
    """
    return gear.select(
        F.col("id").alias("gear_id"),
        F.col("name").alias("gear_name"),
        "brand_name",
        "model_name",
        F.col("distance").alias("gear_distance"),
        classify_gear("id").alias("gear_type"),
    )


def left_join_dimension(fact: DataFrame, dim: DataFrame, key: str, spread_by: str = "activity_id") -> DataFrame:
    """Left equi-join that keeps NULL keys from piling up in one task.

    A NULL key never matches, yet a plain outer join hashes all such rows to
    one reducer (NULL `gear_id` is a large share of activities). Here a NULL
    key is replaced, for the join only, by a per-row value that no dimension
    key can equal (it starts with a NUL character), so those rows spread over
    all reducers and still find no match. One join, one pass over the facts.
    Whether it broadcasts or shuffles is left to the optimizer and AQE, which
    size the dimension at run time.
    """
    join_key = F.coalesce(F.col(key).cast("string"), F.concat(F.lit("\u0000"), F.col(spread_by).cast("string")))
    keyed = fact.withColumn("_join_key", join_key)
    d = dim.withColumn("_join_key", F.col(key).cast("string")).drop(key)
    return keyed.join(d, "_join_key", "left").drop("_join_key")


def join_described(activities: DataFrame, dim: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Enriched activities left-joined with one dimension, its columns last.

    The join by `key` moves only activity ids and keys, so one athlete or gear with a
    large share of the activities stays small in the task that gets it. The wide rows
    take their attributes by activity id, by which they already lie together. `keys`
    gives the same activities by a plan that reads fewer fields.
    """
    described = left_join_dimension(keys.select("activity_id", key), dim, key).drop(key)
    attributes = [c for c in dim.columns if c != key]
    return activities.join(described, "activity_id", "left").select(*activities.columns, *attributes)


def build_silver(landed_activities: DataFrame, landed_athletes: DataFrame,
                 landed_gear: DataFrame, long_km: float = LONG_ACTIVITY_KM,
                 fast_kmh: float = FAST_ACTIVITY_KMH, reads: str | None = None) -> DataFrame:
    """The 91-column enriched activity table, one row per surviving activity.

    `reads` as in `enriched_activities`: the join keys are in the first tie
    tier, so the rows and keys are the same for every tier.
    """
    acts = enriched_activities(landed_activities, long_km, fast_kmh, reads)
    return with_dimensions(acts, athlete_dimension(landed_athletes), gear_dimension(landed_gear),
                           enriched_activities(landed_activities, reads="metrics"))


def with_dimensions(activities: DataFrame, athletes: DataFrame, gear: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Enriched activities with the attributes of their athlete and gear.

    Attributes are looked up for the keys of the activities alone and then joined by
    activity id, by which deduplicated activities already lie together. So the wide
    rows are not dealt out anew by athlete and by gear. `keys` gives the same
    activities by a plan that reads fewer fields.

    Give dimensions read from written tables where one athlete or gear may own
    a large share of the activities: AQE splits such a key over several tasks
    only if the dimension is not itself deduplicated within the same plan.
    """
    named = (activities if keys is None else keys).select("activity_id", "athlete_id", "gear_id")
    return activities.join(dimension_attributes(named, athletes, gear), "activity_id", "left").select(*SILVER_COLUMNS)


def dimension_attributes(named: DataFrame, athletes: DataFrame, gear: DataFrame) -> DataFrame:
    """Athlete and gear attributes by activity; gear first, for its attributes are fewer to move on."""
    return left_join_dimension(left_join_dimension(named, gear, "gear_id"), athletes, "athlete_id").drop("athlete_id", "gear_id")


def silver_by_month(landed: DataFrame, athletes: DataFrame, gear: DataFrame, slots: int = 1) -> DataFrame:
    """The enriched activity table as stored: the rows of a month already lie together.

    Which copy of an activity survives, its month and its attributes are told from
    few columns. The landed copies then move once, to their month. Dimensions as in
    `with_dimensions`.
    """
    survivors = enriched_activities(landed, reads="metrics").select("activity_id", "athlete_id", "gear_id", "year", "month")
    chosen = dimension_attributes(survivors, athletes, gear).withColumnRenamed("activity_id", "id")
    start = parse_utc_instant("start_date")
    copies = landed.where(F.col("distance") > 0).withColumns({"year": F.year(start), "month": F.month(start)})
    latest = latest_in_place(copies, chosen, "id", ["year", "month"], slots, landing_order(), copy_ties())
    return enrich(flatten_activity(latest)).select(*SILVER_COLUMNS)
