"""Typed bronze tables: landed raw records flattened, parsed and keyed.

Each landed record may have been fetched several times; bronze keeps the copy
landed last for each key (re-fetches carry the service's newest values).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_lake.functions import (
    classify_gear,
    is_utc_instant_text,
    parse_utc_instant,
    parse_wall_clock,
    split_coordinates,
)
from activity_lake.operators.dedup import latest_in_place, latest_landed, tie_value
from activity_lake.schemas import (
    ATHLETE,
    GEAR,
    BRONZE_ACTIVITY_COLUMNS,
    BRONZE_ATHLETE_COLUMNS,
    BRONZE_GEAR_COLUMNS,
    SCALAR_ACTIVITY_FIELDS,
    activity_tie_fields,
)

# Folders over which the stored bronze activities are spread by athlete, at least, and rows for which one more is made.
ATHLETE_BUCKETS, ROWS_PER_BUCKET, MOST_BUCKETS = 16, 1_000_000, 8192
# Rows for which one more task may share the rows of an athlete bucket or month.
ROWS_PER_SLOT = 2_000_000


def flatten_activity(df: DataFrame) -> DataFrame:
    """Lift the nested owner, route and coordinates into flat columns and type the times.

    The nested columns are dropped; all other scalar fields pass through.
    `start_date` becomes a UTC timestamp (NULL when the text names no real
    instant) and `start_date_local` a wall-clock TIMESTAMP_NTZ.
    """
    return df.withColumns(
        {
            "athlete_id": F.col("athlete.id"),
            "athlete_resource_state": F.col("athlete.resource_state"),
            "map_id": F.col("map.id"),
            "map_resource_state": F.col("map.resource_state"),
            "summary_polyline": F.col("map.summary_polyline"),
            **split_coordinates("start", "start_latlng"),
            **split_coordinates("end", "end_latlng"),
            "start_date": parse_utc_instant("start_date"),
            "start_date_local": parse_wall_clock("start_date_local"),
        }
    )


def copy_order() -> list[Column]:
    """Order among copies landed at the same instant: by source file, then distance."""
    return [F.col("source_file").desc_nulls_last(), F.col("distance").desc_nulls_last()]


def landing_order() -> list[Column]:
    """Order among all copies of an activity, latest landed first."""
    return [F.col("landed_at").desc_nulls_last(), *copy_order()]


def copy_ties(through: str | None = None) -> Column:
    """Copies tied on landing order are interchangeable; take them value by
    value in tie order, over the tiers up to `through` (all fields when None)."""
    return tie_value(activity_tie_fields(through))


def athlete_order() -> list[Column]:
    """Order among profile fetches landed at the same instant."""
    return [F.col("updated_at").desc_nulls_last()]


def gear_order() -> list[Column]:
    """Order among gear fetches landed at the same instant."""
    return [F.col("distance").desc_nulls_last()]


def conform_activities(landed: DataFrame, flag_bad_dates: bool = False, reads: str | None = None) -> DataFrame:
    """The flat, typed bronze activities table: one row per id, latest landed copy.

    With `flag_bad_dates`, an extra `start_date_unparsed` column marks rows whose
    non-NULL start date text did not parse. `reads` names the last tie tier
    the caller uses (all fields when None); the ids kept never depend on it.
    """
    return typed_activities(latest_landed(landed, "id", *copy_order(), ties=copy_ties(reads)), flag_bad_dates)


def typed_activities(latest: DataFrame, flag_bad_dates: bool = False) -> DataFrame:
    """The columns of the bronze activities table, from one landed copy per id."""
    if flag_bad_dates:
        latest = latest.withColumn(
            "start_date_unparsed",
            F.col("start_date").isNotNull() & ~is_utc_instant_text("start_date"),
        )
    out = flatten_activity(latest)
    extra = ["start_date_unparsed"] if flag_bad_dates else []
    return out.select(*BRONZE_ACTIVITY_COLUMNS, *extra)


def buckets_for(rows: int) -> int:
    """How many folders suit a table of so many landed activities."""
    return min(max(ATHLETE_BUCKETS, -(-rows // ROWS_PER_BUCKET)), MOST_BUCKETS)


def slots_for(rows: int) -> int:
    """How many tasks may share an athlete bucket or month of so many landed activities."""
    return max(1, -(-rows // ROWS_PER_SLOT))


def athlete_bucket(athlete_id: Column, buckets: int = ATHLETE_BUCKETS) -> Column:
    """The folder of the bronze activities table that holds an athlete."""
    return F.pmod(F.xxhash64(athlete_id.cast("long")), F.lit(buckets)).cast("int")


def activities_table(landed: DataFrame, buckets: int = ATHLETE_BUCKETS, slots: int = 1) -> DataFrame:
    """The bronze activities as stored: with the flag of start dates that did not
    parse and the athlete's bucket, by which the table is partitioned and its rows
    already lie together."""
    bucket = athlete_bucket(F.col("athlete.id"), buckets).alias("athlete_bucket")
    chosen = latest_landed(landed, "id", *copy_order(), ties=copy_ties("metrics")).select("id", bucket)
    latest = latest_in_place(landed.select("*", bucket), chosen, "id", ["athlete_bucket"], slots, landing_order(), copy_ties())
    return typed_activities(latest.drop("athlete_bucket"), flag_bad_dates=True).withColumn(
        "athlete_bucket", athlete_bucket(F.col("athlete_id"), buckets))


def conform_athletes(landed: DataFrame) -> DataFrame:
    """The typed bronze athlete table: one row per id, latest landed profile."""
    latest = latest_landed(landed, "id", *athlete_order(), ties=tie_value(ATHLETE.fields))
    return latest.withColumns(
        {
            "created_at": parse_utc_instant("created_at"),
            "updated_at": parse_utc_instant("updated_at"),
        }
    ).select(*BRONZE_ATHLETE_COLUMNS)


def conform_gear(landed: DataFrame, load_time) -> DataFrame:
    """The typed bronze gear table: one row per id, latest record, with type and load time."""
    latest = latest_landed(landed, "id", *gear_order(), ties=tie_value(GEAR.fields))
    return latest.withColumns(
        {
            "is_primary": F.col("primary"),
            "gear_type": classify_gear("id"),
            "created_at": F.lit(load_time).cast("timestamp"),
        }
    ).select(*BRONZE_GEAR_COLUMNS)


def distinct_gear_ids(landed: DataFrame) -> DataFrame:
    """Gear ids referenced by any landed activity, neither NULL nor empty: the ids to fetch."""
    return (
        landed.select("gear_id")
        .where(F.col("gear_id").isNotNull() & (F.col("gear_id") != ""))
        .distinct()
    )


__all__ = [
    "SCALAR_ACTIVITY_FIELDS", "flatten_activity", "conform_activities", "conform_athletes",
    "conform_gear", "distinct_gear_ids", "copy_order",
]


def latest_gear(landed: DataFrame) -> DataFrame:
    """Each gear id's latest landed record, all fields as landed."""
    return latest_landed(landed, "id", *gear_order(), ties=tie_value(GEAR.fields))
