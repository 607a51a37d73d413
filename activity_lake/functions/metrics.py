"""Derived activity metrics, calendar parts and flags as Column expressions.

Values follow the enriched-table definitions: no rounding; every division is
guarded so that zero or missing distances give NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default thresholds of the two activity flags.
LONG_ACTIVITY_KM = 10.0
FAST_ACTIVITY_KMH = 10.0
# Gear ids of bikes start with this prefix; every other id is a pair of shoes.
BIKE_ID_PREFIX = "b"


def split_coordinates(prefix: str, latlng: Column | str) -> dict[str, Column]:
    """`[lat, lng]` array into `<prefix>_lat`, `<prefix>_lng`; a missing element is NULL."""
    arr = F.col(latlng) if isinstance(latlng, str) else latlng
    return {f"{prefix}_lat": F.get(arr, 0), f"{prefix}_lng": F.get(arr, 1)}


def convert_units() -> dict[str, Column]:
    """Metres, seconds and metres per second into km, minutes and km/h."""
    return {
        "distance_km": F.col("distance") / F.lit(1000.0),
        "moving_time_min": F.col("moving_time") / F.lit(60.0),
        "elapsed_time_min": F.col("elapsed_time") / F.lit(60.0),
        "avg_speed_kmh": F.col("average_speed") * F.lit(3.6),
        "max_speed_kmh": F.col("max_speed") * F.lit(3.6),
        "elevation_gain_km": F.col("total_elevation_gain") / F.lit(1000.0),
    }


def pace_min_per_km(distance_km: str = "distance_km", moving_time_min: str = "moving_time_min") -> Column:
    """Minutes per km; NULL unless the distance is positive (zero moving time gives 0)."""
    d = F.col(distance_km)
    return F.when(d > 0, F.col(moving_time_min) / d)


def elevation_per_km(distance_km: str = "distance_km") -> Column:
    """Metres climbed per km, with the same guard as the pace."""
    d = F.col(distance_km)
    return F.when(d > 0, F.col("total_elevation_gain") / d)


def calendar_parts(ts: str = "start_date") -> dict[str, Column]:
    """Calendar year and month, ISO week number and date of a UTC instant.

    `year` is the calendar year while `week` is the ISO week, so 2024-12-30
    gives (2024, 1); group by `iso_week_year` and `week` for weekly buckets.
    """
    t = F.col(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "week": F.weekofyear(t),
        "day": F.to_date(t),
    }


def iso_week_year(day: Column | str) -> Column:
    """ISO week-numbering year of a date: 2024-12-30 belongs to 2025."""
    d = F.col(day) if isinstance(day, str) else day
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def has_gps(gear_id: str = "gear_id") -> Column:
    """True when the activity names any gear, the empty id included; never NULL."""
    return F.col(gear_id).isNotNull()


def is_long_activity(threshold_km: float = LONG_ACTIVITY_KM) -> Column:
    return F.col("distance_km") >= F.lit(float(threshold_km))


def is_fast_activity(threshold_kmh: float = FAST_ACTIVITY_KMH) -> Column:
    return F.col("avg_speed_kmh") >= F.lit(float(threshold_kmh))


def classify_gear(gear_id: str = "id", bike_prefix: str = BIKE_ID_PREFIX) -> Column:
    """'bike' for ids starting with the (case-sensitive) bike prefix, else 'shoes'."""
    return F.when(F.col(gear_id).startswith(bike_prefix), F.lit("bike")).otherwise(F.lit("shoes"))
