"""Column expressions: parsing, unit conversions, derived metrics and flags.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from activity_lake.functions.metrics import (
    calendar_parts,
    classify_gear,
    convert_units,
    elevation_per_km,
    has_gps,
    is_fast_activity,
    is_long_activity,
    iso_week_year,
    pace_min_per_km,
    split_coordinates,
)
from activity_lake.functions.timestamps import (
    is_utc_instant_text,
    parse_utc_instant,
    parse_wall_clock,
)

__all__ = [
    "calendar_parts", "classify_gear", "convert_units", "elevation_per_km", "has_gps",
    "is_fast_activity", "is_long_activity", "iso_week_year", "pace_min_per_km",
    "split_coordinates", "is_utc_instant_text", "parse_utc_instant", "parse_wall_clock",
]
