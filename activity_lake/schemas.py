"""Declared schemas of the raw and built tables, and the table registry.

Declaring the schemas avoids an inference pass over the raw JSON and keeps
every layer's column set stable when the service adds new keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "doubles": T.ArrayType(T.DoubleType()),
}


def struct(fields: list[tuple[str, object]]) -> T.StructType:
    """Build a nullable StructType from (name, type-name or DataType) pairs."""
    return T.StructType(
        [T.StructField(n, _TYPES[t] if isinstance(t, str) else t, True) for n, t in fields]
    )


ATHLETE_REF = struct([("id", "long"), ("resource_state", "long")])
ROUTE_MAP = struct([("id", "string"), ("resource_state", "long"), ("summary_polyline", "string")])

# The 51 fields of one element of the activity list, as the service sends them.
ACTIVITY_FIELDS: list[tuple[str, object]] = [
    ("id", "long"), ("name", "string"), ("sport_type", "string"), ("type", "string"),
    ("workout_type", "long"), ("resource_state", "long"), ("athlete", ATHLETE_REF),
    ("gear_id", "string"), ("map", ROUTE_MAP), ("start_latlng", "doubles"),
    ("end_latlng", "doubles"), ("start_date", "string"), ("start_date_local", "string"),
    ("timezone", "string"), ("utc_offset", "double"), ("distance", "double"),
    ("moving_time", "long"), ("elapsed_time", "long"), ("average_speed", "double"),
    ("max_speed", "double"), ("total_elevation_gain", "double"), ("elev_high", "double"),
    ("elev_low", "double"), ("average_cadence", "double"), ("average_heartrate", "double"),
    ("max_heartrate", "double"), ("has_heartrate", "boolean"), ("heartrate_opt_out", "boolean"),
    ("display_hide_heartrate_option", "boolean"), ("achievement_count", "long"),
    ("athlete_count", "long"), ("comment_count", "long"), ("kudos_count", "long"),
    ("photo_count", "long"), ("total_photo_count", "long"), ("pr_count", "long"),
    ("commute", "boolean"), ("flagged", "boolean"), ("from_accepted_tag", "boolean"),
    ("has_kudoed", "boolean"), ("manual", "boolean"), ("private", "boolean"),
    ("trainer", "boolean"), ("visibility", "string"), ("location_city", "string"),
    ("location_state", "string"), ("location_country", "string"), ("device_name", "string"),
    ("external_id", "string"), ("upload_id", "long"), ("upload_id_str", "string"),
]
ACTIVITY = struct(ACTIVITY_FIELDS)
# Landed activity rows carry where and when they were landed.
LANDED_ACTIVITY = struct(ACTIVITY_FIELDS + [("source_file", "string"), ("landed_at", "timestamp")])

# Copies of one activity landed at the same instant are told apart field by
# field in this order: first the fields the metrics and summaries read, then
# the start places, then the route, then every other field in list order.
# The copy kept is the largest in this order, so its values in any leading
# tier are the largest over that tier alone: a job reading only the first
# tiers breaks ties on them and keeps the same values, and its scan skips
# the long texts (names, routes) it never reads.
ACTIVITY_TIE_TIERS: dict[str, tuple[str, ...]] = {
    "metrics": ("distance", "moving_time", "elapsed_time", "average_speed", "max_speed",
                "total_elevation_gain", "start_date", "sport_type", "gear_id", "athlete"),
    "places": ("commute", "start_date_local", "start_latlng"),
    "routes": ("map",),
}


def activity_tie_fields(through: str | None = None) -> list[T.StructField]:
    """Activity fields in tie order, up to and including tier `through`
    (all fields when None)."""
    if through is not None and through not in ACTIVITY_TIE_TIERS:
        raise ValueError(f"unknown tie tier {through!r}; known: {', '.join(ACTIVITY_TIE_TIERS)}")
    names: list[str] = []
    for tier, members in ACTIVITY_TIE_TIERS.items():
        names += members
        if tier == through:
            break
    else:
        names += [n for n, _ in ACTIVITY_FIELDS if n not in names]
    return [ACTIVITY[n] for n in names]


NESTED_ACTIVITY_FIELDS = ("athlete", "map", "start_latlng", "end_latlng")
# Scalar activity fields that pass unchanged into bronze and silver.
SCALAR_ACTIVITY_FIELDS = [n for n, _ in ACTIVITY_FIELDS if n not in NESTED_ACTIVITY_FIELDS]

ATHLETE_FIELDS: list[tuple[str, object]] = [
    ("id", "long"), ("username", "string"), ("firstname", "string"), ("lastname", "string"),
    ("bio", "string"), ("sex", "string"), ("weight", "string"), ("city", "string"),
    ("state", "string"), ("country", "string"), ("premium", "boolean"), ("summit", "boolean"),
    ("badge_type_id", "long"), ("profile", "string"), ("profile_medium", "string"),
    ("follower", "string"), ("friend", "string"), ("resource_state", "long"),
    ("created_at", "string"), ("updated_at", "string"),
]
ATHLETE = struct(ATHLETE_FIELDS)
LANDED_ATHLETE = struct(ATHLETE_FIELDS + [("landed_at", "timestamp")])

GEAR_FIELDS: list[tuple[str, object]] = [
    ("id", "string"), ("primary", "boolean"), ("name", "string"), ("nickname", "string"),
    ("resource_state", "long"), ("retired", "boolean"), ("distance", "double"),
    ("converted_distance", "double"), ("brand_name", "string"), ("model_name", "string"),
    ("description", "string"), ("weight", "double"), ("frame_type", "long"),
    ("notification_distance", "long"),
]
GEAR = struct(GEAR_FIELDS)
LANDED_GEAR = struct(GEAR_FIELDS + [("landed_at", "timestamp")])

PAGE = struct([
    ("athlete_id", "long"), ("page", "long"), ("per_page", "long"),
    ("requested_at", "timestamp"), ("status", "int"), ("payload", "string"),
])

TOKEN_STORE = struct([
    ("athlete_id", "long"), ("access_token", "string"), ("refresh_token", "string"),
    ("expires_at", "long"), ("updated_at", "timestamp"),
])
TOKEN_UPDATE = struct([
    ("athlete_id", "long"), ("access_token", "string"), ("refresh_token", "string"),
    ("expires_at", "long"), ("issued_at", "timestamp"),
])

# Columns of the typed bronze tables, in order.
BRONZE_ACTIVITY_COLUMNS = [
    *SCALAR_ACTIVITY_FIELDS,
    "athlete_id", "athlete_resource_state", "map_id", "map_resource_state",
    "summary_polyline", "start_lat", "start_lng", "end_lat", "end_lng",
]
BRONZE_ATHLETE_COLUMNS = [n for n, _ in ATHLETE_FIELDS]
BRONZE_GEAR_COLUMNS = [
    "id", "is_primary", "name", "nickname", "resource_state", "retired", "distance",
    "converted_distance", "brand_name", "model_name", "description", "weight", "frame_type",
    "notification_distance", "gear_type", "created_at",
]

METRIC_COLUMNS = [
    "distance_km", "moving_time_min", "elapsed_time_min", "avg_speed_kmh", "max_speed_kmh",
    "elevation_gain_km", "pace_min_per_km", "elevation_per_km",
]
CALENDAR_COLUMNS = ["year", "month", "week", "day"]
FLAG_COLUMNS = ["has_gps", "is_long_activity", "is_fast_activity"]
SILVER_ATHLETE_COLUMNS = [
    "username", "firstname", "lastname", "bio", "sex", "weight", "city", "state", "country",
    "premium", "summit", "badge_type_id", "profile", "profile_medium", "follower", "friend",
    "created_at", "updated_at",
]
SILVER_GEAR_COLUMNS = ["gear_name", "brand_name", "model_name", "gear_distance", "gear_type"]

# The enriched activity table: 46 activity fields (all scalars but resource_state),
# 7 flattened fields, 8 metrics, 4 calendar parts, 3 flags, 18 athlete and 5 gear
# attributes: 91 columns.
SILVER_COLUMNS = [
    "activity_id", "athlete_id",
    *[n for n in SCALAR_ACTIVITY_FIELDS if n != "resource_state"],
    "summary_polyline", "start_lat", "start_lng", "end_lat", "end_lng",
    *METRIC_COLUMNS, *CALENDAR_COLUMNS, *FLAG_COLUMNS,
    *SILVER_ATHLETE_COLUMNS, *SILVER_GEAR_COLUMNS,
]


@dataclass(frozen=True)
class TableSpec:
    """One table of the lake: its layer, name, key and physical layout."""

    layer: str
    name: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    # Columns with Bloom filters: a lookup by one of them skips row groups without its value.
    find_by: tuple[str, ...] = ()

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"


# Every table the layers hold, in build order; one registry for writer,
# catalog and publisher alike.
TABLES = [
    TableSpec("bronze", "athlete", ("id",)),
    TableSpec("bronze", "activities", ("id",), ("athlete_bucket",), ("athlete_id", "gear_id"), ("gear_id",)),
    TableSpec("bronze", "gears", ("id",)),
    TableSpec("silver", "activities_enriched", ("activity_id",), ("year", "month"), ("day",)),
    TableSpec("gold", "daily_summary", ("day",)),
    TableSpec("gold", "monthly_summary", ("year", "month")),
    TableSpec("gold", "type_summary", ("sport_type",)),
    TableSpec("gold", "personal_records", ()),
]
TABLE_BY_NAME = {t.qualified: t for t in TABLES}
LAYERS = ("bronze", "silver", "gold")
PUBLISHED = [
    "silver.activities_enriched", "gold.daily_summary", "gold.monthly_summary",
    "gold.type_summary", "gold.personal_records",
]
