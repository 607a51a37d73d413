"""Each pipeline step on its own, as a job over the raw tables.

These expose the single steps that the layer jobs chain (flattening, each
metric, each flag, each join, each sink) so that one step can be run,
inspected or timed alone over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.functions import (
    calendar_parts,
    classify_gear,
    convert_units,
    elevation_per_km,
    has_gps,
    is_fast_activity,
    is_long_activity,
    pace_min_per_km,
    parse_utc_instant,
    parse_wall_clock,
    split_coordinates,
)
from activity_lake.operators import bronze, silver
from activity_lake.plans import fetching, layers
from activity_lake.schemas import ACTIVITY, NESTED_ACTIVITY_FIELDS
from activity_lake.session import lake_dir, use_utc
from activity_lake.sources import files, jdbc
from activity_lake.sources.fetch import RECORD_END
from activity_lake.sources.lake import read_layer_table, read_raw, write_table, written

LOCAL_SERVING_URL = "jdbc:derby:memory:activity_lake;create=true"


def _acts(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_raw(spark, source_dir, "activity_records")


def scan_json_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed pages read as JSON with the declared activity schema (no inference).

    Elements whose values do not fit are kept with the misfit field NULL
    (PERMISSIVE); `parse_activity_pages` sets such elements aside instead.
    """
    fetching.land_fetched_runs(fetching.request_log(spark, source_dir), lake_dir(spark, source_dir))
    schema = f"page bigint, requested_at string, activities array<{ACTIVITY.simpleString()}>, athlete_id bigint"
    raw = files.scan_json(spark, fetching.landing_dir(spark, source_dir), schema, mode="PERMISSIVE",
                          record_end=RECORD_END)
    return raw.select("athlete_id", "page", F.explode("activities").alias("a")).select(
        "athlete_id", "page", "a.*")


def scan_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver table as written by the layer refresh, read back from Parquet."""
    layers.refresh_layers(spark, source_dir).collect()
    return read_layer_table(spark, lake_dir(spark, source_dir), "silver.activities_enriched")


def sink_parquet_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace a Parquet table with the enriched activities and read it back."""
    path = f"{lake_dir(spark, source_dir)}/export/activities_enriched"
    write_table(layers.silver_table(spark, source_dir), path)
    return spark.read.parquet(path)


def sink_parquet_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace a year/month-partitioned Parquet table and read it back."""
    path = f"{lake_dir(spark, source_dir)}/export/activities_by_month"
    acts, athletes, gear = layers.landed(spark, source_dir)
    table = silver.silver_by_month(acts, silver.athlete_dimension(athletes), silver.gear_dimension(gear),
                                   bronze.slots_for(acts.count()))
    write_table(table, path, ["year", "month"], ["day"], dealt=True)
    return spark.read.parquet(path)


def sink_jdbc_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace a database table's rows in one transaction, keeping its definition, and read it back."""
    jdbc.write_jdbc(layers.daily_summary(spark, source_dir), LOCAL_SERVING_URL, "gold.daily_summary")
    return jdbc.read_jdbc(spark, LOCAL_SERVING_URL, "gold.daily_summary")


def sink_bronze_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw page payloads unchanged, one replaceable folder per athlete."""
    return fetching.fetch_activity_pages(spark, source_dir)


def scan_jdbc_keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored credentials of the athletes whose pages are fetched, read from the database.

    The store is published to the database, which then joins it with the keys.
    """
    jdbc.write_jdbc(read_raw(spark, source_dir, "token_store"), LOCAL_SERVING_URL, "config.token_store")
    return jdbc.lookup_by_key(
        read_raw(spark, source_dir, "activity_pages"), LOCAL_SERVING_URL, "config.token_store", "athlete_id",
        ["athlete_id", "access_token", "refresh_token", "expires_at"], f"{lake_dir(spark, source_dir)}/found_tokens")


def flatten_structs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owner, activity id and route polyline lifted out of the nested fields."""
    return _acts(spark, source_dir).select(
        F.col("athlete.id").alias("athlete_id"), F.col("id").alias("activity_id"), "id",
        F.col("map.summary_polyline").alias("summary_polyline"))


def drop_nested(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed activities without the nested owner, route and coordinate fields."""
    return _acts(spark, source_dir).drop(*NESTED_ACTIVITY_FIELDS)


def flag_has_gps(spark: SparkSession, source_dir: str) -> DataFrame:
    return _acts(spark, source_dir).select("id", "gear_id", has_gps().alias("has_gps"))


def filter_positive_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _acts(spark, source_dir).where(F.col("distance") > 0)


def flag_long_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _acts(spark, source_dir).withColumns(convert_units()).select(
        "id", "distance_km", is_long_activity().alias("is_long_activity"))


def flag_fast_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _acts(spark, source_dir).withColumns(convert_units()).select(
        "id", "avg_speed_kmh", is_fast_activity().alias("is_fast_activity"))


def clean_athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.athlete_dimension(read_raw(spark, source_dir, "athlete_profiles"))


def clean_gear(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.gear_dimension(read_raw(spark, source_dir, "gear_records"))


def drop_colliding_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The joined table, with `resource_state` of either side removed before the joins."""
    return layers.silver_table(spark, source_dir)


def _join_written(spark: SparkSession, source_dir: str, dim: DataFrame, key: str) -> DataFrame:
    """Enriched activities left-joined with a dimension, which is written first: then an
    athlete or gear with very many activities is joined by several tasks."""
    acts = _acts(spark, source_dir)
    stored = written(dim, f"{lake_dir(spark, source_dir)}/dimensions/{key.removesuffix('_id')}")
    return silver.join_described(silver.enriched_activities(acts), stored, key, silver.enriched_activities(acts, reads="metrics"))


def join_athlete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched activities left-joined with the athlete dimension."""
    joined = _join_written(spark, source_dir, silver.athlete_dimension(read_raw(spark, source_dir, "athlete_profiles")), "athlete_id")
    return joined.select("athlete_id", *[c for c in joined.columns if c != "athlete_id"])


def join_gear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched activities left-joined with the gear dimension (NULL ids spread)."""
    return _join_written(spark, source_dir, silver.gear_dimension(read_raw(spark, source_dir, "gear_records")), "gear_id")


def dedup_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """One landed copy per activity id, after the positive-distance filter."""
    return silver.surviving_activities(_acts(spark, source_dir))


def split_coordinates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    coords = {**split_coordinates("start", "start_latlng"), **split_coordinates("end", "end_latlng")}
    return _acts(spark, source_dir).select("id", *[c.alias(n) for n, c in coords.items()])


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    return _acts(spark, source_dir).select(
        "id", parse_utc_instant("start_date").alias("start_date"),
        parse_wall_clock("start_date_local").alias("start_date_local"))


def calendar_parts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _acts(spark, source_dir).select("id", parse_utc_instant("start_date").alias("start_date")).select(
        "id", *[c.alias(n) for n, c in calendar_parts("start_date").items()])


def convert_units_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _acts(spark, source_dir).select("id", *[c.alias(n) for n, c in convert_units().items()])


def pace(spark: SparkSession, source_dir: str) -> DataFrame:
    return _acts(spark, source_dir).withColumns(convert_units()).select(
        "id", pace_min_per_km().alias("pace_min_per_km"))


def elevation_per_km_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _acts(spark, source_dir).withColumns(convert_units()).select(
        "id", elevation_per_km().alias("elevation_per_km"))


def classify_gear_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze.distinct_gear_ids(_acts(spark, source_dir)).select(
        "gear_id", classify_gear("gear_id").alias("gear_type"))
