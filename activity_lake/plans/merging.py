"""Bringing the stored layers up to date with what has landed since, without a rebuild."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.operators import bronze, silver
from activity_lake.operators.checks import assert_no_violations, key_violations
from activity_lake.plans.layers import DEFAULT_LOAD_TIME, build_layers, gold_versions, landed, landed_through
from activity_lake.schemas import SILVER_ATHLETE_COLUMNS, SILVER_COLUMNS, SILVER_GEAR_COLUMNS
from activity_lake.session import lake_dir
from activity_lake.sources.lake import (
    find_rows,
    keys_to_find,
    lake_state,
    open_version,
    read_layer_table,
    replace_partitions,
    switch_tables,
    write_version,
    written,
)

DEFAULT_MERGED_BEFORE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
CHANGE_SCHEMA = ("activity_id bigint, change string, year int, month int, distance_km double, "
                 "old_year int, old_month int, old_distance_km double")
# The columns of silver that come from the activity itself.
ACTIVITY_COLUMNS = [c for c in SILVER_COLUMNS if c not in (*SILVER_ATHLETE_COLUMNS, *SILVER_GEAR_COLUMNS)]


def _merged_dimension(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """The stored records with newly landed ones in place of those of the same id."""
    return stored.join(latest.select("id"), "id", "left_anti").select(*latest.columns).unionByName(latest)


def _compared(stored: DataFrame, fresh: DataFrame, attributes: DataFrame) -> DataFrame:
    """Silver rows as they are now, with `change` and what was stored (`change` is NULL if they are the same).

    `attributes` names the activities. Their own columns come from `fresh`, else from the
    `stored` rows, which therefore move once.
    """
    before = stored.select("activity_id", F.struct(*SILVER_COLUMNS).alias("old"))
    landed = fresh.select("activity_id", F.struct(*ACTIVITY_COLUMNS).alias("landed"))
    both = attributes.join(before, "activity_id", "left").join(landed, "activity_id", "left")
    values = [F.when(F.col("landed").isNotNull(), F.col("landed")[c]).otherwise(F.col("old")[c]).alias(c)
              if c in ACTIVITY_COLUMNS else F.col(c) for c in SILVER_COLUMNS]
    both = both.select(F.struct(*values).alias("new"), "old")
    change = F.when(F.col("old").isNull(), "inserted").when(~F.col("new").eqNullSafe(F.col("old")), "updated")
    return both.select("new.*", change.alias("change"), *[F.col("old")[c].alias(f"old_{c}") for c in ("year", "month", "distance_km")])


def merge_landings(spark: SparkSession, root: str, acts: DataFrame, athletes: DataFrame, gear: DataFrame) -> DataFrame:
    """Merge the records that landed after the last merge into all layers under `root`.

    A newly landed copy is newer than any stored one, so only new records are
    read. They change the activities they name and, through a new profile or gear
    record, others of that athlete or gear. Months and athlete buckets without a
    changed row keep their files. All tables are switched together at the end, so a
    stopped run leaves the old ones and can be repeated. Returns the changed silver rows.
    """
    notes = lake_state(spark, root)["notes"]
    merged = F.lit(notes["landed_through"]).cast("timestamp")
    since = merged.isNull() | (F.col("landed_at") > merged)
    acts, athletes, gear = acts.where(since), athletes.where(since), gear.where(since)
    through = landed_through(acts, athletes, gear)
    if through is None:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    stored = {name: read_layer_table(spark, root, name)
              for name in ("bronze.athlete", "bronze.gears", "bronze.activities", "silver.activities_enriched")}
    step = f"{root}/merging"

    new, dimensions = {}, {}
    for name, latest in {"bronze.athlete": bronze.conform_athletes(athletes),
                         "bronze.gears": bronze.conform_gear(gear, DEFAULT_LOAD_TIME)}.items():
        latest = written(latest, f"{step}/{name}")
        if not latest.isEmpty():
            new[name] = write_version(_merged_dimension(stored[name], latest), root, name)
        dimensions[name] = latest, open_version(spark, root, name, new[name]) if name in new else stored[name]

    landed_acts = written(bronze.activities_table(acts, notes["athlete_buckets"]), f"{step}/activities")
    assert_no_violations(key_violations(landed_acts, "bronze.activities", ["id"]))
    places = stored["bronze.activities"].select("id", "athlete_bucket")
    keys, in_place = keys_to_find(places, ["id"], [landed_acts.select("id")])
    places = find_rows(places, keys).unionByName(landed_acts.select("id", "athlete_bucket"))
    new["bronze.activities"] = replace_partitions(spark, root, "bronze.activities", landed_acts, places, keys, in_place)

    old = stored["silver.activities_enriched"]
    fresh = written(silver.enriched_activities(acts).select(*ACTIVITY_COLUMNS), f"{step}/enriched")
    (profiles, all_athletes), (items, all_gear) = dimensions["bronze.athlete"], dimensions["bronze.gears"]
    named = ["activity_id", "athlete_id", "gear_id"]
    keys, in_place = keys_to_find(old, ["activity_id"], [
        fresh.select("activity_id"), profiles.select(F.col("id").alias("athlete_id")), items.select(F.col("id").alias("gear_id"))])
    others = find_rows(old.select(*named), keys).join(fresh.select("activity_id"), "activity_id", "left_anti")
    attributes = silver.dimension_attributes(fresh.select(*named).unionByName(others), silver.athlete_attributes(all_athletes),
                                             silver.gear_attributes(all_gear))
    compared = written(_compared(find_rows(old, keys), fresh, attributes), f"{step}/compared")
    changed = compared.where("change IS NOT NULL")
    places = changed.select("year", "month").union(changed.where("change = 'updated'").select("old_year", "old_month"))
    new["silver.activities_enriched"] = replace_partitions(
        spark, root, "silver.activities_enriched", compared, places, keys, in_place)
    new |= gold_versions(root, open_version(spark, root, "silver.activities_enriched", new["silver.activities_enriched"]))
    switch_tables(spark, root, new, landed_through=through)
    return changed.select("activity_id", "change", "year", "month", "distance_km", "old_year", "old_month", "old_distance_km")


def merge_new_landings(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_MERGED_BEFORE) -> DataFrame:
    """Build all layers as of `as_of`, then merge what landed later; returns the changed silver rows.

    They stand beside those of the full refresh, under `merged`.
    """
    records, root = landed(spark, source_dir), f"{lake_dir(spark, source_dir)}/merged"
    build_layers(spark, root, *(df.where(F.col("landed_at") <= F.lit(as_of)) for df in records))
    return merge_landings(spark, root, *records)
