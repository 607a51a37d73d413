"""Bronze, silver and gold jobs: conforming, enrichment, refresh and summaries."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.operators import bronze, gold, silver
from activity_lake.operators.checks import assert_no_violations, key_violations, profile_tables
from activity_lake.schemas import BRONZE_ACTIVITY_COLUMNS, LANDED_GEAR, TABLE_BY_NAME
from activity_lake.session import lake_dir, use_utc
from activity_lake.sources.lake import (
    RAW_TABLES,
    lake_state,
    open_version,
    read_layer_table,
    read_raw,
    read_raw_or_empty,
    replace_table,
    switch_tables,
    write_version,
)

# Load time stamped on bronze gear when the caller gives none: a fixed value
# keeps reruns over the same input identical.
DEFAULT_LOAD_TIME = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def landed(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The landed activities, athlete profiles and gear records."""
    use_utc(spark)
    return (
        read_raw(spark, source_dir, "activity_records"),
        read_raw(spark, source_dir, "athlete_profiles"),
        read_raw_or_empty(spark, source_dir, "gear_records", LANDED_GEAR),
    )


def silver_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched activity table as a lazy plan over the raw tables."""
    acts, athletes, gear = landed(spark, source_dir)
    return silver.build_silver(acts, athletes, gear)


def enriched_activities(spark: SparkSession, source_dir: str, reads: str | None = None) -> DataFrame:
    """Silver rows without the dimension attributes.

    Both dimensions are unique per key, so the left joins never change the row
    set; summaries that use no athlete or gear attribute skip them. `reads`
    names the last tie tier of activity fields the caller uses, so the scan
    reads only those fields (all fields when None).
    """
    use_utc(spark)
    return silver.enriched_activities(read_raw(spark, source_dir, "activity_records"), reads=reads)


def enrich_activity_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metrics, calendar parts and flags of each surviving activity."""
    return enriched_activities(spark, source_dir, "metrics").select(*silver.ENRICHED_METRIC_COLUMNS)


def conform_bronze_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the typed bronze activities table, one row per activity id, and return it.

    The stored table also flags the rows whose start date text did not parse.
    """
    use_utc(spark)
    acts = read_raw(spark, source_dir, "activity_records")
    rows = acts.count()
    buckets = bronze.buckets_for(rows)
    table = bronze.activities_table(acts, buckets, bronze.slots_for(rows))
    return replace_table(spark, lake_dir(spark, source_dir), "bronze.activities", table, dealt=True,
                         athlete_buckets=buckets).select(*BRONZE_ACTIVITY_COLUMNS)


def conform_bronze_athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return bronze.conform_athletes(read_raw(spark, source_dir, "athlete_profiles"))


def conform_bronze_gear(spark: SparkSession, source_dir: str,
                        load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    use_utc(spark)
    return bronze.conform_gear(read_raw(spark, source_dir, "gear_records"), load_time)


def distinct_gear_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze.distinct_gear_ids(read_raw(spark, source_dir, "activity_records"))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of each raw table."""
    return profile_tables({n: read_raw(spark, source_dir, n) for n in RAW_TABLES})


GOLD_BUILDERS = {
    "gold.daily_summary": gold.daily_summary,
    "gold.monthly_summary": gold.monthly_summary,
    "gold.type_summary": gold.type_summary,
    "gold.personal_records": gold.personal_records,
}


def _gold_job(spark: SparkSession, source_dir: str, qualified: str) -> DataFrame:
    # Gold needs no dimension attribute: aggregate the enriched activities,
    # replace the gold table and return what it now holds.
    out = GOLD_BUILDERS[qualified](enriched_activities(spark, source_dir, "metrics"))
    return replace_table(spark, lake_dir(spark, source_dir), qualified, out)


def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_job(spark, source_dir, "gold.daily_summary")


def monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_job(spark, source_dir, "gold.monthly_summary")


def type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_job(spark, source_dir, "gold.type_summary")


def personal_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_job(spark, source_dir, "gold.personal_records")


def built_table_checks(spark: SparkSession, source_dir: str,
                       silver_df: DataFrame | None = None) -> DataFrame:
    """Key checks of the raw tables and of every table the layers build.

    Only keys are counted, and which of two same-instant copies survives never
    changes them, so the activity tables are built comparing the metric tier
    only and their scans skip the long text fields.
    """
    acts, athletes, gear = landed(spark, source_dir)
    silver_df = silver_df if silver_df is not None else silver.build_silver(acts, athletes, gear, reads="metrics")
    parts = [
        key_violations(acts, "activity_records", ["id"]),
        key_violations(athletes, "athlete_profiles", ["id"]),
        key_violations(gear, "gear_records", ["id"]),
        key_violations(bronze.conform_activities(acts, reads="metrics"), "bronze.activities", ["id"]),
        key_violations(bronze.conform_athletes(athletes), "bronze.athlete", ["id"]),
        key_violations(bronze.conform_gear(gear, DEFAULT_LOAD_TIME), "bronze.gears", ["id"]),
        key_violations(silver_df, "silver.activities_enriched", ["activity_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return built_table_checks(spark, source_dir)


def bronze_tables(acts: DataFrame, athletes: DataFrame, gear: DataFrame,
                  buckets: int = bronze.ATHLETE_BUCKETS, slots: int = 1) -> dict[str, DataFrame]:
    """The bronze tables as stored, by name, over landed records."""
    return {
        "bronze.athlete": bronze.conform_athletes(athletes),
        "bronze.activities": bronze.activities_table(acts, buckets, slots),
        "bronze.gears": bronze.conform_gear(gear, DEFAULT_LOAD_TIME),
    }


def landed_through(*records: DataFrame) -> str | None:
    """The latest landing time of all records."""
    latest = reduce(DataFrame.unionByName, [df.agg(F.max("landed_at").alias("t")) for df in records])
    return latest.agg(F.date_format(F.max("t"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).first()[0]


def build_layers(spark: SparkSession, root: str, acts: DataFrame, athletes: DataFrame, gear: DataFrame) -> None:
    """Replace the bronze, silver and gold tables under `root` by those of the landed records.

    All eight are written beside the old ones, which readers keep until every
    table stands and the written keys are found in order. Silver joins the written
    dimensions, and gold is aggregated from the written silver: each layer is
    computed once, and a hot athlete's join is split over several tasks.
    """
    rows = acts.count()
    buckets, slots = bronze.buckets_for(rows), bronze.slots_for(rows)
    new = {name: write_version(df, root, name, dealt=name == "bronze.activities")
           for name, df in bronze_tables(acts, athletes, gear, buckets, slots).items()}
    enriched = silver.silver_by_month(
        acts,
        silver.athlete_attributes(open_version(spark, root, "bronze.athlete", new["bronze.athlete"])),
        silver.gear_attributes(open_version(spark, root, "bronze.gears", new["bronze.gears"])),
        slots)
    new["silver.activities_enriched"] = write_version(enriched, root, "silver.activities_enriched", dealt=True)
    check_written_keys(spark, root, new)
    new |= gold_versions(root, open_version(spark, root, "silver.activities_enriched", new["silver.activities_enriched"]))
    switch_tables(spark, root, new, athlete_buckets=buckets, landed_through=landed_through(acts, athletes, gear))


def check_written_keys(spark: SparkSession, root: str, versions: dict[str, dict]) -> None:
    """Fail if a written version repeats or lacks a key."""
    assert_no_violations(reduce(DataFrame.unionByName, [
        key_violations(open_version(spark, root, name, entry), name, TABLE_BY_NAME[name].key)
        for name, entry in versions.items()]))


def gold_versions(root: str, enriched: DataFrame) -> dict[str, dict]:
    """New versions of the gold tables, from written silver rows."""
    return {name: write_version(build(enriched), root, name) for name, build in GOLD_BUILDERS.items()}


def is_current(spark: SparkSession, source_dir: str) -> bool:
    """Whether the lake was built from all that has landed in `source_dir`."""
    notes = lake_state(spark, lake_dir(spark, source_dir))["notes"]
    return "landed_through" in notes and notes["landed_through"] == landed_through(*landed(spark, source_dir))


def refresh_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all eight lake tables from the landed records.

    Returns the row counts of silver and the four gold tables.
    """
    root = lake_dir(spark, source_dir)
    build_layers(spark, root, *landed(spark, source_dir))
    counts = [
        read_layer_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in ["silver.activities_enriched", *GOLD_BUILDERS]
    ]
    return reduce(DataFrame.unionByName, counts)
