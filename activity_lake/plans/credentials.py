"""Token store and athlete profile history jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from activity_lake.operators import history, tokens
from activity_lake.session import lake_dir, use_utc
from activity_lake.sources.lake import lake_state, read_layer_table, read_raw, switch_tables, write_version

# Default time of token jobs when the caller gives none: just after the
# newest landed data, so reruns over the same input agree.
DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _store_and_updates(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_raw(spark, source_dir, "token_store"), read_raw(spark, source_dir, "token_updates")


def upsert_tokens(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge refresh results into the store and write the merged store as a new version."""
    store, updates = _store_and_updates(spark, source_dir)
    merged = tokens.upsert_tokens(store, updates, as_of)
    path = f"{lake_dir(spark, source_dir)}/config/token_store/as_of={as_of:%Y%m%dT%H%M%S}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_token_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each day's refresh results into the newest stored version of the token store.

    The merged store and the record of merged days (what each added and changed) are
    switched to together; the next run starts from them and takes only days that the
    record lacks. One row per merged day: what it inserted and updated, and how many
    athletes the store held after it.
    """
    store, updates = _store_and_updates(spark, source_dir)
    root = f"{lake_dir(spark, source_dir)}/config"
    record = None
    if "config.merged_store" in lake_state(spark, root)["tables"]:
        store, record = (read_layer_table(spark, root, f"config.{name}") for name in ("merged_store", "merged_days"))
        updates = updates.withColumn("batch_day", F.to_date("issued_at")).join(
            record.select("batch_day"), "batch_day", "left_anti").drop("batch_day")
    else:
        store = store.withColumn("merged_day", F.lit(None).cast("date"))
    changes = tokens.batch_changes(store, updates)
    days = updates.select(F.to_date("issued_at").alias("batch_day")).distinct().join(
        changes.groupBy("batch_day").agg(F.count_if(~F.col("known")).alias("inserted"),
                                         F.count_if(F.col("known") & F.col("changed")).alias("updated")), "batch_day", "left")
    so_far = F.sum("inserted").over(Window.orderBy("batch_day"))  # one row per day
    days = days.na.fill(0).select("batch_day", "inserted", "updated", (so_far + store.count()).alias("athletes"))
    last = changes.groupBy("athlete_id").agg(F.max(F.struct("batch_day", *tokens.CREDENTIALS)).alias("c")).select(
        "athlete_id", "c.*")
    merged = store.join(last.select("athlete_id", F.struct(*last.columns[1:]).alias("c")), "athlete_id", "full_outer")
    hit = F.col("c").isNotNull()
    merged = merged.select(
        "athlete_id", *[F.when(hit, F.col(f"c.{k}")).otherwise(F.col(k)).alias(k) for k in tokens.CREDENTIALS],
        "updated_at", F.coalesce("c.batch_day", "merged_day").alias("merged_day"))
    switch_tables(spark, root, {
        "config.merged_store": write_version(merged, root, "config.merged_store"),
        "config.merged_days": write_version(days if record is None else record.unionByName(days), root, "config.merged_days")})
    return read_layer_table(spark, root, "config.merged_days")


def update_tokens(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    store, updates = _store_and_updates(spark, source_dir)
    return tokens.update_tokens(store, updates, as_of)


def tokens_due_for_refresh(spark: SparkSession, source_dir: str,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """Tokens to refresh as of `as_of`; by default as of the store's latest update."""
    store, _ = _store_and_updates(spark, source_dir)
    if as_of is None:
        as_of = store.agg(F.max("updated_at")).first()[0] or DEFAULT_AS_OF
    return tokens.tokens_due_for_refresh(store, as_of)


def lookup_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    store, _ = _store_and_updates(spark, source_dir)
    return tokens.lookup_tokens(read_raw(spark, source_dir, "activity_pages"), store)


def athlete_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile versions with validity intervals, kept as a stored history.

    Merged fetches are recorded beside the history. A run takes the fetches
    not yet recorded, whenever they were landed, and builds their athletes
    anew from all recorded fetches. The result is written as the next
    version, never over the table being read.
    """
    use_utc(spark)
    fetches = read_raw(spark, source_dir, "athlete_profiles").select("id", *history.PROFILE_VALUE_COLUMNS, "landed_at").distinct()
    base = f"{lake_dir(spark, source_dir)}/bronze/athlete_history"
    recorded = f"{base}_fetches"
    try:
        stored = spark.read.parquet(base)
        latest = stored.agg(F.max("version")).first()[0]
        # A stopped run may have recorded fetches without writing their history.
        merged_before = spark.read.parquet(recorded).where(F.col("version") <= latest).drop("version")
    except AnalysisException:
        latest = None
    version = (latest or 0) + 1
    new = fetches if latest is None else fetches.subtract(merged_before.select(*fetches.columns))
    new.write.mode("overwrite").parquet(f"{recorded}/version={version}")
    new = spark.read.parquet(f"{recorded}/version={version}")
    if latest is None:
        merged = history.profile_versions(new)
    else:
        touched = merged_before.select(*new.columns).join(new.select("id").distinct(), "id", "left_semi").unionByName(new)
        merged = history.merge_history(stored.where(F.col("version") == latest).drop("version"), touched)
    path = f"{base}/version={version}"
    merged.select(*history.STORED_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*history.HISTORY_COLUMNS)
