"""Streaming jobs: per-athlete daily totals, token merging, landing monitor, page landing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.functions import is_utc_instant_text
from activity_lake.operators import gold, silver, tokens
from activity_lake.operators import pages as P
from activity_lake.schemas import LANDED_ACTIVITY, PAGE, TOKEN_UPDATE, activity_tie_fields
from activity_lake.sources import fetch


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving under `path`, oldest first, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(path))


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
         available_now: bool = True):
    """Start a foreachBatch query; with `available_now`, process what is there and stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    # A replayed batch replaces its own folder, so its rows are written once.
    df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


# --- per-athlete daily totals, re-landed copies counted once --------------------

def athlete_daily_totals_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                                available_now: bool = True, files_per_batch: int = 1):
    """Keep each micro-batch's surviving copy per activity id, with the metric fields only."""
    fields = dict.fromkeys(["id", "source_file", "landed_at", *[f.name for f in activity_tie_fields("metrics")]])

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(silver.surviving_activities(batch, "metrics"), out, batch_id)

    return _run(read_stream(spark, source, LANDED_ACTIVITY, files_per_batch).select(*fields), checkpoint, handle, available_now)


def athlete_daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals per athlete and day.

    Picking the surviving copy is associative, so the survivors of the batches'
    survivors are those of all landed copies: a replaced copy no longer counts,
    on whatever day it lay, and late rows count on theirs.
    """
    survivors = spark.read.schema(LANDED_ACTIVITY).parquet(out)
    return gold.daily_summary(silver.enriched_activities(survivors, reads="metrics"), ["athlete_id"]).select(
        "athlete_id", "day", "num_activities", "total_distance_km", "total_time_min")


# --- token refresh results merged into the store -------------------------------

def token_updates_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int = 1):
    """Keep each micro-batch's best refresh result per athlete."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(tokens.latest_changes(batch), out, batch_id)

    return _run(read_stream(spark, source, TOKEN_UPDATE, files_per_batch), checkpoint, handle, available_now)


def merged_token_store(spark: SparkSession, store: DataFrame, out: str) -> DataFrame:
    """The store with, per athlete, the applied change of greatest issue time.

    Picking the best change is associative, so the best of the batches' bests
    is what applying the changes one by one in issue order gives.
    """
    changes = tokens.latest_changes(spark.read.parquet(out).drop("batch_id"))
    return tokens.merge_changes(store, changes, "full_outer", F.col("issued_at"))


# --- landing monitor -------------------------------------------------------------

def landing_monitor_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           available_now: bool = True, files_per_batch: int = 1):
    """Per micro-batch and landing hour: rows and unusable rows of each activity id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        unusable = (F.coalesce(~(F.col("distance") > 0), F.lit(True))
                    | ~is_utc_instant_text("start_date"))
        part = batch.groupBy(F.date_trunc("hour", "landed_at").alias("window_start"), "id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(unusable).alias("unusable"),
        )
        _write_batch(part, out, batch_id)

    return _run(read_stream(spark, source, LANDED_ACTIVITY, files_per_batch), checkpoint, handle, available_now)


def landing_monitor(spark: SparkSession, out: str) -> DataFrame:
    per_id = spark.read.parquet(out).groupBy("window_start", "id").agg(
        F.sum("rows").alias("rows"), F.sum("unusable").alias("unusable"))
    return per_id.groupBy("window_start").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("activities"),
        F.sum("unusable").alias("unusable"))


# --- page landing ------------------------------------------------------------------

LOG_BUCKETS = 64
# Judged requests as stored. Declared, since a batch of empty files stores none to infer it from.
REQUEST_LOG = ("athlete_id bigint, page bigint, requested_at timestamp, status int, kind string, "
               "batch_id int, athlete_bucket int")


def page_landing_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        available_now: bool = True, buckets: int = LOG_BUCKETS, files_per_batch: int = 1):
    """Record request answers as they arrive and land the runs they complete.

    A run lands once it ends without failure, replacing its athlete's pages; a
    failed or unfinished run lands nothing. Answers are stored by batch. Runs
    are judged from a log without page bodies, bucketed by athlete, of which a
    batch reads the athletes it holds; bodies are read only for runs that the
    batch completed or changed, from the batch on in which the first of them began.
    """
    log_dir, bodies_dir, landing = f"{out}/requests", f"{out}/answers", f"{out}/landing"
    bucket = F.pmod(F.xxhash64("athlete_id"), F.lit(buckets)).cast("int")
    run = ["athlete_id", "run_started_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, bodies_dir, batch_id)
        (P.judged_requests(batch).withColumn("athlete_bucket", bucket).repartition("athlete_bucket")
         .write.mode("overwrite").partitionBy("athlete_bucket").parquet(f"{log_dir}/batch_id={batch_id}"))
        touched = batch.select("athlete_id").distinct().withColumn("athlete_bucket", bucket)
        log = (spark.read.schema(REQUEST_LOG).parquet(log_dir).join(touched, ["athlete_bucket", "athlete_id"], "left_semi")
               .drop("athlete_bucket"))
        requests = P.number_runs(log)
        earlier = P.latest_complete_runs(P.number_runs(log.where(F.col("batch_id") < batch_id)))
        unchanged = earlier.join(requests.where(F.col("batch_id") == batch_id), run, "left_anti")
        runs = P.latest_complete_runs(requests).join(unchanged, [*run, "end"], "left_anti")
        first = requests.join(runs, run).agg(F.min("batch_id")).first()[0]
        if first is not None:
            bodies = spark.read.parquet(bodies_dir).where(F.col("batch_id") >= first)
            fetch.land_pages(P.run_pages(requests, bodies, runs).drop("run"), landing)

    return _run(read_stream(spark, source, PAGE, files_per_batch), checkpoint, handle, available_now)


def landed_pages(spark: SparkSession, out: str) -> DataFrame:
    return fetch.read_landed_pages(spark, f"{out}/landing")
