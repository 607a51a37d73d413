"""Credential store maintenance: lookups, merges and expiry checks.

The store is small per athlete but keyed like the activity data, so merges
are joins on `athlete_id`, never driver-side loops. A merge returns a new
version of the store to be written elsewhere: overwriting a table while
reading it would destroy it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.operators.dedup import latest_per_key

CREDENTIALS = ["access_token", "refresh_token", "expires_at"]
STORE_COLUMNS = ["athlete_id", *CREDENTIALS, "updated_at"]
# Tokens expiring within this many seconds are refreshed ahead of time.
REFRESH_MARGIN_S = 300


def latest_changes(updates: DataFrame) -> DataFrame:
    """One refresh result per athlete: the latest issued, ties to the greatest
    access token, then refresh token, then expiry (NULL lowest)."""
    return latest_per_key(
        updates, ["athlete_id"],
        [F.col("issued_at").desc_nulls_last(), F.col("access_token").desc_nulls_last(),
         F.col("refresh_token").desc_nulls_last(), F.col("expires_at").desc_nulls_last()],
    )


def merge_changes(store: DataFrame, changes: DataFrame, how: str, stamp) -> DataFrame:
    """Apply one change row per athlete to the store; `stamp` (a Column over both)
    becomes `updated_at` of changed rows."""
    c = changes.select(
        F.col("athlete_id").alias("_c_id"), *[F.col(k).alias(f"_c_{k}") for k in CREDENTIALS],
        F.lit(True).alias("_matched"), "issued_at",
    )
    j = store.join(c, store["athlete_id"] == c["_c_id"], how)
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    # A change replaces every credential, a NULL in the change included.
    return j.select(
        F.coalesce(F.col("athlete_id"), F.col("_c_id")).alias("athlete_id"),
        *[F.when(hit, F.col(f"_c_{k}")).otherwise(F.col(k)).alias(k) for k in CREDENTIALS],
        F.when(hit, stamp).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def upsert_tokens(store: DataFrame, updates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Insert new athletes, stamped `as_of`, and overwrite the credentials of known
    ones, which keep their `updated_at`: a repeated merge changes nothing."""
    new = F.col("athlete_id").isNull()
    stamp = F.when(new, F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at"))
    return merge_changes(store, latest_changes(updates), "full_outer", stamp)


def update_tokens(store: DataFrame, updates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Overwrite credentials of athletes already in the store; ignore the others."""
    return merge_changes(store, latest_changes(updates), "left", F.lit(as_of).cast("timestamp"))


def lookup_tokens(keys: DataFrame, store: DataFrame) -> DataFrame:
    """Stored credentials of each key athlete, with `found` false for unknown ones."""
    k = keys.select("athlete_id").where(F.col("athlete_id").isNotNull()).distinct()
    s = store.select("athlete_id", *CREDENTIALS).withColumn("found", F.lit(True))
    return k.join(s, "athlete_id", "left").select(
        "athlete_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"), *CREDENTIALS
    )


def tokens_due_for_refresh(store: DataFrame, as_of: dt.datetime,
                           margin_s: int = REFRESH_MARGIN_S) -> DataFrame:
    """Stored tokens expired or expiring within `margin_s` seconds of `as_of`."""
    t = F.unix_seconds(F.lit(as_of).cast("timestamp"))
    return store.where(F.col("expires_at") <= t + F.lit(margin_s)).select(
        "athlete_id", "expires_at", (F.col("expires_at") - t).alias("seconds_left")
    )


def batch_changes(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Each athlete's change per UTC day, with the credentials held before it.

    `store` holds `merged_day`, the day of an athlete's last merged change: changes
    up to that day are already in it, or older than what is, and are left out.
    Columns: batch_day, athlete_id, the credentials, `known` and `changed`.
    """
    day = F.to_date("issued_at").alias("batch_day")
    latest = latest_per_key(updates.select("*", day), ["athlete_id", "batch_day"], [
        F.col(c).desc_nulls_last() for c in ("issued_at", *CREDENTIALS)])
    held = F.struct(*CREDENTIALS)
    before = store.select("athlete_id", held.alias("stored"), "merged_day")
    rows = latest.select("athlete_id", "batch_day", held.alias("now")).join(before, "athlete_id", "left").where(
        "merged_day IS NULL OR batch_day > merged_day")
    last = F.lag("now").over(Window.partitionBy("athlete_id").orderBy("batch_day"))
    rows = rows.withColumn("before", F.coalesce(last, "stored"))
    return rows.select("batch_day", "athlete_id", "now.*", F.col("before").isNotNull().alias("known"),
                       (~F.col("now").eqNullSafe(F.col("before"))).alias("changed"))
