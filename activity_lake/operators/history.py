"""Versioned history (type-2 slowly changing dimension) of athlete profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.schemas import ATHLETE_FIELDS

PROFILE_VALUE_COLUMNS = [n for n, _ in ATHLETE_FIELDS if n != "id"]
# The stored history keeps every profile field, so that later fetches can be
# compared with the open version.
STORED_COLUMNS = ["id", *PROFILE_VALUE_COLUMNS, "valid_from", "valid_to", "is_current"]
HISTORY_COLUMNS = [
    "id", "username", "firstname", "lastname", "weight", "city", "country", "premium",
    "updated_at", "valid_from", "valid_to", "is_current",
]


def profile_versions(fetches: DataFrame) -> DataFrame:
    """Collapse repeated fetches into versions with validity intervals.

    Fetches of one id are ordered by landing time (ties by `updated_at` text,
    then every other field, NULL first); a fetch equal to the previous one in
    every field but `landed_at` continues its version, and a return to an
    earlier, non-adjacent value starts a new one. Windows partition by
    athlete id; one athlete's fetches are few.
    """
    order = [F.col("landed_at").asc_nulls_first(), F.col("updated_at").asc_nulls_first(),
             *[F.col(c).asc_nulls_first() for c in PROFILE_VALUE_COLUMNS if c != "updated_at"]]
    w = Window.partitionBy("id").orderBy(*order)
    values = F.struct(*[F.col(c) for c in PROFILE_VALUE_COLUMNS])
    prev = F.lag(values).over(w)
    starts = (
        fetches.withColumn("_seq", F.row_number().over(w))
        .withColumn("_new", prev.isNull() | ~values.eqNullSafe(prev))
        .where("_new")
    )
    nxt = F.lead("landed_at").over(Window.partitionBy("id").orderBy("_seq"))
    return starts.select(
        "id", *PROFILE_VALUE_COLUMNS, F.col("landed_at").alias("valid_from"), nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_history(history: DataFrame, fetches: DataFrame) -> DataFrame:
    """The history with the athletes of `fetches` built anew.

    `fetches` holds every fetch of each athlete in it, earlier ones included, so
    that a fetch which arrives late takes its place between stored versions.
    Athletes without a row in it are not touched.
    """
    kept = history.join(fetches.select("id").distinct(), "id", "left_anti")
    return kept.select(*STORED_COLUMNS).unionByName(profile_versions(fetches).select(*STORED_COLUMNS))


def profile_at(activities: DataFrame, versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each activity (activity_id, athlete_id, start_date) with `columns` and `valid_from` of
    the athlete's profile version on record at its start, NULL where there was none.

    Activities without an athlete are spread over all tasks, for they match nothing.
    """
    spread = F.coalesce(F.col("athlete_id").cast("string"), F.concat(F.lit("\u0000"), F.col("activity_id").cast("string")))
    known = versions.select(F.col("id").cast("string").alias("_athlete"), *columns, "valid_from", "valid_to")
    on_record = (F.col("valid_from") <= F.col("start_date")) & (
        F.col("valid_to").isNull() | (F.col("start_date") < F.col("valid_to")))
    return activities.withColumn("_key", spread).join(known, (F.col("_key") == F.col("_athlete")) & on_record, "left").select(
        *activities.columns, *columns, "valid_from")
