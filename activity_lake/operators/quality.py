"""Data-quality reports over the landed activity records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_lake.functions import is_utc_instant_text, parse_utc_instant
from activity_lake.operators.silver import left_join_dimension
from activity_lake.schemas import ACTIVITY, ACTIVITY_FIELDS

# The quality rules of landed activities, in report order.
RULES = [
    "invalid_start_date", "non_positive_distance", "unknown_athlete", "empty_gear_id",
    "unknown_gear", "bad_coordinates",
]
# Rows failing these cannot be enriched; they go to quarantine.
QUARANTINE_RULES = ["invalid_start_date", "non_positive_distance"]


def _known(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(F.col(key).alias(f"_{flag}_key")).withColumn(flag, F.lit(True))


def flag_rules(landed: DataFrame, athletes: DataFrame, gear: DataFrame) -> DataFrame:
    """Landed rows with one boolean column per rule (true = fails).

    Existence of profiles and gear comes from left joins against `athletes` and
    `gear`, which must be unique by id: read them from written tables, so that
    a hot athlete's rows can be split over tasks. NULL gear ids, a large share of rows, are spread over all reducers
    for the join and cannot match.
    """
    a_id = F.col("athlete.id")
    g = F.col("gear_id")
    with_keys = landed.withColumns({"_athlete_id": a_id})
    known_a = _known(athletes, "id", "_has_profile")
    known_g = _known(gear, "id", "_has_gear")
    j = with_keys.join(known_a, with_keys["_athlete_id"] == known_a["__has_profile_key"], "left")
    j = left_join_dimension(j, known_g.withColumnRenamed("__has_gear_key", "gear_id"), "gear_id", "id")
    n_start = F.size("start_latlng")
    return j.withColumns({
        "invalid_start_date": ~is_utc_instant_text("start_date"),
        "non_positive_distance": F.coalesce(~(F.col("distance") > 0), F.lit(True)),
        "unknown_athlete": F.col("athlete").isNull() | a_id.isNull() | F.col("_has_profile").isNull(),
        "empty_gear_id": F.coalesce(g == "", F.lit(False)),
        "unknown_gear": F.coalesce((g != "") & F.col("_has_gear").isNull(), F.lit(False)),
        "bad_coordinates": F.coalesce(~n_start.isin(0, 2), F.lit(False))
        & F.col("start_latlng").isNotNull(),
    }).drop("_athlete_id", "__has_profile_key", "_has_profile", "_has_gear")


def rule_failures(flagged: DataFrame) -> DataFrame:
    """One row per rule with the number of rows failing it (zero included)."""
    counts = flagged.agg(*[F.count_if(F.col(r)).alias(r) for r in RULES])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("failing")) for r in RULES
    ])).alias("r")).select("r.rule", "r.failing")


def quarantine(flagged: DataFrame) -> DataFrame:
    """Rows that cannot be used, with the names of the rules they fail."""
    failed = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in QUARANTINE_RULES]),
                      lambda x: x.isNotNull())
    cols = [n for n, _ in ACTIVITY_FIELDS] + ["source_file", "landed_at"]
    return flagged.withColumn("failed_rules", failed).where(F.size("failed_rules") > 0).select(
        *cols, "failed_rules"
    )


def content_digest() -> Column:
    """SHA-256 of all content fields of a landed activity, equal for equal content
    (NULLs are equal, and so are 0.0 and -0.0)."""
    zero = F.lit(0.0)
    plain = {T.DoubleType(): lambda c: c + zero, T.ArrayType(T.DoubleType()): lambda c: F.transform(c, lambda x: x + zero)}
    fields = [plain.get(f.dataType, lambda c: c)(F.col(f.name)).alias(f.name) for f in ACTIVITY.fields]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def duplicate_activity_report(landed: DataFrame) -> DataFrame:
    """Ids landed more than once, with how many distinct versions their copies hold.

    Content is digested where it is read, so no wide row is shuffled.
    """
    return (
        landed.select("id", "landed_at", "distance", content_digest().alias("version"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"),
             F.countDistinct("version").alias("distinct_versions"),
             F.count_if(F.col("distance") > 0).alias("valid_copies"),
             F.min("landed_at").alias("first_landed_at"),
             F.max("landed_at").alias("last_landed_at"))
        .where(F.col("copies") > 1)
    )


def orphan_activities(silver: DataFrame, athletes: DataFrame, gear: DataFrame) -> DataFrame:
    """Enriched activities whose athlete or (non-empty) gear id has no landed
    record; `athletes` and `gear` as in `flag_rules`."""
    known_a = _known(athletes, "id", "_has_profile")
    known_g = _known(gear, "id", "_has_gear")
    s = silver.select("activity_id", "athlete_id", "gear_id")
    j = s.join(known_a, s["athlete_id"] == known_a["__has_profile_key"], "left")
    j = left_join_dimension(j, known_g.withColumnRenamed("__has_gear_key", "gear_id"), "gear_id")
    out = j.select(
        "activity_id", "athlete_id", "gear_id",
        (F.col("athlete_id").isNull() | F.col("_has_profile").isNull()).alias("missing_athlete"),
        F.coalesce((F.col("gear_id") != "") & F.col("_has_gear").isNull(), F.lit(False)).alias("missing_gear"),
    )
    return out.where(F.col("missing_athlete") | F.col("missing_gear"))


def late_arrivals(landed: DataFrame, late_days: int = 30) -> DataFrame:
    """Per athlete, activities first landed more than `late_days` after their start."""
    start = parse_utc_instant("start_date")
    per_id = landed.groupBy("id").agg(
        F.min("landed_at").alias("first_landed"),
        # The valid-start copy landed last; same-instant copies ordered by source
        # file, distance, owner and start (a NULL member ranks lowest).
        F.max_by(F.struct(start.alias("start"), F.col("athlete.id").alias("athlete_id")),
                 F.when(start.isNotNull(), F.struct("landed_at", "source_file", "distance",
                                                    F.col("athlete.id"), start))).alias("_v"),
    ).where(F.col("_v.start").isNotNull())
    delay = F.unix_micros("first_landed") - F.unix_micros("_v.start")
    day_us = 86400 * 1000000
    late = per_id.where(delay > F.lit(late_days * day_us)).select(
        F.col("_v.athlete_id").alias("athlete_id"), F.floor(delay / F.lit(day_us)).cast("long").alias("d")
    )
    return late.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("late_activities"), F.max("d").alias("max_delay_days")
    )


def normalized_sport_type() -> Column:
    return F.lower(F.regexp_replace("sport_type", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def sport_type_variants(landed: DataFrame) -> DataFrame:
    """Raw sport type spellings that collapse to one value once trimmed and lower-cased."""
    counts = (
        landed.where(F.col("sport_type").isNotNull())
        .groupBy(normalized_sport_type().alias("normalized"), F.col("sport_type").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    spellings = counts.groupBy("normalized").agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(spellings.where("_n > 1"), "normalized").select(
        "normalized", "raw_value", "rows"
    )
