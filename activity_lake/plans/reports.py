"""Analytics and data-quality jobs over the raw tables of one source folder.

Each job names the last tie tier of activity fields it reads (metrics,
places or routes), so its scan of the landed activities skips the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.operators import analytics as A
from activity_lake.operators import changes, energy, gold, history, quality, sessions, silver
from activity_lake.operators.bronze import latest_gear
from activity_lake.operators.silver import athlete_dimension, gear_dimension
from activity_lake.plans.layers import enriched_activities, landed
from activity_lake.session import lake_dir
from activity_lake.sources.lake import read_raw, written

# Monthly figures published by then are compared with today's by default.
RESTATED_SINCE = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def top_longest_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_longest_activities(enriched_activities(spark, source_dir, "metrics"))


def monthly_distance_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_distance_leaderboard(enriched_activities(spark, source_dir, "metrics"))


def best_pace_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.best_pace_progression(enriched_activities(spark, source_dir, "metrics"))


def start_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.start_hour_profile(enriched_activities(spark, source_dir, "places"))


def location_grid_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.location_grid_counts(enriched_activities(spark, source_dir, "places"))


def frequent_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.frequent_routes(enriched_activities(spark, source_dir, "routes"))


def commute_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.commute_summary(enriched_activities(spark, source_dir, "places"))


def athlete_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    acts, athletes, _ = landed(spark, source_dir)
    return A.athlete_tenure(enriched_activities(spark, source_dir, "metrics"), athlete_dimension(athletes))


def anomalous_speed_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    root = f"{lake_dir(spark, source_dir)}/speeds"
    speeds = written(A.speeds(enriched_activities(spark, source_dir, "metrics")), f"{root}/activities")
    return A.anomalous_speed_activities(speeds, written(A.usual_speeds(speeds), f"{root}/usual"))


def athlete_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.daily_summary(enriched_activities(spark, source_dir, "metrics"), ["athlete_id"])


def athlete_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.monthly_summary(enriched_activities(spark, source_dir, "metrics"), ["athlete_id"])


def athlete_sport_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.type_summary(enriched_activities(spark, source_dir, "metrics"), ["athlete_id"])


def athlete_personal_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.personal_records_with_activities(enriched_activities(spark, source_dir, "metrics"), ["athlete_id"])


def weekly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.weekly_summary(enriched_activities(spark, source_dir, "metrics"))


def year_over_year_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.year_over_year_distance(athlete_monthly_summary(spark, source_dir))


def gear_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, gear = landed(spark, source_dir)
    return A.gear_usage(enriched_activities(spark, source_dir, "metrics"), gear_dimension(gear))


def shoe_mileage_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, gear = landed(spark, source_dir)
    return A.shoe_mileage_alerts(enriched_activities(spark, source_dir, "metrics"), latest_gear(gear))


def rolling_training_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.rolling_training_load(enriched_activities(spark, source_dir, "metrics"))


def activity_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.activity_streaks(enriched_activities(spark, source_dir, "metrics"))


def approx_distinct_athletes_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_distinct_athletes_per_day(enriched_activities(spark, source_dir, "metrics"))


def approx_pace_quantiles_by_sport(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_pace_quantiles_by_sport(enriched_activities(spark, source_dir, "metrics"))


def moving_time_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.moving_time_model(enriched_activities(spark, source_dir, "metrics"))


def sport_type_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sport_type_variants(read_raw(spark, source_dir, "activity_records"))


def known_ids(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    """The distinct ids of landed athletes and gear, each written and read back."""
    _, athletes, gear = landed(spark, source_dir)
    return [written(df.select("id").distinct(), f"{lake_dir(spark, source_dir)}/known_ids/{name}")
            for name, df in (("athlete", athletes), ("gear", gear))]


def validate_activity_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures per quality rule; rows that cannot be enriched are written, with
    the rules they fail, to the lake's quarantine."""
    flagged = quality.flag_rules(read_raw(spark, source_dir, "activity_records"), *known_ids(spark, source_dir))
    quality.quarantine(flagged).write.mode("overwrite").parquet(
        f"{lake_dir(spark, source_dir)}/quarantine/activity_records")
    return quality.rule_failures(flagged)


def quarantined_activity_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows that fail the start-date or distance rule, with the rules they fail."""
    acts = read_raw(spark, source_dir, "activity_records")
    return quality.quarantine(quality.flag_rules(acts, *known_ids(spark, source_dir)))


def duplicate_activity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_activity_report(read_raw(spark, source_dir, "activity_records"))


def orphan_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_activities(enriched_activities(spark, source_dir, "metrics"), *known_ids(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_arrivals(read_raw(spark, source_dir, "activity_records"))


def workout_sessions(spark: SparkSession, source_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Overlapping or back-to-back recordings joined into sessions."""
    return sessions.workout_sessions(enriched_activities(spark, source_dir, "metrics"), gap_seconds)


def calories_burned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy burned per athlete and day, by the weight of the latest profile."""
    _, athletes, _ = landed(spark, source_dir)
    return energy.calories_burned(enriched_activities(spark, source_dir, "metrics"), athlete_dimension(athletes))


def monthly_restatements(spark: SparkSession, source_dir: str, as_of: dt.datetime = RESTATED_SINCE) -> DataFrame:
    """How monthly figures built from what had landed by `as_of` differ from today's."""
    acts, _, _ = landed(spark, source_dir)
    build = lambda rows: silver.enriched_activities(rows, reads="metrics")
    return changes.monthly_restatements(build(acts.where(F.col("landed_at") <= F.lit(as_of))), build(acts))


def group_activity_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    from activity_lake.operators import graph

    return graph.group_activities(enriched_activities(spark, source_dir, "places"))


def start_location_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    from activity_lake.operators import graph

    return graph.start_location_clusters(enriched_activities(spark, source_dir, "places"))


def sport_type_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sport types predicted for enriched activities that have none."""
    from activity_lake.operators import models

    features = models.classifier_features(enriched_activities(spark, source_dir, "metrics"))
    return models.label_missing_sport_types(written(features, f"{lake_dir(spark, source_dir)}/sport_features"))


def profile_at_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each activity with the weight, place and membership its athlete had on record at the start."""
    acts = enriched_activities(spark, source_dir, "metrics").select("activity_id", "athlete_id", "start_date")
    fetches = read_raw(spark, source_dir, "athlete_profiles").select("id", *history.PROFILE_VALUE_COLUMNS, "landed_at")
    versions = written(history.profile_versions(fetches.distinct()), f"{lake_dir(spark, source_dir)}/profile_versions")
    return history.profile_at(acts, versions, ["weight", "city", "country", "premium"])
