"""Reports on small made-up inputs whose results were worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from activity_lake.operators import analytics as A
from activity_lake.operators import models, quality
from activity_lake.schemas import LANDED_ACTIVITY
from tests.fixtures import T0, activity, edge_activities, edge_athletes, edge_gear

JAN = [None, *(dt.date(2025, 1, d) for d in range(1, 32))]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_longest_activities_rank_ties_by_id(spark):
    km = [(1, 5.0), (2, 9.0), (3, 9.0), (4, 1.0), (5, 7.0), (6, 6.0), (7, 2.0)]
    data = [(10, i, d, JAN[i], "Run") for i, d in km] + [(11, 8, 3.0, None, None), (None, 9, 99.0, JAN[1], "Run")]
    silver = spark.createDataFrame(data, "athlete_id long, activity_id long, distance_km double, day date, sport_type string")
    got = [(r.athlete_id, r["rank"], r.activity_id) for r in A.top_longest_activities(silver).collect()]
    assert sorted(got) == [(10, 1, 2), (10, 2, 3), (10, 3, 5), (10, 4, 6), (10, 5, 1), (11, 1, 8)]


def test_best_pace_lists_strict_improvements_only(spark):
    paces = [(1, 1, 6.0, 5.0), (2, 2, 5.5, 5.0), (3, 3, 5.5, 8.0), (4, 4, 5.0, 4.9), (5, 5, 5.2, 5.0), (6, 5, 5.3, 5.0), (7, 6, 0.0, 5.0)]
    data = [(10, i, dt.datetime(2025, 1, d), JAN[d], "Run", km, p) for i, d, p, km in paces] + [(10, 8, dt.datetime(2025, 1, 9), JAN[9], "run", 9.0, 1.0)]
    silver = spark.createDataFrame(data, "athlete_id long, activity_id long, start_date timestamp, day date, sport_type string, distance_km double, pace_min_per_km double")
    got = [(r.activity_id, r.pace_min_per_km, r.previous_best) for r in A.best_pace_progression(silver).collect()]
    assert sorted(got) == [(1, 6.0, None), (2, 5.5, 6.0), (5, 5.2, 5.5)]


def test_training_load_windows_include_their_first_day(spark):
    data = [(10, JAN[1], 4.0), (10, JAN[1], 4.0), (10, JAN[7], 2.0), (10, JAN[8], 6.0), (10, JAN[29], 1.0)]
    silver = spark.createDataFrame(data, "athlete_id long, day date, distance_km double")
    assert sorted(map(tuple, A.rolling_training_load(silver).collect())) == [
        (10, JAN[1], 8.0, 8.0, 4.0), (10, JAN[7], 10.0, 10.0, 4.0), (10, JAN[8], 8.0, 16.0, 2.0),
        (10, JAN[29], 1.0, 9.0, pytest.approx(4 / 9))]


def test_streaks_take_the_earliest_of_equal_runs(spark):
    days = [1, 2, 2, 5, 9, 10, 20]
    silver = spark.createDataFrame([(10, JAN[d]) for d in days] + [(11, JAN[3]), (None, JAN[1]), (11, None)], "athlete_id long, day date")
    assert rows(A.activity_streaks(silver)) == [(10, 2, JAN[1], JAN[2], 6), (11, 1, JAN[3], JAN[3], 1)]


def test_speeds_far_from_the_usual(spark):
    # 24 at 10 and one at 35: mean 11, deviation sqrt(24) = 4.899, z = 4.899.
    data = [(i, 10, "Run", 10.0) for i in range(24)] + [(99, 10, "Run", 35.0), (100, 10, "run", 99.0), (101, None, "Run", 99.0), (102, 10, "Run", None)]
    data += [(200 + i, 11, "Run", 100.0 * (i == 0)) for i in range(9)]  # too few to judge
    speeds = A.speeds(spark.createDataFrame(data, "activity_id long, athlete_id long, sport_type string, avg_speed_kmh double"))
    assert rows(A.anomalous_speed_activities(speeds, A.usual_speeds(speeds))) == [(99, 10, "Run", 35.0, pytest.approx(24 ** 0.5))]


def landed(spark, *copies):
    return spark.createDataFrame(
        [activity(i, a, "Run", start, 1000.0, 60, 3.0, 0.0, None, [], landed=at) | more for i, a, start, at, more in copies], LANDED_ACTIVITY)


def test_late_arrivals_count_from_the_first_landing(spark):
    start, day = "2025-01-01T00:00:00Z", dt.timedelta(days=1)
    t = dt.datetime(2025, 1, 1)
    got = quality.late_arrivals(landed(
        spark,
        (1, 10, start, t + 30 * day, {}),                                    # exactly 30 days: in time
        (2, 10, start, t + 30 * day + dt.timedelta(seconds=1), {}),          # late
        (3, 10, start, t + 45.5 * day, {}),                                  # late by 45 whole days
        (4, 10, start, t + day, {}), (4, 10, start, t + 90 * day, {}),       # landed again later
        (5, 10, "2025-02-30T00:00:00Z", t + 90 * day, {}),                   # no real date
        (6, None, start, t + 31 * day, {})))
    assert rows(got) == [(10, 2, 45), (None, 1, 31)]


def test_duplicates_count_distinct_contents(spark):
    start, hour = "2025-01-01T00:00:00Z", dt.timedelta(hours=1)
    got = quality.duplicate_activity_report(landed(
        spark,
        (1, 10, start, T0, {}), (1, 10, start, T0 + hour, {"source_file": "other"}),           # same content
        (2, 10, start, T0, {}), (2, 10, start, T0 + hour, {"distance": None}), (2, 10, start, T0, {"distance": -1.0}),
        (3, 10, start, T0, {"distance": 0.0}), (3, 10, start, T0, {"distance": -0.0}),         # equal numbers
        (4, 10, start, T0, {"name": ""}), (4, 10, start, T0, {"name": None}),
        (5, 10, start, T0, {})))
    assert rows(got.select("id", "copies", "distinct_versions", "valid_copies")) == [(1, 2, 1, 2), (2, 3, 3, 1), (3, 2, 1, 0), (4, 2, 2, 2)]
    first = got.where("id = 1").select("first_landed_at", "last_landed_at").first()
    assert tuple(first) == (T0, T0 + hour)


def test_rule_failures_and_quarantine(spark):
    flagged = quality.flag_rules(edge_activities(spark), edge_athletes(spark), edge_gear(spark))
    assert {r.rule: r.failing for r in quality.rule_failures(flagged).collect()} == {
        "invalid_start_date": 0, "non_positive_distance": 3, "unknown_athlete": 1, "empty_gear_id": 2,
        "unknown_gear": 1, "bad_coordinates": 2}
    assert rows(quality.quarantine(flagged).select("id", F.array_join("failed_rules", ","))) == [
        (4, "non_positive_distance"), (5, "non_positive_distance"), (7, "non_positive_distance")]


def test_sport_types_are_learnt_in_their_common_spelling(spark):
    df = spark.createDataFrame([(1, "Run"), (2, "Run"), (3, "run"), (4, " Run"), (5, "ride")], "activity_id long, sport_type string")
    assert rows(models.with_common_spelling(df)) == [(1, "Run"), (2, "Run"), (3, "Run"), (4, "Run"), (5, "ride")]
