"""Sessions, energy, restated months and changes between fetches, on small made-up inputs."""

import datetime as dt
import json
import random

import pytest

from activity_lake.operators import changes, energy, sessions, silver
from activity_lake.schemas import LANDED_ACTIVITY
from tests.fixtures import activity

DAY = dt.datetime(2024, 5, 1)


def recordings(spark, rows):
    """(athlete, start minute, duration in minutes) as enriched activities."""
    return spark.createDataFrame(
        [(a, DAY + dt.timedelta(minutes=s), (DAY + dt.timedelta(minutes=s)).date(), None if d is None else d * 60)
         for a, s, d in rows], "athlete_id long, start_date timestamp, day date, elapsed_time long")


def by_hand(rows, gap):
    """Sessions by walking each athlete's recordings minute by minute."""
    out = []
    for athlete in {a for a, _, _ in rows}:
        current = []
        for s, e in sorted((s, s + d) for a, s, d in rows if a == athlete):
            if current and s > max(x[1] for x in current) + gap:
                out.append((athlete, current))
                current = []
            current.append((s, e))
        out.append((athlete, current))
    return sorted((a, min(s for s, _ in c), max(e for _, e in c), len(c), float(sum(e - s for s, e in c)),
                   float(len({m for s, e in c for m in range(s, e)}))) for a, c in out)


def found(df):
    minute = lambda t: int((t - DAY).total_seconds() // 60)
    return sorted((r.athlete_id, minute(r.session_start), minute(r.session_end), r.activities,
                   r.recorded_min, r.covered_min) for r in df.collect())


def test_sessions_worked_by_hand(spark):
    rows = [(1, 0, 60), (1, 30, 10), (1, 90, 10), (1, 131, 5),  # 30 minutes after the end joins, 31 does not
            (2, 1430, 20), (2, 1445, 30)]  # over midnight
    assert found(sessions.workout_sessions(recordings(spark, rows))) == [
        (1, 0, 100, 3, 80.0, 70.0), (1, 131, 136, 1, 5.0, 5.0), (2, 1430, 1475, 2, 50.0, 45.0)]


def test_sessions_match_a_walk_over_random_recordings(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(3), rng.randrange(6000), rng.choice([0, 5, 40, 200, 3000 if rng.random() < 0.1 else 60]))
            for _ in range(150)]
    assert found(sessions.workout_sessions(recordings(spark, rows), 600)) == by_hand(rows, 10)


def test_sessions_leave_out_rows_without_athlete_or_duration(spark):
    assert sessions.workout_sessions(recordings(spark, [(None, 0, 5), (1, 0, None), (1, 0, -1)])).count() == 0


def test_calories(spark):
    rows = [(1, DAY.date(), "Run", 60.0, 10.0), (1, DAY.date(), " walk ", 30.0, 5.0), (2, DAY.date(), "Ride", 120.0, 20.0),
            (2, None, "Ride", 120.0, 20.0)]
    df = spark.createDataFrame(rows, "athlete_id long, day date, sport_type string, moving_time_min double, avg_speed_kmh double")
    profiles = spark.createDataFrame([(1, "80.0"), (2, "")], "athlete_id long, weight string")
    got = {r.athlete_id: r for r in energy.calories_burned(df, profiles).collect()}
    assert got[1].calories_kcal == pytest.approx(80 * (10 + 3.5 / 2)) and not got[1].weight_assumed
    assert got[2].calories_kcal == pytest.approx(70 * 8.0 * 2) and got[2].weight_assumed and got[2].activities == 1


def test_restated_months(spark):
    early, late = DAY, DAY + dt.timedelta(days=90)
    act = lambda id, start, km, landed: activity(id, 1, "Run", start, km * 1000.0, 600, 3.0, 0.0, None, [], landed=landed)
    rows = [
        act(1, "2024-01-05T08:00:00Z", 5, early),                                              # unchanged
        act(2, "2024-01-06T08:00:00Z", 5, early), act(2, "2024-01-06T08:00:00Z", 6, late),     # edited
        act(3, "2024-01-07T08:00:00Z", 5, early), act(3, "2024-02-07T08:00:00Z", 5, late),     # moved
        act(4, "2024-02-08T08:00:00Z", 7, late), act(5, "2024-03-08T08:00:00Z", 1, early),     # late; unchanged
        act(6, "bad", 2, late),                                                                # no month
    ]
    landed = spark.createDataFrame(rows, LANDED_ACTIVITY)
    build = lambda df: silver.enriched_activities(df, reads="metrics")
    got = changes.monthly_restatements(build(landed.where(landed.landed_at <= early)), build(landed)).collect()
    assert sorted(map(tuple, got), key=str) == [
        (2024, 1, 0, 1, 1, 3, 2, 15.0, 11.0), (2024, 2, 2, 0, 0, 0, 2, 0.0, 12.0), (None, None, 1, 0, 0, 0, 1, 0.0, 2.0)]
