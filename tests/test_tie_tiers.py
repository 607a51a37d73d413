"""Copies landed at the same instant: a job reading only the leading tie tiers
keeps the same values as the full comparison, while its scan skips the rest."""

from pyspark.sql import functions as F

from activity_lake.operators import silver
from activity_lake.plans import layers
from activity_lake.schemas import ACTIVITY_FIELDS, ACTIVITY_TIE_TIERS, LANDED_ACTIVITY, activity_tie_fields
from tests.fixtures import activity

METRIC_COLUMNS = ["activity_id", "athlete_id", "sport_type", "distance_km", "moving_time_min",
                  "avg_speed_kmh", "pace_min_per_km", "day", "has_gps"]


def tied_copies(spark):
    # Three copies of activity 1 share landing time, source file and distance;
    # they differ in a metric field, in a place field and in the name (made up).
    rows = [
        activity(1, 10, "Run", "2024-05-01T06:00:00Z", 8000.0, 2400, 3.3, 50.0, "g1", [52.5, 13.4],
                 name="z-last-by-name", commute=True),
        activity(1, 10, "Run", "2024-05-01T06:00:00Z", 8000.0, 2500, 3.2, 50.0, "g1", [52.5, 13.4],
                 name="a-first-by-name", commute=False),
        activity(1, 10, "Run", "2024-05-01T06:00:00Z", 8000.0, 2500, 3.2, 50.0, "g1", [40.0, 3.0],
                 name="m-middle", commute=False),
        activity(2, 11, "Ride", "2024-05-02T06:00:00Z", 20000.0, 3600, 5.5, 80.0, None, []),
    ]
    return spark.createDataFrame(rows, LANDED_ACTIVITY)


def test_tiers_cover_every_field_once():
    names = [f.name for f in activity_tie_fields()]
    assert sorted(names) == sorted(n for n, _ in ACTIVITY_FIELDS)
    leading = [n for tier in ACTIVITY_TIE_TIERS.values() for n in tier]
    assert names[:len(leading)] == leading


def test_unknown_tier_is_refused():
    import pytest

    with pytest.raises(ValueError):
        activity_tie_fields("metric")


def test_leading_tier_keeps_full_comparison_values(spark):
    landed = tied_copies(spark)
    full = silver.enriched_activities(landed).select(*METRIC_COLUMNS).collect()
    metrics = silver.enriched_activities(landed, reads="metrics").select(*METRIC_COLUMNS).collect()
    assert sorted(full) == sorted(metrics)
    # The larger moving time wins among the tied copies.
    assert {r.activity_id: r.moving_time_min for r in full}[1] == 2500 / 60


def test_place_tier_keeps_full_comparison_values(spark):
    landed = tied_copies(spark)
    cols = METRIC_COLUMNS + ["commute", "start_lat", "start_lng"]
    full = silver.enriched_activities(landed).select(*cols).collect()
    places = silver.enriched_activities(landed, reads="places").select(*cols).collect()
    assert sorted(full) == sorted(places)
    # Of the copies with the larger moving time, the larger start latitude wins.
    assert {r.activity_id: r.start_lat for r in full}[1] == 52.5


def test_metric_jobs_scan_only_metric_fields(spark, sf001, capsys):
    plan = layers.enriched_activities(spark, sf001, "metrics").select("day", "distance_km")
    plan.explain("formatted")
    read = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert read and all("summary_polyline" not in r and "name:" not in r for r in read)
    assert plan.agg(F.count(F.lit(1))).first()[0] > 0
