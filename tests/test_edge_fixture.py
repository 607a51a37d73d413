"""Golden test: enriched rows and summaries of a nine-record edge fixture."""

import datetime as dt

import pytest

from activity_lake.operators import bronze, gold, silver
from activity_lake.schemas import SILVER_COLUMNS
from tests.fixtures import edge_activities, edge_athletes, edge_gear


@pytest.fixture(scope="module")
def enriched(spark):
    return silver.build_silver(edge_activities(spark), edge_athletes(spark), edge_gear(spark))


def test_silver_shape_and_survivors(enriched):
    assert enriched.columns == SILVER_COLUMNS and len(SILVER_COLUMNS) == 91
    assert sorted(r.activity_id for r in enriched.collect()) == [1, 2, 3, 6, 7]


def test_metrics_and_flags(enriched):
    got = {r.activity_id: r for r in enriched.collect()}
    expect = {
        1: (2024, 1, 4.0, 10.0, True, True, True, "shoes"),
        2: (2024, 1, 2.0, 15.0, True, True, True, "bike"),
        3: (2025, 1, 15.0, None, False, False, False, None),
        6: (2021, 53, 0.0, 0.0, True, False, False, None),
        7: (2025, 1, 6.0, 5.0, True, False, False, None),
    }
    for aid, (year, week, pace, epk, gps, long_, fast, gear_type) in expect.items():
        r = got[aid]
        assert (r.year, r.week, r.has_gps, r.is_long_activity, r.is_fast_activity, r.gear_type) == (
            year, week, gps, long_, fast, gear_type)
        assert r.pace_min_per_km == pytest.approx(pace)
        assert (r.elevation_per_km is None) if epk is None else r.elevation_per_km == pytest.approx(epk)
    assert got[7].start_lat == 1.0 and got[7].start_lng is None
    assert got[6].start_lat is None
    assert got[6].username is None and got[1].username == "edge"


def test_gold_tables(enriched):
    daily = {r.day: r for r in gold.daily_summary(enriched).collect()}
    assert set(daily) == {dt.date(2021, 1, 1), dt.date(2024, 12, 30), dt.date(2025, 1, 1)}
    d = daily[dt.date(2024, 12, 30)]
    assert (d.num_activities, d.total_distance_km, d.total_time_min) == (2, pytest.approx(40), pytest.approx(100))
    assert d.avg_speed_kmh == pytest.approx(21.6) and d.avg_pace == pytest.approx(3)
    d = daily[dt.date(2025, 1, 1)]
    assert d.avg_speed_kmh == pytest.approx(6.3) and d.avg_pace == pytest.approx(10.5)
    types = {r.sport_type: (r["count"], r.total_distance_km) for r in gold.type_summary(enriched).collect()}
    assert types[None] == (1, pytest.approx(5)) and types["Run"] == (2, pytest.approx(19.999))
    (rec,) = gold.personal_records(enriched).collect()
    assert tuple(rec) == (pytest.approx(30), pytest.approx(28.8), 0.0, pytest.approx(450))
    monthly = {(r.year, r.month): r for r in gold.monthly_summary(enriched).collect()}
    assert monthly[(2024, 12)].total_elevation == pytest.approx(550)


def test_laws_counts_reconcile(enriched):
    n = enriched.count()
    for table in (gold.daily_summary, gold.monthly_summary):
        assert sum(r.num_activities for r in table(enriched).collect()) == n
    assert sum(r["count"] for r in gold.type_summary(enriched).collect()) == n


def test_empty_input_gives_one_null_record(enriched):
    (rec,) = gold.personal_records(enriched.where("false")).collect()
    assert tuple(rec) == (None, None, None, None)


def test_distinct_gear_ids_sees_raw_rows(spark):
    ids = sorted(r.gear_id for r in bronze.distinct_gear_ids(edge_activities(spark)).collect())
    assert ids == ["b1", "g1", "g2", "g404"]


def test_results_do_not_depend_on_partitioning(spark, enriched):
    acts = edge_activities(spark).repartition(7)
    again = silver.build_silver(acts, edge_athletes(spark), edge_gear(spark))
    assert sorted(map(tuple, gold.daily_summary(again).collect())) == sorted(
        map(tuple, gold.daily_summary(enriched).collect()))
