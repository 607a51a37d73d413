"""Single-step jobs, sinks and sketches against plain-Python brute force or exact round trips."""

import math
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from activity_lake.operators import graph
from activity_lake.plans import layers, reports, steps
from tests.compare import same_rows


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def raw_rows(folder, table="activity_records"):
    return pd.read_parquet(os.path.join(folder, f"{table}.parquet")).to_dict("records")


def _get(arr, i):
    return None if arr is None or len(arr) <= i else float(arr[i])


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_split_coordinates_by_row(spark, sf001):
    want = [(r["id"], _get(r["start_latlng"], 0), _get(r["start_latlng"], 1),
             _get(r["end_latlng"], 0), _get(r["end_latlng"], 1)) for r in raw_rows(sf001)]
    got = steps.split_coordinates_job(spark, sf001).select(
        "id", "start_lat", "start_lng", "end_lat", "end_lng").collect()
    ok, why = same_rows(got, want)
    assert ok, why


def test_unit_conversions_pace_and_flags_by_row(spark, sf001):
    want_units, want_pace, want_long = [], [], []
    for r in raw_rows(sf001):
        d, t = _num(r["distance"]), _num(r["moving_time"])
        km = None if d is None else d / 1000.0
        tmin = None if t is None else t / 60.0
        want_units.append((r["id"], km, tmin))
        want_pace.append((r["id"], tmin / km if km is not None and km > 0 and tmin is not None else None))
        want_long.append((r["id"], km, None if km is None else km >= 10))
    got_units = steps.convert_units_job(spark, sf001).select("id", "distance_km", "moving_time_min").collect()
    assert same_rows(got_units, want_units)[0]
    assert same_rows(steps.pace(spark, sf001).collect(), want_pace)[0]
    assert same_rows(steps.flag_long_activity(spark, sf001).collect(), want_long)[0]


def test_flatten_and_drop_nested(spark, sf001):
    rows = raw_rows(sf001)
    want = [(None if r["athlete"] is None or _num(r["athlete"]["id"]) is None else int(r["athlete"]["id"]),
             r["id"], r["id"],
             None if r["map"] is None else r["map"]["summary_polyline"]) for r in rows]
    assert same_rows(steps.flatten_structs(spark, sf001).collect(), want)[0]
    dropped = steps.drop_nested(spark, sf001)
    assert not {"athlete", "map", "start_latlng", "end_latlng"} & set(dropped.columns)
    assert dropped.count() == len(rows)


def test_classify_gear_of_distinct_ids(spark, sf001):
    ids = {r["gear_id"] for r in raw_rows(sf001) if r["gear_id"]}
    want = [(g, "bike" if g.startswith("b") else "shoes") for g in ids]
    assert same_rows(steps.classify_gear_job(spark, sf001).collect(), want)[0]


def test_parquet_sinks_round_trip(spark, sf0001):
    silver_rows = layers.silver_table(spark, sf0001).collect()
    cols = layers.silver_table(spark, sf0001).columns
    for job in (steps.sink_parquet_overwrite, steps.sink_parquet_partitioned):
        back = job(spark, sf0001).select(*cols).collect()
        ok, why = same_rows(back, silver_rows, rel=0, abs_tol=0)
        assert ok, (job.__name__, why)


def test_jdbc_sink_round_trip(spark, sf0001):
    back = steps.sink_jdbc_overwrite(spark, sf0001)
    want = layers.daily_summary(spark, sf0001)
    assert same_rows(back.select(*want.columns).collect(), want.collect())[0]


def test_keyed_credential_scan(spark, sf0001):
    keys = {r["athlete_id"] for r in raw_rows(sf0001, "activity_pages")}
    want = [(r["athlete_id"], r["access_token"], r["refresh_token"], r["expires_at"])
            for r in raw_rows(sf0001, "token_store") if r["athlete_id"] in keys]
    assert same_rows(steps.scan_jdbc_keyed(spark, sf0001).collect(), want)[0]


def test_distinct_athlete_sketch_close_to_exact(spark, sf001):
    acts = layers.enriched_activities(spark, sf001, "metrics")
    exact = {r.day: r.n for r in acts.groupBy("day").agg(F.countDistinct("athlete_id").alias("n")).collect()}
    got = reports.approx_distinct_athletes_per_day(spark, sf001).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        assert abs(r.athletes - exact[r.day]) <= max(1, 0.05 * exact[r.day])


def test_pace_quantile_sketch_ranks(spark, sf001):
    acts = layers.enriched_activities(spark, sf001, "metrics").where(
        F.col("sport_type").isNotNull() & F.col("pace_min_per_km").isNotNull())
    values = {}
    for r in acts.select("sport_type", "pace_min_per_km").collect():
        values.setdefault(r.sport_type, []).append(r.pace_min_per_km)
    for r in reports.approx_pace_quantiles_by_sport(spark, sf001).collect():
        xs = sorted(values[r.sport_type])
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            # The sketch returns a member whose rank is within 1% of the asked one.
            lo = sum(1 for x in xs if x < v) / len(xs)
            hi = sum(1 for x in xs if x <= v) / len(xs)
            assert lo - 0.01 <= q <= hi + 0.01


def _brute_places(points, cell=0.005):
    out = []
    by_athlete = {}
    for a, lat, lng in points:
        by_athlete.setdefault(a, {}).setdefault((math.floor(lat / cell), math.floor(lng / cell)), []).append((lat, lng))
    for a, cells in by_athlete.items():
        parent = {c: c for c in cells}

        def find(c):
            while parent[c] != c:
                c = parent[c]
            return c

        for (y, x) in cells:
            for dy in (-1, 0, 1):
                for dx in (-1, 0, 1):
                    if (y + dy, x + dx) in cells:
                        ra, rb = find((y, x)), find((y + dy, x + dx))
                        parent[max(ra, rb)] = min(ra, rb)
        groups = {}
        for c, pts in cells.items():
            groups.setdefault(find(c), []).append(pts)
        for g in groups.values():
            pts = [p for ps in g for p in ps]
            out.append((a, len(pts), sum(p[0] for p in pts) / len(pts), sum(p[1] for p in pts) / len(pts), len(g)))
    return out


def test_start_location_clusters_match_brute_force(spark):
    rnd = random.Random(3)
    pts = []
    for a in range(1, 6):
        for _ in range(80):
            base = rnd.choice([(47.0, 8.0), (47.02, 8.03), (46.5, 7.5)])
            pts.append((a, base[0] + rnd.random() * 0.012, base[1] + rnd.random() * 0.012))
    df = spark.createDataFrame(pts, "athlete_id long, start_lat double, start_lng double")
    got = graph.start_location_clusters(df).collect()
    want = _brute_places(pts)
    ok, why = same_rows([(r.athlete_id, r.activities, r.center_lat, r.center_lng, r.cells) for r in got], want)
    assert ok, why
    for a in {r.athlete_id for r in got}:
        mine = sorted((r for r in got if r.athlete_id == a), key=lambda r: r.cluster_id)
        assert [r.cluster_id for r in mine] == list(range(1, len(mine) + 1))
        assert all(x.activities >= y.activities for x, y in zip(mine, mine[1:]))


def test_activities_are_not_dealt_out_by_athlete_or_gear(spark, sf001):
    spark.conf.set("spark.sql.debug.maxToStringFields", 500)
    try:
        plan = layers.silver_table(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    keyed = [line for line in plan if "_join_key" in line]
    assert keyed and not any("summary_polyline" in line for line in keyed)


def test_dimension_joins_read_written_dimensions(spark, sf001):
    assert any("/dimensions/athlete/" in f for f in steps.join_athlete(spark, sf001).inputFiles())
    assert any("/dimensions/gear/" in f for f in steps.join_gear(spark, sf001).inputFiles())


@pytest.mark.parametrize("job", [steps.join_athlete, steps.join_gear])
def test_dimension_joins_deal_out_keys_only(spark, sf001, job):
    spark.conf.set("spark.sql.debug.maxToStringFields", 500)
    try:
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    keyed = [line for line in plan if "_join_key" in line]
    assert keyed and not any("summary_polyline" in line for line in keyed)
