"""Streaming jobs over made-up landed files: final results equal the batch
results, also when the stream stops half way and restarts."""

import datetime as dt

from pyspark.sql import functions as F

from activity_lake.operators import gold, silver
from activity_lake.schemas import LANDED_ACTIVITY, PAGE, TOKEN_STORE, TOKEN_UPDATE
from activity_lake.streaming import jobs
from activity_lake.operators import tokens
from tests.compare import same_rows
from tests.fixtures import activity


def _activities(spark):
    t = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(1, 40):
        rows.append(activity(i, i % 4, "Run", f"2025-01-{1 + i % 20:02d}T07:00:00Z", 1000.0 * i, 60 * i,
                             3.0, 5.0, None, [], landed=t + dt.timedelta(hours=i)))
    # Re-landed copies: an edit moving the activity to another day, a zero-distance copy,
    # and a copy landed years late.
    rows.append(activity(3, 3, "Run", "2025-01-25T07:00:00Z", 7777.0, 100, 3.0, 5.0, None, [],
                         landed=t + dt.timedelta(hours=50)))
    rows.append(activity(4, 0, "Run", "2025-01-05T07:00:00Z", 0.0, 100, 3.0, 5.0, None, [],
                         landed=t + dt.timedelta(hours=51)))
    rows.append(activity(99, 1, "Run", "2019-05-01T07:00:00Z", 4321.0, 100, 3.0, 5.0, None, [],
                         landed=t + dt.timedelta(days=900)))
    return spark.createDataFrame(rows, LANDED_ACTIVITY)


def _stage(df, path, col, parts):
    ordered = sorted(r[0] for r in df.select(col).distinct().collect())
    step = max(1, len(ordered) // parts)
    for i in range(0, len(ordered), step):
        lo, hi = ordered[i], ordered[min(i + step, len(ordered)) - 1]
        df.where((F.col(col) >= lo) & (F.col(col) <= hi)).coalesce(1).write.mode("append").parquet(path)


def test_daily_totals_restart_equals_batch(spark, scratch):
    acts = _activities(spark)
    first = acts.where(F.col("landed_at") < dt.datetime(2025, 3, 2, 12))
    rest = acts.where(F.col("landed_at") >= dt.datetime(2025, 3, 2, 12))
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _stage(first, src, "landed_at", 3)
    jobs.athlete_daily_totals_stream(spark, src, out, ck)
    _stage(rest, src, "landed_at", 3)
    jobs.athlete_daily_totals_stream(spark, src, out, ck)
    got = jobs.athlete_daily_totals(spark, out).collect()
    want = gold.daily_summary(silver.enriched_activities(acts), ["athlete_id"]).select(
        "athlete_id", "day", "num_activities", "total_distance_km", "total_time_min").collect()
    ok, why = same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    assert ok, why


def test_token_stream_restart_equals_upsert(spark, scratch):
    t = dt.datetime(2025, 12, 1)
    # Made-up credentials for the test.
    store = spark.createDataFrame([(1, "a1", "r1", 100, t), (2, "a2", "r2", 200, None)], TOKEN_STORE)
    ups = spark.createDataFrame([(1, f"a1-{k}", "r", k, t + dt.timedelta(hours=k)) for k in range(6)]
                                + [(3, "a3", "r3", 3, t)], TOKEN_UPDATE)
    for part in (ups.where(F.col("issued_at") < t + dt.timedelta(hours=3)), ups.where(F.col("issued_at") >= t + dt.timedelta(hours=3))):
        _stage(part, f"{scratch}/in", "issued_at", 2)
        jobs.token_updates_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    got = {r.athlete_id: tuple(r) for r in jobs.merged_token_store(spark, store, f"{scratch}/out").collect()}
    assert got[1] == (1, "a1-5", "r", 5, t + dt.timedelta(hours=5))
    assert got[2] == (2, "a2", "r2", 200, None) and got[3][1] == "a3"
    expected = {r.athlete_id for r in tokens.upsert_tokens(store, ups, t).collect()}
    assert set(got) == expected


def test_landing_monitor_restart(spark, scratch):
    acts = _activities(spark)
    noon = dt.datetime(2025, 3, 2, 12)
    for part in (acts.where(F.col("landed_at") < noon), acts.where(F.col("landed_at") >= noon)):
        _stage(part, f"{scratch}/in", "landed_at", 2)
        jobs.landing_monitor_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    got = jobs.landing_monitor(spark, f"{scratch}/out")
    assert got.agg(F.sum("rows")).first()[0] == acts.count()
    assert got.agg(F.sum("unusable")).first()[0] == 1


# Made-up request answers, one tuple a request: athlete, page, minute, status, body.
ANSWERS = [
    (1, 1, 0, 200, '[{"id":1}]'), (1, 2, 1, 200, '[{"id":2}]'), (1, 3, 2, 200, "[]"),
    (2, 1, 3, 200, '[{"id":3}]'), (2, 2, 4, 500, "oops"),
    (3, 1, 5, 200, '[{"id":4}]'),                                   # goes on after the stop
    (1, 1, 6, 200, '[{"id":1,"name":"a\\nb"}]'),
    (3, 2, 7, 200, '[{"id":5}]'), (3, 3, 8, 200, "[]"), (1, 2, 9, 200, "[]"),
    (2, 1, 10, 200, '[{"id":3}]'), (2, 2, 11, 200, "[]"),
    (3, 1, 12, 200, "[]"),                                          # nothing left at the service
    (1, 1, 13, 200, '[{"id":9}]'), (1, 2, 14, 429, None),           # fails: the landed pages stay
]


def test_page_landing_restart_lands_the_latest_complete_runs(spark, scratch):
    t = dt.datetime(2025, 5, 1)
    log = spark.createDataFrame([(a, p, 200, t + dt.timedelta(minutes=m), s, b) for a, p, m, s, b in ANSWERS], PAGE)
    expected = {7: {(1, 1, 0), (1, 2, 1)}, 20: {(1, 1, 6), (2, 1, 10)}}
    done = -1
    for until, landed in expected.items():
        part = log.where((F.col("requested_at") > t + dt.timedelta(minutes=done)) & (F.col("requested_at") <= t + dt.timedelta(minutes=until - 1)))
        done = until - 1
        _stage(part, f"{scratch}/in", "requested_at", 4)
        jobs.page_landing_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", buckets=2)
        got = jobs.landed_pages(spark, f"{scratch}/out").collect()
        bodies = {(a, p, m): b for a, p, m, _, b in ANSWERS}
        assert {(r.athlete_id, r.page, r.requested_at, r.payload) for r in got} == {
            (a, p, t + dt.timedelta(minutes=m), bodies[a, p, m]) for a, p, m in landed}


def test_pages_land_after_files_without_rows(spark, scratch):
    t = dt.datetime(2025, 12, 1)
    # Made-up answers: one page and the empty one that ends the run.
    pages = spark.createDataFrame([(1, 1, 200, t, 200, '[{"id":1}]'), (1, 2, 200, t + dt.timedelta(seconds=1), 200, "[]")], PAGE)
    src = f"{scratch}/in"
    pages.limit(0).coalesce(1).write.parquet(src)
    jobs.page_landing_stream(spark, src, f"{scratch}/out", f"{scratch}/ck")
    pages.coalesce(1).write.mode("append").parquet(src)
    jobs.page_landing_stream(spark, src, f"{scratch}/out", f"{scratch}/ck")
    assert [(r.athlete_id, r.page, r.payload) for r in jobs.landed_pages(spark, f"{scratch}/out").collect()] == [
        (1, 1, '[{"id":1}]')]


def test_batches_take_several_files(spark, scratch):
    _activities(spark).repartition(6).write.parquet(f"{scratch}/in")
    jobs.athlete_daily_totals_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_batch=3)
    assert spark.read.parquet(f"{scratch}/out").select("batch_id").distinct().count() == 2
