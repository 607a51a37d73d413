import datetime as dt

from activity_lake.operators import history, tokens
from activity_lake.plans import credentials
from activity_lake.schemas import LANDED_ATHLETE, TOKEN_STORE, TOKEN_UPDATE
from activity_lake.session import lake_dir
from activity_lake.sources.lake import read_layer_table

AS_OF = dt.datetime(2026, 1, 1)
T = dt.datetime(2025, 12, 1)


def _store(spark):
    # Made-up credentials for the test.
    return spark.createDataFrame([(1, "a1", "r1", 100, T), (2, "a2", "r2", 200, None)], TOKEN_STORE)


def _updates(spark):
    rows = [
        (1, "a1x", "r1x", 150, T + dt.timedelta(hours=1)),
        (1, "a1y", None, None, T + dt.timedelta(hours=2)),
        (1, "a1y", None, None, T + dt.timedelta(hours=2)),
        (3, "a3", "r3", 300, T),
        (3, "a3b", "r3", 300, T),
    ]
    return spark.createDataFrame(rows, TOKEN_UPDATE)


def test_upsert_and_update(spark):
    up = {r.athlete_id: tuple(r) for r in tokens.upsert_tokens(_store(spark), _updates(spark), AS_OF).collect()}
    assert up[1] == (1, "a1y", None, None, T)
    assert up[2] == (2, "a2", "r2", 200, None)
    assert up[3] == (3, "a3b", "r3", 300, AS_OF)
    upd = {r.athlete_id for r in tokens.update_tokens(_store(spark), _updates(spark), AS_OF).collect()}
    assert upd == {1, 2}


def test_upsert_is_idempotent(spark):
    once = tokens.upsert_tokens(_store(spark), _updates(spark), AS_OF)
    twice = tokens.upsert_tokens(once, _updates(spark), AS_OF + dt.timedelta(days=9))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_due_for_refresh(spark):
    store = spark.createDataFrame([(1, "a", "r", 1000, None), (2, "a", "r", 1301, None),
                                   (3, "a", "r", 1300, None)], TOKEN_STORE)
    got = sorted((r.athlete_id, r.seconds_left) for r in tokens.tokens_due_for_refresh(
        store, dt.datetime.fromtimestamp(1000, dt.timezone.utc)).collect())
    assert got == [(1, 0), (3, 300)]


def _profiles(spark, rows):
    out = []
    for pid, city, day in rows:
        r = {f.name: None for f in LANDED_ATHLETE.fields}
        r.update(id=pid, city=city, landed_at=dt.datetime(2025, 1, day))
        out.append(r)
    return spark.createDataFrame(out, LANDED_ATHLETE)


def test_history_versions_and_merge(spark):
    rows = [(1, "A", 1), (1, "A", 2), (1, "B", 3), (1, "A", 4), (2, None, 1), (2, None, 5)]
    full = history.profile_versions(_profiles(spark, rows))
    got = sorted((r.id, r.city, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current)
                 for r in full.collect())
    assert got == [(1, "A", 1, 3, False), (1, "A", 4, None, True), (1, "B", 3, 4, False), (2, None, 1, None, True)]
    first = history.profile_versions(_profiles(spark, rows[:2] + rows[4:5]))
    touched = {r[0] for r in rows[2:4] + rows[5:]}
    merged = history.merge_history(first, _profiles(spark, [r for r in rows if r[0] in touched]))
    cols = history.STORED_COLUMNS
    assert sorted(map(tuple, merged.select(*cols).collect())) == sorted(map(tuple, full.select(*cols).collect()))


def test_batches_build_on_the_stored_version(spark, scratch):
    def land(*updates):
        spark.createDataFrame(list(updates), TOKEN_UPDATE).write.mode("overwrite").parquet(f"{scratch}/token_updates.parquet")

    def merged():
        return [tuple(r) for r in credentials.merge_token_batches(spark, scratch).orderBy("batch_day").collect()]

    def held():
        store = read_layer_table(spark, f"{lake_dir(spark, scratch)}/config", "config.merged_store")
        return {r.athlete_id: r.access_token for r in store.collect()}

    day = lambda n, hour=1: T + dt.timedelta(days=n, hours=hour)
    first = (1, "b1", "r1", 150, day(1)), (3, "c1", "r3", 1, day(1)), (1, "b2", "r1", 150, day(1, 3)), (2, "a2", "r2", 200, day(2))
    _store(spark).write.parquet(f"{scratch}/token_store.parquet")
    land(*first)
    expected = [(day(1).date(), 1, 1, 3), (day(2).date(), 0, 0, 3)]
    assert merged() == expected and held() == {1: "b2", 2: "a2", 3: "c1"}
    assert merged() == expected and held() == {1: "b2", 2: "a2", 3: "c1"}
    # A later set, without the earlier rows: both take effect.
    land((1, "b3", "r1", 150, day(4)), (3, "c1", "r3", 1, day(4)), (9, None, None, None, day(4)))
    assert merged() == [*expected, (day(4).date(), 1, 1, 4)] and held() == {1: "b3", 2: "a2", 3: "c1", 9: None}
    land(*first)
    assert len(merged()) == 3 and held()[1] == "b3"
