"""Landings merged into stored layers, against a rebuild from everything."""

import pytest

from activity_lake.plans import layers, merging
from activity_lake.schemas import TABLES
from activity_lake.session import lake_dir
from activity_lake.sources import lake
from activity_lake.sources.lake import lake_state, read_layer_table, read_raw
from tests.compare import same_rows


def rows(spark, root, name):
    table = read_layer_table(spark, root, name)
    return table.select(*[c for c in sorted(table.columns) if c != "athlete_bucket"]).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_equals_a_rebuild(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    merged, rebuilt = f"{lake_dir(spark, source)}/merged", f"{lake_dir(spark, source)}/rebuilt"
    got = {r.activity_id: r for r in merging.merge_new_landings(spark, source).collect()}
    records = layers.landed(spark, source)
    layers.build_layers(spark, rebuilt, *records)
    for spec in TABLES:
        same, why = same_rows(rows(spark, merged, spec.qualified), rows(spark, rebuilt, spec.qualified))
        assert same, f"{spec.qualified}: {why}"

    layers.build_layers(spark, rebuilt, *(df.where("landed_at <= '2026-01-01'") for df in records))
    before, after = ({r.activity_id: r for r in read_layer_table(spark, root, "silver.activities_enriched").collect()}
                     for root in (rebuilt, merged))
    assert before.keys() <= after.keys()
    assert got.keys() == {i for i in after if after[i] != before.get(i)} and got
    for i, r in got.items():
        old = before.get(i)
        assert r.change == ("updated" if old else "inserted")
        assert (r.year, r.month, r.distance_km) == (after[i].year, after[i].month, after[i].distance_km)
        assert (r.old_year, r.old_month, r.old_distance_km) == ((old.year, old.month, old.distance_km) if old else (None,) * 3)
    assert merging.merge_landings(spark, merged, *records).count() == 0


def test_untouched_months_keep_their_files_and_a_stop_leaves_the_old_tables(spark, data_root, monkeypatch):
    source, root = f"{data_root}/sf0.001", f"{lake_dir(spark, f'{data_root}/sf0.001')}/stopped"
    acts, athletes, gear = layers.landed(spark, source)
    old = [df.where("landed_at <= '2026-01-01'") for df in (acts, athletes, gear)]
    layers.build_layers(spark, root, *old)
    before, silver = lake_state(spark, root), rows(spark, root, "silver.activities_enriched")
    one_month = acts.where("landed_at > '2026-01-01' AND start_date LIKE '2025-0%'").limit(3)

    def stop(*args, **notes):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(merging, "switch_tables", stop)
        with pytest.raises(RuntimeError):
            merging.merge_landings(spark, root, one_month, *old[1:])
    assert lake_state(spark, root) == before
    assert same_rows(rows(spark, root, "silver.activities_enriched"), silver)[0]
    changed = merging.merge_landings(spark, root, one_month, *old[1:]).collect()
    folders = [set(s["tables"]["silver.activities_enriched"]["folders"]) for s in (before, lake_state(spark, root))]
    months = {(r.year, r.month) for r in changed} | {(r.old_year, r.old_month) for r in changed if r.change == "updated"}
    assert len(folders[0] - folders[1]) <= len(months) < len(folders[0]) / 2


def test_two_jobs_cannot_switch_over_each_other(spark, scratch, monkeypatch):
    entry = lake.write_version(spark.range(3).toDF("day"), scratch, "gold.daily_summary")
    stale = lake_state(spark, scratch)
    lake.switch_tables(spark, scratch, {"gold.daily_summary": entry})
    monkeypatch.setattr(lake, "lake_state", lambda *_: stale)
    with pytest.raises(RuntimeError, match="another job"):
        lake.switch_tables(spark, scratch, {"gold.daily_summary": entry})


@pytest.mark.parametrize("shared", [0, 10])
def test_stored_rows_are_replaced_where_they_lie(spark, scratch, monkeypatch, shared):
    monkeypatch.setattr(lake, "MOST_SHARED_KEYS", shared)
    name = "bronze.activities"
    stored = spark.range(8).selectExpr("id", "id % 4 AS athlete_id", "if(id = 7, NULL, concat('g', id)) AS gear_id",
                                       "'old' AS name", "int(id % 4) AS athlete_bucket")
    lake.switch_tables(spark, scratch, {name: lake.write_version(stored, scratch, name)})
    stored = read_layer_table(spark, scratch, name)
    named = [spark.createDataFrame([(2,)], "id long"), spark.createDataFrame([("g1",)], "gear_id string")]
    keys, in_place = lake.keys_to_find(stored, ["id"], named)
    found = lake.find_rows(stored, keys)
    assert sorted(r.id for r in found.collect()) == [1, 2]
    assert in_place == (shared > 0)
    if in_place:
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()

    # Activity 2 moves from bucket 2 to 1; activity 1 stays in bucket 1.
    rows = found.selectExpr("id", "1L AS athlete_id", "gear_id", "'new' AS name", "1 AS athlete_bucket")
    before = lake_state(spark, scratch)["tables"][name]["folders"]
    entry = lake.replace_partitions(spark, scratch, name, rows, found.union(rows), keys, in_place)
    got = {r.id: (r.name, r.athlete_bucket) for r in lake.open_version(spark, scratch, name, entry).collect()}
    assert got == {i: ("new", 1) if i in (1, 2) else ("old", i % 4) for i in range(8)}
    kept = {f.split("/")[1] for f in set(before) & set(entry["folders"])}
    assert kept == {"athlete_bucket=0", "athlete_bucket=3"}
