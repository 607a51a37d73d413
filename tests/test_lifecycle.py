"""Fetches carried through the layers, and an athlete's erasure, over made-up landed tables."""

import datetime as dt
import json

import pytest
from activity_lake.plans import layers
from activity_lake.schemas import LANDED_ACTIVITY, PAGE, TOKEN_STORE, TOKEN_UPDATE
from tests.fixtures import activity, edge_athletes, edge_gear

T = dt.datetime(2025, 2, 1)


def at(minute):
    return T + dt.timedelta(minutes=minute)


@pytest.fixture()
def source(spark, scratch):
    def act(id, athlete, landed, gear=None, folder=None):
        return activity(id, athlete, "Run", "2025-01-05T08:00:00Z", 1000.0, 300, 3.0, 0.0, gear, [], landed=landed,
                        source=f"athlete={folder or athlete}/activities_page_1.json")

    acts = [act(1, 10, at(0), "g1"), act(2, 10, at(30), "g2"), act(3, 20, at(0), "g2"), act(4, None, at(0), "b1", folder=10)]
    element = {"id": 50, "distance": 4000.0, "start_date": "2025-03-05T08:00:00Z", "athlete": {"id": 10}}
    log = [(10, 1, 200, at(10), 200, json.dumps([element, {"distance": 1.0}, {"id": 51, "distance": "far"}])),
           (10, 2, 200, at(11), 200, "[]"), (20, 1, 200, at(12), 500, "error")]
    tables = {
        "activity_records": spark.createDataFrame(acts, LANDED_ACTIVITY), "athlete_profiles": edge_athletes(spark),
        "gear_records": edge_gear(spark), "activity_pages": spark.createDataFrame(log, PAGE),
        # Invented credentials.
        "token_store": spark.createDataFrame([(10, "a", "b", 1, T), (20, "c", "d", 1, T)], TOKEN_STORE),
        "token_updates": spark.createDataFrame([(10, "a", "b", 1, T)], TOKEN_UPDATE),
    }
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_layers_without_any_gear(spark, scratch, source):
    for name in ("activity_records", "athlete_profiles"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/no-gear/{name}.parquet")
    counts = {r.table_name: r.row_count for r in layers.refresh_layers(spark, f"{scratch}/no-gear").collect()}
    assert counts["silver.activities_enriched"] == 4
