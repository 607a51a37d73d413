"""Stored activity tables: wide rows are moved once, straight to the month or bucket they are stored in."""

import datetime as dt

from activity_lake.operators import bronze, silver
from activity_lake.schemas import LANDED_ACTIVITY, LANDED_ATHLETE, LANDED_GEAR
from tests.fixtures import activity, edge_athletes, edge_gear


def act(id, athlete, start, distance, day, gear="g1", **more):
    return activity(id, athlete, "Run", start, distance, 300, 3.0, 0.0, gear, [], landed=dt.datetime(2025, 5, day), **more)


def test_copies_that_changed_month_or_owner_count_once(spark):
    # Made-up copies: moved to another month, given to another athlete, without a date, re-fetched without a distance.
    rows = [act(1, 10, "2025-01-05T08:00:00Z", 1000.0, 1), act(1, 20, "2025-02-05T08:00:00Z", 2000.0, 2),
            act(2, 10, "2025-01-06T08:00:00Z", 3000.0, 1), act(2, None, "2025-03-06T08:00:00Z", 0.0, 2),
            act(3, 20, None, 500.0, 1, name="a"), act(3, 20, None, 500.0, 1, name="b"), act(4, 20, "2025-01-05T08:00:00Z", 0.0, 1)]
    landed, athletes, gear = spark.createDataFrame(rows, LANDED_ACTIVITY), edge_athletes(spark), edge_gear(spark)
    for slots in (1, 3):
        stored = silver.silver_by_month(landed, silver.athlete_dimension(athletes), silver.gear_dimension(gear), slots)
        plain = silver.build_silver(landed, athletes, gear)
        assert sorted(map(str, stored.collect())) == sorted(map(str, plain.collect()))
        assert sorted((r.activity_id, r.month, r.athlete_id) for r in stored.where("month > 0").collect()) == [(1, 2, 20), (2, 1, 10)]
        table = bronze.activities_table(landed, 4, slots).drop("athlete_bucket")
        assert sorted(map(str, table.collect())) == sorted(map(str, bronze.conform_activities(landed, True).collect()))


def test_wide_rows_move_once(spark, scratch):
    rows = [act(i, i % 7, f"2025-0{1 + i % 9}-05T08:00:00Z", 1000.0, 1) for i in range(300)]
    spark.createDataFrame(rows, LANDED_ACTIVITY).write.parquet(f"{scratch}/a")
    landed = spark.read.parquet(f"{scratch}/a")
    none = spark.createDataFrame([], LANDED_ATHLETE), spark.createDataFrame([], LANDED_GEAR)
    for table in (bronze.activities_table(landed), silver.silver_by_month(
            landed, silver.athlete_dimension(none[0]), silver.gear_dimension(none[1]))):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert plan.count("REPARTITION_BY_COL") == 1 and "REBALANCE" not in plan
