import datetime as dt

from pyspark.sql import functions as F

from activity_lake.functions import iso_week_year, parse_utc_instant, parse_wall_clock


def test_strict_instants_and_wall_clock(spark):
    # Made-up start date texts, valid and malformed.
    texts = ["2023-02-28T07:00:00Z", "2023-02-30T07:00:00Z", "", "31/12/2022 07:00",
             "2024-13-01T06:00:00Z", None, "2024-01-01T00:00:00+01:00", "2024-01-01T00:00:00.5Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(parse_utc_instant("s").alias("ts"), parse_wall_clock("s").alias("w")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].w == dt.datetime(2023, 2, 28, 7, 0)
    assert rows[0].ts is not None
    assert all(r.ts is None and r.w is None for r in rows[1:])


def test_iso_week_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 1),)], "d date")
    got = df.select(iso_week_year("d").alias("y"), F.weekofyear("d").alias("w")).collect()
    assert [(r.y, r.w) for r in got] == [(2025, 1), (2020, 53)]
