"""Nothing that was landed is lost: made-up answers with the cases that used to lose rows."""

import datetime as dt
from activity_lake.plans import credentials
from activity_lake.plans.layers import refresh_layers
from activity_lake.schemas import LANDED_ATHLETE
from activity_lake.sources import files


def at(minute):
    return dt.datetime(2024, 1, 1, 0, minute)


def test_csv_keeps_texts_that_look_like_null(spark, scratch):
    rows = [("\\N",), ("\\\\N",), (None,), ("",), ("N",)]
    df = spark.createDataFrame(rows, "a string")
    files.write_csv(df, f"{scratch}/c")
    assert sorted(map(str, files.scan_csv(spark, f"{scratch}/c", df.schema).collect())) == sorted(map(str, df.collect()))


def test_late_profile_fetch_takes_its_place(spark, scratch):
    def fetched(name, day):
        row = {f.name: None for f in LANDED_ATHLETE.fields}
        return row | {"id": 1, "username": name, "landed_at": dt.datetime(2024, 1, day)}

    def versions(names):
        spark.createDataFrame([fetched(*n) for n in names], LANDED_ATHLETE).write.mode("overwrite").parquet(f"{scratch}/athlete_profiles.parquet")
        got = credentials.athlete_profile_history(spark, scratch).orderBy("valid_from").collect()
        return [(r.username, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got]

    assert versions([("a", 1), ("c", 9)]) == [("a", 1, 9), ("c", 9, None)]
    assert versions([("a", 1), ("c", 9), ("b", 5)]) == [("a", 1, 5), ("b", 5, 9), ("c", 9, None)]
