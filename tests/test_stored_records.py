"""Page schema record, data export and profiles as on record, over made-up rows."""

import datetime as dt
import json

from activity_lake.operators import history
from activity_lake.plans import  reports
from activity_lake.schemas import LANDED_ATHLETE

T = dt.datetime(2025, 2, 1)


def test_profile_as_on_record_at_the_start(spark, data_root):
    def fetch(day, weight):
        row = {f.name: None for f in LANDED_ATHLETE.fields}
        return {**row, "id": 1, "weight": weight, "landed_at": T + dt.timedelta(days=day)}

    versions = history.profile_versions(spark.createDataFrame([fetch(0, "70"), fetch(1, "70"), fetch(5, "68")], LANDED_ATHLETE))
    starts = [(1, 1, -1), (2, 1, 0), (3, 1, 4), (4, 1, 5), (5, 1, None), (6, None, 3), (7, 2, 3)]
    acts = spark.createDataFrame([(i, a, None if d is None else T + dt.timedelta(days=d)) for i, a, d in starts],
                                 "activity_id long, athlete_id long, start_date timestamp")
    got = {r.activity_id: r.weight for r in history.profile_at(acts, versions, ["weight"]).collect()}
    assert got == {1: None, 2: "70", 3: "70", 4: "68", 5: None, 6: None, 7: None}
    source = f"{data_root}/odd"
    whole = reports.profile_at_activity(spark, source)
    assert whole.count() == whole.select("activity_id").distinct().count() == reports.enriched_activities(spark, source).count()
