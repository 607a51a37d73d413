"""CSV round trip, catalog tables over lake files, JDBC publishing and lookups."""

import os

import pytest

from activity_lake.operators import bronze
from activity_lake.schemas import LANDED_ACTIVITY
from activity_lake.sources import files
from tests.fixtures import activity


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up awkward names: commas, quotes, tabs, line breaks, padding, Unicode, empty.
    names = ['a, b', 'say "hi"', "tab\there", "two\nlines", "  padded  ", "Ünïcødé 🔥", "", None, "back\\slash"]
    rows = [activity(i + 1, 10, "Run", "2024-05-01T06:00:00Z", 1234.5678901234567 * (i + 1), 60, 2.5,
                     1.0, "g1", [52.123456789, 13.0], name=n) for i, n in enumerate(names)]
    conformed = bronze.conform_activities(spark.createDataFrame(rows, LANDED_ACTIVITY))
    files.write_csv(conformed, f"{scratch}/csv")
    back = files.scan_csv(spark, f"{scratch}/csv", conformed.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(
        map(tuple, conformed.collect()), key=lambda r: r[0])


def scanned_rows(df):
    """Rows that the scans of an executed query hand on: those of the row groups read."""
    df.collect()
    def walk(plan):
        found = [plan] if plan.nodeName().startswith("Scan parquet") else []
        children = [plan.executedPlan()] if plan.nodeName() == "AdaptiveSparkPlan" else [
            plan.children().apply(i) for i in range(plan.children().size())]
        return found + [p for c in children for p in walk(c)]
    return sum(p.metrics().apply("numOutputRows").value() for p in walk(df._jdf.queryExecution().executedPlan()))
