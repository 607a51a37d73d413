"""Small landed inputs built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from activity_lake.schemas import LANDED_ACTIVITY, LANDED_ATHLETE, LANDED_GEAR

T0 = dt.datetime(2025, 2, 1, 6, 0, 0)


def activity(id, athlete_id, sport, start, distance, moving, speed, elev, gear, latlng,
             landed=T0, source="athlete=10/activities_page_1.json", **extra):
    row = {f.name: None for f in LANDED_ACTIVITY.fields}
    row.update(id=id, athlete=None if athlete_id is None else {"id": athlete_id, "resource_state": 1},
               sport_type=sport, start_date=start, start_date_local=start, distance=distance,
               moving_time=moving, elapsed_time=moving, average_speed=speed, total_elevation_gain=elev,
               gear_id=gear, start_latlng=latlng, end_latlng=latlng, resource_state=2,
               source_file=source, landed_at=landed)
    row.update(extra)
    return row


def edge_activities(spark):
    """Nine landed rows over two pages: a duplicate, an invalid copy, NULL and
    empty gear, an unknown athlete and gear, missing and short coordinates."""
    p2 = {"landed": T0 + dt.timedelta(seconds=1), "source": "athlete=10/activities_page_2.json"}
    rows = [
        activity(1, 10, "Run", "2024-12-30T06:00:00Z", 10000.0, 2400, 4.0, 100.0, "g1", [52.5, 13.4]),
        activity(2, 10, "Ride", "2024-12-30T23:30:00Z", 30000.0, 3600, 8.0, 450.0, "b1", [48.1, 11.6]),
        activity(3, 10, "Walk", "2025-01-01T00:00:00Z", 2000.0, 1800, 1.0, None, None, [51.5, -0.1]),
        activity(4, 10, "Yoga", "2025-01-02T07:00:00Z", 0.0, 1800, 0.0, 0.0, "g2", []),
        activity(7, 10, None, "2025-01-01T08:00:00Z", 0.0, 1800, 2.5, 25.0, "", [1.0]),
        activity(1, 10, "Run", "2024-12-30T06:00:00Z", 10000.0, 2400, 4.0, 100.0, "g1", [52.5, 13.4], **p2),
        activity(5, 10, "Run", "2025-01-03T07:00:00Z", None, 600, None, None, None, None, **p2),
        activity(6, 99, "Run", "2021-01-01T12:00:00Z", 9999.0, 0, 0.0, 0.0, "g404", [], **p2),
        activity(7, 10, None, "2025-01-01T08:00:00Z", 5000.0, 1800, 2.5, 25.0, "", [1.0], **p2),
    ]
    return spark.createDataFrame(rows, LANDED_ACTIVITY)


def edge_athletes(spark):
    row = {f.name: None for f in LANDED_ATHLETE.fields}
    row.update(id=10, username="edge", created_at="2020-01-01T00:00:00Z", landed_at=T0)
    return spark.createDataFrame([row], LANDED_ATHLETE)


def edge_gear(spark):
    rows = []
    for gid, dist in (("g1", 500000.0), ("g2", 1000.0), ("b1", 2000000.0)):
        row = {f.name: None for f in LANDED_GEAR.fields}
        row.update(id=gid, name=gid.upper(), distance=dist, landed_at=T0)
        rows.append(row)
    return spark.createDataFrame(rows, LANDED_GEAR)
