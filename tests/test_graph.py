"""Connected components and group detection against brute force on made-up points."""

import itertools
import random

import pytest

from activity_lake.operators import graph


def _brute_groups(points, max_s=300, max_d=0.002):
    parent = {p[0]: p[0] for p in points}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(points, 2):
        if a[1] != b[1] and abs(a[2] - b[2]) <= max_s and abs(a[3] - b[3]) <= max_d and abs(a[4] - b[4]) <= max_d:
            ra, rb = find(a[0]), find(b[0])
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for p in points:
        comps.setdefault(find(p[0]), []).append(p[0])
    return {i: min(c) for c in comps.values() if len(c) > 1 for i in c}


def test_group_detection_matches_brute_force(spark):
    rnd = random.Random(5)
    pts = []
    for i in range(1, 400):
        # A dense start (race), chains across cell borders, and scattered points.
        if i < 60:
            pts.append((i, rnd.randint(1, 30), 1000 + rnd.randint(0, 200), 47.0 + rnd.random() * 0.001, 8.0 + rnd.random() * 0.001))
        else:
            pts.append((i, rnd.randint(1, 30), rnd.randint(0, 20000), 47.0 + rnd.random() * 0.05, 8.0 + rnd.random() * 0.05))
    df = spark.createDataFrame(pts, "activity_id long, athlete_id long, t long, lat double, lng double")
    comps = graph.connected_components(graph.group_links(df))
    got = {r.vertex: r.component for r in comps.collect()}
    assert got == _brute_groups(pts)


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(100, 101)], "src long, dst long")
    got = {r.vertex: r.component for r in graph.connected_components(edges).collect()}
    assert all(got[i] == 1 for i in range(1, 31)) and got[101] == 100


def test_mass_start_over_cell_corners_matches_brute_force(spark):
    # Made-up mass start centred on a corner shared by eight cells, plus riders
    # of a single athlete on each side, so links cross every kind of border.
    rnd = random.Random(11)
    t0, lat0, lng0 = 300 * 40, 0.002 * 23000, 0.002 * 4000
    pts = []
    for i in range(1, 300):
        athlete = 7 if i % 5 == 0 else rnd.randint(1, 60)
        pts.append((i, athlete, t0 + rnd.randint(-200, 200), lat0 + (rnd.random() - 0.5) * 0.003,
                    lng0 + (rnd.random() - 0.5) * 0.003))
    df = spark.createDataFrame(pts, "activity_id long, athlete_id long, t long, lat double, lng double")
    links = graph.group_links(df)
    got = {r.vertex: r.component for r in graph.connected_components(links).collect()}
    assert got == _brute_groups(pts)
    # Far fewer edges than in-range pairs of different athletes.
    pairs = sum(1 for a, b in itertools.combinations(pts, 2)
                if a[1] != b[1] and abs(a[2] - b[2]) <= 300 and abs(a[3] - b[3]) <= 0.002 and abs(a[4] - b[4]) <= 0.002)
    assert links.count() < pairs / 4


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_few_athletes_along_faces_match_brute_force(spark, seed):
    # Made-up starts of two to four athletes scattered near cell faces, so that
    # single-athlete cells face each other and links hinge on the nearest points.
    rnd = random.Random(seed)
    athletes = rnd.randint(2, 4)
    pts = []
    for i in range(1, 160):
        dim = rnd.randrange(3)
        t = 300 * 10 + (rnd.uniform(-320, 320) if dim == 0 else rnd.uniform(5, 290))
        lat = 0.002 * 100 + (rnd.uniform(-0.0021, 0.0021) if dim == 1 else rnd.uniform(0.0001, 0.0019))
        lng = 0.002 * 300 + (rnd.uniform(-0.0021, 0.0021) if dim == 2 else rnd.uniform(0.0001, 0.0019))
        pts.append((i, rnd.randint(1, athletes), int(t), lat, lng))
    df = spark.createDataFrame(pts, "activity_id long, athlete_id long, t long, lat double, lng double")
    got = {r.vertex: r.component for r in graph.connected_components(graph.group_links(df)).collect()}
    assert got == _brute_groups(pts)


def test_long_chain_keeps_plans_and_estimates_small(spark):
    order = list(range(600))
    random.Random(3).shuffle(order)
    edges = spark.createDataFrame(list(itertools.pairwise(order)), "src long, dst long")
    comps = graph.connected_components(edges)
    assert {(r.vertex, r.component) for r in comps.collect()} == {(i, 0) for i in order}
    # An estimate that multiplies in every round soon fills the memory of the driver.
    assert comps._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**11
