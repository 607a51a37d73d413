import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from activity_lake.llm import hard_negatives as module
from activity_lake.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id string"


def made_up(n, seed=3, dims=6):
    """Clustered vectors with copies, NULLs, NaN, infinite and zero ones, and repeated ids."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dims))
    out = []
    for i in range(n):
        x = [float(v) for v in (centres[i % 5] + rng.normal(size=dims) * 0.6).astype(np.float32)]
        if i % 11 == 0:
            x = [0.5] * dims  # many equal vectors
        out.append([i, x, int(rng.integers(0, 3)), "clash", None])
    out[12][1], out[13][1], out[14][2] = None, [*out[13][1][:-1], None], None
    out[15][1], out[16][1] = [math.nan] * dims, [math.inf] * dims
    out[17][1], out[18][1] = [0.0] * dims, out[18][1][:2]
    return [tuple(r) for r in out] + [tuple(out[20]), (None, [1.0] * dims, 1, "", "")]


def by_hand(data, every):
    usable = {}
    for i, x, label, *_ in data:
        if None not in (i, x, label) and all(v is not None and math.isfinite(v) for v in x):
            usable[i] = (label, [math.floor(256 * v) for v in x])
    score = lambda a, b: sum(p * q for p, q in zip(usable[a][1], usable[b][1]))
    out = set()
    for a in (a for a in usable if a % every == 0):
        ranked = sorted((i for i in usable if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in ranked if usable[i][0] == usable[a][0]][:5]:
            top = score(a, p)
            fits = [i for i in ranked if usable[i][0] != usable[a][0] and 30 * top <= 100 * score(a, i) <= 90 * top]
            out |= {(a, p, k + 1, i, top, score(a, i)) for k, i in enumerate(fits[:10])}
    return out


@pytest.mark.parametrize("limits", [{}, {"ITEMS_PER_LIST": 50, "ITEMS_PER_STEP": 7, "ANCHORS_PER_BLOCK": 20}])
def test_equals_comparing_all(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(module, name, value)
    data = made_up(400)
    got = hard_negatives(spark.createDataFrame(data, SCHEMA), F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand(data, 10)


def test_lists_end_early():
    """Members stop long before the end of a list whose items point in many directions."""
    rng = np.random.default_rng(4)
    x = np.floor(256 * rng.normal(size=(20_000, 3)))
    seen = []
    anchors = (np.arange(50), np.zeros(50, np.int64), x[:50])

    class Watched(np.ndarray):
        def __getitem__(self, at):
            seen.append(np.size(at))
            return np.asarray(self)[at]

    everything = module.Search(np.arange(50), np.full(50, -np.inf), np.full(50, np.inf), True, 5)
    items = (np.arange(20_000), np.zeros(20_000, np.int64), x)
    watched = (items[0], items[1].view(Watched), items[2])
    clusters = module.cluster_directions(x[:50])
    module.walk(everything, anchors, clusters, watched, np.full(50, -np.inf))
    assert sum(seen) < 0.7 * 20_000 * len(clusters.centres)


def test_too_large_scores_are_refused(spark):
    rows = [(i, [1e12, 1.0], i % 2, "", "") for i in range(4)]
    with pytest.raises(Exception, match="too large"):
        hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") >= 0).collect()


def test_no_anchor_and_empty_table(spark):
    some = spark.createDataFrame(made_up(30), SCHEMA)
    assert hard_negatives(some, F.lit(False)).collect() == []
    assert hard_negatives(some.limit(0), F.lit(True)).collect() == []
