import random
import re

import numpy as np

from activity_lake.llm import near_dedup
from activity_lake.llm.near_dedup import near_duplicates, shared_counts
from llm.odd_documents import frame, prose, rows


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(data, percent):
    """Components by comparing every pair."""
    sets = {d: shingles(t) for d, t, *_ in data if d is not None}
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {d: (len(sets[d]), label[d], label[d] == d) for d in sets}


def test_groups_equal_all_pairs(spark):
    data = rows()
    words = prose(9, 200).split()
    for i in range(40):  # copies edited more and more, in a chain
        words[(i * 5) % 200] = f"edit{i}"
        data.append((100 + i, " ".join(words), 0, "", 0, "en", "s"))
    got = near_duplicates(frame(spark, data), percent=85).collect()
    assert len(got) == len(data)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == expected(data, 85)
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_copies_of_an_absent_original_equal_all_pairs(spark):
    original, data = prose(9, 300).split(), []
    for i in range(250):
        random.seed(1000 + i)
        words = list(original)
        for at in random.sample(range(300), random.choice([3, 3, 4])):
            words[at] = f"edit{i}"
        data.append((i, " ".join(words), 0, "", 0, "en", "s"))
    got = near_duplicates(frame(spark, data), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(data, 85)


def test_empty_table(spark):
    assert near_duplicates(frame(spark, [])).collect() == []


def test_shared_counts_equal_plain_intersections():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, most, n)).astype(np.uint64) for most in (40, 4000) for n in (1, 30, 90) for _ in range(12)]
    expected = [[len(set(a.tolist()) & set(b.tolist())) for b in sets] for a in sets]
    got = shared_counts(sets, rare=4, columns=16)
    assert all(got[i][j] == expected[i][j] for i in range(len(sets)) for j in range(len(sets)) if i != j)


def test_families_of_several_tiles_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 2000)
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", 3)
    data = []
    for i in range(90):
        random.seed(2000 + i)
        words = prose(9 + i % 2, 100).split()
        for at in random.sample(range(100), random.choice([0, 1, 2, 3])):
            words[at] = f"edit{random.randrange(40)}"
        data.append((i, " ".join(words), 0, "", 0, "en", "s"))
    got = near_duplicates(frame(spark, data), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(data, 85)
