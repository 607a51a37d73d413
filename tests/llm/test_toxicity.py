"""Nearest labelled examples against cosines of all pairs in plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from activity_lake.llm.toxicity import BLOCK, build_index, toxicity_scores
from llm.odd_documents import frame, prose, rows


def counted(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower()))


def all_cosines(texts, examples):
    """For each text, its cosine with each (text, label) of `examples`."""
    known = [(counted(t), label) for t, label in examples]
    terms = {w for c, _ in known for w in c}
    n_toxic = sum(label for _, label in known)
    scale = {}
    for w in terms:
        held = sum(w in counted(t) for t in texts)
        toxic = sum(label for c, label in known if w in c)
        clean = sum(1 - label for c, label in known if w in c)
        preferred = (toxic / max(n_toxic, 1)) / ((clean + 1) / max(len(known) - n_toxic, 1))
        scale[w] = math.log((1 + len(texts)) / held) * math.log2(2 + preferred) ** 2

    def unit(c):
        v = {w: (1 + math.log(n)) * scale[w] for w, n in c.items() if w in terms}
        length = math.sqrt(sum(x * x for x in v.values())) or 1
        return {w: x / length for w, x in v.items()}

    vectors = [unit(c) for c, _ in known]
    return [[sum(x * v.get(w, 0) for w, x in unit(counted(t)).items()) for v in vectors] for t in texts]


def test_evidence_is_the_nearest_of_all_examples(spark):
    # Made-up insults in every sixth text; the others share only ordinary words with the examples.
    texts = [prose(i, 30 + i % 50) + (" grubling snotwick" if i % 6 == 0 else "") for i in range(150)]
    labels = [(i, int(i % 6 == 0)) for i in range(110)]
    got = toxicity_scores(frame(spark, [(i, t, 0, "", 0, "", "") for i, t in enumerate(texts)]),
                          spark.createDataFrame(labels, "doc_id long, toxic int"), k=5).collect()
    every = all_cosines(texts, [(texts[i], label) for i, label in labels])
    assert len(got) == 150
    for r in got:
        found = [every[r.doc_id][i] for i in r.evidence]
        assert found == pytest.approx(sorted(every[r.doc_id], reverse=True)[:5], abs=1e-5)
        assert r.doc_id < 110 or (r.score >= 0.5) == (r.doc_id % 6 == 0)


def test_examples_left_out_are_no_neighbours():
    rng = np.random.default_rng(5)
    terms, n = np.arange(900, dtype=np.uint64), 30 * BLOCK + 7
    vectors = [np.sort(rng.choice(900, rng.integers(1, 60), replace=False)) for _ in range(n)]
    lengths = np.array([len(v) for v in vectors])
    counts = rng.integers(1, 5, lengths.sum())
    index = build_index(np.arange(n), rng.integers(0, 2, n).astype(float), lengths, np.concatenate(vectors).astype(np.uint64),
                        counts, terms, rng.uniform(0.1, 5, 900))
    plain = np.zeros((n, 900))
    plain[np.repeat(np.arange(n), lengths), np.concatenate(vectors)] = 1 + np.log(counts)
    plain *= index.scale
    plain /= np.linalg.norm(plain, axis=1, keepdims=True)
    for _ in range(100):
        words = np.sort(rng.choice(920, rng.integers(1, 40), replace=False)).astype(np.uint64)
        known, weights = index.query(words, rng.integers(1, 5, len(words)))
        every = plain[:, known] @ weights
        (found, cosines), _ = index.nearest([(known, weights), (known[:1], weights[:1])], 15)
        best = np.sort(every)[::-1][:15]
        assert np.allclose(cosines, best[best > 0], atol=1e-6) and np.allclose(every[index.ids[found]], cosines, atol=1e-6)


def test_odd_examples(spark):
    # Labels for NULL and empty texts, copies, a repeated row, a missing document and a NULL id.
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0), (6, 1), (7, 0), (10, 0), (10, 0), (5, 1), (999, 1), (None, 1), (3, None)],
                                   "doc_id long, toxic int")
    got = toxicity_scores(frame(spark), labels).collect()
    assert len(got) == len(rows()) and all(0 <= r.score <= 1 for r in got)
    score = {r.doc_id: r.score for r in got}
    assert score[0] == score[1] and not [r for r in got if r.doc_id in (0, 1, 2) and r.evidence]
    assert all(6 in r.evidence and 7 not in r.evidence for r in got if r.doc_id in (6, 7, 8, 9))
