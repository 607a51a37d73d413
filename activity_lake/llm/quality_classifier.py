"""Quality scores from a generalised additive model with pairwise interactions.

Every feature of a text's form is cut into quantile bins. The model is a sum
of lookup tables: one per feature, and one per chosen pair of features. They
are learnt by cyclic boosting: round after round, each table in turn gets a
small step from a shallow tree fitted to what the others leave unexplained.
Scoring a document adds up one entry per table, so every score can be read
as a sum of named contributions.

The model is fitted on at most `max_examples` labelled documents, those whose
ids hash lowest; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.storage import stored
from activity_lake.llm.text_features import FEATURES, form_features


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; `pairs` are indexed by both bins."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 of each row."""
        if not self.edges:
            return np.full(len(x), 1 / (1 + np.exp(-self.base)))
        b, total = self.bins(x), np.full(len(x), self.base)
        for j, table in enumerate(self.single):
            total += table[b[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    return g * g / (h + ridge)


def _best_cut(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best cut of ordered bins into two leaves."""
    if len(g) < 2:
        return 0.0, 0
    left, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left, left_h, ridge) + _gain(g.sum() - left, h.sum() - left_h, ridge) - _gain(g.sum(), h.sum(), ridge)
    return float(gains.max()), int(gains.argmax()) + 1


def _tree_step(g: np.ndarray, h: np.ndarray, ridge: float, leaves: int) -> np.ndarray:
    """Newton step per bin of a tree of few leaves over ordered bins."""
    parts = [(0, len(g))]
    for _ in range(leaves - 1):
        cuts = [(*_best_cut(g[a:b], h[a:b], ridge), k) for k, (a, b) in enumerate(parts)]
        gain, at, k = max(cuts)
        if gain <= 1e-9:
            break
        a, b = parts.pop(k)
        parts += [(a, a + at), (a + at, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + ridge)
    return out


def _pair_step(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and Newton step of the best four-leaf tree that cuts one feature,
    then the other on either side."""
    best, step = 0.0, np.zeros_like(g)
    for turned in (False, True):
        gg, hh = (g.T, h.T) if turned else (g, h)
        for at in range(1, len(gg)):
            sides = [(slice(0, at), gg[:at].sum(0), hh[:at].sum(0)), (slice(at, None), gg[at:].sum(0), hh[at:].sum(0))]
            cuts = [_best_cut(a, b, ridge) for _, a, b in sides]
            gain = sum(c[0] + _gain(a.sum(), b.sum(), ridge) for c, (_, a, b) in zip(cuts, sides))
            gain -= _gain(g.sum(), h.sum(), ridge)
            if gain > best + 1e-9:
                best, grid = gain, np.zeros_like(gg)
                for (rows, a, b), (_, cut) in zip(sides, cuts):
                    for part in (slice(0, cut), slice(cut, None)):
                        if b[part].size:
                            grid[rows, part] = a[part].sum() / (b[part].sum() + ridge)
                step = grid.T if turned else grid
    return best, step


def fit_additive_model(x: np.ndarray, y: np.ndarray, max_bins: int = 24, rounds: int = 120, rate: float = 0.15,
                       n_pairs: int = 6, leaves: int = 4, ridge: float = 4.0) -> AdditiveModel:
    """Fit on rows x with labels y (0 or 1). Without both labels, the score is constant."""
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    if len(np.unique(y)) < 2:
        return AdditiveModel(base)
    quantiles = np.linspace(0, 1, max_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x[:, j], quantiles)) for j in range(x.shape[1])]
    model = AdditiveModel(base, edges, [np.zeros(len(e) + 1) for e in edges])
    b, total = model.bins(x), np.full(len(y), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, np.maximum(p * (1 - p), 1e-6)

    for _ in range(rounds):
        for j, table in enumerate(model.single):
            g, h = (np.bincount(b[:, j], s, len(table)) for s in slopes())
            step = rate * _tree_step(g, h, ridge, leaves)
            table += step
            total += step[b[:, j]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = len(model.single[i]), len(model.single[j])
        cell = b[:, i] * shape[1] + b[:, j]
        return cell, *(np.bincount(cell, s, shape[0] * shape[1]).reshape(shape) for s in slopes())

    by_gain = sorted(((-_pair_step(*grid(i, j)[1:], ridge)[0], i, j) for i, j in combinations(range(x.shape[1]), 2)))
    chosen = [(i, j) for gain, i, j in by_gain[:n_pairs] if gain < 0]
    model.pairs = {(i, j): np.zeros((len(model.single[i]), len(model.single[j]))) for i, j in chosen}
    for _ in range(rounds // 4):
        for (i, j), table in model.pairs.items():
            cell, g, h = grid(i, j)
            step = rate * _pair_step(g, h, ridge)[1]
            table += step
            total += step.ravel()[cell]
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.concatenate([np.zeros((0, len(FEATURES))), *form_features(batch["text"])])
        yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, rows.T.copy())], ["id", *FEATURES])


def _scores(model: AdditiveModel):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"id": rows["id"], "score": model.score(rows[list(FEATURES)].to_numpy())})
    return run


def quality_scores(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", max_examples: int = 40_000) -> DataFrame:
    """One row per document: its id and score, the probability of label 1.

    `examples` holds ids with labels 0 or 1 of the documents to learn from;
    NULL labels are skipped. NULL and empty texts are scored as texts without
    words. Repeated rows are scored each for itself. Other columns are ignored.
    Without examples of both labels, every score is the smoothed share of label 1.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, " + ", ".join(f"{f} double" for f in FEATURES)
    features = stored(texts.mapInArrow(_features, schema), "form-features")
    labels = examples.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("double").alias("label"))
    # At most max_examples rows of two numbers reach every task.
    sample = labels.where("id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("id"), "id", "label").limit(max_examples)
    known = features.join(F.broadcast(sample), "id").limit(2 * max_examples).toPandas().sort_values(["id", "label"])
    model = fit_additive_model(known[list(FEATURES)].to_numpy(), known["label"].to_numpy())
    return features.mapInPandas(_scores(model), "id long, score double").withColumnRenamed("id", id_col)
