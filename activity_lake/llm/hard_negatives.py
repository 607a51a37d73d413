"""Hard negatives for contrastive training, by exact search along shared lists.

Anchors are clustered by direction. For an item, the angle to a cluster's centre
less the widest angle of the cluster's members bounds its inner product with
every member. Items are sorted by that bound once per cluster, and all members
walk the same list. A member leaves it when no item further on can enter its
result, so results are exact.

The search runs over the items where they lie; anchors come to them in blocks of
bounded size, and only the best few of each task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.llm.storage import stored

ANCHORS_PER_BLOCK = 1 << 14
ITEMS_PER_LIST = 1 << 16
ITEMS_PER_STEP = 1 << 11
# Doubles hold whole numbers below this exactly.
EXACT = 1 << 53
NONE = np.iinfo(np.int64).min


class Clusters(NamedTuple):
    """Anchors of one block: the cluster of each, unit centres and the widest angle in each cluster."""

    of: np.ndarray
    centres: np.ndarray
    widest: np.ndarray


class Search(NamedTuple):
    """What to find: for each row, the `k` best items for anchor `anchor[i]` with scores from `low[i]` to `high[i]`,
    of the anchor's own label or of all others."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


def whole_vectors(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """Components times `scale`, rounded down; shorter vectors are padded with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def directions(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors (zero for zero vectors) and lengths."""
    norms = np.sqrt((x * x).sum(axis=1))
    return x / np.where(norms > 0, norms, 1)[:, None], norms


def _angles(unit: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit @ centres.T, -1, 1))


def cluster_directions(x: np.ndarray, passes: int = 8) -> Clusters:
    """Spherical k-means with about the square root of as many clusters as vectors."""
    unit, _ = directions(x)
    k = max(1, int(len(x) ** 0.5))
    centres = unit[np.linspace(0, len(x) - 1, k).astype(int)]
    for _ in range(passes):
        of = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, of, unit)
        moved, norms = directions(sums)
        centres = np.where(norms[:, None] > 0, moved, centres)
    of = (unit @ centres.T).argmax(axis=1)
    widest = np.zeros(k)
    np.maximum.at(widest, of, _angles(unit, centres)[np.arange(len(x)), of])
    return Clusters(of, centres, widest)


def _merged(found: np.ndarray, more: np.ndarray, k: int) -> np.ndarray:
    """The `k` largest of both, row by row, largest first."""
    both = np.concatenate([found, more], axis=1)
    if both.shape[1] > k:
        both = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
    return -np.sort(-both, axis=1)


def walk(search: Search, anchors: tuple, clusters: Clusters, items: tuple, worst: np.ndarray) -> tuple:
    """The best items of one list for each row of `search`: (row, item id, score).

    `anchors` and `items` are (ids, labels, vectors). `worst` is a score that a
    row's k-th best item is known to reach; items below it are not needed.
    """
    ids, labels, x = items
    by_id = np.argsort(ids, kind="stable")
    n = len(ids)
    place = np.empty(n, np.int64)
    place[by_id] = n - 1 - np.arange(n)  # of equal scores the smaller id comes first
    unit, norms = directions(x)
    angles = _angles(unit, clusters.centres)
    anchor_norms = directions(anchors[2])[1]
    rows, keys = [], []
    in_cluster = clusters.of[search.anchor]
    for c in np.unique(in_cluster):
        bound = norms * np.cos(np.maximum(angles[:, c] - clusters.widest[c], 0))
        order = np.argsort(-bound, kind="stable")
        walking = np.flatnonzero(in_cluster == c)
        best = np.full((len(walking), search.k), NONE)
        left = np.arange(len(walking))
        for at in range(0, n, ITEMS_PER_STEP):
            # One more than the bound covers the rounding of angles.
            reach = anchor_norms[search.anchor[walking[left]]] * bound[order[at]] * (1 + 1e-9) + 1
            kth = best[left, -1]
            needed = np.maximum(np.where(kth == NONE, -np.inf, kth // n), worst[walking[left]])
            left = left[reach >= np.maximum(needed, search.low[walking[left]])]
            if not len(left):
                break
            step, row = order[at:at + ITEMS_PER_STEP], walking[left]
            members, of_row = np.unique(search.anchor[row], return_inverse=True)
            scores = (anchors[2][members] @ x[step].T).astype(np.int64)[of_row]
            who = search.anchor[row]
            fits = (anchors[1][who][:, None] == labels[step]) == search.same_label
            fits &= (scores >= search.low[row][:, None]) & (scores <= search.high[row][:, None])
            fits &= anchors[0][who][:, None] != ids[step]
            best[left] = _merged(best[left], np.where(fits, scores * n + place[step], NONE), search.k)
        at_row, _ = found = np.nonzero(best != NONE)
        rows.append(walking[at_row])
        keys.append(best[found])
    if not rows:
        return (np.zeros(0, np.int64),) * 3
    keys = np.concatenate(keys)
    return np.concatenate(rows), ids[by_id[n - 1 - keys % n]], keys // n


def _best(row: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple:
    """The first `k` of each row by score, then by id."""
    order = np.lexsort((ids, -scores, row))
    row, ids, scores = row[order], ids[order], scores[order]
    first = np.searchsorted(row, row)
    kept = np.arange(len(row)) - first < k
    return row[kept], ids[kept], scores[kept]


def _searched(search: Search, anchors: tuple, clusters: Clusters, scale: int):
    width = anchors[2].shape[1]
    longest = float(directions(anchors[2])[1].max(initial=0))

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids, labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "label"))
            x = whole_vectors(batch["vector"], scale, width)
            largest = int(longest * float(directions(x)[1].max(initial=0))) + 2
            if largest >= EXACT:
                raise ValueError(f"inner products of {largest:.0e} are too large to be compared exactly")
            # A score and a place in the list share one 64-bit number.
            size = min(ITEMS_PER_LIST, (1 << 62) // largest)
            for at in range(0, len(ids), size):
                yield ids[at:at + size], labels[at:at + size], x[at:at + size]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, np.int64),) * 3
        worst = np.full(len(search.anchor), -np.inf)
        for items in lists(batches):
            more = walk(search, anchors, clusters, items, worst)
            best = _best(*(np.concatenate(pair) for pair in zip(best, more)), search.k)
            last = np.flatnonzero(np.bincount(best[0], minlength=len(worst)) == search.k)
            worst[last] = best[2][np.searchsorted(best[0], last, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in best], ["row", "item_id", "score"])
    return run


def _found(items: DataFrame, search: Search, anchors: tuple, clusters: Clusters, scale: int) -> DataFrame:
    """The `k` best items of each row of `search` over all `items`: row, item_id, score and rank."""
    best = items.mapInArrow(_searched(search, anchors, clusters, scale), "row long, item_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.col("score").desc(), "item_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= search.k)


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].combine_chunks().to_numpy(zero_copy_only=False) for name in names]


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """Negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    `anchors` says which rows are anchors. A row's score is its inner product
    with the anchor, of components times `scale` rounded down. An anchor's
    positives are its best `positives` other rows of the same label. A negative
    has another label and scores from `low` to `high` per cent of the positive.
    The best `negatives` of them are returned; of equal scores the smaller id wins.

    Labels are whole numbers. Rows with a NULL id, label or vector, or with any
    NULL, NaN or infinite component, take no part. Of rows that repeat an id the
    one with the smallest label and vector counts. Shorter vectors are padded with
    zeros. Scores must stay below 2**53. An anchor without positives has no rows.
    Other columns are ignored. An empty table gives an empty result.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.withColumn("is_anchor", F.coalesce(anchors, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), "is_anchor").where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    usable = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select(
        "id", "row.*"), "vectors")
    n_anchors, width = usable.agg(F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    items, blocks = usable.select("id", "label", "vector"), -(-n_anchors // ANCHORS_PER_BLOCK)
    parts = []
    for block in range(blocks):
        own = items.where(usable["is_anchor"] & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).toArrow()
        if not own.num_rows:
            continue
        ids, labels = _columns(own, "id", "label")
        at = (ids, labels, whole_vectors(own["vector"], scale, width))
        clusters = cluster_directions(at[2])
        everyone = np.arange(len(ids))
        near = Search(everyone, np.full(len(ids), -np.inf), np.full(len(ids), np.inf), True, positives)
        anchor, positive, score = _columns(
            _found(items, near, at, clusters, scale).select("row", "item_id", "score").toArrow(), "row", "item_id", "score")
        bands = Search(anchor, -(-low * score // 100), high * score // 100, False, negatives)
        of_row = items.sparkSession.createDataFrame(pa.table({
            "row": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}))
        found = _found(items, bands, at, clusters, scale).join(of_row, "row")
        parts.append(stored(found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                                         F.col("item_id").alias("negative_id"), "positive_score",
                                         F.col("score").alias("negative_score")), "hard-negatives"))
    empty = items.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, parts) if parts else empty
