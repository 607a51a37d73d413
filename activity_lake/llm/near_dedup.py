"""Near-duplicate documents: one-permutation MinHash, banded buckets, star edges.

A document's set holds its distinct word shingles. One hash function deals the
set into 512 bins and keeps the smallest hash of each; an empty bin borrows
from a full one chosen by the bin's own random order, which leaves the chance
that two documents agree in a bin equal to their similarity. Bands of eight
bins make 64 bucket keys: two documents at similarity 0.85 miss each other in
all of them with a chance of about 1e-9.

Candidates within a bucket form a star: one centre is compared with all others.
The centre is the member that meets most others over all its buckets, for copies
edited independently differ less from their common original than from each other.
Most buckets are one group after that. In those that aren't, small ones compare
their few remaining pairs. Larger ones hold families of similar texts: these are
compared as whole sets, a tile of a family against another at a time, and each
tile reports one edge per linked member. So the rows that are moved stay about
proportional to the documents, and no two documents that share a bucket stay
uncompared unless other links already join them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.storage import stored
from activity_lake.llm.words import mix, odd_multipliers, shingle_hashes, word_blocks
from activity_lake.operators.graph import connected_components

BINS, ROWS_PER_BAND = 512, 8
# Members of a bucket up to which its remaining pairs are listed one by one.
SMALL_BUCKET = 16
# Shingles in one tile of a family, about; each set counts for some more, which bounds the sets too.
TILE_SHINGLES, SHINGLES_PER_SET = 1 << 17, 128
_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_BAND_BY = odd_multipliers(23, BINS // ROWS_PER_BAND, ROWS_PER_BAND)
_ORDER = np.random.default_rng(29)
_FIRST_TRIES = _ORDER.integers(0, BINS, (BINS, 12))
_RANK = np.argsort(_ORDER.random((BINS, BINS)), axis=1).astype(np.int16)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words than
    `width` has its whole word sequence as the only one, one without words none."""
    for block in word_blocks(texts):
        runs = shingle_hashes(block.hashes, width)
        for a, b in zip(block.splits[:-1], block.splits[1:]):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            else:
                yield shingle_hashes(block.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted non-empty set; empty bins are densified."""
    bins = (shingles >> _BIN_SHIFT).astype(np.int64)
    first = np.ones(len(bins), bool)
    first[1:] = bins[1:] != bins[:-1]
    values, full, source = np.zeros(BINS, np.uint64), np.zeros(BINS, bool), np.arange(BINS)
    values[bins[first]], full[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~full)
    for tried in _FIRST_TRIES.T:
        if not len(empty):
            break
        to = tried[empty]
        source[empty[full[to]]] = to[full[to]]
        empty = empty[~full[to]]
    if len(empty):
        to = np.flatnonzero(full)
        source[empty] = to[_RANK[np.ix_(empty, to)].argmin(axis=1)]
    return values[source]


def band_keys(signed: np.ndarray) -> np.ndarray:
    """One bucket key per band of a signature."""
    return mix((signed.reshape(-1, ROWS_PER_BAND) * _BAND_BY).sum(axis=1, dtype=np.uint64))


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], [np.zeros(0, np.uint64)]
            for s in shingle_sets(batch["text"], width):
                sizes.append(len(s))
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                if len(s):
                    bands.append(band_keys(signature(s)))
            splits = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64) > 0)]) * len(_BAND_BY)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(splits, pa.int32()), pa.array(np.concatenate(bands).view(np.int64)))],
                ["id", "n_shingles", "set_key", "bands"])
    return run


def _confirmed(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(shingle_sets(batch["src_text"], width), shingle_sets(batch["dst_text"], width)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["src", "dst"]).filter(pa.array(linked, pa.bool_()))
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array((s.tobytes() for s in shingle_sets(batch["text"], width)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["tile"], batch["family"], batch["tiles"], sets],
                                             ["id", "tile", "family", "tiles", "shingles"])
    return run


def shared_counts(sets: list[np.ndarray], rare: int = 8, columns: int = 1 << 12) -> np.ndarray:
    """How many members every two sets share. Rare members are paired one by one, common ones by matrix products."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(member, kind="stable")
    member, owner = member[order], owner[order]
    few = times[member] <= rare
    at, who = member[few], owner[few]
    shared = np.zeros(n * n, np.int64)
    for step in range(1, rare):
        same = np.flatnonzero(at[step:] == at[:-step])
        shared += np.bincount(who[same] * n + who[same + step], minlength=n * n)
    shared = shared.reshape(n, n)
    shared = shared + shared.T
    common, column = np.unique(member[~few], return_inverse=True)
    owner = owner[~few]
    for first in range(0, len(common), columns):
        inside = (column >= first) & (column < first + columns)
        holds = np.zeros((n, min(columns, len(common) - first)), np.float32)
        holds[owner[inside], column[inside] - first] = 1
        shared += np.rint(holds @ holds.T).astype(np.int64)
    return shared


def _linked_in_tiles(percent: int):
    def run(tiles: pd.DataFrame) -> pd.DataFrame:
        tiles = tiles.sort_values("id")
        sets = [np.frombuffer(s, np.uint64) for s in tiles["shingles"]]
        sizes, both = np.array([len(s) for s in sets]), shared_counts(sets)
        linked = (both > 0) & (100 * both >= percent * (sizes[:, None] + sizes - both))
        label, before = np.arange(len(sets)), None
        np.fill_diagonal(linked, True)
        while before is None or (label != before).any():
            before = label
            label = np.where(linked, label, len(sets)).min(axis=1)
            label = label[label]
        ids = tiles["id"].to_numpy()
        return pd.DataFrame({"src": ids[label], "dst": ids})[label != np.arange(len(sets))]
    return run


def _links_in_families(members: DataFrame, texts: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links among the members (bucket, id) of large buckets; buckets that share a member are one family."""
    first = members.groupBy("bucket").agg(F.min("id").alias("src"))
    families = stored(connected_components(members.join(first, "bucket").select("src", F.col("id").alias("dst"))).join(
        sizes.select(F.col("id").alias("vertex"), "n_shingles"), "vertex"), "families")
    tiles = F.ceil(F.sum(F.col("n_shingles") + SHINGLES_PER_SET) / TILE_SHINGLES).cast("int").alias("tiles")
    placed = families.join(families.groupBy("component").agg(tiles), "component").select(
        F.col("vertex").alias("id"), F.col("component").alias("family"), "tiles",
        F.pmod(F.xxhash64("vertex"), F.col("tiles")).cast("int").alias("tile"))
    sets = texts.join(placed, "id").select("id", "text", "tile", "family", "tiles").mapInArrow(
        _sets(width), "id long, tile int, family long, tiles int, shingles binary")
    # Each tile meets every other one, and a family of one tile meets itself.
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: (t != F.col("tile")) | (F.col("tiles") == 1))
    met = sets.withColumn("other", F.explode(others)).select(
        "id", "shingles", "family", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))
    return met.groupBy("family", "a", "b").applyInPandas(_linked_in_tiles(percent), "src long, dst long")


def _confirmed_links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    with_texts = pairs.join(texts.toDF("src", "src_text"), "src").join(texts.toDF("dst", "dst_text"), "dst")
    return with_texts.mapInArrow(_confirmed(width, percent), "src long, dst long")


def _undecided(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of buckets that `links` leave in several groups, with their groups and bucket sizes."""
    labels = connected_components(links).select(F.col("vertex").alias("id"), "component")
    grouped = stored(members.join(labels, "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("label")), "grouped-members")
    several = grouped.groupBy("bucket").agg(F.min("label").alias("a"), F.max("label").alias("b"), F.count("*").alias("n"))
    return stored(grouped.join(several.where("a != b").select("bucket", "n"), "bucket"), "undecided-members")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, n_shingles, component_id and kept.

    Documents are linked when 100 * shared >= percent * all distinct shingles;
    a component joins linked documents transitively, is named by its smallest
    id, and keeps that document. Texts that are NULL, empty or without words
    are linked with nothing. Rows that repeat an id stand or fall together; a
    NULL id is linked with nothing, has no component and is kept. Other
    columns are ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures(width), "id long, n_shingles long, set_key binary, bands array<long>"),
                    "signatures")
    usable = signed.where("set_key IS NOT NULL AND id IS NOT NULL")
    copies = stored(usable.groupBy("set_key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                    .where("first_id != last_id").select("set_key", "first_id"), "copied-sets")
    first = F.coalesce("first_id", "id")
    distinct_sets = usable.join(copies, "set_key", "left").where(F.col("id") == first)
    rows = distinct_sets.select("id", F.explode("bands").alias("bucket"))
    crowds = stored(rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("a"), F.max("id").alias("b"))
                    .where("a != b").select("bucket", "n"), "crowded-buckets")
    members = stored(rows.join(crowds, "bucket"), "bucket-members")
    mates = stored(members.groupBy("id").agg(F.sum("n").alias("mates")), "bucket-mates")
    texts = stored(texts.join(mates.select("id"), "id", "left_semi"), "candidate-texts")

    members = members.select("bucket", "id")
    centres = stored(members.join(mates, "id").groupBy("bucket").agg(F.min(F.struct(
        (-F.col("mates")).alias("fewest"), "id")).alias("first")).select("bucket", F.col("first.id").alias("centre")), "centres")
    ends = F.least("centre", "id").alias("src"), F.greatest("centre", "id").alias("dst")
    star = stored(members.join(centres, "bucket").where("id != centre").select(*ends).distinct(), "star-pairs")
    links = stored(_confirmed_links(star, texts, width, percent), "star-links")

    undecided = _undecided(members, links)
    small = undecided.where(F.col("n") <= SMALL_BUCKET)
    pairs = small.select("bucket", F.col("id").alias("src"), F.col("label").alias("src_label")).join(
        small.select("bucket", F.col("id").alias("dst"), F.col("label").alias("dst_label")), "bucket").where(
        "src < dst AND src_label != dst_label").select("src", "dst").distinct().join(star, ["src", "dst"], "left_anti")
    links = links.unionByName(stored(_confirmed_links(pairs, texts, width, percent), "pair-links"))
    large = undecided.where(F.col("n") > SMALL_BUCKET).select("bucket", "id")
    links = links.unionByName(stored(_links_in_families(large, texts, usable, width, percent), "family-links"))

    labels = connected_components(links)
    found = signed.select("id", "n_shingles", "set_key").join(copies, "set_key", "left").withColumn("vertex", first)
    found = found.join(labels, "vertex", "left").withColumn("component_id", F.coalesce("component", "vertex"))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
