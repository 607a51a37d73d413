"""Packing tokenised documents into training sequences of even attention cost.

A piece of n tokens costs n + n^2 / (6 * width): the linear layers of a
transformer of that width, and attention within the piece. Pieces go, longest
first, to the cheapest sequence that still has room for them, so that no
sequence keeps its peers waiting in a training step.

A group of pieces gets exactly as many places as it has tokens: full sequences,
and for the rest some shorter ones whose lengths are powers of two. A piece that
fits nowhere whole fills the roomiest sequence and goes on as a shorter piece.
All sequences end full, and none needs padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.packing import document_ids

# Texts of one group, at most about this many bytes in all; a token takes one byte or more.
GROUP_BYTES = 1 << 25
ROWS_PER_BATCH = 1 << 9


def attention_cost(n: np.ndarray | int, width: int) -> np.ndarray | float:
    """Cost of a piece of n tokens, in units of one token's linear layers."""
    return n + n * n / (6 * width)


def capacities(tokens: int, size: int) -> np.ndarray:
    """Sequence lengths that add up to `tokens`: full ones, then powers of two."""
    rest = tokens % size
    short = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return np.array([size] * (tokens // size) + short, np.int64)


def balance(lengths: list[int], size: int, width: int) -> list[tuple[int, int, int, int, int]]:
    """(piece, tokens of it before the cut, length, sequence, offset) for pieces of at most `size` tokens."""
    room = capacities(sum(lengths), size)
    whole, cost = room.copy(), np.zeros(len(room))
    waiting = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    out = []
    while waiting:
        n, piece, start = heapq.heappop(waiting)
        n = -n
        to = int(np.where(room >= n, cost, np.inf).argmin())
        if room[to] < n:
            to = int(room.argmax())
            taken = int(room[to])
            heapq.heappush(waiting, (taken - n, piece, start + taken))
            n = taken
        out.append((piece, start, n, to, int(whole[to] - room[to])))
        room[to] -= n
        cost[to] += attention_cost(n, width)
    return out


def _tokenised(ranks_path: str, size: int, separator: int):
    names = ["id", "doc_tokens", "start", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch, out = whole.slice(at, ROWS_PER_BATCH), []
                for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                    ids = document_ids(text.as_py(), ranks_path, separator)
                    out += [(doc, len(ids), s, ids[s:s + size].tobytes()) for s in range(0, len(ids), size)]
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
    return run


def _sequences(size: int, width: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", kind="stable")
        placed = balance([len(ids) // 4 for ids in group["ids"]], size, width)
        piece, cut, length, sequence, offset = (np.array(c, np.int64) for c in zip(*placed))
        doc, doc_tokens, start, ids = (group[c].array[piece] for c in ("id", "doc_tokens", "start", "ids"))
        return pd.DataFrame({
            "id": doc, "start": start + cut, "length": length, "doc_tokens": doc_tokens,
            "sequence_id": (group["part"].iloc[0].astype(np.int64) << 32) + sequence, "offset": offset,
            "ids": [b[4 * c:4 * (c + n)] for b, c, n in zip(ids, cut, length)]})
    return run


def pack_evenly(docs: DataFrame, ranks_path: str, size: int = 2048, separator: int = 1, width: int = 1024,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, start, length, doc_tokens, sequence_id, offset and ids.

    A document's tokens end with the separator. `start` counts its tokens before
    the piece, `offset` those of the sequence; `ids` holds the piece's token ids
    as little-endian 32-bit numbers. Every token lies in exactly one piece. A NULL
    or empty text is the separator alone. Repeated rows and rows with a NULL id are
    packed each for itself. Other columns are ignored. An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    size_of_texts = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    parts = -(-size_of_texts // GROUP_BYTES) or 1
    pieces = texts.mapInArrow(_tokenised(ranks_path, size, separator), "id long, doc_tokens long, start long, ids binary")
    pieces = pieces.withColumn("row", F.monotonically_increasing_id())
    packed = pieces.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts))).groupBy("part").applyInPandas(
        _sequences(size, width),
        "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    return packed.withColumnRenamed("id", id_col)


def sequence_ids(packed: DataFrame) -> DataFrame:
    """The training sequences of `pack_evenly`: sequence_id, and all its token ids as little-endian 32-bit numbers."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(in_order, F.lit(b""), lambda all_before, piece: F.concat(all_before, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
