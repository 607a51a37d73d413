"""Packing tokenised documents into training sequences by the sum-of-squares rule.

A document's tokens end with one separator token. Only a document longer than
a sequence is cut: into full sequences, its first piece taking the remainder.
Each piece goes where the sum over gap sizes of (open sequences with that
gap)^2 becomes smallest, which keeps gaps of many sizes open and so finds a
close fit for most later pieces; among equals the tightest fit wins.

Texts are read once and never shuffled: packing moves only the pieces'
lengths, in groups of bounded size, each packed by one task.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.storage import stored

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_PER_GROUP = 1 << 15
ROWS_PER_BATCH = 1 << 11


def byte_bpe_ranks(folder: str | None = None) -> str:
    """Path of the byte-level BPE rank file in `folder` (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def added_tokens(ranks_path: str) -> dict[str, int]:
    """Tokens beside the ranks, such as `<|endoftext|>`, from the tokenizer's JSON file in the same folder."""
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as f:
        return {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}


@lru_cache(maxsize=2)
def encoder(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added_tokens(ranks_path))


def document_ids(text: str | None, ranks_path: str, separator: int) -> np.ndarray:
    """A document's token ids and the separator; an added token in the text is its one id."""
    ids = encoder(ranks_path).encode(text or "", allowed_special="all")
    ids.append(separator)
    return np.array(ids, "<u4")


def piece_bounds(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones but for the first."""
    first = n % size or size
    return [(0, first), *((start, size) for start in range(first, n, size))]


def _pieces(ranks_path: str, size: int, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch, out = whole.slice(at, ROWS_PER_BATCH), []
                for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                    ids = document_ids(text.as_py(), ranks_path, separator)
                    for k, (start, n) in enumerate(piece_bounds(len(ids), size)):
                        out.append((doc, k, start, n, zlib.crc32(ids[start:start + n])))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                 ["id", "piece", "start", "length", "ids_crc32"])
    return run


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    counts = np.zeros(size + 1, np.int64)
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, n in enumerate(lengths):
        # Growth of the sum of squares when a sequence of gap g becomes one of gap g - n.
        gaps = np.flatnonzero(counts[n:size]) + n
        after = gaps - n
        growth = np.where(after > 0, 2 * counts[after] + 1, 0) - 2 * counts[gaps] + 1
        fresh = 2 * counts[size - n] + 1 if n < size else 0
        best = int(growth.argmin()) if len(gaps) else -1
        if best >= 0 and growth[best] <= fresh:
            gap = int(gaps[best])
            seq = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, seq, opened = size, opened, opened + 1
        sequence[i], offset[i] = seq, size - gap
        if gap > n:
            open_by_gap[gap - n].append(seq)
            counts[gap - n] += 1
    return sequence, offset


def _packed(size: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row"], ascending=[False, True], kind="stable")
        sequence, group["offset"] = place(group["length"].to_numpy(), size)
        group["sequence_id"] = (group["part"].to_numpy() << 32) + sequence
        return group.drop(columns=["part", "row"])
    return run


def pack_documents(docs: DataFrame, ranks_path: str, size: int = 2048, separator: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    `start` counts the document's tokens before the piece, `offset` the
    sequence's; `ids_crc32` is the checksum of the piece's ids as little-endian
    32-bit numbers. A NULL or empty text is the separator alone. Repeated rows
    and rows with a NULL id are packed each for itself. Other columns are
    ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id").cast("long"), F.col(text_col).cast("string").alias("text"))
    pieces = texts.mapInArrow(_pieces(ranks_path, size, separator),
                              "id long, piece int, start long, length long, ids_crc32 long")
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    parts = -(-pieces.count() // PIECES_PER_GROUP) or 1
    spread = F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part")
    packed = pieces.select("*", spread).groupBy("part").applyInPandas(
        _packed(size), "id long, piece int, start long, length long, ids_crc32 long, offset long, sequence_id long")
    return packed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def _piece_ids(ranks_path: str, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [document_ids(t.as_py(), ranks_path, separator)[s:s + n].astype(np.int32) for t, s, n in
                   zip(batch["text"], batch["start"].to_pylist(), batch["length"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["sequence_id"], batch["offset"], pa.array(ids, pa.list_(pa.int32()))],
                                             ["sequence_id", "offset", "ids"])
    return run


def packed_sequences(docs: DataFrame, packed: DataFrame, ranks_path: str, separator: int = 0,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The training sequences themselves: sequence_id and its token ids in order.

    `packed` is the result of `pack_documents` for `docs`, whose ids must be distinct.
    """
    texts = docs.select(id_col, F.col(text_col).cast("string").alias("text"))
    rows = packed.join(texts, id_col).select("sequence_id", "offset", "start", "length", "text")
    rows = rows.mapInArrow(_piece_ids(ranks_path, separator), "sequence_id long, offset long, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return rows.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("ids"))
