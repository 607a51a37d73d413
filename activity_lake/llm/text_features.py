"""Numeric features of the form of a text, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from activity_lake.llm.words import shingle_hashes, word_blocks

FEATURES = (
    "log_words", "mean_word_bytes", "spread_of_word_bytes", "upper_share", "digit_share", "symbol_share",
    "pipe_share", "stop_share", "other_punctuation_share", "non_ascii_share", "line_rate", "distinct_word_share",
    "top_word_share", "repeated_run_share",
)
_CLASSES = {"upper": bytes(range(65, 91)), "digit": b"0123456789", "symbol": b"#*$%&<>@^~=+_{}[]\\/", "pipe": b"|",
            "stop": b".,;:", "other": b"!?\"'()-`", "non_ascii": bytes(range(128, 256)), "line": b"\n"}
_CLASS = np.zeros(256, np.int64)
for _number, _bytes in enumerate(_CLASSES.values(), 1):
    _CLASS[list(_bytes)] = _number


def form_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The FEATURES of blocks of texts, as one row per text; a text without words has zeros."""
    for block in word_blocks(texts):
        n, words = len(block.texts) - 1, np.diff(block.splits)
        owner = np.repeat(np.arange(n) * (len(_CLASSES) + 1), np.diff(block.texts))
        shares = np.bincount(owner + _CLASS[block.data], minlength=n * (len(_CLASSES) + 1)).reshape(n, -1)[:, 1:]
        shares = shares / np.maximum(np.diff(block.texts), 1)[:, None]
        out = np.zeros((n, len(FEATURES)))
        out[:, 0] = np.log1p(words)
        sizes = np.concatenate([[0], np.cumsum(block.ends - block.starts)])
        squares = np.concatenate([[0], np.cumsum((block.ends - block.starts) ** 2)])
        some = np.maximum(words, 1)
        out[:, 1] = (sizes[block.splits[1:]] - sizes[block.splits[:-1]]) / some
        second = (squares[block.splits[1:]] - squares[block.splits[:-1]]) / some
        out[:, 2] = np.sqrt(np.maximum(second - out[:, 1] ** 2, 0))
        out[:, 3:11] = shares
        runs = shingle_hashes(block.hashes, 3)
        for i, (a, b) in enumerate(zip(block.splits[:-1], block.splits[1:])):
            if b > a:
                counts = np.unique(block.hashes[a:b], return_counts=True)[1]
                out[i, 11:13] = len(counts) / (b - a), counts.max() / (b - a)
            if b - a > 2:
                out[i, 13] = 1 - len(np.unique(runs[a:b - 2])) / (b - a - 2)
        out[words == 0] = 0
        yield out
