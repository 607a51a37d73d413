"""64-bit hashes of the words of many texts at once, straight from Arrow buffers.

A word's hash is a polynomial in its bytes, so prefix sums over a whole block
of texts give all of its words in a few array operations, without making a
Python string for any of them. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """Words of the texts `first_row`, `first_row + 1`, ...: those of the i-th
    text are `hashes[splits[i]:splits[i + 1]]`, at `starts` to `ends` in `data`,
    where the i-th text begins at `texts[i]`."""

    first_row: int
    splits: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def odd_multipliers(seed: int, *shape: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_codes() -> np.ndarray:
    codes = odd_multipliers(11, 256)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(direction: str, n: int) -> np.ndarray:
    """The first n powers of the base, or of its inverse modulo 2**64."""
    if len(_powers[direction]) < n:
        base = _BASE if direction == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[direction] = np.cumprod(steps, dtype=np.uint64)
    return _powers[direction][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset where each begins (and the last ends)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def word_blocks(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Iterator[Words]:
    """The words of every text (NULL has none), some megabytes of whole texts at a time."""
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    data, offsets = text_bytes(texts)
    row, n = 0, len(offsets) - 1
    while row < n:
        last = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, row + 1), n)
        at = offsets[row:last + 1] - offsets[row]
        yield _hashed(row, data[offsets[row]:offsets[last]], at, is_word_byte)
        row = last


def _hashed(row: int, data: np.ndarray, at: np.ndarray, is_word_byte: np.ndarray) -> Words:
    inside = is_word_byte[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = at[(at > 0) & (at < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power("up", len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power("down", len(data))[starts]
    return Words(row, np.searchsorted(starts, at), mix(hashes + (ends - starts).astype(np.uint64)), data, at, starts, ends)


def shingle_hashes(hashes: np.ndarray, width: int, seed: int = 17) -> np.ndarray:
    """A hash of each run of `width` words; empty if there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    by = odd_multipliers(seed, width)
    total = np.full(n, width, np.uint64)
    for j in range(width):
        total += hashes[j:j + n] * by[j]
    return mix(total)
