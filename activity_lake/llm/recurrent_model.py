"""A gated recurrent language model in numpy, for batches of token sequences.

Frequent words stand in classes of equal size; the chance of a word is that of
its class times that of the word within it, both from the recurrent state.
All other words fall into tail classes, whose chance the state gives too,
while the caller spreads it over the words of the class.

Sequences run side by side, longest first. They are read in windows: gradients
stop at a window's start, the state does not, so a sequence's log-likelihood
covers it from its first token to its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CLASS_SIZE, STATE, WINDOW, LANES = 64, 16, 16, 1024
LEAST_TOKENS = LANES * WINDOW // 8  # behind a step
LARGEST = 4.0  # of a weight on the state: keeps exponentials of sums over it finite
Weights = dict[str, np.ndarray]


def initial_weights(word_counts: np.ndarray, tail_counts: np.ndarray, seed: int = 5) -> Weights:
    """Weights that give every word and class its share of the counts, whatever the
    state; `word_counts` fill whole classes."""
    random = np.random.default_rng(seed)
    words = np.log(word_counts.reshape(-1, CLASS_SIZE) + 0.5)
    classes = np.log(np.concatenate([np.exp(words).sum(axis=1), tail_counts + 0.5]))
    draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    return {"input": draw(words.size + len(tail_counts), 3 * STATE), "state": draw(STATE, 3 * STATE),
            "class": draw(STATE, len(classes)), "class_bias": (classes - classes.max()).astype(np.float32),
            "word": draw(len(words), CLASS_SIZE, STATE), "word_bias": (words - words.max(axis=1, keepdims=True)).astype(np.float32)}


def _steps(w: Weights, tokens: np.ndarray, starts: np.ndarray, active: list[int], state: np.ndarray) -> tuple[list, np.ndarray]:
    """Run the window; per step what its gradient needs, and the last state."""
    kept, states = [], w["state"]
    for t, m in enumerate(active):
        ids, h = tokens[starts[:m] + t], state[:m]
        a, u = w["input"][ids], h @ states
        gates = 0.5 * np.tanh(0.5 * (a[:, :2 * STATE] + u[:, :2 * STATE])) + 0.5
        keep, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(a[:, 2 * STATE:] + reset * u[:, 2 * STATE:])
        kept.append((ids, h, keep, reset, new, u[:, 2 * STATE:]))
        state = new + keep * (h - new)
    return kept, state


def _chosen(logits: np.ndarray, slots: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each row's slot and, to learn from, its gradient (in place of `logits`)."""
    rows = np.arange(len(slots))
    out = logits[rows, slots]
    np.exp(logits, out=logits)
    total = logits.sum(axis=1)
    if learn:
        logits *= (-1 / total)[:, None]
        logits[rows, slots] += 1
    return out - np.log(total), logits


def _predicted(w: Weights, h: np.ndarray, targets: np.ndarray, grads: Weights | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each target (of its class, for tail words) and the gradient for the state."""
    n_words, learn = w["word_bias"].size, grads is not None
    classes = np.where(targets < n_words, targets // CLASS_SIZE, targets - n_words + len(w["word"]))
    out, d = _chosen(h @ w["class"] + w["class_bias"], classes, learn)
    dh = None
    if learn:
        grads["class"] += h.T @ d
        grads["class_bias"] += d.sum(axis=0)
        dh = d @ w["class"].T
    order = np.argsort(classes.astype(np.int16), kind="stable")
    cuts = np.searchsorted(classes[order], np.arange(len(w["word"]) + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        at = order[cuts[k]:cuts[k + 1]]
        hk = h[at]
        logs, d = _chosen(hk @ w["word"][k].T + w["word_bias"][k], targets[at] % CLASS_SIZE, learn)
        out[at] += logs
        if learn:
            grads["word"][k] += d.T @ hk
            grads["word_bias"][k] += d.sum(axis=0)
            dh[at] += d @ w["word"][k]
    return out, dh


def _back(w: Weights, kept: list, dh_out: np.ndarray, grads: Weights) -> None:
    """Gradients through the window's steps; `dh_out` holds each step's own part."""
    ends = np.cumsum([len(k[0]) for k in kept])
    ids, parts, later = [], [], np.zeros((0, STATE), np.float32)
    for (i, h, keep, reset, new, u), end in zip(reversed(kept), reversed(ends)):
        dh = np.zeros_like(h)
        dh[:len(later)] = later
        dn = dh * (1 - keep) * (1 - new * new)
        da = np.concatenate([dh * (h - new) * keep * (1 - keep), dn * u * reset * (1 - reset), dn], axis=1)
        du = da.copy()
        du[:, 2 * STATE:] *= reset
        grads["state"] += h.T @ du
        later = dh * keep + du @ w["state"].T + dh_out[end - len(i):end]
        ids.append(i)
        parts.append(da)
    ids, parts = np.concatenate(ids), np.concatenate(parts)
    order = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.diff(ids[order], prepend=-1))
    grads["input"][ids[order[first]]] += np.add.reduceat(parts[order], first, axis=0)


def _windows(splits: np.ndarray) -> Iterator[tuple[np.ndarray, Iterator[tuple[int, np.ndarray, list[int]]]]]:
    """Groups of sequences of like length, longest first, and the windows over each group."""
    lengths = np.diff(splits)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    for at in range(0, len(order), LANES):
        lanes = order[at:at + LANES]
        size = lengths[lanes]

        def windows(lanes: np.ndarray = lanes, size: np.ndarray = size) -> Iterator[tuple[int, np.ndarray, list[int]]]:
            for t in range(0, int(size[0]), WINDOW):
                active = np.searchsorted(-size, -np.arange(t, min(t + WINDOW, size[0])), "left")
                yield t, splits[lanes] + t, [int(m) for m in active if m]
        yield lanes, windows()


def log_likelihoods(w: Weights, tokens: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of each sequence `tokens[splits[i]:splits[i + 1]]`."""
    total = np.zeros(len(splits) - 1)
    for lanes, windows in _windows(splits):
        state = np.zeros((len(lanes), STATE), np.float32)
        for _, starts, active in windows:
            kept, state = _steps(w, tokens, starts, active, state)
            targets = np.concatenate([k[0] for k in kept])
            logs, _ = _predicted(w, np.concatenate([k[1] for k in kept]), targets, None)
            lane = np.concatenate([np.arange(m) for m in active])
            total[lanes] += np.bincount(lane, logs, len(lanes))
    return total


def train(w: Weights, tokens: np.ndarray, splits: np.ndarray, squares: Weights, rate: float) -> None:
    """One pass over the sequences by adaptive gradient ascent, in place; windows of
    few tokens are gathered until they make a step worth taking."""
    grads, gathered = {k: np.zeros_like(v) for k, v in w.items()}, 0
    for lanes, windows in _windows(splits):
        state = np.zeros((len(lanes), STATE), np.float32)
        for _, starts, active in windows:
            kept, state = _steps(w, tokens, starts, active, state)
            targets = np.concatenate([k[0] for k in kept])
            _, dh = _predicted(w, np.concatenate([k[1] for k in kept]), targets, grads)
            _back(w, kept, dh, grads)
            gathered += len(targets)
            if gathered >= LEAST_TOKENS:
                _step(w, grads, squares, rate)
                gathered = 0
    if gathered:
        _step(w, grads, squares, rate)


def _step(w: Weights, grads: Weights, squares: Weights, rate: float) -> None:
    for k, g in grads.items():
        g /= np.float32(LANES * WINDOW)
        squares[k] += g * g
        w[k] += np.float32(rate) * g / np.sqrt(squares[k] + np.float32(1e-7))
        g[:] = 0
    for k in ("class", "word"):
        np.clip(w[k], -LARGEST, LARGEST, out=w[k])
