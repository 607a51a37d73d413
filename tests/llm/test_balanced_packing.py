import os

import numpy as np
from tokenizers import Tokenizer

from activity_lake.llm.balanced_packing import attention_cost, balance, capacities, pack_evenly, sequence_ids
from activity_lake.llm.packing import byte_bpe_ranks
from llm.odd_documents import frame, prose, rows


def by_hand(lengths, size, width):
    """The rule piece by piece, with plain lists."""
    room = [size] * (sum(lengths) // size)
    rest = sum(lengths) % size
    room += [bit for bit in (1 << b for b in range(size.bit_length(), -1, -1)) if rest & bit]
    cost, out, waiting = [0.0] * len(room), [], [(n, i, 0) for i, n in enumerate(lengths)]
    while waiting:
        waiting.sort(key=lambda w: (-w[0], w[1], w[2]))
        n, i, start = waiting.pop(0)
        fits = [s for s in range(len(room)) if room[s] >= n]
        to = min(fits, key=lambda s: (cost[s], s)) if fits else max(range(len(room)), key=lambda s: (room[s], -s))
        taken = min(n, room[to])
        if taken < n:
            waiting.append((n - taken, i, start + taken))
        out.append((i, start, taken, to))
        room[to] -= taken
        cost[to] += taken + taken * taken / (6 * width)
    assert not any(room)
    return out


def test_placement_equals_the_plain_rule():
    rng = np.random.default_rng(5)
    for size in (16, 64):
        lengths = [int(n) for n in rng.integers(1, size + 1, 300)]
        assert [p[:4] for p in balance(lengths, size, 8)] == by_hand(lengths, size, 8)
    assert balance([], 16, 8) == []
    assert list(capacities(39, 16)) == [16, 16, 4, 2, 1]


def test_sequences_are_full_and_cost_about_the_same():
    lengths = [int(n) for n in np.random.default_rng(6).geometric(1 / 40, 5000).clip(1, 512)]
    placed = balance(lengths, 512, 64)
    cost = np.zeros(len(capacities(sum(lengths), 512)))
    for _, _, n, to, _ in placed:
        cost[to] += attention_cost(n, 64)
    full = cost[:sum(lengths) // 512]
    # A few sequences hold one piece that costs more than an average sequence.
    assert np.quantile(full, 0.95) < 1.1 * full.mean()


def test_every_token_is_placed_once(spark):
    data = [*rows(), (90, prose(5) + " <|endoftext|> " + prose(6), 0, "", 0, "en", "s")]
    packed = pack_evenly(frame(spark, data), byte_bpe_ranks(), size=256).cache()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t, *_ in data}
    pieces = {}
    for r in packed.collect():
        ids = list(np.frombuffer(r.ids, "<u4"))
        assert len(ids) == r.length and r.doc_tokens == len(expected[r.doc_id])
        assert ids == expected[r.doc_id][r.start:r.start + r.length]
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
    copies = {d: [row[0] for row in data].count(d) for d in expected}
    for d, found in pieces.items():
        assert sum(n for _, n in found) == copies[d] * len(expected[d])
        assert {i for s, n in found for i in range(s, s + n)} == set(range(len(expected[d])))
    assert pieces.keys() == expected.keys()
    lengths = [len(r.ids) // 4 for r in sequence_ids(packed).collect()]
    assert sum(lengths) == packed.agg({"length": "sum"}).first()[0]
    assert all(n == 256 or n & (n - 1) == 0 for n in lengths) and sum(n < 256 for n in lengths) <= 8
    assert len(lengths) == packed.select("sequence_id").distinct().count()


def test_empty_table(spark):
    assert pack_evenly(frame(spark, []), byte_bpe_ranks()).collect() == []
