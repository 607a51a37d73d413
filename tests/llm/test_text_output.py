"""Packing, surrogates, chats, shards and likelihoods on made-up documents."""

import os
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from activity_lake.llm.chat_format import canonical_turns, escaped, format_chats, parse_chats, read_back, render, turns_as_records, unescaped
from activity_lake.llm.language_model import document_likelihoods
from activity_lake.llm.packing import byte_bpe_ranks, pack_documents, packed_sequences
from activity_lake.llm.pii_surrogates import Surrogates, with_surrogates
from activity_lake.llm.sharding import filled_slots, with_shards
from llm.odd_documents import frame, prose, rows


def test_packed_pieces_hold_the_tokenizers_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    data = [*rows(), (50, "a<|endoftext|>b  c\n\n d'll É１", 0, "", 0, "", ""),
            (51, "a  <|endoftext|>  b<|endoftext|><|endoftext|>\n", 0, "", 0, "", "")]
    packed = pack_documents(frame(spark, data), byte_bpe_ranks()).collect()
    ids = {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for d, t, *_ in data}
    bins = defaultdict(list)
    for r in packed:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        assert r.length == 2048 or r.piece == 0
        bins[r.sequence_id].append((r.offset, r.length))
    for pieces in bins.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(len(ids[d]) for d, *_ in data)
    assert sum(r.length for r in packed) == total and len(bins) <= total // 2048 + 2
    one_each = frame(spark, [r for r in rows()[:12]])
    whole = packed_sequences(one_each, pack_documents(one_each, byte_bpe_ranks()), byte_bpe_ranks())
    assert Counter(i for r in whole.collect() for i in r["ids"]) == Counter(int(i) for d in range(12) for i in ids[d])


# Made-up personal data.
PERSONAL = "Mr. John Smith, a.b@mail.example.org, +1 (377) 555-0346, 4768280566741189, 129.38.82.176 and SMITH. Smith"


def test_surrogates_are_consistent_and_distinct(spark):
    s = Surrogates("key")
    text, spans = s.replace(PERSONAL)
    assert [k for k, _, _ in spans] == ["name", "name", "email", "phone", "card", "ip", "name"]
    assert not any(x in text for x in ("John", "Smith", "a.b@", "377", "4768280566741189", "129.38"))
    assert text[spans[1][1]:spans[1][2]] == text[spans[-1][1]:spans[-1][2]]
    assert s.of("phone", "377-555-0346").replace("-", "") == "".join(c for c in s.of("phone", "+1 (377) 555-0346") if c.isdigit())[1:]
    assert len({s.of("ip", f"10.0.{i // 256}.{i % 256}") for i in range(3000)}) == 3000
    assert len({s.permuted(f"{i:04d}", "t") for i in range(10_000)}) == 10_000
    got = with_surrogates(frame(spark), "key").collect()
    assert sorted(map(str, (tuple(r)[:-1] for r in got))) == sorted(map(str, rows()))


@given(st.text(alphabet="\\<>[]|/INSTaé\n"))
def test_escaping_is_reversible(text):
    assert unescaped(escaped(text)) == text
    assert not any(c in escaped(text) for c in ("<|", "</", "<s", "[I", "[/"))
    turns = [{"role": text, "text": text}, {"role": "assistant", "text": text}]
    formatted, spans = render(turns)
    assert read_back(formatted) == turns
    assert unescaped(formatted[spans[-1]["start"]:spans[-1]["end"]]) == text


def test_layouts_lead_to_the_same_turns(spark):
    # Made-up chat records.
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
               '{"instruction":"q","output":"a"}', '{"completion":"a","prompt":"q"}']
    odd = [None, "no json", '{"other":1}']
    df = spark.createDataFrame(list(enumerate(records + odd)), "id long, record string")
    got = [r.turns for r in canonical_turns(df, "record").orderBy("id").collect()]
    assert [[tuple(t) for t in x] for x in got[:4]] == [[("user", "q"), ("assistant", "a")]] * 4 and got[4:] == [None] * 3
    rows = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, None, "q"), (1, 0, None, "q")], "c long, turn long, role string, text string")
    chat = parse_chats(format_chats(turns_as_records(rows, "c", "turn", "role", "text"), "c"), "c").first()
    assert [tuple(t) for t in chat.turns] == [("", "q"), ("", "q"), ("assistant", "")] and chat.learnt == [""]


def test_other_fields_and_empty_lists(spark):
    # Made-up chat records.
    records = ['{"id":5,"messages":[{"role":"user","content":"q","name":"n"},{"role":"assistant","content":null,"tools":[{"a":1}]}]}',
               '{"messages":[],"prompt":"p"}', '{"turns":[]}', '{"prompt":"q","response":"a","score":0.5}',
               '{"system":"s","instruction":"q","input":"","output":"a"}',
               '{"messages":[{"role":"user","content":[{"text":"q"}]}]}', '{"messages":"q"}', '{"prompt":"q"}', '[1]', "", "{}"]
    df = spark.createDataFrame(list(enumerate(records)), "id long, record string")
    got = [r.turns and [tuple(t) for t in r.turns] or r.turns for r in canonical_turns(df, "record").orderBy("id").collect()]
    assert got == [[("user", "q"), ("assistant", "")], [], [], [("user", "q"), ("assistant", "a")],
                   [("system", "s"), ("user", "q"), ("user", ""), ("assistant", "a")], *[None] * 6]
    rows = spark.createDataFrame([(None, 0, "user", "q"), (None, 1, "assistant", "a")], "c long, turn long, role string, text string")
    chats = lambda df: parse_chats(format_chats(turns_as_records(df, "c", "turn", "role", "text"), "c"), "c").collect()
    assert [(r.c, len(r.turns)) for r in chats(rows)] == [(None, 2)] and chats(rows.limit(0)) == []


def test_few_rows_move_with_a_new_shard(spark):
    names = [f"s{i}" for i in range(20)]
    old, new = filled_slots(names, 5003), filled_slots([*names, "s20"], 5003)
    sizes = Counter(old)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(a != b for a, b in zip(old, new)) < 0.15 * 5003
    placed = with_shards(frame(spark), "doc_id", names, 5003).collect()
    assert len(placed) == len(rows()) and all(r.shard == names[old[r.slot]] for r in placed)


def test_likelihoods(spark):
    data = [*rows(), *((i, prose(i, 80), 0, "", 0, "", "") for i in range(100, 160))]
    got = document_likelihoods(frame(spark, data), "doc_id % 5 != 1").collect()
    words = lambda t: [*(t or "").translate({i: i + 32 for i in range(65, 91)}).split(), ""]
    counts = Counter(w for d, t, *_ in data if d is not None and d % 5 != 1 for w in words(t))
    n, texts = sum(counts.values()), {d: t for d, t, *_ in data}
    assert len(got) == len(data)
    for r in got:
        tokens = words(texts[r.doc_id])
        base = sum(log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
        assert abs(r.base_score - base) < 1e-6 * abs(base) + 1e-9 and r.score < 0
    assert document_likelihoods(frame(spark, []), "true").collect() == []
