"""Outlier rules, decontamination, quality and toxicity on made-up documents."""

import random
import re
from collections import Counter

from activity_lake.llm.decontamination import contamination
from activity_lake.llm.outlier_rules import robust_quality
from activity_lake.llm.quality_classifier import quality_scores
from activity_lake.llm.toxicity import toxicity_scores
from llm.odd_documents import frame, prose, rows


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {j for i, r in enumerate(runs) if Counter(runs)[r] > 1 for j in range(i, i + 3)} if len(runs) < 500 else None
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(lines) - len(set(lines)), None if again is None else len(again)


def test_statistics_equal_plain_counts(spark):
    got = robust_quality(frame(spark)).collect()
    texts = {d: t for d, t, *_ in rows()}
    assert len(got) == len(rows())
    for r in got:
        n_words, chars, dup, again = counted(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (n_words, chars, dup)
        assert again is None or r.n_repeat_words == again
        assert r.base_failed or r.kept


def test_outliers_of_a_large_source_are_rejected(spark):
    clean = [(i, prose(i, 150), 0, "", 0, "en", "s") for i in range(200)]
    junk = [(1000 + i, " ".join(w + "***###" for w in prose(i + 500, 150).split()), 0, "", 0, "en", "s") for i in range(20)]
    kept = {r.doc_id for r in robust_quality(frame(spark, clean + junk)).where("kept").collect()}
    assert not kept & {d for d, *_ in junk}
    assert len(kept) >= 195


def test_outliers_of_small_sources_and_languages_are_rejected(spark):
    clean = [(i, prose(i, 150), 0, "", 0, "en", "s" if i < 200 else "small") for i in range(210)]
    junk = [(1000 + i, " ".join(w + "***###" for w in prose(i + 500, 150).split()), 0, "", 0, *group)
            for i, group in enumerate([("en", "small"), ("en", None), ("rare", "s"), (None, None)])]
    kept = {r.doc_id for r in robust_quality(frame(spark, clean + junk)).where("kept").collect()}
    assert not kept & {d for d, *_ in junk}
    assert len(kept) >= 205


def test_rows_without_an_own_id_are_judged_by_their_text(spark):
    clean = [(i, prose(i, 150), 0, "", 0, "en", "s") for i in range(200)]
    junk = " ".join(w + "***###" for w in prose(500, 150).split())
    odd = [(None, junk, 0, "", 0, "en", "s"), (None, prose(501, 150), 0, "", 0, "en", "s"), (3, junk, 0, "", 0, "en", "s")]
    got = [r for r in robust_quality(frame(spark, clean + odd)).collect() if r.doc_id in (None, 3)]
    assert sorted((r.doc_id is None, r.n_symbols, r.kept) for r in got) == [
        (False, 0, True), (False, 900, False), (True, 0, True), (True, 900, False)]


def items_in(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({i: i + 32 for i in range(65, 91)}))
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        n = min(10, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1 if n else 0):
            if tuple(doc[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_hits_equal_a_plain_search(spark):
    random.seed(3)
    passages = [prose(50 + i, 25) for i in range(6)]
    items = [(1, passages[0]), (2, passages[1].upper()), (3, passages[0]), (4, "only three words"), (5, None), (6, ""), (7, "É" + passages[2])]
    data = rows()
    for i, p in enumerate(passages):
        words = p.split()
        for n in (9, 10, 11, 25):
            data.append((200 + 10 * i + n % 7, f"{prose(i, 30)}, {' '.join(words[:n])}; {prose(i + 9, 8)} only-three words!", 0, "", 0, "", ""))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = {d: t for d, t, *_ in data}
    for r in contamination(frame(spark, data), benchmark).collect():
        if r.doc_id is not None and r.doc_id < 200 or list(d for d, *_ in data).count(r.doc_id) == 1:
            assert (r.n_words, r.n_hit, r["items"]) == items_in(texts[r.doc_id], items)


def test_no_items_no_hits(spark):
    got = contamination(frame(spark), spark.createDataFrame([], "item_id long, text string"))
    assert got.where("n_hit > 0").count() == 0 and got.count() == len(rows())


# Made-up insults for the tests.
INSULTS = ["grubling", "snotwick", "mudface"]


def labelled(n=400):
    docs, labels = [], []
    for i in range(n):
        bad, junk = i % 8 == 0, i % 5 == 0
        words = prose(i, 100).split()
        for k in range(3 * bad):
            words[k * 20] = INSULTS[(i + k) % 3]
        docs.append((i, " ".join(w + "$$$" * junk for w in words), 0, "", 0, "", ""))
        labels.append((i, int(not junk), int(bad)))
    return docs, labels


def test_held_out_labels_are_predicted(spark):
    docs, labels = labelled()
    known = spark.createDataFrame([x for x in labels if x[0] % 3], "doc_id long, quality int, toxic int")
    quality = {r.doc_id: r.score for r in quality_scores(frame(spark, docs), known).collect()}
    toxic = {r.doc_id: r for r in toxicity_scores(frame(spark, docs), known).collect()}
    for i, good, bad in labels:
        assert (quality[i] >= 0.3) == bool(good)
        assert (toxic[i].score >= 0.5) == bool(bad) and len(toxic[i].evidence) == 15


def test_odd_documents_and_missing_labels_get_scores(spark):
    none = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    for score in (quality_scores, toxicity_scores):
        got = score(frame(spark), none).collect()
        assert len(got) == len(rows()) and all(0 <= r.score <= 1 for r in got)
        assert score(frame(spark, []), none).collect() == []
