"""Spelling variants: words one character apart, grouped under their commonest form.

Each word's two-character grams are put in one order, rare ones first. A single
edit leaves one of any two grams that don't overlap intact, so a word is indexed
by such a pair, its pivots: of its three rarest grams, the two that are rarest
together. A word near it holds one of the pivots among its own three rarest
grams, or the other way round. Position limits make the matches few: the edit
lies on one side of the gram, so up to or from the gram on, both words are alike,
and their lengths differ by one at most. Matches are then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
GRAM, PREFIX = 2, 3
# Grams are ordered by how common their hash bucket is: any one order serves, and this one has a fixed size.
GRAM_BUCKETS = 1 << 16


def word_counts(docs: DataFrame, pattern: str = LETTERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The words of every text, A-Z in lower case: one row per document and word, with its count `n`.

    Words are maximal matches of `pattern`. A NULL text has none. Repeated rows are counted each for itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(pattern).findall
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                counts = [Counter(find(t)) if t else Counter() for t in pc.ascii_lower(part["text"]).to_pylist()]
                rows = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(rows)), pa.array([w for c in counts for w in c], pa.string()),
                     pa.array([n for c in counts for n in c.values()], pa.int64())], ["id", "word", "n"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, word string, n long").withColumnRenamed("id", id_col)


def pivots(grams: list[tuple], count: int = 2) -> list[tuple]:
    """The `count` grams (weight, position) that don't overlap and weigh least together.

    `least[k]` holds, over the grams seen so far in order of position, the lightest choices of k of them.
    """
    least: list[list[tuple]] = [[(0, -GRAM, ())]] + [[] for _ in range(count)]
    for weight, at in sorted(grams, key=lambda g: g[1]):
        for k in range(count, 0, -1):
            fits = [c for c in least[k - 1] if c[1] + GRAM <= at]
            if fits:
                before = min(fits)
                least[k].append((before[0] + weight, at, (*before[2], at)))
    return list(min(least[count])[2]) if least[count] else []


def _gram_bucket(gram: str) -> int:
    return hash_of(gram) % GRAM_BUCKETS


def hash_of(gram: str) -> int:
    """The same in every process, unlike Python's own hash."""
    return sum(ord(ch) * by for ch, by in zip(gram, (1_000_003, 7_919)))


def _gram_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(GRAM_BUCKETS, np.int64)
    for batch in batches:
        grams = Counter(w[i:i + GRAM] for w in batch["word"].to_pylist() for i in range(len(w) - 1))
        for gram, n in grams.items():
            total[_gram_bucket(gram)] += n
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])


def letter_parity(word: str) -> int:
    """One bit per kind of letter, set if it occurs an odd number of times: an edit changes two bits at most."""
    bits = 0
    for ch in word:
        bits ^= 1 << ord(ch) % 63
    return bits


def _keys(totals: np.ndarray):
    """Index keys of each word: (word, parity, is_pivot, side, the word up to or from the gram, length of a near word)."""
    weights: dict[str, tuple] = {}

    def order(gram: str) -> tuple:
        if gram not in weights:
            weights[gram] = (int(totals[_gram_bucket(gram)]), gram)
        return weights[gram]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for w in batch["word"].to_pylist():
                grams = [(order(w[i:i + GRAM]), i) for i in range(len(w) - 1)]
                last = sorted(grams)[PREFIX - 1][0]
                rare = [g for g in grams if g[0] <= last]
                odd = letter_parity(w)
                for _, i in rare:
                    out += ((w, odd, False, True, w[:i + GRAM], len(w)), (w, odd, False, False, w[i:], len(w)))
                for i in pivots([(g[0], i) for g, i in rare]):
                    for n in (len(w) - 1, len(w), len(w) + 1):
                        out += ((w, odd, True, True, w[:i + GRAM], n), (w, odd, True, False, w[i:], n))
            types = (pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.string(), pa.int32())
            columns = zip(*out) if out else ((),) * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["word", "parity", "is_pivot", "is_head", "part", "length"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of distinct words one inserted, deleted or replaced character apart, both ways round.

    `words` holds distinct words of at least five characters in column `word`.
    """
    totals = np.zeros(GRAM_BUCKETS, np.int64)
    counted = words.select("word").mapInArrow(_gram_totals, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in counted.collect():
        totals[bucket] = n
    keys = stored(words.select("word").mapInArrow(
        _keys(totals), "word string, parity long, is_pivot boolean, is_head boolean, part string, length int"), "gram-keys")
    held = keys.where("NOT is_pivot").select("is_head", "part", "length", F.col("word").alias("near"), F.col("parity").alias("near_parity"))
    alike = F.bit_count(F.col("parity").bitwiseXOR(F.col("near_parity"))) <= 2
    pairs = keys.where("is_pivot").join(held, ["is_head", "part", "length"]).where(
        alike & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def spelling_variants(counts: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """One row per word: word, n, form, form_n, root and n_near.

    `counts` holds words and counts (`word`, `n`); rows of one word are added up. Words
    of at least `min_length` (five or more) characters that occur `min_count` times
    take part. A word's form is the commonest word near it (of equals the first in
    code-point order) if that is at least `times` as common, else NULL; its root is
    reached by following forms to the last. `n_near` counts the words near it.
    NULL words and counts are ignored. An empty table gives an empty result.
    """
    if min_length < 2 * GRAM + 1 or times < 2:
        raise ValueError("words need five characters or more, and a form must be at least twice as common")
    words = stored(counts.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    forms = words.join(best, "word", "left").withColumn("is_form", -F.col("best.less") >= times * F.col("n"))
    forms = stored(forms.select(
        "word", "n", F.when(F.col("is_form"), F.col("best.near")).alias("form"),
        F.when(F.col("is_form"), -F.col("best.less")).alias("form_n"), F.coalesce("n_near", F.lit(0)).alias("n_near")), "forms")
    # Every step doubles the way covered; a way has few steps, for each form is twice as common as the last.
    ways = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = stored(ways.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return forms.join(ways.drop("moved"), "word", "left").select(
        "word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"), "n_near")
