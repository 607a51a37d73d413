"""Benchmark passages in documents, found by winnowing.

The shortest shared passage that counts is a window of ten words. Every text
is hashed in runs of six words, and of each five neighbouring runs the
smallest hash is kept as a fingerprint. Any window of ten words holds five
neighbouring runs, so two texts that share one always share a fingerprint.
Fingerprints of documents and benchmark items are joined, and each hit is
extended word by word to the left and right: only shared spans of a whole
window or more remain.

Items of fewer than ten words are one window each; they are looked up by a
hash of all their words.

Everything here is DataFrame expressions; texts are shuffled only for the
documents that share a fingerprint with an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.storage import stored

WINDOW, RUN = 10, 6
REACH = WINDOW - RUN
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of letters, digits and all non-ASCII characters, with A-Z lower-cased."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _NOT_WORD), "")


def run_hashes(words: Column, length: int) -> Column:
    """A hash of each run of `length` words, by its place from 0."""
    places = F.sequence(F.lit(0), F.size(words) - length)
    each = F.transform(places, lambda i: F.xxhash64(F.lit(length), *[F.get(words, i + j) for j in range(length)]))
    return F.when(F.size(words) >= length, each).otherwise(F.array().cast("array<bigint>"))


def fingerprints(hashes: Column) -> Column:
    """Distinct smallest hashes of each REACH + 1 neighbouring runs."""
    places = F.sequence(F.lit(0), F.size(hashes) - REACH - 1)
    smallest = F.transform(places, lambda i: F.least(*[F.get(hashes, i + j) for j in range(REACH + 1)]))
    return F.when(F.size(hashes) > REACH, F.array_distinct(smallest)).otherwise(F.array().cast("array<bigint>"))


def _item_runs(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """Every run of the items that a fingerprint may name, with the words around
    it and the ids of the items that hold it so; and the lengths of short items."""
    words = stored(items.select("item", words_of(F.col("text")).alias("words")).where(F.size("words") > 0), "item-words")
    short = [r[0] for r in words.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect()]
    runs = None
    for length in [RUN, *sorted(short)]:
        of_length = F.size("words") >= WINDOW if length == RUN and runs is None else F.size("words") == length
        part = words.where(of_length).select("item", "words", F.posexplode(run_hashes(F.col("words"), length)).alias("at", "hash"))
        near = REACH if length == RUN and runs is None else 0
        part = part.select(
            "item", "hash", F.lit(length).alias("length"), F.lit(WINDOW if near else length).alias("least"),
            *_surroundings(length, near))
        runs = part if runs is None else runs.unionByName(part)
    same = [c for c in runs.columns if c != "item"]
    return stored(runs.groupBy(same).agg(F.collect_set("item").alias("items")), "item-runs"), sorted(short)


def _surroundings(length: int, near: int) -> list[Column]:
    """The run's words at `at`, and up to `near` words before (nearest first) and after it."""
    words, at = F.col("words"), F.col("at")
    before = F.slice(words, F.greatest(at - near, F.lit(0)) + 1, F.least(at, F.lit(near)))
    return [F.reverse(before).alias("before"), F.slice(words, at + 1, length).alias("run"),
            F.slice(words, at + length + 1, near).alias("after")]


def _agreement(a: Column, b: Column) -> Column:
    """How many leading words of two short arrays are equal."""
    count = F.lit(REACH)
    for k in reversed(range(REACH)):
        count = F.when(F.coalesce(F.get(a, F.lit(k)) == F.get(b, F.lit(k)), F.lit(False)), count).otherwise(k)
    return count


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_hit, items and spans.

    `spans` are the disjoint (start, end) word ranges that lie in windows of
    benchmark items, `n_hit` counts their words, and `items` holds the sorted
    ids, as strings, of the items with a window in the document. NULL and
    empty texts have no words and no hits, as have NULL and empty items.
    Rows that repeat an id share the hits of all rows of that id. Other columns
    are ignored. Empty tables give no hits or no rows.
    """
    items, short = _item_runs(benchmark.select(F.col(item_col).cast("string").alias("item"),
                                               F.col(item_text_col).cast("string").alias("text")).where("item IS NOT NULL"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    words = texts.select("id", words_of(F.col("text")).alias("words"))
    hashed = words.select("id", "words", run_hashes(F.col("words"), RUN).alias("hashes"))
    prints = F.concat(fingerprints(F.col("hashes")), *[F.array_distinct(run_hashes(F.col("words"), n)) for n in short])
    signed = stored(hashed.select("id", F.size("words").cast("long").alias("n_words"), prints.alias("prints")), "fingerprints")
    known = stored(items.select("hash").distinct(), "item-hashes")
    shared = signed.where("id IS NOT NULL").select("id", F.explode("prints").alias("hash")).join(known, "hash")
    marked = stored(shared.groupBy("id").agg(F.collect_set("hash").alias("marks")), "marked-documents")

    again = texts.join(marked, "id").select("id", "marks", words_of(F.col("text")).alias("words"))
    hits = None
    for length, near in [(RUN, REACH), *[(n, 0) for n in short]]:
        placed = F.transform(run_hashes(F.col("words"), length), lambda h, i: F.struct(i.alias("at"), h.alias("hash")))
        found = again.select("id", "words", F.explode(F.filter(placed, lambda s: F.array_contains(F.col("marks"), s["hash"]))).alias("p"))
        found = found.select("id", "words", "p.at", "p.hash")
        part = found.select("id", "at", "hash", F.lit(length).alias("length"),
                            *[c.alias(f"doc_{n}") for c, n in zip(_surroundings(length, near), ("before", "run", "after"))])
        hits = part if hits is None else hits.unionByName(part)
    joined = hits.join(items, ["hash", "length"]).where("run = doc_run")
    left = F.when(F.col("least") > F.col("length"), _agreement(F.col("before"), F.col("doc_before"))).otherwise(0)
    right = F.when(F.col("least") > F.col("length"), _agreement(F.col("after"), F.col("doc_after"))).otherwise(0)
    spans = joined.select("id", "items", "length", "least", "at", left.alias("left"), right.alias("right"))
    spans = spans.where("left + length + right >= least").select(
        "id", "items", F.struct((F.col("at") - F.col("left")).alias("start"),
                                (F.col("at") + F.col("length") + F.col("right")).alias("end")).alias("span"))
    by_doc = spans.groupBy("id").agg(F.array_sort(F.collect_set("span")).alias("found"),
                                     F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    by_doc = stored(by_doc.select("id", "items", _merged(F.col("found")).alias("spans")), "benchmark-hits")
    out = signed.drop("prints").join(by_doc, "id", "left")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select(F.col("id").alias(id_col), "n_words", F.coalesce(n_hit, F.lit(0).cast("long")).alias("n_hit"),
                      F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                      F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))


def _merged(spans: Column) -> Column:
    """Sorted ranges with those that touch or overlap joined."""
    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"]), joined).otherwise(
            F.concat(done, F.array(s)))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(spans, empty, add)
