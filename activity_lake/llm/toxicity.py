"""Toxicity by the nearest labelled examples under exact TF-IDF cosine of whole texts.

All words of the labelled examples stand in an inverted index. A word weighs
by its rarity among all documents and by its relevance: how much more often
toxic examples use it than clean ones. No word is left out, so every document
with a word of any example has neighbours.

The lists of the commonest words are long. They are cut into blocks of examples,
each with its largest weight. A search reads the short lists, adds these maxima
to bound the cosines of every block, and reads a block of the long lists only if
a neighbour can still be in it: the result is exact. Examples of like vocabulary
are numbered next to each other, which makes the bounds tight. Some documents are
searched together, so that one product serves all those that reach a block.

Neighbours vote with the square of their cosine, relative to the best one, and
one more vote goes to the toxic share of all examples, which keeps the score a
calibrated probability. The neighbours' ids are the evidence for a score.

The index is fitted on at most `max_examples` labelled texts, those whose ids
hash lowest; word rarity is counted over all documents, and every one is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.storage import stored
from activity_lake.llm.words import word_blocks

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
BLOCK, COMMON_WORDS, TOGETHER = 32, 512, 128


def word_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct word hashes of each text, ascending, and how often it holds them."""
    for block in word_blocks(texts, SEPARATORS):
        for a, b in zip(block.splits[:-1], block.splits[1:]):
            yield np.unique(block.hashes[a:b], return_counts=True)


@dataclass
class ExampleIndex:
    """The short list of term t is `entries` from `postings[t]` to `postings[t + 1]`,
    each an example's number and a weight of 32 bits each. A common term has a `column` instead (else -1): `common` holds
    its weights by block, term and example of the block, `best` its largest weight in
    each block, and `length` the largest length of such weights of a block's examples."""

    terms: np.ndarray
    scale: np.ndarray
    postings: np.ndarray
    entries: np.ndarray
    column: np.ndarray
    common: np.ndarray
    best: np.ndarray
    length: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray
    prior: float
    wordless: float

    def query(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The terms of a text and their weights, as a vector of length 1."""
        at = np.minimum(np.searchsorted(self.terms, words), max(len(self.terms) - 1, 0))
        known = self.terms[at] == words if len(self.terms) else np.zeros(len(words), bool)
        weights = (1 + np.log(counts[known])) * self.scale[at[known]]
        return at[known], weights / max(np.sqrt(weights @ weights), 1e-12)

    def _short_sums(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the short lists of some terms add to the cosine of each example."""
        starts, ends = self.postings[terms], self.postings[terms + 1]
        lists = [slice(a, b) for a, b in zip(starts.tolist(), ends.tolist())]
        read = np.concatenate([self.entries[:0], *[self.entries[at] for at in lists]])
        examples, parts = read.view(np.int32)[::2], read.view(np.float32)[1::2]
        return np.bincount(examples, np.repeat(weights, ends - starts) * parts, len(self.common) * BLOCK)

    def nearest(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the k examples of largest cosine above 0 and their cosines, best first."""
        if not len(self.ids):
            return [(np.zeros(0, int), np.zeros(0))] * len(queries)
        sums = np.zeros((len(queries), len(self.common), BLOCK), np.float32)
        common = np.zeros((len(queries), len(self.best)), np.float32)
        for i, (terms, weights) in enumerate(queries):
            column = self.column[terms]
            common[i, column[column >= 0]] = weights[column >= 0]
            sums[i] = self._short_sums(terms[column < 0], weights[column < 0]).reshape(-1, BLOCK)
        # Common terms add no more than their block's maxima, nor than the product of both lengths.
        most = np.minimum(common @ self.best, np.linalg.norm(common, axis=1)[:, None] * self.length)
        bounds, flat = sums.max(axis=2) + most, sums.reshape(len(queries), -1)
        k = min(k, len(self.ids))
        # No neighbour is worse than the k-th best by short lists alone.
        least = np.partition(flat, -k, axis=1)[:, -k]
        reached = bounds >= least[:, None] - 1e-5
        for block in range(len(self.common)):
            rows = np.flatnonzero(reached[:, block])
            sums[rows, block] += common[rows] @ self.common[block]
        found = np.argpartition(flat, -k, axis=1)[:, -k:]
        cosines = np.take_along_axis(flat, found, axis=1)
        order = np.lexsort((found, -cosines))
        best = [(f[o], c[o]) for f, c, o in zip(found, cosines, order)]
        return [(f[c > 1e-6], c[c > 1e-6].astype(float)) for f, c in best]

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[float, np.ndarray]]:
        """The score of each text, given as distinct words and counts, and its neighbours' ids."""
        for (words, _), (found, cosines) in zip(texts, self.nearest([self.query(*t) for t in texts], k)):
            if len(found):
                votes = (cosines / cosines[0]) ** 2
                yield float((votes @ self.toxic[found] + self.prior) / (votes.sum() + 1)), self.ids[found]
            else:
                yield self.prior if len(words) else self.wordless, self.ids[:0]


def relevance(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float) -> np.ndarray:
    """1 for words that toxic examples do not use, and more the more they prefer a word. Squared,
    so that a few telling words count in a long text."""
    return np.log2(2 + (toxic / max(n_toxic, 1)) / ((clean + 1) / max(n_clean, 1))) ** 2


def build_index(ids: np.ndarray, toxic: np.ndarray, lengths: np.ndarray, words: np.ndarray, counts: np.ndarray,
                terms: np.ndarray, rarity: np.ndarray) -> ExampleIndex:
    """From each example's id, toxic share and number of distinct words, all examples'
    words and counts one after the other, and the rarity of the sorted distinct `terms`."""
    prior = (toxic.sum() + 0.5) / (len(ids) + 1)
    bare = toxic[lengths == 0]
    ids, toxic, lengths = ids[lengths > 0], toxic[lengths > 0], lengths[lengths > 0]
    example = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
    term = np.searchsorted(terms, words).astype(np.int32)
    n = np.bincount(term, minlength=len(terms))
    bad = np.bincount(term, toxic[example], len(terms))
    scale = rarity * relevance(bad, n - bad, toxic.sum(), len(ids) - toxic.sum())
    weight = (1 + np.log(counts)) * scale[term]
    weight /= np.sqrt(np.bincount(example, weight ** 2, len(ids)))[example]

    # Number examples by their commonest word, which tells the language, then by their heaviest.
    last = np.cumsum(lengths) - 1
    common, heavy = (term[np.lexsort((by, example))][last] for by in (n[term], weight))
    order = np.lexsort((heavy, common))
    example = np.argsort(order).astype(np.int32)[example]

    column = np.full(len(terms), -1)
    top = np.argsort(-n, kind="stable")[:COMMON_WORDS]
    column[top] = np.arange(len(top))
    long = column[term] >= 0
    matrix = np.zeros((-(-len(ids) // BLOCK), len(top), BLOCK), np.float32)
    matrix[example[long] // BLOCK, column[term[long]], example[long] % BLOCK] = weight[long]
    example, term, weight = example[~long], term[~long], weight[~long]
    by_term = np.lexsort((example, term))
    entries = np.stack([example[by_term], weight[by_term].astype(np.float32).view(np.int32)], axis=1)
    return ExampleIndex(terms, scale, np.searchsorted(term[by_term], np.arange(len(terms) + 1)), entries.view(np.int64).ravel(),
                        column, matrix, np.ascontiguousarray(matrix.max(axis=2).T),
                        np.sqrt(np.einsum("bce,bce->be", matrix, matrix).max(axis=1)), toxic[order], ids[order], float(prior),
                        float((bare.sum() + prior) / (len(bare) + 1)))


def _example_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(word_counts(batch["text"]))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["toxic"], pa.array([w.view(np.int64) for w, _ in found], pa.list_(pa.int64())),
             pa.array([c for _, c in found], pa.list_(pa.int32()))], ["id", "toxic", "words", "counts"])


def _documents_with(terms: np.ndarray):
    """How many documents of a partition hold each of the sorted terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for block in word_blocks(batch["text"], SEPARATORS):
                at = np.searchsorted(terms, block.hashes)
                at[terms[np.minimum(at, len(terms) - 1)] != block.hashes] = len(terms)
                document = np.repeat(np.arange(len(block.splits) - 1), np.diff(block.splits))
                n += np.bincount(np.unique(document * (len(terms) + 1) + at) % (len(terms) + 1), minlength=len(n))
        held = np.flatnonzero(n[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(n[held])], ["term", "n"])
    return run


def _scored(index: ExampleIndex, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = word_counts(batch["text"])
            rows = [row for group in iter(lambda: list(islice(texts, TOGETHER)), []) for row in index.scores(group, k)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([r[0] for r in rows], pa.float64()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))],
                ["id", "score", "evidence"])
    return run


def toxicity_scores(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", k: int = 15, max_examples: int = 10_000) -> DataFrame:
    """One row per document: id, score (probability of label 1) and the evidence, ids of the nearest examples.

    `examples` holds ids with labels 0 or 1; NULL labels are skipped. Examples
    of one text are one neighbour, with the mean of their labels and the
    smallest id. NULL and empty texts have no words and get the toxic share of
    such examples; texts that share no word with any example get that of all.
    Repeated rows are scored each for itself. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    labels = examples.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
    # At most max_examples rows of two numbers reach every task.
    sample = labels.where("id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("id"), "id", "label").limit(max_examples)
    known = texts.join(F.broadcast(sample), "id").groupBy("text").agg(F.min("id").alias("id"), F.avg("label").alias("toxic"))
    known = stored(known.orderBy(F.xxhash64("id"), "id", "text").limit(max_examples), "labelled-texts")
    fitted = known.mapInArrow(_example_words, "id long, toxic double, words array<bigint>, counts array<int>").toArrow()
    fitted = fitted.sort_by("id")
    words, counts = (fitted[name].combine_chunks().flatten().to_numpy() for name in ("words", "counts"))
    words, lengths = words.view(np.uint64), pc.list_value_length(fitted["words"]).to_numpy()
    terms = np.unique(words)
    rarity = np.ones(len(terms))
    if len(terms):
        held = texts.mapInArrow(_documents_with(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        rarity[held["term"].to_numpy()] = np.log((1 + texts.count()) / held["n"].to_numpy())
    index = build_index(fitted["id"].to_numpy(), fitted["toxic"].to_numpy(), lengths, words, counts, terms, rarity)
    return texts.mapInArrow(_scored(index, k), "id long, score double, evidence array<bigint>").withColumnRenamed("id", id_col)
