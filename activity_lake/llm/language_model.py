"""Language-model scores of whole documents.

Words are counted over all training documents. The 1,023 most frequent ones are the
vocabulary of a recurrent model (`recurrent_model`); all others fall into tail
classes by their last letters, within which their smoothed counts decide. The
model learns from every training document in a few rounds: tasks train copies
on their own documents, and the mean of their weights starts the next round.

Counts of the most frequent words are given to every task, their number being
bounded. All rarer words of a document are joined with the full table of counts,
so that each token is scored by its true count, however large the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.recurrent_model import CLASS_SIZE, Weights, initial_weights, log_likelihoods, train
from activity_lake.llm.storage import stored
from activity_lake.llm.words import word_blocks

MODEL_WORDS, TAILS, LOOKED_UP = 16 * CLASS_SIZE, 32, 1 << 17
_TAIL_BITS = np.uint64(TAILS - 1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32


@dataclass
class Vocabulary:
    """Counts of the frequent words by sorted hash, and the numbers the scores need.

    `model_tokens` are the numbers of the words that the model knows; number 0 is
    the end of a document, and those from MODEL_WORDS on are the tail classes."""

    words: np.ndarray
    counts: np.ndarray
    model_words: np.ndarray
    model_tokens: np.ndarray
    train_tokens: int
    train_documents: int
    distinct: int
    tail_mass: np.ndarray


def _batch_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch, the lowest bits being the tail class, and where each text's begin."""
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for block in word_blocks(texts):
        if len(block.ends):
            last = _LOWER[block.data[block.ends - 1]]
            before = np.where(block.ends - block.starts > 1, _LOWER[block.data[block.ends - 2]], 0)
            hashes.append((block.hashes & ~_TAIL_BITS) | ((last * 37 + before) % TAILS).astype(np.uint64))
        sizes.append(np.diff(block.splits))
    return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a batch with their counts in all documents (n) and in training documents (c)."""
    for batch in batches:
        hashes, splits = _batch_words(batch["text"])
        trained = np.repeat(batch["trained"].to_numpy(zero_copy_only=False), np.diff(splits))
        for part, learnt in ((hashes[trained], 1), (hashes[~trained], 0)):
            word, count = np.unique(part, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count), pa.array(count * learnt)], ["word", "n", "c"])


def _places(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash among sorted `words`, -1 where it is none of them."""
    if not len(words):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


def _tokens(v: Vocabulary, hashes: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The model's tokens, each text's words followed by its end, and their splits."""
    at = _places(v.model_words, hashes)
    token = np.where(at >= 0, v.model_tokens[at] if len(v.model_tokens) else 0, MODEL_WORDS + (hashes & _TAIL_BITS).astype(np.int64))
    out = np.zeros(len(hashes) + len(splits) - 1, np.int32)
    out[np.arange(len(hashes)) + np.repeat(np.arange(len(splits) - 1), np.diff(splits))] = token
    return out, splits + np.arange(len(splits))


def _trained(v: Vocabulary, start: Weights, rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = {k: a.copy() for k, a in start.items()}
        squares, seen = {k: np.zeros_like(a) for k, a in w.items()}, 0
        for batch in batches:
            tokens, splits = _tokens(v, *_batch_words(batch["text"]))
            train(w, tokens, splits, squares, rate)
            seen += len(tokens)
        if seen:
            flat = np.concatenate([a.ravel() for a in w.values()])
            yield pa.RecordBatch.from_arrays([pa.array([flat]), pa.array([seen])], ["weights", "tokens"])
    return run


def _mean_weights(copies: DataFrame, like: Weights) -> Weights:
    """The mean of the tasks' weights, each counting by its tokens."""
    each = copies.select("tokens", F.posexplode("weights").alias("at", "value"))
    mean = each.groupBy("at").agg((F.sum(F.col("value") * F.col("tokens")) / F.sum("tokens")).alias("value"))
    flat = mean.toPandas().sort_values("at")["value"].to_numpy(np.float32)
    if not len(flat):
        return like
    cuts = np.cumsum([a.size for a in like.values()])[:-1]
    return {k: part.reshape(a.shape) for (k, a), part in zip(like.items(), np.split(flat, cuts))}


def _scored(v: Vocabulary, w: Weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(np.append(v.counts, 0) + 0.5)
        log_tails = np.log10(v.tail_mass)
        for batch in batches:
            hashes, words = _batch_words(batch["text"])
            tokens, splits = _tokens(v, hashes, words)
            at = _places(v.words, hashes)
            owner, n = np.repeat(np.arange(len(words) - 1), np.diff(words)), len(words) - 1
            of_count = np.where(at >= 0, log_counts[at], 0)
            ends = np.full(n, np.log10(v.train_documents + 0.5))
            base = np.bincount(owner, of_count, n) + ends
            known = np.bincount(owner, (at >= 0) & (np.append(v.counts, 0)[at] > 0), n) + (v.train_documents > 0)
            in_tail = np.delete(tokens, splits[1:] - 1) - MODEL_WORDS
            by_count = np.where(in_tail >= 0, of_count - log_tails[np.maximum(in_tail, 0)], 0)
            score = log_likelihoods(w, tokens, splits) / np.log(10) + np.bincount(owner, by_count, n)
            rare = np.flatnonzero(at < 0)
            rare_splits = np.searchsorted(rare, words).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(splits)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score),
                 pa.ListArray.from_arrays(pa.array(rare_splits), pa.array(hashes[rare].view(np.int64)))],
                ["id", "n_tokens", "n_known", "base", "score", "rare"])
    return run


def _least_level(counts: DataFrame) -> int:
    """The lowest `level` from which on there are at most LOOKED_UP words."""
    sizes = counts.groupBy("level").count().toPandas().sort_values("level", ascending=False)
    fits = sizes["level"][sizes["count"].cumsum() <= LOOKED_UP]
    return int(fits.min()) if len(fits) else int(sizes["level"].max()) + 1 if len(sizes) else 0


def document_likelihoods(docs: DataFrame, trained_on: str, id_col: str = "doc_id", text_col: str = "text",
                         rounds: int = 2, rate: float = 0.05) -> DataFrame:
    """One row per document: id, n_tokens, n_known, train_tokens, base_score and score.

    `trained_on` is an SQL condition on `docs` that names the documents to learn
    from. Tokens are the words in lower case and one end per document. The
    base score is the log10 probability under smoothed word counts, `score` that
    under the recurrent model; both spread the same 0.5 over unseen words. NULL
    and empty texts are an end alone. Repeated rows count and are scored each.
    Other columns are ignored. Without training documents, all words are unseen.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.coalesce(F.expr(trained_on), F.lit(False)).alias("trained"))
    counts = texts.select("text", "trained").mapInArrow(_counted, "word long, n long, c long")
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
                    .withColumn("level", F.floor(F.log("n") * 20).cast("int")), "word-counts")
    train_documents = texts.where("trained").count()
    least = _least_level(counts)
    frequent = counts.where(F.col("level") >= least).toPandas().sort_values(["c", "word"], ascending=[False, True])
    model_words = frequent.iloc[:MODEL_WORDS - 1]
    tail = F.col("word").bitwiseAND(TAILS - 1).alias("tail_class")
    masses = counts.where("c > 0").groupBy(tail).agg(F.count("*").alias("distinct"), F.sum("c").alias("c")).toPandas().set_index("tail_class")
    masses = masses.reindex(range(TAILS), fill_value=0)
    learnt = model_words[model_words.c > 0]
    in_model = learnt.groupby(learnt.word & (TAILS - 1)).c.agg(["count", "sum"]).reindex(range(TAILS), fill_value=0)
    tail_counts = (masses.c - in_model["sum"]).to_numpy(float)
    hashes = frequent.word.to_numpy(np.int64).view(np.uint64)
    order, in_order = np.argsort(hashes), np.argsort(hashes[:len(model_words)])
    v = Vocabulary(
        hashes[order], frequent.c.to_numpy(np.int64)[order], hashes[in_order], in_order + 1,
        int(masses.c.sum()) + train_documents, train_documents, int(masses.distinct.sum()) + (train_documents > 0),
        tail_counts + 0.5 * (masses.distinct - in_model["count"]).to_numpy(float) + 0.5)

    word_counts = np.zeros(MODEL_WORDS)
    word_counts[0], word_counts[1:len(model_words) + 1] = train_documents, model_words.c
    w = initial_weights(word_counts, tail_counts)
    for r in range(rounds):
        # Every training document is learnt from in one round.
        part = texts.where("trained").where(F.pmod(F.xxhash64("id", "text"), F.lit(rounds)) == r).select("text")
        copies = stored(part.mapInArrow(_trained(v, w, rate / (r + 1)), "weights array<float>, tokens long"), "trained-weights")
        w = _mean_weights(copies, w)

    scored = texts.select("id", "text").mapInArrow(_scored(v, w), "id long, n_tokens long, n_known long, base double, score double, rare array<bigint>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-documents")
    others = counts.where("c > 0").where(F.col("level") < least).select("word", "c")
    gain = F.log10(F.col("c") + 0.5) - F.log10(F.lit(0.5))
    rare = scored.select("row", F.explode("rare").alias("word")).join(others, "word").groupBy("row").agg(
        F.count("*").alias("found"), F.sum(gain).alias("gain"))
    all_rare = F.size("rare") * F.log10(F.lit(0.5)) + F.coalesce("gain", F.lit(0.0))
    whole = float(np.log10(v.train_tokens + 0.5 * (v.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(v.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + all_rare - F.col("n_tokens") * whole).alias("base_score"), (F.col("score") + all_rare).alias("score"))
