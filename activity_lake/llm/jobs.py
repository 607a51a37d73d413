"""The corpus operators applied to one folder of tables.

Each job reads `documents` (and `labels`, `benchmark` or `conversations`) as
Parquet from `source_dir` and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.llm.balanced_packing import pack_evenly
from activity_lake.llm.chat_format import format_chats, parse_chats, turns_as_records
from activity_lake.llm.decontamination import contamination
from activity_lake.llm.language_model import document_likelihoods
from activity_lake.llm.near_dedup import near_duplicates
from activity_lake.llm.outlier_rules import robust_quality
from activity_lake.llm.packing import byte_bpe_ranks, pack_documents
from activity_lake.llm.pii_surrogates import with_surrogates
from activity_lake.llm.quality_classifier import quality_scores
from activity_lake.llm.sharding import with_shards
from activity_lake.llm.toxicity import toxicity_scores
from activity_lake.sources.lake import read_raw

SURROGATE_KEY_SETTING = "spark.activity_lake.surrogateKey"


def fold(doc_id: str | Column, folds: int = 5) -> Column:
    """A document's fold, from 0: the same in every table that names it."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds


def quality_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics, and which documents pass the fixed limits and the outlier test."""
    return robust_quality(read_raw(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups at a similarity of 0.85 or more, and the document kept of each."""
    return near_duplicates(read_raw(spark, source_dir, "documents"), percent=85)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, with a digest of the items' ids."""
    found = contamination(read_raw(spark, source_dir, "documents"), read_raw(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on, from the session; a fixed one where it is unset."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "activity-lake")


def surrogate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents with personal data replaced by surrogates, and where they stand."""
    return with_surrogates(read_raw(spark, source_dir, "documents"), surrogate_key(spark))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return pack_documents(read_raw(spark, source_dir, "documents"), byte_bpe_ranks())


def evenly_packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document piece in full sequences of even attention cost."""
    packed = pack_evenly(read_raw(spark, source_dir, "documents"), byte_bpe_ranks())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside fold 0."""
    labels = read_raw(spark, source_dir, "labels").where(fold("doc_id") != 0)
    scored = quality_scores(read_raw(spark, source_dir, "documents"), labels)
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document, out of 256."""
    shards = [f"shard-{n:03d}" for n in range(256)]
    return with_shards(read_raw(spark, source_dir, "documents").select("doc_id"), "doc_id", shards)


def toxicity_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels outside fold 0."""
    labels = read_raw(spark, source_dir, "labels").where(fold("doc_id") != 0)
    scored = toxicity_scores(read_raw(spark, source_dir, "documents"), labels)
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Conversations (rows by turn) formatted for training and read back: one row
    per conversation with digests of its turns and of the text under the loss mask."""
    records = turns_as_records(conversations, "conv_id", "turn", "role", "text")
    chats = parse_chats(format_chats(records, "conv_id"), "conv_id")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document under the recurrent model and under
    word counts, both learnt from the documents outside fold 1."""
    scored = document_likelihoods(read_raw(spark, source_dir, "documents"), "crc32(CAST(doc_id AS STRING)) % 5 != 1")
    return scored.withColumn("held_out", fold("doc_id") == 1)
