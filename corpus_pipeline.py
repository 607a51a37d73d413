"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, source_dir) and works on all that the one before
it kept; `run` writes each stage's documents to the shared folder, so that a
failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.llm.decontamination import contamination
from activity_lake.llm.jobs import fold, surrogate_key
from activity_lake.llm.near_dedup import near_duplicates
from activity_lake.llm.packing import byte_bpe_ranks, pack_documents
from activity_lake.llm.pii_surrogates import SPANS, with_surrogates
from activity_lake.llm.quality_classifier import quality_scores
from activity_lake.llm.storage import remove_tables, stored, written_tables
from activity_lake.sources.lake import read_raw


# Decisions are made row by row: ids may repeat or be missing.
ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _without(numbered: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The documents but for the rejected rows, without their row numbers."""
    return numbered.join(stored(rejected.select(ROW), name), ROW, "left_anti").drop(ROW)


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    rows = _numbered(docs)
    labels = read_raw(spark, source_dir, "labels").where(fold("doc_id") != 0).select("doc_id", "quality")
    examples = rows.select(ROW, "doc_id").join(labels, "doc_id").select(ROW, "quality")
    return _without(rows, quality_scores(rows, examples, id_col=ROW).where("score < 0.3"), "low-quality")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group at a similarity of 0.8 or more."""
    rows = _numbered(docs)
    groups = near_duplicates(rows, id_col=ROW, percent=80).where("component_id IS NOT NULL").select(ROW, "component_id")
    groups = stored(groups.join(rows.select(ROW, "doc_id"), ROW), "near-duplicate-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
    return _without(rows, groups.join(first.select(F.col(f"first.{ROW}")), ROW, "left_anti"), "near-duplicates")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that share no ten-word window with a benchmark item."""
    rows = _numbered(docs)
    found = contamination(rows, read_raw(spark, source_dir, "benchmark"), id_col=ROW)
    return _without(rows, found.where("n_hit > 0"), "contaminated")


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with surrogates for personal data."""
    return with_surrogates(docs, surrogate_key(spark)).drop(SPANS)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place of every document piece in training sequences."""
    return pack_documents(docs, byte_bpe_ranks())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the `documents` table of `source_dir`.

    What a stage has written is deleted once the next one's documents are: texts
    with personal data don't outlast the run.
    """
    docs, outdated = read_raw(spark, source_dir, "documents"), []
    for name, stage in STAGES[:-1]:
        with written_tables() as paths:
            docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
        remove_tables(spark, [*outdated, *paths[:-1]])
        outdated = paths[-1:]
    return STAGES[-1][1](spark, docs, source_dir)
