"""Every stage of the corpus pipeline on made-up documents, odd rows included."""

import os

import pytest

import corpus_pipeline
from activity_lake.llm.storage import written_tables
from llm.odd_documents import frame, prose, rows

PASSAGE = prose(900, 30)
# Made-up personal data.
MAIL = "someone@mail.example.org"


def documents():
    """Clean prose, every fifth document junk; then one copy, one near copy, one leak and one address."""
    data = [(1000 + i, " ".join(w + "$$$" * (i % 5 == 0) for w in prose(i, 100).split()), 0, "", 0, "en", "s") for i in range(200)]
    clean = data[1][1]
    special = [(2000, clean), (2001, clean + " end"), (2002, f"{prose(700)} {PASSAGE} {prose(701)}"), (2003, f"{prose(702)} {MAIL}")]
    return [*data, *((i, t, 0, "", 0, "en", "s") for i, t in special)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(1000 + i, int(i % 5 != 0), 0) for i in range(200)]
    frame(spark, documents()).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_decision_takes_effect(spark, tables):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, tables).select("doc_id").collect()}
    clean = {1000 + i for i in range(200) if i % 5}
    assert packed == clean | {2003}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, tables, name, stage):
    odd = frame(spark)
    got = stage(spark, odd, tables)
    if stage is not corpus_pipeline.pack_sequences:
        assert got.columns == odd.columns
    ids = [r.doc_id for r in got.select("doc_id").collect()]
    assert set(ids) <= {r[0] for r in rows()}
    assert None in ids
    assert stage(spark, frame(spark, []), tables).count() == 0


@pytest.mark.parametrize("doc_id", [None, 5])
def test_rows_are_judged_by_their_text_whatever_their_id(spark, tables, doc_id):
    def kept(stage, *texts):
        rows = frame(spark, [(doc_id, t, 0, "", 0, "en", "s") for t in texts])
        return sorted(r.text for r in stage(spark, rows, tables).collect())

    texts = sorted(prose(i) for i in range(3))
    assert kept(corpus_pipeline.keep_one_of_near_duplicates, *texts, texts[0]) == texts
    assert kept(corpus_pipeline.drop_benchmark_passages, *texts, f"{prose(9)} {PASSAGE}") == texts
    junk = documents()[0][1]
    labelled = frame(spark, documents()).unionByName(frame(spark, [(doc_id, junk + " $$$", 0, "", 0, "en", "new")]))
    assert corpus_pipeline.keep_good_quality(spark, labelled, tables).where("source = 'new'").count() == 0


def test_no_text_of_an_earlier_stage_is_left(spark, tables):
    with written_tables() as paths:
        corpus_pipeline.run(spark, tables).count()
    left = [p for p in paths if os.path.isdir(p.removeprefix("file:"))]
    assert len(left) < len(paths)
    with_text = [df for df in map(spark.read.parquet, left) if "text" in df.columns]
    assert len(with_text) == 1 and with_text[0].where(f"text LIKE '%{MAIL}%'").count() == 0


def test_personal_data_is_replaced(spark, tables):
    got = corpus_pipeline.replace_personal_data(spark, frame(spark, documents()), tables)
    assert got.where(f"text LIKE '%{MAIL}%'").count() == 0 and got.count() == len(documents())
