"""The corpus pipeline from documents to sequences."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_hand_on_documents_and_end_in_sequences(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_near_copies_without_ids_leave_one_document(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(60)) for name in ("road", "hill"))
    rows = [(None, first, "a"), (None, first + " end", "a"), (7, first + " stop", "a"), (None, second, "a"),
            (None, second, "b"), (None, second + " end", "a"), (None, "alone", "a"), (None, "", "a"), (None, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    left = [(r["doc_id"], r["text"].split(" ")[0]) for r in kept.collect()]
    assert sorted(left, key=str) == sorted([(7, "road0"), (None, "hill0"), (None, "alone"), (None, ""), (None, "")], key=str)


def test_documents_with_empty_text_are_packed(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, ""), (3, None)], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()} == {1, 2, 3}


def test_pipeline_runs_on_an_empty_table(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{source}/{name}.parquet").where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
