"""The pipeline's stages keep clean documents whole and drop what they name."""

import pytest

import corpus_pipeline
from cellpulse.llm.tables import stored


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_stages_work_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    for name, stage in corpus_pipeline.STAGES:
        kept = stored(stage(spark, docs, folder), name)
        if name == "packing":
            assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
        else:
            assert kept.schema == docs.schema
            assert kept.exceptAll(docs).count() == 0
            assert docs.count() * 0.5 < kept.count() < docs.count(), name
        if name == "exact_duplicates":
            assert kept.count() == docs.select("text").distinct().count()
        if name == "benchmark_passages":
            assert not any(text in r.text for r in kept.collect() for text in benchmark if text)
        docs = kept


def test_odd_documents(spark, data_root):
    odd = spark.read.parquet(f"{data_root}/odd/documents.parquet").selectExpr("*", "1 as row", "'x' as doc", "true as kept")
    for rows in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, rows, f"{data_root}/odd")
            if name == "packing":
                assert kept.select("doc_id", "piece").count() >= rows.count()
            else:
                assert kept.columns == rows.columns and kept.count() <= rows.count()
            if name == "exact_duplicates":
                assert kept.count() == rows.selectExpr("coalesce(text, '')").distinct().count()


def test_the_whole_run(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() > 0
