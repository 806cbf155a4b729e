"""The stages one after another: what each drops, and that the rest arrives."""

from pyspark.sql import functions as F

import corpus_pipeline
from logpulse.llm.common import table
from tests.conftest import data_dir


def test_stages(spark):
    folder = data_dir("sf0.01")
    docs = first = table(spark, folder, "documents")
    labels = {r.doc_id: r.quality for r in table(spark, folder, "labels").collect()}
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage_table(stage(spark, docs, folder), "test-stage")
        assert docs.columns == first.columns
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept <= ids and docs.count() == len(kept)
        if name == "quality":
            assert {i for i in ids - kept if labels.get(i) == 1} == set()
            assert {i for i in kept if labels.get(i) == 0} == set()
        ids = kept
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_empty_and_null_rows(spark):
    folder = data_dir("sf0.001")
    docs = table(spark, folder, "documents")
    # Made-up rows: nothing but nulls, an empty text, a repeated row.
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", "s", 0), (-2, "the thing and the other", None, None, 1)] * 2, docs.schema)
    for rows in (docs.limit(40).union(odd), docs.where("doc_id < -9")):
        for _, stage in corpus_pipeline.STAGES:
            rows = corpus_pipeline.stage_table(stage(spark, rows, folder), "test-stage")


def test_texts_in_other_languages_go(spark):
    folder = data_dir("sf0.01")
    docs = table(spark, folder, "documents")
    # Made-up rows: Polish, Chinese and Russian, which no labelled text is written in.
    texts = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw, są obdarzeni rozumem i sumieniem",
        "人人生而自由在尊严和权利上一律平等他们赋有理性和良心",
        "Все люди рождаются свободными и равными в своем достоинстве и правах",
    ]
    foreign = spark.createDataFrame([(-i, t, None, "s", len(t)) for i, t in enumerate(texts, 1)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs.union(foreign), folder).collect()}
    assert kept == {r.doc_id for r in docs.where(F.regexp_like("text", F.lit(r"\p{L}"))).collect()}
