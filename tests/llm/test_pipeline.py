"""Each stage of the corpus pipeline on small made-up documents, and the whole pipeline on given ones."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

RNG = random.Random(21)
WORDS = [f"word{i}" for i in range(3000)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and bad documents with labels, copies, a benchmark item and rows without an id."""
    path = str(tmp_path_factory.mktemp("corpus"))
    good = [(i, prose(80), "en" if i % 4 else "de") for i in range(400)]
    bad = [(i, "BUY!!! $$$ " * RNG.randint(20, 60) + str(i), "en") for i in range(400, 500)]
    item = prose(40)
    odd = [
        (900, good[1][1], "en"), (901, good[2][1] + " Edited.", "en"), (902, prose(30) + " " + item, "en"),
        (None, good[3][1], "en"), (None, prose(20) + " " + item, "de"), (None, prose(90), None), (903, None, "en"), (904, "", None),
    ]
    docs = spark.createDataFrame([(*r, "web", len(r[1] or "")) for r in good + bad + odd], "doc_id long, text string, lang string, source string, n_chars long")
    labels = [(i, int(i < 400), 0) for i in range(0, 500, 2)]
    docs.repartition(5).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_quality_drops_bad_documents(spark, folder, docs):
    kept = pipeline.good_quality(spark, docs, folder)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert len(ids & set(range(400))) > 390 and not ids & set(range(401, 500, 2)) and not ids & {903, 904}


def test_one_of_each_group_stays(spark, folder, docs):
    kept = pipeline.one_of_each_group(spark, docs, folder)
    texts = [r.text for r in kept.collect()]
    assert kept.columns == docs.columns and {900, 901}.isdisjoint(r.doc_id for r in kept.select("doc_id").collect())
    # A copy without an id counts too: one of the two texts is left.
    copied = docs.where("doc_id = 3").first().text
    assert texts.count(copied) == 1 and set(range(400)) <= {r.doc_id for r in kept.collect()}


def test_benchmark_items_go_also_without_an_id(spark, folder, docs):
    kept = pipeline.no_benchmark_items(spark, docs, folder)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert kept.where("doc_id = 902").isEmpty() and kept.where("doc_id IS NULL").count() == 2


def test_mixing_keeps_all_and_sharding_places_all(spark, folder, docs):
    mixed = pipeline.mixed_languages(spark, docs, folder)
    assert mixed.columns == docs.columns and docs.exceptAll(mixed).count() == 0
    placed = pipeline.placed_on_shards(spark, docs, folder)
    assert placed.count() == docs.count() and placed.where("shard IS NULL").isEmpty()


def test_the_whole_run_applies_every_stage_and_leaves_the_session_as_it_was(spark, folder):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    result = pipeline.run(spark, folder)
    ids = {r.doc_id for r in result.select("doc_id").collect()}
    assert len(ids & set(range(400))) > 380 and not ids & {900, 901, 902, 903, 904, *range(401, 500, 2)}
    assert spark.conf.get(setting) == before
    empty = result.sparkSession.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, folder).collect() == []
