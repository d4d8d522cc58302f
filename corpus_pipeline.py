"""Turns raw documents into a sharded training corpus, stage by stage.

Each stage takes the documents that the one before kept and returns those that go
on. Its result is written to the cluster's shared folder and read again, so a stage
can be repeated alone and no later stage repeats the work of an earlier one.

Documents without an id are judged like all others. Empty and NULL texts have no
quality and go at the first stage. Rows that share an id share its fate: they stay or
go together. Columns besides ``doc_id`` and ``text`` pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.decontamination import benchmark_matches
from emporium.llm.jobs import LANGUAGE_TARGETS, SHARDS, languages_of_labelled, read_table
from emporium.llm.mixing import mix_documents
from emporium.llm.near_duplicates import near_duplicates
from emporium.llm.quality import GOOD, fit_quality, score_quality
from emporium.llm.sharding import assign_shards
from emporium.llm.staging import Staging, small_side


#: Documents that go to a Python worker at once; they may be long, and several copies are in memory.
BATCH_DOCUMENTS = "1000"


_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _limit_batches(spark: SparkSession) -> None:
    """For the rest of the session, as a stage's result is computed only after it has returned."""
    spark.conf.set(_BATCH_SETTING, BATCH_DOCUMENTS)


def _all_keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: the id, or a very large number made from the text where there is none."""
    from_text = F.abs(F.xxhash64("text") % (1 << 61)) + (1 << 62)
    return docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), from_text))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labels does not reject."""
    _limit_batches(spark)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, fit_quality(docs, labels)).where(F.col("score") >= GOOD).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    _limit_batches(spark)
    keyed = _all_keyed(docs)
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    dropped = Staging(spark).table(groups.where("NOT kept").select(F.col("doc_id").alias("_key")), "near-duplicates")
    return keyed.join(small_side(dropped), "_key", "left_anti").select(docs.columns)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    _limit_batches(spark)
    keyed = _all_keyed(docs)
    texts = keyed.select(F.col("_key").alias("doc_id"), "text")
    held = benchmark_matches(texts, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(small_side(Staging(spark).table(held, "contaminated")), "_key", "left_anti").select(docs.columns)


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of rarer languages repeated until the languages have their target shares."""
    return mix_documents(docs, languages_of_labelled(spark, docs, sf_dir), LANGUAGE_TARGETS, least_rate=1.0)


def placed_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", no_benchmark_items),
    ("language mix", mixed_languages),
    ("sharding", placed_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs, before = read_table(spark, sf_dir, "documents"), spark.conf.get(_BATCH_SETTING)
    try:
        for name, stage in STAGES:
            docs = Staging(spark).table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    finally:
        spark.conf.set(_BATCH_SETTING, before)
    return docs
