"""The corpus jobs: each reads its tables from one folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.decontamination import benchmark_matches
from emporium.llm.main_text import extract_pages
from emporium.llm.merkle_manifest import manifest
from emporium.llm.mixing import document_rates
from emporium.llm.near_duplicates import near_duplicates
from emporium.llm.quality import GOOD, fit_quality, score_quality
from emporium.llm.repeated_passages import remove_repeated_passages
from emporium.llm.secret_scan import KINDS, scan_secrets
from emporium.llm.sharding import assign_shards
from emporium.llm.token_packing import pack_documents
from emporium.llm.url_filter import judge_urls
from emporium.llm.vector_search import top_vectors
from emporium.llm.whitening import whiten

#: Share of all words that each language should have in a training mix.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
SHARDS = [f"shard-{i:05d}" for i in range(64)]
#: Host, start of the path, and what becomes of such addresses.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number and positions of secrets per document, with a digest of the readable ones."""

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("readable", lambda s: s["kind"] == kind)).cast("long")
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS], F.sha2(listed("readable"), 256).alias("base_sha256"),
        listed("spans").alias("spans"), "n_layers",
    )


def benchmark_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or paraphrased."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted")
    )


def top_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, against all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return top_vectors(vectors.where("vec_id % 100 = 0"), vectors)


def packed_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of token ids, ready for training."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, folder, "documents"), rank_file)


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the shard that each belongs to."""
    return assign_shards(read_table(spark, folder, "documents"), SHARDS)


def languages_of_labelled(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, domain)``: the language of the documents that were labelled by hand."""
    checked = read_table(spark, folder, "labels").select("doc_id")
    return docs.select("doc_id", F.col("lang").alias("domain")).join(checked, "doc_id", "left_semi")


def document_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should appear for languages to reach their target shares."""
    docs = read_table(spark, folder, "documents")
    return document_rates(docs, languages_of_labelled(spark, docs, folder), LANGUAGE_TARGETS)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier one, with a digest of what is left."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's address is allowed, by rules or by how it looks."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def manifest_proofs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Proof for every document that it belongs to the published corpus; a seventh of them is checked with a changed length."""
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    proofs = manifest(read_table(spark, folder, "documents"), "lang", "doc_id", values, [*values[:3], changed, values[4]])
    return proofs.drop("lang")


def whitened_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every vector, a row each."""
    return whiten(read_table(spark, folder, "embeddings")).select(
        "vec_id", "n", "deviation", "identity_error", F.inline(F.arrays_zip(
            F.sequence(F.lit(1), F.size("whitened")).alias("component"), "whitened", "explained"
        )),
    ).select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
