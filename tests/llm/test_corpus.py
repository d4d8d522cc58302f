"""Benchmark matches, vector search, sharding and mixing on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

from emporium.llm.decontamination import benchmark_matches, common_subsequence, without_benchmark
from emporium.llm.mixing import document_rates, mix_documents
from emporium.llm.sharding import assign_shards, slot_table
from emporium.llm.vector_search import top_vectors


def test_benchmark_items_are_found_word_for_word_and_edited(spark):
    rng = random.Random(4)
    common, rare = "the of and to in is that it was for".split(), [f"term{i}" for i in range(4000)]
    prose = lambda n: [rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n)]
    items = [prose(rng.randint(15, 60)) for _ in range(40)]
    rows, want = [], set()
    for i in range(300):
        text = prose(rng.randint(5, 200))
        if i % 10 == 0:
            item = list(items[i % 40])
            if i % 20 == 0:
                item[len(item) // 2] = "changed"
                del item[len(item) // 3]
            at = rng.randrange(len(text))
            text[at:at] = item
            want.add((i, i % 40))
        rows.append((i, " ".join(text).title(), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, "the of and " * 500, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, " ")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()} == want
    clean = without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(rows) - len(want)
    assert benchmark_matches(docs, benchmark.where("false")).collect() == []
    assert benchmark_matches(docs.where("false"), benchmark).collect() == []


def test_long_benchmark_items_are_found_word_for_word_and_edited(spark):
    rng = random.Random(8)
    common, rare = "the of and to in is that it was for".split(), [f"term{i}" for i in range(4000)]
    prose = lambda n: [rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n)]
    items = [prose(n) for n in (20, 65, 150, 200, 300, 400, 600, 1000)]
    rows, want = [(i, " ".join(prose(rng.randint(5, 1500)))) for i in range(100, 160)], set()
    for i, item in enumerate(items):
        edited = [w for k, w in enumerate(item) if k % 11 != 5]
        edited[::13] = ["changed"] * len(edited[::13])
        for doc, held in ((2 * i, item), (2 * i + 1, edited)):
            rows.append((doc, " ".join(prose(rng.randint(0, 700)) + held + prose(rng.randint(0, 700)))))
            want.add((doc, i))
        rows.append((50 + i, " ".join(item[: len(item) // 3] + prose(900))))  # a third of an item is no match
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()} == want


def test_items_whose_rarest_words_were_changed_are_found(spark):
    rng = random.Random(15)
    common, rare = [f"word{i}" for i in range(60)], [f"term{i}" for i in range(4000)]
    rows, items, want = [], [], set()
    for i, n in enumerate([5, 11, 24, 40, 40, 60, 130, 300]):
        item = [rng.choice(common) for _ in range(n)]
        for at in range(0, n, 6):  # a sixth of the words carries nearly all of the weight
            item[at] = rare.pop()
        items.append((i, " ".join(item), " ".join(item[1:3])))
        edited = [f"new{i}-{at}" if at % 6 == 0 else w for at, w in enumerate(item)]
        rows.append((i, " ".join([rng.choice(rare) for _ in range(37)] + edited + [rng.choice(rare) for _ in range(90)])))
        want.add((i, i))
    rows += [(i, " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(200))) for i in range(100, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    got = benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got if r.doc_id < 100} >= want
    assert all(0.6 <= r.overlap < 0.9 and 0 <= r.word < 600 for r in got)


def test_texts_that_share_an_id_or_have_none_are_items_of_their_own(spark):
    rng = random.Random(12)
    texts = [" ".join(f"term{rng.randint(0, 5000)}" for _ in range(30)) for _ in range(700)]  # several groups of pieces
    benchmark = spark.createDataFrame([(None if i % 7 == 0 else i // 2, t) for i, t in enumerate(texts)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"before it {t} and after") for i, t in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()}
    assert got == {(i, None if i % 7 == 0 else i // 2) for i in range(len(texts))}


def test_common_subsequence():
    assert common_subsequence([1, 2, 3, 2, 1], [2, 9, 3, 1, 2]) == 3
    assert common_subsequence(list(range(100)), list(range(0, 200, 2))) == 50


def test_top_vectors_equal_all_products(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(6)]) for i in range(300)]
    rows += [(i + 300, v) for i, v in rows[:40]]  # equal scores
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0]), (None, [9.0] * 6)]
    vectors = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    whole = {i: [int(x * 1024 // 1) for x in v] for i, v in rows}
    want = []
    for q in range(0, 340, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:10], 1)]
    got = top_vectors(vectors.where("vec_id % 20 = 0 AND vec_id < 900"), vectors)
    assert sorted(map(tuple, got.collect())) == want
    few = vectors.where("vec_id < 3")
    assert top_vectors(few, few).groupBy("query_id").count().select("count").distinct().collect() == [(2,)]


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(20)]
    table, less = slot_table(names, 2003), slot_table(names[:-1], 2003)
    sizes = [table.count(i) for i in range(20)]
    assert max(sizes) - min(sizes) <= 1
    assert sum(a != b for a, b in zip(table, less) if a != 19) < 0.1 * len(table)
    docs = spark.range(4000).select(F.when(F.col("id") > 50, F.col("id")).alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit(1).alias("Shard"))
    placed = assign_shards(docs, names)
    assert placed.columns == ["doc_id", "text", "shard"] and placed.count() == 4000
    assert placed.where("doc_id IS NULL").select("shard").distinct().count() > 5
    with pytest.raises(ValueError):
        slot_table(["a", "a"])


def test_mix_reaches_its_targets(spark):
    rng = random.Random(6)
    words = {"one": [f"a{i}" for i in range(50)], "two": [f"b{i}" for i in range(50)]}
    rows = []
    for i in range(900):
        domain = "one" if i % 3 else "two"
        rows.append((i, " ".join(rng.choice(words[domain]) for _ in range(rng.randint(20, 90))), domain))
    rows += [(1000, None, None), (1001, "", None), (None, "a1 a2", None), (3, rows[3][1], "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate string")
    labels = docs.where("doc_id < 300").select("doc_id", F.col("rate").alias("domain"))
    targets = {"one": 1.0, "two": 1.0}
    for least in (0.0, 1.0):
        rates = document_rates(docs, labels, targets, least, total_words=None if least else 20_000.0)
        sums = rates.join(docs.dropDuplicates(["doc_id"]).select("doc_id", F.col("rate").alias("domain")), "doc_id").where(
            "domain IS NOT NULL"
        ).groupBy("domain").agg(F.sum(F.col("n_words") * F.col("rate")).alias("w"), F.min("rate").alias("least")).collect()
        assert abs(sums[0].w / sums[1].w - 1) < 0.05 and min(s.least for s in sums) >= least
    mixed = mix_documents(docs, labels, targets, least_rate=1.0)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} == {r[0] for r in rows}
    assert mix_documents(docs.where("false"), labels.where("false"), targets).collect() == []


def test_mix_knows_domains_of_few_documents_and_long_vocabularies(spark):
    rng = random.Random(9)
    words = {"large": [f"a{i}" for i in range(9000)], "rare": [f"b{i}" for i in range(40)]}
    rows = [(i, " ".join(rng.choices(words[d], k=60)), d) for i in range(1500) for d in ["large" if i % 100 else "rare"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    rates = document_rates(docs, docs.select("doc_id", "domain"), {"large": 0.5, "rare": 0.5})
    sums = rates.join(docs, "doc_id").groupBy("domain").agg(F.sum(F.col("n_words") * F.col("rate")).alias("w"))
    large, rare = (r.w for r in sums.orderBy("domain").collect())
    assert abs(large / rare - 1) < 0.02


def test_mix_of_documents_that_hardly_differ(spark):
    """Posteriors stay near one half, so that a plain gradient would need hundreds of steps."""
    rng = random.Random(10)
    rows = []
    for i in range(400):
        own = "a" if i % 2 else "b"
        rows.append((i, " ".join(own if rng.random() < 0.55 else "ab"[own == "a"] for _ in range(20)), own))
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    rates = document_rates(docs, docs.select("doc_id", "domain"), {"a": 0.52, "b": 0.48})
    w = F.col("n_words") * F.col("rate")
    a, b = rates.agg(F.sum(w * F.col("posterior")[0]), F.sum(w * F.col("posterior")[1])).first()
    assert abs(a / (a + b) - 0.52) < 0.001
