"""Operators against brute-force versions on small rows built here."""

import datetime as dt
import random
from fractions import Fraction
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.functions.expressions import parse_datetime_text, round_half_up_ratio
from emporium.operators.components import connected_components
from emporium.operators.ranking import ascending, descending, exact_ntiles, previous_in_order
from emporium.operators.sampling import bernoulli_sample
from emporium.operators.topk import top_k_per_group
from emporium.plans.audits import normalize_customer_locations


def _half_up(fr: Fraction, places: int) -> Decimal:
    sign = -1 if fr < 0 else 1
    a = abs(fr) * 10**places
    q = int(a) + (1 if a - int(a) >= Fraction(1, 2) else 0)
    return Decimal(sign * q) / Decimal(10**places)


def test_round_half_up_ratio_is_exact(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(1, 3 * 10**6)) for _ in range(2000)]
    pairs += [(2300, 160), (499, 1109), (1, 8), (-1, 8), (0, 5), (5, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_half_up_ratio("n", "d", 2).alias("r")).collect()
    for r in got:
        if r.d == 0:
            assert r.r is None
        else:
            assert Decimal(r.r) == _half_up(Fraction(r.n, r.d), 2), r


@pytest.mark.parametrize("n", [0, 1, 3, 7, 10, 101, 2000])
def test_exact_ntile_equals_sql_ntile(spark, n):
    rng = random.Random(n)
    # Heavy ties: most rows share a value, as order counts per person do.
    rows = [(f"id{i:05d}", rng.choice([1, 1, 1, 1, 2, 3, None])) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(5)
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = {r.id: r.b for r in exact_ntiles(df, 5, {"b": ascending("v")}, "id").collect()}
    want = {r.id: r.b for r in df.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("b")).collect()}
    assert got == want


@pytest.mark.parametrize("n", [0, 1, 3, 7, 1003])
def test_ntiles_of_several_orders_equal_sql_ntile(spark, n):
    rng = random.Random(n)
    rows = [(f"id{i:05d}", rng.choice([1, 1, 1, 1, 2, 3, None]), rng.choice([None, Decimal("-2.50"), Decimal("7.25")])) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, v int, w decimal(20,2)").repartition(5)
    got = exact_ntiles(df, 5, {"a": ascending("v"), "b": descending("v"), "c": ascending("w")}, "id")
    tile = lambda c: F.ntile(5).over(Window.orderBy(c, "id"))
    want = df.select("*", tile(F.asc_nulls_first("v")), tile(F.desc_nulls_last("v")), tile(F.asc_nulls_first("w")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_grouped_ntile_equals_partitioned_ntile(spark):
    rng = random.Random(9)
    rows = [(f"id{i:04d}", rng.choice(["a", "b", "b", "b", "c"]), rng.randint(0, 4)) for i in range(700)]
    df = spark.createDataFrame(rows, "id string, g string, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.b for r in exact_ntiles(df, 5, {"b": descending("v")}, "id", group="g").collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r.id: r.b for r in df.select("id", F.ntile(5).over(w).alias("b")).collect()}
    assert got == want


def test_ntiles_of_numbers_of_all_sizes(spark):
    rng = random.Random(2)
    rows = [(f"id{i:04d}", Decimal(rng.choice([-1, 1]) * rng.randint(0, 10 ** rng.randint(1, 19))) / 100) for i in range(1500)]
    df = spark.createDataFrame(rows, "id string, w decimal(20,2)")
    got = exact_ntiles(df, 7, {"a": ascending("w"), "b": descending("w")}, "id")
    want = df.select("*", F.ntile(7).over(Window.orderBy("w", "id")), F.ntile(7).over(Window.orderBy(F.desc("w"), "id")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ntiles_neither_sort_nor_shuffle_rows(spark):
    # Ids with a long common start, an id that many rows repeat, one that is NULL, and a group that is NULL.
    rows = [(f"buyer-é{i:05d}" if i % 3 else "buyer", "ab"[i % 2] if i % 7 else None, i % 4) for i in range(3000)] + [(None, "a", 1)]
    df = spark.createDataFrame(rows, "id string, g string, v int")
    got = exact_ntiles(df, 5, {"b": ascending("v")}, "id", group="g")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and "hashpartitioning" not in plan and "Sort" not in plan
    # Equal rows all take the lowest of the buckets that they would be dealt into.
    tile = F.ntile(5).over(Window.partitionBy("g").orderBy("v", "id"))
    lowest = F.min("b").over(Window.partitionBy("g", "v", "id"))
    want = df.select("*", tile.alias("b")).select("id", "g", "v", lowest.alias("b"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_previous_in_order_equals_lag(spark):
    rng = random.Random(4)
    # One hot group holds most rows.
    rows = [(rng.choice(["hot"] * 8 + ["x", "y", None]), i, rng.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, id int, t int")
    order = [F.col("t").asc(), F.col("id").asc()]
    got = {r.id: r.previous_id for r in previous_in_order(df, "g", order, ["id"]).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r.id: r.p for r in df.select("id", F.lag("id").over(w).alias("p")).collect()}
    assert got == want


def test_top_k_per_group_equals_row_number(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a"] * 20 + ["b", "c"]), f"p{i:04d}", rng.randint(0, 30)) for i in range(800)]
    df = spark.createDataFrame(rows, "g string, p string, s int")
    order = [F.col("s").desc(), F.col("p").asc()]
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 10, "rk", ["p"]).collect())
    w = Window.partitionBy("g").orderBy(*order)
    want = sorted(
        tuple(r) for r in df.withColumn("rk", F.row_number().over(w)).where("rk <= 10").collect()
    )
    assert got == want


def test_connected_components_equals_union_find(spark):
    rng = random.Random(6)
    edges = [(f"o{rng.randint(0, 60)}", f"r{rng.randint(0, 60)}") for _ in range(70)]
    edges += [(f"o{100 + i}", f"r{100 + i}") for i in range(30)]  # a long chain
    edges += [(f"o{101 + i}", f"r{100 + i}") for i in range(30)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in {x for e in edges for x in e}:
        members.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in members.values() for n in ms}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2018-02-28 13:05:09", True),
        ("2018-02-30 10:00:00", False),
        ("2018-13-01 10:00:00", False),
        ("0000-00-00 00:00:00", False),
        ("2018", False),
        ("", False),
        ("not a date at all", False),
        ("2018-01-01 24:00:00", False),
        ("2018-01-01 10:00:60", False),
        ("2016-02-29 00:00:00", True),
        (" 2018-01-01 10:00:00", False),
    ],
)
def test_parse_datetime_text(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(parse_datetime_text("t").alias("v")).first().v
    assert (got is not None) == ok
    if ok:
        assert got == dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def test_bernoulli_sample_is_seeded_and_stratified(spark):
    rows = [(f"k{i}", "SP" if i % 3 else "RJ") for i in range(40000)]
    df = spark.createDataFrame(rows, "order_id string, state string")
    a = bernoulli_sample(df, ["order_id"], 0.01, 7)
    b = bernoulli_sample(df.repartition(13), ["order_id"], 0.01, 7)
    assert sorted(r.order_id for r in a.collect()) == sorted(r.order_id for r in b.collect())
    for state, n in [("SP", 26666), ("RJ", 13334)]:
        kept = a.where(F.col("state") == state).count()
        assert abs(kept - 0.01 * n) <= 4 * (0.01 * n * 0.99) ** 0.5
    seen = set()
    for seed in range(400):
        seen |= {r.order_id for r in bernoulli_sample(df.limit(50), ["order_id"], 0.01, seed).collect()}
    assert len(seen) > 40


def test_normalize_customer_locations(spark):
    # Made-up buyer records with the spellings the extracts contain.
    rows = [
        ("a", "1037", " RJ"),
        ("b", "01037-000", "sp"),
        ("c", "01037", "SP"),
        ("d", "12 345", "S.PAULO"),
        ("e", None, None),
        ("f", "abc", "MG "),
    ]
    df = spark.createDataFrame(rows, "customer_id string, customer_zip_code_prefix string, customer_state string")
    got = {r.customer_id: tuple(r)[1:] for r in normalize_customer_locations(df).collect()}
    assert got == {
        "a": ("01037", "RJ", True, True),
        "b": ("01037", "SP", True, True),
        "c": ("01037", "SP", False, False),
        "d": ("12345", None, True, True),
        "e": (None, None, False, False),
        "f": (None, "MG", True, True),
    }
