"""Category pairs against a brute-force count over small, odd baskets."""

from collections import Counter
from itertools import combinations

from emporium.plans.sales import basket_category_pairs


def test_basket_pairs_equal_brute_force(spark):
    lines = [
        ("o1", "toys"), ("o1", "toys"), ("o1", "books"), ("o1", None),
        ("o2", "books"), ("o2", "toys"),
        ("o3", "books"),
        ("o4", "Books"), ("o4", "books"), ("o4", "garden"), ("o4", "toys"),
        ("o5", None),
        ("o6", "garden"), ("o6", "toys"),
    ]
    # One large order holding every category several times.
    lines += [("big", c) for c in ["books", "garden", "toys", "Books"] * 50]
    df = spark.createDataFrame(lines, "order_id string, product_category_name_english string")

    baskets = {}
    for o, c in lines:
        if c is not None:
            baskets.setdefault(o, set()).add(c)
    total = len(baskets)
    per_cat = Counter(c for b in baskets.values() for c in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    want = {
        (a, b): (n, n / total, n * total / (per_cat[a] * per_cat[b]))
        for (a, b), n in pairs.items()
        if n >= 2
    }
    got = {(r.category_a, r.category_b): (r.n_orders, r.support, r.lift) for r in basket_category_pairs(df).collect()}
    assert got.keys() == want.keys()
    for k, (n, s, l) in want.items():
        assert got[k][0] == n
        assert abs(got[k][1] - s) < 1e-12 and abs(got[k][2] - l) < 1e-12
