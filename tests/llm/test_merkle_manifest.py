"""The manifest against a plain tree over small tables with many groups, repeated rows and NULLs."""

import hashlib

from pyspark.sql import functions as F

from emporium.llm.merkle_manifest import manifest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, i):
    for level in tree[:-1]:
        yield "".join(level[i ^ 1 : (i ^ 1) + 1]), i % 2
        i //= 2


def plain_manifest(rows, change):
    """(id, leaf, subroot, root, proof, folded root) of ``(id, group, text)`` rows."""
    first = lambda v: (v is not None, "" if v is None else v)
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    ordered = sorted(groups, key=first)
    trees = {}
    for g in ordered:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees[g] = levels([leaf(*r) for r in groups[g]])
    top = levels([trees[g][-1][0] for g in ordered])
    out = []
    for k, g in enumerate(ordered):
        for i, r in enumerate(groups[g]):
            path = [*siblings(trees[g], i), *siblings(top, k)]
            folded = leaf(*change(r))
            for s, is_left in path:
                folded = digest(s, folded) if is_left else digest(folded, s)
            out.append((r[0], trees[g][0][i], trees[g][-1][0], top[-1][0], digest(*[s for s, _ in path]), folded))
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, lang string, text string, leaf string, tree string")
    values = [F.col(c) for c in ("doc_id", "lang", "text")]
    met = [*values[:2], F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))]
    got = manifest(docs, "lang", "doc_id", values, met).select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()
    change = lambda r: (*r[:2], r[2] + "!" if r[2] is not None and r[0] is not None and r[0] % 5 == 0 else r[2])
    want = plain_manifest(rows, change)
    assert sorted(map(str, (tuple(r)[:-1] for r in got))) == sorted(map(str, want))
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    return got


def test_one_deep_tree_beside_small_ones(spark):
    rows = [(i * 3, "en", f"text {i}") for i in range(1337)] + [(i, "de", "ä" * i) for i in range(257)]
    rows += [(i, None, None) for i in range(5)] + [(7, "", "alone"), (None, "en", "no id"), (None, "en", None), rows[4], rows[4]]
    got = check(spark, rows)
    assert 0 < sum(not r.verified for r in got) < len(got) / 3


def test_more_groups_than_a_block_holds(spark):
    check(spark, [(i, f"g{i % 530}", str(i)) for i in range(700)])


def test_lone_row_and_empty_table(spark):
    (only,) = check(spark, [(1, "en", "x" * 300_000)])
    assert only.root == only.subroot == only.leaf and only.verified
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest(empty, "lang", "doc_id", [F.col("text")]).collect() == []
