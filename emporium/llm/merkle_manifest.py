"""A Merkle manifest of a table: digests that prove each row belongs to the published whole.

Rows of one group (a language, say) are the leaves of a tree, and the roots of all
groups are the leaves of one more tree, whose root stands for the table. In a tree
every two consecutive nodes have one parent; a last node without a partner gets a
parent of its own.

The tree is stored in blocks: a row holds up to 512 consecutive nodes with all digests
on the nine levels above them, and names the block that its top node lies in. A
recursive query then climbs from each leaf to the root, a block at a time, collects the
sibling digests on its way and folds the leaf's digest with them. So a table of a
trillion rows takes five steps, and no task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.staging import Staging, small_side
from emporium.operators.quality import union_all
from emporium.operators.ranking import global_positions

LEVELS = 9
BLOCK = 2**LEVELS


def digest(*values: Column) -> Column:
    """SHA-256 of the joined texts, in lower-case hexadecimal."""
    return F.sha2(F.concat(*values), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, ``:`` and the value, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _text(stored: Column) -> Column:
    return F.lower(F.hex(stored))


def _parents(nodes: Column) -> Column:
    """The digests one level up."""
    node = lambda i: F.coalesce(_text(F.get(nodes, i)), F.lit(""))
    return F.transform(
        F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")), lambda i: F.unhex(digest(node(2 * i), node(2 * i + 1)))
    )


#: What the node at ``place`` is joined with on each level of its block: nothing where it is the last and alone.
SIBLINGS = f"""transform(slice(levels, 1, size(levels) - 1), (level, i) -> named_struct(
  'hash', coalesce(get(level, shiftright(CAST(place % {BLOCK} AS INT), i) ^ 1), CAST('' AS BINARY)),
  'is_left', shiftright(CAST(place % {BLOCK} AS INT), i) % 2 = 1))"""


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes`` (``tree``, ``n`` nodes in that tree, ``place``, ``hash``).

    ``levels`` holds the digests of the nodes and of each level above them, up to the
    block's one top node (``top``). The last block of a tree ends at the tree's root.
    """
    listed = nodes.groupBy("tree", "n", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "hash"))).alias("nodes")
    )
    rows = listed.select("tree", "n", "block", F.col("nodes.hash").alias("level_0"))
    for i in range(LEVELS):
        below = F.col(f"level_{i}")
        goes_on = (F.col("n") > BLOCK) | (F.size(below) > 1)
        rows = rows.withColumn(f"level_{i + 1}", F.when(goes_on, _parents(below)))
        rows = rows.withColumn("top", F.coalesce(F.get(f"level_{i + 1}", F.lit(0)), F.get(below, F.lit(0)) if i == 0 else F.col("top")))
    levels = F.filter(F.array(*[f"level_{i}" for i in range(LEVELS + 1)]), lambda level: level.isNotNull())
    return rows.select("tree", "n", "block", levels.alias("levels"), "top")


def _build(leaves: DataFrame, stage: Staging) -> tuple[list[DataFrame], DataFrame]:
    """Stored blocks of all steps, and ``(tree, root)``; ``leaves`` has ``tree, n, place, hash``."""
    steps, roots, nodes = [], [], leaves
    while True:
        blocks = stage.table(_blocks(nodes), f"merkle-blocks-{len(steps)}")
        steps.append(blocks.withColumn("step", F.lit(len(steps))))
        roots.append(blocks.where(F.col("n") <= BLOCK).select("tree", F.col("top").alias("root")))
        unfinished = blocks.where(F.col("n") > BLOCK)
        if unfinished.isEmpty():
            break
        nodes = unfinished.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("place"), F.col("top").alias("hash"))
    return steps, union_all(roots)


def _paths(groups: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """``(tree, above)``: the siblings from each group's root up to the table's root."""
    paths = groups.select("tree", "place", F.array().cast("array<struct<hash:binary,is_left:boolean>>").alias("above"))
    for blocks in steps:
        above = blocks.select("block", "levels")
        paths = paths.join(above, F.expr(f"place div {BLOCK}") == F.col("block")).select(
            "tree", F.concat("above", F.expr(SIBLINGS)).alias("above"), F.col("block").alias("place")
        )
    return paths.select("tree", "above")


#: Climbs a block in each round: siblings join the proof, and the digest is folded with them.
CLIMB_SQL = f"""
WITH RECURSIVE climb (leaf_place, folded, proof, tree, step, place) AS (
  SELECT leaf_place, hash, CAST('' AS BINARY), tree, 0, place FROM {{leaves}}
  UNION ALL
  SELECT leaf_place,
    unhex(aggregate(siblings, lower(hex(folded)), (h, s) ->
      sha2(IF(s.is_left, concat(lower(hex(s.hash)), h), concat(h, lower(hex(s.hash)))), 256))),
    aggregate(siblings, proof, (p, s) -> concat(p, s.hash)), up_tree, step + 1, block
  FROM (
    SELECT leaf_place, folded, proof, c.step, block, up_tree, concat({SIBLINGS}, above) AS siblings
    FROM climb c JOIN {{blocks}} b ON c.tree = b.tree AND c.step = b.step AND place div {BLOCK} = block
  )
)
SELECT leaf_place, folded AS folded_root, sha2(lower(hex(proof)), 256) AS proof_sha256 FROM climb WHERE tree IS NULL LIMIT ALL
"""


def manifest(rows: DataFrame, group: str, order: str, values: Sequence[Column], found: Sequence[Column] | None = None) -> DataFrame:
    """Digests of every row, proven against the root of the whole table.

    Leaves are the digests of ``values``, in order of ``order`` within each ``group``;
    groups are in order too. NULLs come first, and rows equal in both go by their digest.
    ``found`` states the values as they are met later, when the manifest is checked; a
    change in any of them shows in that row's ``folded_root``.

    Returns a row per input row: ``order`` and ``group`` under their names, ``leaf``,
    ``subroot`` (the group's), ``root`` (the table's), ``proof_sha256`` (digest of the
    sibling digests from the leaf up), ``folded_root`` (the root that follows from
    ``found`` and those siblings) and ``verified`` (whether it is ``root``). Equal rows
    each have their own leaf. An empty table has no rows and no root.
    """
    spark = rows.sparkSession
    stage = Staging(spark)
    hashed = stage.table(
        rows.select(
            F.col(group).alias("g"), F.col(order).alias("o"), F.unhex(row_digest(values)).alias("leaf"),
            F.unhex(row_digest(found or values)).alias("hash"),
        ),
        "merkle-leaves",
    )
    placed = global_positions(hashed, [F.asc_nulls_first("g"), F.asc_nulls_first("o"), F.asc("leaf"), F.asc("hash")], "leaf_place")
    stage.drop(hashed)
    # A group's tree is numbered by the place of its first row, so trees are in order of their groups.
    trees = stage.table(
        placed.groupBy(F.col("g").alias("tree_of")).agg(F.min("leaf_place").alias("tree"), F.count(F.lit(1)).alias("n")), "merkle-trees"
    )
    n_trees = trees.count()
    leaves = placed.join(small_side(trees, n_trees), F.col("g").eqNullSafe(F.col("tree_of"))).withColumn("place", F.col("leaf_place") - F.col("tree"))
    steps, subroots = _build(leaves.select("tree", "n", "place", F.col("leaf").alias("hash")), stage)
    groups = stage.table(global_positions(subroots, [F.asc("tree")], "place"), "merkle-subroots")
    table_steps, root = _build(
        groups.select(F.lit(0).cast("long").alias("tree"), F.lit(n_trees).cast("long").alias("n"), "place", F.col("root").alias("hash")), stage
    )
    paths = small_side(stage.table(_paths(groups, table_steps), "merkle-paths"), n_trees)
    goes_on = F.col("n") > BLOCK
    blocks = union_all(steps).join(paths, "tree").select(
        "tree", "step", "block", "levels", F.when(goes_on, F.col("tree")).alias("up_tree"), F.when(goes_on, F.array()).otherwise(F.col("above")).alias("above")
    )
    climbed = stage.table(
        spark.sql(CLIMB_SQL, leaves=leaves.select("leaf_place", "hash", "tree", "place"), blocks=stage.table(blocks, "merkle-blocks")),
        "merkle-climb",
    )
    subroot = small_side(groups.select("tree", F.col("root").alias("subroot")), n_trees)
    return (
        leaves.select("leaf_place", "g", "o", "leaf", "tree").join(climbed, "leaf_place").join(subroot, "tree").join(F.broadcast(root.select("root")))
        .select(
            F.col("o").alias(order), F.col("g").alias(group), *[_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
            "proof_sha256", _text(F.col("folded_root")).alias("folded_root"), (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
