"""Exact global ranks without a single-partition window.

A window such as ``Window.orderBy(...)`` has no partition key, so Spark moves every
row into one task. Two ways avoid that:

``exact_ntiles`` selects the few rows at which buckets end, by counting, and compares
all rows with them.

``global_positions`` numbers all rows. They are range-partitioned on the sort key
(ties split by the caller's tie-breaker, so even a value shared by most rows
spreads over all partitions), sorted inside each partition and tagged with
``monotonically_increasing_id``, which encodes (partition, row in partition).
The tagged rows are checkpointed to the shared checkpoint folder, so counts
and positions come from one materialization even if an executor is lost and
the sampled range bounds would come out differently on a rerun. Per-partition
row counts (one row per partition) give offsets, broadcast back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import checkpoint_root

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1
#: Tied rows are counted by this many more characters of their text at a time.
_CELL_CHARACTERS = 3
#: Cells of at most this many rows are put in order.
_SMALL_CELL = 200


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "_pos", total_col: str | None = None) -> DataFrame:
    """Adds ``pos_col``: the zero-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column). With
    ``total_col`` the row count of the whole input is added too.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright("_mono", _ROW_BITS)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running totals are a window over a tiny table.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    out = tagged.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    out = out.withColumn(pos_col, F.col("_offset") + F.col("_mono").bitwiseAND(F.lit(_ROW_MASK)))
    if total_col:
        out = out.withColumn(total_col, F.col("_total"))
    return out.drop("_pid", "_mono", "_offset", "_total")


def ascending(value: str) -> Column:
    """A number's place in a rising order with NULLs first, for ``exact_ntiles``."""
    return _place(F.col(value).isNotNull(), F.col(value))


def descending(value: str) -> Column:
    """A number's place in a falling order with NULLs last, for ``exact_ntiles``."""
    return _place(F.col(value).isNull(), -F.col(value))


def _place(late: Column, number: Column) -> Column:
    return F.struct(late.cast("int").alias("late"), F.coalesce(number.cast("decimal(30,4)"), F.lit(0)).cast("decimal(30,4)").alias("number"))


def exact_ntiles(df: DataFrame, buckets: int, orders: Mapping[str, Column], unique: str, group: str | None = None) -> DataFrame:
    """Adds a column per entry of ``orders``: its ``NTILE(buckets)``, ties in order of the text ``unique``.

    No row is sorted or shuffled. Only the last row of each bucket is looked for, and
    every row finds its buckets by comparing itself with those. With ``group`` each of
    its values is ranked on its own; the bounds of all groups are broadcast, so it must
    have few values, such as months. ``df`` is read several times, so give a stored table.
    """
    spark = df.sparkSession
    text = _tie_text(unique)
    found = _bucket_bounds(df, buckets, orders, text, group)
    key = "struct<place:struct<late:int,number:decimal(30,4)>,text:string>"
    names = {(i, b): f"_bound_{i}_{b}" for i in range(len(orders)) for b in range(1, buckets)}
    if group:
        of_group = {}
        for (value, *bound), last in found.items():
            of_group.setdefault(value, {})[tuple(bound)] = last
        kind = df.schema[group].dataType.simpleString()
        schema = ", ".join([f"_group {kind}", *(f"{c} {key}" for c in names.values())])
        bounds = spark.createDataFrame([(value, *(last[n] for n in names)) for value, last in of_group.items()], schema)
        rows = df.join(F.broadcast(bounds), F.col(group).eqNullSafe(F.col("_group")), "left")
        lasts = {n: F.col(c) for n, c in names.items()}
    else:
        rows = df
        lasts = {
            (i, b): F.struct(
                F.struct(F.lit(place.late).alias("late"), F.lit(place.number).cast("decimal(30,4)").alias("number")).alias("place"),
                F.lit(last).alias("text"),
            )
            for (_, i, b), (place, last) in found.items()
        }
    tiles = {
        name: sum(((F.struct(place.alias("place"), text.alias("text")) > last).cast("int") for (i, _), last in lasts.items() if i == at), F.lit(1))
        for at, (name, place) in enumerate(orders.items())
    }
    return rows.select(*[F.col(c) for c in df.columns], *[tile.alias(name) for name, tile in tiles.items()])


def _tie_text(unique: str) -> Column:
    """The tie-breaker as a text that is never NULL; NULL comes first."""
    return F.when(F.col(unique).isNull(), "0").otherwise(F.concat(F.lit("1"), F.col(unique)))


def _bucket_bounds(df: DataFrame, buckets: int, orders: Mapping[str, Column], text: Column, group: str | None) -> dict:
    """``(place, text)`` of the last row of every bucket but the highest, by (group, order, bucket).

    Counts per distinct place tell in which place each bucket ends, and how many of its
    tied rows still belong to the bucket. They are added up by ranges of places first,
    so that no task puts all distinct places in order. The tied rows are then counted by
    the next few characters of their text, in ever smaller cells, until a cell is small
    enough to be put in order.
    """
    spark = df.sparkSession
    rows = df.select(
        (F.col(group) if group else F.lit(0)).alias("group"), text.alias("text"), F.posexplode(F.array(*orders.values())).alias("order", "place")
    )
    one_order = Window.partitionBy("group", "order")
    total = F.sum("n").over(one_order)
    size, larger = F.floor(total / buckets), total % buckets
    ends = F.array(*[size * b + F.least(F.lit(b), larger) for b in range(1, buckets)])
    number = F.col("place.number")
    # A coarse scale that never falls while the number rises.
    scale = (F.signum(number) * F.floor(32 * F.log1p(F.abs(number).cast("double")))).cast("long")
    counts = rows.groupBy("group", "order", "place").agg(F.count(F.lit(1)).alias("n")).withColumn("range", F.struct("place.late", scale.alias("scale")))
    ranges = (
        counts.groupBy("group", "order", "range").agg(F.sum("n").alias("n"))
        .select("*", F.sum("n").over(one_order.orderBy("range")).alias("upto"), ends.alias("ends"))
        .select("*", F.posexplode("ends").alias("bucket", "end")).where("end > upto - n AND end <= upto")
        .groupBy("group", "order", "range").agg(F.collect_list(F.struct(F.col("bucket") + 1, F.expr("end - upto + n"))).alias("wanted"))
    )
    same = F.col("p.group").eqNullSafe(F.col("e.group")) & (F.col("p.order") == F.col("e.order")) & (F.col("p.range") == F.col("e.range"))
    upto = F.sum("n").over(Window.partitionBy("group", "order", "range").orderBy("place"))
    places = (
        counts.alias("p").join(F.broadcast(ranges.alias("e")), same).select("p.*", "wanted").withColumn("upto", upto)
        .select("*", F.inline("wanted").alias("bucket", "end")).where("end > upto - n AND end <= upto")
        .select("group", "order", "place", "bucket", F.expr("end - upto + n").alias("rank"), "n")
    )
    found, cells = {}, {}
    for r in places.collect():
        cells.setdefault((r.group, r.order, r.place, "", r.n), []).append((r.bucket, r.rank))
    kind = rows.schema["group"].dataType.simpleString()
    schema = f"""group {kind}, order int, place struct<late:int,number:decimal(30,4)>, prefix string, n long,
        wanted array<struct<bucket:int,rank:long>>"""
    while cells:
        small = {c: wanted for c, wanted in cells.items() if c[-1] <= _SMALL_CELL}
        large = {c: wanted for c, wanted in cells.items() if c[-1] > _SMALL_CELL}
        cells = {}

        def inside(some: dict) -> DataFrame:
            these = spark.createDataFrame([(*c, wanted) for c, wanted in some.items()], schema).alias("c")
            same = F.col("r.group").eqNullSafe(F.col("c.group")) & (F.col("r.order") == F.col("c.order")) & (F.col("r.place") == F.col("c.place"))
            return rows.alias("r").join(F.broadcast(these), same & F.col("text").startswith(F.col("prefix"))).select("c.*", "text")

        if small:
            texts = inside(small).groupBy("group", "order", "place", "prefix", "wanted").agg(F.sort_array(F.collect_list("text")).alias("texts"))
            lasts = texts.select("group", "order", "place", "texts", F.inline("wanted"))
            for r in lasts.select("*", F.get("texts", F.col("rank").cast("int") - 1).alias("last")).drop("texts").collect():
                found[r.group, r.order, r.bucket] = (r.place, r.last)
        if large:
            longer = F.col("text").substr(F.lit(1), F.length("prefix") + _CELL_CHARACTERS)
            cell = ["group", "order", "place", "prefix", "wanted"]
            counts = inside(large).groupBy(*cell, longer.alias("longer")).agg(F.count(F.lit(1)).alias("n"))
            upto = F.sum("n").over(Window.partitionBy(*cell).orderBy("longer"))
            ending = counts.select("*", upto.alias("upto")).select("*", F.inline("wanted")).where("rank > upto - n AND rank <= upto")
            for r in ending.collect():
                if r.longer == r.prefix:  # rows that repeat one text whole
                    found[r.group, r.order, r.bucket] = (r.place, r.longer)
                else:
                    cells.setdefault((r.group, r.order, r.place, r.longer, r.n), []).append((r.bucket, r.rank - r.upto + r.n))
    return found


def previous_in_order(df: DataFrame, group: str, order: Sequence[Column], carry: Sequence[str], prefix: str = "previous_") -> DataFrame:
    """Each row with the ``carry`` columns of the row before it in its group.

    Equivalent to ``lag`` over ``Window.partitionBy(group).orderBy(order)``,
    but a group holding a large share of the rows is spread over many tasks:
    rows get global positions in (group, order) and each row is joined to the
    row one position earlier, an equi-join on a unique number with no skew.
    Rows that are first in their group get NULLs.
    """
    ranked = global_positions(df, [F.col(group).asc_nulls_first(), *order], "_gpos")
    prev = ranked.select(
        (F.col("_gpos") + 1).alias("_gpos"),
        F.col(group).alias("_prev_group"),
        *[F.col(c).alias(prefix + c) for c in carry],
    )
    joined = ranked.join(prev, "_gpos", "left")
    same = F.col("_prev_group").eqNullSafe(F.col(group))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(same, F.col(prefix + c)).alias(prefix + c) for c in carry],
    )
