"""Sharding rows along a Hilbert curve through several of their properties.

Each property is cut into levels with about as many rows each.  Rows are ordered by the Hilbert index
of their levels and the order is cut into runs of equal length, so a shard covers a small box of every
property and readers can skip files by the minimum and maximum of any of them.  All steps are
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histdim.operators.ordered import dense_position

#: Levels per property as a power of two, and the parts into which every cell is split.
BITS, PARTS = 4, 1024


def with_text_rank(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with the place of a text column's whole value among its distinct values, from 0; null for null."""
    head = F.conv(F.substring(F.rpad(F.hex(F.encode(column, "UTF-8")), 14, "0"), 1, 14), 16, 10).cast("long")
    values = rows.where(F.col(column).isNotNull()).select(column).distinct().withColumn("_head", head)
    return rows.join(dense_position(values, ["_head", column], name).drop("_head"), column, "left")


def hilbert_index(cells: DataFrame, dimensions: int, bits: int = BITS) -> DataFrame:
    """``cells`` with ``curve``, the Hilbert index of the array column ``x`` of ``dimensions`` levels."""
    axis, level = f"cast(k % {dimensions} as int)", f"cast({bits - 1} - k div {dimensions} as int)"
    low = f"(shiftleft(1L, {level}) - 1)"
    turned = f"""aggregate(sequence(0, {(bits - 1) * dimensions - 1}), x, (x, k) -> transform(x, (v, j) -> case
        when shiftright(x[{axis}], {level}) & 1 = 1 then if(j = 0, v ^ {low}, v)
        when j = 0 or j = {axis} then v ^ ((x[0] ^ x[{axis}]) & {low})
        else v end))"""
    folded = "transform(x, (v, j) -> aggregate(slice(x, 1, j + 1), 0L, (a, b) -> a ^ b))"
    flips = f"aggregate(sequence(1, {bits - 1}), 0L, (t, l) -> if(shiftright(x[{dimensions - 1}], l) & 1 = 1, t ^ (shiftleft(1L, l) - 1), t))"
    woven = f"aggregate(sequence(0, {bits * dimensions - 1}), 0L, (a, k) -> a * 2 + (shiftright(x[{axis}] ^ flips, {level}) & 1))"
    folded_cells = cells.withColumn("key", F.col("x")).withColumn("x", F.expr(turned)).withColumn("x", F.expr(folded))
    return folded_cells.withColumn("flips", F.expr(flips)).withColumn("curve", F.expr(woven)).drop("x", "flips").withColumnRenamed("key", "x")


def curve_shards(rows: DataFrame, properties: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    Shards differ by at most one row.  ``properties`` are number columns; nulls form the lowest level.
    Equal rows may lie in two neighbouring shards.  An empty table gives an empty result.  Rows of a cell are split by a
    hash of all columns, so no task sorts more than a part of a cell, and only a count for each part
    is summed along the curve.  Columns that are called ``shard`` or ``slot`` already are replaced.
    """
    cuts = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    edges = rows.agg(*[F.percentile_approx(p, cuts, 10_000).alias(p) for p in properties]).first()
    levels = []
    for p in properties:
        above = [F.when(F.col(p) > edge, 1).otherwise(0) for edge in edges[p] or []]
        levels.append(sum(above, F.lit(0)).cast("long"))
    packed = F.struct(*[c for c in rows.columns if c not in ("shard", "slot")])  # so that no other name can clash
    placed = rows.select(packed.alias("row"), F.array(*levels).alias("x")).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(PARTS)))

    parts = placed.groupBy("x", "part").agg(F.count("*").alias("n"))
    cells = hilbert_index(parts.groupBy("x").agg(F.sum("n").alias("cell_rows")), len(properties))
    ahead = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)  # at most one row per cell
    cells = cells.select("x", F.coalesce(F.sum("cell_rows").over(ahead), F.lit(0)).alias("cell_start"), F.sum("cell_rows").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("x").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("x", "part", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("part_start")).join(cells, "x")

    order = Window.partitionBy("x", "part").orderBy("row")
    ranked = placed.withColumn("rank", F.row_number().over(order) - 1).join(starts, ["x", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("part_start") + F.col("cell_start"))
    shard = F.expr(f"rank * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot"))
