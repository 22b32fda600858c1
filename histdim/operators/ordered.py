"""Order-dependent numbering that stays balanced however skewed the data is.

A global ``row_number()`` moves every row to one task, and a window partitioned by a hot key moves
that key's rows to one task.

``dense_position`` numbers rows 0..n-1 in a total order.  It divides them by their values into small
cells, counts the rows of each cell, and numbers rows inside their cell only.

The other functions use *range segments*: rows are range-partitioned on the full sort order plus a copy
discriminator (so even identical rows can be split), sorted inside each segment, and materialized with a
reliable ``checkpoint()`` so that every later step sees the same segments.  A segment holds at most about
a million rows (more segments are used as the input grows).

* ``previous_row`` gives each row the values of the row before it in the same key's order.
* ``neighbour_bounds`` gives each row the maximum of a column over the key's earlier rows and the
  minimum of a column over its later rows.

They run per-key windows inside ``(key, segment)`` groups, whose size is bounded by the
segment size, and carry values across segment borders with small per-segment tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histdim.session import checkpoint_root

SEG = "_seg"
POS = "_segpos"
_TIE = "_copy_tie"
_MONO = "_mono"
_LOW33 = (1 << 33) - 1


def _sort_key(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


ROWS_PER_SEGMENT = 1_000_000


# Below this many rows per segment, extra segments cost more (a sampling pass) than they save.
MIN_ROWS_PER_SEGMENT = 25_000

# Cells of the numbering: 2^CELL_BITS neighbouring values, 2^GROUP_BITS cells a group.
CELL_BITS, GROUP_BITS = 20, 17


def segments_for(n: int, spark, rows_per_segment: int | None = None) -> int:
    """Segments for ``n`` rows: see ``segment_count``."""
    cap = rows_per_segment or ROWS_PER_SEGMENT
    try:
        parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except ValueError:
        parallel = 200
    spread = min(parallel, -(-n // MIN_ROWS_PER_SEGMENT))
    return max(-(-n // cap), spread if cap >= MIN_ROWS_PER_SEGMENT else 0)


def segment_count(df: DataFrame, rows_per_segment: int | None = None) -> int:
    """Enough segments that none holds more than ``rows_per_segment`` rows (0 for an empty input).

    One count of the input, answered from Parquet footers for a plain scan.  Mid-sized inputs are
    spread over up to ``spark.sql.shuffle.partitions`` segments of at least ``MIN_ROWS_PER_SEGMENT``
    rows; small ones take a single segment, which needs no range sampling.
    """
    return segments_for(df.count(), df.sparkSession, rows_per_segment)


def _range_segments(df: DataFrame, order: Sequence[Column | str], segments: int | None) -> tuple[DataFrame, int]:
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = segments if segments is not None else segment_count(df)
    if parts == 0:
        empty = df.withColumn(SEG, F.lit(0).cast("long")).withColumn(POS, F.lit(0).cast("long")).limit(0)
        return empty, 0
    keys = [_sort_key(c) for c in order] + [F.col(_TIE).asc()]
    ranged = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_MONO, F.monotonically_increasing_id())
        .withColumn(SEG, F.shiftright(F.col(_MONO), 33))
        .withColumn(POS, F.col(_MONO).bitwiseAND(F.lit(_LOW33)))
        .drop(_MONO, _TIE)
    )
    if parts == 1:
        # One task numbers every row, so a recomputation renumbers all of them together and stays
        # consistent; nothing needs to be pinned down with a checkpoint.
        return ranged, 1
    return ranged.checkpoint(eager=True), parts


def range_segments(df: DataFrame, order: Sequence[Column | str], segments: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order`` and add ``SEG`` and ``POS`` columns.

    ``SEG`` rises with the order; ``POS`` is the 0-based rank inside the segment.  Rows that tie on
    the whole order (redelivered copies) are split by their scan position, so no group of copies
    can pile into one segment, and the segment count grows with the input so that no segment holds
    more than ``ROWS_PER_SEGMENT`` rows.  With several segments the result is a reliable checkpoint
    in the shared checkpoint folder: lineage is cut, every later step sees the same segments, and
    a lost executor does not change the numbering.
    """
    return _range_segments(df, order, segments)[0]


def _value_block(df: DataFrame, column: str, bits: int) -> Column:
    """Blocks of 2^bits neighbouring values of a number or time (in microseconds); NULLs are before all others."""
    kind = df.schema[column].dataType.typeName()
    value = F.unix_micros(F.col(column).cast("timestamp")) if kind.startswith("timestamp") else F.col(column).cast("long")
    return F.coalesce(F.shiftright(value, bits), F.lit(-(1 << 62)))


def dense_position(
    df: DataFrame, order: Sequence[str], out_col: str, rows: int | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``out_col`` = 0-based position of each row in ascending ``order``, NULLs first (dense, unique, no jumps).

    With ``within``, each combination of those columns is numbered by itself.  The first column of
    ``order`` is a number or a time.  Rows that tie on the whole order get adjacent positions in an
    arbitrary order.  ``rows``, when the caller already knows the row count, saves counting the input.

    Rows are numbered inside cells, which hold about a second of times or a million numbers.  A crowded
    cell is divided by its single values, and these by blocks of the second column if that is a number or
    a time, so that a pile-up of equal times is spread as well.  A cell's first position is the number of rows in the cells before it.  Cells follow from the rows'
    values alone: a repeated task numbers its rows as before, and nothing has to be written.
    """
    sort = Window.partitionBy(*within).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    if (df.count() if rows is None else rows) <= min(MIN_ROWS_PER_SEGMENT, ROWS_PER_SEGMENT):
        return df.withColumn(out_col, (F.row_number().over(sort) - 1).cast("long"))
    outer = {f"_w{i}": F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for i, c in enumerate(within)}
    coarse = [*outer, "_group", "_cell"]
    blocks = {"_group": _value_block(df, order[0], CELL_BITS + GROUP_BITS), "_cell": _value_block(df, order[0], CELL_BITS)}
    marked = df.withColumns(outer | blocks)
    # At most one row for each ROWS_PER_SEGMENT rows of the input.
    crowded = marked.groupBy(*coarse).count().where(F.col("count") > ROWS_PER_SEGMENT).select(*coarse, F.lit(True).alias("_crowded"))
    second = [c for c in order[1:2] if df.schema[c].dataType.typeName() in ("long", "integer", "timestamp")]
    finer = {"_value": _value_block(df, order[0], 0)} | {"_part": _value_block(df, c, CELL_BITS) for c in second}
    marked = marked.join(F.broadcast(crowded), coarse, "left")
    marked = marked.withColumns({name: F.when(F.col("_crowded"), block).otherwise(0) for name, block in finer.items()}).drop("_crowded")
    cells = [*coarse, *finer]
    earlier = (Window.unboundedPreceding, -1)
    counts = marked.groupBy(*cells).agg(F.count(F.lit(1)).alias("_n"))
    in_group = Window.partitionBy(*outer, "_group").orderBy(*cells[len(outer) + 1 :]).rowsBetween(*earlier)
    # One row for each 2^(CELL_BITS + GROUP_BITS) values, about one and a half days of times.
    groups = counts.groupBy(*outer, "_group").agg(F.sum("_n").alias("_rows"))
    before = groups.withColumn("_before", F.sum("_rows").over(Window.partitionBy(*outer).orderBy("_group").rowsBetween(*earlier)))
    starts = counts.withColumn("_in", F.sum("_n").over(in_group)).join(before, [*outer, "_group"])
    starts = starts.select(*cells, (F.coalesce("_in", F.lit(0)) + F.coalesce("_before", F.lit(0))).alias("_start"))
    in_cell = Window.partitionBy(*cells).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = marked.withColumn("_in_cell", F.row_number().over(in_cell) - 1).join(starts, cells)
    return numbered.withColumn(out_col, (F.col("_start") + F.col("_in_cell")).cast("long")).drop(*cells, "_start", "_in_cell")


def _keyed_segments(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    return range_segments(df, [*keys, *order])


def previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], cols: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the key's previous row in ``order``.

    Also adds ``has_previous``.  The first row of each key gets NULLs and ``has_previous`` false.
    """
    seg = _keyed_segments(df, keys, order)
    w = Window.partitionBy(*keys, SEG).orderBy(POS)
    packed = F.struct(*[F.col(c).alias(c) for c in cols])
    local = seg.withColumn("_prev", F.lag(packed).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    # Last row of each (key, segment), handed to the same key's next segment.
    carry = (
        seg.groupBy(*keys, SEG)
        .agg(F.max_by(packed, F.col(POS)).alias("_carry"))
        .withColumn(SEG, F.col(SEG) + 1)
    )
    joined = local.join(carry, [*keys, SEG], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    out = joined.withColumn("_p", prev).withColumn("has_previous", F.col("_p").isNotNull())
    for c in cols:
        out = out.withColumn(prefix + c, F.col("_p." + c))
    return out.drop("_prev", "_first", "_carry", "_p", SEG, POS)


def neighbour_bounds(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    max_before: str,
    min_after: str,
) -> DataFrame:
    """Add ``max_before`` maximum over the key's earlier rows and ``min_after`` minimum over its later rows.

    The columns are named ``before_max`` and ``after_min``; NULL when there is no such row.
    """
    seg = _keyed_segments(df, keys, order)
    w_before = Window.partitionBy(*keys, SEG).orderBy(POS).rowsBetween(Window.unboundedPreceding, -1)
    w_after = Window.partitionBy(*keys, SEG).orderBy(POS).rowsBetween(1, Window.unboundedFollowing)
    local = seg.withColumn("_lmax", F.max(max_before).over(w_before)).withColumn(
        "_lmin", F.min(min_after).over(w_after)
    )
    stats = seg.groupBy(*keys, SEG).agg(F.max(max_before).alias("_smax"), F.min(min_after).alias("_smin"))
    wk_before = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    wk_after = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(1, Window.unboundedFollowing)
    carry = stats.select(
        *keys,
        SEG,
        F.max("_smax").over(wk_before).alias("_cmax"),
        F.min("_smin").over(wk_after).alias("_cmin"),
    )
    return (
        local.join(carry, [*keys, SEG], "left")
        .withColumn("before_max", F.greatest("_lmax", "_cmax"))
        .withColumn("after_min", F.least("_lmin", "_cmin"))
        .drop("_lmax", "_lmin", "_cmax", "_cmin", SEG, POS)
    )


def last_value_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str, out_col: str
) -> DataFrame:
    """Add ``out_col`` = the last non-NULL ``value`` on the key's earlier rows in ``order``.

    This is an as-of scan: rows carrying a value (for example dimension versions) and rows asking
    for one (for example facts) are ordered together, and each row sees the latest value before it.
    Segments carry their last value to the key's later segments through a per-segment table.
    """
    seg = _keyed_segments(df, keys, order)
    w = Window.partitionBy(*keys, SEG).orderBy(POS).rowsBetween(Window.unboundedPreceding, -1)
    local = seg.withColumn("_lv", F.last(value, ignorenulls=True).over(w))
    stats = seg.groupBy(*keys, SEG).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(POS))).alias("_slast")
    )
    wk = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carry = stats.select(*keys, SEG, F.last("_slast", ignorenulls=True).over(wk).alias("_carry"))
    return (
        local.join(carry, [*keys, SEG], "left")
        .withColumn(out_col, F.coalesce("_lv", "_carry"))
        .drop("_lv", "_carry", SEG, POS)
    )


def next_match(df: DataFrame, key: str, order: Sequence[str], match: Column, out_col: str, block_bits: int) -> DataFrame:
    """Add ``out_col`` = the ``order`` columns of the key's next row in ``order`` for which ``match`` holds, or NULL.

    Each row looks ahead inside its block of 2^block_bits neighbouring values of the first order column (a
    number, or a time in microseconds), and then at the first match of each later block, so a hot key is
    spread over its blocks.  No two rows of a key may tie on the whole order.
    """
    place = F.struct(*order)
    marked = df.withColumn("_block", _value_block(df, order[0], block_bits)).withColumn("_match", F.when(match, place))
    ahead = Window.partitionBy(key, "_block").orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = marked.groupBy(key, "_block").agg(F.min("_match").alias("_first")).withColumn("_later", F.min("_first").over(later))
    found = marked.withColumn("_near", F.min("_match").over(ahead)).join(blocks.select(key, "_block", "_later"), [key, "_block"])
    return found.withColumn(out_col, F.coalesce("_near", "_later")).drop("_block", "_match", "_near", "_later")
