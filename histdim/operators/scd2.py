"""Type 2 slowly changing dimension maintenance as one set-based plan.

Replaying a batch of changes one statement at a time reduces to a single rule: *a current version is
closed by the first later UPDATE of its key*.  So a batch is applied by

1. keeping the changes whose kind is exactly ``INSERT`` or ``UPDATE`` (other case, spaces and NULL
   are ignored), and giving each the effective time ``T + k`` microseconds, where ``k`` counts the
   earlier applied changes of the same key in the same batch;
2. closing each new version at the effective time of the next ``UPDATE`` of its key, if any;
3. closing each current dimension row whose key receives an ``UPDATE`` at the first such effective
   time.  Closed rows and keys without updates pass through untouched.

An ``INSERT`` never looks for an existing key, so a key may keep several current versions.  A NULL key
matches nothing: its versions start at ``T`` and stay current.  There is no change detection, so an
identical image still makes a new version.

Per-key ordering runs in windows over ``(key, batch, index segment)`` groups, where an index segment
is ``index >> 20``: because the index is unique inside a batch label, a group never holds more than
2^20 rows, however hot the key.  Per-segment counts and first-update times are stitched together
with windows over a small per-segment table, then joined back.  That table stays small because
staging indexes are dense within blocks (the staging jobs number 0..n-1; id generators that jump
between tasks are dense inside each task), so a key has about one segment per 2^20 of its changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histdim.functions.timefn import open_end
from histdim.schema import INSERT, UPDATE, DimensionSpec

SEGMENT_BITS = 20
#: Marks new versions that came from an UPDATE, which ends the earlier versions of its account.
CLOSES = "closes"


def _batch_micros(batch_ts: Column | int) -> Column:
    """The batch time in epoch microseconds: an int parameter or a per-row column."""
    if isinstance(batch_ts, Column):
        return F.unix_micros(batch_ts)
    return F.lit(int(batch_ts)).cast("long")


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "input") -> None:
    """Fail before any work when a needed column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s) {missing}")


def empty_dimension(spark, spec: DimensionSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def _prepared(
    changes: DataFrame,
    spec: DimensionSpec,
    batch_ts: Column | int,
    order: Sequence[str],
    kind_col: str,
    kinds: Sequence[str],
) -> DataFrame:
    require_columns(changes, [*spec.business_columns, kind_col, *order], "change batch")
    return changes.filter(F.col(kind_col).isin(*kinds)).select(
        *[F.col(c) for c in spec.business_columns],
        (F.col(kind_col) == F.lit(UPDATE)).alias("_is_update"),
        _batch_micros(batch_ts).alias("_t_us"),
        *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
    )


def _version_columns(spec: DimensionSpec, eff_us: Column, close_us: Column) -> list[Column]:
    return [
        *[F.col(c) for c in spec.business_columns],
        F.timestamp_micros(eff_us).alias(spec.effective),
        F.coalesce(F.timestamp_micros(close_us), open_end()).alias(spec.expiration),
        close_us.isNull().alias(spec.current),
    ]


def new_versions(prepared: DataFrame, spec: DimensionSpec, n_order: int) -> tuple[DataFrame, DataFrame]:
    """New versions of keyed changes, and each key's first UPDATE time (``key``, ``_close_us``)."""
    key = spec.key
    keyed = prepared.filter(F.col(key).isNotNull())
    order = [f"_o{i}" for i in range(n_order)]
    keyed = keyed.withColumn("_bucket", F.shiftright(F.col(order[-1]), SEGMENT_BITS))
    seg = ["_t_us", *order[:-1], "_bucket"]
    w = Window.partitionBy(key, *seg).orderBy(*order)
    w_after = Window.partitionBy(key, *seg).orderBy(*[F.col(o).desc() for o in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = keyed.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_next_upd_rn", F.min(F.when(F.col("_is_update"), F.col("_rn"))).over(w_after)
    )
    # One row per (key, segment): its size and the rank of its first UPDATE.
    stats = local.groupBy(key, *seg).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(F.col("_is_update"), F.col("_rn"))).alias("_first_upd_rn"),
    )
    in_batch = Window.partitionBy(key, "_t_us").orderBy(*seg[1:]).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(in_batch), F.lit(0)))
    stats = stats.withColumn("_first_upd_us", F.col("_t_us") + F.col("_offset") + F.col("_first_upd_rn") - 1)
    later = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in seg]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn("_later_upd_us", F.min("_first_upd_us").over(later))
    closers = (
        stats.groupBy(key).agg(F.min("_first_upd_us").alias("_close_us")).filter(F.col("_close_us").isNotNull())
    )
    joined = local.join(stats.select(key, *seg, "_offset", "_later_upd_us"), [key, *seg])
    eff_us = F.col("_t_us") + F.col("_offset") + F.col("_rn") - 1
    close_us = F.coalesce(
        F.col("_t_us") + F.col("_offset") + F.col("_next_upd_rn") - 1, F.col("_later_upd_us")
    )
    return joined.select(*_version_columns(spec, eff_us, close_us), F.col("_is_update").alias(CLOSES)), closers


def null_key_versions(prepared: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Changes with a NULL key: current versions effective at the batch time; they close nothing."""
    rows = prepared.filter(F.col(spec.key).isNull())
    return rows.select(*_version_columns(spec, F.col("_t_us"), F.lit(None).cast("long")), F.lit(False).alias(CLOSES))


def added_versions(
    changes: DataFrame, spec: DimensionSpec, batch_ts: Column | int, *, order: Sequence[str] = ("row_id",), kind_col: str = "rowkind"
) -> DataFrame:
    """The versions that ``scd2_apply`` adds for a batch, with ``CLOSES``; needs no dimension."""
    prepared = _prepared(changes, spec, batch_ts, list(order), kind_col, (INSERT, UPDATE))
    return new_versions(prepared, spec, len(order))[0].unionByName(null_key_versions(prepared, spec))


def close_current(dim: DataFrame, closers: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Close every current row whose key appears in ``closers`` (``key``, ``_close_us``).

    Closed rows and rows without a key are filtered out at the scan and never shuffled.  The current rows meet the
    one-row-per-key closers in an equi-join; adaptive execution broadcasts the closers when they
    turn out small and splits a hot key's partition otherwise.
    """
    cur = F.col(spec.current)
    named = F.col(spec.key).isNotNull()
    untouched = dim.filter(~cur | ~named).select(*spec.columns)
    live = dim.filter(cur & named).join(closers.select(spec.key, "_close_us"), spec.key, "left")
    hit = F.col("_close_us").isNotNull()
    live = live.select(
        *[F.col(c) for c in spec.business_columns],
        F.col(spec.effective),
        F.when(hit, F.timestamp_micros(F.col("_close_us"))).otherwise(F.col(spec.expiration)).alias(spec.expiration),
        (cur & ~hit).alias(spec.current),
    )
    return untouched.unionByName(live)


def scd2_apply(
    dim: DataFrame,
    changes: DataFrame,
    spec: DimensionSpec,
    batch_ts: Column | int,
    *,
    order: Sequence[str] = ("row_id",),
    kind_col: str = "rowkind",
    kinds: Sequence[str] = (INSERT, UPDATE),
) -> DataFrame:
    """Apply a batch of changes to a Type 2 dimension; returns the whole new snapshot.

    ``order`` is the replay order; its last column is a long index, unique within the earlier
    columns' values (for a staging table: ``row_id`` within ``ds``).  ``batch_ts`` is the batch time
    in epoch microseconds, or a column of the changes when several dated batches are replayed at
    once: then ``k`` restarts for every distinct batch time, and batch times must rise with the
    replay order.
    """
    require_columns(dim, spec.columns, "dimension")
    prepared = _prepared(changes, spec, batch_ts, list(order), kind_col, kinds)
    keyed, closers = new_versions(prepared, spec, len(order))
    return (
        close_current(dim, closers, spec)
        .unionByName(keyed.drop(CLOSES))
        .unionByName(null_key_versions(prepared, spec).drop(CLOSES))
    )


def scd2_insert(dim: DataFrame, changes: DataFrame, spec: DimensionSpec, batch_ts: Column | int, **kw) -> DataFrame:
    """Add each ``INSERT`` as a new current, open-ended version; nothing is closed."""
    return scd2_apply(dim, changes, spec, batch_ts, kinds=(INSERT,), **kw)


def scd2_update(dim: DataFrame, changes: DataFrame, spec: DimensionSpec, batch_ts: Column | int, **kw) -> DataFrame:
    """Apply the ``UPDATE`` changes: close each updated key's current rows and add every update."""
    return scd2_apply(dim, changes, spec, batch_ts, kinds=(UPDATE,), **kw)


def scd2_expire(
    dim: DataFrame,
    changes: DataFrame,
    spec: DimensionSpec,
    batch_ts: Column | int,
    *,
    kind_col: str = "rowkind",
) -> DataFrame:
    """Close, at the batch time, every current row of each key that receives an ``UPDATE``.

    No version is added; closed rows, NULL keys and other keys are unchanged.
    """
    require_columns(dim, spec.columns, "dimension")
    require_columns(changes, [spec.key, kind_col], "change batch")
    closers = (
        changes.filter((F.col(kind_col) == F.lit(UPDATE)) & F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(F.min(_batch_micros(batch_ts)).alias("_close_us"))
    )
    return close_current(dim, closers, spec)


def before_load(dim: DataFrame, spec: DimensionSpec, batch_ts: int) -> DataFrame:
    """The dimension as it was before the load with this batch time (epoch microseconds), from its rows alone.

    The versions of that load and of all later ones go, and every version that they closed is current again.
    Batch times must rise from load to load.
    """
    start = F.timestamp_micros(F.lit(int(batch_ts)))
    closed_since = ~F.col(spec.current) & (F.col(spec.expiration) >= start) & (F.col(spec.expiration) < open_end())
    return dim.where(F.col(spec.effective) < start).select(
        *spec.business_columns,
        spec.effective,
        F.when(closed_since, open_end()).otherwise(F.col(spec.expiration)).alias(spec.expiration),
        (F.col(spec.current) | closed_since).alias(spec.current),
    )
