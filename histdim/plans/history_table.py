"""A dimension folder in which a load rewrites only the current rows near its changes.

Closed versions never change again, so rewriting them on every load is wasted work: a long history
has many more closed versions than accounts.  So are current rows of accounts that nothing happened to.
This layout partitions the folder by ``kind``, ``batch`` and ``bucket``:

* ``kind=closed/batch=b`` holds the versions that batch ``b`` closed or created closed; once written it
  is never touched again;
* ``kind=current/batch=b/bucket=iofn`` holds every version of the i-th of n buckets of accounts that is
  current after batch ``b``.  A batch writes the buckets that its changes fall into, and no others.

The dimension as of batch ``b`` is ``closed`` partitions with ``batch <= b`` plus, for each bucket, the
``current`` partition of the last batch up to ``b`` that wrote it: a partition filter that Spark prunes at
listing time.  A load reads only its own buckets' current rows, applies the changes with ``scd2_apply`` and
writes its partitions with a dynamic partition overwrite, so a retried load replaces its own output and
earlier states stay readable.  An account with a change has a current version afterwards, so no bucket that
a load writes is empty.

Many loads in a row, of which mostly the last state is read, are cheaper in an *append-only* folder: there a
load writes the versions that it adds and nothing else, to ``added/batch=b``.  Reading a state closes each
version at the first later batch with an UPDATE of its account.  ``import_dimension`` chooses between the
two; loads and reads are the same for both.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histdim.operators.scd2 import CLOSES, added_versions, require_columns, scd2_apply
from histdim.schema import INSERT, UPDATE, DimensionSpec
from histdim.sources.sinks import is_folder, partition_overwrite

KIND, BATCH, BUCKET = "kind", "batch", "bucket"
#: Current rows of one bucket, as a new dimension folder is divided.
BUCKET_ROWS = 2_000_000
_CURRENT_FILE = re.compile(rf"/{KIND}=current/{BATCH}=(-?\d+)/{BUCKET}=(\d+of(\d+))/")


def _stored(spark: SparkSession, path: str, spec: DimensionSpec) -> DataFrame:
    labels = [T.StructField(KIND, T.StringType()), T.StructField(BATCH, T.LongType()), T.StructField(BUCKET, T.StringType())]
    return spark.read.schema(T.StructType([*spec.schema.fields, *labels])).parquet(path)


def _bucket(key: Column, buckets: int) -> Column:
    return F.concat(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"), F.lit(f"of{buckets}"))


def _last_written(stored: DataFrame, batch: int) -> dict[str, int]:
    """For each bucket the last batch up to ``batch`` that wrote it, from the names of the folder's files."""
    last: dict[str, int] = {}
    for file in stored.inputFiles():
        found = _CURRENT_FILE.search(file)
        if found and int(found[1]) <= batch:
            last[found[2]] = max(int(found[1]), last.get(found[2], int(found[1])))
    return last


def _is_current(last: dict[str, int]) -> Column:
    """The partitions that hold these buckets' current rows."""
    by_batch: dict[int, list[str]] = {}
    for bucket, batch in last.items():
        by_batch.setdefault(batch, []).append(bucket)
    chosen = F.lit(False)
    for batch, buckets in by_batch.items():
        chosen |= (F.col(BATCH) == F.lit(batch)) & F.col(BUCKET).isin(buckets)
    return (F.col(KIND) == "current") & chosen


def _write(rows: DataFrame, path: str, batch: int, spec: DimensionSpec, buckets: int) -> None:
    current = F.col(spec.current)
    labelled = rows.select(
        *spec.columns,
        F.when(current, F.lit("current")).otherwise(F.lit("closed")).alias(KIND),
        F.lit(int(batch)).alias(BATCH),
        F.when(current, _bucket(F.col(spec.key), buckets)).otherwise(F.lit("all")).alias(BUCKET),
    )
    if buckets > 1:  # else every task would write a file into every bucket
        labelled = labelled.hint("rebalance", KIND, BUCKET)
    labelled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(KIND, BATCH, BUCKET).parquet(path)


def _add(versions: DataFrame, path: str, batch: int) -> None:
    partition_overwrite(versions.withColumn(BATCH, F.lit(int(batch))), f"{path}/added", BATCH)


def _closed_later(spark: SparkSession, path: str, batch: int, spec: DimensionSpec) -> DataFrame:
    """The state of an append-only folder after ``batch``: open versions end with their account's next UPDATE."""
    labels = [T.StructField(CLOSES, T.BooleanType()), T.StructField(BATCH, T.LongType())]
    rows = spark.read.schema(T.StructType([*spec.schema.fields, *labels])).parquet(f"{path}/added").where(F.col(BATCH) <= F.lit(int(batch)))
    first = rows.where(F.col(CLOSES)).groupBy(spec.key, BATCH).agg(F.min(spec.effective).alias("_at"))
    # At most one entry for each batch.
    updates = first.groupBy(spec.key).agg(F.sort_array(F.collect_list(F.struct(BATCH, "_at"))).alias("_updates"))
    is_open = F.coalesce(F.col(spec.current), F.lit(False)) & F.col(spec.key).isNotNull()
    end = F.get(F.filter("_updates", lambda update: update[BATCH] > F.col(BATCH)), F.lit(0))["_at"]
    still = rows.where(is_open).join(updates, spec.key, "left").withColumn("_end", end).select(
        *spec.business_columns,
        spec.effective,
        F.coalesce("_end", spec.expiration).alias(spec.expiration),
        F.col("_end").isNull().alias(spec.current),
    )
    return rows.where(~is_open).select(*spec.columns).unionByName(still)


def import_dimension(
    dim: DataFrame, path: str, batch: int, spec: DimensionSpec, buckets: int | None = None, *, append_only: bool = False
) -> None:
    """Store an existing dimension as the state after ``batch``.

    The number of ``buckets`` stays the same from then on; by default there is one for each
    ``BUCKET_ROWS`` current rows.  An ``append_only`` folder has none.
    """
    require_columns(dim, spec.columns, "dimension")
    if append_only:
        _add(dim.select(*spec.columns, F.lit(False).alias(CLOSES)), path, batch)
        return
    if buckets is None:
        buckets = -(-dim.where(F.col(spec.current)).count() // BUCKET_ROWS) or 1
    _write(dim, path, batch, spec, buckets)


def read_as_of(spark: SparkSession, path: str, batch: int, spec: DimensionSpec) -> DataFrame:
    """The whole dimension as it stood after ``batch``."""
    if is_folder(spark, f"{path}/added"):
        return _closed_later(spark, path, batch, spec)
    rows = _stored(spark, path, spec)
    closed = (F.col(KIND) == "closed") & (F.col(BATCH) <= F.lit(int(batch)))
    return rows.where(closed | _is_current(_last_written(rows, batch))).select(*spec.columns)


def load_batch(
    spark: SparkSession,
    path: str,
    changes: DataFrame,
    spec: DimensionSpec,
    *,
    previous_batch: int,
    batch: int,
    batch_ts: int | Column,
    order: Sequence[str] = ("ds", "row_id"),
    kind_col: str = "rowkind",
) -> None:
    """Apply a change batch on top of the state after ``previous_batch``, recording it as ``batch``.

    Only the current rows of the changed accounts' buckets are read and rewritten, in an append-only folder none.
    """
    if batch <= previous_batch:
        raise ValueError("batches must rise")
    if is_folder(spark, f"{path}/added"):
        _add(added_versions(changes, spec, batch_ts, order=order, kind_col=kind_col), path, batch)
        return
    rows = _stored(spark, path, spec)
    last = _last_written(rows, previous_batch)
    buckets = int(next(iter(last)).partition("of")[2]) if last else 1
    if buckets > 1:
        applied = changes.where(F.col(kind_col).isin(INSERT, UPDATE))
        # One value for each bucket at most.
        touched = {r[0] for r in applied.select(_bucket(F.col(spec.key), buckets)).distinct().collect()}
        last = {bucket: written for bucket, written in last.items() if bucket in touched}
    current = rows.where(_is_current(last)).select(*spec.columns)
    _write(scd2_apply(current, changes, spec, batch_ts, order=order, kind_col=kind_col), path, batch, spec, buckets)
