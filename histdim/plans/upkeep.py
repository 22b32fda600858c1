"""Upkeep of loaded tables: erasing deleted accounts, merging a second feed, compacting the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histdim.functions import conform
from histdim.operators.ordered import dense_position
from histdim.operators.quality import first_failed_check, legacy_feed_checks
from histdim.operators.scd2 import scd2_apply
from histdim.plans.jobs import conform_text_changes, read_snapshot
from histdim.schema import ACCOUNTS, DELETE, INSERT, UPDATE, DimensionSpec
from histdim.session import scratch_dir
from histdim.sources.sinks import is_complete, write_snapshot

#: Columns that tell who an account's owner is.
PERSONAL = ("email", "nickname", "phone_number", "virtual_number")


def deleted_accounts(log: DataFrame, key: str = "id") -> DataFrame:
    """Keys whose newest change, by arrival time and change id, is a DELETE."""
    known = log.where(F.col(key).isNotNull() & F.col("inserted_at").isNotNull() & F.col("rowkind").isin(INSERT, UPDATE, DELETE))
    newest = known.groupBy(key).agg(F.max_by("rowkind", F.struct("inserted_at", "log_id")).alias("newest"))
    return newest.where(F.col("newest") == DELETE).select(key)


def erase_personal_data(rows: DataFrame, deleted: DataFrame, key: str = "id") -> DataFrame:
    """The rows, with NULL in the personal columns of deleted accounts."""
    marked = rows.join(deleted.withColumn("_deleted", F.lit(True)), key, "left")
    return marked.select(*[F.when(F.col("_deleted").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns])


def erase_deleted_accounts(log: DataFrame, stage: DataFrame, dim: DataFrame, folder: str) -> None:
    """Write the three tables without the personal data of deleted accounts to ``folder``.

    The list of deleted accounts is written first and then holds for all three, also if the log grows
    meanwhile.  Called again for the same folder after a failure, the job goes on with the first table that
    is not complete; for finished tables it does nothing.
    """
    spark = log.sparkSession
    listed = f"{folder}/deleted_accounts"
    if not is_complete(spark, listed):
        write_snapshot(deleted_accounts(log), listed)
    deleted = spark.read.schema("id string").parquet(listed)
    for name, rows, labels in (("accounts_dim", dim, []), ("accounts_stage", stage, ["ds"]), ("accounts_log", log, [])):
        if not is_complete(spark, f"{folder}/{name}"):
            erase_personal_data(rows, deleted).write.mode("overwrite").partitionBy(*labels).parquet(f"{folder}/{name}")


def _checked(feed: DataFrame, name: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """The feed, one row a change, with its name and the first check that a row fails.

    It is written once to a folder of its own, because several steps read it.
    """
    checked = feed.dropDuplicates(["log_id"]).withColumn("feed", F.lit(name)).withColumn("reason", first_failed_check(checks))
    path = scratch_dir(feed.sparkSession, "checked-feed")
    write_snapshot(checked, path)
    return feed.sparkSession.read.schema(checked.schema).parquet(path)


def merge_feeds(
    log: DataFrame, text_log: DataFrame, previous: DataFrame, dst: str, quarantine: str, *, batch_ts: int, spec: DimensionSpec = ACCOUNTS
) -> DataFrame:
    """Apply the change log and the loosely typed feed to the dimension as one batch; returns the new snapshot.

    Changes follow one another by arrival time and change id, the log's first where both are equal.  Rows of
    either feed that fail a quality check go to the ``quarantine`` folder with their feed, the reason and
    the row as JSON, and never stop the load.
    """
    checks = dict(legacy_feed_checks())
    checks["bad_points"] = conform.integer_text_is_valid("points")  # digits that are too many for a number fail too
    common = [(name, checks[name]) for name in ("null_key", "bad_kind", "null_time")]
    feeds = [_checked(log, "accounts_log", common), _checked(text_log, "accounts_log_text", list(checks.items()))]
    held = [f.where("reason is not null").select("feed", "reason", "log_id", F.to_json(F.struct(*[c for c in f.columns if c not in ("feed", "reason")])).alias("row")) for f in feeds]
    held[0].unionByName(held[1]).write.mode("overwrite").partitionBy("feed").parquet(quarantine)

    columns = [*spec.business_columns, "rowkind", "inserted_at", "log_id", "_second"]
    first, second = (f.where("reason is null") for f in feeds)
    merged = first.withColumn("_second", F.lit(0)).select(columns).unionByName(
        conform_text_changes(second, spec).withColumn("_second", F.lit(1)).select(columns)
    )
    indexed = dense_position(merged.where(F.col("rowkind").isin(INSERT, UPDATE)), ["inserted_at", "log_id", "_second"], "_idx")
    write_snapshot(scd2_apply(previous, indexed, spec, batch_ts, order=["_idx"]), dst)
    return read_snapshot(log.sparkSession, dst, spec)


def _joined_intervals(rows: DataFrame, keys: list[str], spec: DimensionSpec) -> DataFrame:
    """One row for each stretch of overlapping or touching intervals of equal keys."""
    by_start = Window.partitionBy(*keys).orderBy(spec.effective, spec.expiration)
    reached = F.max(spec.expiration).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached >= F.col(spec.effective), 0).otherwise(1)
    stretches = rows.withColumn("_opens", opens).withColumn("_stretch", F.sum("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return stretches.groupBy(*keys, "_stretch").agg(
        F.min(spec.effective).alias(spec.effective), F.max(spec.expiration).alias(spec.expiration), F.max(spec.current).alias(spec.current)
    ).drop("_stretch")


def compact_history(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """The dimension with equal versions merged where their validity overlaps or touches.

    What is valid at any instant stays the same.  Rows without a key, and rows that end at or before their
    start, stay as they are.  Versions are merged month by month first, so that an account that got the
    same image over and over leaves one row a month for the merge across months.
    """
    merged = F.col(spec.key).isNotNull() & (F.col(spec.expiration) > F.col(spec.effective))
    rows = dim.where(merged).withColumn("_month", F.date_trunc("month", spec.effective))
    monthly = _joined_intervals(rows, [*spec.business_columns, "_month"], spec).drop("_month")
    return _joined_intervals(monthly, spec.business_columns, spec).select(*spec.columns).unionByName(dim.where(~merged).select(*spec.columns))
