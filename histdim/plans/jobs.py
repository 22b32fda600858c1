"""The loading jobs: change log -> staging partitions -> Type 2 dimension snapshots.

Each job is one chain of DataFrame operations ending in one write, so the number of Spark jobs does
not grow with the number of changes and no data rows pass through the driver.  Only parameters
(a run's batch time, the schedule's run dates) are read on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histdim.functions import conform
from histdim.functions.timefn import DEFAULT_ZONE, local_date, local_midnight_epoch, partition_label
from histdim.operators.changes import index_range_filter, partition_filter, preview_changes
from histdim.operators.ordered import dense_position
from histdim.operators.scd2 import before_load, empty_dimension, require_columns, scd2_apply
from histdim.operators.staging import partition_stamp, surrogate_key, time_window_filter
from histdim.schema import INSERT, STAGE_SCHEMA, UPDATE, DimensionSpec, dimension_spec
from histdim.sources.sinks import overwrite_table_partitions, partition_overwrite, publish_table, write_snapshot
from histdim.sources.tables import read_partitioned

# ---------------------------------------------------------------------------------------------
# Schedule parameters


def run_window_bounds(load_batches: DataFrame) -> DataFrame:
    """Each scheduled run: partition label, extraction window in epoch seconds and batch time.

    The window is the run date's local calendar day in its own zone, using the zone's true offset:
    from local midnight to the next local midnight minus one second, both inclusive.
    """
    zone = F.col("time_zone")
    return load_batches.select(
        "run_date",
        partition_label("run_date").alias("ds"),
        local_midnight_epoch("run_date", zone).alias("window_start"),
        (local_midnight_epoch(F.date_add("run_date", 1), zone) - 1).alias("window_end"),
        "batch_ts",
    )


def schedule(load_batches: DataFrame, first: date | None = None, last: date | None = None) -> list[dict]:
    """The runs between two dates, in run_date order, as driver-side parameters.

    The schedule holds one row per run day, so it is read on the driver to drive the run loop.
    """
    runs = run_window_bounds(load_batches)
    if first is not None:
        runs = runs.filter(F.col("run_date") >= F.lit(first))
    if last is not None:
        runs = runs.filter(F.col("run_date") <= F.lit(last))
    rows = runs.select(
        "run_date", "ds", "window_start", "window_end", F.unix_micros("batch_ts").alias("batch_us")
    ).orderBy("run_date").collect()
    return [r.asDict() for r in rows]


def batch_time_micros(load_batches: DataFrame, run_date: date) -> int:
    """The batch time of one run date, in epoch microseconds."""
    rows = (
        load_batches.filter(F.col("run_date") == F.lit(run_date))
        .select(F.unix_micros("batch_ts").alias("us"))
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"expected one scheduled run on {run_date}, found {len(rows)}")
    return int(rows[0]["us"])


# ---------------------------------------------------------------------------------------------
# Historic load


def stage_window(
    source: DataFrame,
    *,
    partition: str,
    start: int,
    end: int,
    partition_col: str = "ds",
    timestamp_col: str = "inserted_at",
    surrogate_col: str | None = "row_id",
    tiebreak: Sequence[str] = ("log_id",),
    window_rows: int | None = None,
) -> DataFrame:
    """The rows one historic load writes: the window, stamped and numbered 0..n-1 in time order.

    ``window_rows`` is the window's row count when the caller already knows it.
    """
    if start is None or end is None:
        raise ValueError("both window bounds are required")
    staged = partition_stamp(time_window_filter(source, timestamp_col, start, end), partition_col, partition)
    if surrogate_col:
        staged = surrogate_key(staged, surrogate_col, timestamp_col, tiebreak, rows=window_rows)
    return staged


def historic_load(source: DataFrame, dst: str, **params) -> None:
    """Cut a time window out of a change log and overwrite that partition of the staging folder.

    Rows keep all their columns (nested ones included); the partition column is a constant label and
    the surrogate column numbers the window densely in (time, tiebreak) order.  Only the written
    partition is replaced, so a rerun does not duplicate rows, and an empty window writes nothing
    (when ``window_rows`` says the window is empty, no Spark job runs at all).
    """
    if params.get("window_rows") == 0:
        return
    partition_overwrite(stage_window(source, **params), dst, params.get("partition_col", "ds"))


def historic_load_table(source: DataFrame, table: str, **params) -> None:
    """``historic_load`` into a partitioned catalog table, named instead of a folder."""
    overwrite_table_partitions(stage_window(source, **params), table)


def rows_per_run(
    log_df: DataFrame, runs: list[dict], zone: str = DEFAULT_ZONE, timestamp_col: str = "inserted_at"
) -> dict[str, int]:
    """Row count of each run's window (its local calendar day), in one aggregation over the log.

    A run's window is exactly its local day, so rows are counted per local-day label; the result
    has one row per scheduled day.
    """
    labels = [r["ds"] for r in runs]
    day = partition_label(local_date(timestamp_col, zone))
    counted = (
        log_df.filter(F.col(timestamp_col).isNotNull())
        .groupBy(day.alias("ds"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("ds").isin(labels))
        .collect()
    )
    counts = {r["ds"]: r["n"] for r in counted}
    return {label: counts.get(label, 0) for label in labels}


def stage_days(
    log_df: DataFrame,
    days: DataFrame,
    dst: str,
    *,
    zone: str = DEFAULT_ZONE,
    partition_col: str = "ds",
    timestamp_col: str = "inserted_at",
    surrogate_col: str = "row_id",
    tiebreak: Sequence[str] = ("log_id",),
) -> None:
    """Stage several local days in one job: each day's rows go to its own partition, numbered from 0.

    ``days`` has one ``ds`` label per day to stage.  The result equals one historic load per day,
    with a single scan and a single write.  Days without rows write nothing.
    """
    labelled = log_df.filter(F.col(timestamp_col).isNotNull()).withColumn(
        partition_col, partition_label(local_date(timestamp_col, zone))
    )
    # One row per requested day: a small, bounded table.
    wanted = labelled.join(F.broadcast(days.select(partition_col).distinct()), partition_col, "left_semi")
    staged = dense_position(wanted, [timestamp_col, *tiebreak], surrogate_col, within=[partition_col])
    cols = [c for c in log_df.columns if c not in (partition_col, surrogate_col)] + [partition_col, surrogate_col]
    partition_overwrite(staged.select(*cols), dst, partition_col)


# ---------------------------------------------------------------------------------------------
# Dimension loads


def change_slice(
    stage: DataFrame,
    *,
    partition_col: str | None = "ds",
    partition: str | None = None,
    index_col: str = "row_id",
    start: int = 0,
    end: int | None = None,
) -> DataFrame:
    """The staged changes of one partition (or all) whose index lies in [start, end)."""
    out = stage
    if partition_col and partition is not None:
        out = partition_filter(out, partition_col, partition)
    return index_range_filter(out, index_col, start, end)


def log_preview(changes: DataFrame, index_col: str = "row_id", n: int = 20) -> None:
    """Show the first ``n`` changes in replay order (a distributed top-k; ``n`` rows reach the driver)."""
    preview_changes(changes, index_col, n).show(n, truncate=False)


def dimension_incremental(
    stage: DataFrame,
    previous: DataFrame | None,
    dst: str,
    dimension: str = "accounts",
    *,
    batch_ts: int | Column,
    partition_col: str | None = "ds",
    partition: str | None = None,
    index_col: str = "row_id",
    kind_col: str = "rowkind",
    start: int = 0,
    end: int | None = None,
    preview: int = 20,
) -> DataFrame:
    """Apply one staged slice to a dimension and write the new snapshot to ``dst``.

    The dimension name is resolved and the columns are checked before anything runs or is written.
    Without a partition filter, several partitions replay in (partition, index) order.  The previous
    snapshot is only read.  Returns the snapshot read back from ``dst``.
    """
    spec = dimension_spec(dimension)
    require_columns(stage, [*spec.business_columns, kind_col, index_col], "staging table")
    changes = change_slice(
        stage, partition_col=partition_col, partition=partition, index_col=index_col, start=start, end=end
    )
    if preview:
        log_preview(changes, index_col, preview)
    spark = stage.sparkSession
    prev = previous if previous is not None else empty_dimension(spark, spec)
    order = [partition_col, index_col] if partition_col else [index_col]
    write_snapshot(scd2_apply(prev, changes, spec, batch_ts, order=order, kind_col=kind_col), dst)
    return read_snapshot(spark, dst, spec)


def read_snapshot(spark: SparkSession, path: str, spec: DimensionSpec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(path).select(*spec.columns)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, STAGE_SCHEMA)


def log_to_dimension(
    log_df: DataFrame,
    stage_path: str,
    previous: DataFrame | None,
    dst: str,
    dimension: str = "accounts",
    *,
    partition: str,
    start: int,
    end: int,
    batch_ts: int,
) -> DataFrame:
    """The daily run: stage one day of the log, then load that partition into the dimension."""
    spec = dimension_spec(dimension)
    historic_load(log_df, stage_path, partition=partition, start=start, end=end)
    stage = read_stage(log_df.sparkSession, stage_path)
    return dimension_incremental(stage, previous, dst, spec.name, batch_ts=batch_ts, partition=partition)


def rerun_loaded_day(log_df: DataFrame, stage_path: str, loaded: DataFrame, dst: str, dimension: str = "accounts", *, batch_ts: int, **day) -> DataFrame:
    """Run a day again that is already in the dimension: stage it anew, take its load back out, and load it again.

    ``loaded`` is only read, so a rerun that was interrupted can be started again, and one more rerun of the
    same day gives the same dimension.  Takes the arguments of ``log_to_dimension``; the day must be the last
    one loaded, because ``before_load`` takes later loads back as well.
    """
    previous = before_load(loaded, dimension_spec(dimension), batch_ts)
    return log_to_dimension(log_df, stage_path, previous, dst, dimension, batch_ts=batch_ts, **day)


def replay_days(
    stage: DataFrame,
    previous: DataFrame | None,
    batches: DataFrame,
    dst: str,
    dimension: str = "accounts",
    *,
    partition_col: str = "ds",
    index_col: str = "row_id",
    kind_col: str = "rowkind",
) -> DataFrame:
    """Apply several staged days as successive batches in one plan and one write.

    ``batches`` maps each ``partition_col`` label to its ``batch_ts``; days replay in the order of
    their batch times, and ``k`` restarts every day, so the result equals loading the days one after
    another, each onto the previous day's snapshot.
    """
    spec = dimension_spec(dimension)
    spark = stage.sparkSession
    # The schedule has one row per run day: a small, bounded broadcast.
    dated = stage.join(F.broadcast(batches.select(partition_col, "batch_ts")), partition_col)
    prev = previous if previous is not None else empty_dimension(spark, spec)
    new = scd2_apply(prev, dated, spec, F.col("batch_ts"), order=[partition_col, index_col], kind_col=kind_col)
    write_snapshot(new, dst)
    return read_snapshot(spark, dst, spec)


def rebuild_dimension(
    log_df: DataFrame,
    load_batches: DataFrame,
    stage_path: str,
    dst: str,
    dimension: str = "accounts",
    *,
    first: date,
    last: date,
) -> DataFrame:
    """Rebuild a dimension from an empty start: stage every run day, then replay the days in order.

    Staging writes one partition per day (numbered as the daily historic load numbers it); the
    replay applies the days as successive dated batches, in run-date order, in one plan.
    """
    runs = run_window_bounds(load_batches).filter(
        (F.col("run_date") >= F.lit(first)) & (F.col("run_date") <= F.lit(last))
    )
    zone = schedule_zone(load_batches)
    stage_days(log_df, runs.select("ds"), stage_path, zone=zone)
    stage = read_stage(log_df.sparkSession, stage_path)
    staged_days = stage.join(F.broadcast(runs.select("ds")), "ds", "left_semi")
    return replay_days(staged_days, None, runs.select("ds", "batch_ts"), dst, dimension)


def schedule_zone(load_batches: DataFrame) -> str:
    """The one time zone of a schedule (a schedule that mixes zones is rejected)."""
    zones = [r[0] for r in load_batches.select("time_zone").distinct().limit(2).collect()]
    if len(zones) != 1:
        raise ValueError(f"the schedule must use one time zone, found {zones}")
    return zones[0]


# ---------------------------------------------------------------------------------------------
# Legacy text feed


def conform_text_changes(text_log: DataFrame, spec: DimensionSpec, kind_col: str = "rowkind") -> DataFrame:
    """Applied changes of the loosely typed feed converted to the dimension's types, strictly.

    Integers become decimal text, points must be integer text and times timestamp text, read as UTC
    (else the row raises an error when evaluated).  Other kinds are never converted.
    """
    applied = text_log.filter(F.col(kind_col).isin(INSERT, UPDATE))
    out = []
    for f in spec.business.fields:
        name, kind = f.name, f.dataType.simpleString()
        src = applied[name]
        if kind == "bigint":
            out.append(conform.strict_long(src.cast("string"), name).alias(name))
        elif kind == "timestamp":
            out.append(conform.strict_utc_timestamp(src.cast("string"), name).alias(name))
        else:
            out.append(src.cast("string").alias(name))
    extra = [c for c in applied.columns if c not in spec.business_columns]
    return applied.select(*[F.col(c) for c in extra], *out)


def refuse_unconvertible(text_log: DataFrame, spec: DimensionSpec, kind_col: str = "rowkind") -> None:
    """Raise an error if an applied change holds text that is no integer or timestamp where one is due."""
    broken = F.lit(None).cast("string")
    for f in spec.business.fields:
        kind = f.dataType.simpleString()
        if kind in ("bigint", "timestamp"):
            text, noun = F.col(f.name).cast("string"), "an integer" if kind == "bigint" else "a timestamp"
            valid = conform.integer_text_is_valid(text) if kind == "bigint" else conform.timestamp_text_is_valid(text)
            broken = F.coalesce(broken, F.when(~valid, F.concat(F.lit(f"{f.name} text '"), text, F.lit(f"' is not {noun}"))))
    applied = text_log.filter(F.col(kind_col).isin(INSERT, UPDATE))
    bad = applied.select("log_id", broken.alias("broken")).filter("broken is not null").limit(1).collect()
    if bad:
        raise ValueError(f"refusing the batch: in change {bad[0]['log_id']}, {bad[0]['broken']}")


def load_text_feed(
    text_log: DataFrame,
    previous: DataFrame,
    dst: str,
    dimension: str = "accounts",
    *,
    batch_ts: int,
    kind_col: str = "rowkind",
) -> DataFrame:
    """Load the legacy feed into the dimension in (inserted_at NULLs first, log_id) order.

    The whole batch is refused, before anything is written, when an applied row's points text is
    not an integer or a time not a timestamp; rows of other kinds never cause it.  Extra columns are dropped.
    """
    spec = dimension_spec(dimension)
    refuse_unconvertible(text_log, spec, kind_col)
    conformed = conform_text_changes(text_log, spec, kind_col)
    indexed = dense_position(conformed, ["inserted_at", "log_id"], "_idx")
    new = scd2_apply(previous, indexed, spec, batch_ts, order=["_idx"], kind_col=kind_col)
    write_snapshot(new, dst)
    return read_snapshot(text_log.sparkSession, dst, spec)


# ---------------------------------------------------------------------------------------------
# In-place load through the catalog


def atomic_dimension_load(
    spark: SparkSession,
    table: str,
    stage: DataFrame,
    snapshot_dir: str,
    dimension: str = "accounts",
    *,
    partition: str,
    batch_ts: int,
) -> DataFrame:
    """Apply a staged partition to a catalog table in one committed change.

    The new snapshot is written completely to a fresh folder, then the table is switched to it in
    one catalog operation: readers see the old rows or the new ones, and a failed run leaves the old.
    """
    spec = dimension_spec(dimension)
    previous = spark.table(table)
    dimension_incremental(stage, previous, snapshot_dir, spec.name, batch_ts=batch_ts, partition=partition, preview=0)
    publish_table(spark, table, snapshot_dir)
    return spark.table(table).select(*spec.columns)


def replay_into_history(
    stage: DataFrame,
    history_path: str,
    runs: list[dict],
    previous_batch: int,
    dimension: str = "accounts",
) -> DataFrame:
    """Apply staged days one batch per day onto a dimension kept in the history layout.

    Each day reads only the previous day's current rows and writes its own closed and current
    partitions (batch id = the day's ``yyyyMMdd`` label), so closed history is written once and the
    state after every day stays readable.  Returns the state after the last day.
    """
    from histdim.plans import history_table

    spec = dimension_spec(dimension)
    spark = stage.sparkSession
    require_columns(stage, [*spec.business_columns, "rowkind", "row_id", "ds"], "staging table")
    batch = previous_batch
    for run in runs:
        day = int(run["ds"])
        history_table.load_batch(
            spark,
            history_path,
            partition_filter(stage, "ds", run["ds"]),
            spec,
            previous_batch=batch,
            batch=day,
            batch_ts=run["batch_us"],
        )
        batch = day
    return history_table.read_as_of(spark, history_path, batch, spec)


def log_to_history(
    log_df: DataFrame,
    stage_path: str,
    history_path: str,
    dimension: str = "accounts",
    *,
    partition: str,
    start: int,
    end: int,
    batch_ts: int,
    previous_batch: int,
) -> DataFrame:
    """The daily run against a dimension kept in the history layout.

    Stages the day like ``log_to_dimension``, then applies the new partition to the previous
    batch's current rows only; the day's batch id is its ``yyyyMMdd`` label.  Returns the state
    after the day.
    """
    from histdim.plans import history_table

    spec = dimension_spec(dimension)
    spark = log_df.sparkSession
    historic_load(log_df, stage_path, partition=partition, start=start, end=end)
    changes = partition_filter(read_stage(spark, stage_path), "ds", partition)
    history_table.load_batch(
        spark, history_path, changes, spec, previous_batch=previous_batch, batch=int(partition), batch_ts=batch_ts
    )
    return history_table.read_as_of(spark, history_path, int(partition), spec)


def rebuild_into_history(
    log_df: DataFrame,
    load_batches: DataFrame,
    stage_path: str,
    history_path: str,
    dimension: str = "accounts",
    *,
    first: date,
    last: date,
) -> DataFrame:
    """Rebuild a dimension day by day into the history layout, keeping every day's state readable.

    All run days are staged in one job; then each day, in run-date order, is applied to the
    previous day's current rows only.  The final state equals ``rebuild_dimension``.
    """
    from histdim.plans import history_table

    spec = dimension_spec(dimension)
    spark = log_df.sparkSession
    runs = schedule(load_batches, first, last)
    stage_days(log_df, spark.createDataFrame([(r["ds"],) for r in runs], "ds string"), stage_path,
               zone=schedule_zone(load_batches))
    start = int(runs[0]["ds"]) - 1 if runs else 0
    history_table.import_dimension(empty_dimension(spark, spec), history_path, start, spec)
    return replay_into_history(read_stage(spark, stage_path), history_path, runs, start, spec.name)
