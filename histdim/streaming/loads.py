"""Continuous loads from the change log with Structured Streaming.

Every stream reads the log folder as a file stream and is restartable from its checkpoint.  Writes
happen in ``foreachBatch`` and are idempotent per micro-batch: each slice writes its own partition
or snapshot folder named by the batch id (overwritten if a slice is replayed after a failure) and
then records itself in a small progress table.  The next slice builds on the latest recorded one,
so a restart neither loses nor repeats a slice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histdim.functions.timefn import DEFAULT_ZONE, local_date, partition_label
from histdim.operators.logstats import merge_latest
from histdim.operators.ordered import dense_position
from histdim.plans import history_table
from histdim.schema import ACCOUNTS, INSERT, LOG_SCHEMA, STAGE_SCHEMA, UPDATE, DimensionSpec
from histdim.sources.sinks import exists, is_folder, write_snapshot

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("mark_us", T.LongType()),
    ]
)
SLICE_BITS = 40
# Spark skips files dated this long before the newest one read; its default of seven days would lose changes
# that reach the folder late.
MAX_FILE_AGE = "36500d"


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log as a file stream with its declared schema.

    ``path`` is a folder of log files, whatever its name, or one file: then its folder is watched for
    files of that name only.  A missing path is an error.  New files are read whatever their date.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path) or not exists(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


# How streams are triggered: ``None`` processes what is available and stops (catch-up runs and
# tests); a processing-time interval such as "5 minutes" keeps the stream running.
TRIGGER_INTERVAL: str | None = None


def _run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if TRIGGER_INTERVAL:
        writer = writer.trigger(processingTime=TRIGGER_INTERVAL)
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class SnapshotChain:
    """Snapshots named by slice, plus a progress table saying which slices are complete."""

    def __init__(self, spark: SparkSession, root: str, initial: str | None, schema: T.StructType):
        self.spark, self.root, self.initial, self.schema = spark, root.rstrip("/"), initial, schema
        self.progress = f"{self.root}/_progress"

    def latest_before(self, batch_id: int) -> str | None:
        try:
            rows = (
                self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress)
                .filter(F.col("batch_id") < F.lit(batch_id))
                .orderBy(F.col("batch_id").desc())
                .limit(1)
                .collect()
            )
        except AnalysisException:
            # No slice has been recorded yet: the progress table does not exist.
            rows = []
        return rows[0]["path"] if rows else self.initial

    def latest_record_before(self, batch_id: int):
        """The last recorded slice before ``batch_id`` as a row (batch_id, path, mark_us), or None."""
        try:
            rows = (
                self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress)
                .filter(F.col("batch_id") < F.lit(batch_id))
                .orderBy(F.col("batch_id").desc())
                .limit(1)
                .collect()
            )
        except AnalysisException:
            return None
        return rows[0] if rows else None

    def latest_batch_before(self, batch_id: int) -> int | None:
        row = self.latest_record_before(batch_id)
        return None if row is None else row["batch_id"]

    def record(self, batch_id: int, path: str, mark_us: int | None = None) -> None:
        row = [(int(batch_id), path, None if mark_us is None else int(mark_us))]
        self.spark.createDataFrame(row, PROGRESS_SCHEMA).write.mode("append").parquet(self.progress)

    def read(self, path: str | None) -> DataFrame | None:
        if path is None:
            return None
        return self.spark.read.schema(self.schema).parquet(path).select(*[f.name for f in self.schema.fields])

    def commit(self, batch_id: int, df: DataFrame) -> str:
        path = f"{self.root}/slice={batch_id}"
        write_snapshot(df, path)
        self.record(batch_id, path)
        return path

    def latest(self) -> DataFrame:
        """The last recorded snapshot; an empty table while no slice has arrived."""
        snapshot = self.read(self.latest_before(1 << 62))
        return self.spark.createDataFrame([], self.schema) if snapshot is None else snapshot


# ---------------------------------------------------------------------------------------------


def stage_stream(
    spark: SparkSession, log_path: str, stage_path: str, checkpoint: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Stage the arriving log into daily partitions (local date of arrival).

    Each slice writes the sub-partitions ``ds=<day>/slice=<batch id>``; ``row_id`` is the slice id
    in the high bits and the rank in the slice by change id below, so it is unique within a day and
    rises with arrival order across slices.  Rows without an arrival time are left out.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("inserted_at").isNotNull()).withColumn(
            "ds", partition_label(local_date("inserted_at", zone))
        )
        numbered = dense_position(rows, ["log_id"], "_pos")
        staged = numbered.withColumn(
            "row_id", F.lit(int(batch_id) << SLICE_BITS) + F.col("_pos")
        ).withColumn("slice", F.lit(int(batch_id))).drop("_pos")
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ds", "slice")
            .parquet(stage_path)
        )

    _run(log_stream(spark, log_path), checkpoint, handle)
    schema = T.StructType(list(STAGE_SCHEMA.fields) + [T.StructField("slice", T.LongType())])
    return spark.read.schema(schema).parquet(stage_path).select(*[f.name for f in STAGE_SCHEMA.fields])


def dimension_stream(
    spark: SparkSession,
    log_path: str,
    initial_dim: str,
    out_root: str,
    checkpoint: str,
    spec: DimensionSpec = ACCOUNTS,
) -> DataFrame:
    """Apply the arriving log to a dimension, one recorded state per slice, replaying by change id.

    The dimension is kept in the history layout (``histdim.plans.history_table``): a slice reads
    only the current rows left by the previous slice and writes its own closed and current
    partitions, named by the slice's batch id.  A slice's batch time is one second after the later of
    the previous slice's recorded mark (an upper bound of its effective times, kept in the progress
    table so no slice rescans the dimension) and the slice's latest arrival; batch times rise from
    slice to slice and a replayed slice gets the same time again.
    """
    history = f"{out_root}/history"
    chain = SnapshotChain(spark, out_root, None, spec.schema)
    first = -1
    if chain.latest_record_before(1 << 62) is None:
        initial = spark.read.schema(spec.schema).parquet(initial_dim)
        history_table.import_dimension(initial, history, first, spec)
        # The import is recorded with its latest effective time as the mark of slice -1.
        mark = initial.agg(F.max(F.unix_micros(spec.effective)).alias("m")).collect()[0]["m"] or 0
        chain.record(first, history, mark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = chain.latest_record_before(batch_id)
        applied = batch.filter(F.col("rowkind").isin(INSERT, UPDATE) & F.col("inserted_at").isNotNull())
        stats = applied.agg(F.count(F.lit(1)).alias("n"), F.max(F.unix_micros("inserted_at")).alias("m")).collect()[0]
        batch_us = max(int(previous["mark_us"] or 0), int(stats["m"] or 0)) + 1_000_000
        indexed = dense_position(applied, ["log_id"], "_idx", rows=stats["n"])
        history_table.load_batch(
            spark, history, indexed, spec, previous_batch=previous["batch_id"], batch=batch_id,
            batch_ts=batch_us, order=["_idx"],
        )
        # Every effective time of this slice is below batch_us + n: the next slice starts after it.
        chain.record(batch_id, history, batch_us + int(stats["n"]))

    _run(log_stream(spark, log_path), checkpoint, handle)
    return history_table.read_as_of(spark, history, chain.latest_batch_before(1 << 62), spec)


def change_count_stream(
    spark: SparkSession, log_path: str, out_root: str, checkpoint: str, lateness: str = "7 days"
) -> DataFrame:
    """Rows per UTC hour of arrival and row kind, kept up to date as the log arrives.

    Counts are updated in place per slice (update mode); each slice merges its changed windows
    into the previous result and writes a new snapshot.  Late rows within ``lateness`` still count.
    """
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("rowkind", T.StringType()),
            T.StructField("changes", T.LongType()),
        ]
    )
    chain = SnapshotChain(spark, out_root, None, schema)
    counts = (
        log_stream(spark, log_path)
        .filter(F.col("inserted_at").isNotNull())
        .withWatermark("inserted_at", lateness)
        .groupBy(F.window("inserted_at", "1 hour"), "rowkind")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "rowkind", "changes")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = chain.read(chain.latest_before(batch_id))
        if previous is None:
            merged = batch
        else:
            cond = (previous["window_start"] == batch["window_start"]) & previous["rowkind"].eqNullSafe(batch["rowkind"])
            merged = previous.join(batch, cond, "left_anti").unionByName(batch)
        chain.commit(batch_id, merged.select(*[f.name for f in schema.fields]))

    _run(counts, checkpoint, handle, mode="update")
    return chain.latest()


def latest_image_stream(spark: SparkSession, log_path: str, out_root: str, checkpoint: str) -> DataFrame:
    """A one-row-per-account latest image, merged by id on every slice.

    A late change replaces the image only when it is later in (inserted_at, log_id) order.
    """
    columns = ["log_id", *ACCOUNTS.business_columns, "inserted_at"]
    schema = T.StructType([LOG_SCHEMA[c] for c in columns])
    chain = SnapshotChain(spark, out_root, None, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = chain.read(chain.latest_before(batch_id))
        chain.commit(batch_id, merge_latest(previous, batch, columns))

    _run(log_stream(spark, log_path), checkpoint, handle)
    return chain.latest()


def dedup_stream(
    spark: SparkSession, log_path: str, out_path: str, checkpoint: str, lateness: str = "31 days", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The arriving log without redelivered copies, appended to ``out_path`` and read back.

    The change ids seen so far are kept in the stream's state, which its checkpoint carries over restarts.
    An id is forgotten ``lateness`` after its change arrived; rows that arrive later than that are dropped.
    Rows without an arrival time are few, and their ids are kept for good.
    """
    log = log_stream(spark, log_path, max_files_per_trigger)
    timed = log.where("inserted_at is not null").withWatermark("inserted_at", lateness).dropDuplicatesWithinWatermark(["log_id"])
    untimed = log.where("inserted_at is null").dropDuplicates(["log_id"])
    query = timed.unionByName(untimed).writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    query = query.trigger(processingTime=TRIGGER_INTERVAL) if TRIGGER_INTERVAL else query.trigger(availableNow=True)
    query.start().awaitTermination()
    return spark.read.schema(LOG_SCHEMA).parquet(out_path)
