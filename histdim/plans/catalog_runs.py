"""The scheduled loads on named catalog tables, caught up in order and resumable after a failure.

``catch_up`` brings a dimension table up to date with its load schedule: every run day that has not been
loaded is staged from the change log and applied, oldest first.  In between, the dimension is kept in the
append-only history layout (``plans/history_table.py``), so a day writes its own versions only.  The named table is
switched to the new state once, after the last day: readers see it before or after the catch-up, never in
the middle.

A ledger table holds one row for each finished run: its audit figures and the catch-up it belongs to.
A later call reads it to find out how the last one ended:

* stopped between two runs, or within one: it goes on with the first run that is not in the ledger.  What
  that run had written before is overwritten;
* stopped after the table was switched: the ledger is completed;
* the dimension table was changed by another job meanwhile: the unfinished runs start again from the table
  as it is now, so that no change of the other job is undone.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histdim.operators.changes import partition_filter
from histdim.operators.logstats import AUDIT_SCHEMA, audit_figures
from histdim.plans import history_table, jobs
from histdim.schema import dimension_spec
from histdim.sources.sinks import overwrite_table_partitions, publish_table, write_snapshot

#: One row a run: what it applied, the catch-up's folder, where the dimension table lay when it began,
#: and whether its result is in the table.
LEDGER_SCHEMA = f"{AUDIT_SCHEMA}, batch_ts timestamp, folder string, base string, published boolean, ds string"


@dataclass(frozen=True)
class LoadTables:
    """Names of the tables of one dimension's daily loads; the ledger is created when it is missing."""

    log: str
    stage: str
    dimension: str
    ledger: str


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that a catalog table reads, without the file system's name."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return _path(rows[0]["data_type"])


def _path(location: str) -> str:
    return unquote(urlparse(location).path).rstrip("/")


def _catch_up_state(spark: SparkSession, tables: LoadTables) -> tuple[set[str], dict | None]:
    """Labels of the runs whose result is in the dimension table, and the last run of a catch-up to resume."""
    # The ledger has one row for each run day.
    rows = [r.asDict() for r in spark.table(tables.ledger).collect()]
    at = table_location(spark, tables.dimension)
    switched = [r for r in rows if not r["published"] and _path(f"{r['folder']}/snapshot") == at]
    if switched:
        _mark_published(spark, tables, switched[0]["folder"])
    done = {r["ds"] for r in rows if r["published"] or r in switched}
    unfinished = [r for r in rows if r["ds"] not in done and r["base"] == at]
    return done, max(unfinished, key=lambda r: r["ds"], default=None)


def _mark_published(spark: SparkSession, tables: LoadTables, folder: str) -> None:
    rows = spark.table(tables.ledger).where(F.col("folder") == folder).withColumn("published", F.lit(True)).collect()
    overwrite_table_partitions(spark.createDataFrame(rows, LEDGER_SCHEMA), tables.ledger)


def catch_up(spark: SparkSession, tables: LoadTables, load_batches: DataFrame, folder: str, dimension: str = "accounts") -> DataFrame:
    """Load every scheduled run that the ledger lacks, in run-date order; returns the dimension table.

    The runs' windows are their local calendar days.  A window replaces its partition of the staging table,
    which must be partitioned by ``ds``; an empty one leaves the partition as it is.  Then the partition is
    applied to the dimension at the run's batch time.  States are written to new folders under ``folder``,
    so the dimension's former files stay where they are.
    """
    spec = dimension_spec(dimension)
    if not spark.catalog.tableExists(tables.ledger):
        spark.createDataFrame([], LEDGER_SCHEMA).write.partitionBy("ds").saveAsTable(tables.ledger)
    done, last = _catch_up_state(spark, tables)
    todo = [run for run in jobs.schedule(load_batches) if run["ds"] not in done]
    if not todo:
        return spark.table(tables.dimension)
    log = spark.table(tables.log)
    if last:
        own, base, previous = last["folder"], last["base"], int(last["ds"])
    else:
        own, base, previous = f"{folder.rstrip('/')}/{uuid.uuid4().hex}", table_location(spark, tables.dimension), int(todo[0]["ds"]) - 1
        history_table.import_dimension(spark.table(tables.dimension), f"{own}/history", previous, spec, append_only=True)
    todo = [run for run in todo if int(run["ds"]) > previous]
    sizes = jobs.rows_per_run(log, todo, jobs.schedule_zone(load_batches)) if todo else {}
    for run in todo:
        label = run["ds"]
        if sizes[label]:
            jobs.historic_load_table(log, tables.stage, partition=label, start=run["window_start"], end=run["window_end"], window_rows=sizes[label])
        changes = partition_filter(spark.table(tables.stage), "ds", label)
        history_table.load_batch(spark, f"{own}/history", changes, spec, previous_batch=previous, batch=int(label), batch_ts=run["batch_us"])
        finished = changes.agg(*audit_figures()).select(
            "*", F.timestamp_micros(F.lit(run["batch_us"])).alias("batch_ts"), F.lit(own).alias("folder"), F.lit(base).alias("base"),
            F.lit(False).alias("published"), F.lit(label).alias("ds"),
        )
        overwrite_table_partitions(finished, tables.ledger)
        previous = int(label)
    write_snapshot(history_table.read_as_of(spark, f"{own}/history", previous, spec), f"{own}/snapshot")
    publish_table(spark, tables.dimension, f"{own}/snapshot")
    _mark_published(spark, tables, own)
    return spark.table(tables.dimension)
