"""The history layout: every day's state equals a full snapshot load, and closed rows are written once."""

import pytest
from pyspark.sql import functions as F

from histdim.operators.scd2 import scd2_apply
from histdim.plans import history_table, jobs
from histdim.schema import ACCOUNTS
from histdim.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.select(*ACCOUNTS.columns).collect()))


@pytest.mark.parametrize("buckets", [None, 7])
def test_each_day_matches_snapshot_loads(spark, sf001, workdir, buckets):
    stage = read_table(spark, sf001, "accounts_stage")
    dim = read_table(spark, sf001, "accounts_dim")
    runs = jobs.schedule(read_table(spark, sf001, "load_batches"), None, None)[:7]
    path = f"{workdir}/history"
    history_table.import_dimension(dim, path, 20240524, ACCOUNTS, buckets)
    last = jobs.replay_into_history(stage, path, runs, 20240524)

    snapshot = dim
    for i, run in enumerate(runs):
        snapshot = jobs.dimension_incremental(
            stage, snapshot, f"{workdir}/snap{i}", "accounts", batch_ts=run["batch_us"], partition=run["ds"], preview=0
        )
        assert _rows(history_table.read_as_of(spark, path, int(run["ds"]), ACCOUNTS)) == _rows(snapshot)
    assert _rows(last) == _rows(snapshot)
    assert _rows(history_table.read_as_of(spark, path, 20240524, ACCOUNTS)) == _rows(dim)

    # Each closed version is stored exactly once, in the batch that closed it.
    stored_closed = spark.read.parquet(path).filter(F.col("kind") == "closed").count()
    assert stored_closed == snapshot.filter(~F.col("row_indicator")).count()


def test_daily_run_into_history_matches_snapshot_run(spark, sf001, workdir):
    log = read_table(spark, sf001, "accounts_log")
    dim = read_table(spark, sf001, "accounts_dim")
    batches = read_table(spark, sf001, "load_batches")
    from datetime import date

    t = jobs.batch_time_micros(batches, date(2024, 6, 1))
    window = dict(partition="20240601", start=1717167600, end=1717253999, batch_ts=t)
    path = f"{workdir}/history"
    history_table.import_dimension(dim, path, 20240531, ACCOUNTS)
    via_history = jobs.log_to_history(log, f"{workdir}/stage_a", path, previous_batch=20240531, **window)
    via_snapshot = jobs.log_to_dimension(log, f"{workdir}/stage_b", dim, f"{workdir}/snap", **window)
    assert _rows(via_history) == _rows(via_snapshot)


def test_rebuild_into_history_matches_set_based_rebuild(spark, sf001, workdir):
    from datetime import date

    log = read_table(spark, sf001, "accounts_log")
    batches = read_table(spark, sf001, "load_batches")
    window = dict(first=date(2024, 6, 1), last=date(2024, 6, 30))
    by_day = jobs.rebuild_into_history(log, batches, f"{workdir}/s1", f"{workdir}/h", **window)
    at_once = jobs.rebuild_dimension(log, batches, f"{workdir}/s2", f"{workdir}/d", **window)
    assert _rows(by_day) == _rows(at_once)
    mid = history_table.read_as_of(spark, f"{workdir}/h", 20240615, ACCOUNTS)
    assert 0 < mid.count() < by_day.count()


def test_a_load_rewrites_only_the_buckets_of_its_changes(spark, sf001, workdir):
    dim = read_table(spark, sf001, "accounts_dim")
    path = f"{workdir}/buckets"
    history_table.import_dimension(dim, path, 0, ACCOUNTS, 50)
    stage = read_table(spark, sf001, "accounts_stage").where("ds = '20240531' and rowkind = 'UPDATE' and id is not null")
    ten = stage.orderBy("row_id").limit(10)
    state = dim
    for batch in (1, 2):
        changes = ten.withColumn("ds", F.lit(str(batch)))
        history_table.load_batch(spark, path, changes, ACCOUNTS, previous_batch=batch - 1, batch=batch, batch_ts=batch * 10**15)
        state = scd2_apply(state, changes, ACCOUNTS, batch * 10**15, order=["ds", "row_id"])
        written = spark.read.parquet(path).where(F.col("batch") == batch)
        assert 0 < written.where("kind = 'current'").select("bucket").distinct().count() <= 10
        assert written.where("kind = 'current'").count() < dim.where("row_indicator").count() / 2
        assert _rows(history_table.read_as_of(spark, path, batch, ACCOUNTS)) == _rows(state)
    assert _rows(history_table.read_as_of(spark, path, 0, ACCOUNTS)) == _rows(dim)
    # A batch that applies nothing writes nothing, and the next one builds on the buckets as they are.
    history_table.load_batch(spark, path, ten.limit(0), ACCOUNTS, previous_batch=2, batch=3, batch_ts=4 * 10**15)
    assert _rows(history_table.read_as_of(spark, path, 3, ACCOUNTS)) == _rows(state)
