"""Streams over a log folder that grows between two runs: nothing lost, nothing repeated."""

import os

import pytest
from pyspark.sql import functions as F
from histdim.operators import logstats
from histdim.operators.scd2 import scd2_apply
from histdim.schema import ACCOUNTS, LOG_SCHEMA
from histdim.sources.tables import read_table
from histdim.streaming import loads


@pytest.fixture()
def growing_log(spark, sf001, workdir):
    log = read_table(spark, sf001, "accounts_log")
    cut = log.agg(F.percentile_approx("log_id", 0.5)).first()[0]
    folder = f"{workdir}/log"
    first, second = log.filter(F.col("log_id") <= cut), log.filter(F.col("log_id") > cut)
    return log, folder, first, second


def _add(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def _run_twice(growing_log, run):
    log, folder, first, second = growing_log
    _add(first, folder, "part=1")
    run(folder)
    _add(second, folder, "part=2")
    return run(folder)


@pytest.fixture()
def log_of_parts(spark, workdir):
    """A folder of tables whose log is itself a folder of several files; the changes are made up for the test."""
    values = {f.name: "NULL" for f in LOG_SCHEMA.fields}
    values |= {"log_id": "id", "id": "string(id % 7)", "points": "id", "rowkind": "if(id % 3 = 0, 'INSERT', 'UPDATE')", "inserted_at": "timestamp_seconds(1717200000 + 600 * id)"}
    columns = [f"CAST({values[f.name]} AS {f.dataType.simpleString()}) AS {f.name}" for f in LOG_SCHEMA.fields]
    spark.range(0, 60, 1, 3).selectExpr(*columns).write.parquet(f"{workdir}/accounts_log.parquet")
    return workdir


def test_stage_stream_restart(spark, workdir, growing_log):
    out = _run_twice(growing_log, lambda f: loads.stage_stream(spark, f, f"{workdir}/stage", f"{workdir}/ck"))
    log = growing_log[0]
    want = log.filter(F.col("inserted_at").isNotNull())
    assert out.count() == want.count()
    assert out.select("log_id").exceptAll(want.select("log_id")).count() == 0
    assert out.groupBy("ds", "row_id").count().filter("count > 1").count() == 0
    ordered = out.select("ds", "row_id", "log_id").orderBy("ds", "row_id").collect()
    for a, b in zip(ordered, ordered[1:]):
        if a["ds"] == b["ds"]:
            assert a["log_id"] <= b["log_id"]


def test_latest_image_stream_restart(spark, workdir, growing_log):
    columns = ["log_id", *ACCOUNTS.business_columns, "inserted_at"]
    out = _run_twice(growing_log, lambda f: loads.latest_image_stream(spark, f, f"{workdir}/img", f"{workdir}/ck"))
    want = logstats.latest_images(growing_log[0], columns)
    assert out.select(*columns).exceptAll(want).count() == 0
    assert want.exceptAll(out.select(*columns)).count() == 0


def test_change_count_stream_restart(spark, workdir, growing_log):
    out = _run_twice(growing_log, lambda f: loads.change_count_stream(spark, f, f"{workdir}/cnt", f"{workdir}/ck"))
    log = growing_log[0].filter(F.col("inserted_at").isNotNull())
    want = log.groupBy(F.window("inserted_at", "1 hour").start.alias("window_start"), "rowkind").count()
    got = out.select("window_start", "rowkind", F.col("changes").alias("count"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dimension_stream_matches_one_batch(spark, sf001, workdir, growing_log):
    dim_path = f"{workdir}/dim0"
    read_table(spark, sf001, "accounts_dim").write.parquet(dim_path)
    out = _run_twice(growing_log, lambda f: loads.dimension_stream(spark, f, dim_path, f"{workdir}/snap", f"{workdir}/ck"))
    log = growing_log[0].filter(F.col("inserted_at").isNotNull())
    from histdim.operators.ordered import dense_position

    indexed = dense_position(log, ["log_id"], "_idx")
    single = scd2_apply(read_table(spark, sf001, "accounts_dim"), indexed, ACCOUNTS, 1_800_000_000_000_000, order=["_idx"])
    cols = [*ACCOUNTS.business_columns, "row_indicator"]
    assert out.select(*cols).exceptAll(single.select(*cols)).count() == 0
    assert single.select(*cols).exceptAll(out.select(*cols)).count() == 0


def test_latest_images_take_files_dated_long_before_the_last_run(spark, workdir, tmp_path, growing_log):
    log, _, first, second = growing_log
    _add(first, tmp_path, "part=1")
    loads.latest_image_stream(spark, str(tmp_path), f"{workdir}/img", f"{workdir}/ck")
    _add(second, tmp_path, "part=2")
    added = list(tmp_path.glob("part=2/*.parquet"))
    assert added
    for file in added:
        month_ago = file.stat().st_mtime - 30 * 86400
        os.utime(file, (month_ago, month_ago))
    out = loads.latest_image_stream(spark, str(tmp_path), f"{workdir}/img", f"{workdir}/ck")
    want = logstats.latest_images(log, out.columns)
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
