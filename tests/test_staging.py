"""Staging window, numbering and partition overwrite on a small hand-made log."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from histdim.operators.changes import index_range_filter
from histdim.plans import jobs
from histdim.schema import LOG_SCHEMA, STAGE_SCHEMA
from histdim.sources.tables import read_partitioned

UTC = timezone.utc
START, END = 1717340400, 1717340460


def _log(spark, rows):
    # Keys and nicknames are made up for the test; the nickname carries a quote, a backslash and Hangul.
    full = []
    for log_id, ts in rows:
        full.append((log_id, f"k{log_id}", None, "O'Neil \\ 한글", None, None, None, None, log_id, None, None, None, None, "UPDATE", ts))
    return spark.createDataFrame(full, LOG_SCHEMA)


ROWS = [
    (1, datetime(2024, 6, 2, 14, 59, 59, 999999, tzinfo=UTC)),
    (2, datetime(2024, 6, 2, 15, 0, 0, tzinfo=UTC)),
    (3, datetime(2024, 6, 2, 15, 0, 30, tzinfo=UTC)),
    (4, datetime(2024, 6, 2, 15, 0, 30, tzinfo=UTC)),
    (5, datetime(2024, 6, 2, 15, 1, 0, 999999, tzinfo=UTC)),
    (6, datetime(2024, 6, 2, 15, 1, 1, tzinfo=UTC)),
    (7, None),
]


def _stage_with_other_partition(spark, path):
    other = jobs.stage_window(_log(spark, [(100, datetime(2024, 6, 1, 15, 0, tzinfo=UTC))]),
                              partition="20240602", start=START - 86400, end=START - 1)
    other.write.partitionBy("ds").parquet(path)


def test_window_numbering_and_reruns(spark, workdir):
    path = f"{workdir}/stage"
    _stage_with_other_partition(spark, path)
    log = _log(spark, ROWS)
    for _ in range(2):
        jobs.historic_load(log, path, partition="20240603", start=START, end=END)
    stage = read_partitioned(spark, path, STAGE_SCHEMA)
    got = sorted((r["log_id"], r["row_id"]) for r in stage.filter("ds = '20240603'").collect())
    assert got == [(2, 0), (3, 1), (4, 2), (5, 3)]
    assert stage.filter("ds = '20240602'").count() == 1
    assert dict(stage.dtypes)["ds"] == "string"
    assert stage.filter("ds = '20240603'").first()["nickname"] == "O'Neil \\ 한글"

    jobs.historic_load(log, path, partition="20240603", start=1704067200, end=1704067200)
    again = read_partitioned(spark, path, STAGE_SCHEMA)
    assert again.filter("ds = '20240603'").count() == 4

    picked = index_range_filter(again.filter("ds = '20240603'"), "row_id", 1, 3)
    assert sorted(r["log_id"] for r in picked.collect()) == [3, 4]


def test_copies_get_adjacent_ids(spark):
    ts = datetime(2024, 6, 2, 15, 0, 0, tzinfo=UTC)
    rows = [(9, ts)] * 5 + [(8, ts), (10, ts)]
    staged = jobs.stage_window(_log(spark, rows), partition="x", start=START, end=END)
    got = sorted((r["row_id"], r["log_id"]) for r in staged.collect())
    assert [r for r, _ in got] == list(range(7))
    assert [k for _, k in got] == [8, 9, 9, 9, 9, 9, 10]


def test_window_bounds_are_required(spark):
    with pytest.raises(ValueError):
        jobs.stage_window(_log(spark, ROWS), partition="x", start=None, end=END)


def test_stage_days_equals_daily_loads(spark, workdir):
    rows = [(i, datetime(2024, 6, 1 + i % 3, (i * 7) % 24, i % 60, tzinfo=UTC)) for i in range(60)] + [(99, None)]
    log = _log(spark, rows)
    daily = f"{workdir}/daily"
    together = f"{workdir}/together"
    labels = ["20240601", "20240602", "20240603", "20240604"]
    from histdim.functions.timefn import local_midnight_epoch

    bounds = spark.createDataFrame([(l,) for l in labels], "ds string").select(
        "ds", local_midnight_epoch(F.to_date("ds", "yyyyMMdd"), "Asia/Seoul").alias("s")
    ).collect()
    for b in bounds:
        jobs.historic_load(log, daily, partition=b["ds"], start=b["s"], end=b["s"] + 86399)
    jobs.stage_days(log, spark.createDataFrame([(l,) for l in labels], "ds string"), together)
    a = read_partitioned(spark, daily, STAGE_SCHEMA).select("ds", "row_id", "log_id").collect()
    b = read_partitioned(spark, together, STAGE_SCHEMA).select("ds", "row_id", "log_id").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == 60


def test_restage_repairs_late_partitions(spark, sf001, workdir):
    from histdim.operators.logstats import late_arrival_report
    from histdim.sources.tables import read_table

    path = f"{workdir}/stage"
    read_table(spark, sf001, "accounts_stage").write.partitionBy("ds").parquet(path)
    log = read_table(spark, sf001, "accounts_log")
    report = late_arrival_report(log, read_partitioned(spark, path, STAGE_SCHEMA)).collect()
    assert report, "the stale partition should lack late changes"
    jobs.stage_days(log, spark.createDataFrame([(r["ds"],) for r in report], "ds string"), path)
    after = late_arrival_report(log, read_partitioned(spark, path, STAGE_SCHEMA)).collect()
    assert after == []
    restaged = read_partitioned(spark, path, STAGE_SCHEMA).filter(F.col("ds").isin([r["ds"] for r in report]))
    per_day = {}
    for r in restaged.collect():
        per_day.setdefault(r["ds"], []).append(r["row_id"])
    for ids in per_day.values():
        assert sorted(ids) == list(range(len(ids)))


def test_rows_per_run_at_day_boundaries(spark):
    # Made-up rows at and just before Seoul midnight (15:00 UTC), plus a NULL time.
    rows = [
        (1, datetime(2024, 6, 1, 14, 59, 59, 999999, tzinfo=UTC)),
        (2, datetime(2024, 6, 1, 15, 0, 0, tzinfo=UTC)),
        (3, datetime(2024, 6, 2, 14, 59, 59, tzinfo=UTC)),
        (4, datetime(2024, 6, 2, 15, 0, 0, tzinfo=UTC)),
        (5, None),
    ]
    runs = [{"ds": "20240601"}, {"ds": "20240602"}, {"ds": "20240603"}, {"ds": "20240604"}]
    assert jobs.rows_per_run(_log(spark, rows), runs) == {"20240601": 1, "20240602": 2, "20240603": 1, "20240604": 0}
