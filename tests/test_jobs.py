"""Job guards, strict conversion of the legacy feed, quality checks and snapshot handling."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from histdim.operators.quality import quality_split
from histdim.plans import jobs
from histdim.schema import ACCOUNTS, TEXT_LOG_SCHEMA
from histdim.sources.tables import SchemaMismatch, read_table, table_scan
from histdim.schema import LOG_SCHEMA

UTC = timezone.utc
T = 1_717_200_000_000_000


def _text_rows(spark, rows):
    """Legacy-feed rows; the contact values are made up for the test."""
    data = []
    for log_id, kind, key, points, created in rows:
        data.append((log_id, key, "A@X.COM", "O'Neil \\ 한글", None, None, None, 7, points, "GOLD", "USER",
                     created, "2024-06-03T01:02:03", kind, datetime(2024, 6, 2, 16, tzinfo=UTC), ("ios", "1.0"), ["a"]))
    return spark.createDataFrame(data, TEXT_LOG_SCHEMA)


def test_unknown_dimension_is_rejected_before_writing(spark, sf001, workdir):
    stage = read_table(spark, sf001, "accounts_stage")
    dst = f"{workdir}/dim"
    with pytest.raises(ValueError, match="unknown dimension"):
        jobs.dimension_incremental(stage, None, dst, "orders", batch_ts=T, partition="20240531")
    assert not os.path.exists(dst)


def test_missing_business_column_is_rejected_before_writing(spark, sf001, workdir):
    stage = read_table(spark, sf001, "accounts_stage").drop("email")
    dst = f"{workdir}/dim"
    with pytest.raises(ValueError, match="email"):
        jobs.dimension_incremental(stage, None, dst, "accounts", batch_ts=T, partition="20240531")
    assert not os.path.exists(dst)


def test_table_scan_rejects_other_types(spark, sf001):
    with pytest.raises(SchemaMismatch):
        table_scan(spark, f"{sf001}/accounts_log_text.parquet", LOG_SCHEMA)


def test_conversion_rules(spark):
    rows = [
        (1, "INSERT", 7, " 12 ", "2024-06-03 01:02:03.456789"),
        (2, "UPDATE", None, "+5", None),
        (3, "DELETE", 9, "12.5", "junk"),
    ]
    out = {r["log_id"]: r for r in jobs.conform_text_changes(_text_rows(spark, rows), ACCOUNTS).collect()}
    assert set(out) == {1, 2}
    assert out[1]["id"] == "7" and out[1]["points"] == 12 and out[1]["family_account_id"] == "7"
    assert out[1]["nickname"] == "O'Neil \\ 한글" and out[1]["email"] == "A@X.COM"
    assert out[1]["created_on"].replace(tzinfo=UTC) == datetime(2024, 6, 3, 1, 2, 3, 456789, tzinfo=UTC)
    assert out[1]["last_updated_on"].replace(tzinfo=UTC) == datetime(2024, 6, 3, 1, 2, 3, tzinfo=UTC)
    assert out[2]["id"] is None and out[2]["points"] == 5


@pytest.mark.parametrize("bad", ["12.5", "12.0", "abc", "", "1,000"])
def test_bad_points_refuse_the_batch(spark, workdir, bad):
    rows = [(1, "INSERT", 7, "3", None), (2, "UPDATE", 7, bad, None)]
    dst = f"{workdir}/dim"
    with pytest.raises(ValueError, match="not an integer"):
        jobs.load_text_feed(_text_rows(spark, rows), jobs.empty_dimension(spark, ACCOUNTS), dst, batch_ts=T)
    assert not os.path.exists(dst)


def test_bad_points_on_ignored_rows_are_fine(spark, workdir):
    rows = [(1, "INSERT", 7, "3", None), (2, "DELETE", 7, "abc", None), (3, "update", 7, "1.5", None), (4, "UPDATE", 7, "4", None)]
    out = jobs.load_text_feed(_text_rows(spark, rows), jobs.empty_dimension(spark, ACCOUNTS), f"{workdir}/dim", batch_ts=T)
    got = sorted((r["points"], r["row_indicator"]) for r in out.collect())
    assert got == [(3, False), (4, True)]


def test_quality_reasons(spark):
    rows = [
        (1, "INSERT", None, "1", None),
        (2, "UPSERT", 5, "1", None),
        (3, "UPDATE", 5, "x1", None),
        (4, "UPDATE", 5, "1", "2024-02-30 00:00:00"),
        (5, "DELETE", 5, None, "2024-02-28T00:00:00.5"),
        (6, None, 5, "1", None),
    ]
    got = {r["log_id"]: (r["accepted"], r["reason"]) for r in quality_split(_text_rows(spark, rows)).collect()}
    assert got == {
        1: (False, "null_key"),
        2: (False, "bad_kind"),
        3: (False, "bad_points"),
        4: (False, "bad_timestamp"),
        5: (True, None),
        6: (False, "bad_kind"),
    }


def test_previous_snapshot_is_kept(spark, sf001, workdir):
    stage = read_table(spark, sf001, "accounts_stage")
    first = jobs.dimension_incremental(stage, None, f"{workdir}/a", "accounts", batch_ts=T, partition="20240530")
    n = first.count()
    jobs.dimension_incremental(stage, first, f"{workdir}/b", "accounts", batch_ts=T + 10**9, partition="20240531")
    assert spark.read.parquet(f"{workdir}/a").count() == n


def test_catalog_partition_overwrite_keeps_other_partitions(spark, sf001):
    from histdim.sources.sinks import overwrite_table_partitions

    stage = read_table(spark, sf001, "accounts_stage")
    table = "stage_overwrite_check"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    stage.filter("ds IN ('20240530', '20240531')").write.partitionBy("ds").saveAsTable(table)
    before_30 = spark.table(table).filter("ds = '20240530'").count()
    updates = stage.filter("ds = '20240531' AND rowkind = 'UPDATE'")
    overwrite_table_partitions(updates.select(*reversed(updates.columns)), table)
    after = spark.table(table)
    assert after.filter("ds = '20240530'").count() == before_30
    assert after.filter("ds = '20240531'").count() == updates.count()
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_table_scan_and_append_by_table_name(spark, sf001):
    from histdim.schema import DIM_SCHEMA
    from histdim.sources.sinks import append_to_table

    dim = read_table(spark, sf001, "accounts_dim")
    spark.sql("DROP TABLE IF EXISTS dim_append_check")
    dim.write.saveAsTable("dim_append_check")
    scanned = table_scan(spark, "dim_append_check", DIM_SCHEMA)
    assert scanned.count() == dim.count()
    append_to_table(dim.limit(5).select(*reversed(dim.columns)), "dim_append_check")
    assert spark.table("dim_append_check").count() == dim.count() + 5
    assert spark.table("dim_append_check").subtract(dim).count() == 0


def test_failed_atomic_load_keeps_previous_rows(spark, sf001, workdir):
    from histdim.sources.sinks import publish_table

    dim = read_table(spark, sf001, "accounts_dim")
    dim.write.parquet(f"{workdir}/v0")
    table = "atomic_load_check"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    publish_table(spark, table, f"{workdir}/v0")
    stage = read_table(spark, sf001, "accounts_stage")
    broken = stage.withColumn("points", F.when(F.col("rowkind") == "UPDATE", F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("points")))
    with pytest.raises(Exception):
        jobs.atomic_dimension_load(spark, table, broken, f"{workdir}/v1", partition="20240531", batch_ts=T)
    assert spark.table(table).count() == dim.count()
    good = jobs.atomic_dimension_load(spark, table, stage, f"{workdir}/v2", partition="20240531", batch_ts=T)
    assert good.count() > dim.count()
    assert spark.read.parquet(f"{workdir}/v0").count() == dim.count()


def test_bad_time_text_refuses_the_batch_only_on_applied_rows(spark, workdir):
    empty = jobs.empty_dimension(spark, ACCOUNTS)
    bad = _text_rows(spark, [(1, "INSERT", 7, "3", None), (2, "UPDATE", 7, "4", "not a time")])
    with pytest.raises(ValueError, match="not a timestamp"):
        jobs.load_text_feed(bad, empty, f"{workdir}/dim", batch_ts=T)
    assert not os.path.exists(f"{workdir}/dim")
    ignored = _text_rows(spark, [(1, "INSERT", 7, "3", None), (2, "DELETE", 7, "4", "not a time")])
    assert jobs.load_text_feed(ignored, empty, f"{workdir}/dim", batch_ts=T).count() == 1


def test_historic_load_replaces_one_partition_of_a_named_table(spark):
    log = spark.createDataFrame([(i, 100 + i) for i in range(10)], "log_id bigint, inserted_at bigint")
    spark.sql("create table staged_by_name (log_id bigint, inserted_at bigint, row_id bigint, ds string) using parquet partitioned by (ds)")
    try:
        for label, start, end in [("a", 100, 104), ("b", 105, 109), ("b", 107, 108), ("b", 107, 108), ("a", 500, 600)]:
            jobs.historic_load_table(log, "staged_by_name", partition=label, start=start, end=end)
        rows = spark.table("staged_by_name").orderBy("ds", "row_id").collect()
        assert [(r["ds"], r["log_id"], r["row_id"]) for r in rows] == [("a", i, i) for i in range(5)] + [("b", 7, 0), ("b", 8, 1)]
    finally:
        spark.sql("drop table staged_by_name")
