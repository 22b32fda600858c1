"""Upkeep jobs: what they write besides their result, repeated and interrupted runs, and odd intervals."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from histdim.plans import upkeep
from histdim.schema import ACCOUNTS, LOG_SCHEMA, TEXT_LOG_SCHEMA
from histdim.sources.tables import read_table
from histdim.streaming import loads


def same(a, b):
    return sorted(map(repr, a.select(*b.columns).collect())) == sorted(map(repr, b.collect()))


def test_erasure_covers_all_three_tables_and_resumes(spark, odd, workdir, monkeypatch):
    log, stage, dim = (read_table(spark, odd, f"accounts_{t}") for t in ("log", "stage", "dim"))
    deleted = {r["id"] for r in upkeep.deleted_accounts(log).collect()}
    plain, calls = upkeep.erase_personal_data, []

    def stops_at_the_second_table(rows, *args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("lost")
        return plain(rows, *args)

    monkeypatch.setattr(upkeep, "erase_personal_data", stops_at_the_second_table)
    with pytest.raises(RuntimeError, match="lost"):
        upkeep.erase_deleted_accounts(log, stage, dim, workdir)
    # The log has grown before the job is started again: the list of the first attempt still holds.
    upkeep.erase_deleted_accounts(log.limit(0), stage, dim, workdir)
    upkeep.erase_deleted_accounts(log, stage, dim, workdir)
    assert len(calls) == 4

    erased = {t: spark.read.schema(rows.schema).parquet(f"{workdir}/accounts_{t}") for t, rows in (("stage", stage), ("dim", dim))}
    for rows, given in ((erased["stage"], stage), (erased["dim"], dim)):
        gone = F.coalesce(F.col("id").isin(list(deleted)), F.lit(False))
        assert same(rows.where(~gone), given.where(~gone))
        assert same(rows.where(gone).drop(*upkeep.PERSONAL), given.where(gone).drop(*upkeep.PERSONAL))
        assert rows.where(gone & F.coalesce(*upkeep.PERSONAL).isNotNull()).isEmpty() and not rows.where(gone).isEmpty()
    assert same(upkeep.erase_personal_data(erased["dim"], upkeep.deleted_accounts(log)), erased["dim"])


def test_bad_rows_of_both_feeds_are_set_aside(spark, sf001, workdir):
    log, text, dim = read_table(spark, sf001, "accounts_log"), read_table(spark, sf001, "accounts_log_text"), read_table(spark, sf001, "accounts_dim")
    large = text.where("rowkind = 'UPDATE' and id is not null and inserted_at is not null").limit(1)
    large = large.withColumn("points", F.lit("9" * 30)).withColumn("log_id", F.lit(-1).cast("long"))
    merged = upkeep.merge_feeds(log, text.unionByName(large), dim, f"{workdir}/dim", f"{workdir}/held", batch_ts=1_800_000_000_000_000)
    held = spark.read.parquet(f"{workdir}/held")
    reasons = {(r["feed"], r["reason"]) for r in held.collect()}
    assert {f for f, _ in reasons} == {"accounts_log", "accounts_log_text"}
    assert {r for f, r in reasons if f == "accounts_log"} <= {"null_key", "bad_kind", "null_time"}
    row = held.where("log_id = -1").first()
    assert row["reason"] == "bad_points" and json.loads(row["row"])["points"] == "9" * 30
    distinct = log.select("log_id").distinct().count() + text.select("log_id").distinct().count() + 1
    deletes = 0
    for feed, name in ((log, "accounts_log"), (text, "accounts_log_text")):
        kept = feed.where("rowkind = 'DELETE'").select("log_id").distinct()
        deletes += kept.join(held.where(F.col("feed") == name), "log_id", "left_anti").count()
    assert merged.count() == dim.count() + distinct - held.count() - deletes


def test_feeds_are_checked_once(spark, workdir):
    """Each row of the log is read once, however many steps use it; the changes are made up for the test."""
    values = {f.name: "NULL" for f in LOG_SCHEMA.fields}
    values |= {"log_id": "id", "id": "string(id % 7)", "rowkind": "if(id % 3 = 0, 'other', 'UPDATE')", "inserted_at": "timestamp_seconds(1717200000 + id)"}
    log = spark.range(30).selectExpr(*[f"CAST({values[f.name]} AS {f.dataType.simpleString()}) AS {f.name}" for f in LOG_SCHEMA.fields])
    reads = spark.sparkContext.accumulator(0)

    def nickname(key):
        reads.add(1)
        return f"n{key}"

    log = log.withColumn("nickname", F.udf(nickname)("id"))
    text, dim = spark.createDataFrame([], TEXT_LOG_SCHEMA), spark.createDataFrame([], ACCOUNTS.schema)
    merged = upkeep.merge_feeds(log, text, dim, f"{workdir}/dim", f"{workdir}/held", batch_ts=1_800_000_000_000_000)
    assert merged.count() == 20 and spark.read.parquet(f"{workdir}/held").count() == 10
    assert reads.value == 30


def version(key, start, end, current=False, points=1):
    """A version between two days of 2024, its other columns NULL."""
    day = lambda n: datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=n)
    values = {f.name: None for f in ACCOUNTS.schema.fields}
    return tuple((values | {"id": key, "points": points, "row_effective": day(start), "row_expiration": day(end), "row_indicator": current}).values())


def test_compaction_merges_what_touches_and_nothing_else(spark):
    rows = [
        version("a", 0, 10), version("a", 10, 20), version("a", 15, 90, True), version("a", 16, 17),  # one stretch over months
        version("a", 100, 110), version("a", 111, 120),  # a gap
        version("b", 0, 10), version("b", 10, 20, points=2), version("b", 20, 30),  # another image between
        version("c", 0, 9), version("c", 0, 9),
        version(None, 0, 9), version(None, 0, 9), version("d", 5, 5), version("d", 5, 5), version("d", 6, 5),
    ]
    compact = upkeep.compact_history(spark.createDataFrame(rows, ACCOUNTS.schema))
    start = F.datediff("row_effective", F.lit("2024-01-01")).alias("s")
    found = sorted(map(tuple, compact.select(F.coalesce("id", F.lit("-")), start, F.datediff("row_expiration", F.lit("2024-01-01")), "row_indicator").collect()))
    assert found == [
        ("-", 0, 9, False), ("-", 0, 9, False), ("a", 0, 90, True), ("a", 100, 110, False), ("a", 111, 120, False),
        ("b", 0, 10, False), ("b", 10, 20, False), ("b", 20, 30, False), ("c", 0, 9, False),
        ("d", 5, 5, False), ("d", 5, 5, False), ("d", 6, 5, False),
    ]
    assert same(upkeep.compact_history(compact), compact)


def test_a_copy_that_arrives_after_a_restart_is_dropped(spark, odd, workdir):
    log = read_table(spark, odd, "accounts_log")
    for part, rows in enumerate((log.where("log_id % 3 > 0"), log.where("log_id % 3 < 2"), log)):
        rows.coalesce(1).write.parquet(f"{workdir}/log/part={part}")
        out = loads.dedup_stream(spark, f"{workdir}/log", f"{workdir}/out", f"{workdir}/state", max_files_per_trigger=1)
    assert out.count() == log.select("log_id").distinct().count()
    assert same(out, log.dropDuplicates(["log_id"]))
