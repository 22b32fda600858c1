"""Catching up the load schedule on named tables: interruptions at every step leave the same table."""

import pytest
from pyspark.sql import functions as F

from histdim.expected_sql import SCHEDULED_CATALOG_RUN_SQL
from histdim.plans import catalog_runs, history_table
from histdim.schema import ACCOUNTS
from histdim.session import scratch_dir
from histdim.sources.tables import read_table
from tests.sqlcompare import assert_same, duck


class Stopped(Exception):
    pass


def rows(df):
    return sorted(map(repr, df.select(*ACCOUNTS.columns).collect()))


@pytest.fixture()
def tables(spark, odd):
    """Builds a database with fresh named tables on each call."""

    def build():
        work = scratch_dir(spark, "catalog-test")
        base = "test_" + work.rsplit("-", 1)[-1]
        spark.sql(f"CREATE DATABASE {base} LOCATION '{work}/tables'")
        read_table(spark, odd, "accounts_log").write.saveAsTable(f"{base}.log")
        read_table(spark, odd, "accounts_stage").write.partitionBy("ds").saveAsTable(f"{base}.stage")
        read_table(spark, odd, "accounts_dim").write.saveAsTable(f"{base}.dim")
        return catalog_runs.LoadTables(*(f"{base}.{t}" for t in ("log", "stage", "dim", "runs"))), f"{work}/states"

    return build


@pytest.fixture()
def batches(spark, odd):
    """Three runs, the first of them on a day without log rows."""
    return read_table(spark, odd, "load_batches").where("run_date between date'2024-05-31' and date'2024-06-02'")


def stop_after(monkeypatch, module, name, calls):
    """The named function works ``calls`` times, then the process dies when it is called again."""
    plain, left = getattr(module, name), [calls]

    def limited(*args, **kwargs):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        return plain(*args, **kwargs)

    monkeypatch.setattr(module, name, limited)


def test_a_stopped_catch_up_goes_on_with_the_first_unfinished_day(spark, odd, tables, batches, monkeypatch):
    names, folder = tables()
    before = rows(spark.table(names.dimension))
    loaded = catalog_runs.catch_up(spark, names, batches, folder)
    sql = duck(odd)
    sql.execute("CREATE TABLE three AS FROM load_batches WHERE run_date BETWEEN DATE '2024-05-31' AND DATE '2024-06-02'")
    sql.execute("CREATE OR REPLACE VIEW load_batches AS FROM three")
    assert_same(loaded, sql, SCHEDULED_CATALOG_RUN_SQL)
    whole = rows(loaded)
    ledger = spark.table(names.ledger).orderBy("ds").collect()
    assert [r["ds"] for r in ledger] == ["20240531", "20240601", "20240602"]
    assert all(r["published"] and r["rows"] == r["inserts"] + r["updates"] + r["deletes"] + r["ignored"] for r in ledger)
    assert len(whole) == len(before) + sum(r["inserts"] + r["updates"] for r in ledger)

    for module, name, calls in [
        (history_table, "load_batch", 1),  # within the second day: it is staged but not applied
        (catalog_runs, "overwrite_table_partitions", 1),  # applied but not in the ledger
        (catalog_runs, "publish_table", 0),  # all days applied
        (catalog_runs, "_mark_published", 0),  # the table is switched
    ]:
        names, folder = tables()
        with monkeypatch.context() as patch:
            stop_after(patch, module, name, calls)
            with pytest.raises(Stopped):
                catalog_runs.catch_up(spark, names, batches, folder)
        assert rows(spark.table(names.dimension)) == (whole if name == "_mark_published" else before)
        with monkeypatch.context() as patch:
            days = {"load_batch": 2, "overwrite_table_partitions": 2}.get(name, 0)
            stop_after(patch, history_table, "load_batch", days)
            assert rows(catalog_runs.catch_up(spark, names, batches, folder)) == whole
            assert rows(catalog_runs.catch_up(spark, names, batches, folder)) == whole
        assert spark.table(names.ledger).where("published").count() == 3


def test_new_days_build_on_the_table_as_it_is(spark, tables, batches, monkeypatch):
    names, folder = tables()
    first = batches.where("run_date <= date'2024-05-31'")
    catalog_runs.catch_up(spark, names, first, folder)
    with monkeypatch.context() as patch:
        stop_after(patch, history_table, "load_batch", 1)
        with pytest.raises(Stopped):
            catalog_runs.catch_up(spark, names, batches, folder)
    # Another job blanks a column while the catch-up is unfinished.
    blank = spark.table(names.dimension).withColumn("nickname", F.lit(None).cast("string"))
    blank.write.parquet(f"{folder}/blank")
    catalog_runs.publish_table(spark, names.dimension, f"{folder}/blank")
    loaded = catalog_runs.catch_up(spark, names, batches, folder)
    known = spark.read.parquet(f"{folder}/blank").select("row_effective").agg(F.max("row_effective")).first()[0]
    assert loaded.where(F.col("row_effective") <= known).where("nickname is not null").count() == 0
    assert loaded.where(F.col("row_effective") > known).where("nickname is not null").count() > 0
    assert spark.table(names.ledger).where("published").count() == 3


def test_the_staging_table_keeps_other_partitions(spark, odd, tables, batches):
    names, folder = tables()
    catalog_runs.catch_up(spark, names, batches, folder)
    given, now = read_table(spark, odd, "accounts_stage"), spark.table(names.stage)
    untouched = F.col("ds") < "20240601"
    assert now.where(untouched).select(*given.columns).exceptAll(given.where(untouched)).count() == 0
    assert now.where(untouched).count() == given.where(untouched).count()
