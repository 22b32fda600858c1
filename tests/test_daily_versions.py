"""Daily loads in a row store each account version once, and every day's state can be read."""

from datetime import date
from glob import glob

import pytest
from histdim.plans import catalog_runs
from histdim.schema import ACCOUNTS, TABLE_SCHEMAS
from histdim.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.select(*ACCOUNTS.columns).collect()))


@pytest.fixture()
def made_up(spark, workdir):
    """A folder of small tables made up for the test: 40 accounts and ten changes a day from 2024-05-25 to 2024-06-01."""
    change = {
        "log_id": "id", "id": "if(id % 10 = 9, NULL, string(id % 4))", "points": "id", "inserted_at": "timestamp_seconds(1716562800 + 8640 * id)",
        "rowkind": "if(id % 10 = 8, 'DELETE', if(id % 3 = 0, 'INSERT', 'UPDATE'))",
    }
    day = "date_add(date'2024-05-25', int(id div 10))"
    tables = {
        "accounts_log": (80, change),
        "accounts_stage": (75, change | {"ds": f"date_format({day}, 'yyyyMMdd')", "row_id": "id % 10"}),
        "accounts_dim": (40, {
            "id": "string(id)", "points": "id", "row_effective": "timestamp'2024-01-01'", "row_expiration": "timestamp'9999-12-31'", "row_indicator": "true",
        }),
        "load_batches": (8, {"run_date": "date_add(date'2024-05-25', int(id))", "time_zone": "'Asia/Seoul'", "batch_ts": "timestamp_seconds(1716660000 + 86400 * id)"}),
    }
    for name, (n, values) in tables.items():
        fields = TABLE_SCHEMAS[name].fields
        spark.range(n).selectExpr(*[f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields]).write.parquet(f"{workdir}/{name}.parquet")
    return workdir


def _stored(spark, path):
    return spark.read.option("recursiveFileLookup", "true").parquet(path).count()


def test_caught_up_runs_store_each_version_once(spark, made_up):
    base = "daily_" + made_up.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE {base} LOCATION '{made_up}/tables'")
    for name in ("log", "stage", "dim"):
        read_table(spark, made_up, f"accounts_{name}").write.partitionBy(*["ds"] * (name == "stage")).saveAsTable(f"{base}.{name}")
    tables = catalog_runs.LoadTables(*(f"{base}.{name}" for name in ("log", "stage", "dim", "runs")))
    two_days = read_table(spark, made_up, "load_batches").where("run_date <= date'2024-05-26'")
    state = catalog_runs.catch_up(spark, tables, two_days, f"{made_up}/states")
    assert sum(_stored(spark, path) for path in glob(f"{made_up.removeprefix('file:')}/states/*/history")) == state.count() == 40 + 18
