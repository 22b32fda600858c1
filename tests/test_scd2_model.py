"""Set-based replay against a sequential model that applies one change at a time."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from histdim.operators.scd2 import empty_dimension, scd2_apply
from histdim.schema import ACCOUNTS

OPEN = 253402214400 * 1_000_000
T0 = 1_717_000_000_000_000


def model(dim, batches):
    """dim: [id, points, eff, exp, cur]; batches: [(T, [(index, kind, id, points)])], applied in order."""
    rows = [list(r) for r in dim]
    for t, changes in batches:
        seen = defaultdict(int)
        for _, kind, key, pts in sorted(changes, key=lambda c: c[0]):
            if kind not in ("INSERT", "UPDATE"):
                continue
            eff = t + (seen[key] if key is not None else 0)
            if key is not None:
                seen[key] += 1
            if kind == "UPDATE" and key is not None:
                for r in rows:
                    if r[0] == key and r[4]:
                        r[3], r[4] = eff, False
            rows.append([key, pts, eff, OPEN, True])
    return sorted((tuple(r) for r in rows), key=_sort_key)


def _sort_key(r):
    return tuple((v is None, v) if not isinstance(v, type(None)) else (True, 0) for v in r)


def _random_changes(rnd, n, start_index=0, big_gaps=False):
    keys = ["hot"] * 8 + ["a", "b", "c", "d", " a", "null", None]
    kinds = ["INSERT", "UPDATE", "UPDATE", "DELETE", "update", None, " UPDATE"]
    out, idx = [], start_index
    for _ in range(n):
        idx += rnd.choice([1, 1, 2, 1 << 21]) if big_gaps else 1
        out.append((idx, rnd.choice(kinds), rnd.choice(keys), rnd.randint(-5, 50)))
    return out


def _dim_rows(rnd):
    rows = []
    for key in ["hot", "a", "b", "null", None, "zz"]:
        for j in range(rnd.randint(0, 3)):
            rows.append([key, j, T0 - 10_000 + j, OPEN if rnd.random() < 0.6 else T0 - 5_000 + j, None])
    for r in rows:
        r[4] = r[3] == OPEN
    return rows


def _dim_df(spark, rows):
    data = [(k, None, None, None, None, None, None, p, None, None, None, None, e, x, c) for k, p, e, x, c in rows]
    df = spark.createDataFrame(data, "id string, email string, nickname string, phone_number string, virtual_number string, payment string, family_account_id string, points bigint, rank string, role string, created_on timestamp, last_updated_on timestamp, e bigint, x bigint, row_indicator boolean")
    return df.select(*ACCOUNTS.business_columns, F.timestamp_micros("e").alias("row_effective"),
                     F.timestamp_micros("x").alias("row_expiration"), "row_indicator")


def _changes_df(spark, batches):
    data = []
    for day, (t, changes) in enumerate(batches):
        for idx, kind, key, pts in changes:
            data.append((f"2024060{day}", idx, kind, key, pts, t))
    df = spark.createDataFrame(data, "ds string, row_id bigint, rowkind string, id string, points bigint, t bigint")
    for c in ACCOUNTS.business_columns:
        if c not in ("id", "points"):
            df = df.withColumn(c, F.lit(None).cast(ACCOUNTS.business[c].dataType))
    return df.withColumn("batch_ts", F.timestamp_micros("t"))


def _out(df):
    rows = df.select("id", "points", F.unix_micros("row_effective"), F.unix_micros("row_expiration"), "row_indicator").collect()
    return sorted((tuple(r) for r in rows), key=_sort_key)


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_single_batch_matches_model(spark, seed):
    rnd = random.Random(seed)
    dim = _dim_rows(rnd)
    changes = _random_changes(rnd, 120, big_gaps=seed == 13)
    got = _out(scd2_apply(_dim_df(spark, dim), _changes_df(spark, [(T0, changes)]), ACCOUNTS, T0, order=["ds", "row_id"]))
    assert got == model(dim, [(T0, changes)])


def test_dated_batches_match_sequential_loads(spark):
    rnd = random.Random(21)
    dim = _dim_rows(rnd)
    batches = [(T0 + d * 86_400_000_000, _random_changes(rnd, 60)) for d in range(3)]
    got = _out(scd2_apply(_dim_df(spark, dim), _changes_df(spark, batches), ACCOUNTS, F.col("batch_ts"), order=["ds", "row_id"]))
    assert got == model(dim, batches)


def test_split_load_matches_two_batches(spark):
    rnd = random.Random(31)
    dim = _dim_rows(rnd)
    changes = _random_changes(rnd, 80)
    first = [c for c in changes if c[0] < 40]
    second = [c for c in changes if c[0] >= 40]
    t2 = T0 + 3_600_000_000
    after_first = scd2_apply(_dim_df(spark, dim), _changes_df(spark, [(T0, first)]), ACCOUNTS, T0, order=["ds", "row_id"])
    got = _out(scd2_apply(after_first, _changes_df(spark, [(t2, second)]), ACCOUNTS, t2, order=["ds", "row_id"]))
    assert got == model(dim, [(T0, first), (t2, second)])


def test_empty_start(spark):
    rnd = random.Random(41)
    changes = _random_changes(rnd, 50)
    got = _out(scd2_apply(empty_dimension(spark, ACCOUNTS), _changes_df(spark, [(T0, changes)]), ACCOUNTS, T0, order=["ds", "row_id"]))
    assert got == model([], [(T0, changes)])


def test_independent_of_input_partitioning_and_counts(spark):
    rnd = random.Random(51)
    dim = _dim_rows(rnd)
    changes = _random_changes(rnd, 150, big_gaps=True)
    batch = _changes_df(spark, [(T0, changes)])
    base = _out(scd2_apply(_dim_df(spark, dim), batch, ACCOUNTS, T0, order=["ds", "row_id"]))
    shuffled = _out(scd2_apply(_dim_df(spark, dim).repartition(3), batch.repartition(7), ACCOUNTS, T0, order=["ds", "row_id"]))
    assert base == shuffled
    applied = sum(1 for c in changes if c[1] in ("INSERT", "UPDATE"))
    assert len(base) == len(dim) + applied
    closed_before = sorted((tuple(r) for r in dim if not r[4]), key=_sort_key)
    assert all(r in base for r in closed_before)
