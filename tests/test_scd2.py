"""Change replay rules on a small hand-made batch (keys, kinds and points only matter here)."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from histdim.operators.scd2 import scd2_apply, scd2_expire, scd2_insert, scd2_update
from histdim.schema import ACCOUNTS

UTC = timezone.utc
T_US = 1_717_200_000_000_000
T1 = datetime(2024, 1, 1, tzinfo=UTC)
T2 = datetime(2024, 2, 1, tzinfo=UTC)
OPEN = datetime(9999, 12, 31, tzinfo=UTC)


def _dim(spark, rows):
    full = []
    for key, points, eff, exp, cur in rows:
        full.append((key, None, None, None, None, None, None, points, None, None, None, None, eff, exp, cur))
    return spark.createDataFrame(full, ACCOUNTS.schema)


def _changes(spark, rows):
    full = [(rid, kind, key, None, None, None, None, None, None, pts, None, None, None, None) for rid, kind, key, pts in rows]
    schema = "row_id bigint, rowkind string, id string, email string, nickname string, phone_number string, " \
        "virtual_number string, payment string, family_account_id string, points bigint, rank string, role string, " \
        "created_on timestamp, last_updated_on timestamp"
    return spark.createDataFrame(full, schema)


BEFORE = [
    ("a1", 5, T1, T2, False),
    ("a1", 10, T2, OPEN, True),
    ("a2", 20, T2, OPEN, True),
    ("a3", 30, T2, OPEN, True),
    ("a4", 40, T2, OPEN, True),
]
CHANGES = [
    (0, "UPDATE", "a1", 11),
    (1, "UPDATE", "a1", 12),
    (2, "INSERT", "a2", 21),
    (3, "DELETE", "a3", 31),
    (4, "INSERT", "a5", 50),
    (5, "INSERT", "a5", 51),
    (6, "UPDATE", "a5", 52),
    (7, "UPDATE", "a6", 60),
    (8, "update", "a4", 41),
    (9, None, "a4", 42),
    (10, "UPDATE", None, 70),
    (11, "UPDATE", None, 71),
    (12, "UPDATE", "a4", 40),
]


def _rows(df):
    out = df.select(
        "id", "points", F.unix_micros("row_effective").alias("e"), F.unix_micros("row_expiration").alias("x"), "row_indicator"
    ).collect()
    return sorted((tuple(r) for r in out), key=lambda r: (r[0] or "", r[1], r[2]))


def us(d):
    return int(d.timestamp() * 1_000_000)


def test_apply_mixed_batch(spark):
    t1, t2, o, t = us(T1), us(T2), us(OPEN), T_US
    got = _rows(scd2_apply(_dim(spark, BEFORE), _changes(spark, CHANGES), ACCOUNTS, T_US))
    want = sorted(
        [
            ("a1", 5, t1, t2, False),
            ("a1", 10, t2, t, False),
            ("a1", 11, t, t + 1, False),
            ("a1", 12, t + 1, o, True),
            ("a2", 20, t2, o, True),
            ("a2", 21, t, o, True),
            ("a3", 30, t2, o, True),
            ("a4", 40, t2, t, False),
            ("a4", 40, t, o, True),
            ("a5", 50, t, t + 2, False),
            ("a5", 51, t + 1, t + 2, False),
            ("a5", 52, t + 2, o, True),
            ("a6", 60, t, o, True),
            (None, 70, t, o, True),
            (None, 71, t, o, True),
        ],
        key=lambda r: (r[0] or "", r[1], r[2]),
    )
    assert got == want


def test_insert_only_closes_nothing(spark):
    got = _rows(scd2_insert(_dim(spark, BEFORE), _changes(spark, CHANGES), ACCOUNTS, T_US))
    assert len(got) == 5 + 3
    assert [r for r in got if r[0] == "a5"] == [("a5", 50, T_US, us(OPEN), True), ("a5", 51, T_US + 1, us(OPEN), True)]
    assert ("a2", 20, us(T2), us(OPEN), True) in got


def test_update_only(spark):
    got = _rows(scd2_update(_dim(spark, BEFORE), _changes(spark, CHANGES), ACCOUNTS, T_US))
    assert len(got) == 5 + 7
    assert ("a1", 10, us(T2), T_US, False) in got
    assert ("a5", 52, T_US, us(OPEN), True) in got
    assert ("a4", 40, T_US + 0, us(OPEN), True) in got


def test_expire_closes_current_rows_only(spark):
    dim = BEFORE + [("null", 1, T1, OPEN, True), (None, 2, T1, OPEN, True)]
    got = _rows(scd2_expire(_dim(spark, dim), _changes(spark, CHANGES), ACCOUNTS, T_US))
    assert len(got) == 7
    assert ("a1", 5, us(T1), us(T2), False) in got
    assert ("a1", 10, us(T2), T_US, False) in got
    assert ("a4", 40, us(T2), T_US, False) in got
    assert ("a2", 20, us(T2), us(OPEN), True) in got
    assert ("null", 1, us(T1), us(OPEN), True) in got
    assert (None, 2, us(T1), us(OPEN), True) in got
