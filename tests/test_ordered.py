"""Skew-proof ordered helpers against plain Python on data with a hot key, NULLs and copies."""

import random

from pyspark.sql import functions as F

from histdim.operators.ordered import dense_position, neighbour_bounds, previous_row


def _rows(seed=5, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        t = rnd.choice([None, 1, 2, 2, 3]) if rnd.random() < 0.1 else rnd.randint(0, 50)
        out.append((key, t, rnd.randint(0, 9), i))
    out += [("hot", 7, 7, 10_000)] * 40  # a pile of identical copies
    return out


def test_dense_position_is_a_permutation_in_order(spark, small_segments):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t int, v int, i int")
    key = lambda r, *columns: [(r[c] is not None, r[c] or 0) for c in columns]
    for order in (["t", "i"], ["t"], ["i"], ["v", "t"]):
        got = dense_position(df, order, "pos").collect()
        assert sorted(r["pos"] for r in got) == list(range(len(rows)))
        keys = [key(r, *order) for r in sorted(got, key=lambda r: r["pos"])]
        assert keys == sorted(keys)
    # Numbered by itself for each key, the NULL key included.
    got = dense_position(df, ["t", "i"], "pos", within=["k"]).collect()
    for name in {r["k"] for r in got}:
        own = sorted((r for r in got if r["k"] == name), key=lambda r: r["pos"])
        assert [r["pos"] for r in own] == list(range(len(own)))
        assert [key(r, "t", "i") for r in own] == sorted(key(r, "t", "i") for r in own)


def test_numbering_writes_nothing(spark, small_segments, monkeypatch):
    df = spark.range(500).selectExpr("id % 7 t", "id i")
    monkeypatch.setattr(type(df), "checkpoint", None)
    monkeypatch.setattr(type(df), "cache", None)
    assert dense_position(df, ["t", "i"], "pos").where("pos = 499 and i = 496 or pos = 0 and i = 0").count() == 2


def test_previous_row_and_bounds_match_python(spark, small_segments):
    rows = [r for r in _rows() if r[0] is not None and r[1] is not None]
    df = spark.createDataFrame(rows, "k string, t int, v int, i int")
    prev = previous_row(df, ["k"], [F.col("t").asc(), F.col("i").asc()], ["v", "i"]).collect()
    bounds = neighbour_bounds(df, ["k"], [F.col("t").asc(), F.col("i").asc()], "v", "t").collect()
    ordered = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[3])):
        ordered.setdefault(r[0], []).append(r)
    want_prev, want_bounds = {}, {}
    for key, rs in ordered.items():
        for j, r in enumerate(rs):
            want_prev[r[3]] = rs[j - 1][3] if j else None
            want_bounds[r[3]] = (
                max((x[2] for x in rs[:j]), default=None),
                min((x[1] for x in rs[j + 1 :]), default=None),
            )
    copies = {r["i"] for r in prev if r["i"] == 10_000}
    for r in prev:
        if r["i"] in copies:
            continue
        assert r["prev_i"] == want_prev[r["i"]], r
    for r in bounds:
        if r["i"] in copies:
            continue
        assert (r["before_max"], r["after_min"]) == want_bounds[r["i"]], r
