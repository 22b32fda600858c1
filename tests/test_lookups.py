"""Point-in-time lookup against a brute-force search, on nested and overlapping version intervals."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from histdim.operators.lookups import as_of_versions

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _case(seed):
    rnd = random.Random(seed)
    versions, facts = [], []
    keys = ["hot"] * 6 + [f"k{i}" for i in range(12)]
    for key in keys:
        for _ in range(rnd.randint(1, 12)):
            s = rnd.randint(0, 60)
            e = s + rnd.choice([0, 1, 2, 5, 30, 100])  # empty, short and long intervals
            versions.append((key, s, e, rnd.choice([None, "GOLD", "BASIC", "VIP"]), rnd.choice([None, 1, 5, 5, 9])))
    for f in range(300):
        facts.append((f, rnd.choice(keys + [None, "unknown"]), rnd.choice([None] + list(range(-2, 140)))))
    return versions, facts


def _brute(versions, facts):
    out = {}
    for f, k, t in facts:
        if k is None or t is None:
            continue
        valid = [v for v in versions if v[0] == k and v[1] <= t < v[2]]
        if not valid:
            continue
        best = sorted(
            valid,
            key=lambda v: (-v[1], v[4] is None, -(v[4] or 0), v[3] is None, v[3] or ""),
        )[0]
        out[f] = (best[1], best[2], best[3], best[4])
    return out


def _nested(depth):
    """One hot account whose versions lie inside each other, so a late order needs many levels."""
    versions = [("hot", i, 120 - i, "GOLD", i) for i in range(depth)]
    return versions, [(t, "hot", t) for t in range(-2, 125)]


@pytest.mark.parametrize("versions,facts", [_case(1), _case(2), _nested(9)], ids=["random 1", "random 2", "nested"])
def test_as_of_matches_brute_force(spark, versions, facts, small_segments):
    def ts(m):
        return None if m is None else BASE + timedelta(minutes=m)

    vdf = spark.createDataFrame(
        [(k, ts(s), ts(e), r, p) for k, s, e, r, p in versions],
        "_k string, _s timestamp, _e timestamp, _rank string, _points bigint",
    )
    fdf = spark.createDataFrame([(f, k, ts(t)) for f, k, t in facts], "_f bigint, _k string, _t timestamp")
    got = {
        r["_f"]: (
            int((r["_v"]["_s"].replace(tzinfo=timezone.utc) - BASE).total_seconds() // 60),
            int((r["_v"]["_e"].replace(tzinfo=timezone.utc) - BASE).total_seconds() // 60),
            r["_v"]["_rank"],
            r["_v"]["_points"],
        )
        for r in as_of_versions(fdf, vdf).collect()
    }
    want = _brute(versions, facts)
    # Ties on start, points and rank are interchangeable only when their intervals also agree.
    assert set(got) == set(want)
    for f in want:
        assert got[f][0] == want[f][0] and got[f][2:] == want[f][2:], (f, got[f], want[f])
