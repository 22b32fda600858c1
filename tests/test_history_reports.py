"""Month-start counts against a brute-force count over a long range and edge-aligned intervals."""

import random
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from histdim.operators.history import monthly_active_versions
from histdim.schema import ACCOUNTS

UTC = timezone.utc


def _month_starts(first, last):
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        yield datetime(y, m, 1, tzinfo=UTC)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)


def test_monthly_counts_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        key = rnd.choice(["hot"] * 5 + [f"k{j}" for j in range(30)] + [None])
        y1, m1 = rnd.randint(1985, 2034), rnd.randint(1, 12)
        start = datetime(y1, m1, 1, tzinfo=UTC) if rnd.random() < 0.3 else datetime(y1, m1, rnd.randint(1, 28), 5, tzinfo=UTC)
        end = start.replace(year=min(start.year + rnd.randint(0, 8), 9999)) if rnd.random() < 0.8 else datetime(9999, 12, 31, tzinfo=UTC)
        if rnd.random() < 0.05:
            end = start
        rows.append((key, start, end))
    data = [(k, *([None] * 11), s, e, True) for k, s, e in rows]
    dim = spark.createDataFrame(data, ACCOUNTS.schema)
    first, last = date(1990, 1, 1), date(2030, 6, 1)
    got = {r["month_start"].replace(tzinfo=UTC): (r["versions"], r["accounts"])
           for r in monthly_active_versions(spark, dim, first, last).collect()}
    for m in _month_starts(first, last):
        valid = [(k, s, e) for k, s, e in rows if s <= m < e]
        assert got[m] == (len(valid), len({k for k, _, _ in valid if k is not None})), m
    assert len(got) == len(list(_month_starts(first, last)))


def test_redundant_versions_brute_force(spark):
    from histdim.operators.history import redundant_versions

    # Small made-up histories: identical touching images, a gap, a changed value and NULLs.
    t = [datetime(2024, 1, d, tzinfo=UTC) for d in range(1, 12)]
    open_end = datetime(9999, 12, 31, tzinfo=UTC)
    rows = [
        ("a", 1, None, t[0], t[1]), ("a", 1, None, t[1], t[2]), ("a", 1, None, t[2], open_end),
        ("b", 1, "x", t[0], t[1]), ("b", 1, "x", t[2], t[3]), ("b", 2, "x", t[3], open_end),
        ("c", None, None, t[0], t[1]), ("c", None, None, t[1], open_end),
        (None, 1, None, t[0], t[1]), (None, 1, None, t[1], open_end),
    ]
    data = [(k, None, nick, *([None] * 4), p, *([None] * 4), s, e, e == open_end) for k, p, nick, s, e in rows]
    dim = spark.createDataFrame(data, ACCOUNTS.schema)
    got = {r["id"]: r["redundant"] for r in redundant_versions(dim).collect()}
    assert got == {"a": 2, "c": 1}


def test_repaired_versions_follow_one_another_and_stay_repaired(spark):
    from datetime import datetime

    from histdim.operators.history import repair_versions
    from histdim.schema import ACCOUNTS

    def version(key, rank, start, end, current):
        business = {"id": key, "rank": rank}
        days = [datetime(2024, 1, start), datetime(2024, 1, end)]
        return tuple(business.get(c) for c in ACCOUNTS.business_columns) + (*days, current)

    rows = [
        version("a", "x", 1, 9, True), version("a", "x", 1, 4, False), version("a", "y", 5, 7, False),
        version("a", "z", 5, 6, True), version("A", "x", 2, 3, False), version(None, "x", 1, 2, True), version(None, "x", 1, 2, True),
    ]
    once = repair_versions(spark.createDataFrame(rows, ACCOUNTS.schema))
    found = sorted((r["id"] or "", r["rank"], r["row_effective"].day, r["row_indicator"]) for r in once.collect())
    assert found == [("", "x", 1, True), ("", "x", 1, True), ("A", "x", 2, True), ("a", "x", 1, False), ("a", "y", 5, True), ("a", "z", 5, True)]
    assert once.filter("id = 'a' and rank = 'x'").selectExpr("day(row_expiration) as d").first()["d"] == 5
    again = repair_versions(once)
    assert again.exceptAll(once).isEmpty() and once.exceptAll(again).isEmpty()
