"""Linked accounts against a plain search over all shared values."""

import random

from pyspark.sql import functions as F

from histdim.operators.links import connected_groups, linked_accounts, value_links
from histdim.schema import ACCOUNTS
from histdim.sources.tables import read_table


def plain_groups(rows):
    """Groups by following every shared value from account to account."""
    holders, values, ids = {}, {}, set()
    for r in rows:
        if not r["row_indicator"] or r["id"] is None:
            continue
        ids.add(r["id"])
        for value in [("p", r["phone_number"]), ("e", r["email"] and r["email"].lower()), ("f", r["family_account_id"]), ("f", r["id"])]:
            if value[1]:
                holders.setdefault(value, set()).add(r["id"])
                values.setdefault(r["id"], set()).add(value)
    found, seen = {}, set()
    for start in sorted(ids, key=str.encode):
        if start in seen:
            continue
        group, open_ids = {start}, [start]
        while open_ids:
            for value in values.get(open_ids.pop(), ()):
                new = holders.pop(value, set()) - group
                group |= new
                open_ids += new
        seen |= group
        found |= {i: (start, len(group)) for i in group}
    return found


def check(dim):
    found = linked_accounts(dim)
    assert found.columns == ["id", "group_id", "members"]
    rows = found.collect()
    assert {r["id"]: (r["group_id"], r["members"]) for r in rows} == plain_groups(dim.collect())
    assert len(rows) == len({r["id"] for r in rows})
    return rows


def accounts(spark, rows):
    """Current versions (id, phone number, e-mail address, family account) with made-up values."""
    columns = {"id": 0, "phone_number": 1, "email": 2, "family_account_id": 3}
    built = spark.createDataFrame(rows, "id string, phone_number string, email string, family_account_id string")
    given = [F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ACCOUNTS.business.fields]
    return built.select(*given, F.current_timestamp().alias("row_effective"), F.current_timestamp().alias("row_expiration"), F.lit(True).alias("row_indicator"))


def test_given_tables(spark, sf001, odd):
    assert max(r["members"] for r in check(read_table(spark, sf001, "accounts_dim"))) > 1
    check(read_table(spark, odd, "accounts_dim"))


def test_random_links_and_odd_values(spark):
    draw = random.Random(8)
    value = lambda letter: draw.choice([None, "", " ", *(f"{letter}{i}" for i in range(150))])
    rows = [(draw.choice([None, "", "É", *map(str, range(300))]), value("p"), draw.choice([str.upper, str])(value("e") or ""), draw.choice([None, "", *map(str, range(400))]) if draw.random() < 0.3 else None) for _ in range(250)]
    check(accounts(spark, rows + rows[:20]))
    check(accounts(spark, [("a", None, None, None)]).limit(0))


def test_a_long_chain_needs_few_rounds(spark, monkeypatch):
    order = list(range(3000))
    random.Random(1).shuffle(order)
    chain = [(f"{a:05}", str(i), None, None) for i, a in enumerate(order)] + [(f"{a:05}", str(i + 1), None, None) for i, a in enumerate(order)]
    dim = accounts(spark, chain)
    rounds, plain = [], type(dim).checkpoint
    monkeypatch.setattr(type(dim), "checkpoint", lambda self, *a: rounds.append(1) or plain(self, *a))
    assert {(r["group_id"], r["members"]) for r in linked_accounts(dim).collect()} == {("00000", 3000)}
    assert len(rounds) < 20


def test_a_value_that_many_accounts_share_makes_no_pairs(spark):
    held = spark.range(5000).selectExpr("cast(id as string) id", "'same' value")
    links = value_links(held)
    assert links.count() == 4999 and connected_groups(links).select("root").distinct().count() == 1
