"""The order fact table over several loads, and the export's pseudonyms."""

import pytest
from pyspark.sql import functions as F
from histdim.plans import export, order_facts
from histdim.schema import ACCOUNTS
from histdim.sources.tables import read_table


def same(a, b):
    return sorted(map(repr, a.select(*b.columns).collect())) == sorted(map(repr, b.collect()))


def test_orders_loaded_in_parts_and_again(spark, odd, workdir):
    orders, dim = read_table(spark, odd, "delivery_orders"), read_table(spark, odd, "accounts_dim")
    whole = order_facts.load_order_facts(orders, dim, f"{workdir}/dim", f"{workdir}/inferred", f"{workdir}/facts")
    once, enlarged = whole.collect(), spark.read.schema(ACCOUNTS.schema).parquet(f"{workdir}/dim")
    assert enlarged.count() > dim.count() and any(r["inferred"] for r in once)
    # A part of the same orders again, on the dimension that holds the placeholders by now.
    again = order_facts.load_order_facts(orders.where("order_id % 3 = 0"), enlarged, f"{workdir}/dim2", f"{workdir}/inferred", f"{workdir}/facts")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once))
    assert same(spark.read.schema(ACCOUNTS.schema).parquet(f"{workdir}/dim2"), enlarged)


def test_pseudonyms_keep_every_join_and_nothing_else_changes(spark, odd, workdir):
    dim, orders = read_table(spark, odd, "accounts_dim"), read_table(spark, odd, "delivery_orders")
    key = b"made up for this test"
    export.pseudonymised_export(dim, orders, workdir, key)
    accounts, placed = (spark.read.parquet(f"{workdir}/{t}") for t in ("accounts_dim", "delivery_orders"))
    assert not set(accounts.columns) & {"email", "nickname", "phone_number", "virtual_number"}

    ids = dim.select("id").union(dim.select("family_account_id")).union(orders.select("account_id")).distinct()
    known = ids.where("id is not null").withColumn("hidden", export.pseudonyms(key)("id")).collect()
    names = {r["hidden"]: r["id"] for r in known}
    assert len(names) == len(known) and not set(names) & set(names.values()) and all(names)
    back = F.udf(names.get, "string")
    assert same(accounts.withColumns({c: back(c) for c in ("id", "family_account_id")}), dim.select(*accounts.columns))
    assert same(placed.withColumn("account_id", back("account_id")), orders)

    other = {r[0] for r in ids.select(export.pseudonyms(b"another made-up key")("id")).collect()} - {None}
    assert not other & set(names)
    assert key.hex() not in accounts._jdf.queryExecution().toString().lower()
    with pytest.raises(ValueError, match="guessed"):
        export.pseudonyms(b"short")
