"""Exports for readers who must not learn who an account's owner is."""

from __future__ import annotations

import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histdim.plans.upkeep import PERSONAL
from histdim.sources.sinks import write_snapshot


def pseudonyms(key: bytes) -> Callable[[str], Column]:
    """A function that replaces the values of a text column by their HMAC-SHA-256 under ``key``; NULL stays NULL.

    It runs in Python workers, because a key inside an SQL expression would show in query plans and event logs.
    """
    if len(key) < 16:
        raise ValueError("the key needs at least 16 bytes, or it could be guessed")

    @F.pandas_udf("string")
    def pseudonym(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.digest(key, v.encode(), "sha256").hex(), na_action="ignore")

    return pseudonym


def pseudonymised_export(dim: DataFrame, orders: DataFrame, folder: str, key: bytes) -> None:
    """Write ``accounts_dim`` and ``delivery_orders`` to ``folder`` without contact data or real account ids.

    All other values and all repeated rows stay.  Equal ids get equal pseudonyms in both tables, so counts,
    groups and joins give the same results as before.  The same key gives the same pseudonyms in every export.
    """
    pseudonym = pseudonyms(key)
    accounts = dim.drop(*PERSONAL).withColumns({c: pseudonym(c) for c in ("id", "family_account_id")})
    write_snapshot(accounts, f"{folder}/accounts_dim")
    write_snapshot(orders.withColumn("account_id", pseudonym("account_id")), f"{folder}/delivery_orders")
