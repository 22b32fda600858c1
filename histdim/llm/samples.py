"""Bounded training samples for classifiers."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _highest_hash(most: int, total: int) -> int:
    """A bound below which a few more than ``most`` of ``total`` hashes lie, as they are spread evenly over 64 bits."""
    enough = most + 10 * isqrt(most) + 50
    return min(enough * 2**64 // max(1, total), 2**64 - 1) - 2**63


def bounded_sample(rows: DataFrame, key: str, most: int) -> list:
    """The ``most`` rows with the lowest hashes of ``key``, on the driver; all rows if there are fewer."""
    total, order = rows.count(), F.xxhash64(F.lit("sample"), key)
    return rows.where(order <= _highest_hash(most, total)).orderBy(order).limit(most).collect()


def equal_share(counts: list[int], most: int) -> int:
    """The greatest number of rows that every group may give so that all together give at most ``most``."""
    for place, count in enumerate(sorted(counts)):
        share = most // (len(counts) - place)
        if count > share:
            return share
        most -= count
    return max(counts, default=0)


def grouped_sample(rows: DataFrame, key: str, group: str, most: int, least: int) -> list:
    """About ``most`` rows on the driver, equally many of each value of ``group`` (never null) as far as it has them.

    Every group gives at least ``least`` rows, or all it has, also if that makes more than ``most`` together.
    """
    counts = {r[group]: r["count"] for r in rows.groupBy(group).count().collect()}
    if not counts:
        return []
    share, order = max(least, equal_share(list(counts.values()), most)), F.xxhash64(F.lit("sample"), key)
    highest = F.create_map(*[F.lit(x) for name, total in counts.items() for x in (name, _highest_hash(share, total))])
    place = F.row_number().over(Window.partitionBy(group).orderBy(order))
    chosen = rows.where(order <= highest[F.col(group)]).withColumn("place", place).where(F.col("place") <= share)
    return chosen.drop("place").orderBy(order).collect()
