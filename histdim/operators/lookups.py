"""Point-in-time lookups: tie each fact (an order) to the dimension version valid at its time.

A range join on the account id would pair every order of a busy account with every version of that
account.  Instead the lookup is an *as-of scan*: versions and orders of a key are ordered together by
time, and each order sees the latest version that started before it (``last_value_before``, which
splits hot keys across range segments).  Versions are ordered so that, among equal start times, the
preferred one comes last.

The latest started version is the answer when it is still valid.  When it has already ended, the
valid version (if any) must be one that outlives the start of the version after it; so the scan is
repeated over those overlapping versions only, for the orders still open, level by level.  Histories
where current versions are closed together need one or two levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histdim.functions.timefn import DEFAULT_ZONE, local_date
from histdim.operators.ordered import last_value_before, neighbour_bounds
from histdim.schema import ACCOUNTS, DimensionSpec
from histdim.session import checkpoint_root

_PAYLOAD = ["_s", "_e", "_rank", "_points"]


def _version_order():
    # Start time, then the preference among equal starts, worst first: NULL points, lower points,
    # NULL rank, larger rank.  The last version in this order is the preferred one; among equal ones
    # it is the one that ends last.
    return [
        F.col("_time").asc(),
        F.col("_type").asc(),
        F.col("_points").asc_nulls_first(),
        F.col("_rank").desc_nulls_first(),
        F.col("_e").asc(),
    ]


def _overlapping(versions: DataFrame) -> DataFrame:
    """Versions that are still valid when the next version (in preference order) starts."""
    order = [F.col("_s").asc(), F.col("_points").asc_nulls_first(), F.col("_rank").desc_nulls_first(), F.col("_e").asc()]
    bounds = neighbour_bounds(versions, ["_k"], order, "_e", "_s")
    return bounds.filter(F.col("_e") > F.col("after_min")).drop("before_max", "after_min")


def _as_events(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """Versions (type 0, carrying their payload) and facts (type 1, asking for one) as one stream."""
    payload = F.struct(*_PAYLOAD)
    payload_type = versions.select(payload.alias("_v")).schema["_v"].dataType
    fact_id_type = facts.schema["_f"].dataType
    as_versions = versions.select(
        "_k",
        F.col("_s").alias("_time"),
        F.lit(0).alias("_type"),
        "_rank",
        "_points",
        "_e",
        payload.alias("_v"),
        F.lit(None).cast(fact_id_type).alias("_f"),
        F.lit(None).cast("timestamp").alias("_t"),
    )
    as_facts = facts.select(
        "_k",
        F.col("_t").alias("_time"),
        F.lit(1).alias("_type"),
        F.lit(None).cast(versions.schema["_rank"].dataType).alias("_rank"),
        F.lit(None).cast(versions.schema["_points"].dataType).alias("_points"),
        F.lit(None).cast("timestamp").alias("_e"),
        F.lit(None).cast(payload_type).alias("_v"),
        "_f",
        "_t",
    )
    return as_versions.unionByName(as_facts)


def as_of_versions(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """For facts (``_f``, ``_k``, ``_t``) and versions (``_k``, ``_s``, ``_e``, ``_rank``, ``_points``):
    one row (``_f``, ``_v``) per fact that has a valid version, ``_v`` being the preferred one.

    Every level takes at least the last version of each key out, so the levels end; each is computed
    once and kept in the checkpoint folder.
    """
    checkpoint_root(facts.sparkSession)
    open_facts = facts.filter(F.col("_k").isNotNull() & F.col("_t").isNotNull())
    level_versions = versions.filter(F.col("_k").isNotNull() & (F.col("_e") > F.col("_s")))
    out = None
    while True:
        events = _as_events(level_versions, open_facts)
        scanned = last_value_before(events, ["_k"], _version_order(), "_v", "_cand").filter(F.col("_type") == 1)
        # A fact without a version before it can have none at a later level either.
        scanned = scanned.filter(F.col("_cand").isNotNull()).select("_f", "_k", "_t", "_cand").checkpoint()
        # The latest started version answers a fact when it is still valid at the fact's time.
        found = scanned.filter(F.col("_cand._e") > F.col("_t")).select("_f", F.col("_cand").alias("_v"))
        out = found if out is None else out.unionByName(found)
        # Otherwise only a version outliving its successor's start can still be valid: peel a level.
        open_facts = scanned.filter(F.col("_cand._e") <= F.col("_t")).select("_f", "_k", "_t")
        if open_facts.isEmpty():
            return out
        level_versions = _overlapping(level_versions).checkpoint()


def orders_point_in_time(orders: DataFrame, dim: DataFrame, spec: DimensionSpec = ACCOUNTS, carry: Sequence[str] = ()) -> DataFrame:
    """Each order with the effective time, rank and points of the version valid when it was placed.

    Several valid versions: greatest effective time, then greatest points (NULL last), then smallest
    rank (NULL last).  No match gives NULLs.  ``carry`` names further order columns to keep.
    """
    versions = dim.select(
        F.col(spec.key).alias("_k"),
        F.col(spec.effective).alias("_s"),
        F.col(spec.expiration).alias("_e"),
        F.col("rank").alias("_rank"),
        F.col("points").alias("_points"),
    )
    o = orders.select("order_id", "account_id", "ordered_at", *carry)
    facts = o.select(F.col("order_id").alias("_f"), F.col("account_id").alias("_k"), F.col("ordered_at").alias("_t"))
    best = as_of_versions(facts, versions)
    return o.join(best, o["order_id"] == best["_f"], "left").select(
        "order_id",
        "account_id",
        "ordered_at",
        F.col("_v._s").alias("version_effective"),
        F.col("_v._rank").alias("rank"),
        F.col("_v._points").alias("points"),
        *carry,
    )


def orders_unmatched(orders: DataFrame, dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Orders without a valid version, with the first reason that applies."""
    pit = orders_point_in_time(orders, dim, spec).filter(F.col("version_effective").isNull())
    known = dim.filter(F.col(spec.key).isNotNull()).select(F.col(spec.key).alias("account_id")).distinct()
    named = pit.filter(F.col("account_id").isNotNull()).join(known.withColumn("_known", F.lit(True)), "account_id", "left")
    flagged = named.unionByName(pit.filter(F.col("account_id").isNull()), allowMissingColumns=True)
    reason = (
        F.when(F.col("account_id").isNull(), F.lit("null_account"))
        .when(F.col("_known").isNull(), F.lit("unknown_account"))
        .when(F.col("ordered_at").isNull(), F.lit("null_time"))
        .otherwise(F.lit("no_valid_version"))
    )
    return flagged.select("order_id", reason.alias("reason"))


def delivered_by_rank(orders: DataFrame, dim: DataFrame, zone: str = DEFAULT_ZONE, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Delivered orders per local day and the account's rank at order time."""
    delivered = orders.filter((F.col("status") == F.lit("DELIVERED")) & F.col("ordered_at").isNotNull())
    return (
        orders_point_in_time(delivered, dim, spec, carry=["amount", "points_used"])
        .groupBy(local_date("ordered_at", zone).alias("day"), "rank")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("amount").alias("amount"),
            F.sum("points_used").alias("points_used"),
        )
    )
