"""A daily fact table of orders, each tied to the account version that was valid when it was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histdim.functions.timefn import DEFAULT_ZONE, local_date, open_end, partition_label
from histdim.operators.lookups import orders_point_in_time
from histdim.plans.jobs import read_snapshot
from histdim.schema import ACCOUNTS, ORDERS_SCHEMA, DimensionSpec
from histdim.sources.sinks import append_rows, exists, partition_overwrite, write_snapshot
from histdim.sources.tables import read_partitioned

_ORDER = {f.name: f for f in ORDERS_SCHEMA.fields}
FACT_SCHEMA = T.StructType([
    _ORDER["order_id"], T.StructField("ds", T.StringType()), _ORDER["account_id"],
    T.StructField("version_effective", T.TimestampType()), T.StructField("inferred", T.BooleanType()),
    *[_ORDER[c] for c in ("store_id", "ordered_at", "amount", "points_used", "status")],
])


def placeholder_versions(orders: DataFrame, dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """A current version without attributes for each account that has orders but no version yet, from its first order on."""
    timed = orders.where(F.col("account_id").isNotNull() & F.col("ordered_at").isNotNull())
    first = timed.groupBy(F.col("account_id").alias(spec.key)).agg(F.min("ordered_at").alias(spec.effective))
    unknown = first.join(dim.select(spec.key), spec.key, "left_anti")
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in spec.business.fields if f.name != spec.key]
    return unknown.select("*", *empty, open_end().alias(spec.expiration), F.lit(True).alias(spec.current)).select(*spec.columns)


def load_order_facts(
    orders: DataFrame, dim: DataFrame, dst: str, placeholders: str, facts: str, zone: str = DEFAULT_ZONE, spec: DimensionSpec = ACCOUNTS
) -> DataFrame:
    """Add ``orders`` to the fact table in ``facts``, one partition a local day; returns the whole table.

    Writes the dimension with placeholders for accounts that are still unknown to ``dst``.  The folder
    ``placeholders`` lists them for good, so that later loads still know a placeholder after the account's
    real versions have arrived.  An order that is loaded again replaces its earlier row (its time doesn't
    change), so the job can be repeated after a failure.
    """
    spark = orders.sparkSession
    added = placeholder_versions(orders, dim, spec)
    names = {spec.key: "account_id", spec.effective: "version_effective"}
    append_rows(added.withColumnsRenamed(names), placeholders, list(names.values()))
    listed = spark.read.schema("account_id string, version_effective timestamp").parquet(placeholders).distinct()
    write_snapshot(dim.select(*spec.columns).unionByName(added), dst)
    enlarged = read_snapshot(spark, dst, spec)

    rest = ["store_id", "amount", "points_used", "status"]
    tied = orders_point_in_time(orders, enlarged, spec, carry=rest).join(listed.withColumn("_listed", F.lit(True)), [*names.values()], "left")
    new = tied.withColumn("ds", partition_label(local_date("ordered_at", zone))).withColumn("inferred", F.col("_listed").isNotNull()).select(*FACT_SCHEMA.names)
    if exists(spark, facts):
        days = new.select(F.col("ds").alias("_day")).distinct()
        present = read_partitioned(spark, facts, FACT_SCHEMA)
        same_days = present.join(days, F.col("ds").eqNullSafe(F.col("_day")), "left_semi")
        new = new.unionByName(same_days.join(orders.select("order_id"), "order_id", "left_anti"))
    partition_overwrite(new, facts, "ds")
    return read_partitioned(spark, facts, FACT_SCHEMA)
