"""Declared schemas of the account change data and the dimension registry.

The change log, the staging table and the Type 2 dimension share twelve business columns.  A
``DimensionSpec`` names a dimension's natural key, its business columns (with their Spark types)
and its three validity columns, so the loaders stay schema-generic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Business columns of the accounts dimension, in dimension order.
ACCOUNT_BUSINESS_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("virtual_number", T.StringType()),
    T.StructField("payment", T.StringType()),
    T.StructField("family_account_id", T.StringType()),
    T.StructField("points", T.LongType()),
    T.StructField("rank", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("created_on", T.TimestampType()),
    T.StructField("last_updated_on", T.TimestampType()),
]

# Open end of a current version's validity interval: 9999-12-31 00:00:00 UTC, in epoch seconds.
OPEN_END_EPOCH_SECONDS = 253402214400

# Row kinds that change a dimension; any other value (other case, spaces, NULL) is ignored.
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


@dataclass(frozen=True)
class DimensionSpec:
    """What a Type 2 dimension looks like: key, business columns and validity columns."""

    name: str
    key: str
    business: T.StructType
    effective: str = "row_effective"
    expiration: str = "row_expiration"
    current: str = "row_indicator"

    @property
    def business_columns(self) -> list[str]:
        return [f.name for f in self.business.fields]

    @property
    def validity_columns(self) -> list[str]:
        return [self.effective, self.expiration, self.current]

    @property
    def columns(self) -> list[str]:
        return self.business_columns + self.validity_columns

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            list(self.business.fields)
            + [
                T.StructField(self.effective, T.TimestampType()),
                T.StructField(self.expiration, T.TimestampType()),
                T.StructField(self.current, T.BooleanType()),
            ]
        )


ACCOUNTS = DimensionSpec(name="accounts", key="id", business=T.StructType(ACCOUNT_BUSINESS_FIELDS))

# Registry of the dimensions a load can target, by name.
DIMENSIONS: dict[str, DimensionSpec] = {ACCOUNTS.name: ACCOUNTS}


def dimension_spec(name: str) -> DimensionSpec:
    """Look up a registered dimension; an unknown name is an error raised before any work."""
    try:
        return DIMENSIONS[name]
    except KeyError:
        raise ValueError(f"unknown dimension {name!r}; registered: {sorted(DIMENSIONS)}") from None


# The change log: change id, a full row image, the row kind and the arrival time.
LOG_SCHEMA = T.StructType(
    [T.StructField("log_id", T.LongType())]
    + ACCOUNT_BUSINESS_FIELDS
    + [T.StructField("rowkind", T.StringType()), T.StructField("inserted_at", T.TimestampType())]
)

# The staging table: log columns, the partition label and the replay index.
STAGE_SCHEMA = T.StructType(
    list(LOG_SCHEMA.fields)
    + [T.StructField("ds", T.StringType()), T.StructField("row_id", T.LongType())]
)

DIM_SCHEMA = ACCOUNTS.schema

# The loosely typed legacy feed of the same accounts.
TEXT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("virtual_number", T.StringType()),
        T.StructField("payment", T.StringType()),
        T.StructField("family_account_id", T.LongType()),
        T.StructField("points", T.StringType()),
        T.StructField("rank", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("created_on", T.StringType()),
        T.StructField("last_updated_on", T.StringType()),
        T.StructField("rowkind", T.StringType()),
        T.StructField("inserted_at", T.TimestampType()),
        T.StructField(
            "device",
            T.StructType([T.StructField("os", T.StringType()), T.StructField("app_version", T.StringType())]),
        ),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("amount", T.LongType()),
        T.StructField("points_used", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

LOAD_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("batch_ts", T.TimestampType()),
    ]
)

# Declared schemas of the tables the jobs read, by table name.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "accounts_log": LOG_SCHEMA,
    "accounts_stage": STAGE_SCHEMA,
    "accounts_dim": DIM_SCHEMA,
    "accounts_log_text": TEXT_LOG_SCHEMA,
    "delivery_orders": ORDERS_SCHEMA,
    "load_batches": LOAD_BATCHES_SCHEMA,
}
