"""Quality checks that split incoming changes into accepted rows and quarantined rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histdim.functions import conform
from histdim.schema import DELETE, INSERT, UPDATE

def legacy_feed_checks() -> list[tuple[str, Column]]:
    """Named checks of the legacy feed in the order they are tried; a row's reason is the first that fails."""
    return [
    ("null_key", F.col("id").isNotNull()),
    ("bad_kind", F.col("rowkind").isin(INSERT, UPDATE, DELETE)),
    ("null_time", F.col("inserted_at").isNotNull()),
    ("bad_points", conform.is_integer_text("points")),
    (
        "bad_timestamp",
        conform.timestamp_text_is_valid(F.col("created_on").cast("string"))
        & conform.timestamp_text_is_valid(F.col("last_updated_on").cast("string")),
    ),
    ]


def first_failed_check(checks: list[tuple[str, Column]] | None = None) -> Column:
    """The name of the first failing check, or NULL when every check passes."""
    checks = checks if checks is not None else legacy_feed_checks()
    reason = F.lit(None).cast("string")
    for name, passes in reversed(checks):
        reason = F.when(~F.coalesce(passes, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def quality_split(df: DataFrame, checks: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Every row with ``accepted`` and ``reason`` (the first failed check, NULL when accepted)."""
    reason = first_failed_check(checks)
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
