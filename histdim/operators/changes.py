"""Operators that select and shape a staged slice of changes before it is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histdim.operators.ordered import dense_position
from histdim.operators.scd2 import require_columns
from histdim.schema import INSERT, UPDATE, DimensionSpec


def partition_filter(df: DataFrame, partition_col: str, value: str) -> DataFrame:
    """One staged partition, selected by exact equality on its label (pruned at the scan)."""
    return df.filter(F.col(partition_col) == F.lit(str(value)))


def index_range_filter(df: DataFrame, index_col: str, start: int = 0, end: int | None = None) -> DataFrame:
    """Rows whose index lies in the half-open range [start, end); no end means unbounded."""
    out = df.filter(F.col(index_col) >= F.lit(int(start)))
    if end is not None:
        out = out.filter(F.col(index_col) < F.lit(int(end)))
    return out


def route_column(kind_col: str = "rowkind") -> F.Column:
    """'insert' for exactly INSERT, 'update' for exactly UPDATE, else 'ignored' (NULL included)."""
    k = F.col(kind_col)
    return (
        F.when(k == F.lit(INSERT), F.lit("insert"))
        .when(k == F.lit(UPDATE), F.lit("update"))
        .otherwise(F.lit("ignored"))
    )


def row_kind_route(df: DataFrame, kind_col: str = "rowkind", out_col: str = "route") -> DataFrame:
    """Classify each change as an insert, an update or an ignored row."""
    return df.withColumn(out_col, route_column(kind_col))


def drop_control_columns(df: DataFrame, index_col: str = "row_id", kind_col: str = "rowkind") -> DataFrame:
    """Remove the index and row-kind columns; every other column stays."""
    return df.drop(index_col, kind_col)


def business_projection(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension's business columns, by name and in dimension order; a missing one is an error."""
    require_columns(df, spec.business_columns, "staged changes")
    return df.select(*spec.business_columns)


def order_by_index(df: DataFrame, index_col: str = "row_id", pos_col: str = "pos") -> DataFrame:
    """Each row with its dense 0-based position in index order (positions have no jumps)."""
    return dense_position(df, [index_col], pos_col)


def preview_changes(df: DataFrame, index_col: str = "row_id", n: int = 20) -> DataFrame:
    """The first ``n`` changes in replay order (planned as a distributed top-k)."""
    return df.orderBy(F.col(index_col).asc_nulls_first()).limit(n)
