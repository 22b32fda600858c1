"""Row operators of the historic load: window cut, partition stamp and ordered index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histdim.functions.timefn import epoch_second_window
from histdim.operators.ordered import dense_position


def time_window_filter(df: DataFrame, ts_col: str, start: int, end: int) -> DataFrame:
    """Rows whose time, truncated to whole epoch seconds, lies in the closed range [start, end].

    NULL times are dropped.  A number column holds epoch seconds.  For timestamps the predicate compares the bare column with timestamp bounds so that
    Parquet row groups outside the window are skipped.
    """
    if df.schema[ts_col].dataType.typeName() not in ("timestamp", "timestamp_ntz"):
        return df.filter(F.col(ts_col).cast("long").between(start, end))
    return df.filter(epoch_second_window(ts_col, start, end))


def partition_stamp(df: DataFrame, partition_col: str, value: str) -> DataFrame:
    """Add (or replace) a constant string partition column."""
    return df.withColumn(partition_col, F.lit(str(value)))


def surrogate_key(
    df: DataFrame, out_col: str, ts_col: str, tiebreak: Sequence[str] = ("log_id",), rows: int | None = None
) -> DataFrame:
    """Number rows densely from 0 in (time, tiebreak) order; redelivered copies get adjacent numbers.

    No task numbers more than the rows of about a second, however large the window is.
    """
    return dense_position(df, [ts_col, *tiebreak], out_col, rows)


def order_by_time(df: DataFrame, ts_col: str = "inserted_at", tiebreak: Sequence[str] = ("log_id",), pos_col: str = "pos") -> DataFrame:
    """Every row with its 0-based position in arrival order (NULL times first)."""
    return dense_position(df, [ts_col, *tiebreak], pos_col)
