"""Reports over the change log and the staging table: volumes, lateness, copies and samples.

Every report is a partial (map-side) aggregation followed by one shuffle on its grouping key, so a
hot account or a large group of redelivered copies is combined before it is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histdim.functions.timefn import DEFAULT_ZONE, epoch_second_window, local_date, seconds_between
from histdim.operators.ordered import next_match
from histdim.schema import DELETE, INSERT, UPDATE

LATE_AFTER_SECONDS = 3600


def change_counts_by_day(log_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rows and distinct changes per arrival day and row kind as stored."""
    return log_df.groupBy(local_date("inserted_at", zone).alias("day"), "rowkind").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("log_id").alias("distinct_changes")
    )


def _lag_rows(log_df: DataFrame) -> DataFrame:
    return log_df.filter(F.col("inserted_at").isNotNull() & F.col("last_updated_on").isNotNull()).withColumn(
        "_lag", seconds_between("inserted_at", "last_updated_on")
    )


def arrival_lag_report(log_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per arrival day: rows, rows that arrived more than an hour after the update, largest lag."""
    return (
        _lag_rows(log_df)
        .groupBy(local_date("inserted_at", zone).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_lag") > LATE_AFTER_SECONDS, 1)).alias("late_rows"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )


def arrival_lag_quantiles(log_df: DataFrame, zone: str = DEFAULT_ZONE, accuracy: int = 10_000) -> DataFrame:
    """Per arrival day: median, 90th and 99th percentile lag, with rank error at most 1/accuracy."""
    q = F.percentile_approx("_lag", [0.5, 0.9, 0.99], accuracy)
    return (
        _lag_rows(log_df)
        .groupBy(local_date("inserted_at", zone).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("day", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def _keyed_days(log_df: DataFrame, zone: str) -> DataFrame:
    return log_df.filter(F.col("inserted_at").isNotNull() & F.col("id").isNotNull()).select(
        local_date("inserted_at", zone).alias("day"), "id"
    )


def distinct_accounts_per_day(log_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Exact number of distinct account ids (exact text) changed per arrival day."""
    return _keyed_days(log_df, zone).groupBy("day").agg(F.countDistinct("id").alias("accounts"))


def approx_distinct_accounts_per_day(log_df: DataFrame, zone: str = DEFAULT_ZONE, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per day (relative standard deviation ``rsd``)."""
    return _keyed_days(log_df, zone).groupBy("day").agg(F.approx_count_distinct("id", rsd).alias("accounts"))


def top_changed_accounts(log_df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the most distinct changes; ties by id in binary order."""
    counts = log_df.filter(F.col("id").isNotNull()).groupBy("id").agg(F.countDistinct("log_id").alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), F.col("id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("id").asc()))
    return top.select(rank.alias("position"), "id", "changes")


def heavy_accounts(log_df: DataFrame, share: float = 1 / 40, limit: int = 20) -> DataFrame:
    """Accounts holding at least ``share`` of the keyed rows, heaviest first, at most ``limit``.

    Counts are exact (map-side combined per account), so they lie within any error bound.  The
    total row count is one scalar read on the driver and used as a literal threshold.
    """
    keyed = log_df.filter(F.col("id").isNotNull())
    total = keyed.count()
    counts = keyed.groupBy("id").agg(F.count(F.lit(1)).alias("changes"))
    return (
        counts.filter(F.col("changes") >= F.lit(total * share))
        .orderBy(F.col("changes").desc(), F.col("id").asc())
        .limit(limit)
    )


def log_duplicates(log_df: DataFrame) -> DataFrame:
    """Change ids stored more than once, with their number of copies."""
    return (
        log_df.groupBy("log_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("id").alias("id"))
        .filter(F.col("copies") > 1)
    )


def log_dedup(log_df: DataFrame) -> DataFrame:
    """One row per change id (copies of a change are identical rows)."""
    return log_df.dropDuplicates(["log_id"])


def stratified_sample(
    df: DataFrame, strata_col: str, fraction: float, seed: int = 7, fractions: dict | None = None
) -> DataFrame:
    """Keep each row independently with its stratum's probability (NULL is a stratum of its own).

    ``fractions`` maps stratum values to their own probability; other strata use ``fraction``.
    Each row draws once from a seeded generator, so the sample needs no shuffle.
    """
    p = F.lit(float(fraction))
    for value, frac in (fractions or {}).items():
        match = F.col(strata_col).isNull() if value is None else F.col(strata_col) == F.lit(value)
        p = F.when(match, F.lit(float(frac))).otherwise(p)
    return df.filter(F.rand(seed) < p)


def latest_images(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Per account id, the applied change with the greatest (inserted_at, log_id).

    Only rows of kind exactly INSERT or UPDATE with a key and an arrival time count; a struct
    maximum keeps the whole row in one partial aggregation.
    """
    applied = changes.filter(
        F.col("rowkind").isin(INSERT, UPDATE) & F.col("id").isNotNull() & F.col("inserted_at").isNotNull()
    )
    return latest_by_id(applied, columns)


def merge_latest(image: DataFrame | None, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Upsert applied changes into a one-row-per-id image: a row is replaced only by a later one.

    The image and the batch's applied changes are combined and reduced per id in one partial
    aggregation, so an account with many changes is pre-aggregated before the shuffle.
    """
    applied = changes.filter(
        F.col("rowkind").isin(INSERT, UPDATE) & F.col("id").isNotNull() & F.col("inserted_at").isNotNull()
    ).select(*columns)
    rows = applied if image is None else image.select(*columns).unionByName(applied)
    return latest_by_id(rows, columns)


def latest_by_id(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per id, the row with the greatest (inserted_at, log_id), all ``columns`` kept."""
    rest = [c for c in columns if c not in ("inserted_at", "log_id")]
    packed = F.struct(F.col("inserted_at"), F.col("log_id"), *[F.col(c) for c in rest if c != "id"])
    best = rows.groupBy("id").agg(F.max(packed).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) if c != "id" else F.col("id") for c in columns])


def stage_partition_summary(stage: DataFrame) -> DataFrame:
    """Per staging partition: rows, distinct changes, index range and arrival-time range."""
    return stage.groupBy("ds").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("log_id").alias("distinct_log_ids"),
        F.min("row_id").alias("min_row_id"),
        F.max("row_id").alias("max_row_id"),
        F.min("inserted_at").alias("first_inserted_at"),
        F.max("inserted_at").alias("last_inserted_at"),
    )


AUDIT_SCHEMA = (
    "rows bigint, min_row_id bigint, max_row_id bigint, inserts bigint, updates bigint, deletes bigint, ignored bigint"
)


def audit_figures() -> list[Column]:
    """What an audit says of a batch: rows, index range and counts by exact row kind."""
    k = F.col("rowkind")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.min("row_id").alias("min_row_id"),
        F.max("row_id").alias("max_row_id"),
        F.count(F.when(k == F.lit(INSERT), 1)).alias("inserts"),
        F.count(F.when(k == F.lit(UPDATE), 1)).alias("updates"),
        F.count(F.when(k == F.lit(DELETE), 1)).alias("deletes"),
        F.count(F.when(~k.isin(INSERT, UPDATE, DELETE) | k.isNull(), 1)).alias("ignored"),
    ]


def batch_audit_rows(stage: DataFrame) -> DataFrame:
    """One audit row per staged batch."""
    return stage.groupBy("ds").agg(*audit_figures())


def stage_log_reconcile(log_df: DataFrame, stage: DataFrame, start: int, end: int, ds: str) -> DataFrame:
    """Changes of a log window missing from its staged partition, and staged changes not in the window."""
    a = log_df.filter(epoch_second_window("inserted_at", start, end)).select("log_id").distinct()
    b = stage.filter(F.col("ds") == F.lit(ds)).select("log_id").distinct()
    missing = a.join(b, "log_id", "left_anti").withColumn("status", F.lit("missing"))
    extra = b.join(a, "log_id", "left_anti").withColumn("status", F.lit("extra"))
    return missing.unionByName(extra)


def late_arrival_report(log_df: DataFrame, stage: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per staged day: distinct changes of its local-day window, and how many the partition lacks."""
    days = stage.select("ds").distinct()
    labelled = log_df.filter(F.col("inserted_at").isNotNull()).select(
        F.date_format(local_date("inserted_at", zone), "yyyyMMdd").alias("ds"), "log_id"
    )
    # One row per staged day: bounded by the number of partitions.
    in_window = labelled.join(F.broadcast(days), "ds", "left_semi").distinct()
    carried = stage.select("ds", "log_id").distinct()
    flagged = in_window.join(carried.withColumn("_hit", F.lit(True)), ["ds", "log_id"], "left")
    return (
        flagged.groupBy("ds")
        .agg(F.count(F.lit(1)).alias("window_changes"), F.count(F.when(F.col("_hit").isNull(), 1)).alias("missing"))
        .filter(F.col("missing") > 0)
    )


def stage_key_skew(stage: DataFrame) -> DataFrame:
    """Per staged day: rows, distinct accounts, and the hottest account with its share of the rows.

    Sizing a load (and spotting a key that would dominate one task) needs exactly this; it is two
    partial aggregations, first per (day, account), then per day.  Ties go to the smaller id.
    """
    per_key = stage.filter(F.col("id").isNotNull()).groupBy("ds", "id").agg(F.count(F.lit(1)).alias("_n"))
    hottest = per_key.groupBy("ds").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.min_by(F.struct("id", "_n"), F.struct((-F.col("_n")).alias("a"), F.col("id").alias("b"))).alias("_top"),
    )
    totals = stage.groupBy("ds").agg(F.count(F.lit(1)).alias("rows"))
    return totals.join(hottest, "ds", "left").select(
        "ds",
        "rows",
        F.coalesce("accounts", F.lit(0)).alias("accounts"),
        F.col("_top.id").alias("top_id"),
        F.col("_top._n").alias("top_changes"),
        (F.col("_top._n") / F.col("rows")).alias("top_share"),
    )


def late_change_impact(log_df: DataFrame) -> DataFrame:
    """Versions that another change would close if the log were replayed by arrival time instead of change id.

    A version is closed by the first later UPDATE of its account.  Gives each such version's ``log_id``, ``id``
    and ``inserted_at``, and the ``log_id`` that closes it in either order, NULL where it stays current.
    """
    applied = log_df.where(F.col("id").isNotNull() & F.col("inserted_at").isNotNull() & F.col("rowkind").isin(INSERT, UPDATE))
    changes = applied.select("log_id", "id", "inserted_at", (F.col("rowkind") == UPDATE).alias("closes")).dropDuplicates(["log_id"])
    by_arrival = next_match(changes, "id", ["log_id"], F.col("closes"), "arrival", 20)
    both = next_match(by_arrival, "id", ["inserted_at", "log_id"], F.col("closes"), "time", 30)
    closed = both.select("log_id", "id", "inserted_at", F.col("arrival.log_id").alias("closed_by_arrival"), F.col("time.log_id").alias("closed_by_time"))
    return closed.where(~F.col("closed_by_arrival").eqNullSafe(F.col("closed_by_time")))
