"""Reports over a Type 2 dimension: current and as-of views, version statistics and integrity checks.

Per-key ordered reports (previous version, interval overlaps, one account's history) use the range
segments of ``histdim.operators.ordered``, so an account with a very long history is split across
tasks rather than sorted in one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histdim.functions.timefn import open_end
from histdim.operators.ordered import dense_position, neighbour_bounds, next_match, previous_row
from histdim.schema import ACCOUNTS, DELETE, INSERT, UPDATE, DimensionSpec


def current_versions(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Every current row (several per key are kept; NULL keys included)."""
    return dim.filter(F.col(spec.current)).select(*spec.business_columns, spec.effective)


def as_of(dim: DataFrame, t_us: int, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """The rows valid at an instant: ``row_effective <= t < row_expiration``."""
    t = F.timestamp_micros(F.lit(int(t_us)))
    return dim.filter((F.col(spec.effective) <= t) & (t < F.col(spec.expiration))).select(
        *spec.business_columns, spec.effective
    )


def business_rows(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """The business columns of every version, current or not."""
    return dim.select(*spec.business_columns)


def multi_current_keys(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Keys with more than one current version, with the range of their effective times."""
    return (
        dim.filter(F.col(spec.current) & F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(
            F.count(F.lit(1)).alias("current_rows"),
            F.min(spec.effective).alias("first_effective"),
            F.max(spec.effective).alias("last_effective"),
        )
        .filter(F.col("current_rows") > 1)
    )


def version_summary(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Per key: versions, current versions, first and last effective time, and the latest points.

    The latest row is the one with the greatest effective time, then the greatest points (NULL
    last); a struct maximum picks it in the same partial aggregation.
    """
    latest = F.max(
        F.struct(F.col(spec.effective).alias("e"), F.col("points").isNotNull().alias("n"), F.col("points").alias("p"))
    )
    return (
        dim.filter(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count(F.when(F.col(spec.current), 1)).alias("current_versions"),
            F.min(spec.effective).alias("first_effective"),
            F.max(spec.effective).alias("last_effective"),
            latest.alias("_latest"),
        )
        .select(spec.key, "versions", "current_versions", "first_effective", "last_effective",
                F.col("_latest.p").alias("last_points"))
    )


def family_groups(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Current accounts grouped by family account: members, rows and total points."""
    return (
        dim.filter(F.col(spec.current) & F.col("family_account_id").isNotNull())
        .groupBy("family_account_id")
        .agg(
            F.countDistinct(spec.key).alias("members"),
            F.count(F.lit(1)).alias("current_rows"),
            F.sum("points").alias("total_points"),
        )
    )


def points_by_rank(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Points of current versions by rank as stored (NULL its own group)."""
    return (
        dim.filter(F.col(spec.current))
        .groupBy("rank")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("points").alias("total_points"), F.avg("points").alias("avg_points"))
    )


def shared_contacts(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Phone numbers and (case-folded) e-mail addresses held by two or more current accounts."""
    cur = dim.filter(F.col(spec.current) & F.col(spec.key).isNotNull())
    contacts = cur.select(
        spec.key,
        F.explode(
            F.array(
                F.struct(F.lit("phone").alias("kind"), F.col("phone_number").alias("contact")),
                F.struct(F.lit("email").alias("kind"), F.lower("email").alias("contact")),
            )
        ).alias("c"),
    ).select(spec.key, "c.kind", "c.contact")
    return (
        contacts.filter(F.col("contact").isNotNull())
        .groupBy("kind", "contact")
        .agg(F.countDistinct(spec.key).alias("accounts"))
        .filter(F.col("accounts") >= 2)
    )


def _version_order(spec: DimensionSpec):
    return [F.col(spec.effective).asc(), F.col(spec.expiration).asc()]


def attribute_changes(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """For each version after a key's first: the sorted names of business columns that changed.

    NULL against a value is a change, NULL against NULL is not; an empty list is an identical image.
    """
    attrs = [c for c in spec.business_columns if c != spec.key]
    keyed = dim.filter(F.col(spec.key).isNotNull()).select(spec.key, *attrs, spec.effective, spec.expiration)
    paired = previous_row(keyed, [spec.key], _version_order(spec), attrs, prefix="_prev_")
    flags = [F.when(~F.col(c).eqNullSafe(F.col("_prev_" + c)), F.lit(c)) for c in sorted(attrs)]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return paired.filter(F.col("has_previous")).select(spec.key, spec.effective, F.array_sort(changed).alias("changed"))


def rank_transitions(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """How often a key's rank moved from one value to another between consecutive versions."""
    keyed = dim.filter(F.col(spec.key).isNotNull()).select(spec.key, "rank", spec.effective, spec.expiration)
    paired = previous_row(keyed, [spec.key], _version_order(spec), ["rank"], prefix="_prev_")
    return (
        paired.filter(F.col("has_previous"))
        .groupBy(F.col("_prev_rank").alias("from_rank"), F.col("rank").alias("to_rank"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def interval_problems(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Versions whose interval is inverted, whose flag disagrees with the open end, or that overlap.

    Two non-empty intervals of a key overlap when they intersect.  Sorted by start, a row overlaps
    an earlier row exactly when the largest earlier end exceeds its start, and a later row exactly
    when the smallest later start is below its end.  Gaps are not problems.
    """
    eff, exp, cur = F.col(spec.effective), F.col(spec.expiration), F.col(spec.current)
    keyed = dim.filter(F.col(spec.key).isNotNull()).select(spec.key, spec.effective, spec.expiration, spec.current)
    nonempty = keyed.filter(exp > eff)
    bounds = neighbour_bounds(nonempty, [spec.key], _version_order(spec), spec.expiration, spec.effective)
    overlap = bounds.filter((F.col("before_max") > eff) | (F.col("after_min") < exp))
    is_open = exp == open_end()
    flag_bad = (cur & ~is_open) | (~cur & is_open)
    inverted = keyed.filter(exp <= eff).withColumn("problem", F.lit("inverted"))
    flagged = nonempty.filter(flag_bad).withColumn("problem", F.lit("flag_mismatch"))
    overlapping = overlap.filter(~flag_bad).select(spec.key, spec.effective, spec.expiration, spec.current).withColumn(
        "problem", F.lit("overlap")
    )
    return inverted.unionByName(flagged).unionByName(overlapping)


def account_history(dim: DataFrame, key_value: str, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """One key's versions in validity order, numbered from 1.

    Order: effective time, then expiration, then points (NULL last).
    """
    rows = dim.filter(F.col(spec.key) == F.lit(key_value)).select(*spec.columns)
    order = [spec.effective, spec.expiration, "_unknown", "points"]
    numbered = dense_position(rows.withColumn("_unknown", F.col("points").isNull()), order, "_pos")
    return numbered.withColumn("version", F.col("_pos") + 1).drop("_pos", "_unknown")


def _month_index(ts) -> F.Column:
    """Months since 1970-01 of an instant's UTC date."""
    d = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return (F.year(d) - 1970) * 12 + F.month(d) - 1


def _month_start(idx) -> F.Column:
    y = F.floor(idx / 12) + 1970
    m = idx % 12 + 1
    return F.make_timestamp(y, m, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def monthly_active_versions(
    spark: SparkSession, dim: DataFrame, first: date, last: date, spec: DimensionSpec = ACCOUNTS
) -> DataFrame:
    """For each month start (00:00 UTC on day 1) in [first, last]: versions valid then and distinct keys.

    Each version becomes a bitmask of the month starts it covers (63 months per long).  Keys OR
    their versions' masks in a partial aggregation, and the per-month counts are bit sums in one
    global aggregation, so nothing is expanded per month and a key with a long history is combined
    map-side.
    """
    lo = (first.year - 1970) * 12 + first.month - 1
    hi = (last.year - 1970) * 12 + last.month - 1
    months = hi - lo + 1
    chunks = -(-months // 63)
    eff, exp = F.col(spec.effective), F.col(spec.expiration)
    e_idx, x_idx = _month_index(eff), _month_index(exp)
    first_covered = F.when(_month_start(e_idx) == eff, e_idx).otherwise(e_idx + 1)
    last_covered = F.when(_month_start(x_idx) < exp, x_idx).otherwise(x_idx - 1)
    covered = dim.select(
        spec.key,
        (F.greatest(first_covered, F.lit(lo)) - lo).alias("_a"),
        (F.least(last_covered, F.lit(hi)) - lo).alias("_b"),
    )
    masks = []
    for c in range(chunks):
        base, top = c * 63, min(c * 63 + 62, months - 1)
        a, b = f"greatest(_a, {base})", f"least(_b, {top})"
        masks.append(
            F.expr(f"CASE WHEN {a} <= {b} THEN shiftleft(shiftrightunsigned(-1L, 64 - ({b} - {a} + 1)), {a} - {base}) ELSE 0L END")
            .alias(f"_m{c}")
        )
    versions = covered.select(spec.key, *masks)
    per_key = versions.filter(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(
        *[F.bit_or(f"_m{c}").alias(f"_m{c}") for c in range(chunks)]
    )

    def bit_sums(df: DataFrame, name: str) -> DataFrame:
        sums = [
            F.sum(F.shiftright(F.col(f"_m{m // 63}"), m % 63).bitwiseAND(F.lit(1))).alias(f"_{m}")
            for m in range(months)
        ]
        totals = df.agg(*sums)
        return totals.select(
            F.posexplode(F.array(*[F.coalesce(F.col(f"_{m}"), F.lit(0)) for m in range(months)])).alias("_m", name)
        )

    return (
        bit_sums(versions, "versions")
        .join(bit_sums(per_key, "accounts"), "_m")
        .select(
            _month_start(F.col("_m") + lo).alias("month_start"),
            F.col("versions").cast("long"),
            F.col("accounts").cast("long"),
        )
    )


def diff_snapshots(before: DataFrame, after: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Rows of ``after`` not matched in ``before`` (as multisets), marked 'closed' or 'new'.

    A row is 'closed' when ``before`` holds a row equal in every column but the expiration and the
    flag; otherwise it is a 'new' version.
    """
    added = after.select(*spec.columns).exceptAll(before.select(*spec.columns))
    ident = [*spec.business_columns, spec.effective]
    prior = before.select(*ident).distinct()
    cond = [added[c].eqNullSafe(prior[c]) for c in ident]
    was_there = added.join(prior, cond, "left_semi").withColumn("change", F.lit("closed"))
    fresh = added.join(prior, cond, "left_anti").withColumn("change", F.lit("new"))
    return was_there.unionByName(fresh).select(spec.key, spec.effective, spec.current, "change")



def version_churn_by_day(dim: DataFrame, zone: str = "Asia/Seoul", spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Per local day: versions that took effect, versions that ended, and the net change of live versions.

    Open-ended versions never end.  Both sides are partial counts keyed by day, joined on a table
    with one row per day.
    """
    from histdim.functions.timefn import local_date

    opened = dim.groupBy(local_date(spec.effective, zone).alias("day")).agg(F.count(F.lit(1)).alias("opened"))
    ended = (
        dim.filter(F.col(spec.expiration) != open_end())
        .groupBy(local_date(spec.expiration, zone).alias("day"))
        .agg(F.count(F.lit(1)).alias("closed"))
    )
    return opened.join(ended, "day", "full").select(
        "day",
        F.coalesce("opened", F.lit(0)).alias("opened"),
        F.coalesce("closed", F.lit(0)).alias("closed"),
        (F.coalesce("opened", F.lit(0)) - F.coalesce("closed", F.lit(0))).alias("net"),
    )


def redundant_versions(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Per key, versions that repeat the previous version's business image and start where it ended.

    Loads make a new version even for an identical image, so such versions can be merged into their
    predecessor without losing history; ``redundant`` is how many rows that would save.  NULL
    against NULL counts as equal.  Keys without such versions are left out.
    """
    attrs = [c for c in spec.business_columns if c != spec.key]
    keyed = dim.filter(F.col(spec.key).isNotNull()).select(spec.key, *attrs, spec.effective, spec.expiration)
    paired = previous_row(keyed, [spec.key], _version_order(spec), [*attrs, spec.expiration], prefix="_prev_")
    same = F.lit(True)
    for c in attrs:
        same = same & F.col(c).eqNullSafe(F.col("_prev_" + c))
    touching = F.col(spec.effective) == F.col("_prev_" + spec.expiration)
    return (
        paired.filter(F.col("has_previous") & same & touching)
        .groupBy(spec.key)
        .agg(F.count(F.lit(1)).alias("redundant"))
    )


def repair_versions(dim: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """Make each key's versions follow one another without gaps or overlaps.

    Versions that agree in all business columns and their start are kept once.  Each ends where the
    key's next later start lies; those with the latest start are current, with an open end.  Versions
    with equal starts share their end and flag.  Rows with a NULL key stay as they are.
    """
    keyed = dim.filter(F.col(spec.key).isNotNull())
    versions = keyed.select(*spec.business_columns, spec.effective).distinct()
    starts = keyed.filter(F.col(spec.effective).isNotNull()).select(spec.key, spec.effective).distinct()
    following = neighbour_bounds(starts, [spec.key], [F.col(spec.effective).asc()], spec.effective, spec.effective)
    ends = following.select(spec.key, spec.effective, F.col("after_min").alias("_next"))
    repaired = versions.join(ends, [spec.key, spec.effective], "left").select(
        *spec.business_columns,
        spec.effective,
        F.coalesce("_next", open_end()).alias(spec.expiration),
        F.col("_next").isNull().alias(spec.current),
    )
    return repaired.unionByName(dim.filter(F.col(spec.key).isNull()).select(*spec.columns))


def change_time_history(log: DataFrame, spec: DimensionSpec = ACCOUNTS) -> DataFrame:
    """The history of a change log by when its changes happened, however late or often they were delivered.

    Every INSERT and UPDATE is a version from its own ``inserted_at`` to that of its key's next UPDATE or
    DELETE, in the order of ``inserted_at`` and ``log_id``.  Versions that would end as they start are left
    out, and so are changes without a key or a time.
    """
    known = F.col(spec.key).isNotNull() & F.col("inserted_at").isNotNull() & F.col("rowkind").isin(INSERT, UPDATE, DELETE)
    changes = log.where(known).dropDuplicates(["log_id"])
    ended = next_match(changes, spec.key, ["inserted_at", "log_id"], F.col("rowkind").isin(UPDATE, DELETE), "_end", 30)
    versions = ended.where((F.col("rowkind") != DELETE) & (F.col("_end").isNull() | (F.col("_end.inserted_at") > F.col("inserted_at"))))
    return versions.select(
        "log_id",
        *spec.business_columns,
        F.col("inserted_at").alias(spec.effective),
        F.coalesce("_end.inserted_at", open_end()).alias(spec.expiration),
        F.col("_end").isNull().alias(spec.current),
    )
