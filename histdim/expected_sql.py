"""Independent SQL statements of what several runs return, for checking them with DuckDB.

Each constant is plain SQL over the tables registered as views under their own names.  Times are
compared as instants: epoch microseconds are turned back into timestamps with
``to_timestamp(0) + to_microseconds(us)``.  Business days are Seoul days, so a day is
``DATE '1970-01-01' + floor((epoch_us(ts) + 9 h) / 1 day)``.
"""

BUSINESS = (
    "id, email, nickname, phone_number, virtual_number, payment, family_account_id, points, rank, role, "
    "created_on, last_updated_on"
)
LOG_COLUMNS = f"log_id, {BUSINESS}, rowkind, inserted_at"
STAGE_COLUMNS = f"{LOG_COLUMNS}, ds, row_id"
OPEN_END = "TIMESTAMPTZ '9999-12-31 00:00:00+00'"


def seoul_day(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor((epoch_us({col}) + 32400000000) / 86400000000) AS INTEGER))"


def in_window(col: str, start: int, end: int) -> str:
    return f"(floor(epoch_us({col}) / 1000000) BETWEEN {start} AND {end})"


def ts_from_us(expr: str) -> str:
    return f"(to_timestamp(0) + to_microseconds({expr}))"


TABLE_SCAN_SQL = f"SELECT {LOG_COLUMNS} FROM accounts_log"

TIME_WINDOW_FILTER_SQL = f"SELECT {LOG_COLUMNS} FROM accounts_log WHERE {in_window('inserted_at', 1717167600, 1717253999)}"

PARTITION_STAMP_SQL = f"SELECT {LOG_COLUMNS}, '20240601' AS ds FROM accounts_log"

SURROGATE_KEY_SQL = f"""
SELECT {LOG_COLUMNS}, row_number() OVER (ORDER BY inserted_at, log_id) - 1 AS row_id
FROM accounts_log WHERE {in_window('inserted_at', 1717167600, 1717253999)}
"""

PARTITION_FILTER_SQL = f"SELECT {STAGE_COLUMNS} FROM accounts_stage WHERE ds = '20240531'"

TEMP_VIEW_SQL = f"SELECT {STAGE_COLUMNS} FROM accounts_stage WHERE ds = '20240531' AND row_id >= 0"

INDEX_RANGE_FILTER_SQL = (
    f"SELECT {STAGE_COLUMNS} FROM accounts_stage WHERE row_id >= 8589934592 AND row_id < 17179869184"
)

ROW_KIND_ROUTE_SQL = """
SELECT ds, row_id, rowkind,
  CASE WHEN rowkind = 'INSERT' THEN 'insert' WHEN rowkind = 'UPDATE' THEN 'update' ELSE 'ignored' END AS route
FROM accounts_stage WHERE ds = '20240531'
"""

DROP_CONTROL_COLUMNS_SQL = f"SELECT log_id, {BUSINESS}, inserted_at, ds FROM accounts_stage WHERE ds = '20240531'"

BUSINESS_PROJECTION_SQL = f"SELECT {BUSINESS} FROM accounts_stage WHERE ds = '20240531'"

DIMENSION_READBACK_SQL = f"SELECT {BUSINESS} FROM accounts_dim"

ORDER_BY_TIME_SQL = f"""
SELECT {LOG_COLUMNS}, row_number() OVER (ORDER BY inserted_at NULLS FIRST, log_id) - 1 AS pos FROM accounts_log
"""

ORDER_BY_INDEX_SQL = f"""
SELECT {STAGE_COLUMNS}, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM accounts_stage WHERE ds = '20240531'
"""

PREVIEW_CHANGES_SQL = f"SELECT {STAGE_COLUMNS} FROM accounts_stage WHERE ds = '20240531' ORDER BY row_id LIMIT 20"

RUN_WINDOW_BOUNDS_SQL = """
SELECT run_date, strftime(run_date, '%Y%m%d') AS ds,
  CAST(epoch(CAST(run_date AS TIMESTAMP)) AS BIGINT) - 32400 AS window_start,
  CAST(epoch(CAST(run_date AS TIMESTAMP)) AS BIGINT) - 32400 + 86399 AS window_end,
  batch_ts
FROM load_batches
"""

CHANGE_COUNTS_BY_DAY_SQL = f"""
SELECT CASE WHEN inserted_at IS NULL THEN NULL ELSE {seoul_day('inserted_at')} END AS day, rowkind,
  count(*) AS changes, count(DISTINCT log_id) AS distinct_changes
FROM accounts_log GROUP BY 1, 2
"""

LOG_DUPLICATES_SQL = "SELECT log_id, count(*) AS copies, any_value(id) AS id FROM accounts_log GROUP BY log_id HAVING count(*) > 1"

LOG_DEDUP_SQL = f"SELECT DISTINCT ON (log_id) {LOG_COLUMNS} FROM accounts_log"

ARRIVAL_LAG_REPORT_SQL = f"""
SELECT {seoul_day('inserted_at')} AS day, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(inserted_at) - epoch_us(last_updated_on) > 3600000000) AS late_rows,
  max((epoch_us(inserted_at) - epoch_us(last_updated_on)) / 1e6) AS max_lag_seconds
FROM accounts_log WHERE inserted_at IS NOT NULL AND last_updated_on IS NOT NULL GROUP BY 1
"""

DISTINCT_ACCOUNTS_PER_DAY_SQL = f"""
SELECT {seoul_day('inserted_at')} AS day, count(DISTINCT id) AS accounts
FROM accounts_log WHERE inserted_at IS NOT NULL AND id IS NOT NULL GROUP BY 1
"""

TOP_CHANGED_ACCOUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, id) AS INTEGER) AS position, id, changes FROM (
  SELECT id, count(DISTINCT log_id) AS changes FROM accounts_log WHERE id IS NOT NULL GROUP BY id
  ORDER BY changes DESC, id LIMIT 10)
"""

STAGE_PARTITION_SUMMARY_SQL = """
SELECT ds, count(*) AS rows, count(DISTINCT log_id) AS distinct_log_ids, min(row_id) AS min_row_id,
  max(row_id) AS max_row_id, min(inserted_at) AS first_inserted_at, max(inserted_at) AS last_inserted_at
FROM accounts_stage GROUP BY ds
"""

BATCH_AUDIT_SQL = """
SELECT ds, count(*) AS rows, min(row_id) AS min_row_id, max(row_id) AS max_row_id,
  count(*) FILTER (WHERE rowkind = 'INSERT') AS inserts,
  count(*) FILTER (WHERE rowkind = 'UPDATE') AS updates,
  count(*) FILTER (WHERE rowkind = 'DELETE') AS deletes,
  count(*) FILTER (WHERE rowkind IS NULL OR rowkind NOT IN ('INSERT', 'UPDATE', 'DELETE')) AS ignored
FROM accounts_stage GROUP BY ds
"""

STAGE_LOG_RECONCILE_SQL = f"""
WITH a AS (SELECT DISTINCT log_id FROM accounts_log WHERE {in_window('inserted_at', 1717167600, 1717253999)}),
b AS (SELECT DISTINCT log_id FROM accounts_stage WHERE ds = '20240601')
SELECT log_id, 'missing' AS status FROM a WHERE log_id NOT IN (SELECT log_id FROM b)
UNION ALL
SELECT log_id, 'extra' AS status FROM b WHERE log_id NOT IN (SELECT log_id FROM a)
"""

LATEST_ACCOUNT_IMAGE_SQL = f"""
SELECT DISTINCT ON (id) log_id, {BUSINESS}, inserted_at FROM accounts_log
WHERE id IS NOT NULL AND inserted_at IS NOT NULL AND rowkind IN ('INSERT', 'UPDATE')
ORDER BY id, inserted_at DESC, log_id DESC
"""

CURRENT_ACCOUNTS_SQL = f"SELECT {BUSINESS}, row_effective FROM accounts_dim WHERE row_indicator"

ACCOUNTS_AS_OF_SQL = f"""
SELECT {BUSINESS}, row_effective FROM accounts_dim
WHERE row_effective <= TIMESTAMPTZ '2023-06-30 15:00:00+00' AND TIMESTAMPTZ '2023-06-30 15:00:00+00' < row_expiration
"""

MULTI_CURRENT_KEYS_SQL = """
SELECT id, count(*) AS current_rows, min(row_effective) AS first_effective, max(row_effective) AS last_effective
FROM accounts_dim WHERE row_indicator AND id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

ACCOUNT_VERSION_SUMMARY_SQL = """
SELECT id, count(*) AS versions, count(*) FILTER (WHERE row_indicator) AS current_versions,
  min(row_effective) AS first_effective, max(row_effective) AS last_effective,
  arg_max({'p': points}, (row_effective, points IS NOT NULL, points)).p AS last_points
FROM accounts_dim WHERE id IS NOT NULL GROUP BY id
"""

FAMILY_GROUPS_SQL = """
SELECT family_account_id, count(DISTINCT id) AS members, count(*) AS current_rows, sum(points) AS total_points
FROM accounts_dim WHERE row_indicator AND family_account_id IS NOT NULL GROUP BY family_account_id
"""

POINTS_BY_RANK_CURRENT_SQL = """
SELECT rank, count(*) AS rows, sum(points) AS total_points, avg(points) AS avg_points
FROM accounts_dim WHERE row_indicator GROUP BY rank
"""

SHARED_CONTACTS_SQL = """
WITH c AS (
  SELECT id, 'phone' AS kind, phone_number AS contact FROM accounts_dim WHERE row_indicator AND id IS NOT NULL
  UNION ALL
  SELECT id, 'email' AS kind, lower(email) AS contact FROM accounts_dim WHERE row_indicator AND id IS NOT NULL
)
SELECT kind, contact, count(DISTINCT id) AS accounts FROM c WHERE contact IS NOT NULL
GROUP BY kind, contact HAVING count(DISTINCT id) >= 2
"""

ACCOUNT_HISTORY_SQL = """
SELECT *, row_number() OVER (ORDER BY row_effective, row_expiration, points NULLS LAST) AS version
FROM accounts_dim WHERE id = '1000000007'
"""

RANK_TRANSITIONS_SQL = """
SELECT from_rank, to_rank, count(*) AS transitions FROM (
  SELECT lag(rank) OVER w AS from_rank, rank AS to_rank, row_number() OVER w AS n
  FROM accounts_dim WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY row_effective, row_expiration)
) WHERE n > 1 GROUP BY ALL
"""

MONTHLY_ACTIVE_VERSIONS_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2019-02-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS m)
SELECT to_timestamp(0) + to_microseconds(epoch_us(m.m)) AS month_start,
  count(d.row_effective) AS versions, count(DISTINCT d.id) AS accounts
FROM m LEFT JOIN accounts_dim d
  ON epoch_us(d.row_effective) <= epoch_us(m.m) AND epoch_us(m.m) < epoch_us(d.row_expiration)
GROUP BY m.m
"""

DIMENSION_INTERVAL_CHECK_SQL = """
WITH d AS (SELECT id, row_effective, row_expiration, row_indicator FROM accounts_dim WHERE id IS NOT NULL),
n AS (SELECT *, row_number() OVER () AS rn FROM d)
SELECT id, row_effective, row_expiration, row_indicator,
  CASE WHEN row_expiration <= row_effective THEN 'inverted'
       WHEN (row_indicator AND row_expiration <> TIMESTAMPTZ '9999-12-31 00:00:00+00')
         OR (NOT row_indicator AND row_expiration = TIMESTAMPTZ '9999-12-31 00:00:00+00') THEN 'flag_mismatch'
       ELSE 'overlap' END AS problem
FROM n a
WHERE row_expiration <= row_effective
   OR (row_indicator AND row_expiration <> TIMESTAMPTZ '9999-12-31 00:00:00+00')
   OR (NOT row_indicator AND row_expiration = TIMESTAMPTZ '9999-12-31 00:00:00+00')
   OR EXISTS (SELECT 1 FROM n b WHERE b.id = a.id AND b.rn <> a.rn AND b.row_expiration > b.row_effective
              AND b.row_effective < a.row_expiration AND a.row_effective < b.row_expiration)
"""

ORDERS_POINT_IN_TIME_SQL = """
SELECT o.order_id, o.account_id, o.ordered_at,
  v.row_effective AS version_effective, v.rank, v.points
FROM delivery_orders o LEFT JOIN LATERAL (
  SELECT row_effective, rank, points FROM accounts_dim d
  WHERE d.id = o.account_id AND d.row_effective <= o.ordered_at AND o.ordered_at < d.row_expiration
  ORDER BY row_effective DESC, points DESC NULLS LAST, rank ASC NULLS LAST LIMIT 1
) v ON TRUE
"""

ORDERS_UNMATCHED_ACCOUNTS_SQL = f"""
WITH pit AS ({ORDERS_POINT_IN_TIME_SQL})
SELECT order_id,
  CASE WHEN account_id IS NULL THEN 'null_account'
       WHEN account_id NOT IN (SELECT id FROM accounts_dim WHERE id IS NOT NULL) THEN 'unknown_account'
       WHEN ordered_at IS NULL THEN 'null_time' ELSE 'no_valid_version' END AS reason
FROM pit WHERE version_effective IS NULL
"""

ORDERS_BY_RANK_AT_ORDER_TIME_SQL = f"""
WITH pit AS ({ORDERS_POINT_IN_TIME_SQL})
SELECT {seoul_day('o.ordered_at')} AS day, p.rank, count(*) AS orders, sum(o.amount) AS amount,
  sum(o.points_used) AS points_used
FROM delivery_orders o JOIN pit p USING (order_id)
WHERE o.status = 'DELIVERED' AND o.ordered_at IS NOT NULL GROUP BY 1, 2
"""


def _apply_sql(kinds: str, closing: bool = True) -> str:
    """New versions and closed rows for partition 20240531 at the batch time of 2024-05-31."""
    close_rule = (
        """(SELECT min(u.eff) FROM v u WHERE u.id = v.id AND u.rowkind = 'UPDATE' AND u.row_id > v.row_id)"""
        if closing
        else "NULL"
    )
    return f"""
WITH b AS (SELECT epoch_us(batch_ts) AS t FROM load_batches WHERE run_date = DATE '2024-05-31'),
ch AS (SELECT s.*, b.t FROM accounts_stage s, b WHERE s.ds = '20240531' AND s.rowkind IN ({kinds})),
v AS (SELECT *, t + CASE WHEN id IS NULL THEN 0
        ELSE row_number() OVER (PARTITION BY id ORDER BY row_id) - 1 END AS eff FROM ch),
nv AS (SELECT *, CASE WHEN id IS NULL THEN NULL ELSE {close_rule} END AS closed FROM v),
f AS (SELECT id, min(eff) AS c FROM v WHERE rowkind = 'UPDATE' AND id IS NOT NULL GROUP BY id)
SELECT d.id, d.email, d.nickname, d.phone_number, d.virtual_number, d.payment, d.family_account_id, d.points,
  d.rank, d.role, d.created_on, d.last_updated_on, d.row_effective,
  CASE WHEN d.row_indicator AND f.c IS NOT NULL THEN {ts_from_us('f.c')} ELSE d.row_expiration END AS row_expiration,
  d.row_indicator AND f.c IS NULL AS row_indicator
FROM accounts_dim d LEFT JOIN f ON d.id = f.id
UNION ALL
SELECT {BUSINESS}, {ts_from_us('eff')} AS row_effective,
  CASE WHEN closed IS NULL THEN {OPEN_END} ELSE {ts_from_us('closed')} END AS row_expiration,
  closed IS NULL AS row_indicator
FROM nv
"""


SCD2_APPLY_SQL = _apply_sql("'INSERT', 'UPDATE'")
SCD2_INSERT_SQL = _apply_sql("'INSERT'", closing=False)
SCD2_UPDATE_SQL = _apply_sql("'UPDATE'")
DIMENSION_INCREMENTAL_SQL = SCD2_APPLY_SQL
DIMENSION_ATOMIC_LOAD_SQL = SCD2_APPLY_SQL

SCD2_EXPIRE_SQL = """
WITH b AS (SELECT batch_ts AS t FROM load_batches WHERE run_date = DATE '2024-05-31'),
u AS (SELECT DISTINCT id FROM accounts_stage WHERE ds = '20240531' AND rowkind = 'UPDATE' AND id IS NOT NULL)
SELECT d.id, d.email, d.nickname, d.phone_number, d.virtual_number, d.payment, d.family_account_id, d.points,
  d.rank, d.role, d.created_on, d.last_updated_on, d.row_effective,
  CASE WHEN d.row_indicator AND u.id IS NOT NULL THEN (SELECT t FROM b) ELSE d.row_expiration END AS row_expiration,
  d.row_indicator AND u.id IS NULL AS row_indicator
FROM accounts_dim d LEFT JOIN u ON d.id = u.id
"""

HISTORIC_LOAD_SQL = f"""
SELECT {STAGE_COLUMNS} FROM accounts_stage WHERE ds <> '20240601'
UNION ALL
SELECT {LOG_COLUMNS}, '20240601' AS ds, row_number() OVER (ORDER BY inserted_at, log_id) - 1 AS row_id
FROM accounts_log WHERE {in_window('inserted_at', 1717167600, 1717253999)}
"""
HISTORIC_LOAD_RERUN_SQL = HISTORIC_LOAD_SQL

PARTITION_OVERWRITE_SQL = f"""
SELECT {STAGE_COLUMNS} FROM accounts_stage WHERE ds <> '20240525' OR rowkind = 'UPDATE'
"""

APPEND_ROWS_SQL = f"""
SELECT * FROM accounts_dim
UNION ALL
SELECT * FROM ({SCD2_INSERT_SQL}) WHERE row_effective >= (SELECT batch_ts FROM load_batches WHERE run_date = DATE '2024-05-31')
"""


def _replay(changes: str, previous: str) -> str:
    """Versions for changes ``ch`` (business columns, rowkind, o1, o2 unique order, t batch micros)
    applied to ``previous``: k restarts per batch time, a version closes at the first later UPDATE of
    its id in (o1, o2) order, and a current previous row closes at its id's first UPDATE."""
    return f"""
WITH ch AS MATERIALIZED ({changes}),
v AS MATERIALIZED (
  SELECT *, t + CASE WHEN id IS NULL THEN 0
      ELSE row_number() OVER (PARTITION BY id, t ORDER BY o1, o2) - 1 END AS eff
  FROM ch WHERE rowkind IN ('INSERT', 'UPDATE')),
nv AS (SELECT *, CASE WHEN id IS NULL THEN NULL ELSE
  (SELECT min(u.eff) FROM v u WHERE u.id = v.id AND u.rowkind = 'UPDATE'
     AND (u.o1 > v.o1 OR (u.o1 = v.o1 AND u.o2 > v.o2))) END AS closed FROM v),
f AS (SELECT id, min(eff) AS c FROM v WHERE rowkind = 'UPDATE' AND id IS NOT NULL GROUP BY id)
SELECT d.id, d.email, d.nickname, d.phone_number, d.virtual_number, d.payment, d.family_account_id, d.points,
  d.rank, d.role, d.created_on, d.last_updated_on, d.row_effective,
  CASE WHEN d.row_indicator AND f.c IS NOT NULL THEN {ts_from_us('f.c')} ELSE d.row_expiration END AS row_expiration,
  d.row_indicator AND f.c IS NULL AS row_indicator
FROM ({previous}) d LEFT JOIN f ON d.id = f.id
UNION ALL
SELECT {BUSINESS}, {ts_from_us('eff')} AS row_effective,
  CASE WHEN closed IS NULL THEN {OPEN_END} ELSE {ts_from_us('closed')} END AS row_expiration,
  closed IS NULL AS row_indicator
FROM nv
"""


EMPTY_DIM = "SELECT * FROM accounts_dim WHERE false"


def _batch_us(run_date: str) -> str:
    return f"(SELECT epoch_us(batch_ts) FROM load_batches WHERE run_date = DATE '{run_date}')"


def _day_window_rows(day_label: str) -> str:
    """Log rows of one Seoul day, numbered as the historic load numbers them."""
    return f"""
SELECT *, row_number() OVER (ORDER BY inserted_at, log_id) - 1 AS row_id FROM accounts_log
WHERE inserted_at IS NOT NULL AND strftime({seoul_day('inserted_at')}, '%Y%m%d') = '{day_label}'
"""


DIMENSION_LOAD_MULTI_PARTITION_SQL = _replay(
    f"SELECT *, ds AS o1, row_id AS o2, {_batch_us('2024-05-31')} AS t FROM accounts_stage "
    "WHERE ds BETWEEN '20240525' AND '20240531'",
    "SELECT * FROM accounts_dim",
)

DIMENSION_REPLAY_SQL = _replay(
    """SELECT s.*, s.ds AS o1, s.row_id AS o2, epoch_us(b.batch_ts) AS t FROM accounts_stage s
       JOIN load_batches b ON strftime(b.run_date, '%Y%m%d') = s.ds
       WHERE s.ds BETWEEN '20240525' AND '20240531'""",
    "SELECT * FROM accounts_dim",
)

DIMENSION_INCREMENTAL_RESUME_SQL = _replay(
    f"""SELECT *, ds AS o1, row_id AS o2,
          CASE WHEN row_id < 17179869184 THEN {_batch_us('2024-05-31')}
               ELSE {_batch_us('2024-05-31')} + 3600000000 END AS t
        FROM accounts_stage WHERE ds = '20240531'""",
    "SELECT * FROM accounts_dim",
)

LOG_TO_DIMENSION_SQL = _replay(
    f"SELECT *, 0 AS o1, row_id AS o2, {_batch_us('2024-06-01')} AS t FROM ({_day_window_rows('20240601')})",
    "SELECT * FROM accounts_dim",
)

DIMENSION_REBUILD_SQL = _replay(
    f"""SELECT l.*, strftime({seoul_day('l.inserted_at')}, '%Y%m%d') AS o1,
          row_number() OVER (PARTITION BY {seoul_day('l.inserted_at')} ORDER BY l.inserted_at, l.log_id) AS o2,
          epoch_us(b.batch_ts) AS t
        FROM accounts_log l JOIN load_batches b ON b.run_date = {seoul_day('l.inserted_at')}
        WHERE l.inserted_at IS NOT NULL AND b.run_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'""",
    EMPTY_DIM,
)

STAGE_BACKFILL_SQL = f"""
WITH days AS (SELECT strftime(run_date, '%Y%m%d') AS ds FROM load_batches),
logged AS (
  SELECT l.*, strftime({seoul_day('l.inserted_at')}, '%Y%m%d') AS ds FROM accounts_log l WHERE l.inserted_at IS NOT NULL),
staged AS (
  SELECT {LOG_COLUMNS}, ds, row_number() OVER (PARTITION BY ds ORDER BY inserted_at, log_id) - 1 AS row_id
  FROM logged WHERE ds IN (SELECT ds FROM days))
SELECT {STAGE_COLUMNS} FROM accounts_stage WHERE ds NOT IN (SELECT DISTINCT ds FROM staged)
UNION ALL
SELECT {STAGE_COLUMNS} FROM staged
"""

SCHEDULED_CATALOG_RUN_SQL = _replay(
    f"""SELECT s.*, s.ds AS o1, s.row_id AS o2, epoch_us(b.batch_ts) AS t FROM ({STAGE_BACKFILL_SQL}) s
       JOIN load_batches b ON strftime(b.run_date, '%Y%m%d') = s.ds""",
    "SELECT * FROM accounts_dim",
)

LATE_ARRIVAL_RESTAGE_SQL = f"""
WITH w AS (
  SELECT DISTINCT strftime({seoul_day('inserted_at')}, '%Y%m%d') AS ds, log_id FROM accounts_log
  WHERE inserted_at IS NOT NULL),
p AS (SELECT DISTINCT ds, log_id FROM accounts_stage)
SELECT w.ds, count(*) AS window_changes,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.ds = w.ds AND p.log_id = w.log_id)) AS missing
FROM w WHERE w.ds IN (SELECT ds FROM p) GROUP BY w.ds
HAVING count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.ds = w.ds AND p.log_id = w.log_id)) > 0
"""

STAGING_FROM_TEXT_LOG_SQL = f"""
SELECT *, '20240601' AS ds, row_number() OVER (ORDER BY inserted_at, log_id) - 1 AS row_id
FROM accounts_log_text WHERE {in_window('inserted_at', 1717167600, 1717253999)}
"""

_TS_TEXT = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$'"


def _ts_ok(col: str) -> str:
    return (
        f"({col} IS NULL OR (regexp_matches({col}, {_TS_TEXT}) "
        f"AND try_strptime(replace({col}, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL))"
    )


QUALITY_FILTER_SQL = f"""
SELECT log_id, reason IS NULL AS accepted, reason FROM (
  SELECT log_id, CASE
    WHEN id IS NULL THEN 'null_key'
    WHEN rowkind IS NULL OR rowkind NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_kind'
    WHEN inserted_at IS NULL THEN 'null_time'
    WHEN points IS NOT NULL AND NOT (regexp_matches(regexp_replace(points, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
         AND TRY_CAST(regexp_replace(points, '^\\s+|\\s+$', '', 'g') AS BIGINT) IS NOT NULL) THEN 'bad_points'
    WHEN NOT ({_ts_ok('created_on')} AND {_ts_ok('last_updated_on')}) THEN 'bad_timestamp'
  END AS reason FROM accounts_log_text)
"""

ATTRIBUTE_CHANGES_SQL = """
WITH o AS (
  SELECT *, lag(struct_pack(email, nickname, phone_number, virtual_number, payment, family_account_id, points, rank,
    role, created_on, last_updated_on)) OVER w AS p, row_number() OVER w AS n
  FROM accounts_dim WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY row_effective, row_expiration))
SELECT id, row_effective, list_sort(list_filter([
  CASE WHEN created_on IS DISTINCT FROM p.created_on THEN 'created_on' END,
  CASE WHEN email IS DISTINCT FROM p.email THEN 'email' END,
  CASE WHEN family_account_id IS DISTINCT FROM p.family_account_id THEN 'family_account_id' END,
  CASE WHEN last_updated_on IS DISTINCT FROM p.last_updated_on THEN 'last_updated_on' END,
  CASE WHEN nickname IS DISTINCT FROM p.nickname THEN 'nickname' END,
  CASE WHEN payment IS DISTINCT FROM p.payment THEN 'payment' END,
  CASE WHEN phone_number IS DISTINCT FROM p.phone_number THEN 'phone_number' END,
  CASE WHEN points IS DISTINCT FROM p.points THEN 'points' END,
  CASE WHEN rank IS DISTINCT FROM p.rank THEN 'rank' END,
  CASE WHEN role IS DISTINCT FROM p.role THEN 'role' END,
  CASE WHEN virtual_number IS DISTINCT FROM p.virtual_number THEN 'virtual_number' END
], lambda x: x IS NOT NULL)) AS changed
FROM o WHERE n > 1
"""

DIMENSION_DIFF_SQL = f"""
WITH after AS MATERIALIZED ({SCD2_APPLY_SQL}),
added AS (SELECT * FROM after EXCEPT ALL SELECT * FROM accounts_dim)
SELECT a.id, a.row_effective, a.row_indicator,
  CASE WHEN EXISTS (SELECT 1 FROM accounts_dim b WHERE
    b.id IS NOT DISTINCT FROM a.id AND b.email IS NOT DISTINCT FROM a.email
    AND b.nickname IS NOT DISTINCT FROM a.nickname AND b.phone_number IS NOT DISTINCT FROM a.phone_number
    AND b.virtual_number IS NOT DISTINCT FROM a.virtual_number AND b.payment IS NOT DISTINCT FROM a.payment
    AND b.family_account_id IS NOT DISTINCT FROM a.family_account_id AND b.points IS NOT DISTINCT FROM a.points
    AND b.rank IS NOT DISTINCT FROM a.rank AND b.role IS NOT DISTINCT FROM a.role
    AND b.created_on IS NOT DISTINCT FROM a.created_on AND b.last_updated_on IS NOT DISTINCT FROM a.last_updated_on
    AND b.row_effective IS NOT DISTINCT FROM a.row_effective) THEN 'closed' ELSE 'new' END AS change
FROM added a
"""

STAGE_KEY_SKEW_SQL = """
WITH k AS (SELECT ds, id, count(*) AS n FROM accounts_stage WHERE id IS NOT NULL GROUP BY ds, id),
t AS (SELECT ds, count(*) AS rows FROM accounts_stage GROUP BY ds),
h AS (SELECT ds, count(*) AS accounts, arg_min({'id': id, 'n': n}, (-n, id)) AS top FROM k GROUP BY ds)
SELECT t.ds, t.rows, coalesce(h.accounts, 0) AS accounts, h.top.id AS top_id, h.top.n AS top_changes,
  h.top.n / t.rows AS top_share
FROM t LEFT JOIN h USING (ds)
"""

VERSION_CHURN_BY_DAY_SQL = f"""
WITH o AS (SELECT {seoul_day('row_effective')} AS day, count(*) AS opened FROM accounts_dim GROUP BY 1),
c AS (SELECT {seoul_day('row_expiration')} AS day, count(*) AS closed FROM accounts_dim
      WHERE row_expiration <> {OPEN_END} GROUP BY 1)
SELECT coalesce(o.day, c.day) AS day, coalesce(opened, 0) AS opened, coalesce(closed, 0) AS closed,
  coalesce(opened, 0) - coalesce(closed, 0) AS net
FROM o FULL JOIN c ON o.day = c.day
"""

STREAMING_LATEST_IMAGE_SQL = LATEST_ACCOUNT_IMAGE_SQL

STREAMING_CHANGE_COUNTS_SQL = f"""
SELECT {ts_from_us('CAST(floor(epoch_us(inserted_at) / 3600000000) AS BIGINT) * 3600000000')} AS window_start,
  {ts_from_us('CAST(floor(epoch_us(inserted_at) / 3600000000) AS BIGINT) * 3600000000 + 3600000000')} AS window_end,
  rowkind, count(*) AS changes
FROM accounts_log WHERE inserted_at IS NOT NULL GROUP BY 1, 2, 3
"""

REDUNDANT_VERSIONS_SQL = f"""
WITH d AS ({DIMENSION_LOAD_MULTI_PARTITION_SQL}),
o AS (
  SELECT *, lag(struct_pack(email, nickname, phone_number, virtual_number, payment, family_account_id, points, rank,
    role, created_on, last_updated_on, row_expiration)) OVER w AS p, row_number() OVER w AS n
  FROM d WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY row_effective, row_expiration))
SELECT id, count(*) AS redundant FROM o
WHERE n > 1 AND row_effective = p.row_expiration
  AND email IS NOT DISTINCT FROM p.email AND nickname IS NOT DISTINCT FROM p.nickname
  AND phone_number IS NOT DISTINCT FROM p.phone_number AND virtual_number IS NOT DISTINCT FROM p.virtual_number
  AND payment IS NOT DISTINCT FROM p.payment AND family_account_id IS NOT DISTINCT FROM p.family_account_id
  AND points IS NOT DISTINCT FROM p.points AND rank IS NOT DISTINCT FROM p.rank AND role IS NOT DISTINCT FROM p.role
  AND created_on IS NOT DISTINCT FROM p.created_on AND last_updated_on IS NOT DISTINCT FROM p.last_updated_on
GROUP BY id
"""

REPAIR_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT {BUSINESS}, row_effective FROM accounts_dim WHERE id IS NOT NULL),
r AS (
  SELECT *, (SELECT min(o.row_effective) FROM v AS o WHERE o.id = v.id AND o.row_effective > v.row_effective) AS n
  FROM v)
SELECT {BUSINESS}, row_effective, coalesce(n, {OPEN_END}) AS row_expiration, n IS NULL AS row_indicator FROM r
UNION ALL
SELECT {BUSINESS}, row_effective, row_expiration, row_indicator FROM accounts_dim WHERE id IS NULL
"""

ERASE_DELETED_ACCOUNTS_SQL = f"""
WITH newest AS (
  SELECT id, arg_max(rowkind, (inserted_at, log_id)) AS kind FROM accounts_log
  WHERE id IS NOT NULL AND inserted_at IS NOT NULL AND rowkind IN ('INSERT', 'UPDATE', 'DELETE') GROUP BY id)
SELECT d.* REPLACE (
  CASE WHEN n.id IS NULL THEN email END AS email, CASE WHEN n.id IS NULL THEN nickname END AS nickname,
  CASE WHEN n.id IS NULL THEN phone_number END AS phone_number,
  CASE WHEN n.id IS NULL THEN virtual_number END AS virtual_number)
FROM accounts_dim d LEFT JOIN (SELECT id FROM newest WHERE kind = 'DELETE') n ON d.id = n.id
"""

LATE_CHANGE_IMPACT_SQL = """
WITH c AS MATERIALIZED (
  SELECT DISTINCT log_id, id, inserted_at, rowkind FROM accounts_log
  WHERE id IS NOT NULL AND inserted_at IS NOT NULL AND rowkind IN ('INSERT', 'UPDATE')),
r AS (
  SELECT log_id, id, inserted_at,
    (SELECT min(u.log_id) FROM c u WHERE u.id = c.id AND u.rowkind = 'UPDATE' AND u.log_id > c.log_id) AS closed_by_arrival,
    (SELECT arg_min(u.log_id, (u.inserted_at, u.log_id)) FROM c u WHERE u.id = c.id AND u.rowkind = 'UPDATE'
       AND (u.inserted_at > c.inserted_at OR (u.inserted_at = c.inserted_at AND u.log_id > c.log_id))) AS closed_by_time
  FROM c)
SELECT * FROM r WHERE closed_by_arrival IS DISTINCT FROM closed_by_time
"""

_LEGACY_CHANGES = f"""
SELECT DISTINCT ON (log_id) CAST(id AS VARCHAR) AS id, email, nickname, phone_number, virtual_number, payment,
  CAST(family_account_id AS VARCHAR) AS family_account_id,
  TRY_CAST(regexp_replace(points, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS points, rank, role,
  CAST(replace(created_on, 'T', ' ') || '+00' AS TIMESTAMPTZ) AS created_on,
  CAST(replace(last_updated_on, 'T', ' ') || '+00' AS TIMESTAMPTZ) AS last_updated_on,
  rowkind, inserted_at, log_id, 1 AS feed
FROM accounts_log_text
WHERE log_id IN (SELECT log_id FROM ({QUALITY_FILTER_SQL}) WHERE accepted)
  AND (points IS NULL OR TRY_CAST(regexp_replace(points, '^\\s+|\\s+$', '', 'g') AS BIGINT) IS NOT NULL)
"""

MERGE_LEGACY_FEED_SQL = _replay(
    f"""SELECT *, 0 AS o1, row_number() OVER (ORDER BY inserted_at, log_id, feed) AS o2, {_batch_us('2024-06-30')} AS t
        FROM (SELECT DISTINCT ON (log_id) {BUSINESS}, rowkind, inserted_at, log_id, 0 AS feed FROM accounts_log
              WHERE id IS NOT NULL AND inserted_at IS NOT NULL AND rowkind IN ('INSERT', 'UPDATE', 'DELETE')
              UNION ALL SELECT * FROM ({_LEGACY_CHANGES}))""",
    "SELECT * FROM accounts_dim",
)

COMPACT_HISTORY_SQL = f"""
WITH d AS MATERIALIZED ({DIMENSION_REPLAY_SQL}),
m AS (SELECT *, max(row_expiration) OVER (PARTITION BY {BUSINESS} ORDER BY row_effective, row_expiration
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
      FROM d WHERE id IS NOT NULL AND row_expiration > row_effective),
s AS (SELECT *, count(*) FILTER (WHERE reached IS NULL OR reached < row_effective)
        OVER (PARTITION BY {BUSINESS} ORDER BY row_effective, row_expiration ROWS UNBOUNDED PRECEDING) AS stretch FROM m)
SELECT {BUSINESS}, min(row_effective) AS row_effective, max(row_expiration) AS row_expiration, bool_or(row_indicator) AS row_indicator
FROM s GROUP BY {BUSINESS}, stretch
UNION ALL
SELECT * FROM d WHERE id IS NULL OR row_expiration <= row_effective
"""

STREAMING_LOG_DEDUP_SQL = LOG_DEDUP_SQL

CHANGE_TIME_HISTORY_SQL = f"""
WITH c AS MATERIALIZED (
  SELECT DISTINCT ON (log_id) {LOG_COLUMNS} FROM accounts_log
  WHERE id IS NOT NULL AND inserted_at IS NOT NULL AND rowkind IN ('INSERT', 'UPDATE', 'DELETE')),
v AS (
  SELECT *, (SELECT min(n.inserted_at) FROM c n WHERE n.id = c.id AND n.rowkind <> 'INSERT'
               AND (n.inserted_at > c.inserted_at OR (n.inserted_at = c.inserted_at AND n.log_id > c.log_id))) AS ended
  FROM c WHERE rowkind <> 'DELETE')
SELECT log_id, {BUSINESS}, inserted_at AS row_effective, coalesce(ended, {OPEN_END}) AS row_expiration, ended IS NULL AS row_indicator
FROM v WHERE ended IS NULL OR ended > inserted_at
"""

ORDERS_FACT_LOAD_SQL = f"""
WITH versions AS MATERIALIZED (
  SELECT id, row_effective, row_expiration, rank, points, false AS inferred FROM accounts_dim WHERE id IS NOT NULL
  UNION ALL
  SELECT account_id, min(ordered_at), {OPEN_END}, NULL, NULL, true FROM delivery_orders
  WHERE ordered_at IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts_dim WHERE id IS NOT NULL) GROUP BY account_id)
SELECT o.order_id, strftime({seoul_day('o.ordered_at')}, '%Y%m%d') AS ds, o.account_id, v.row_effective AS version_effective,
  coalesce(v.inferred, false) AS inferred, o.store_id, o.ordered_at, o.amount, o.points_used, o.status
FROM delivery_orders o LEFT JOIN LATERAL (
  SELECT row_effective, inferred FROM versions d
  WHERE d.id = o.account_id AND d.row_effective <= o.ordered_at AND o.ordered_at < d.row_expiration
  ORDER BY row_effective DESC, points DESC NULLS LAST, rank ASC NULLS LAST LIMIT 1
) v ON TRUE
"""

RERUN_LOADED_DAY_SQL = _replay(
    f"""SELECT {LOG_COLUMNS}, s.ds AS o1, s.row_id AS o2, epoch_us(b.batch_ts) AS t FROM accounts_stage s
        JOIN load_batches b ON strftime(b.run_date, '%Y%m%d') = s.ds
        WHERE s.ds BETWEEN '20240525' AND '20240531'
        UNION ALL
        SELECT {LOG_COLUMNS}, '20240601', row_number() OVER (ORDER BY inserted_at, log_id), {_batch_us('2024-06-01')}
        FROM accounts_log WHERE {in_window('inserted_at', 1717167600, 1717253999)}""",
    "SELECT * FROM accounts_dim",
)
