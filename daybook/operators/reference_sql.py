"""Reference SQL (DuckDB dialect) stating what the core loads return.

These queries are a test aid, not the implementation: they compute the same
results by brute force (every report day joined with every earlier event),
which is fine for small test tables and independent of the window plan the
Spark operators use.  Tables are read as views named after the feeds.

``SNAPSHOT_CTES`` defines ``snap``: one row per accepted account and day with
the columns of both semantics side by side.
"""

from __future__ import annotations

from daybook.operators import lifecycle

SNAPSHOT_CTES = """
keyed AS (
  SELECT * FROM account_created
  WHERE account_id_hashed IS NOT NULL AND user_id_hashed IS NOT NULL AND created_ts IS NOT NULL
),
distinct_rows AS (
  SELECT DISTINCT account_id_hashed, user_id_hashed, account_type, created_ts FROM keyed
),
accepted AS (
  SELECT d.account_id_hashed, d.user_id_hashed, d.account_type, d.created_ts,
         CAST(timezone('UTC', d.created_ts) AS DATE) AS created_date, c.copies
  FROM distinct_rows d
  JOIN (SELECT account_id_hashed FROM distinct_rows GROUP BY 1 HAVING count(*) = 1) u
    USING (account_id_hashed)
  JOIN (SELECT account_id_hashed, count(*) AS copies FROM keyed GROUP BY 1) c
    USING (account_id_hashed)
),
spine AS (
  SELECT CAST(x AS DATE) AS d
  FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY) g(x)
),
grid AS (SELECT a.*, s.d FROM accepted a JOIN spine s ON s.d >= a.created_date),
cl AS (
  SELECT account_id_hashed, closed_ts AS ts, CAST(timezone('UTC', closed_ts) AS DATE) AS dd
  FROM account_closed WHERE account_id_hashed IS NOT NULL AND closed_ts IS NOT NULL
),
ro AS (
  SELECT account_id_hashed, reopened_ts AS ts, CAST(timezone('UTC', reopened_ts) AS DATE) AS dd
  FROM account_reopened WHERE account_id_hashed IS NOT NULL AND reopened_ts IS NOT NULL
),
cl_all AS (SELECT account_id_hashed, count(*) AS n FROM cl GROUP BY 1),
ro_all AS (SELECT account_id_hashed, count(*) AS n FROM ro GROUP BY 1),
cl_asof AS (
  SELECT g.account_id_hashed, g.d, count(*) AS c, min(cl.ts) AS first_c, max(cl.ts) AS last_c
  FROM grid g JOIN cl ON cl.account_id_hashed = g.account_id_hashed AND cl.dd <= g.d
  GROUP BY 1, 2
),
ro_asof AS (
  SELECT g.account_id_hashed, g.d, count(*) AS r, max(ro.ts) AS last_r
  FROM grid g JOIN ro ON ro.account_id_hashed = g.account_id_hashed AND ro.dd <= g.d
  GROUP BY 1, 2
),
tx AS (
  SELECT account_id_hashed, date, transactions_num AS n FROM account_transactions
  WHERE account_id_hashed IS NOT NULL AND date IS NOT NULL AND transactions_num IS NOT NULL
),
tx_asof AS (
  SELECT g.account_id_hashed, g.d, sum(tx.n) AS total, count(DISTINCT tx.date) AS days,
         min(tx.date) AS first_date, max(tx.date) AS last_date, count(*) AS nrows,
         max(tx.n) AS mx,
         sum(CASE WHEN tx.n > 0 AND tx.date >= g.d - 6 THEN tx.n ELSE 0 END) AS s7,
         sum(CASE WHEN tx.n > 0 AND tx.date >= g.d - 29 THEN tx.n ELSE 0 END) AS s30
  FROM grid g JOIN tx ON tx.account_id_hashed = g.account_id_hashed AND tx.date <= g.d
  GROUP BY 1, 2
),
snap AS (
  SELECT g.d AS metric_date, g.account_id_hashed, g.user_id_hashed,
    CASE g.account_type WHEN 'uk_retail' THEN 'Current AC' WHEN 'uk_retail_pot' THEN 'Savings AC'
      WHEN 'uk_retail_joint' THEN 'Joint AC' ELSE 'Unclassified AC' END AS account_type,
    g.created_ts, ca.first_c AS first_closed_ts, ra.last_r AS last_reopened_ts,
    ca.last_c AS last_closed_ts,
    CASE WHEN coalesce(ca.c, 0) = 0 OR ra.last_r > ca.first_c THEN 'OPEN' ELSE 'CLOSED' END
      AS status_as_written,
    CASE WHEN coalesce(ca.c, 0) = 0 OR ra.last_r > ca.last_c THEN 'OPEN' ELSE 'CLOSED' END
      AS status_corrected,
    CAST(g.copies * coalesce(ca.c, 0) * greatest(coalesce(rt.n, 0), 1) AS BIGINT)
      AS closures_as_written,
    CAST(g.copies * coalesce(ra.r, 0) * greatest(coalesce(ct.n, 0), 1) AS BIGINT)
      AS reopenings_as_written,
    CAST(coalesce(ca.c, 0) AS BIGINT) AS closures_corrected,
    CAST(coalesce(ra.r, 0) AS BIGINT) AS reopenings_corrected,
    CAST(g.d - g.created_date AS BIGINT) AS days_active,
    CAST(coalesce(t.total, 0) AS BIGINT) AS total_transactions,
    CAST(coalesce(t.days, 0) AS BIGINT) AS total_transaction_days,
    t.first_date AS first_transaction_date, t.last_date AS last_transaction_date,
    CASE WHEN t.nrows > 0 THEN CAST(sign(t.total) * ((200 * abs(t.total) + t.nrows)
      // (2 * t.nrows)) AS DOUBLE) / 100 END AS avg_daily_transactions,
    CAST(coalesce(t.mx, 0) AS BIGINT) AS max_daily_transactions,
    CAST(coalesce(t.s7, 0) AS BIGINT) AS transactions_last_7d,
    CAST(coalesce(t.s30, 0) AS BIGINT) AS transactions_last_30d,
    CAST(g.d - t.last_date AS BIGINT) AS days_since_last_transaction,
    g.created_date
  FROM grid g
  LEFT JOIN cl_asof ca ON ca.account_id_hashed = g.account_id_hashed AND ca.d = g.d
  LEFT JOIN ro_asof ra ON ra.account_id_hashed = g.account_id_hashed AND ra.d = g.d
  LEFT JOIN cl_all ct ON ct.account_id_hashed = g.account_id_hashed
  LEFT JOIN ro_all rt ON rt.account_id_hashed = g.account_id_hashed
  LEFT JOIN tx_asof t ON t.account_id_hashed = g.account_id_hashed AND t.d = g.d
)"""

_SNAPSHOT_SELECT = """
SELECT metric_date, account_id_hashed, user_id_hashed, account_type, created_ts,
  first_closed_ts, last_reopened_ts, status_{m} AS current_status,
  closures_{m} AS total_closures, reopenings_{m} AS total_reopenings, days_active,
  total_transactions, total_transaction_days, first_transaction_date, last_transaction_date,
  avg_daily_transactions, max_daily_transactions, transactions_last_7d, transactions_last_30d,
  days_since_last_transaction{extra}
FROM snap"""

# Snapshot of one semantics as a named relation ``s`` with the table's columns.
_MODE_CTE = """,
s AS (SELECT *, status_{m} AS current_status, closures_{m} AS total_closures,
             reopenings_{m} AS total_reopenings FROM snap)"""


def with_snapshot(body: str, semantics: str, start: str = "2020-08-01",
                  end: str = "2020-08-12") -> str:
    """``body`` run after the snapshot CTEs; it reads the snapshot as ``s``."""
    return ("WITH " + SNAPSHOT_CTES.format(start=start, end=end)
            + _MODE_CTE.format(m=semantics) + "\n" + body)


def snapshot_sql(semantics: str, start: str = "2020-08-01", end: str = "2020-08-12") -> str:
    extra = ", last_closed_ts" if semantics == "corrected" else ""
    return ("WITH " + SNAPSHOT_CTES.format(start=start, end=end)
            + _SNAPSHOT_SELECT.format(m=semantics, extra=extra))


def metrics_sql(semantics: str) -> str:
    closure = "first_closed_ts" if semantics == "as_written" else "last_closed_ts"
    return with_snapshot(f"""
SELECT metric_date, account_id_hashed, user_id_hashed, coalesce(account_type, 'UNKNOWN')
  AS account_type, current_status AS account_status, days_active AS days_since_creation,
  CAST(metric_date - CAST(timezone('UTC', {closure}) AS DATE) AS BIGINT)
    AS days_since_last_closure,
  CAST(metric_date - CAST(timezone('UTC', last_reopened_ts) AS DATE) AS BIGINT)
    AS days_since_last_reopening,
  coalesce(transactions_last_7d > 0, false) AS is_active_7d,
  coalesce(transactions_last_30d > 0, false) AS is_active_30d,
  total_transactions AS cumulative_transactions, transactions_last_7d, transactions_last_30d
FROM s""", semantics)


def _half_up(num: str, den: str, scale: int, zero: str = "0.0") -> str:
    s = 10 ** scale
    return (f"CASE WHEN {den} > 0 THEN CAST(({2 * s} * CAST({num} AS HUGEINT) + {den}) "
            f"// (2 * {den}) AS DOUBLE) / {s} ELSE {zero} END")


def kpi_body(semantics: str, start: str = "2020-08-01", end: str = "2020-08-12") -> str:
    """KPI rows as CTE ``kpi`` built from ``s`` (set-based, with distinct counts)."""
    volume = ("sum(ut.t)" if semantics == "as_written"
              else "sum(CASE WHEN o.transactions_last_7d > 0 THEN o.transactions_last_7d END)")
    return f""",
o AS (SELECT * FROM s WHERE current_status = 'OPEN'),
ut AS (SELECT metric_date, user_id_hashed, sum(transactions_last_7d) AS t
       FROM o WHERE transactions_last_7d > 0 GROUP BY 1, 2),
agg AS (
  SELECT o.metric_date,
    count(DISTINCT o.user_id_hashed) AS users,
    count(DISTINCT CASE WHEN o.transactions_last_7d > 0 THEN o.user_id_hashed END) AS au,
    count(*) AS acc,
    count(*) FILTER (WHERE o.transactions_last_7d > 0) AS aa,
    coalesce({volume}, 0) AS vol
  FROM o LEFT JOIN ut ON ut.metric_date = o.metric_date AND ut.user_id_hashed = o.user_id_hashed
  GROUP BY 1
),
days AS (SELECT CAST(x AS DATE) AS metric_date
         FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY) g(x)),
cnt AS (
  SELECT d.metric_date, CAST(coalesce(users, 0) AS BIGINT) AS users,
    CAST(coalesce(au, 0) AS BIGINT) AS au, CAST(coalesce(acc, 0) AS BIGINT) AS acc,
    CAST(coalesce(aa, 0) AS BIGINT) AS aa, CAST(coalesce(vol, 0) AS BIGINT) AS vol
  FROM days d LEFT JOIN agg USING (metric_date)
),
kpi AS (
  SELECT metric_date, users AS total_users_with_open_accounts, au AS active_users_7d,
    {_half_up('au', 'users', 6)} AS active_rate_7d,
    acc AS total_open_accounts, aa AS active_accounts_7d,
    {_half_up('aa', 'acc', 6)} AS active_accounts_rate_7d,
    vol AS total_transactions_7d,
    {_half_up('vol', 'au', 2)} AS avg_transactions_per_active_user,
    {_half_up('vol', 'aa', 2)} AS avg_transactions_per_active_account
  FROM cnt
)"""


def kpi_sql(semantics: str, start: str = "2020-08-01", end: str = "2020-08-12") -> str:
    return ("WITH " + SNAPSHOT_CTES.format(start=start, end=end)
            + _MODE_CTE.format(m=semantics) + kpi_body(semantics, start, end)
            + "\nSELECT * FROM kpi")


def fact_body(semantics: str, start: str = "2020-08-01", end: str = "2020-08-12") -> str:
    """Fact rows as CTE ``f`` built from ``s``."""
    if semantics == "as_written":
        recency = "CAST(coalesce(s.days_since_last_transaction, 0) AS BIGINT)"
    else:
        recency = ("CAST(coalesce(p.date - (SELECT max(q.date) FROM pos q WHERE "
                   "q.account_id_hashed = p.account_id_hashed AND q.date < p.date), 0) AS BIGINT)")
    return f""",
pos AS (SELECT account_id_hashed, date, transactions_num FROM account_transactions
        WHERE account_id_hashed IS NOT NULL AND date IS NOT NULL AND transactions_num > 0),
firsts AS (SELECT account_id_hashed, min(date) AS first_date FROM pos GROUP BY 1),
f AS (
  SELECT p.date AS trans_date, p.account_id_hashed, s.user_id_hashed, s.account_type,
    s.current_status AS account_status, p.transactions_num,
    s.transactions_last_7d AS transactions_num_7d_rolling,
    s.transactions_last_30d AS transactions_num_30d_rolling,
    coalesce(p.date = fi.first_date, false) AS is_first_transaction,
    s.days_active AS days_since_account_created,
    {recency} AS days_since_last_transaction
  FROM pos p
  JOIN s ON s.account_id_hashed = p.account_id_hashed AND s.metric_date = p.date
  LEFT JOIN firsts fi ON fi.account_id_hashed = p.account_id_hashed
  WHERE p.date BETWEEN DATE '{start}' AND DATE '{end}'
)"""


def fact_sql(semantics: str, start: str = "2020-08-01", end: str = "2020-08-12") -> str:
    return ("WITH " + SNAPSHOT_CTES.format(start=start, end=end)
            + _MODE_CTE.format(m=semantics) + fact_body(semantics, start, end)
            + "\nSELECT * FROM f")


# --- reports over the snapshot of one report day (2020-08-12) ------------------------------

STATUS_DISTRIBUTION_SQL = with_snapshot("""
SELECT current_status, count(*) AS account_count,
       count(*) * 100.0 / sum(count(*)) OVER () AS percentage
FROM s GROUP BY current_status""", "as_written", "2020-08-12", "2020-08-12")

TOP_ACTIVE_ACCOUNTS_SQL = with_snapshot("""
SELECT CAST(row_number() OVER (ORDER BY transactions_last_7d DESC, account_id_hashed) AS INTEGER)
         AS rank,
       account_id_hashed, transactions_last_7d, transactions_last_30d, total_transactions
FROM s WHERE current_status = 'OPEN'
QUALIFY rank <= 10""", "as_written", "2020-08-12", "2020-08-12")

ACCOUNT_TOTALS_SQL = with_snapshot("""
, per_day AS (
  SELECT metric_date, count(*) AS total,
         count(*) FILTER (WHERE current_status = 'OPEN') AS open,
         count(*) FILTER (WHERE current_status = 'CLOSED') AS closed
  FROM s GROUP BY metric_date
)
SELECT DATE '2020-08-12' AS metric_date,
       coalesce(t.total, 0) AS total_accounts, coalesce(t.open, 0) AS open_accounts,
       coalesce(t.closed, 0) AS closed_accounts,
       coalesce(t.total, 0) - coalesce(y.total, 0) AS total_change,
       coalesce(t.open, 0) - coalesce(y.open, 0) AS open_change,
       coalesce(t.closed, 0) - coalesce(y.closed, 0) AS closed_change
FROM (SELECT 1) one
LEFT JOIN per_day t ON t.metric_date = DATE '2020-08-12'
LEFT JOIN per_day y ON y.metric_date = DATE '2020-08-11'""", "corrected", "2020-08-11", "2020-08-12")

STATUS_BY_TYPE_SQL = with_snapshot("""
SELECT account_type,
       count(*) FILTER (WHERE current_status = 'OPEN') AS open_count,
       count(*) FILTER (WHERE current_status = 'CLOSED') AS closed_count,
       count(*) FILTER (WHERE current_status = 'OPEN') * 1.0 / count(*) AS open_rate
FROM s WHERE metric_date = DATE '2020-08-12' GROUP BY account_type""",
                                   "corrected", "2020-08-12", "2020-08-12")

LIFECYCLE_DISTRIBUTION_SQL = with_snapshot("""
SELECT CASE WHEN total_closures = 0 THEN 'NEVER_CLOSED'
            WHEN total_reopenings > 0 THEN 'REOPENED'
            WHEN current_status = 'CLOSED' THEN 'CLOSED'
            ELSE 'ACTIVE' END AS lifecycle_category,
       count(*) AS account_count,
       count(*) * 100.0 / sum(count(*)) OVER () AS share
FROM s GROUP BY 1""", "corrected", "2020-08-12", "2020-08-12")

REOPENING_SUCCESS_SQL = with_snapshot("""
SELECT count(*) AS reopened_accounts,
       count(*) FILTER (WHERE current_status = 'OPEN') AS still_open,
       count(*) FILTER (WHERE current_status = 'CLOSED') AS closed_again,
       CASE WHEN count(*) > 0
            THEN count(*) FILTER (WHERE current_status = 'OPEN') * 100.0 / count(*) END
         AS still_open_share,
       CASE WHEN count(*) > 0
            THEN count(*) FILTER (WHERE current_status = 'CLOSED') * 100.0 / count(*) END
         AS closed_again_share
FROM s WHERE total_closures > 0 AND total_reopenings > 0""",
                                      "corrected", "2020-08-12", "2020-08-12")

ACTIVE_USER_TREND_SQL = ("SELECT metric_date, total_users_with_open_accounts, active_users_7d, "
                         "active_rate_7d FROM (" + kpi_sql("as_written") + ") k "
                         "ORDER BY metric_date")


AVERAGE_ACCOUNT_AGE_SQL = with_snapshot("""
SELECT 'ALL' AS grouping, CAST(NULL AS VARCHAR) AS group_value, count(*) AS accounts,
       avg(days_active) AS avg_days_active FROM s
UNION ALL
SELECT 'STATUS', current_status, count(*), avg(days_active) FROM s GROUP BY current_status
UNION ALL
SELECT 'TYPE', account_type, count(*), avg(days_active) FROM s GROUP BY account_type""",
                                        "corrected", "2020-08-12", "2020-08-12")

VELOCITY_DISTRIBUTION_SQL = with_snapshot("""
SELECT CASE WHEN transactions_last_7d >= 20 THEN 'VERY_HIGH'
            WHEN transactions_last_7d >= 10 THEN 'HIGH'
            WHEN transactions_last_7d >= 5 THEN 'MEDIUM'
            WHEN transactions_last_7d >= 1 THEN 'LOW' ELSE 'NONE' END AS velocity_band,
       count(*) AS accounts, count(*) * 100.0 / sum(count(*)) OVER () AS share
FROM s GROUP BY 1""", "corrected", "2020-08-12", "2020-08-12")

ENGAGEMENT_DISTRIBUTION_SQL = with_snapshot("""
SELECT CAST(CASE WHEN transactions_last_7d > 0 AND transactions_last_7d >= 10 THEN 5
                 WHEN transactions_last_7d > 0 AND transactions_last_7d >= 5 THEN 4
                 WHEN transactions_last_7d > 0 THEN 3
                 WHEN transactions_last_30d > 0 THEN 2 ELSE 1 END AS BIGINT) AS engagement_score,
       count(*) AS accounts, count(*) * 100.0 / sum(count(*)) OVER () AS share
FROM s GROUP BY 1""", "as_written", "2020-08-12", "2020-08-12")

MATURITY_ANALYSIS_SQL = with_snapshot("""
SELECT CASE WHEN days_active <= 30 THEN 'NEW' WHEN days_active <= 90 THEN 'GROWING'
            WHEN days_active <= 365 THEN 'ESTABLISHED' ELSE 'MATURE' END AS maturity,
       count(*) AS accounts, count(*) FILTER (WHERE transactions_last_7d > 0) AS active_7d_accounts,
       avg(transactions_last_7d) AS avg_transactions_7d
FROM s GROUP BY 1""", "corrected", "2020-08-12", "2020-08-12")

MONTHLY_VOLUME_BY_TYPE_SQL = with_snapshot("""
SELECT CAST(date_trunc('month', t.date) AS DATE) AS month_start,
       CASE a.account_type WHEN 'uk_retail' THEN 'Current AC' WHEN 'uk_retail_pot' THEN 'Savings AC'
         WHEN 'uk_retail_joint' THEN 'Joint AC' ELSE 'Unclassified AC' END AS account_type,
       CAST(sum(t.n) AS BIGINT) AS transactions, count(DISTINCT t.account_id_hashed) AS accounts
FROM tx t JOIN accepted a USING (account_id_hashed)
WHERE t.n > 0 AND t.date BETWEEN DATE '2020-03-01' AND DATE '2020-08-31'
  AND t.date >= a.created_date
GROUP BY 1, 2""", "corrected", "2020-08-12", "2020-08-12")

COHORT_RETENTION_SQL = with_snapshot("""
, cohorts AS (
  SELECT account_id_hashed, CAST(date_trunc('month', created_date) AS DATE) AS cohort_month
  FROM accepted WHERE created_date <= DATE '2020-08-12'
),
active_months AS (
  SELECT DISTINCT c.account_id_hashed, c.cohort_month,
         CAST(12 * (year(t.date) - year(c.cohort_month)) + month(t.date) - month(c.cohort_month)
              AS INTEGER) AS k
  FROM cohorts c JOIN tx t USING (account_id_hashed) WHERE t.n > 0
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
retained AS (SELECT cohort_month, k, count(*) AS n FROM active_months GROUP BY 1, 2)
SELECT z.cohort_month, z.cohort_size, 100.0 AS m0,
  CASE WHEN z.cohort_month + INTERVAL 1 MONTH <= DATE '2020-08-12'
       THEN coalesce(r1.n, 0) * 100.0 / z.cohort_size END AS m1,
  CASE WHEN z.cohort_month + INTERVAL 2 MONTH <= DATE '2020-08-12'
       THEN coalesce(r2.n, 0) * 100.0 / z.cohort_size END AS m2,
  CASE WHEN z.cohort_month + INTERVAL 3 MONTH <= DATE '2020-08-12'
       THEN coalesce(r3.n, 0) * 100.0 / z.cohort_size END AS m3,
  CASE WHEN z.cohort_month + INTERVAL 6 MONTH <= DATE '2020-08-12'
       THEN coalesce(r6.n, 0) * 100.0 / z.cohort_size END AS m6,
  CASE WHEN z.cohort_month + INTERVAL 12 MONTH <= DATE '2020-08-12'
       THEN coalesce(r12.n, 0) * 100.0 / z.cohort_size END AS m12
FROM sizes z
LEFT JOIN retained r1 ON r1.cohort_month = z.cohort_month AND r1.k = 1
LEFT JOIN retained r2 ON r2.cohort_month = z.cohort_month AND r2.k = 2
LEFT JOIN retained r3 ON r3.cohort_month = z.cohort_month AND r3.k = 3
LEFT JOIN retained r6 ON r6.cohort_month = z.cohort_month AND r6.k = 6
LEFT JOIN retained r12 ON r12.cohort_month = z.cohort_month AND r12.k = 12""",
                                     "corrected", "2020-08-12", "2020-08-12")


# --- analyst views ------------------------------------------------------------------------

ACCOUNT_PROFILE_SQL = with_snapshot("""
SELECT account_id_hashed, user_id_hashed, account_type, created_ts, first_closed_ts,
  last_reopened_ts, current_status, total_closures, total_reopenings, days_active,
  CASE WHEN total_closures = 0 THEN 'NEVER_CLOSED' WHEN total_reopenings > 0 THEN 'REOPENED'
       WHEN current_status = 'CLOSED' THEN 'CLOSED' ELSE 'ACTIVE' END
    AS account_lifecycle_category,
  coalesce(total_closures > 0 AND total_reopenings > 0, false) AS has_been_reopened,
  created_date,
  CAST(timezone('UTC', first_closed_ts) AS DATE) AS first_closed_date,
  CAST(timezone('UTC', last_reopened_ts) AS DATE) AS last_reopened_date,
  CAST(DATE '2020-08-12' - created_date AS BIGINT) AS account_age_days,
  CAST(12 * (2020 - year(created_date)) + 8 - month(created_date) AS BIGINT) AS account_age_months,
  CAST(2020 - year(created_date) AS BIGINT) AS account_age_years
FROM s""", "as_written", "2020-08-12", "2020-08-12")

ACCOUNT_ENGAGEMENT_SQL = """
SELECT m.*,
  CASE WHEN is_active_7d THEN 'ACTIVE_7D' WHEN is_active_30d THEN 'ACTIVE_30D'
       ELSE 'INACTIVE' END AS activity_segment,
  CASE WHEN transactions_last_7d >= 10 THEN 'HIGH' WHEN transactions_last_7d >= 5 THEN 'MEDIUM'
       WHEN transactions_last_7d >= 1 THEN 'LOW' ELSE 'NONE' END AS transaction_intensity_7d,
  CASE WHEN days_since_creation <= 30 THEN 'NEW' WHEN days_since_creation <= 90 THEN 'GROWING'
       WHEN days_since_creation <= 365 THEN 'ESTABLISHED' ELSE 'MATURE' END AS account_maturity,
  CAST(CASE WHEN is_active_7d THEN CASE WHEN transactions_last_7d >= 10 THEN 5
                                        WHEN transactions_last_7d >= 5 THEN 4 ELSE 3 END
            WHEN is_active_30d THEN 2 ELSE 1 END AS BIGINT) AS engagement_score,
  CAST(year(metric_date) AS INTEGER) AS metric_year,
  CAST(month(metric_date) AS INTEGER) AS metric_month,
  CAST(quarter(metric_date) AS INTEGER) AS metric_quarter,
  strftime(metric_date, '%Y-%m') AS metric_year_month,
  dayname(metric_date) AS day_of_week
FROM (""" + metrics_sql("as_written") + """) m"""


def _transaction_report_sql(semantics: str) -> str:
    return """
SELECT f.*,
  CASE WHEN transactions_num_7d_rolling >= 20 THEN 'VERY_HIGH'
       WHEN transactions_num_7d_rolling >= 10 THEN 'HIGH'
       WHEN transactions_num_7d_rolling >= 5 THEN 'MEDIUM'
       WHEN transactions_num_7d_rolling >= 1 THEN 'LOW' ELSE 'NONE' END
    AS transaction_velocity_7d,
  CASE WHEN is_first_transaction THEN 'ACTIVATION'
       WHEN days_since_account_created <= 30 THEN 'ONBOARDING'
       WHEN days_since_account_created <= 90 THEN 'GROWTH' ELSE 'MATURE' END AS lifecycle_phase,
  CASE WHEN days_since_last_transaction = 0 THEN 'CURRENT'
       WHEN days_since_last_transaction <= 7 THEN 'RECENT'
       WHEN days_since_last_transaction <= 30 THEN 'CASUAL' ELSE 'DORMANT' END
    AS recency_segment,
  CAST(year(trans_date) AS INTEGER) AS trans_year,
  CAST(month(trans_date) AS INTEGER) AS trans_month,
  CAST(quarter(trans_date) AS INTEGER) AS trans_quarter,
  CAST(dayofweek(trans_date) + 1 AS INTEGER) AS trans_day_of_week,
  strftime(trans_date, '%Y-%m') AS trans_year_month,
  CAST(year(trans_date) AS VARCHAR) || '-Q' || CAST(quarter(trans_date) AS VARCHAR)
    AS trans_year_quarter,
  dayname(trans_date) AS trans_day_name,
  dayofweek(trans_date) IN (0, 6) AS is_weekend
FROM (""" + fact_sql(semantics) + """) f"""


TRANSACTION_REPORT_SQL = _transaction_report_sql("as_written")
TRANSACTION_REPORT_CORRECTED_SQL = _transaction_report_sql("corrected")


# --- active-users dashboard (corrected KPI) ----------------------------------------------

ACTIVE_RATE_VS_TARGET_SQL = ("""
SELECT metric_date, active_rate_7d, 0.6 AS target, active_rate_7d - 0.6 AS gap_to_target,
       active_rate_7d >= 0.6 AS target_met
FROM (""" + kpi_sql("corrected", "2020-05-15", "2020-08-12") + ") k")

WEEKDAY_PATTERN_SQL = ("""
SELECT CAST(dayofweek(metric_date) + 1 AS INTEGER) AS day_of_week,
       dayname(metric_date) AS day_name, count(*) AS days, avg(active_rate_7d) AS avg_active_rate
FROM (""" + kpi_sql("corrected", "2020-05-15", "2020-08-12") + ") k GROUP BY 1, 2")

KPI_HEADLINE_SQL = ("""
SELECT t.metric_date, t.active_rate_7d, t.active_users_7d, t.total_users_with_open_accounts,
  CASE WHEN t.active_rate_7d >= 0.7 THEN 'EXCELLENT' WHEN t.active_rate_7d >= 0.5 THEN 'GOOD'
       WHEN t.active_rate_7d >= 0.3 THEN 'AVERAGE' ELSE 'NEEDS_ATTENTION' END
    AS performance_category,
  t.active_rate_7d - d.active_rate_7d AS active_rate_7d_day_change,
  t.active_rate_7d - w.active_rate_7d AS active_rate_7d_week_change
FROM (""" + kpi_sql("corrected") + """) t
LEFT JOIN (""" + kpi_sql("corrected") + """) d ON d.metric_date = t.metric_date - 1
LEFT JOIN (""" + kpi_sql("corrected") + """) w ON w.metric_date = t.metric_date - 7
WHERE t.metric_date = DATE '2020-08-12'""")


CHURN_RISK_SQL = with_snapshot("""
, idle AS (
  SELECT account_id_hashed, user_id_hashed, account_type,
         coalesce(days_since_last_transaction, days_active) AS idle_days,
         CAST(CASE WHEN transactions_last_7d > 0 THEN CASE WHEN transactions_last_7d >= 10 THEN 5
                                                           WHEN transactions_last_7d >= 5 THEN 4
                                                           ELSE 3 END
                   WHEN transactions_last_30d > 0 THEN 2 ELSE 1 END AS BIGINT) AS engagement_score
  FROM s WHERE current_status = 'OPEN'
)
SELECT CAST(row_number() OVER (ORDER BY idle_days DESC, account_id_hashed) AS INTEGER) AS rank,
       account_id_hashed, user_id_hashed, account_type, idle_days, engagement_score,
       CASE WHEN idle_days >= 50 THEN 'CRITICAL' WHEN idle_days >= 36 THEN 'HIGH'
            ELSE 'MEDIUM' END AS risk_level
FROM idle WHERE idle_days >= 30
QUALIFY rank <= 10""", "corrected", "2020-08-12", "2020-08-12")

REOPENING_SUCCESS_BY_QUARTER_SQL = with_snapshot("""
, per_quarter AS (
  SELECT CAST(date_trunc('quarter', CAST(timezone('UTC', last_reopened_ts) AS DATE)) AS DATE)
           AS quarter_start,
         count(*) AS reopened_accounts,
         count(*) FILTER (WHERE current_status = 'OPEN') AS still_open,
         count(*) FILTER (WHERE current_status = 'CLOSED') AS closed_again,
         count(*) FILTER (WHERE current_status = 'OPEN') * 100.0 / count(*) AS still_open_share
  FROM s WHERE total_closures > 0 AND total_reopenings > 0 GROUP BY 1
)
SELECT q.*, q.still_open_share - p.still_open_share AS share_change
FROM per_quarter q
LEFT JOIN per_quarter p ON p.quarter_start = CAST(q.quarter_start - INTERVAL 3 MONTH AS DATE)""",
                                                 "corrected", "2020-08-12", "2020-08-12")

VOLUME_HEADLINE_SQL = """
WITH per_day AS (
  SELECT date, sum(transactions_num) AS v, count(DISTINCT account_id_hashed) AS a
  FROM account_transactions
  WHERE account_id_hashed IS NOT NULL AND date IS NOT NULL AND transactions_num > 0
  GROUP BY date
),
by_day AS (
  SELECT d::DATE AS d,
    (SELECT v FROM per_day WHERE date = d::DATE) AS v,
    (SELECT a FROM per_day WHERE date = d::DATE) AS a,
    (SELECT sum(v) FROM per_day WHERE date BETWEEN d::DATE - 6 AND d::DATE) AS s
  FROM (VALUES (DATE '2020-08-12'), (DATE '2020-08-11'), (DATE '2020-08-05')) t(d)
)
SELECT DATE '2020-08-12' AS metric_date,
  CAST(coalesce(t.v, 0) AS BIGINT) AS daily_volume, CAST(coalesce(t.s, 0) AS BIGINT) AS volume_7d,
  CASE WHEN coalesce(t.a, 0) > 0 THEN t.v * 1.0 / t.a END AS volume_per_account,
  CASE WHEN coalesce(y.v, 0) <> 0 THEN (coalesce(t.v, 0) - y.v) * 1.0 / y.v END AS daily_change,
  CASE WHEN coalesce(w.s, 0) <> 0 THEN (coalesce(t.s, 0) - w.s) * 1.0 / w.s END
    AS volume_7d_change,
  CASE WHEN coalesce(y.a, 0) > 0 AND y.v <> 0 AND coalesce(t.a, 0) > 0
       THEN (t.v * 1.0 / t.a - y.v * 1.0 / y.a) / (y.v * 1.0 / y.a) END AS per_account_change
FROM by_day t, by_day y, by_day w
WHERE t.d = DATE '2020-08-12' AND y.d = DATE '2020-08-11' AND w.d = DATE '2020-08-05'"""

WEEKLY_ACTIVE_SUMMARY_SQL = ("""
SELECT k.metric_date AS week_ending, k.active_users_7d, k.total_users_with_open_accounts,
       k.active_rate_7d,
       CASE WHEN p.active_rate_7d <> 0
            THEN (k.active_rate_7d - p.active_rate_7d) / p.active_rate_7d END AS rate_change
FROM (""" + kpi_sql("corrected", "2020-07-05", "2020-08-09") + """) k
JOIN (""" + kpi_sql("corrected", "2020-07-05", "2020-08-09") + """) p
  ON p.metric_date = k.metric_date - 7
WHERE dayofweek(k.metric_date) = 0""")


ACTIVE_INACTIVE_SPLIT_SQL = ("""
SELECT p.segment, p.users,
       CASE WHEN k.total_users_with_open_accounts > 0
            THEN p.users * 100.0 / k.total_users_with_open_accounts END AS share
FROM (""" + kpi_sql("corrected") + """) k,
LATERAL (VALUES ('ACTIVE', k.active_users_7d),
                ('INACTIVE', k.total_users_with_open_accounts - k.active_users_7d)) p(segment, users)
WHERE k.metric_date = DATE '2020-08-12'""")

# Report day of each month from March to the report date: the month's last day, or
# 2020-08-12 in August.
MONTH_REPORT_DAYS = ["2020-03-31", "2020-04-30", "2020-05-31", "2020-06-30", "2020-07-31",
                     "2020-08-12"]

_ENGAGEMENT_SCORE = """CASE WHEN transactions_last_7d > 0 THEN
    CASE WHEN transactions_last_7d >= 10 THEN 5 WHEN transactions_last_7d >= 5 THEN 4 ELSE 3 END
  WHEN transactions_last_30d > 0 THEN 2 ELSE 1 END"""


def _on_month_report_days(body: str) -> str:
    """``body`` over the corrected snapshot of each month's report day, stacked."""
    return " UNION ALL ".join(
        "SELECT * FROM (" + with_snapshot(body, "corrected", day, day) + ")"
        for day in MONTH_REPORT_DAYS)


ENGAGEMENT_TREND_SQL = ("""
WITH per_month AS (""" + _on_month_report_days("""
SELECT CAST(date_trunc('month', metric_date) AS DATE) AS month_start, metric_date AS report_date,
       count(*) AS accounts, avg(""" + _ENGAGEMENT_SCORE + """) AS avg_engagement_score
FROM s GROUP BY metric_date""") + """)
SELECT month_start, report_date, accounts, avg_engagement_score,
       avg_engagement_score - lag(avg_engagement_score) OVER (ORDER BY month_start)
         AS score_change
FROM per_month""")

ACTIVITY_SEGMENT_EVOLUTION_SQL = _on_month_report_days("""
SELECT CAST(date_trunc('month', metric_date) AS DATE) AS month_start,
       CASE WHEN transactions_last_7d > 0 THEN 'ACTIVE_7D'
            WHEN transactions_last_30d > 0 THEN 'ACTIVE_30D' ELSE 'INACTIVE' END AS segment,
       count(*) AS accounts, count(*) * 100.0 / sum(count(*)) OVER () AS share
FROM s GROUP BY 1, 2""")


def _active_users_report_sql(semantics: str) -> str:
    """One day's KPI report; as written the trend columns are NULL, corrected they are
    looked up 1 and 7 calendar days back."""
    if semantics == "as_written":
        prev_day, prev_week = "CAST(NULL AS DOUBLE)", "CAST(NULL AS DOUBLE)"
    else:
        prev_day, prev_week = "d.active_rate_7d", "w.active_rate_7d"
    return ("""
SELECT t.metric_date, t.total_users_with_open_accounts, t.active_users_7d,
  CAST(round(CAST(t.active_rate_7d AS DECIMAL(12, 6)) * 100, 2) AS DOUBLE) AS active_rate_7d_pct,
  t.total_open_accounts, t.active_accounts_7d,
  CAST(round(CAST(t.active_accounts_rate_7d AS DECIMAL(12, 6)) * 100, 2) AS DOUBLE)
    AS active_accounts_rate_7d_pct,
  t.total_transactions_7d,
  round(t.avg_transactions_per_active_user, 2) AS avg_transactions_per_active_user,
  round(t.avg_transactions_per_active_account, 2) AS avg_transactions_per_active_account,
  """ + _half_up("t.total_open_accounts", "t.total_users_with_open_accounts", 2, "NULL") + """
    AS accounts_per_user,
  t.total_users_with_open_accounts - t.active_users_7d AS inactive_users_7d,
  CAST(round((1 - CAST(t.active_rate_7d AS DECIMAL(12, 6))) * 100, 2) AS DOUBLE)
    AS inactive_rate_7d_pct,
  CAST(year(t.metric_date) AS INTEGER) AS metric_year,
  CAST(month(t.metric_date) AS INTEGER) AS metric_month,
  CAST(quarter(t.metric_date) AS INTEGER) AS metric_quarter,
  CAST(dayofweek(t.metric_date) + 1 AS INTEGER) AS metric_day_of_week,
  strftime(t.metric_date, '%Y-%m') AS metric_year_month,
  CAST(year(t.metric_date) AS VARCHAR) || '-Q' || CAST(quarter(t.metric_date) AS VARCHAR)
    AS metric_year_quarter,
  strftime(t.metric_date, '%B %Y') AS metric_month_name,
  dayname(t.metric_date) AS metric_day_name,
  CASE WHEN t.active_rate_7d >= 0.7 THEN 'EXCELLENT' WHEN t.active_rate_7d >= 0.5 THEN 'GOOD'
       WHEN t.active_rate_7d >= 0.3 THEN 'AVERAGE' ELSE 'NEEDS_ATTENTION' END
    AS performance_category,
  """ + prev_day + """ AS active_rate_7d_prev_day,
  t.active_rate_7d - """ + prev_day + """ AS active_rate_7d_day_change,
  """ + prev_week + """ AS active_rate_7d_prev_week,
  t.active_rate_7d - """ + prev_week + """ AS active_rate_7d_week_change
FROM (""" + kpi_sql(semantics) + """) t
LEFT JOIN (""" + kpi_sql(semantics) + """) d ON d.metric_date = t.metric_date - 1
LEFT JOIN (""" + kpi_sql(semantics) + """) w ON w.metric_date = t.metric_date - 7
WHERE t.metric_date = DATE '2020-08-12'""")


ACTIVE_USERS_REPORT_SQL = _active_users_report_sql("as_written")
ACTIVE_USERS_REPORT_CORRECTED_SQL = _active_users_report_sql("corrected")


LIFECYCLE_PHASE_BREAKDOWN_SQL = ("""
SELECT CASE WHEN is_first_transaction THEN 'ACTIVATION'
            WHEN days_since_account_created <= 30 THEN 'ONBOARDING'
            WHEN days_since_account_created <= 90 THEN 'GROWTH' ELSE 'MATURE' END
         AS lifecycle_phase,
       count(*) AS fact_rows, count(*) * 100.0 / sum(count(*)) OVER () AS share,
       avg(transactions_num_7d_rolling) AS avg_transactions_7d
FROM (""" + fact_sql("corrected") + ") f GROUP BY 1")

STATUS_SEMANTICS_DIFF_SQL = with_snapshot("""
SELECT metric_date, account_id_hashed, status_as_written, status_corrected,
       closures_as_written, closures_corrected, reopenings_as_written, reopenings_corrected
FROM snap
WHERE status_as_written <> status_corrected OR closures_as_written <> closures_corrected
   OR reopenings_as_written <> reopenings_corrected""", "corrected")

USER_DAILY_ACTIVITY_SQL = with_snapshot("""
SELECT metric_date, user_id_hashed, count(*) AS accounts,
       count(*) FILTER (WHERE current_status = 'OPEN') AS open_accounts,
       count(*) FILTER (WHERE current_status = 'OPEN' AND transactions_last_7d > 0)
         AS active_open_accounts,
       CAST(coalesce(sum(transactions_last_7d) FILTER (WHERE current_status = 'OPEN'), 0)
            AS BIGINT) AS open_transactions_7d,
       CAST(coalesce(sum(transactions_last_30d) FILTER (WHERE current_status = 'OPEN'), 0)
            AS BIGINT) AS open_transactions_30d,
       count(*) FILTER (WHERE current_status = 'OPEN' AND transactions_last_7d > 0) > 0
         AS is_active_7d
FROM s GROUP BY metric_date, user_id_hashed""", "corrected")


TOP_SEGMENTS_SQL = ("""
WITH latest AS (
  SELECT * FROM (""" + fact_sql("corrected", "2020-08-06", "2020-08-12") + """) f
  QUALIFY row_number() OVER (PARTITION BY account_id_hashed ORDER BY trans_date DESC) = 1
),
labelled AS (
  SELECT transactions_num_7d_rolling AS v,
    CASE WHEN transactions_num_7d_rolling >= 20 THEN 'VERY_HIGH'
         WHEN transactions_num_7d_rolling >= 10 THEN 'HIGH'
         WHEN transactions_num_7d_rolling >= 5 THEN 'MEDIUM'
         WHEN transactions_num_7d_rolling >= 1 THEN 'LOW' ELSE 'NONE' END AS velocity,
    CASE WHEN is_first_transaction THEN 'ACTIVATION'
         WHEN days_since_account_created <= 30 THEN 'ONBOARDING'
         WHEN days_since_account_created <= 90 THEN 'GROWTH' ELSE 'MATURE' END AS phase,
    account_type
  FROM latest
),
segments AS (
  SELECT 'VELOCITY' AS segment_kind, velocity AS segment_value, v FROM labelled
  UNION ALL SELECT 'PHASE', phase, v FROM labelled
  UNION ALL SELECT 'PHASE_TYPE', phase || ' / ' || account_type, v FROM labelled
),
totals AS (
  SELECT segment_kind, segment_value, count(*) AS accounts,
         CAST(sum(v) AS BIGINT) AS volume_7d, sum(v) * 1.0 / count(*) AS avg_7d
  FROM segments GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY volume_7d DESC, segment_kind, segment_value) AS INTEGER)
         AS rank, segment_kind, segment_value, accounts, volume_7d, avg_7d
FROM totals
QUALIFY rank <= 3""")


# Every age at which an account closed is joined with all accounts of its type.
CLOSURE_SURVIVAL_SQL = with_snapshot("""
SELECT account_type, age_days, at_risk, closed,
  product(1 - closed / at_risk) OVER (PARTITION BY account_type ORDER BY age_days) AS survival
FROM (
  WITH first_closed AS (
    SELECT account_id_hashed, min(dd) AS dd FROM cl JOIN accepted USING (account_id_hashed)
    WHERE ts >= created_ts AND dd <= DATE '2020-08-12' GROUP BY 1
  ),
  ages AS (
    SELECT s.account_type, f.dd IS NOT NULL AS is_closed,
      date_diff('day', a.created_date, coalesce(f.dd, DATE '2020-08-12')) AS age
    FROM s JOIN accepted a USING (account_id_hashed) LEFT JOIN first_closed f USING (account_id_hashed)
    WHERE s.metric_date = DATE '2020-08-12'
  )
  SELECT e.account_type, e.age AS age_days, count(*) AS at_risk,
    count(*) FILTER (a.is_closed AND a.age = e.age) AS closed
  FROM (SELECT DISTINCT account_type, age FROM ages WHERE is_closed) e
  JOIN ages a ON a.account_type = e.account_type AND a.age >= e.age
  GROUP BY 1, 2
)""", "corrected")

# A range join of every closed period with the account's transactions.
CLOSED_ACCOUNT_ACTIVITY_SQL = f"""
WITH history AS ({lifecycle.ACCOUNT_STATUS_HISTORY_SQL})
SELECT h.account_id_hashed, h.user_id_hashed, h.valid_from AS closed_from, h.valid_to AS closed_to,
  count(DISTINCT t.date) AS transaction_days, CAST(sum(t.transactions_num) AS BIGINT) AS transactions,
  min(t.date) AS first_transaction_date, max(t.date) AS last_transaction_date
FROM history h JOIN account_transactions t ON t.account_id_hashed = h.account_id_hashed
  AND t.transactions_num > 0 AND t.date > CAST(timezone('UTC', h.valid_from) AS DATE)
  AND (h.valid_to IS NULL OR t.date < CAST(timezone('UTC', h.valid_to) AS DATE))
WHERE h.status = 'CLOSED'
GROUP BY 1, 2, 3, 4"""

# Every month is joined with each user's active months.
MONTHLY_USER_GROWTH_SQL = with_snapshot("""
SELECT * FROM (
  WITH active AS (
    SELECT DISTINCT user_id_hashed AS u, CAST(date_trunc('month', date) AS DATE) AS m
    FROM account_transactions JOIN accepted USING (account_id_hashed)
    WHERE transactions_num > 0 AND date >= created_date AND date <= DATE '2020-08-31'
  ),
  months AS (
    SELECT CAST(x AS DATE) AS m, CAST(x - INTERVAL 1 MONTH AS DATE) AS before
    FROM generate_series((SELECT min(m) FROM active)::TIMESTAMP, TIMESTAMP '2020-08-01', INTERVAL 1 MONTH) g(x)
  ),
  users AS (
    SELECT months.m, u, bool_or(a.m = months.m) AS now, bool_or(a.m = before) AS previous, min(a.m) = months.m AS new
    FROM months JOIN active a ON a.m <= months.m GROUP BY 1, 2
  )
  SELECT m AS month_start, count(*) FILTER (now) AS active_users, count(*) FILTER (new) AS new_users,
    count(*) FILTER (now AND previous) AS retained_users,
    count(*) FILTER (now AND NOT previous AND NOT new) AS returned_users,
    count(*) FILTER (previous AND NOT now) AS lost_users
  FROM users GROUP BY 1
)""", "corrected")


def _log_likelihood(days: str, active: str) -> str:
    return (f"(CASE WHEN {active} = 0 OR {active} = {days} THEN 0 ELSE {active} * ln({active} / {days}) "
            f"+ ({days} - {active}) * ln(({days} - {active}) / {days}) END)")


# Every split of every open account's last 180 days is tried.
USAGE_SHIFTS_SQL = with_snapshot("""
, used_days AS (
  SELECT DISTINCT account_id_hashed, date FROM account_transactions WHERE transactions_num > 0),
periods AS (
  SELECT account_id_hashed, user_id_hashed,
    greatest(CAST(created_ts AS DATE), DATE '2020-08-12' - 179) AS first
  FROM s WHERE current_status = 'OPEN' AND metric_date = DATE '2020-08-12'),
period_days AS (
  SELECT p.*, CAST(g.day AS DATE) AS day, CAST(d.date IS NOT NULL AS INTEGER) AS active
  FROM periods p JOIN (SELECT unnest(generate_series(DATE '2020-08-12' - 179, DATE '2020-08-12', INTERVAL 1 DAY)) AS day) g
    ON g.day >= p.first
  LEFT JOIN used_days d ON d.account_id_hashed = p.account_id_hashed AND d.date = g.day),
split_counts AS (
  SELECT *, day - first AS m1, DATE '2020-08-12' - day + 1 AS m2,
    sum(active) OVER (PARTITION BY account_id_hashed ORDER BY day) - active AS x1,
    sum(active) OVER (PARTITION BY account_id_hashed) AS x FROM period_days),
scores AS (
  SELECT *, 2 * (""" + _log_likelihood("m1", "x1") + " + " + _log_likelihood("m2", "(x - x1)")
    + " - " + _log_likelihood("(m1 + m2)", "x") + """) AS score FROM split_counts WHERE m1 >= 14 AND m2 >= 14)
SELECT account_id_hashed, user_id_hashed, day AS shift_date, m1 AS days_before,
  CAST(x1 AS BIGINT) AS active_days_before, m2 AS days_after, CAST(x - x1 AS BIGINT) AS active_days_after, score
FROM (SELECT *, max(score) OVER (PARTITION BY account_id_hashed) AS top FROM scores)
WHERE top >= 12 AND score >= top - 1e-9
QUALIFY row_number() OVER (PARTITION BY account_id_hashed ORDER BY day) = 1""", "corrected", "2020-08-12", "2020-08-12")


def reference_queries() -> dict[str, str]:
    """Reference SQL per query name, for the queries whose result SQL can state."""
    out = {
        "account_snapshot_backfill": snapshot_sql("as_written"),
        "account_snapshot_backfill_corrected": snapshot_sql("corrected"),
        "account_metrics_daily_load": metrics_sql("as_written"),
        "account_metrics_daily_load_corrected": metrics_sql("corrected"),
        "active_users_7d_load": kpi_sql("as_written"),
        "active_users_7d_load_corrected": kpi_sql("corrected"),
        "transaction_fact_load": fact_sql("as_written"),
        "transaction_fact_load_corrected": fact_sql("corrected"),
        "status_distribution": STATUS_DISTRIBUTION_SQL,
        "top_active_accounts": TOP_ACTIVE_ACCOUNTS_SQL,
        "account_totals": ACCOUNT_TOTALS_SQL,
        "status_by_type": STATUS_BY_TYPE_SQL,
        "lifecycle_distribution": LIFECYCLE_DISTRIBUTION_SQL,
        "reopening_success": REOPENING_SUCCESS_SQL,
        "active_user_trend": ACTIVE_USER_TREND_SQL,
        "average_account_age": AVERAGE_ACCOUNT_AGE_SQL,
        "velocity_distribution": VELOCITY_DISTRIBUTION_SQL,
        "engagement_distribution": ENGAGEMENT_DISTRIBUTION_SQL,
        "maturity_analysis": MATURITY_ANALYSIS_SQL,
        "monthly_volume_by_type": MONTHLY_VOLUME_BY_TYPE_SQL,
        "cohort_retention": COHORT_RETENTION_SQL,
        "account_profile": ACCOUNT_PROFILE_SQL,
        "account_engagement": ACCOUNT_ENGAGEMENT_SQL,
        "transaction_report": TRANSACTION_REPORT_SQL,
        "transaction_report_corrected": TRANSACTION_REPORT_CORRECTED_SQL,
        "active_rate_vs_target": ACTIVE_RATE_VS_TARGET_SQL,
        "weekday_pattern": WEEKDAY_PATTERN_SQL,
        "kpi_headline": KPI_HEADLINE_SQL,
        "churn_risk": CHURN_RISK_SQL,
        "reopening_success_by_quarter": REOPENING_SUCCESS_BY_QUARTER_SQL,
        "volume_headline": VOLUME_HEADLINE_SQL,
        "weekly_active_summary": WEEKLY_ACTIVE_SUMMARY_SQL,
        "active_inactive_split": ACTIVE_INACTIVE_SPLIT_SQL,
        "engagement_trend": ENGAGEMENT_TREND_SQL,
        "activity_segment_evolution": ACTIVITY_SEGMENT_EVOLUTION_SQL,
        "active_users_report": ACTIVE_USERS_REPORT_SQL,
        "active_users_report_corrected": ACTIVE_USERS_REPORT_CORRECTED_SQL,
        "lifecycle_phase_breakdown": LIFECYCLE_PHASE_BREAKDOWN_SQL,
        "status_semantics_diff": STATUS_SEMANTICS_DIFF_SQL,
        "user_daily_activity": USER_DAILY_ACTIVITY_SQL,
        "top_segments": TOP_SEGMENTS_SQL,
        "account_status_history": lifecycle.ACCOUNT_STATUS_HISTORY_SQL,
        "closure_survival": CLOSURE_SURVIVAL_SQL,
        "closed_account_activity": CLOSED_ACCOUNT_ACTIVITY_SQL,
        "monthly_user_growth": MONTHLY_USER_GROWTH_SQL,
        "usage_shift_detection": USAGE_SHIFTS_SQL,
    }
    return out
