"""Point-in-time daily account snapshot (the ``dim_accounts`` table).

For every accepted account and every day ``d`` of a range from its creation
day on, the snapshot holds the account's status, lifecycle counts, lifetime
transaction totals and rolling 7- and 30-day activity as of the end of ``d``.

Plan (no cross or range join; the work grows with rows, not rows x days):

1. Fold transactions into a few rows per account, one for each stretch of days
   that no report day tells apart (map-side partial aggregation, so a hot
   account costs a few rows per task before the shuffle, not one per source
   row), and closures and reopenings into one row per account-day.
2. Union those partials with the accounts and bring each account's rows together.
   Only there does an account get a row for each of its report days, the
   account-day grid, so the days add nothing to what is shuffled.  Rows meet by a
   short key of the account (:mod:`daybook.functions.keys`); its id travels once.
3. Run one window per account ordered by day: running frames give lifetime
   values, ``rangeBetween(-6, 0)`` and ``(-29, 0)`` the rolling sums.  A
   partition holds at most one row per calendar day per input, so its size
   is bounded by the calendar, not by the number of events.
4. Keep the grid rows and derive status, counts and defaults.

Two semantics are offered.  ``as_written`` reproduces the warehouse SQL as it
runs, including its quirks: status compares the latest reopening with the
*first* closure, and lifecycle counts are inflated by a join fan-out
(closures = copies * c * max(1, R), reopenings = copies * r * max(1, C), with
``c``/``r`` events up to ``d`` and ``C``/``R`` all of the account's events).
``corrected`` follows the documented intent: status from the latest closure,
true event counts, and an extra ``last_closed_ts`` column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import as_date, utc_date
from daybook.functions.keys import short_key
from daybook.functions.labels import account_type_label_sql
from daybook.functions.numeric import round_ratio_sql
from daybook.sources.ingest import ACCOUNT, CleanSources

AS_WRITTEN = "as_written"
CORRECTED = "corrected"
SEMANTICS = (AS_WRITTEN, CORRECTED)

DEFAULT_START = "2020-08-01"
DEFAULT_END = "2020-08-12"

SNAPSHOT_COLUMNS = [
    "metric_date", "account_id_hashed", "user_id_hashed", "account_type", "created_ts",
    "first_closed_ts", "last_reopened_ts", "current_status", "total_closures",
    "total_reopenings", "days_active", "total_transactions", "total_transaction_days",
    "first_transaction_date", "last_transaction_date", "avg_daily_transactions",
    "max_daily_transactions", "transactions_last_7d", "transactions_last_30d",
    "days_since_last_transaction",
]


def check_semantics(semantics: str) -> str:
    if semantics not in SEMANTICS:
        raise ValueError(f"semantics must be one of {SEMANTICS}, got {semantics!r}")
    return semantics


def snapshot_columns(semantics: str) -> list[str]:
    """Output columns of the snapshot in table order."""
    extra = ["last_closed_ts"] if check_semantics(semantics) == CORRECTED else []
    return SNAPSHOT_COLUMNS + extra


def transaction_day_partials(transactions: DataFrame, end=None) -> DataFrame:
    """Per account-day: sum, positive sum, row count and row maximum of the counts.

    Expects clean rows (account, date and count present).  Rows after ``end``
    are dropped at the scan when ``end`` is given.
    """
    rows = transactions
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(as_date(end)))
    n = F.col("transactions_num")
    return rows.groupBy(ACCOUNT, F.col("date").alias("day")).agg(
        F.sum(n).alias("tx_total"),
        F.count(n).alias("tx_rows"),
        F.sum(F.when(n > 0, n).otherwise(F.lit(0))).alias("tx_positive"),
        F.max(n).alias("tx_max"),
    )


def transaction_rows(transactions: DataFrame) -> DataFrame:
    """Clean transaction rows with the columns of :func:`transaction_day_partials`, nothing summed."""
    return transactions.selectExpr(
        ACCOUNT, "date AS day", "transactions_num AS tx_total", "1L AS tx_rows",
        "greatest(transactions_num, 0L) AS tx_positive", "transactions_num AS tx_max")


def event_day_partials(events: DataFrame, end=None) -> DataFrame:
    """Per account and UTC day of the event: count, earliest and latest timestamp."""
    dated = events.withColumn("day", utc_date(F.col("ts")))
    if end is not None:
        dated = dated.where(F.col("day") <= F.lit(as_date(end)))
    return dated.groupBy(ACCOUNT, "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))


def report_days(start=None, end=None, days=None) -> list:
    """Sorted distinct report days: ``days`` if given, else every day of ``[start, end]``."""
    if days is not None:
        out = sorted({as_date(d) for d in days})
        if not out:
            raise ValueError("no report days given")
        return out
    start, end = as_date(start), as_date(end)
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def account_day_grid(listed) -> str:
    """SQL array of the report days ``listed`` from an account's ``created_date`` on."""
    return f"filter(array({', '.join(f"DATE'{d}'" for d in listed)}), d -> d >= created_date)"


_MEASURES = {
    "tx_total": "long", "tx_rows": "long", "tx_positive": "long", "tx_max": "long",
    "tx_days": "long", "tx_first": "date", "tx_last": "date",
    "c_n": "long", "c_min": "timestamp", "c_max": "timestamp",
    "r_n": "long", "r_max": "timestamp",
}
_ATTRIBUTES = {
    "account_id": "string", "user_id_hashed": "string", "account_type": "string", "created_ts": "timestamp",
    "created_date": "date", "copies": "long",
}
# Transaction days are told apart by one bit each, in this many 64-bit words per row.
_DAY_WORDS = 8
# Rows to be stored travel in pieces of up to this many days of one account.
_PIECE_DAYS = 4


def _aligned(df: DataFrame, is_grid: bool, present: dict[str, str]) -> DataFrame:
    """``df`` with all columns of the window's input: SQL from ``present``, else NULL.

    One ``selectExpr`` builds all columns in a single call, which keeps plan
    construction cheap for these wide unions.
    """
    return df.selectExpr(ACCOUNT, "day", f"{str(is_grid).lower()} AS is_grid", *[
        f"CAST({present.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in {**_ATTRIBUTES, **_MEASURES}.items()])


def folded_transactions(partials: DataFrame, listed) -> DataFrame:
    """Transaction partials merged per account and stretch of days, for the report days ``listed``.

    A stretch is a run of days that lie in the same 7- and 30-day windows of
    every report day, so its first day can stand for all of them.  One report
    day needs three stretches up to it, however many transaction days an account
    has.  Longer history is cut every 512 days, as each row marks its transaction
    days in 512 bits: they count the distinct days without a row for each.

    ``partials`` has the columns of :func:`transaction_day_partials`; an account
    may have several rows on a day.
    """
    first, last = listed[0] - dt.timedelta(days=29), listed[-1]
    edges = {d + dt.timedelta(days=n) for d in listed for n in (-29, -6, 1)}
    starts = [first]
    for n in range(1, (last - first).days + 1):
        day = first + dt.timedelta(days=n)
        starts.append(day if day in edges else starts[-1])
    stretch = f"get(array({', '.join(f"DATE'{d}'" for d in starts)}), datediff(day, DATE'{first}'))"
    span = 64 * _DAY_WORDS
    aged = partials.where(F.col("day") <= F.lit(last)).selectExpr(
        "*", f"datediff(DATE'{last}', day) AS age")
    placed = aged.selectExpr(
        "*", f"greatest({stretch}, date_sub(DATE'{last}', CAST(age div {span} AS INT) * {span} + {span - 1})) AS start",
        f"age % {span} div 64 AS word", "shiftleft(1L, age % 64) AS bit")
    words = [f"word_{k}" for k in range(_DAY_WORDS)]
    folded = placed.groupBy(ACCOUNT, F.col("start").alias("day")).agg(
        *[F.expr(e) for e in (
            "sum(tx_total) AS tx_total", "sum(tx_rows) AS tx_rows", "sum(tx_positive) AS tx_positive",
            "max(tx_max) AS tx_max", "min(day) AS tx_first", "max(day) AS tx_last",
            *[f"bit_or(IF(word = {k}, bit, 0L)) AS {name}" for k, name in enumerate(words)])])
    return folded.withColumn("tx_days", F.expr(" + ".join(f"bit_count({name})" for name in words)))


def account_snapshots(clean: CleanSources, start=DEFAULT_START, end=DEFAULT_END,
                      semantics: str = AS_WRITTEN,
                      transaction_partials: DataFrame | None = None,
                      closure_partials: DataFrame | None = None,
                      reopening_partials: DataFrame | None = None,
                      days=None, gathered: bool = False) -> DataFrame:
    """Daily account snapshot for ``[start, end]`` in the chosen semantics.

    ``days`` replaces the range by an explicit list of report days (month
    ends, Sundays): only those days get grid rows, while every earlier event
    still feeds the running and rolling values.

    The three ``*_partials`` arguments let incremental jobs pass day partials
    they maintain themselves (same columns as :func:`transaction_day_partials`
    and :func:`event_day_partials`); by default the rows of ``clean`` are used.
    With ``gathered`` the rows of a date are brought together, to be stored by date.
    """
    check_semantics(semantics)
    windowed = _windowed(clean, start, end, transaction_partials, closure_partials,
                         reopening_partials, semantics, days)
    if gathered:
        return _gathered_by_date(_project(windowed, semantics, "account_key", "day_number"),
                                 report_days(start, end, days)[0])
    return _project(windowed, semantics)


def _gathered_by_date(snapshot: DataFrame, first) -> DataFrame:
    """Snapshot rows brought together by date, a few days from ``first`` on at a time.

    Most of a row is the ids of account and user, the same on every day.  An
    account's rows of a few days travel as one, with a single copy of them.  The
    days are collected in the order of the snapshot's own window, without another sort.
    """
    columns = [name for name in snapshot.columns if name not in ("account_key", "day_number")]
    same = [ACCOUNT, "user_id_hashed", "account_type", "created_ts"]
    piece = f"datediff({{}}, DATE'{first}') div {_PIECE_DAYS}"
    per_account = "OVER (PARTITION BY account_key ORDER BY day_number"
    pieces = snapshot.selectExpr(
        *same, f"{piece.format('metric_date')} AS piece",
        f"{piece.format(f'lag(metric_date) {per_account})')} AS piece_before",
        f"collect_list(struct({', '.join(name for name in columns if name not in same)})) {per_account} "
        f"RANGE BETWEEN CURRENT ROW AND {_PIECE_DAYS - 1} FOLLOWING) AS days",
    ).where("NOT piece <=> piece_before").drop("piece_before")
    # Spark joins small pieces in one task and splits large ones over several.
    return pieces.hint("rebalance", "piece").selectExpr(
        *same, f"inline(filter(days, d -> {piece.format('d.metric_date')} = piece))").select(*columns)


def _windowed(clean: CleanSources, start, end, transaction_partials, closure_partials,
              reopening_partials, semantics: str, days) -> DataFrame:
    """Grid rows carrying the running, rolling and whole-history window values."""
    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn(ACCOUNT, short_key(ACCOUNT))

    listed = report_days(start, end, days)
    start, end = listed[0], listed[-1]
    # As written, counts depend on all of an account's events, future ones too.
    event_end = end if semantics == CORRECTED else None
    tx = transaction_partials if transaction_partials is not None else \
        transaction_rows(clean.transactions)
    closures = closure_partials if closure_partials is not None else \
        event_day_partials(clean.closures, event_end)
    reopenings = reopening_partials if reopening_partials is not None else \
        event_day_partials(clean.reopenings, event_end)
    if event_end is not None:
        closures = closures.where(F.col("day") <= F.lit(end))
        reopenings = reopenings.where(F.col("day") <= F.lit(end))

    accounts = clean.accounts.where(F.col("created_date") <= F.lit(end)).withColumns(
        {"day": F.col("created_date"), "account_id": F.col(ACCOUNT)})
    stacked = (
        _aligned(keyed(accounts), True, {name: name for name in _ATTRIBUTES})
        .unionByName(_aligned(folded_transactions(keyed(tx), listed), False,
                              {name: name for name in _MEASURES if name.startswith("tx_")}))
        .unionByName(_aligned(keyed(closures), False, {"c_n": "n", "c_min": "min_ts", "c_max": "max_ts"}))
        .unionByName(_aligned(keyed(reopenings), False, {"r_n": "n", "r_max": "max_ts"}))
    ).repartition(ACCOUNT).withColumn("day", F.expr(
        f"explode(IF(is_grid, {account_day_grid(listed)}, array(day)))")).withColumn(
        "day_number", F.unix_date("day")).withColumnRenamed(ACCOUNT, "account_key")

    def over(frame: str) -> str:
        return f"OVER (PARTITION BY account_key ORDER BY day_number {frame})"

    upto = over("RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
    last7 = over("RANGE BETWEEN 6 PRECEDING AND CURRENT ROW")
    last30 = over("RANGE BETWEEN 29 PRECEDING AND CURRENT ROW")
    whole = over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")
    # One expression list (a single call) with every frame over the same ordering,
    # so Spark evaluates them all in one sorted window pass.
    return stacked.selectExpr(
        "account_key", "day_number", f"account_id AS {ACCOUNT}", "day", "is_grid",
        *[name for name in _ATTRIBUTES if name != "account_id"],
        f"sum(tx_total) {upto} AS sum_total",
        f"sum(tx_rows) {upto} AS sum_rows",
        f"sum(tx_days) {upto} AS tx_days",
        f"min(tx_first) {upto} AS first_tx",
        f"max(tx_last) {upto} AS last_tx",
        f"max(tx_max) {upto} AS max_tx",
        f"sum(tx_positive) {last7} AS sum7",
        f"sum(tx_positive) {last30} AS sum30",
        f"sum(c_n) {upto} AS c_upto",
        f"sum(r_n) {upto} AS r_upto",
        f"min(c_min) {upto} AS first_closed_ts",
        f"max(c_max) {upto} AS last_closed_ts",
        f"max(r_max) {upto} AS last_reopened_ts",
        f"sum(c_n) {whole} AS c_all",
        f"sum(r_n) {whole} AS r_all",
    ).where("is_grid")


def _status_and_counts(semantics: str) -> tuple[str, str, str]:
    """SQL of status, closures and reopenings of one semantics over windowed rows."""
    c = "coalesce(c_upto, 0)"
    r = "coalesce(r_upto, 0)"
    if semantics == AS_WRITTEN:
        reopened_after = "last_reopened_ts > first_closed_ts"
        closures_out = f"copies * {c} * greatest(coalesce(r_all, 0), 1)"
        reopenings_out = f"copies * {r} * greatest(coalesce(c_all, 0), 1)"
    else:
        reopened_after = "last_reopened_ts > last_closed_ts"
        closures_out, reopenings_out = c, r
    status = (f"CASE WHEN {c} = 0 OR coalesce({reopened_after}, false) "
              "THEN 'OPEN' ELSE 'CLOSED' END")
    return status, f"CAST({closures_out} AS BIGINT)", f"CAST({reopenings_out} AS BIGINT)"


def semantics_pair(clean: CleanSources, start=DEFAULT_START, end=DEFAULT_END,
                   days=None) -> DataFrame:
    """Status and lifecycle counts of both semantics per account-day, from one window pass."""
    windowed = _windowed(clean, start, end, None, None, None, AS_WRITTEN, days)
    status_w, closures_w, reopenings_w = _status_and_counts(AS_WRITTEN)
    status_c, closures_c, reopenings_c = _status_and_counts(CORRECTED)
    return windowed.selectExpr(
        "day AS metric_date", ACCOUNT,
        f"{status_w} AS status_as_written", f"{status_c} AS status_corrected",
        f"{closures_w} AS closures_as_written", f"{closures_c} AS closures_corrected",
        f"{reopenings_w} AS reopenings_as_written", f"{reopenings_c} AS reopenings_corrected")


def _project(windowed: DataFrame, semantics: str, *more: str) -> DataFrame:
    """The snapshot's columns from windowed rows, followed by the columns ``more`` as they are."""
    status, closures_out, reopenings_out = _status_and_counts(semantics)
    columns = {
        "metric_date": "day",
        ACCOUNT: ACCOUNT,
        "user_id_hashed": "user_id_hashed",
        "account_type": account_type_label_sql("account_type"),
        "created_ts": "created_ts",
        "first_closed_ts": "first_closed_ts",
        "last_reopened_ts": "last_reopened_ts",
        "current_status": status,
        "total_closures": closures_out,
        "total_reopenings": reopenings_out,
        "days_active": "CAST(datediff(day, created_date) AS BIGINT)",
        "total_transactions": "CAST(coalesce(sum_total, 0) AS BIGINT)",
        "total_transaction_days": "CAST(coalesce(tx_days, 0) AS BIGINT)",
        "first_transaction_date": "first_tx",
        "last_transaction_date": "last_tx",
        "avg_daily_transactions": round_ratio_sql("sum_total", "sum_rows", 2),
        "max_daily_transactions": "CAST(coalesce(max_tx, 0) AS BIGINT)",
        "transactions_last_7d": "CAST(coalesce(sum7, 0) AS BIGINT)",
        "transactions_last_30d": "CAST(coalesce(sum30, 0) AS BIGINT)",
        "days_since_last_transaction": "CAST(datediff(day, last_tx) AS BIGINT)",
        "last_closed_ts": "last_closed_ts",
    }
    return windowed.selectExpr(*[f"{columns[name]} AS {name}"
                                 for name in snapshot_columns(semantics)], *more)
