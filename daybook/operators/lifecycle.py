"""Account status history: periods of constant open or closed status.

Status only changes at event instants, so the history is built from the
events alone: one row per account and event timestamp (repeats collapse),
a running maximum of closure and reopening times per account, the status
after each instant, and a new period wherever the status changes.  Windows
are partitioned by account and hold one row per distinct event instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.sources.ingest import ACCOUNT, CleanSources


def status_after(last_closed, last_reopened):
    """CLOSED when a closure exists and no reopening is strictly later; else OPEN."""
    closed = last_closed.isNotNull() & (last_reopened.isNull() | (last_reopened <= last_closed))
    return F.when(closed, "CLOSED").otherwise("OPEN")


def account_status_history(clean: CleanSources) -> DataFrame:
    """One row per maximal period of constant status from each account's creation."""
    events = (clean.closures.select(ACCOUNT, "ts", F.lit(True).alias("is_close"))
              .unionByName(clean.reopenings.select(ACCOUNT, "ts", F.lit(False).alias("is_close"))))
    accounts = clean.accounts.select(ACCOUNT, "user_id_hashed", "created_ts")
    known = events.join(accounts.select(ACCOUNT), ACCOUNT, "left_semi")
    # The creation instant is one more point in time whose status we need.
    instants = (known.select(ACCOUNT, "ts",
                             F.when(F.col("is_close"), F.col("ts")).alias("close_ts"),
                             F.when(~F.col("is_close"), F.col("ts")).alias("reopen_ts"))
                .unionByName(accounts.select(ACCOUNT, F.col("created_ts").alias("ts"),
                                             F.lit(None).cast("timestamp").alias("close_ts"),
                                             F.lit(None).cast("timestamp").alias("reopen_ts")))
                .groupBy(ACCOUNT, "ts")
                .agg(F.max("close_ts").alias("close_ts"), F.max("reopen_ts").alias("reopen_ts")))
    upto = (Window.partitionBy(ACCOUNT).orderBy("ts")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = instants.select(
        ACCOUNT, "ts",
        status_after(F.max("close_ts").over(upto), F.max("reopen_ts").over(upto))
        .alias("status"))
    with_created = running.join(accounts, ACCOUNT).where(F.col("ts") >= F.col("created_ts"))
    ordered = Window.partitionBy(ACCOUNT).orderBy("ts")
    changes = (with_created
               .withColumn("_previous", F.lag("status").over(ordered))
               .where(F.col("_previous").isNull() | (F.col("_previous") != F.col("status"))))
    periods = Window.partitionBy(ACCOUNT).orderBy("ts")
    return changes.select(
        ACCOUNT, "user_id_hashed",
        F.row_number().over(periods).cast("int").alias("period_number"),
        "status",
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(periods).alias("valid_to"),
    )


# Reference SQL (DuckDB dialect) for the status history, a test aid: the status is evaluated
# at the opening time and at every later event time, and the periods are the runs of equal
# status between those instants.
ACCOUNT_STATUS_HISTORY_SQL = """
WITH keyed AS (
  SELECT * FROM account_created
  WHERE account_id_hashed IS NOT NULL AND user_id_hashed IS NOT NULL AND created_ts IS NOT NULL
),
distinct_rows AS (SELECT DISTINCT account_id_hashed, user_id_hashed, account_type, created_ts FROM keyed),
accepted AS (
  SELECT * FROM distinct_rows
  WHERE account_id_hashed IN (SELECT account_id_hashed FROM distinct_rows GROUP BY 1 HAVING count(*) = 1)
),
cl AS (SELECT DISTINCT account_id_hashed, closed_ts AS ts FROM account_closed
       WHERE account_id_hashed IS NOT NULL AND closed_ts IS NOT NULL),
ro AS (SELECT DISTINCT account_id_hashed, reopened_ts AS ts FROM account_reopened
       WHERE account_id_hashed IS NOT NULL AND reopened_ts IS NOT NULL),
points AS (
  SELECT account_id_hashed, created_ts AS t FROM accepted
  UNION
  SELECT e.account_id_hashed, e.ts FROM (SELECT * FROM cl UNION ALL SELECT * FROM ro) e
  JOIN accepted a USING (account_id_hashed) WHERE e.ts > a.created_ts
),
latest AS (
  SELECT p.account_id_hashed, p.t,
         (SELECT max(c.ts) FROM cl c WHERE c.account_id_hashed = p.account_id_hashed AND c.ts <= p.t)
           AS lc
  FROM points p
),
status AS (
  SELECT account_id_hashed, t,
         CASE WHEN lc IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM ro r WHERE r.account_id_hashed = l.account_id_hashed
                  AND r.ts > l.lc AND r.ts <= l.t)
              THEN 'CLOSED' ELSE 'OPEN' END AS status
  FROM latest l
),
changes AS (
  SELECT *, lag(status) OVER (PARTITION BY account_id_hashed ORDER BY t) AS previous FROM status
)
SELECT c.account_id_hashed, a.user_id_hashed,
       CAST(row_number() OVER (PARTITION BY c.account_id_hashed ORDER BY c.t) AS INTEGER)
         AS period_number,
       c.status, c.t AS valid_from,
       lead(c.t) OVER (PARTITION BY c.account_id_hashed ORDER BY c.t) AS valid_to
FROM changes c JOIN accepted a USING (account_id_hashed)
WHERE c.previous IS NULL OR c.previous <> c.status
"""
