"""daybook: account lifecycle and transaction analytics on Spark.

The package turns four raw bank-warehouse feeds (account openings, closures,
reopenings and daily transaction counts) into point-in-time daily account
snapshots, daily metrics, a 7-day active-users KPI, a transaction fact table,
analyst views and dashboard datasets.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own relational operators, so
Catalyst plans it and the work scales out with the cluster.

Sub-packages:

* ``daybook.sources``   - declared schemas, raw readers, ingest and data quality.
* ``daybook.functions`` - Column expressions: labels, calendar parts, rounding.
* ``daybook.operators`` - snapshot, metrics, KPI, fact, views and reports.
* ``daybook.plans``     - warehouse loads: backfill, refresh, resume, reloads.
* ``daybook.streaming`` - incremental versions of the loads over file streams.
"""

from daybook.session import build_session, storage_root

__all__ = ["build_session", "storage_root"]
