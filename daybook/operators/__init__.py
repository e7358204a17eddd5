"""DataFrame operators: snapshot, metrics, KPI, fact, views and reports."""
