"""Warehouse loads: partitioned writes, backfills, refreshes and reloads."""
