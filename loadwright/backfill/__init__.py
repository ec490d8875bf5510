"""Backfill marts from snapshot history, one row per client and period, skipping loaded periods."""
