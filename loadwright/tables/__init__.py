"""Partitioned Parquet catalog tables with idempotent writes."""
