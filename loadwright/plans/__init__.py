"""Backfill planning: determine which periods are requested and which are already loaded."""
