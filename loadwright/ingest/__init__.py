"""Streaming ingestion of JSON messages into a log table partitioned by load month and date."""
