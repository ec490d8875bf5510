"""Collect and broadcast operations guarded by a row limit."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

MAX_METADATA_ROWS = 200_000


def collect_bounded(df: DataFrame, limit: int = MAX_METADATA_ROWS) -> list[Row]:
    """Collect partition or period metadata. Raise rather than truncate if it exceeds `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows of {df.columns}")
    return rows


def broadcast_if_small(df: DataFrame, limit: int = MAX_METADATA_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow table of at most `limit` rows; otherwise return it as is."""
    return F.broadcast(df) if df.count() <= limit else df
