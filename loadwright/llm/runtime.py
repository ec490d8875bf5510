"""Execution helpers for corpus operators: steps, grouped Python UDFs and size-aware lookup joins."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.operators.skew import salted_join
from loadwright.tasks import Steps, ship_library

__all__ = ["Steps", "look_up", "per_group", "ship_library"]

# With a few numeric columns, a broadcast table of this many rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def per_group(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Run `applyInArrow` with any callable, wrapping it because Spark needs a plain signature."""
    return groups.applyInArrow(lambda table: func(table), schema)


def look_up(
    facts: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized lookup table: broadcast if small, else salt skewed keys."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return facts.join(F.broadcast(lookup), join_key, how)
    return salted_join(facts, lookup, [join_key], how)
