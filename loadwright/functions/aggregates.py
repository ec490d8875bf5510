"""Aggregate functions for pre-aggregated rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_where(weight: Column | str, condition: Column) -> Column:
    """Sum `weight` over rows matching `condition`, as a weighted `count_if`."""
    weight = F.col(weight) if isinstance(weight, str) else weight
    return F.sum(F.when(condition, weight).otherwise(0))
