"""Resolve the days or months requested for a run. Period lists are bounded by the date range."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.dates import is_month_key, previous_month
from loadwright.functions.times import timestamp_literal, utc_now
from loadwright.operators.bounded import collect_bounded
from loadwright.session import require_arguments


@dataclass(frozen=True)
class Period:
    """A day or month, identified by its source and target partition keys."""

    source_key: str
    target_key: str


def month_periods(months: Iterable[str]) -> list[Period]:
    """Build periods from yyyy-MM-01 months, using the same key for source and target."""
    months = list(dict.fromkeys(months))
    for month in months:
        if date.fromisoformat(month).replace(day=1).isoformat() != month:
            raise ValueError(f"{month!r} is not a month of the form yyyy-MM-01")
    return [Period(month, month) for month in months]


def day_periods(
    spark: SparkSession,
    first: date,
    last: date,
    source_pattern: str,
    target_pattern: str,
) -> list[Period]:
    """Build daily periods from `first` to `last` inclusive, formatted with Spark date patterns."""
    require_arguments(
        first=first,
        last=last,
        source_pattern=source_pattern,
        target_pattern=target_pattern,
    )
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    formatted_dates = spark.range(0, (last - first).days + 1, numPartitions=1).select(
        F.date_format(day, source_pattern), F.date_format(day, target_pattern)
    )
    periods = [Period(*row) for row in collect_bounded(formatted_dates)]
    source_keys = {p.source_key for p in periods}
    target_keys = {p.target_key for p in periods}
    if not len(source_keys) == len(target_keys) == len(periods):
        raise ValueError(
            "both partition patterns must give every day a name of its own"
        )
    return periods


def last_closed_month(spark: SparkSession, clock: datetime | None = None) -> str:
    """Return the calendar month before `clock`, which defaults to the current UTC time."""
    month = previous_month(utc_now() if clock is None else timestamp_literal(clock))
    return spark.range(0, 1, numPartitions=1).select(month.cast("string")).first()[0]


def source_months(snapshots: DataFrame, since: date) -> list[str]:
    """Return the valid month keys in the source on or after `since`, in ascending order."""
    month = F.col("snapshot_month")
    months = snapshots.filter(month >= since.isoformat()).select(month).distinct()
    return sorted(row[0] for row in collect_bounded(months.filter(is_month_key(month))))
