"""Backfill job that appends the requested periods missing from a target table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import batched
from logging import getLogger
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.backfill.versions import daily_mart_rows, monthly_mart_rows
from loadwright.plans.periods import (
    Period,
    day_periods,
    last_closed_month,
    month_periods,
    source_months,
)
from loadwright.session import create_local_dataframe, require_arguments
from loadwright.tables.table import Table

logger = getLogger(__name__)

RowBuilder = Callable[[DataFrame, Sequence[Period]], DataFrame]


class PeriodResult(NamedTuple):
    """Backfill result for one period: `skipped`, `loaded`, or `empty` (no rows to load)."""

    period: str
    status: str
    rows_found: int
    rows_written: int


@dataclass(frozen=True)
class Backfill:
    """Loads a partitioned target table from a source table, both identified by catalog name.

    Periods that already have rows in the target are skipped; periods that produce no rows are
    retried on the next run. Up to `periods_per_commit` periods are computed in one pass and
    committed together, so an interrupted run keeps completed batches and leaves no partial loads.
    Each run's results are returned, and appended to `logging_table` if it is set.
    """

    spark: SparkSession
    source_table: str
    target_table: str
    target_path: str
    logging_table: Table | None = None
    periods_per_commit: int = 36
    legacy_parquet: bool = True

    def __post_init__(self) -> None:
        require_arguments(
            source_table=self.source_table,
            target_table=self.target_table,
            target_path=self.target_path,
        )

    def load_months(self, months: Sequence[str]) -> list[PeriodResult]:
        """Load the given months, each formatted as yyyy-MM-01."""
        require_arguments(months=months)
        return self.load(month_periods(months), "mondate", monthly_mart_rows)

    def load_previous_month(
        self, run_time: datetime | None = None
    ) -> list[PeriodResult]:
        """Load the last closed month. Intended for a monthly schedule."""
        return self.load_months([last_closed_month(self.spark, run_time)])

    def load_history(self, since: date) -> list[PeriodResult]:
        """Load every month in the source from `since` onwards."""
        months = source_months(self.spark.table(self.source_table), since)
        return self.load(month_periods(months), "mondate", monthly_mart_rows)

    def load_days(
        self, first: date, last: date, source_pattern: str, target_pattern: str
    ) -> list[PeriodResult]:
        """Load a date range from the daily feed, using the given partition date formats."""
        periods = day_periods(self.spark, first, last, source_pattern, target_pattern)
        return self.load(periods, "load_day", daily_mart_rows)

    def load(
        self, periods: Sequence[Period], partition_column: str, build_rows: RowBuilder
    ) -> list[PeriodResult]:
        """Load periods of any granularity, using `build_rows` to transform the source."""
        source = self.spark.table(self.source_table)
        target = Table(
            self.spark,
            self.target_table,
            self.target_path,
            [partition_column],
            self.legacy_parquet,
        )
        target.prepare(build_rows(source, periods).schema)

        existing_counts = _count_rows_by_period(target, periods)
        missing_periods = [period for period in periods if not existing_counts[period]]
        for batch in batched(missing_periods, self.periods_per_commit):
            # Rebalance multi-period batches, or every task writes a small file per period.
            target.append_once(build_rows(source, batch), rebalance=len(batch) > 1)
        written_counts = _count_rows_by_period(target, missing_periods)

        results = [
            _build_period_result(
                period, existing_counts[period], written_counts.get(period, 0)
            )
            for period in periods
        ]
        self._report(results, partition_column)
        return results

    def _report(self, results: list[PeriodResult], partition_column: str) -> None:
        for result in results:
            logger.info(
                "%s, %s: %s (%d rows found, %d written)", self.target_table, *result
            )
        if self.logging_table is None:
            return
        schema = (
            f"run_no int, {partition_column} string, status string, "
            "rows_found bigint, rows_written bigint"
        )
        self.logging_table.prepare(schema)
        run_no = (self.logging_table.read().agg(F.max("run_no")).first()[0] or 0) + 1
        rows = [(run_no, *result) for result in results]
        self.logging_table.append(create_local_dataframe(self.spark, rows, schema))


def _count_rows_by_period(
    target: Table, periods: Sequence[Period]
) -> dict[Period, int]:
    """Count target rows per period, since a partition listed in the catalog may be empty."""
    counts = target.row_counts([(period.target_key,) for period in periods])
    return {period: counts.get((period.target_key,), 0) for period in periods}


def _build_period_result(
    period: Period, rows_found: int, rows_written: int
) -> PeriodResult:
    if rows_found:
        return PeriodResult(period.target_key, "skipped", rows_found, 0)
    return PeriodResult(
        period.target_key, "loaded" if rows_written else "empty", 0, rows_written
    )
