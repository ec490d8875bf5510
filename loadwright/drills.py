"""Fault injection helpers for testing job recovery on a copy of the data."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.streaming.job import StreamJob
from loadwright.tables.staging import BatchId

INJECTED_FAILURE_MESSAGE = "stopped on purpose by a recovery drill"


def inject_failure_before_commit(job: StreamJob) -> StreamJob:
    """Return a copy of the job that fails between writing and committing its first batch."""

    def write_then_fail(batch_df: DataFrame, batch_id: BatchId) -> None:
        job.write_batch(batch_df, batch_id)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    return replace(job, write_batch=write_then_fail)


def inject_failure_at_row(df: DataFrame, condition: Column) -> DataFrame:
    """Return a DataFrame that fails the job when a task evaluates a row matching `condition`."""
    first_column = df.columns[0]
    error_expr = F.raise_error(INJECTED_FAILURE_MESSAGE)
    return df.withColumn(
        first_column, F.when(condition, error_expr).otherwise(F.col(first_column))
    )


@contextmanager
def expect_planned_stop() -> Iterator[None]:
    """Suppress injected failures and propagate all other exceptions."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if INJECTED_FAILURE_MESSAGE not in str(error):
            raise
