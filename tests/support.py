"""Builders and comparisons that the tests share."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from loadwright.drills import INJECTED_FAILURE_MESSAGE, inject_failure_before_commit
from loadwright.schemas import ENVELOPE_SCHEMA
from loadwright.session import with_settings
from loadwright.sources.dataset import TABLE_SCHEMAS, table_path
from loadwright.sources.messages import FileSource
from loadwright.streaming.job import StreamJob
from loadwright.tables.table import Table
from loadwright.workspace import Steps
from tests.odd_tables import write_parquet

NOON = datetime(2022, 7, 1, 12)


def minutes(past_noon: float) -> datetime:
    return NOON + timedelta(minutes=past_noon)


def message(
    offset, body=None, *, key=b"1", topic="svc.orders", partition=0, at=NOON
) -> tuple:
    """An envelope; a body given as a dictionary is sent as JSON."""
    value = json.dumps(body).encode() if isinstance(body, dict) else body
    return key, value, topic, partition, offset, at, 0


def make_log_row(
    client_id, loaded: str, soc="A", service="tv", start=None, end=None
) -> tuple:
    at = datetime.fromisoformat(loaded)
    return service, soc, end, client_id, start, at, f"{at:%Y-%m}-01", f"{at:%Y-%m-%d}"


class FileStreamSource:
    """A folder in which a test lets files of rows arrive."""

    def __init__(self, parent: Path, schema: str = ENVELOPE_SCHEMA):
        self.folder = parent / "inbox"
        self.schema = schema
        self.folder.mkdir()
        self.source = FileSource(str(self.folder))

    def deliver(self, *rows: tuple) -> None:
        name = f"{len(list(self.folder.iterdir())):04}.parquet"
        write_parquet(self.folder / f".{name}", list(rows), self.schema)
        (self.folder / f".{name}").rename(self.folder / name)


class SimulatedCrash(Exception):
    """Stands for the death of the process."""


@contextmanager
def crash_on_call(owner: type, method: str, call: int = 1):
    """Expect the block to die as it is about to call the method for the given time."""
    original, calls = getattr(owner, method), count(1)

    def fragile(*arguments, **keywords):
        if next(calls) == call:
            raise SimulatedCrash("simulated crash")
        return original(*arguments, **keywords)

    died = pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="simulated crash"
    )
    with pytest.MonkeyPatch.context() as patch, died:
        patch.setattr(owner, method, fragile)
        yield


def crash_before_checkpoint_commit(job: StreamJob) -> None:
    """Write the next batch and die, so that the next run is offered the same batch again."""
    with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
        inject_failure_before_commit(job).drain()


def force_skew_handling():
    """Let a few hundred rows take the paths that are meant for very busy keys."""
    return mock.patch.multiple(
        "loadwright.operators.skew", SAMPLED_FRACTION=1.0, MIN_BUSY_ROWS=0
    )


def bag(rows: DataFrame, *columns: str) -> Counter:
    """The rows as a multiset of tuples, or of plain values if one column is named."""
    fetched = (rows.select(*columns) if columns else rows).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in fetched)


def list_data_files(table: Table) -> set[str]:
    """The table's files by relative path. Spark never reuses a name, so a rewrite shows."""
    root = uri_to_local_path(table.path)
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


def get_rewritten_partitions(before: set[str], after: set[str]) -> set[str]:
    """The last partition value of every folder whose files changed."""
    return {Path(path).parent.name.partition("=")[2] for path in before ^ after}


def uri_to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(rows: DataFrame) -> int:
    """Compute the rows, and count what all the shuffles of their plan wrote."""

    def written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        own = metric.get().value() if metric.isDefined() else 0
        return own + sum(
            written(children.apply(number)) for number in range(children.size())
        )

    with with_settings(rows, {"spark.sql.adaptive.enabled": "false"}) as fixed:
        fixed.collect()
        return written(fixed._jdf.queryExecution().executedPlan())


@contextmanager
def staged_plans() -> Iterator[list[str]]:
    """Gathers the physical plan of everything that tables are given to stage during the block."""
    plans, stage = [], Table._stage

    def record(table, rows, *arguments):
        with with_settings(
            rows, {"spark.sql.maxMetadataStringLength": "10000"}
        ) as unabridged:
            plans.append(get_executed_plan(unabridged))
        return stage(table, rows, *arguments)

    with mock.patch.object(Table, "_stage", record):
        yield plans


@contextmanager
def step_tables() -> Iterator[list[Counter]]:
    """Gathers the rows of every working table that is written during the block."""
    tables, write = [], Steps.write

    def record(steps, rows, path):
        write(steps, rows, path)
        tables.append(bag(steps.spark.read.schema(rows.schema).parquet(path)))

    with mock.patch.object(Steps, "write", record):
        yield tables


def database(folder: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB that sees the folder's tables, and the given results, by name."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(folder, name)).create_view(name)
    for name, rows in results.items():
        connection.register(name, rows.toArrow())
    return connection


def assert_matches_sql(rows: DataFrame, folder: str, sql: str) -> None:
    """Equal names, types and rows, copies included. Fractions are compared to nine digits."""
    connection = database(folder, result=rows)
    actual = connection.table("result")
    expected = connection.sql(sql)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    actual_rows = _to_normalized_multiset(actual.fetchall())
    expected_rows = _to_normalized_multiset(expected.fetchall())
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not unexpected and not missing
    ), f"{list(unexpected)[:3]} instead of {list(missing)[:3]}"


def _to_normalized_multiset(rows: list[tuple]) -> Counter:
    return Counter(
        tuple(
            f"{value:.9g}" if isinstance(value, float) else repr(value) for value in row
        )
        for row in rows
    )
