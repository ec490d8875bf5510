"""Verify that recovery drills and replays trigger the scenarios they are meant to simulate."""

from contextlib import contextmanager

import pytest

from loadwright.backfill import queries as backfill
from loadwright.drills import INJECTED_FAILURE_MESSAGE, expect_planned_stop
from loadwright.ingest import queries as ingest
from loadwright.schemas import ENVELOPE_SCHEMA
from loadwright.session import create_local_dataframe
from loadwright.sources.replay import Replay
from tests.support import bag, message, minutes


@pytest.mark.parametrize(
    ("module", "drill"),
    [
        (ingest, ingest.ingest_log_crash_restart),
        (backfill, backfill.backfill_history_restart),
    ],
)
def test_drill_triggers_injected_failure(spark, odd_folder, monkeypatch, module, drill):
    failures = []

    @contextmanager
    def require_injected_failure():
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE) as exc_info:
            yield
        failures.append(exc_info)

    monkeypatch.setattr(module, "expect_planned_stop", require_injected_failure)
    drill(spark, odd_folder)
    assert len(failures) == 1


def test_drill_propagates_unexpected_errors(spark):
    with pytest.raises(Exception, match="something else"), expect_planned_stop():
        spark.sql("SELECT raise_error('something else')").collect()


def test_replay_preserves_late_arrivals(spark, workspace):
    days = [0, 1, 1, 2, 2, 0]
    messages = [
        message(offset, at=minutes(day * 24 * 60)) for offset, day in enumerate(days)
    ]
    with Replay.as_arrived(
        workspace, create_local_dataframe(spark, messages, ENVELOPE_SCHEMA)
    ) as replay:
        reader = spark.read.option("recursiveFileLookup", True)
        cumulative_offsets = [
            sorted(bag(reader.parquet(replay.landing.uri), "msg_offset"))
            for _ in replay
        ]
    assert cumulative_offsets == [[0], [0, 1, 2], [0, 1, 2, 3, 4, 5]]
    assert not replay.landing.exists()
