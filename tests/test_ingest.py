import re
from dataclasses import replace
from datetime import timedelta

import pytest

from loadwright.functions.times import timestamp_literal
from loadwright.ingest.journal import aggregate_journal, ingest_with_journal
from loadwright.ingest.log import ingest_all_messages
from loadwright.ingest.positions import resume_from_offsets, get_committed_offsets
from loadwright.ingest.quarantine import (
    LENIENT_RULES,
    ingest_valid_messages,
    reprocess_quarantine,
)
from loadwright.ingest.queries import create_ingestion_config
from loadwright.ingest.reload import ingest_new_payloads
from loadwright.schemas import CONSUMER_COMMITS_SCHEMA, LOG_PARTITIONS, PAYLOAD_SCHEMA
from loadwright.session import create_local_dataframe
from loadwright.sources.messages import build_start_offset_filter
from loadwright.streaming.job import wait_for_available_data
from loadwright.tables.table import Table
from tests.support import (
    NOON,
    bag,
    crash_on_call,
    list_data_files,
    crash_before_checkpoint_commit,
    message,
    get_executed_plan,
    staged_plans,
)

VALID_PAYLOAD = {"client_id": "1", "start_date": "2022-07-01"}


@pytest.fixture
def ingestion(workspace, inbox):
    return replace(
        create_ingestion_config(workspace, inbox.source),
        clock=timestamp_literal("2022-07-31 21:00"),
    )


@pytest.mark.parametrize(
    "name", ["source", "topics", "output_table", "output_path", "checkpoint"]
)
def test_rejects_missing_required_setting(ingestion, name):
    with pytest.raises(ValueError, match=name):
        replace(ingestion, **{name: None})


def test_each_run_appends_only_new_messages(ingestion, inbox):
    inbox.deliver(
        message(0, {"soc": "A"}), message(0, {"soc": "X"}, topic="svc.orders.test")
    )
    ingest_all_messages(ingestion).drain()
    [first_file] = list_data_files(ingestion.log)
    assert first_file.startswith("update_month=2022-08-01/update_date=2022-08-01/part-")

    ingest_all_messages(ingestion).drain()
    assert list_data_files(ingestion.log) == {first_file}

    inbox.deliver(message(1, {"soc": "A"}), message(2))
    ingest_all_messages(
        replace(ingestion, clock=timestamp_literal("2022-08-02"))
    ).drain()
    assert bag(ingestion.log.read(), "soc") == {"A": 2, None: 1}
    assert first_file in list_data_files(ingestion.log)


def test_retry_on_later_day_does_not_duplicate_written_batch(ingestion, inbox):
    inbox.deliver(message(0, {"soc": "A"}), message(0, {"soc": "A"}))
    crash_before_checkpoint_commit(ingest_all_messages(ingestion))
    inbox.deliver(message(1, {"soc": "B"}))
    ingest_all_messages(
        replace(ingestion, clock=timestamp_literal("2022-09-09"))
    ).drain()
    assert bag(ingestion.log.read(), "soc") == {"A": 2, "B": 1}


def test_new_checkpoint_is_not_treated_as_replay(ingestion, inbox, workspace):
    inbox.deliver(message(0))
    ingest_all_messages(ingestion).drain()
    ingest_all_messages(
        replace(ingestion, checkpoint=workspace.path("another"))
    ).drain()
    assert ingestion.log.read().count() == 2


def test_each_batch_is_readable_while_stream_runs(spark, ingestion, inbox):
    with ingest_all_messages(ingestion).running(timedelta(milliseconds=50)) as stream:
        for offset in range(3):
            inbox.deliver(message(offset))
            wait_for_available_data(stream)
            assert spark.table(ingestion.output_table).count() == offset + 1
    assert not stream.isActive


def test_payload_schema_evolution_does_not_rewrite_files(ingestion, inbox):
    files = set()
    for offset, schema in enumerate(
        [PAYLOAD_SCHEMA, f"{PAYLOAD_SCHEMA}, channel string", PAYLOAD_SCHEMA]
    ):
        inbox.deliver(message(offset, {"soc": offset, "channel": "app"}))
        ingest_all_messages(replace(ingestion, payload_schema=schema)).drain()
        assert files < (files := list_data_files(ingestion.log))
    channels = dict(ingestion.log.read().select("soc", "channel").collect())
    assert channels == {"0": None, "1": "app", "2": None}


def test_crash_between_log_and_quarantine_writes_creates_no_duplicates(
    ingestion, inbox, workspace
):
    quarantine = workspace.table("quarantine", LOG_PARTITIONS)
    # The malformed key and body are synthetic test data.
    inbox.deliver(message(0, VALID_PAYLOAD), message(1, b"\xff{", key=b"\xfe"))
    with crash_on_call(Table, "append_once", 2):
        ingest_valid_messages(ingestion, quarantine).drain()
    crash_before_checkpoint_commit(ingest_valid_messages(ingestion, quarantine))
    ingest_valid_messages(ingestion, quarantine).drain()
    assert bag(ingestion.log.read(), "msg_offset") == {0: 1}
    quarantined = bag(quarantine.read(), "msg_key", "msg_value", "verdict")
    assert quarantined == {(b"\xfe", b"\xff{", "malformed"): 1}


@pytest.mark.parametrize("step", ["_overwrite", "append_once", "drop"])
def test_quarantine_reprocessing_moves_messages_exactly_once_after_crash(
    ingestion, inbox, workspace, step
):
    quarantine = workspace.table("quarantine", LOG_PARTITIONS)
    log = ingestion.log
    dotted_date_msg = message(1, {"client_id": " 1", "start_date": "01.07.2022"})
    inbox.deliver(
        message(0, VALID_PAYLOAD),
        dotted_date_msg,
        dotted_date_msg,
        message(2, {"client_id": "1 "}),
    )
    ingest_valid_messages(ingestion, quarantine).drain()
    files_before = list_data_files(log)
    with crash_on_call(Table, step):
        reprocess_quarantine(quarantine, log, LENIENT_RULES)
    reprocess_quarantine(quarantine, log, LENIENT_RULES)
    assert bag(log.read(), "client_id") == {
        "1": 1,
        " 1": 2,
    } and files_before < list_data_files(log)
    assert bag(quarantine.read(), "verdict") == {"bad_start": 1}

    files = list_data_files(log), list_data_files(quarantine)
    reprocess_quarantine(quarantine, log, LENIENT_RULES)
    assert (list_data_files(log), list_data_files(quarantine)) == files


def test_journal_records_each_rate_limited_batch_once(ingestion, inbox, workspace):
    journal = workspace.table("journal")
    for offset, body in enumerate([VALID_PAYLOAD, None, VALID_PAYLOAD]):
        inbox.deliver(message(offset, body))
    rate_limited_config = replace(
        ingestion, source=replace(inbox.source, max_files_per_batch=1)
    )
    crash_before_checkpoint_commit(ingest_with_journal(rate_limited_config, journal))
    ingest_with_journal(rate_limited_config, journal).drain()
    assert bag(journal.read(), "batch_id", "rows_loaded") == {
        (0, 1): 1,
        (1, 1): 1,
        (2, 1): 1,
    }
    assert aggregate_journal(journal.read()).collect() == [
        ("svc.orders", 0, 3, 1, 0, 3)
    ]
    assert ingestion.log.read().count() == 3


def test_reloading_topics_deduplicates_payloads(ingestion, inbox, workspace):
    inbox.deliver(
        message(0, VALID_PAYLOAD),
        message(1, VALID_PAYLOAD),
        message(2),
        message(3, b"{}"),
    )
    ingest_new_payloads(ingestion).drain()
    files = list_data_files(ingestion.log)
    ingest_new_payloads(
        replace(ingestion, checkpoint=workspace.path("another"))
    ).drain()
    assert bag(ingestion.log.read(), "client_id") == {"1": 1, None: 1}
    assert list_data_files(ingestion.log) == files


def test_resume_honours_offset_rewind_and_commits_new_offsets(
    spark, ingestion, inbox, workspace
):
    history = [
        ("loader", batch_id, "svc.orders", 0, offset, NOON)
        for batch_id, offset in [(1, 9), (2, 5)]
    ]
    commits = workspace.table_of(
        "commits", create_local_dataframe(spark, history, CONSUMER_COMMITS_SCHEMA)
    )
    inbox.deliver(message(4), message(7), message(0, partition=1))
    inbox.deliver(message(5), message(7))
    rate_limited_config = replace(
        ingestion, source=replace(inbox.source, max_files_per_batch=1)
    )
    for checkpoint in ("first", "second"):
        new_checkpoint_config = replace(
            rate_limited_config, checkpoint=workspace.path(checkpoint)
        )
        resume_from_offsets(new_checkpoint_config, commits, "loader")
        assert bag(ingestion.log.read(), "msg_offset") == {5: 1, 7: 1, 0: 1}
        offsets_df = get_committed_offsets(commits.read()).select(
            "msg_partition", "next_offset"
        )
        assert dict(offsets_df.collect()) == {0: 8, 1: 1}


def test_resume_pushes_down_offset_filter_and_prunes_old_partitions(
    spark, ingestion, inbox, workspace
):
    commits = workspace.table("commits")
    inbox.deliver(message(4))
    resume_from_offsets(ingestion, commits, "loader")
    inbox.deliver(message(5))
    inbox.deliver(message(5), message(6))
    later_config = replace(
        ingestion,
        source=replace(inbox.source, max_files_per_batch=2),
        checkpoint=workspace.path("new"),
        clock=timestamp_literal("2022-09-09"),
    )
    with staged_plans() as batch_plans:
        resume_from_offsets(later_config, commits, "loader")
    assert bag(ingestion.log.read(), "msg_offset") == {4: 1, 5: 1, 6: 1}
    [partition_filter] = set(
        re.findall(r"PartitionFilters: \[([^]]+)]", batch_plans[-1])
    )
    assert "2022-09-09" in partition_filter and "2022-08-01" not in partition_filter

    unread_df = spark.read.parquet(str(inbox.folder)).filter(
        build_start_offset_filter({("t", 0): 5})
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,5\)",
        get_executed_plan(unread_df),
    )
