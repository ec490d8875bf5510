import pytest

from loadwright.cli import main
from loadwright.reports.queries import consumer_lag
from loadwright.sources.dataset import create_log_copy, register_table
from tests.support import bag, list_data_files, message, minutes


def run(command: str) -> None:
    main(command.split())


@pytest.mark.parametrize(
    "command",
    [
        "ingest --files inbox --topics orders --output-table log --checkpoint checkpoint",
        "backfill --source-table snapshots --target-table mart --target-path mart",
    ],
)
def test_exits_on_missing_required_argument(command, capsys):
    with pytest.raises(SystemExit):
        run(command)
    assert "required" in capsys.readouterr().err


def test_ingest_twice_then_compact_files(workspace, inbox):
    log = workspace.table("log")
    journal = workspace.table("journal")
    for offset in range(2):
        inbox.deliver(message(offset, {"soc": "A"}))
        run(
            f"ingest --files {inbox.folder} --topics svc.orders --output-table {log.name} "
            f"--output-path {log.path} --checkpoint {workspace.path('checkpoint')} "
            f"--journal {journal.name} {journal.path}"
        )
    run(f"compact-files --table {log.name}")
    assert bag(log.read(), "soc") == {"A": 2} and journal.read().count() == 2
    assert len(list_data_files(log)) == len(bag(log.read(), "update_date"))


def test_backfill_and_mart_maintenance_commands(workspace, odd_folder):
    source_table = register_table(workspace, odd_folder, "client_snapshots")
    feed_table = register_table(workspace, odd_folder, "daily_snapshots")
    mart, runs, audit = (workspace.table(name) for name in ("mart", "runs", "audit"))
    run(
        f"backfill --source-table {source_table} --target-table {mart.name} --target-path {mart.path} "
        f"--since 2022-08-01 --logging-table {runs.name} {runs.path}"
    )
    assert bag(runs.read(), "status") == {"loaded": 2}
    loaded_rows = bag(mart.read())

    run(
        f"erase --tables {mart.name} --feed-table {feed_table} --departed-by 2022-10-31 "
        f"--audit {audit.name} {audit.path}"
    )
    assert (
        sum(bag(audit.read(), "rows_after").elements())
        == mart.read().count()
        < loaded_rows.total()
    )
    run(f"refresh-mart --table {mart.name} --source-table {source_table}")
    run(f"repair-mart --table {mart.name}")
    assert bag(mart.read()) == loaded_rows


def test_backfill_daily_loads_date_range(workspace, odd_folder):
    feed_table = register_table(workspace, odd_folder, "daily_snapshots")
    mart = workspace.table("mart")
    run(
        f"backfill-daily --source-table {feed_table} --target-table {mart.name} "
        f"--target-path {mart.path} --since 2022-10-31 --until 2022-11-02"
    )
    assert set(bag(mart.read(), "load_day")) == {"2022-10-31", "2022-11-01"}


def test_retention(workspace, odd_folder):
    log = create_log_copy(workspace, odd_folder)
    archive_path = workspace.path("archive")
    run(
        f"archive --table {log.name} --archive-path {archive_path} --keep-days 1 --today 2022-06-03"
    )
    assert log.partitions() == {("2022-06-01", "2022-06-03")}


@pytest.mark.parametrize(
    "command",
    [
        "deduplicate",
        "count-hourly",
        "track-sessions",
        "enrich --mart-table {mart}",
        "track-terms --buckets 2 --state {state.name} {state.path}",
        "watch-silences --state {state.name} {state.path}",
        "match-orders --billing-topic svc.billing --state {state.name} {state.path}",
    ],
)
def test_streaming_command_writes_output_table(workspace, inbox, odd_folder, command):
    term = {"client_id": "1", "soc": "A", "start_date": "2022-07-01"}
    inbox.deliver(message(0, term), message(1, term | {"soc": "B"}, at=minutes(90)))
    output = workspace.table("output")
    state = workspace.table("state")
    mart = register_table(workspace, odd_folder, "client_mart")
    run(
        f"{command.format(mart=mart, state=state)} --files {inbox.folder} --topics svc.orders "
        f"--checkpoint {workspace.path('checkpoint')} --output {output.name} {output.path}"
    )
    if command.startswith("track-terms"):
        run(f"fold-terms --table {output.name} --state-table {state.name}")
    assert output.read().count() == (1 if command.startswith("watch-silences") else 2)


def test_quarantine_release_rebuild_and_publish_commands(workspace, inbox):
    log, quarantine, outbox, offers, facts = map(
        workspace.table, ("log", "held", "out", "dim", "facts")
    )
    inbox.deliver(message(0, {"client_id": " 1", "start_date": "01.07.2022"}))
    run(
        f"ingest --files {inbox.folder} --topics svc.orders --quarantine {quarantine.name} {quarantine.path} "
        f"--output-table {log.name} --output-path {log.path} --checkpoint {workspace.path('c')}"
    )
    run(f"release-quarantine --table {log.name} --quarantine-table {quarantine.name}")
    run(f"fill-outbox --log-table {log.name} --outbox {outbox.name} {outbox.path}")
    assert bag(outbox.read(), "msg_key") == {b" 1": 1}

    messages_table = workspace.table_of(
        "sent", workspace.spark.read.parquet(str(inbox.folder))
    ).name
    run(
        f"rebuild --table {log.name} --messages-table {messages_table} --topics svc.orders --days 2022-07-01"
    )
    run(
        f"load-star --log-table {log.name} --offers {offers.name} {offers.path} "
        f"--facts {facts.name} {facts.path}"
    )
    assert bag(facts.read(), "update_month") == {"2022-07-01": 1}


def test_report_requires_exact_input_tables(spark, workspace, odd_folder):
    messages_table = register_table(workspace, odd_folder, "topic_messages")
    commits_table = register_table(workspace, odd_folder, "consumer_commits")
    output_path = workspace.path("report")
    with pytest.raises(ValueError, match="MESSAGES COMMITS"):
        run(f"report reader-backlogs {messages_table} --output-path {output_path}")
    run(
        f"report reader-backlogs {messages_table} {commits_table} --output-path {output_path}"
    )
    assert bag(spark.read.parquet(output_path)) == bag(consumer_lag(spark, odd_folder))
