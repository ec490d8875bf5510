"""Example-based tests for the boundary conditions of the reports."""

from datetime import date, datetime

import pytest

from loadwright.reports import clients, log, subscriptions, topics
from loadwright.reports.bundles import frequent_bundles
from loadwright.reports.schema_drift import field_census
from loadwright.schemas import (
    CLIENT_SNAPSHOTS_SCHEMA,
    CONSUMER_COMMITS_SCHEMA,
    ENVELOPE_SCHEMA,
    SERVICE_LOG_SCHEMA,
)
from loadwright.session import create_local_dataframe
from tests.support import NOON, bag, make_log_row, message, minutes


def make_term_row(start, end, client_id="1", loaded_at="2022-12-31"):
    return make_log_row(
        client_id, loaded_at, start=f"2022-{start}", end=end and f"2022-{end}"
    )


def test_finds_offset_gaps_within_and_across_bitmaps_and_blocks(spark):
    offsets = [*range(3, 7), *range(8, 32), *range(33, 4100), 4099, 2**40]
    gaps_df = topics.missing_offsets(
        create_local_dataframe(spark, map(message, offsets), ENVELOPE_SCHEMA)
    )
    gap_ranges = bag(gaps_df, "first_missing", "last_missing")
    assert gap_ranges == {(7, 7): 1, (32, 32): 1, (4100, 2**40 - 1): 1}


def test_lateness_is_detected_across_large_offset_gaps(spark):
    rows = [
        message(0, at=minutes(60)),
        message(2**40, at=NOON),
        message(2**40, at=NOON),
    ]
    lateness_df = topics.lateness_by_day(
        create_local_dataframe(spark, rows, ENVELOPE_SCHEMA)
    )
    assert lateness_df.collect() == [
        ("svc.orders", NOON.date(), 2, 1, 1, 0, 0, 3_600_000)
    ]


def test_batch_sizes_recount_messages_after_an_offset_rewind(spark):
    messages_df = create_local_dataframe(
        spark, [message(offset, b"ab") for offset in range(10)], ENVELOPE_SCHEMA
    )
    commits = [
        ("loader", batch_id, "svc.orders", 0, offset, NOON)
        for batch_id, offset in enumerate([6, 2, 8])
    ]
    sizes_df = topics.batch_sizes(
        messages_df, create_local_dataframe(spark, commits, CONSUMER_COMMITS_SCHEMA)
    )
    assert sorted(
        bag(sizes_df, "batch_id", "messages", "value_bytes", "is_rewind")
    ) == [
        (0, 6, 12, False),
        (1, 0, 0, True),
        (2, 6, 12, False),
    ]


def test_field_census_fully_parses_large_payloads_and_skips_malformed_json(spark):
    # The long note and its truncated copy are synthetic test data.
    payload = b'{"note":"' + b'a \\"quote\\": 1, ' * 20_000 + b'","soc":"1","soc":1}'
    messages_df = create_local_dataframe(
        spark, [message(0, payload), message(1, payload[:-30])], ENVELOPE_SCHEMA
    )
    assert set(
        bag(field_census(messages_df), "field_name", "json_type", "messages")
    ) == {
        ("note", "string", 1),
        ("soc", "number", 1),
    }


def test_baseline_volume_includes_days_without_a_load(spark):
    load_times = ["2022-03-01 06:00"] * 3 + ["2022-03-03 06:00", "2022-03-03 07:00"]
    log_df = create_local_dataframe(
        spark, [make_log_row("1", ts) for ts in load_times], SERVICE_LOG_SCHEMA
    )
    assert sorted(bag(log.load_calendar(log_df))) == [
        (date(2022, 3, 1), 1, 3, "single", None, None),
        (date(2022, 3, 2), 0, 0, "missing", 3.0, 0.0),
        (date(2022, 3, 3), 2, 2, "several", 1.5, 2 / 1.5),
    ]


def test_spans_merge_adjacent_terms_and_split_on_a_one_day_gap(spark):
    rows = [
        *[make_term_row("01-01", "01-31")] * 2,
        make_term_row("02-01", "02-10"),
        make_term_row("02-12", None),
    ]
    spans_df = subscriptions.continuous_spans(
        create_local_dataframe(spark, rows, SERVICE_LOG_SCHEMA)
    )
    assert sorted(bag(spans_df, "span_start", "span_end", "term_count")) == [
        (date(2022, 1, 1), date(2022, 2, 10), 2),
        (date(2022, 2, 12), date(2099, 1, 1), 1),
    ]


def test_renewal_must_start_within_a_week_of_expiry(spark):
    start_dates = {
        "early": "01-12",
        "just in": "01-13",
        "still in": "01-27",
        "late": "01-28",
    }
    rows = [make_term_row("01-01", "01-20", client_id) for client_id in start_dates]
    rows += [
        make_term_row(start, "12-31", client_id)
        for client_id, start in start_dates.items()
    ]
    rates_df = subscriptions.renewals_by_month(
        create_local_dataframe(spark, rows, SERVICE_LOG_SCHEMA)
    )
    assert rates_df.collect() == [("A", date(2022, 1, 1), 4, 2, 0.5)]


def test_reverting_to_a_previous_state_starts_a_new_interval(spark):
    accounts = [None, None, "a", None]
    rows = [
        (1, bon, minutes(minute), None, "0", None)
        for minute, bon in enumerate(accounts)
    ]
    history_df = clients.history_intervals(
        create_local_dataframe(spark, rows, CLIENT_SNAPSHOTS_SCHEMA)
    )
    assert sorted(bag(history_df, "valid_from", "valid_to", "bon", "is_current")) == [
        (minutes(0), minutes(2), None, False),
        (minutes(2), minutes(3), "a", False),
        (minutes(3), datetime(2099, 1, 1), None, True),
    ]


def test_large_basket_counts_towards_bundle_support(spark):
    baskets = (
        [["A", "B", "C"]] * 4 + [["A", "B", "C", *map(str, range(5000))]] + [["D"]] * 5
    )
    rows = [
        (str(client_id), soc)
        for client_id, basket in enumerate(baskets)
        for soc in basket
    ]
    bundles_df = frequent_bundles(
        create_local_dataframe(spark, rows, "client_id string, soc string")
    )
    assert {row[:4]: row.lift for row in bundles_df.collect()} == pytest.approx(
        {
            ("A", "B", None, 5): 2,
            ("A", "C", None, 5): 2,
            ("B", "C", None, 5): 2,
            (*"ABC", 5): 4,
        }
    )
