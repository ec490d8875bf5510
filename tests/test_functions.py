from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loadwright.functions import dates, text, times
from loadwright.functions.queries import closed_month_of_each_load
from loadwright.operators.messages import parse_bodies, with_load_timestamps
from loadwright.session import create_local_dataframe
from tests import odd_tables
from tests.support import make_log_row


def assert_maps(spark, data_type, column_fn, expected):
    input_df = create_local_dataframe(spark, zip(expected), f"value {data_type}")
    results = [row[0] for row in input_df.select(column_fn(F.col("value"))).collect()]
    assert dict(zip(expected, results)) == expected


def test_parse_day_requires_valid_date_in_first_ten_characters(spark):
    expected = {"2024-02-29": date(2024, 2, 29), "2022-03-01T99": date(2022, 3, 1)}
    invalid = [
        "2023-02-29",
        "2022-3-1",
        " 2022-03-01",
        "0000-01-01",
        "01.03.2022",
        "2022",
        None,
    ]
    assert_maps(spark, "string", dates.parse_day, expected | dict.fromkeys(invalid))


def test_lenient_parser_accepts_dot_separated_dates(spark):
    expected = {"01.03.2022 10:00": date(2022, 3, 1), "2022-03-02": date(2022, 3, 2)}
    invalid = dict.fromkeys(["31.02.2022", "1.3.2022", "unknown"])
    assert_maps(spark, "string", dates.parse_day_leniently, expected | invalid)


def test_is_month_key_requires_exact_format(spark):
    invalid = ["2022-05", "2022-5-1", "2022-05-15", "2022-13-01", "2022-05-01\n"]
    expected = {"2022-05-01": True, None: None} | dict.fromkeys(invalid, False)
    assert_maps(spark, "string", dates.is_month_key, expected)


def test_previous_month_handles_year_boundary(spark):
    expected = {
        datetime(2022, 1, 1): date(2021, 12, 1),
        datetime(2022, 3, 31, 23, 59, 59): date(2022, 2, 1),
    }
    assert_maps(spark, "timestamp_ntz", dates.previous_month, expected)


def test_is_client_number_accepts_only_up_to_18_ascii_digits(spark):
    invalid = dict.fromkeys(["9" * 19, "", "1\n", "-1", "1.0", "١", None], False)
    assert_maps(
        spark, "string", text.is_client_number, {"007": True, "9" * 18: True} | invalid
    )


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_ts = datetime(2022, 7, 1, 2, tzinfo=timezone(timedelta(hours=3)))
    assert spark.range(1).select(times.timestamp_literal(aware_ts)).first()[
        0
    ] == datetime(2022, 6, 30, 23)


@pytest.mark.parametrize(
    ("clock", "stamp"),
    [
        ("2024-01-31 20:59:59.999", "2024-01-31 23:59:59"),
        ("2024-01-31 21:00:00.900", "2024-02-01 00:00:00"),
        ("2024-02-28 22:30:00", "2024-02-29 01:30:00"),
        ("2023-12-31 21:00:00", "2024-01-01 00:00:00"),
        ("2022-03-13 02:30:00.500", "2022-03-13 05:30:00"),
        ("1969-12-31 20:59:59.500", "1969-12-31 23:59:59"),
    ],
)
def test_partition_keys_derive_from_truncated_and_shifted_timestamp(
    spark, clock, stamp
):
    row = with_load_timestamps(spark.range(1), times.timestamp_literal(clock)).first()
    assert row.update_ts == datetime.fromisoformat(stamp)
    assert (row.update_month, row.update_date) == (f"{stamp[:7]}-01", stamp[:10])


def test_parse_bodies_returns_payload_only_for_well_formed_json_objects(spark):
    # The malformed bodies are synthetic test data.
    malformed = [
        b'{"a":"x","b":',
        b'{"a":"x","b":"\\q}"}',
        b'[{"a":"x"}]',
        b"7",
        b"\xff",
        b"",
        None,
    ]
    expected = dict.fromkeys(malformed) | {
        b'{"a":" x ","z":1}': (" x ", None),
        b'{"a":1.50,"b":true}': ("1.5", "true"),
        b'{"a":{"n": 1},"b":[1, 2]}': ('{"n":1}', "[1,2]"),
        b'{"a":"1","a":"2","b":"1","b":null}': ("2", None),
        b'{"A":"x","_unreadable_body":"x"}': (None, None),
    }
    bodies_df = create_local_dataframe(spark, zip(expected), "msg_value binary")
    assert dict(parse_bodies(bodies_df, "a string, b string").collect()) == expected


def test_closed_month_uses_actual_load_time_not_shifted_timestamp(spark, tmp_path):
    log_rows = [
        make_log_row("1", "2022-04-01 01:00"),
        make_log_row("1", "2022-04-01 03:00"),
    ]
    folder = odd_tables.write(tmp_path, {"service_log": log_rows})
    assert dict(closed_month_of_each_load(spark, folder).collect()) == {
        datetime(2022, 4, 1, 1): date(2022, 2, 1),
        datetime(2022, 4, 1, 3): date(2022, 3, 1),
    }
