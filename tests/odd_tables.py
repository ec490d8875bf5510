"""Small edge-case test tables. All values, including malformed payloads, are synthetic.

Values are drawn from short lists, so ties, duplicates and boundary values are common. The data
is skewed: one client accounts for about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loadwright.schemas import PAYLOAD_FIELDS
from loadwright.session import to_struct_type
from loadwright.sources.dataset import TABLE_SCHEMAS

SKEWED_CLIENT_ID = 6_900_000_017
IDS = [*[SKEWED_CLIENT_ID] * 14, None, 0, -5, 2**63 - 1, *range(1, 25)]
EDGE_CASE_ID_STRINGS = [None, "", " 1", "01", "1.0", "n/a", "9" * 30, "1\n", "١"]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
OFFERS = [*["A", "B", "C", "D"] * 3, None, "", "a", " A", "é", "é", "Ａ", "\U0001f600"]
SERVICES = [*["tv", "voice", "музыка"] * 3, None, "", "TV", " tv "]
EDGE_CASE_DATE_STRINGS = [
    *(
        None,
        "",
        "unknown",
        "2022-02-30",
        "2022-3-1",
        "0000-01-01",
        "01.03.2022",
        "31.02.2022",
    ),
    *(
        " 2022-03-01",
        "2022-03-13 02:30:00",
        "2022-03-01T10:00:00",
        "2099-01-01",
        "9999-12-31",
    ),
]
FLAGS = [*["0"] * 12, "1", "1", "1", None, "", " 0", "00", "N"]
MONTHS = ["2021-12-01", *(f"2022-{month:02}-01" for month in (1, 2, 4, 5, 6, 8, 9))]
EDGE_CASE_MONTHS = [
    None,
    "",
    "2022-05",
    "2022-5-1",
    "2022-05-15",
    "2022-13-01",
    "2022-05-01\n",
]
FEED_DAYS = ["20221001", "20221020", "20221031", "20221101"]
EDGE_CASE_FEED_DAYS = [None, "", "20221032", "a/b=%41'"]
MESSAGE_TIMES = [
    "2022-03-13 02:30",
    "2022-07-31 21:00",
    "2022-09-01 03:00",
    "2022-09-17 00:00",
]
TIME_OFFSETS_SECONDS = [
    0,
    0,
    0.001,
    0.9,
    60,
    1800,
    1800.001,
    3600,
    3600.001,
    7200,
    -0.001,
    -1800,
    -3600,
]
LOAD_TIMES = [
    *("2022-03-12 06:00", "2022-03-13 02:30", "2022-03-13 05:30", "2022-04-01 23:40"),
    *("2022-04-02 06:00", "2022-05-31 23:59:59", "2022-06-03 06:00"),
]
EDGE_CASE_PAYLOADS = [
    *(
        None,
        None,
        None,
        b"",
        b" ",
        b"null",
        b"17",
        b'"text"',
        b"[]",
        b'[{"soc":"A"}]',
        b"{}",
    ),
    *(
        b"not json",
        b"\xff\x00\xfe",
        b'{"soc":"A","service":"t',
        b'{"soc":"A","service":"\\q}"}',
    ),
    b'{"soc":"B","soc":null,"SOC":"A","client_id":1,"service":1.50}',
    b'{"\\u0073oc":{"code": [1, true]},"meta":{"service":"x","service":"y"},"":""}',
    b'{ "a\\"b\\\\" : "\\"quoted\\": 1" ,\n"tags":[":","x"],"price":-12345.678e10,"x12345":false}',
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp(base_times: list[str]) -> datetime:
        return datetime.fromisoformat(choice(base_times)) + timedelta(
            seconds=choice(TIME_OFFSETS_SECONDS)
        )

    def make_date_string(day: date) -> str | None:
        return choice(EDGE_CASE_DATE_STRINGS) if rng.random() < 0.2 else day.isoformat()

    def make_payload() -> tuple:
        client_id = choice(IDS)
        start = date(2022, 3, 1) + timedelta(
            days=choice([0, 1, 7, 8, 14, 15, 16, 30, 31, 80])
        )
        end = start + timedelta(days=choice([-1, 0, 6, 7, 30]))
        id_string = (
            choice(EDGE_CASE_ID_STRINGS)
            if client_id is None or rng.random() < 0.1
            else str(client_id)
        )
        return (
            choice(SERVICES),
            choice(OFFERS),
            make_date_string(end),
            id_string,
            make_date_string(start),
        )

    def make_account(client_id: int | None) -> str | None:
        return choice(
            [
                None,
                "",
                f"B{(client_id or 0) // 3}",
                f"b{client_id}",
                f"B{(client_id or 0) // 4}",
            ]
        )

    def make_nullable_timestamp(base_times: list[str]) -> datetime | None:
        return None if rng.random() < 0.15 else make_timestamp(base_times)

    def make_snapshot_row() -> tuple:
        client_id = choice(IDS)
        month = choice(MONTHS * 4 + EDGE_CASE_MONTHS)
        created = choice([None, date(2020, 3, 2), date(2020, 3, 28), date(2023, 1, 31)])
        saved_at = make_nullable_timestamp(["2022-03-13 02:30", "2022-05-31 20:59:59"])
        return (
            client_id,
            make_account(client_id),
            saved_at,
            created,
            choice(FLAGS),
            month,
        )

    def make_feed_row() -> tuple:
        client_id = choice(IDS)
        return (
            *(
                client_id,
                make_account(client_id),
                make_nullable_timestamp(["2022-05-31 20:59:59", "2022-11-01 00:00"]),
            ),
            make_date_string(date(2020, choice([1, 2]), choice([1, 29]))),
            choice(
                [None] * 6
                + ["2022-10-31", "2022-10-31 23:00", "2022-11-01", "", "unknown"]
            ),
            *(choice(FLAGS), choice(FEED_DAYS * 3 + EDGE_CASE_FEED_DAYS)),
            choice([None, Decimal("-0.01"), Decimal("9999999999.99")]),
            choice([None, [], [None], ["B", None, "A"]]),
            choice([None, {"area": None, "tier": None}, {"area": "north", "tier": 1}]),
        )

    def make_mart_row() -> tuple:
        client_id, bon, saved_at, created, _, _ = make_snapshot_row()
        month = choice(
            ["2021-11-01", "2021-12-01", "2022-05-01", "2022-05", "it's ${odd}/50%"]
        )
        return (
            client_id,
            bon,
            saved_at,
            created and created.replace(day=1),
            "2099-01-01",
            1,
            month,
        )

    terms = [
        dict(zip(PAYLOAD_FIELDS, make_payload()), channel=choice([None, "app"]))
        for _ in range(60)
    ]
    messages, commits = [], []
    for topic in ("svc.orders", "svc.billing", "svc.orders.test"):
        for partition in (0, 1):
            first_offset = offset = choice([0, 2**14 - 20, 2**32 - 20])
            for _ in range(70):
                term = choice(terms)
                key = choice(
                    [None, b"", b"\xff1", *[(term["client_id"] or "").encode()] * 9]
                )
                body = json.dumps(term, ensure_ascii=choice([True, False])).encode()
                body = choice(EDGE_CASE_PAYLOADS) if rng.random() < 0.25 else body
                messages.append(
                    (
                        key,
                        body,
                        topic,
                        partition,
                        offset,
                        make_timestamp(MESSAGE_TIMES),
                        0,
                    )
                )
                offset += choice([1] * 12 + [2, 40_000])
            candidate_offsets = [
                message[4] + choice([0, 1]) for message in messages[-70:]
            ] + [first_offset - 1]
            for consumer_group in ("log_loader", "audit_reader"):
                for batch_id in rng.sample(range(6), choice([0, 3, 5])):
                    position = (
                        topic,
                        choice([partition] * 9 + [partition + 7]),
                        choice(candidate_offsets),
                    )
                    commits.append(
                        (
                            consumer_group,
                            batch_id,
                            *position,
                            make_timestamp(MESSAGE_TIMES),
                        )
                    )

    loads = {
        datetime.fromisoformat(load_ts): [make_payload() for _ in range(70)]
        for load_ts in LOAD_TIMES
    }
    for load_ts, delay_minutes, drop_count in zip(
        list(loads)[2:], (120, 50, 50, 121), (0, 0, 1, 0)
    ):
        loads[load_ts] += loads[load_ts][:2]
        loads[load_ts + timedelta(minutes=delay_minutes)] = [
            *loads[load_ts][drop_count:],
            (None,) * 5,
        ]
    log = [
        (*row, load_ts, f"{load_ts:%Y-%m}-01", f"{load_ts:%Y-%m-%d}")
        for load_ts, rows in loads.items()
        for row in rows
    ]

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    return {
        "topic_messages": with_duplicates(messages),
        "consumer_commits": commits,
        "service_log": log,
        "client_snapshots": with_duplicates([make_snapshot_row() for _ in range(500)]),
        "daily_snapshots": with_duplicates([make_feed_row() for _ in range(200)]),
        "client_mart": with_duplicates([make_mart_row() for _ in range(90)]),
    }


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all six tables as Parquet. Any table missing from `tables` is written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), ddl)
    return str(folder)


def write_parquet(path: Path, rows: list[tuple], ddl: str) -> None:
    schema = to_arrow_schema(to_struct_type(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
