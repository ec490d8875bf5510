"""Tests for the Kafka source. All host names and passwords here are dummy values."""

import json
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from loadwright import cli
from loadwright.cli.options import PASSWORD_ENV_VAR
from loadwright.schemas import ENVELOPE_SCHEMA
from loadwright.session import to_struct_type
from loadwright.sources.kafka import KafkaSource
from loadwright.streaming.job import append_stream
from tests.support import uri_to_local_path

PASSWORD = "made-up-password"
TRUSTSTORE_PASSWORD = "made-up-store-password"
SOURCE = KafkaSource(
    ["a.invalid:1", "b.invalid:1"], "me", PASSWORD, "ca.jks", TRUSTSTORE_PASSWORD
)


@pytest.fixture
def echoing_connector(spark, monkeypatch):
    """Replace Spark's Kafka connector with a stub that emits one message containing its options."""

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            sent_at = datetime(2022, 3, 13, 2, 30, tzinfo=UTC)
            self.records = [
                (b"1", json.dumps(dict(options)).encode(), "orders", 3, 7, sent_at, 1)
            ]

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(self.records[start["next"] :]), {"next": 1}

    class EchoingConnector(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp, timestampType int"
            )

        def simpleStreamReader(self, schema):
            return Reader(self.options)

    spark.dataSource.register(EchoingConnector)
    monkeypatch.setattr("loadwright.sources.kafka.CONNECTOR", EchoingConnector.name())


def test_options_default_to_sasl_ssl_and_earliest_offsets():
    options = SOURCE.options(["orders", "billing"])
    assert options.pop("kafka.sasl.jaas.config").endswith(
        f'username="me" password="{PASSWORD}";'
    )
    assert options == {
        "kafka.bootstrap.servers": "a.invalid:1,b.invalid:1",
        "subscribe": "orders,billing",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "2000000",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.ssl.truststore.location": "ca.jks",
        "kafka.ssl.truststore.password": TRUSTSTORE_PASSWORD,
        "kafka.ssl.endpoint.identification.algorithm": "https",
    }


def test_starting_offsets_use_saved_offsets_and_fall_back_to_earliest():
    saved_offsets = {("orders", 1): 2**40, ("unsubscribed", 0): 7}
    source = replace(SOURCE, partition_counts={"orders": 3, "billing": 1}).starting_at(
        saved_offsets
    )
    assert json.loads(source.options(["orders", "billing"])["startingOffsets"]) == {
        "orders": {"0": -2, "1": 2**40, "2": -2},
        "billing": {"0": -2},
    }
    with pytest.raises(ValueError, match="partitions of orders"):
        SOURCE.starting_at(saved_offsets).options(["orders"])


def test_password_is_escaped_in_jaas_config():
    options = KafkaSource(["a.invalid:1"], "me", 'x" debug="true\\\n').options(
        ["orders"]
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        r'password="x\" debug=\"true\\\n";'
    )


def test_rejects_empty_password():
    with pytest.raises(ValueError, match="password"):
        KafkaSource(["a.invalid:1"], "me", "")


def test_read_returns_envelope_schema_without_leaking_secrets(
    spark, workspace, echoing_connector, capsys
):
    stream_df = SOURCE.read(spark, ["orders"])
    assert (
        stream_df.schema.simpleString()
        == to_struct_type(ENVELOPE_SCHEMA).simpleString()
    )
    table = workspace.table("raw")
    checkpoint = workspace.path("checkpoint")
    append_stream(stream_df.drop("msg_value"), table, checkpoint).drain()
    assert table.read().collect() == [
        (b"1", "orders", 3, 7, datetime(2022, 3, 13, 2, 30), 1)
    ]

    stream_df.explain(extended=True)
    checkpoint_data = [
        path.read_bytes()
        for path in uri_to_local_path(checkpoint).rglob("*")
        if path.is_file()
    ]
    exposed_text = f"{SOURCE!r} {capsys.readouterr().out} {checkpoint_data}"
    assert PASSWORD not in exposed_text and TRUSTSTORE_PASSWORD not in exposed_text


def test_cli_reads_password_from_environment(
    spark, workspace, echoing_connector, monkeypatch
):
    log = workspace.table("log")
    arguments = (
        "ingest --brokers a.invalid:1 --topics orders billing --username me "
        f"--output-table {log.name} --output-path {log.path} "
        f"--checkpoint {workspace.path('checkpoint')} --payload-schema subscribe:string"
    ).split()
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=PASSWORD_ENV_VAR):
        cli.main(arguments)
    monkeypatch.setenv(PASSWORD_ENV_VAR, PASSWORD)
    cli.main(arguments)
    assert log.read().first().subscribe == "orders,billing"
