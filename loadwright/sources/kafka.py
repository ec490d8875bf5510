"""Kafka source with SASL/PLAIN authentication over TLS.

Requires the Spark connector `org.apache.spark:spark-sql-kafka-0-10_2.13` on the classpath.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.times import to_utc
from loadwright.session import require_arguments
from loadwright.sources.messages import Offsets

CONNECTOR = "kafka"
PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"
# The connector's sentinel value for the earliest offset of a partition.
EARLIEST = -2


@dataclass(frozen=True)
class KafkaSource:
    """Streaming source that reads topics from the earliest offset or resumes from a checkpoint.

    Passwords are excluded from `repr` and passed only in options that Spark redacts from query
    plans and event logs. If no truststore is given, the JVM default is used.
    `max_messages_per_task` splits a large topic partition backlog across multiple tasks.

    Explicit starting offsets must cover every partition, so using them requires
    `partition_counts` to give the number of partitions in each topic.
    """

    brokers: Sequence[str]
    username: str
    password: str = field(repr=False)
    truststore_location: str | None = None
    truststore_password: str | None = field(default=None, repr=False)
    verify_hostnames: bool = True
    max_messages_per_batch: int | None = None
    max_messages_per_task: int = 2_000_000
    partition_counts: Mapping[str, int] = field(default_factory=dict)
    starts: Offsets = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_arguments(
            brokers=self.brokers, username=self.username, password=self.password
        )
        if isinstance(self.brokers, str):
            raise TypeError("brokers must be a list of host:port entries")

    def options(self, topics: Sequence[str]) -> dict[str, str]:
        """Build the connector options. They contain passwords, so do not log them."""
        require_arguments(topics=topics)
        options = {
            "kafka.bootstrap.servers": ",".join(self.brokers),
            "subscribe": ",".join(topics),
            "startingOffsets": self._starting_offsets(topics),
            "maxOffsetsPerTrigger": self.max_messages_per_batch,
            "maxRecordsPerPartition": self.max_messages_per_task,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": self._login_entry(),
            "kafka.ssl.truststore.location": self.truststore_location,
            "kafka.ssl.truststore.password": self.truststore_password,
            "kafka.ssl.endpoint.identification.algorithm": (
                "https" if self.verify_hostnames else ""
            ),
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def starting_at(self, start_offsets: Offsets) -> Self:
        return replace(self, starts=start_offsets)

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        records = (
            spark.readStream.format(CONNECTOR).options(**self.options(topics)).load()
        )
        return records.select(
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            "topic",
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            to_utc("timestamp").alias("msg_ts"),
            F.col("timestampType").alias("msg_ts_type"),
        )

    def _starting_offsets(self, topics: Sequence[str]) -> str:
        if not self.starts:
            return "earliest"
        require_arguments(
            **{
                f"partitions of {topic}": self.partition_counts.get(topic)
                for topic in topics
            }
        )
        offsets = {
            topic: dict.fromkeys(range(self.partition_counts[topic]), EARLIEST)
            for topic in topics
        }
        for (topic, partition), start_offset in self.starts.items():
            if topic in offsets:
                offsets[topic][partition] = start_offset
        return json.dumps(offsets)

    def _login_entry(self) -> str:
        username = _quote_jaas_value(self.username)
        password = _quote_jaas_value(self.password)
        return f"{PLAIN_LOGIN_MODULE} required username={username} password={password};"


def _quote_jaas_value(value: str) -> str:
    escapes = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}
    return '"' + value.translate(str.maketrans(escapes)) + '"'
