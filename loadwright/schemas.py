"""Schemas and constants for the subscription warehouse."""

# Message payload fields, in service log column order. All are stored as raw strings.
PAYLOAD_FIELDS = ("service", "soc", "expiration_date", "client_id", "start_date")
# UTC offset of the log's load timestamps, in hours.
LOAD_SHIFT_HOURS = 3
# Sentinel end date for open-ended ranges.
OPEN_ENDED_DATE = "2099-01-01"
# The two valid values of a snapshot's `is_cancel` flag.
ACTIVE = "0"
CANCELLED = "1"

ORDERS_TOPIC = "svc.orders"
BILLING_TOPIC = "svc.billing"
SUBSCRIBED_TOPICS = (ORDERS_TOPIC, BILLING_TOPIC)

TOPIC_PARTITION = ("topic", "msg_partition")
POSITION_COLUMNS = (*TOPIC_PARTITION, "msg_offset")
LOG_PARTITIONS = ("update_month", "update_date")
LOAD_TIMESTAMP_COLUMNS = ("update_ts", *LOG_PARTITIONS)
MART_PARTITIONS = ("mondate",)

PAYLOAD_SCHEMA = ", ".join(f"{field} string" for field in PAYLOAD_FIELDS)
ENVELOPE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_ts timestamp_ntz, msg_ts_type int"
)
CONSUMER_COMMITS_SCHEMA = (
    "consumer_group string, batch_id bigint, topic string, msg_partition int, "
    "next_offset bigint, committed_at timestamp_ntz"
)
SERVICE_LOG_SCHEMA = f"{PAYLOAD_SCHEMA}, update_ts timestamp_ntz, update_month string, update_date string"
CLIENT_SNAPSHOTS_SCHEMA = (
    "record_id bigint, bon string, snapshot_timestamp timestamp_ntz, create_date date, "
    "is_cancel string, snapshot_month string"
)
DAILY_SNAPSHOTS_SCHEMA = (
    "record_id bigint, bon string, snapshot_timestamp timestamp_ntz, create_date string, "
    "delete_date string, is_cancel string, snapshot_day string, balance decimal(12,2), "
    "socs array<string>, home struct<area:string,tier:int>"
)
CLIENT_MART_SCHEMA = (
    "client_id bigint, bon string, snapshot_timestamp timestamp_ntz, create_date date, "
    "delete_date string, row_number int, mondate string"
)
