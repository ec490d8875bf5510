"""Convert message envelopes to log rows: decode, parse, flatten and add load timestamps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadwright.functions.dates import day_key, month_key
from loadwright.functions.text import decode_utf8
from loadwright.functions.times import SECOND, truncate_timestamp, add_hours, utc_now
from loadwright.schemas import (
    LOAD_SHIFT_HOURS,
    PAYLOAD_SCHEMA,
    PAYLOAD_FIELDS,
    POSITION_COLUMNS,
)
from loadwright.session import to_struct_type

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_unreadable_body"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode message keys and bodies to strings, flagging invalid UTF-8."""
    key, value = F.col("msg_key"), F.col("msg_value")
    return messages.select(
        *POSITION_COLUMNS,
        decode_utf8(key).alias("key_text"),
        decode_utf8(value).alias("value_text"),
        (key.isNotNull() & decode_utf8(key).isNull()).alias("key_broken"),
        (value.isNotNull() & decode_utf8(value).isNull()).alias("value_broken"),
    )


def parse_bodies(
    messages: DataFrame, schema: StructType | str = PAYLOAD_SCHEMA
) -> DataFrame:
    """Add a `payload` struct, which is null unless the body is a JSON object matching `schema`.

    Field names must match exactly; for duplicate keys, the last value is used. String fields accept
    any JSON value, serialised compactly. Partial results for corrupt records are discarded.
    """
    fields = [
        *to_struct_type(schema).fields,
        StructField(_CORRUPT_RECORD_COLUMN, StringType()),
    ]
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    parsed = F.from_json(F.col("msg_value").cast("string"), StructType(fields), options)
    payload = F.col("payload")
    return messages.withColumn("payload", parsed).withColumn(
        "payload",
        F.when(
            payload[_CORRUPT_RECORD_COLUMN].isNull(),
            payload.dropFields(_CORRUPT_RECORD_COLUMN),
        ),
    )


def with_payload_fields(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the given payload fields as string columns; the parser skips all other fields."""
    schema = StructType([StructField(field, StringType()) for field in fields])
    return parse_bodies(messages, schema).select(*messages.columns, "payload.*")


def with_load_timestamps(
    df: DataFrame, clock: Column | None = None, shift_hours: int = LOAD_SHIFT_HOURS
) -> DataFrame:
    """Add `update_ts` and the month and day keys derived from it.

    `clock` (default: current UTC time) is truncated to seconds and shifted by `shift_hours`.
    """
    load_ts = add_hours(
        truncate_timestamp(utc_now() if clock is None else clock, SECOND), shift_hours
    )
    return df.withColumns(
        {
            "update_ts": load_ts,
            "update_month": month_key(load_ts),
            "update_date": day_key(load_ts),
        }
    )


def load_time_utc() -> Column:
    """Return a log row's UTC load time by reversing the shift applied to `update_ts`."""
    return add_hours("update_ts", -LOAD_SHIFT_HOURS)


def is_blank(fields: Sequence[str] = PAYLOAD_FIELDS) -> Column:
    """Check whether all payload fields are null, as for a tombstone or a malformed body."""
    return ~F.greatest(F.lit(False), *map(F.isnotnull, fields))
