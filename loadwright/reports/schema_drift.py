"""Schema drift detection based on the fields and JSON types that producers send."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.text import decode_utf8
from loadwright.operators.messages import STRICT_JSON
from loadwright.schemas import PAYLOAD_FIELDS

_UNESCAPED_CHARS = r'[^"\\\x00-\x1f]*+'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_STRING_CONTENT = f"{_UNESCAPED_CHARS}(?:{_ESCAPE}{_UNESCAPED_CHARS})*+"
# Normalization keeps only the capture groups: the quotes of a string value, any other string in
# full, and the first two digits of a longer digit sequence.
_STRING_VALUE = rf'("){_STRING_CONTENT}(")(?!\s*:)'
_NAME_OR_BROKEN_STRING = f'("{_STRING_CONTENT}"?)'
_DIGITS = r"(\d\d)\d++"


def field_census(
    messages: DataFrame, declared: Sequence[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Return message counts and first/last seen times per topic, top-level field and JSON type.

    Payloads are normalized and aggregated first, so only distinct JSON shapes are parsed.
    """
    shapes = messages.groupBy(
        "topic", _normalize_json_values(decode_utf8(F.col("msg_value"))).alias("shape")
    ).agg(
        F.count("*").alias("messages"),
        F.min("msg_ts").alias("first_seen"),
        F.max("msg_ts").alias("last_seen"),
    )
    return (
        shapes.withColumn(
            "fields", F.from_json("shape", "map<string,string>", STRICT_JSON)
        )
        .select(
            "*",
            F.inline(_deduplicate_fields(F.col("fields"))).alias("field_name", "value"),
        )
        .groupBy(
            "topic", "field_name", _infer_json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_declared", F.col("field_name").isin(*declared))
    )


def _normalize_json_values(body: Column) -> Column:
    """Blank out string values and truncate numbers, preserving JSON validity."""
    return F.regexp_replace(
        body, f"{_STRING_VALUE}|{_NAME_OR_BROKEN_STRING}|{_DIGITS}", "$1$2$3$4"
    )


def _deduplicate_fields(fields: Column) -> Column:
    """Return the last map entry for each key, since the parsed map retains duplicate JSON keys."""
    names = F.map_keys(fields)
    entries = F.map_entries(fields)
    last_entries = F.transform(
        F.array_distinct(names),
        lambda name: F.element_at(
            entries, -F.array_position(F.reverse(names), name).cast("int")
        ),
    )
    return F.when(
        F.size(F.array_distinct(names)) < F.size(names), last_entries
    ).otherwise(entries)


def _infer_json_type(normalized_value: Column) -> Column:
    return (
        F.when(normalized_value.isNull(), "null")
        .when(normalized_value == "", "string")
        .when(normalized_value.startswith("{"), "object")
        .when(normalized_value.startswith("["), "array")
        .when(normalized_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
