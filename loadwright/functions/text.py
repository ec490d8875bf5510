"""Column functions for binary and string data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if invalid."""
    return F.try_validate_utf8(data.cast("string"))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def is_client_number(text: Column | str) -> Column:
    """Check whether the string is 1 to 18 ASCII digits and so fits a bigint. Return false for null."""
    return F.coalesce(F.rlike(text, F.lit(r"^[0-9]{1,18}\z")), F.lit(False))


def hash_bucket(key: Column | str, num_buckets: int) -> Column:
    """Hash the key to a deterministic bucket index in [0, num_buckets)."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")
