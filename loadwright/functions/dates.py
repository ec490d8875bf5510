"""Column expressions for date parsing, month arithmetic and date partition keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.schemas import OPEN_ENDED_DATE

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_DOTTED_DATE_PATTERN = r"^(\d\d)\.(\d\d)\.(\d{4})"
_MONTH_KEY_PATTERN = r"^(?!0000)\d{4}-(0[1-9]|1[0-2])-01\z"


def parse_day(text: Column | str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if invalid."""
    date_prefix = F.substring(text, 1, 10)
    return F.when(date_prefix.rlike(_ISO_DATE_PATTERN), date_prefix.try_cast("date"))


def parse_day_leniently(text: Column | str) -> Column:
    """Parse a date with `parse_day`, falling back to the dd.MM.yyyy format."""
    return F.coalesce(
        parse_day(text),
        parse_day(F.regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1")),
    )


def is_month_key(text: Column | str) -> Column:
    """Check whether the entire string is a valid yyyy-MM-01 month key, returning null for null input."""
    return F.rlike(text, F.lit(_MONTH_KEY_PATTERN))


def first_of_month(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(moment), "month")


def previous_month(moment: Column | str) -> Column:
    """Return the first day of the previous month for a date or timestamp."""
    return F.add_months(first_of_month(moment), -1)


def month_index(date_col: Column | str) -> Column:
    """Return a month index where consecutive months differ by one, including across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)


def day_key(moment: Column | str) -> Column:
    """Format a date or timestamp as a yyyy-MM-dd partition key."""
    return F.to_date(moment).cast("string")


def month_key(moment: Column | str) -> Column:
    """Format a date or timestamp as a yyyy-MM-01 partition key."""
    return first_of_month(moment).cast("string")


def fill_open_end_date(end_date: Column | str) -> Column:
    """Replace a null end date string with the far-future sentinel `OPEN_ENDED_DATE`."""
    return F.coalesce(end_date, F.lit(OPEN_ENDED_DATE))
