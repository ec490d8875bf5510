"""Partition values and their representations as paths, filters and SQL clauses."""

from collections.abc import Collection, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.bounded import collect_bounded

Partition = tuple[str | None, ...]
"""One string value per partition column. An unpartitioned table has the single partition `()`."""

NULL_FOLDER_VALUE = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_path(path: str) -> Partition:
    """Parse partition values from a relative path such as `month=2022-05-01/day=2022-05-07`."""
    values = (
        unquote(segment.partition("=")[2]) for segment in path.split("/") if segment
    )
    return tuple(None if value == NULL_FOLDER_VALUE else value for value in values)


def get_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Return the distinct partitions present in `df`."""
    partitions_df = df.select(*columns).distinct().select(*_cast_to_string(columns))
    return {tuple(row) for row in collect_bounded(partitions_df)}


def count_by_partition(df: DataFrame, columns: Sequence[str]) -> dict[Partition, int]:
    """Return the row count of each non-empty partition."""
    counts_df = df.groupBy(*columns).count().select(*_cast_to_string(columns), "count")
    return {tuple(row[:-1]): row[-1] for row in collect_bounded(counts_df)}


def build_partition_filter(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a predicate on partition columns only, so Spark can prune all other partitions."""
    if not (columns and partitions):
        return F.lit(bool(partitions))
    cast_exprs = [f"CAST({sql_name(column)} AS STRING)" for column in columns]
    conditions = [
        f"({expr} IN ({_format_sql_list(set(values))}) OR ({expr} IS NULL AND {None in values}))"
        for expr, values in zip(cast_exprs, zip(*partitions))
    ]
    if len(columns) > 1:
        # The per-column IN lists are pushed down to the metastore but match other combinations too.
        combinations = ", ".join(
            f"array({_format_sql_list(partition)})" for partition in partitions
        )
        conditions.append(f"array({', '.join(cast_exprs)}) IN ({combinations})")
    return F.expr(" AND ".join(conditions))


def find_covering_prefixes(
    included: set[Partition], excluded: set[Partition]
) -> set[Partition]:
    """Return the fewest prefixes that cover all included partitions and no excluded ones."""
    excluded_prefixes = {
        partition[: depth + 1]
        for partition in excluded
        for depth in range(len(partition))
    }
    prefixes = set()
    for partition in included:
        ancestors = (partition[: depth + 1] for depth in range(len(partition)))
        prefixes.add(
            next(prefix for prefix in ancestors if prefix not in excluded_prefixes)
        )
    return prefixes


def build_partition_clause(columns: Sequence[str], values: Partition) -> str:
    """Build a SQL `PARTITION (...)` clause. Trailing columns without a value are dynamic."""
    static = [
        f"{sql_name(column)} = {sql_text(value)}"
        for column, value in zip(columns, values)
    ]
    dynamic = [sql_name(column) for column in columns[len(values) :]]
    return f"PARTITION ({', '.join(static + dynamic)})"


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str | None) -> str:
    """Return a SQL string literal, escaping quotes, backslashes and placeholder characters."""
    if value is None:
        return "NULL"
    return (
        "'" + "".join(f"\\u{ord(c):04x}" if c in "'\\${}" else c for c in value) + "'"
    )


def _format_sql_list(values: Iterable[str | None]) -> str:
    return ", ".join(map(sql_text, values))


def _cast_to_string(columns: Sequence[str]) -> list[Column]:
    return [F.col(column).cast("string") for column in columns]
