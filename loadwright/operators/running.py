"""Running aggregates, row numbers and lag/lead for window partitions too large for one task.

A standard window sorts all rows of a key in a single task. These operators split each key's rows
into blocks along the sort order and pre-aggregate each block to one row. The aggregate of all
preceding blocks is then prepended to each block's window as a seed row. The result matches a
standard window, rows are shuffled once, and no window exceeds one block or a key's block summaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_block"
_HASH = "_hash"
_HASH_BLOCK_BITS = 14
_IS_SEED = "_is_seed"
_FRAME_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_FRAME_ALL_PRECEDING = (Window.unboundedPreceding, -1)
_FRAME_PREVIOUS_ROW = (-1, -1)


@dataclass(frozen=True, eq=False)
class Ordering:
    """A window spec partitioned by `keys` and sorted by `order`, with null as the lowest value.

    `block` must be non-decreasing in `order`, like a timestamp truncated to the hour. `split`
    selects the keys to split into blocks: all, none, or those matching a condition such as the one
    from `build_hot_key_condition`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column
    split: Column | bool = True
    descending: bool = False

    def reversed(self) -> Self:
        return replace(self, descending=not self.descending)

    def sorted_by(self, *columns: str) -> list[Column]:
        return [
            F.desc(column) if self.descending else F.asc(column) for column in columns
        ]


def running_sum(rows: DataFrame, ordering: Ordering, **values: Column) -> DataFrame:
    """Add the running sum of each named expression, including the current row."""
    return _running_aggregate(rows, ordering, values, F.sum)


def running_max(rows: DataFrame, ordering: Ordering, **values: Column) -> DataFrame:
    """Add the running non-null maximum of each named expression, including the current row."""
    return _running_aggregate(rows, ordering, values, F.max)


def running_min(rows: DataFrame, ordering: Ordering, **values: Column) -> DataFrame:
    """Add the running non-null minimum of each named expression, including the current row."""
    return _running_aggregate(rows, ordering, values, F.min)


def running_max_exclusive(
    rows: DataFrame, ordering: Ordering, **values: Column
) -> DataFrame:
    """Like `running_max`, but excluding the current row."""
    return _running_aggregate(rows, ordering, values, F.max, frame=_FRAME_ALL_PRECEDING)


def with_row_number(
    rows: DataFrame, ordering: Ordering, output_column: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return running_sum(rows, ordering, **{output_column: F.lit(1)})


def with_row_number_by_hash(
    rows: DataFrame, unique_keys: Sequence[str], output_column: str
) -> DataFrame:
    """Add a deterministic, global, 1-based row number ordered by the hash of `unique_keys`."""
    ordering = Ordering(
        [], [_HASH, *unique_keys], F.shiftright(_HASH, 64 - _HASH_BLOCK_BITS)
    )
    return with_row_number(
        rows.withColumn(_HASH, F.xxhash64(*unique_keys)), ordering, output_column
    ).drop(_HASH)


def with_previous_row(
    rows: DataFrame,
    ordering: Ordering,
    output_column: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Add a struct of the previous row's sort columns and `extra_columns`; null for the first row.

    The sort order must be unique within a key. Reverse it to get the next row instead.
    """
    aggregate = F.min if ordering.descending else F.max
    values = {output_column: F.struct(*ordering.order, *extra_columns)}
    return _running_aggregate(
        rows, ordering, values, aggregate, frame=_FRAME_PREVIOUS_ROW
    )


def _running_aggregate(
    rows: DataFrame,
    ordering: Ordering,
    values: Mapping[str, Column],
    aggregate: Callable[[str], Column],
    frame: tuple[int, int] = _FRAME_THROUGH_CURRENT,
) -> DataFrame:
    partition_by = [*ordering.keys]
    order_by = ordering.sorted_by(*ordering.order)
    is_unsplit = ordering.split is False
    rows = rows.withColumns(dict(values))
    if not is_unsplit:
        rows = _with_block_seed_rows(rows, ordering, list(values), aggregate)
        partition_by = [*partition_by, _BLOCK]
        order_by = [F.desc(_IS_SEED), *order_by]

    window = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(*frame)
    window_function = F.lag if frame == _FRAME_PREVIOUS_ROW else aggregate
    rows = rows.withColumns(
        {name: window_function(name).over(window) for name in values}
    )
    return rows if is_unsplit else rows.filter(~F.col(_IS_SEED)).drop(_BLOCK, _IS_SEED)


def _with_block_seed_rows(
    rows: DataFrame,
    ordering: Ordering,
    values: Sequence[str],
    aggregate: Callable[[str], Column],
) -> DataFrame:
    """Assign rows to blocks and add a seed row per block that aggregates all preceding blocks."""
    is_split = F.lit(ordering.split)
    rows = rows.withColumns(
        {_BLOCK: F.when(is_split, ordering.block), _IS_SEED: F.lit(False)}
    )
    preceding_blocks = (
        Window.partitionBy(*ordering.keys)
        .orderBy(*ordering.sorted_by(_BLOCK))
        .rowsBetween(*_FRAME_ALL_PRECEDING)
    )
    seeds = (
        rows.filter(is_split)
        .groupBy(*ordering.keys, _BLOCK)
        .agg(*(aggregate(name).alias(name) for name in values))
        .withColumns({name: aggregate(name).over(preceding_blocks) for name in values})
        .withColumn(_IS_SEED, F.lit(True))
    )
    return rows.unionByName(seeds, allowMissingColumns=True)
