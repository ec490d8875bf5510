"""As-of joins that union and sort both sides into one timeline to avoid a pairwise range join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import HOUR, time_bucket_index
from loadwright.operators.running import Ordering, running_max, running_min
from loadwright.operators.skew import (
    build_hot_key_condition,
    require_equal_types,
    salted_join,
)

_AS_OF_TIME = "_at"
_IS_EVENT = "_is_event"
_PRECEDENCE = "_precedence"
_VERSION = "_version"


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    version_columns: Sequence[str],
    *,
    forward: bool = False,
    block_duration: timedelta = HOUR,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    Versions are ordered by `version_columns`, the first of which is the timestamp. With `forward`,
    an event matches the earliest version at or after its time instead. Null keys and timestamps
    never match, and unmatched events get nulls.

    Non-skewed keys need one shuffle. For hot keys, each distinct timestamp is looked up once in a
    timeline split into blocks of `block_duration`, and the results are joined back to the events.
    """
    require_equal_types(events, versions, keys)
    version_time_column = version_columns[0]
    events = events.withColumn(_AS_OF_TIME, event_time)
    versions = versions.dropna(subset=[*keys, version_time_column]).select(
        *keys,
        F.col(version_time_column).alias(_AS_OF_TIME),
        F.struct(*version_columns).alias(_VERSION),
    )
    is_hot_key = build_hot_key_condition(
        events.select(*keys).union(versions.select(*keys)), keys
    )
    running_aggregate = running_min if forward else running_max

    def match_versions(
        probes: DataFrame, candidates: DataFrame, split: bool
    ) -> DataFrame:
        timeline = probes.withColumn(_IS_EVENT, F.lit(True)).unionByName(
            candidates.withColumn(_IS_EVENT, F.lit(False)), allowMissingColumns=True
        )
        # In either direction, versions sort before events with the same timestamp.
        timeline = timeline.withColumn(_PRECEDENCE, F.col(_IS_EVENT) != forward)
        ordering = Ordering(
            keys,
            [_AS_OF_TIME, _PRECEDENCE],
            time_bucket_index(_AS_OF_TIME, block_duration),
            split,
            forward,
        )
        resolved = running_aggregate(
            timeline, ordering, **{_VERSION: F.col(_VERSION)}
        ).filter(_IS_EVENT)
        version = F.when(F.col(_AS_OF_TIME).isNotNull(), F.col(_VERSION))
        return resolved.select(*probes.columns, version.alias(_VERSION))

    if is_hot_key is False:
        joined = match_versions(events, versions, split=False)
    else:
        regular_joined = match_versions(
            events.filter(~is_hot_key), versions.filter(~is_hot_key), split=False
        )
        hot_timestamps = events.filter(is_hot_key).select(*keys, _AS_OF_TIME).distinct()
        hot_lookup = match_versions(
            hot_timestamps, versions.filter(is_hot_key).distinct(), split=True
        )
        hot_joined = salted_join(
            events.filter(is_hot_key), hot_lookup, [*keys, _AS_OF_TIME], "left"
        )
        joined = regular_joined.unionByName(hot_joined)
    return joined.select("*", f"{_VERSION}.*").drop(_AS_OF_TIME, _VERSION)
