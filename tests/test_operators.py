"""Test that operators that split hot keys match their plain reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadwright.operators.as_of import join_as_of
from loadwright.operators.bounded import broadcast_if_small, collect_bounded
from loadwright.operators.components import connected_components
from loadwright.operators.intervals import merge_time_ranges
from loadwright.operators.rows import (
    Sieve,
    digest_of,
    get_latest_per_key,
    diff_row_counts,
    unseen_rows,
)
from loadwright.operators.running import (
    Ordering,
    running_max_exclusive,
    running_max,
    running_sum,
    with_previous_row,
)
from loadwright.operators.skew import build_hot_key_condition, salted_join
from loadwright.session import (
    create_local_dataframe,
    scoped_settings,
    get_shuffle_partitions,
)
from loadwright.workspace import Steps
from tests.support import bag, minutes, get_executed_plan

pytestmark = pytest.mark.usefixtures("small_keys_are_split")

KEYS = ["busy"] * 20 + [None] * 5 + [f"key {number}" for number in range(35)]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("split", ["all", "busy", "none"])
def test_blockwise_windows_match_plain_windows(spark, rng, descending, split):
    data = [
        (rng.choice(KEYS), position, rng.choice([None, -3, 1, 8]))
        for position in range(-200, 400, 2)
    ]
    df = create_local_dataframe(
        spark, [*data, ("busy", None, 5)], "key string, at int, value int"
    )
    split_condition = {
        "all": True,
        "busy": build_hot_key_condition(df, ["key"]),
        "none": False,
    }[split]
    ordering = Ordering(
        ["key"], ["at"], F.shiftright("at", 4), split_condition, descending
    )
    window = Window.partitionBy("key").orderBy(
        F.desc("at") if descending else F.asc("at")
    )
    value = F.col("value")

    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    for actual_df, expected_expr, window_spec in [
        (running_sum(df, ordering, result=value), F.sum(value), window),
        (running_max(df, ordering, result=value), F.max(value), window),
        (
            running_max_exclusive(df, ordering, result=value),
            F.max(value),
            preceding_window,
        ),
        (
            with_previous_row(df, ordering, "result", ["value"]),
            F.lag(F.struct("at", value)),
            window,
        ),
    ]:
        assert bag(actual_df) == bag(
            df.withColumn("result", expected_expr.over(window_spec))
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rng, how):
    facts_df = create_local_dataframe(
        spark, [(rng.choice(KEYS), n % 3) for n in range(300)], "key string, n int"
    )
    lookup_df = create_local_dataframe(
        spark, [(key, 1) for key in KEYS[18:40]], "key string, found int"
    )
    with scoped_settings(spark, NO_BROADCAST_CONF):
        assert bag(salted_join(facts_df, lookup_df, ["key"], how)) == bag(
            facts_df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize(("variety", "input_tasks"), [(1, 200), (10_000, 1)])
def test_salted_join_distributes_hot_key_across_partitions(spark, variety, input_tasks):
    """Duplicate rows are distributed by input task; distinct rows are also distributed by value."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    value = (F.col("id") % variety).alias("value")
    facts_df = spark.range(0, 80_000, numPartitions=input_tasks).select(key, value)
    lookup_df = spark.range(80_000).toDF("key")
    avg_partition_rows = 80_000 / get_shuffle_partitions(spark)
    with scoped_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(facts_df, lookup_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        assert (
            max(bag(joined_df.groupBy("task").count(), "count"))
            < 1.5 * avg_partition_rows
        )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="full join"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")
    with pytest.raises(TypeError, match="on the other"):
        salted_join(
            spark.range(1), create_local_dataframe(spark, [(0,)], "id int"), ["id"]
        )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_lookup(spark, rng, forward):
    def sample_timestamp():
        return rng.choice([None, *[minutes(20 * rng.randrange(30))] * 9])

    events = [(rng.choice(KEYS), sample_timestamp()) for _ in range(300)]
    versions = [
        (rng.choice(KEYS), sample_timestamp(), rng.randrange(3)) for _ in range(100)
    ]

    def find_version(key, event_ts):
        candidates = [
            (t, value)
            for k, t, value in versions
            if key and event_ts and t and k == key
        ]
        if forward:
            return min(
                (version for version in candidates if version[0] >= event_ts),
                default=(None, None),
            )
        return max(
            (version for version in candidates if version[0] <= event_ts),
            default=(None, None),
        )

    joined_df = join_as_of(
        create_local_dataframe(spark, events, "key string, at timestamp_ntz"),
        create_local_dataframe(
            spark, versions, "key string, since timestamp_ntz, value int"
        ),
        ["key"],
        F.col("at"),
        ["since", "value"],
        forward=forward,
    )
    assert bag(joined_df) == Counter(
        (*event, *find_version(*event)) for event in events
    )


def test_merge_time_ranges_handles_inclusive_gap_and_nested_ranges(spark):
    ranges = [(0, 200), (10, 20), (230, 230), (260.01, 261), (261, 262)]
    df = create_local_dataframe(
        spark,
        [(None, minutes(start), minutes(end), 1) for start, end in ranges],
        "key string, start timestamp_ntz, end timestamp_ntz, parts int",
    )
    merged_df = merge_time_ranges(
        df, ["key"], "start", "end", timedelta(minutes=30), ["parts"]
    )
    assert set(bag(merged_df)) == {
        (None, minutes(0), minutes(230), 3),
        (None, minutes(260.01), minutes(262), 2),
    }


def test_connected_components_of_chain_star_and_cycle(spark, rng):
    chain = rng.sample(range(300), 300)
    star = range(1000, 1400)
    cycle = [-1, -2, -3, -1]
    edges = [
        *pairwise(chain),
        *((1200, leaf) for leaf in star),
        *pairwise(cycle),
        (7000, 7000),
    ]
    edges_df = create_local_dataframe(spark, edges, "node long, neighbour long")
    with Steps(spark) as steps:
        components_df = connected_components(edges_df, steps, small_graph_edges=200)
        groups = (
            components_df.groupBy("component")
            .agg(F.sort_array(F.collect_list("node")))
            .collect()
        )
    assert sorted(nodes for _, nodes in groups) == [
        [-3, -2, -1],
        sorted(chain),
        list(star),
    ]


def test_latest_per_key_preserves_unorderable_columns(spark):
    df = create_local_dataframe(
        spark,
        [(None, 1, {"a": 1}), (None, None, {"b": 2}), (1, None, None)],
        "key int, version int, extra map<string,int>",
    )
    latest = get_latest_per_key(df, ["key"], ["version"]).orderBy("key").collect()
    assert latest == [(None, 1, {"a": 1}), (1, None, None)]


def test_row_comparisons_are_null_safe(spark):
    left_df = create_local_dataframe(
        spark, zip([None, None, "", "a", "a"]), "key string"
    )
    right_df = create_local_dataframe(spark, zip([None, "b"]), "key string")
    assert bag(unseen_rows(left_df, right_df, ["key"]), "key") == {"": 1, "a": 1}
    assert dict(diff_row_counts(left_df, right_df).collect()) == {
        None: 1,
        "": 1,
        "a": 2,
        "b": -1,
    }


def test_size_checks_never_drop_rows(spark):
    small_df = spark.range(10)
    with pytest.raises(ValueError, match="at most 9"):
        collect_bounded(small_df, limit=9)
    with scoped_settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" in get_executed_plan(
            spark.range(20).join(broadcast_if_small(small_df, 10), "id")
        )
        shuffled_df = spark.range(20).join(broadcast_if_small(small_df, 9), "id")
        assert (
            "Broadcast" not in get_executed_plan(shuffled_df)
            and shuffled_df.count() == 10
        )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    key = F.nullif("id", F.lit(0)).alias("id")
    key_filter = Sieve(spark.range(2000).select(key), digest_of("id"))
    matched_keys = set(
        bag(key_filter.narrow(spark.range(200_000).select(key), digest_of("id")), "id")
    )
    assert matched_keys >= {None, *range(1, 2000)} and len(matched_keys) < 2030
