"""Validate approximate aggregations and samples against exact results."""

from math import sqrt

from pyspark.sql import functions as F

from loadwright.functions.queries_sql import day_of
from loadwright.reports import queries
from loadwright.reports.estimates import (
    build_daily_client_sketches,
    dominant_keys,
    estimate_rolling_clients,
)
from loadwright.reports.sampling import sample_by_client
from loadwright.sources.dataset import read_table
from tests.support import assert_matches_sql, bag, database


def test_rolling_client_estimates_are_within_tolerance(spark, folder):
    estimates_df = queries.approx_rolling_clients(spark, folder)
    daily_counts_sql = "SELECT update_ts::DATE AS load_day, service, count(*) AS log_rows FROM service_log"
    assert_matches_sql(
        estimates_df.drop("clients_day", "clients_30d"),
        folder,
        f"{daily_counts_sql} GROUP BY ALL",
    )
    comparison_sql = """
        SELECT clients_day, count(DISTINCT client_id) FILTER (update_ts::DATE = load_day),
               clients_30d, count(DISTINCT client_id)
        FROM estimates e JOIN service_log l ON e.service IS NOT DISTINCT FROM l.service
         AND update_ts::DATE BETWEEN load_day - 29 AND load_day
        GROUP BY load_day, e.service, clients_day, clients_30d"""
    for row in database(folder, estimates=estimates_df).sql(comparison_sql).fetchall():
        for estimate, exact in (row[:2], row[2:]):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    log_df = spark.range(500_000).selectExpr(
        "CAST(id AS STRING) AS client_id",
        "'tv' AS service",
        "localtimestamp() AS update_ts",
    )
    sketches_df = build_daily_client_sketches(log_df)
    assert len(sketches_df.first().clients) < 17_000
    assert (
        abs(estimate_rolling_clients(sketches_df).first().clients_30d - 500_000)
        < 15_000
    )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, folder
):
    hot_keys = {
        row[:2]: row[2:] for row in queries.approx_hot_keys(spark, folder).collect()
    }
    key_counts_sql = """
        SELECT topic, hex(msg_key), count(*), sum(count(*)) OVER (PARTITION BY topic)
        FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY topic, msg_key"""
    for topic, key, exact, total in database(folder).sql(key_counts_sql).fetchall():
        if (topic, key) in hot_keys:
            estimate, keyed_rows = hot_keys.pop((topic, key))
            assert keyed_rows == total and exact >= 0.005 * total
            assert abs(estimate - exact) <= 0.0025 * total
        else:
            assert exact < 0.01 * total
    assert not hot_keys


def test_detects_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    key = F.when(F.col("id") % 100 == 0, "hot").otherwise(F.col("id").cast("string"))
    messages_df = spark.range(400_000).select(
        F.lit("orders").alias("topic"), key.cast("binary").alias("msg_key")
    )
    [hot_key] = dominant_keys(messages_df).collect()
    assert (
        bytes.fromhex(hot_key.key_hex) == b"hot"
        and abs(hot_key.estimated_rows - 4000) <= 1000
    )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    estimates = queries.approx_load_delay_quantiles(spark, folder).collect()
    delays_sql = f"""
        SELECT (update_month, service), list(delay) FROM (
            SELECT *, floor(epoch(update_ts) - 3 * 3600 - epoch({day_of("start_date")})) AS delay
            FROM service_log)
        WHERE delay IS NOT NULL GROUP BY ALL"""
    delays_by_group = dict(database(folder).sql(delays_sql).fetchall())
    assert len(estimates) == len(delays_by_group)
    for row in estimates:
        delays = delays_by_group[row.update_month, row.service]
        assert (row.log_rows, row.max_delay) == (len(delays), max(delays))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in delays
            assert sum(delay < estimate for delay in delays) <= (
                quantile + 0.005
            ) * len(delays)
            assert sum(delay <= estimate for delay in delays) >= (
                quantile - 0.005
            ) * len(delays)


def test_sample_contains_all_rows_for_about_ten_percent_of_clients(spark, folder):
    sampled = bag(queries.sample_clients(spark, folder))
    rows_per_client_sql = """
        SELECT record_id, count(*),
               (SELECT count(*) FROM service_log WHERE client_id = record_id::VARCHAR)
        FROM client_snapshots WHERE record_id IS NOT NULL GROUP BY record_id"""
    population = set(database(folder).sql(rows_per_client_sql).fetchall())
    assert set(sampled) <= population
    assert abs(sampled.total() - len(population) / 10) <= 1 + 1.2 * sqrt(
        len(population)
    )


def test_client_sampling_is_independent_of_other_clients(spark, exported_folder):
    snapshots_df = read_table(spark, exported_folder, "client_snapshots")
    log_df = read_table(spark, exported_folder, "service_log")
    in_may = F.col("snapshot_month") == "2022-05-01"
    expected_df = sample_by_client(snapshots_df, log_df).snapshots.filter(in_may)
    assert bag(sample_by_client(snapshots_df.filter(in_may), log_df).snapshots) == bag(
        expected_df
    )


def test_sampling_preserves_both_schemas(spark, odd_folder):
    tables = [
        read_table(spark, odd_folder, name)
        for name in ("client_snapshots", "service_log")
    ]
    assert [sample_df.schema for sample_df in sample_by_client(*tables)] == [
        df.schema for df in tables
    ]
