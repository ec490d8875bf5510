"""Test that the models beat naive baselines on held-out data, without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadwright.functions.times import timestamp_literal
from loadwright.models import queries
from loadwright.models.cancel_risk import cancel_risk
from loadwright.models.recommendations import recommend_offers
from loadwright.models.segments import segment_clients, compute_service_shares
from loadwright.models.volume_forecast import forecast_volume
from loadwright.schemas import CLIENT_SNAPSHOTS_SCHEMA
from loadwright.session import create_local_dataframe, with_settings
from loadwright.sources.dataset import read_table
from loadwright.workspace import Steps
from tests.support import assert_matches_sql, bag, database, minutes

OFFER_HISTORY = """(
    SELECT DISTINCT client_id, soc FROM service_log
    WHERE client_id IS NOT NULL AND soc IS NOT NULL AND update_ts < '2022-06-01')"""
UNHELD_OFFERS = f"""(
    SELECT * FROM (SELECT DISTINCT client_id FROM {OFFER_HISTORY})
    CROSS JOIN (SELECT soc, count(*) AS holders FROM {OFFER_HISTORY} GROUP BY soc)
    ANTI JOIN {OFFER_HISTORY} USING (client_id, soc))"""
MOST_POPULAR = f"""(
    SELECT client_id, soc,
           row_number() OVER (PARTITION BY client_id ORDER BY holders DESC, soc)::INT AS place
    FROM {UNHELD_OFFERS} QUALIFY place <= 3)"""


def test_each_at_risk_client_has_probability_and_actual_label(spark, folder):
    scores_df = queries.cancel_risk_scores(spark, folder)
    at_risk_sql = """
        SELECT record_id AS client_id,
               count(*) FILTER (snapshot_month = '2022-09-01' AND is_cancel = '1') > 0 AS cancelled
        FROM client_snapshots WHERE record_id IS NOT NULL AND is_cancel IN ('0', '1')
        GROUP BY record_id HAVING max(is_cancel) FILTER (snapshot_month = '2022-08-01') = '0'"""
    assert_matches_sql(scores_df.drop("risk"), folder, at_risk_sql)
    assert all(0 <= risk <= 1 for risk in bag(scores_df, "risk"))


def test_cancel_risk_meets_auc_and_calibration_thresholds(spark, exports):
    scores = queries.cancel_risk_scores(spark, str(exports / "sf0.1")).toPandas()
    cancelled = scores.risk[scores.cancelled]
    retained = scores.risk[~scores.cancelled]
    area_under_curve = np.mean(cancelled.to_numpy()[:, None] > retained.to_numpy())
    assert area_under_curve >= 0.66
    assert abs(scores.risk.mean() - scores.cancelled.mean()) <= 0.02


def test_cancel_risk_ignores_future_snapshots(spark, odd_folder):
    snapshots_df = read_table(spark, odd_folder, "client_snapshots")
    is_future = F.col("snapshot_month") > "2022-05-01"
    altered_df = snapshots_df.withColumn(
        "is_cancel", F.when(is_future, "1").otherwise(F.col("is_cancel"))
    )
    risks = dict(cancel_risk(snapshots_df, date(2022, 5, 1)).collect())
    assert risks and dict(cancel_risk(altered_df, date(2022, 5, 1)).collect()) == risks


def test_cancel_risk_falls_back_to_smoothed_rate_without_cancellations(spark):
    rows = [(1, None, None, None, "0", f"2022-0{month}-01") for month in (6, 7, 8)]
    risks_df = cancel_risk(
        create_local_dataframe(spark, rows, CLIENT_SNAPSHOTS_SCHEMA), date(2022, 8, 1)
    )
    assert risks_df.collect() == [(1, 0.25)]


def test_clients_are_assigned_to_nearest_centroid(spark, folder):
    segments_df = queries.client_segments(spark, folder)
    usage_sql = """(
        SELECT client_id, lower(trim(service, ' ')) AS family, count(*) AS uses FROM service_log
        WHERE client_id IS NOT NULL AND family <> '' GROUP BY ALL)"""
    totals_sql = f"SELECT client_id, sum(uses)::BIGINT AS log_rows FROM {usage_sql} GROUP BY client_id"
    assert_matches_sql(segments_df.drop("segment"), folder, totals_sql)
    if segments_df.isEmpty():
        return

    counts = (
        database(folder)
        .sql(usage_sql)
        .df()
        .pivot(index="client_id", columns="family")
        .fillna(0)
    )
    shares = counts.div(counts.sum(axis=1), axis=0)
    labels = segments_df.toPandas().set_index("client_id").segment[shares.index]
    centroids = shares.groupby(labels).mean()
    assigned_sq_dists = (
        (shares.to_numpy() - centroids.loc[labels].to_numpy()) ** 2
    ).sum(axis=1)
    all_sq_dists = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert set(labels) == set(range(6))
    assert np.mean(assigned_sq_dists <= all_sq_dists.min(axis=1) + 1e-12) >= 0.95
    assert (
        assigned_sq_dists.sum()
        <= 0.65 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("services", [1, 600])
def test_equal_service_shares_get_same_segment_at_any_cardinality(spark, services):
    rows = [
        (f"{prefix}{i}", f"service {i}") for i in range(services) for prefix in "ab"
    ]
    log_df = create_local_dataframe(spark, rows, "client_id string, service string")
    segment_by_client = {
        row.client_id: row.segment for row in segment_clients(log_df).collect()
    }
    assert all(
        segment_by_client[f"a{i}"] == segment_by_client[f"b{i}"]
        for i in range(services)
    )
    with Steps(spark) as steps:
        assert (
            compute_service_shares(log_df, steps).select("mix").distinct().count()
            == services
        )


@pytest.mark.parametrize("broadcast_bytes", [300, 1_000_000])
def test_weak_association_outranks_popularity(spark, broadcast_bytes):
    holdings = [(f"{soc}{i}", soc) for soc in ("held", "popular") for i in range(200)]
    rows = [(*holding, minutes(0)) for holding in [*holdings, ("held0", "linked")]]
    log_df = create_local_dataframe(
        spark, rows, "client_id string, soc string, update_ts timestamp_ntz"
    )
    recommendations_df = recommend_offers(
        log_df, minutes(1), broadcast_bytes=broadcast_bytes
    )
    assert bag(recommendations_df.where("client_id = 'held1'"), "place", "soc") == {
        (1, "linked"): 1,
        (2, "popular"): 1,
    }


def make_log_from_baskets(spark, baskets):
    """Build a log with one row per offer in each client's basket, a minute apart up to noon (exclusive)."""
    rows = [
        (client, soc, minutes(minute_offset))
        for client, socs in baskets.items()
        for minute_offset, soc in enumerate(socs, -len(socs))
    ]
    return create_local_dataframe(
        spark, rows, "client_id string, soc string, update_ts timestamp_ntz"
    )


def get_max_output_rows(plan):
    """Return the largest output row count of any operator in an executed plan."""
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_maxima = [
        get_max_output_rows(children.apply(i)) for i in range(children.size())
    ]
    return max([metric.get().value() if metric.isDefined() else 0, *child_maxima])


def test_recommendations_avoid_client_offer_row_explosion(spark, monkeypatch):
    rng = random.Random(0)
    offers = [f"offer {i}" for i in range(50)]
    baskets = {str(client): rng.sample(offers, 4) for client in range(1000)}
    row_counts, original_through = [], Steps._through

    def record_row_count(steps, folder, df):
        with with_settings(
            df, {"spark.sql.adaptive.enabled": "false"}
        ) as non_adaptive_df:
            non_adaptive_df.collect()
            row_counts.append(
                get_max_output_rows(
                    non_adaptive_df._jdf.queryExecution().executedPlan()
                )
            )
        return original_through(steps, folder, df)

    monkeypatch.setattr(Steps, "_through", record_row_count)
    assert recommend_offers(
        make_log_from_baskets(spark, baskets), minutes(0)
    ).count() == 3 * len(baskets)
    num_holdings = sum(map(len, baskets.values()))
    assert num_holdings <= max(row_counts) <= 2 * num_holdings


@pytest.mark.parametrize(
    ("catalogue", "broadcast_bytes"), [(60, 1_000_000), (1500, 300_000)]
)
def test_recommendations_are_ranked_by_total_association_strength(
    spark, catalogue, broadcast_bytes
):
    rng = random.Random(1)
    offers = [f"{rng.choice('aZяＡ😀')}{i}" for i in range(catalogue)]
    baskets = {
        str(client): rng.sample(offers, rng.randint(1, 6)) for client in range(800)
    }
    baskets["corporate"] = offers[2:]
    holder_counts = Counter(soc for socs in baskets.values() for soc in socs)
    pair_counts = defaultdict(Counter)
    expected = Counter()
    for socs in baskets.values():
        for first, second in pairwise(socs):
            pair_counts[first][second] += 1
            pair_counts[second][first] += 1
    for client, socs in baskets.items():
        scores = Counter()
        for soc in socs:
            for candidate, count in pair_counts[soc].items():
                strength = Decimal(count) / (holder_counts[soc] + 10)
                scores[candidate] += strength.quantize(Decimal("1e-12"), ROUND_HALF_UP)
        ranked_offers = sorted(
            scores.keys() - socs,
            key=lambda soc: (-scores[soc], -holder_counts[soc], soc),
        )
        # None marks a rank filled by the popularity fallback.
        top_offers = [*ranked_offers, None, None, None][
            : min(3, len(holder_counts) - len(socs))
        ]
        expected.update((client, rank, soc) for rank, soc in enumerate(top_offers, 1))

    log_df = make_log_from_baskets(spark, baskets)
    recommendations = recommend_offers(
        log_df, minutes(0), broadcast_bytes=broadcast_bytes
    ).collect()
    assert not any(soc in baskets[client] for client, _, soc in recommendations)
    assert expected == Counter(
        (client, rank, soc if pair_counts[soc].keys() & baskets[client] else None)
        for client, rank, soc in recommendations
    )


def test_recommends_three_distinct_new_offers_per_client(spark, folder):
    recommendations_df = queries.soc_recommendations(spark, folder)
    ranks_sql = f"SELECT client_id, place FROM {MOST_POPULAR}"
    assert_matches_sql(recommendations_df.drop("soc"), folder, ranks_sql)
    ineligible_sql = f"""
        SELECT client_id, soc FROM suggested
        EXCEPT ALL SELECT client_id, soc FROM {UNHELD_OFFERS}"""
    assert (
        database(folder, suggested=recommendations_df).sql(ineligible_sql).fetchall()
        == []
    )


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, exported_folder
):
    log_df = read_table(spark, exported_folder, "service_log")
    cutoff = queries.END_OF_OFFER_HISTORY
    recommendations_df = recommend_offers(log_df, cutoff)
    history_df = log_df.where(log_df.update_ts < timestamp_literal(cutoff))
    assert bag(recommend_offers(history_df, cutoff)) == bag(recommendations_df)

    connection = database(exported_folder, suggested=recommendations_df)
    holdout_sql = "(SELECT * FROM service_log WHERE update_ts >= '2022-06-01')"
    hits, baseline_hits = (
        len(
            connection.sql(
                f"SELECT * FROM {predictions} SEMI JOIN {holdout_sql} USING (client_id, soc)"
            )
        )
        for predictions in ("suggested", MOST_POPULAR)
    )
    assert hits >= 2 * baseline_hits


def test_hourly_forecast_covers_two_weeks_per_known_topic_with_actuals(spark, folder):
    forecast_df = queries.message_volume_forecast(spark, folder)
    actuals_sql = """
        SELECT h.topic, hour_start,
               count(DISTINCT (msg_partition, msg_offset)) FILTER (msg_ts IS NOT NULL)
                   AS actual_messages
        FROM (SELECT DISTINCT topic FROM topic_messages WHERE msg_ts < '2022-09-17') h
        CROSS JOIN range(TIMESTAMP '2022-09-17', '2022-10-01', INTERVAL 1 HOUR) hours(hour_start)
        LEFT JOIN topic_messages m ON m.topic = h.topic AND date_trunc('hour', msg_ts) = hour_start
        GROUP BY h.topic, hour_start"""
    assert_matches_sql(forecast_df.drop("forecast_messages"), folder, actuals_sql)
    assert all(0 <= value < np.inf for value in bag(forecast_df, "forecast_messages"))


def test_forecast_beats_recent_mean_baseline(spark, exported_folder):
    forecast_df = queries.message_volume_forecast(spark, exported_folder)
    relative_error_sql = """
        SELECT sum(abs(forecast_messages - actual_messages)) / sum(abs(flat - actual_messages))
        FROM forecast JOIN (
            SELECT topic, count(DISTINCT (msg_partition, msg_offset)) / (28 * 24) AS flat
            FROM topic_messages WHERE msg_ts >= '2022-08-20' AND msg_ts < '2022-09-17'
            GROUP BY topic
        ) USING (topic)"""
    [(error,)] = (
        database(exported_folder, forecast=forecast_df)
        .sql(relative_error_sql)
        .fetchall()
    )
    assert error <= 0.55


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(spark):
    def get_seasonal_volume(ts):
        return (ts.weekday() + 1) * ts.hour

    hours = [minutes(60 * hour_offset) for hour_offset in range(-12 - 24 * 17, 200)]
    rows = [
        ("orders", ts, get_seasonal_volume(ts) if ts.month < 7 else 10**6)
        for ts in hours
        if get_seasonal_volume(ts)
    ]
    volume_df = create_local_dataframe(
        spark, rows, "topic string, hour_start timestamp_ntz, messages long"
    )
    forecast = forecast_volume(volume_df, date(2022, 7, 1), days=7).collect()
    assert len(forecast) == 7 * 24
    assert all(
        row.forecast_messages == pytest.approx(get_seasonal_volume(row.hour_start))
        for row in forecast
    )
