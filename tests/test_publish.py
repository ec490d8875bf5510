from pyspark.sql import functions as F

from loadwright.operators.messages import with_payload_fields
from loadwright.publish import queries, queries_sql
from loadwright.publish.outbox import OUTBOX_PARTITIONS, republish
from loadwright.publish.star import FACT_PARTITIONS, OfferStar
from loadwright.schemas import PAYLOAD_FIELDS, SERVICE_LOG_SCHEMA
from loadwright.session import create_local_dataframe
from loadwright.tables.table import Table
from tests.support import (
    assert_matches_sql,
    bag,
    crash_on_call,
    list_data_files,
    make_log_row,
)


def test_republish_assigns_sequence_numbers_and_round_trips_payloads(spark, folder):
    outbox_df = queries.log_republish_messages(spark, folder)
    assert_matches_sql(
        outbox_df.drop("msg_value"), folder, queries_sql.MESSAGE_SEQUENCES
    )
    parsed_df = with_payload_fields(outbox_df, *PAYLOAD_FIELDS).drop(
        "sequence_no", "msg_value"
    )
    assert_matches_sql(parsed_df, folder, queries_sql.REPUBLISHED_PAYLOADS)


def test_republish_is_idempotent(spark, workspace):
    outbox = workspace.table("outbox", OUTBOX_PARTITIONS)
    log_df = create_local_dataframe(
        spark, [make_log_row(None, "2022-03-01 06:00")] * 2, SERVICE_LOG_SCHEMA
    )
    republish(log_df, outbox)
    republish(log_df, outbox)
    assert bag(outbox.read(), "sequence_no") == {1: 1, 2: 1}


def test_surrogate_keys_map_one_to_one_to_offers(spark, folder):
    facts_df = queries.log_star_schema(spark, folder)
    assert_matches_sql(
        facts_df.drop("offer_key"), folder, queries_sql.FACTS_WITH_OFFERS
    )
    offers = bag(facts_df, "offer_key", "service", "soc")
    assert (
        len(offers)
        == len({key for key, *_ in offers})
        == len({offer[1:] for offer in offers})
    )
    assert all(key >= 0 and (key == 0) == (soc is None) for key, _, soc in offers)


def test_surrogate_keys_are_stable_across_incremental_loads_crashes_and_reruns(
    spark, workspace
):
    star = OfferStar(
        workspace.table("offers"), workspace.table("facts", FACT_PARTITIONS)
    )
    loads = [("2022-03-01", "z"), ("2022-04-01", " Z"), ("2022-04-01", "a")]
    log_df = create_local_dataframe(
        spark, [make_log_row("1", day, soc) for day, soc in loads], SERVICE_LOG_SCHEMA
    )
    assert star.load(log_df.filter(F.col("update_month") == "2022-03-01")) == [
        "2022-03-01"
    ]
    with crash_on_call(Table, "append_once", 2):
        star.load(log_df)
    assert star.load(log_df) == ["2022-04-01"]
    assert bag(star.read(), "offer_key", "soc") == {(1, "Z"): 2, (2, "A"): 1}

    files_before = list_data_files(star.offers) | list_data_files(star.facts)
    assert star.load(log_df) == [] and files_before == list_data_files(
        star.offers
    ) | list_data_files(star.facts)
