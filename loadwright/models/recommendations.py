"""Next-offer recommendations based on the order in which clients adopted offers.

Two offers are linked each time a client adopts them consecutively. This yields one link per held
offer instead of all pairs in a basket, and predicts equally well. A candidate offer's score is the
sum of its link strengths from the offers the client holds; ties are broken by popularity.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.functions.text import hash_bucket
from loadwright.functions.times import timestamp_literal
from loadwright.models.link_table import HELD_OFFER_SCORE, LinkTable
from loadwright.operators.running import Ordering, with_previous_row, with_row_number
from loadwright.operators.skew import build_hot_key_condition, salted_join
from loadwright.tasks import Steps

# Added to an offer's holder count to down-weight links with low support.
SMOOTHING_CLIENTS = 10
BROADCAST_BYTES = 32 * 1024 * 1024
# Memory overhead per link, excluding its two offer codes.
_LINK_BYTES = 80
_TIE_BLOCK_BITS = 8
_STRENGTH_SCALE = 10**12


def recommend_offers(
    log: DataFrame,
    cutoff: datetime,
    top_n: int = 3,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the top N offers each client does not hold, using rows loaded before `cutoff`."""
    with Steps(log.sparkSession) as steps:
        holdings = steps.temporary(
            log.filter(F.col("update_ts") < timestamp_literal(cutoff))
            .groupBy("client_id", "soc")
            .agg(F.min("update_ts").alias("taken_at"))
            .dropna()
        )
        popularity = steps.temporary(
            holdings.groupBy("soc").agg(F.count("*").alias("holders"))
        )
        # Self-links mark the offers that a client already holds.
        self_links = popularity.withColumns(
            {"partner": F.col("soc"), "strength": F.lit(HELD_OFFER_SCORE)}
        )
        links = _build_offer_links(holdings, popularity).unionByName(self_links)
        shards = _split_links_by_partner(steps.temporary(links), broadcast_bytes)
        baskets = steps.temporary(
            holdings.groupBy("client_id").agg(F.collect_list("soc").alias("socs"))
        )
        scored, *other_scored = (
            _rank_linked_offers(baskets, shard, top_n, steps) for shard in shards
        )
        if other_scored:
            scored = steps.temporary(
                _select_top_candidates(
                    reduce(DataFrame.union, other_scored, scored), top_n
                )
            )

        complete_clients = scored.filter(F.col("place") == top_n)
        fallback_baskets = steps.temporary(
            baskets.join(complete_clients, "client_id", "left_anti")
        )
        fallback_holdings = fallback_baskets.select(
            "client_id", F.explode("socs").alias("soc")
        )
        partial_results = scored.join(fallback_baskets, "client_id", "left_semi")
        excluded = fallback_holdings.union(partial_results.select("client_id", "soc"))
        popular = _get_popular_candidates(fallback_holdings, popularity, top_n)
        fallback_offers = popular.join(excluded, excluded.columns, "left_anti")
        padded = _select_top_candidates(
            partial_results.unionByName(fallback_offers, allowMissingColumns=True),
            top_n,
        )
        ranked = scored.unionByName(padded.filter(F.col("score").isNull()))
        return steps.lasting(ranked.select("client_id", "place", "soc"))


def _split_links_by_partner(links: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split links into shards small enough to broadcast. Links to the same offer share a shard."""
    link_bytes = F.octet_length("soc") + F.octet_length("partner") + _LINK_BYTES
    num_shards = ceil((links.agg(F.sum(link_bytes)).first()[0] or 1) / shard_bytes)
    return [
        links.filter(hash_bucket("partner", num_shards) == shard)
        for shard in range(num_shards)
    ]


def _rank_linked_offers(
    baskets: DataFrame, links: DataFrame, top_n: int, steps: Steps
) -> DataFrame:
    """Generate, score and rank each client's candidates in one task, emitting only the top N."""
    broadcast_links = steps.spark.sparkContext.broadcast(LinkTable(links.toArrow()))

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from broadcast_links.value.best(batch, top_n)

    key_schema = StructType([baskets.schema["client_id"], links.schema["soc"]])
    schema = (
        key_schema.add("score", "long").add("holders", "long").add("place", "integer")
    )
    try:
        return steps.temporary(baskets.mapInArrow(rank_batches, schema))
    finally:
        broadcast_links.destroy()


def _select_top_candidates(candidates: DataFrame, top_n: int) -> DataFrame:
    rank_window = Window.partitionBy("client_id").orderBy(
        F.desc("score"), F.desc("holders"), "soc"
    )
    ranked = candidates.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= top_n)


def _build_offer_links(holdings: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return `(soc, partner)` links with their `strength` and the partner's `holders` count."""
    adoption_order = Ordering(
        ["client_id"],
        ["taken_at", "soc"],
        F.col("taken_at"),
        build_hot_key_condition(holdings, ["client_id"]),
    )
    transitions = with_previous_row(holdings, adoption_order, "before").filter(
        F.col("before").isNotNull()
    )
    symmetric_pairs = F.stack(F.lit(2), "soc", "before.soc", "before.soc", "soc").alias(
        "soc", "partner"
    )
    counts = transitions.select(symmetric_pairs).groupBy("soc", "partner").count()
    strength = F.col("count") / (F.col("holders") + SMOOTHING_CLIENTS)
    # Integer sums are order-independent, which keeps the ranking deterministic.
    scaled_strength = (strength.cast("decimal(13,12)") * _STRENGTH_SCALE).cast("long")
    links = counts.join(popularity, "soc").select(
        "soc", "partner", scaled_strength.alias("strength")
    )
    return links.join(popularity.withColumnRenamed("soc", "partner"), "partner")


def _get_popular_candidates(
    holdings: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return the k + `top_n` most popular offers per client, allowing for the k already held."""
    offers = popularity.withColumns(
        {"rarity": -F.col("holders"), "lot": F.xxhash64("soc")}
    )
    # Most offers in a large catalogue tie on popularity, so ties are also split into blocks.
    block = F.struct("rarity", F.shiftright("lot", 64 - _TIE_BLOCK_BITS))
    ranked_offers = with_row_number(
        offers, Ordering([], ["rarity", "lot", "soc"], block), "rank"
    )
    ranks = F.explode(F.sequence(F.lit(1), F.col("count") + top_n))
    client_ranks = (
        holdings.groupBy("client_id").count().select("client_id", ranks.alias("rank"))
    )
    return salted_join(client_ranks, ranked_offers, ["rank"]).select(
        "client_id", "soc", "holders"
    )
