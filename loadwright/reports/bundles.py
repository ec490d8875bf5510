"""Frequent itemset mining of offer bundles with Apriori (Agrawal and Srikant, VLDB 1994).

An itemset can only be frequent if its subsets are, so infrequent offers are pruned from baskets.
This bounds every basket by the mean basket size divided by the minimum support. Candidate triples
extend an offer with two offers that each form a frequent pair with it. Identical baskets are
deduplicated and weighted, and candidates are aggregated map-side, so only counts are shuffled.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.skew import salted_join
from loadwright.workspace import Steps

MIN_CLIENTS = 5
MIN_SHARE = Fraction(1, 200)
BUNDLE_COLUMNS = ("soc_a", "soc_b", "soc_c")


def frequent_bundles(
    log: DataFrame, min_clients: int = MIN_CLIENTS, min_share: Fraction = MIN_SHARE
) -> DataFrame:
    """Return the offer pairs and triples that meet the minimum support, with their lift."""
    with Steps(log.sparkSession) as steps:
        return steps.lasting(_mine_frequent_bundles(log, min_clients, min_share, steps))


def _mine_frequent_bundles(
    log: DataFrame, min_clients: int, min_share: Fraction, steps: Steps
) -> DataFrame:
    client_offers = steps.temporary(log.select("client_id", "soc").dropna().distinct())
    total_clients = client_offers.select("client_id").distinct().count()
    is_frequent = F.col("client_count") >= max(
        min_clients, ceil(total_clients * min_share)
    )

    def get_frequent_itemsets(candidates: DataFrame, *offer_columns: str) -> DataFrame:
        totals = candidates.groupBy(*offer_columns).agg(
            F.sum("weight").alias("client_count")
        )
        return steps.temporary(totals.filter(is_frequent))

    offers = get_frequent_itemsets(client_offers.withColumn("weight", F.lit(1)), "soc")
    baskets = steps.temporary(
        salted_join(client_offers, offers, ["soc"], "left_semi")
        .groupBy("client_id")
        .agg(F.sort_array(F.collect_list("soc")).alias("basket"))
        .filter(F.size("basket") > 1)
        .groupBy("basket")
        .agg(F.count("*").alias("weight"))
    )
    pairs = get_frequent_itemsets(
        _explode_offer_pairs(baskets, "soc_a", "soc_b"), "soc_a", "soc_b"
    )

    paired_offers = pairs.groupBy("soc_a").agg(
        F.collect_list("soc_b").alias("partners")
    )
    basket_items = baskets.filter(F.size("basket") > 2).withColumn(
        "soc_a", F.explode("basket")
    )
    pruned_baskets = salted_join(basket_items, paired_offers, ["soc_a"]).withColumn(
        "basket", F.sort_array(F.array_intersect("basket", "partners"))
    )
    triples = get_frequent_itemsets(
        _explode_offer_pairs(pruned_baskets, "soc_b", "soc_c"), *BUNDLE_COLUMNS
    )
    return _with_lift(
        pairs.unionByName(triples, allowMissingColumns=True), offers, total_clients
    )


def _explode_offer_pairs(
    baskets: DataFrame, first_column: str, second_column: str
) -> DataFrame:
    remaining_offers = F.slice("basket", F.col("index") + 2, F.size("basket"))
    exploded = baskets.select("*", F.posexplode("basket").alias("index", first_column))
    return exploded.withColumn(second_column, F.explode(remaining_offers))


def _with_lift(bundles: DataFrame, offers: DataFrame, total_clients: int) -> DataFrame:
    support = F.try_divide("client_count", F.lit(total_clients))
    lift = support
    for column in BUNDLE_COLUMNS:
        offer_support = offers.select(
            F.col("soc").alias(column), support.alias(f"{column}_share")
        )
        bundles = bundles.join(offer_support, column, "left")
        lift = lift / F.coalesce(f"{column}_share", F.lit(1))
    return bundles.select(*BUNDLE_COLUMNS, "client_count", lift.alias("lift"))
