"""Star schema for the log: a fact table and an offer dimension with stable surrogate keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.text import trim_to_null
from loadwright.operators.running import with_row_number_by_hash
from loadwright.operators.skew import salted_join
from loadwright.session import create_local_dataframe
from loadwright.tables.partitions import get_partitions
from loadwright.tables.table import Table

UNKNOWN_OFFER_KEY = 0
OFFER_COLUMNS = ("service", "soc")
OFFER_SCHEMA = "offer_key bigint, service string, soc string, first_month string"
FACT_PARTITIONS = ("update_month",)
FACT_SCHEMA = (
    "offer_key bigint, client_id string, start_date string, expiration_date string, "
    "update_ts timestamp_ntz, update_month string"
)


@dataclass(frozen=True)
class OfferStar:
    """Star schema that identifies offers by trimmed lowercase `service` and uppercase `soc`.

    Rows missing either value map to the unknown offer. `facts` is partitioned by `update_month`.
    """

    offers: Table
    facts: Table

    def load(self, log: DataFrame) -> list[str]:
        """Load the months missing from the fact table, oldest first, and return them."""
        self.offers.prepare(OFFER_SCHEMA)
        self.facts.prepare(FACT_SCHEMA)
        if self.offers.read().isEmpty():
            unknown_offer = [(UNKNOWN_OFFER_KEY, None, None, None)]
            self.offers.append_once(
                create_local_dataframe(self.offers.spark, unknown_offer, OFFER_SCHEMA)
            )
        loaded_months = [month for (month,) in self.facts.partitions()]
        pending_log = log.filter(~F.col("update_month").isin(loaded_months))
        months = sorted(
            month for (month,) in get_partitions(pending_log, FACT_PARTITIONS)
        )
        for month in months:
            self._load_month(log.filter(F.col("update_month") == month), month)
        return months

    def read(self) -> DataFrame:
        """Return the fact table joined to the offer dimension."""
        offers = self.offers.read()
        facts = self.facts.read()
        return salted_join(facts, offers, ["offer_key"]).select(
            *offers.columns, *facts.columns[1:]
        )

    def _load_month(self, log: DataFrame, month: str) -> None:
        """Load one month, writing offers first so an interrupted run leaves no orphaned facts."""
        normalized = log.withColumns(
            {
                "service": F.lower(trim_to_null("service")),
                "soc": F.upper(trim_to_null("soc")),
            }
        )
        existing_offers = self.offers.read()
        max_key = existing_offers.agg(F.max("offer_key")).first()[0]
        new_offers = (
            normalized.select(*OFFER_COLUMNS)
            .dropna()
            .distinct()
            .join(existing_offers, list(OFFER_COLUMNS), "left_anti")
        )
        keyed_offers = with_row_number_by_hash(
            new_offers, OFFER_COLUMNS, "number"
        ).withColumns(
            {"offer_key": F.col("number") + max_key, "first_month": F.lit(month)}
        )
        self.offers.append_once(keyed_offers)
        facts = salted_join(normalized, self.offers.read(), OFFER_COLUMNS, "left")
        self.facts.append_once(
            facts.fillna(UNKNOWN_OFFER_KEY, "offer_key"), rebalance=False
        )
