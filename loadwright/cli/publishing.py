"""Commands that publish the log to an outbox or a star schema."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loadwright.cli.options import TABLE_AND_PATH_KWARGS, Commands, today
from loadwright.publish.outbox import OUTBOX_PARTITIONS, republish
from loadwright.publish.star import FACT_PARTITIONS, OfferStar
from loadwright.tables.table import Table


def fill_outbox(spark: SparkSession, options: Namespace) -> None:
    """Write the log to the outbox as keyed messages with sequence numbers."""
    republish(
        spark.table(options.log_table), Table(spark, *options.outbox, OUTBOX_PARTITIONS)
    )


def load_star(spark: SparkSession, options: Namespace) -> None:
    """Load closed months from the log into the fact table and its offer dimension."""
    is_closed = F.col("update_month") < today().replace(day=1).isoformat()
    star = OfferStar(
        Table(spark, *options.offers), Table(spark, *options.facts, FACT_PARTITIONS)
    )
    star.load(spark.table(options.log_table).filter(is_closed))


def add_commands(commands: Commands) -> None:
    for handler, target_flags in (
        (fill_outbox, ["--outbox"]),
        (load_star, ["--offers", "--facts"]),
    ):
        parser = commands.add(handler, "--log-table")
        for flag in target_flags:
            parser.add_argument(flag, **TABLE_AND_PATH_KWARGS, required=True)
