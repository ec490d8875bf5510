"""Publishing jobs that run on a directory of exported tables. Each call has its own targets."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.publish.outbox import OUTBOX_PARTITIONS, republish
from loadwright.publish.profiles import build_profiles
from loadwright.publish.star import FACT_PARTITIONS, OfferStar
from loadwright.sources.dataset import read_table
from loadwright.workspace import Workspace


def client_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the nested client profiles to a table and return its contents."""
    log, mart = (
        read_table(spark, sf_dir, name) for name in ("service_log", "client_mart")
    )
    return (
        Workspace(spark).table_of("client_profiles", build_profiles(log, mart)).read()
    )


def log_republish_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Republish the log to the outbox and return the keyed, sequenced messages."""
    outbox = Workspace(spark).table("outbox", OUTBOX_PARTITIONS)
    republish(read_table(spark, sf_dir, "service_log"), outbox)
    return outbox.read().drop(*OUTBOX_PARTITIONS)


def log_star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the log into a star schema month by month and return the facts joined to offers."""
    workspace = Workspace(spark)
    star = OfferStar(
        workspace.table("offers"), workspace.table("log_facts", FACT_PARTITIONS)
    )
    star.load(read_table(spark, sf_dir, "service_log"))
    return star.read()
