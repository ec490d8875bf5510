"""Access to exported warehouse tables, each a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright import schemas
from loadwright.filesystem import Location
from loadwright.session import to_struct_type
from loadwright.sources.messages import FileSource
from loadwright.tables.table import Table
from loadwright.workspace import Workspace

TABLE_SCHEMAS = {
    "topic_messages": schemas.ENVELOPE_SCHEMA,
    "consumer_commits": schemas.CONSUMER_COMMITS_SCHEMA,
    "service_log": schemas.SERVICE_LOG_SCHEMA,
    "client_snapshots": schemas.CLIENT_SNAPSHOTS_SCHEMA,
    "daily_snapshots": schemas.DAILY_SNAPSHOTS_SCHEMA,
    "client_mart": schemas.CLIENT_MART_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_subscribed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported messages for the topics that ingestion subscribes to."""
    messages = read_table(spark, data_dir, "topic_messages")
    return messages.filter(F.col("topic").isin(*schemas.SUBSCRIBED_TOPICS))


def create_topic_file_source(data_dir: str) -> FileSource:
    """Create a streaming file source that reads the exported messages in place."""
    return FileSource(table_path(data_dir, "topic_messages"))


def register_table(workspace: Workspace, data_dir: str, name: str) -> str:
    """Register an exported table as an external table and return its catalog name."""
    catalog_name = workspace.table_name(name)
    workspace.spark.catalog.createTable(
        catalog_name,
        path=Location(workspace.spark, table_path(data_dir, name)).uri,
        source="parquet",
        schema=to_struct_type(TABLE_SCHEMAS[name]),
    )
    return catalog_name


def create_log_copy(workspace: Workspace, data_dir: str) -> Table:
    """Copy the exported service log into a writable partitioned table."""
    log = read_table(workspace.spark, data_dir, "service_log")
    return workspace.table_of("service_log", log, schemas.LOG_PARTITIONS)


def create_mart_copy(workspace: Workspace, data_dir: str) -> Table:
    """Copy the exported client mart into a writable partitioned table."""
    mart = workspace.table("client_mart", schemas.MART_PARTITIONS, legacy_parquet=True)
    mart.append(read_table(workspace.spark, data_dir, "client_mart"))
    return mart
