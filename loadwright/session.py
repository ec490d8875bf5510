"""Utilities for working with the caller's SparkSession."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache
from threading import Lock

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# For caches read only two or three times, skip compression and let AQE coalesce empty partitions.
SHORT_LIVED_CACHE_CONF = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# Per session and config key: the original value, followed by the override from each open scope.
_scoped_values: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_scoped_values_lock = Lock()


def require_arguments(**arguments: object) -> None:
    """Raise ValueError if any of the named arguments is missing or blank."""
    missing = [
        name
        for name, value in arguments.items()
        if not (value.strip() if isinstance(value, str) else value)
    ]
    if missing:
        raise ValueError(f"missing required settings: {', '.join(missing)}")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Overrides are visible to other threads, and concurrent scopes may exit in any order. Use
    `private_session` for settings that can affect query results.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_scoped_setting(spark, key, value))
        yield


@contextmanager
def _scoped_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    scope_token = object()
    with _scoped_values_lock:
        values_by_scope = _scoped_values.get((spark, key)) or {
            None: spark.conf.get(key, None)
        }
        spark.conf.set(key, value)
        _scoped_values[spark, key] = values_by_scope | {scope_token: value}
    try:
        yield
    finally:
        with _scoped_values_lock:
            del _scoped_values[spark, key][scope_token]
            *earlier_values, latest_value = _scoped_values[spark, key].values()
            if not earlier_values:
                del _scoped_values[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


@contextmanager
def private_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[SparkSession]:
    """Yield a session exclusive to this thread, with the caller's config plus `settings`.

    Sessions are pooled because executors recompile generated code for each new session.
    """
    session_pool = _idle_sessions(spark.sparkContext)
    try:
        session = session_pool.pop()
    except IndexError:
        session = spark.newSession()
    session_conf, caller_conf = (
        s._jsparkSession.sessionState().conf() for s in (session, spark)
    )
    converters = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters")
    inherited_properties = getattr(spark._jvm, "java.util.Properties")()
    inherited_properties.putAll(converters.asJava(caller_conf.getAllConfs()))
    session_conf.clear()
    session_conf.setConf(inherited_properties)
    for key, value in settings.items():
        session_conf.setConfString(key, value)
    try:
        yield session
    finally:
        session_pool.append(session)


@cache
def _idle_sessions(context: SparkContext) -> list[SparkSession]:
    return []


@contextmanager
def with_settings(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Rebind the DataFrame to an isolated session with `settings`, leaving the caller's unchanged."""
    with private_session(rows.sparkSession, settings) as session:
        dataset_class = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
        yield DataFrame(
            dataset_class.ofRows(session._jsparkSession, rows._jdf.logicalPlan()),
            session,
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Partitions on lost executors are recomputed."""
    with with_settings(rows, SHORT_LIVED_CACHE_CONF) as configured_df:
        configured_df.persist()
        try:
            yield rows
        finally:
            configured_df.unpersist()


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a run report, without a Python worker."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
