"""An external Parquet table in the session's catalog."""

import json
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from loadwright.filesystem import Location, ScratchFolder, merge_directories
from loadwright.operators.bounded import collect_bounded
from loadwright.session import (
    to_struct_type,
    create_local_dataframe,
    private_session,
    require_arguments,
    with_settings,
)
from loadwright.tables.partitions import (
    Partition,
    count_by_partition,
    find_covering_prefixes,
    build_partition_filter,
    parse_partition_path,
    build_partition_clause,
    sql_name,
    sql_text,
)
from loadwright.tables.staging import ROWS_FOLDER, BatchId, StagedChange, StagingArea

LEGACY_PROPERTY = "loadwright.legacy_parquet"
LEGACY_PARQUET_CONF = {"spark.sql.parquet.writeLegacyFormat": "true"}
# Opening a file has a high fixed cost, so avoid coalescing many small partitions into one task.
SMALL_FILE_PARALLELISM_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# Skip Spark's pre-write sort by partition when all of a task's rows belong to one partition.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}
# Copy each staged file in its own task to preserve file sizes in the target table.
ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
}


class ConcurrentWriteError(RuntimeError):
    """An overwrite was aborted because it would have discarded a concurrent writer's rows."""


@dataclass(frozen=True)
class Table:
    """A single-writer table with Hive-style partition folders under `path`.

    `append` is a plain Spark append. `append_once` and `replace` stage their data first: after a
    crash, the change is either not applied or completed by `recover`, and streaming batches that
    are already committed are skipped. In the meantime, readers see either the complete old or the
    complete new version of each replaced partition, because it is written with Spark's dynamic
    partition overwrite regardless of size.

    With `legacy_parquet`, decimals and arrays are written in the format older Hive readers expect.
    """

    spark: SparkSession
    name: str
    path: str
    partition_by: Sequence[str] = ()
    legacy_parquet: bool = False

    def __post_init__(self) -> None:
        require_arguments(name=self.name, path=self.path)

    @classmethod
    def existing(cls, spark: SparkSession, name: str) -> Self:
        """Load an existing table by name from its catalog metadata."""
        metadata = _get_table_metadata(spark, name)
        storage_format = f"{metadata.get('provider')} {metadata.get('serde_library')}"
        if "parquet" not in storage_format.lower() or "num_buckets" in metadata:
            raise ValueError(f"{name} is not a plain Parquet table")
        partition_by = tuple(metadata.get("partition_columns", ()))
        is_legacy = metadata.get("table_properties", {}).get(LEGACY_PROPERTY) == "true"
        return cls(spark, name, metadata["location"], partition_by, is_legacy)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self.spark.table(self.name)
        if partitions is None:
            return df
        return df.filter(build_partition_filter(self.partition_by, partitions))

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog, including empty ones."""
        return set(self._partition_folders())

    def row_counts(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, int]:
        """Return the row count of each non-empty partition."""
        return count_by_partition(self.read(partitions), self.partition_by)

    def prepare(self, schema: StructType | str) -> None:
        """Create the table with this schema, or recover it and add any missing columns.

        Adding columns is a metadata-only change; they are read as null from existing files.
        """
        fields = to_struct_type(schema).toNullable().fields
        if not self.exists():
            self._create(fields)
            return
        self._check_layout()
        self.recover()
        existing_columns = {column.lower() for column in self.read().columns}
        if new_fields := [
            field for field in fields if field.name.lower() not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )

    def recover(self) -> None:
        """Finish publishing any staged changes left by an interrupted run."""
        for change in self._staging.unfinished():
            self._publish(change)

    def leftovers(self) -> list[str]:
        """List staging folders orphaned by failed runs. Their data must be deleted manually."""
        return [folder.uri for folder in self._staging.folders()]

    def pin(self, name: str, value: object) -> None:
        """Store a setting the data depends on as a table property, and raise if it has changed."""
        key = f"loadwright.{name}"
        stored_value = (
            _get_table_metadata(self.spark, self.name)
            .get("table_properties", {})
            .get(key)
        )
        if stored_value is None:
            property_sql = f"{sql_text(key)} = {sql_text(str(value))}"
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ({property_sql})"
            )
        elif stored_value != str(value):
            raise ValueError(
                f"{self.name} was written with {name} = {stored_value}, not {value}"
            )

    def is_done_with(self, batch: BatchId | None) -> bool:
        """Recover any pending changes, then return whether the batch is already committed."""
        self.recover()
        return batch is not None and self._staging.has_receipt(batch)

    def register(self, partitions: Collection[Partition]) -> None:
        """Register partitions in the catalog so that queries on the table can see them."""
        if self.partition_by and partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(self._clauses(partitions))}"
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name and creating the table on the first write."""
        self.prepare(rows.schema)
        with self._for_writing(rows, rebalance=True) as output_df:
            output_df.sparkSession.catalog.refreshTable(self._full_name)
            output_df.write.insertInto(self._full_name)
        self.spark.catalog.refreshTable(self.name)

    def append_once(
        self, rows: DataFrame, batch: BatchId | None = None, *, rebalance: bool = True
    ) -> None:
        """Append rows to the prepared table as an all-or-nothing write."""
        self.replace((), rows, batch, rebalance=rebalance)

    def replace(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        batch: BatchId | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the given partitions with `rows`, which may be derived from those partitions.

        A listed partition that receives no rows is truncated and dropped. Rows for unlisted
        partitions are appended. `rebalance` shuffles the rows into evenly sized files; disable it
        when the data is already well distributed across tasks.
        """
        if self.is_done_with(batch):
            return
        existing = self._partition_folders() if partitions else {}
        replaced = {
            partition: existing[partition]
            for partition in existing.keys() & set(partitions)
        }
        folder = self._stage(
            rows, rebalance, [self._folder / name for name in replaced.values()]
        )
        self._publish(
            self._staging.seal(folder, batch, len(self.partition_by), replaced)
        )

    def drop(self, partitions: Collection[Partition]) -> None:
        """Drop partitions, deleting both their data and their catalog entries."""
        self.replace(
            partitions,
            create_local_dataframe(self.spark, [], self.read().schema),
            rebalance=False,
        )

    @cached_property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    @cached_property
    def _staging(self) -> StagingArea:
        return StagingArea(self._folder)

    @cached_property
    def _full_name(self) -> str:
        """The fully qualified name, which resolves regardless of a session's current database."""
        metadata = _get_table_metadata(self.spark, self.name)
        return ".".join(map(sql_name, [*metadata["namespace"], metadata["table_name"]]))

    @property
    def _layout(self) -> dict[str, str]:
        return LEGACY_PARQUET_CONF if self.legacy_parquet else {}

    def _create(self, fields: list[StructField]) -> None:
        partition_keys = ", ".join(map(sql_name, self.partition_by))
        folder = self._folder
        folder.make_folder()
        self.spark.sql(
            f"CREATE TABLE {self.name} ({StructType(fields).toDDL()}) USING parquet "
            f"{f'PARTITIONED BY ({partition_keys})' if partition_keys else ''} LOCATION {sql_text(folder.uri)} "
            f"TBLPROPERTIES ('{LEGACY_PROPERTY}' = {self.legacy_parquet})"
        )
        # An external table's files can remain after its catalog entry is dropped.
        if self.partition_by and folder.names():
            self.spark.catalog.recoverPartitions(self.name)
        self.recover()

    def _check_layout(self) -> None:
        actual = Table.existing(self.spark, self.name)
        if (actual._folder.uri, actual.partition_by) != (
            self._folder.uri,
            tuple(self.partition_by),
        ):
            raise ValueError(
                f"{self.name} lies at {actual.path} and is partitioned by {actual.partition_by}, "
                f"not at {self.path} by {tuple(self.partition_by)}"
            )

    def _partition_folders(self) -> dict[Partition, str]:
        if not self.partition_by:
            return {(): ""}
        partition_rows = collect_bounded(self.spark.sql(f"SHOW PARTITIONS {self.name}"))
        return {
            parse_partition_path(row.partition): row.partition for row in partition_rows
        }

    def _stage(
        self, rows: DataFrame, rebalance: bool, replaced: list[Location]
    ) -> ScratchFolder:
        """Write rows to a staging folder. Abort if a replaced partition changes size meanwhile."""
        initial_sizes = [partition.size() for partition in replaced]
        self.spark.catalog.refreshTable(self.name)
        folder = self._staging.new_folder()
        try:
            with self._for_writing(rows, rebalance) as output_df:
                output_df.write.partitionBy(*self.partition_by).parquet(
                    (folder / ROWS_FOLDER).uri
                )
            if initial_sizes != [partition.size() for partition in replaced]:
                raise ConcurrentWriteError(
                    f"{self.name} was written to while it was being rewritten"
                )
        except Exception:
            folder.discard()
            raise
        return folder

    def _for_writing(
        self, rows: DataFrame, rebalance: bool
    ) -> AbstractContextManager[DataFrame]:
        """Align rows with the table schema. Rebalancing splits large partitions across tasks."""
        rows = rows.to(self.read().schema)
        settings = self._layout
        if rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        if self.partition_by:
            settings = settings | (
                SMALL_FILE_PARALLELISM_CONF if rebalance else CONCURRENT_WRITERS_CONF
            )
        return with_settings(rows, settings)

    def _clauses(self, partitions: Collection[Partition]) -> list[str]:
        return [
            build_partition_clause(self.partition_by, partition)
            for partition in partitions
        ]

    def _publish(self, change: StagedChange) -> None:
        """Publish a fully staged change to the table. Every step is idempotent."""
        staged = {parse_partition_path(folder): folder for folder in change.written}
        if to_overwrite := staged.keys() & change.replaced:
            self._exchange(to_overwrite, change.rows)
        to_append = [
            folder
            for partition, folder in staged.items()
            if partition not in to_overwrite
        ]
        merge_directories(
            (change.rows / folder, self._folder / folder) for folder in to_append
        )
        self.register(staged.keys() - to_overwrite)
        if to_drop := change.replaced - to_overwrite:
            # Truncate first: dropping a partition of an external table does not delete its files.
            for prefix in find_covering_prefixes(to_drop, self.partitions() - to_drop):
                self._empty(prefix)
            clauses = ", ".join(self._clauses(to_drop))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")
        self.spark.catalog.refreshTable(self.name)
        self._staging.finish(change)

    def _exchange(
        self, partitions: Collection[Partition], staging_folder: Location
    ) -> None:
        def read_staged(session: SparkSession) -> DataFrame:
            df = session.read.schema(self.read().schema).parquet(staging_folder.uri)
            return df.filter(build_partition_filter(self.partition_by, partitions))

        self._overwrite(read_staged, "dynamic")

    def _empty(self, prefix: Partition) -> None:
        schema = self.read().drop(*self.partition_by[: len(prefix)]).schema
        clause = build_partition_clause(self.partition_by, prefix)
        self._overwrite(
            lambda session: create_local_dataframe(session, [], schema),
            "static",
            clause,
        )

    def _overwrite(
        self,
        read_rows: Callable[[SparkSession], DataFrame],
        mode: str,
        clause: str = "",
    ) -> None:
        """Run INSERT OVERWRITE in an isolated session, as the wrong mode would truncate a table."""
        settings = ONE_TASK_PER_FILE_CONF | {
            "spark.sql.sources.partitionOverwriteMode": mode
        }
        with private_session(self.spark, self._layout | settings) as session:
            session.catalog.refreshTable(self._full_name)
            session.sql(
                f"INSERT OVERWRITE TABLE {self._full_name} "
                f"WITH ('partitionOverwriteMode' = '{mode}') {clause} SELECT * FROM {{rows}}",
                rows=read_rows(session),
            )
        self.spark.catalog.refreshTable(self.name)


def _get_table_metadata(spark: SparkSession, name: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )
