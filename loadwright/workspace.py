"""Per-run workspaces on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from loadwright.filesystem import Location, ScratchFolder
from loadwright.tables.table import Table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="loadwright-")


class Workspace:
    """Provides unique paths and table names to isolate each run's tables and checkpoints.

    Returned DataFrames read from the folder lazily, so it is kept after the call that wrote it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._run_id = uuid.uuid4().hex[:12]
        self.folder = Location(
            spark, f"{get_shared_folder(spark)}/loadwright/{self._run_id}"
        )

    def path(self, name: str) -> str:
        return f"{self.folder.uri}/{name}"

    def table_name(self, name: str) -> str:
        return f"{name}_{self._run_id}"

    def scratch(self) -> ScratchFolder:
        return ScratchFolder(self.folder)

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        *,
        legacy_parquet: bool = False,
    ) -> Table:
        """Return a table scoped to this run, without creating it."""
        return Table(
            self.spark,
            self.table_name(name),
            self.path(name),
            partition_by,
            legacy_parquet,
        )

    def table_of(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Table:
        """Create a table scoped to this run and populate it from `df`."""
        table = self.table(name, partition_by)
        table.append(df)
        return table


class Steps:
    """Truncates lineage by materializing DataFrames to shared storage, which survives executor loss.

    These tables are copies of the job's data, so they are deleted as soon as possible. `temporary`
    tables are deleted when the `with` block exits. `lasting` tables back the DataFrames returned
    from the block and are deleted when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._parent = Location(spark, f"{get_shared_folder(spark)}/loadwright/steps")
        self._temporary: list[ScratchFolder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._temporary:
            folder.discard()

    def temporary(self, df: DataFrame) -> DataFrame:
        self._temporary.append(ScratchFolder(self._parent))
        return self._through(self._temporary[-1], df)

    def lasting(self, df: DataFrame) -> DataFrame:
        folder = ScratchFolder(self._parent)
        folder.discard_at_exit()
        return self._through(folder, df)

    def write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _through(self, folder: Location, df: DataFrame) -> DataFrame:
        path = (folder / "rows").uri
        self.write(df, path)
        return self.spark.read.schema(df.schema).parquet(path)
