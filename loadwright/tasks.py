"""Cluster support for jobs with Python tasks: library distribution and intermediate tables."""

import io
import zipfile
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import loadwright
from loadwright import workspace
from loadwright.session import scoped_settings

# A step's shuffle files are no longer needed once its output is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A single row can be several megabytes, so the writer must check its buffer sizes often.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_package_upload_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python tasks, even if it is not installed on executors."""
    with _package_upload_lock:
        archives = _get_archives(spark.sparkContext)
        package = Path(loadwright.__file__).parent
        # If the library was imported from an archive, `--py-files` has already distributed it.
        if not archives and package.is_dir():
            folder = workspace.Workspace(spark).scratch()
            folder.discard_at_exit()
            archive = folder / f"{package.name}.zip"
            archive.write_bytes(_zip_package(package))
            spark.sparkContext.addPyFile(archive.uri)
            archives.append(archive.uri)


@cache
def _get_archives(context: SparkContext) -> list[str]:
    return []


def _zip_package(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


class Steps(workspace.Steps):
    """Steps that ship this library to executors and are tuned for large rows and shuffles."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        ship_library(spark)

    def write(self, df: DataFrame, path: str) -> None:
        with scoped_settings(self.spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
