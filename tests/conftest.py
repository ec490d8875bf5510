import os
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loadwright.workspace import SHARED_FOLDER_SETTING, Workspace
from tests import odd_tables
from tests.support import FileStreamSource, force_skew_handling

SMALL_QUERY_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation on, every new session (and so every stream) recompiles its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=SMALL_QUERY_CONF)
        # Use a time zone with DST to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(tmp_path)


@pytest.fixture(scope="session")
def exports():
    """Return the folder containing the exported tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def exported_folder(exports):
    return str(exports / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory, spark):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory, spark):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small_keys_are_split():
    with force_skew_handling():
        yield


@pytest.fixture(scope="module", params=["exported", "odd", "empty"])
def folder(request):
    """Parametrize tests over the realistic, edge-case and empty datasets."""
    with force_skew_handling() if request.param == "odd" else nullcontext():
        yield request.getfixturevalue(f"{request.param}_folder")
