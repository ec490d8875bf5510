import shutil
from dataclasses import replace
from decimal import Decimal
from threading import Barrier
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from loadwright.drills import expect_planned_stop, inject_failure_at_row
from loadwright.filesystem import Location, ScratchFolder, merge_directories
from loadwright.session import create_local_dataframe
from loadwright.tables.partitions import find_covering_prefixes
from loadwright.tables.staging import BatchId, StagingArea
from loadwright.tables.table import ConcurrentWriteError, Table
from loadwright.workspace import Steps, get_shared_folder
from tests.support import (
    SimulatedCrash,
    bag,
    crash_on_call,
    list_data_files,
    uri_to_local_path,
)

SCHEMA = "value int, month string, day string"
INITIAL_ROWS = [(1, "m1", "d1"), (2, "m1", "d2"), (3, "m2", "d1"), (4, "m2", "d2")]


@pytest.fixture
def table(spark, workspace):
    return workspace.table_of(
        "numbers", create_local_dataframe(spark, INITIAL_ROWS, SCHEMA), ["month", "day"]
    )


def test_append_matches_columns_by_name_and_keeps_existing_files(spark, table):
    files_before = list_data_files(table)
    table.append(
        create_local_dataframe(
            spark, [("d1", 5, "m1")], "day string, value int, month string"
        )
    )
    assert sorted(bag(table.read())) == [*INITIAL_ROWS, (5, "m1", "d1")]
    assert files_before < list_data_files(table)


def test_append_once_is_idempotent_and_keeps_one_commit_marker_per_stream(spark, table):
    for stream, batch_number in [
        ("a", 9),
        ("a", 9),
        ("a", 10),
        ("b", 9),
        ("a", 9),
        ("a", 10),
    ]:
        table.append_once(
            create_local_dataframe(spark, [(9, "m1", "d1")], SCHEMA),
            BatchId(stream, batch_number),
        )
    assert bag(table.read(), "value")[9] == 3
    staging_dir = uri_to_local_path(f"{table.path}.changes")
    remaining_paths = {
        str(path.relative_to(staging_dir)) for path in staging_dir.glob("*/*/*")
    }
    assert remaining_paths == {"receipts/a/10", "receipts/b/9"}


def test_replace_overwrites_only_the_target_partitions(table):
    files_before = list_data_files(table)
    target_partitions = [("m1", "d1"), ("m2", "d2")]
    table.replace(
        target_partitions,
        table.read(target_partitions)
        .filter("value = 1")
        .withColumn("value", F.lit(10)),
    )
    assert bag(table.read(), "value") == {10: 1, 2: 1, 3: 1}
    assert table.partitions() == {("m1", "d1"), ("m1", "d2"), ("m2", "d1")}
    assert (
        len(list_data_files(table)) == 3
        and len(files_before & list_data_files(table)) == 2
    )


def test_partition_values_support_nulls_and_special_characters(spark, workspace):
    partition_values = [
        None,
        "a/b=c",
        "50%41",
        "it's",
        "back\\slash",
        "${x}",
        "{rows}",
        "[*]",
        " ",
        "музыка",
    ]
    df = create_local_dataframe(
        spark, [(1, value) for value in partition_values], "value int, key string"
    )
    table = workspace.table("odd_names", ["key"])
    table.prepare(df.schema)
    table.append_once(df)
    table.append_once(df)
    assert table.row_counts(table.partitions()) == {
        (value,): 2 for value in partition_values
    }
    table.replace(table.partitions(), df)
    assert bag(table.read()) == bag(df)
    table.drop(table.partitions())
    assert table.partitions() == set() and list_data_files(table) == set()


def test_failed_write_leaves_the_table_unchanged(table):
    files_before = list_data_files(table)
    with expect_planned_stop():
        table.replace(
            table.partitions(), inject_failure_at_row(table.read(), F.col("value") == 4)
        )
    table.recover()
    assert list_data_files(table) == files_before


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        *((Location, "move_to", call) for call in (1, 2, 3, 4)),
        *((Table, "_overwrite", call) for call in (1, 2)),
        (Table, "register", 1),
    ],
)
def test_retry_completes_an_interrupted_write(spark, table, owner, step, call):
    """The write updates one partition, empties a second, appends to a third and adds a fourth."""
    target_partitions = [("m1", "d1"), ("m1", "d2")]

    def write_batch():
        doubled_df = table.read(target_partitions[:1]).withColumn(
            "value", F.col("value") * 2
        )
        new_df = create_local_dataframe(
            spark, [(7, "m2", "d1"), (8, "m3", "d1")], SCHEMA
        )
        table.replace(target_partitions, doubled_df.union(new_df), BatchId("stream", 0))

    with crash_on_call(owner, step, call):
        write_batch()
    write_batch()
    assert bag(table.read(), "value") == {2: 1, 3: 1, 4: 1, 7: 1, 8: 1}
    assert len(list_data_files(table)) == 5


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_large_partition_stays_consistent_after_a_crash_at_each_step(
    spark, workspace, partition_by
):
    def make_version_df(version):
        padding = F.array(*(F.xxhash64("id", F.lit(n)) for n in range(20))).alias(
            "noise"
        )
        columns = padding, F.lit(version).alias("version"), F.lit("d1").alias("day")
        return spark.range(0, 60_000, numPartitions=3).select(*columns)

    def count_rows_by_version():
        spark.catalog.refreshTable(table.name)
        return dict(table.read().groupBy("version").count().collect())

    table = workspace.table_of("large", make_version_df(0), partition_by)
    assert Location(spark, table.path).size() > 8 * 1024 * 1024
    crash_points = [(Table, "_overwrite"), (Table, "register"), (StagingArea, "finish")]
    for version, crash_point in enumerate(crash_points, 1):
        with crash_on_call(*crash_point):
            table.replace(table.partitions(), make_version_df(version), rebalance=False)
        assert count_rows_by_version() in ({version - 1: 60_000}, {version: 60_000})
        table.recover()
    assert count_rows_by_version() == {3: 60_000} and len(list_data_files(table)) == 3


def test_recovery_deletes_staged_data_from_current_run_and_reports_other_runs(
    table, monkeypatch
):
    with crash_on_call(Table, "_overwrite"):
        table.replace(table.partitions(), table.read())
    table.recover()
    assert table.leftovers() == []

    with crash_on_call(Table, "_overwrite"):
        table.replace(table.partitions(), table.read())
    monkeypatch.setattr(ScratchFolder, "_made_by_this_run", {})
    table.recover()
    assert len(table.leftovers()) == 1


def test_write_never_modifies_the_callers_session_config(spark, table, monkeypatch):
    original_conf = spark.conf.getAll
    observed_confs = []

    def spy_on(cls, method_name):
        original_method = getattr(cls, method_name)

        def wrapper(*args, **kwargs):
            observed_confs.append(spark.conf.getAll)
            return original_method(*args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(SparkSession, "sql")
    spy_on(DataFrameWriter, "parquet")
    replace(table, legacy_parquet=True).replace(
        table.partitions(), table.read().filter("value = 1")
    )
    assert len(observed_confs) >= 3 and all(
        conf == original_conf for conf in observed_confs
    )
    assert bag(table.read(), "value") == {1: 1}


def test_write_uses_the_callers_current_database(spark, workspace, table):
    session = spark.newSession()
    database = workspace.table_name("database")
    session.sql(f"CREATE DATABASE {database}")
    session.catalog.setCurrentDatabase(database)
    same_name_table = replace(table, spark=session, path=workspace.path("namesake"))
    same_name_table.append(create_local_dataframe(session, [(8, "m1", "d1")], SCHEMA))
    same_name_table.replace(
        [("m1", "d1")], create_local_dataframe(session, [(9, "m1", "d1")], SCHEMA)
    )
    assert (
        bag(same_name_table.read(), "value") == {9: 1}
        and sorted(bag(table.read())) == INITIAL_ROWS
    )


def test_merge_directories_moves_files_in_parallel(spark, tmp_path, monkeypatch):
    source, target = (
        Location(spark, str(tmp_path / name)) for name in ("source", "target")
    )
    target.make_folder()
    for name in "abcd":
        (source / name).write_text(name)
    barrier = Barrier(4, timeout=30)
    original_move_to = Location.move_to
    monkeypatch.setattr(
        Location, "move_to", lambda *args: (barrier.wait(), original_move_to(*args))
    )
    merge_directories([(source, target)])
    assert (source.names(), target.names()) == ([], list("abcd"))


def test_failed_job_deletes_temporary_results_and_keeps_persistent_results(spark):
    with pytest.raises(SimulatedCrash), Steps(spark) as steps:
        temporary_df = steps.temporary(spark.range(3))
        persistent_df = steps.lasting(temporary_df)
        raise SimulatedCrash
    assert not any(
        uri_to_local_path(file).exists() for file in temporary_df.inputFiles()
    )
    assert persistent_df.count() == 3


def test_recovery_restores_rows_after_a_crash_between_partition_delete_and_rewrite(
    table, monkeypatch
):
    def delete_partition_and_crash(*args):
        shutil.rmtree(uri_to_local_path(table.path) / "month=m1")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_overwrite", delete_partition_and_crash)
        table.replace(table.partitions(), table.read())
    table.recover()
    assert sorted(bag(table.read()).elements()) == INITIAL_ROWS


def test_replace_aborts_on_a_concurrent_write_to_the_same_partition(
    spark, table, monkeypatch
):
    original_new_folder = StagingArea.new_folder

    def simulate_concurrent_write(staging):
        create_local_dataframe(spark, [(5, "m1", "d1")], SCHEMA).write.insertInto(
            table.name
        )
        return original_new_folder(staging)

    monkeypatch.setattr(StagingArea, "new_folder", simulate_concurrent_write)
    table.drop([("m2", "d2")])
    with pytest.raises(ConcurrentWriteError):
        table.drop([("m1", "d1")])
    assert bag(table.read(), "value") == {1: 1, 2: 1, 3: 1, 5: 2}


def test_existing_table_must_match_expected_path_and_partition_columns(
    spark, table, workspace
):
    assert Table.existing(spark, table.name).partition_by == ("month", "day")
    for overrides in ({"path": workspace.path("other")}, {"partition_by": ["day"]}):
        with pytest.raises(ValueError, match="lies at"):
            replace(table, **overrides).prepare(SCHEMA)


@pytest.mark.parametrize("storage", ["orc", "parquet CLUSTERED BY (id) INTO 2 BUCKETS"])
def test_prepare_rejects_non_parquet_and_bucketed_tables(spark, workspace, storage):
    table = workspace.table("foreign")
    spark.sql(
        f"CREATE TABLE {table.name} (id int) USING {storage} LOCATION '{table.path}'"
    )
    with pytest.raises(ValueError, match="not a plain Parquet table"):
        table.prepare("id int")


def test_table_path_supports_spaces_and_percent_signs(spark, workspace):
    table = replace(
        workspace.table("spaced", ["month", "day"]), path=workspace.path("a b%20c")
    )
    df = create_local_dataframe(spark, INITIAL_ROWS, SCHEMA)
    table.append(df)
    table.append(df)
    reopened_table = Table.existing(spark, table.name)
    reopened_table.replace([("m1", "d1")], df)
    assert bag(table.read(), "value") == {1: 1, 2: 3, 3: 3, 4: 3}


def test_glob_characters_and_hidden_file_prefixes_do_not_cause_data_loss(
    spark, workspace
):
    table = replace(
        workspace.table("bracketed", ["_key"]), path=workspace.path("copy[1]")
    )
    df = create_local_dataframe(spark, [(1, "a")], "value int, _key string")
    table.prepare(df.schema)
    table.append_once(df)
    table.append_once(df)
    assert bag(table.read()) == {(1, "a"): 2}


def test_prepare_recovers_existing_files_after_the_catalog_entry_is_dropped(
    spark, table
):
    spark.sql(f"DROP TABLE {table.name}")
    table.prepare(SCHEMA)
    assert sorted(bag(table.read())) == INITIAL_ROWS


def test_legacy_parquet_format_applies_per_table(spark, workspace):
    df = create_local_dataframe(
        spark, [(Decimal("1.50"), ["a"])], "price decimal(12,2), tags array<string>"
    )

    def write_and_get_layout(name, legacy):
        table = workspace.table(name, legacy_parquet=legacy)
        table.append(df)
        Table.existing(spark, table.name).replace([()], table.read())
        [file] = list_data_files(table)
        price, tags = pq.read_metadata(uri_to_local_path(table.path) / file).schema
        return price.physical_type, tags.path

    assert write_and_get_layout("old", legacy=True) == (
        "FIXED_LEN_BYTE_ARRAY",
        "tags.bag.array",
    )
    assert write_and_get_layout("new", legacy=False) == ("INT64", "tags.list.element")


def test_covering_prefixes_collapse_fully_selected_directories():
    target_partitions = {("m1", "d1"), ("m1", "d2"), ("m2", "d1")}
    other_partitions = {("m2", "d2")}
    assert find_covering_prefixes(target_partitions, other_partitions) == {
        ("m1",),
        ("m2", "d1"),
    }


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_a_local_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///c"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///c"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
