"""Tests for stored tables: atomicity, idempotency and catalog visibility."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stayline import Warehouse
from stayline.operators.pruning import BloomFilter
from stayline.sources import tables
from stayline.sources.frames import create_small_dataframe
from stayline.sources.scratch import get_checkpoint_dir
from stayline.sources.tables import BatchId, Partitioning
from stayline.sources.versions import VersionLog
from tests.rows import sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(
        spark, values, "key string, value bigint"
    )


def data_folders(table):
    return sorted(Path(table.path).glob("[!._]*-*"))


def test_failed_write_preserves_existing_rows(warehouse, rows):
    table = warehouse.table("t")
    table.replace(rows(("a", 1)))
    failing_df = warehouse.spark.range(9).selectExpr(
        "'b' AS key", "1 div (id - 7) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert sorted_tuples(table.read()) == [("a", 1)]


def test_reader_keeps_snapshot_when_table_is_replaced(warehouse, rows):
    table = warehouse.table("t")
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert (sorted_tuples(snapshot_df), sorted_tuples(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_compaction_preserves_rows_and_batch_ids_and_allows_cleanup(warehouse, rows):
    table = warehouse.table("t")
    for batch_number in range(3):
        table.append(rows(("a", batch_number)), BatchId("x", batch_number))
    assert table.retain() == [] and len(data_folders(table)) == 3
    table.compact()
    assert table.retain(states=2) == [] and len(data_folders(table)) == 4
    assert table.retain() == [] and len(data_folders(table)) == 1
    assert table.read().count() == 3 and table.has_taken(BatchId("x", 2))


def test_retention_lists_but_does_not_delete_files_from_previous_runs(warehouse, rows):
    warehouse.table("t").replace(rows(("a", 1)))
    table = warehouse.table("t")
    [previous_folder] = data_folders(table)
    Path(table.path, "notes.txt").touch()
    table.replace(rows(("a", 2)))
    assert table.retain() == [
        f"{table.path}/_versions/000000000001.json",
        str(previous_folder),
    ]
    assert previous_folder.exists() and Path(table.path, "notes.txt").exists()


def test_compaction_limits_file_size_and_rewrites_only_changed_partitions(
    warehouse, rows
):
    warehouse.table("t").replace(
        rows(*((str(n), n % 10) for n in range(50)), ("b", 12), ("b", 12))
    )
    table = warehouse.table("t", Partitioning("tens", "value div 10"))
    original_rows = sorted_tuples(table.read())
    table.compact(max_rows_per_file=20)
    rows_per_file = table.read(["0"]).groupBy(F.input_file_name()).count().collect()
    assert (
        3 <= len(rows_per_file) <= 6 and max(count for _, count in rows_per_file) <= 20
    )
    assert sorted_tuples(table.read()) == original_rows

    compacted_folders = data_folders(table)
    unchanged_files = table.read(["0"]).inputFiles()
    table.compact(max_rows_per_file=20)
    assert data_folders(table) == compacted_folders
    table.append(rows(("c", 13)))
    table.compact(max_rows_per_file=20)
    assert (
        table.read(["0"]).inputFiles() == unchanged_files
        and len(table.read(["1"]).inputFiles()) == 1
    )
    table.retain()
    assert (
        len(list(Path(table.path).glob("*/tens=1"))) == 1 and table.read().count() == 53
    )


def test_appends_trigger_tiered_compaction(warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 2)
    table = warehouse.table("t", Partitioning("tens", "value div 10"))
    folder_counts = []
    for value in range(5):
        table.append(rows(("a", value)))
        folder_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert folder_counts == [1, 1, 2, 1, 2]
    assert sorted_tuples(table.read()) == [("a", value) for value in range(5)]


def test_create_keeps_existing_rows_and_reading_a_missing_table_fails(warehouse, rows):
    table = warehouse.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(rows().schema)
    assert table.read().dtypes == rows().dtypes and sorted_tuples(table.read()) == []
    table.append(rows(("a", 1)))
    table.create(rows().schema)
    assert sorted_tuples(table.read()) == [("a", 1)]


def test_append_is_idempotent_per_writer_and_batch(warehouse, rows):
    table = warehouse.table("t")
    for value, batch in enumerate([("x", 0), ("x", 0), ("x", 1), ("x", 0), ("y", 0)]):
        table.append(rows(("a", value)), BatchId(*batch))
    assert sorted_tuples(table.read()) == [("a", 0), ("a", 2), ("a", 4)]


def test_append_rejects_schema_mismatch(warehouse, rows):
    table = warehouse.table("t")
    table.replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="holds struct"):
        table.append(rows(("b", 2)).select("value", "key"))


def test_table_and_view_match_across_upserts_and_patch_compaction(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PATCHES", 3)
    table = Warehouse(spark, str(tmp_path), "upserted").table("t")
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    steps = [
        ([("a", 5)], [], [("a", 5), ("b", 3), ("c", 4)]),
        ([("d", 6), ("d", 7)], [("b", 0)], [("a", 5), ("c", 4), ("d", 6), ("d", 7)]),
        ([("b", 8), ("d", 9)], [("a", 0), ("d", 0)], [("b", 8), ("c", 4), ("d", 9)]),
        ([], [("c", 0), ("unknown", 0)], [("b", 8), ("d", 9)]),
    ]
    for upserts, deletes, expected in steps:
        table.upsert(rows(*upserts), ["key"], removing=rows(*deletes))
        assert (
            sorted_tuples(table.read())
            == sorted_tuples(spark.table("upserted.t"))
            == expected
        )


def test_small_patches_are_merged_without_rewriting_a_large_table(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PATCHES", 2)
    table = warehouse.table("t")
    table.replace(rows(*((str(n), n) for n in range(5000))))
    base_files = set(table.read().inputFiles())
    for step in range(1, 5):
        table.upsert(rows(("0", -step)), ["key"], removing=rows((str(step), 0)))
    assert base_files < set(table.read().inputFiles())
    assert sorted_tuples(table.read().filter("value < 6")) == [("0", -4), ("5", 5)]
    assert sorted_tuples(
        table.read(narrow=BloomFilter(rows(("0", 0), ("1", 0)), "key"))
    ) == [("0", -4)]


def test_partition_overwrite_leaves_other_partitions_unchanged(warehouse, rows):
    table = warehouse.table("t", Partitioning("tens", "value div 10"))
    table.replace(rows(("a", 1), ("b", 12), ("c", 25)))
    unchanged_files = table.read(["2"]).inputFiles()
    table.append(rows(("a", 2), ("d", 31)), replacing=["0", "1"])
    assert sorted_tuples(table.read()) == [("a", 2), ("c", 25), ("d", 31)]
    assert table.read(["2"]).inputFiles() == unchanged_files
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "tens=0",
        "tens=2",
        "tens=3",
    }


def test_partitioning_persists_when_table_is_reopened(warehouse, rows):
    warehouse.table("t", Partitioning("tens", "value div 10")).replace(
        rows(("a", 1), ("b", 12))
    )
    warehouse.table("t").compact()
    assert sorted_tuples(warehouse.table("t").read(["1"])) == [("b", 12)]
    with pytest.raises(ValueError, match="partitioned differently"):
        warehouse.table("t", Partitioning("parity", "value % 2")).append(rows(("c", 3)))


def test_second_writer_fails_on_commit_conflict(spark, tmp_path):
    versions = VersionLog(spark, str(tmp_path))
    versions.publish(None, writer="fast")
    with pytest.raises(FileExistsError):
        versions.publish(None, writer="slow")
    assert versions.current() == {"writer": "fast", "number": 1}


def make_stub_session(master, **conf):
    """Return a stub SparkSession whose context has no checkpoint directory set."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    session = make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        [get_checkpoint_dir(session)]
        == session.sparkContext.chosen
        == ["hdfs:///shared"]
    )
    assert Path(get_checkpoint_dir(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn"))
