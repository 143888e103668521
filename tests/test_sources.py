"""Test table reads and stored table behavior under write failures and batch replays."""

import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from driftwork.sources import stored
from driftwork.sources.folders import scratch_folder, scratch_scope
from driftwork.sources.stored import (
    Layout,
    RunTable,
    StoredTable,
    publish,
    published_path,
)
from driftwork.sources.tables import conform_to_schema, read_table
from tests.support import collect_sorted_rows, count_scanned_rows


def create_df(spark, values, columns):
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})")


def test_naive_timestamps_and_strings_are_interpreted_as_utc(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-05 10:07:01' AS a, '1969-12-31 23:59:59' AS b"
    )
    expected = datetime(2024, 3, 5, 10, 7, 1), datetime(1969, 12, 31, 23, 59, 59)
    assert collect_sorted_rows(conform_to_schema(df, "a timestamp, b timestamp")) == [
        expected
    ]


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS ts")
    assert collect_sorted_rows(conform_to_schema(df, "ts timestamp")) == [
        (datetime(2024, 3, 10, 2, 30, 0, 1),)
    ]


def test_catalog_read_matches_parquet_read(spark, sample):
    parquet_df = spark.read.parquet(f"{sample}/calibration_rows.parquet")
    parquet_df.createGlobalTempView("calibration_rows")
    catalog_df = read_table(spark, "catalog:global_temp", "calibration_rows")
    assert collect_sorted_rows(catalog_df) == collect_sorted_rows(
        read_table(spark, sample, "calibration_rows")
    )


def test_failed_refresh_leaves_run_unchanged(spark, tmp_path):
    table = RunTable(
        spark, f"{tmp_path}/runs", "run_id bigint, id bigint", f"{tmp_path}/current"
    )
    assert table.read().count() == 0
    table.replace_runs(create_df(spark, "(1L, 10L), (2L, 20L)", "run_id, id"))
    failing_col = when(col("id") < 999, col("id")).otherwise(raise_error("lost"))
    with pytest.raises(SparkRuntimeException):
        table.replace_runs(
            spark.range(1000).select(lit(1).alias("run_id"), failing_col.alias("id"))
        )
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20)]
    assert collect_sorted_rows(spark.read.parquet(table.published)) == [
        (1, 10),
        (2, 20),
    ]


def test_publish_overwrites_entire_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        published_path(spark, f"{tmp_path}/numbers")
    publish(spark.range(5), str(tmp_path), "numbers")
    publish(spark.range(0), str(tmp_path), "numbers")
    assert spark.read.parquet(published_path(spark, f"{tmp_path}/numbers")).count() == 0


def test_upserts_deletes_and_idempotent_replays(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "k int, v int", keys=["k"])
    table.write(create_df(spark, "(1, 10), (2, 20), (NULL, 30)", "k, v"), 0)
    changes_df = create_df(
        spark, "(1, 11, false), (2, 0, true), (NULL, 31, false)", "k, v, _removed"
    )
    table.write(changes_df, 1)
    replayed_df = table.write(create_df(spark, "(1, 99)", "k, v"), 1)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(replayed_df)
        == [(1, 11), (None, 31)]
    )
    assert collect_sorted_rows(table.read(before=1)) == [(1, 10), (2, 20), (None, 30)]
    assert collect_sorted_rows(
        table.lookup(create_df(spark, "(2), (7)", "k"), ["k"], before=1)
    ) == [(2, 20)]
    with pytest.raises(ValueError, match="older than the table"):
        table.write(changes_df, 0)


@pytest.mark.parametrize("keys", [["k"], []])
def test_compaction_preserves_all_versions(spark, tmp_path, monkeypatch, keys):
    monkeypatch.setattr(stored, "MERGE_EVERY", 2)
    table = StoredTable(spark, str(tmp_path), "k int, v int", keys)
    expected, rows = {}, []
    for batch_id in (0, 1, 2, 4, 5, 6, 8, 9):
        key, is_deleted = batch_id % 3, batch_id == 8
        table.write(
            create_df(spark, f"({key}, {batch_id}, {is_deleted})", "k, v, _removed"),
            batch_id,
        )
        rows = [row for row in rows if not keys or row[0] != key]
        expected[batch_id] = rows = rows + (
            [] if keys and is_deleted else [(key, batch_id)]
        )
    for batch_id, rows in expected.items():
        assert collect_sorted_rows(table.read(before=batch_id + 1)) == sorted(rows)
    assert len(list(table.versions.newest_first(live=True))) <= 3

    for path in table.versions.retirable():
        shutil.rmtree(path)
    assert sorted(int(path.name[:10]) for path in tmp_path.iterdir())[:3] == [4, 6, 8]
    assert [collect_sorted_rows(table.read(before)) for before in (9, 10)] == [
        sorted(expected[batch_id]) for batch_id in (8, 9)
    ]


@pytest.mark.parametrize("batches", [3, 4])
def test_selective_lookup_scans_small_fraction_of_table(
    spark, tmp_path, monkeypatch, batches
):
    monkeypatch.setattr(stored, "MERGE_EVERY", 4)
    table = StoredTable(
        spark, str(tmp_path), "k bigint, v int", ["k", "v"], Layout(["k"], ["k"])
    )
    for batch_id in range(batches):
        table.write(
            spark.range(200_000).selectExpr("id * 7919 % 200000 k", f"{batch_id} v"),
            batch_id,
        )
    matched_df = table.lookup(
        create_df(spark, "(5), (199990)", "k"), ["k"], before=batches
    )
    assert collect_sorted_rows(matched_df) == [
        (k, v) for k in (199_990, 5) for v in range(batches)
    ]
    assert count_scanned_rows(matched_df.select("*")) < 0.03 * 200_000 * batches


def test_scratch_scope_deletes_only_its_own_directories(spark):
    unscoped_dir = Path(scratch_folder(spark))
    with scratch_scope():
        scoped_dir = Path(scratch_folder(spark))
        assert scoped_dir.exists()
    assert unscoped_dir.exists()
    assert not scoped_dir.exists()


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
