"""Keyed tables and the jobs that maintain them read and rewrite only the affected partitions."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from audiencemill.jobs.extract.erasure import ErasableStore, erase_keys
from audiencemill.jobs.extract.upsert import CurrentExtract
from audiencemill.sources import keyed_table
from audiencemill.sources.files import ProgressCheckpoint
from audiencemill.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from audiencemill.sources.tables import read_datasets, read_table
from audiencemill.streaming.client_changes import AudienceMovementTracker
from tests.support import (
    as_multiset,
    append_file,
    list_part_files,
    make_df,
    stopping_at,
    write_tables,
)

NOON = datetime(2024, 1, 1, 12)


def partitions_of(files):
    """Return the distinct (table, partition) pairs that contain the given files."""
    return {(path.parts[-5], path.parts[-3]) for path in files}


@pytest.fixture
def data_dir(tmp_path):
    clients = [
        (n, None, None, f"{n}@x.example", "Netherlands", None, None) for n in range(200)
    ]
    tables = {
        "client_records": clients,
        "financial_records": [(n, "w", "t", None, None, None) for n in range(200)],
        "client_updates": [
            (1, 7, "update", "new@x.example", "France", None, NOON, NOON)
        ],
    }
    return write_tables(tmp_path / "data", tables)


@pytest.fixture
def partitions_read(monkeypatch):
    """Record the (table name, partition) pairs scanned during the test."""
    scanned, original_scan = set(), KeyedTable._scan

    def recording_scan(table, manifest, locations):
        locations = list(locations)
        scanned.update(
            (table.path.rpartition("/")[2], partition_id)
            for partition_id, _ in locations
        )
        return original_scan(table, manifest, locations)

    monkeypatch.setattr(KeyedTable, "_scan", recording_scan)
    return scanned


def test_merges_are_preserved_across_compactions(spark, tmp_path, either_size):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_deltas=2)
    expected = {None: [0], 1: [0, 0], 2: [0], 3: [0]}
    table.replace(
        make_df(spark, "k INT, v INT", [(k, v) for k in expected for v in expected[k]])
    )
    for batch_id in range(1, 8):
        upserted_key = batch_id % 4
        deleted_key = (batch_id + 2) % 4
        rows = [(upserted_key, batch_id, False)] * 2 + [(deleted_key, None, True)]
        table.merge(
            make_df(spark, f"k INT, v INT, {TOMBSTONE_COLUMN} BOOLEAN", rows),
            batch=batch_id,
        )
        expected.update({upserted_key: [batch_id] * 2, deleted_key: []})
        assert as_multiset(table.read()) == as_multiset(
            [(k, v) for k in expected for v in expected[k]]
        )
    assert table.has_batch(7) and not table.has_batch(8)
    assert all(
        len(list(partition.glob("slot=*"))) <= 4
        for partition in tmp_path.glob("rows/key_hash=*")
    )


def test_small_merges_do_not_rewrite_large_base_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_deltas=2)
    table.replace(spark.range(100_000).selectExpr("id", "md5(string(id)) AS v"))
    base_files = list_part_files(tmp_path)
    for is_deleted in (True, False, True, True):
        table.merge(
            make_df(
                spark,
                f"id BIGINT, v STRING, {TOMBSTONE_COLUMN} BOOLEAN",
                [(5, "new", is_deleted)],
            )
        )
        assert as_multiset(table.read().filter("id = 5")) == as_multiset(
            [] if is_deleted else [(5, "new")]
        )
    assert (
        base_files <= list_part_files(tmp_path)
        and len(partitions_of(list_part_files(tmp_path) - base_files)) == 1
    )
    assert table.read().count() == 99_999


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(3))
    with stopping_at(ProgressCheckpoint, "save"):
        table.merge(spark.range(2, 9))
    assert as_multiset(table.read()) == as_multiset(spark.range(3))
    table.merge(spark.range(20, 30))
    assert as_multiset(table.read()) == as_multiset(
        spark.range(3).union(spark.range(20, 30))
    )


def test_erasure_rewrites_only_affected_partitions(spark, data_dir, tmp_path):
    output = tmp_path / "out"
    store = ErasableStore(spark, str(output))
    store.store(*read_datasets(spark, data_dir))
    files_before = list_part_files(output)

    append_file(data_dir, "opt_outs", [("nobody@x.example", "erase", None)])
    assert set(store.erase(read_table(spark, data_dir, "opt_outs")).values()) == {0}
    assert list_part_files(output) == files_before

    append_file(data_dir, "opt_outs", [("7@x.example", "erase", None)])
    assert set(store.erase(read_table(spark, data_dir, "opt_outs")).values()) == {1}
    assert len(partitions_of(list_part_files(output) ^ files_before)) == 3


def test_upsert_reads_and_writes_only_affected_partitions(
    spark, data_dir, tmp_path, partitions_read
):
    extract = CurrentExtract(spark, str(tmp_path / "out"))
    extract.start(*read_datasets(spark, data_dir))
    files_before = list_part_files(tmp_path / "out")
    for _ in range(2):
        extract.merge(read_table(spark, data_dir, "client_updates"))
    assert len(partitions_read) == 3
    assert len(partitions_of(list_part_files(tmp_path / "out") ^ files_before)) == 2
    assert extract.read().count() == 199


def test_micro_batch_reads_only_affected_partitions(
    spark, data_dir, tmp_path, partitions_read
):
    clients_df = read_table(spark, data_dir, "client_records")
    tracker = AudienceMovementTracker(
        clients_df, ["Netherlands"], str(tmp_path / "out")
    )
    tracker.take_batch(read_table(spark, data_dir, "client_updates"), 0)
    assert len(partitions_read) == 1
    assert as_multiset(tracker.read()) == as_multiset([(1, 7, NOON, "leave")])


def test_key_pushdown_skips_most_rows_with_thousands_of_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_PAGE_ROWS", 100)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(2_000_000))
    keys_df = spark.range(0, 2_000_000, 667)
    matched_df = table.rows_for(keys_df)
    assert as_multiset(matched_df) == as_multiset(keys_df) and keys_df.count() > 2500

    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 0.2 * 2_000_000
    monkeypatch.setattr(keyed_table, "MOST_PUSHED_KEYS", 100)
    assert as_multiset(table.rows_for(keys_df).join(keys_df, "id")) == as_multiset(
        keys_df
    )


def test_partition_count_scales_with_table_so_erasure_skips_most_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], partition_bytes=2000)
    table.replace(spark.range(400_000))
    files_before = list_part_files(tmp_path) & {
        Path(urlparse(uri).path) for uri in table.read().inputFiles()
    }
    assert len(files_before) > 2000

    assert erase_keys(table, spark.range(0, 400_000, 400)) == 1000
    assert len(files_before & list_part_files(tmp_path)) > 0.55 * len(files_before)
    on_disk_df = spark.read.parquet(str(tmp_path / "rows"))
    assert tuple(on_disk_df.selectExpr("count(id)", "min(id % 400)").first()) == (
        399_000,
        1,
    )


def test_merges_continue_after_interrupted_partition_split(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], partition_bytes=10_000)
    table.replace(spark.range(100))
    with stopping_at(ProgressCheckpoint, "save", 2):
        table.merge(spark.range(50, 20_000))
    table.blank_old_copies()
    assert as_multiset(table.merge(spark.range(19_990, 20_010))) == as_multiset(
        zip(range(19_990, 20_010))
    )
    assert len(table.partitions_of(spark.range(1000))) > 8
    assert as_multiset(table.read()) == as_multiset(zip(range(20_010)))
    assert as_multiset(table.rows_for(spark.range(3))) == as_multiset(zip(range(3)))
