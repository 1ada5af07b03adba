"""Test table storage, scratch space and the landing folder."""

import os
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    assert_true,
    col,
    lit,
    timestamp_seconds,
    when,
    xxhash64,
)

from pingtrail import schemas
from pingtrail.plans.trial import land_all_files
from pingtrail.schemas import LONG, STRING, TIMESTAMP, columns
from pingtrail.settings import override_conf
from pingtrail.sources.datasets import Dataset
from pingtrail.sources.folders import Folder
from pingtrail.sources.landing import restore_files
from pingtrail.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    release_materialized,
    scratch_scope,
)
from pingtrail.sources.tables import (
    AppendTable,
    ConcurrentWriteError,
    DatePartitionedTable,
    SnapshotTable,
)
from pingtrail.streaming.line_archive import (
    get_archived_lines_table,
    line_archive_stage,
)
from tests.builders import DAY, START_TIME, at, make_df, land_file
from tests.comparison import assert_same_rows, rows

SCHEMA = columns(id=LONG, ts=TIMESTAMP)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder.at(spark, str(tmp_path / "a table"))


def days(spark, *row_ids):
    return make_df(
        spark, [(row_id, at(row_id // 10 * DAY)) for row_id in row_ids], SCHEMA
    )


def ids(table, dates=None):
    return sorted(row[0] for row in rows(table.read(dates)))


@pytest.mark.parametrize("kind", [AppendTable, SnapshotTable, DatePartitionedTable])
def test_new_table_is_empty_with_declared_schema(folder, kind):
    table = kind(folder, dated_by="ts")
    with pytest.raises(FileNotFoundError, match="set it up"):
        table.read()
    assert table.create(SCHEMA).read().schema == SCHEMA and ids(table) == []


def test_labelled_append_is_idempotent(spark, folder):
    table = AppendTable(folder).create(SCHEMA)
    assert [
        table.append(days(spark, 1, 2), label)
        for label in ("run-1", "run-1", "run-11", None)
    ] == [2, 0, 2, 2]
    assert ids(table) == [1, 1, 1, 2, 2, 2] and table.read_write("run-1").count() == 2


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = SnapshotTable(folder).create(SCHEMA)
    table.replace(days(spark, 1))
    failing_df = spark.range(0, 100, numPartitions=4).select(
        "id", assert_true(col("id") < 99).alias("ts")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "doomed")
    assert ids(table) == [1] and not table.has("doomed")


def test_snapshot_can_be_replaced_from_itself_without_affecting_readers(spark, folder):
    table = SnapshotTable(folder).create(SCHEMA)
    table.replace(days(spark, 1))
    previous_df = table.read()
    table.replace(previous_df.withColumn("id", col("id") + 1))
    assert ids(table) == [2] and rows(previous_df) == [(1, START_TIME)]
    assert len(table.superseded()) == 1


def test_write_is_rejected_when_concurrent_write_commits_first(
    spark, folder, monkeypatch
):
    table = SnapshotTable(folder).create(SCHEMA)
    original_draft = SnapshotTable._draft

    def draft_after_concurrent_write(*args):
        monkeypatch.undo()
        table.replace(days(spark, 2))
        return original_draft(*args)

    monkeypatch.setattr(SnapshotTable, "_draft", draft_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        table.replace(days(spark, 1))
    assert ids(table) == [2]


def test_replace_dates_overwrites_and_clears_individual_partitions(spark, folder):
    table = DatePartitionedTable(folder, dated_by="ts").create(SCHEMA)
    table.replace_dates(days(spark, 1, 11, 21), [])
    table.replace_dates(days(spark, 2), ["2024-03-01", "2024-03-02"])
    assert ids(table) == [2, 21] and ids(table, ["2024-03-02", "2024-03-03"]) == [21]


def test_add_columns_is_idempotent_and_existing_rows_read_null(spark, folder):
    table = AppendTable(folder).create(SCHEMA)
    table.append(days(spark, 1))
    assert table.add_columns(columns(ID=LONG, note=STRING)) == ["note"]
    assert table.create(SCHEMA).add_columns(columns(note=STRING)) == []
    table.append(days(spark, 2).withColumn("note", lit("new")))
    assert_same_rows(
        rows(table.read()), [(1, START_TIME, None), (2, START_TIME, "new")]
    )
    with pytest.raises(TypeError, match="another type"):
        table.add_columns(columns(note=LONG))


def test_compaction_merges_files_and_preserves_rows(spark, folder):
    table = AppendTable(folder, dated_by="ts").create(SCHEMA)
    for run_no in range(3):
        table.append(days(spark, run_no, 10 + run_no), f"run-{run_no}")
    original_ids = ids(table)
    for _ in range(2):
        table.compact(2**20, ["id"])
        assert ids(table) == original_ids and len(table.read().inputFiles()) == 2
    assert len(table.read(["2024-03-02"]).inputFiles()) == 1
    assert (
        table.append(days(spark, 0), "run-0") == 0 and table.append(days(spark, 5)) == 1
    )
    assert ids(table) == sorted([*original_ids, 5])


def test_compaction_rewrites_only_partitions_with_new_rows(spark, folder):
    table = AppendTable(folder, dated_by="ts").create(SCHEMA)

    def compact_and_list_files(**options):
        table.compact(2**20, ["id"], **options)
        return set(table.read().inputFiles())

    assert compact_and_list_files() == set()
    table.append(days(spark, 1, 11, 21))
    initial_files = compact_and_list_files()
    table.append(days(spark, 12, 31))
    updated_files = compact_and_list_files()
    assert (
        len(initial_files),
        len(updated_files),
        len(initial_files & updated_files),
    ) == (3, 4, 2)
    assert [path.rpartition("=")[2] for path in table.superseded()] == ["2024-03-02"]
    assert (
        compact_and_list_files() == updated_files
        and not compact_and_list_files(all_dates=True) & updated_files
    )
    assert ids(table) == [1, 11, 12, 21, 31] and ids(table, ["2024-03-02"]) == [11, 12]


def test_compacted_table_accepts_appends_after_old_writes_expire(spark, folder):
    table = AppendTable(folder, dated_by="ts").create(SCHEMA)
    table.append(days(spark, 1))
    table.compact(2**20, ["id"])
    (superseded_write,) = table.writes.children()
    shutil.rmtree(superseded_write.path)
    table.append(days(spark, 2))
    assert ids(table) == [1, 2]


def test_compaction_respects_target_file_size_within_partition(spark, folder):
    table = AppendTable(folder, dated_by="ts").create(SCHEMA)
    table.append(
        spark.range(100_000).select(
            xxhash64("id").alias("id"), timestamp_seconds(lit(0)).alias("ts")
        )
    )
    table.compact(200_000, ["id"])
    file_sizes = [
        file.stat().st_size
        for file in Path(folder.path, "compacted").rglob("*.parquet")
    ]
    assert len(file_sizes) > 1 and all(100_000 < size < 250_000 for size in file_sizes)


def test_interrupted_compaction_keeps_original_files_active(spark, folder, monkeypatch):
    table = AppendTable(folder, dated_by="ts").create(SCHEMA)
    table.append(days(spark, 1, 11))
    original_files = set(table.read().inputFiles())

    def raise_os_error(*_):
        raise OSError("interrupted")

    monkeypatch.setattr(Folder, "move_to", raise_os_error)
    with pytest.raises(OSError, match="interrupted"):
        table.compact(2**20, ["id"])
    assert set(table.read().inputFiles()) == original_files and ids(table) == [1, 11]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_tables_are_deleted_on_release_and_scope_exit(spark, small_data):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    retained_df = materialize(spark.range(1))
    released_df = materialize(spark.range(1))
    source_df = Dataset(spark, small_data).raw
    with scratch_scope():
        scoped_df = materialize(spark.range(1))
    release_materialized(released_df, source_df)
    assert list(
        map(exists_on_disk, (retained_df, released_df, scoped_df, source_df))
    ) == [True, False, False, True]


def test_archived_lines_round_trip_through_landing_folder_in_batches(strained, env):
    file_names = ["a.json", "b=1 %41+[é]*{}.json", "_gw:1.json", ".hidden"]
    first_wave_lines = [
        (name, line_no, START_TIME, text)
        for name in file_names
        for line_no, text in enumerate([" x ", "", "é last"], 1)
    ]
    all_lines = [*first_wave_lines, ("c.json", 1, START_TIME, "later")]
    wave_col = when(col("source_file") == "c.json", 10).otherwise(9)
    lines_df = make_df(strained, all_lines, schemas.LANDED_LINES).withColumn(
        "wave", wave_col
    )
    waves = restore_files(lines_df, env.landing, env.folder)
    for wave_no, landed_lines in ((9, first_wave_lines), (10, all_lines)):
        assert next(waves) == wave_no
        line_archive_stage(env).run()
        archived_df = get_archived_lines_table(env).read().drop("landed_at")
        assert_same_rows(
            rows(archived_df),
            [(name, line_no, text) for name, line_no, _, text in landed_lines],
        )


def test_land_all_files_orders_lines_by_line_number(spark, env):
    lines = [
        ("a.json", line_no, START_TIME, str(line_no)) for line_no in (3, -1, 2, 0, 1)
    ]
    land_all_files(env, materialize(make_df(spark, lines, schemas.LANDED_LINES)))
    (file,) = Path(env.landing.path).rglob("source_file=a.json/part-*")
    assert file.read_text().split() == ["-1", "0", "1", "2", "3"]


def test_line_numbers_are_preserved_when_file_is_split_across_tasks(spark, env):
    lines = ["x" * (i % 7) for i in range(500)]
    land_file(env, "long.json", *lines)
    os.utime(Path(env.landing.path, "long.json"), (0, DAY))
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        for _ in range(2):
            line_archive_stage(env).run()
    archived_df = get_archived_lines_table(env).read()
    assert len(archived_df.inputFiles()) > 10
    expected = [
        ("long.json", line_no, datetime(1970, 1, 2), text)
        for line_no, text in enumerate(lines, start=1)
    ]
    assert_same_rows(rows(archived_df), expected)
