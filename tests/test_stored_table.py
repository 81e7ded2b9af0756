"""Tests for atomic commits to result tables."""

import pytest
from pyspark.sql import functions as F

from reachtally.operators.upsert import upsert
from reachtally.sources.files import RevisionStore
from reachtally.sources.stored_table import get_job_table
from tests.rows import day
from tests.support import get_data_files, collect_sorted, stopped_at

FIRST = day("2024-08-10")
SECOND = day("2024-08-17")
INITIAL_ROWS = [(1, "a", FIRST), (2, "b", SECOND), (3, "c", None)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, "id int, value string, week date")


@pytest.fixture
def table(spark, output_dir, frame):
    table = get_job_table(spark, output_dir, "results", partition_by="week")
    table.replace(frame(*INITIAL_ROWS))
    return table


def test_table_does_not_exist_before_first_commit(spark, output_dir):
    table = get_job_table(spark, output_dir, "results")
    assert table.version == 0
    with pytest.raises(FileNotFoundError):
        table.read()


def test_read_returns_only_requested_partitions(table):
    assert collect_sorted(table.read([SECOND, None])) == INITIAL_ROWS[1:]
    assert collect_sorted(table.read([day("2030-01-05")])) == []


def test_replace_partitions_does_not_rewrite_other_partitions(table, frame):
    original_files = get_data_files(table.read([FIRST]))
    table.replace_partitions(frame((4, "d", SECOND)), [SECOND, None])
    assert collect_sorted(table.read()) == [INITIAL_ROWS[0], (4, "d", SECOND)]
    assert get_data_files(table.read([FIRST])) == original_files


def test_upsert_can_move_row_between_partitions(table, frame):
    upsert(table, frame((1, "moved", SECOND)), ["id"], replaced=frame(INITIAL_ROWS[0]))
    assert collect_sorted(table.read()) == [(1, "moved", SECOND), *INITIAL_ROWS[1:]]


def test_empty_upsert_does_not_commit(table, frame):
    upsert(table, frame(), ["id"])
    assert table.version == 1


def test_reads_have_snapshot_isolation(table):
    snapshot = table.read()
    table.replace(snapshot.filter("id = 1"))
    assert (collect_sorted(snapshot), collect_sorted(table.read())) == (
        INITIAL_ROWS,
        INITIAL_ROWS[:1],
    )


def test_failed_or_interrupted_write_leaves_table_unchanged(table, frame):
    with pytest.raises(Exception, match="failed in a task"):
        table.replace(
            frame(*INITIAL_ROWS).filter(F.raise_error("failed in a task").isNull())
        )
    with stopped_at("results"):
        table.replace(frame((9, "z", FIRST)))
    assert (table.version, collect_sorted(table.read())) == (1, INITIAL_ROWS)


def test_unused_folders_lists_only_fully_superseded_folders(table, frame):
    table.replace_partitions(frame((4, "d", SECOND)), [SECOND])
    assert table.unused_folders() == []
    [superseded_file] = get_data_files(table.read([SECOND]))
    table.replace_partitions(frame((5, "e", SECOND)), [SECOND])
    [unused_folder] = table.unused_folders()
    assert unused_folder in superseded_file


def test_skips_replayed_batch_and_rejects_older_batch(table, frame):
    table.replace(frame(INITIAL_ROWS[0]), batch_id=4)
    table.replace(frame(INITIAL_ROWS[1]), batch_id=4)
    assert collect_sorted(table.read()) == INITIAL_ROWS[:1]
    with pytest.raises(ValueError, match="does not belong"):
        table.replace(frame(), batch_id=0)


def test_compaction_preserves_rows_and_skips_single_file_partitions(table, frame):
    table.note(source="read to the end")
    table.append(frame(INITIAL_ROWS[1]), batch_id=7)
    untouched_files = get_data_files(table.read([FIRST, None]))
    table.merge_small_files()
    table.append(frame(INITIAL_ROWS[1]), batch_id=7)
    assert collect_sorted(table.read()) == sorted([*INITIAL_ROWS, INITIAL_ROWS[1]])
    assert len(
        get_data_files(table.read()) - untouched_files
    ) == 1 and untouched_files < get_data_files(table.read())
    assert table.notes == {"source": "read to the end"}


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, table):
    with pytest.raises(Exception, match="Conflicting directory structures"):
        spark.read.parquet(table.path).collect()


def test_revision_cannot_be_overwritten(spark, output_dir):
    store = RevisionStore(spark, output_dir)
    for revision in (9, 10):
        store.add(revision, f"é {revision}")
    with pytest.raises(FileExistsError):
        store.add(10, "other")
    assert store.latest() == (10, "é 10")
