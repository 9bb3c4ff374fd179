from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.errors import DataQualityError
from barlytics.session import new_scratch_path
from barlytics.sources.files import Folder, CommitLog
from barlytics.sources.versioned import PartitionSpec, VersionedTable
from tests.support import collect_sorted_rows

IDS_SCHEMA = schemas.schema(id=schemas.COUNT)


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = VersionedTable(
        spark, str(tmp_path), IDS_SCHEMA, PartitionSpec("id DIV 10")
    )
    partitioned_table.replace(spark.range(5, 25))
    return partitioned_table


def test_table_is_empty_before_first_write(spark, tmp_path):
    df = VersionedTable(spark, str(tmp_path), IDS_SCHEMA).read()
    assert df.columns == ["id"] and df.count() == 0


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, table):
    snapshot_df = table.read()
    assert table.superseded_folders() == []
    table.replace(spark.range(2))
    assert (snapshot_df.count(), table.read().count()) == (20, 2)
    [superseded] = table.superseded_folders()
    assert all(superseded in path for path in snapshot_df.inputFiles())


def test_merge_rewrites_only_affected_partitions(spark, table, tmp_path):
    unaffected_files = table.read({"1", "2"}).inputFiles()
    reopened_table = VersionedTable(spark, str(tmp_path), IDS_SCHEMA)
    reopened_table.merge(spark.range(5), DataFrame.union)
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(25)]
    assert set(unaffected_files) < set(table.read().inputFiles())


def test_merge_can_empty_a_partition(spark, table):
    table.merge(spark.range(10), DataFrame.subtract)
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(10, 25)]


def test_merge_skips_duplicate_batch_id(spark, table):
    for batch_id in (7, 7, 8):
        table.merge(spark.range(1), DataFrame.union, batch_id)
    assert table.read().count() == 22


def test_failed_or_rejected_write_leaves_table_unchanged(spark, table):
    def fail_validation(df):
        raise DataQualityError(f"{df.count()} rows are too few")

    with pytest.raises(PySparkException):
        table.replace(spark.range(50).filter(F.assert_true(F.col("id") < 40).isNull()))
    with pytest.raises(DataQualityError, match="3 rows"):
        table.replace(spark.range(3), approve=fail_validation)
    with pytest.raises(ValueError, match="outside"):
        table.replace(spark.range(15), {"0"})
    assert table.read().count() == 20


def test_second_commit_to_same_version_fails(spark, tmp_path):
    commit_log = CommitLog(Folder(spark, str(tmp_path)))
    commit_log.add({"writer": "first"}, 1)
    with pytest.raises(FileExistsError):
        commit_log.add({"writer": "second"}, 1)
    assert commit_log.last() == {"writer": "first"}


def test_last_returns_commit_with_highest_version(spark, tmp_path):
    commit_log = CommitLog(Folder(spark, str(tmp_path / "new")))
    assert commit_log.last() is None
    for number in range(12):
        commit_log.add({"number": number})
        assert commit_log.last() == {"number": number}


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "/shared/"})
    assert new_scratch_path(session, "job").startswith("/shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "job")
