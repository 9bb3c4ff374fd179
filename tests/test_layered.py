import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.sources.layered import LayeredTable
from tests.support import get_executed_plan, collect_sorted_rows, count_stored_rows

COUNTS_SCHEMA = schemas.schema(id=schemas.COUNT, seen=schemas.COUNT)


@pytest.fixture
def table(spark, tmp_path):
    def sum_counts_by_id(df):
        return df.groupBy("id").agg(F.sum("seen").alias("seen"))

    return LayeredTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_counts_by_id)


def make_counts_df(spark, num_rows):
    return spark.range(num_rows).withColumn("seen", F.lit(1))


def test_merges_layers_on_read_and_skips_replayed_batch(spark, table):
    assert table.read().count() == 0
    for batch_id, num_rows in [(0, 3), (1, 2), (1, 2)]:
        table.merge(make_counts_df(spark, num_rows), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 2), (1, 2), (2, 1)]


@pytest.mark.parametrize("keys", [0, 30, 300])
def test_read_pushes_down_filter_for_small_key_sets(spark, table, keys):
    for _ in range(2):
        table.merge(make_counts_df(spark, 500))
    matched_df = table.read(spark.range(keys))
    assert ("PushedFilters: [In(id" in get_executed_plan(matched_df)) == (keys == 30)
    assert collect_sorted_rows(matched_df) == [(key, 2) for key in range(keys)]


def test_compaction_preserves_rows_last_batch_id_and_existing_readers(spark, table):
    table.merge(make_counts_df(spark, 2), 0)
    table.merge(make_counts_df(spark, 1), 1)
    snapshot_df = table.read()
    table.compact()
    table.merge(make_counts_df(spark, 1), 1)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(snapshot_df)
        == [(0, 2), (1, 1)]
    )
    assert (
        "Exchange" not in get_executed_plan(table.read())
        and len(table.superseded_folders()) == 2
    )


def test_small_batches_are_compacted_without_rewriting_base_layer(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("barlytics.sources.layered.MAX_LAYERS", 3)
    table.replace(make_counts_df(spark, 20_000))
    for batch_id in range(7):
        table.merge(make_counts_df(spark, 1), batch_id)
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 3
    assert (
        collect_sorted_rows(table.read().filter("seen > 1")) == [(0, 8)]
        and count_stored_rows(tmp_path) < 20_020
    )


def test_failed_merge_leaves_table_unchanged(spark, table):
    table.merge(make_counts_df(spark, 2))
    with pytest.raises(PySparkException):
        table.merge(
            make_counts_df(spark, 50).filter(F.assert_true(F.col("id") < 40).isNull())
        )
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 1)]
