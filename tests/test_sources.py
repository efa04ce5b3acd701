"""Tests for text sources, stored tables and the shared workspace folder."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from bindery.sources import workspace
from bindery.sources.batch_table import BatchTable, BucketedTable, UpsertTable
from bindery.sources.filesystem import next_run_folder
from bindery.sources.tables import read_table, to_text_table
from tests.helpers import create_df, collect_rows, normalize_rows

BOM = "\N{BYTE ORDER MARK}"


def test_read_table_repartitions_only_with_too_few_partitions(
    spark, small_dir, tmp_path
):
    assert (
        read_table(spark, small_dir, "corpus_lines", spread=True).rdd.getNumPartitions()
        == 4
    )
    repartitioned = read_table(spark, small_dir, "corpus_lines").repartition(3)
    repartitioned.write.parquet(f"{tmp_path}/corpus_lines.parquet")
    assert (
        read_table(
            spark, str(tmp_path), "corpus_lines", spread=True
        ).rdd.getNumPartitions()
        == 3
    )


def test_to_text_table_casts_selected_column_to_string(spark):
    numbers = create_df(spark, "id int, code int, more int", [(1, 25, 3)])
    assert collect_rows(to_text_table(numbers, "code", ["id"])) == [(1, "25")]


SCHEMA = "key int, value string"


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table [2025]"), SCHEMA)
    assert collect_rows(table.read()) == []
    assert table.write("first", create_df(spark, SCHEMA, [(1, "a")]))
    assert not table.write("first", create_df(spark, SCHEMA, [(1, "again")]))
    assert table.write("first-rows", create_df(spark, SCHEMA, [(1, "a")]))
    assert collect_rows(table.read()) == [(1, "a"), (1, "a")]
    with pytest.raises(ValueError, match="batch name"):
        table.write("../elsewhere", table.read())


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.write("first", create_df(spark, SCHEMA, [(1, "lost")]))
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_rows(table.read()) == []
    assert table.write("first", create_df(spark, SCHEMA, [(1, "kept")]))
    assert collect_rows(table.read()) == [(1, "kept")]


def test_upserts_replace_all_rows_for_key_before_and_after_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)
    batches = [
        [(1, "a"), (1, "b"), (2, "c")],
        [(1, "d")],
        [(1, "e"), (3, "f")],
        [(3, "g")],
        [],
        [(2, "h"), (2, "i")],
    ]
    expected = []
    for batch_id, batch in enumerate(batches):
        table.write(str(batch_id), create_df(spark, SCHEMA, batch))
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert collect_rows(table.read()) == normalize_rows(expected)
    assert [batch.number for batch in table.batches() if batch.is_snapshot] == [3]


def test_buckets_are_snapshotted_independently(spark, tmp_path):
    def open_table(num_buckets):
        return BucketedTable(
            spark,
            str(tmp_path),
            SCHEMA,
            ["key"],
            ["key"],
            num_buckets,
            snapshot_every=2,
        )

    table, expected = open_table(4), {}
    for batch_id, keys in enumerate([range(20), [1], [], [1], [1]]):
        expected |= dict.fromkeys(keys, str(batch_id))
        table.write(
            str(batch_id),
            create_df(spark, SCHEMA, [(key, str(batch_id)) for key in keys]),
        )
        assert collect_rows(table.read()) == normalize_rows(expected.items())
    assert [path.parent.name[-1] for path in tmp_path.glob("*/*-snapshot")] == ["3"]
    with pytest.raises(ValueError, match="has 4 buckets"):
        open_table(8).read()


def test_next_run_folder_increments_latest_run_number(spark, tmp_path):
    output_dir = tmp_path / "reports [2025]"
    assert next_run_folder(spark, str(output_dir)) == f"{output_dir}/run-0001"
    for name in ("run-0007", "run-notes"):
        (output_dir / name).mkdir(parents=True)
    assert next_run_folder(spark, str(output_dir)) == f"{output_dir}/run-0008"


def test_scratch_data_and_checkpoints_use_configured_folder(spark):
    shared_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert Path(workspace.scratch_folder(spark, "test")).parent == Path(shared_dir)
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_store_raises_if_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        workspace.store(spark.range(1).select(lit(1)), str(tmp_path))
