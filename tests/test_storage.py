"""Tests for folders, staging, CSV exports, and bucketed and unbucketed keyed tables."""

from collections import Counter
from datetime import date, datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, lit, raise_error

from feedmill.operators.merge import UpsertCounts
from feedmill.session import override_settings
from feedmill.sinks.csv_export import csv_writer, read_csv_export
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.storage import (
    Folder,
    materialize_and_clean_up,
    materialize,
    scratch_folder,
)
from tests.helpers import (
    Stopped,
    assert_rows_equal,
    use_scratch_dir,
    make_df,
    inject_failure,
)
from tests.odd_rows import TEXTS

MONDAY = datetime(2020, 6, 1, 1)
TUESDAY = datetime(2020, 6, 2, 1)
ORDERS_SCHEMA = "k string, paid boolean, price double"


def with_failing_column(df, column):
    """Return `df` with `column` replaced by an expression that raises when evaluated."""
    return df.withColumn(column, coalesce(raise_error("stopped on purpose"), column))


def test_publish_preserves_table_on_failure_and_backs_up_on_overwrite(spark, folder):
    table = folder / "table"
    table.publish_table(spark.range(1))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.publish_table(with_failing_column(spark.range(5), "id"))
    assert_rows_equal(table.read_table("id bigint"), [(0,)])
    assert_rows_equal(table.publish_table(spark.range(7, 8)), [(7,)])
    (backup_name,) = (folder / "_replaced").names()
    assert_rows_equal(
        (folder / "_replaced" / backup_name).read_table("id bigint"), [(0,)]
    )
    assert folder.names() == ["table"]


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert scratch_folder(spark, "x").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "x")


def test_materialize_and_clean_up_removes_only_its_intermediate_tables(spark, folder):
    def double_ids(df):
        return materialize(df.selectExpr("2 * id AS id"))

    with use_scratch_dir(folder):
        earlier_df = materialize(spark.range(3))
        result_df = materialize_and_clean_up(
            lambda: double_ids(
                materialize_and_clean_up(lambda: double_ids(double_ids(earlier_df)))
            )
        )
        assert len(folder.names()) == 2
        with pytest.raises(Exception, match="stopped on purpose"):
            materialize_and_clean_up(
                lambda: materialize(with_failing_column(double_ids(earlier_df), "id"))
            )
        later_df = double_ids(earlier_df)
        materialize_and_clean_up(lambda: later_df)
    assert_rows_equal(earlier_df, [(0,), (1,), (2,)])
    assert_rows_equal(later_df, [(0,), (2,), (4,)])
    assert_rows_equal(result_df, [(0,), (8,), (16,)])


def test_table_is_reachable_if_its_folder_can_be_created(spark, folder):
    folder.publish_text("file", "")
    assert KeyedTable(folder / "not" / "there" / "yet", ORDERS_SCHEMA, "k").reachable()
    assert not KeyedTable(folder / "file" / "table", ORDERS_SCHEMA, "k").reachable()
    assert not KeyedTable(
        Folder(spark, "nosuchscheme:///x"), ORDERS_SCHEMA, "k"
    ).reachable()
    assert not (folder / "absent").reachable()


def test_csv_export_round_trip(spark, folder):
    texts = [
        *TEXTS,
        '""',
        '"',
        "\r",
        "\n",
        "\t",
        "\\N",
        "null",
        "a\\",
        '\\"',
        " ",
        "x\n\ny",
    ]
    rows = [
        (first, None if first else 1, second) for first in texts for second in texts
    ]
    schema = "a string, n bigint, b string"
    (folder / "export").publish(csv_writer(make_df(spark, schema, rows)).save)
    assert_rows_equal(read_csv_export(folder / "export", schema), rows)


def test_create_rejects_existing_plain_parquet_folder(spark, folder):
    (folder / "plain").publish_table(make_df(spark, ORDERS_SCHEMA, [("a", True, 1.0)]))
    with pytest.raises(ValueError, match="holds other data"):
        KeyedTable(folder / "plain", ORDERS_SCHEMA, "k").create()


def test_upsert_fails_on_concurrent_commit(spark, folder, monkeypatch):
    table = KeyedTable(folder, ORDERS_SCHEMA, "k")
    original_write = KeyedTable._write

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        KeyedTable(folder, ORDERS_SCHEMA, "k").put(
            make_df(spark, ORDERS_SCHEMA, [("a", True, 1.0)])
        )
        return original_write(*args)

    monkeypatch.setattr(KeyedTable, "_write", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another job"):
        table.upsert(make_df(spark, ORDERS_SCHEMA, [("a", False, 2.0)]), ["paid"])
    assert_rows_equal(table.read(), [("a", True, 1.0)])


def test_labelled_batch_is_idempotent_after_compaction(spark, folder):
    table = KeyedTable(folder, "k int, n int", "k", compact_after=2)
    for n in range(5):
        table.put(
            make_df(spark, "k int, n int", [(None, n), (n, n)]), label=f"batch-{n}"
        )
    table.put(make_df(spark, "k int, n int", [(None, -1)]), label="batch-0")
    assert_rows_equal(table.read(), [(None, 4), *((n, n) for n in range(5))])
    assert_rows_equal(
        table.read(keys=make_df(spark, "k int", [(None,), (1,), (1,)])),
        [(None, 4), (1, 1)],
    )
    assert (
        max(Counter(path.split("/")[-2] for path in table.read().inputFiles()).values())
        <= 2
    )


def test_small_batches_read_and_rewrite_only_affected_partition(
    spark, folder, tmp_path
):
    table = KeyedTable(
        folder, "id bigint, n bigint", "id", compact_after=2, part_rows=100
    )
    table.create(spark.range(1000).selectExpr("id", "0 AS n"))
    initial_files = set(table.read().inputFiles())
    assert (
        len(initial_files) == 10
        and len(table.read(keys=spark.range(1)).inputFiles()) == 1
    )
    for n in range(1, 4):
        assert table.upsert(
            spark.range(1).withColumn("n", lit(n)), ["n"]
        ) == UpsertCounts(0, 1)
    assert len(set(table.read().inputFiles()) ^ initial_files) == 1
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 1000 + 3 + 2
    )
    assert_rows_equal(
        KeyedTable(folder, table.schema, "id").read(),
        [(0, 3), *((n, 0) for n in range(1, 1000))],
    )


def test_growing_table_adds_partitions_and_counts_rows_without_scan(
    spark, folder, monkeypatch
):
    table = KeyedTable(folder, "id bigint", "id", part_rows=50)
    table.upsert(spark.range(100), [])
    table.upsert(spark.range(600), [], label="large")
    assert (
        len(table.read().inputFiles()) == 10 and table.changes("large").count() == 500
    )
    assert_rows_equal(table.read(keys=spark.range(590, 700)), zip(range(590, 600)))
    monkeypatch.delattr(KeyedTable, "read")
    assert table.count() == 600


@pytest.mark.parametrize("buckets", [None, 2])
def test_batch_changes_are_tracked_after_compaction(spark, folder, buckets):
    table = KeyedTable(folder, "id bigint", "id", compact_after=1, buckets=buckets)
    table.put(spark.range(20), label="first")
    table.put(spark.range(15, 30), label="second")
    assert [table.count_changes(label) for label in ("first", "second", "absent")] == [
        20,
        15,
        0,
    ]
    assert_rows_equal(
        table.read_after("second", spark.range(30), 30, "is_new"),
        [(n, n >= 15) for n in range(30)],
    )
    assert_rows_equal(
        table.read_after("second", spark.range(14, 16), 2, "is_new"),
        [(14, False), (15, True)],
    )


@pytest.mark.parametrize("buckets", [None, 2])
def test_written_rows_are_counted_without_reading_them_back(
    spark, folder, monkeypatch, buckets
):
    table = KeyedTable(folder, "id bigint", "id", buckets=buckets)
    monkeypatch.delattr(Folder, "read_table")
    with override_settings(spark, {"spark.sql.files.maxRecordsPerFile": "7"}):
        table.create(spark.range(50))
    assert table.upsert(spark.range(40, 60), []) == UpsertCounts(10, 0)
    assert table.upsert(spark.range(0), []) == UpsertCounts(0, 0)
    assert table.count() == 60
    table.put(make_df(spark, "id bigint", [(None,), (1,)]), label="odd")
    assert table.count_changes("odd") == 2


def test_uncommitted_label_does_not_block_batch_retry(spark, folder):
    table = KeyedTable(folder, "id bigint", "id")
    with inject_failure(Folder, "publish_text", after=True), pytest.raises(Stopped):
        table.put(spark.range(1), label="stopped")
    table.put(spark.range(1, 2), label="other")
    table.put(spark.range(1), label="stopped")
    assert_rows_equal(table.read(), [(0,), (1,)])
