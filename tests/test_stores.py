"""Table writes are atomic and preserve data outside the keys or partitions being updated."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from flowcast.operators.readings import since
from flowcast.session import get_shared_dir
from flowcast.sources import keyed_table
from flowcast.sources.archive import DayPartitionedArchive
from flowcast.sources.keyed_table import (
    KeyedTable,
    CounterTable,
    list_superseded_commits,
)
from tests.support.tables import make_df, make_reading


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "a table"), "code string, value int", ("code",)
    )


def make_changes_df(spark, values):
    """Build a DataFrame of changes from a key-to-value mapping. None marks a key for deletion."""
    rows = [(code, value, value is None) for code, value in values.items()]
    return spark.createDataFrame(
        rows, "code string, value int, deleted boolean"
    ).coalesce(1)


def content(df):
    return sorted(map(tuple, df.collect()))


def test_new_table_is_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [("code", "string"), ("value", "int")]
    assert content(table.read()) == []


def test_upserts_and_deletes_apply_in_order_and_survive_compaction(spark, table):
    table.start_from(
        make_changes_df(spark, {"0319": 1, "319": 2, "gone": 3, "back": 4})
    )
    initial_df = table.read()
    table.start_from(make_changes_df(spark, {"ignored": 0}))
    table.upsert(
        make_changes_df(spark, {"319": 5, "new": 6, "gone": None, "back": None})
    )
    table.upsert(make_changes_df(spark, {"new": 7, "back": 8, "never there": None}))
    expected = [("0319", 1), ("319", 5), ("back", 8), ("new", 7)]
    assert content(table.read()) == expected
    assert list_superseded_commits(spark, table.path) == []

    table.compact()
    assert content(table.read()) == expected
    assert content(initial_df) == [("0319", 1), ("319", 2), ("back", 4), ("gone", 3)]
    superseded = [
        commit.folder for commit in list_superseded_commits(spark, table.path)
    ]
    assert len(superseded) == 3
    assert not any(
        name in file for name in superseded for file in table.read().inputFiles()
    )


def test_failed_or_uncommitted_write_is_not_visible(spark, table):
    table.upsert(make_changes_df(spark, {"a": 1}))
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(
            make_changes_df(spark, {"a": 2}).withColumn(
                "value", raise_error("lost").cast("int")
            )
        )
    incomplete_commit = table.upsert(make_changes_df(spark, {"a": 3}))
    Path(table.path, incomplete_commit.folder, "_SUCCESS").unlink()
    assert content(table.read()) == [("a", 1)]
    table.upsert(make_changes_df(spark, {"a": 4}))
    assert content(table.read()) == [("a", 4)]


@pytest.mark.parametrize("slow", ["upsert", "compaction"])
def test_concurrent_compaction_does_not_lose_upserts(spark, table, monkeypatch, slow):
    write_commit = keyed_table.write_commit

    def delayed_write_commit(df, path, label, partition_by, sequence, compacted):
        """Simulate a writer that acquires its sequence number but commits after a concurrent job."""
        monkeypatch.undo()
        table.upsert(make_changes_df(spark, {"b": 2}))
        if slow == "upsert":
            table.compact()
        return write_commit(df, path, label, partition_by, sequence or 2, compacted)

    table.upsert(make_changes_df(spark, {"a": 1 if slow == "compaction" else 0}))
    monkeypatch.setattr(keyed_table, "write_commit", delayed_write_commit)
    if slow == "upsert":
        table.upsert(make_changes_df(spark, {"a": 1}))
    else:
        table.compact()
    assert content(table.read()) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("kind", [KeyedTable, CounterTable])
def test_upsert_committed_during_compaction_is_preserved(
    spark, table, monkeypatch, kind
):
    table = kind(spark, table.path, table.schema, table.keys)
    write_commit = keyed_table.write_commit
    table.upsert(make_changes_df(spark, {"first": 1}))
    # The slow upsert holds sequence number 2 and is still in flight when two later upserts commit.
    success_marker = Path(
        table.path, table.upsert(make_changes_df(spark, {"slow": 2})).folder, "_SUCCESS"
    )
    success_marker.unlink()
    table.upsert(make_changes_df(spark, {"b": 3}))
    table.upsert(make_changes_df(spark, {"c": 4}))

    def complete_upsert_then_write(*args):
        success_marker.touch()
        return write_commit(*args)

    monkeypatch.setattr(keyed_table, "write_commit", complete_upsert_then_write)
    for n_superseded in (3, 5):
        table.compact()
        assert content(table.read()) == [("b", 3), ("c", 4), ("first", 1), ("slow", 2)]
        assert len(list_superseded_commits(spark, table.path)) == n_superseded


def test_retried_batch_reads_same_state_and_writes_once(spark, table):
    table.upsert(make_changes_df(spark, {"a": 1}))
    for _ in range(2):
        batch = table.for_batch("batch7")
        batch.compact(min_changes=1)
        batch.upsert(batch.read().withColumn("value", col("value") + 1))
    assert content(table.read()) == [("a", 2)]


def test_counter_table_sums_deltas_and_drops_zero_totals(spark, table):
    counter_table = CounterTable(spark, table.path, table.schema, table.keys)
    counter_table.start_from(make_changes_df(spark, {"a": 1, "b": 2}))
    for _ in range(2):
        counter_table.for_batch("batch7").upsert(
            make_changes_df(spark, {"a": 4, "b": -2, "c": 1})
        )
    assert content(counter_table.read()) == [("a", 5), ("c", 1)]
    counter_table.compact()
    assert content(counter_table.history()) == [("a", 5), ("c", 1)]


def test_overwriting_day_partition_preserves_other_partitions(spark, out_dir):
    archive = DayPartitionedArchive(spark, out_dir)
    archive.write_days(
        make_df(
            spark,
            "readings",
            [make_reading("0319", f"2018021{day} 0900", day) for day in (4, 5, 5, 6)],
        )
    )
    other_day_files = {
        file for file in archive.read().inputFiles() if "s_date=20180215" not in file
    }
    archive.write_days(
        make_df(spark, "readings", [make_reading("0319 ", "20180215 1000", 9)])
    )
    assert other_day_files < set(archive.read().inputFiles())
    assert content(
        since(archive.read(), "20180215").select("s_date", "station_code", "self_in")
    ) == [
        ("20180215", "0319 ", 9),
        ("20180216", "0319", 6),
    ]


def make_fake_cluster_session(conf):
    """Return a minimal SparkSession stub with a YARN master."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))
