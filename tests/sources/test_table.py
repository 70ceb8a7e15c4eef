from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal
from skyledger.sources.changes import ChangeFeed
from skyledger.sources.filesystem import Location
from skyledger.sources.table import STORED_FILE, Table
from tests.builders import (
    T0,
    timestamp_at,
    collect_row_counts,
    make_df,
    collect_rows,
    get_scan_metric,
)


def make_hourly_df(spark, ids):
    """Return one row per ID, with ``time`` set to ``id`` hours after ``T0``."""
    time_col = timestamp_literal(T0) + F.col("id") * F.lit(timedelta(hours=1))
    return make_df(spark, zip(ids), "id bigint").withColumn("time", time_col)


def test_append_resolves_columns_by_position_and_keeps_existing_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_df(spark, [(1, "a")], "id bigint, name string"))
    snapshot_df = table.read()
    table.append(make_df(spark, [(2, "b")], "name int, id string"))

    assert collect_row_counts(table.read()) == {(1, "a"): 1, (2, "b"): 1}
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
    assert collect_rows(snapshot_df) == [(1, "a")]
    with pytest.raises(ValueError):
        table.append(spark.range(1))


def test_insert_values_requires_column_list_for_partial_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_df(spark, [], "id bigint, value bigint, time timestamp_ntz"))
    with pytest.raises(ValueError):
        table.insert_values([(1, 101)])
    table.insert_values([(101, 1)], columns=["value", "id"])
    table.insert_values([(2, None, T0)])
    assert collect_row_counts(table.read()) == {(1, 101, None): 1, (2, None, T0): 1}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 90, 1).otherwise(F.raise_error("stop"))
    )
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert collect_row_counts(Table(spark, str(tmp_path)).read()) == Counter(
        zip(range(3))
    )
    assert len(table.unused_folders()) == 2


def test_commit_cannot_be_overwritten(spark, tmp_path):
    log_dir = Location(spark, str(tmp_path))
    log_dir.publish("1.json", "first")
    with pytest.raises(FileExistsError):
        log_dir.publish("1.json", "second")
    assert log_dir.child("1.json").read_text() == "first"


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    log_dir = Location(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        for name in map(str, range(25)):
            futures = [
                pool.submit(log_dir.publish, name, str(writer_id))
                for writer_id in range(8)
            ]
            successful_writers = [
                str(n) for n, future in enumerate(futures) if not future.exception()
            ]
            assert successful_writers == [log_dir.child(name).read_text()]
    assert len(log_dir.names()) == 25


def test_replayed_append_is_idempotent(spark, tmp_path):
    for batch_id in (0, 0, 1, 1):
        Table(spark, str(tmp_path)).append(spark.range(1), {"batch": batch_id})
    assert Table(spark, str(tmp_path)).read().count() == 2


def test_recluster_separates_time_ranges_and_preserves_rows(
    spark, tmp_path, spread_out
):
    table = Table(spark, str(tmp_path / "a table"), cluster_by="time")
    for start in range(3):
        table.append(
            make_hourly_df(spark, [*range(start, 1500, 3), None, *[700] * 400])
        )
    counts_before = collect_row_counts(table.read())
    table.recluster()

    assert collect_row_counts(table.read()) == counts_before
    grouped_by_file = table.locate().dropna().groupBy(STORED_FILE)
    file_stats_df = grouped_by_file.agg(F.min("time"), F.max("time"), F.count("*"))
    ranges = sorted(collect_rows(file_stats_df.drop(STORED_FILE)))
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(ranges))
    assert (
        max(row_count for *_, row_count in ranges) < 1200 / 2
    ), "one common time must not fill one file"


def test_time_range_reads_use_data_skipping(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "24")
    table = Table(spark, str(tmp_path), cluster_by="time")
    table.replace(make_hourly_df(spark, range(2400)))
    range_df = table.read_between(
        timestamp_literal(timestamp_at(600 * 3600)),
        timestamp_literal(timestamp_at(609 * 3600)),
    )

    assert collect_row_counts(range_df, "id") == Counter(zip(range(600, 610)))
    assert get_scan_metric(range_df, "numOutputRows") <= 250
    assert get_scan_metric(range_df, "numFiles") <= 10

    sparse_lookup_df = table.locate(near=make_hourly_df(spark, [0, 2399]))
    assert {(0,), (2399,)} <= collect_row_counts(sparse_lookup_df, "id").keys()
    assert get_scan_metric(sparse_lookup_df, "numOutputRows") <= 250


def test_sql_time_filter_uses_data_skipping(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "24")
    table = Table(spark, str(tmp_path), cluster_by="time")
    input_df = make_hourly_df(spark, [*range(2400), None, -17_700_000, 69_000_000])
    table.replace(input_df)
    set_conf("spark.sql.session.timeZone", "UTC")
    table.read().createOrReplaceTempView("stored")
    assert collect_row_counts(spark.table("stored")) == collect_row_counts(input_df)
    for predicate in (
        "time >= '2021-04-08' AND time < '2021-04-09'",
        "date(time) = '2021-04-08'",
    ):
        result_df = spark.sql(f"SELECT id FROM stored WHERE {predicate}")
        assert collect_row_counts(result_df) == Counter(zip(range(598, 622)))
        assert get_scan_metric(result_df, "numOutputRows") <= 250


def test_table_persists_clustering_column(spark, tmp_path):
    Table(spark, str(tmp_path), cluster_by="time").replace(make_hourly_df(spark, [0]))
    table = Table(spark, str(tmp_path))
    table.append(make_hourly_df(spark, [1, 2]))
    table.recluster()
    assert (
        table.read_between(
            timestamp_literal(timestamp_at(0)), timestamp_literal(timestamp_at(3600))
        ).count()
        == 2
    )


def test_swap_files_rejects_already_rewritten_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    stale_file = table.locate().first()[STORED_FILE]
    Table(spark, str(tmp_path)).recluster()
    with pytest.raises(RuntimeError):
        table.swap_files([stale_file], spark.range(1))


def test_recluster_compacts_small_files_without_affecting_change_feed(spark, tmp_path):
    table = Table(spark, str(tmp_path / "source"), cluster_by="time")
    for batch_id, ids in enumerate([[0], [], [1], [], [2]]):
        table.append(make_hourly_df(spark, ids), {"batch": batch_id})
    table.recluster()

    assert len(table.read().inputFiles()) == 1 and len(table.unused_folders()) == 5
    assert table.position("batch") == 4
    pending_df = ChangeFeed(
        "source", table, Table(spark, str(tmp_path / "target"))
    ).pending()
    assert (
        collect_row_counts(table.read(), "id")
        == collect_row_counts(pending_df, "id")
        == Counter(zip(range(3)))
    )


def test_change_feed_delivers_each_append_exactly_once(spark, tmp_path):
    source = Table(spark, str(tmp_path / "source"))

    def open_feed():
        return ChangeFeed("source", source, Table(spark, str(tmp_path / "target")))

    source.append(spark.range(2))
    source.append(spark.range(2, 3))
    assert open_feed().pending().count() == open_feed().pending().count() == 3
    open_feed().append(lambda df: df)
    source.recluster()
    source.append(spark.range(3, 4))
    open_feed().append(lambda df: df)
    version = open_feed().target.version
    source.recluster()
    open_feed().append(lambda df: df)

    assert collect_row_counts(open_feed().target.read()) == Counter(zip(range(4)))
    assert open_feed().pending().isEmpty() and open_feed().target.version == version
