from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.operators import merge
from skyledger.sources.table import Table
from tests.builders import collect_row_counts, make_df

INITIAL_ROWS = [(key, 1) for key in range(800)]


def rows(spark, *pairs):
    return make_df(spark, pairs, "key bigint, total bigint")


def add_up(changes):
    return changes.groupBy("key").agg(F.sum("total").alias("total"))


@pytest.fixture
def table(spark, tmp_path, spread_out):
    target = Table(spark, str(tmp_path), cluster_by="key")
    target.replace(rows(spark, *INITIAL_ROWS))
    return target


def test_upsert_is_idempotent_and_rewrites_only_affected_files(spark, table):
    initial_files = set(table.read().inputFiles())
    for _ in range(2):
        changes = rows(spark, (3, 10), (3, 10), (799, 1), (900, 5))
        merge.upsert(table, changes, ["key"], add_up, {"batch": 0})

    assert collect_row_counts(table.read()) == Counter(
        (dict(INITIAL_ROWS) | {3: 21, 799: 2, 900: 5}).items()
    )
    assert (
        len(initial_files) == 8
        and len(initial_files - set(table.read().inputFiles())) == 2
    )


def test_insert_new_treats_nulls_as_equal(spark, table):
    for _ in range(2):
        merge.insert_new(table, rows(spark, (1, 1), (1, None), (1, None)))
    assert collect_row_counts(table.read()) == Counter([*INITIAL_ROWS, (1, None)])


def test_replace_groups_can_expand_or_delete_groups(spark, table):
    merge.replace_groups(table, spark.range(2).toDF("key"), rows(spark, (0, 7), (0, 8)))
    assert collect_row_counts(table.read()) == Counter(
        [(0, 7), (0, 8), *INITIAL_ROWS[2:]]
    )


def test_repeated_delete_is_noop(spark, table):
    for _ in range(2):
        merge.delete_matching(table, spark.range(-5, 150).toDF("key"))
    assert collect_row_counts(table.read()) == Counter(INITIAL_ROWS[150:])
    assert table.version == 2
