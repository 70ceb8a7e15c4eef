from types import SimpleNamespace

import pytest

from skyledger.session import (
    CHECKPOINT_SETTING,
    configure,
    materialize,
    materialize_and_clean_up,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
)
from skyledger.sources.filesystem import Location


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 10
    assert new_scratch_path(spark, "rows") != new_scratch_path(spark, "rows")


def test_scratch_scope_deletes_only_data_created_in_scope(spark):
    def create_scratch_file():
        return Location(spark, materialize(spark.range(1)).inputFiles()[0])

    existing_file = create_scratch_file()
    with scratch_scope():
        scoped_file = create_scratch_file()
        assert scoped_file.exists()
    assert [
        file.exists() for file in (existing_file, scoped_file, create_scratch_file())
    ] == [True, False, True]


def test_materialize_and_clean_up_frees_jvm_memory(spark):
    java = spark.sparkContext._jvm.java
    used_heap_bytes = []
    runtime = java.lang.Runtime.getRuntime()

    def run_step():
        large_list = java.util.ArrayList(200 << 20)
        java.lang.System.gc()
        used_heap_bytes.append(runtime.totalMemory() - runtime.freeMemory())
        # Drop the backing array in the JVM, since Py4J releases its references only after a delay.
        large_list.trimToSize()
        return spark.range(3)

    assert materialize_and_clean_up(spark, run_step).count() == 3
    assert runtime.totalMemory() - runtime.freeMemory() < used_heap_bytes[0] - (
        512 << 20
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_defaults_do_not_override_explicit_settings(spark, set_conf):
    set_conf("spark.sql.files.openCostInBytes", "9m")
    assert configure(spark).conf.get("spark.sql.files.openCostInBytes") == "9m"


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
