"""Spark session configuration and shared scratch storage."""

from __future__ import annotations

import gc
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_DEFAULTS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed JSON costs far more to parse than to open, so spread small inputs over all cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Arrow batches are held off-heap in both the JVM and Python, so keep them small for long text.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Legacy INT96 timestamps have no statistics, which prevents data skipping on time ranges.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys are valid JSON; the last value wins, as in Spark's other JSON functions.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_current_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def build_session(
    app_name: str = "skyledger", master: str | None = None
) -> SparkSession:
    """Get or create a Spark session and apply the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if SparkSession.getActiveSession() is None:
        builder = builder.config("spark.sql.session.timeZone", "UTC")
    if master is not None:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults without overriding explicitly configured settings."""
    cores = spark.sparkContext.defaultParallelism
    parallelism_defaults = {
        # If unset, this tracks the live executors, and losing one would change the input splits
        # between the pass that counts a file's lines and the pass that numbers them.
        "spark.sql.files.minPartitionNum": str(cores),
        # Spark otherwise starts one listing task per input path, thousands for one load.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(max(cores, 16)),
    }
    for key, value in (_DEFAULTS | parallelism_defaults).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory.

    Its contents are deleted when the enclosing ``scratch_scope`` or the application exits.
    """
    temp_dir = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    if (scope := _current_scratch_scope.get()) is not None:
        scope.callback(temp_dir.discard)
    return temp_dir.child(name).uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch directories on exit so they don't accumulate in long jobs."""
    with ExitStack() as scope:
        scope.callback(_current_scratch_scope.reset, _current_scratch_scope.set(scope))
        yield


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action within this context.

    Shuffle files otherwise remain until garbage collection, so a chain of materialized steps needs
    disk space for all of its shuffles at once. The setting affects every thread in the session.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def row_count(df: DataFrame) -> int:
    """Count rows like ``df.count()``, but let ``short_lived_shuffles`` clean up the shuffle."""
    return df.selectExpr("count(*)").first()[0]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    This truncates lineage in a way that survives executor loss, and gives downstream joins
    actual size statistics instead of estimates.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then free the scratch data and memory it used."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope():
        df = compute()
        df.write.parquet(path)
    release_idle_memory(spark)
    return spark.read.schema(df.schema).parquet(path)


def release_idle_memory(spark: SparkSession) -> None:
    """Release unused driver JVM memory to the operating system.

    Planning a long chain of queries fills the heap with garbage, and compiling them leaves freed
    native memory held by the process. Both count against the container's limit until released.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    # Not every JVM supports native heap trimming.
    with suppress(Py4JJavaError, PySparkException):
        _trim_native_heap(spark)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _trim_native_heap(spark: SparkSession) -> None:
    """Run ``jcmd System.trim_native_heap`` via JMX. Py4J must go through the public interface."""
    gateway = spark.sparkContext._gateway
    java_lang = gateway.jvm.java.lang
    arguments = gateway.new_array(gateway.jvm.Object, 4)
    mbean_name = gateway.jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[0], arguments[1] = mbean_name, "systemTrimNativeHeap"
    methods = java_lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_method.invoke(
        java_lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()
