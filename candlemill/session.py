"""Spark session configuration, shared scratch storage and concurrent execution of actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.folders import Folder

_INTERMEDIATES_KEY = "candlemill.intermediates"

# These settings affect performance and skew handling, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few years of monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the Python call site of every column expression dominates the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated classes and Python workers across job stages and streaming query starts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "candlemill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlemill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    This gives downstream plans a consistent snapshot that survives executor loss, and gives the
    optimizer accurate size statistics.
    """
    spark = df.sparkSession
    scope = spark.sparkContext.getLocalProperty(_INTERMEDIATES_KEY)
    path = new_scratch_path(spark, f"{scope}/{prefix}" if scope else prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Scope ``materialize`` output to a temporary directory that is deleted on exit.

    DataFrames that depend on that output must be consumed inside the block.
    """
    sc = spark.sparkContext
    scope = f"intermediates-{uuid.uuid4().hex}"
    outer_scope = sc.getLocalProperty(_INTERMEDIATES_KEY)
    with Folder(spark, get_shared_dir(spark)).temporary(scope):
        sc.setLocalProperty(_INTERMEDIATES_KEY, scope)
        try:
            yield
        finally:
            sc.setLocalProperty(_INTERMEDIATES_KEY, outer_scope)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def is_deterministic(df: DataFrame) -> bool:
    """Return whether the analyzed plan of ``df`` is deterministic."""
    return df._jdf.queryExecution().analyzed().deterministic()


def repartition_if_small(df: DataFrame, bytes_per_task: int = 64 << 10) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    A large input already has enough partitions and is returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, estimate_size_bytes(df) // bytes_per_task)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and is_broadcastable(df)
        else df
    )


def compute_num_partitions(df: DataFrame, max_rows: int, min_rows: int = 5000) -> int:
    """Count ``df`` and return the number of partitions needed for at most ``max_rows`` rows each.

    AQE sizes partitions by compressed bytes, a poor proxy when rows are later exploded or sorted
    repeatedly. The count is raised to use idle cores as long as each gets ``min_rows`` rows.
    """
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(-(-row_count // max_rows), min(parallelism, row_count // min_rows), 1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
