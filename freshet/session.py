"""Spark session configuration, and a helper to run independent loads concurrently in one session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tables are read by partition, and listing a few hundred folders on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A run plans many wide queries. These settings reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
MAX_PARALLEL_LOADS = 12


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName("freshet").config(
        map=DEFAULT_SPARK_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_in_parallel(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Call ``func`` on every item in a thread pool, so that their Spark jobs are submitted concurrently.

    A failure does not cancel the other calls; the first exception is raised once all have finished.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_LOADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
