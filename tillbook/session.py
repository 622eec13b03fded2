"""Spark session setup and concurrent job submission. The settings affect performance only, never results."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Reports read different tables and end in small stages, so running several at once improves cluster utilization.
MAX_CONCURRENT_JOBS = 7

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Fallback for skew that salting misses: split any join partition that is still too large.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side fits in a hash table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each task of a slice reports a few kilobytes of statistics, which count towards the result size limit.
    "spark.driver.maxResultSize": "8g",
    # Those statistics arrive as a listener event, which must not be dropped when many tasks finish at once.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "1000000",
    # A scheduled run generates far more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``cores`` local threads, or on the master set by ``spark-submit`` if omitted."""
    conf = SparkConf().setAppName("tillbook").setAll(list(SPARK_SETTINGS.items()))
    if cores:
        conf.setMaster(f"local[{cores}]")
        conf.set("spark.sql.shuffle.partitions", str(cores))
        conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(cores))
    conf.setAll(list((overrides or {}).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap once per item: each thread needs its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_jobs_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run independent jobs with ``map_concurrently`` and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
