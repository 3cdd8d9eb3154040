"""SparkSession configuration, and helpers for caching and running jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Required for correct results. If a JSON object has duplicate keys, the last value is used.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning only, so values set by the deployment take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Tasks that write to only a few partitions keep a writer open for each and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Each Arrow batch sent to Python has several copies outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Partition discovery defaults to one listing task per directory. One per core is faster.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MIN_LISTING_TASKS = 16

Result = TypeVar("Result")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the project settings to an existing session and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    listing_parallelism = max(spark.sparkContext.defaultParallelism, MIN_LISTING_TASKS)
    for key, value in (
        PREFERRED_SETTINGS | {LISTING_TASKS: listing_parallelism}
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_session(app_name: str = "footfall") -> SparkSession:
    """Return a configured session. Master, memory and storage settings come from the deployment."""
    return configure(SparkSession.builder.appName(app_name).getOrCreate())


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a session with this session's config plus overrides that don't affect other jobs."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, str(value))
    return session


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but persists to executor disk only, for data too large to fit in memory."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def side_by_side(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently so that a small job does not leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
