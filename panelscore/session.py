"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and housekeeping. Results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A panel has about 70 year partitions, which are faster to list on the driver than in a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Fit one sketch per indicator and year in the hash table to avoid sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # The generated code for a 70-column projection is too large to JIT-compile as one method.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Data is small in local mode, so use smaller partitions to keep all cores busy.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.buffer.pageSize": "4m",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Exceeds the number of years in a panel. A task that hits the limit sorts its remaining rows.
_MAX_FILE_WRITERS = 100
_UNSORTED_WRITE_COUNTS: Counter[SparkSession] = Counter()
_WRITE_COUNT_LOCK = threading.Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``settings``.

    Runs in local mode if ``local_cores`` is given. Otherwise ``spark-submit`` sets the master.
    """
    options = dict(RECOMMENDED_SETTINGS)
    if local_cores:
        options["spark.master"] = f"local[{local_cores}]"
        options["spark.sql.shuffle.partitions"] = str(local_cores)
        options.update(LOCAL_SETTINGS)
    options.update(settings or {})
    return SparkSession.builder.appName("panelscore").config(map=options).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    The steps inherit the caller's job group and scheduler pool. If one fails, its exception is
    raised after the others have finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so partitioned writes avoid sorting and spilling.

    The setting is reference-counted and unset when the last context exits. A value set by the
    user is left unchanged.
    """
    with _WRITE_COUNT_LOCK:
        owns_setting = (
            spark in _UNSORTED_WRITE_COUNTS
            or spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(MAX_FILE_WRITERS_SETTING, _MAX_FILE_WRITERS)
            _UNSORTED_WRITE_COUNTS[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _WRITE_COUNT_LOCK:
                _UNSORTED_WRITE_COUNTS[spark] -= 1
                if not _UNSORTED_WRITE_COUNTS[spark]:
                    del _UNSORTED_WRITE_COUNTS[spark]
                    spark.conf.unset(MAX_FILE_WRITERS_SETTING)
