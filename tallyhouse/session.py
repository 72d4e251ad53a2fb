"""Spark session setup for the CLI. Jobs can also run on any other session."""

import re
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Feeds are many tiny files or a few highly compressed ones; a low open cost splits both better.
    "spark.sql.files.openCostInBytes": "512k",
    # Clean up checkpoints that no DataFrame references. Long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load has more distinct stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SMALL_SCAN_BYTES = 2**24

# Reference-count ``small_scans`` contexts per session; the last to exit restores the setting.
_SMALL_SCANS_LOCK = threading.Lock()
_SMALL_SCANS_REF_COUNTS: Counter[SparkSession] = Counter()
_SMALL_SCANS_EXIT_STACKS: dict[SparkSession, ExitStack] = {}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and sizing are left to the deployment."""
    builder = SparkSession.builder.appName("tallyhouse")
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file scan partitions at 16 MB. Contexts may overlap across threads."""
    with _SMALL_SCANS_LOCK:
        if not _SMALL_SCANS_REF_COUNTS[spark]:
            max_bytes = min(
                _bytes(spark.conf.get(_MAX_PARTITION_BYTES_KEY)), _SMALL_SCAN_BYTES
            )
            stack = ExitStack()
            stack.enter_context(
                session_settings(spark, {_MAX_PARTITION_BYTES_KEY: str(max_bytes)})
            )
            _SMALL_SCANS_EXIT_STACKS[spark] = stack
        _SMALL_SCANS_REF_COUNTS[spark] += 1
    try:
        yield
    finally:
        with _SMALL_SCANS_LOCK:
            _SMALL_SCANS_REF_COUNTS[spark] -= 1
            if not _SMALL_SCANS_REF_COUNTS[spark]:
                del _SMALL_SCANS_REF_COUNTS[spark]
                _SMALL_SCANS_EXIT_STACKS.pop(spark).close()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the runtime broadcast join threshold in bytes, or -1 if broadcasting is disabled."""
    adaptive_threshold = spark.conf.get(
        "spark.sql.adaptive.autoBroadcastJoinThreshold", None
    )
    return _bytes(
        adaptive_threshold or spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _bytes(size_string: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", size_string.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
