"""Spark sessions for command-line jobs and local mode."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative, batched and streaming jobs rerun the same plans; at the default cache size Spark would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Without its native library, Hadoop spawns a process for each local file it creates, and another for the
# file's checksum. That overhead dominates partitioned writes, so skip checksums and use the cheaper vfork.
_VFORK_JVM_OPTION = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)
_LOCAL_CONF = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.driver.defaultJavaOptions": f"{_VFORK_JVM_OPTION} -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def job_session(name: str) -> SparkSession:
    """Get or create a session, leaving the master and resource settings to spark-submit."""
    return SparkSession.builder.appName(name).config(map=_COMMON_CONF).getOrCreate()


def create_local_session(
    cores: int = 8, memory: str = "8g", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with the given cores and driver memory."""
    resource_conf = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("shelfmeter")
    return builder.config(
        map={**_COMMON_CONF, **_LOCAL_CONF, **resource_conf, **(extra_conf or {})}
    ).getOrCreate()


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
