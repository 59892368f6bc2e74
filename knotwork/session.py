"""A Spark session tuned for iterative graph jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Clean up unreferenced checkpoints so that long iterative jobs do not fill the checkpoint directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    # Iterative jobs reuse the same generated code, which the default 100-entry codegen cache would evict.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each sort and aggregation allocates at least one memory page per task, up to 64 MB each by default.
    "spark.buffer.pageSize": "4m",
    # Both features add overhead to every query plan, and iterative jobs build hundreds of plans.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``SETTINGS`` and ``overrides``."""
    builder = SparkSession.builder.appName("knotwork").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
