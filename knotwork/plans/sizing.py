"""Shuffle partition sizing based on row counts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Below the minimum, task startup overhead dominates; above the maximum, tasks risk spilling.
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 4_000_000

# Above this count, the overhead of many tiny shuffle blocks outweighs the cost of spilling.
MAX_PARTITIONS = 100_000

# When row counts are known, partitioning, broadcasts and salting are chosen up front, so adaptive
# re-planning adds nothing and would reshuffle the cached arcs. Each step is planned once, regardless
# of size, and its generated code can be reused by the next iteration.
_FIXED_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # A small broadcast may wait on a long upstream stage, which should not cause a timeout.
    "spark.sql.broadcastTimeout": "-1",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count to use for ``n_rows`` narrow rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_TASK_ROWS)
    )
    return max(1, parallelism, min(math.ceil(n_rows / MAX_TASK_ROWS), MAX_PARTITIONS))


def shuffle_partitions_for(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Run the enclosed actions with shuffle partitions sized for about ``n_rows`` rows.

    A graph job processes tables of very different sizes, so no single session-wide
    partition count fits them all. The previous session settings are restored on exit.
    """
    n_partitions = str(partitions_for(spark, n_rows))
    return session_settings(
        spark, {"spark.sql.shuffle.partitions": n_partitions, **_FIXED_SHUFFLE_SETTINGS}
    )


def default_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Run the enclosed actions with the session's partition count, for inputs of unknown size.

    Edges compress so well that adaptive execution would coalesce them into too few partitions for
    downstream steps, so the minimum partition size is lowered to about ``MIN_TASK_ROWS`` edges.
    """
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "200k"}
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings to the session for the duration of a ``with`` block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
