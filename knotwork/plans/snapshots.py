"""Checkpointed DataFrames with row counts and observed metrics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from knotwork.plans.workspace import checkpoint_root

_UNBOUNDED_PARTITIONS = 2**31 - 1


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame checkpointed to shared storage, with metrics collected during the write.

    ``rows`` is the exact row count, or an upper bound after filtering or deduplication. All broadcast
    and shuffle sizing decisions use it instead of optimizer estimates.
    """

    df: DataFrame
    rows: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    def select(self, *expressions: str) -> Snapshot:
        """Project or rename columns. The expressions must preserve the row count."""
        return replace(self, df=self.df.selectExpr(*expressions))

    def where(self, condition: str) -> Snapshot:
        """Filter rows by a SQL condition."""
        return replace(self, df=self.df.where(condition))

    def distinct(self, *columns: str) -> Snapshot:
        """Select the given columns and deduplicate the rows."""
        return replace(self, df=self.df.select(*columns).distinct())

    def digest(self) -> str:
        """Return an order-independent fingerprint of the rows, which must be distinct."""
        return self.df.selectExpr(
            "concat_ws(':', count(*), bit_xor(xxhash64(*)))"
        ).first()[0]


def snapshot(df: DataFrame, **metrics: str) -> Snapshot:
    """Checkpoint ``df``, computing its row count and the aggregate ``metrics`` in the same pass.

    This uses a reliable checkpoint, so the result survives executor loss. Metrics are collected in
    the job's final stage, where Spark counts a retried task only once.
    """
    checkpoint_root(df.sparkSession)
    observation = Observation()
    aggregates = [
        expr(f"{sql} AS {name}")
        for name, sql in {"n_rows": "count(*)", **metrics}.items()
    ]
    # This coalesce merges no partitions; it only drops the checkpoint's partitioning metadata. With that
    # metadata, a cached plan over the checkpoint is not matched when a query references it more than once.
    checkpointed_df = (
        df.observe(observation, *aggregates)
        .coalesce(_UNBOUNDED_PARTITIONS)
        .checkpoint()
    )
    observed_metrics = dict(observation.get)
    return Snapshot(checkpointed_df, observed_metrics.pop("n_rows"), observed_metrics)


def loop_snapshot(df: DataFrame, **metrics: str) -> Snapshot:
    """Like :func:`snapshot`, for iterative state that is self-joined on each iteration.

    A checkpoint inherits its plan's size estimate and a self-join squares it, so after about twenty
    iterations the optimizer would spend most of its time multiplying huge numbers. Caching the
    DataFrame first replaces the estimate with the measured size.
    """
    df.persist()
    try:
        return snapshot(df, **metrics)
    finally:
        df.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, using a balanced tree of unions."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
