"""Ranking and prefix sums that avoid sorting an entire table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import Snapshot, snapshot

# Target number of ids per hash bucket when assigning ranks.
_BUCKET_ROWS = 1_000_000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group, sorted by ``order_by``, with a 1-based ``rank`` column.

    Spark pushes limits of up to 1000 below the shuffle, so even a very large group shuffles
    only ``limit`` rows per input partition.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS rank"
    return df.selectExpr("*", rank_expr).where(f"rank <= {limit}")


def with_prefix_sum(
    df: DataFrame,
    value_expr: str,
    bucket_expr: str,
    order_by: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_expr`` over the preceding rows with the same ``keys``.

    Rows are ordered by ``bucket_expr`` and then by ``order_by``. Buckets are summed independently and
    only their totals are combined in a single task, so ``bucket_expr`` should bound both the number
    and the size of the buckets. ``df`` is read twice.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bucket_keys = [*keys, "bucket"]
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    bucketed_df = df.selectExpr("*", f"{bucket_expr} AS bucket")
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(expr(f"sum({value_expr}) AS total"))
        .selectExpr(
            *bucket_keys,
            f"sum(total) OVER ({partition_clause} ORDER BY bucket {preceding_frame}) AS bucket_start",
        )
    )
    bucket_sum_expr = f"sum({value_expr}) OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY {order_by} {preceding_frame})"
    return (
        lookup_join(bucketed_df, snapshot(offsets_df), bucket_keys)
        .selectExpr(
            "*",
            f"coalesce(bucket_start, 0) + coalesce({bucket_sum_expr}, 0) AS total_before",
        )
        .drop("bucket", "bucket_start")
    )


def assign_ranks(ids: Snapshot, together: str = "id") -> Snapshot:
    """Assign each distinct id a consecutive 1-based ``rank``, in an arbitrary but deterministic order.

    Ids with the same value of the grouping expression ``together`` get adjacent ranks and are sorted in one task.
    """
    bucket_expr = f"pmod(xxhash64(together), {ids.rows // _BUCKET_ROWS + 1})"
    with shuffle_partitions_for(ids.df.sparkSession, ids.rows):
        indexed_df = with_prefix_sum(
            ids.df.selectExpr("id", f"{together} AS together"),
            "1",
            bucket_expr,
            "together, id",
        )
        return snapshot(indexed_df.selectExpr("id", "total_before + 1 AS rank"))
