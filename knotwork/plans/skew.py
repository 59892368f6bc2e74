"""Skew-tolerant joins and group aggregations."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from knotwork.plans.snapshots import Snapshot, loop_snapshot, snapshot

# Maximum number of rows to broadcast. Rows have a few numeric columns, so this is tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# A key with more rows than this is split into salt buckets of about this size.
HOT_KEY_ROWS = 100_000

# The hot key list is broadcast, so it is limited to the most frequent keys. Any other key is joined
# unsalted and accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_PART = 100

# Data types that Spark cannot hash.
_UNHASHABLE_TYPE_PATTERN = re.compile(r"map<|\bvariant\b")


@dataclass(frozen=True)
class Salting:
    """Splits the hot keys of an equi-join into salt buckets, using ``column`` as an extra join key.

    ``hot`` lists the hot keys as ``key_hash, n_parts``, or is ``None`` if there are none. It only
    affects partitioning: the join result is the same regardless of which keys are listed.
    """

    keys: tuple[str, ...] = ()
    hot: DataFrame | None = None
    column: str = "salt"

    @classmethod
    def probe(
        cls, keys_df: DataFrame, part_rows: int | None = None, column: str = "salt"
    ) -> Salting:
        """Sample ``keys_df`` to detect keys that occur more than ``part_rows`` times."""
        part_rows = part_rows or HOT_KEY_ROWS
        fraction = min(1.0, _SAMPLES_PER_PART / part_rows)
        grouped_sample = (
            keys_df.sample(fraction, seed=0)
            .selectExpr("xxhash64(*) AS key_hash")
            .groupBy("key_hash")
        )
        salt_counts = grouped_sample.agg(
            expr(f"int(ceil(count(*) / {fraction * part_rows}D)) AS n_parts")
        )
        return cls._of_parts(keys_df, salt_counts, column)

    @classmethod
    def of_counts(cls, counts: Snapshot, key: str) -> Salting:
        """Detect hot keys without sampling, using ``n_uses`` per ``key`` and the ``max_uses`` metric."""
        if (counts.metrics["max_uses"] or 0) <= HOT_KEY_ROWS:
            return cls()
        salt_counts = counts.select(
            f"xxhash64({key}) AS key_hash",
            f"int(ceil(n_uses / {HOT_KEY_ROWS})) AS n_parts",
        )
        return cls._of_parts(counts.df.select(key), salt_counts.df, "salt")

    @classmethod
    def _of_parts(
        cls, keys_df: DataFrame, salt_counts: DataFrame, column: str
    ) -> Salting:
        hot_keys = snapshot(
            salt_counts.where("n_parts > 1")
            .orderBy(desc("n_parts"))
            .limit(MAX_HOT_KEYS)
        )
        # Equal values of different numeric types hash differently, so cast both sides to the types in keys_df.
        cast_exprs = (
            f"try_cast({field.name} AS {field.dataType.simpleString()})"
            for field in keys_df.schema
        )
        return cls(tuple(cast_exprs), hot_keys.df if hot_keys.rows else None, column)

    @property
    def columns(self) -> list[str]:
        """The salt columns to add to the join keys when joining the salted and replicated sides."""
        return [] if self.hot is None else [self.column]

    def spread(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Salt hot-key rows by hashing their values, or only the ``by`` columns, so task retries are deterministic."""
        hash_columns = by or [
            name
            for name, dtype in df.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        hash_args = ", ".join(f"`{name}`" for name in hash_columns)
        return self._with_salt(
            df, f"coalesce(int(pmod(xxhash64({hash_args}), n_parts)), 0)"
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per salt value."""
        return self._with_salt(df, "explode(sequence(0, coalesce(n_parts, 1) - 1))")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys. Requires at least one hot key."""
        non_hot_df, hot_df = (
            self._against_hot(df, how).drop("key_hash")
            for how in ("left_anti", "left_semi")
        )
        return non_hot_df, hot_df

    def _with_salt(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if self.hot is None:
            return df
        return (
            self._against_hot(df, "left")
            .selectExpr("*", f"{salt_expr} AS {self.column}")
            .drop("key_hash", "n_parts")
        )

    def _against_hot(self, df: DataFrame, how: str) -> DataFrame:
        hashed_df = df.selectExpr("*", f"xxhash64({', '.join(self.keys)}) AS key_hash")
        return hashed_df.join(broadcast(self.hot), "key_hash", how)


def lookup_join(
    df: DataFrame,
    lookup: Snapshot,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    salting: Salting | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    A lookup table within the broadcast limit is broadcast. A larger one uses a shuffle join with
    salted hot keys. Identical rows get the same salt, so callers should merge duplicates first.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_like: some or all of the join key columns, with the same hot values as ``df``. Sampling
            it for hot keys avoids evaluating an expensive ``df`` twice.
        salting: precomputed hot keys, if available.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if lookup.rows <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup.df), join_keys, how)
    salting = salting or Salting.probe(
        df.select(*join_keys) if keys_like is None else keys_like
    )
    # A shuffle hash join avoids sorting df, but each partition of the lookup table must fit in memory.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_hint = (
        "shuffle_hash" if lookup.rows <= n_partitions * MAX_BROADCAST_ROWS else "merge"
    )
    replicated_df = salting.replicate(lookup.df).hint(join_hint)
    return (
        salting.spread(df)
        .join(replicated_df, [*join_keys, *salting.columns], how)
        .drop(*salting.columns)
    )


def join_endpoint_attributes(
    edges: DataFrame, vertices: Snapshot, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the ``columns`` of both endpoints onto each edge, as ``src_<column>`` and ``dst_<column>``."""
    joined_df = edges
    for endpoint in ("src", "dst"):
        attributes = vertices.select(
            f"id AS {endpoint}", *(f"{name} AS {endpoint}_{name}" for name in columns)
        )
        joined_df = lookup_join(
            joined_df, attributes, endpoint, how, keys_like=edges.select(endpoint)
        )
    return joined_df


def prefilter_by_keys(table: Snapshot, keys: Snapshot) -> Snapshot:
    """Filter a large table to the rows matching a small set of distinct ``keys`` before joining on them.

    This costs one scan and avoids shuffling the full table in the join. The table is returned
    unchanged if it is already small enough to broadcast or if there are too many keys.
    """
    if table.rows <= MAX_BROADCAST_ROWS or keys.rows > MAX_BROADCAST_ROWS:
        return table
    return snapshot(lookup_join(table.df, keys, keys.df.columns, "left_semi"))


def salt_both_sides(
    left: Snapshot, right: Snapshot, key: str, part_rows: int | None = None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt two deduplicated tables whose join key may be skewed on either or both sides.

    Each side gets its own salt and is replicated across the other side's salt values. This splits a
    hot key's matches across a grid of cells, each with about ``part_rows`` rows from each side.

    Returns:
        Both salted DataFrames, and the salt columns that together with ``key`` identify a cell.
    """
    part_rows = part_rows or HOT_KEY_ROWS
    left_salting, right_salting = (
        (
            Salting.probe(side.df.select(key), part_rows, column)
            if side.rows > part_rows
            else Salting()
        )
        for side, column in ((left, "left_salt"), (right, "right_salt"))
    )
    left_df = right_salting.replicate(left_salting.spread(left.df))
    right_df = left_salting.replicate(right_salting.spread(right.df))
    return left_df, right_df, [*left_salting.columns, *right_salting.columns]


def salted_grid_join(
    left: Snapshot, right: Snapshot, key: str, part_rows: int | None = None
) -> DataFrame:
    """Inner-join two tables after salting them with :func:`salt_both_sides`."""
    left_df, right_df, salt_columns = salt_both_sides(left, right, key, part_rows)
    return left_df.join(right_df.hint("merge"), [key, *salt_columns]).drop(
        *salt_columns
    )


def with_group_totals(
    df: DataFrame, n_rows: int, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add per-group aggregate columns to a DataFrame of at most ``n_rows`` rows.

    A window function needs only one shuffle but processes each group in a single task. Unless the
    whole table is small enough to broadcast, hot groups are therefore aggregated separately and
    joined back. The ``keys`` must not be null.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    window_exprs = [f"{sql} {window} AS {name}" for name, sql in aggregates.items()]
    salting = Salting()
    if n_rows > MAX_BROADCAST_ROWS:
        df = snapshot(df).df
        salting = Salting.probe(df.select(*keys))
    if salting.hot is None:
        return df.selectExpr("*", *window_exprs)
    non_hot_df, hot_df = salting.split(df)
    hot_totals = hot_df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return non_hot_df.selectExpr("*", *window_exprs).unionByName(
        lookup_join(hot_df, loop_snapshot(hot_totals), keys)
    )
