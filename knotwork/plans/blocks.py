"""Block-partitioned graphs, for iterative algorithms where processing one row per arc is too expensive.

Each block stores the incoming arcs of its vertices as a few cached arrays. A superstep cogroups those arrays
with the messages addressed to the block; see :mod:`knotwork.tasks.blocks`. Spark therefore shuffles only a few
bytes per vertex and neighbouring block, and no state passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from knotwork.plans import skew
from knotwork.plans.sizing import partitions_for, shuffle_partitions_for
from knotwork.plans.snapshots import Snapshot, loop_snapshot
from knotwork.tasks.blocks import (
    ALL_BLOCKS,
    MESSAGE_SCHEMA,
    Block,
    BlockMessage,
    dealt,
    build_block_layout,
    serialize_messages,
)

# Below this arc count, a row-based join is cheaper than starting the Python tasks for a superstep.
MIN_PACKED_ARCS = 1_000_000

# Maximum number of cells in a block's matrix, which has one row per vertex and one column per search.
MAX_BLOCK_CELLS = 4_000_000

# Maximum number of root ids that the driver sends to the tasks.
MAX_ROOTS = 1024

# Number of packed arcs that use about as much task memory as one broadcast row.
_ARCS_PER_ROW = 16

_PARCELS = from_arrow_schema(MESSAGE_SCHEMA)


def suits_blocks(arcs: Snapshot, max_degree: int) -> bool:
    """Return whether a graph is large enough to benefit from packing and satisfies :func:`fits_in_blocks`."""
    return arcs.rows >= MIN_PACKED_ARCS and fits_in_blocks(arcs, max_degree)


def fits_in_blocks(arcs: Snapshot, max_degree: int) -> bool:
    """Return whether each vertex's incoming arcs fit in a single task.

    Vertices of higher degree require joins, which can be salted. ``max_degree`` may be a loose upper bound;
    the actual degrees are computed only if it reaches the limit.
    """
    degree_limit = _ARCS_PER_ROW * skew.MAX_BROADCAST_ROWS
    if max_degree < degree_limit:
        return True
    with shuffle_partitions_for(arcs.df.sparkSession, arcs.rows):
        return (
            arcs.df.groupBy("neighbor")
            .count()
            .selectExpr("coalesce(max(count), 0)")
            .first()[0]
            < degree_limit
        )


def named(parcels: DataFrame, *names: str) -> DataFrame:
    """Filter messages to the arrays with the given names."""
    return parcels.where(f"name IN ({', '.join(map(repr, names))})")


def figure(name: str, aggregate: str = "sum") -> str:
    """Return a SQL expression that aggregates the per-block metric ``name`` across all blocks."""
    return f"coalesce({aggregate}(if(name = '{name}', figure, NULL)), 0)"


def _block_id_expr(column: str, n_blocks: int) -> str:
    return f"int(pmod(xxhash64('block', {column}), {n_blocks}))"


def _find_partition_keys(spark: SparkSession, n_blocks: int) -> tuple[int, ...]:
    """Return one shuffle key per block, each hashing to a distinct partition; raw block ids would collide."""
    keys_df = (
        spark.range(64 * n_blocks, numPartitions=1)
        .groupBy(expr(f"pmod(hash(id), {n_blocks})"))
        .min("id")
    )
    return tuple(key for _, key in sorted(keys_df.collect()))


def _shuffle_to_blocks(rows: DataFrame, slots: tuple[int, ...]) -> DataFrame:
    """Repartition rows by ``block``, adding the block's partition key as ``slot``."""
    keys_expr = f"array({', '.join(f'{slot}L' for slot in slots)})"
    slot_expr = f"explode(if(block = {ALL_BLOCKS}, {keys_expr}, array({keys_expr}[block]))) AS slot"
    return rows.selectExpr("*", slot_expr).repartition(len(slots), "slot")


@contextmanager
def _cached_by_block(parcels: DataFrame, slots: tuple[int, ...]) -> Iterator[DataFrame]:
    cached_df = (
        _shuffle_to_blocks(parcels, slots).sortWithinPartitions("slot").persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


@dataclass(frozen=True)
class Blocks:
    """A block-partitioned graph. DataFrames derived from its ``layout`` remain valid after it is unpersisted."""

    layout: DataFrame
    slots: tuple[int, ...]
    n_vertices: int

    @property
    def n_blocks(self) -> int:
        """The number of blocks."""
        return len(self.slots)

    @property
    def width(self) -> int:
        """The maximum number of values a task can store per vertex."""
        return max(1, MAX_BLOCK_CELLS * self.n_blocks // max(1, self.n_vertices))

    def batches(self, roots: Snapshot) -> list[np.ndarray]:
        """Split the ``id`` values of up to ``MAX_ROOTS`` roots into batches that can be searched together."""
        root_ids = np.array(
            sorted(row.id for row in roots.df.select("id").collect()), np.int64
        )
        return np.array_split(root_ids, math.ceil(len(root_ids) / self.width))

    def pack(self, rows: DataFrame) -> DataFrame:
        """Pack ``rows`` into per-block column arrays, partitioned and sorted by ``id``, which is renamed ``member``."""
        slots = self.slots

        def pack_columns(key: tuple, table: pa.Table) -> pa.Table:
            table, block_id = table.drop_columns(["block", "slot"]).sort_by(
                "member"
            ), slots.index(key[0].as_py())
            return serialize_messages(
                block_id,
                [
                    (
                        block_id,
                        {name: table[name].to_numpy() for name in table.column_names},
                    )
                ],
            )

        assigned_df = rows.selectExpr(
            "*", f"{_block_id_expr('id', self.n_blocks)} AS block"
        ).withColumnRenamed("id", "member")
        return (
            _shuffle_to_blocks(assigned_df, slots)
            .groupBy("slot")
            .applyInArrow(pack_columns, _PARCELS)
        )

    @contextmanager
    def holding(self, parcels: DataFrame) -> Iterator[Blocks]:
        """Shuffle the messages in ``parcels`` once and cache them with the layout for reuse across supersteps."""
        with _cached_by_block(parcels, self.slots) as cached_messages:
            # A union of co-partitioned DataFrames preserves their partitioning, so neither is shuffled again.
            yield replace(self, layout=self.layout.union(cached_messages))

    def step(
        self,
        parcels: DataFrame,
        func: Callable[[Block], Iterable[BlockMessage]],
        arcs: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each block and return the messages it emits. Set ``arcs`` to include the block's arcs."""
        return self.table(
            parcels,
            lambda block: serialize_messages(block.number, func(block)),
            _PARCELS,
            arcs,
        )

    def table(
        self,
        parcels: DataFrame,
        func: Callable[[Block], pa.Table],
        schema: str | StructType,
        arcs: bool = False,
    ) -> DataFrame:
        """Like :meth:`step`, but ``func`` returns regular rows, about one per vertex."""
        slots = self.slots

        def process_block(key: tuple, layout: pa.Table, messages: pa.Table) -> pa.Table:
            return func(
                Block(slots.index(key[0].as_py()), len(slots), [layout, messages])
            )

        grouped_messages = _shuffle_to_blocks(parcels, slots).groupBy("slot")
        return (
            self._needed(arcs)
            .groupBy("slot")
            .cogroup(grouped_messages)
            .applyInArrow(process_block, schema)
        )

    def stream(
        self,
        parcels: DataFrame,
        func: Callable[[Block], Iterable[pa.RecordBatch]],
        schema: str,
        arcs: bool = False,
    ) -> DataFrame:
        """Like :meth:`table`, for output too large for task memory. Shuffles the layout, so use it as a final step."""
        slots = self.slots

        def process_block(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from func(Block(slots.index(key[0].as_py()), len(slots), batches))

        combined_df = self._needed(arcs).drop("slot").union(parcels)
        return (
            _shuffle_to_blocks(combined_df, slots)
            .groupBy("slot")
            .applyInArrow(process_block, schema)
        )

    def nothing(self) -> DataFrame:
        """Return an empty message DataFrame, for an initial superstep that needs only the layout."""
        return self.layout.sparkSession.createDataFrame(MESSAGE_SCHEMA.empty_table())

    def _needed(self, arcs: bool) -> DataFrame:
        layout_df = (
            self.layout if arcs else self.layout.where("NOT startswith(name, 'arc_')")
        )
        return layout_df.toDF(*MESSAGE_SCHEMA.names, "slot")


@contextmanager
def cached_blocks(
    arcs: Snapshot, vertices: Snapshot, n_blocks: int | None = None
) -> Iterator[Blocks]:
    """Partition a graph into blocks, caching them and tuning shuffle partitions for the duration of the context.

    Args:
        arcs: ``id, neighbor`` and any other non-null numeric columns, exposed to a block as ``arc_<column>``.
        vertices: the ``id`` of every vertex and any other non-null numeric columns, which keep their names.
        n_blocks: the number of blocks. Defaults to the partition count for a graph of this size.
    """
    spark = arcs.df.sparkSession
    n_rows = arcs.rows + vertices.rows
    n_blocks = n_blocks or partitions_for(spark, n_rows)
    slots = _find_partition_keys(spark, n_blocks)
    arcs_df = arcs.df.selectExpr("*", f"{_block_id_expr('id', n_blocks)} AS home")
    arc_schema = to_arrow_schema(arcs_df.schema)

    def build_layout(key: tuple, members: pa.Table, incoming: pa.Table) -> pa.Table:
        block = Block(slots.index(key[0].as_py()), n_blocks, [incoming])
        block_arcs = (
            pa.table({name: block[name] for name in arc_schema.names})
            if incoming
            else arc_schema.empty_table()
        )
        block_vertices = members.drop_columns(["block", "slot"]).drop_null()
        return serialize_messages(
            block.number,
            build_block_layout(block.number, n_blocks, block_vertices, block_arcs),
        )

    with shuffle_partitions_for(spark, n_rows):
        # Each block responds to every other block, so it must exist even if it has no vertices.
        block_ids_df = spark.range(n_blocks, numPartitions=1).selectExpr(
            "int(id) AS block"
        )
        members = vertices.df.selectExpr(
            "*", f"{_block_id_expr('id', n_blocks)} AS block"
        )
        members = _shuffle_to_blocks(
            members.unionByName(block_ids_df, allowMissingColumns=True), slots
        ).groupBy("slot")
        incoming = arcs_df.selectExpr(
            "*", f"{_block_id_expr('neighbor', n_blocks)} AS block"
        ).coalesce(n_blocks)
        incoming = _shuffle_to_blocks(
            incoming.mapInArrow(partial(dealt, n_blocks=n_blocks), _PARCELS), slots
        ).groupBy("slot")
        base_layout = loop_snapshot(
            members.cogroup(incoming).applyInArrow(build_layout, _PARCELS)
        ).df
        blocks = Blocks(
            _shuffle_to_blocks(named(base_layout, "id"), slots), slots, vertices.rows
        )
        routes = loop_snapshot(
            blocks.step(named(base_layout, "wanted"), Block.routed)
        ).df
        with _cached_by_block(
            base_layout.where("name != 'wanted'").union(routes), slots
        ) as layout:
            yield replace(blocks, layout=layout)
