"""The task-local view of a graph block (partition), and the messages that blocks exchange.

A vertex is identified by its index in the block's sorted ids. The vertices with an arc into the block are
its *sources*, ordered by their own block and then by id. Sender and receiver both know that order, so a
message needs no ids, and holds each vertex's value once regardless of how many of its arcs enter the block.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each row holds either an array in ``data``, or a scalar in ``figure`` so that Spark can aggregate it.
MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "name": pa.string(),
        "dtype": pa.string(),
        "stored_as": pa.string(),
        "shape": pa.list_(pa.int64()),
        "data": pa.binary(),
        "figure": pa.float64(),
    }
)

# Approximate number of arcs that a task processes at a time, which bounds its memory use.
MAX_VISITS_PER_BATCH = 500_000

# A destination block and a payload of named arrays or scalars.
BlockMessage = tuple[int, dict[str, np.ndarray | float]]

# The destination of a message that is broadcast to every block.
ALL_BLOCKS = -1


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast a signed integer array to the smallest dtype that holds its values."""
    if values.dtype.kind != "i" or not values.size:
        return values
    return values.astype(
        np.min_scalar_type(min(int(values.min()), -1 - int(values.max()))), copy=False
    )


def serialize_messages(sender: int, messages: Iterable[BlockMessage]) -> pa.Table:
    """Serialize messages to an Arrow table. Arrays are byte-shuffled first, which greatly improves compression."""
    rows = []
    for block, payload in messages:
        for name, values in payload.items():
            row = {"block": block, "sender": sender, "name": name}
            if np.ndim(values):
                downcast = _downcast_integers(values)
                byte_planes = (
                    downcast.ravel()
                    .view(np.uint8)
                    .reshape(-1, downcast.itemsize)
                    .T.ravel()
                )
                row |= {
                    "dtype": values.dtype.str,
                    "stored_as": downcast.dtype.str,
                    "shape": values.shape,
                }
                row["data"] = pa.compress(byte_planes, "zstd", True)
            else:
                row["figure"] = float(values)
            rows.append(row)
    return pa.Table.from_pylist(rows, MESSAGE_SCHEMA)


def _deserialize_array(row: dict) -> np.ndarray:
    values = np.empty(row["shape"], row["stored_as"])
    if values.size:
        byte_planes = np.frombuffer(
            pa.decompress(row["data"], values.nbytes, "zstd"), np.uint8
        )
        for byte_offset, plane in enumerate(byte_planes.reshape(values.itemsize, -1)):
            values.reshape(-1).view(np.uint8)[byte_offset :: values.itemsize] = plane
    return values.astype(row["dtype"], copy=False)


def sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum ``values`` by group, preserving their dtype so that integer sums stay exact."""
    sums = np.zeros(n_groups, values.dtype)
    np.add.at(sums, groups, values)
    return sums


def _find_indices(
    lookup_ids: pa.ChunkedArray | np.ndarray, ids: np.ndarray
) -> np.ndarray:
    indices = pc.index_in(lookup_ids, pa.array(ids))
    if indices.null_count:
        raise ValueError("both ends of every arc must be among the vertices")
    return indices.to_numpy()


def indices_by_group(groups: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Return the indices of each group's entries, in their original order."""
    order = np.argsort(groups.astype(np.min_scalar_type(n_groups)), kind="stable")
    return np.split(order, np.cumsum(np.bincount(groups, minlength=n_groups))[:-1])


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    chunk, n_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        n_rows += batch.num_rows
        if n_rows >= MAX_VISITS_PER_BATCH:
            yield pa.Table.from_batches(chunk)
            chunk, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(chunk)


def dealt(arcs: Iterable[pa.RecordBatch], n_blocks: int) -> Iterator[pa.RecordBatch]:
    """Partition arcs by ``block`` and serialize them for the shuffle. Sorting by id improves compression."""
    for chunk in _chunk_batches(arcs):
        order = np.argsort(chunk["id"].to_numpy())
        columns = {name: chunk[name].to_numpy()[order] for name in chunk.column_names}
        partitions = enumerate(indices_by_group(columns.pop("block"), n_blocks))
        messages = (
            (block, {name: columns[name][idx] for name in columns})
            for block, idx in partitions
            if len(idx)
        )
        yield from serialize_messages(0, messages).to_batches()


def build_block_layout(
    number: int, n_blocks: int, vertices: pa.Table, arcs: pa.Table
) -> Iterator[BlockMessage]:
    """Sort a block's vertices and incoming arcs, and request its source ids from each block as ``wanted``."""
    vertices, source_ids = vertices.sort_by("id"), arcs["id"].to_numpy()
    targets = _find_indices(arcs["neighbor"], vertices["id"].to_numpy())
    arcs_by_block = indices_by_group(arcs["home"].to_numpy(), n_blocks)
    arc_counts = []
    for source_block, indices in enumerate(arcs_by_block):
        unique_ids, source_indices, n_arcs = np.unique(
            source_ids[indices], return_inverse=True, return_counts=True
        )
        indices[:] = indices[
            np.argsort(source_indices * len(vertices) + targets[indices])
        ]
        arc_counts.append(n_arcs.astype(np.int32))
        yield source_block, {"wanted": unique_ids}
    order = np.concatenate(arcs_by_block)
    arc_attrs = arcs.drop_columns(["home", "id", "neighbor"])
    yield number, {name: vertices[name].to_numpy() for name in vertices.column_names}
    yield number, {
        "arc_target": targets[order],
        "arc_counts": np.concatenate(arc_counts),
    }
    yield number, {
        f"arc_{name}": arc_attrs[name].to_numpy()[order]
        for name in arc_attrs.column_names
    }


class Block:
    """A block's local and received arrays, accessed by name.

    Attributes:
        number: the index of this block among the ``n_blocks``.
    """

    def __init__(
        self, number: int, n_blocks: int, tables: Iterable[pa.Table | pa.RecordBatch]
    ) -> None:
        self.number, self.n_blocks = number, n_blocks
        self._rows, self._arrays = defaultdict(list), {}
        for row in sorted(
            (row for table in tables for row in table.to_pylist()),
            key=lambda row: row["sender"],
        ):
            self._rows[row["name"]].append(row)

    def __len__(self) -> int:
        return self._rows["id"][0]["shape"][0]

    def __contains__(self, name: str) -> bool:
        return bool(self._rows[name])

    def __getitem__(self, name: str) -> np.ndarray:
        """Return all arrays with this name, concatenated in sender order."""
        if name not in self._arrays:
            parts = list(self.parts(name))
            self._arrays[name] = parts[0] if len(parts) == 1 else np.concatenate(parts)
        return self._arrays[name]

    def parts(self, name: str) -> Iterator[np.ndarray]:
        """Lazily deserialize the arrays with this name, in sender order."""
        return map(_deserialize_array, self._rows[name])

    def sizes(self, name: str) -> list[int]:
        """Return the lengths of the arrays with this name, in sender order."""
        return [row["shape"][0] for row in self._rows[name]]

    def figure(self, name: str) -> float:
        """Return the sum of the scalars with this name."""
        return sum(row["figure"] for row in self._rows[name])

    def count(self, prefix: str) -> int:
        """Return the number of arrays named ``<prefix>0``, ``<prefix>1`` and so on."""
        return next(
            index for index in itertools.count() if f"{prefix}{index}" not in self
        )

    def keep(self, **payload: np.ndarray | float) -> BlockMessage:
        """Return a message of arrays or scalars addressed to this block."""
        return self.number, payload

    def places(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``ids`` of this block's vertices, and their local indices."""
        matches = np.flatnonzero(np.isin(ids, self["id"]))
        return matches, np.searchsorted(self["id"], ids[matches])

    def routed(self) -> Iterator[BlockMessage]:
        """Build the routing table by mapping the ``wanted`` ids from each block to local vertex indices."""
        yield self.keep(
            route=_find_indices(self["wanted"], self["id"]),
            route_ends=np.cumsum(self.sizes("wanted")),
        )

    def _routes(self) -> Iterator[tuple[int, np.ndarray]]:
        return enumerate(np.split(self["route"], self["route_ends"][:-1]))

    def offer(self, **columns: np.ndarray) -> Iterator[BlockMessage]:
        """Send every vertex's values to its neighbours' blocks, which receive one entry per source."""
        for block, route in self._routes():
            yield block, {name: values[route] for name, values in columns.items()}

    def amend(
        self, vertex_mask: np.ndarray, **columns: np.ndarray
    ) -> Iterator[BlockMessage]:
        """Like :meth:`offer`, but send a sparse update for only the vertices in ``vertex_mask``."""
        for block, route in self._routes():
            indices = np.flatnonzero(vertex_mask.take(route))
            yield block, {
                "amended": indices,
                **{name: values[route[indices]] for name, values in columns.items()},
            }

    def amended(self, offer_name: str) -> np.ndarray:
        """Return the source indices updated by :meth:`amend`, given the name of any array sent by :meth:`offer`."""
        return self["amended"] + np.repeat(
            np.cumsum([0, *self.sizes(offer_name)[:-1]]), self.sizes("amended")
        )

    def revise(
        self, name: str, vertex_mask: np.ndarray, values: np.ndarray
    ) -> Iterator[BlockMessage]:
        """Like :meth:`amend`, but send a bitmap of sources, which is smaller than indices when many are selected."""
        for block, route in self._routes():
            route_mask = vertex_mask.take(route)
            yield block, {
                name: values[route[route_mask]],
                f"has_{name}": np.packbits(route_mask),
            }

    def revised(self, name: str, offer_name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the source indices and values from :meth:`revise`, given the name of any :meth:`offer` array."""
        masks = [
            np.unpackbits(bits, count=n)
            for bits, n in zip(self.parts(f"has_{name}"), self.sizes(offer_name))
        ]
        return np.flatnonzero(np.concatenate(masks).view(bool)), np.concatenate(
            list(self.parts(name))
        )

    def arcs_from(self, sources: np.ndarray) -> np.ndarray:
        """Return the indices of the outgoing arcs of ``sources``."""
        counts = self["arc_counts"][sources]
        return np.repeat(
            np.cumsum(self["arc_counts"])[sources] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())

    def along_arcs(self, source_values: np.ndarray) -> np.ndarray:
        """Expand per-source values to per-arc values, aligned with ``arc_target``."""
        return np.repeat(source_values, self["arc_counts"])

    def arcs_by_target(self, vertex_mask: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the indices of the arcs into ``vertex_mask``, in batches that keep each target's arcs together."""
        arcs = np.flatnonzero(vertex_mask[self["arc_target"]])
        targets = self["arc_target"][arcs]
        batch_by_vertex = (
            np.cumsum(np.bincount(targets)) // MAX_VISITS_PER_BATCH
        ).astype(np.uint16)
        batch_by_arc = batch_by_vertex[targets]
        for batch_id in np.unique(batch_by_vertex):
            if len(indices := np.flatnonzero(batch_by_arc == batch_id)):
                yield arcs[indices]

    def spread(
        self,
        frontier: np.ndarray,
        indices: np.ndarray,
        lookup: np.ndarray | None = None,
    ) -> Iterator[BlockMessage]:
        """Send the non-zero cells of ``frontier``, which has one row per vertex in ``indices``, to neighbours' blocks.

        If ``lookup`` is given, each cell is a 1-based index into it, and the referenced row is sent instead.
        """
        row_by_vertex = np.full(len(self), -1, np.int32)
        row_by_vertex[indices] = np.arange(len(indices))
        for block, route in self._routes():
            rows = row_by_vertex.take(route)
            cells = frontier.take(rows[rows >= 0], axis=0).ravel()
            is_nonzero = cells != 0
            cells = cells.take(np.flatnonzero(is_nonzero))
            yield block, {
                "n_sources": len(route),
                "sending": np.packbits(rows >= 0),
                "filled": np.packbits(is_nonzero),
            }
            yield block, {"cells": cells if lookup is None else lookup[cells - 1]}

    def arrivals(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Propagate :meth:`spread` messages along the arcs, yielding row-major target cell indices and values."""
        arc_ends = np.cumsum(self["arc_counts"])
        source_offset = 0
        messages = zip(
            self._rows["n_sources"], *map(self.parts, ("sending", "filled", "cells"))
        )
        for count_row, source_bitmap, cell_bitmap, cells in messages:
            row, column = np.divmod(
                np.flatnonzero(np.unpackbits(cell_bitmap).view(bool)), width
            )
            sources = (
                source_offset
                + np.flatnonzero(np.unpackbits(source_bitmap).view(bool))[row]
            )
            source_offset += int(count_row["figure"])
            counts = self["arc_counts"][sources]
            batch_starts = np.searchsorted(
                np.cumsum(counts),
                np.arange(0, counts.sum(), MAX_VISITS_PER_BATCH),
                "right",
            )
            for batch in map(slice, batch_starts, [*batch_starts[1:], len(counts)]):
                n_arcs = counts[batch]
                cell_idx = np.repeat(np.arange(len(n_arcs)), n_arcs)
                arcs = (arc_ends[sources[batch]] - np.cumsum(n_arcs))[
                    cell_idx
                ] + np.arange(len(cell_idx))
                yield self["arc_target"][arcs] * np.int64(width) + column[batch][
                    cell_idx
                ], cells[batch][cell_idx]

    def gathered(self, reducer: np.ufunc, width: int, dtype: type) -> np.ndarray:
        """Aggregate the values from :meth:`arrivals` into one row of ``width`` cells per vertex."""
        aggregated = np.zeros(len(self) * width, dtype)
        for cell_indices, values in self.arrivals(width):
            reducer.at(aggregated, cell_indices, values.astype(dtype, copy=False))
        return aggregated.reshape(len(self), width)
