"""Task-local breadth-first searches from a subset of one component's source vertices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Limit on sources times arcs in one batch of searches, which bounds the task's memory.
MAX_VISITS_PER_BATCH = 500_000


class ComponentSources:
    """A component and a subset of its sources, built from rows with either a ``source`` or an ``edges`` array.

    An ``edges`` array is a flat list of endpoint pairs. Sources are searched in batches, and each uses
    a contiguous range of ``len(ids)`` array cells, one per vertex.
    """

    def __init__(self, rows: pa.Table, directed: bool, max_depth: int | None) -> None:
        edges = rows["edges"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
        self.ids, index = np.unique(
            np.concatenate([*edges.T, rows["source"].drop_null()]), return_inverse=True
        )
        self.src, self.dst, self.sources = np.split(index, [len(edges), 2 * len(edges)])
        tails = self.src if directed else np.concatenate([self.src, self.dst])
        heads = self.dst if directed else np.concatenate([self.dst, self.src])
        tail_order = np.argsort(tails)
        self.arc_head = heads[tail_order]
        self.arc_edge = tail_order % max(len(edges), 1)
        self.degree = np.bincount(tails, minlength=len(self.ids))
        self.arcs_end = np.cumsum(self.degree)
        self.max_depth = len(self.ids) if max_depth is None else max_depth

    def distances(self) -> Iterator[pa.RecordBatch]:
        """Yield ``root, id, dist`` for each source and every vertex reachable from it."""
        for roots, dist, _ in self._searches():
            row, vertex = np.nonzero(dist >= 0)
            yield pa.record_batch(
                {
                    "root": self.ids[roots[row]],
                    "id": self.ids[vertex],
                    "dist": dist[row, vertex],
                }
            )

    def distance_counts(self) -> Iterator[pa.RecordBatch]:
        """Yield ``root, dist, n_vertices``: the number of vertices at each distance from each source."""
        for roots, dist, levels in self._searches():
            bin_idx = (np.arange(len(roots))[:, None] * (len(levels) + 1) + dist)[
                dist >= 0
            ]
            counts = np.bincount(bin_idx)
            row, depth = np.divmod(np.flatnonzero(counts), len(levels) + 1)
            yield pa.record_batch(
                {
                    "root": self.ids[roots[row]],
                    "dist": depth.astype(np.int32),
                    "n_vertices": counts[counts > 0],
                }
            )

    def vertex_loads(self) -> Iterator[pa.RecordBatch]:
        """Yield ``id, load, reached_by, hops``: each vertex's load, and the count and total distance of sources reaching it."""
        load, (reached_by, total_hops) = np.zeros(len(self.ids)), np.zeros(
            (2, len(self.ids)), np.int64
        )
        for _, dist, levels in self._searches():
            dependency, _ = self._traffic(dist, levels)
            load += dependency.sum(axis=0, where=dist > 0)
            reached_by += (dist >= 0).sum(axis=0)
            total_hops += dist.sum(axis=0, where=dist > 0)
        yield pa.record_batch(
            {"id": self.ids, "load": load, "reached_by": reached_by, "hops": total_hops}
        )

    def edge_loads(self) -> Iterator[pa.RecordBatch]:
        """Yield ``src, dst, load``: the total shortest-path flow from the sources on each used edge."""
        load = np.zeros(len(self.src))
        for _, dist, levels in self._searches():
            for arcs, flow in self._traffic(dist, levels)[1]:
                np.add.at(load, self.arc_edge[arcs], flow)
        yield pa.record_batch(
            {"src": self.ids[self.src], "dst": self.ids[self.dst], "load": load}
        ).filter(load > 0)

    def arc_loads(self) -> Iterator[pa.RecordBatch]:
        """Yield ``id, neighbor, n_users, load, squares``: each arc's source count and flow sums, excluding one-hop paths."""
        moments = np.zeros((3, len(self.arc_head)))
        for _, dist, levels in self._searches():
            for depth, (arcs, flow) in enumerate(
                reversed(self._traffic(dist, levels)[1])
            ):
                for power, sums in enumerate(moments):
                    np.add.at(sums, arcs, (flow - (depth == 0)) ** power)
        columns = [
            np.repeat(self.ids, self.degree),
            self.ids[self.arc_head],
            moments[0].astype(np.int64),
            *moments[1:],
        ]
        yield pa.record_batch(
            columns, ["id", "neighbor", "n_users", "load", "squares"]
        ).filter(moments[0] > 0)

    def _searches(self) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
        """Yield each batch of sources, its distances (-1 if unreached) and the shortest-path arcs of each BFS level."""
        n = len(self.ids)
        batch_size = max(1, MAX_VISITS_PER_BATCH // max(len(self.arc_head), 1))
        for roots in np.split(
            self.sources, range(batch_size, len(self.sources), batch_size)
        ):
            dist = np.full(len(roots) * n, -1, np.int32)
            last_occurrence = np.empty(len(dist), np.int64)
            frontier = np.arange(len(roots)) * n + roots
            dist[frontier] = 0
            levels = []
            while len(frontier) and len(levels) < self.max_depth:
                vertex = frontier % n
                out_degree = self.degree[vertex]
                arcs = np.repeat(
                    self.arcs_end[vertex] - np.cumsum(out_degree), out_degree
                ) + np.arange(out_degree.sum())
                heads = np.repeat(frontier - vertex, out_degree) + self.arc_head[arcs]
                unvisited_idx = np.flatnonzero(dist[heads] < 0)
                heads = heads[unvisited_idx]
                levels.append(
                    (
                        np.repeat(frontier, out_degree)[unvisited_idx],
                        heads,
                        arcs[unvisited_idx],
                    )
                )
                dist[heads] = len(levels)
                last_occurrence[heads] = unvisited_idx
                frontier = heads[last_occurrence[heads] == unvisited_idx]
            yield roots, dist.reshape(-1, n), levels

    @staticmethod
    def _traffic(dist: np.ndarray, levels: list) -> tuple[np.ndarray, list]:
        """Count shortest paths in a forward pass and accumulate dependencies in a backward pass (Brandes, 2001).

        Returns the dependency of each cell, and each level's arcs with their flows, deepest level first.
        """
        n_paths = (dist.ravel() == 0).astype(np.float64)
        dependency = np.zeros(dist.size)
        flows = []
        for tails, heads, _ in levels:
            np.add.at(n_paths, heads, n_paths[tails])
        for tails, heads, arcs in reversed(levels):
            flow = n_paths[tails] / n_paths[heads] * (1 + dependency[heads])
            np.add.at(dependency, tails, flow)
            flows.append((arcs, flow))
        return dependency.reshape(dist.shape), flows
