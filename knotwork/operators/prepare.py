"""Cleaning and normalization of edge tables.

An edge table has the columns ``src`` and ``dst`` and an optional ``weight``. Every operator in the
library reads it through :func:`clean_edges`, so raw tables can be passed to any of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

from knotwork.plans.sizing import default_shuffle_partitions, shuffle_partitions_for
from knotwork.plans.snapshots import Snapshot, snapshot

CANONICAL_PAIR_EXPRS = ("least(src, dst) AS src", "greatest(src, dst) AS dst")


def _is_fractional_type(data_type: DataType) -> bool:
    return (
        data_type.scale > 0
        if isinstance(data_type, DecimalType)
        else isinstance(data_type, FloatType | DoubleType)
    )


def clean_edges(edges: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows with non-null endpoints and a positive weight; a missing weight defaults to 1.

    Returns ``src, dst, weight`` and ``columns``. A fractional weight type raises ``TypeError``, since casting
    would silently truncate the values.
    """
    has_weight = "weight" in edges.columns
    if has_weight and _is_fractional_type(edges.schema["weight"].dataType):
        raise TypeError(
            "weights must be whole numbers; scale them and cast them to bigint first"
        )
    weight_expr = "coalesce(bigint(weight), 1L)" if has_weight else "1L"
    typed_edges = edges.selectExpr(
        "bigint(src) AS src", "bigint(dst) AS dst", f"{weight_expr} AS weight", *columns
    )
    return typed_edges.where("src IS NOT NULL AND dst IS NOT NULL AND weight > 0")


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints as ``id``."""
    return clean_edges(edges).selectExpr("explode(array(src, dst)) AS id").distinct()


def both_ways(edges: DataFrame, *columns: str) -> DataFrame:
    """Return every edge in both directions using a single scan, passing ``columns`` through unchanged."""
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))", *columns
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of every edge. Duplicates are not merged, so the cleaned row count exactly doubles."""
    return both_ways(clean_edges(edges), "weight")


def dedupe_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, keeping one ``src, dst`` row per ordered pair."""
    return clean_edges(edges).select("src", "dst").distinct()


def merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Sum the weights of each ordered pair. Edges in opposite directions are not merged."""
    return clean_edges(edges).groupBy("src", "dst").agg(expr("sum(weight) AS weight"))


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Sum the weights of each unordered pair, canonicalized to ``src <= dst``. Self-loops are kept."""
    pairs = clean_edges(edges).selectExpr(*CANONICAL_PAIR_EXPRS, "weight")
    return pairs.groupBy("src", "dst").agg(expr("sum(weight) AS weight"))


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Reduce to a simple undirected graph: ``src < dst``, weights summed, self-loops dropped."""
    return undirected_edges(edges).where("src < dst")


def checkpoint_pairs(pairs: DataFrame) -> Snapshot:
    """Checkpoint a table of distinct ``src, dst`` pairs, recording the self-loop count as the ``n_loops`` metric."""
    with default_shuffle_partitions(pairs.sparkSession):
        return snapshot(pairs, n_loops="count_if(src = dst)")


@dataclass(frozen=True)
class SimpleGraph:
    """An unweighted graph without duplicate edges or self-loops, checkpointed for reuse.

    Attributes:
        edges: ``src, dst``, with ``src < dst`` unless the graph is directed.
        vertices: ``id, degree``. A vertex that had only a self-loop is included with degree 0.
    """

    edges: Snapshot
    vertices: Snapshot
    directed: bool = False

    @classmethod
    def of(cls, edges: DataFrame, directed: bool = False) -> SimpleGraph:
        """Build the graph with one scan of ``edges``."""
        pairs = clean_edges(edges).selectExpr(
            *(("src", "dst") if directed else CANONICAL_PAIR_EXPRS)
        )
        return cls.of_pairs(checkpoint_pairs(pairs.distinct()), directed)

    @classmethod
    def of_pairs(cls, pairs: Snapshot, directed: bool = False) -> SimpleGraph:
        """Build the graph from the output of :func:`checkpoint_pairs`."""
        endpoints = pairs.df.selectExpr(
            "explode(array(src, dst)) AS id", "src != dst AS counts"
        )
        with shuffle_partitions_for(endpoints.sparkSession, pairs.rows):
            vertices = snapshot(
                endpoints.groupBy("id").agg(expr("count_if(counts) AS degree")),
                max_degree="max(degree)",
            )
        non_loop_edges = Snapshot(
            pairs.df.where("src != dst").select("src", "dst"),
            pairs.rows - pairs.metrics["n_loops"],
        )
        return cls(non_loop_edges, vertices, directed)

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the graph's DataFrames belong to."""
        return self.edges.df.sparkSession

    @property
    def max_degree(self) -> int:
        """The maximum vertex degree, or 0 for an empty graph."""
        return self.vertices.metrics["max_degree"] or 0

    def arcs(self, backward: bool = False) -> Snapshot:
        """Return ``id, neighbor`` for every arc, reversed if ``backward``. An undirected edge yields two arcs."""
        directed_edges = (
            self.edges
            if self.directed
            else Snapshot(both_ways(self.edges.df), 2 * self.edges.rows)
        )
        tail, head = ("dst", "src") if backward else ("src", "dst")
        return directed_edges.select(f"{tail} AS id", f"{head} AS neighbor")
