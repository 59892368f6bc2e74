"""Degrees and degree centrality.

Degrees count edges, not distinct neighbours: every duplicate edge counts and a self-loop counts twice.
Each is a single aggregation with map-side partial sums, so high-degree vertices do not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.operators.prepare import clean_edges
from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import snapshot


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    endpoints_expr = "array(struct(src AS id, true AS outgoing), struct(dst AS id, false AS outgoing))"
    return clean_edges(edges).selectExpr(f"inline({endpoints_expr})", "weight")


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``id, out_degree, in_degree, degree``."""
    return (
        _explode_endpoints(edges)
        .groupBy("id")
        .agg(
            expr("count_if(outgoing) AS out_degree"),
            expr("count_if(NOT outgoing) AS in_degree"),
            expr("count(*) AS degree"),
        )
    )


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return ``id, out_weight, in_weight, node_weight``."""
    return (
        _explode_endpoints(edges)
        .groupBy("id")
        .agg(
            expr("sum(if(outgoing, weight, 0)) AS out_weight"),
            expr("sum(if(outgoing, 0, weight)) AS in_weight"),
            expr("sum(weight) AS node_weight"),
        )
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """Return one row: ``n_vertices, n_edges`` and ``total_weight``, the sum of weighted degrees."""
    vertices = (
        _explode_endpoints(edges)
        .groupBy("id")
        .agg(expr("count(*) AS degree"), expr("sum(weight) AS weight"))
    )
    return vertices.agg(
        expr("count(*) AS n_vertices"),
        expr("coalesce(sum(degree), 0) DIV 2 AS n_edges"),
        expr("coalesce(sum(weight), 0) AS total_weight"),
    )


def with_degree_centrality(vertices: DataFrame) -> DataFrame:
    """Add ``degree_centrality = degree / (N - 1)`` to a table of all N vertices; null if N is 1."""
    checkpoint = snapshot(vertices)
    return checkpoint.df.selectExpr(
        "*", f"try_divide(degree, {checkpoint.rows - 1}) AS degree_centrality"
    )


def degree_centrality(edges: DataFrame) -> DataFrame:
    """Return ``id, degree_centrality``. Duplicate edges and self-loops can produce scores above 1."""
    return with_degree_centrality(degrees(edges).select("id", "degree")).drop("degree")


def monthly_degree_centrality(contacts: DataFrame) -> DataFrame:
    """Compute degree centrality per calendar month from ``src, dst, event_time`` rows.

    Returns ``month_start, id, degree, degree_centrality, degree_change``. The change is relative to
    the previous calendar month; a vertex absent from that month is treated as having degree 0.
    """
    endpoints = contacts.where("event_time IS NOT NULL").selectExpr(
        "trunc(date(event_time), 'month') AS month_start",
        "explode(array(src, dst)) AS id",
    )
    monthly_degrees = snapshot(
        endpoints.groupBy("month_start", "id").agg(expr("count(*) AS degree"))
    ).df
    vertex_counts = snapshot(
        monthly_degrees.groupBy("month_start").agg(expr("count(*) AS n_vertices"))
    )
    window = "OVER (PARTITION BY id ORDER BY month_start)"
    previous_degree = f"if(lag(month_start) {window} = add_months(month_start, -1), lag(degree) {window}, 0)"
    return lookup_join(monthly_degrees, vertex_counts, "month_start").selectExpr(
        "month_start",
        "id",
        "degree",
        "try_divide(degree, n_vertices - 1) AS degree_centrality",
        f"degree - {previous_degree} AS degree_change",
    )
