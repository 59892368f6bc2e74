"""Text writers for scores and edges. The output path must not exist, so earlier results are never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _write_records(
    df: DataFrame, key_cols: list[str], prefix: str, path: str, single_file: bool
) -> None:
    value_cols = [name for name in df.columns if name not in key_cols]
    if len(value_cols) != 1:
        raise ValueError(
            f"expected the columns {key_cols} and one more, found {df.columns}"
        )
    fields = ", ".join(
        f"coalesce(string(`{name}`), 'null')" for name in [*key_cols, *value_cols]
    )
    lines_df = df.selectExpr(
        f"concat('{prefix}(', concat_ws(',', {fields}), ')') AS line"
    )
    # Use repartition rather than coalesce so that the upstream stages stay parallel.
    (lines_df.repartition(1) if single_file else lines_df).write.text(path)


def write_vertex_scores(
    scores: DataFrame, path: str, single_file: bool = False
) -> None:
    """Write a DataFrame with ``id`` and one score column as ``(id,score)`` lines."""
    _write_records(scores, ["id"], "", path, single_file)


def write_edge_list(edges: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``src, dst`` and a weight or score as ``Edge(src,dst,value)`` lines; the value defaults to 1."""
    weighted_edges = (
        edges.selectExpr("*", "1 AS weight") if len(edges.columns) == 2 else edges
    )
    _write_records(weighted_edges, ["src", "dst"], "Edge", path, single_file)
