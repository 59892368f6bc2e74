"""Read and validate edge-list text files, where each line is a source id, a separator and a destination id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from knotwork.functions.parsing import LineFormat
from knotwork.plans.ranking import with_prefix_sum
from knotwork.plans.snapshots import snapshot

WELL_FORMED_CONDITION = "src IS NOT NULL AND dst IS NOT NULL"


def parse_edge_lines(
    lines: DataFrame, sep: str = " ", strict: bool = False
) -> DataFrame:
    """Parse the ``line`` column of a batch or streaming DataFrame and add ``src, dst``.

    At least one is null for a malformed line. See :class:`~knotwork.functions.parsing.LineFormat` for the format.
    """
    # The generator blocks predicate pushdown, so downstream filters cannot make Spark re-parse a line.
    return lines.selectExpr("*", f"inline(array({LineFormat(sep, strict).ends()}))")


def _read_edge_files(
    spark: SparkSession,
    path: str,
    sep: str,
    partitions: int | None,
    malformed_path: str | None,
    strict: bool,
) -> DataFrame:
    if partitions is not None and partitions < 1:
        raise ValueError(f"partitions must be at least 1, not {partitions}")
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name", "value AS line"
    )
    parsed = parse_edge_lines(lines, sep, strict)
    if malformed_path is None:
        error_expr = "raise_error(format_string('malformed edge line in %s: %s', file_name, line))"
        edges = parsed.where(
            f"if({WELL_FORMED_CONDITION}, true, {error_expr})"
        ).selectExpr(
            f"coalesce(src, {error_expr}) AS src", f"coalesce(dst, {error_expr}) AS dst"
        )
    else:
        parsed.where(f"NOT ({WELL_FORMED_CONDITION})").select(
            "file_name", "line"
        ).write.json(malformed_path)
        edges = parsed.where(WELL_FORMED_CONDITION).select("src", "dst")
    return edges if partitions is None else edges.repartition(partitions)


def read_edge_list(
    spark: SparkSession,
    path: str,
    sep: str = " ",
    partitions: int | None = None,
    malformed_path: str | None = None,
) -> DataFrame:
    """Read ``src, dst`` from the first two tokens of each line, keeping duplicate edges and self-loops.

    Args:
        path: a file, directory or glob. Compressed files are supported.
        partitions: repartition the edges into this many partitions.
        malformed_path: a new directory in which to quarantine malformed lines, as JSON records of
            ``file_name, line``. If omitted, a malformed line fails the job that reads it.
    """
    return _read_edge_files(spark, path, sep, partitions, malformed_path, strict=False)


def read_edge_list_strict(
    spark: SparkSession,
    path: str,
    sep: str = " ",
    partitions: int | None = None,
    malformed_path: str | None = None,
) -> DataFrame:
    """Read ``src, dst, weight`` from lines containing exactly two ids. The weight is always 1.

    Lines with extra tokens are treated as malformed. See :func:`read_edge_list` for the arguments.
    """
    return _read_edge_files(
        spark, path, sep, partitions, malformed_path, strict=True
    ).selectExpr("*", "1L AS weight")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id, file_name, line``, numbering lines from 1 across all files in file name order."""
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )
    numbered = with_prefix_sum(
        snapshot(lines).df, "1", "struct(file_name, block)", "position"
    )
    return numbered.selectExpr("total_before + 1 AS line_id", "file_name", "line")


def validate_edge_files(lines: DataFrame, sep: str = " ") -> DataFrame:
    """Count lines per file and status. The input needs a unique ``line_id``, plus ``file_name`` and ``line``.

    Each line gets the first matching status: ``blank``, ``short``, ``bad_id``, ``extra_tokens``,
    ``loop``, ``repeat`` (an earlier line in any file has the same ``src, dst``) or ``ok``.
    Returns ``file_name, status, n_lines, first_line_id``.
    """
    line_format = LineFormat(sep)
    defect_expr = f"""CASE
        WHEN {line_format.has_at_most(0)} THEN 'blank'
        WHEN {line_format.has_at_most(1)} THEN 'short'
        WHEN NOT ({WELL_FORMED_CONDITION}) THEN 'bad_id'
        WHEN NOT {line_format.has_at_most(2)} THEN 'extra_tokens'
        WHEN src = dst THEN 'loop'
    END AS defect"""
    parsed = parse_edge_lines(lines, sep).selectExpr(
        "line_id", "file_name", "src", "dst", defect_expr
    )
    # Use line_id as the join key instead of (src, dst) to avoid skew from heavily duplicated edges.
    first_occurrences = (
        parsed.where(WELL_FORMED_CONDITION)
        .groupBy("src", "dst")
        .agg(expr("min(line_id) AS line_id"))
    )
    return (
        parsed.join(
            first_occurrences.selectExpr("line_id", "'ok' AS first_of_pair"),
            "line_id",
            "left",
        )
        .groupBy(
            "file_name", expr("coalesce(defect, first_of_pair, 'repeat') AS status")
        )
        .agg(expr("count(*) AS n_lines"), expr("min(line_id) AS first_line_id"))
    )
