"""Queries on the tables that store edge-list files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.jobs import file_jobs
from knotwork.operators.degrees import weighted_degrees
from knotwork.operators.prepare import clean_edges
from knotwork.plans.snapshots import union_all
from knotwork.plans.workspace import new_scratch_path
from knotwork.queries.sql_fragments import (
    ALL_SOURCES_CTE,
    CLOSENESS_SCORES_SQL,
    CLUSTERING_SCORES_SQL,
    DEGREE_SCORES_SQL,
    ENDPOINTS_CTE,
    FARNESS_CTE,
    LINK_EDGES_CTE,
    BFS_CTE,
    SIMPLE_GRAPH_CTE,
    TRIANGLES_CTE,
    line_edges_sql,
    build_statement,
    token_id_sql,
    path_flows_sql,
)
from knotwork.queries.tables import materialize_table, table
from knotwork.sources import edge_files, text_output
from knotwork.sources.replay import write_lines_to_files

SEPARATORS = {"edge_lines": " ", "site_lines": " ", "comma_lines": ","}


def _prepare_file_job(
    spark: SparkSession, data_dir: str, lines: str
) -> file_jobs.FileJob:
    """Write the table named ``lines`` to text files and return a ``FileJob`` that reads them."""
    scratch_dir = new_scratch_path(spark, lines)
    input_path = write_lines_to_files(
        table(spark, data_dir, lines), f"{scratch_dir}/input"
    )
    return file_jobs.FileJob(
        spark, input_path, f"{scratch_dir}/output", SEPARATORS[lines]
    )


def degree_centrality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the degree centrality job on the files in ``edge_lines``."""
    return file_jobs.run_degree_centrality(
        _prepare_file_job(spark, data_dir, "edge_lines")
    )


DEGREE_CENTRALITY_JOB_SQL = build_statement(
    line_edges_sql("edge_lines", " "), ENDPOINTS_CTE, DEGREE_SCORES_SQL
)


def clustering_coefficient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering coefficient job on the files in ``edge_lines``."""
    return file_jobs.run_clustering_coefficient(
        _prepare_file_job(spark, data_dir, "edge_lines")
    )


CLUSTERING_COEFFICIENT_JOB_SQL = build_statement(
    line_edges_sql("edge_lines", " "),
    SIMPLE_GRAPH_CTE,
    TRIANGLES_CTE,
    CLUSTERING_SCORES_SQL,
)


def closeness_centrality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the closeness centrality job on the files in ``comma_lines``."""
    return file_jobs.run_closeness_centrality(
        _prepare_file_job(spark, data_dir, "comma_lines")
    )


CLOSENESS_CENTRALITY_JOB_SQL = build_statement(
    line_edges_sql("comma_lines", ","),
    SIMPLE_GRAPH_CTE,
    ALL_SOURCES_CTE,
    BFS_CTE,
    FARNESS_CTE,
    CLOSENESS_SCORES_SQL,
)


def vertex_betweenness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vertex betweenness job on the files in ``site_lines``."""
    return file_jobs.run_vertex_betweenness(
        _prepare_file_job(spark, data_dir, "site_lines")
    )


VERTEX_BETWEENNESS_JOB_SQL = build_statement(
    line_edges_sql("site_lines", " "),
    SIMPLE_GRAPH_CTE,
    ALL_SOURCES_CTE,
    BFS_CTE,
    path_flows_sql(),
    "SELECT * FROM vertex_loads",
)


def edge_betweenness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the edge betweenness job on the files in ``site_lines``."""
    return file_jobs.run_edge_betweenness(
        _prepare_file_job(spark, data_dir, "site_lines")
    )


EDGE_BETWEENNESS_JOB_SQL = build_statement(
    line_edges_sql("site_lines", " "),
    SIMPLE_GRAPH_CTE,
    ALL_SOURCES_CTE,
    BFS_CTE,
    path_flows_sql(),
    "SELECT * FROM edge_loads",
)


def louvain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Louvain job in clamped mode on the files in ``edge_lines``."""
    return file_jobs.run_louvain(_prepare_file_job(spark, data_dir, "edge_lines"))


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the space- and comma-separated files into one table with columns ``source, src, dst``."""
    edge_dfs = (
        _prepare_file_job(spark, data_dir, table_name)
        .read()
        .selectExpr(f"'{table_name}' AS source", "src", "dst")
        for table_name in ("edge_lines", "comma_lines")
    )
    return materialize_table(union_all(edge_dfs), "edges")


READ_EDGE_LIST_SQL = build_statement(
    line_edges_sql("edge_lines", " ", "spaced"),
    line_edges_sql("comma_lines", ",", "commas"),
    "SELECT 'edge_lines' AS source, src, dst FROM spaced UNION ALL SELECT 'comma_lines', src, dst FROM commas",
)


def read_edge_list_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of ``edge_lines`` that contain exactly two ids into a weighted edge table."""
    return materialize_table(
        _prepare_file_job(spark, data_dir, "edge_lines").read(strict=True), "edges"
    )


READ_EDGE_LIST_STRICT_SQL = build_statement(
    r"""
    split AS (
        SELECT [regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                FOR token IN string_split(rtrim(line, ' '), ' ')] AS tokens
        FROM edge_lines
    )""",
    f"""
    SELECT {token_id_sql("tokens[1]")} AS src, {token_id_sql("tokens[2]")} AS dst, 1::BIGINT AS weight
    FROM split WHERE len(tokens) = 2 AND src IS NOT NULL AND dst IS NOT NULL""",
)


def validate_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines, self-loops and duplicate edges per file in ``edge_lines``."""
    return edge_files.validate_edge_files(table(spark, data_dir, "edge_lines"))


VALIDATE_EDGE_FILES_SQL = build_statement(
    f"""
    parsed AS (
        SELECT *, {token_id_sql("tokens[1]")} AS src, {token_id_sql("tokens[2]")} AS dst
        FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS tokens FROM edge_lines)
    ),
    judged AS (
        SELECT file_name, line_id, CASE
            WHEN rtrim(line, ' ') = '' THEN 'blank'
            WHEN len(tokens) = 1 THEN 'short'
            WHEN src IS NULL OR dst IS NULL THEN 'bad_id'
            WHEN len(tokens) > 2 THEN 'extra_tokens'
            WHEN src = dst THEN 'loop'
            WHEN line_id > min(line_id) OVER (PARTITION BY src, dst) THEN 'repeat'
            ELSE 'ok' END AS status
        FROM parsed
    )""",
    "SELECT file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id FROM judged GROUP BY ALL",
)


def write_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``links`` as ``Edge(src,dst,weight)`` text files and read the lines back."""
    path = new_scratch_path(spark, "edge-list")
    text_output.write_edge_list(clean_edges(table(spark, data_dir, "links")), path)
    return spark.read.text(path).toDF("line")


WRITE_EDGE_LIST_SQL = build_statement(
    LINK_EDGES_CTE,
    "SELECT printf('Edge(%d,%d,%d)', src, dst, weight) AS line FROM edges",
)


def write_vertex_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account's weighted degree as ``(id,score)`` text files and read the lines back."""
    path = new_scratch_path(spark, "vertex-scores")
    text_output.write_vertex_scores(
        weighted_degrees(table(spark, data_dir, "links")).select("id", "node_weight"),
        path,
    )
    return spark.read.text(path).toDF("line")


WRITE_VERTEX_SCORES_SQL = build_statement(
    LINK_EDGES_CTE,
    ENDPOINTS_CTE,
    "SELECT printf('(%d,%d)', id, sum(weight)::BIGINT) AS line FROM ends GROUP BY id",
)
