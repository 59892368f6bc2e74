"""Shared common table expressions (CTEs), in DuckDB's dialect, used to build the SQL query definitions."""

from __future__ import annotations


def build_statement(*fragments: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one SQL statement."""
    return f"WITH RECURSIVE {','.join(fragments[:-1])} {fragments[-1]}"


def token_id_sql(token: str) -> str:
    """Build an expression that parses ``token`` as a 64-bit integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({token}, '[+-]?[0-9]+') THEN try_cast({token} AS BIGINT) END"


def line_edges_sql(lines_table: str, sep: str, name: str = "edges") -> str:
    """Build a CTE that parses edges from a table of text lines."""
    return f"""
    {name} AS MATERIALIZED (
        SELECT {token_id_sql("tokens[1]")} AS src, {token_id_sql("tokens[2]")} AS dst, 1::BIGINT AS weight
        FROM (SELECT string_split(line, '{sep}') AS tokens FROM {lines_table})
        WHERE src IS NOT NULL AND dst IS NOT NULL
    )"""


# Each of the next three CTEs defines ``edges``, which the later fragments depend on.
LINK_EDGES_CTE = """
edges AS (
    SELECT src, dst, coalesce(weight, 1) AS weight FROM links
    WHERE src IS NOT NULL AND dst IS NOT NULL AND coalesce(weight, 1) > 0
)"""

SITE_EDGES_CTE = """
edges AS (SELECT src, dst, 1 AS weight FROM site_links WHERE src IS NOT NULL AND dst IS NOT NULL)"""

CONTACT_EDGES_CTE = """
edges AS (
    SELECT DISTINCT event_id, src, dst, coalesce(weight, 1) AS weight, event_time, logged_at FROM link_events
    WHERE op = 'add' AND src IS NOT NULL AND dst IS NOT NULL AND coalesce(weight, 1) > 0
)"""

CHANGES_CTE = """
changes AS (
    SELECT *, row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) AS age
    FROM (SELECT DISTINCT * FROM link_events)
    WHERE src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL
      AND (op = 'remove' OR op = 'add' AND coalesce(weight, 1) > 0)
)"""

ENDPOINTS_CTE = """
ends AS (SELECT src AS id, dst AS other, weight FROM edges UNION ALL SELECT dst, src, weight FROM edges)"""

SIMPLE_GRAPH_CTE = f"""{ENDPOINTS_CTE},
arcs AS MATERIALIZED (SELECT DISTINCT id, other FROM ends WHERE id <> other),
vertices AS MATERIALIZED (SELECT id, count(DISTINCT other) FILTER (id <> other) AS degree FROM ends GROUP BY id)"""

TRIANGLES_CTE = """
corners AS MATERIALIZED (
    SELECT [a.id, a.other, b.other] AS ids
    FROM arcs a JOIN arcs b ON b.id = a.other JOIN arcs c ON c.id = a.id AND c.other = b.other
    WHERE a.id < a.other AND b.id < b.other
),
closed AS MATERIALIZED (
    SELECT id, degree, degree * (degree - 1) // 2 AS wedges, coalesce(n, 0) AS triangles,
           coalesce(n, 0) / nullif(degree * (degree - 1) // 2, 0) AS clustering
    FROM vertices
    LEFT JOIN (SELECT id, count(*) AS n FROM (SELECT unnest(ids) AS id FROM corners) GROUP BY id) USING (id)
)"""

# Each of the next two CTEs defines ``sources``, the start vertices for ``BFS_CTE``.
ROOT_SOURCES_CTE = """
sources AS (SELECT id FROM vertices WHERE id IN (SELECT id FROM roots))"""

ALL_SOURCES_CTE = """
sources AS (SELECT id FROM vertices)"""

BFS_CTE = """
search(root, id, dist, n_paths) USING KEY (root, id) AS (
    SELECT id, id, 0, 1::DOUBLE FROM sources
    UNION ALL
    SELECT s.root, a.other, s.dist + 1, sum(s.n_paths)
    FROM search s JOIN arcs a ON a.id = s.id
    ANTI JOIN recurring.search seen ON seen.root = s.root AND seen.id = a.other
    GROUP BY ALL
),
reach AS MATERIALIZED (SELECT * FROM search)"""

SHORTEST_PATH_EDGES_CTE = """
routes AS MATERIALIZED (
    SELECT near.root, near.id AS src, far.id AS dst, near.n_paths / far.n_paths AS path_share
    FROM reach near JOIN arcs a ON a.id = near.id
    JOIN reach far ON (far.root, far.id, far.dist) = (near.root, a.other, near.dist + 1)
)"""

FARNESS_CTE = """
farness AS MATERIALIZED (
    SELECT root AS id, min(id) AS component, count(*) AS reachable, sum(dist)::BIGINT AS farness,
           coalesce(sum(1 / nullif(dist, 0)), 0) AS harmonic, max(dist) AS eccentricity
    FROM reach GROUP BY root
)"""


def path_flows_sql(target_condition: str = "true") -> str:
    """Build the dependency and betweenness CTEs by propagating a unit of flow from each target back to the root."""
    return f"""{SHORTEST_PATH_EDGES_CTE},
    traffic(root, id, amount) AS (
        SELECT root, id, 1::DOUBLE FROM reach WHERE {target_condition}
        UNION ALL
        SELECT t.root, r.src, sum(t.amount * r.path_share)
        FROM traffic t JOIN routes r ON r.root = t.root AND r.dst = t.id GROUP BY ALL
    ),
    credits AS MATERIALIZED (SELECT root, id, sum(amount) AS credit FROM traffic GROUP BY ALL),
    flows AS (
        SELECT r.*, r.path_share * c.credit AS flow FROM routes r JOIN credits c ON c.root = r.root AND c.id = r.dst
    ),
    edge_loads AS (
        SELECT src, dst, sum(flow) AS betweenness
        FROM (SELECT src, dst, flow FROM flows UNION ALL SELECT dst, src, flow FROM flows) GROUP BY ALL
    ),
    vertex_loads AS (SELECT id, sum(if(id = root, 0, credit - 1)) / 2 AS betweenness FROM credits GROUP BY id)"""


def components_sql(name: str, vertices: str, arcs: str) -> str:
    """Build a CTE of ``id, component`` by propagating the minimum id along ``arcs`` until convergence."""
    return f"""
    {name}(id, component) USING KEY (id) AS (
        SELECT id, id FROM {vertices}
        UNION ALL
        SELECT a.other, min(l.component)
        FROM {name} l JOIN {arcs} a ON a.id = l.id JOIN recurring.{name} known ON known.id = a.other
        GROUP BY a.other HAVING min(l.component) < min(known.component)
    )"""


DECLARED_COMMUNITIES_CTE = """
declared AS (SELECT id, min(community) AS community FROM memberships GROUP BY id)"""

COMMUNITY_GRAPH_CTE = f"""{DECLARED_COMMUNITIES_CTE},
members AS MATERIALIZED (
    SELECT id, coalesce(community, id) AS community, k, sum(k) OVER () AS m,
           sum(k) OVER (PARTITION BY coalesce(community, id))::BIGINT AS sigma_tot
    FROM (SELECT id, sum(weight) AS k FROM ends GROUP BY id) LEFT JOIN declared USING (id)
),
ties AS MATERIALIZED (
    SELECT e.*, a.community, b.community AS other_community
    FROM ends e JOIN members a ON a.id = e.id JOIN members b ON b.id = e.other
)"""

# Final SELECT statements shared by the file-based jobs and the equivalent table queries.
DEGREE_SCORES_SQL = """
SELECT id, count(*) / nullif(count(*) OVER () - 1, 0) AS degree_centrality FROM ends GROUP BY id"""

CLUSTERING_SCORES_SQL = """
SELECT id, w.wedges, triangles, coalesce(triangles / nullif(w.wedges, 0), -1) AS clustering
FROM (SELECT id, count(*) * (count(*) - 1) // 2 AS wedges FROM ends GROUP BY id) w JOIN closed USING (id)"""

CLOSENESS_SCORES_SQL = """
SELECT id, reachable, farness, (count(*) OVER () - 1) / nullif(farness, 0) AS closeness FROM farness"""
