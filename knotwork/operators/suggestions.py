"""Link prediction: for each vertex, find the non-adjacent vertices with the most common neighbours.

Enumerating all two-hop paths is quadratic in a hub's degree. Paths are therefore enumerated only
through non-hub vertices, and each vertex carries the full set of its adjacent hubs. Candidates
reachable only through hubs are found in two steps, and the result is exact.

1. Each small combination of hubs gets a shortlist: the smallest ids adjacent to all of them. A candidate
   missing from the shortlist of the hubs it shares with a vertex ranks below that entire shortlist.
2. Vertices with too many hubs to enumerate every combination are compared directly, with upper-bound
   pruning. Hubs are processed from lowest to highest degree, and only while the remaining ones could
   still bring a new candidate up to the current top-N threshold. Only candidates that beat it are emitted.

Paths are not shuffled individually. A non-hub vertex sends its neighbour list to each of its neighbours,
and the lists are exploded only in the task that counts and ranks them.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.operators.prepare import SimpleGraph
from knotwork.plans.ranking import top_n_per_group
from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.skew import salted_grid_join, lookup_join, prefilter_by_keys
from knotwork.plans.snapshots import Snapshot, snapshot, union_all

# Shortlist entries beyond the requested number, since some candidates will already be linked.
EXTRA_CANDIDATES = 15

# Maximum number of hubs per vertex used to build combinations, lowest degree first.
MAX_COMBINATION_HUBS = 6

# Rows from each side in one cell of a grid join.
_CELL_ROWS = 2000

# Longer neighbour lists are split into chunks of roughly this size.
_NEIGHBOR_CHUNK_SIZE = 100

# Number of salt buckets in which a hub's candidates are ranked before the final ranking.
_HUB_SALT_BUCKETS = 1024

# The highest-degree hubs are stored in a bitmask. The rest go in an array, which is null if there are none.
_HUB_BITMASK_WIDTH = 63

_COMMON_HUB_COUNT_EXPR = """bit_count(bits & candidate_bits)
    + if(rest IS NULL OR candidate_rest IS NULL, 0, size(array_intersect(rest, candidate_rest)))"""
_CANDIDATE_ALIASES = (
    "id AS candidate",
    "bits AS candidate_bits",
    "rest AS candidate_rest",
)
_CANDIDATE_ORDER = "common_neighbors DESC, candidate"


def _find_hubs(graph: SimpleGraph) -> Snapshot:
    """Return ``neighbor, hub`` for vertices whose squared degree (two-hop paths) exceeds the edge count.

    ``hub`` is the zero-based index by descending degree. There are at most ``2 * sqrt(edges)`` hubs.
    """
    hub_vertices = graph.vertices.df.where(f"degree > {math.isqrt(graph.edges.rows)}")
    return snapshot(
        hub_vertices.selectExpr(
            "id AS neighbor", "row_number() OVER (ORDER BY degree DESC, id) - 1 AS hub"
        )
    )


def _checkpoint_with_arrays(df: DataFrame, array_expr: str, **metrics: str) -> Snapshot:
    """Checkpoint wide rows, counting each element of ``array_expr`` towards the broadcast threshold."""
    checkpoint = snapshot(
        df, n_elements=f"coalesce(sum(size({array_expr})), 0)", **metrics
    )
    return replace(
        checkpoint, rows=max(checkpoint.rows, checkpoint.metrics["n_elements"])
    )


def _build_hub_sets(arcs: DataFrame) -> Snapshot:
    """Return each hub-adjacent ``id`` with its ``hubs``, lowest degree first, also encoded as ``bits`` and ``rest``."""
    hub_arcs = arcs.where("hub IS NOT NULL")
    hub_sets = hub_arcs.groupBy("id").agg(
        expr("sort_array(collect_list(hub), false) AS hubs"),
        expr(f"bit_or(if(hub < {_HUB_BITMASK_WIDTH}, shiftleft(1L, hub), 0)) AS bits"),
    )
    overflow_expr = f"if(hubs[0] >= {_HUB_BITMASK_WIDTH}, filter(hubs, hub -> hub >= {_HUB_BITMASK_WIDTH}), NULL) AS rest"
    return _checkpoint_with_arrays(
        hub_sets.selectExpr("*", overflow_expr),
        "hubs",
        n_wide=f"count_if(size(hubs) > {MAX_COMBINATION_HUBS})",
    )


def _explode_hub_combinations(df: DataFrame) -> DataFrame:
    """Emit one row per non-empty ``combination`` of each row's first ``MAX_COMBINATION_HUBS`` hubs."""
    mask_expr = f"explode(sequence(1, shiftleft(1, least(size(hubs), {MAX_COMBINATION_HUBS})) - 1)) AS choice"
    combination_expr = f"filter(slice(hubs, 1, {MAX_COMBINATION_HUBS}), (hub, place) -> getbit(choice, place) = 1)"
    return (
        df.selectExpr("*", mask_expr)
        .withColumn("combination", expr(combination_expr))
        .drop("choice")
    )


def _build_shortlists(hub_sets: Snapshot, shortlist_size: int) -> Snapshot:
    """Return the top ``shortlist_size`` ``candidates`` for each set of ``hubs``, across all its combinations.

    ``via_hubs`` holds the number of hubs each candidate shares with the set.
    """
    smallest_ids = snapshot(
        top_n_per_group(hub_sets.df, ["hubs"], "id", shortlist_size)
    ).df
    candidates = _explode_hub_combinations(smallest_ids).selectExpr(
        "combination", *_CANDIDATE_ALIASES
    )
    top_per_combination = _checkpoint_with_arrays(
        top_n_per_group(candidates, ["combination"], "candidate", shortlist_size).drop(
            "rank"
        ),
        "candidate_rest",
    )
    joined = lookup_join(
        _explode_hub_combinations(smallest_ids.where("rank = 1")),
        top_per_combination,
        "combination",
    )
    scored = joined.selectExpr(
        "hubs", "candidate", f"{_COMMON_HUB_COUNT_EXPR} AS via_hubs"
    ).distinct()
    top_candidates = top_n_per_group(
        scored, ["hubs"], "via_hubs DESC, candidate", shortlist_size
    )
    aggregated = top_candidates.groupBy("hubs").agg(
        expr("collect_list(struct(candidate, via_hubs)) AS names")
    )
    shortlists = aggregated.selectExpr(
        "hubs", "names.candidate AS candidates", "names.via_hubs AS via_hubs"
    )
    return _checkpoint_with_arrays(shortlists, "concat(hubs, candidates)")


def _find_saturated_vertices(
    existing_links: Snapshot, vertex_shortlists: Snapshot, shortlists: Snapshot
) -> Snapshot:
    """Return the ``id`` of vertices already linked to so much of their shortlist that it may be insufficient."""
    candidate_ids = snapshot(
        shortlists.df.selectExpr("explode(candidates) AS candidate").distinct()
    )
    joined = lookup_join(
        prefilter_by_keys(existing_links, candidate_ids).df,
        vertex_shortlists.select("id", "candidates"),
        "id",
    )
    linked_counts = (
        joined.where("array_contains(candidates, candidate)").groupBy("id").count()
    )
    return snapshot(linked_counts.where(f"count >= {EXTRA_CANDIDATES}"))


def _build_neighbor_lists(
    graph: SimpleGraph, arcs: DataFrame, hub_sets: Snapshot
) -> Snapshot:
    """Return the ``members`` adjacent to each non-hub ``neighbor``, as ``id, bits, rest`` structs.

    Long lists are split into one row per chunk, indexed by ``piece``, which is null for unsplit lists.
    """
    n_chunks_expr = f"int(ceil(degree / {_NEIGHBOR_CHUNK_SIZE})) AS n_pieces"
    chunk_counts = snapshot(
        graph.vertices.df.where(f"degree > {_NEIGHBOR_CHUNK_SIZE}").selectExpr(
            "id AS neighbor", n_chunks_expr
        )
    )
    non_hub_arcs = arcs.where("hub IS NULL").drop("hub")
    members = lookup_join(
        lookup_join(non_hub_arcs, hub_sets, "id", "left"),
        chunk_counts,
        "neighbor",
        "left",
        non_hub_arcs.select("neighbor"),
    )
    chunked = members.selectExpr(
        "pmod(hash(id), n_pieces) AS piece",
        "rest",
        "nvl(bits, 0) AS bits",
        "neighbor",
        "id",
    )
    # Repartition first: a task sees too few arcs per vertex to benefit from partial aggregation.
    grouped = chunked.repartition("neighbor", "piece").groupBy("neighbor", "piece")
    return snapshot(
        grouped.agg(expr("collect_list(struct(id, bits, rest)) AS members"))
    )


def _routes(neighbor_lists: Snapshot) -> DataFrame:
    """Return ``id, candidates, via_hubs``: two-hop endpoints via one neighbour, and the shared hub count for each.

    ``via_hubs`` is null for a vertex with no adjacent hubs.
    """
    unsplit = neighbor_lists.df.where("piece IS NULL").selectExpr(
        "neighbor", "members AS receivers", "members"
    )
    chunks = snapshot(neighbor_lists.df.where("piece IS NOT NULL").drop("piece"))
    receiver_chunks = chunks.select("neighbor", "members AS receivers")
    chunk_pairs = salted_grid_join(
        receiver_chunks, chunks, "neighbor", _CELL_ROWS // _NEIGHBOR_CHUNK_SIZE
    )
    messages = unsplit.unionByName(chunk_pairs).selectExpr(
        "receivers",
        "members.id AS candidates",
        "members.bits AS all_bits",
        "members.rest AS all_rests",
    )
    common_hubs_expr = f"zip_with(all_bits, all_rests, (candidate_bits, candidate_rest) -> {_COMMON_HUB_COUNT_EXPR})"
    per_receiver = messages.selectExpr("*", "inline(receivers)")
    return per_receiver.selectExpr(
        "id",
        "candidates",
        f"if(bits = 0 AND rest IS NULL, NULL, {common_hubs_expr}) AS via_hubs",
    )


def _find_missed_candidates(
    hub_sets: Snapshot, saturated: Snapshot, top_candidates: Snapshot, top: int
) -> DataFrame:
    """Return ``id, candidate, common_neighbors`` for possible shortlist misses that would enter ``top_candidates``.

    Shortlists miss only candidates with many hubs, unless the vertex itself has many hubs or is ``saturated``.
    """
    thresholds = top_candidates.df.where(f"rank = {top}").selectExpr(
        "id", "common_neighbors AS bar", "candidate AS bar_holder"
    )
    hub_arcs = hub_sets.df.selectExpr(
        "*", "posexplode(hubs) AS (place, hub)"
    ).selectExpr(
        "id",
        "bits",
        "rest",
        "hub",
        "size(hubs) - place AS remaining",
        f"size(hubs) > {MAX_COMBINATION_HUBS} AS wide",
    )
    eligible = lookup_join(
        hub_arcs, Snapshot(thresholds, top_candidates.rows // top), "id", "left"
    ).where("remaining >= coalesce(bar, 0)")
    flagged = lookup_join(
        eligible, saturated.select("id", "true AS crowded"), "id", "left"
    )
    join_key_expr = "explode(if(wide OR crowded, array(2 * hub, 2 * hub + 1), array(2 * hub + 1))) AS list"
    probes = snapshot(
        flagged.selectExpr(
            "id", "bits", "rest", "hub", "bar", "bar_holder", join_key_expr
        )
    )
    index_entries = hub_arcs.selectExpr(
        "2 * hub + int(wide) AS list", "remaining", *_CANDIDATE_ALIASES
    )
    joined = salted_grid_join(
        probes, Snapshot(index_entries, hub_sets.rows), "list", _CELL_ROWS
    )
    scored = joined.where(
        "remaining >= coalesce(bar, 0) AND id != candidate"
    ).withColumn("via_hubs", expr(_COMMON_HUB_COUNT_EXPR))
    above_threshold = scored.where(
        "bar IS NULL OR via_hubs > bar OR (via_hubs = bar AND candidate < bar_holder)"
    )
    return above_threshold.selectExpr(
        "id", "candidate", "bigint(via_hubs) AS common_neighbors"
    )


def _repartition_by_vertex(candidate_lists: DataFrame, hubs: Snapshot) -> DataFrame:
    """Repartition ``candidates`` arrays by ``id``, then explode them for counting and ranking within each partition.

    All rows of a non-hub vertex have ``part`` 0. A hub's rows are salted by candidate across the other parts.
    """
    flagged = lookup_join(
        candidate_lists, hubs.select("neighbor AS id", "hub"), "id", "left"
    )
    salted = flagged.selectExpr(
        "*", "posexplode_outer(nvl2(hub, candidates, NULL)) AS (place, single)"
    ).selectExpr(
        "id",
        f"nvl2(hub, 1 + pmod(hash(single), {_HUB_SALT_BUCKETS}), 0) AS part",
        "n_routes",
        "nvl2(hub, array(via_hubs[place]), via_hubs) AS via_hubs",
        "nvl2(hub, array(single), candidates) AS candidates",
    )
    exploded = salted.repartition("id", "part").selectExpr(
        "*", "posexplode(candidates) AS (place, candidate)"
    )
    return exploded.selectExpr(
        "id",
        "part",
        "candidate",
        "coalesce(via_hubs[place], 0) AS via_hubs",
        "n_routes",
    )


def _select_top_candidates(scored: DataFrame, top: int) -> Snapshot:
    """Return each vertex's ``top`` candidates. Only hub rows, which span several salt buckets, are shuffled."""
    top_per_bucket = snapshot(
        top_n_per_group(scored, ["id", "part"], _CANDIDATE_ORDER, top),
        n_divided="count_if(part > 0)",
    )
    with shuffle_partitions_for(
        scored.sparkSession, top_per_bucket.metrics["n_divided"]
    ):
        top_per_hub = snapshot(
            top_n_per_group(
                top_per_bucket.df.where("part > 0").drop("part", "rank"),
                ["id"],
                _CANDIDATE_ORDER,
                top,
            )
        )
    unsalted = top_per_bucket.df.where("part = 0").drop("part")
    return Snapshot(
        unsalted.unionByName(top_per_hub.df),
        top_per_bucket.rows - top_per_bucket.metrics["n_divided"] + top_per_hub.rows,
    )


def _merge_candidates(
    top_candidates: Snapshot,
    new_candidates: Snapshot,
    existing_links: Snapshot,
    top: int,
) -> DataFrame:
    """Merge unlinked ``new_candidates`` into ``top_candidates``, re-ranking only the affected vertices."""
    keys = ["id", "candidate"]
    unlinked = snapshot(
        new_candidates.df.join(
            prefilter_by_keys(existing_links, new_candidates.select(*keys)).df,
            keys,
            "left_anti",
        )
    )
    affected_ids = snapshot(
        unlinked.df.selectExpr("id", "true AS concerned").distinct()
    )
    if not affected_ids.rows:
        return top_candidates.df
    flagged = snapshot(lookup_join(top_candidates.df, affected_ids, "id", "left")).df
    # A candidate that also has paths through non-hub vertices is already in top_candidates with its full count.
    grouped = unlinked.df.unionByName(
        flagged.where("concerned").drop("concerned", "rank")
    ).groupBy(*keys)
    merged = grouped.agg(expr("max(common_neighbors) AS common_neighbors"))
    ranked = snapshot(top_n_per_group(merged, ["id"], _CANDIDATE_ORDER, top)).df
    return flagged.where("concerned IS NULL").drop("concerned").unionByName(ranked)


def suggest_links(edges: DataFrame, top: int = 5) -> DataFrame:
    """Return ``id, rank, candidate, common_neighbors`` for each vertex's ``top`` candidates.

    Ties are broken by the smaller id. Edge direction, duplicate edges and self-loops are ignored.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    graph = SimpleGraph.of(edges)
    shortlist_size = top + EXTRA_CANDIDATES
    existing_links = graph.arcs().select("id", "neighbor AS candidate")
    with shuffle_partitions_for(
        graph.spark, 2 * graph.edges.rows + shortlist_size * graph.vertices.rows
    ):
        hubs = _find_hubs(graph)
        arcs = lookup_join(graph.arcs().df, hubs, "neighbor", "left")
        hub_sets = _build_hub_sets(arcs)
        shortlists = _build_shortlists(hub_sets, shortlist_size)
        vertex_shortlists = Snapshot(
            lookup_join(hub_sets.df, shortlists, "hubs"), shortlist_size * hub_sets.rows
        )
        saturated = _find_saturated_vertices(
            existing_links, vertex_shortlists, shortlists
        )
        non_hubs = lookup_join(
            graph.vertices.df, hubs.select("neighbor AS id"), "id", "left_anti"
        )
        n_paths = int(
            non_hubs.selectExpr("coalesce(sum(pow(degree, 2)), 0)").first()[0]
        )
    with shuffle_partitions_for(
        graph.spark,
        n_paths
        + existing_links.rows
        + max(vertex_shortlists.rows, shortlist_size * graph.vertices.rows),
    ):
        neighbor_lists = _build_neighbor_lists(graph, arcs, hub_sets)
        # A null n_routes marks candidates that are already linked.
        existing_link_exprs = (
            "neighbor AS id",
            "CAST(NULL AS array<int>) AS via_hubs",
            "int(NULL) AS n_routes",
        )
        candidate_dfs = [
            _routes(neighbor_lists).selectExpr("*", "1 AS n_routes"),
            vertex_shortlists.df.selectExpr(
                "id", "candidates", "via_hubs", "0 AS n_routes"
            ),
            neighbor_lists.df.selectExpr(
                "members.id AS candidates", *existing_link_exprs
            ),
            arcs.where("hub IS NOT NULL").selectExpr(
                "array(id) AS candidates", *existing_link_exprs
            ),
        ]
        pairs = (
            _repartition_by_vertex(union_all(candidate_dfs), hubs)
            .where("id != candidate")
            .groupBy("id", "part", "candidate")
        )
        scored = pairs.agg(
            expr("sum(n_routes) + max(via_hubs) AS common_neighbors"),
            expr("bool_or(n_routes IS NULL) AS linked"),
        )
        top_candidates = _select_top_candidates(
            scored.where("NOT linked").drop("linked"), top
        )
        suggestions = top_candidates.df
        if hub_sets.metrics["n_wide"] or saturated.rows:
            suggestions = _merge_candidates(
                top_candidates,
                snapshot(
                    _find_missed_candidates(
                        hub_sets, saturated, top_candidates, top
                    ).distinct()
                ),
                existing_links,
                top,
            )
    return suggestions.select("id", "rank", "candidate", "common_neighbors")
