"""Measures of the co-occurrence graph, which connects two items whenever they share a basket.

The input is a table of ``basket, id`` rows. An edge's weight is the number of baskets that its two
items share. A basket of n items implies n(n - 1)/2 edges, so edges are never materialized for
large baskets: their contribution is computed exactly from counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.functions.measures import pair_count
from knotwork.functions.modularity import community_modularity
from knotwork.operators.degrees import with_degree_centrality
from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.skew import salted_grid_join, lookup_join, join_endpoint_attributes
from knotwork.plans.snapshots import Snapshot, snapshot

# The largest basket size for which edges are enumerated explicitly.
MAX_SMALL_BASKET_SIZE = 64

# Signatures per side of each cell in the salted grid join that pairs them within a basket.
_SIGNATURES_PER_CELL = 2_000


def _distinct_items(items: DataFrame) -> DataFrame:
    return items.select("basket", "id").dropna().distinct()


def _small_basket_edges(items: DataFrame) -> DataFrame:
    """Return ``src < dst, weight`` for baskets that are known to be small."""
    baskets = items.groupBy("basket").agg(expr("sort_array(collect_list(id)) AS ids"))
    src_items = baskets.selectExpr("ids", "posexplode(ids) AS (position, src)")
    edges = src_items.selectExpr(
        "src", "explode(slice(ids, position + 2, size(ids) - position - 1)) AS dst"
    )
    return edges.groupBy("src", "dst").agg(expr("count(*) AS weight"))


def _compute_basket_signatures(items: DataFrame) -> Snapshot:
    """Return ``id, kind, weight, main``. Items with the same signature (``kind``) are in the same large baskets.

    The signature is a 128-bit hash of that set of baskets, which avoids collecting the set itself.
    ``main`` holds the ``size`` and ``basket`` of the item's largest basket.
    """
    signature_expr = "struct(bit_xor(xxhash64(1, basket)) AS low, bit_xor(xxhash64(2, basket)) AS high)"
    return snapshot(
        items.groupBy("id").agg(
            expr(f"{signature_expr} AS kind"),
            expr("sum(size - 1) AS weight"),
            expr("max(struct(size, basket)) AS main"),
        )
    )


def _secondary_basket_pairs(signature_baskets: Snapshot) -> Snapshot:
    """Return ``src_kind, dst_kind, dst_items`` for signatures that co-occur only outside the source's main basket."""
    src_signatures = signature_baskets.where("basket != main.basket").select(
        "basket", "kind AS src_kind", "main.basket AS src_main"
    )
    dst_signatures = signature_baskets.select(
        "basket", "kind AS dst_kind", "n_items AS dst_items"
    )
    pairs = snapshot(
        salted_grid_join(
            src_signatures, dst_signatures, "basket", part_rows=_SIGNATURES_PER_CELL
        )
        .drop("basket")
        .distinct()
    )
    main_basket_lookup = signature_baskets.select(
        "basket AS src_main", "kind AS dst_kind"
    )
    return snapshot(
        lookup_join(
            pairs.df, main_basket_lookup, ["src_main", "dst_kind"], "left_anti"
        ).drop("src_main")
    )


def cooccurrence_degree_centrality(items: DataFrame) -> DataFrame:
    """Return ``id, degree, node_weight, degree_centrality`` for every item that has a neighbour.

    Neighbours in an item's largest basket are counted from the basket size alone. Additional neighbours
    from its other large baskets are counted once for all items with the same basket signature. Small
    baskets then add any neighbours not already counted.
    """
    items = snapshot(_distinct_items(items))
    with shuffle_partitions_for(items.df.sparkSession, 4 * items.rows):
        basket_sizes = items.df.groupBy("basket").agg(expr("count(*) AS size"))
        large_baskets = snapshot(basket_sizes.where(f"size > {MAX_SMALL_BASKET_SIZE}"))
        if large_baskets.rows:
            contributions = _degree_contributions(items.df, large_baskets)
        else:
            contributions = _small_basket_edges(items.df).selectExpr(
                "explode(array(src, dst)) AS id", "1L AS degree", "weight"
            )
        totals = contributions.groupBy("id").agg(
            expr("sum(degree) AS degree"), expr("sum(weight) AS node_weight")
        )
        return with_degree_centrality(totals)


def _degree_contributions(items: DataFrame, large_baskets: Snapshot) -> DataFrame:
    """Return ``id, degree, weight`` rows that sum to each item's totals."""
    large_basket_items = snapshot(lookup_join(items, large_baskets, "basket"))
    signatures = _compute_basket_signatures(large_basket_items.df)
    representatives = signatures.df.groupBy("kind", "main").agg(
        expr("min(id) AS id"), expr("count(*) AS n_items")
    )
    secondary_pairs = _secondary_basket_pairs(
        snapshot(lookup_join(large_basket_items.df, snapshot(representatives), "id"))
    )
    secondary_counts = snapshot(
        secondary_pairs.df.groupBy(expr("src_kind AS kind")).agg(
            expr("sum(dst_items) AS n_aside")
        )
    )
    large_contributions = lookup_join(
        signatures.df, secondary_counts, "kind", "left"
    ).selectExpr("id", "main.size - 1 + coalesce(n_aside, 0) AS degree", "weight")

    small_basket_edges = snapshot(
        _small_basket_edges(lookup_join(items, large_baskets, "basket", "left_anti"))
    ).df
    signature_lookup = signatures.select("id", "kind", "main.basket AS main")
    pairs = snapshot(
        join_endpoint_attributes(
            small_basket_edges, signature_lookup, "kind", "main", how="left"
        )
    ).df
    main_basket_lookup = large_basket_items.select(
        "id AS dst", "basket AS src_main", "true AS in_main"
    )
    flagged_pairs = lookup_join(pairs, main_basket_lookup, ["dst", "src_main"], "left")
    join_keys = ["src_kind", "dst_kind"]
    flagged_pairs = lookup_join(
        flagged_pairs,
        secondary_pairs,
        join_keys,
        "left",
        keys_like=pairs.select(*join_keys),
    )
    degree_expr = "if(in_main IS NULL AND dst_items IS NULL, 1L, 0L) AS degree"
    return large_contributions.unionByName(
        flagged_pairs.selectExpr(
            "explode(array(src, dst)) AS id", degree_expr, "weight"
        )
    )


def cooccurrence_label_modularity(items: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each label's modularity contribution, treating labels as communities, without materializing edges.

    ``labels`` has at most one ``id, label`` row for each item; unlabelled items form one group with
    a null label. Returns ``label, n_vertices, inner_weight, sigma_tot, modularity_share``.
    """
    items = snapshot(_distinct_items(items))
    labels = snapshot(labels.select("id", "label"))
    with shuffle_partitions_for(items.df.sparkSession, items.rows):
        basket_sizes = snapshot(
            items.df.groupBy("basket").agg(expr("count(*) AS size")).where("size > 1")
        )
        cooccurring_items = lookup_join(items.df, basket_sizes, "basket")
        vertices = lookup_join(
            cooccurring_items.groupBy("id").agg(expr("sum(size - 1) AS k")),
            labels,
            "id",
            "left",
        )
        label_counts = (
            lookup_join(cooccurring_items, labels, "id", "left")
            .groupBy("basket", "label")
            .agg(expr("count(*) AS n"))
        )
        intra_weights = label_counts.selectExpr(
            "label", f"{pair_count('n')} AS inner_weight"
        )
        totals = (
            vertices.unionByName(intra_weights, allowMissingColumns=True)
            .groupBy("label")
            .agg(
                expr("count(id) AS n_vertices"),
                expr("sum(inner_weight) AS inner_weight"),
                expr("sum(k) AS sigma_tot"),
            )
        )
        totals_snapshot = snapshot(totals, total_weight="coalesce(sum(sigma_tot), 0)")
    modularity_expr = community_modularity(
        "inner_weight", "sigma_tot", totals_snapshot.metrics["total_weight"]
    )
    return totals_snapshot.df.selectExpr("*", f"{modularity_expr} AS modularity_share")
