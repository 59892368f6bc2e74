"""Compare two community assignments of the same vertices.

The input has ``id, community, prior_community``. Duplicate ids are resolved by taking the smallest
non-null label in each column. Both operators work on the contingency table of the labels, so
community size does not affect cost after the initial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import snapshot


def _build_contingency_table(labels: DataFrame) -> DataFrame:
    """Return ``community, prior_community, n_shared``; a missing label is null."""
    vertices = labels.groupBy("id").agg(
        expr("min(community) AS community"),
        expr("min(prior_community) AS prior_community"),
    )
    return vertices.groupBy("community", "prior_community").agg(
        expr("count(*) AS n_shared")
    )


def compare_partitions(labels: DataFrame) -> DataFrame:
    """Measure agreement between the two assignments over the ids that have both labels.

    Returns one row: ``n_vertices, n_communities, n_prior``, the normalized mutual information
    ``nmi`` and the ``adjusted_rand`` index. A score is null if its denominator is zero.
    """
    label_cols = ["community", "prior_community"]
    group_sizes = (
        _build_contingency_table(labels)
        .dropna()
        .groupingSets([["community"], ["prior_community"], label_cols], *label_cols)
        .agg(expr("sum(n_shared) AS size"))
    )
    grouping_filters = {"now": "prior_community IS NULL", "prior": "community IS NULL"}
    grouping_filters["both"] = (
        f"NOT ({grouping_filters['now']} OR {grouping_filters['prior']})"
    )
    sum_terms = {
        "groups": "1",
        "log": "size * ln(size)",
        "pairs": "double(size) * (size - 1) / 2",
    }
    totals = group_sizes.agg(
        expr(f"coalesce(sum(size) FILTER (WHERE {grouping_filters['both']}), 0) AS n"),
        *(
            expr(
                f"coalesce(sum({term}) FILTER (WHERE {condition}), 0) AS {grouping}_{name}"
            )
            for grouping, condition in grouping_filters.items()
            for name, term in sum_terms.items()
        ),
    )
    entropies = totals.selectExpr(
        "*",
        *(
            f"if({grouping}_groups > 1, ln(n) - {grouping}_log / n, 0) AS {grouping}_entropy"
            for grouping in grouping_filters
        ),
        "now_pairs * try_divide(prior_pairs, double(n) * (n - 1) / 2) AS chance_pairs",
    )
    return entropies.selectExpr(
        "n AS n_vertices",
        "now_groups AS n_communities",
        "prior_groups AS n_prior",
        "try_divide(now_entropy + prior_entropy - both_entropy, (now_entropy + prior_entropy) / 2) AS nmi",
        "try_divide(both_pairs - chance_pairs, (now_pairs + prior_pairs) / 2 - chance_pairs) AS adjusted_rand",
    )


def match_communities(labels: DataFrame) -> DataFrame:
    """Match each community to the prior community with the highest Jaccard similarity.

    Returns ``community, n_members, prior_community, n_shared, jaccard``. Ties go to the smaller label.
    ``prior_community`` is null if no member has a prior label.
    """
    overlaps = snapshot(_build_contingency_table(labels)).df
    sizes = overlaps.groupBy("community").agg(expr("sum(n_shared) AS n_members"))
    prior_sizes = overlaps.groupBy("prior_community").agg(
        expr("sum(n_shared) AS n_prior")
    )
    with_sizes = lookup_join(
        lookup_join(overlaps, snapshot(sizes), "community"),
        snapshot(prior_sizes),
        "prior_community",
        "left",
    )
    match_expr = (
        "struct(prior_community, if(n_prior IS NULL, 0L, n_shared) AS n_shared,"
        " coalesce(n_shared / (n_members + n_prior - n_shared), 0) AS jaccard)"
    )
    return (
        with_sizes.selectExpr("community", "n_members", f"{match_expr} AS match")
        .groupBy("community", "n_members")
        .agg(
            expr("min_by(match, struct(-match.jaccard, match.prior_community)) AS best")
        )
        .select("community", "n_members", "best.*")
    )
