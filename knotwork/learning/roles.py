"""Clustering of vertices into structural roles, such as hubs, community cores and periphery."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from knotwork.functions.measures import clustering
from knotwork.learning.training import warn_if_not_converged
from knotwork.operators.prepare import SimpleGraph
from knotwork.operators.triangles import local_structure
from knotwork.plans.sizing import partitions_for
from knotwork.plans.snapshots import snapshot

ROLE_FEATURES = ["log_degree", "clustering", "log_neighbor_degree"]


def compute_role_features(graph: SimpleGraph) -> DataFrame:
    """Return ``id, degree, neighbor_degree`` and the ``ROLE_FEATURES`` for every vertex."""
    metrics = local_structure(graph).selectExpr(
        "id",
        "degree",
        f"{clustering('triangles', 'wedges', undefined=0.0)} AS clustering",
        "coalesce(neighbor_degree, 0) AS neighbor_degree",
    )
    return metrics.selectExpr(
        "*",
        "log1p(degree) AS log_degree",
        "log1p(neighbor_degree) AS log_neighbor_degree",
    )


def cluster_vertex_roles(
    edges: DataFrame,
    model_path: str,
    n_roles: int = 6,
    n_starts: int = 3,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Cluster the standardized features with k-means, keeping the lowest-cost model of ``n_starts`` runs.

    A run converges once no centroid moves by more than ``tolerance`` standard deviations. The fitted scaler
    and centroids are saved to ``model_path``. Returns ``id, degree, clustering, neighbor_degree, role``.
    """
    graph = SimpleGraph.of(edges)
    output_cols = ["id", "degree", "clustering", "neighbor_degree"]
    # Deterministic partitioning and row order make the seeded initialization reproducible.
    partitioned = compute_role_features(graph).repartition(
        partitions_for(graph.spark, graph.vertices.rows), "id"
    )
    vertices = snapshot(partitioned.sortWithinPartitions("id"))
    if not vertices.rows:
        return vertices.df.selectExpr(*output_cols, "0 AS role")

    assembler = VectorAssembler(inputCols=ROLE_FEATURES, outputCol="unscaled")
    scaler = StandardScaler(withMean=True, inputCol="unscaled", outputCol="features")
    scaling_model = Pipeline(stages=[assembler, scaler]).fit(vertices.df)
    scaled_features = scaling_model.transform(vertices.df)
    kmeans = KMeans(k=n_roles, maxIter=1000, tol=tolerance, predictionCol="role")
    models = (kmeans.setSeed(seed).fit(scaled_features) for seed in range(n_starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_not_converged(best_model, best_model.summary.numIter)
    PipelineModel([*scaling_model.stages, best_model]).save(model_path)
    return best_model.transform(scaled_features).select(*output_cols, "role")
