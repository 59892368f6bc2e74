"""Queries that train and save models on structural graph features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.learning import betweenness, links, roles, spam
from knotwork.plans.workspace import new_scratch_path
from knotwork.queries.tables import table


def predict_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the link probability of each candidate pair in ``vertex_pairs``."""
    edges = table(spark, data_dir, "links")
    pairs = table(spark, data_dir, "vertex_pairs")
    return links.predict_links(edges, pairs, new_scratch_path(spark, "link-model"))


def classify_spam_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on ``vertex_labels`` and predict each account's spam probability."""
    edges = table(spark, data_dir, "links")
    labels = table(spark, data_dir, "vertex_labels")
    return spam.classify_spam_vertices(
        edges, labels, new_scratch_path(spark, "spam-model")
    )


def cluster_vertex_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts into six structural roles."""
    return roles.cluster_vertex_roles(
        table(spark, data_dir, "links"),
        new_scratch_path(spark, "role-model"),
        n_roles=6,
    )


def predict_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on ``site_links`` to predict betweenness from local features."""
    edges = table(spark, data_dir, "site_links")
    return betweenness.predict_betweenness(
        edges, new_scratch_path(spark, "betweenness-model")
    )
