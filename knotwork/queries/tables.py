"""Helpers for reading input tables and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.plans.workspace import new_scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
