"""Tests for checkpointing, partition sizing and skew handling in joins."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from knotwork.operators.paths import cached_search_adjacency
from knotwork.plans import sizing, skew
from knotwork.plans.snapshots import snapshot
from knotwork.plans.workspace import checkpoint_root, new_scratch_path

# Key 1 and the null key each account for a third of the rows.
FACT_ROWS = [((1, None, row_id)[row_id % 3], row_id) for row_id in range(60)]
DIMENSION_NAMES = {1: "hot", 5: "rare", 1000: "unused"}


def test_snapshot_reports_row_count_and_metrics(spark):
    result = snapshot(spark.range(10), highest="max(id)")
    assert (result.rows, result.metrics, result.df.count()) == (10, {"highest": 9}, 10)


def test_snapshot_of_empty_dataframe_has_zero_rows(spark):
    assert snapshot(spark.range(10).where("false")).rows == 0


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "trial")
    second = new_scratch_path(spark, "trial")
    assert first != second
    assert spark.conf.get("spark.checkpoint.dir") in first


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_partition_count_scales_with_row_count(spark):
    assert sizing.partitions_for(spark, 0) == 1
    assert sizing.partitions_for(spark, 10**10) == 10**10 // sizing.MAX_TASK_ROWS
    assert sizing.partitions_for(spark, 10**13) == sizing.MAX_PARTITIONS


def test_session_config_is_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), sizing.shuffle_partitions_for(spark, 1):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_salting_splits_hot_key_into_bounded_buckets(spark):
    skewed_df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    salting = skew.Salting.probe(skewed_df.select("key"), part_rows=5_000)
    assert salting.hot.count() == 1
    assert (
        salting.spread(skewed_df)
        .groupBy("key", "salt")
        .count()
        .agg({"count": "max"})
        .first()[0]
        < 6_000
    )
