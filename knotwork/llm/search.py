"""Top-k maximum inner product search: exact with ball trees, or approximate with a hash-prefix forest.

Both indexes co-locate similar vectors in the same shard. A small directory, fitted on a bounded sample,
partitions the space into cells: balls for exact search, and hash string ranges for the forest.
Each row is then assigned to a cell, and the cells are split into shards of bounded size, which also
spreads large groups of duplicates across shards.

A query first probes its home shard. Its kth score is then checked against the directory alone to select
which other shards to probe, in rounds of increasing search range. Only those query-shard pairs are
generated, and shards that no query probes are not shuffled. Unclustered vectors allow little shard
pruning; result quality is unaffected, but the cost approaches that of a brute-force search.

Both tables have the columns ``vec_id`` and ``embedding``; others are not read. A row is dropped if its
id or vector is null, or if any component is null or non-finite. Duplicate ids are reduced to their
smallest vector. Short vectors are zero-padded. A query never matches the row with its own id.
The output is ``query_id, rank, vec_id, score``, with ranks starting at 1 and ties broken by the smaller
id. It is empty if either table is empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import FloatType, IntegralType

from knotwork.llm.counting import checkpoint_and_clean_shuffle
from knotwork.llm.sampling import deduplicate_by_id
from knotwork.llm.tasks.arrays import (
    matrix_to_lists,
    list_array,
    lists_to_matrix,
    lengths_to_offsets,
)
from knotwork.llm.tasks.ball_tree import BallDirectory
from knotwork.llm.tasks.layout import ShardLayout
from knotwork.llm.tasks.leaderboard import TopKAccumulator, upcast_floats
from knotwork.llm.tasks.prefix_forest import PrefixForest
from knotwork.plans.ranking import top_n_per_group
from knotwork.plans.sizing import MAX_PARTITIONS
from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import Snapshot, loop_snapshot, snapshot

ROWS_PER_SHARD = 8192

# A shard is replicated once per block of this many queries that probe it in the same round.
QUERIES_PER_BLOCK = 32_768

# Approximate number of vector components sampled to fit the directory. The fit only affects row placement.
SAMPLE_VALUES = 4 << 20

_QUERY_BATCH_SIZE = 4096

Directory = BallDirectory | PrefixForest


def exact_top_k(
    vectors: DataFrame, queries: DataFrame, k: int, leaf_size: int = 128
) -> DataFrame:
    """Return the top ``k`` matches by inner product for each query, or all matches if there are fewer.

    Integer vectors are scored exactly as 64-bit integers, and rejected if their norms could cause overflow.
    Other vectors are scored in double precision. Each leaf holds between ``leaf_size`` and twice as many rows.
    """
    is_integral = _all_have_element_type(IntegralType, vectors, queries)
    vectors, queries = _prepare_vectors(
        vectors, queries, number="bigint" if is_integral else None
    )
    return _top_k(vectors, queries, k, partial(BallDirectory.fit, leaf_size=leaf_size))


def approximate_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.9,
    n_trees: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` matches by inner product for each query, or all if there are fewer.

    Each true top-k match is found with probability at least ``recall``, regardless of the data distribution:
    a query without close neighbors scans more candidates. More trees mean fewer candidates, but each vector
    is shuffled once per tree. Scores are exact, in double precision. Zero vectors are dropped.
    """
    if not 0 < recall < 1 or n_trees < 1:
        raise ValueError("recall must be above 0 and below 1, and n_trees positive")
    vectors, queries = (
        df.where("exists(vector, x -> x != 0)")
        for df in _prepare_vectors(vectors, queries)
    )
    return _top_k(
        vectors,
        queries,
        k,
        partial(PrefixForest.fit, recall=recall, n_trees=n_trees, seed=seed),
    )


def _all_have_element_type(element_type: type, *dfs: DataFrame) -> bool:
    return all(
        isinstance(df.schema["embedding"].dataType.elementType, element_type)
        for df in dfs
    )


def _prepare_vectors(*dfs: DataFrame, number: str | None = None) -> Iterator[DataFrame]:
    """Cast to ``id, vector`` and drop invalid rows. Floats stay single precision until upcast inside tasks."""
    number = number or (
        "float" if _all_have_element_type(FloatType, *dfs) else "double"
    )
    for df in dfs:
        typed_df = df.selectExpr(
            "bigint(vec_id) AS id", f"cast(embedding AS array<{number}>) AS vector"
        )
        yield typed_df.where(
            "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('infinity'))"
        )


@dataclass(frozen=True)
class _VectorIndex:
    """A sharded vector index: ``entries`` as ``id, vector, key, shard``, plus the metadata for routing queries.

    Each vector is stored once, with all its keys. A shard is shuffled and sorted only when it is probed.
    """

    directory: Directory
    layout: ShardLayout
    width: int
    entries: DataFrame

    @classmethod
    def of(
        cls, vectors: DataFrame, fit_directory: Callable[..., Directory]
    ) -> _VectorIndex | None:
        max_norm_sql = (
            "max(sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * double(x))))"
        )
        n_rows, width, max_norm = vectors.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)", max_norm_sql
        ).first()
        if not n_rows:
            return None
        sample_df = vectors.where(
            f"pmod(xxhash64(id), {n_rows}) < {max(256, SAMPLE_VALUES // width)}"
        )
        directory = fit_directory(
            upcast_floats(
                lists_to_matrix(sample_df.toArrow().sort_by("id")["vector"], width)
            ),
            n_rows,
            max_norm,
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, distances = directory.place(
                    upcast_floats(lists_to_matrix(batch["vector"], width))
                )
                columns = [
                    *batch.columns,
                    matrix_to_lists(keys),
                    matrix_to_lists(directory.cells_of(keys)),
                    distances,
                ]
                yield pa.record_batch(
                    columns, ["id", "vector", "keys", "cells", "distance"]
                )

        base_schema = (
            f"id long, vector {vectors.schema['vector'].dataType.simpleString()}"
        )
        assigned_df = snapshot(
            vectors.mapInArrow(
                assign_cells,
                f"{base_schema}, keys array<long>, cells array<long>, distance double",
            )
        ).df
        by_cell = assigned_df.selectExpr("explode(cells) AS cell", "distance").groupBy(
            "cell"
        )
        cells, *cell_stats = map(
            np.asarray,
            by_cell.agg(expr("count(*)"), expr("max(distance)")).toArrow().columns,
        )
        sizes, radii = (
            np.bincount(cells, values, directory.n_cells) for values in cell_stats
        )
        layout = ShardLayout(
            lengths_to_offsets(sizes.astype(np.int64)),
            radii,
            n_rows,
            math.ceil(n_rows / ROWS_PER_SHARD),
        )

        @arrow_udf("array<int>")
        def assign_shards(ids: pa.Array, cells: pa.Array) -> pa.Array:
            return matrix_to_lists(
                layout.deal(lists_to_matrix(cells), ids.to_numpy()[:, None]).astype(
                    np.int32
                )
            )

        sharded_df = assigned_df.withColumn("shards", assign_shards("id", "cells"))
        entries = sharded_df.selectExpr(
            "id", "vector", "inline(arrays_zip(keys, shards)) AS (key, shard)"
        )
        return cls(directory, layout, width, entries)

    def route(self, queries: DataFrame, reach: int) -> Snapshot:
        """Add the ``shards`` to probe next to ``id, vector, bar, homes, reached``, first computing null ``homes``."""
        directory = self.directory
        layout = self.layout
        width = self.width

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_size = max(1, SAMPLE_VALUES // layout.n_shards)
            for batch in (
                batch[start : start + batch_size]
                for batch in batches
                for start in range(0, len(batch), batch_size)
            ):
                query_matrix = upcast_floats(lists_to_matrix(batch["vector"], width))
                ids = batch["id"].to_numpy()
                cached_homes = batch["homes"]
                homes = (
                    directory.locate(query_matrix, ids, layout)
                    if cached_homes.null_count
                    else lists_to_matrix(cached_homes)
                )
                thresholds = batch["bar"].fill_null(-np.inf).to_numpy()
                reached = batch["reached"].to_numpy()
                n_shards, shards, reached = directory.route(
                    query_matrix, homes, thresholds, reached, layout, reach
                )
                columns = [
                    *batch.columns[:3],
                    matrix_to_lists(homes),
                    reached,
                    list_array(shards, lengths_to_offsets(n_shards)),
                ]
                yield pa.record_batch(columns, [*batch.schema.names, "shards"])

        query_schema = ", ".join(f"{name} {dtype}" for name, dtype in queries.dtypes)
        return loop_snapshot(
            queries.mapInArrow(route_batches, f"{query_schema}, shards array<long>"),
            n_visits="sum(size(shards))",
        )

    def visit(self, routed_queries: Snapshot, k: int, output_schema: str) -> DataFrame:
        """Cogroup each shard with blocks of the queries routed to it, and return each query's top ``k`` per shard."""
        directory, width = self.directory, self.width

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (len(shard) and len(query_block)):
                return pa.table({})
            shard, results = shard.sort_by("id"), []
            ids = shard["id"].to_numpy()
            vectors = upcast_floats(lists_to_matrix(shard["vector"], width))
            index_arrays = directory.index(vectors, shard["key"].to_numpy())
            for batch in query_block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
                query_matrix = upcast_floats(lists_to_matrix(batch["vector"], width))
                thresholds = batch["bar"].fill_null(-np.inf).to_numpy()
                accumulator = TopKAccumulator(
                    batch["id"].to_numpy(), query_matrix, thresholds, ids, vectors, k
                )
                directory.search(
                    accumulator, lists_to_matrix(batch["homes"]), **index_arrays
                )
                results.append(accumulator.table())
            return pa.concat_tables(results)

        probes = routed_queries.df.selectExpr(
            "id",
            "vector",
            "bar",
            "homes",
            "explode(cast(shards AS array<int>)) AS shard",
        )
        block_counts = probes.groupBy("shard").agg(
            expr(f"int(ceil(count(*) / {QUERIES_PER_BLOCK})) AS n_blocks")
        )
        probed_shards = snapshot(block_counts, n_blocks="sum(n_blocks)")
        n_tasks = min(probed_shards.metrics["n_blocks"], MAX_PARTITIONS)
        sides = (self.entries, "explode(sequence(0, n_blocks - 1))"), (
            probes,
            "pmod(hash(id), n_blocks)",
        )
        left, right = (
            lookup_join(side, probed_shards, "shard")
            .withColumn("block", expr(block_sql))
            .withColumn(
                "task",
                expr(f"int((shard + block * {self.layout.n_shards}L) % {n_tasks})"),
            )
            .repartitionById(n_tasks, "task")
            .groupBy("task", "shard", "block")
            for side, block_sql in sides
        )
        return left.cogroup(right).applyInArrow(search_shard, output_schema)


def _top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    fit_directory: Callable[..., Directory],
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be positive")
    score_type = (
        "long"
        if isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    top_matches = vectors.limit(0).selectExpr(
        "id AS query_id",
        "0 AS rank",
        "id AS vec_id",
        f"cast(id AS {score_type}) AS score",
    )
    if not (
        index := _VectorIndex.of(
            deduplicate_by_id(vectors, "id", "vector"), fit_directory
        )
    ):
        return top_matches
    unique_queries = queries.groupBy("id").agg(
        expr(f"slice(min(vector), 1, {index.width}) AS vector")
    )
    query_state = unique_queries.selectExpr(
        "*",
        "double(NULL) AS bar",
        "cast(NULL AS array<long>) AS homes",
        "0L AS reached",
    )
    for reach in index.layout.reaches:
        routed_queries = index.route(query_state, reach)
        if routed_queries.metrics["n_visits"]:
            new_matches = index.visit(
                routed_queries, k, f"query_id long, vec_id long, score {score_type}"
            )
            candidates = new_matches.unionByName(top_matches.drop("rank")).distinct()
            top_matches = checkpoint_and_clean_shuffle(
                top_n_per_group(candidates, ["query_id"], "score DESC, vec_id", k)
            ).df
        thresholds = top_matches.where(f"rank = {k}").selectExpr(
            "query_id AS id", "double(score) AS bar"
        )
        query_state = (
            routed_queries.df.drop("bar")
            .join(thresholds.hint("merge"), "id", "left")
            .select(*query_state.columns)
        )
    return top_matches.select("query_id", "rank", "vec_id", "score")
