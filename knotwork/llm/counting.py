"""Look up the corpus-wide count of every n-gram in each document.

A join would shuffle one row per n-gram occurrence, in both directions. Instead, documents stay in
blocks. Each block sends every distinct key once, with its local count, to the shard that owns the key's
range, and receives only the totals, in the same order. This costs about nine bytes per key, and even a
hot key found in every document reaches its shard only once per block. Block and shard sizes are bounded.

A large corpus has so many shards that a request to each would contain only one or two keys. Each sender
is therefore limited to ``FAN_OUT`` requests per wave, addressed to spans of shards. A relay for each span
merges requests from several senders into roughly block-sized batches, forwards them, and splits the
responses among the senders.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, monotonically_increasing_id

from knotwork.llm.columns import to_valid_utf8
from knotwork.llm.tasks.texts import bounded_slices
from knotwork.llm.tasks.words import (
    UNCOUNTED,
    Block,
    answers,
    encode_block,
    unpack_column,
    merge_count_requests,
    passed_back,
    build_count_requests,
)
from knotwork.plans.sizing import MAX_PARTITIONS, session_settings
from knotwork.plans.snapshots import Snapshot, snapshot, union_all

BLOCK_BYTES = 6 << 20
KEYS_PER_SHARD = 2_500_000
FAN_OUT = 256

_REQUEST_SCHEMA = "shard int, block long, role long, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard int, block long, role long, totals binary, totals_without_tuning binary, n_odd_keys long"

# The input partition that produced a block, stored in the upper bits of the block id.
_SOURCE_PARTITION = "int(shiftright(block, 33))"


def checkpoint_and_clean_shuffle(df: DataFrame, **metrics: str) -> Snapshot:
    """Checkpoint ``df`` and have Spark delete its shuffle files immediately, since they are no longer needed."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return snapshot(df, **metrics)


def build_word_blocks(docs: DataFrame, role: Column) -> Snapshot:
    """Tokenize the texts once and checkpoint them as blocks of documents with the same ``role``."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for role_value in batch["role"].unique():
                role_batch = batch.filter(pc.equal(batch["role"], role_value))
                for row_slice in bounded_slices(role_batch["text"], BLOCK_BYTES):
                    yield encode_block(
                        role_batch["doc_id"][row_slice],
                        role_batch["text"][row_slice],
                        role_value.as_py(),
                    )

    texts_df = docs.select(
        col("doc_id").cast("long"), to_valid_utf8().alias("text"), role.alias("role")
    )
    blocks_df = texts_df.mapInArrow(
        encode_blocks,
        "role long, n_words long, doc_ids array<long>, lengths binary, codes binary, hashes binary",
    )
    return snapshot(
        blocks_df.withColumn("block", monotonically_increasing_id()),
        n_origins=f"coalesce(max({_SOURCE_PARTITION}), 0) + 1",
        n_positions="coalesce(sum(n_words + size(doc_ids)), 0)",
        counted_docs=f"coalesce(sum(if(role = {UNCOUNTED}, 0, size(doc_ids))), 0)",
        counted_words=f"coalesce(sum(if(role = {UNCOUNTED}, 0, n_words)), 0)",
    )


def plan_routing_spans(n_shards: int) -> list[int]:
    """Return the number of shards a request covers at each hop, using the fewest hops and a uniform fan-out."""
    n_hops = next(n for n in count(1) if FAN_OUT**n >= n_shards)
    fan_out = next(n for n in count(1) if n**n_hops >= n_shards)
    return [fan_out**hop for hop in reversed(range(n_hops))]


def _resolve_count_requests(
    requests_df: DataFrame,
    n_senders: int,
    n_shards: int,
    shards: range,
    spans: list[int],
) -> DataFrame:
    """Return the responses to requests for ``shards``, each of which has at most ``n_senders`` senders per role.

    ``spans`` holds the span sizes of the remaining hops.
    """
    if not spans:
        by_shard = requests_df.repartitionById(
            min(len(shards), MAX_PARTITIONS), "shard"
        ).groupBy("shard")
        return by_shard.applyInArrow(answers, _RESPONSE_SCHEMA)
    next_hop_shards = range(shards.start, shards.stop, spans[0])
    n_relays = max(1, math.ceil(n_senders * next_hop_shards.step / shards.step))

    def group_by_relay(df: DataFrame, relay_expr: str) -> GroupedData:
        keyed_df = df.selectExpr(
            "*",
            f"(shard - {shards.start}) DIV {shards.step} AS span",
            f"{relay_expr} AS relay",
        )
        group_keys = ("span", "relay", "role")
        return keyed_df.repartition(
            min(len(shards) * n_relays, MAX_PARTITIONS), *group_keys
        ).groupBy(*group_keys)

    grouped_requests = group_by_relay(requests_df, f"pmod(xxhash64(block), {n_relays})")
    merged_df = grouped_requests.applyInArrow(
        lambda table: merge_count_requests(table, n_shards, next_hop_shards),
        _REQUEST_SCHEMA,
    )
    responses_df = checkpoint_and_clean_shuffle(
        _resolve_count_requests(
            merged_df, n_relays, n_shards, next_hop_shards, spans[1:]
        )
    ).df
    return grouped_requests.cogroup(group_by_relay(responses_df, "block")).applyInArrow(
        passed_back, _RESPONSE_SCHEMA
    )


@dataclass(frozen=True)
class CountedBlocks:
    """Word blocks with the corpus-wide totals of each block's distinct keys, in ascending key order."""

    blocks: Snapshot
    totals: DataFrame
    n_odd_keys: int

    @classmethod
    def of(
        cls,
        blocks: Snapshot,
        extract_keys: Callable[[Block], np.ndarray],
        keys_per_word: int,
    ) -> CountedBlocks:
        """Count the uniformly distributed 64-bit keys that ``extract_keys`` returns for each block.

        Key ranges are processed in waves so that the shuffle data on disk never exceeds the size of the text.
        """
        n_waves = keys_per_word + 1
        shards_per_wave = max(
            1,
            math.ceil(
                keys_per_word * blocks.metrics["n_positions"] / n_waves / KEYS_PER_SHARD
            ),
        )
        n_shards, (first_span, *remaining_spans) = (
            n_waves * shards_per_wave,
            plan_routing_spans(shards_per_wave),
        )

        def run_wave(shards: range) -> Snapshot:
            def generate_requests(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for row_index, block_id in enumerate(batch["block"].to_pylist()):
                        block = Block.at(batch, row_index)
                        yield from build_count_requests(
                            block_id, block.role, extract_keys(block), n_shards, shards
                        ).to_batches()

            responses_df = _resolve_count_requests(
                blocks.df.mapInArrow(generate_requests, _REQUEST_SCHEMA),
                blocks.rows,
                n_shards,
                shards,
                remaining_spans,
            )
            return checkpoint_and_clean_shuffle(
                responses_df, n_odd="coalesce(sum(n_odd_keys), 0)"
            )

        waves = [
            run_wave(range(start, start + shards_per_wave, first_span))
            for start in range(0, n_shards, shards_per_wave)
        ]
        return cls(
            blocks,
            union_all(wave.df for wave in waves),
            sum(wave.metrics["n_odd"] for wave in waves),
        )

    def with_role(self, role: int) -> CountedBlocks:
        return replace(
            self,
            blocks=self.blocks.where(f"role = {role}"),
            totals=self.totals.where(f"role = {role}"),
        )

    def map(
        self,
        func: Callable[[Block, np.ndarray], pa.Table],
        schema: str,
        totals: str = "totals",
    ) -> DataFrame:
        """Apply ``func`` to each block and its ``totals`` or ``totals_without_tuning``."""

        def apply_to_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return func(
                Block.at(block), unpack_column(responses.sort_by("shard")[totals])
            )

        def group_by_block(df: DataFrame) -> GroupedData:
            # Blocks are few and large, so hash partitioning would cause skew. Reuse the input partitioning.
            with_origin_df = df.selectExpr("*", f"{_SOURCE_PARTITION} AS origin")
            return with_origin_df.repartitionById(
                self.blocks.metrics["n_origins"], "origin"
            ).groupBy("origin", "block")

        responses_df = self.totals.select("block", "shard", totals)
        return (
            group_by_block(self.blocks.df)
            .cogroup(group_by_block(responses_df))
            .applyInArrow(apply_to_block, schema)
        )
