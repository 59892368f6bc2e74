"""Edges partitioned and cached once for the repeated joins of an iterative job."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from knotwork.plans import skew
from knotwork.plans.sizing import partitions_for, shuffle_partitions_for
from knotwork.plans.snapshots import Snapshot


@dataclass(frozen=True)
class Adjacency:
    """Cached arcs ``id -> neighbor``, partitioned so that no iteration shuffles them.

    If the vertex state is within the broadcast threshold, arcs are partitioned ``by_receiver`` and
    messages are generated in the partition that aggregates them. Otherwise arcs are partitioned and
    sorted by ``id``, with the ``hubs`` salted, and the messages are shuffled.

    Every vertex also has a self-loop, flagged ``own``, which carries its state to the aggregation
    that receives its neighbours' messages. Each iteration therefore reads the state only once,
    and several iterations can be chained into one query plan.
    """

    arcs: DataFrame
    hubs: skew.Salting
    by_receiver: bool

    def leaving(self, rows: DataFrame) -> DataFrame:
        """Join ``rows`` to their outgoing arcs on ``id``, including the ``own`` self-loop."""
        senders = (
            broadcast(rows)
            if self.by_receiver
            else self.hubs.replicate(rows).hint("merge")
        )
        return self.arcs.join(senders, ["id", *self.hubs.columns])

    def send(
        self,
        rows: DataFrame,
        keys: Sequence[str] = (),
        when: str = "true",
        **message_exprs: str,
    ) -> DataFrame:
        """Return ``rows`` plus one message to every neighbour of each row that satisfies ``when``.

        A message has the neighbour as its ``id``, the sender's ``keys`` and the columns in ``message_exprs``,
        which are SQL expressions over the sender and the arc. The other columns of ``rows`` are null
        in messages, and the message columns are null in the original rows.
        """
        joined = self.leaving(rows)
        messages = joined.where(f"own OR {when}").selectExpr(
            "neighbor AS id",
            *keys,
            *(
                f"if(own, {name}, NULL) AS {name}"
                for name in rows.columns
                if name not in ("id", *keys)
            ),
            *(f"if(own, NULL, {sql}) AS {name}" for name, sql in message_exprs.items()),
        )
        # Without hubs, one shuffle by receiver serves both the aggregation and the next join.
        # With hubs, leave the shuffle to the aggregation, which first combines a hub's messages map-side.
        return (
            messages
            if self.by_receiver or self.hubs.columns
            else messages.repartition("id")
        )


@contextmanager
def cached_adjacency(
    arcs: Snapshot,
    vertices: Snapshot,
    max_degree: int,
    rows_per_vertex: int = 1,
    single_rows: bool = False,
) -> Iterator[Adjacency]:
    """Cache the arcs and set the session's shuffle partition count for the duration of an iterative job.

    Args:
        arcs: ``id, neighbor`` and any additional columns. Lost partitions are recomputed from this snapshot.
        vertices: the ``id`` of every vertex.
        max_degree: an upper bound on the in-degree and out-degree of any vertex.
        rows_per_vertex: the maximum number of state rows per vertex, or the equivalent in row width.
        single_rows: whether the state is guaranteed to be one narrow row per vertex, so the vertex count bounds it.
    """
    spark = arcs.df.sparkSession
    n_arcs = arcs.rows + vertices.rows
    rows_per_vertex = max(1, rows_per_vertex)
    n_partitions = partitions_for(spark, n_arcs * rows_per_vertex)
    # A hub is a hot key that would also fill a large share of a partition by itself.
    hub_threshold = max(
        1, skew.HOT_KEY_ROWS // rows_per_vertex, n_arcs // (2 * n_partitions)
    )
    self_loops = vertices.df.selectExpr("id", "id AS neighbor", "true AS own")
    all_arcs = arcs.df.selectExpr("*", "false AS own").unionByName(
        self_loops, allowMissingColumns=True
    )
    # A vertex receives at most one message per state row, so this also bounds the messages a hub receives.
    by_receiver = single_rows and vertices.rows <= skew.MAX_BROADCAST_ROWS
    with shuffle_partitions_for(spark, n_arcs * rows_per_vertex):
        hub_salting = skew.Salting()
        if max_degree > hub_threshold and not by_receiver:
            hub_salting = skew.Salting.probe(
                arcs.df.selectExpr("explode(array(id, neighbor)) AS id"), hub_threshold
            )
        partition_keys = ["neighbor"] if by_receiver else ["id", *hub_salting.columns]
        cached_arcs = (
            hub_salting.spread(all_arcs)
            .repartition(n_partitions, *partition_keys)
            .sortWithinPartitions(*partition_keys)
            .persist()
        )
        try:
            yield Adjacency(cached_arcs, hub_salting, by_receiver)
        finally:
            cached_arcs.unpersist()
