"""Streaming jobs that maintain degrees, daily hubs and clustering from a link change log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from knotwork.functions.events import EVENT_ORDER, IS_CONTACT
from knotwork.functions.measures import clustering, pair_count
from knotwork.operators.changes import last_changes, link_changes
from knotwork.operators.degrees import with_degree_centrality
from knotwork.operators.overlap import count_incident_triangles
from knotwork.plans.ranking import top_n_per_group
from knotwork.plans.sizing import shuffle_partitions_for
from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import Snapshot, snapshot
from knotwork.sources.store import MERGE_SUM, TableSpec, TableStore
from knotwork.streaming.job import StreamJob, deduplicate_contacts


class LiveDegreeCentrality(StreamJob):
    """Maintains vertex degrees over the directed edges whose latest event is an addition.

    The latest event for each edge is stored, including removals. An incoming event that is not
    newer than the stored one is out of order or a duplicate, and is ignored.
    """

    TABLES = {
        "pairs": TableSpec(
            "src bigint, dst bigint, live boolean, event_time timestamp_ntz, event_id bigint",
            ("src", "dst"),
            bucket_by="src",
        ),
        "degrees": TableSpec(
            "id bigint, degree bigint", ("id",), merge=MERGE_SUM, keep="degree > 0"
        ),
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return link_changes(stream)

    def changes(
        self, batch: Snapshot, store: TableStore
    ) -> Mapping[str, DataFrame | Snapshot]:
        with shuffle_partitions_for(store.spark, batch.rows):
            stored_pairs = store.read("pairs", among=batch.distinct("src", "dst"))
            previous_state = stored_pairs.selectExpr(
                "src", "dst", "live AS was_live", f"{EVENT_ORDER} AS stored_order"
            )
            joined = last_changes(batch.df).join(previous_state, ["src", "dst"], "left")
            upserts = snapshot(
                joined.where(f"stored_order IS NULL OR {EVENT_ORDER} > stored_order")
            )
        deltas = upserts.df.selectExpr(
            "explode(array(src, dst)) AS id", "int(live) - if(was_live, 1, 0) AS change"
        )
        return {
            "pairs": upserts,
            "degrees": deltas.groupBy("id")
            .agg(expr("sum(change) AS degree"))
            .where("degree != 0"),
        }

    def result(self) -> DataFrame:
        """Return ``id, degree, degree_centrality``."""
        return with_degree_centrality(self.table("degrees"))


class DailyHubs(StreamJob):
    """Maintains the ``top`` most contacted vertices per day, breaking ties by smaller id.

    A contact that was logged more than ``allowance_hours`` after its event time, or has a null timestamp,
    goes to the ``too_late`` table. Lateness is computed from the event's own timestamps rather than
    a watermark, so the result does not depend on arrival order.
    """

    TABLES = {
        "too_late": TableSpec(
            "event_id bigint, src bigint, dst bigint, weight bigint, event_time timestamp_ntz, logged_at timestamp_ntz"
        ),
        "sources": TableSpec("event_day date, id bigint, src bigint"),
        "counts": TableSpec(
            "event_day date, id bigint, in_degree bigint, n_sources bigint",
            ("event_day", "id"),
        ),
        "hubs": TableSpec(
            "event_day date, rank int, id bigint, in_degree bigint, n_sources bigint",
            ("event_day", "rank"),
        ),
    }
    BATCH_METRICS = {
        "first_day": "coalesce(unix_date(min(if(in_time, event_day, NULL))), 0)"
    }

    def __init__(
        self, spark: SparkSession, path: str, top: int = 10, allowance_hours: int = 48
    ) -> None:
        super().__init__(spark, path, top=top, allowance_hours=allowance_hours)
        self.top = top
        self.allowance_hours = allowance_hours

    def prepare(self, stream: DataFrame) -> DataFrame:
        on_time_expr = f"coalesce(logged_at <= event_time + INTERVAL {self.allowance_hours} HOURS, false) AS in_time"
        return deduplicate_contacts(stream).selectExpr(
            "*", on_time_expr, "date(event_time) AS event_day", "dst AS id"
        )

    def changes(
        self, batch: Snapshot, store: TableStore
    ) -> Mapping[str, DataFrame | Snapshot]:
        key_cols = ["event_day", "id"]
        on_time_events = batch.where("in_time")
        # This predicate is pushed down to the Parquet scans, which skip the days before the batch.
        date_filter = f"event_day >= date_from_unix_date({batch.metrics['first_day']})"
        with shuffle_partitions_for(store.spark, batch.rows):
            seen_sources = store.read(
                "sources", among=on_time_events.distinct(*key_cols, "src")
            ).where(date_filter)
            by_source = on_time_events.df.groupBy(*key_cols, "src").agg(
                expr("count(*) AS in_degree")
            )
            sources = snapshot(
                by_source.join(
                    seen_sources.selectExpr("*", "true AS seen"),
                    [*key_cols, "src"],
                    "left",
                )
            )
            deltas = sources.df.selectExpr(
                *key_cols, "in_degree", "if(seen, 0L, 1L) AS n_sources"
            )
            stored_counts = store.read(
                "counts", among=sources.distinct(*key_cols)
            ).where(date_filter)
            counts = snapshot(_aggregate_by_vertex(deltas, stored_counts, "sum"))
        # Counts never decrease, so only a day's stored hubs and the vertices just updated need to be ranked.
        stored_hubs = store.read("hubs", among=counts.distinct("event_day")).drop(
            "rank"
        )
        hubs = top_n_per_group(
            _aggregate_by_vertex(counts.df, stored_hubs, "max"),
            ["event_day"],
            "in_degree DESC, id",
            self.top,
        )
        return {
            "too_late": batch.df.where("NOT in_time"),
            "sources": sources.df.where("seen IS NULL"),
            "counts": counts.df,
            "hubs": hubs,
        }

    def result(self) -> DataFrame:
        """Return ``event_day, rank, id, in_degree, n_sources``."""
        return self.table("hubs")


def _aggregate_by_vertex(
    new_df: DataFrame, stored_df: DataFrame, agg_func: str
) -> DataFrame:
    grouped = new_df.unionByName(stored_df).groupBy("event_day", "id")
    return grouped.agg(
        expr(f"{agg_func}(in_degree) AS in_degree"),
        expr(f"{agg_func}(n_sources) AS n_sources"),
    )


class LiveClustering(StreamJob):
    """Maintains the degree and triangle count of every vertex in an append-only undirected graph.

    Each batch reads only the arcs of the vertices it contains. Triangles closed by new edges are counted
    from the lower-degree endpoint, so a small batch does not shuffle a hub's neighbourhood.
    Adding an edge is idempotent, so events do not need to be deduplicated.
    """

    TABLES = {
        "arcs": TableSpec("id bigint, neighbor bigint", bucket_by="id"),
        "scores": TableSpec(
            "id bigint, degree bigint, triangles bigint",
            ("id",),
            merge=MERGE_SUM,
            bucket_by="id",
        ),
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(IS_CONTACT).selectExpr(
            "stack(2, src, dst, dst, src) AS (id, neighbor)"
        )

    def changes(
        self, batch: Snapshot, store: TableStore
    ) -> Mapping[str, DataFrame | Snapshot]:
        batch_vertices = batch.distinct("id")
        batch_arcs = batch.where("id != neighbor").distinct("id", "neighbor")
        stored_scores = snapshot(
            store.read("scores", among=batch_vertices),
            n_arcs="coalesce(sum(degree), 0)",
        )
        stored_arcs = store.read("arcs", among=batch_vertices)
        with shuffle_partitions_for(
            store.spark, stored_scores.metrics["n_arcs"] + batch.rows
        ):
            duplicate_arcs = lookup_join(
                stored_arcs, batch_arcs, ["id", "neighbor"], "left_semi"
            )
            new_arcs = snapshot(
                batch_arcs.df.join(duplicate_arcs, ["id", "neighbor"], "left_anti")
            )
            degree_deltas = new_arcs.df.selectExpr("id", "1L AS degree")
            triangle_deltas = count_incident_triangles(
                new_arcs.df.where("id < neighbor").selectExpr(
                    "id AS src", "neighbor AS dst"
                ),
                Snapshot(
                    stored_arcs.unionByName(new_arcs.df),
                    stored_scores.metrics["n_arcs"] + new_arcs.rows,
                ),
                snapshot(_sum_counts_by_id([degree_deltas, stored_scores.df])),
            )
            return {
                "arcs": new_arcs,
                "scores": snapshot(
                    _sum_counts_by_id(
                        [batch_vertices.df, degree_deltas, triangle_deltas]
                    )
                ),
            }

    def result(self) -> DataFrame:
        """Return ``id, degree, triangles, clustering``."""
        return self.table("scores").selectExpr(
            "*", f"{clustering('triangles', pair_count('degree'))} AS clustering"
        )


def _sum_counts_by_id(dfs: Sequence[DataFrame]) -> DataFrame:
    """Sum ``degree`` and ``triangles`` by ``id`` across DataFrames that may each lack either count column."""
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return union_df.groupBy("id").agg(
        *(
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("degree", "triangles")
        )
    )
