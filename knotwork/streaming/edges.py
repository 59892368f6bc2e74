"""Streaming jobs that maintain edge tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from knotwork.functions.events import EVENT_ORDER, IS_CONTACT
from knotwork.operators.prepare import (
    CANONICAL_PAIR_EXPRS,
    canonical_edges,
    merge_parallel_edges,
)
from knotwork.plans.snapshots import Snapshot, snapshot
from knotwork.plans.workspace import new_scratch_path
from knotwork.sources.buckets import read_bucketed, write_bucketed
from knotwork.sources.edge_files import WELL_FORMED_CONDITION, parse_edge_lines
from knotwork.sources.store import MERGE_SUM, TableSpec, TableStore
from knotwork.streaming.job import StreamJob


class EdgeFileIngest(StreamJob):
    """Counts the occurrences of each directed edge in a ``readStream.text`` stream of edge-list files.

    Malformed lines are quarantined in the ``malformed`` table.
    """

    TABLES = {
        "edges": TableSpec(
            "src bigint, dst bigint, weight bigint", ("src", "dst"), merge=MERGE_SUM
        ),
        "malformed": TableSpec("file_name string, line string"),
    }

    def __init__(self, spark: SparkSession, path: str, sep: str = " ") -> None:
        super().__init__(spark, path, sep=sep)
        self.sep = sep

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = parse_edge_lines(
            stream.selectExpr("_metadata.file_path AS file_name", "value AS line"),
            self.sep,
        )
        return parsed.selectExpr(
            "src",
            "dst",
            f"if({WELL_FORMED_CONDITION}, NULL, struct(file_name, line)) AS reject",
        )

    def changes(self, batch: Snapshot, store: TableStore) -> Mapping[str, DataFrame]:
        malformed = batch.df.where("reject IS NOT NULL").select("reject.*")
        return {"edges": merge_parallel_edges(batch.df), "malformed": malformed}

    def result(self) -> DataFrame:
        """Return ``src, dst, weight``."""
        return self.table("edges")


class NewEdges(StreamJob):
    """Records the first contact for each undirected edge that is not in ``known_edges``.

    Contacts are ordered by event time, so an earlier event that arrives late replaces the stored one.
    """

    TABLES = {
        "firsts": TableSpec(
            "src bigint, dst bigint, event_time timestamp_ntz, event_id bigint",
            ("src", "dst"),
            merge=f"min_by({{}}, {EVENT_ORDER})",
        )
    }

    def __init__(self, spark: SparkSession, path: str, known_edges: DataFrame) -> None:
        super().__init__(spark, path)
        pairs = snapshot(canonical_edges(known_edges).select("src", "dst"))
        scratch_path = new_scratch_path(spark, "known")
        self._known = {scratch_path: write_bucketed(pairs, scratch_path, "dst")}

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_contacts = stream.where(
            f"{IS_CONTACT} AND src != dst AND event_time IS NOT NULL"
        )
        return valid_contacts.selectExpr(
            *CANONICAL_PAIR_EXPRS, "event_time", "event_id"
        )

    def changes(self, batch: Snapshot, store: TableStore) -> Mapping[str, DataFrame]:
        key_cols = ["src", "dst"]
        known_edges = read_bucketed(
            store.spark,
            self._known,
            "src bigint, dst bigint",
            "dst",
            among=batch.distinct(*key_cols),
        )
        first_contacts = (
            batch.df.groupBy(*key_cols)
            .agg(expr(f"min({EVENT_ORDER}) AS first"))
            .select(*key_cols, "first.*")
        )
        return {"firsts": first_contacts.join(known_edges, key_cols, "left_anti")}

    def result(self) -> DataFrame:
        """Return ``src, dst, event_id, first_day``, with ``src < dst``."""
        return self.table("firsts").selectExpr(
            "src", "dst", "event_id", "date(event_time) AS first_day"
        )
