"""Base class and helpers for streaming jobs that update a table store with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from knotwork.functions.events import IS_CONTACT
from knotwork.operators.changes import contacts
from knotwork.plans.sizing import session_settings
from knotwork.plans.snapshots import Snapshot, snapshot
from knotwork.sources.store import TableSpec, TableStore
from knotwork.tasks.copies import first_copies

# Duplicates can arrive at any time, so every event id stays in state. RocksDB keeps that state off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_contacts(events: DataFrame) -> DataFrame:
    """Return the first occurrence of each contact in a stream.

    Streaming deduplication has no map-side step, so each task first drops the duplicates within its
    own partition. This prevents a heavily duplicated event from skewing the shuffle onto one task.
    """
    return contacts(events.where(IS_CONTACT).mapInArrow(first_copies, events.schema))


class StreamJob(ABC):
    """Incrementally applies a stream to the ``TABLES`` stored under ``path``.

    The checkpoint is stored under the same path, and each micro-batch is committed with its batch id
    as the version. After a restart, Spark replays the in-flight batch and the job skips it if it was
    already committed, so no input is lost or counted twice.
    """

    TABLES: ClassVar[Mapping[str, TableSpec]]

    # Aggregate expressions evaluated on each batch and available to ``changes`` as ``batch.metrics``.
    BATCH_METRICS: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, path: str, **settings: object) -> None:
        """``settings`` are the options that affect the stored tables, so they must not change between runs."""
        self.spark, self.path = spark, path
        self._description = f"{type(self).__name__} {settings}"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the streaming DataFrame that supplies the micro-batches."""

    @abstractmethod
    def changes(
        self, batch: Snapshot, store: TableStore
    ) -> Mapping[str, DataFrame | Snapshot]:
        """Return the rows to append or upsert into each table for ``batch``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def table(self, name: str) -> DataFrame:
        """Return a stored table as of the last committed batch."""
        return self._store(self.spark).read(name)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or with ``availableNow`` by default."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = self.prepare(stream).writeStream.foreachBatch(self._commit)
        with session_settings(self.spark, _STATE_STORE_SETTINGS):
            return (
                writer.option("checkpointLocation", f"{self.path}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _store(self, spark: SparkSession) -> TableStore:
        return TableStore(spark, self.path, self.TABLES, job=self._description)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be fully consumed, because that is what updates the streaming state store.
        batch = snapshot(batch_df, **self.BATCH_METRICS)
        store = self._store(batch_df.sparkSession)
        if batch_id < store.version:
            raise RuntimeError(
                f"the progress under {self.path} is older than its tables, so input would be skipped"
            )
        if batch_id > store.version and batch.rows:
            # Spark disables adaptive query execution for the stream; re-enable it for these batch queries.
            with session_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                store.commit(self.changes(batch, store), version=batch_id)
