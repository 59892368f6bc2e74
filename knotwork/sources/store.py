"""Versioned Parquet tables that a job updates incrementally and can resume after a restart.

Each batch writes only its changed rows, to a new folder per table. It then publishes a small JSON
manifest that lists the active folders. Readers use the latest manifest, so a commit is atomic
across all tables. Nothing is overwritten or deleted: a folder that the latest manifest does not
reference is obsolete, and its cleanup is left to the owner's retention policy.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from knotwork.plans.skew import lookup_join
from knotwork.plans.snapshots import Snapshot, snapshot
from knotwork.sources.buckets import read_bucketed, write_bucketed

logger = logging.getLogger(__name__)

# Aggregates that merge the rows of one key across batches; {} is a placeholder for each non-key column.
MERGE_LATEST = "max_by({}, batch_version)"
MERGE_SUM = "sum({})"

# Number of folders with the same batch count that are compacted into one. This keeps both the
# rewrites per row and the folders opened per read logarithmic in the number of batches.
FOLDERS_PER_COMPACTION = 8


@dataclass(frozen=True)
class TableSpec:
    """The schema, merge rules and bucketing of a stored table.

    Attributes:
        schema: column names and primitive types, such as ``"id bigint, score double"``.
        key: the upsert key columns. Without a key, batches are appended.
        merge: the aggregate that merges rows with the same key.
        keep: a filter on merged rows; rows that fail it are treated as deleted.
        bucket_by: the integer column used for bucketed lookups; see :mod:`knotwork.sources.buckets`.
    """

    schema: str
    key: tuple[str, ...] = ()
    merge: str = MERGE_LATEST
    keep: str = "true"
    bucket_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to data type, in schema order."""
        return dict(column.split() for column in self.schema.split(","))


class _DataFolder(TypedDict):
    path: str
    n_batches: int
    n_buckets: int


class TableStore:
    """A set of ``tables`` stored under ``path``. Supports concurrent readers but only a single writer.

    ``job`` describes the input and settings that produce the tables. Opening a store that was written
    with a different description fails, so that a restart cannot mix the results of two runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, TableSpec],
        job: str = "",
    ) -> None:
        self.spark = spark
        self.path = path
        self.tables = tables
        self._record = self._newest_record() or {
            "version": -1,
            "job": job,
            "folders": {},
        }
        if self._record["job"] != job:
            raise ValueError(
                f"{path} holds the state of another job: {self._record['job']}"
            )

    @property
    def version(self) -> int:
        """The version of the last committed batch, or -1 if there is none."""
        return self._record["version"]

    def read(self, table_name: str, among: Snapshot | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered to the distinct keys in ``among``.

        ``among`` has the ``bucket_by`` column, if any, and any key columns. The filter is applied before any shuffle.
        """
        spec = self.tables[table_name]
        return self._merged(
            spec, self._record["folders"].get(table_name, []), among
        ).where(spec.keep)

    def commit(
        self, changes: Mapping[str, DataFrame | Snapshot], version: int | None = None
    ) -> None:
        """Atomically commit one batch, which must have at most one row per key in each table."""
        version = self.version + 1 if version is None else version
        folders = dict(self._record["folders"])
        for name, data in changes.items():
            folders[name] = self._compacted(
                name,
                [*folders.get(name, []), self._write(name, data, version)],
                version,
            )
        manifest = {**self._record, "version": version, "folders": folders}
        self._publish(manifest)
        self._record = manifest
        logger.info("committed batch %d to %s", version, self.path)

    def _compacted(
        self, name: str, folders: list[_DataFolder], version: int
    ) -> list[_DataFolder]:
        """Compact the newest ``folders`` while at least ``FOLDERS_PER_COMPACTION`` have the same batch count."""
        while (
            sum(folder["n_batches"] == folders[-1]["n_batches"] for folder in folders)
            >= FOLDERS_PER_COMPACTION
        ):
            older, newest = (
                folders[:-FOLDERS_PER_COMPACTION],
                folders[-FOLDERS_PER_COMPACTION:],
            )
            n_batches = sum(folder["n_batches"] for folder in newest)
            folders = [
                *older,
                self._write(
                    name, self._merged(self.tables[name], newest), version, n_batches
                ),
            ]
        return folders

    def _merged(
        self,
        spec: TableSpec,
        folders: Sequence[_DataFolder],
        among: Snapshot | None = None,
    ) -> DataFrame:
        """Read ``folders`` and merge them into one row per key, including deleted keys."""
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {column}"
                for column, data_type in spec.types.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        buckets_by_path = {
            f"{self.path}/{folder['path']}": folder["n_buckets"] for folder in folders
        }
        schema = f"{spec.schema}, batch_version bigint"
        if spec.bucket_by:
            df = read_bucketed(
                self.spark, buckets_by_path, schema, spec.bucket_by, among
            )
        else:
            df = self.spark.read.schema(schema).parquet(*buckets_by_path)
            df = (
                df
                if among is None
                else lookup_join(df, among, among.df.columns, "left_semi")
            )
        if spec.key and len(folders) > 1:
            value_cols = [column for column in spec.types if column not in spec.key]
            df = df.groupBy(*spec.key).agg(
                *(expr(f"{spec.merge.format(name)} AS {name}") for name in value_cols)
            )
        return df.selectExpr(*spec.types)

    def _write(
        self, name: str, data: DataFrame | Snapshot, version: int, n_batches: int = 1
    ) -> _DataFolder:
        spec = self.tables[name]
        folder = f"{name}/{version}-{uuid.uuid4().hex}"
        n_buckets = 1
        exprs = [
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in spec.types.items()
        ]
        exprs.append(f"{version}L AS batch_version")
        if spec.bucket_by:
            materialized = data if isinstance(data, Snapshot) else snapshot(data)
            n_buckets = write_bucketed(
                materialized.select(*exprs), f"{self.path}/{folder}", spec.bucket_by
            )
        else:
            (data.df if isinstance(data, Snapshot) else data).selectExpr(
                *exprs
            ).write.parquet(f"{self.path}/{folder}")
        return _DataFolder(path=folder, n_batches=n_batches, n_buckets=n_buckets)

    def _locate(self, file_name: str) -> tuple[Any, Any]:
        """Return the Hadoop file system and path of a manifest, so that any URI Spark supports works."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.path}/commits/{file_name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _newest_record(self) -> dict[str, Any] | None:
        fs, pattern = self._locate("*.json")
        sorted_statuses = fs.globStatus(pattern)
        if not sorted_statuses:
            return None
        stream = fs.open(sorted_statuses[len(sorted_statuses) - 1].getPath())
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _publish(self, manifest: dict[str, Any]) -> None:
        fs, temp_path = self._locate(f"{uuid.uuid4().hex}.draft")
        _, final_path = self._locate(f"{manifest['version']:020d}.json")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise RuntimeError(
                f"batch {manifest['version']} of {self.path} was already written by another run"
            )
