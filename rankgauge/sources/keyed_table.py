"""A merge-on-read Parquet table that supports upserts and deletes by key.

Rows are hash-bucketed on one key column and sorted by key. Each bucket consists of a snapshot
followed by deltas. An update writes only the changed keys, as one atomic version, and a read returns
each key's rows from the latest version that contains it. Lookups scan only the buckets they need,
and each bucket is compacted into a new snapshot once it has accumulated enough deltas.
"""

import json
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankgauge.operators.skew import filter_by_keys, filter_by_values
from rankgauge.sources.filesystem import SharedPath
from rankgauge.sources.versions import VersionedOutput
from rankgauge.workspace import create_dataframe, materialize, tidy

_SNAPSHOT, _CHANGE = "snapshot", "change"
_BUCKET_COLUMN = "_bucket"
_STATE_FILE = "_state.json"
_MAX_TRACKED_BATCHES = 100


class _TableState(NamedTuple):
    """Metadata stored with each version: the active versions per bucket and recent batch ids."""

    buckets: list[list[str]]
    batches: list[int]


class KeyedTable:
    """A versioned table. A key may have multiple rows, which are always replaced together.

    If ``bucket_by`` names a key column, the bucket count is the number of shuffle partitions in
    the session that creates the table. Set ``has_large_keys`` when the row count per key is
    unbounded, so that reads handle skew from hot keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket_by: str | None = None,
        *,
        has_large_keys: bool = False,
        changes_per_snapshot: int = 32,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.bucket_by = bucket_by
        self.has_large_keys = has_large_keys
        self.changes_per_snapshot = changes_per_snapshot
        self._versions = VersionedOutput(spark, path)

    def exists(self) -> bool:
        return self._versions.current() is not None

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether ``batch_id`` is among the recently committed micro-batches."""
        return batch_id in self._state().batches

    def bucket(self) -> Column:
        """Return a column expression for each row's bucket id."""
        return self._bucket(self._state())

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket ids for ``df``, which must have the ``bucket_by`` column."""
        return [bucket for (bucket,) in df.select(self.bucket()).distinct().collect()]

    def read_matching(self, values: DataFrame) -> DataFrame:
        """Read the rows matching a materialized DataFrame of distinct ``bucket_by`` values."""
        if not self.exists():
            return self.read()
        return filter_by_values(self.read(self.buckets_of(values)), values)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current table, or only ``buckets``. Later writes do not affect the result."""
        paths_by_bucket = self._paths(buckets)
        df = self._scan([path for paths in paths_by_bucket for path in paths[:1]])
        if delta_paths := [path for paths in paths_by_bucket for path in paths[1:]]:
            deltas = self._scan(delta_paths)
            latest_versions = deltas.groupBy(*self.key).agg(
                F.max("_version").alias("_version")
            )
            if self.has_large_keys:
                latest_versions = materialize(latest_versions)
            if max(map(len, paths_by_bucket)) > 2:
                deltas = self._filter(deltas, latest_versions, "left_semi")
            df = self._filter(
                df, latest_versions.select(self.key), "left_anti"
            ).unionByName(deltas)
        return df.where(~F.col("_deleted")).select(
            StructType.fromDDL(self.schema).names
        )

    def snapshots(self) -> DataFrame:
        """Return the bucket snapshots without deltas, for estimating table size without a scan."""
        return self._scan([path for paths in self._paths() for path in paths[:1]])

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``, unless ``batch_id`` was already committed."""
        state = self._state()
        if batch_id not in state.batches:
            self._write(_SNAPSHOT, self._live(df), range(len(state.buckets)), batch_id)

    @tidy
    def upsert(
        self, df: DataFrame, clear: DataFrame | None = None, batch_id: int | None = None
    ) -> None:
        """Upsert ``df`` by key, unless ``batch_id`` was already committed.

        Existing rows for the keys in ``clear`` are deleted even if ``df`` has no rows for them.
        """
        if self.has_batch(batch_id):
            return
        delta = self._live(df)
        if clear is not None:
            tombstones = clear.select(*self.key, F.lit(True).alias("_deleted"))
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        versions = self._write(_CHANGE, delta, (), batch_id).buckets
        if to_compact := {
            b
            for b, names in enumerate(versions)
            if len(names) > self.changes_per_snapshot
        }:
            self._write(_SNAPSHOT, self._live(self.read(to_compact)), to_compact)

    def _write(
        self,
        kind: str,
        df: DataFrame,
        replaced_buckets: Collection[int],
        batch_id: int | None = None,
    ) -> _TableState:
        """Commit ``df`` as a version that overwrites ``replaced_buckets`` and appends to others."""
        state = self._state()
        sort_columns = dict.fromkeys(
            [_BUCKET_COLUMN, self.bucket_by or _BUCKET_COLUMN, *self.key]
        )
        with self._versions.add(kind) as version:
            (
                df.withColumns(
                    {
                        "_version": F.lit(version.number),
                        _BUCKET_COLUMN: self._bucket(state),
                    }
                )
                .hint("rebalance", _BUCKET_COLUMN)
                .sortWithinPartitions(*sort_columns)
                .write.partitionBy(_BUCKET_COLUMN)
                .parquet(version.path)
            )
            written_partitions = set(SharedPath(self.spark, version.path).names())
            for bucket, version_names in enumerate(state.buckets):
                if bucket in replaced_buckets:
                    version_names.clear()
                if f"{_BUCKET_COLUMN}={bucket}" in written_partitions:
                    version_names.append(version.path.rpartition("/")[2])
            if batch_id is not None:
                state.batches[:] = [*state.batches, batch_id][-_MAX_TRACKED_BATCHES:]
            state_json = json.dumps(state._asdict())
            SharedPath(self.spark, f"{version.path}/{_STATE_FILE}").write_text(
                state_json
            )
        return state

    def _state(self) -> _TableState:
        if current := self._versions.current():
            state_json = SharedPath(
                self.spark, f"{current.path}/{_STATE_FILE}"
            ).read_text()
            return _TableState(**json.loads(state_json))
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = shuffle_partitions if self.bucket_by else 1
        return _TableState([[] for _ in range(n_buckets)], [])

    def _bucket(self, state: _TableState) -> Column:
        key_hash = F.xxhash64(self.bucket_by) if self.bucket_by else F.lit(0)
        return F.pmod(key_hash, F.lit(len(state.buckets))).cast("int")

    def _paths(self, buckets: Collection[int] | None = None) -> list[list[str]]:
        versions = self._state().buckets
        return [
            [
                f"{self._versions.folder}/{name}/{_BUCKET_COLUMN}={bucket}"
                for name in versions[bucket]
            ]
            for bucket in (range(len(versions)) if buckets is None else buckets)
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        storage_schema = f"{self.schema}, _deleted boolean, _version int"
        if not paths:
            return create_dataframe(self.spark, [], storage_schema)
        return self.spark.read.schema(storage_schema).parquet(*paths)

    def _filter(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        if self.has_large_keys:
            return filter_by_keys(df, keys, how)
        return df.join(keys, keys.columns, how)

    def _live(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema)).withColumn(
            "_deleted", F.lit(False)
        )
