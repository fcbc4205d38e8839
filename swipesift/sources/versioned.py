"""A keyed Parquet table with atomic, idempotent upserts.

Each upsert writes its rows to a new directory, a *part*, and then writes a small commit record
listing the parts of the new version. Nothing is overwritten, so a failure at any point leaves the
previous version readable. Concurrent writers are not supported.

Each part has one hash bucket per shuffle partition, so a lookup scans only the buckets that contain
the requested keys.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from swipesift.operators.lookup import Lookup, attach, join_null_safe, prefilter_by_keys
from swipesift.operators.reshape import union_all
from swipesift.schema import SchemaError
from swipesift.session import shuffle_partitions
from swipesift.sources import files
from swipesift.sources.scratch import materialize

BUCKET_COLUMN = "key_bucket"


class _Part(NamedTuple):
    name: str
    n_buckets: int


class VersionedTable:
    """A versioned table whose rows are unique on ``keys``, using null-safe equality.

    Rows are bucketed and looked up by the ``found_by`` columns, which default to ``keys``. The
    values of those columns must never change for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        found_by: Sequence[str] | None = None,
        max_parts: int = 8,
    ):
        self._spark = spark
        self._root = root
        self._max_parts = max_parts
        self._keys = list(keys)
        self._found_by = list(found_by or keys)
        self.version = self._latest_version()
        self._parts: list[_Part] = []
        self._latest_changes: list[str] = []
        self._schema: StructType | None = None
        if self.version:
            latest_commit = files.read_json(spark, self._record_path(self.version))
            self._parts = [_Part(*part) for part in latest_commit["parts"]]
            self._latest_changes = latest_commit["changes"]
            self._schema = StructType.fromJson(latest_commit["schema"])

    def _record_path(self, version: int) -> str:
        return f"{self._root}/_log/{version:010d}"

    def _receipt_path(self, change_id: str) -> str:
        return f"{self._root}/_applied/{hashlib.sha256(change_id.encode()).hexdigest()}"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list the log of a long-running stream.
        """

        def is_unused(version: int) -> bool:
            return not files.exists(self._spark, self._record_path(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    @property
    def exists(self) -> bool:
        return bool(self._parts)

    def has_applied(self, change_id: str) -> bool:
        """Return whether a change has already been committed.

        The latest commit lists its own change IDs, and every earlier change has a marker file.
        """
        marker_path = self._receipt_path(change_id)
        return change_id in self._latest_changes or files.exists(
            self._spark, marker_path
        )

    def read(self, fallback_schema: StructType | None = None) -> DataFrame:
        """Read the latest version known to this instance.

        If the table does not exist, return an empty DataFrame with ``fallback_schema``, if given.
        """
        if self.exists:
            return self._merged(self._parts)
        if fallback_schema is None:
            raise FileNotFoundError(f"no table has been stored in {self._root}")
        return self._spark.createDataFrame([], fallback_schema)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on the ``found_by`` columns.

        ``keys_df`` must be materialized and distinct. Parts are filtered before they are merged.
        """
        if not self.exists:
            return self.read()
        bucket_counts = list({part.n_buckets for part in self._parts})
        bucket_ids = keys_df.agg(
            *(collect_set(self._bucket(n)) for n in bucket_counts)
        ).first()
        buckets = dict(zip(bucket_counts, bucket_ids, strict=True))
        scanned_df = self._stacked(
            [self._scan(part, buckets[part.n_buckets]) for part in self._parts]
        )
        lookup = Lookup.measure(keys_df.select(*self._found_by), *self._found_by)
        candidates_df = prefilter_by_keys(scanned_df, lookup)
        matched_df = attach(
            candidates_df, lookup, how="left_semi", spread_by=self._keys
        )
        return self._newest(matched_df, len(self._parts))

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Add a ``stored`` struct with the table's current values for each key, or null if absent.

        ``rows`` must be unique on ``keys``, and the table's ``found_by`` must equal ``keys``.
        """
        rows = materialize(rows)
        matched_df = self.matching(rows) if self.exists else rows.limit(0)
        values = struct(
            *(name for name in matched_df.columns if name not in self._keys)
        )
        return join_null_safe(
            rows,
            matched_df.select(*self._keys, values.alias("stored")),
            self._keys,
            "left",
        )

    def upsert(self, rows: DataFrame, *changes: str) -> None:
        """Upsert ``rows`` by key, unless every ID in ``changes`` has already been applied."""
        if all(map(self.has_applied, changes)):
            return
        if self.exists and rows.schema.simpleString() != self._schema.simpleString():
            raise SchemaError(
                f"{self._root} holds other columns than {', '.join(changes)}"
            )
        self._schema = rows.schema
        parts = self._compacted([*self._parts, self._write(rows)])
        for change_id in self._latest_changes:
            if not files.exists(self._spark, self._receipt_path(change_id)):
                files.write_record(
                    self._spark, self._receipt_path(change_id), change_id
                )
        commit = {
            "parts": parts,
            "changes": changes,
            "schema": self._schema.jsonValue(),
        }
        files.write_record(self._spark, self._record_path(self.version + 1), commit)
        self._parts, self._latest_changes, self.version = (
            parts,
            list(changes),
            self.version + 1,
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self._found_by), lit(n_buckets)).cast("int")

    def _write(self, rows: DataFrame) -> _Part:
        part = _Part(
            f"rows-{files.generate_unique_name()}", shuffle_partitions(self._spark)
        )
        bucketed_df = rows.withColumn(BUCKET_COLUMN, self._bucket(part.n_buckets))
        aqe_enabled = (
            rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        )
        if aqe_enabled or self._found_by != self._keys:
            # Unlike a repartition, a rebalance splits a hot key's bucket across several tasks.
            bucketed_df = bucketed_df.hint("rebalance", BUCKET_COLUMN)
        else:
            # Stateful streams ignore the rebalance hint, so every task would write to every bucket.
            bucketed_df = bucketed_df.repartitionById(
                part.n_buckets, col(BUCKET_COLUMN)
            )
        bucketed_df.write.partitionBy(BUCKET_COLUMN).parquet(
            f"{self._root}/{part.name}", compression="zstd"
        )
        return part

    def _scan(self, part: _Part, buckets: Sequence[int] | None = None) -> DataFrame:
        schema = StructType([*self._schema]).add(BUCKET_COLUMN, "integer")
        df = self._spark.read.schema(schema).parquet(f"{self._root}/{part.name}")
        return (
            df if buckets is None else df.filter(col(BUCKET_COLUMN).isin(buckets))
        ).drop(BUCKET_COLUMN)

    @staticmethod
    def _stacked(part_dfs: Sequence[DataFrame]) -> DataFrame:
        return union_all(
            df.withColumn("_age", lit(-i)) for i, df in enumerate(part_dfs)
        )

    def _newest(self, df: DataFrame, n_parts: int) -> DataFrame:
        if n_parts > 1:
            rank = row_number().over(Window.partitionBy(*self._keys).orderBy("_age"))
            df = df.withColumn("_age", rank).filter("_age = 1")
        return df.drop("_age")

    def _merged(self, parts: Sequence[_Part]) -> DataFrame:
        base_df, *delta_dfs = map(self._scan, parts)
        if not delta_dfs:
            return base_df
        updates_df = self._stacked(delta_dfs)
        unchanged_df = join_null_safe(
            base_df, updates_df.select(*self._keys), self._keys, "left_anti"
        )
        return unchanged_df.unionByName(self._newest(updates_df, len(delta_dfs)))

    def _compacted(self, parts: list[_Part]) -> list[_Part]:
        """Compact the newest parts if ``max_parts`` is exceeded, skipping much larger old ones."""
        if len(parts) <= self._max_parts:
            return parts
        sizes = [files.size(self._spark, f"{self._root}/{part.name}") for part in parts]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return [*parts[:start], self._write(self._merged(parts[start:]))]
