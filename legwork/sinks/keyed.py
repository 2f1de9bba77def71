"""A merge-on-read table with upserts by key, atomic commits and write cost proportional to the update size."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from legwork.errors import InvalidOptionError, TargetMismatchError
from legwork.filesystem import FileSystem, escape_glob
from legwork.operators.joins import bloom_lookup_join
from legwork.operators.rows import hash_bucket, union_by_name
from legwork.sources.tables import create_local_df
from legwork.workspace import stage

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 4
MAX_SEGMENTS = 8

_VERSIONS = "_versions"
_SEGMENTS = "_segments"
_HISTORY = "_history"
_AGE = "_age"


def choose_bucket_count(rows: int) -> int:
    """Return the recommended bucket count for a table with the given row count."""
    return max(MIN_BUCKETS, math.ceil(rows / ROWS_PER_BUCKET))


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as immutable Parquet *segments*, with one manifest per version that lists them.

    The first segment is the base. Each later segment holds the keys and new rows of one update, and
    the latest segment containing a key determines its rows. A version is committed by renaming its
    manifest into place, so a run that fails before then leaves the table unchanged. Segments are
    hash-bucketed by key, so a lookup scans only the matching buckets.

    Concurrent writers are not supported. Read the table through :meth:`read`; its files are hidden
    from plain Parquet readers, which would return superseded rows.
    """

    spark: SparkSession
    folder: str
    keys: tuple[str, ...]
    schema: StructType
    buckets: int
    generation: str

    @classmethod
    def create(
        cls, rows: DataFrame, folder: str, keys: Sequence[str], buckets: int
    ) -> KeyedTable:
        """Create a table from ``rows`` in ``folder``, replacing any existing keyed table and its history."""
        table = cls._new(rows.sparkSession, folder, keys, rows.schema, buckets)
        table._commit(
            _read_latest_manifest(table.spark, folder)[0], [table._write_segment(rows)]
        )
        return table

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, keys: Sequence[str] | None = None
    ) -> KeyedTable:
        """Open the table in ``folder``, validating its key columns against ``keys`` if given."""
        _, manifest = _read_latest_manifest(spark, folder)
        if not manifest or list(keys or manifest["keys"]) != manifest["keys"]:
            raise TargetMismatchError(
                f"{folder} holds no table keyed by {', '.join(keys or ['any columns'])}"
            )
        metadata = (
            tuple(manifest["keys"]),
            StructType.fromJson(manifest["schema"]),
            manifest["buckets"],
            manifest["generation"],
        )
        return cls(spark, FileSystem(spark, folder).absolute(folder), *metadata)

    @classmethod
    def open_or_start(
        cls,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType,
        buckets: int,
    ) -> KeyedTable:
        """Open the table in ``folder``, or create an empty one. ``buckets`` applies only to a new table."""
        if not _read_latest_manifest(spark, folder)[1]:
            cls._new(spark, folder, keys, schema, buckets)._commit(0, [])
        table = cls.open(spark, folder, keys)
        if table.schema.simpleString() != schema.simpleString():
            raise TargetMismatchError(
                f"{folder} holds a table with other columns than this job writes"
            )
        return table

    def history(self, schema: StructType) -> KeyedTable:
        """Open or create the history table of source rows, which has the same keys. :meth:`create` resets it."""
        history_dir = f"{self.folder}/{_HISTORY}/{self.generation}"
        return self.open_or_start(
            self.spark, history_dir, self.keys, schema, self.buckets
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later updates. It may depend on a staging table."""
        return self._resolve(self._segments()[1])

    def count(self) -> int:
        """Count the current rows, scanning only the key columns."""
        return replace(self, schema=self._key_schema()).read().count()

    def keys_in(self, rows: DataFrame) -> DataFrame:
        """Stage and return the distinct keys of ``rows``."""
        return stage(rows.select(*self.keys).distinct())

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Look up the current rows for the staged, distinct ``keys``, scanning only their buckets."""
        _, segments = self._segments()
        if not segments:
            return create_local_df(self.spark, [], self.schema)
        bucket_ids = keys.agg(
            F.collect_set(hash_bucket(self.keys, self.buckets))
        ).first()[0]
        return self._resolve(segments, bucket_ids, keys)

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> str:
        """Replace all existing rows for the distinct ``keys`` with ``rows`` and return the new segment's name."""
        version, segments = self._segments()
        # The base segment supersedes nothing, so its keys would never be read.
        new_segment = self._write_segment(rows, keys if segments else None)
        self._commit(version, [*segments, new_segment])
        if len(segments) >= MAX_SEGMENTS:
            self.compact(self._first_small_segment())
        return new_segment

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert the result of applying ``merge_fn`` to the union of ``rows`` and the current rows for their keys.

        Return the rows as written. Pass ``keys`` to reuse an already computed ``keys_in(rows)``.
        """
        keys = self.keys_in(rows) if keys is None else keys
        new_segment = self.replace_keys(
            keys, merge_fn(union_by_name([self.rows_of(keys), rows]))
        )
        return self._scan([new_segment], "rows").drop(_AGE)

    def compact(self, first: int = 0) -> None:
        """Compact the segments from index ``first`` onward into one, without changing the table's contents."""
        version, segments = self._segments()
        keys_df = (
            self._scan(segments[first:], "keys").select(*self.keys).distinct()
            if first
            else None
        )
        self._commit(
            version,
            [
                *segments[:first],
                self._write_segment(self._resolve(segments[first:]), keys_df),
            ],
        )

    def unused_folders(self) -> list[str]:
        """List the directories orphaned by earlier versions or failed runs. Cleanup is left to the table owner."""
        fs = FileSystem(self.spark, self.folder)
        history_dir = f"{self.folder}/{_HISTORY}/{self.generation}"
        referenced = {*self._segments()[1], self.generation}
        entries = [
            entry
            for subdir in (_SEGMENTS, _HISTORY)
            for entry in fs.entries(f"{self.folder}/{subdir}")
        ]
        history_orphans = (
            self.open(self.spark, history_dir).unused_folders()
            if _read_latest_manifest(self.spark, history_dir)[1]
            else []
        )
        return [
            entry.path for entry in entries if entry.name not in referenced
        ] + history_orphans

    @classmethod
    def _new(
        cls,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType,
        buckets: int,
    ) -> KeyedTable:
        if buckets < 1:
            raise InvalidOptionError("there must be at least one bucket")
        fs = FileSystem(spark, folder)
        if unexpected := {entry.name for entry in fs.entries(folder)} - {
            _VERSIONS,
            _SEGMENTS,
            _HISTORY,
        }:
            raise TargetMismatchError(
                f"{folder} is not a keyed table's folder: it holds {min(unexpected)}"
            )
        return cls(
            spark,
            fs.absolute(folder),
            tuple(keys),
            schema.toNullable(),
            buckets,
            uuid.uuid4().hex,
        )

    def _key_schema(self) -> StructType:
        return StructType([self.schema[key] for key in self.keys])

    def _segments(self) -> tuple[int, list[str]]:
        version, manifest = _read_latest_manifest(self.spark, self.folder)
        return version, manifest["segments"]

    def _first_small_segment(self) -> int:
        """Return the compaction start index, including an older segment only if newer ones reach half its size."""
        fs = FileSystem(self.spark, self.folder)
        sizes = [
            fs.size(f"{self.folder}/{_SEGMENTS}/{segment}")
            for segment in self._segments()[1]
        ]
        start = len(sizes) - 2
        while start and 2 * sum(sizes[start:]) >= sizes[start - 1]:
            start -= 1
        return start

    def _resolve(
        self,
        segments: list[str],
        buckets: list[int] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows in ``segments`` not superseded by a later segment, optionally filtered to ``keys``.

        Rows that are neither superseded nor requested are not shuffled, regardless of the update size.
        """
        df = self._scan(segments, "rows", buckets)
        updated_keys = self._scan(segments[1:], "keys", buckets)
        min_age = F.min(_AGE).alias("_newest")
        if keys is None:
            latest_df = df.where(F.col(_AGE) == 0)
            older_df = df.where(F.col(_AGE) > 0)
            df = union_by_name(
                [
                    bloom_lookup_join(
                        older_df,
                        updated_keys.groupBy(*self.keys).agg(min_age),
                        self.keys,
                        "left",
                    ),
                    latest_df,
                ]
            )
        elif len(segments) == 1:
            return bloom_lookup_join(
                df.drop(_AGE), keys.to(self._key_schema()), self.keys
            )
        else:
            lookup_df = (
                union_by_name([updated_keys, keys])
                .groupBy(*self.keys)
                .agg(min_age, F.bool_or(F.isnull(_AGE)).alias("_wanted"))
            )
            df = bloom_lookup_join(df, stage(lookup_df.where("_wanted")), self.keys)
        return df.where(F.col(_AGE) <= F.coalesce("_newest", _AGE)).select(
            *self.schema.names
        )

    def _scan(
        self, segments: list[str], subdir: str, buckets: list[int] | None = None
    ) -> DataFrame:
        """Read each segment's ``rows`` or ``keys`` subdirectory, adding the segment's age (0 for the latest)."""
        schema = StructType(
            [
                field
                for field in self.schema
                if subdir == "rows" or field.name in self.keys
            ]
        )
        dfs = []
        for segment in reversed(segments):
            path = escape_glob(f"{self.folder}/{_SEGMENTS}/{segment}/{subdir}")
            df = self.spark.read.schema(
                StructType(list(schema)).add("bucket", "integer")
            ).parquet(path)
            dfs.append(
                (
                    df if buckets is None else df.where(F.col("bucket").isin(buckets))
                ).drop("bucket")
            )
        dfs = dfs or [create_local_df(self.spark, [], schema)]
        return union_by_name(
            df.withColumn(_AGE, F.lit(age)) for age, df in enumerate(dfs)
        )

    def _write_segment(self, rows: DataFrame, keys: DataFrame | None = None) -> str:
        segment = uuid.uuid4().hex
        for subdir, df in {"rows": rows.to(self.schema), "keys": keys}.items():
            if df is not None:
                bucketed_df = df.withColumn(
                    "bucket", hash_bucket(self.keys, self.buckets)
                ).hint("rebalance", "bucket")
                path = f"{self.folder}/{_SEGMENTS}/{segment}/{subdir}"
                bucketed_df.write.parquet(
                    path, partitionBy="bucket", compression="zstd"
                )
        return segment

    def _commit(self, base_version: int, segments: list[str]) -> None:
        """Commit ``segments`` as ``base_version + 1``, failing if another writer already committed that version."""
        fs = FileSystem(self.spark, self.folder)
        versions_dir = f"{self.folder}/{_VERSIONS}"
        metadata = {
            "keys": self.keys,
            "schema": self.schema.jsonValue(),
            "buckets": self.buckets,
        }
        manifest = json.dumps(
            metadata | {"generation": self.generation, "segments": segments}
        )
        fs.publish(f"{versions_dir}/{base_version + 1:012d}.json", manifest.encode())


def _read_latest_manifest(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Return the table's latest version number and manifest, or ``(0, {})`` if nothing has been committed."""
    fs = FileSystem(spark, folder)
    version = fs.last_in_series(lambda n: f"{folder}/{_VERSIONS}/{n:012d}.json")
    return version, (
        json.loads(fs.read(f"{folder}/{_VERSIONS}/{version:012d}.json"))
        if version
        else {}
    )
