"""Versioned output tables with atomic commits on plain file storage.

Spark's overwrite mode deletes a directory before writing, so a failure in between loses the table.
Here each write goes to a new versioned subdirectory and is committed by Spark's success marker.
Nothing is deleted, so earlier versions stay readable until they are explicitly expired.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from seriesmill.cluster import run_concurrently, glob, materialize, write_text_file
from seriesmill.operators.joins import prevent_broadcast, shuffled_if_long

# Flags tombstone rows, which record that a key was deleted.
_TOMBSTONE_COLUMN = "_removed"
_ERA, _BUCKET = "_era", "_bucket"

# Pointer file written by ``replace`` that tells external tools which subdirectory to read.
CURRENT_POINTER_FILE = "_CURRENT"

# Config key for a new partitioned table's bucket count, and the prefix of the file recording it.
BUCKETS_SETTING = "spark.seriesmill.tableBuckets"
_BUCKETS_NOTE = "_BUCKETS_"

# Glob pattern for commit directories: first version, last version and a random suffix.
VERSION_DIR_GLOB = f"v{'[0-9]' * 6}*-{'[0-9]' * 6}*-{'[0-9a-f]' * 8}"


class Partitioning(NamedTuple):
    """Partitions by time period (``era``, e.g. year or day) and by hash bucket of ``id_column``.

    Both must be derivable from the table's keys. A new table uses ``buckets`` unless the session
    overrides it with ``BUCKETS_SETTING``. The bucket count is fixed once the table is created.
    """

    era: Column
    id_column: str
    buckets: int

    def columns(self) -> dict[str, Column]:
        bucket = pmod(xxhash64(self.id_column), lit(self.buckets))
        return {_ERA: self.era.cast("int"), _BUCKET: bucket.cast("int")}


class _Commit(NamedTuple):
    """A directory holding the changes for a version range; a full snapshot if it starts at 0."""

    first: int
    last: int
    folder: str


class Table:
    """A versioned, directory-based table that supports one writer at a time.

    ``keys`` are the non-null columns that ``upsert`` matches on. With ``partitioning``, a batch
    lookup reads only the partitions it touches. Formats without an embedded schema need ``schema``
    to be read from another process. ``is_new`` optionally flags rows whose key is absent from all
    earlier versions, so reads can skip looking for older rows that they supersede.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        file_format: str = "parquet",
        schema: StructType | str | None = None,
        fold_every: int = 8,
        partitioning: Partitioning | None = None,
        is_new: Column | bool = False,
    ):
        if fold_every < 2:
            raise ValueError("fold_every must be at least 2")
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.file_format = file_format
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.fold_every = fold_every
        self.partitioning = partitioning
        self.is_new = is_new

    def next_version(self) -> int:
        """Return the version of the next write, or 0 if the table does not exist yet."""
        return max((commit.last for commit in self._writes()), default=-1) + 1

    def folders(self) -> list[str]:
        """Return the active commit directories; after ``replace``, one that any tool can read."""
        return [commit.folder for commit in self._live()]

    def superseded_folders(self) -> list[str]:
        """Return the directories no longer needed for reads or for replaying the last write.

        Directories from failed writes are included once a later version is committed.
        """
        latest_version = self.next_version() - 1
        retained = self._live()
        if any(commit.first for commit in self._writes()):
            retained += self._live(before=latest_version)
        candidates = map(
            _parse_commit_dir, glob(self.spark, f"{self.path}/{VERSION_DIR_GLOB}")
        )
        return [
            c.folder
            for c in candidates
            if c.last < latest_version and c not in retained
        ]

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the table, optionally as it was ``before`` a version; ``where`` may filter keys."""
        if active_commits := self._live(before):
            return _drop_tombstones(self._combined(active_commits, where))
        if self.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(*null_columns).limit(0)

    def beside(
        self, df: DataFrame, before: int | None = None, onwards: bool = False
    ) -> DataFrame:
        """Read the partitions that ``df`` touches, including later periods if ``onwards``."""
        if not self.partitioning or not self._live(before):
            return self.read(before)
        partitions_df = df.withColumns(self._partition_columns)
        era = col(_ERA)
        partition_filters = [
            when(
                col(_BUCKET) == bucket, era >= min(eras) if onwards else era.isin(eras)
            )
            for bucket, eras in partitions_df.groupBy(_BUCKET)
            .agg(collect_set(_ERA))
            .collect()
        ]
        return self.read(before, coalesce(*partition_filters, lit(False)))

    def matching(
        self,
        df: DataFrame,
        keys: Sequence[str] | None = None,
        before: int | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Return the stored rows that match ``df`` on ``keys`` (the table's keys by default).

        Callers that join the result to ``df`` anyway can pass ``exact=False``. If ``df`` is too
        large to broadcast, this returns every row in the partitions it touches, avoiding a shuffle.
        """
        stored_df = self.beside(df, before)
        lookup_df = shuffled_if_long(df) if self._live(before) else df
        needs_shuffle = lookup_df is not df
        if needs_shuffle and not exact:
            return prevent_broadcast(stored_df)
        return stored_df.join(lookup_df, list(keys or self.keys), "left_semi").select(
            stored_df.columns
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows as stored."""
        self.schema = df.schema
        commit = self._write(df, 0, self.next_version(), partition_by)
        write_text_file(
            self.spark,
            f"{self.path}/{CURRENT_POINTER_FILE}",
            commit.folder.rpartition("/")[2],
        )
        return self._load(commit)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        clearing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, delete keys found only in ``clearing``, and return ``df`` as stored.

        Only the changes are written. Streaming jobs pass their batch ID as ``version``: an existing
        version is not written again, so replaying a batch is idempotent.
        """
        self.schema = df.schema
        version = self.next_version() if version is None else version
        commit = next((c for c in self._writes() if c.first == c.last == version), None)
        if commit is None:
            changes_df = df.withColumn(_TOMBSTONE_COLUMN, lit(False))
            if clearing is not None:
                tombstones_df = clearing.select(
                    *self.keys, lit(True).alias(_TOMBSTONE_COLUMN)
                )
                changes_df = changes_df.unionByName(
                    tombstones_df, allowMissingColumns=True
                )
            commit = self._write(changes_df, version, version)
            self._fold(version)
        return _drop_tombstones(self._load(commit))

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> DataFrame:
        """Merge ``df`` (one row per key) with matching stored rows via ``combine``, then upsert."""
        self.schema = df.schema
        if self._live(before=version):
            df = materialize(df)
            df = combine(df.unionByName(self.matching(df, before=version)))
        return self.upsert(df, version)

    def insert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Deduplicate ``df``, then insert and return only the rows with keys not yet stored."""
        df, self.schema = df.distinct(), df.schema
        if self._live(before=version):
            df = materialize(df)
            existing_df = prevent_broadcast(self.matching(df, before=version))
            df = df.join(existing_df, self.keys, "left_anti").select(df.columns)
        return self.upsert(df, version)

    @cached_property
    def _partition_columns(self) -> dict[str, Column]:
        """The partition column expressions, using the bucket count the table was created with."""
        num_buckets = self.partitioning.buckets
        if marker_files := glob(self.spark, f"{self.path}/{_BUCKETS_NOTE}*"):
            num_buckets = int(marker_files[0].rpartition(_BUCKETS_NOTE)[2])
        elif not self._writes():
            num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(num_buckets)))
            if num_buckets < 1:
                raise ValueError(f"{BUCKETS_SETTING} must be at least 1")
            write_text_file(self.spark, f"{self.path}/{_BUCKETS_NOTE}{num_buckets}", "")
        return self.partitioning._replace(buckets=num_buckets).columns()

    def _fold(self, version: int) -> None:
        """Run tiered compaction, merging every ``fold_every`` commits of a tier into one.

        Reads then touch few directories, and a row is rewritten only a logarithmic number of times.
        """
        span = 1
        while (version + 1) % (span * self.fold_every) == 0:
            span *= self.fold_every
        recent_commits = [
            commit for commit in self._live() if commit.last > version - span
        ]
        if len(recent_commits) > 1:
            self._write(
                self._combined(recent_commits), recent_commits[0].first, version
            )

    def _combined(
        self, commits: list[_Commit], where: Column | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest of ``commits`` that contains the key."""
        base_df, *deltas = [self._load(commit, where) for commit in commits]
        if not deltas:
            return base_df
        indexed_deltas = [
            df.withColumn("_place", lit(index)) for index, df in enumerate(deltas)
        ]
        changes_df = reduce(DataFrame.unionByName, indexed_deltas)
        is_new = lit(self.is_new).eqNullSafe(True)
        inserts_df = changes_df.filter(is_new)
        updates_df = changes_df.filter(~is_new)
        latest_df = shuffled_if_long(
            updates_df.groupBy(*self.keys).agg(F.max("_place").alias("_place"))
        )
        # The oldest commit is the largest, so it is only anti-joined and never aggregated.
        unchanged_df = base_df.join(latest_df, self.keys, "left_anti")
        if len(deltas) > 1:
            updates_df = updates_df.join(latest_df, latest_df.columns, "left_semi")
            changes_df = updates_df.unionByName(
                inserts_df.join(latest_df, self.keys, "left_anti")
            )
        return changes_df.unionByName(unchanged_df, allowMissingColumns=True).select(
            deltas[0].columns
        )

    def _writes(self) -> list[_Commit]:
        markers = glob(self.spark, f"{self.path}/{VERSION_DIR_GLOB}/_SUCCESS")
        return [_parse_commit_dir(marker.rpartition("/")[0]) for marker in markers]

    def _live(self, before: int | None = None) -> list[_Commit]:
        """Return the fewest commits covering all versions ``before`` a given one, oldest first."""
        active_commits = []
        for commit in sorted(
            self._writes(), key=lambda commit: (-commit.last, commit.first)
        ):
            if before is None or commit.last < before:
                active_commits.insert(0, commit)
                before = commit.first
        return active_commits

    def _write(
        self,
        df: DataFrame,
        first_version: int,
        last_version: int,
        partition_by: Sequence[str] = (),
    ) -> _Commit:
        # The random suffix keeps a retry from colliding with the output of a failed attempt.
        commit_dir = f"{self.path}/v{first_version:06d}-{last_version:06d}-{uuid.uuid4().hex[:8]}"
        df = df if first_version else _drop_tombstones(df)
        if self.partitioning:
            partition_by = _ERA, _BUCKET
            # Rebalancing writes one file per small partition and splits large partitions by size.
            # Range partitioning would too, but it recomputes all rows to sample the boundaries.
            df = df.withColumns(self._partition_columns).hint(
                "rebalance", *partition_by
            )
        writer = df.write.partitionBy(*partition_by)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(commit_dir, self.file_format)
        return _Commit(first_version, last_version, commit_dir)

    def _load(self, commit: _Commit, where: Column | None = None) -> DataFrame:
        schema = self.schema
        if schema is not None and commit.first:
            schema = StructType(list(schema)).add(_TOMBSTONE_COLUMN, "boolean")
        read_schema = schema
        if schema is not None and self.partitioning:
            read_schema = (
                StructType(list(schema)).add(_ERA, "integer").add(_BUCKET, "integer")
            )
        df = self.spark.read.load(commit.folder, self.file_format, read_schema)
        df = df if where is None else df.filter(where)
        return df.drop(_ERA, _BUCKET) if schema is None else df.select(schema.names)


def _parse_commit_dir(folder: str) -> _Commit:
    first_version, last_version, _ = folder.rpartition("/v")[2].split("-")
    return _Commit(int(first_version), int(last_version), folder)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    if _TOMBSTONE_COLUMN not in df.columns:
        return df
    return df.filter(~col(_TOMBSTONE_COLUMN).eqNullSafe(True)).drop(_TOMBSTONE_COLUMN)


def publish_tables(output: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Concurrently replace the named tables under ``output`` and return them as stored."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(Table(spark, f"{output}/{name}").replace, tables[name])
        for name in tables
    ]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))
