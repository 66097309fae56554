"""Versioned Parquet tables that support replace, append and merge (upsert) writes.

Plain Parquet supports neither upserts nor atomic overwrites, so every write goes to a new version folder,
which becomes visible only once its commit marker exists:

    daily_video_stats/00000001-replace/
    daily_video_stats/00000002-merge/
    daily_video_stats/00000003-merge/
    daily_video_stats/00000004-merge-since-00000002/

The current snapshot is the latest `replace` (the base) plus all later folders (the deltas). A `since` folder
supersedes the small deltas that were compacted into it. An interrupted job leaves the previous snapshot intact,
a merge writes only changed rows, and a DataFrame read before a write still sees the earlier snapshot. This module
never deletes files; `superseded` lists the folders a retention policy may remove. Concurrent writers to the same
table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from moodlake.operators.counting import observe_counts
from moodlake.operators.joins import lookup_join, null_safe_anti_join
from moodlake.operators.sizes import estimated_bytes, fits_broadcast
from moodlake.schemas import BOOLEAN, INT, TableSpec
from moodlake.session import get_shuffle_partitions
from moodlake.sources.buckets import read_buckets, write_buckets
from moodlake.sources.files import Location
from moodlake.sources.tables import create_empty_df

# Tombstone column: set it to true in rows passed to `merge` to delete their keys from the table.
DELETED = "_deleted"

# A table with bucketing enabled gets one bucket per shuffle partition, once the estimated bucket size exceeds this.
MIN_BUCKET_BYTES = 16 << 20

# Before an append or merge, a table is fully compacted if its merge deltas exceed both this fraction of its size and
# this many bytes. This keeps the cost of compaction proportional to the data written.
COMPACT_AT_SHARE = 1 / 3
COMPACT_AT_BYTES = 16 << 20

# Opening many folders is slow, so at this count the latest small deltas are compacted into one.
COMPACT_AT_FOLDERS = 64

# Skip file pruning when a lookup matches more files than this.
_MAX_PICKED_FILES = 1000

_VERSION = "_version"
_FOLDER_NAME = re.compile(
    r"(\d{8})-(replace|append|merge)(?:-(\d+)-buckets|-since-(\d{8})|-(.+))?"
)
_COMPLETE = "_SUCCESS"
_MARK_COMPLETE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class WriteResult:
    """The rows and row count of a single write, including any columns outside the table schema."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class _Folder:
    path: str
    version: int
    kind: str
    buckets: int
    since: int
    label: str | None


class StoredTable:
    """A versioned Parquet table defined by `spec` and stored at `<root>/<spec.name>`."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.root = str(root).rstrip("/")
        self.path = f"{self.root}/{spec.name}"
        self._listing: list[str] | None = None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the folder listing for the table's writer. Within the block, only this instance's writes update it."""
        previous_listing = self._listing
        self._listing = self._names()
        try:
            yield
        finally:
            self._listing = previous_listing

    def exists(self) -> bool:
        return bool(self._current_folders())

    def create(self) -> bool:
        """Create an empty table with the declared schema if none exists. Return whether it was created.

        The Parquet file holds only a footer, so no Spark job is needed.
        """
        if self.exists():
            return False
        footer = pa.BufferOutputStream()
        path = self._next_folder("replace").path
        pq.ParquetWriter(footer, to_arrow_schema(self.spec.schema)).close()
        Location(self.spark, f"{path}/part-00000.parquet").create(
            footer.getvalue().to_pybytes()
        )
        Location(self.spark, f"{path}/{_COMPLETE}").create(b"")
        return True

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"No table is stored at {self.path}.")
        return self.read_or_empty()

    def read_or_empty(self) -> DataFrame:
        return self._combine(self._scan)

    def read_with_notes(self, changes: DataFrame, **defaults: str | bool) -> DataFrame:
        """Read the table and left-join the named extra columns from `changes`, filling nulls with `defaults`."""
        key_columns = list(self.spec.key)
        annotated_df = self.read().join(
            changes.select(*key_columns, *defaults), key_columns, "left"
        )
        return annotated_df.select(*self.spec.columns, *defaults).fillna(defaults)

    def read_matching(
        self, lookup_df: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Semi-join the table with `lookup_df` on all lookup columns. Merges must not update those columns.

        Use this to match a batch against a much larger table. Folders are filtered before they are combined. For a
        small batch, only the join columns are scanned in full; other columns are read only from matching files.
        `predicate` is pushed down to the scans, so a merge must not make a row stop satisfying it, except by deletion.
        """
        join_keys = lookup_df.columns
        is_small_batch = fits_broadcast(lookup_df)
        distribution_columns = list(self.spec.key or self.spec.columns)
        file_path = F.col("_metadata.file_path")

        def semi_join(rows: DataFrame) -> DataFrame:
            if join_keys == distribution_columns:
                return rows.join(lookup_df.distinct(), join_keys, "left_semi")
            return lookup_join(
                rows, lookup_df.distinct(), join_keys, distribution_columns, "left_semi"
            )

        def scan_matching(folders: list[_Folder]) -> DataFrame:
            rows = self._scan(folders)
            if predicate is not None:
                may_have_tombstones = any(folder.kind == "merge" for folder in folders)
                rows = rows.where(
                    predicate | F.col(DELETED) if may_have_tombstones else predicate
                )
            if is_small_batch and not fits_broadcast(rows):
                files = (
                    semi_join(rows.withColumn("_file", file_path))
                    .select("_file")
                    .distinct()
                    .take(_MAX_PICKED_FILES + 1)
                )
                if len(files) <= _MAX_PICKED_FILES:
                    rows = rows.where(file_path.isin([name for (name,) in files]))
            return semi_join(rows)

        return self._combine(scan_matching)

    def replace(self, rows: DataFrame, partitioned: bool = False) -> WriteResult:
        """Overwrite the table. Set `partitioned` if `rows` was last shuffled by key to avoid a bucketing shuffle."""
        num_partitions = get_shuffle_partitions(self.spark)
        buckets = min(
            num_partitions,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        if (
            not self.spec.bucketed
            or estimated_bytes(rows) <= buckets * MIN_BUCKET_BYTES
        ):
            return self._write(rows, "replace")
        if not partitioned or buckets < num_partitions:
            rows = rows.repartition(buckets, *self.spec.key)
        return self._write(rows, "replace", buckets=buckets)

    def append(self, rows: DataFrame, label: str | None = None) -> WriteResult:
        """Append rows, whose keys must not already exist in the table. See `merge` for `label`."""
        return self._change(rows, "append", label)

    def merge(self, rows: DataFrame, label: str | None = None) -> WriteResult:
        """Upsert rows by key. Keys must be unique within `rows`.

        `label` is an optional idempotency key: a retry writes nothing and returns the original write's result.
        """
        return self._change(rows, "merge", label)

    def compact(self) -> None:
        """Compact the base and any deltas into one plain Parquet folder that external tools can read."""
        if any(folder.kind != "replace" for folder in self._current_folders()):
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the paths of older folders that are not part of the current snapshot."""
        current_folders = self._current_folders()
        older_folders = [
            folder
            for folder in self._folders()
            if current_folders and folder.version < current_folders[-1].version
        ]
        return [
            folder.path for folder in older_folders if folder not in current_folders
        ]

    def _change(self, rows: DataFrame, kind: str, label: str | None) -> WriteResult:
        with self.listed_once():
            for folder in self._folders() if label else ():
                if folder.label == label and self._is_complete(folder):
                    committed_df = self.spark.read.parquet(folder.path).drop(_VERSION)
                    return WriteResult(committed_df, committed_df.count())
            self._compact_if_due()
            return self._write(rows, kind, label)

    def _next_folder(self, kind: str, suffix: str | None = None) -> _Folder:
        version = max((folder.version for folder in self._folders()), default=0) + 1
        name = f"{version:08d}-{kind}" + (f"-{suffix}" if suffix else "")
        if self._listing is not None:
            self._listing.append(name)
        return self._folder(_FOLDER_NAME.fullmatch(name))

    def _write(
        self, rows: DataFrame, kind: str, suffix: str | None = None, buckets: int = 0
    ) -> WriteResult:
        folder = self._next_folder(kind, f"{buckets}-buckets" if buckets else suffix)
        path, version = folder.path, folder.version
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self.spec.schema
        ]
        rows = rows.selectExpr(
            *cast_exprs,
            *[f"`{name}`" for name in rows.columns if name not in self.spec.columns],
        )
        if self.spec.sorted_by and kind != "append":
            rows = rows.sortWithinPartitions(self.spec.sorted_by)
        observed_df, counts = observe_counts(
            rows if kind == "replace" else rows.withColumn(_VERSION, F.lit(version))
        )
        if buckets:
            write_buckets(observed_df, path, self.spec.key, buckets, **_MARK_COMPLETE)
        else:
            observed_df.write.options(**_MARK_COMPLETE).parquet(
                path, partitionBy=self.spec.partitioned_by
            )
        return WriteResult(
            self.spark.read.schema(rows.schema).parquet(path), counts["rows"]
        )

    def _combine(self, scan: Callable[[list[_Folder]], DataFrame]) -> DataFrame:
        folders = self._current_folders()
        if not folders:
            return create_empty_df(self.spark, self.spec.schema)
        rows = scan(folders[:1])
        delta_folders = folders[1:]
        if any(folder.kind == "merge" for folder in delta_folders):
            delta_df = scan(delta_folders)
            latest_df = (
                self._latest_versions(delta_df) if len(delta_folders) > 1 else delta_df
            )
            rows = self._without_keys(rows, delta_df).unionByName(latest_df)
        elif delta_folders:
            rows = rows.unionByName(scan(delta_folders))
        return rows.where(~F.coalesce(F.col(DELETED), F.lit(False))).select(
            self.spec.columns
        )

    def _latest_versions(self, delta_df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *[name for name in delta_df.columns if name not in self.spec.key]
        )
        latest_df = delta_df.groupBy(*self.spec.key).agg(
            F.max_by(value_struct, _VERSION).alias("latest")
        )
        return latest_df.select(*self.spec.key, "latest.*")

    def _without_keys(self, rows: DataFrame, delta_df: DataFrame) -> DataFrame:
        if self.spec.bucketed:
            # A null-safe join would not take advantage of bucketing.
            return rows.join(delta_df, list(self.spec.key), "left_anti")
        return null_safe_anti_join(rows, delta_df, self.spec.key)

    def _scan(self, folders: list[_Folder]) -> DataFrame:
        schema = StructType(
            [
                *self.spec.schema,
                StructField(_VERSION, INT),
                StructField(DELETED, BOOLEAN),
            ]
        )
        if folders[0].buckets:
            return read_buckets(
                self.spark, folders[0].path, schema, self.spec.key, folders[0].buckets
            )
        return self.spark.read.schema(schema).parquet(
            *[folder.path for folder in folders]
        )

    def _names(self) -> list[str]:
        return (
            Location(self.spark, self.path).names()
            if self._listing is None
            else self._listing
        )

    def _folders(self) -> list[_Folder]:
        return [
            self._folder(name)
            for name in map(_FOLDER_NAME.fullmatch, self._names())
            if name
        ]

    def _folder(self, name: re.Match[str]) -> _Folder:
        version, kind, buckets, since, label = name.groups()
        return _Folder(
            f"{self.path}/{name[0]}",
            int(version),
            kind,
            int(buckets or 0),
            int(since or version),
            label,
        )

    def _is_complete(self, folder: _Folder) -> bool:
        return Location(self.spark, f"{folder.path}/{_COMPLETE}").exists()

    def _current_folders(self) -> list[_Folder]:
        newest_first = []
        for folder in reversed(self._folders()):
            is_compacted = newest_first and folder.version >= newest_first[-1].since
            if not is_compacted and self._is_complete(folder):
                newest_first.append(folder)
                if folder.kind == "replace":
                    break
        return newest_first[::-1]

    def _compact_if_due(self) -> None:
        sizes = {
            folder: Location(self.spark, folder.path).size()
            for folder in self._current_folders()
        }
        merge_bytes = sum(
            size for folder, size in sizes.items() if folder.kind == "merge"
        )
        if merge_bytes > max(COMPACT_AT_SHARE * sum(sizes.values()), COMPACT_AT_BYTES):
            self.compact()
        elif len(sizes) >= COMPACT_AT_FOLDERS:
            # Skip the oldest delta while it is larger than all later ones combined, to limit write amplification.
            delta_folders = list(sizes)[1:]
            while len(delta_folders) > 2 and sizes[delta_folders[0]] > sum(
                sizes[folder] for folder in delta_folders[1:]
            ):
                del delta_folders[0]
            self._fold(delta_folders)

    def _fold(self, changes: list[_Folder]) -> None:
        kind = (
            "merge" if any(folder.kind == "merge" for folder in changes) else "append"
        )
        rows = (
            self._latest_versions(self._scan(changes))
            if kind == "merge"
            else self._scan(changes)
        )
        self._write(rows, kind, f"since-{changes[0].since:08d}")
