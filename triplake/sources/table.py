"""Parquet tables that use a commit marker to distinguish complete writes from interrupted ones."""

import json
import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake.concurrency import map_concurrently
from triplake.sources.scratch import staged
from triplake.sources.storage import StoragePath

log = logging.getLogger(__name__)

SCHEMA_FILE = "_schema.json"
REPLACE_MARKER_FILE = "_replacing"

# About 200 MB of silver trips.
MAX_ROWS_PER_FILE = 5_000_000

# Partition column values as strings, such as ("2024-01-01",).
Partition = tuple[str, ...]


class UnfinishedTableError(RuntimeError):
    """Raised when a table was never written or its last write didn't complete."""


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files, optionally partitioned and sorted within each file.

    The last step of a write saves the schema alongside the data. This file acts as the commit marker,
    lets readers skip schema inference and keeps empty tables readable. A single Parquet file
    written to the path by another tool also counts as a committed table.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    max_rows_per_file: int = MAX_ROWS_PER_FILE

    def exists(self) -> bool:
        """Return whether the path exists, even if the table is uncommitted."""
        return StoragePath(self.spark, self.path).exists()

    def is_finished(self) -> bool:
        return (
            self._saved_schema() is not None and not self.torn_partitions()
        ) or self.is_single_file()

    def torn_partitions(self) -> set[Partition]:
        """Return the partitions whose overwrite is in progress or was interrupted."""
        return {
            tuple(line.split("/"))
            for line in (self._file(REPLACE_MARKER_FILE).read_text() or "").splitlines()
        }

    def has_data_files(self) -> bool:
        return bool(self._file("*/" * len(self.partition_by) + "*.parquet").matches())

    def schema(self) -> StructType:
        """Return the table's schema. Raises `UnfinishedTableError` unless the table is committed."""
        saved_schema = self._saved_schema()
        if saved_schema is not None and not self.torn_partitions():
            return saved_schema
        if self.is_single_file():
            return self.spark.read.parquet(self.path).schema
        raise UnfinishedTableError(
            f"{self.path} is missing or unfinished; run the job that writes it"
        )

    def version(self) -> str:
        """Return a version string that changes whenever the committed table is overwritten."""
        marker = (
            StoragePath(self.spark, self.path)
            if self.is_single_file()
            else self._file(SCHEMA_FILE)
        )
        return marker.signature()

    def read(self) -> DataFrame:
        schema = self.schema()
        return self.spark.read.schema(schema).parquet(self.path)

    def partitions(self) -> list[Partition]:
        """Discover partitions from a directory listing, without reading any data."""
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        partition_dirs = [
            path.split("/")[-len(self.partition_by) :]
            for path in self._file(pattern).matches()
        ]
        return [
            tuple(part.partition("=")[2] for part in partition_dir)
            for partition_dir in partition_dirs
        ]

    def partition(self, values: Partition) -> "Table":
        """Return the partition for these values of the leading partition columns, as a table without those columns."""
        partition_dir = "/".join(
            f"{column}={value}" for column, value in zip(self.partition_by, values)
        )
        return replace(
            self,
            path=f"{self.path}/{partition_dir}",
            partition_by=self.partition_by[len(values) :],
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in `df`."""
        return sorted(
            tuple(key.split("/"))
            for (key,) in df.select(self._partition_key()).distinct().collect()
        )

    def in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that selects the given partitions and enables partition pruning."""
        return self._partition_key().isin(
            ["/".join(partition) for partition in partitions]
        )

    def mark_finished(self, schema: StructType) -> None:
        if self.torn_partitions():
            self._mark_torn(set())
        self._file(SCHEMA_FILE).write_text(schema.json())

    def mark_unfinished(self) -> None:
        if self._saved_schema() is not None:
            self._file(SCHEMA_FILE).write_text("")

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty, committed table if the path doesn't exist."""
        if not self.exists():
            self.mark_finished(schema)

    def overwrite(self, df: DataFrame, finish: bool = True) -> int:
        """Overwrite the whole table, clearing its metadata entries. Returns the number of rows written.

        With `finish=False`, the table stays uncommitted and unreadable so the caller can write more.
        """
        # Object stores delete a directory file by file, so invalidate the commit marker first.
        self.mark_unfinished()
        row_count = self._write(df, "overwrite")
        if finish:
            self.mark_finished(df.schema)
        return row_count

    @contextmanager
    def replacing(
        self, partitions: Collection[Partition], schema: StructType
    ) -> Iterator[None]:
        """Keep the table unreadable until the caller's overwrite of these partitions, or a retry of it, succeeds."""
        self.create_if_missing(schema)
        if self._saved_schema() is None:
            raise UnfinishedTableError(
                f"{self.path} is unfinished; rebuild it before updating a part"
            )
        other_uncommitted = self.torn_partitions() - set(partitions)
        self._mark_torn(other_uncommitted | set(partitions))
        yield
        self._mark_torn(other_uncommitted)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition], are_stored: bool = False
    ) -> int:
        """Overwrite the listed partitions and any others present in `df`, leaving the rest untouched.

        A listed partition with no rows in `df` is truncated. `df` is staged before any partition is modified,
        unless `are_stored` indicates it is already materialized. Directories are written in place and never
        renamed, for compatibility with object store committers. Returns the number of rows written.
        """
        df, existing = df if are_stored else staged(df), set(self.partitions())
        incoming = set(self.partitions_of(df))
        to_overwrite = existing & (incoming | set(partitions))
        to_append = incoming - existing

        def write(partition: Partition | None) -> int:
            if partition is None:
                return self._write(df.filter(self.in_partitions(to_append)), "append")
            partition_df = df.filter(self.in_partitions([partition]))
            return self.partition(partition).overwrite(
                partition_df.drop(*self.partition_by)
            )

        with self.replacing(incoming | set(partitions), df.schema):
            return sum(
                map_concurrently(
                    self.spark,
                    write,
                    [*to_overwrite, None] if to_append else to_overwrite,
                )
            )

    def write_note(self, key: str, text: str) -> None:
        """Write a short metadata entry, such as lineage, that persists until the table is overwritten."""
        self._file(f"_note_{key}").write_text(text)

    def read_note(self, key: str) -> str | None:
        """Return a metadata entry, or None if it is missing or the table is uncommitted."""
        return self._file(f"_note_{key}").read_text() if self.is_finished() else None

    def _write(self, df: DataFrame, mode: str) -> int:
        """Write `df` and return its row count, collected in the same pass."""
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("rows"))
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.options(
            partitionOverwriteMode="static", maxRecordsPerFile=self.max_rows_per_file
        )
        writer.parquet(
            self.path, mode=mode, partitionBy=list(self.partition_by) or None
        )
        log.info("Wrote %d rows to %s", observation.get["rows"], self.path)
        return observation.get["rows"]

    def _mark_torn(self, partitions: set[Partition]) -> None:
        self._file(REPLACE_MARKER_FILE).write_text(
            "\n".join(sorted(map("/".join, partitions)))
        )

    def _partition_key(self) -> Column:
        return F.concat_ws(
            "/", *[F.col(column).cast("string") for column in self.partition_by]
        )

    def _saved_schema(self) -> StructType | None:
        try:
            return StructType.fromJson(
                json.loads(self._file(SCHEMA_FILE).read_text() or "")
            )
        except json.JSONDecodeError:
            return None

    def is_single_file(self) -> bool:
        return StoragePath(self.spark, self.path).is_file()

    def _file(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")
