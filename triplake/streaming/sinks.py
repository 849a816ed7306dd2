"""Idempotent sinks that write micro-batches to Parquet tables without double-counting replayed batches."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from triplake.feeds import FEEDS, ROUTE_COLUMNS, TIME_COLUMNS, Feed
from triplake.functions.trips import trip_date, trip_month
from triplake.operators.lookup import materialise_lookup
from triplake.sources.lake import Lake
from triplake.sources.table import Partition, Table
from triplake.streaming.raw_streams import require_files_unchanged, list_complete_files

Sink = Callable[[DataFrame, int], object]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

STRAY_FOLDER = "stray"


def build_job_writer(
    lake: Lake,
    job: str,
    stream_df: DataFrame,
    sink: Sink,
    feeds: Sequence[Feed] = FEEDS,
) -> DataStreamWriter:
    """Build a writer that resumes from the job's checkpoint and fails rather than double-count a replaced file."""
    require_files_unchanged(lake, job, list_complete_files(lake, feeds))

    def validate_and_write(batch_df: DataFrame, batch_id: int) -> None:
        require_files_unchanged(
            lake, job, list_complete_files(lake, feeds), remember=True
        )
        sink(batch_df, batch_id)

    return stream_df.writeStream.option(
        "checkpointLocation", lake.checkpoint(job)
    ).foreachBatch(validate_and_write)


def job_state_table(
    lake: Lake, job: str, name: str, partition_by: tuple[str, ...] = ()
) -> Table:
    """Return a state table stored in the job's checkpoint directory."""
    return Table(lake.spark, f"{lake.checkpoint(job)}/{name}", partition_by)


@dataclass(frozen=True)
class MergingSink:
    """A `foreachBatch` function that merges each batch into only the partitions that it affects.

    The merged partitions are first written to a journal in the job's checkpoint directory, then copied to
    the target table. A replayed batch finds its journal entry and only repeats the copy. The merge is
    therefore applied exactly once, even if the job crashes while swapping partition directories.

    Attributes:
        lake: The lake that holds the job's checkpoint.
        job: The job's name.
        table: The partitioned target table. The job's first batch overwrites it.
        merge: Takes the existing rows of the affected partitions and the changes, and returns the rows to write.
        prepare: Optional transform from a batch to changes with the table's schema.
        affected: Finds the partitions that the changes affect. Defaults to the partitions they belong to.
    """

    lake: Lake
    job: str
    table: Table
    merge: MergeFunction
    prepare: Callable[[DataFrame], DataFrame] | None = None
    affected: Callable[[DataFrame], list[Partition]] | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging the changes consumes the whole batch, even on a replay, which Spark needs to commit its state.
        # It also moves the merge out of the stream's session, where adaptive query execution may be disabled.
        staging_table, journal = (
            job_state_table(self.lake, self.job, name)
            for name in ("changes", "journal")
        )
        staging_table.overwrite(self.prepare(batch_df) if self.prepare else batch_df)
        changes_df = staging_table.read()
        if batch_id == 0:
            self.table.overwrite(self._merged(changes_df.limit(0), changes_df))
            return

        journal_key = f"batch_{batch_id}"
        if not journal.read_note(journal_key):
            partitions = (self.affected or self.table.partitions_of)(changes_df)
            existing_df = self.table.read().filter(self.table.in_partitions(partitions))
            journal.overwrite(self._merged(existing_df, changes_df))
            journal.write_note(journal_key, json.dumps(partitions))
        journalled_partitions = [
            tuple(partition) for partition in json.loads(journal.read_note(journal_key))
        ]
        self.table.replace_partitions(
            journal.read(), journalled_partitions, are_stored=True
        )

    def _merged(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return self.merge(existing_df, changes_df).hint(
            "rebalance", *self.table.partition_by
        )


def upsert(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that inserts new rows and replaces existing rows with matching keys."""
    return lambda existing_df, changes_df: changes_df.unionByName(
        existing_df.join(changes_df, list(keys), "left_anti")
    )


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> int:
    """Write a batch to its own partition of a table whose first partition column is `batch_id`.

    A replayed batch overwrites its previous attempt, and a job's first batch truncates the table.
    """
    if batch_id == 0 and table.partitions():
        table.overwrite(with_batch_id(rows.limit(0), 0))
    table.create_if_missing(with_batch_id(rows, batch_id).schema)
    return table.partition((str(batch_id),)).overwrite(rows)


@dataclass(frozen=True)
class DeduplicatingSink:
    """A `foreachBatch` function that appends each distinct row once, in the batch where it first appears.

    Rows are deduplicated against the target table, so nothing has to expire and no state store grows with
    trip volume. Rows must have the trip time and route columns, plus `file_month`, which is not part of the
    deduplication key. Each batch is partitioned by trip month. The few rows from another month's file share
    one partition, since otherwise every task would write a small file for every bad timestamp. Their
    `trip_date` still lets Parquet skip data from other months.
    """

    lake: Lake
    job: str
    layer: str
    name: str

    @property
    def table(self) -> Table:
        return self.lake.table(
            self.layer, self.name, partition_by=("batch_id", "filed_under")
        )

    def create_if_missing(self, stream_df: DataFrame) -> None:
        output_df = stream_df.drop("file_month").select(
            "*", trip_date(), F.lit(STRAY_FOLDER).alias("filed_under")
        )
        self.table.create_if_missing(with_batch_id(output_df, 0).schema)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch's new rows and return the existing rows it was deduplicated against."""
        staging_table = job_state_table(self.lake, self.job, "arrivals")
        observation = Observation()
        staging_table.overwrite(
            batch_df.observe(observation, F.collect_set("file_month").alias("months"))
        )
        rows = staging_table.read()
        dedup_keys = rows.drop("file_month").columns
        existing_df = self._earlier_like(rows, observation.get["months"], batch_id)
        combined_df = rows.unionByName(
            existing_df.select(*dedup_keys, "batch_id"), allowMissingColumns=True
        )
        partition_col = F.when(
            F.min("file_month") == trip_month(), trip_month().cast("string")
        ).otherwise(STRAY_FOLDER)
        distinct_df = combined_df.groupBy(*dedup_keys).agg(
            F.max("batch_id").alias("seen_in"), partition_col.alias("filed_under")
        )
        new_df = distinct_df.filter("seen_in IS NULL").select(
            *dedup_keys, trip_date(), "filed_under"
        )
        append_batch(self.table, new_df, batch_id)
        return existing_df

    def _earlier_like(
        self, rows: DataFrame, months: Sequence[date], batch_id: int
    ) -> DataFrame:
        """Return rows from earlier batches that could match `rows` on trip times and route.

        This includes every row picked up in `months`, the batch's file months. Rows from other months are
        included only if they match the key of a late or misdated row. Those are rare, so their keys filter
        the history before any shuffle.
        """
        existing_df = self.table.read().filter(F.col("batch_id") < batch_id)
        if batch_id == 0:
            return existing_df

        def is_in_months(date_col: Column) -> Column:
            return reduce(
                or_,
                (
                    date_col.between(F.lit(month), F.last_day(F.lit(month)))
                    for month in months
                ),
                F.lit(False),
            )

        join_key = F.xxhash64(*TIME_COLUMNS, *ROUTE_COLUMNS).alias("key")
        partition_col = F.explode(
            F.array(trip_month().cast("string"), F.lit(STRAY_FOLDER))
        ).alias("filed_under")
        lookup_df = materialise_lookup(
            rows.filter(~is_in_months(trip_date()))
            .select(join_key, partition_col)
            .distinct()
        )
        history_df = existing_df.filter(~is_in_months(F.col("trip_date"))).select(
            "*", join_key
        )
        history_df = history_df.join(lookup_df, lookup_df.columns, "left_semi")
        return existing_df.filter(is_in_months(F.col("trip_date"))).unionByName(
            history_df.drop("key")
        )
