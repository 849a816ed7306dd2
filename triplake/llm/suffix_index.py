"""Incremental suffix array index, maintained with the Bentley-Saxe logarithmic method.

Each new batch of documents gets a suffix array, which is merge-joined with the existing levels. Two levels
with the same batch count are compacted into one, so n batches produce at most log2(n) + 1 levels, and each
suffix is rewritten at most that many times.

The arrays are sparse, since one entry per byte would be several times the size of the corpus. They store only
suffixes that start at a window anchor (see `windows`), which every long match must contain, sorted by their
first `depth` bytes. Each level is a Parquet table bucketed and sorted by this prefix, so scans and merges
run per bucket without a shuffle. Identical prefixes are aggregated into one entry with a count, so even a
passage found in a third of all documents causes no skew.

A word-level index works the same way, with each word encoded as one byte (see `units`).
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.batches import binary_array, chunk_batches
from triplake.llm.frames import (
    DOCUMENT_KEY_TYPE,
    Batches,
    left_join_results,
    document_key,
    map_batches,
)
from triplake.llm.units import ByteUnit, Unit
from triplake.llm.windows import find_anchor_runs
from triplake.sources.storage import StoragePath

# A suffix's location: its document key and the run of windows anchored at it.
LOCATION_COLUMNS = ("doc_id", "text_hash", "first", "stop")
LOCATION_SCHEMA = "doc_id long, text_hash long, first int, stop int"
LEVEL_SCHEMA = f"prefix binary, occurrences long, {LOCATION_SCHEMA}"
TEXT_BYTES_PER_BATCH = 2 << 20


class SuffixIndex:
    """Persistent suffix index at `path`, created with the given settings or reopened with its saved ones.

    `min_length` and `depth` are measured in bytes or words, depending on `unit`.

    A batch is committed only after its matches are written, so an interrupted `add` is safe to retry.
    Levels replaced by compaction are no longer read and may be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_length: int,
        depth: int = 32,
        buckets: int | None = None,
        unit: Unit = ByteUnit,
    ):
        if min_length < 1 or depth < 1:
            raise ValueError("min_length and depth must be at least one byte or word")
        self._spark = spark
        self._path = path
        self._unit = unit
        self._state = self._saved_state() or {
            "min_length": min_length,
            "unit": unit.name,
            "depth": min(depth, min_length),
            "buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
            "levels": [],
            "matches": [],
        }
        index_min_length = self._state["min_length"]
        index_unit = self._state.get("unit", ByteUnit.name)
        if (index_min_length, index_unit) != (min_length, unit.name):
            raise ValueError(
                f"{path} indexes matches of {index_min_length} {index_unit}, not {min_length} {unit.name}"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level["batches"] for level in self._state["levels"]]

    def levels(self) -> list[DataFrame]:
        """Return each level's suffix array, oldest first."""
        return [self._read(level) for level in self._state["levels"]]

    def suffixes(self, docs: DataFrame) -> DataFrame:
        """Sample the suffixes to index from `docs`. Materialize the result before `add`, which reads it twice."""
        sample_fn = partial(
            _sample_suffixes,
            self._unit,
            self._state["min_length"],
            self._state["depth"],
        )
        schema = f"prefix binary, doc {DOCUMENT_KEY_TYPE}, first int, stop int"
        sampled_suffixes = map_batches(
            docs.select(document_key().alias("doc"), "text"), sample_fn, schema
        )
        return sampled_suffixes.select("prefix", "doc.*", "first", "stop")

    def add(self, suffixes: DataFrame) -> None:
        """Index a batch and record which new and existing suffixes now have a match.

        Compaction deferred from the previous batch runs first, so the final batch never triggers one.
        """
        levels = list(self._state["levels"])
        while len(levels) > 1 and levels[-1]["batches"] == levels[-2]["batches"]:
            combined_entries = self._read(levels[-2]).unionByName(
                self._read(levels[-1])
            )
            levels[-2:] = [self._write(combined_entries, 2 * levels[-1]["batches"])]

        new_level = self._write(suffixes.withColumn("occurrences", F.lit(1)), batches=1)
        new_entries = self._read(new_level)
        duplicate_prefixes = new_entries.filter("occurrences > 1").select(
            "prefix", "occurrences"
        )
        intra_batch_matches = left_join_results(
            suffixes, F.col("prefix"), duplicate_prefixes, self._state["depth"] + 64
        ).filter("occurrences > 1")
        cross_batch_matches = [
            merge_scan(new_entries, self._read(level)) for level in levels
        ]
        matches_dir = f"matches-{uuid.uuid4().hex}"
        reduce(
            DataFrame.unionByName,
            cross_batch_matches,
            intra_batch_matches.select(*LOCATION_COLUMNS),
        ).write.parquet(f"{self._path}/{matches_dir}")

        state = self._state | {
            "levels": [*levels, new_level],
            "matches": [*self._state["matches"], matches_dir],
        }
        StoragePath(
            self._spark, f"{self._path}/state-{len(state['matches']):09}.json"
        ).write_text(json.dumps(state))
        self._state = state

    def matches(self) -> DataFrame:
        """Return the window runs (`doc`, `first`, `stop`) whose suffix shares its prefix with another suffix.

        Every duplicate window in the indexed batches starts in one of these runs.
        """
        match_paths = [
            f"{self._path}/{matches_dir}" for matches_dir in self._state["matches"]
        ]
        locations = self._spark.read.schema(LOCATION_SCHEMA).parquet(*match_paths)
        return locations.select(
            F.struct("doc_id", "text_hash").alias("doc"), "first", "stop"
        )

    def _saved_state(self) -> dict | None:
        """Load the latest state, skipping partially written files."""
        for state_path in reversed(
            StoragePath(self._spark, f"{self._path}/state-*.json").matches()
        ):
            with suppress(json.JSONDecodeError):
                return json.loads(StoragePath(self._spark, state_path).read_text())
        return None

    def _write(self, entries: DataFrame, batches: int) -> dict:
        """Write a level with one arbitrary location per prefix, since locations only matter for unique prefixes."""
        level = {"folder": f"level-{uuid.uuid4().hex}", "batches": batches}
        buckets = self._state["buckets"]
        location_aggs = [F.any_value(name).alias(name) for name in LOCATION_COLUMNS]
        suffix_array = entries.groupBy("prefix").agg(
            F.sum("occurrences").alias("occurrences"), *location_aggs
        )
        writer = (
            suffix_array.repartition(buckets, "prefix")
            .write.bucketBy(buckets, "prefix")
            .sortBy("prefix")
        )
        with self._table_name() as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=self._location(level), compression="zstd"
            )
        return level

    def _read(self, level: dict) -> DataFrame:
        with self._table_name() as table_name:
            location = self._location(level).replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(
                f"CREATE TABLE {table_name} ({LEVEL_SCHEMA}) USING parquet CLUSTERED BY (prefix) SORTED BY (prefix) "
                f"INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table_name)

    def _location(self, level: dict) -> str:
        return StoragePath(self._spark, f"{self._path}/{level['folder']}").qualified()

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. The table is external, so dropping it preserves the files.
        """
        table_name = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def merge_scan(new_entries: DataFrame, existing_entries: DataFrame) -> DataFrame:
    """Sort-merge join two suffix arrays on `prefix` and return the matching locations from both sides.

    Entries with multiple occurrences are skipped because their locations have already been recorded.
    """
    entry = F.struct("occurrences", *LOCATION_COLUMNS)
    new = new_entries.select("prefix", entry.alias("new"))
    old = existing_entries.select("prefix", entry.alias("old"))
    pairs = new.join(old.hint("merge"), "prefix")
    return (
        pairs.select(F.inline(F.array("new", "old")))
        .filter("occurrences = 1")
        .select(*LOCATION_COLUMNS)
    )


def _sample_suffixes(
    unit: Unit, window: int, depth: int, batches: Batches
) -> Iterator[list]:
    for batch in chunk_batches(batches, "text", TEXT_BYTES_PER_BATCH):
        units = unit(batch["text"])
        codes, offsets = units.codes, units.bounds
        runs = find_anchor_runs(codes, offsets, window, choices=window - depth + 1)
        if not len(runs.text):
            continue
        prefixes = np.lib.stride_tricks.sliding_window_view(codes, depth)[runs.anchor]
        # Collapse consecutive runs with the same prefix, which occur in periodic text such as a line of dashes.
        is_boundary = (prefixes[1:] != prefixes[:-1]).any(axis=1) | (
            runs.text[1:] != runs.text[:-1]
        )
        first_indices, last_indices = np.flatnonzero(
            np.append(True, is_boundary)
        ), np.flatnonzero(np.append(is_boundary, True))
        # Emit each collapsed entry twice so its prefix still counts as a duplicate.
        first_indices, last_indices = (
            np.repeat(indices, 1 + (last_indices > first_indices))
            for indices in (first_indices, last_indices)
        )
        row_indices = runs.text[first_indices]
        yield [
            binary_array(
                prefixes[first_indices].ravel(),
                depth * np.arange(len(first_indices) + 1),
            ),
            batch["doc"].take(row_indices),
            runs.first[first_indices] - offsets[row_indices],
            runs.stop[last_indices] - offsets[row_indices],
        ]
