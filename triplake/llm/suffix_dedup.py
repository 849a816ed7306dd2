"""Exact substring deduplication, with the minimum passage length measured in bytes or words.

The suffix index identifies candidate ranges. These are extracted once, and their windows are resolved in
rounds of progressively shorter runs, so only match boundaries are compared window by window. Each round
looks for unique windows because they have exactly one location: a passage with a billion copies is counted
by partial aggregation, and its locations are never collected into one group.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import (
    lengths_to_offsets,
    chunk_batches,
    flatten_bytes,
    flatten_lists,
    offsets_to_parent_indices,
)
from triplake.llm.frames import (
    DOCUMENT_KEY_TYPE,
    Batches,
    left_join_results,
    document_key,
    map_batches,
)
from triplake.llm.spans import (
    REMOVALS_SCHEMA,
    SPANS_TYPE,
    total_span_length,
    spans_or_empty,
    remove_spans,
)
from triplake.llm.suffix_index import SuffixIndex
from triplake.llm.units import ByteUnit, Unit, WordUnit, slice_bytes
from triplake.llm.windows import find_anchor_runs, merge_ranges
from triplake.sources.scratch import new_scratch_path, staged

# Factor by which the run length shrinks in each round.
REFINEMENT = 12
# Prefix lengths at which suffixes rarely match by chance. The values don't affect the result.
DEPTHS = {ByteUnit: 32, WordUnit: 10}


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 400,
    batches: int = 4,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    If `min_words` is set, also remove the spans from `find_repeated_word_spans`, regardless of byte length.

    All occurrences are removed, including overlapping ones and repeats within a document. Substrings are matched
    on the original input and never cross document boundaries. Documents are added to a new suffix index in
    `batches` batches, which doesn't affect the result. For a growing corpus, maintain a `SuffixIndex` and use
    `remove_matches`.

    Returns every row with `kept_bytes`, `removed_spans` (merged spans, as `start` and exclusive `end` byte
    offsets in the original text), `n_bytes`, `n_removed` and `n_spans`. `text` holds the remaining text, with
    partially removed characters dropped. Existing columns with these names are overwritten; all others are
    preserved. Null text stays null and counts as empty. Duplicate rows count as repeated text, null or duplicate
    ids don't affect the result, and empty input produces empty output.
    """
    duplicate_spans = _find_duplicate_spans(
        docs, _find_matches(docs, ByteUnit, min_length, batches), ByteUnit, min_length
    )
    if min_words is not None:
        duplicate_spans = duplicate_spans.unionByName(
            _find_duplicate_spans(
                docs,
                _find_matches(docs, WordUnit, min_words, batches),
                WordUnit,
                min_words,
            )
        )
    return _apply_removals(docs, _merged(duplicate_spans))


def find_repeated_word_spans(
    docs: DataFrame, min_words: int, batches: int = 4
) -> DataFrame:
    """Find the spans of all sequences of `min_words` words that occur more than once.

    Words are split on ASCII whitespace and compared exactly; differences in spacing are ignored.
    Returns one row per matching text, with its `document_key` as `doc` and its byte ranges as `spans`.
    Each span extends from the first word to the last, and overlapping spans are merged.
    """
    duplicate_spans = _find_duplicate_spans(
        docs, _find_matches(docs, WordUnit, min_words, batches), WordUnit, min_words
    )
    return _merged(duplicate_spans).withColumnRenamed("removed_spans", "spans")


def remove_matches(docs: DataFrame, matches: DataFrame, min_length: int) -> DataFrame:
    """Deduplicate like `remove_repeated_passages`, using `matches` from an index of exactly these documents."""
    return _apply_removals(
        docs, _merged(_find_duplicate_spans(docs, matches, ByteUnit, min_length))
    )


def _find_matches(docs: DataFrame, unit: Unit, window: int, batches: int) -> DataFrame:
    """Build a temporary suffix index over `docs` and return its candidate matches."""
    if batches < 1:
        raise ValueError("there must be at least one batch")
    index = SuffixIndex(
        docs.sparkSession,
        new_scratch_path(docs.sparkSession),
        window,
        DEPTHS[unit],
        unit=unit,
    )
    suffixes = staged(index.suffixes(docs))
    for batch_id in range(batches):
        index.add(
            suffixes.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id)
        )
    return index.matches()


def _apply_removals(docs: DataFrame, spans: DataFrame) -> DataFrame:
    docs_with_spans = left_join_results(
        docs, document_key(), spans, row_bytes=96 + 32 * F.size("removed_spans")
    )
    original_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    removed_spans = spans_or_empty("removed_spans")
    docs_with_stats = docs_with_spans.withColumns(
        {
            "kept_bytes": remove_spans(original_bytes, removed_spans),
            "removed_spans": removed_spans,
            "n_bytes": F.length(original_bytes).cast("long"),
            "n_removed": total_span_length(removed_spans),
            "n_spans": F.size(removed_spans).cast("long"),
        }
    )
    # Update `text` in a separate projection, or the lambdas above would resolve it to the new column.
    text = remove_spans(
        F.col("text").cast("binary"), F.transform("removed_spans", _align_span_to_chars)
    )
    return docs_with_stats.withColumn("text", text.cast("string"))


def _align_span_to_chars(span: Column) -> Column:
    data = F.col("text").cast("binary")
    start = _find_char_boundary(data, span.start, -1)
    end = _find_char_boundary(data, span.end, 1)
    return F.struct(start.alias("start"), end.alias("end"))


def _find_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary, searching from `offset` in the given direction."""
    boundary = offset + 3 * direction
    for distance in (2, 1, 0):
        position = offset + distance * direction
        boundary = F.when(
            data.substr(position + 1, F.lit(1)).between(b"\x80", b"\xbf"), boundary
        ).otherwise(position)
    return boundary


def _extract_excerpts(
    docs: DataFrame, matches: DataFrame, unit: Unit, window: int
) -> DataFrame:
    """Extract the bytes of each contiguous range of matched windows and assign a unique excerpt id."""
    # Duplicate rows have the same key and runs, so each set is bounded by one text regardless of the row count.
    runs = matches.groupBy("doc").agg(
        F.collect_set(F.struct("first", "stop")).alias("runs")
    )
    merged_runs = map_batches(
        runs, _merge_runs, f"doc {DOCUMENT_KEY_TYPE}, runs {SPANS_TYPE}"
    )
    texts = docs.select(document_key().alias("doc"), "text")
    texts = left_join_results(
        texts, F.col("doc"), merged_runs, row_bytes=96 + 32 * F.size("runs")
    ).filter("runs IS NOT NULL")
    schema = f"doc {DOCUMENT_KEY_TYPE}, offset int, data binary, n_windows int"
    excerpts = map_batches(texts, partial(_slice_excerpts, unit, window), schema)
    return staged(excerpts.withColumn("excerpt", F.monotonically_increasing_id()))


def _find_duplicate_spans(
    docs: DataFrame, matches: DataFrame, unit: Unit, window: int
) -> DataFrame:
    """Return the byte spans (`doc`, `start`, `end`) of matched windows that occur more than once."""
    excerpts = _extract_excerpts(docs, matches, unit, window)
    runs_agg = F.collect_list(F.struct("first", "stop")).alias("runs")
    unique_runs = (
        _find_unique_runs(excerpts, unit, window).groupBy("excerpt").agg(runs_agg)
    )
    # Only word units need the text to compute byte offsets, so avoid shuffling it for byte units.
    pruned_excerpts = (
        excerpts if unit is WordUnit else excerpts.withColumn("data", F.lit(b""))
    )
    excerpts_with_runs = pruned_excerpts.join(unique_runs, "excerpt", "left")
    return map_batches(
        excerpts_with_runs,
        partial(_gaps_to_spans, unit, window),
        f"doc {DOCUMENT_KEY_TYPE}, start int, end int",
    )


def _merged(duplicate_spans: DataFrame) -> DataFrame:
    """Merge each document's duplicate spans into maximal byte ranges, returning `doc` and `removed_spans`."""
    spans_by_doc = duplicate_spans.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("runs")
    )
    return map_batches(spans_by_doc, _merge_runs, REMOVALS_SCHEMA)


def _find_unique_runs(excerpts: DataFrame, unit: Unit, window: int) -> DataFrame:
    """Return the runs (`excerpt`, `first`, `stop`) of windows that occur exactly once.

    Identical windows belong to runs with the same core, the bytes shared by all windows in a run. Identical runs
    are aggregated into one variant with a count. If a core has a single variant, that count resolves all its
    windows. Otherwise one representative of each variant is passed to the next round with its count.
    """
    texts = excerpts.select("excerpt", "data")
    initial_runs = F.array(
        F.struct(
            F.lit(0).alias("first"),
            F.col("n_windows").alias("stop"),
            F.lit(1).alias("copies"),
        )
    )
    unresolved = excerpts.select("excerpt", "data", initial_runs.alias("runs"))
    unique_run_dfs = []
    choices = window // 3
    while choices > 1:
        variants = staged(_count_run_variants(unresolved, unit, window, choices))
        ambiguous_cores = (
            variants.groupBy("core")
            .agg(F.count("*").alias("rivals"))
            .filter("rivals > 1")
        )
        variants = left_join_results(variants, F.col("core"), ambiguous_cores)
        unique_run_dfs.append(
            variants.filter("rivals IS NULL AND copies = 1").drop("rivals")
        )
        runs_agg = F.collect_list(F.struct("first", "stop", "copies")).alias("runs")
        ambiguous_runs = variants.filter("rivals > 1").groupBy("excerpt").agg(runs_agg)
        unresolved = left_join_results(
            texts, F.col("excerpt"), ambiguous_runs, 64 + 40 * F.size("runs")
        ).filter("runs IS NOT NULL")
        choices //= REFINEMENT
    unique_windows = _count_run_variants(unresolved, unit, window, choices=1).filter(
        "copies = 1"
    )
    return reduce(DataFrame.unionByName, unique_run_dfs, unique_windows).select(
        "excerpt", "first", "stop"
    )


def _count_run_variants(
    unresolved: DataFrame, unit: Unit, window: int, choices: int
) -> DataFrame:
    """Group runs by two 64-bit hashes and return each variant's count and an arbitrary one of its locations."""
    schema = "core long, whole long, copies long, excerpt long, first int, stop int"
    runs = map_batches(unresolved, partial(_hash_runs, unit, window, choices), schema)
    location_aggs = [
        F.any_value(name).alias(name) for name in ("excerpt", "first", "stop")
    ]
    return runs.groupBy("core", "whole").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _hash_runs(
    unit: Unit, window: int, choices: int, batches: Batches
) -> Iterator[list]:
    for batch in chunk_batches(batches, "data"):
        units = unit(batch["data"])
        codes, offsets = units.codes, units.bounds
        parent_runs, parent_offsets = flatten_lists(batch["runs"])
        parent_rows = offsets_to_parent_indices(parent_offsets)
        first, stop, copies = (field.to_numpy() for field in parent_runs.flatten())
        buffer = b"".join(
            slice_bytes(
                codes.tobytes(),
                offsets[parent_rows] + first,
                offsets[parent_rows] + stop + window - 1,
            )
        )
        buffer_offsets = lengths_to_offsets(stop - first + window - 1)
        runs = find_anchor_runs(
            np.frombuffer(buffer, np.uint8), buffer_offsets, window, choices
        )
        row_indices = parent_rows[runs.text]
        shift = (first - buffer_offsets[:-1])[runs.text]
        cores = units.pieces(
            row_indices, runs.anchor + shift, runs.anchor + shift + window - choices + 1
        )
        run_contents = units.pieces(
            row_indices, runs.first + shift, runs.stop + shift + window - 1
        )
        yield [
            np.fromiter(map(xxhash.xxh64_intdigest, cores), np.uint64).view(np.int64),
            np.fromiter(map(xxhash.xxh3_64_intdigest, run_contents), np.uint64).view(
                np.int64
            ),
            copies[runs.text],
            batch["excerpt"].take(row_indices),
            runs.first + shift,
            runs.stop + shift,
        ]


def _merge_runs(batches: Batches) -> Iterator[list]:
    for batch in batches:
        merged = (merge_ranges(*runs) for runs in _ranges_by_row(batch["runs"]))
        yield [
            batch["doc"],
            [list(zip(starts.tolist(), stops.tolist())) for starts, stops in merged],
        ]


def _slice_excerpts(unit: Unit, window: int, batches: Batches) -> Iterator[list]:
    for batch in chunk_batches(batches, "text"):
        data, text_offsets = flatten_bytes(batch["text"])
        runs, run_offsets = flatten_lists(batch["runs"])
        row_indices = offsets_to_parent_indices(run_offsets)
        first, stop = (field.to_numpy() for field in runs.flatten())
        start, end = unit(batch["text"]).offsets(row_indices, first, stop + window - 1)
        excerpts = slice_bytes(
            data.tobytes(),
            text_offsets[row_indices] + start,
            text_offsets[row_indices] + end,
        )
        yield [batch["doc"].take(row_indices), start, list(excerpts), stop - first]


def _gaps_to_spans(unit: Unit, window: int, batches: Batches) -> Iterator[list]:
    """Convert the windows outside each excerpt's unique runs to byte spans in the source document."""
    for batch in chunk_batches(batches, "data"):
        runs, run_offsets = flatten_lists(batch["runs"])
        window_offsets = lengths_to_offsets(batch["n_windows"].to_numpy())
        first, stop = (
            field.to_numpy() + window_offsets[offsets_to_parent_indices(run_offsets)]
            for field in runs.flatten()
        )
        gap_starts = np.sort(np.append(stop, window_offsets[:-1]))
        gap_stops = np.sort(np.append(first, window_offsets[1:]))
        gap_starts, gap_stops = (
            gap_starts[gap_starts < gap_stops],
            gap_stops[gap_starts < gap_stops],
        )
        row_indices = np.searchsorted(window_offsets, gap_starts, "right") - 1
        start, end = unit(batch["data"]).offsets(
            row_indices,
            gap_starts - window_offsets[row_indices],
            gap_stops - window_offsets[row_indices] + window - 1,
        )
        excerpt_starts = batch["offset"].to_numpy()[row_indices]
        yield [
            batch["doc"].take(row_indices),
            excerpt_starts + start,
            excerpt_starts + end,
        ]


def _ranges_by_row(
    range_lists: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ranges, offsets = flatten_lists(range_lists)
    starts, stops = (field.to_numpy() for field in ranges.flatten())
    return (
        (starts[low:high], stops[low:high]) for low, high in zip(offsets, offsets[1:])
    )
