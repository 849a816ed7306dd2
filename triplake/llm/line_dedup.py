"""Corpus-wide deduplication of lines or paragraphs, such as menus, notices and shared passages."""

import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    chunk_batches,
    flatten_lists,
    list_array,
    offsets_to_parent_indices,
    struct_array,
)
from triplake.llm.frames import Batches, left_join_results, document_key, map_batches
from triplake.llm.spans import (
    REMOVALS_SCHEMA,
    total_span_length,
    spans_or_empty,
    remove_spans,
)
from triplake.sources.scratch import staged

# A unit (line or paragraph) includes its trailing line break or blank lines.
UNIT_DELIMITERS = {
    "line": re.compile(rb"\n"),
    "paragraph": re.compile(rb"\n(?:[^\S\n]*\n)+"),
}
SENTENCE_DELIMITER = re.compile(rb"[.!?]\s+(?=\S)")
# A segment is a hashed unit or sentence. `chars` is its normalised length, `opens` marks the start of a unit, and `blanks`
# counts the trailing whitespace bytes of a unit's last sentence. The field order sorts a unit before its sentences.
SEGMENT_COLUMNS = ("start", "is_sentence", "end", "chars", "opens", "blanks")
SEGMENT_SCHEMA = ", ".join(f"{name} int" for name in SEGMENT_COLUMNS)


def deduplicate_lines(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = 50,
    rank: Column | None = None,
    by_sentence: bool = False,
) -> DataFrame:
    """Deduplicate lines or paragraphs across the corpus, keeping the first occurrence of each.

    Units are compared after `normalise`. Duplicates are removed regardless of length, and blank units are always
    kept. Occurrences are ordered by `rank`, if given, then by `doc_id` and position, with nulls last.

    With `by_sentence`, sentences are hashed too, and runs of duplicate sentences of at least `min_chars` are removed
    from the remaining units. This catches passages pasted into a longer line. Shorter runs can repeat by chance.

    Returns every row with the deduplicated `text`, `removed_spans` (`start` and exclusive `end` as UTF-8 byte
    offsets into the original text), `n_spans` and `n_removed` (bytes). Existing columns with these names are
    overwritten and all others are preserved. Null and empty texts are unchanged, and empty input gives empty output.
    Rows with the same id and text are treated as one document and get the same result; other ties are broken by
    the text hash.
    """
    if unit not in UNIT_DELIMITERS or min_chars < 1:
        raise ValueError(
            f"Need a unit among {sorted(UNIT_DELIMITERS)} and min_chars above 0, not {unit!r} and {min_chars}"
        )
    ranked = docs.select(
        document_key().alias("doc"),
        (F.lit(0) if rank is None else rank).alias("rank"),
        "text",
    )
    schema = f"{ranked.drop('text').schema.toNullable().toDDL()}, digest binary, {SEGMENT_SCHEMA}"
    segments = staged(
        map_batches(
            ranked, partial(_hash_segments, UNIT_DELIMITERS[unit], by_sentence), schema
        )
    )

    sort_key = F.struct(
        F.isnull("rank"), "rank", F.isnull("doc.doc_id"), "doc", "start"
    )
    first_occurrences = staged(
        segments.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("count"))
        .filter("count > 1")
        .select(
            "digest",
            F.col("first.doc").alias("first_doc"),
            F.col("first.start").alias("first_start"),
        )
    )
    # Duplicate digests grow with the corpus, so this is a shuffle join. Adaptive query execution handles skewed digests.
    duplicates = (
        segments.join(first_occurrences, "digest")
        .filter("doc != first_doc OR start != first_start")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(F.struct(*SEGMENT_COLUMNS))).alias("pieces"))
    )
    removals = map_batches(
        duplicates, partial(_find_removal_spans, min_chars), REMOVALS_SCHEMA
    )
    spans = spans_or_empty("removed_spans")
    return left_join_results(
        docs, document_key(), removals, row_bytes=96 + 32 * F.size("removed_spans")
    ).withColumns(
        {
            "removed_spans": spans,
            "n_spans": F.size(spans).cast("long"),
            "n_removed": total_span_length(spans),
            "text": remove_spans(F.col("text").cast("binary"), spans).cast("string"),
        }
    )


def normalise(unit: str) -> str:
    """Apply NFKC normalisation and case folding, then trim and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _hash_segments(
    unit_end: re.Pattern, by_sentence: bool, batches: Batches
) -> Iterator[list]:
    """Emit one row per segment, with a 128-bit digest in place of its text. Sentence and unit digests never match."""
    for batch in chunk_batches(batches, "text"):
        digests, metadata = [], []
        for row, text in enumerate(as_bytes(batch["text"]).to_pylist()):
            for unit_start, unit_stop in _split_into_spans(
                text, unit_end, 0, len(text)
            ):
                if not (
                    normalised_unit := normalise(
                        text[unit_start:unit_stop].decode(errors="replace")
                    )
                ):
                    continue
                digests.append(xxhash.xxh3_128_digest(normalised_unit.encode() + b"\n"))
                metadata += (
                    row,
                    unit_start,
                    False,
                    unit_stop,
                    len(normalised_unit),
                    True,
                    0,
                )
                for start, end in (
                    _split_into_spans(text, SENTENCE_DELIMITER, unit_start, unit_stop)
                    if by_sentence
                    else ()
                ):
                    sentence = text[start:end]
                    normalised_sentence = normalise(sentence.decode(errors="replace"))
                    digests.append(xxhash.xxh3_128_digest(normalised_sentence.encode()))
                    trailing_whitespace = (
                        len(sentence) - len(sentence.rstrip())
                        if end == unit_stop
                        else 0
                    )
                    metadata += (
                        row,
                        start,
                        True,
                        end,
                        len(normalised_sentence),
                        start == unit_start,
                        trailing_whitespace,
                    )
        rows, *columns = (
            np.array(metadata, np.int32).reshape(-1, 1 + len(SEGMENT_COLUMNS)).T
        )
        yield [batch["doc"].take(rows), batch["rank"].take(rows), digests, *columns]


def _split_into_spans(
    text: bytes, separator: re.Pattern, start: int, stop: int
) -> Iterator[tuple[int, int]]:
    return pairwise(
        [start, *[match.end() for match in separator.finditer(text, start, stop)], stop]
    )


def _find_removal_spans(min_chars: int, batches: Batches) -> Iterator[list]:
    """Find the spans to remove: all duplicate units, plus long runs of duplicate sentences in other units.

    A run that starts mid-unit preserves the unit's trailing line break.
    """
    for batch in filter(len, batches):
        segments, offsets = flatten_lists(batch["pieces"])
        columns = [
            offsets_to_parent_indices(offsets).astype(np.int64),
            *(field.to_numpy() for field in segments.flatten()),
        ]
        row, start, is_sentence, end = columns[:4]
        removed_until = np.maximum.accumulate(np.where(is_sentence, 0, row << 32 | end))
        is_candidate = (is_sentence == 0) | ((row << 32 | start) >= removed_until)
        row, start, is_sentence, end, n_chars, starts_unit, trailing_whitespace = (
            column[is_candidate] for column in columns
        )
        is_boundary = (
            (row[1:] != row[:-1]) | (start[1:] != end[:-1]) | (starts_unit[1:] == 1)
        )
        first = np.flatnonzero(np.append(True, is_boundary))
        last = np.flatnonzero(np.append(is_boundary, True))
        should_remove = (is_sentence[first] == 0) | (
            np.add.reduceat(n_chars + 1, first) > min_chars
        )
        first = first[should_remove]
        last = last[should_remove]
        spans = struct_array(
            start=start[first],
            end=end[last] - trailing_whitespace[last] * (1 - starts_unit[first]),
        )
        rows, counts = np.unique(row[first], return_counts=True)
        yield [batch["doc"].take(rows), list_array(spans, lengths_to_offsets(counts))]
