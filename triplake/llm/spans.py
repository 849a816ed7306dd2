"""Column expressions for text spans: sorted, zero-based, half-open ranges [`start`, `end`)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.llm.frames import DOCUMENT_KEY_TYPE

SPANS_TYPE = "array<struct<start: int, end: int>>"
REMOVALS_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, removed_spans {SPANS_TYPE}"


def spans_or_empty(column_name: str) -> Column:
    """Return the spans column with nulls replaced by an empty array."""
    return F.coalesce(column_name, F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges in `spans` from `data`."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))
    retained_slices = F.zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return F.when(data.isNull() | (F.size(spans) == 0), data).otherwise(
        F.array_join(retained_slices, "").cast("binary")
    )
