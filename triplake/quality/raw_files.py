"""Column profiling for raw files as published, before any cleaning."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from triplake.feeds import Feed
from triplake.operators.cleaning import union_all


def profile_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Compute the row count, null count, exact distinct count and numeric range per monthly file and column.

    Columns of the same type are unpivoted together, so each is read once and its values are compared in their
    native type rather than as strings or hashes. Value counts are partially aggregated before the shuffle.
    """
    by_type = defaultdict(list)
    for field in raw.drop("file_month").schema:
        by_type[field.dataType].append(field.name)
    profiles = union_all(
        _profile_column_group(raw, columns, isinstance(dtype, NumericType))
        for dtype, columns in by_type.items()
    )
    return profiles.select(F.lit(feed.name).alias("feed"), "*")


def _profile_column_group(
    raw: DataFrame, columns: list[str], is_numeric: bool
) -> DataFrame:
    stack_args = [
        arg
        for position, name in enumerate(columns)
        for arg in (F.lit(position), raw[f"`{name}`"])
    ]
    numeric_value = F.expr(
        "nanvl(double(value), NULL)" if is_numeric else "double(NULL)"
    )
    return (
        raw.select(
            "file_month",
            F.stack(F.lit(len(columns)), *stack_args).alias("position", "value"),
        )
        .groupBy("file_month", "position", "value")
        .agg(F.count("*").alias("copies"))
        .groupBy("file_month", F.lit(columns)[F.col("position")].alias("column_name"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr("sum(IF(value IS NULL, copies, 0))").alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
