"""Exact per-group quantiles, computed from histograms to avoid sorting a group's raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per factor of e. Values in the same bucket differ by less than 0.4%.
BUCKETS_PER_LOG_UNIT = 256


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return one row per group and distinct value, with cumulative counts in ascending value order.

    Output columns besides the keys: `value`, `copies` (its frequency), `below` (the group's count of smaller
    values) and `known` (the group's non-null count). Nulls get their own row but are not ranked.

    Intended for low-cardinality values, such as whole seconds, since each group's histogram is sorted
    in a single task. Group the result by `keys` and aggregate it with the functions below.
    """
    histogram = df.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias("copies")
    )
    return _with_cumulative_counts(histogram, keys, "value")


def value_at_rank(rank: Column) -> Column:
    """Aggregate a ranked histogram to the value at the given 1-based rank."""
    return F.max(F.when(F.col("below") < rank, F.col("value")))


def nearest_rank_percentile(percent: int) -> Column:
    """Aggregate a ranked histogram to the value at rank ceil(n * percent / 100)."""
    return value_at_rank(F.expr(f"(known * {percent} + 99) DIV 100"))


def interpolated_quantile(fraction: float) -> Column:
    """Aggregate a ranked histogram to a quantile, interpolating linearly between the two nearest ranks."""
    offset = (F.col("known") - 1) * fraction
    lower = value_at_rank(F.floor(offset) + 1)
    upper = value_at_rank(F.ceil(offset) + 1)
    return lower + (upper - lower) * F.max(offset - F.floor(offset))


def lower_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's row count (`known`) and `median`, the value at rank ceil(n / 2).

    Intended for high-cardinality values. Counts per log-scale bucket identify the bucket containing
    the median, and only that bucket is sorted. Keys and values must not be null.
    """
    histogram = df.groupBy(*keys, F.col(value_column).alias("value")).agg(
        F.count("*").alias("copies")
    )
    bucket = F.rint(F.signum("value") * F.log1p(F.abs("value")) * BUCKETS_PER_LOG_UNIT)
    # A nullable join key would add a null filter to one branch of the plan, computing the histogram twice.
    histogram = histogram.withColumn("block", F.coalesce(bucket, F.lit(0.0)))

    bucket_counts = histogram.groupBy(*keys, "block").agg(
        F.sum("copies").alias("copies")
    )
    median_buckets = (
        _with_cumulative_counts(bucket_counts, keys, "block")
        .withColumn("position_in_block", F.expr("(known + 1) DIV 2 - below"))
        .filter("position_in_block BETWEEN 1 AND copies")
        .selectExpr(*keys, "block", "position_in_block", "known AS group_size")
    )
    candidates = _with_cumulative_counts(
        histogram.join(median_buckets, [*keys, "block"]), [*keys, "block"], "value"
    )
    return (
        candidates.groupBy(*keys, "block")
        .agg(
            F.max("group_size").alias("known"),
            value_at_rank(F.col("position_in_block")).alias("median"),
        )
        .drop("block")
    )


def _with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    non_null_count = F.expr(f"IF({order_by} IS NULL, 0L, copies)")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "below": F.sum(non_null_count).over(running_window) - non_null_count,
            "known": F.sum(non_null_count).over(full_window),
        }
    )
