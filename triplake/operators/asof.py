"""A skew-resistant as-of join that shuffles each row once and limits each scan to a bounded time bucket per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import clock
from triplake.operators.lookup import broadcast_if_small
from triplake.sources.scratch import checkpoint_and_measure

# Time bucket sizes, coarse to fine: skewed days are split into seconds, and skewed seconds into single timestamps.
BUCKET_SIZES_MICROS = (
    clock.SECONDS_PER_DAY * clock.MICROSECONDS_PER_SECOND,
    clock.MICROSECONDS_PER_SECOND,
    1,
)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tolerance_seconds: int,
    max_slice_rows: int = 1_000_000,
) -> DataFrame:
    """Return each left row with the `match_time` and `match_value` of the latest right row at or before it.

    A match has the same `keys` and is at most `tolerance_seconds` older; both columns are null for
    unmatched rows. Timestamp ties are broken by the lowest `value_col`. Right rows with a null value,
    timestamp or join key are ignored.

    To avoid a range join, both sides are unioned and scanned in one window per key and day, seeded with the last
    right row before that day from a partial aggregate. The same aggregate counts rows, and days with more than
    `max_slice_rows` are recursively split into smaller buckets. Splitting doesn't change the result.
    """
    left_events = left.withColumn("asked", F.lit(True))
    right_events = right.selectExpr(
        *keys, time_col, f"{value_col} AS match_value", "false AS asked"
    )
    right_events = right_events.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in right_events.columns)
    )
    events = left_events.unionByName(right_events, allowMissingColumns=True).withColumn(
        "position", clock.epoch_microsecond(time_col)
    )
    matched = _with_latest_match(
        events, keys, time_col, BUCKET_SIZES_MICROS, max_slice_rows
    )
    valid_match = F.when(
        F.expr(f"{time_col} - latest.time <= INTERVAL '{tolerance_seconds}' SECOND"),
        F.col("latest"),
    )
    return matched.select(
        *left.columns,
        valid_match["time"].alias("match_time"),
        valid_match["value"].alias("match_value"),
    )


def _with_latest_match(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_sizes: Sequence[int],
    max_rows: int,
) -> DataFrame:
    """Return left (`asked`) rows with their `latest` right row. Carried-forward rows use the bucket start as `position`."""
    bucket_size, *finer_sizes = bucket_sizes
    bucket_keys = [*keys, "slice"]
    match_struct = F.struct(
        F.col(time_col).alias("time"), F.col("match_value").alias("value")
    )
    bucketed = events.withColumn(
        "slice", F.col("position") - F.pmod("position", F.lit(bucket_size))
    )

    match_order = F.when(
        ~F.col("asked"), F.struct(-clock.epoch_microsecond(time_col), "match_value")
    )
    bucket_stats = bucketed.groupBy(*bucket_keys).agg(
        (F.count("*") > max_rows).alias("is_crowded"),
        F.bool_or("asked").alias("is_asked"),
        F.min_by(match_struct, match_order).alias("last"),
    )
    # In a single-timestamp bucket, the right rows can match every left row, so include the current bucket.
    lookback_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1 if finer_sizes else 0)
    )
    bucket_stats = bucket_stats.withColumn(
        "latest", F.last("last", ignorenulls=True).over(lookback_window)
    ).drop("last")
    bucket_stats, metrics = checkpoint_and_measure(
        bucket_stats.filter("is_asked OR is_crowded"), crowded=F.count_if("is_crowded")
    )
    carried_forward = bucket_stats.filter("latest IS NOT NULL").selectExpr(
        *bucket_keys,
        "slice AS position",
        f"latest.time AS {time_col}",
        "latest.value AS match_value",
        "false AS asked",
    )
    bucketed = bucketed.unionByName(carried_forward, allowMissingColumns=True)

    def forward_fill_matches(df: DataFrame) -> DataFrame:
        bucket_window = Window.partitionBy(*bucket_keys).orderBy(
            time_col, "asked", F.desc("match_value")
        )
        running_window = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        latest = F.last(F.when(~F.col("asked"), match_struct), ignorenulls=True).over(
            running_window
        )
        return df.select(*events.columns, latest.alias("latest")).filter("asked")

    if not metrics["crowded"]:
        return forward_fill_matches(bucketed)
    skewed_buckets = broadcast_if_small(
        bucket_stats.filter("is_crowded"), metrics["crowded"]
    )
    if finer_sizes:
        skewed_matches = _with_latest_match(
            bucketed.join(skewed_buckets, bucket_keys, "left_semi").drop("slice"),
            keys,
            time_col,
            finer_sizes,
            max_rows,
        )
    else:
        skewed_matches = (
            bucketed.filter("asked")
            .join(skewed_buckets, bucket_keys)
            .select(*events.columns, "latest")
        )
    return forward_fill_matches(
        bucketed.join(skewed_buckets, bucket_keys, "left_anti")
    ).unionByName(skewed_matches)
