"""Gap detection, sessionisation, interval overlaps and neighbour counts for events, without self-joins.

Times are whole seconds (`clock.epoch_second`). Each operator pre-aggregates events to one row per
second or time bucket, so the size of a task's sort is bounded by the time span rather than the
number of events. `max_matching` pre-aggregates only hot keys that exceed the target task size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.clock import SECONDS_PER_DAY, HOUR

# About 40 MB of events in a sort.
ROWS_PER_TASK = 400_000


def bucket_events(
    events: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    max_gap: int,
    **measures: Column,
) -> DataFrame:
    """Aggregate events into buckets of `max_gap` seconds, so no bucket can contain a longer gap.

    Returns one row per key and bucket, with its `first_second`, `last_second` and summed `measures`.
    """
    return (
        events.withColumn("second", event_time)
        .groupBy(*keys, F.floor(F.col("second") / max_gap).alias("slot"))
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            *[F.sum(value).alias(name) for name, value in measures.items()],
        )
        .drop("slot")
    )


def find_gaps(
    events: DataFrame, keys: Sequence[str], event_time: Column, threshold: int
) -> DataFrame:
    """Return gaps of more than `threshold` seconds between consecutive events, as `from_second` and `to_second`."""
    previous_end = F.lag("last_second").over(
        Window.partitionBy(*keys).orderBy("first_second")
    )
    return (
        bucket_events(events, keys, event_time, threshold)
        .select(
            *keys,
            previous_end.alias("from_second"),
            F.col("first_second").alias("to_second"),
        )
        .filter(F.col("to_second") - F.col("from_second") > threshold)
    )


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, measures: Sequence[str]
) -> DataFrame:
    """Merge intervals that overlap or are at most `max_gap` seconds apart into sessions, summing their `measures`.

    The input can be any mix of output from `bucket_events` and from earlier calls to this function.
    """
    window = Window.partitionBy(*keys).orderBy("first_second")
    max_previous_end = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", F.col("first_second") - max_previous_end > max_gap
        )
        .withColumn("spell", F.count_if("opens").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .drop("spell")
    )


def hourly_overlap(
    intervals: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Return the `active` interval count, total `seconds` and `peak` concurrency per key and clock `hour`.

    Intervals are half-open, [start, end), and `end` must be after `start`. They are split at hour boundaries
    and aggregated to start and end counts per second, so the sweep line runs independently for each hour.
    """
    segments = intervals.select(
        *keys, start.alias("start"), end.alias("end")
    ).selectExpr(
        "*",
        f"explode(sequence(floor(start / {HOUR}), floor((end - 1) / {HOUR}))) AS hour",
    )
    start_event = (
        f"named_struct('offset', greatest(start - hour * {HOUR}, 0), 'step', 1)"
    )
    end_event = (
        f"named_struct('offset', least(end - hour * {HOUR}, {HOUR}), 'step', -1)"
    )
    deltas = (
        segments.selectExpr(*keys, "hour", f"inline(array({start_event}, {end_event}))")
        .groupBy(*keys, "hour", "offset")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
    )
    concurrency = F.sum("step").over(
        Window.partitionBy(*keys, "hour").orderBy("offset")
    )
    return (
        deltas.withColumn("level", concurrency)
        .groupBy(*keys, "hour")
        .agg(
            F.sum("starts").alias("active"),
            F.sum(-F.col("step") * F.col("offset")).alias("seconds"),
            F.max("level").alias("peak"),
        )
    )


def count_neighbours(
    events: DataFrame, keys: Sequence[str], event_time: Column, radius: int
) -> DataFrame:
    """Count the `events` per key and `second`, and the `neighbours` each event has within `radius` seconds.

    Each day is a separate window partition, padded with boundary rows replicated from adjacent days.
    """
    per_second = events.groupBy(*keys, event_time.alias("second")).agg(
        F.count("*").alias("events")
    )
    days = f"sequence(floor((second - {radius}) / {SECONDS_PER_DAY}), floor((second + {radius}) / {SECONDS_PER_DAY}))"
    window = Window.partitionBy(*keys, "day").orderBy("second")

    def cumulative_events(offset: int) -> Column:
        return F.sum("events").over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )

    # Subtracting two running sums is O(1) per row, whereas a sliding frame is recomputed for every row.
    return (
        per_second.selectExpr("*", f"explode({days}) AS day")
        .withColumn(
            "neighbours",
            cumulative_events(radius)
            - F.coalesce(cumulative_events(-radius - 1), F.lit(0))
            - 1,
        )
        .filter(f"day = floor(second / {SECONDS_PER_DAY})")
        .drop("day")
    )


def max_matching(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    is_supply: str,
    max_wait: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Count the `demands` per key and how many of them can be `matched` one-to-one with a supply.

    A supply can match one demand that occurs 0 to `max_wait` seconds after it. Greedily matching each
    demand to the oldest unexpired supply is optimal, since all supplies have the same lifetime. The queue
    is therefore FIFO, so its state is just a count of consumed or expired supplies, folded over the
    demands in time order. Each key's timeline is held in memory, so the keys should include a date.

    Events are counted eagerly to size tasks at about `rows_per_task` rows, which doesn't affect the result.
    """
    flags = {"supplies": F.col(is_supply), "demands": ~F.col(is_supply)}
    counts = [
        flag.eqNullSafe(True).cast("bigint").alias(name) for name, flag in flags.items()
    ]
    timelines = _repartition_events(
        events.select(*keys, time_column, *counts),
        keys,
        time_column,
        list(flags),
        rows_per_task,
    )
    window = Window.partitionBy(*keys).orderBy(time_column)

    def cumulative_supply(offset: int) -> Column:
        return F.coalesce(
            F.sum("supplies").over(
                window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    def match_demands(acc: Column, event: Column) -> Column:
        dequeued = F.greatest(acc.gone, event.expired)
        new_matches = F.least(event.demands, event.arrived - dequeued)
        return F.struct(
            (dequeued + new_matches).alias("gone"),
            (acc.matched + new_matches).alias("matched"),
        )

    running_totals = timelines.withColumns(
        {"arrived": cumulative_supply(0), "expired": cumulative_supply(-max_wait - 1)}
    )
    matchable = F.expr(
        f"IF(demands > 0 AND arrived > expired, struct({time_column}, demands, arrived, expired), NULL)"
    )
    initial_state = F.expr("named_struct('gone', 0L, 'matched', 0L)")
    return running_totals.groupBy(*keys).agg(
        F.sum("demands").alias("demands"),
        F.aggregate(
            F.sort_array(F.collect_list(matchable)), initial_state, match_demands
        ).matched.alias("matched"),
    )


def _repartition_events(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    measures: Sequence[str],
    rows_per_task: int,
) -> DataFrame:
    """Repartition events by key, targeting about `rows_per_task` rows per partition.

    Events for a typical key rarely share a second, so map-side aggregation would hold an entire file split in
    memory without reducing it. Only hot keys (over `rows_per_task` rows) have their `measures` pre-aggregated
    per second. There are always fewer hot keys than partitions.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = events.groupBy(key_hash.alias("digest")).count()
    hot_keys_agg = F.collect_list(
        F.when(F.col("count") > rows_per_task, F.col("digest"))
    )
    row_count, hot_key_hashes = key_counts.agg(
        F.zeroifnull(F.sum("count")), hot_keys_agg
    ).first()

    is_hot_key = key_hash.isin(hot_key_hashes)
    per_second = (
        events.filter(is_hot_key)
        .groupBy(*keys, time_column)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    num_partitions = max(
        math.ceil(row_count / rows_per_task),
        events.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        events.filter(~is_hot_key)
        .unionByName(per_second)
        .repartition(num_partitions, *keys)
    )
