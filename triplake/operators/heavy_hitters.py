"""Find heavy hitters (keys with a large share of all rows) without keeping a counter per key.

This is a two-pass version of the multistage filter from Estan and Varghese, "New Directions in
Traffic Measurement and Accounting" (SIGCOMM 2002).
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.sources.scratch import checkpoint_and_measure

SKETCH_DEPTH = 3
# With this many counters per possible heavy hitter, at most one counter in eight can reach the threshold.
COUNTERS_PER_HEAVY_KEY = 8


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return keys with more than `min_share` of the rows, with their `occurrences` and the `total` row count.

    The first pass hashes each key to one counter per stage of a fixed-size sketch. All of a heavy hitter's
    counters must exceed the threshold, so the second pass counts only the keys that meet that
    condition. The result is exact regardless of input order or partitioning.
    """
    width = math.ceil(COUNTERS_PER_HEAVY_KEY / min_share)
    buckets = [
        F.pmod(F.xxhash64(F.lit(stage), *keys), width) + stage * width
        for stage in range(SKETCH_DEPTH)
    ]
    counters, metrics = checkpoint_and_measure(
        df.select(F.explode(F.array(*buckets)).alias("slot")).groupBy("slot").count(),
        hits=F.sum("count"),
    )
    total_rows = (metrics["hits"] or 0) // SKETCH_DEPTH
    threshold = min_share * total_rows

    heavy_buckets = [
        row.slot for row in counters.filter(F.col("count") > threshold).collect()
    ]
    return (
        df.filter(reduce(and_, [bucket.isin(heavy_buckets) for bucket in buckets]))
        .groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > threshold)
        .withColumn("total", F.lit(total_rows).cast("bigint"))
    )
