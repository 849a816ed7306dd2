"""Stratified sampling with exact sample sizes, without sorting entire strata.

Based on X. Meng, "Scalable Simple Random Sampling and Stratified Sampling" (ICML 2013).
Each row gets a random draw, and a stratum's sample is its k rows with the lowest draws. Draws
well below k/n are accepted immediately and draws well above it are rejected, which leaves a
waitlist of O(sqrt(k)) rows to rank.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.operators.lookup import broadcast_if_small
from triplake.sources.scratch import checkpoint_and_measure, staged


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int, margin: float = 8.0
) -> DataFrame:
    """Sample exactly k = ceil(n / one_in) of each stratum's n rows without replacement, adding a `weight` of n/k.

    Draws depend only on the seed and the row values, not on row order or partitioning, and rejected rows
    are filtered out before any shuffle. Duplicate rows are sampled independently only if a column
    distinguishes them, such as their row index in the source file. The `strata` columns must not be null.

    `margin` is the half-width of the waitlist in standard deviations. It doesn't affect the result:
    if it is too small, sampling is retried with a larger margin.
    """
    if one_in < 1 or margin <= 0:
        raise ValueError("one_in must be at least 1 and margin must be positive")
    half_width = f"{margin}D * (sqrt(wanted) + {margin}D)"
    thresholds, threshold_metrics = checkpoint_and_measure(
        df.groupBy(*strata)
        .agg(F.count("*").alias("population"))
        .selectExpr("*", f"(population + {one_in - 1}) DIV {one_in} AS wanted")
        .selectExpr(
            "*",
            f"(wanted - {half_width}) / population AS sure_below",
            f"(wanted + {half_width}) / population AS cut",
        ),
        strata=F.count("*"),
    )
    thresholds = broadcast_if_small(thresholds, threshold_metrics["strata"])
    candidates = staged(select_sample_candidates(df, thresholds, strata, seed))

    counts = candidates.groupBy(*strata).agg(
        F.count("*").alias("drawn"), F.count_if("is_sure").alias("sure")
    )
    stratum_counts, count_metrics = checkpoint_and_measure(
        counts.join(thresholds, list(strata)),
        settled=F.expr("count_if(wanted BETWEEN sure AND drawn)"),
    )
    if count_metrics["settled"] < threshold_metrics["strata"]:
        return stratified_sample(df, strata, one_in, seed, margin * 4)

    waitlist_rank = F.row_number().over(
        Window.partitionBy(*strata).orderBy("draw", *df.columns)
    )
    waitlist = candidates.filter("NOT is_sure").withColumn("place", waitlist_rank)
    ranked = (
        candidates.filter("is_sure").withColumn("place", F.lit(0)).unionByName(waitlist)
    )
    return (
        ranked.join(
            broadcast_if_small(stratum_counts, threshold_metrics["strata"]),
            list(strata),
        )
        .filter("place <= wanted - sure")
        .selectExpr(*df.columns, "population / wanted AS weight")
    )


def select_sample_candidates(
    df: DataFrame, thresholds: DataFrame, strata: Sequence[str], seed: int
) -> DataFrame:
    """Return rows whose `draw` is below their stratum's `cut`, flagging immediately accepted ones with `is_sure`."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 11) / 2**53
    candidates = (
        df.withColumn("draw", draw).join(thresholds, list(strata)).filter("draw < cut")
    )
    return candidates.selectExpr(*df.columns, "draw", "draw < sure_below AS is_sure")
