"""Per-group ranks and shares over pre-aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.operators.lookup import MAX_BROADCAST_ROWS, materialise_lookup


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_column`.

    Spark optimises this pattern into a window group limit: each task keeps only `n` rows per group before the shuffle.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= n)


def rank_selected_rows(
    df: DataFrame,
    selected: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    sought_per_group: int,
) -> DataFrame:
    """Compute the `rank` of a few `selected` rows within their groups in `df`, without sorting `df`.

    `sort_key` is ascending and must be unique within a group; it is returned in the `sort_key` column.
    Each row is counted under the first selected row at or after it in sort order, and the running total
    of those counts is the rank. A group may have at most `sought_per_group` selected rows.
    """
    boundaries = selected.groupBy(*keys).agg(
        F.sort_array(F.collect_list(sort_key)).alias("marks")
    )
    return (
        df.select(*keys, sort_key.alias("own"))
        .join(
            materialise_lookup(boundaries, MAX_BROADCAST_ROWS // sought_per_group),
            list(keys),
        )
        .filter("own <= element_at(marks, -1)")
        .groupBy(
            *keys, F.expr("filter(marks, mark -> mark >= own)[0]").alias("sort_key")
        )
        .count()
        .select(
            *keys,
            "sort_key",
            F.sum("count")
            .over(Window.partitionBy(*keys).orderBy("sort_key"))
            .alias("rank")
        )
    )


def group_total(value: Column | str, *keys: Column | str) -> Column:
    """Return the sum of `value` over a window partitioned by `keys`."""
    return F.sum(value).over(Window.partitionBy(*keys))
