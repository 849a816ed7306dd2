"""Diff a restated file against the originally landed version.

Trips have no ID and corrections are not flagged, so the versions are compared as multisets of whole rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.feeds import TIME_COLUMNS, Feed
from triplake.functions import clock
from triplake.functions.numbers import stable_round

# A removed row and an added row that match on these columns are treated as two versions of the same trip.
TRIP_MATCH_KEY = (*TIME_COLUMNS, "pickup_location_id")


def compute_daily_diff(landed: DataFrame, restated: DataFrame, feed: Feed) -> DataFrame:
    """Count unchanged, removed and added rows and sum the fare change per restated file and pickup date.

    A corrected row counts as one removal and one addition.
    """
    return (
        _diff_rows(landed, restated, feed)
        .withColumn("picked_up", F.expr(feed.mapping["pickup_datetime"]))
        .groupBy("file_month", clock.date_of("picked_up").alias("trip_date"))
        .agg(F.sum("rows_unchanged").alias("rows_unchanged"), *_change_aggregates())
        .withColumn("fare_change", stable_round("fare_change", 2))
    )


def summarise_corrections(
    landed: DataFrame, restated: DataFrame, feed: Feed
) -> DataFrame:
    """Summarise trips, removed and added rows, and the fare change per restated file and `change` type.

    A trip is classified as 'withdrawn', 'added', 'repeated' (only its duplicate count changed) or 'corrected'.
    Corrections are further grouped by `changed_columns`. If a trip has several candidate versions to match,
    the change is 'unclear' and the versions are counted without being compared.
    """
    is_removed = F.col("rows_removed") > 0
    is_added = F.col("rows_added") > 0

    def name_if_changed(name: str) -> Column:
        return F.when(
            ~F.max(F.when(is_removed, F.col(name))).eqNullSafe(
                F.max(F.when(is_added, F.col(name)))
            ),
            name,
        )

    changed_trips = (
        _diff_rows(landed, restated, feed)
        .filter(is_removed | is_added)
        .groupBy(
            "file_month", *[F.expr(feed.mapping[column]) for column in TRIP_MATCH_KEY]
        )
        .agg(
            F.count_if(is_removed).alias("old_versions"),
            F.count_if(is_added).alias("new_versions"),
            F.bool_and(F.col("rows_unchanged") > 0).alias("in_both_files"),
            F.concat_ws(",", *map(name_if_changed, sorted(landed.columns))).alias(
                "changed_columns"
            ),
            *_change_aggregates(),
        )
    )
    change_type = (
        F.when(F.col("in_both_files"), "repeated")
        .when(F.col("new_versions") == 0, "withdrawn")
        .when(F.col("old_versions") == 0, "added")
        .when(F.expr("old_versions = 1 AND new_versions = 1"), "corrected")
        .otherwise("unclear")
    )
    return (
        changed_trips.withColumn("change", change_type)
        .groupBy(
            "file_month",
            "change",
            F.expr(
                "IF(change = 'corrected', changed_columns, NULL) AS changed_columns"
            ),
        )
        .agg(F.count("*").alias("trips"), *_change_aggregates())
        .withColumn("fare_change", stable_round("fare_change", 2))
    )


def _diff_rows(landed: DataFrame, restated: DataFrame, feed: Feed) -> DataFrame:
    """Count the unchanged, removed and added occurrences of each distinct row in the restated months."""
    restated_months = [
        month for (month,) in restated.select("file_month").distinct().collect()
    ]
    original = landed.filter(F.col("file_month").isin(restated_months)).withColumn(
        "is_new", F.lit(False)
    )
    fare_expr = f"coalesce({feed.mapping['fare_amount']}, 0D)"
    return (
        original.unionByName(restated.withColumn("is_new", F.lit(True)))
        .groupBy(*landed.columns)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_rows"),
            F.count_if("is_new").alias("new_rows"),
        )
        .selectExpr(
            "*",
            "least(old_rows, new_rows) AS rows_unchanged",
            "greatest(old_rows - new_rows, 0) AS rows_removed",
            "greatest(new_rows - old_rows, 0) AS rows_added",
            f"IF(new_rows = old_rows, 0D, (new_rows - old_rows) * {fare_expr}) AS fare_change",
        )
    )


def _change_aggregates() -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in ("rows_removed", "rows_added", "fare_change")
    ]
