"""The gold layer: four declaratively defined rollups of the silver trips.

Every gold measure is a sum or a ratio of two sums. The lake therefore stores those sums per
monthly file in two small *totals* tables and derives gold from them. A full build scans silver
once per totals table, and a new or restated month updates gold without reading any other
month's trips.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.concurrency import map_concurrently
from triplake.feeds import ROUTE_COLUMNS
from triplake.operators.totals import SUM_EXPRESSIONS, roll_up_totals, as_totals
from triplake.sources.lake import Lake
from triplake.sources.storage import StoragePath
from triplake.sources.table import Partition, Table

FILE_KEYS = ("feed", "file_month")

# Streaming jobs that write gold tables. Like the batch loads, each maintains its own aggregation state.
GOLD_STREAMS = ("rides_per_hour", "gold_tables")


class ConflictingWriterError(ValueError):
    """Raised when another job owns the gold layer and the two would overwrite each other's output."""


@dataclass(frozen=True)
class Grain:
    """Definition of a totals table, which holds the `sums` for each monthly file and combination of `keys`."""

    name: str
    keys: tuple[str, ...]
    sums: tuple[str, ...] = tuple(SUM_EXPRESSIONS)

    def table(self, lake: Lake) -> Table:
        return lake.table("totals", self.name, partition_by=FILE_KEYS)

    def compute(self, trips: DataFrame) -> DataFrame:
        keys = (*FILE_KEYS, *self.keys)
        return roll_up_totals(as_totals(trips).select(*keys, *self.sums), keys)

    def rows_to_store(self, trips: DataFrame) -> DataFrame:
        """Return the totals rebalanced by partition key, so that tasks don't each write a small file per month."""
        return self.compute(trips).hint("rebalance", *FILE_KEYS)


BY_HOUR = Grain(
    "by_hour", ("provider", "trip_date", "pickup_day_of_week", "pickup_hour")
)
BY_ROUTE = Grain(
    "by_route", (*ROUTE_COLUMNS, "provider"), sums=("rides", "fares", "minutes")
)
GRAINS = (BY_HOUR, BY_ROUTE)


@dataclass(frozen=True, eq=False)
class Rollup:
    """Definition of a gold table.

    Attributes:
        name: The table's directory name in the gold layer.
        grain: The totals table it is derived from.
        keys: The columns that uniquely identify a row.
        measures: Maps each measure column to a SQL expression over the sums in `operators.totals`.
        keep_busiest: If set, keep only the top N rows by ride count, breaking ties by `keys`.
        time_order: If set, the table is partitioned by `trip_month` and sorted by these columns.
    """

    name: str
    grain: Grain
    keys: tuple[str, ...]
    measures: Mapping[str, str]
    keep_busiest: int | None = None
    time_order: tuple[str, ...] = ()

    @property
    def rides_column(self) -> str:
        """The name of the measure column that holds the ride count."""
        return next(
            column
            for column, expression in self.measures.items()
            if expression == "rides"
        )

    def table(self, lake: Lake) -> Table:
        return lake.table(
            "gold",
            self.name,
            ("trip_month",) if self.time_order else (),
            self.time_order,
        )

    def compute(self, totals: DataFrame) -> DataFrame:
        """Compute the rollup from totals at any finer grain, adding `trip_month` if the table is partitioned."""
        aggregated = roll_up_totals(totals, self.keys)
        if self.keep_busiest:
            aggregated = aggregated.orderBy(F.desc("rides"), *self.keys).limit(
                self.keep_busiest
            )
        df = aggregated.selectExpr(
            *self.keys,
            *[f"{expression} AS {name}" for name, expression in self.measures.items()],
        )
        return (
            df.withColumn("trip_month", F.trunc("trip_date", "month"))
            if self.time_order
            else df
        )

    def compact(self, df: DataFrame) -> DataFrame:
        """Repartition to one file per month, whose size is bounded by the time grain. AQE sizes other tables' files."""
        return df.repartition("trip_month") if self.time_order else df

    def store(self, lake: Lake, totals: DataFrame) -> int:
        """Overwrite the table. Returns the number of rows written."""
        return self.table(lake).overwrite(self.compact(self.compute(totals)))

    def read(self, lake: Lake) -> DataFrame:
        return self.table(lake).read().select(*self.keys, *self.measures)


RIDES_PER_HOUR = Rollup(
    "rides_per_hour",
    BY_HOUR,
    keys=("provider", "trip_date", "pickup_hour"),
    measures={
        "ride_count": "rides",
        "avg_fare": "fares / rides",
        "avg_distance": "miles / rides",
        "avg_duration_min": "minutes / rides",
        "total_revenue": "fares",
    },
    time_order=("trip_date", "pickup_hour", "provider"),
)
PROVIDER_SUMMARY = Rollup(
    "provider_summary",
    BY_HOUR,
    keys=("provider",),
    measures={
        "total_rides": "rides",
        "avg_fare": "fares / rides",
        "avg_tip": "try_divide(tips, known_tips)",
        "avg_distance_miles": "miles / rides",
        "avg_duration_min": "minutes / rides",
        "total_revenue": "fares",
        "avg_speed_mph": "speeds / rides",
    },
)
TOP_ROUTES = Rollup(
    "top_routes",
    BY_ROUTE,
    keys=(*ROUTE_COLUMNS, "provider"),
    measures={
        "ride_count": "rides",
        "avg_fare": "fares / rides",
        "avg_duration_min": "minutes / rides",
    },
    keep_busiest=500,
)
DOW_DEMAND = Rollup(
    "dow_demand",
    BY_HOUR,
    keys=("pickup_day_of_week", "provider"),
    measures={"ride_count": "rides", "avg_fare": "fares / rides"},
)
ROLLUPS = (RIDES_PER_HOUR, PROVIDER_SUMMARY, TOP_ROUTES, DOW_DEMAND)


def is_gold_complete(lake: Lake) -> bool:
    """Return whether all totals and gold tables exist and are fully written."""
    return all(
        definition.table(lake).is_finished() for definition in (*GRAINS, *ROLLUPS)
    )


def require_single_writer(lake: Lake, stream: str | None = None) -> None:
    """Raise if gold has a writer other than `stream`, or other than the batch loads when `stream` is None."""
    state_paths = {
        None: lake.path("totals"),
        **{job: lake.checkpoint(job) for job in GOLD_STREAMS},
    }
    for job, state_path in state_paths.items():
        if job != stream and StoragePath(lake.spark, state_path).exists():
            owner = f"the stream {job}" if job else "batch loads"
            raise ConflictingWriterError(
                f"This lake's gold is kept by {owner}; to hand it over, move {state_path} away"
            )


def store_gold(lake: Lake, trips: DataFrame) -> dict[str, int]:
    """Overwrite all totals and gold tables. Returns the number of rows written per gold table.

    `trips` must have the `feed` and `file_month` columns, as returned by `silver.read_silver`.
    """
    require_single_writer(lake)
    map_concurrently(
        lake.spark,
        lambda grain: grain.table(lake).overwrite(grain.rows_to_store(trips)),
        GRAINS,
    )

    def store_rollup(rollup: Rollup) -> tuple[str, int]:
        return rollup.name, rollup.store(lake, rollup.grain.table(lake).read())

    return dict(map_concurrently(lake.spark, store_rollup, ROLLUPS))


def refresh_gold(
    lake: Lake, rollup: Rollup, totals: DataFrame, file_months: Collection[date]
) -> None:
    """Overwrite the gold partitions affected by `file_months`, or the whole table if unpartitioned or incomplete."""
    table = rollup.table(lake)
    if not rollup.time_order or not table.is_finished():
        rollup.store(lake, totals)
        return
    affected_partitions = _affected_trip_months(lake, rollup, totals, file_months)
    updates = rollup.compute(totals).filter(table.in_partitions(affected_partitions))
    table.replace_partitions(rollup.compact(updates), affected_partitions)


def _affected_trip_months(
    lake: Lake, rollup: Rollup, totals: DataFrame, file_months: Collection[date]
) -> list[Partition]:
    """Return the gold partitions affected by `file_months`, accounting for late-arriving and out-of-period trips.

    These are the trip months in either the current or a previous version of the files. The latter are
    detected by a ride count mismatch between gold and the totals.
    """
    table = rollup.table(lake)
    expected = totals.select(
        F.trunc("trip_date", "month").alias("trip_month"),
        "rides",
        F.col("file_month").isin(*file_months).alias("in_file"),
    )
    stored = table.read().selectExpr(
        "trip_month", f"-{rollup.rides_column} AS rides", "false AS in_file"
    )
    by_month = expected.unionByName(stored).groupBy("trip_month")
    month_flags = by_month.agg(
        (F.bool_or("in_file") | (F.sum("rides") != 0)).alias("affected")
    )
    return table.partitions_of(month_flags.filter("affected"))
