"""Declarative definitions of the raw trip feeds. Add a `Feed` to support a new source."""

from collections.abc import Mapping
from dataclasses import dataclass

# Provider names for street-hail taxis, app operators (by licence number) and unrecognised licences.
METERED_PROVIDER = "yellow"
LICENCE_PROVIDERS = {
    "HV0002": "juno",
    "HV0003": "uber",
    "HV0004": "via",
    "HV0005": "lyft",
}
OTHER_PROVIDER = "other"
PROVIDERS = (METERED_PROVIDER, "uber", "lyft", "via", "juno", OTHER_PROVIDER)

# Common schema for cleaned trips, in silver table column order.
TRIP_COLUMNS = (
    "provider",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "passenger_count",
    "pickup_hour",
    "pickup_day_of_week",
    "trip_duration_minutes",
    "speed_mph",
)
TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")
# Natural key: records that match on these columns are the same trip, regardless of tip or source file.
TRIP_KEY_COLUMNS = (
    "provider",
    *TIME_COLUMNS,
    *ROUTE_COLUMNS,
    "trip_distance",
    "fare_amount",
)


@dataclass(frozen=True, eq=False)
class Feed:
    """Mapping from a publisher's raw records to the common trip schema.

    Attributes:
        name: Feed name, used as a label in reports and as the raw file name prefix.
        silver_table: Silver table for the feed's cleaned trips. Also accepted as a raw file name prefix.
        needed_columns: Raw columns required for cleaning, mapped to their Spark types.
        mapping: SQL expression over the raw columns for each trip column the feed supplies.
        waived_rules: Cleaning rules to skip because the feed doesn't record their inputs.
    """

    name: str
    silver_table: str
    needed_columns: Mapping[str, str]
    mapping: Mapping[str, str]
    waived_rules: tuple[str, ...] = ()


def provider_by_licence(column: str) -> str:
    """Build a SQL CASE expression that maps the licence number in `column` to a provider by exact match."""
    when_clauses = " ".join(
        f"WHEN '{licence}' THEN '{name}'" for licence, name in LICENCE_PROVIDERS.items()
    )
    return f"CASE {column} {when_clauses} ELSE '{OTHER_PROVIDER}' END"


METERED = Feed(
    name="metered",
    silver_table="yellow",
    needed_columns={
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "trip_distance": "double",
        "fare_amount": "double",
        "tip_amount": "double",
        "passenger_count": "bigint",
    },
    mapping={
        "provider": f"'{METERED_PROVIDER}'",
        "pickup_datetime": "tpep_pickup_datetime",
        "dropoff_datetime": "tpep_dropoff_datetime",
        "pickup_location_id": "pulocationid",
        "dropoff_location_id": "dolocationid",
        "trip_distance": "trip_distance",
        "fare_amount": "fare_amount",
        "tip_amount": "tip_amount",
        "passenger_count": "passenger_count",
    },
)

APP = Feed(
    name="app",
    silver_table="fhvhv",
    needed_columns={
        "hvfhs_license_num": "string",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "trip_miles": "double",
        "base_passenger_fare": "double",
        "tips": "double",
    },
    mapping={
        "provider": provider_by_licence("hvfhs_license_num"),
        "pickup_datetime": "pickup_datetime",
        "dropoff_datetime": "dropoff_datetime",
        "pickup_location_id": "pulocationid",
        "dropoff_location_id": "dolocationid",
        "trip_distance": "trip_miles",
        "fare_amount": "base_passenger_fare",
        "tip_amount": "coalesce(tips, 0D)",
        "passenger_count": "CAST(NULL AS INT)",
    },
    waived_rules=("passengers",),
)

FEEDS = (METERED, APP)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
