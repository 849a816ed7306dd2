"""Builders for raw test records. All records are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from triplake import APP, METERED
from triplake.operators.cleaning import clean
from triplake.quality.billing import BILL_ITEMS
from triplake.sources.landing import Source, land, require_landed
from triplake.sources.raw_zone import monthly_file_name

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))

_ARROW_TYPES = {
    "timestamp_ntz": pa.timestamp("us"),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}


def _schema(**columns):
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])


_FLAGS = (
    "shared_request_flag",
    "shared_match_flag",
    "wav_request_flag",
    "wav_match_flag",
)
_METERED_SCHEMA = _schema(
    **{
        **METERED.needed_columns,
        **dict.fromkeys([*BILL_ITEMS, "total_amount"], "double"),
    },
    vendorid="bigint",
    ratecodeid="bigint",
    store_and_fwd_flag="string",
    payment_type="bigint",
    file_month="date",
)
_DRIFTED_FIELDS = _schema(
    ratecodeid="double", passenger_count="double", meter_software="string"
)
SCHEMAS = {
    "metered_trips": _METERED_SCHEMA,
    "metered_restated": _METERED_SCHEMA,
    "metered_incoming": pa.schema(
        [
            *_DRIFTED_FIELDS,
            *(
                field
                for field in _METERED_SCHEMA
                if field.name not in (*_DRIFTED_FIELDS.names, "store_and_fwd_flag")
            ),
        ]
    ),
    "app_trips": _schema(
        **APP.needed_columns,
        **dict.fromkeys(
            [
                "driver_pay",
                "tolls",
                "sales_tax",
                "bcf",
                "congestion_surcharge",
                "airport_fee",
            ],
            "double",
        ),
        **dict.fromkeys(_FLAGS, "string"),
        dispatching_base_num="string",
        request_datetime="timestamp_ntz",
        file_month="date",
    ),
    "app_backfill": _schema(**dict.fromkeys(APP.needed_columns, "string")),
    "report_requests": _schema(
        request_id="bigint",
        **dict.fromkeys(
            [
                "report_name",
                "provider",
                "start_date",
                "end_date",
                "on_date",
                "row_limit",
            ],
            "string",
        ),
    ),
    "zones": _schema(
        locationid="bigint", borough="string", zone_name="string", service_zone="string"
    ),
    "source_files": _schema(file_name="string", feed="string", file_month="date"),
}


def to_datetime(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def metered(
    pickup="2024-01-10 08:00",
    seconds=600,
    route=(1, 2),
    miles=2.0,
    fare=10.0,
    **overrides,
):
    """Build a raw metered trip record. The defaults produce a valid trip."""
    return {
        "tpep_pickup_datetime": to_datetime(pickup),
        "tpep_dropoff_datetime": to_datetime(pickup) + timedelta(seconds=seconds),
        "pulocationid": route[0],
        "dolocationid": route[1],
        "trip_distance": miles,
        "fare_amount": fare,
        "tip_amount": 1.0,
        "passenger_count": 1,
        "vendorid": 1,
        "file_month": JANUARY,
    } | overrides


def app(
    pickup="2024-01-10 08:00",
    seconds=600,
    route=(1, 2),
    miles=2.0,
    fare=10.0,
    licence="HV0003",
    **overrides,
):
    """Build a raw app trip record. The defaults produce a valid trip."""
    return {
        "hvfhs_license_num": licence,
        "pickup_datetime": to_datetime(pickup),
        "dropoff_datetime": to_datetime(pickup) + timedelta(seconds=seconds),
        "pulocationid": route[0],
        "dolocationid": route[1],
        "trip_miles": miles,
        "base_passenger_fare": fare,
        "tips": 0.0,
        "file_month": JANUARY,
    } | overrides


def create_df(spark, table_name, records):
    """Create a DataFrame from records using a published table's schema. Missing columns are null."""
    arrow_table = pa.Table.from_pylist(list(records), SCHEMAS[table_name])
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def app_trips(spark, records):
    """Clean the raw app records and return the valid trips."""
    return clean(create_df(spark, "app_trips", records), APP)


def monthly_source(spark, feed, month, records):
    df = create_df(
        spark,
        f"{feed.name}_trips",
        [record | {"file_month": month} for record in records],
    )
    return Source(monthly_file_name(feed, month), lambda: df.coalesce(2))


def land_records(lake, feed, month, records):
    """Ingest the records as the feed's source file for the given month."""
    require_landed(land(lake, [monthly_source(lake.spark, feed, month, records)]))


def write_data_folder(folder: Path, **tables):
    """Write each table to `folder` as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_edge_case_tables():
    """Build small, dense tables that exercise the queries' boundary conditions.

    Pickups cluster around midnight, month ends, a daylight-saving gap and the Unix epoch, spaced to
    hit window boundaries. A third of the rows are duplicates of one record, any column may be null,
    a few fares are NaN or infinite, and one high-volume hour contains only metered trips.
    """
    choice = random.Random(7).choice
    base_times = [
        *(
            "2024-01-03 23:50",
            "2024-01-17 23:50",
            "2024-01-24 23:50",
            "2024-01-31 23:50",
            "2024-02-01 23:50",
        ),
        *(
            "2024-02-10 16:55",
            "2024-02-14 06:55",
            "2024-02-29 23:50",
            "2024-03-10 01:50",
            "1969-12-31 23:50",
        ),
    ]

    def make_trip_args():
        offset = choice(range(5)) * choice(
            [300, 301, 600, 601, 900, 3600, 3601]
        ) + choice([0, 0, 0.25, 0.999999])
        return {
            "pickup": to_datetime(choice(base_times)) + timedelta(seconds=offset),
            "seconds": choice(
                [
                    -300,
                    0,
                    59,
                    59.5,
                    60,
                    300,
                    300,
                    600,
                    600,
                    900,
                    1200,
                    4200,
                    18000,
                    18001,
                ]
            ),
            "route": (
                choice([1, 1, 2, 3, 4, 5, 6, 999]),
                choice([1, 2, 2, 3, 4, 5, 6, -(2**40)]),
            ),
            "miles": choice(
                [
                    -1.0,
                    -0.0,
                    0.0,
                    math.nan,
                    500.0,
                    *[0.5, 1.0, 1.5, 2.0, 5.0, 10.0, 20.0] * 4,
                ]
            ),
            "fare": choice(
                [
                    -20.0,
                    -10.0,
                    0.0,
                    *[4.99, 5.0, 10.0, 10.005, 20.0, 40.0, 100.0, 250.0] * 2,
                ]
            ),
            "file_month": choice([JANUARY, FEBRUARY, MARCH]),
        }

    def inject_nulls(record):
        return {
            name: value if name == "file_month" or choice(range(40)) else None
            for name, value in record.items()
        }

    def make_metered_record():
        trip_args = make_trip_args()
        return metered(
            **trip_args,
            passenger_count=choice([0, 1, 1, 1, 2, 2, 6, 7]),
            tip_amount=choice([None, 0.0, 1.005]),
            total_amount=trip_args["fare"]
            + choice([0.0, 0.0, 1.01, -0.5, math.nan, 2e9]),
            vendorid=choice([1, 2, None]),
            payment_type=choice([1, 2, None]),
        )

    def make_app_record():
        trip_args = make_trip_args()
        return app(
            **trip_args,
            licence=choice(
                ["HV0002", "HV0004", "hv0003", "HV0005 ", "", *["HV0003", "HV0005"] * 5]
            ),
            tips=choice([None, 0.0, 0.0, 2.5]),
            request_datetime=trip_args["pickup"]
            - timedelta(seconds=choice([-5, -0.5, 0, 30, 90.5, 600])),
            driver_pay=choice([-1.0, 5.0, 10.0, 30.0]),
            sales_tax=choice([None, 0.9]),
            **{flag: choice(["Y", "N", "N", " ", "y"]) for flag in _FLAGS},
        )

    metered_records = [inject_nulls(make_metered_record()) for _ in range(600)]
    metered_records += [
        record
        | {
            "fare_amount": -record["fare_amount"],
            "file_month": choice([JANUARY, MARCH]),
        }
        for record in metered_records[:60] + metered_records[:10]
        if record["fare_amount"]
    ]
    metered_records += [metered("2024-01-31 23:55", file_month=FEBRUARY)] * 330
    metered_records += [metered("2024-01-20 12:00")] * 60
    app_records = [inject_nulls(make_app_record()) for _ in range(1400)]
    app_records += [
        app("2024-01-31 23:55", file_month=month) for month in (JANUARY, FEBRUARY)
    ] * 350
    app_records += [
        app("2024-01-20 11:00"),
        app("2024-01-20 11:00", licence="HV0005"),
        app("2024-01-20 13:00"),
    ]
    app_records += [
        app("2024-01-03 23:59", route=(3, 4), fare=math.nan, licence="HV0002")
    ] * 2
    app_records += [
        app("2024-01-17 23:59", route=(4, 3), fare=math.inf, licence="HV0004")
    ]
    bases_by_licence = {
        "HV0003": ["B00001", "B00002"],
        "HV0005": ["B00002", "B00003"],
        "HV0002": [None],
        "HV0004": ["?" * 3000],
    }
    for i, record in enumerate(app_records[:1400]):
        candidates = bases_by_licence.get(
            record["hvfhs_license_num"],
            [" b00001", "B00002", "B00003", "B00004", "?" * 3000, None],
        )
        record["dispatching_base_num"] = candidates[i % len(candidates)]

    february_records = [
        record for record in metered_records if record["file_month"] == FEBRUARY
    ]
    restated = february_records[20:-100] + [
        record | {"fare_amount": 12.34} for record in february_records[:10]
    ]
    restated += [metered("2031-05-05 05:05", file_month=FEBRUARY)] * 2

    timestamps = ["2023-12-01 10:00:00"] * 12 + [
        " 2023-12-01 10:00:00  ",
        "2023-12-01 10:00",
        "2023-12-01T10:00:00",
    ]
    timestamps += [
        "2023-11-31 10:00:00",
        "2023-12-01 09:59:60",
        "2023-12-01 10:00:00\n",
        "",
        None,
    ]
    ids = ["7"] * 12 + [" 007 ", "9" * 18, "9" * 19, "-7", "7.0", "٧", "\t7", None]
    numbers = ["2.5"] * 12 + [
        " 3 ",
        "-2.5",
        "2.",
        ".5",
        "1e1",
        "NaN",
        "$2.50",
        "2,5",
        "２.５",
        "",
        None,
    ]
    backfill = [
        dict(zip(APP.needed_columns, map(choice, candidates)))
        for candidates in [
            (
                ["HV0003", " HV0003", None],
                timestamps,
                ["2023-12-01 10:20:00"],
                ids,
                ids,
                *[numbers] * 3,
            )
        ]
        * 900
    ]

    dates = [
        None,
        "",
        "2024-01-17",
        "2024-01-18",
        "2024-02-01",
        "2024-02-29",
        "1970-01-01",
    ] * 3
    dates += [
        "0001-01-01",
        "9999-12-31",
        "0000-01-01",
        "2023-02-29",
        "2024-2-1",
        "20240201",
        "2024-02-01\n",
    ]
    report_names = ["rides-per-day"] * 4 + ["rides-per-hour", "top-routes"] * 2
    requests = [
        {
            "request_id": request_id,
            "report_name": choice(
                [
                    *report_names,
                    "day-of-week",
                    "provider-summary",
                    "uber-vs-lyft",
                    "Top-Routes",
                ]
            ),
            "provider": choice(
                [
                    None,
                    "",
                    "uber",
                    "juno",
                    "via",
                    "yellow",
                    "Uber",
                    "uber ",
                    "x' OR '1'='1",
                ]
            ),
            **{name: choice(dates) for name in ("start_date", "end_date", "on_date")},
            "row_limit": choice(
                [
                    None,
                    "",
                    "0",
                    "1",
                    "200",
                    "201",
                    "0" * 30 + "7",
                    "9" * 30,
                    "+5",
                    " 5",
                    "٥",
                ]
            ),
        }
        for request_id in range(600)
    ]

    cast_edge_cases = [
        None,
        1.0,
        -0.0,
        1.5,
        2.0**62,
        -(2.0**63),
        2.0**63,
        1e300,
        math.nan,
        -math.inf,
    ]
    incoming = [
        metered(
            passenger_count=passengers,
            ratecodeid=rate_code,
            file_month=choice([MARCH, APRIL]),
            meter_software="2.1",
        )
        for passengers in cast_edge_cases
        for rate_code in cast_edge_cases
    ]

    zones = [
        (1, "North", "Field", "airport"),
        (2, "North", "Market", "core"),
        (3, "Øst", "Market", "outer"),
        (4, "Øst", "Strip ", "airport"),
        (5, None, None, None),
        (6, "north", "Quay", "Airport"),
    ]
    return {
        "metered_trips": metered_records,
        "app_trips": app_records,
        "metered_restated": restated,
        "metered_incoming": incoming,
        "app_backfill": backfill,
        "report_requests": requests + requests[:50],
        "zones": [dict(zip(SCHEMAS["zones"].names, zone)) for zone in zones],
    }
