import math

from tests.checking import assert_same_rows
from tests.records import FEBRUARY, JANUARY, app, create_df, metered
from triplake import APP, METERED
from triplake.plans.closing import books, close_books, apply_restatements


def test_close_books_writes_net_and_removed_trips_idempotently(spark, lake):
    original = [
        metered(),
        metered(),
        metered(fare=20.0),
        metered(fare=-20.0, file_month=FEBRUARY),
    ]
    restated = [
        metered(fare=fare, file_month=FEBRUARY, tip_amount=5.0)
        for fare in (10.0, -10.0, -30.0)
    ]
    raw_feeds = {
        METERED: apply_restatements(
            *(create_df(spark, "metered_trips", rows) for rows in (original, restated))
        ),
        APP: create_df(
            spark, "app_trips", [app(), app(fare=math.inf, licence="HV0005")]
        ),
    }
    for _ in range(2):
        assert_same_rows(
            close_books(lake, raw_feeds),
            [
                ("yellow", JANUARY, 4, 50.0, 2, 20.0, 1, 10.0, 1, 20.0),
                ("uber", JANUARY, 1, 10.0, 0, 0.0, 0, 0.0, 1, 10.0),
                ("lyft", JANUARY, 1, math.inf, 0, 0.0, 0, 0.0, 1, math.inf),
            ],
        )

    net_df, removed_df = (
        books(lake, name).read() for name in ("net_trips", "removed_trips")
    )
    assert_same_rows(
        net_df.select("provider", "fare_amount"),
        [("yellow", 20.0), ("uber", 10.0), ("lyft", math.inf)],
    )
    assert_same_rows(
        removed_df.select("fare_amount", "reason", "rides"),
        [(10.0, "resent", 2), (10.0, "voided", 1)],
    )
