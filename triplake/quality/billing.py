"""Billing checks on raw metered records: voided fares and totals that don't match their line items."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.feeds import METERED, ROUTE_COLUMNS, TIME_COLUMNS
from triplake.functions.numbers import is_finite, whole_cents
from triplake.functions.trips import trip_date
from triplake.operators.cleaning import RULES, standardise
from triplake.operators.lookup import join_lookup

# The line items that make up a metered bill.
BILL_ITEMS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
MAX_CHECKED_AMOUNT = 10**9

# Join key that matches a reversal to the charge it voids.
REVERSAL_KEY = ("vendorid", *TIME_COLUMNS, *ROUTE_COLUMNS, "amount")


def fare_entries(metered_raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return charges and reversals with `REVERSAL_KEY`, `is_charge` and the raw columns in `keep`.

    Records must have both timestamps, both zones and a finite, non-zero fare; no other cleaning rule applies.
    Also supports streaming DataFrames.
    """
    return (
        standardise(metered_raw, METERED, keep=["vendorid", *keep])
        .filter(RULES["null_keys"])
        .filter(is_finite("fare_amount") & (F.col("fare_amount") != 0))
        .selectExpr(
            "vendorid",
            *TIME_COLUMNS,
            *ROUTE_COLUMNS,
            "abs(fare_amount) AS amount",
            "fare_amount > 0 AS is_charge",
            *keep,
        )
    )


def match_reversals(metered_raw: DataFrame) -> DataFrame:
    """Match reversals to charges one-to-one and return counts, gross revenue and voided revenue per pickup date.

    Entries with the same key are interchangeable, so the pair count is the minimum of the charge and reversal
    counts. Only charges that match a reversal keep their key; the rest are aggregated by date before the shuffle.
    """
    entries = fare_entries(metered_raw).withColumn("key", F.struct(*REVERSAL_KEY))
    reversal_keys = (
        entries.filter("NOT is_charge")
        .select("key")
        .distinct()
        .withColumn("is_reversed", F.lit(True))
    )
    totals_by_key = (
        join_lookup(entries, reversal_keys, ["key"], "left")
        .groupBy(trip_date(), F.when(F.col("is_reversed"), F.col("key")).alias("key"))
        .agg(
            F.count_if("is_charge").alias("charges"),
            F.count_if(~F.col("is_charge")).alias("reversals"),
            F.expr("sum(IF(is_charge, amount, 0D))").alias("charged"),
        )
        .withColumn("pairs", F.least("charges", "reversals"))
    )
    return totals_by_key.groupBy("trip_date").agg(
        F.sum("charges").alias("charges"),
        F.sum("reversals").alias("reversals"),
        F.sum("pairs").alias("matched_pairs"),
        F.expr("sum(reversals - pairs)").alias("unmatched_reversals"),
        F.sum("charged").alias("gross_revenue"),
        F.expr("sum(pairs * nvl(key.amount, 0D))").alias("voided_revenue"),
    )


def check_totals(metered_raw: DataFrame) -> DataFrame:
    """Summarise differences in cents between bill totals and their line items, per vendor and payment type.

    Null line items are treated as 0. A bill is left unchecked if its total is null, or if any amount is NaN or
    exceeds one billion in absolute value.
    """
    bills = metered_raw.withColumns(
        {item: F.coalesce(item, F.lit(0.0)) for item in BILL_ITEMS}
    )
    in_range_sql = " AND ".join(
        f"abs({name}) <= {MAX_CHECKED_AMOUNT}" for name in ("total_amount", *BILL_ITEMS)
    )
    diff_cents = whole_cents("total_amount") - reduce(add, map(whole_cents, BILL_ITEMS))
    return (
        bills.withColumn("gap", F.when(F.expr(in_range_sql), diff_cents))
        .groupBy("vendorid", "payment_type")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(gap IS NULL)").alias("unchecked_rows"),
            F.expr("count_if(gap > 0)").alias("over_rows"),
            F.expr("count_if(gap < 0)").alias("under_rows"),
            F.expr("coalesce(sum(gap), 0)").alias("net_gap_cents"),
        )
    )
