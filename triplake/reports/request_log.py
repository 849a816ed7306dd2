"""Validate and process a log of report requests in a single batch job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.parsing import parse_count, parse_date
from triplake.operators.cleaning import union_all
from triplake.operators.lookup import join_lookup
from triplake.operators.range_sums import sum_over_ranges
from triplake.operators.ranking import top_n_per_group
from triplake.plans.gold import DOW_DEMAND, PROVIDER_SUMMARY, RIDES_PER_HOUR, TOP_ROUTES
from triplake.reports.gold_reports import (
    DEFAULT_LIMIT,
    MAX_LIMIT,
    REPORTS,
    COMPARED_PROVIDERS,
)
from triplake.sources.lake import Lake
from triplake.sources.scratch import staged

DAILY_REPORT = "rides-per-day"
DATE_PARAMETERS = ("start_date", "end_date", "on_date")

# Sentinel join key for "no provider filter". It can't collide with a real filter, as empty filters are ignored.
ALL_PROVIDERS = ""


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its `status` and effective typed filters.

    The status is 'unknown_report', 'bad_date', 'bad_limit' or 'ok'. Parameters that the report doesn't
    support are ignored, and values are not trimmed. `provider_filter`, `date_from`, `date_to` and `limit_rows`
    are null if they don't apply or the request is invalid.
    """
    return _parse_and_validate(requests).drop("report_name")


def answer_daily_requests(requests: DataFrame, hourly_gold: DataFrame) -> DataFrame:
    """For each 'rides-per-day' request: the rows that its report would have, and their rides and revenue.

    The three are 0 if nothing matches and null if the request has a bad date.
    """
    daily = hourly_gold.groupBy("provider", "trip_date").agg(
        F.lit(1).alias("result_rows"),
        F.sum("ride_count").alias("total_rides"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    measures = ("result_rows", "total_rides", "total_revenue")
    filter_columns = ["scope", "date_from", "date_to"]
    validated = _with_scope(
        _parse_and_validate(requests.filter(F.col("report_name") == DAILY_REPORT))
    )
    # Many requests share the same filters, so deduplicate them and aggregate once per combination.
    range_totals = sum_over_ranges(
        validated.select(*filter_columns).distinct(),
        _explode_scopes(daily),
        keys=["scope"],
        date="trip_date",
        first="date_from",
        last="date_to",
        measures=measures,
    )
    key = F.struct(*filter_columns).alias("filters")
    joined = validated.select("request_id", "status", key).join(
        staged(range_totals).select(key, *measures), "filters"
    )
    return joined.selectExpr(
        "request_id",
        "status",
        *[f"IF(status = 'ok', {name}, NULL) AS {name}" for name in measures],
    )


def answer_requests(requests: DataFrame, lake: Lake) -> DataFrame:
    """Compute the response row count and total rides for each request, across all report types.

    Both are null unless the status is 'ok'. In addition to the statuses from `validate_requests`,
    'not_found' marks a head-to-head comparison in which neither provider has trips.
    """
    daily = answer_daily_requests(requests, RIDES_PER_HOUR.read(lake)).withColumn(
        "report_name", F.lit(DAILY_REPORT)
    )
    non_daily = _with_scope(
        _parse_and_validate(requests.filter(F.col("report_name") != DAILY_REPORT))
    )
    non_daily = non_daily.selectExpr(
        "*", "coalesce(string(date_from), string(limit_rows), '') AS argument"
    )
    joined = join_lookup(
        non_daily,
        _precompute_response_sizes(lake),
        ["report_name", "scope", "argument"],
        "left",
    ).withColumn(
        "status",
        F.expr(
            "IF(report_name = 'uber-vs-lyft' AND result_rows IS NULL, 'not_found', status)"
        ),
    )
    measures = [
        f"IF(status = 'ok', coalesce({name}, 0), NULL) AS {name}"
        for name in ("result_rows", "total_rides")
    ]
    return union_all(
        df.selectExpr("request_id", "report_name", "status", *measures)
        for df in (daily, joined)
    )


def _precompute_response_sizes(lake: Lake) -> DataFrame:
    """Precompute the size of every non-empty response for the reports that take no date range.

    These reports have few possible requests, each keyed by `scope` and one `argument`: a date, a limit or ''.
    """
    hourly = (
        _explode_scopes(RIDES_PER_HOUR.read(lake))
        .selectExpr("*", "explode(array(string(trip_date), '')) AS argument")
        .groupBy("scope", "argument", "pickup_hour", "provider")
        .agg(F.sum("ride_count").alias("ride_count"))
    )
    sort_order = [F.desc("ride_count"), *TOP_ROUTES.keys]
    routes = top_n_per_group(
        _explode_scopes(TOP_ROUTES.read(lake)),
        ["scope"],
        sort_order,
        MAX_LIMIT,
        "place",
    )
    providers = PROVIDER_SUMMARY.read(lake).selectExpr(
        "provider", "total_rides AS ride_count", "'' AS argument"
    )
    results_by_report = {
        "rides-per-hour": hourly,
        "top-routes": routes.selectExpr(
            "*", f"explode(sequence(place, {MAX_LIMIT})) AS argument"
        ),
        "provider-summary": _explode_scopes(providers),
        "uber-vs-lyft": _explode_scopes(
            providers.filter(F.col("provider").isin(*COMPARED_PROVIDERS))
        ),
        "day-of-week": _explode_scopes(DOW_DEMAND.read(lake)).selectExpr(
            "*", "'' AS argument"
        ),
    }
    all_results = union_all(
        df.select(
            F.lit(name).alias("report_name"),
            "scope",
            F.col("argument").cast("string"),
            "ride_count",
        )
        for name, df in results_by_report.items()
    )
    return all_results.groupBy("report_name", "scope", "argument").agg(
        F.count("*").alias("result_rows"), F.sum("ride_count").alias("total_rides")
    )


def _parse_and_validate(requests: DataFrame) -> DataFrame:
    # Parse before deduplicating log rows so that typed values are shuffled instead of strings.
    raw_parameters = requests.select(
        "request_id",
        F.when(F.col("report_name").isin(*REPORTS), F.col("report_name")).alias(
            "report_name"
        ),
        *[
            _parameter_if_supported(name, F.nullif(name, F.lit("")))
            for name in ("provider", *DATE_PARAMETERS)
        ],
        _parameter_if_supported(
            "limit", F.coalesce("row_limit", F.lit(str(DEFAULT_LIMIT)))
        ),
    )
    parsed = raw_parameters.withColumns(
        {"parsed_limit": parse_count(F.col("limit"))}
        | {f"parsed_{name}": parse_date(F.col(name)) for name in DATE_PARAMETERS}
    )
    bad_date = " OR ".join(
        f"({name} IS NOT NULL AND parsed_{name} IS NULL)" for name in DATE_PARAMETERS
    )
    bad_limit = (
        f"`limit` IS NOT NULL AND (parsed_limit BETWEEN 1 AND {MAX_LIMIT}) IS NOT TRUE"
    )
    status = (
        F.when(F.col("report_name").isNull(), "unknown_report")
        .when(F.expr(bad_date), "bad_date")
        .when(F.expr(bad_limit), "bad_limit")
        .otherwise("ok")
    )
    filters = {
        "provider_filter": "provider",
        "date_from": "coalesce(parsed_start_date, parsed_on_date)",
        "date_to": "coalesce(parsed_end_date, parsed_on_date)",
        "limit_rows": "parsed_limit",
    }
    exprs = [
        f"IF(status = 'ok', {value}, NULL) AS {name}" for name, value in filters.items()
    ]
    return (
        parsed.withColumn("status", status)
        .selectExpr("request_id", "report_name", "status", *exprs)
        .distinct()
    )


def _parameter_if_supported(parameter: str, value: Column) -> Column:
    report_names = [
        name for name, (_, parameters) in REPORTS.items() if parameter in parameters
    ]
    return F.when(F.col("report_name").isin(report_names), value).alias(parameter)


def _with_scope(validated: DataFrame) -> DataFrame:
    """Add the `scope` join key to validated requests: the provider filter, or `ALL_PROVIDERS` if unset."""
    return validated.withColumn(
        "scope", F.coalesce("provider_filter", F.lit(ALL_PROVIDERS))
    )


def _explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each gold row into two, with `scope` set to its provider and to `ALL_PROVIDERS`."""
    return df.withColumn("scope", F.explode(F.array("provider", F.lit(ALL_PROVIDERS))))
