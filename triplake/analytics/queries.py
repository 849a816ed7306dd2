"""Analytics queries for a data directory or lake. On a lake, they read silver if it has the required columns."""

from pyspark.sql import DataFrame, SparkSession

from triplake.analytics import comparisons, demand, fares, fleet, routes
from triplake.feeds import APP, METERED
from triplake.sources.dataset import clean_feeds, read_feeds, read_table, read_trips


def daily_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's daily share of all rides, app rides and revenue."""
    return demand.compute_market_share(read_trips(spark, data_dir))


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rides per provider, with a seven-day mean, week-over-week ratio and month-to-date revenue."""
    return demand.compute_daily_trend(read_trips(spark, data_dir))


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pickup zone's three busiest hours for weekdays and weekends."""
    return demand.find_peak_hours(
        read_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly pickup spikes per zone relative to the same hour in the previous four weeks."""
    raw_feeds = read_feeds(spark, data_dir)
    return demand.detect_spikes(
        clean_feeds(raw_feeds), demand.first_file_month(raw_feeds.values())
    )


def daypart_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and fares by provider and daypart (rush hours, late night and off-peak)."""
    return fares.aggregate_by_daypart(read_trips(spark, data_dir))


def distance_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each provider's rides and revenue by distance band."""
    return fares.aggregate_by_distance_band(read_trips(spark, data_dir))


def zone_surge_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare app fares per zone and hour with the mean fares for the same providers and routes."""
    return fares.surge_index(read_trips(spark, data_dir, [APP]))


def route_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Uber and Lyft fares per route, controlling for hour of day."""
    return fares.compute_price_gap(read_trips(spark, data_dir, [APP]))


def metered_vs_app_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each metered trip to the latest app trip on the same route in the preceding 24 hours."""
    return fares.asof_join_app_fares(
        read_trips(spark, data_dir, [METERED]), read_trips(spark, data_dir, [APP])
    )


def fare_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's effective monthly tariff: base fare, per-mile rate and per-minute rate."""
    return fares.fit_monthly_tariffs(read_trips(spark, data_dir))


def tipping_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip frequency and amounts by provider and payment type."""
    raw_feeds = read_feeds(spark, data_dir)
    return fares.compute_tipping_stats(raw_feeds[METERED], raw_feeds[APP])


def all_in_trip_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fares, tips, tolls, taxes and surcharges by provider and month."""
    return fares.compute_all_in_prices(read_feeds(spark, data_dir))


def driver_pay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drivers' weekly share of app fares and pay per occupied hour."""
    return fares.driver_pay(read_trips(spark, data_dir, [APP], keep=["driver_pay"]))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each provider's month-over-month revenue change into calendar, volume, route mix and price effects."""
    return comparisons.compute_revenue_bridge(read_trips(spark, data_dir))


def provider_gap_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the two major app providers differ significantly in fares, tips and pace."""
    return comparisons.compare_providers(read_trips(spark, data_dir, [APP]))


def top_routes_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's top 20 routes by ride count, with zone names."""
    return routes.top_routes_per_provider(
        read_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def airport_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides, fares and travel times between each airport and borough, in both directions."""
    return routes.compute_airport_traffic(
        read_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides between boroughs, with columns for each provider and the reverse flow."""
    return routes.compute_borough_flows(
        read_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def route_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and p95 travel time per route and hour of day."""
    return routes.compute_time_reliability(read_trips(spark, data_dir))


def route_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 100 routes by ride count, with month-over-month rank changes."""
    return routes.compute_rank_changes(read_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net vehicle inflow (dropoffs minus pickups) per zone."""
    return fleet.compute_net_flow(read_trips(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active trips and occupied time per provider and hour."""
    return fleet.count_trips_in_progress(read_trips(spark, data_dir))


def pickup_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup wait times for app trips by provider, borough and hour."""
    trips = read_trips(spark, data_dir, [APP], keep=["request_datetime"])
    return fleet.compute_wait_times(trips, read_table(spark, data_dir, "zones"))


def special_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fulfilment rates and wait times for shared and wheelchair-accessible ride requests."""
    flags = [flag for pair in fleet.SERVICE_FLAGS.values() for flag in pair]
    return fleet.compute_service_levels(
        read_trips(spark, data_dir, [APP], keep=["request_datetime", *flags])
    )


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per route that could be pooled with another trip starting within five minutes."""
    return fleet.count_poolable_trips(read_trips(spark, data_dir))


def minimum_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of vehicle runs needed to cover all trips per provider and day."""
    return fleet.compute_minimum_runs(read_trips(spark, data_dir))
