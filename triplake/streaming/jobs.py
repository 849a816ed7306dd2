"""Registry of streaming jobs by name. Each job's name is also its checkpoint directory name in the lake."""

from triplake.streaming import gold, lateness, reversals, rollups, silver, spells
from triplake.streaming.replay import StreamJob

STREAM_JOBS: dict[str, StreamJob] = {
    "silver_trips": silver.silver_trips,
    "distinct_trips": silver.distinct_trips,
    "rides_per_hour": rollups.rides_per_hour,
    "gold_tables": gold.gold_tables,
    "daily_top_routes": rollups.daily_top_routes,
    "zone_demand": rollups.zone_demand,
    "zone_busy_spells": spells.zone_busy_spells,
    "fare_reversals": reversals.fare_reversals,
    "late_trips": lateness.late_trips,
}
