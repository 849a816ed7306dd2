"""A PySpark medallion data lake (raw, silver, gold) and analytics for taxi and ride-hailing trips."""

from triplake.feeds import APP, FEEDS, METERED, Feed
from triplake.session import build_session
from triplake.sources.lake import Lake

__all__ = ["APP", "FEEDS", "METERED", "Feed", "Lake", "build_session"]
