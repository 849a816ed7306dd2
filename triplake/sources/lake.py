"""Data lake layout: a root directory with one subdirectory per layer, each with one subdirectory per table."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

from triplake.feeds import Feed
from triplake.sources.scratch import new_scratch_path
from triplake.sources.table import Table


@dataclass(frozen=True)
class Lake:
    """Resolves table paths under `root`, which can be any location accessible to all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in the session's scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def table(
        self,
        layer: str,
        name: str,
        partition_by: tuple[str, ...] = (),
        sort_by: tuple[str, ...] = (),
    ) -> Table:
        return Table(self.spark, self.path(layer, name), partition_by, sort_by)

    def checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location. It is inside the lake so any cluster can resume the job."""
        return self.path("checkpoints", job_name)

    def raw(self, file_name: str) -> Table:
        """Return a landed file's raw table. The name is external input, so it is escaped to prevent path traversal."""
        escaped_name = quote(file_name, safe="") + ".parquet"
        if escaped_name[0] in "._":
            # Spark treats names starting with "." or "_" as hidden.
            escaped_name = f"%{ord(escaped_name[0]):02X}{escaped_name[1:]}"
        return self.table("raw", escaped_name)

    def silver(self, feed: Feed) -> Table:
        """Return a feed's cleaned trips table, partitioned by file month so each file can be replaced separately."""
        return self.table("silver", feed.silver_table, partition_by=("file_month",))
