"""Shared model utilities: time-based train/test splits, model tables and metrics reporting."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.sources.lake import Lake
from triplake.sources.table import Table

log = logging.getLogger(__name__)


def split_train_test(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set picked up before the `cutoff` date and a test set from that date onward."""
    is_train = F.col("pickup_datetime") < F.lit(cutoff).cast("timestamp_ntz")
    return trips.filter(is_train), trips.filter(~is_train)


def model_table(lake: Lake, model: str, part: str) -> Table:
    """Return one of a model's tables, such as `weights` or `quality`."""
    return lake.table("models", f"{model}/{part}")


def report_metrics(lake: Lake, model: str, metrics: Mapping[str, float | None]) -> None:
    """Log a model's metrics and overwrite its single-row `quality` table with them."""
    log.info("Quality of %s: %s", model, dict(metrics))
    columns = [
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    model_table(lake, model, "quality").overwrite(
        lake.spark.range(1, numPartitions=1).select(*columns)
    )
