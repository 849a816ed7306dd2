"""Scratch space on shared storage, where intermediate data survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Without that setting, a local session gets a temporary folder. On a cluster that is an error,
    since no other machine could see such a folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="triplake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/triplake-{uuid.uuid4().hex}"


def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` as Parquet in the scratch directory. This outperforms a checkpoint on large datasets."""
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def stage_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `staged`, but also collect aggregate metrics in the same pass."""
    observed_df, observation = _attach_observation(rows, metrics)
    return staged(observed_df), observation.get


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate the lineage with a reliable checkpoint in the scratch directory."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpoint_reliably`, but also collect aggregate metrics in the same pass."""
    observed_df, observation = _attach_observation(rows, metrics)
    return checkpoint_reliably(observed_df), observation.get


def _attach_observation(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        observation,
    )
