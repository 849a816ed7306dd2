"""Shared DataFrame helpers for adding computed columns and joining results back to their input."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from triplake.llm.batches import CHUNK_BYTES, slice_by_size, value_sizes
from triplake.session import apply_default_settings
from triplake.sources.scratch import stage_and_measure

MAX_BROADCAST_BYTES = 64 << 20
# Python workers hold a few batches at once, outside the executor's heap.
ARROW_BATCH_BYTES = 8 << 20
DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

Batches = Iterator[pa.RecordBatch]
Helper = TypeVar("Helper")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Run `mapInArrow` over size-limited batches. `func` must yield the columns of `schema` in order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_struct_array(
                _to_struct_array(columns, arrow_type)
            )

    return _limit_arrow_batch_size(df).mapInArrow(map_partition, spark_schema)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of `schema` by applying `func` to `source` in chunks of about `chunk_bytes`.

    Only `source` is serialized to Python. Existing columns with the same names are replaced.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def compute_columns(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in arrays:
            for chunk in slice_by_size(value_sizes(values), chunk_bytes):
                yield _to_struct_array(func(values[chunk]), arrow_type)
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that filtering on an output column does not evaluate it a second time.
    compute_udf = F.arrow_udf(compute_columns, spark_schema).asNondeterministic()
    struct_name = _temp_column_name()
    return _flatten_struct(
        _limit_arrow_batch_size(df).withColumn(struct_name, compute_udf(source)),
        struct_name,
    )


def cache_per_worker(spark: SparkSession, helper: Helper) -> Callable[[], Helper]:
    """Return a getter for one instance of `helper` per Python worker, so that its caches persist across tasks.

    Workers retain broadcast values between tasks. If a worker is lost, its replacement starts with a fresh instance.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(helper)})

    def get_instance() -> Helper:
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["copy"]

    return get_instance


def left_join_results(
    df: DataFrame, key: Column, results: DataFrame, row_bytes: Column | int = 64
) -> DataFrame:
    """Left join `df` to `results`, matching `key` against the first column of `results`.

    The results are materialized once and their size is estimated from `row_bytes`. Small results are broadcast to
    avoid shuffling `df`. Larger ones use a shuffle join, where adaptive query execution handles skewed keys.
    Existing columns with the same names as the added ones are replaced.
    """
    key_name = _temp_column_name()
    struct_name = _temp_column_name()
    results, metrics = stage_and_measure(
        results, size=F.sum(F.lit(row_bytes).cast("long"))
    )
    packed = results.select(
        F.col(results.columns[0]).alias(key_name),
        F.struct(*results.columns[1:]).alias(struct_name),
    )
    can_broadcast = (metrics["size"] or 0) <= MAX_BROADCAST_BYTES
    joined = df.join(
        F.broadcast(packed) if can_broadcast else packed, key == F.col(key_name), "left"
    )
    return _flatten_struct(joined.drop(key_name), struct_name)


def document_key() -> Column:
    """Return the join key between offsets and their text. Unlike `doc_id` alone, it handles null and duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _to_struct_array(columns: Sequence, arrow_type: pa.StructType) -> pa.StructArray:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    apply_default_settings(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES)},
    )
    return df


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().int}"
