"""Write a tokenized corpus as Huffman-coded shards, and read it back in full or by token range.

A store is a directory of three Parquet tables, so it works on any storage Spark supports and task retries
leave no orphaned files:

- `code`: `id` and `bits`, the code lengths that define the canonical Huffman code.
- `shards`: one file per shard, with one row per document in ascending `doc_id` order. `payload` holds the
  encoded token ids, `checkpoints` the bit offset of each block of `block_tokens` tokens, and `position` the
  document's token offset within the shard.
- `manifest`: `shard` and `shard_start`, the total token count of all preceding shards. It is written last.
"""

import json
from array import array
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triplake.llm.batches import (
    as_bytes,
    binary_array,
    lengths_to_offsets,
    chunk_batches,
    flatten_bytes,
    flatten_lists,
    list_array,
    offsets_to_parent_indices,
    split_segments,
)
from triplake.llm.frames import (
    Batches,
    cache_per_worker,
    map_batches,
    with_computed_columns,
)
from triplake.llm.huffman import CanonicalCode, compute_code_lengths
from triplake.llm.word_cache import (
    TEXT_BYTES_PER_BATCH,
    WordCache,
    read_tokenizer,
    is_plain_byte_level_bpe,
    get_token_bytes,
)
from triplake.operators.lookup import prepare_stored_lookup
from triplake.sources.scratch import staged

SORT_COLUMNS = ("doc_id", "payload")
WORDS_PER_CALL = 32
PAYLOAD_BYTES_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    max_code_bits: int = 20,
    block_tokens: int = 256,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize each `text` with the `tokenizers` library, append `end_id` and write a new store at `path`.

    No special tokens are added and nothing is truncated. The Huffman code is built from corpus-wide token counts.
    Shards target about `shard_tokens` tokens each, with at least as many shards as shuffle partitions.

    Null or empty text produces only `end_id`. All rows are written, including duplicates. Null `doc_id` values sort
    first, and ties are broken by payload. Other columns are ignored, and empty input produces an empty store.
    """
    if end_id < 0 or block_tokens < 1:
        raise ValueError("end_id can't be negative, and a block needs at least one id")
    spark = docs.sparkSession
    encoder = _LibraryEncoder(read_tokenizer(tokenizer_path), end_id)
    df = docs.select(F.col("doc_id").cast("long"), "text")
    get_encoder = cache_per_worker(spark, encoder)
    df = with_computed_columns(
        df,
        F.col("text"),
        lambda texts: get_encoder().encode(texts),
        "ids binary",
        TEXT_BYTES_PER_BATCH,
    )
    tokenized = staged(df.drop("text"))

    token_counts = _count_ids(tokenized, encoder.id_type, encoder.id_count)
    code_lengths = compute_code_lengths(token_counts, max_code_bits)
    used_ids = np.flatnonzero(code_lengths)
    _write_small_table(
        spark, f"{path}/code", id=used_ids, bits=code_lengths[used_ids].astype(np.int32)
    )

    num_shards = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(token_counts.sum()) // shard_tokens + 1,
    )
    compress_fn = partial(
        _compress,
        CanonicalCode(code_lengths),
        encoder.id_type,
        block_tokens,
        _compute_shard_boundaries(tokenized, num_shards),
    )
    schema = "shard int, doc_id long, n_tokens long, block_tokens int, checkpoints array<long>, payload binary"
    compressed = map_batches(tokenized, compress_fn, schema).repartitionById(
        num_shards, "shard"
    )
    cumulative_window = (
        Window.partitionBy("shard")
        .orderBy(*SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    docs_with_positions = compressed.withColumn(
        "position", F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")
    )
    docs_with_positions.sortWithinPartitions("shard", *SORT_COLUMNS).write.parquet(
        f"{path}/shards"
    )

    shard_totals = (
        spark.read.parquet(f"{path}/shards")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_totals = shard_totals.toArrow().sort_by("shard")
    shard_starts = lengths_to_offsets(shard_totals["n_tokens"].to_numpy())[:-1]
    _write_small_table(
        spark,
        f"{path}/manifest",
        shard=shard_totals["shard"].to_numpy(),
        shard_start=shard_starts,
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    start: int = 0,
    stop: int = 1 << 62,
    packed: bool = False,
) -> DataFrame:
    """Read each document's `doc_id`, `start` and `ids`, where `start` is the corpus offset of its first token.

    Only tokens in the corpus range [`start`, `stop`) are returned, and only the shards and blocks that contain
    them are read and decoded. `ids` is an array or, if `packed` is set, a binary buffer of little-endian uint32
    values that a data loader can use directly.
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    code_table = spark.read.parquet(f"{path}/code").toArrow()
    code_lengths = np.bincount(
        code_table["id"].to_numpy(), code_table["bits"].to_numpy()
    ).astype(np.uint8)
    df = spark.read.parquet(f"{path}/shards").filter(
        _shard_pruning_filter(manifest, start, stop)
    )
    df = df.join(prepare_stored_lookup(manifest), "shard").withColumn(
        "start", F.col("shard_start") + F.col("position")
    )
    df = df.filter(
        F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        > F.greatest("start", F.lit(start))
    )
    decompress_fn = partial(
        _decompress, CanonicalCode(code_lengths), start, stop, packed
    )
    return map_batches(
        df,
        decompress_fn,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def _shard_pruning_filter(manifest: DataFrame, start: int, stop: int) -> Column:
    """Build a filter on the stored `shard` column so Parquet predicate pushdown skips shards outside the range."""
    shard_bound_aggs = (
        F.max(F.when(F.col("shard_start") <= position, F.col("shard")))
        for position in (start, stop - 1)
    )
    first_shard, last_shard = manifest.agg(*shard_bound_aggs).first()
    return F.col("shard").between(first_shard or 0, last_shard or 0)


class _LibraryEncoder:
    """Encodes each text as token ids followed by `end_id`, packed in the smallest unsigned dtype that fits."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self.id_count = (
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        )
        self.id_type = np.min_scalar_type(self.id_count - 1)
        self._cache = None
        if is_plain_byte_level_bpe(config := json.loads(tokenizer_json)):
            self._token_lengths = np.array(
                [len(token) for token in get_token_bytes(config)]
            )
            self._cache = WordCache(
                self._encode_words,
                [token["content"] for token in config["added_tokens"]],
            )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        ids, offsets = flatten_lists(
            self._cache.encode(texts)
            if self._cache
            else self._encode_each(as_bytes(texts))
        )
        terminated_ids = np.insert(
            ids.to_numpy().astype(self.id_type), offsets[1:], self._end_id
        )
        return [binary_array(terminated_ids, offsets + np.arange(len(offsets)))]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode one text per call to limit the tokenizer to the Spark task's single core."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids, offsets = array("i"), [0]
        for text in texts.to_pylist():
            ids.fromlist(encode([text.decode(errors="replace")])[0].ids)
            offsets.append(len(ids))
        return list_array(np.frombuffer(ids, np.int32), np.array(offsets))

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words together where concatenation can't change their tokens, then split the ids by byte offset."""
        data, offsets = flatten_bytes(words)
        word_boundaries = offsets[1:-1]
        can_concat = self._cache.safe_cuts(data, offsets)[word_boundaries]
        can_concat[::WORDS_PER_CALL] = False
        ids = self._encode_each(
            binary_array(
                data, np.concatenate([[0], word_boundaries[~can_concat], offsets[-1:]])
            )
        ).flatten()
        return list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_lengths[ids.to_numpy()]), offsets
            ),
        )


def _count_ids(tokenized: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    def count_partition_ids(batches: Batches) -> Iterator[list[np.ndarray]]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in chunk_batches(batches, "ids", PAYLOAD_BYTES_PER_BATCH):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batches(
        tokenized.select("ids"), count_partition_ids, "id int, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _compute_shard_boundaries(tokenized: DataFrame, num_shards: int) -> np.ndarray:
    """Return the inclusive upper `doc_id` bound of every shard except the last.

    Computing the bounds up front keeps shard assignment deterministic across task retries.
    """
    probabilities = [shard / num_shards for shard in range(1, num_shards + 1)]
    quantiles = tokenized.agg(
        F.percentile_approx("doc_id", probabilities, max(10_000, 10 * num_shards))
    ).first()[0]
    return np.array(quantiles or [], np.int64)[:-1]


def _compress(
    code: CanonicalCode,
    id_type: np.dtype,
    block_tokens: int,
    last_ids: np.ndarray,
    batches: Batches,
) -> Iterator[list]:
    for batch in chunk_batches(batches, "ids"):
        data, offsets = flatten_bytes(batch["ids"])
        offsets //= id_type.itemsize
        payload, byte_offsets, bit_offsets = code.encode(
            data.view(id_type).astype(np.intp), offsets
        )
        block_boundaries, doc_block_offsets = split_segments(offsets, block_tokens)
        checkpoints = (
            bit_offsets[block_boundaries[:-1]]
            - 8 * byte_offsets[offsets_to_parent_indices(doc_block_offsets)]
        )
        yield [
            np.searchsorted(
                last_ids, batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            ),
            batch["doc_id"],
            np.diff(offsets),
            np.full(len(batch), block_tokens),
            list_array(checkpoints, doc_block_offsets),
            binary_array(payload, byte_offsets),
        ]


def _decompress(
    code: CanonicalCode, start: int, stop: int, packed: bool, batches: Batches
) -> Iterator[list]:
    for batch in chunk_batches(batches, "payload", PAYLOAD_BYTES_PER_BATCH):
        payload, byte_offsets = flatten_bytes(batch["payload"])
        checkpoints, doc_block_offsets = flatten_lists(batch["checkpoints"])
        doc_indices = offsets_to_parent_indices(doc_block_offsets)
        doc_starts = batch["start"].to_numpy()
        block_tokens = batch["block_tokens"].to_numpy()[doc_indices]
        doc_stops = np.minimum(doc_starts + batch["n_tokens"].to_numpy(), stop)
        block_starts = (
            doc_starts[doc_indices]
            + (np.arange(len(doc_indices)) - doc_block_offsets[doc_indices])
            * block_tokens
        )
        block_stops = np.minimum(block_starts + block_tokens, doc_stops[doc_indices])
        in_range = block_stops > np.maximum(block_starts, start)
        token_counts = (block_stops - block_starts)[in_range]
        ids = code.decode(
            payload,
            (8 * byte_offsets[doc_indices] + checkpoints.to_numpy())[in_range],
            token_counts,
        )
        # Trim tokens before `start`. At most one decoded block in the store has any.
        for block_index in np.flatnonzero(block_starts[in_range] < start):
            ids = np.delete(
                ids,
                token_counts[:block_index].sum()
                + np.arange(start - block_starts[in_range][block_index]),
            )
        doc_starts = np.maximum(doc_starts, start)
        build_array = binary_array if packed else list_array
        yield [
            batch["doc_id"],
            doc_starts,
            build_array(ids.view("<i4"), lengths_to_offsets(doc_stops - doc_starts)),
        ]


def _write_small_table(spark: SparkSession, path: str, **columns: np.ndarray) -> None:
    spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)
