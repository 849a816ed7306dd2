"""Unigram language model with additive smoothing, used as a baseline for other language models."""

from collections.abc import Iterator
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import (
    lengths_to_offsets,
    flatten_words,
    list_array,
    lookup_indices,
)
from triplake.llm.frames import (
    Batches,
    left_join_results,
    map_batches,
    with_computed_columns,
)
from triplake.sources.scratch import stage_and_measure, staged

# End-of-text token. It can't collide with a word because words are never empty.
END_TOKEN = ""
MAX_BROADCAST_BYTES = 16 << 20
TEXT_BYTES_PER_BATCH = 10 << 20


def compute_unigram_scores(
    docs: DataFrame,
    training_df: DataFrame,
    smoothing: float = 0.1,
    max_shipped_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Score every row of `docs` using exact token counts from all texts in `training_df`.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. For token count c, total
    count N, vocabulary size V and smoothing s, `base_score` is the sum of log10((c + s) / (N + s * (V + 1))).
    The output drops `text` and adds `base_score`, `n_tokens`, `n_known` (c > 0) and `train_tokens` (N).

    The most frequent words, up to `max_shipped_bytes`, are broadcast to every task; only the rest need a shuffle
    join. A null or empty text has only the end token. Duplicate rows are counted and returned each time. Existing
    columns with the output names are overwritten; all others are preserved. With no training rows, every score is 0.
    """
    counts_df = map_batches(
        training_df.select("text"), _count_words, "word string, count long"
    )
    counts_df, totals = stage_and_measure(
        counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=F.coalesce(F.sum("count"), F.lit(0)),
        distinct=F.count("*"),
        texts=F.coalesce(
            F.max(F.when(F.col("word") == END_TOKEN, F.col("count"))), F.lit(0)
        ),
    )
    common = _commonest(counts_df, max_shipped_bytes)
    score_batch = partial(
        _score_with_common_words,
        common["word"].combine_chunks(),
        common["count"].to_numpy(),
        totals["texts"],
        smoothing,
    )
    df = docs.select(F.struct("*").withField("text", F.lit(0)).alias("others"), "text")
    schema = "tokens long, known long, logs double, rare array<string>"
    df = with_computed_columns(
        df, F.col("text"), score_batch, schema, TEXT_BYTES_PER_BATCH
    )
    df = staged(df.drop("text").withColumn("row", F.monotonically_increasing_id()))

    rare_df = df.select("row", F.explode("rare").alias("word")).join(counts_df, "word")
    gain = F.log10(F.col("count") + smoothing) - log10(smoothing)
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(gain).alias("rare_gain")
    )
    log_total = log10(totals["tokens"] + smoothing * (totals["distinct"] + 1))
    scored_struct = (
        F.col("others")
        .withField("n_tokens", F.col("tokens"))
        .withField("n_known", F.col("known") + F.coalesce("rare_known", F.lit(0)))
        .withField("train_tokens", F.lit(totals["tokens"]).cast("long"))
        .withField(
            "base_score",
            F.col("logs")
            + F.coalesce("rare_gain", F.lit(0))
            - F.col("tokens") * log_total,
        )
    )
    return (
        left_join_results(df, F.col("row"), rare_df)
        .select(scored_struct.alias("scored"))
        .select("scored.*")
        .drop("text")
    )


def _commonest(counts_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent words, using the lowest power-of-two count threshold that fits in `max_bytes`."""
    count_bucket = F.floor(F.log2("count"))
    bucket_sizes = (
        counts_df.groupBy(count_bucket)
        .agg(F.sum(F.octet_length("word") + 12))
        .collect()
    )
    valid_cutoffs = [
        cutoff
        for cutoff, _ in bucket_sizes
        if sum(size for bucket, size in bucket_sizes if bucket >= cutoff) <= max_bytes
    ]
    return counts_df.filter(count_bucket >= min(valid_cutoffs, default=64)).toArrow()


def _count_words(batches: Batches) -> Iterator[list]:
    for batch in batches:
        yield pc.value_counts(flatten_words(pc.ascii_lower(batch["text"]))[0]).flatten()
        yield [[END_TOKEN], [len(batch)]]


def _score_with_common_words(
    common: pa.Array,
    common_counts: np.ndarray,
    end_count: int,
    smoothing: float,
    texts: pa.Array,
) -> list:
    """Score texts with rare words treated as out-of-vocabulary, and return those words for a later join."""
    words, text_idx = flatten_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    counts = np.append(common_counts, 0)[lookup_indices(encoded.dictionary, common)]
    codes = encoded.indices.to_numpy()
    is_rare = (counts == 0)[codes]
    num_words = np.bincount(text_idx, minlength=len(texts))
    num_rare = np.bincount(text_idx[is_rare], minlength=len(texts))
    log_sums = np.bincount(
        text_idx, np.log10(counts + smoothing)[codes], len(texts)
    ) + log10(end_count + smoothing)
    return [
        num_words + 1,
        num_words - num_rare + (end_count > 0),
        log_sums,
        list_array(words.filter(is_rare), lengths_to_offsets(num_rare)),
    ]
