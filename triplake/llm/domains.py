"""Soft domain classification with naive Bayes over hashed byte trigrams, trained on a labelled table."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import chunk_batches, flatten_bytes, split_segments
from triplake.llm.frames import Batches, map_batches

FEATURE_BITS = 15
# Naive Bayes is overconfident on long texts, so classify passages and average their posteriors.
PASSAGE_BYTES = 128
SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    log_likelihoods: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the expected proportion of each domain in each text, assuming a uniform prior."""
        features, offsets = _hash_trigrams(texts)
        passage_offsets, text_offsets = split_segments(offsets, PASSAGE_BYTES)
        logits = np.stack(
            [
                np.add.reduceat(row.take(features), passage_offsets[:-1])
                for row in self.log_likelihoods
            ]
        )
        odds = np.exp(logits - logits.max(axis=0), dtype=np.float64)
        weights = np.ones((len(texts), len(self.domains)))
        non_empty = np.diff(offsets) > 0
        weights[non_empty] = np.add.reduceat(
            (odds * np.diff(passage_offsets) / odds.sum(axis=0)).T,
            text_offsets[:-1][non_empty],
        )
        return weights / weights.sum(axis=1, keepdims=True)


def train_domain_classifier(
    train_df: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Train on the `text` trigrams of rows whose `domain` is in `domains`. Other rows, including nulls, are ignored.

    A domain with no examples gets a uniform trigram distribution, so it is rarely predicted.
    """
    domains = tuple(domains)
    if not domains:
        raise ValueError("there must be at least one domain")
    n_bins = len(domains) << FEATURE_BITS

    def count_trigrams(batches: Batches) -> Iterator[list]:
        counts = np.zeros(n_bins, np.int64)
        for batch in chunk_batches(batches, "text"):
            features, offsets = _hash_trigrams(batch["text"])
            np.add.at(
                counts,
                features
                + np.repeat(
                    batch["domain"].to_numpy() << FEATURE_BITS, np.diff(offsets)
                ),
                1,
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    domain_idx = (
        F.array_position(F.lit(list(domains)), F.col("domain").cast("string")) - 1
    )
    examples = train_df.select("text", domain_idx.alias("domain")).filter("domain >= 0")
    totals = (
        map_batches(examples, count_trigrams, "cell int, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    totals = totals.toArrow()
    counts = (
        np.bincount(totals["cell"].to_numpy(), totals["count"].to_numpy(), n_bins)
        + SMOOTHING
    )
    counts = counts.reshape(len(domains), -1)
    return DomainClassifier(
        domains, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte trigram starting at each position, zero-padding past the end of each text."""
    data, offsets = flatten_bytes(texts)
    grams = data.astype(np.uint32)
    last_idx = offsets[1:][np.diff(offsets) > 0] - 1
    for _ in range(2):
        shifted = np.roll(grams, -1)
        shifted[last_idx] = 0
        grams = (shifted << 8) | data
    return ((grams * np.uint32(0x9E3779B1)) >> (32 - FEATURE_BITS)).astype(
        np.intp
    ), offsets
