"""A byte-level language model using logistic context mixing, as in the PAQ family of compressors (Mahoney, 2005).

Each bit of a text is predicted once per context order, from the preceding bytes and the preceding bits of the
current byte. The predictions are combined as a weighted sum of logits, with a gate selecting the weights based on
how often the longest contexts were observed. An adaptive probability map (APM) then refines the result.

The predictors' bit counts are additive, so tasks compute them independently. The mixer weights and the APM are
trained online on all texts using out-of-fold counts: training on text that the predictors had already counted
would overfit the weights to long contexts.

An n-gram (`gram`) is a target byte plus its preceding bytes. A Spark table stores the exact count of every distinct
n-gram, so contexts never collide. The table is grouped by the nearest three context bytes, which co-locates all
counts for a longer context in one task. Counts for shorter contexts are bounded by the alphabet size and are
sent to every task.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import (
    as_bytes,
    binary_array,
    lengths_to_offsets,
    chunk_batches,
    sliding_uint64,
    flatten_bytes,
    list_array,
    find_run_offsets,
    value_sizes,
    rebatch_by_key,
)
from triplake.llm.frames import Batches, left_join_results, map_batches
from triplake.sources.scratch import stage_and_measure, staged

MAX_ORDER, GROUPING_ORDER = 6, 3
# Sentinel bytes that never occur in UTF-8: one pads the context before a text, the other is predicted at its end.
BEFORE_TEXT = b"\xfe" * MAX_ORDER
END_OF_TEXT = b"\xff"
# An entry packs a logit, quantized to 1/512, above two bits holding the number of count thresholds its context reached.
LOGIT_STEPS, CONFIDENCE_COUNTS = 512, (1, 8, 128)
PRIOR_COUNT, MAX_LOGIT = 0.2, 12
GATING_ORDERS, MAP_KNOTS = 3, 2 * MAX_LOGIT + 2
NUM_GATES = 8 * 4**GATING_ORDERS
# Query n-grams are shuffled to their contexts under a sentinel fold, which is excluded from the model's counts.
FOLDS, ASKED = 4, 255
# A row stores the remaining four bytes and a one-byte count per n-gram. Counts of 255 or more go in `large`.
COUNTS_SCHEMA = "context int, fold int, grams binary, counts binary, large binary"
MAX_SHIPPED_BYTES = 32 << 20
SHIPPED_GRAM_BYTES = 12
COUNTED_BYTES_AT_ONCE = 6 << 20
TEXT_BYTES_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 1 << 8
LOOKUPS_AT_ONCE, GRAMS_AT_ONCE = 1 << 17, 1 << 12
STREAM_GRAMS = 1 << 19
GRAMS_PER_UPDATE = 1 << 10
LEARNING_RATE = 0.05


class _Counts(NamedTuple):
    """Distinct n-grams, each with a fold id in its lowest byte, and their counts within that fold."""

    grams: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch) -> "_Counts":
        keys, counts = _sum_by_key(*_unpack_counts(batch))
        return _Counts(
            keys << 56 | keys >> 40 << 32 | keys & 0xFFFFFF00 | keys >> 32 & 255, counts
        )

    def split(self, fold: int) -> tuple["_Counts", "_Counts"]:
        """Return the in-fold and out-of-fold counts."""
        in_fold = self.grams.astype(np.uint8) == fold
        return _Counts(self.grams[in_fold], self.counts[in_fold]), _Counts(
            self.grams[~in_fold], self.counts[~in_fold]
        )


@dataclass(frozen=True)
class ContextMixer:
    """A trained model. `counts` is staged in the session's shared directory and grows with n-gram cardinality."""

    orders: tuple[int, ...]
    counts: DataFrame
    short_counts: _Counts
    parameters: np.ndarray

    def score(
        self, docs: DataFrame, max_shipped_bytes: int = MAX_SHIPPED_BYTES
    ) -> DataFrame:
        """Add `score`, the log10 probability of `text`, and `bits_per_byte`. Both include the end-of-text byte.

        Scoring does not update the model, so rows are scored independently. Costs for the most frequent n-grams, up
        to `max_shipped_bytes`, are sent to every task; the rest are computed through a shuffle, with the same result.
        Null text is treated as empty. Existing columns with either name are replaced and all others are preserved.
        """
        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
        lookup_costs = partial(
            _lookup_common_costs, *self._commonest(max_shipped_bytes)
        )
        schema = "digest binary, size long, nats double, rare array<long>"
        doc_costs = map_batches(
            docs.select(digest.alias("digest"), "text"), lookup_costs, schema
        )
        doc_costs = staged(doc_costs.withColumn("row", F.monotonically_increasing_id()))

        rare_df = doc_costs.select("row", F.explode("rare").alias("gram"))
        rare_df = rare_df.join(
            self._costs(rare_df.select("gram")).hint("merge"), "gram"
        )
        rare_df = rare_df.groupBy("row").agg(F.sum("cost").alias("rare_nats"))
        nats = F.col("nats") + F.coalesce("rare_nats", F.lit(0))
        scores = left_join_results(
            doc_costs.drop("rare"), F.col("row"), rare_df
        ).select(
            "digest",
            (-nats / log(10)).alias("score"),
            (nats / log(2) / F.col("size")).alias("bits_per_byte"),
        )
        # Project the digest before the join so that `text` is shuffled only if the caller selects it.
        return left_join_results(
            docs.withColumn("score", digest),
            F.col("score"),
            scores.dropDuplicates(["digest"]),
            row_bytes=96,
        )

    def byte_costs(self, grams: np.ndarray) -> np.ndarray:
        """Return the negative log probability, in nats, of each n-gram's last byte. Each call runs a Spark job."""
        queries = self.counts.sparkSession.createDataFrame(
            pa.table({"gram": grams.view(np.int64)})
        )
        unique_grams, costs = _collect_costs(self._costs(queries))
        return costs[np.searchsorted(unique_grams, grams)].astype(np.float64)

    def _costs(self, queries: DataFrame) -> DataFrame:
        """Compute the `cost` of each distinct `gram`, including those unseen in training."""

        def pack_queries(batches: Batches) -> Iterator[list]:
            buffer = []
            for batch in batches:
                buffer.append(batch["gram"].to_numpy().view(np.uint64))
                if sum(map(len, buffer)) >= STREAM_GRAMS:
                    yield from _flush_counts(buffer, ASKED)
            yield from _flush_counts(buffer, ASKED)

        combined_df = self.counts.union(
            _merge_counts(map_batches(queries, pack_queries, COUNTS_SCHEMA))
        )
        return self._predicted(combined_df, only_asked=True).drop("count")

    def _commonest(self, max_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the most frequent n-grams and their costs, using the lowest count cutoff that fits `max_bytes`."""
        costs = staged(self._predicted(self.counts, only_asked=False))
        count_bucket = F.floor(8 * F.log2("count"))
        sizes = (
            costs.groupBy(count_bucket).agg(F.count("*") * SHIPPED_GRAM_BYTES).collect()
        )
        cutoffs = [
            cutoff
            for cutoff, _ in sizes
            if sum(size for bucket, size in sizes if bucket >= cutoff) <= max_bytes
        ]
        return _collect_costs(
            costs.filter(count_bucket >= min(cutoffs, default=8 * 64))
        )

    def _predicted(self, df: DataFrame, only_asked: bool) -> DataFrame:
        predict = partial(
            _predict, self.orders, self.short_counts, self.parameters, only_asked
        )
        return map_batches(
            _repartition_and_sort(df, "context"),
            predict,
            "gram long, count long, cost float",
        )


def train_context_mixer(
    train_df: DataFrame, orders: Sequence[int] = (1, 2, 3, 4, 5, 6)
) -> ContextMixer:
    """Train a model on the full `text` of every row, with `orders` as the context lengths in bytes.

    Every text contributes to the counts, the mixer weights and the APM. Folds are assigned by text hash, so
    duplicates share a fold. Null text is treated as empty, duplicate rows are each counted, and other columns are
    ignored. With empty input, every bit has probability 0.5.
    """
    orders = tuple(sorted(set(orders)))
    if not orders or not 0 <= orders[0] <= orders[-1] <= MAX_ORDER:
        raise ValueError(f"orders must lie between 0 and {MAX_ORDER}")
    texts = train_df.select(
        "text", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold")
    )
    counts, metrics = stage_and_measure(
        _merge_counts(map_batches(texts, _count_ngrams, COUNTS_SCHEMA)),
        grams=F.sum(F.octet_length("counts")),
    )
    short_counts = _count_short_contexts(counts)
    parameters = _tune_parameters(
        orders,
        counts,
        short_counts,
        streams=(metrics["grams"] or 0) // STREAM_GRAMS + 1,
    )
    return ContextMixer(orders, counts, short_counts, parameters)


def extract_byte_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a uint64 n-gram for each byte and end-of-text marker, and the offsets of each text.

    The target byte is the most significant, followed by its context. The lowest byte is unused.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(BEFORE_TEXT, as_bytes(texts), END_OF_TEXT, b"")
    )
    ends_in_text = np.ones(len(data), bool)
    ends_in_text[offsets[1:, None] - np.arange(1, MAX_ORDER + 1)] = False
    grams = sliding_uint64(data)[ends_in_text]
    grams <<= 8 * (7 - MAX_ORDER)
    return grams, offsets - MAX_ORDER * np.arange(len(offsets))


class _Predictor:
    """Bit counts for one order. Keys are sorted by context, then byte, so each bit prefix is a contiguous range."""

    def __init__(self, order: int, short: _Counts, long: _Counts):
        self._order = order
        observed = short if order < GROUPING_ORDER else long
        self._seen, counts = _sum_by_key(self._keys(observed.grams), observed.counts)
        self._totals = lengths_to_offsets(counts)

    def entries(self, grams: np.ndarray) -> np.ndarray:
        """Return one row per n-gram, with the packed logit and confidence for each bit of its last byte."""
        keys, inverse = np.unique(self._keys(grams), return_inverse=True)
        low, high = self._below(keys >> 8 << 8), self._below((keys | 255) + 1)
        entries = np.empty((len(keys), 8), np.int16)
        for shift in range(7, -1, -1):
            middle = self._below((keys >> shift | 1) << shift)
            logits = np.log(
                (high - middle + PRIOR_COUNT) / (middle - low + PRIOR_COUNT)
            )
            quantized = np.rint(logits.clip(-MAX_LOGIT, MAX_LOGIT) * LOGIT_STEPS)
            entries[:, 7 - shift] = sum(
                (high - low >= min_count for min_count in CONFIDENCE_COUNTS),
                4 * quantized,
            )
            is_one = (keys >> shift & 1) == 1
            low, high = np.where(is_one, middle, low), np.where(is_one, high, middle)
        return entries.take(inverse, axis=0)

    def _keys(self, grams: np.ndarray) -> np.ndarray:
        return grams << 8 >> 8 >> (56 - 8 * self._order) << 8 | grams >> 56

    def _below(self, keys: np.ndarray) -> np.ndarray:
        return self._totals[np.searchsorted(self._seen, keys)]


class _ForwardPass:
    """A forward pass predicting each n-gram's last byte. Arrays have one row per bit and one column per n-gram."""

    def __init__(
        self, parameters: np.ndarray, grams: np.ndarray, entries: Sequence[np.ndarray]
    ):
        byte = (grams >> 56).astype(np.intp)
        bit_idx = np.arange(8)[:, None]
        self.bits = ((byte >> (7 - bit_idx)) & 1).astype(np.float32)
        # The bits preceding the target bit, prefixed with a 1.
        bit_prefix = (byte | 256) >> (8 - bit_idx)
        entries = [np.ascontiguousarray(entry.T) for entry in entries]
        self.inputs = [(entry >> 2) * np.float32(1 / LOGIT_STEPS) for entry in entries]
        self.gate = (
            sum(
                (entry & 3) << (3 + 2 * rank)
                for rank, entry in enumerate(entries[-GATING_ORDERS:])
            )
            + bit_idx
        )

        weights, corrections = np.split(parameters, [len(entries) * NUM_GATES])
        self.mixed = sum(
            row.take(self.gate) * logit
            for row, logit in zip(weights.reshape(-1, NUM_GATES), self.inputs)
        )
        clipped = self.mixed.clip(-MAX_LOGIT, MAX_LOGIT)
        floored = np.floor(clipped)
        self.knot = bit_prefix * MAP_KNOTS + floored.astype(np.intp) + MAX_LOGIT
        self.share = clipped - floored
        lower = corrections.take(self.knot)
        upper = corrections[1:].take(self.knot)
        self.refined = clipped + lower + self.share * (upper - lower)

    def gradient(self, sample_weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient, using the mixed logit for the weights and the refined one for the APM."""
        logits = (self.mixed, self.refined)
        mix_error, apm_error = (
            sample_weights * (self.bits - 0.5 - 0.5 * np.tanh(logit / 2))
            for logit in logits
        )
        weight_grads = [
            np.bincount(self.gate.ravel(), (mix_error * logit).ravel(), NUM_GATES)
            for logit in self.inputs
        ]
        total_grad = np.bincount(self.knot.ravel(), apm_error.ravel(), 256 * MAP_KNOTS)
        upper_grad = np.bincount(
            self.knot.ravel(), (apm_error * self.share).ravel(), 256 * MAP_KNOTS
        )
        return np.concatenate(
            [*weight_grads, total_grad - upper_grad + np.roll(upper_grad, 1)]
        )


def _predict(
    orders: Sequence[int],
    short: _Counts,
    parameters: np.ndarray,
    only_asked: bool,
    batches: Batches,
) -> Iterator[list]:
    """Yield the count and cost of each distinct query n-gram if `only_asked`, otherwise of each training n-gram."""
    for batch in rebatch_by_key(chunk_batches(batches, "counts"), "context"):
        queries, observed = _Counts.of(batch).split(ASKED)
        targets, predictors = queries if only_asked else observed, [
            _Predictor(order, short, observed) for order in orders
        ]
        unique_grams, counts = _sum_by_key(targets.grams >> 8 << 8, targets.counts)
        for chunk in _parts(len(unique_grams), LOOKUPS_AT_ONCE):
            grams, costs = unique_grams[chunk], []
            entries = [predictor.entries(grams) for predictor in predictors]
            for minibatch in _parts(len(grams), GRAMS_AT_ONCE):
                forward = _ForwardPass(
                    parameters,
                    grams[minibatch],
                    [entry[minibatch] for entry in entries],
                )
                costs.append(
                    np.log1p(np.exp(forward.refined * (1 - 2 * forward.bits))).sum(
                        axis=0, dtype=np.float64
                    )
                )
            yield [
                grams.view(np.int64),
                counts[chunk],
                np.concatenate(costs).astype(np.float32),
            ]


def _collect_costs(costs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the n-grams and their costs to the driver, in ascending n-gram order."""
    table = costs.select("gram", "cost").toArrow()
    grams = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], table["cost"].to_numpy()[order]


def _lookup_common_costs(
    common: np.ndarray, common_costs: np.ndarray, batches: Batches
) -> Iterator[list]:
    """Sum the costs of each text's common n-grams and list its remaining, rare n-grams.

    N-grams are sorted with their text index in the unused lowest byte, so each distinct one is looked up once.
    """
    for batch in chunk_batches(batches, "text", TEXT_BYTES_AT_ONCE):
        for rows in (batch[chunk] for chunk in _parts(len(batch), TEXTS_AT_ONCE)):
            grams, offsets = extract_byte_ngrams(rows["text"])
            grams |= np.repeat(np.arange(len(rows), dtype=np.uint8), np.diff(offsets))
            grams.sort()
            text_idx = grams.astype(np.uint8)
            run_offsets = find_run_offsets(grams >> 8)
            unique_grams = grams[run_offsets[:-1]] >> 8 << 8
            run_lengths = np.diff(run_offsets)
            positions = np.searchsorted(common, unique_grams)
            costs = np.zeros(len(unique_grams))
            found = positions < len(common)
            found[found] = common[positions[found]] == unique_grams[found]
            costs[found] = common_costs[positions[found]]
            rare_idx = np.flatnonzero((~found).repeat(run_lengths))
            rare_idx = rare_idx[np.argsort(text_idx[rare_idx], kind="stable")]
            n_rare = np.bincount(text_idx[rare_idx], minlength=len(rows))
            rare_grams = list_array(
                (grams[rare_idx] >> 8 << 8).view(np.int64), lengths_to_offsets(n_rare)
            )
            yield [
                rows["digest"],
                value_sizes(rows["text"]),
                np.bincount(text_idx, costs.repeat(run_lengths)),
                rare_grams,
            ]


def _count_ngrams(batches: Batches) -> Iterator[list]:
    """Count n-grams per fold, buffering enough text for most n-grams to repeat before each flush."""
    buffers = [[] for _ in range(FOLDS)]
    buffered_bytes = [0] * FOLDS

    def flush_fold(fold: int) -> Iterator[list]:
        grams = [extract_byte_ngrams(texts)[0] for texts in buffers[fold]]
        buffers[fold], buffered_bytes[fold] = [], 0
        return _flush_counts(grams, fold)

    for batch in chunk_batches(batches, "text", TEXT_BYTES_AT_ONCE):
        for fold in pc.unique(batch["fold"]).to_pylist():
            buffers[fold].append(batch["text"].filter(pc.equal(batch["fold"], fold)))
            buffered_bytes[fold] += value_sizes(buffers[fold][-1]).sum()
            if buffered_bytes[fold] >= COUNTED_BYTES_AT_ONCE:
                yield from flush_fold(fold)
    for fold in range(FOLDS):
        yield from flush_fold(fold)


def _flush_counts(buffer: list[np.ndarray], fold: int) -> Iterator[list]:
    """Drain a buffer of n-grams and yield packed count rows.

    The sort key is, from high to low: the three nearest context bytes, the fold, the other context bytes and
    the target byte.
    """
    keys = np.empty(sum(map(len, buffer)), np.uint64)
    offset = 0
    while buffer:
        grams = buffer.pop()
        keys[offset : offset + len(grams)] = (
            grams >> 32 << 40 | fold << 32 | grams & 0xFFFFFF00 | grams >> 56
        )
        offset += len(grams)
    keys.sort()
    for chunk in _parts(len(keys), STREAM_GRAMS):
        run_offsets = find_run_offsets(keys[chunk])
        yield _pack_counts(keys[chunk][run_offsets[:-1]], np.diff(run_offsets))


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> list:
    """Pack sorted keys and their counts into one row per context and fold."""
    offsets = find_run_offsets(keys >> 32)
    is_large = counts >= 255
    prefixes = (keys[offsets[:-1]] >> 32).astype(np.int64)
    packed = (
        binary_array(values, offsets)
        for values in (keys.astype("<u4"), np.minimum(counts, 255).astype(np.uint8))
    )
    return [
        prefixes >> 8,
        prefixes & 255,
        *packed,
        binary_array(
            counts[is_large].astype("<i8"), lengths_to_offsets(is_large)[offsets]
        ),
    ]


def _unpack_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    context, fold = (
        batch[name].to_numpy().astype(np.uint64) for name in ("context", "fold")
    )
    capped_counts, offsets = flatten_bytes(batch["counts"])
    counts = capped_counts.astype(np.int64)
    counts[capped_counts == 255] = flatten_bytes(batch["large"])[0].view("<i8")
    return (
        np.repeat(context << 40 | fold << 32, np.diff(offsets))
        | flatten_bytes(batch["grams"])[0].view("<u4"),
        counts,
    )


def _merge_counts(df: DataFrame) -> DataFrame:
    """Merge partial counts from any number of tasks into one row per context and fold, aggregating incrementally."""

    def merge_partition(batches: Batches) -> Iterator[list]:
        carryover = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in chunk_batches(batches, "counts"):
            keys, counts = _sum_by_key(
                *map(np.concatenate, zip(carryover, _unpack_counts(batch)))
            )
            last_run_start = find_run_offsets(keys >> 40)[-2]
            carryover = keys[last_run_start:], counts[last_run_start:]
            if last_run_start:
                yield _pack_counts(keys[:last_run_start], counts[:last_run_start])
        if len(carryover[0]):
            yield _pack_counts(*carryover)

    return map_batches(
        _repartition_and_sort(df, "context"), merge_partition, COUNTS_SCHEMA
    )


def _count_short_contexts(counts: DataFrame) -> _Counts:
    """Aggregate the n-gram counts with contexts truncated to two bytes."""

    def truncate_contexts(batches: Batches) -> Iterator[list]:
        for observed in map(_Counts.of, chunk_batches(batches, "counts")):
            grams, totals = _sum_by_key(
                observed.grams >> 40 << 40 | observed.grams & 255, observed.counts
            )
            yield [grams.view(np.int64), totals]

    short_counts = map_batches(counts, truncate_contexts, "gram long, count long")
    table = (
        short_counts.groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("gram")
    )
    return _Counts(table["gram"].to_numpy().view(np.uint64), table["count"].to_numpy())


def _tune_parameters(
    orders: Sequence[int], counts: DataFrame, short: _Counts, streams: int
) -> np.ndarray:
    """Hash contexts into streams, train online on each, and average the parameters weighted by squared gradients."""
    initial = np.concatenate(
        [np.full(len(orders) * NUM_GATES, 1 / len(orders)), np.zeros(256 * MAP_KNOTS)],
        dtype=np.float32,
    )

    def train_streams(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_key(batches, "stream"):
            for stream in pc.unique(batch["stream"]):
                observed = _Counts.of(batch.filter(pc.equal(batch["stream"], stream)))
                parameters, squared_grads = _learn_online(
                    orders, initial, short, observed
                )
                updated_idx = np.flatnonzero(squared_grads)
                yield [updated_idx, parameters[updated_idx], squared_grads[updated_idx]]

    partitioned = _repartition_and_sort(
        counts.withColumn("stream", F.pmod(F.xxhash64("context"), F.lit(streams))),
        "stream",
    )
    stream_parameters = map_batches(
        partitioned, train_streams, "parameter int, value double, evidence double"
    )
    weighted_mean = F.sum(F.col("value") * F.col("evidence")) / F.sum("evidence")
    averaged = (
        stream_parameters.groupBy("parameter")
        .agg(weighted_mean.alias("value"))
        .toArrow()
    )
    parameters = initial.copy()
    parameters[averaged["parameter"].to_numpy()] = averaged["value"].to_numpy()
    return parameters


def _learn_online(
    orders: Sequence[int], initial: np.ndarray, short: _Counts, observed: _Counts
) -> tuple[np.ndarray, np.ndarray]:
    """Run minibatch AdaGrad on out-of-fold predictions. Return the parameters and summed squared gradients.

    Identical n-grams in a fold have identical gradients, so up to `group_size` of them form one weighted sample.
    Parameters are averaged over all steps, with more weight on later ones, because the final iterate is noisy.
    """
    parameters = initial.copy()
    squared_grads = np.zeros(len(initial))
    rng = np.random.default_rng(0)
    group_size = observed.counts.sum() // (2 * STREAM_GRAMS) + 1
    averaged, n_steps = initial.astype(np.float64), 0
    for fold in range(FOLDS):
        in_fold, out_of_fold = observed.split(fold)
        predictors = [
            _Predictor(order, short.split(fold)[1], out_of_fold) for order in orders
        ]
        shuffled = rng.permutation(len(in_fold.grams))
        for chunk in _parts(len(shuffled), LOOKUPS_AT_ONCE):
            grams, counts = (
                in_fold.grams[shuffled[chunk]],
                in_fold.counts[shuffled[chunk]],
            )
            entries, n_groups = [
                predictor.entries(grams) for predictor in predictors
            ], -(-counts // group_size)
            sample_weights = (counts / n_groups / group_size).astype(np.float32)
            sample_idx = rng.permutation(np.repeat(np.arange(len(grams)), n_groups))
            for minibatch in (
                sample_idx[step] for step in _parts(len(sample_idx), GRAMS_PER_UPDATE)
            ):
                forward = _ForwardPass(
                    parameters,
                    grams[minibatch],
                    [entry.take(minibatch, axis=0) for entry in entries],
                )
                gradient = forward.gradient(sample_weights[minibatch])
                squared_grads += gradient**2
                parameters += LEARNING_RATE * gradient / np.sqrt(1 + squared_grads)
                n_steps += 1
                averaged += (parameters - averaged) * (2 / (n_steps + 1))
    return averaged, squared_grads * group_size


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the total count for each."""
    order = np.argsort(keys)
    starts = find_run_offsets(keys[order])[:-1]
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key)


def _parts(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))
