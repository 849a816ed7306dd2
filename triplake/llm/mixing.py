"""Resample a corpus to target token proportions per domain, where a document may belong to several domains.

A document with t tokens, posteriors p and sampling rate r contributes r * t * p[k] expected tokens to domain k.
Rates are fitted to the targets by least squares, using accelerated projected gradient descent (FISTA) to keep them
in [0, max_rate]. Each step is one pass over the posteriors that returns a total per domain. Intermediate rates are
never materialised: a document's rate is recomputed from its own posteriors and the short step history.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import flatten_words, list_array
from triplake.llm.domains import DomainClassifier
from triplake.llm.frames import Batches, map_batches, with_computed_columns
from triplake.sources.scratch import staged


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. A gap between `expected_tokens` and `target_tokens` indicates an infeasible target mix."""

    classifier: DomainClassifier
    max_rate: float
    first_rate: float
    steps: tuple[tuple[float, np.ndarray], ...]
    target_tokens: np.ndarray
    expected_tokens: np.ndarray

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.first_rate)
        for momentum, residual in self.steps:
            rates, prev_rates = (
                rates + momentum * (rates - prev_rates) - posteriors @ residual
            ).clip(0, self.max_rate), rates
        return rates

    def assign(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add `n_tokens` (word count), `posteriors` (in the classifier's domain order), `rate` and `n_copies`.

        `n_copies` is the rate after unbiased stochastic rounding, using a hash of the seed, id and text. The result
        is therefore deterministic across task retries and duplicate rows, and null ids are supported. Texts that are
        null or have no words get rate 0. Existing columns with these names are overwritten and all others are preserved.
        """

        def compute_rate_columns(texts: pa.Array) -> list:
            n_tokens, posteriors = _compute_memberships(self.classifier, texts)
            return [
                n_tokens,
                posteriors,
                self.rates(_to_posterior_matrix(posteriors, self.classifier))
                * (n_tokens > 0),
            ]

        with_rates = with_computed_columns(
            docs,
            F.col("text"),
            compute_rate_columns,
            "n_tokens long, posteriors array<double>, rate double",
        )
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 24)
            / 2.0**40
        )
        return with_rates.withColumn(
            "n_copies", F.floor(F.col("rate") + uniform_draw).cast("int")
        )

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the resampled corpus, with each row repeated `n_copies` times and its columns unchanged."""
        assigned = self.assign(
            docs.select("doc_id", "text", F.struct("*").alias("row")), seed
        )
        return assigned.select(F.inline(F.array_repeat("row", F.col("n_copies"))))


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] that give each domain its target proportion of `total_tokens`.

    Uses the full `text` of every row. `weights` are relative, and omitted domains get weight 0. `total_tokens`
    defaults to the corpus size, capped by what the scarcest domain allows at `max_rate`. Fitting stops when every
    domain is within `tolerance * total_tokens` of its target, when progress stalls, or after `max_steps`. An
    infeasible mix is approximated as closely as possible. Duplicate rows are counted separately, and fitting is
    skipped if there are no rows or words.
    """
    proportions = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], float
    )
    if (
        set(weights) - set(classifier.domains)
        or (proportions < 0).any()
        or not 0 < proportions.sum() < np.inf
        or max_rate <= 0
    ):
        raise ValueError(
            f"weights must be shares of {classifier.domains}, and max_rate above 0"
        )
    proportions /= proportions.sum()
    schema = "n_tokens long, posteriors array<double>"
    memberships = with_computed_columns(
        docs.select("text"),
        F.col("text"),
        partial(_compute_memberships, classifier),
        schema,
    )
    memberships = staged(memberships.drop("text"))

    mixture = Mixture(classifier, max_rate, 1.0, (), 0 * proportions, 0 * proportions)
    available_tokens = _compute_expected_tokens(memberships, mixture)
    if not available_tokens.any():
        return mixture
    if total_tokens is None:
        # Ignore near-empty domains, which would otherwise drive the token budget towards zero.
        is_limiting = (proportions > 0) & (
            available_tokens > tolerance * proportions * available_tokens.sum()
        )
        total_tokens = (
            max_rate * available_tokens[is_limiting] / proportions[is_limiting]
        ).min(initial=available_tokens.sum())
    initial_rate = min(total_tokens / available_tokens.sum(), max_rate)
    targets = proportions * total_tokens
    previous = initial_rate * available_tokens
    mixture = replace(
        mixture,
        first_rate=initial_rate,
        target_tokens=targets,
        expected_tokens=previous,
    )

    # Dividing each residual by its domain's token count, and each gradient by its document's, makes step size 1 stable.
    scale = np.maximum(available_tokens, 1)
    steps_since_restart = 0
    for _ in range(max_steps):
        current = mixture.expected_tokens
        momentum = steps_since_restart / (steps_since_restart + 3)
        if np.abs(current - targets).max() <= tolerance * total_tokens:
            break
        residual = (current + momentum * (current - previous) - targets) / scale
        mixture = replace(mixture, steps=(*mixture.steps, (momentum, residual)))
        updated = _compute_expected_tokens(memberships, mixture)
        mixture = replace(mixture, expected_tokens=updated)
        previous = current
        if (
            np.abs(updated - current).max() <= tolerance * total_tokens / 100
            and not steps_since_restart
        ):
            break
        improved = ((updated - targets) ** 2 / scale).sum() < (1 - tolerance) * (
            (current - targets) ** 2 / scale
        ).sum()
        steps_since_restart = steps_since_restart + 1 if improved else 0
    return mixture


def _compute_memberships(classifier: DomainClassifier, texts: pa.Array) -> list:
    posteriors = classifier.posteriors(texts)
    posterior_lists = list_array(
        posteriors.ravel(), np.arange(0, posteriors.size + 1, len(classifier.domains))
    )
    return [np.bincount(flatten_words(texts)[1], minlength=len(texts)), posterior_lists]


def _to_posterior_matrix(
    posteriors: pa.ListArray, classifier: DomainClassifier
) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(-1, len(classifier.domains))


def _compute_expected_tokens(memberships: DataFrame, mixture: Mixture) -> np.ndarray:
    n_domains = len(mixture.classifier.domains)

    def sum_partition_tokens(batches: Batches) -> Iterator[list]:
        totals = np.zeros(n_domains)
        for batch in batches:
            posteriors = _to_posterior_matrix(batch["posteriors"], mixture.classifier)
            totals += (
                mixture.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield [np.arange(n_domains), totals]

    totals = dict(
        map_batches(memberships, sum_partition_tokens, "domain int, tokens double")
        .groupBy("domain")
        .sum("tokens")
        .collect()
    )
    return np.array([totals.get(domain, 0.0) for domain in range(n_domains)])
