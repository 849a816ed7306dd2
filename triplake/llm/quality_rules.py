"""Quality filtering of documents whose text statistics are outliers for their language and source."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import as_bytes
from triplake.llm.frames import left_join_results, with_computed_columns
from triplake.llm.mcd import chi_square_quantile, fit_robust_estimates
from triplake.sources.scratch import staged

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Byte classes, in order: lead bytes of non-whitespace characters, symbols, uppercase letters, and lead bytes of letters.
BYTE_CLASSES = (
    set(range(256)) - set(b" \t\n\v\f\r") - set(range(0x80, 0xC0)),
    set(b"#*$%&|<>"),
    set(range(ord("A"), ord("Z") + 1)),
    {*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC3, 0xF0)}
    - {0xE2},
)
# Standard deviation floor of each transformed feature, so that small deviations are never penalised. Counts use a
# log transform and ratios an arcsine square root transform, which makes both approximately normal.
FEATURE_FLOORS = {
    "words": 0.5,
    "word_length": 0.04,
    "symbol_share": 0.03,
    "repeated_line_share": 0.15,
    "repeated_word_share": 0.1,
    "capital_share": 0.05,
    "non_letter_share": 0.05,
}


def evaluate_quality(
    docs: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.75,
    false_positive_rate: float = 1e-6,
    prior_docs: int = 100,
) -> DataFrame:
    """Return `doc_id`, text statistics, `base_failed`, `kept` and the Mahalanobis `distance` for every row.

    Words are split on ASCII whitespace. The statistics are `n_words`, `word_chars` (code points in words), `n_symbols`
    (any of #*$%&|<>), `n_dup_lines` (non-blank duplicates of an earlier line) and `n_repeat_words` (words in a
    repeated trigram). A document fails the base rules if it has fewer than `min_words` words or more than
    `max_repeat_percent` percent repeated words. The remaining documents are used to fit the robust estimates, and
    are kept unless the p-value of their distance under a normal model is below `false_positive_rate`.

    Each group's estimate is shrunk towards that of its parent group (`group_by` without the last column), weighted as
    `prior_docs` documents, so a source with few documents mostly uses the estimate for its language. Null is a valid
    group value, and a null text has no words. Duplicate rows and null ids are preserved. Other columns are ignored,
    and empty input gives empty output. `distance` is null if no document in the parent group passed the base rules.
    """
    keyed = docs.select(
        "doc_id",
        _group_key(group_by).alias("own"),
        _group_key(group_by[:-1]).alias("wider"),
        "text",
    )
    schema = (
        ", ".join(f"{name} long" for name in COUNT_COLUMNS) + ", features array<double>"
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    stats = with_computed_columns(keyed, F.col("text"), _compute_text_stats, schema)
    stats = staged(stats.drop("text").withColumn("base_failed", base_failed))

    points = stats.filter("NOT base_failed").select(
        F.explode(F.array("own", "wider")).alias("group"), "features"
    )
    estimates = fit_robust_estimates(points, list(FEATURE_FLOORS.values()), support)
    shrunk_estimates = _shrink_group_estimates(
        stats.select("own", "wider").distinct(), estimates, support, prior_docs
    )
    stats = left_join_results(
        stats,
        F.col("own"),
        shrunk_estimates,
        F.octet_length("own") + 64 + 8 * F.size("norm"),
    )
    stats = with_computed_columns(
        stats, F.concat("features", "norm"), _mahalanobis, "distance double"
    )
    max_distance = (
        chi_square_quantile(1 - false_positive_rate, len(FEATURE_FLOORS)) ** 0.5
    )
    is_accepted = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    return stats.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", is_accepted.alias("kept"), "distance"
    )


def _group_key(columns: Sequence[str]) -> Column:
    return F.to_json(
        F.array(*[F.col(name).cast("string") for name in columns]).cast("array<string>")
    )


def _shrink_group_estimates(
    groups: DataFrame, estimates: DataFrame, support: float, prior_docs: int
) -> DataFrame:
    """Shrink each group's estimate towards its parent's. `norm` holds the center followed by the flattened scatter."""
    n_features = len(FEATURE_FLOORS)
    support_size = support * F.col("size")
    # Small-sample correction: out-of-sample squared distances exceed in-sample ones by this factor on average.
    inflated_scatter = F.transform(
        "scatter",
        lambda value: value
        * (support_size + 1)
        / F.greatest(support_size - n_features - 2, F.lit(1)),
    )
    estimates = estimates.select(
        "group", "size", F.concat("center", inflated_scatter).alias("norm")
    )
    child_estimates = estimates.select(
        F.col("group").alias("own"), "size", F.col("norm").alias("own_norm")
    )
    joined = groups.join(
        estimates.select(F.col("group").alias("wider"), "norm"), "wider"
    ).join(child_estimates, "own", "left")
    child_weight = F.col("size") / (F.col("size") + prior_docs)
    joined = joined.withColumn(
        "gap", F.zip_with("own_norm", "norm", lambda child, parent: child - parent)
    )

    def shrink(parent: Column, index: Column) -> Column:
        """Interpolate one element, adding the mixture's between-group covariance to scatter elements."""
        delta = F.col("gap")
        between_cov = F.when(
            index >= n_features,
            delta[(index / n_features).cast("int") - 1] * delta[index % n_features],
        ).otherwise(0)
        return (
            parent
            + child_weight * delta[index]
            + child_weight * (1 - child_weight) * between_cov
        )

    shrunk_estimate = F.when(F.isnull("gap"), F.col("norm")).otherwise(
        F.transform("norm", shrink)
    )
    return joined.select("own", shrunk_estimate.alias("norm"))


def _mahalanobis(lists: pa.ListArray) -> list[pa.Array]:
    """Compute Mahalanobis distances from lists that concatenate a point, a center and a flattened scatter matrix."""
    n_features = len(FEATURE_FLOORS)
    is_valid = lists.is_valid().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy().reshape(-1, n_features + 2, n_features)
    distances = np.zeros(len(lists))
    deviations = values[:, 0] - values[:, 1]
    distances[is_valid] = np.sqrt(
        (
            deviations * np.linalg.solve(values[:, 2:], deviations[..., None])[..., 0]
        ).sum(axis=1)
    )
    return [pa.array(distances, mask=~is_valid)]


def _compute_text_stats(texts: pa.Array) -> list:
    class_masks = np.array(
        [[byte in byte_class for byte in range(256)] for byte_class in BYTE_CLASSES],
        np.int64,
    )
    counts = np.array(
        [
            _count_text_features(text, class_masks)
            for text in as_bytes(texts).to_pylist()
        ]
    )
    (
        n_words,
        n_repeat_words,
        n_lines,
        n_dup_lines,
        n_chars,
        n_symbols,
        n_uppercase,
        n_letters,
    ) = counts.T

    def arcsine_sqrt_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    features = [
        np.log1p(n_words),
        np.log1p(n_chars) - np.log1p(n_words),
        arcsine_sqrt_ratio(n_symbols, n_chars),
        arcsine_sqrt_ratio(n_dup_lines, n_lines),
        arcsine_sqrt_ratio(n_repeat_words, n_words),
        arcsine_sqrt_ratio(n_uppercase, n_letters),
        arcsine_sqrt_ratio(n_chars - n_letters, n_chars),
    ]
    return [
        n_words,
        n_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        list(np.column_stack(features)),
    ]


def _count_text_features(text: bytes, class_masks: np.ndarray) -> list[int]:
    words = text.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = (
        [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
        if len(counts) < len(trigrams)
        else []
    )
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = class_masks @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        len(words),
        len(repeat_positions),
        len(lines),
        len(lines) - len(set(lines)),
        *class_counts,
    ]
