"""Toxicity classification with a subsequence-kernel support vector machine (SVM) trained on labelled sentences.

A sentence takes the maximum score of its words, and a text the maximum of its sentences. This makes the model a
multiple-instance SVM (Andrews et al., 2002): every word of a clean sentence is a negative instance, and the
top-scoring word of each toxic sentence is a positive one. It is fitted on Nyström features from a small set of
landmark words, which also makes the scoring cost independent of the training set size.

Some harmless words are spelled like insults, and a long text is likely to contain one. If the training data has
such false positives, the model also learns how many flagged words to tolerate for a given text length. The
tolerance never applies to an unambiguous insult: a word with a strong margin that is in no clean training text.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_words,
    find_run_offsets,
    mix_hashes,
)
from triplake.llm.frames import left_join_results, with_computed_columns
from triplake.llm.string_kernel import SubsequenceKernel
from triplake.sources.scratch import staged

TEXT_BYTES_PER_BATCH = 10 << 20
# Clean words have a target margin of -1. Margins far below that are clipped to this value.
MIN_MARGIN = -1.25
# Margin for a text whose flagged words are tolerated, so it ranks between clean and toxic texts.
STRAY_MARGIN = -0.5
# Insults have a target margin of 1. Above this threshold, a word is closer to that than to the decision boundary.
STRONG_MARGIN = 0.5
# Sigmoid slope that maps margins of -1 and 1 to scores of 0.05 and 0.95.
SCORE_SLOPE = 3.0
MINING_ROUNDS, MINED_PER_ROUND = 5, 1_000
# Log-likelihood ratio threshold that is unlikely to be reached by chance, even across about 100,000 n-grams.
CLEAR_EVIDENCE = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM in which a word's margin is `bias` plus the weighted sum of its kernel values with the landmarks.

    Words with a margin of at least 0 are flagged; `stray_rate` is the fraction of words flagged in clean text. A
    text's flagged words are tolerated if the log-likelihood ratio of their count at that rate is at most
    `excused_surprise`, and each has a weak margin or is in `stray_words`, the false positives seen in training.
    """

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...]
    coefficients: tuple[float, ...]
    bias: float
    stray_rate: float = 0.0
    excused_surprise: float = -np.inf
    stray_words: tuple[str, ...] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1), `predicted` (1 if the score is at least 0.5) and, for toxic rows, `worst_word`.

        Each row is scored independently on its full `text` alone, without a shuffle. Null texts and texts without
        words get the minimum score. Existing columns with these names are overwritten; all others are preserved.
        """
        schema = "score double, predicted int, worst_word string"
        return with_computed_columns(
            docs, F.col("text"), _Scorer(self).score_texts, schema, TEXT_BYTES_PER_BATCH
        )


def train_toxicity(
    labelled_df: DataFrame,
    max_rows_per_class: int = 3_000,
    max_bytes_per_class: int = 8 << 20,
    num_landmarks: int = 512,
    cost: float = 10.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train the SVM on rows of `text` and `toxic` (0 or 1), which may be sentences or longer texts.

    Training uses a hash-based sample of distinct, untruncated texts, limited to `max_rows_per_class` rows and
    `max_bytes_per_class` bytes per class. Rows with a null text or label are dropped, and other columns are
    ignored. If either class has no words, the model predicts every text as clean.
    """
    sample = sample_training_data(labelled_df, max_rows_per_class, max_bytes_per_class)
    words = _Words.of(sample["text"].combine_chunks())
    is_toxic = sample["toxic"].to_numpy()
    # Arrow's pool would otherwise retain the memory used for tokenization while NumPy allocates as much again.
    pa.default_memory_pool().release_unused()
    word_is_toxic = is_toxic[words.text]
    if word_is_toxic.all() or not word_is_toxic.any():
        return ToxicityModel(kernel, (), (), MIN_MARGIN)
    model = _fit_model(
        words.vocabulary, _label_sentences(words, is_toxic), kernel, num_landmarks, cost
    )
    return _tune_flagged_word_tolerance(model, words, is_toxic)


class _Words(NamedTuple):
    """Tokenized texts, with a vocabulary index, text index and end-of-sentence flag per word occurrence."""

    vocabulary: pa.Array
    code: np.ndarray
    text: np.ndarray
    ends_sentence: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "_Words":
        """Tokenize texts into lowercase alphanumeric words, merging spaced-out letters such as "f o o l"."""
        words, text_idx = flatten_words(texts)
        is_single_char = pc.utf8_length(words).to_numpy() == 1
        is_start = np.ones(len(words) + 1, bool)
        is_start[1:-1] = ~(is_single_char[1:] & is_single_char[:-1]) | (
            text_idx[1:] != text_idx[:-1]
        )
        data, offsets = flatten_bytes(words)
        raw = (
            binary_array(data, offsets[is_start]).view(pa.string()).dictionary_encode()
        )
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(raw.dictionary), r"[^\pL\pN]+", ""
        ).dictionary_encode()
        ends_sentence = pc.match_substring_regex(raw.dictionary, r"[.!?]$").to_numpy(
            zero_copy_only=False
        )
        raw_codes = raw.indices.to_numpy()
        return _Words(
            normalised.dictionary,
            normalised.indices.to_numpy()[raw_codes],
            text_idx[is_start[:-1]],
            ends_sentence[raw_codes],
        )

    def counts(
        self, margins: np.ndarray, num_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flagged and total word counts per text, given the vocabulary margins."""
        flagged_text_idx = self.text[(margins >= 0)[self.code]]
        return np.bincount(flagged_text_idx, minlength=num_texts), np.bincount(
            self.text, minlength=num_texts
        )


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self._model = model

    @cached_property
    def _direction(self) -> np.ndarray:
        model = self._model
        return model.kernel.combination(
            pa.array(model.landmarks, pa.string()), np.array(model.coefficients)
        )

    def margins(self, words: pa.Array) -> np.ndarray:
        bias = self._model.bias
        return bias + self._model.kernel.project(
            words, self._direction, floor=max(MIN_MARGIN - bias, 0)
        )

    def is_excusable(
        self, words: _Words, margins: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Return a mask of the texts that contain no unambiguous insult, given the vocabulary margins."""
        is_false_positive = pc.is_in(
            words.vocabulary, pa.array(self._model.stray_words, pa.string())
        )
        is_insult = (margins >= STRONG_MARGIN) & ~is_false_positive.to_numpy(
            zero_copy_only=False
        )
        return np.bincount(words.text[is_insult[words.code]], minlength=num_texts) == 0

    def score_texts(self, texts: pa.Array) -> list:
        model, words = self._model, _Words.of(texts)
        vocabulary_margins = self.margins(words.vocabulary)
        word_margins = vocabulary_margins[words.code]
        top_idx = _argmax_per_group(words.text, word_margins)
        margins = np.full(len(texts), MIN_MARGIN)
        codes = np.zeros(len(texts), np.int32)
        margins[words.text[top_idx]], codes[words.text[top_idx]] = (
            word_margins[top_idx],
            words.code[top_idx],
        )
        flagged_counts, word_counts = words.counts(vocabulary_margins, len(texts))
        is_tolerated = (
            _poisson_log_likelihood_ratio(
                flagged_counts, model.stray_rate * word_counts
            )
            <= model.excused_surprise
        )
        is_tolerated &= self.is_excusable(words, vocabulary_margins, len(texts))
        margins[is_tolerated] = np.minimum(margins[is_tolerated], STRAY_MARGIN)
        scores = 1 / (1 + np.exp(-SCORE_SLOPE * margins))
        return [
            scores,
            (scores >= 0.5).astype(np.int32),
            words.vocabulary.take(pa.array(codes, mask=scores < 0.5)),
        ]


def sample_training_data(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample the distinct texts with the lowest hashes, up to `max_rows` and `max_bytes` per class."""
    df = labelled_df.select(
        "text", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    df = df.withColumn("draw", F.xxhash64("text", "toxic")).filter(
        F.octet_length("text") <= max_bytes
    )
    sizes_df = staged(
        df.select("draw", "toxic", F.octet_length("text").alias("size")).distinct()
    )
    class_dfs = [
        sizes_df.filter(F.col("toxic") == label).orderBy("draw").limit(max_rows)
        for label in (False, True)
    ]
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    keys_df = (
        class_dfs[0]
        .union(class_dfs[1])
        .select("draw", cumulative_bytes.alias("so_far"))
        .filter(F.col("so_far") <= max_bytes)
    )
    sample_df = (
        left_join_results(df, F.col("draw"), keys_df)
        .filter("so_far IS NOT NULL")
        .select("draw", "text", "toxic")
    )
    return sample_df.distinct().toArrow().sort_by("draw")


class _LabelledSentences(NamedTuple):
    """Sentence-level training data.

    Attributes:
        code, sentence: Vocabulary index and sentence ID of each word occurrence in a toxic sentence.
        clean_counts: Number of occurrences of each vocabulary word in clean sentences.
        evidence: Initial toxicity estimate (log-likelihood ratio) for each vocabulary word.
    """

    code: np.ndarray
    sentence: np.ndarray
    clean_counts: np.ndarray
    evidence: np.ndarray


def _label_sentences(words: _Words, is_toxic: np.ndarray) -> _LabelledSentences:
    """Propagate text-level labels to sentences.

    All sentences of a clean text are clean. In a toxic text, the sentence with the highest word log-likelihood ratio
    is labelled toxic, as is any other with a significant ratio of comparable size. The rest stay unlabelled.
    """
    keep_mask = _drop_near_duplicates(words, is_toxic)[words.text]
    words = _Words(words.vocabulary, *(column[keep_mask] for column in words[1:]))
    vocabulary_llr = _compute_word_toxicity_llr(words, is_toxic)
    in_toxic_text = is_toxic[words.text]
    sentence_ids = np.cumsum(words.ends_sentence) - words.ends_sentence + words.text
    word_llr = vocabulary_llr[words.code]
    max_llr = np.zeros(len(is_toxic))
    np.maximum.at(max_llr, words.text, word_llr)
    thresholds = np.minimum(max_llr, np.maximum(max_llr / 3, CLEAR_EVIDENCE))
    in_toxic_sentence = np.isin(
        sentence_ids, sentence_ids[in_toxic_text & (word_llr >= thresholds[words.text])]
    )
    clean_counts = np.bincount(
        words.code[~in_toxic_text], minlength=len(words.vocabulary)
    )
    return _LabelledSentences(
        words.code[in_toxic_sentence],
        sentence_ids[in_toxic_sentence],
        clean_counts,
        vocabulary_llr,
    )


def _drop_near_duplicates(words: _Words, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask that excludes texts sharing several MinHash values with earlier texts of the same class.

    Without deduplication, every word of a frequently duplicated toxic text would look toxic.
    """
    hashes = is_toxic[words.text].astype(np.uint64)
    for shift in range(5):
        shifted_codes = np.where(
            np.roll(words.text, -shift) == words.text,
            np.roll(words.code, -shift),
            -2 - words.text,
        )
        hashes = mix_hashes(mix_hashes(hashes) + shifted_codes.astype(np.uint64) + 1)
    match_counts = np.zeros(len(is_toxic), int)
    for _ in range(12):
        hashes = mix_hashes(hashes)
        min_hashes = np.full(len(is_toxic), np.iinfo(np.uint64).max)
        np.minimum.at(min_hashes, words.text, hashes)
        _, first_idx, inverse = np.unique(
            min_hashes, return_index=True, return_inverse=True
        )
        match_counts += first_idx[inverse] < np.arange(len(is_toxic))
    return match_counts < 4


def _compute_word_toxicity_llr(words: _Words, is_toxic: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood ratio that each word, or one of its character 5-grams, is associated with toxicity."""
    text_idx, word_codes = _distinct_pairs(words.text, words.code)
    base_rate = is_toxic[text_idx].mean()

    def signed_llr(toxic_counts: np.ndarray, total_counts: np.ndarray) -> np.ndarray:
        outcomes = (
            (toxic_counts, total_counts * base_rate),
            (total_counts - toxic_counts, total_counts * (1 - base_rate)),
        )
        ratio = sum(
            observed * np.log((observed + 1e-9) / (expected + 1e-9))
            for observed, expected in outcomes
        )
        return ratio * np.sign(toxic_counts - total_counts * base_rate)

    doc_freqs = [
        np.bincount(codes, minlength=len(words.vocabulary))
        for codes in (word_codes[is_toxic[text_idx]], word_codes)
    ]
    word_llr = signed_llr(*doc_freqs)
    word_idx, ngram_ids, _ = SubsequenceKernel(lengths=(5,), max_gaps=0).features(
        words.vocabulary
    )
    ngram_ids = np.unique(ngram_ids, return_inverse=True)[1]
    toxic_counts, total_counts = (
        np.bincount(ngram_ids, doc_freq[word_idx]) for doc_freq in doc_freqs
    )
    # Exclude each n-gram's most frequent word, so one insult doesn't inflate harmless words that share the n-gram.
    top_word_counts = np.zeros(len(toxic_counts), int)
    np.maximum.at(top_word_counts, ngram_ids, doc_freqs[0][word_idx])
    ngram_llr = signed_llr(
        toxic_counts - top_word_counts, total_counts - top_word_counts
    )
    np.maximum.at(
        word_llr,
        word_idx,
        np.where(word_llr[word_idx] > 0, ngram_llr[ngram_ids], -np.inf),
    )
    return word_llr


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _fit_model(
    vocabulary: pa.Array,
    sentences: _LabelledSentences,
    kernel: SubsequenceKernel,
    num_landmarks: int,
    cost: float,
) -> ToxicityModel:
    """Alternate between mining examples (each toxic sentence's top word, plus hard negatives) and refitting the SVM."""
    clean_codes = np.flatnonzero(sentences.clean_counts)
    margins = sentences.evidence
    negatives = np.random.default_rng(0).permutation(clean_codes)[:MINED_PER_ROUND]
    for _ in range(MINING_ROUNDS):
        top_codes = sentences.code[
            _argmax_per_group(sentences.sentence, margins[sentences.code])
        ]
        positives, positive_counts = np.unique(top_codes, return_counts=True)
        landmark_words = positives[np.argsort(-positive_counts, kind="stable")][
            : (num_landmarks + 1) // 2
        ]
        landmark_words = vocabulary.take(
            np.concatenate(
                [landmark_words, negatives[: num_landmarks - len(landmark_words)]]
            )
        )
        whitening = _inverse_square_root(kernel.matrix(landmark_words, landmark_words))
        features = (
            kernel.matrix(
                vocabulary.take(np.concatenate([positives, negatives])), landmark_words
            )
            @ whitening
        )
        labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        # Down-weight positives with weak evidence, since their sentences may have been mislabelled as toxic.
        confidence = (
            sentences.evidence[positives]
            / sentences.evidence.max().clip(1e-9, CLEAR_EVIDENCE)
        ).clip(0, 1) ** 4
        costs = cost * np.concatenate(
            [
                confidence * np.sqrt(positive_counts),
                np.sqrt(sentences.clean_counts[negatives]),
            ]
        )
        weights, bias = _fit_linear_svm(features, labels, costs)
        model = ToxicityModel(
            kernel,
            tuple(landmark_words.to_pylist()),
            tuple((whitening @ weights).tolist()),
            bias,
        )

        margins = _Scorer(model).margins(vocabulary)
        negatives = np.union1d(
            negatives,
            clean_codes[
                np.argsort(-margins[clean_codes], kind="stable")[:MINED_PER_ROUND]
            ],
        )
        negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
    return model


def _tune_flagged_word_tolerance(
    model: ToxicityModel, words: _Words, is_toxic: np.ndarray
) -> ToxicityModel:
    """Select the lowest flagged-word tolerance that minimises the class-balanced error.

    If no clean text has a flagged word, none are tolerated, and one insult makes a text of any length toxic.
    """
    margins = _Scorer(model).margins(words.vocabulary)
    false_positives = np.unique(
        words.code[(margins >= 0)[words.code] & ~is_toxic[words.text]]
    )
    model = replace(
        model, stray_words=tuple(words.vocabulary.take(false_positives).to_pylist())
    )
    flagged_counts, word_counts = words.counts(margins, len(is_toxic))
    fp_rate = flagged_counts[~is_toxic].sum() / word_counts[~is_toxic].sum()
    thresholds, rank = np.unique(
        _poisson_log_likelihood_ratio(flagged_counts, fp_rate * word_counts)[
            flagged_counts > 0
        ],
        return_inverse=True,
    )
    gains = np.where(is_toxic, -(~is_toxic).sum(), is_toxic.sum())[flagged_counts > 0]
    best_idx = np.append(0, np.cumsum(np.bincount(rank, gains))).argmax()
    return replace(
        model,
        stray_rate=float(fp_rate),
        excused_surprise=float(np.append(-np.inf, thresholds)[best_idx]),
    )


def _poisson_log_likelihood_ratio(
    observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Compute the one-sided log-likelihood ratio that Poisson counts have a higher mean than expected."""
    expected = np.maximum(expected, 1e-12)
    observed = np.maximum(observed, expected)
    return observed * np.log(observed / expected) - (observed - expected)


def _argmax_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum value in each run of equal `groups`."""
    offsets = find_run_offsets(groups)
    max_idx = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, offsets[:-1]), np.diff(offsets))
    )
    return max_idx[find_run_offsets(groups[max_idx])[:-1]]


def _inverse_square_root(gram: np.ndarray) -> np.ndarray:
    """Return the Nyström map from landmark kernel values to features whose dot products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised weights and bias by minimising the cost-weighted squared hinge loss with Newton's method."""
    signed_features = (
        np.column_stack([features, np.ones(len(labels))]) * labels[:, None]
    )

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        is_support = signed_features @ weights < 1
        weighted = signed_features[is_support].T * costs[is_support]
        target = np.linalg.solve(
            np.eye(len(weights)) + weighted @ signed_features[is_support],
            weighted.sum(axis=1),
        )
        new_weights = min(
            (weights + (target - weights) / 2**halvings for halvings in range(8)),
            key=loss,
        )
        if loss(new_weights) > loss(weights) * (1 - 1e-4):
            return new_weights[:-1], float(new_weights[-1])
        weights = new_weights
