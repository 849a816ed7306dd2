import re
from collections import Counter

import numpy as np
import pytest

from tests.checking import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_test_table,
    table,
    with_conflicting_columns,
)
from triplake.llm.mcd import chi_square_quantile, fit_robust_estimates
from triplake.llm.quality_rules import evaluate_quality
from triplake.llm.queries import quality_outliers

SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = (text or "").split("\n")
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated_words = sum(
        any(
            trigram_counts[tuple(words[i : i + 3])] > 1
            for i in range(max(n - 2, 0), n + 1)
        )
        for n in range(len(words))
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(
            bool(re.search(WORD_PATTERN, line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        repeated_words,
        len(words) < 50 or 100 * repeated_words > 50 * len(words),
    )


def test_sample_corpus_counts_match_reference_and_filter_improves_on_base_rules(
    spark, sample_dir
):
    results = quality_outliers(spark, sample_dir).collect()
    expected = [
        (doc["doc_id"], *reference_counts(doc["text"]))
        for doc in read_test_table(sample_dir, "documents")
    ]
    assert_same_rows([row[:7] for row in results], expected)
    assert not any(row.kept and row.base_failed for row in results)

    labels = {
        row["doc_id"]: row["quality"] for row in read_test_table(sample_dir, "labels")
    }
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in results
        if row.doc_id in labels and not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]


@pytest.mark.parametrize("block_rows", [10_000, 100], ids=["one block", "many blocks"])
def test_estimates_are_robust_to_20_percent_outliers_and_duplicates(spark, block_rows):
    rng = np.random.default_rng(1)
    true_cov = np.array([[4.0, 1.8], [1.8, 1.0]])
    points = [
        *rng.multivariate_normal([1, 2], true_cov, 4_000),
        *rng.normal([6, -3], 0.3, (1_000, 2)),
    ]
    rows = (
        [("mixed", point.tolist()) for point in points]
        + [("mixed", [9.0, 9.0])] * 9_000
        + [("single", [5.0, 5.0])]
    )
    estimates = fit_robust_estimates(
        table(spark, "group string, features array<double>", rows),
        [0.01] * 2,
        0.75,
        block_rows,
    )
    by_group = {
        group: (size, center, np.reshape(cov, (2, 2)))
        for group, size, center, cov in collect_rows(estimates)
    }

    size, center, cov = by_group["mixed"]
    assert size == 5_001 and center == pytest.approx([1, 2], abs=0.1)
    assert cov / cov[1, 1] == pytest.approx(true_cov, rel=0.08)
    residuals = np.array(points) - center
    nearest = np.argsort((residuals @ np.linalg.inv(cov) * residuals).sum(axis=1))[
        :3_751
    ]
    assert residuals[nearest].mean(axis=0) == pytest.approx([0, 0], abs=0.01)
    assert by_group["single"][1] == [5, 5] and by_group["single"][2] == pytest.approx(
        np.eye(2) * 1e-4
    )


def test_outliers_are_detected_per_source(spark, chance):
    def make_listing():
        return generate_text(chance, 100).replace(".", " | $5 |")

    rows = [
        (generate_text(chance, chance.randint(60, 200)), "en", "stories")
        for _ in range(600)
    ]
    rows += [(make_listing(), "en", "shops") for _ in range(150)] + [
        (make_listing(), "en", "stories"),
        (make_listing(), "en", "new"),
    ]
    quality_df = evaluate_quality(
        table(spark, SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )

    assert_same_rows(quality_df.filter("NOT kept").select("doc_id"), [(750,), (751,)])


def test_handles_edge_case_rows_and_conflicting_columns(spark, chance):
    half_repeated = " ".join([*map(str, range(25))] * 2 + [f"w{i}" for i in range(50)])
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n x\n\n\nx\r\nx\n#<",
        half_repeated,
        half_repeated.removesuffix(" w49"),
        generate_text(chance, 49),
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    rows += [
        (None, generate_text(chance, 100_000), "en", None),
        *[(20, generate_text(chance, 50), "de", "null")] * 2,
        (21, "", "fr", "a"),
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(table(spark, SCHEMA, rows), "kept", "own", "n_words")
    )

    expected = [
        (doc_id, *(counts := reference_counts(text)), not counts[-1])
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(quality_df.drop("distance"), expected)


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(*case) for case in ((0.975, 1), (0.5, 2), (0.999, 7))
    ] == pytest.approx([5.024, 1.386, 24.322], abs=1e-3)
