import random

import numpy as np
import pyarrow as pa
import pytest

from tests.checking import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_test_table,
    table,
    with_conflicting_columns,
)
from triplake.llm.domains import train_domain_classifier
from triplake.llm.mixing import fit_mixture
from triplake.llm.queries import TARGET_WEIGHTS, mixing_rates

LETTERS = {"news": "abcde", "code": "vwxyz"}


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 300, alphabet), domain)
        for domain, alphabet in LETTERS.items()
    ]
    rows += [(None, "news"), ("abc", None), ("xyz", "unlisted")]
    return train_domain_classifier(
        table(spark, "text string, domain string", rows), list(LETTERS)
    )


def generate_mixed_text(rng, news_words, code_words):
    return f"{generate_text(rng, news_words, LETTERS['news'])} {generate_text(rng, code_words, LETTERS['code'])}"


def domain_totals(assignments, weight_col="rate"):
    return sum(
        row[weight_col] * row.n_tokens * np.array(row.posteriors) for row in assignments
    )


def test_sample_corpus_meets_target_weights_for_ground_truth_languages(
    spark, sample_dir
):
    docs = {doc["doc_id"]: doc for doc in read_test_table(sample_dir, "documents")}
    rates = mixing_rates(spark, sample_dir).collect()
    total_tokens = sum(len(doc["text"].split()) for doc in docs.values())

    assert sorted(row.doc_id for row in rates) == sorted(docs)
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rates)
    for language, weight in TARGET_WEIGHTS.items():
        expected = sum(row.rate * row.n_tokens * row[f"p_{language}"] for row in rates)
        actual = sum(
            row.n_copies * row.n_tokens
            for row in rates
            if docs[row.doc_id]["lang"] == language
        )
        assert expected / total_tokens == pytest.approx(weight, abs=0.001)
        assert actual / total_tokens == pytest.approx(weight, abs=0.04)


def test_posteriors_reflect_domain_proportions_in_mixed_text(chance, classifier):
    posteriors = classifier.posteriors(
        pa.array(
            [
                generate_mixed_text(chance, 750, 250),
                generate_mixed_text(chance, 0, 50),
                None,
            ]
        )
    )

    assert posteriors == pytest.approx(
        np.array([[0.75, 0.25], [0, 1], [0.5, 0.5]]), abs=0.03
    )


def test_meets_targets_with_mixed_domain_documents_and_clipped_rates(
    spark, chance, classifier
):
    docs = documents(
        spark,
        [
            generate_mixed_text(chance, news_words, 300 - news_words)
            for news_words in [60, 150, 240, 270] * 100
        ],
    )
    mixture = fit_mixture(
        docs, classifier, {"news": 2, "code": 3}, total_tokens=120_000, max_rate=2
    )
    assignments = mixture.assign(docs).collect()

    assert domain_totals(assignments) == pytest.approx([48_000, 72_000], abs=120)
    assert domain_totals(assignments, "n_copies") == pytest.approx(
        [48_000, 72_000], rel=0.08
    )
    assert (
        min(row.rate for row in assignments),
        max(row.rate for row in assignments),
    ) == (0, 2)
    expected = [
        (row.doc_id, row.text) for row in assignments for _ in range(row.n_copies)
    ]
    assert_same_rows(mixture.resample(docs.repartition(5)), expected)


def test_approximates_infeasible_targets_and_defaults_to_feasible_total(
    spark, chance, classifier
):
    docs = documents(
        spark,
        [generate_mixed_text(chance, 100, 0)] * 9
        + [generate_mixed_text(chance, 0, 100)],
    )
    equal_weights = {"news": 1, "code": 1}

    assert fit_mixture(
        docs, classifier, equal_weights, 1_000, max_rate=2
    ).expected_tokens == pytest.approx([500, 200], abs=2)
    assert fit_mixture(
        docs, classifier, equal_weights, max_rate=2
    ).expected_tokens == pytest.approx([200, 200], abs=2)
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(docs, classifier, {"poetry": 1})


def test_handles_edge_case_rows_and_conflicting_columns(spark, chance, classifier):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_mixed_text(chance, 100_000, 0)),
        *[(20, generate_mixed_text(chance, 0, 20_000))] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "rate", "n_copies")
    mixture = fit_mixture(docs, classifier, {"news": 1, "code": 1})
    assignments = collect_rows(
        mixture.assign(docs).select("doc_id", "rate", "n_copies")
    )
    rates = {doc_id: rate for doc_id, rate, _ in assignments}

    assert len(assignments) == len(rows) == len(set(assignments)) + 1
    assert [rates[doc_id] for doc_id in (0, 1, 2, None, 20)] == pytest.approx(
        [0, 0, 0, 0.7, 1.75], abs=0.01
    )
    resampled_df = mixture.resample(docs)
    assert resampled_df.columns == docs.columns
    assert collect_rows(resampled_df.select("rate")) == [("extra",)] * sum(
        n_copies for *_, n_copies in assignments
    )
