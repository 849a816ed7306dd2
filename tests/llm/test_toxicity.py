import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.checking import assert_same_rows, collect_rows
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_test_table,
    table,
    with_conflicting_columns,
    insert_word,
)
from triplake.llm.queries import toxicity_scores
from triplake.llm.string_kernel import SubsequenceKernel
from triplake.llm.toxicity import train_toxicity, sample_training_data

LABELLED_SCHEMA = "text string, toxic int"
WORDS = ["", "a", "fool", "fxool", "foooool", "banana", "éé日本", "loof"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(generate_text(rng, 10), 0) for _ in range(400)] + [
        (None, 1),
        ("", 1),
        (INSULTS[0], None),
    ]
    rows += [
        (insert_word(rng, generate_text(rng, 9), insult), 1) for insult in INSULTS * 15
    ]
    return train_toxicity(
        with_conflicting_columns(
            table(spark, LABELLED_SCHEMA, rows * 2), "draw", "so_far"
        )
    )


def test_kernel_matches_brute_force_subsequence_sum():
    def featurize(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (gaps := indices[-1] - indices[0] - 2) <= 3:
                weights["".join(padded[i] for i in indices)] += 0.5**gaps
        norm = sum(weight**2 for weight in weights.values()) ** 0.5
        return Counter({feature: weight / norm for feature, weight in weights.items()})

    kernel = SubsequenceKernel((3,), 0.5, 3)
    words = pa.array(WORDS)
    expected = [
        [sum(a[key] * b[key] for key in a) for b in map(featurize, WORDS)]
        for a in map(featurize, WORDS)
    ]
    assert kernel.matrix(words, words) == pytest.approx(np.array(expected))

    coefficients = np.linspace(2, -1, len(WORDS))
    projected = kernel.project(
        words, kernel.combination(words, coefficients), floor=0.1
    )
    assert projected == pytest.approx(
        np.maximum(expected @ coefficients, 0.1), abs=1e-5
    )


def test_classifies_held_out_sample_documents(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_test_table(large_sample_dir, "labels")
    }
    scored = toxicity_scores(spark, large_sample_dir).collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )

    assert len(scored) == len(read_test_table(large_sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]


def test_detects_obfuscated_insults_unseen_in_training(spark, chance, model):
    obfuscated = [
        "nincxompoop",
        "dunder_head",
        "B.L.O.C.K.H.E.A.D",
        "i g n o r a m u s",
        "ignoramuus",
        "dundrhead",
    ]
    texts = [
        insert_word(chance, generate_text(chance, 30), word) for word in obfuscated
    ] + [generate_text(chance, 30) for _ in range(50)]

    flagged_df = (
        model.score(documents(spark, texts)).filter("predicted = 1").select("doc_id")
    )
    assert_same_rows(flagged_df, [(doc_id,) for doc_id in range(len(obfuscated))])


def test_incidental_insult_is_not_flagged_when_present_in_clean_training_texts(
    spark, chance
):
    def make_text(num_words, num_insults):
        return " ".join(
            [generate_text(chance, num_words), *[f"{INSULTS[0]}."] * num_insults]
        )

    rows = [(make_text(200, num_insults=int(i < 5)), 0) for i in range(100)] + [
        (make_text(40, 3), 1) for _ in range(60)
    ]
    texts = [
        make_text(400, 0),
        make_text(400, 1),
        make_text(400, 3),
        make_text(4_000, 5),
        make_text(5, 1),
    ]
    scored = (
        train_toxicity(table(spark, LABELLED_SCHEMA, rows))
        .score(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.predicted for row in scored] == [0, 0, 1, 1, 1]
    assert scored[0].score < scored[1].score and scored[1].worst_word is None


def test_single_strong_insult_in_long_text_is_flagged(spark, chance):
    mild_insult, strong_insult = INSULTS[:2]
    rows = [
        (generate_text(chance, 200) + f" {mild_insult}." * (i < 5), 0)
        for i in range(100)
    ]
    rows += [
        (generate_text(chance, 40) + f" {word}." * 3, 1)
        for word in (mild_insult, strong_insult) * 60
    ]
    model = train_toxicity(table(spark, LABELLED_SCHEMA, rows))
    long_text = generate_text(chance, 20_000)
    scored_df = model.score(
        documents(
            spark,
            [long_text, f"{long_text} {mild_insult}", f"{long_text} {strong_insult}"],
        )
    )

    assert model.stray_rate > 0
    assert_same_rows(
        scored_df.select("doc_id", "predicted", "worst_word"),
        [(0, 0, None), (1, 0, None), (2, 1, strong_insult)],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, chance, model):
    long_text = generate_text(chance, 100) * 2_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (None, f"{long_text} Blockhead!"),
        (21, "ignoramus"),
        (21, "ignoramus"),
    ]
    scored_df = model.score(
        with_conflicting_columns(documents(spark, rows), "predicted")
    )

    expected = [(doc_id, 0, None) for doc_id, _ in rows[:-3]] + [
        (None, 1, "blockhead"),
        *[(21, 1, "ignoramus")] * 2,
    ]
    assert_same_rows(
        scored_df.filter("score BETWEEN 0 AND 1").select(
            "doc_id", "predicted", "worst_word"
        ),
        expected,
    )


def test_predicts_non_toxic_when_trained_without_toxic_examples(spark):
    model = train_toxicity(table(spark, LABELLED_SCHEMA, [("fine words", 0), ("", 1)]))

    assert collect_rows(
        model.score(documents(spark, [INSULTS[0]])).select("predicted")
    ) == [(0,)]


def test_training_sample_respects_row_and_byte_limits_per_label(spark):
    labelled_df = table(
        spark,
        LABELLED_SCHEMA,
        [(f"{i:0{10 + 40 * (i % 2)}}", i % 2) for i in range(200)] * 2,
    )

    assert Counter(
        sample_training_data(labelled_df, max_rows=20, max_bytes=500)[
            "toxic"
        ].to_pylist()
    ) == {False: 20, True: 10}
