import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.checking import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_test_table,
    with_conflicting_columns,
)
from triplake.llm.context_mixing import (
    NUM_GATES,
    extract_byte_ngrams,
    train_context_mixer,
)
from triplake.llm.queries import language_model_scores
from triplake.llm.unigram import compute_unigram_scores


def reference_unigram_scores(texts, train_texts):
    def tokenize(text):
        return [
            *re.findall(
                r"[^\x20\x09-\x0D]+",
                re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
            ),
            None,
        ]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    for token_counts in ([counts[token] for token in tokenize(text)] for text in texts):
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield len(token_counts), sum(count > 0 for count in token_counts), total, score


def generate_small_vocab_texts(seed, count):
    vocabulary = generate_text(random.Random(0), 300).split()
    rng = random.Random(seed)
    return [" ".join(rng.choices(vocabulary, k=150)) for _ in range(count)]


def with_untuned_parameters(model):
    is_weight = np.arange(len(model.parameters)) < len(model.orders) * NUM_GATES
    return replace(model, parameters=is_weight / len(model.orders))


@pytest.fixture(scope="module")
def model(spark):
    return train_context_mixer(
        documents(spark, [*generate_small_vocab_texts(1, 400), *EDGE_CASE_TEXTS])
    )


def test_sample_corpus_base_scores_match_reference_and_held_out_compression_beats_zlib(
    spark, sample_dir
):
    docs = read_test_table(sample_dir, "documents")
    texts = [doc["text"] for doc in docs]
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0 for doc in docs]
    base_scores = reference_unigram_scores(
        texts, [text for text, is_held_out in zip(texts, held_out) if not is_held_out]
    )
    scored_rows = language_model_scores(spark, sample_dir).collect()

    assert_same_rows(
        [row[:6] for row in scored_rows],
        [
            (doc["doc_id"], is_held_out, *base)
            for doc, is_held_out, base in zip(docs, held_out, base_scores)
        ],
    )
    held_out_bytes = "".join(
        text for text, is_held_out in zip(texts, held_out) if is_held_out
    ).encode()
    compressed_size = (
        -sum(row.score for row in scored_rows if row.held_out) * math.log2(10) / 8
    )
    assert compressed_size < 0.8 * len(zlib.compress(held_out_bytes, 9))


@pytest.mark.parametrize("shipped_bytes", [0, 300, 10**6])
def test_word_counts_are_exact_for_any_broadcast_limit(spark, chance, shipped_bytes):
    train_texts = [
        *EDGE_CASE_TEXTS[:5],
        *(generate_text(chance, 200, "ab") for _ in range(5)),
    ] * 2
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(chance, 100_000, "abc")),
        (9, "ab AB"),
        (9, "ab AB"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens", "rare")
    scored_df = compute_unigram_scores(
        docs, documents(spark, train_texts), max_shipped_bytes=shipped_bytes
    )

    expected = [
        (doc_id, "extra", *base)
        for (doc_id, _), base in zip(
            rows, reference_unigram_scores([text for _, text in rows], train_texts)
        )
    ]
    assert_same_rows(
        scored_df.select(
            "doc_id", "row", "n_tokens", "n_known", "train_tokens", "base_score"
        ),
        expected,
    )


def test_next_byte_probabilities_sum_to_one(model):
    ngrams = extract_byte_ngrams(
        pa.array([generate_small_vocab_texts(2, 1)[0][:40], "unseen?"])
    )[0]
    continuations = ngrams[:, None] << 8 >> 8 | np.arange(256, dtype=np.uint64) << 56
    for costs in model.byte_costs(continuations.ravel()).reshape(-1, 256):
        assert np.exp(-costs).sum() == pytest.approx(1, abs=1e-4)


def test_large_model_predicts_uniformly_for_unseen_contexts(spark, chance):
    model = train_context_mixer(
        documents(spark, [generate_text(chance, 2_000) for _ in range(50)]), orders=(5,)
    )
    unseen_ngrams = extract_byte_ngrams(
        pa.array([generate_text(chance, 200, "BCDFG")])
    )[0][1:]

    assert with_untuned_parameters(model).byte_costs(unseen_ngrams) == pytest.approx(
        8 * math.log(2)
    )


def test_scores_match_bit_count_reference_for_any_broadcast_limit(spark, chance):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(chance, 100, "abc") for _ in range(10)),
    ] * 2
    texts = [
        *EDGE_CASE_TEXTS[:6],
        train_texts[-1],
        "a" * 20,
        generate_text(chance, 100, "abcd"),
    ]
    model = with_untuned_parameters(train_context_mixer(documents(spark, train_texts)))

    def get_bit_contexts(text):
        bits = "".join(
            f"{byte:08b}" for byte in b"\xfe" * 6 + (text or "").encode() + b"\xff"
        )
        return [
            (bits[i], [bits[8 * (i // 8 - order) : i] for order in model.orders])
            for i in range(48, len(bits))
        ]

    counts = Counter(
        (ctx, bit)
        for text in train_texts
        for bit, contexts in get_bit_contexts(text)
        for ctx in contexts
    )

    def compute_log_prob(bit, contexts):
        logits = [
            math.log((counts[ctx, "1"] + 0.2) / (counts[ctx, "0"] + 0.2))
            for ctx in contexts
        ]
        logit = sum(round(512 * x) / 512 for x in logits) / len(logits)
        return -math.log10(1 + math.exp(logit if bit == "0" else -logit))

    expected = [
        sum(compute_log_prob(*pair) for pair in get_bit_contexts(text))
        for text in texts
    ]
    for broadcast_limit in (0, 3_000, 10**7):
        scored_df = model.score(
            documents(spark, texts), max_shipped_bytes=broadcast_limit
        ).orderBy("doc_id")
        assert [row.score for row in scored_df.collect()] == pytest.approx(
            expected, rel=1e-5
        )


def test_learned_weights_and_calibration_map_each_reduce_held_out_loss(model):
    ngrams = extract_byte_ngrams(pa.array(generate_small_vocab_texts(2, 20)))[0]
    num_weights = len(model.orders) * NUM_GATES
    uncalibrated = np.where(
        np.arange(len(model.parameters)) < num_weights, model.parameters, 0
    )
    uniform = np.where(
        np.arange(len(model.parameters)) < num_weights, 1 / len(model.orders), 0
    )
    costs = [
        replace(model, parameters=params).byte_costs(ngrams).sum()
        for params in (model.parameters, uncalibrated, uniform)
    ]

    assert costs[0] < costs[1] < costs[2]
    assert 0.95 < costs[0] / (20 * 150 * math.log(300)) < 1.25


def test_every_training_text_updates_calibration_map(spark):
    # Each of these bytes has a unique 7-bit prefix, so each text updates its own row of the calibration map.
    codes = range(32, 128, 2)
    model = train_context_mixer(documents(spark, [chr(code) * 20 for code in codes]))
    weights, corrections = np.split(model.parameters, [len(model.orders) * NUM_GATES])

    assert all(corrections.reshape(256, -1)[(256 | code) >> 1].any() for code in codes)
    assert weights.min() < weights.max()


def test_prediction_uses_six_bytes_of_context(spark):
    texts = [f"{i} {word}" for i in range(100) for word in ("Xabcde1", "Yabcde2")]
    ngrams, offsets = extract_byte_ngrams(pa.array(["Xabcde1", "Yabcde1"]))
    seen_cost, unseen_cost = train_context_mixer(documents(spark, texts)).byte_costs(
        ngrams[offsets[1:] - 2]
    )

    assert unseen_cost > seen_cost + 0.5


def test_scores_edge_case_rows_independently_without_truncation(spark, chance, model):
    fluent_text = generate_small_vocab_texts(2, 1)[0]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, fluent_text),
        (20, fluent_text),
        (21, "".join(chance.sample(fluent_text, len(fluent_text)))),
    ]
    rows += [(None, f"{fluent_text} " * 3_000)]
    scored_rows = collect_rows(
        model.score(with_conflicting_columns(documents(spark, rows))).select(
            "doc_id", "score", "bits_per_byte"
        )
    )
    scores, bits_per_byte = ({row[0]: row[i] for row in scored_rows} for i in (1, 2))

    assert_same_rows(
        model.score(documents(spark, rows[::-1], partitions=1)).drop("text"),
        scored_rows,
    )
    assert scores[0] == scores[1] and all(
        -math.inf < score < 0 for score in scores.values()
    )
    assert bits_per_byte[21] > 3 * bits_per_byte[20]
    assert scores[None] == pytest.approx(3_000 * scores[20], rel=0.05)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    model = train_context_mixer(documents(spark, []), orders=(0, 5))

    assert model.score(
        documents(spark, ["any text"])
    ).first().bits_per_byte == pytest.approx(8)
