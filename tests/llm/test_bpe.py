import hashlib
import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.checking import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_test_table,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)
from triplake.llm import bpe, word_cache
from triplake.llm.queries import bpe_round_trip
from triplake.llm.word_cache import WordCache, build_byte_alphabet, read_tokenizer

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
        "՘",
        "\U00010940",
    ),
    *(
        "'s",
        "'ll",
        "'",
        "a",
        "The",
        "é",
        "日本",
        "🙂",
        "1",
        "2024",
        "٣",
        ".",
        "!!",
        "-",
        "<",
        "|>",
        "<|endoftext|>",
    ),
]
TRICKY_TEXTS = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)), min_size=1
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def cache():
    encoder = bpe.BacktrackingEncoder(json.loads(read_tokenizer(get_tokenizer_path())))
    return WordCache(encoder.encode_words, encoder.added_tokens)


def test_sample_corpus_matches_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for doc in read_test_table(sample_dir, "documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in payloads),
            )
        )

    assert_same_rows(bpe_round_trip(spark, sample_dir), expected)


@settings(max_examples=500, deadline=None)
@given(TRICKY_TEXTS)
def test_whitespace_contractions_and_added_tokens_match_reference_tokenizer(
    library, cache, texts
):
    assert cache.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_cache_handles_overflow_and_words_with_same_prefix_and_suffix(
    library, cache, monkeypatch
):
    texts = [f" counterre{middle}volutionary" for middle in "abcabca"]
    for max_bytes in (10**6, 10**6, 0):
        monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", max_bytes)
        assert cache.encode(pa.array(texts)).to_pylist() == [
            library.encode(text).ids for text in texts
        ]


@pytest.mark.parametrize("merge_count", [3, 12, 60])
def test_backtracking_matches_standard_bpe_for_random_merge_lists(chance, merge_count):
    for _ in range(20):
        # Synthetic random merges over a two-letter alphabet conflict far more often than those of a real vocabulary.
        tokens, merges = ["a", "b"], []
        while len(merges) < merge_count:
            if (
                "".join(pair := chance.choices(tokens, k=2)) not in tokens
                and len("".join(pair)) < 9
            ):
                tokens.append("".join(pair))
                merges.append(pair)
        vocabulary = {
            token: token_id
            for token_id, token in enumerate(
                [*reversed(tokens[2:]), *build_byte_alphabet()]
            )
        }
        config = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": vocabulary, "merges": merges},
        }
        words = [
            "".join(chance.choices("ab", k=chance.randint(1, 40))) for _ in range(100)
        ]

        reference_tokenizer = Tokenizer.from_str(json.dumps(config))
        actual = bpe.BacktrackingEncoder(config).encode_words(
            pa.array(words, pa.binary())
        )
        assert actual.to_pylist() == [
            reference_tokenizer.encode(word).ids for word in words
        ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, chance, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(chance, 100_000)),
        (9, "ab" * 100_000),
        (9, "ab" * 100_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "decoded")
    decoded_df = bpe.decode(
        bpe.encode(docs, get_tokenizer_path()), get_tokenizer_path()
    )

    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_same_rows(decoded_df.select("doc_id", "ids", "decoded"), expected)
    assert decoded_df.columns == docs.columns


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(
    spark, chance, library
):
    id_lists = [[*chance.choices(range(300), k=12), 50_256, 60_000] for _ in range(200)]
    ids_df = table(
        spark, "ids array<long>", [(ids,) for ids in [*id_lists, None, [None, -1, 64]]]
    )

    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ]
    assert_same_rows(bpe.decode(ids_df), [*expected, (None, ""), ([None, -1, 64], "a")])


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))
