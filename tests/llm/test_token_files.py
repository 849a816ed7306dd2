import struct
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.checking import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_test_table,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.llm.test_bpe import FRAGMENTS
from triplake.llm.batches import lengths_to_offsets, split_segments
from triplake.llm.huffman import CanonicalCode, compute_code_lengths
from triplake.llm.queries import stored_token_ids
from triplake.llm.token_files import read_token_files, write_token_files


def tokenize_rows(rows, end_id, tokenizer_name="byte_bpe_50k.json"):
    """Return each row's document ID, start offset and token IDs. Rows must already be sorted."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    return [
        (doc_id, start, ids)
        for (doc_id, _), start, ids in zip(
            rows, accumulate(map(len, sequences), initial=0), sequences
        )
    ]


def test_sample_corpus_round_trip_matches_reference_tokenizer(spark, sample_dir):
    rows = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_test_table(sample_dir, "documents")
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in tokenize_rows(rows, 0)
    ]
    assert_same_rows(stored_token_ids(spark, sample_dir), expected)


def test_edge_case_rows_are_stored_in_order_and_support_range_reads(
    spark, chance, tmp_path
):
    rows = [
        (None, "no id"),
        (-(2**62), generate_text(chance, 100_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (9, "twice"),
        (9, "twice"),
    ]
    rows += [(2**62 + i, "".join(chance.choices(FRAGMENTS, k=30))) for i in range(300)]
    docs_df = with_conflicting_columns(
        documents(spark, chance.sample(rows, len(rows))), "shard", "payload"
    )
    write_token_files(
        docs_df, str(tmp_path), end_id=70_000, max_code_bits=12, block_tokens=16
    )
    expected = tokenize_rows(rows, 70_000)

    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    shards = [
        pq.read_table(file)
        for file in sorted(Path(tmp_path, "shards").glob("*.parquet"))
    ]
    assert len(shards) > 1
    assert [doc_id for shard in shards for doc_id in shard["doc_id"].to_pylist()] == [
        doc_id for doc_id, _ in rows
    ]

    all_tokens = [token for *_, ids in expected for token in ids]
    for start, stop in (
        (1_001, 1_003),
        (len(all_tokens) - 2_001, len(all_tokens) - 7),
        (5, 5),
    ):
        chunks = sorted(
            collect_rows(
                read_token_files(spark, str(tmp_path), start, stop).select(
                    "start", "ids"
                )
            )
        )
        assert [token for _, ids in chunks for token in ids] == all_tokens[start:stop]
        assert all(
            ids == all_tokens[offset : offset + len(ids)] for offset, ids in chunks
        )


def test_range_read_skips_rows_in_other_shards(spark, chance, tmp_path):
    rows = [(doc_id, generate_text(chance, 20)) for doc_id in range(80)]
    write_token_files(documents(spark, rows), str(tmp_path), end_id=0)
    files = sorted(Path(tmp_path, "shards").glob("*.parquet"))
    target_doc_ids = pq.read_table(files.pop(3))["doc_id"].to_pylist()
    # Deliberately corrupt the first page of all remaining shards, leaving their footers intact.
    for file in files:
        with file.open("r+b") as stream:
            stream.write(b"PAR1" + b"\xff" * 16)

    expected = [row for row in tokenize_rows(rows, 0) if row[0] in target_doc_ids]
    start = expected[0][1]
    stop = expected[-1][1] + len(expected[-1][2])
    assert_same_rows(read_token_files(spark, str(tmp_path), start, stop), expected)


def test_encodes_whole_texts_when_tokenizer_does_not_support_word_splitting(
    spark, tmp_path
):
    rows = list(enumerate([*EDGE_CASE_TEXTS, "It's A  Sentence."]))
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        49_407,
        get_tokenizer_path("word_bpe_49k.json"),
    )

    assert_same_rows(
        read_token_files(spark, str(tmp_path)),
        tokenize_rows(rows, 49_407, "word_bpe_49k.json"),
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 1_000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits).tolist()
    valid_codes = (
        code
        for code in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in code) <= 1
    )

    assert (
        lengths[0] == 0
        and max(lengths) <= max_bits
        and sum(0.5**bits for bits in lengths[1:]) == 1
    )
    assert np.dot(lengths[1:], counts) == min(
        np.dot(code, counts) for code in valid_codes
    )


def test_codes_are_canonical_and_insufficient_max_bits_raises():
    data, *_ = CanonicalCode(np.array([2, 1, 3, 3])).encode(
        np.arange(4), np.array([0, 4])
    )

    assert data.tolist() == [0b10_0_110_11, 0b1_0000000]
    with pytest.raises(ValueError, match="room for 9"):
        compute_code_lengths(np.ones(9, int), max_bits=3)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.lists(st.integers(0, 39), min_size=1), min_size=1),
    st.sampled_from([6, 13, 24]),
    st.integers(1, 9),
)
def test_blocks_decode_independently(sequences, max_bits, block_tokens):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    ids, offsets = np.concatenate(sequences), lengths_to_offsets(
        [len(ids) for ids in sequences]
    )
    data, _, bit_offsets = code.encode(ids, offsets)
    block_offsets, _ = split_segments(offsets, block_tokens)

    decoded_in_reverse = code.decode(
        data, bit_offsets[block_offsets[:-1]][::-1], np.diff(block_offsets)[::-1]
    )
    assert (
        decoded_in_reverse.tolist()
        == np.concatenate(np.split(ids, block_offsets[1:-1])[::-1]).tolist()
    )
