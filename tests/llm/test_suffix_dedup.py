import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.checking import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_test_table,
    with_conflicting_columns,
    write_tables,
)
from triplake.llm import suffix_index, windows
from triplake.llm.batches import lengths_to_offsets
from triplake.llm.queries import repeated_passages_removed
from triplake.llm.suffix_dedup import (
    remove_matches,
    remove_repeated_passages,
    find_repeated_word_spans,
)
from triplake.llm.suffix_index import SuffixIndex
from triplake.llm.units import WordUnit


def brute_force_dedup(rows, length):
    """Return each row's ID, retained bytes and removed spans by counting every window of `length` bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(text[i : i + length])
        for _, text in texts
        for i in range(len(text) - length + 1)
    )
    results = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", mask)
        ]
        results.append(
            (
                doc_id,
                bytes(byte for byte, is_removed in zip(text, mask) if not is_removed),
                spans,
            )
        )
    return results


def brute_force_word_spans(rows, length):
    """Return each row's ID and the byte spans of its repeated word n-grams by counting every n-gram."""

    def iter_ngrams(text):
        matches = list(re.finditer(rb"\S+", text))
        words = tuple(match[0] for match in matches)
        for i in range(len(words) - length + 1):
            yield hash(words[i : i + length]), matches[i].start(), matches[
                i + length - 1
            ].end()

    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(digest for _, text in texts for digest, _, _ in iter_ngrams(text))
    results = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for digest, start, end in iter_ngrams(text):
            if counts[digest] > 1:
                mask[start:end] = b"\1" * (end - start)
        results.append(
            (
                doc_id,
                [
                    {"start": match.start(), "end": match.end()}
                    for match in re.finditer(b"\1+", mask)
                ],
            )
        )
    return results


def generate_overlapping_texts(rng, length, count):
    """Generate (ID, text) rows from overlapping slices of one source and periodic strings, sized around `length`."""
    source = generate_text(rng, 3 * length)

    def make_fragment():
        start = rng.randrange(len(source) - 3 * length)
        size = rng.choice(
            [length - 1, length, length + 1, 2 * length, rng.randrange(3 * length)]
        )
        return rng.choice(
            [
                source[start : start + size],
                generate_text(rng, 9),
                (generate_text(rng, 1) * size)[:size],
            ]
        )

    return list(
        enumerate(
            "".join(make_fragment() for _ in range(rng.randrange(5)))
            for _ in range(count)
        )
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_test_table(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, kept_bytes, spans) in zip(
            rows, brute_force_dedup(rows, 400)
        )
    ]
    expected_word_stats = [
        (len(spans), sum(span["end"] - span["start"] for span in spans), spans)
        for _, spans in brute_force_word_spans(rows, 51)
    ]
    expected = [
        byte_stats + word_stats
        for byte_stats, word_stats in zip(expected, expected_word_stats)
    ]
    assert_same_rows(repeated_passages_removed(spark, sample_dir), expected)


def test_passages_over_50_words_are_reported_regardless_of_byte_length(
    spark, chance, tmp_path
):
    passage = generate_text(chance, 51)
    short_text = generate_text(chance, 50)
    long_text = generate_text(chance, 100)
    rows = [
        (0, f"é {passage} b"),
        (1, f"c\n{passage}\nd"),
        (2, f"e {short_text} f"),
        (0, f"g {short_text} h"),
    ]
    rows += [(None, long_text), (None, long_text), (3, None)]
    data_dir = write_tables(
        tmp_path, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    result_df = repeated_passages_removed(spark, data_dir)

    assert len(passage) < 400 <= len(long_text)
    assert_same_rows(
        result_df.select(
            "doc_id", "n_removed", "n_word_spans", "n_word_span_bytes", "word_spans"
        ),
        [
            (0, 0, 1, len(passage), [{"start": 3, "end": 3 + len(passage)}]),
            (1, 0, 1, len(passage), [{"start": 2, "end": 2 + len(passage)}]),
            *[
                (
                    None,
                    len(long_text),
                    1,
                    len(long_text),
                    [{"start": 0, "end": len(long_text)}],
                )
            ]
            * 2,
            *[(doc_id, 0, 0, 0, []) for doc_id in (2, 0, 3)],
        ],
    )


@pytest.mark.parametrize(("length", "batches"), [(5, 1), (50, 3), (400, 2)])
def test_overlapping_periodic_and_borderline_matches_are_exact(
    spark, chance, length, batches
):
    rows = generate_overlapping_texts(chance, length, 60)
    deduped_df = remove_repeated_passages(documents(spark, rows), length, batches)

    assert_same_rows(
        deduped_df.select("doc_id", "kept_bytes", "removed_spans"),
        brute_force_dedup(rows, length),
    )


@pytest.mark.parametrize(("length", "batches"), [(3, 1), (51, 3)])
def test_repeated_word_spans_are_exact_regardless_of_whitespace(
    spark, chance, length, batches
):
    rows = generate_overlapping_texts(chance, 6 * length, 60)
    words = generate_text(chance, length).split()
    duplicate_text = generate_text(chance, length, "äöü日本")
    # Long words that differ only in the middle collide on the same code.
    colliding_texts = [
        " ".join([f"{'x' * 8}{middle}{'x' * 8}", *words[1:]]) for middle in "12"
    ]
    rows += [
        *enumerate(
            [*EDGE_CASE_TEXTS, *colliding_texts, "ha " * (length + 1), "ho " * length],
            100,
        ),
        (200, duplicate_text),
        (200, duplicate_text),
    ]
    rows += [(None, " ".join(words)), (None, "\t" + " \r\n".join(words))]
    spans_df = find_repeated_word_spans(documents(spark, rows), length, batches)

    expected = dict(zip(rows, brute_force_word_spans(rows, length))).values()
    assert_same_rows(
        spans_df.select("doc.doc_id", "spans"),
        [(doc_id, spans) for doc_id, spans in expected if spans],
    )


def test_reopening_word_index_as_byte_index_raises(spark, chance, tmp_path):
    index = SuffixIndex(spark, str(tmp_path), min_length=60, buckets=2, unit=WordUnit)
    index.add(index.suffixes(documents(spark, [generate_text(chance, 70)])))

    with pytest.raises(ValueError, match="60 words, not 60 bytes"):
        SuffixIndex(spark, str(tmp_path), min_length=60)


def test_reopened_index_merges_equal_size_levels_and_matches_across_batches(
    spark, chance, tmp_path, capsys
):
    rows = generate_overlapping_texts(chance, 60, 50)
    level_sizes = []
    for start in range(0, 50, 10):
        index = SuffixIndex(
            spark, str(tmp_path / "it's an index"), min_length=60, buckets=3
        )
        index.add(index.suffixes(documents(spark, rows[start : start + 10])))
        level_sizes.append(index.level_sizes)

    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    deduped_df = remove_matches(documents(spark, rows), index.matches(), 60)
    assert_same_rows(
        deduped_df.select("doc_id", "kept_bytes", "removed_spans"),
        brute_force_dedup(rows, 60),
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]

    suffix_index.merge_scan(*index.levels()).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    with pytest.raises(ValueError, match="60 bytes"):
        SuffixIndex(spark, str(tmp_path / "it's an index"), min_length=400)


def test_batch_can_be_retried_after_interrupted_state_write(spark, chance, tmp_path):
    rows = list(enumerate([generate_text(chance, 30)] * 2))
    index = SuffixIndex(spark, str(tmp_path), min_length=60, buckets=2)
    index.add(index.suffixes(documents(spark, rows[:1])))
    # Simulate a partially written state file.
    (tmp_path / "state-000000002.json").write_text('{"min_length": 6')

    index = SuffixIndex(spark, str(tmp_path), min_length=60)
    index.add(index.suffixes(documents(spark, rows[1:])))
    reopened = SuffixIndex(spark, str(tmp_path), min_length=60)
    assert reopened.level_sizes == [1, 1]
    assert_same_rows(reopened.matches().select("doc.doc_id").distinct(), [(0,), (1,)])


def test_handles_edge_case_rows_and_conflicting_columns(spark, chance):
    shared_text = generate_text(chance, 100)
    duplicate_text = generate_text(chance, 100)
    long_text = generate_text(chance, 100_000)
    # In UTF-8, é and ĩ share their last byte and ü and ö share their first, so both span boundaries split a character.
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"<é{shared_text}ü>"),
        (None, f"[ĩ{shared_text}ö]"),
        (20, duplicate_text),
        (20, duplicate_text),
    ]
    rows += [(20, long_text), (21, "#" + long_text[300_000:300_400])]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "removed_spans", "n_bytes"
    )
    deduped_df = remove_repeated_passages(docs_df, batches=2)

    assert_same_rows(
        deduped_df.select("doc_id", "kept_bytes", "removed_spans"),
        brute_force_dedup(rows, 400),
    )
    assert_same_rows(
        deduped_df.filter("doc_id IS NULL OR doc_id < 2").select("text"),
        [(None,), ("",), ("<>",), ("[]",)],
    )
    assert deduped_df.columns == [
        *docs_df.columns,
        "kept_bytes",
        "n_removed",
        "n_spans",
    ]


@given(
    st.lists(st.text("ab", max_size=60), max_size=5),
    st.integers(1, 20),
    st.integers(1, 20),
)
def test_anchor_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_length, num_candidates
):
    data = "".join(texts).encode()
    window_size = anchor_length + num_candidates - 1
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], int))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(windows, "POSITIONS_AT_ONCE", 16)
        runs = windows.find_anchor_runs(
            np.frombuffer(data, np.uint8), offsets, window_size, num_candidates
        )

    window_anchors = [
        (text_idx, pos, anchor - pos)
        for text_idx, anchor, start, stop in zip(*runs)
        for pos in range(start, stop)
    ]
    assert [entry[:2] for entry in window_anchors] == [
        (text_idx, pos)
        for text_idx in range(len(texts))
        for pos in range(offsets[text_idx], offsets[text_idx + 1] - window_size + 1)
    ]
    distinct_anchors = {
        (data[pos : pos + window_size], offset) for _, pos, offset in window_anchors
    }
    assert len(distinct_anchors) == len(dict(distinct_anchors)) and all(
        0 <= offset < num_candidates for _, offset in distinct_anchors
    )
