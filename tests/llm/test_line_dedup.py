import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.checking import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_test_table,
    with_conflicting_columns,
)
from triplake.llm.line_dedup import deduplicate_lines
from triplake.llm.queries import repeated_lines_removed
from triplake.sources.dataset import read_table


def normalise_text(text):
    return " ".join(text.casefold().split())


def test_sample_corpus_line_dedup_matches_sequential_reference(spark, sample_dir):
    seen, expected = set(), []
    for doc in sorted(
        read_test_table(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        deduped_bytes, spans, offset = b"", [], 0
        for line in doc["text"].encode().splitlines(keepends=True):
            if (normalised := normalise_text(line.decode())) and normalised in seen:
                spans.append({"start": offset, "end": offset + len(line)})
            else:
                deduped_bytes += line
            seen.add(normalised)
            offset += len(line)
        expected.append(
            (
                doc["doc_id"],
                deduped_bytes.decode(),
                spans,
                len(spans),
                offset - len(deduped_bytes),
            )
        )

    assert any(spans for _, _, spans, *_ in expected)
    assert_same_rows(
        deduplicate_lines(
            read_table(spark, sample_dir, "documents").select("doc_id", "text")
        ),
        expected,
    )


def test_sample_corpus_sentence_dedup_matches_sequential_reference(spark, sample_dir):
    sentence_counts = Counter()
    seen_lines = set()
    expected = []

    def is_duplicate(sentence):
        sentence_counts[normalise_text(sentence)] += 1
        return sentence_counts[normalise_text(sentence)] > 1

    for doc in sorted(
        read_test_table(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        deduped_text = ""
        for line in doc["text"].splitlines(keepends=True):
            if normalise_text(line) and normalise_text(line) in seen_lines:
                continue
            seen_lines.add(normalise_text(line))
            sentences = re.sub(r"([.!?]\s+)(?=\S)", "\\1\0", line).split("\0")
            runs = [
                (repeated, "".join(run))
                for repeated, run in groupby(sentences, is_duplicate)
            ]
            drop_mask = [
                repeated and len(normalise_text(run)) >= 50 for repeated, run in runs
            ]
            deduped_text += "".join(
                run for (_, run), is_dropped in zip(runs, drop_mask) if not is_dropped
            )
            deduped_text += (
                line[len(line.rstrip()) :] if drop_mask[-1] and len(runs) > 1 else ""
            )
        expected.append((doc["doc_id"], deduped_text))

    assert_same_rows(
        repeated_lines_removed(spark, sample_dir).select("doc_id", "text"), expected
    )


def test_removes_duplicate_passage_within_line_and_keeps_short_duplicates(spark):
    texts = [
        "Yes. Mine. It rained all day. We stayed in.\nEnd",
        "Yes. Yours. It rained all day. We stayed in.\nEnd",
    ]
    deduped_df = deduplicate_lines(
        documents(spark, texts), min_chars=20, by_sentence=True
    )

    assert dict(collect_rows(deduped_df.select("doc_id", "text"))) == {
        0: texts[0],
        1: "Yes. Yours. \n",
    }


@pytest.mark.parametrize("by_sentence", [False, True])
def test_removes_duplicate_lines_of_any_length_and_keeps_unique_and_blank_lines(
    spark, by_sentence
):
    texts = ["Home\n\nYes. No.\nx\n", "HOME\n\nyes. no.\nNo. Yes.\nYes.\n \nYes.\nx"]
    deduped_df = deduplicate_lines(documents(spark, texts), by_sentence=by_sentence)

    assert dict(collect_rows(deduped_df.select("doc_id", "text"))) == {
        0: texts[0],
        1: "\nNo. Yes.\nYes.\n \n",
    }


def test_matches_normalised_text_and_reports_original_offsets(spark):
    texts = [(2, "é\nTHE  ﬁrst line \nok\nthe first line"), (1, "the first line\nok\n")]
    deduped_df = deduplicate_lines(documents(spark, texts), min_chars=3).select(
        "doc_id", "text", "removed_spans"
    )

    spans = [
        {"start": 3, "end": 21},
        {"start": 21, "end": 24},
        {"start": 24, "end": 38},
    ]
    assert_same_rows(deduped_df, [(1, texts[1][1], []), (2, "é\n", spans)])


def test_deduplicates_paragraphs_by_custom_rank_with_nulls_last(spark):
    docs = documents(
        spark, ["a b\nc\n\nown", "a b\nc\n \n\nmine", "x\n\na\nb c", "a b\n"]
    )
    deduped_df = deduplicate_lines(
        docs, "paragraph", min_chars=1, rank=-F.nullif("doc_id", F.lit(0))
    )

    assert dict(collect_rows(deduped_df.select("doc_id", "text"))) == {
        0: "own",
        1: "mine",
        2: "x\n\na\nb c",
        3: "a b\n",
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark, chance):
    line = generate_text(chance, 20)
    long_line = generate_text(chance, 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, line),
        (20, line),
        (None, line),
        (21, f"{long_line}\n" + f"{line}\n" * 5_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "removed_spans", "first_doc"
    )
    deduped_df = deduplicate_lines(docs)

    expected = [(*row, 0) for row in rows[:-2]] + [
        (None, "", 1),
        (21, f"{long_line}\n", 5_000),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text", "n_spans"), expected)
    assert deduped_df.columns == [*docs.columns, "n_spans", "n_removed"]


def test_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="sentence"):
        deduplicate_lines(documents(spark, []), "sentence")
