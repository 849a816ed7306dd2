"""Tests for the pipeline on a synthetic corpus, and for the queries with empty tables and task failures."""

import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from tests.checking import assert_same_rows, collect_rows
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
    insert_word,
    write_tables,
)
from triplake.concurrency import map_concurrently
from triplake.llm import queries
from triplake.llm.line_dedup import deduplicate_lines
from triplake.llm.simhash import simhash_components
from triplake.llm.suffix_dedup import remove_repeated_passages
from triplake.llm.token_files import read_token_files, write_token_files
from triplake.sources.dataset import read_table
from triplake.sources.scratch import new_scratch_path, staged

LETTERS = {"en": "aeioulmnrst", "de": "äöübcdfg", "fr": "éèêhjkp", "es": "ñíóvwxyz"}
QUERIES = [
    queries.repeated_lines_removed,
    queries.mixing_rates,
    queries.toxicity_scores,
    queries.stored_token_ids,
    queries.simhash_near_copies,
    queries.language_model_scores,
    queries.embedding_near_copies,
    queries.quality_outliers,
    queries.repeated_passages_removed,
    queries.bpe_round_trip,
    corpus_pipeline.run,
]


def test_each_stage_affects_only_expected_documents(spark, chance, tmp_path):
    languages = dict(enumerate(list(LETTERS) * 100))
    texts = {
        doc_id: generate_text(chance, 120, LETTERS[language])
        for doc_id, language in languages.items()
    }
    toxic = {
        1_000 + i: insert_word(chance, generate_text(chance, 120), word)
        for i, word in enumerate(INSULTS * 12)
    }
    passage = generate_text(chance, 100)
    duplicates = {2_000: texts[0], 2_001: texts[0].upper()}
    overlapping = {
        3_000: f"{generate_text(chance, 90)}<{passage}>",
        3_001: f"{generate_text(chance, 90)}[{passage}]",
        3_002: passage,
    }
    edge_cases = dict(
        enumerate(
            [*EDGE_CASE_TEXTS[:6], generate_text(chance, 30_000, LETTERS["es"])], 4_000
        )
    )
    texts |= toxic | duplicates | overlapping | edge_cases
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": languages.get(doc_id),
            "n_chars": len(text or ""),
        }
        for doc_id, text in texts.items()
    ]
    rows += [{"doc_id": None, "text": "no id"}] * 2 + [rows[5]]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic)}
        for doc_id in texts
        if doc_id < 1_040
    ] + [{"doc_id": 4_000}]
    data_dir = write_tables(tmp_path, rows, labels)

    docs, outputs = read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, data_dir, "documents").dtypes
        docs = staged(
            stage(
                spark,
                with_conflicting_columns(docs, "predicted", "n_removed"),
                data_dir,
            )
        )
        outputs.append({row.doc_id: row for row in docs.collect()})
    non_toxic, near_deduped, passage_deduped, mixed, tokenized = outputs

    assert set(non_toxic) == {None, *texts} - set(toxic)
    assert set(non_toxic) - set(near_deduped) == {*duplicates, 4_001, 4_002}
    assert set(near_deduped) - set(passage_deduped) == {3_002}
    changed = {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in passage_deduped.items()
        if row != near_deduped[doc_id]
    }
    assert changed == {
        doc_id: (remaining := texts[doc_id].replace(passage, ""), len(remaining))
        for doc_id in (3_000, 3_001)
    }
    assert mixed.items() <= passage_deduped.items()
    for language, weight in queries.TARGET_WEIGHTS.items():
        if language != "es":
            num_sampled = sum(row.lang == language for row in mixed.values())
            assert num_sampled == pytest.approx(
                100 * weight / queries.TARGET_WEIGHTS["en"], abs=15
            )
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert {doc_id: row.ids for doc_id, row in tokenized.items()} == {
        doc_id: reference_tokenizer.encode(row.text).ids
        for doc_id, row in mixed.items()
    }
    assert all(row.round_trip for row in tokenized.values())


def test_removes_duplicate_passages_over_50_words_regardless_of_byte_length(
    spark, chance, tmp_path
):
    passage = generate_text(chance, 51)
    short_passage = generate_text(chance, 50)
    unspaced = generate_text(chance, 120).replace(" ", "")
    texts = [
        f"a {passage} b",
        f"c\n{passage}\nd",
        passage,
        f"e {short_passage} f",
        f"g {short_passage} h",
    ]
    texts += [f"<{unspaced}>", f"[{unspaced}]"]
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, rows)
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )

    assert len(passage) < 400 <= len(unspaced)
    expected = {0: "a  b", 1: "c\n\nd", 3: texts[3], 4: texts[4], 5: "<>", 6: "[]"}
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected.items()],
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)

    assert map_concurrently(
        spark, lambda query: collect_rows(query(spark, data_dir)), QUERIES
    ) == [[]] * len(QUERIES)


def test_held_out_labels_do_not_affect_toxicity_scores(spark, chance, tmp_path_factory):
    rows = [
        {
            "doc_id": doc_id,
            "text": insert_word(
                chance, generate_text(chance, 20), INSULTS[0] * (doc_id % 4 == 0)
            ),
        }
        for doc_id in range(100)
    ]
    held_out_ids = {
        doc_id
        for (doc_id,) in spark.range(100)
        .toDF("doc_id")
        .filter(queries.held_out(5))
        .collect()
    }

    def compute_scores(flipped_ids):
        labels = [
            {
                "doc_id": doc_id,
                "toxic": int((doc_id % 4 == 0) != (doc_id in flipped_ids)),
            }
            for doc_id in range(100)
        ]
        return collect_rows(
            queries.toxicity_scores(
                spark, write_tables(tmp_path_factory.mktemp("labels"), rows, labels)
            )
        )

    assert_same_rows(
        compute_scores(flipped_ids=held_out_ids), compute_scores(flipped_ids=())
    )


def test_task_retries_after_emitting_rows_do_not_change_results(spark, chance):
    lines = [generate_text(chance, 80) for _ in range(30)]
    docs = documents(
        spark, ["\n".join(chance.choices(lines, k=2)) for _ in range(20)] * 2
    )

    def emit_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor went away")

    def round_trip_token_files(df):
        write_token_files(df, path := new_scratch_path(spark), end_id=0)
        return read_token_files(spark, path)

    def assert_retry_safe(operator):
        assert_same_rows(
            operator(docs.mapInArrow(emit_then_fail_first_attempt, docs.schema)),
            operator(docs),
        )

    map_concurrently(
        spark,
        assert_retry_safe,
        [
            deduplicate_lines,
            simhash_components,
            remove_repeated_passages,
            round_trip_token_files,
        ],
    )
