import re
from itertools import combinations

import pytest
import xxhash

from tests.checking import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_test_table,
    reference_connected_components,
    table,
    with_conflicting_columns,
    insert_word,
)
from triplake.llm.queries import simhash_near_copies
from triplake.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    choose_segment_count,
    simhash_components,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def reference_components(fingerprints, max_distance=2):
    pairs = combinations(fingerprints.items(), 2)
    return reference_connected_components(
        fingerprints,
        [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance],
    )


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def test_sample_corpus_matches_all_pairs_comparison(spark, sample_dir):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in read_test_table(sample_dir, "documents")
    }
    components = reference_components(fingerprints)

    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(simhash_near_copies(spark, sample_dir), expected)


def test_incrementally_edited_texts_are_linked_transitively(spark, chance):
    texts = [generate_text(chance, 600)]
    for _ in range(80):
        texts.append(insert_word(chance, texts[-1], "new"))
    rows = list(zip(chance.sample(range(1_000), len(texts)), texts))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    components = reference_components(fingerprints)

    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in components.items()
    )
    assert_same_rows(
        simhash_components(documents(spark, rows)).drop("fingerprint"),
        list(components.items()),
    )


@pytest.mark.parametrize(
    ("max_distance", "segments"),
    [(0, 2), (1, 7), (2, 4), (2, 16), (2, 32), (2, 64), (3, 16)],
)
def test_grid_join_components_match_brute_force(spark, chance, max_distance, segments):
    values = {0, 2**64 - 1, *(chance.getrandbits(64) for _ in range(600))}
    values |= {
        value ^ sum(1 << bit for bit in chance.sample(range(64), chance.randint(1, 4)))
        for value in values
    }
    fingerprints = dict(enumerate(values))
    nodes_df = table(
        spark,
        "node long, fingerprint long",
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
    )

    edges = collect_rows(find_near_duplicate_edges(nodes_df, max_distance, segments))
    assert reference_connected_components(fingerprints, edges) == reference_components(
        fingerprints, max_distance
    )


def test_dense_cluster_edge_count_is_linear_in_cluster_size(spark):
    cluster = [1 << a | 1 << b for a, b in combinations(range(60), 2)]
    edges = collect_rows(
        find_near_duplicate_edges(
            table(spark, "node long, fingerprint long", list(enumerate(cluster))), 2, 16
        )
    )

    assert set(reference_connected_components(range(len(cluster)), edges).values()) == {
        0
    }
    assert len(edges) < 6 * len(cluster)


def test_segment_count_increases_with_corpus_size():
    assert [
        choose_segment_count(size, max_distance=2)
        for size in (0, 10**9, 10**10, 10**11)
    ] == [16, 16, 32, 64]


def test_redelivered_rows_are_deduplicated(spark, chance):
    first = generate_text(chance, 100)
    second = generate_text(chance, 100)
    rows = (
        [(1, first)] * 500
        + [(2, first)] * 500
        + [(3, second), (None, second), (None, second)]
    )

    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), [(1, first), *rows[-3:]]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, chance):
    long_text = generate_text(chance, 50_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (-5, long_text.upper()),
        (30, "two words"),
        (30, "two words"),
        (None, "one"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )
    components = reference_components(
        {doc_id: reference_fingerprint(text) for doc_id, text in rows[:-1]}
    )

    expected = [
        (doc_id, to_signed_int64(reference_fingerprint(text)), components.get(doc_id))
        for doc_id, text in rows
    ]
    assert_same_rows(simhash_components(docs_df), expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "component_id"),
        [(doc_id, "extra") for doc_id in (-5, 0, 3, 4, 5, 6, None)],
    )
