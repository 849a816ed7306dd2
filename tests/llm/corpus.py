"""Helpers for building small test corpora. All text, including the insults, is synthetic test data."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "ünï çödé 日本語 🙂 x\x0b\x00 É",
    "a" * 3_000,
    "\n\n\n",
]
INSULTS = ("nincompoop", "dunderhead", "blockhead", "ignoramus")
# Names that collide with the operators' internal columns, including a case variant, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "rank",
    "digest",
    "start",
    "count",
    "group",
    "node",
    "ids",
    "Score",
    "runs",
    "others",
    "a.b",
)


def documents(spark, texts, partitions=3):
    """Create a documents DataFrame from texts or (doc_id, text) tuples. Plain texts use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, "doc_id long, text string", rows, partitions)


def table(spark, schema, rows, partitions=3):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), schema
    )


def with_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "aeioulmnrst"
) -> str:
    """Generate random words from `alphabet`, grouped into ten-word sentences."""
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def insert_word(rng: random.Random, text: str, word: str) -> str:
    words = text.split(" ")
    words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def read_test_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_tables(data_dir, documents=(), labels=(), embeddings=()):
    string, int64 = pa.string(), pa.int64()
    tables = {
        "documents": (
            documents,
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            },
        ),
        "labels": (labels, {"doc_id": int64, "toxic": pa.int32()}),
        "embeddings": (
            embeddings,
            {"vec_id": int64, "embedding": pa.list_(pa.float32()), "label": pa.int32()},
        ),
    }
    for name, (rows, columns) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), pa.schema(columns)),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using a simple union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
