"""Corpus preprocessing pipeline: toxicity filtering, document and passage deduplication, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
return the `documents` schema and drop any extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import build_session
from triplake.llm import bpe
from triplake.llm.queries import (
    PASSAGE_WORDS,
    fit_language_mixture,
    build_toxicity_model,
)
from triplake.llm.simhash import drop_near_duplicates
from triplake.llm.suffix_dedup import remove_repeated_passages
from triplake.sources.dataset import read_table
from triplake.sources.scratch import staged

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Null and empty texts are kept. If there are no labels, all documents are kept.
    """
    docs = docs.select(*COLUMNS)
    return (
        build_toxicity_model(docs, sf_dir)
        .score(docs)
        .filter("predicted = 0")
        .select(*COLUMNS)
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each SimHash cluster.

    Rows with a null ID are kept. Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate passages of at least 400 bytes or more than 50 words.

    Documents left with no words by the removal are dropped.
    """
    deduped_df = remove_repeated_passages(
        docs.select(*COLUMNS), min_length=400, min_words=PASSAGE_WORDS
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the largest mixture matching the target weights, without replacement. Texts with no words are excluded."""
    docs = docs.select(*COLUMNS)
    return fit_language_mixture(docs, sf_dir, max_rate=1).resample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token `ids` and flag whether they decode to the original. Null text is treated as empty."""
    encoded_df = bpe.encode_and_decode(docs.select(*COLUMNS))
    round_trip = F.col("decoded") == F.coalesce("text", F.lit(""))
    n_tokens = F.size("ids").cast("long")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        n_tokens.alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_to_targets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token ids."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
