"""Queries that run each operator with its production settings on the full tables of a data directory.

The directory contains `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels` (`doc_id`, `toxic`) for
human-reviewed documents, and `embeddings` (`vec_id`, `embedding`, `label`).
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import bpe
from triplake.llm.batches import binary_array, flatten_lists
from triplake.llm.context_mixing import train_context_mixer
from triplake.llm.domains import train_domain_classifier
from triplake.llm.embedding_dedup import embedding_components
from triplake.llm.frames import left_join_results, document_key, with_computed_columns
from triplake.llm.line_dedup import deduplicate_lines
from triplake.llm.mixing import Mixture, fit_mixture
from triplake.llm.quality_rules import evaluate_quality
from triplake.llm.simhash import simhash_components
from triplake.llm.spans import total_span_length, spans_or_empty
from triplake.llm.suffix_dedup import remove_repeated_passages, find_repeated_word_spans
from triplake.llm.token_files import read_token_files, write_token_files
from triplake.llm.toxicity import ToxicityModel, train_toxicity
from triplake.llm.unigram import compute_unigram_scores
from triplake.operators.lookup import prepare_stored_lookup
from triplake.sources.dataset import read_table
from triplake.sources.scratch import new_scratch_path

TARGET_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}
# Sequences of more than 50 words don't repeat by chance, even when they are shorter than 400 bytes.
PASSAGE_WORDS = 51


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and sentence runs across the corpus, returning each document's text and removed spans."""
    deduplicated = deduplicate_lines(
        read_table(spark, data_dir, "documents"), "line", by_sentence=True
    )
    return deduplicated.select(
        "doc_id", "text", "n_spans", "n_removed", "removed_spans"
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and its sampling rate and copy count for the target weights."""
    docs = read_table(spark, data_dir, "documents")
    mixture = fit_language_mixture(docs, data_dir, max_rate=4)
    posterior_columns = [
        F.col("posteriors")[i].alias(f"p_{name}")
        for i, name in enumerate(mixture.classifier.domains)
    ]
    return mixture.assign(docs).select(
        "doc_id", "source", "n_tokens", *posterior_columns, "rate", "n_copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = build_toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", held_out(5).alias("held_out"), "score", "predicted", "worst_word"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read them back, returning each document's offset, token count and checksum."""
    path = new_scratch_path(spark)
    write_token_files(read_table(spark, data_dir, "documents"), path, end_id=0)
    stored = read_token_files(spark, path, packed=True)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest `doc_id` in its near-duplicate cluster."""
    components = simhash_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under the context-mixing and unigram models, with a 10% holdout set."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(10).alias("held_out"), "text"
    )
    docs, train_docs = docs.withColumn("doc", document_key()), docs.filter(
        "NOT held_out"
    )
    # Score in two passes: in a single pass, every task would hold both models, in two Python workers.
    mixer_scores = (
        train_context_mixer(train_docs)
        .score(docs)
        .select("doc", "score", "bits_per_byte")
    )
    scored = left_join_results(
        compute_unigram_scores(docs, train_docs),
        F.col("doc"),
        mixer_scores.dropDuplicates(["doc"]),
        row_bytes=96,
    )
    unigram_columns = ("n_tokens", "n_known", "train_tokens", "base_score")
    return scored.select(
        "doc_id", "held_out", *unigram_columns, "score", "bits_per_byte"
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near-duplicates with the same label, and the first vector in its cluster."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, returning per-document counts and a digest of the remaining text.

    Duplicate passages of more than 50 words can be under 400 bytes, so they are also reported: `word_spans` holds their
    byte offsets in the original text, and `n_word_spans` and `n_word_span_bytes` their count and total size. They are
    detected independently of the 400-byte substrings, may overlap them, and don't affect the other columns.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(
        docs.withColumn("doc", document_key()), min_length=400
    )
    count_columns = ("n_bytes", "n_removed", "n_spans")
    digests = deduplicated.select(
        "doc", "doc_id", *count_columns, F.sha2("kept_bytes", 256).alias("kept_sha256")
    )
    passages = find_repeated_word_spans(docs, PASSAGE_WORDS)
    joined = left_join_results(
        digests, F.col("doc"), passages, 96 + 32 * F.size("spans")
    )
    spans = spans_or_empty("spans")
    return joined.select(
        "doc_id",
        *count_columns,
        "kept_sha256",
        F.size(spans).cast("long").alias("n_word_spans"),
        total_span_length(spans).alias("n_word_span_bytes"),
        spans.alias("word_spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the digests of its token ids and decoded text."""
    tokenised = bpe.encode_and_decode(read_table(spark, data_dir, "documents"))
    tokenised = with_computed_columns(
        tokenised, F.col("ids"), _ids_sha256, "ids_sha256 string"
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return tokenised.select(
        "doc_id", n_tokens, "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents that have labels in `data_dir`, excluding the 20% holdout set."""
    return train_toxicity(
        _join_labels(docs.select("doc_id", "text"), data_dir).filter(~held_out(5))
    )


def fit_language_mixture(docs: DataFrame, data_dir: str, max_rate: float) -> Mixture:
    """Fit sampling rates to `TARGET_WEIGHTS`. `lang` is trusted only for reviewed documents and predicted for the rest."""
    labelled = _join_labels(
        docs.select("doc_id", "text", F.col("lang").alias("domain")), data_dir
    )
    return fit_mixture(
        docs,
        train_domain_classifier(labelled, list(TARGET_WEIGHTS)),
        TARGET_WEIGHTS,
        max_rate=max_rate,
    )


def held_out(n_buckets: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets == 0


def _join_labels(docs: DataFrame, data_dir: str) -> DataFrame:
    labels = read_table(docs.sparkSession, data_dir, "labels").select("doc_id", "toxic")
    return docs.join(prepare_stored_lookup(labels), "doc_id")


def _ids_sha256(lists: pa.ListArray) -> list[list[str]]:
    """Compute the SHA-256 of each list of token ids, packed as little-endian uint32."""
    ids, offsets = flatten_lists(lists)
    packed = binary_array(ids.to_numpy().astype("<u4"), offsets)
    return [[hashlib.sha256(data).hexdigest() for data in packed.to_pylist()]]
