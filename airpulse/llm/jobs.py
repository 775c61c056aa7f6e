"""One function per corpus job, taking (spark, data_dir) and reading <data_dir>/<table>.parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm import collocations, contamination, credentials, divergence, language_model, lines, mixing, neighbours, quality, rules, simhash, tokens, toxicity
from airpulse.llm.common import held_out, read_table


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should enter a mixture that lifts small languages."""
    return mixing.mixing_rates(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie inside a benchmark passage, and the items they come from."""
    found = contamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("items", "spans")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as written to and read back from entropy-coded token files."""
    path = tokens.new_folder(spark, "tokens")
    tokens.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_path())
    return tokens.read_tokens(spark, path)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    index = toxicity.learn(docs, labels, ~held_out("doc_id", 3, 1))
    return toxicity.toxicity(docs, index).select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", "predicted", "words", "examples")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that repeat, exactly or nearly, a line kept elsewhere."""
    return lines.repeated_lines(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other credentials in each document, told apart from copied examples."""
    return credentials.scan_secrets(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model of six sevenths of them."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"), held_out("doc_id", 7, 2))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    network = quality.learn(docs, labels, ~held_out("doc_id", 4, 2))
    return quality.quality(docs, network).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether learned quality rules keep it."""
    return rules.quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
