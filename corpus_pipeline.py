"""From raw documents to token files: each stage reads what the one before it kept.

``run(spark, data_dir)`` applies ``STAGES`` to the documents of a folder.  A stage takes
(spark, docs, data_dir) and returns a DataFrame, which is written and read back before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm import contamination, mixing, simhash, tokens, toxicity
from airpulse.llm.common import read_table
from airpulse.llm.jobs import tokenizer_path


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose nearest labelled examples are toxic."""
    labels = read_table(spark, data_dir, "labels")
    return toxicity.remove_toxic(docs, toxicity.learn(docs, labels, F.lit(True)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return contamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of small languages until the languages' tokens meet their target; drops none."""
    return mixing.mix(docs, read_table(spark, data_dir, "labels"))


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes token files in the shared folder and returns their index, one row for each document."""
    path = tokens.new_folder(spark, "tokens")
    tokens.write_tokens(docs, path, tokenizer_path())
    return tokens.read_tokens(spark, path)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_languages),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = tokens.new_folder(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
