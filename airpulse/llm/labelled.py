"""Bounded samples of labelled documents, the only rows that classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.llm.common import body


def labelled_texts(docs: DataFrame, labels: DataFrame, value: Column, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(example, value, body) of at most ``limit`` labelled documents, chosen by a hash of their id.

    ``value`` is computed on ``labels``; rows where it or the id is null are left out, and of
    repeated ids one label counts.  ``limit`` also bounds what the join broadcasts.
    """
    chosen = (
        labels.select(F.col(doc_id).alias("example"), value.alias("value")).dropna()
        .groupBy("example").agg(F.max("value").alias("value"))
        .orderBy(F.xxhash64(F.col("example").cast("string")), "example").limit(limit)
    )
    texts = docs.select(F.col(doc_id).alias("example"), body(text).alias("body"))
    return texts.join(F.broadcast(chosen), "example").select("example", "value", "body")
