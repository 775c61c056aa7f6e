"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform) turns each
unit vector; its bucket in a table is the signed axis it lies nearest to.  A query looks into
the buckets of its nearest few axes in every table, and all vectors found there are ranked by
their exact distance.  Large tables join several axes into smaller buckets, as far as a few
queries with known neighbours show that these are still found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse.functions.ordering import checkpoint_dir
from airpulse.llm.common import numbers, whole_groups

TABLES = 10
PROBES = 12
#: Buckets hold about this many vectors: each further hash of a table divides them by the number of axes.
BUCKET = 4096
#: Joined hashes must find this share of the true neighbours of so many sampled queries.
RECALL, SAMPLE = 0.98, 200
#: A bucket with more vectors is ranked in parts of this size, one task each.
PART = 8192


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows of ``x``, as long as a power of two, after one round for each row of ``signs``."""
    n, d = x.shape
    for sign in signs:
        x, half = x * sign, 1
        while half < d:
            pair = x.reshape(n, -1, 2, half)
            x = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(n, d)
            half *= 2
        x /= math.sqrt(d)
    return x


def buckets(vectors: np.ndarray, hashes: int, probes: int, seed: int = 0) -> np.ndarray:
    """Buckets by (vector, table, probe), nearest first; a table joins ``hashes`` axes into one number."""
    n, width = vectors.shape
    d = 1 << max(width - 1, 1).bit_length()
    unit = np.zeros((n, d))
    unit[:, :width] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    random, each = np.random.default_rng(seed), min(2 * d, math.ceil(probes ** (1 / hashes)))
    out = np.zeros((n, TABLES, each**hashes), np.int64)
    for table in range(TABLES):
        axes = []
        for _ in range(hashes):
            turned = rotate(unit, random.choice([-1.0, 1.0], (3, d)))
            axes.append(np.argsort(-np.hstack([turned, -turned]), axis=1, kind="stable")[:, :each])
        for k, choice in enumerate(product(range(each), repeat=hashes)):
            for axis, c in zip(axes, choice):
                out[:, table, k] = out[:, table, k] * 2 * d + axis[:, c]
    return out


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _deal(vectors: DataFrame, hashes: int, probes: int) -> DataFrame:
    """A row for each bucket of each vector; ``probes`` 0 puts all into a single one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                n = batch.num_rows
                x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
                keys = buckets(x, hashes, probes) if probes else np.zeros((n, 1, 1), np.int64)
                table = np.broadcast_to(np.arange(keys.shape[1])[None, :, None], keys.shape)
                at = pa.array(np.repeat(np.arange(n), keys[0].size))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(table.ravel().astype(np.int32)), pa.array(keys.ravel())], names=["id", "vector", "table", "bucket"])

    return vectors.select("id", "vector").mapInArrow(run, "id bigint, vector array<double>, table int, bucket bigint")


def _starts(table: pa.Table) -> np.ndarray:
    cut = np.ones(table.num_rows, bool)
    columns = [numbers(table.column(c)) for c in ("table", "bucket", "part")]
    cut[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return cut


def _search(queries: DataFrame, index: DataFrame, k: int, hashes: int, probes: int) -> DataFrame:
    """(query_id, vec_id, score): in each bucket a query's k nearest of ``index`` but itself, at least."""
    dealt = _deal(index, hashes, min(probes, 1))
    large = dealt.groupBy("table", "bucket").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    stored = dealt.join(large, ["table", "bucket"], "left").select("table", "bucket", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), F.lit(False).alias("asks"), "id", "vector")
    asked = _deal(queries, hashes, probes).join(large, ["table", "bucket"], "left").select(
        "table", "bucket", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(True).alias("asks"), "id", "vector"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, _starts):
            rows = rows.combine_chunks()
            ids, asks = numbers(rows["id"]), numbers(rows["asks"]).astype(bool)
            x = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            found = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0)]]
            for a, b in zip(starts, [*starts[1:], len(ids)]):
                there, all_asking = a + np.flatnonzero(~asks[a:b]), a + np.flatnonzero(asks[a:b])
                for asking in np.array_split(all_asking, len(all_asking) // 256 + 1):
                    if not len(there) or not len(asking):
                        continue
                    near = (x[there] ** 2).sum(1) - 2 * x[asking] @ x[there].T
                    near[ids[asking][:, None] == ids[there]] = np.inf
                    last = np.partition(near, min(k, len(there)) - 1, axis=1)[:, [min(k, len(there)) - 1]]
                    # Rounding of the fast form must not decide: take all that may tie with the last.
                    q, t = np.nonzero((near <= last + 1e-9 * (1 + np.abs(last))) & np.isfinite(near))
                    found.append([ids[asking[q]], ids[there[t]], np.sqrt(((x[asking[q]] - x[there[t]]) ** 2).sum(1))])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    keys = ["table", "bucket", "part"]
    near = stored.unionByName(asked).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "query_id bigint, vec_id bigint, score double")
    return near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))


def _hashing(queries: DataFrame, index: DataFrame, k: int, hashes: int, probes: int) -> tuple[int, int]:
    """Hashes to join in a table, ``hashes`` at most, and the probes with which they reach ``RECALL``.

    A single hash has large buckets, of which ``probes`` cover a good part at any table size.
    """
    if hashes == 1:
        return 1, probes
    some = queries.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).checkpoint()
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    true = _search(some, index, k, 1, 0).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    pairs = true.join(some.toDF("query_id", "x"), "query_id").join(index.toDF("vec_id", "y"), "vec_id").select("x", "y").collect()
    if pairs:
        x, y = (np.array([p[c] for p in pairs]) for c in ("x", "y"))
        for joined in range(hashes, 1, -1):
            there = buckets(y, joined, 1)
            for more in (probes, 4 * probes, 16 * probes):
                if (buckets(x, joined, more) == there).any(axis=(1, 2)).mean() >= RECALL:
                    return joined, more
    return 1, probes


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, probes: int = PROBES, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest of all other rows found, nearest first.

    ``score`` is the Euclidean distance of the vectors as given, in double precision; ties go
    to the smaller id.  Rows without an id and vectors that are null, zero, not finite or not
    of the most common length take no part.  A repeated id counts once.  Of equal vectors only
    the k + 1 smallest ids can be among the nearest, so only those are searched.  A query for
    which the buckets hold too few others is compared with all.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    table = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    table = table.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    common = table.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    table = table.where(F.size("vector") == (common[0] if common else 0))
    table = table.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")).checkpoint()
    copies = Window.partitionBy("vector").orderBy("id")
    index = table.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).select("id", "vector").checkpoint()
    queries, total = table.where("asks"), index.count()
    axes = 2 << max((common[0] if common else 2) - 1, 1).bit_length()
    hashes = max(1, math.ceil(math.log(max(total, 1) / BUCKET, axes) - 0.5)) if total else 1
    found = _search(queries, index, k, *_hashing(queries, index, k, hashes, probes)).checkpoint()
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, max(total - 1, 0))).select(F.col("query_id").alias("id"))
    short = queries.join(enough, "id", "left_anti").checkpoint()
    if not short.isEmpty():
        found = found.unionByName(_search(short, index, k, 1, 0)).distinct()
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
