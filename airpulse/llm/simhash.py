"""SimHash near-duplicates: 64-bit fingerprints linked at a small Hamming distance.

Fingerprints are compared bit-sliced: 64 of them stand side by side as 64 bit planes, and
one word operation updates the distance of a fingerprint to all 64, held in carry-save
counters that overflow once the distance exceeds the radius.  A block is abandoned as soon
as all its counters have overflowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpulse.functions.ordering import checkpoint_dir
from airpulse.llm.common import arrow_batch, body, numbers, whole_groups
from airpulse.llm.components import connected_components

SEED = 42
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
#: A bucket with more fingerprints is compared in pairs of chunks of this size, one task each.
CHUNK = 4096


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Bits set in over half of the text's shingle hashes; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(g, SEED) for g in grams], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fp): the fingerprint of every row's whole text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), body(text).alias("body")).mapInArrow(run, f"doc_id {kind}, fp bigint")


def masks(radius: int, spare: int = 2) -> list[int]:
    """Bit masks of which at least one agrees on any two fingerprints within ``radius``.

    The 64 bits are cut into radius + spare blocks; up to ``radius`` differing bits leave
    ``spare`` blocks untouched, so each mask covers ``spare`` blocks.
    """
    blocks = radius + spare
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, spare)]


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i]; ``roots`` holds each row's smallest known partner."""
    while True:
        a, b = roots[a], roots[b]
        apart = a != b
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(shorter := roots[roots], roots):
            roots = shorter


def link_sorted(fps: np.ndarray, starts: np.ndarray, radius: int) -> np.ndarray:
    """For rows grouped into buckets, each row's root: links within ``radius`` inside a bucket, closed transitively."""
    n = len(fps)
    roots = np.arange(n)
    blocks = -(-n // 64)
    padded = np.zeros(blocks * 64, np.uint64)
    padded[:n] = fps
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(blocks, 64, 64)
    planes = np.packbits(np.ascontiguousarray(bits.transpose(2, 0, 1)), axis=-1, bitorder="little")
    planes = np.ascontiguousarray(planes).view(np.uint64).reshape(64, blocks)
    ends = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    width = max(1, radius.bit_length())
    first = (1 << width) - 1 - radius  # counters start here, so they overflow above the radius
    rows, step = np.arange(n), 0
    while True:
        at = rows // 64 + step
        more = at * 64 < ends[rows]
        rows, at = rows[more], at[more]
        if not len(rows):
            return roots
        low = np.maximum(rows + 1 - at * 64, 0).astype(np.uint64)
        high = np.minimum(ends[rows] - at * 64, 64).astype(np.uint64)
        over = ~np.where(high > low, (ONES >> (np.uint64(64) - np.maximum(high, 1))) & (ONES << np.minimum(low, 63)), np.uint64(0))
        live, block, mine = rows, at, fps[rows]
        counters = [np.full(len(rows), ONES if first >> k & 1 else 0, np.uint64) for k in range(width)]
        for plane in range(64):
            carry = planes[plane, block] ^ (np.uint64(0) - (mine >> np.uint64(plane) & np.uint64(1)))
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over = over | carry
            if plane % 8 == 7:
                open_ = over != ONES
                if not open_.all():
                    live, block, mine, over = live[open_], block[open_], mine[open_], over[open_]
                    counters = [c[open_] for c in counters]
                if not len(live):
                    break
        if len(live):
            hits = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            pair, lane = np.nonzero(hits)
            roots = _merge(roots, live[pair], block[pair] * 64 + lane)
        step += 1


def _starts(table: pa.Table) -> np.ndarray:
    cut = np.ones(table.num_rows, bool)
    columns = [numbers(table.column(c)) for c in ("way", "bucket", "i", "j")]
    cut[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return cut


def near_links(fps: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``radius`` bits, directly or in steps.

    ``fps`` has one column of distinct longs.  Every mask deals the fingerprints into
    buckets that agree on its bits; a bucket above ``CHUNK`` is dealt on as pairs of chunks.
    """
    (fp,) = fps.columns
    keyed = fps.select(
        F.col(fp).alias("fp"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("way"), F.col(fp).bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("bucket")) for i, m in enumerate(masks(radius))])).alias("k"),
    ).select("fp", "k.way", "k.bucket")
    large = keyed.groupBy("way", "bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CHUNK)
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    mine = F.pmod(F.xxhash64("fp"), chunks).cast("int")
    dealt = (
        keyed.join(large, ["way", "bucket"], "left")
        .withColumn("pairs", F.when(F.col("n").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), chunks - 1)))
        .select("fp", "way", "bucket", F.coalesce(mine, F.lit(0)).alias("c"), F.explode("pairs").alias("o"))
        .select("fp", "way", "bucket", F.least("c", "o").alias("i"), F.greatest("c", "o").alias("j"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, _starts):
            values = numbers(table.column("fp"))
            roots = link_sorted(values.view(np.uint64), starts, radius)
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            yield arrow_batch(a=values[linked], b=values[roots[linked]])

    keys = ["way", "bucket", "i", "j"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Rows whose fingerprints differ in ``radius`` bits or fewer are linked; component_id is
    the smallest doc_id reachable over links.  Texts that are null, empty or without words
    have fingerprint zero and are linked like any other.  Rows without a doc_id take part;
    component_id is null only where no row of the component has one.  Repeated rows are
    returned as often as they occur; an empty table gives no rows.  Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle, doc_id, text).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("lowest")).checkpoint()
    roots = connected_components(near_links(distinct.select("fp"), radius))
    placed = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "lowest", F.coalesce("root", "fp").alias("root"))
    named = placed.groupBy("root").agg(F.min("lowest").alias("component_id"))
    labels = placed.join(named, "root").select("fp", "component_id")
    return marked.join(labels, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate component, the one with the smallest id.

    A repeated doc_id stays once.  Rows without a doc_id cannot be told apart and all stay.
    """
    found = near_duplicates(docs, shingle, radius, doc_id, text)
    copies = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(doc_id)).distinct()
    rank = "_".join(["copy_no", *docs.columns])  # a name that no column has
    kept = docs.join(copies, doc_id, "left_anti").select(*docs.columns)
    numbered = kept.withColumn(rank, F.row_number().over(Window.partitionBy(doc_id).orderBy(doc_id)))
    return numbered.where(F.col(rank).eqNullSafe(1) | F.col(doc_id).isNull()).select(*docs.columns)
