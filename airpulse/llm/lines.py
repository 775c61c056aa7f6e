"""Fuzzy line deduplication by MinHash over character shingles.

Lines get one-permutation MinHash signatures, cut into bands.  Lines that share a band are
candidates; their exact Jaccard similarity decides, and connected lines form a component of
which one line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse.functions.ordering import checkpoint_dir
from airpulse.llm.common import body
from airpulse.llm.components import connected_components

#: Characters, a power of two.  One changed character breaks as many shingles, so short ones also link short lines.
SHINGLE = 4
SIMILARITY = 0.8
BANDS, ROWS = 12, 5
BINS = BANDS * ROWS
#: Bits of a line's sketch, a multiple of 64.
SKETCH_BITS = 256
SKETCH = [f"s{i}" for i in range(SKETCH_BITS // 64)]
#: Characters hashed at once; a longer line is hashed alone.
PIECE = 1 << 17
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
MIX = np.uint64(0x9E3779B97F4A7C15)


def normalized(line: str) -> str:
    """What is compared: the line in lower case with single spaces."""
    return " ".join(line.lower().split())


def _hashes(text: str) -> np.ndarray:
    """A 64-bit hash for every run of ``SHINGLE`` characters."""
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    width = 1
    while width < SHINGLE:  # doubling: the hash of 2n characters from those of n
        h = h[:-width] * MIX + h[width:]
        h ^= h >> np.uint64(29)
        width *= 2
    return h * MIX


def shingles(text: str) -> np.ndarray:
    """A 64-bit hash for every run of ``SHINGLE`` characters; a shorter text is padded to one run."""
    return _hashes(text.ljust(SHINGLE, "\0"))


def _distinct_shingles(lines: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The lines in pieces of about ``PIECE`` characters, hashed at once: first line, number of lines, and
    each line's distinct shingles in ascending order with the line's place in the piece."""
    padded = [x.ljust(SHINGLE, "\0") for x in lines]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    piece = np.cumsum(lengths) // PIECE
    cuts = [*np.flatnonzero(np.diff(piece, prepend=-1)).tolist(), len(lines)]
    for first, last in zip(cuts, cuts[1:]):
        h, ends = _hashes("".join(padded[first:last])), np.cumsum(lengths[first:last])
        inside = np.ones(ends[-1], bool)
        for k in range(1, SHINGLE):  # these runs reach into the next line
            inside[ends - k] = False
        h, counts = h[inside[: len(h)]], lengths[first:last] - SHINGLE + 1
        starts = np.cumsum(counts) - counts
        for start, count in zip(starts.tolist(), counts.tolist()):
            h[start : start + count].sort()
        new = np.append(True, h[1:] != h[:-1])
        new[starts] = True
        yield first, last - first, np.repeat(np.arange(last - first), counts)[new], h[new]


def bands(lines: list[str]) -> np.ndarray:
    """Band hashes of each line's signature: (line, band)."""
    if not lines:
        return np.zeros((0, BANDS), np.int64)
    signature = np.full(len(lines) * BINS, EMPTY)
    for first, _, line, h in _distinct_shingles(lines):
        # Bins follow the order of the hashes, so each bin's hashes stand together.
        cell = (first + line) * BINS + ((h >> np.uint64(40)) * np.uint64(BINS) >> np.uint64(24)).astype(np.int64)
        starts = np.flatnonzero(np.diff(cell, prepend=-1))
        signature[cell[starts]] = np.minimum.reduceat(h * MIX >> np.uint64(1), starts)
    signature = signature.reshape(-1, BINS)
    # An empty bin borrows from the next one in use, around the end, and adds the distance.
    places = np.arange(2 * BINS, dtype=np.int16)
    used = np.where(np.tile(signature != EMPTY, 2), places, np.int16(2 * BINS))
    source = np.minimum.accumulate(used[:, ::-1], axis=1)[:, ::-1][:, :BINS]
    signature = np.take_along_axis(signature, (source % BINS).astype(np.int64), axis=1) + (source - places[:BINS]).astype(np.uint64)
    grouped, keys = signature.reshape(-1, BANDS, ROWS), np.zeros((len(lines), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        keys = (keys ^ grouped[:, :, r]) * MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def sketches(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each line's number of distinct shingles, and for every bit whether an odd number of them falls on it."""
    sizes, words = np.zeros(len(lines), np.int64), np.zeros((len(lines), len(SKETCH)), np.int64)
    for first, n, line, h in _distinct_shingles(lines):
        sizes[first : first + n] = np.bincount(line, minlength=n)
        odd = np.bincount(line * SKETCH_BITS + (h % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=n * SKETCH_BITS) & 1
        words[first : first + n] = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(n, -1)
    return sizes, words


def sketch(text: str) -> tuple[int, list[int]]:
    """Size and sketch of a single line."""
    sizes, words = sketches([text])
    return int(sizes[0]), words[0].tolist()


def may_be_similar(a: str, b: str) -> Column:
    """False where the sketches (columns ``<a>.size``, ``<a>.s0`` ...) alone rule out ``SIMILARITY``.

    Sketches differ in no more bits than there are shingles in only one of the lines.
    """
    apart = sum(F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH)
    return apart * (1 + SIMILARITY) <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * (1 - SIMILARITY) + 1e-6


def _hash(line: str) -> int:
    return xxhash.xxh64_intdigest(line) - (1 << 63)


def _occurrences(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """A row for each line; bands stand at its first occurrence in a batch, blank lines have no hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                cut = [t.decode(errors="replace").split("\n") for t in batch.column(2).to_pylist()]
                at = pa.array(np.repeat(np.arange(len(cut)), [len(c) for c in cut]))
                lines, first = [normalized(x) for c in cut for x in c], {}
                hashes = [_hash(x) if x else None for x in lines]
                for i, h in enumerate(hashes):
                    if h is not None:
                        first.setdefault(h, i)
                found = dict(zip(first.values(), bands([lines[i] for i in first.values()]).tolist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array([i for c in cut for i in range(len(c))], pa.int32()), pa.array(hashes, pa.int64()),
                     pa.array([found.get(i) for i in range(len(lines))], pa.list_(pa.int64()))],
                    names=["row", "doc_id", "line_no", "line", "bands"],
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), body(text).alias("body"))
    return rows.mapInArrow(run, f"row bigint, doc_id {kind}, line_no int, line bigint, bands array<bigint>")


def _texts(docs: DataFrame, wanted: DataFrame, text: str) -> DataFrame:
    """(line, content, sketch) of the wanted lines, once each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                lines = {x for t in batch.column(0).to_pylist() for x in map(normalized, t.decode(errors="replace").split("\n")) if x}
                yield pa.RecordBatch.from_arrays([pa.array([_hash(x) for x in lines], pa.int64()), pa.array(list(lines), pa.string())], names=["line", "content"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, words = sketches(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes), *[pa.array(w) for w in words.T]], names=["line", "content", "size", *SKETCH])

    lines = docs.select(body(text).alias("body")).mapInArrow(run, "line bigint, content string")
    once = lines.join(wanted, "line", "left_semi").groupBy("line").agg(F.first("content").alias("content"))
    table = once.mapInArrow(count, "line bigint, content string, size bigint, " + ", ".join(f"{s} bigint" for s in SKETCH))
    return table.select("line", "content", F.struct("size", *SKETCH).alias("sketch"))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a Jaccard similarity of ``SIMILARITY`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, known = [], (None, None)
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if known[0] != x:
                    known = (x, np.unique(shingles(x)))
                p, q = known[1], np.unique(shingles(y))
                both = len(np.intersect1d(p, q, assume_unique=True)) if min(len(p), len(q)) >= SIMILARITY * max(len(p), len(q)) else 0
                good.append(both >= SIMILARITY * (len(p) + len(q) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    contents = texts.select("line", "content")
    with_a = pairs.join(contents.toDF("a", "text_a"), "a")
    return with_a.join(contents.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def line_components(occurrences: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """(node, root) of all lines that are linked to another, directly or in steps.

    Lines in a band are compared with the band's first four; then, where the rest of a band
    is not all connected, with its next 64 and so on.  So every pair of a band is either
    compared or already connected, and connected lines never write out their pairs.  Sketches
    travel with the lines of a band and rule out most pairs before any is written.
    """
    band = Window.partitionBy("band")
    rows = occurrences.where("bands is not null").select("line", F.explode("bands").alias("band"))
    members = (
        rows.withColumn("before", F.lag("line").over(band.orderBy("line"))).withColumn("low", F.min("line").over(band)).withColumn("high", F.max("line").over(band))
        .where("low < high and (before is null or before < line)").select("band", "line", F.col("line").alias("root")).checkpoint()
    )
    texts = _texts(docs, members.select("line").distinct(), text).checkpoint()
    members = members.join(texts.select("line", "sketch"), "line")
    links, roots, leaders = None, members.sparkSession.createDataFrame([], "node bigint, root bigint"), 4
    while True:
        placed = members.withColumn("place", F.row_number().over(band.orderBy("line")))
        leading = placed.where(F.col("place") <= leaders).select("band", F.col("line").alias("a"), F.col("root").alias("root_a"), F.col("place").alias("place_a"), F.col("sketch").alias("sketch_a"))
        near = placed.join(leading, "band").where("place > place_a and root != root_a").where(may_be_similar("sketch", "sketch_a"))
        pairs = near.select("a", F.col("line").alias("b")).distinct()
        found = _similar(pairs, texts).checkpoint()
        if not found.isEmpty():
            links = found if links is None else links.unionAll(found)
            roots = connected_components(links)
        rest = placed.where(F.col("place") > leaders).join(roots, F.col("line") == F.col("node"), "left").select("band", "line", "sketch", F.coalesce(roots["root"], "line").alias("root"))
        members = rest.withColumn("low", F.min("root").over(band)).withColumn("high", F.max("root").over(band)).where("low < high").drop("low", "high").checkpoint()
        if members.isEmpty():
            return roots
        leaders *= 16


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_lines, n_removed, removed (line numbers from 0).

    Of each component of equal or similar lines the one in the smallest doc_id, and there the
    first, stays; all others are listed as removed.  Blank lines are never removed and a null
    text is one blank line.  Rows without an id come first; repeated rows are separate
    documents.  Lines are told apart by a 64-bit hash.
    """
    checkpoint_dir(docs.sparkSession)
    lines = _occurrences(docs, doc_id, text).checkpoint()
    roots = line_components(lines, docs, text)
    placed = lines.drop("bands").join(roots, F.col("line") == F.col("node"), "left").select("row", "doc_id", "line_no", F.coalesce("root", "line").alias("component"))
    place = F.struct("doc_id", "row", "line_no")
    kept = placed.where("component is not null").groupBy("component").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = placed.join(kept, "component", "left").withColumn("gone", F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(place))
    return marked.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_lines"), F.array_sort(F.collect_list(F.when(F.col("gone"), F.col("line_no")))).alias("removed")
    ).select("doc_id", "n_lines", F.size("removed").cast("bigint").alias("n_removed"), "removed")


def without_lines(text: str = "text", removed: str = "removed"):
    """Expression for a text without its removed lines, on documents joined with ``repeated_lines``."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains(removed, i)), "\n")
