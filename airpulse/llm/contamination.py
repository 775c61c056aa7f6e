"""Benchmark decontamination: find and remove test passages that occur in training text.

A benchmark item is cut into windows of ``WINDOW`` consecutive words (an item of fewer words
is one window).  The windows' hashes go to every task; documents are scanned window by window
and each hash hit is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.functions.ordering import checkpoint_dir
from airpulse.llm.common import WORD_BYTES, body, keep_rows

WINDOW = 10
#: Benchmark text per broadcast; a larger benchmark is taken in slices, one pass each.
SLICE_BYTES = 32_000_000
FACTORS = np.power(np.uint64(0x9E3779B97F4A7C15), np.arange(1, WINDOW + 1, dtype=np.uint64))


def words(text: bytes) -> list[bytes]:
    """Words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


class WindowIndex:
    """Windows of benchmark items by length: hashes to search, words to verify, items to report."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            for i in range(max(len(ids) - WINDOW, 0) + 1 if ids else 0):
                owners = found.setdefault(tuple(ids[i : i + WINDOW]), set())
                if item is not None:
                    owners.add(item)
        self.tables = []
        for size in sorted({len(w) for w in found}):
            grams = [w for w in found if len(w) == size]
            table = np.array(grams, dtype=np.uint64)
            hashes = (table * FACTORS[:size]).sum(1, dtype=np.uint64)
            order = np.argsort(hashes, kind="stable")
            self.tables.append((size, hashes[order], table[order], [sorted(found[grams[i]]) for i in order]))

    def scan(self, tokens: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside an occurring window, and the items such windows come from."""
        n = len(tokens)
        hit, items = np.zeros(n, bool), set()
        ids = np.fromiter(map(self.numbers.get, tokens, [0] * n), np.uint64, n)
        gaps = np.concatenate([[0], np.cumsum(ids == 0)])
        for size, hashes, table, owners in self.tables:
            at = np.flatnonzero(gaps[size:] == gaps[:-size]) if n >= size else []
            if not len(at):
                continue
            seen = ids[at[:, None] + np.arange(size)]
            keys = (seen * FACTORS[:size]).sum(1, dtype=np.uint64)
            row, last = np.searchsorted(hashes, keys), np.searchsorted(hashes, keys, side="right")
            found = row < last
            at, seen, row, last = at[found], seen[found], row[found], last[found]
            while len(at):  # windows that share a hash stand side by side
                same = (table[row] == seen).all(1)
                for i in np.unique(row[same]):
                    items.update(owners[i])
                for k in range(size):
                    hit[at[same] + k] = True
                row = row + 1
                more = row < last
                at, seen, row, last = at[more], seen[more], row[more], last[more]
        return hit, items


def index_slices(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[WindowIndex]:
    """The benchmark's windows as indexes of bounded size, one at a time."""
    table = benchmark.select(F.col(item_id).cast("string").alias("item"), body(text).alias("body")).distinct()
    total = table.agg(F.sum(F.length("body"))).first()[0] or 0
    slices = total // SLICE_BYTES + 1
    for k in range(slices):
        part = table.where(F.pmod(F.xxhash64("item", "body"), F.lit(slices)) == k)
        yield WindowIndex([(r.item, bytes(r.body)) for r in part.toLocalIterator()])


def _spans(hit: np.ndarray) -> list[int]:
    """Bounds of the runs of hit words: start, end, start, end ..."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).tolist()


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items, spans.

    A document word inside any occurrence of a benchmark window is hit.  ``items`` are the
    ids of the items with occurring windows, sorted as strings; ``spans`` are the bounds of
    the runs of hit words.  Null and empty texts have no words and no hits; an empty
    benchmark hits nothing.  Repeated items count once; an item without an id hits words
    but is not listed.  Repeated documents are returned as often as they occur.
    """
    checkpoint_dir(docs.sparkSession)
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()
    marked = docs.select(
        F.col(doc_id).alias("doc_id"), body(text).alias("body"), F.lit(0).cast("bigint").alias("n_words"),
        F.lit(None).cast("array<bigint>").alias("spans"), F.lit(None).cast("array<string>").alias("items"),
    )
    schema = f"doc_id {kind}, body binary, n_words bigint, spans array<bigint>, items array<string>"

    def scanned(shared, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                out = []
                for text, before, known in zip(*(batch.column(i).to_pylist() for i in (1, 3, 4))):
                    tokens = words(text)
                    hit, items = index.scan(tokens)
                    for a, b in zip((before or [])[::2], (before or [])[1::2]):
                        hit[a:b] = True
                    out.append((len(tokens), _spans(hit), sorted(items.union(known or []))))
                kept = pa.nulls(len(out), pa.binary()) if last else batch.column(1)
                n, spans, items = ([r[i] for r in out] for i in range(3))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), kept, pa.array(n, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                    names=batch.schema.names,
                )

        return run

    ahead = index_slices(benchmark)
    index = next(ahead)
    while index is not None:
        following = next(ahead, None)
        marked = marked.mapInArrow(scanned(spark.sparkContext.broadcast(index), following is None), schema)
        if following is not None:
            marked = marked.checkpoint()
        index = following
    n_hit = F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "items", "spans",
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents in which a benchmark window occurs; all columns pass through."""
    for index in index_slices(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        docs = keep_rows(docs, lambda texts, shared=shared: np.array([not shared.value.scan(words(t))[0].any() for t in texts], dtype=bool), text)
    return docs
