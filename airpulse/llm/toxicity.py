"""Toxicity by nearest labelled examples.

Labelled documents are held as TF-IDF vectors over the words that set toxic documents apart.
A document's nearest examples by exact cosine vote, weighted by closeness, on its score.
The examples stand in an inverted index whose blocks know their largest weight of each word,
so blocks that cannot reach the nearest ones found so far are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.functions.ordering import checkpoint_dir
from airpulse.llm.common import WORD_BYTES, body, keep_rows
from airpulse.llm.labelled import labelled_texts

#: Labelled documents that the index is learned from, at most.
EXAMPLES = 8000
#: A word enters the index if toxic examples hold it this many times as often as others do ...
LIFT = 4.0
#: ... and its chi-square with one degree of freedom is at least this.
CHI_SQUARE = 30.0
NEIGHBOURS = 15
THRESHOLD = 0.7
BLOCK = 64


def words(text: bytes) -> list[bytes]:
    """Words in lower case, accented letters included."""
    return text.decode(errors="replace").lower().encode().translate(WORD_BYTES).split()


class ExampleIndex:
    """Exact nearest examples by TF-IDF cosine, with block maxima to skip examples."""

    def __init__(self, vectors: dict, labels: dict, weights: dict[bytes, float], plain_rate: float):
        """vectors: word counts of each example; weights: inverse document frequency of each word;
        plain_rate: share of toxic ones among examples without any of the words."""
        self.idf, self.plain_rate = weights, plain_rate
        self.names = sorted(vectors, key=str)
        self.labels = np.array([labels[n] for n in self.names], dtype=float)
        postings: dict[bytes, list[tuple[int, float]]] = {}
        for i, name in enumerate(self.names):
            for word, weight in self.vector(vectors[name]).items():
                postings.setdefault(word, []).append((i, weight))
        self.blocks = -(-len(self.names) // BLOCK)
        self.postings = {}
        for word, rows in postings.items():
            at, weight = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
            cuts = np.searchsorted(at, np.arange(self.blocks + 1) * BLOCK)
            top = np.array([weight[a:b].max(initial=0) for a, b in zip(cuts, cuts[1:])])
            self.postings[word] = (at, weight, cuts, top)
        self.known: dict[frozenset, tuple] = {}

    def vector(self, counts: dict[bytes, int]) -> dict[bytes, float]:
        raw = {w: (1 + math.log(n)) * self.idf[w] for w, n in counts.items()}
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        return {w: v / norm for w, v in raw.items()}

    def nearest(self, query: dict[bytes, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of the largest cosine above zero, and the cosines; ties go to the earlier example."""
        parts = [(q, *self.postings[w]) for w, q in query.items() if w in self.postings]
        bound = sum((q * top for q, _, _, _, top in parts), np.zeros(self.blocks))
        best, scores = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(best) == k and bound[block] < scores[-1] - 1e-12:
                break
            dots = np.zeros(BLOCK)
            for q, at, weight, cuts, _ in parts:
                span = slice(cuts[block], cuts[block + 1])
                dots[at[span] - block * BLOCK] += q * weight[span]
            hit = np.flatnonzero(dots)
            best, scores = np.concatenate([best, hit + block * BLOCK]), np.concatenate([scores, dots[hit]])
            order = np.lexsort([best, -scores])[:k]
            best, scores = best[order], scores[order]
        return best, scores

    def score(self, text: bytes) -> tuple[float, list[bytes], list]:
        """Score, the words it rests on, and the nearest examples."""
        counts = Counter(filter(self.idf.__contains__, words(text)))
        if not counts:
            return self.plain_rate, [], []
        key = frozenset(counts.items())
        if key not in self.known:
            near, cosine = self.nearest(self.vector(counts), NEIGHBOURS)
            votes = cosine**4
            score = float((votes @ self.labels[near] + 0.01 * self.plain_rate) / (votes.sum() + 0.01))
            if len(self.known) > 50_000:
                self.known.clear()
            self.known[key] = (score, sorted(counts), [self.names[i] for i in near[:3]])
        return self.known[key]


def learn(docs: DataFrame, labels: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ExampleIndex:
    """Index of at most ``EXAMPLES`` labelled documents for which ``train`` (on ``labels``) is true."""
    checkpoint_dir(docs.sparkSession)
    sample = labelled_texts(docs, labels.where(train), F.col(toxic), EXAMPLES, doc_id, text)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2).to_pylist()):
                counts = Counter(words(text)) or {b"": 1}  # the empty word keeps examples without words
                one = pa.array([i] * len(counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(one), batch.column(1).take(one), pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                    names=["example", "value", "word", "n"],
                )

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sample.schema.fields[:2])
    table = sample.mapInArrow(counted, f"{kinds}, word binary, n bigint").checkpoint()
    all_examples = {r.example: r.value for r in table.select("example", "value").distinct().toLocalIterator()}
    total = len(all_examples)
    bad = sum(all_examples.values())
    good = total - bad
    t, c = F.sum("value"), F.count(F.lit(1)) - F.sum("value")
    lift = (t + 0.5) / (bad + 1) / ((c + 0.5) / (good + 1))
    chi = F.pow(t * good - c * bad, 2) * total / ((t + c) * (total - t - c) * max(bad * good, 1) + 1e-9)
    chosen = table.groupBy("word").agg(F.count(F.lit(1)).alias("df"), lift.alias("lift"), chi.alias("chi")).where((F.col("lift") >= LIFT) & (F.col("chi") >= CHI_SQUARE) & (F.length("word") > 0))
    vectors, weights = {}, {}
    for row in table.join(chosen, "word").toLocalIterator():
        weights[bytes(row.word)] = math.log((1 + total) / row.df)
        vectors.setdefault(row.example, {})[bytes(row.word)] = row.n
    plain = [v for e, v in all_examples.items() if e not in vectors]
    return ExampleIndex(vectors, all_examples, weights, sum(plain) / len(plain) if plain else 0.0)


def toxicity(docs: DataFrame, index: ExampleIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, predicted, words, examples) for every row of ``docs``.

    ``score`` is between 0 and 1; ``predicted`` is 1 from ``THRESHOLD`` on.  ``words`` and
    ``examples`` are the evidence: the words looked up and the nearest labelled documents.
    A text that is null, empty or without such words gets the share of toxic ones among
    labelled documents without them (0 if there are no labels).
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(t) for t in batch.column(1).to_pylist()]
            score, terms, near = ([f[i] for f in found] for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score, pa.float64()), pa.array([int(s >= THRESHOLD) for s in score], pa.int32()),
                 pa.array([[w.decode() for w in t] for t in terms], pa.list_(pa.string())), pa.array([[str(n) for n in x] for x in near], pa.list_(pa.string()))],
                names=["doc_id", "score", "predicted", "words", "examples"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), body(text).alias("body")).mapInArrow(
        run, f"doc_id {kind}, score double, predicted int, words array<string>, examples array<string>"
    )


def remove_toxic(docs: DataFrame, index: ExampleIndex, text: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``THRESHOLD`` or more; all columns pass through."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    return keep_rows(docs, lambda texts: np.array([shared.value.score(t)[0] < THRESHOLD for t in texts], dtype=bool), text)
