"""Mixing documents to target domain weights.

A naive Bayes classifier learned from labelled documents gives each document a soft
membership in every domain.  Projected gradient descent on a least-squares distance then
fits a rate for each document, so that the expected tokens of each domain meet their target.
The gradient depends on a document only through its membership, which is rounded to a grid;
so the descent runs over grid cells with their token totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.functions.ordering import checkpoint_dir
from airpulse.llm.common import WORD_BYTES, body, numbers
from airpulse.llm.labelled import labelled_texts

#: Labelled documents that the classifier is learned from, at most.
EXAMPLES = 4000
#: Words that the classifier knows, the most frequent ones.
WORDS = 20_000
#: Words of one text depend on each other; together they weigh as much as this many independent ones.
EVIDENCE = 30.0
GRID = 50
#: Grid cells that one task sums in a gradient step.
TASK_CELLS = 100_000
#: Share of its target by which a domain may miss it.
TOLERANCE = 5e-3
MAX_STEPS = 100


class DomainModel:
    """Domain posteriors of texts by naive Bayes over frequent words."""

    def __init__(self, domains: list[str], prior: np.ndarray, counts: dict[bytes, np.ndarray]):
        self.domains = domains
        self.prior = np.log((prior + 1) / (prior + 1).sum())
        self.rows = {w: i for i, w in enumerate(counts)}
        table = np.array([*counts.values(), np.zeros(len(domains))]).reshape(-1, len(domains)) + 0.1
        self.logs = np.log(table / table.sum(0))
        self.logs[-1] = 0

    def memberships(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Words of each text, and its posteriors in steps of 1/GRID, which add up to GRID."""
        n, raw, unknown = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(self.domains))), len(self.rows)
        for i, text in enumerate(texts):
            words = text.translate(WORD_BYTES).split()
            n[i] = len(words)
            ids = np.fromiter(map(self.rows.get, words, [unknown] * len(words)), np.int64, len(words))
            known = np.bincount(ids, minlength=unknown + 1)
            raw[i] = known @ self.logs * (EVIDENCE / max(EVIDENCE, len(words) - known[-1]))
        raw += self.prior
        p = np.exp(raw - raw.max(1, keepdims=True))
        p *= GRID / p.sum(1, keepdims=True)
        cells = np.floor(p)
        order = np.argsort(cells - p, axis=1, kind="stable")
        short = (GRID - cells.sum(1)).round().astype(int)
        cells[np.arange(len(texts))[:, None], order] += np.arange(len(self.domains)) < short[:, None]
        return n, cells.astype(np.int16)


def learn_domains(docs: DataFrame, labels: DataFrame, domain: str, doc_id: str = "doc_id", text: str = "text") -> DomainModel:
    """Classifier of the column ``domain`` of ``docs``, from at most ``EXAMPLES`` documents named in ``labels``."""
    checkpoint_dir(docs.sparkSession)
    named = docs.where(F.col(domain).isNotNull())
    sample = labelled_texts(named.withColumn(text, F.to_json(F.struct(F.col(domain).cast("string").alias("d"), F.coalesce(text, F.lit("")).alias("t")))), labels, F.lit(1), EXAMPLES, doc_id, text)
    texts = sample.select(F.from_json(F.col("body").cast("string"), "d string, t string").alias("x")).select("x.d", F.col("x.t").cast("binary").alias("body")).checkpoint()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1).to_pylist()):
                words = text.translate(WORD_BYTES).split()
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([i] * len(words), pa.int64())), pa.array(words, pa.binary())], names=["d", "word"])

    prior = {r.d: r["count"] for r in texts.groupBy("d").count().collect()}
    domains = sorted(prior)
    if not domains:  # one domain that holds everything
        return DomainModel(["all"], np.zeros(1), {})
    each = [F.count(F.when(F.col("d") == d, F.lit(1))).alias(f"n{k}") for k, d in enumerate(domains)]
    counted = texts.mapInArrow(split, "d string, word binary").groupBy("word").agg(F.count(F.lit(1)).alias("n"), *each)
    top = counted.orderBy(F.desc("n"), "word").drop("n").limit(WORDS).collect()
    return DomainModel(domains, np.array([prior[d] for d in domains], float), {bytes(r[0]): np.array(r[1:], float) for r in top})


def rates(cells: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """Rates of documents after the given gradient steps, from a rate of 1 each, projected to ``least`` or more."""
    p, rate = cells / GRID, np.ones(len(cells))
    for step in steps:
        rate = np.maximum(least, rate - p @ step)
    return rate


def fit_steps(memberships: DataFrame, domains: list[str], targets: dict[str, float] | None, power: float, least: float) -> list[np.ndarray]:
    """Gradient steps that bring the expected tokens of each domain to its target.

    Minimizes the squared misses, each relative to the domain's size, so a step of length 1
    is safe.  ``memberships`` has columns cells and n_words.  Without ``targets``, a domain's
    weight is its present share to the power ``power``, which lifts small domains.  The
    total is the smallest for which no domain has to shrink.
    """
    spark = memberships.sparkSession
    table = memberships.groupBy("cells").agg(F.sum("n_words").cast("double").alias("tokens")).checkpoint()
    table = table.coalesce(table.count() // TASK_CELLS + 1)  # each step is a job of its own, so few tasks
    names = [f"d{k}" for k in range(len(domains))]

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(domains))
            for batch in batches:
                cells = np.array(batch.column(0).to_pylist(), float).reshape(-1, len(domains))
                sums += (rates(cells, steps, least) * numbers(batch.column(1))) @ cells / GRID
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in sums], names=names)

        found = table.mapInArrow(run, ", ".join(f"{n} double" for n in names)).agg(*[F.sum(n) for n in names]).first()
        return np.array([x or 0.0 for x in found])

    now = totals([])
    if not now.sum():
        return []
    weight = np.array([targets.get(d, 0.0) for d in domains]) if targets else (now / now.sum()) ** power
    if not weight[now > 0].sum():
        return []
    weight = np.where(now > 0, weight, 0) / max(weight[now > 0].sum(), 1e-300)
    goal = weight * max((now / now.sum())[weight > 0] / weight[weight > 0], default=1.0) * now.sum()
    steps: list[np.ndarray] = []
    have, before = now, np.zeros(len(domains))
    # Where ``least`` keeps the targets out of reach, the nearest totals are found once they stand still.
    far = lambda a, b: (np.abs(a - b) / np.maximum(goal, 1)).max()  # by each domain's own size
    while len(steps) < MAX_STEPS and min(far(have, goal), 5 * far(have, before)) > TOLERANCE:
        steps.append((have - goal) / np.maximum(now, 1e-9))
        have, before = totals(steps), have
    return steps


def _copies(rate: np.ndarray, keys: list[bytes]) -> np.ndarray:
    """Whole copies with the rate as their mean; the same key always gets the same number."""
    chance = np.array([xxhash.xxh64_intdigest(k) / 2**64 for k in keys])
    return (np.floor(rate) + (chance < rate - np.floor(rate))).astype(np.int64)


def mixing_rates(docs: DataFrame, labels: DataFrame, domain: str = "lang", targets: dict[str, float] | None = None, power: float = 0.7, least: float = 1.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, membership, domains, rate, copies) for every row of ``docs``.

    ``rate`` is how often the mixture should hold the document on average, at least
    ``least`` (0 allows documents to go); ``copies`` is a whole number with that mean.  A
    null or empty text has no tokens and gets its rate from the domains' frequencies alone.
    Without labels there is a single domain and every rate is 1.
    """
    model = learn_domains(docs, labels, domain, doc_id, text)
    marked, steps = _fitted(docs, model, targets, power, least, doc_id, text)
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.array(batch.column(2).to_pylist(), float).reshape(batch.num_rows, -1)
            rate = rates(cells, steps, least)
            copies = _copies(rate, [str(i).encode() for i in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array((cells / GRID).tolist(), pa.list_(pa.float64())), pa.array(rate), pa.array(copies)],
                names=["doc_id", "n_words", "membership", "rate", "copies"],
            )

    out = marked.mapInArrow(run, f"doc_id {kind}, n_words bigint, membership array<double>, rate double, copies bigint")
    return out.withColumn("domains", F.array(*map(F.lit, model.domains)).cast("array<string>"))


def _fitted(docs: DataFrame, model: DomainModel, targets, power: float, least: float, doc_id: str, text: str) -> tuple[DataFrame, list[np.ndarray]]:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, cells = shared.value.memberships(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(cells.tolist(), pa.list_(pa.int16()))], names=["doc_id", "n_words", "cells"])

    kind = docs.schema[doc_id].dataType.simpleString()
    marked = docs.select(F.col(doc_id).alias("doc_id"), body(text).alias("body")).mapInArrow(run, f"doc_id {kind}, n_words bigint, cells array<smallint>").checkpoint()
    return marked, fit_steps(marked, model.domains, targets, power, least)


def mix(docs: DataFrame, labels: DataFrame, domain: str = "lang", targets: dict[str, float] | None = None, power: float = 0.7, least: float = 1.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every row repeated as often as ``mixing_rates`` says; all columns pass through."""
    model = learn_domains(docs, labels, domain, doc_id, text)
    _, steps = _fitted(docs, model, targets, power, least, doc_id, text)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name, at = docs.columns.index(doc_id), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(at).cast(pa.binary()).to_pylist()]
            copies = _copies(rates(shared.value.memberships(texts)[1], steps, least), [str(i).encode() for i in batch.column(name).to_pylist()])
            for i in range(0, len(texts), 1000):
                yield batch.take(pa.array(np.repeat(np.arange(i, min(i + 1000, len(texts))), copies[i : i + 1000])))

    return docs.mapInArrow(run, docs.schema)
