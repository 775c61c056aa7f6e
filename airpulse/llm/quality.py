"""Text quality by a small byte-level convolutional network, trained and run in numpy.

The network reads every byte together with a flag that says whether the word before has the
same byte at the same place.  Learned filters of ``WIDTH`` bytes slide over the document in
steps of ``STRIDE``; their activations are averaged over overlapping chunks, the largest
average of each filter counts, and a logistic unit combines them into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.llm.common import body
from airpulse.llm.labelled import labelled_texts

#: Labelled documents that the network is trained on, at most.
EXAMPLES = 2500
EPOCHS = 6
WIDTH, STRIDE, FILTERS = 8, 4, 12
CHUNK = 64  # filter positions of a chunk, which starts every CHUNK / 2 positions
THRESHOLD = 0.7


def symbols(text: bytes) -> np.ndarray:
    """Bytes, plus 256 where the word before has the same byte at the same place; blanks fill the last filter step."""
    short = WIDTH - len(text)
    data = np.frombuffer(text + b" " * max(short, short % STRIDE), np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(data == 32) + 1, [len(data)]])
    lengths = np.diff(starts)
    back = np.repeat(np.concatenate([[0], lengths[:-1]]), lengths)
    same = (back > 1) & (data == data[np.arange(len(data)) - back])
    return data.astype(np.int64) + 256 * same


class ByteNetwork:
    """Filter weights by place and symbol, and the unit that combines the filters."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.filters = (random.standard_normal((WIDTH * 512, FILTERS)) * 0.1).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = (random.standard_normal(FILTERS) * 0.5).astype(np.float32)
        self.shift = np.zeros(1, np.float32)

    def _windows(self, text: bytes) -> np.ndarray:
        views = np.lib.stride_tricks.sliding_window_view(symbols(text), WIDTH)[::STRIDE]
        return views + np.arange(WIDTH) * 512

    def _activations(self, windows: np.ndarray) -> np.ndarray:
        total = self.filters[windows[:, 0]]
        for j in range(1, WIDTH):
            total += self.filters[windows[:, j]]
        return np.maximum(total + self.bias, 0)

    @staticmethod
    def _pooled(active: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Largest chunk average of each filter, the chunk's first position, and the chunk length."""
        size = min(CHUNK, len(active))
        firsts = np.unique(np.append(np.arange(0, len(active) - size + 1, CHUNK // 2), len(active) - size))
        sums = np.concatenate([np.zeros((1, active.shape[1])), np.cumsum(active, axis=0, dtype=np.float64)])
        means = (sums[firsts + size] - sums[firsts]) / size
        best = means.argmax(0)
        return means[best, np.arange(active.shape[1])], firsts[best], size

    def score(self, text: bytes) -> float:
        """Probability of label 1; long texts are read in pieces whose chunks overlap."""
        best, step = np.zeros(FILTERS), 1 << 20
        for at in range(0, max(len(text), 1), step):
            piece = text[at : at + step + (CHUNK - 1) * STRIDE + WIDTH]
            best = np.maximum(best, self._pooled(self._activations(self._windows(piece)))[0])
        return float(1 / (1 + np.exp(-np.clip(best @ self.out + self.shift[0], -30, 30))))

    def train(self, texts: list[bytes], labels: np.ndarray, seed: int = 0) -> None:
        """Adam over batches of whole documents."""
        random, batch, rate = np.random.default_rng(seed), 16, 0.01
        params = [self.filters, self.bias, self.out, self.shift]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        windows, step = [self._windows(t).astype(np.int16) for t in texts], 0
        for epoch in range(EPOCHS):
            order = random.permutation(len(texts))
            for at in range(0, len(order), batch):
                grads, some = [np.zeros_like(p) for p in params], order[at : at + batch]
                for i in some:
                    active = self._activations(windows[i])
                    pooled, where, size = self._pooled(active)
                    miss = 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.shift[0], -30, 30))) - labels[i]
                    grads[2] += miss * pooled
                    grads[3] += miss
                    for f in range(FILTERS):
                        on = where[f] + np.flatnonzero(active[where[f] : where[f] + size, f])
                        pull = miss * self.out[f] / size
                        grads[1][f] += pull * len(on)
                        grads[0][:, f] += pull * np.bincount(windows[i][on].ravel(), minlength=WIDTH * 512)
                step += 1
                for p, g, m, v in zip(params, grads, first, second):
                    g /= len(some)
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (1 - epoch / EPOCHS) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def learn(docs: DataFrame, labels: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text", quality: str = "quality") -> ByteNetwork:
    """Network trained on at most ``EXAMPLES`` labelled documents for which ``train`` (on ``labels``) is true."""
    sample = labelled_texts(docs, labels.where(train), F.col(quality), EXAMPLES, doc_id, text)
    rows = sorted(((str(r.example), bytes(r.body), float(r.value)) for r in sample.toLocalIterator()))
    network = ByteNetwork()
    if rows:
        network.train([r[1] for r in rows], np.array([r[2] for r in rows]))
    return network


def quality(docs: DataFrame, network: ByteNetwork, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``; ``predicted`` is 1 from ``THRESHOLD`` on.

    The whole text is read.  Null and empty texts are scored as blank ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(t) for t in batch.column(1).to_pylist()], dtype=float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))], names=["doc_id", "score", "predicted"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), body(text).alias("body")).mapInArrow(run, f"doc_id {kind}, score double, predicted int")
