"""Hidden Markov language model over words, trained by Baum-Welch and scored by forward recursion.

Hidden states emit the ``SYMBOLS`` most frequent words or a class of rare words (by their last
letters); within its class a rare word has its share of the corpus counts.  Every round of
Baum-Welch sums expected counts over all training text.  A document's probability comes from
the scaled forward recursion over its whole sequence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.functions.ordering import checkpoint_dir
from airpulse.llm.common import body, numbers

STATES = 8
SYMBOLS = 8192
CLASSES = 256
ROUNDS = 6
#: Training reads text in segments of this many tokens, side by side.
SEGMENT = 64
#: Words that make up at least this share of all tokens are sent to every task: as many as its inverse at most.
COMMON = 1 / 2_000_000
PAD = SYMBOLS + CLASSES
END = b" "  # no word holds a space


def _keys(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)


def _classes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh32_intdigest(w[-3:]) % CLASSES for w in words], np.int16)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, class, n): tokens of all texts in column body by a 64-bit hash, the end token included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter({END: batch.num_rows})
            for text in batch.column(0).to_pylist():
                counts.update(text.lower().split())
            words = list(counts)
            yield pa.RecordBatch.from_arrays([pa.array(_keys(words)), pa.array(_classes(words)), pa.array(list(counts.values()), pa.int64())], names=["word", "class", "n"])

    return docs.select("body").mapInArrow(run, "word bigint, class smallint, n bigint").groupBy("word", "class").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Counts of common words, their symbols, and the totals of each class of rare words."""

    def __init__(self, words: np.ndarray, classes: np.ndarray, counts: np.ndarray, class_tokens: np.ndarray, class_words: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        first = np.lexsort([self.words, -self.counts])[:SYMBOLS]
        self.symbols = np.full(len(words), -1, np.int32)
        self.symbols[first] = np.arange(len(first))
        tokens, kinds = class_tokens.copy(), class_words.copy()
        np.subtract.at(tokens, classes[order][first], self.counts[first])
        np.subtract.at(kinds, classes[order][first], 1)
        self.rare = np.log10(tokens + kinds + 1.0)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, counts (-1: not a common word) and symbols of distinct words."""
        keys = _keys(words)
        at = np.minimum(np.searchsorted(self.words, keys), max(len(self.words) - 1, 0))
        known = self.words[at] == keys if len(self.words) else np.zeros(len(keys), bool)
        counts, symbols = np.full(len(keys), -1, np.int64), np.full(len(keys), -1, np.int32)
        counts[known], symbols[known] = self.counts[at[known]], self.symbols[at[known]]
        return keys, counts, np.where(symbols < 0, SYMBOLS + _classes(words), symbols)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Symbols of every text, what common words add to its sums, and the hashes of all other words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                numbered: dict[bytes, int] = {}
                ids = [np.array([numbered.setdefault(w, len(numbered)) for w in [*t.lower().split(), END]], np.int64) for t in batch.column(2).to_pylist()]
                keys, counts, symbols = vocabulary.find(list(numbered))
                logs, rest = np.log10(np.maximum(counts, 0) + 1.0), counts < 0
                rare = np.where(symbols >= SYMBOLS, logs - vocabulary.rare[np.maximum(symbols - SYMBOLS, 0)], 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([len(x) for x in ids], pa.int64()), pa.array([int((~rest[x]).sum()) for x in ids], pa.int64()),
                     pa.array([float(logs[x].sum()) for x in ids]), pa.array([float(rare[x].sum()) for x in ids]),
                     pa.array([symbols[x].astype("<u2").tobytes() for x in ids], pa.binary()), pa.array([keys[x[rest[x]]] for x in ids], pa.list_(pa.int64()))],
                    names=["doc_id", "held_out", "n_tokens", "n_common", "common_log", "rare_log", "symbols", "others"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens bigint, n_common bigint, common_log double, rare_log double, symbols binary, others array<bigint>"
    return docs.select("doc_id", "held_out", "body").mapInArrow(run, schema)


class HiddenMarkovModel:
    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.start = np.full(STATES, 1 / STATES)
        self.move = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        emit = random.dirichlet(np.full(SYMBOLS + CLASSES, 1.0), STATES).T
        self.emit = np.vstack([emit, np.ones(STATES)])  # padding is emitted for free

    def expected(self, x: np.ndarray) -> np.ndarray:
        """Expected counts over segments, one a column of ``x``: rows for each symbol, each state moved from, and the start."""
        steps, lanes = x.shape
        emit, move = self.emit.astype(np.float32), self.move.astype(np.float32)
        forward, scale = np.zeros((steps, lanes, STATES), np.float32), np.zeros((steps, lanes, 1), np.float32)
        now = self.start.astype(np.float32) * emit[x[0]]
        for t in range(steps):
            if t:
                now = (forward[t - 1] @ move) * emit[x[t]]
            scale[t] = np.maximum(now.sum(1, keepdims=True), 1e-30)
            forward[t] = now / scale[t]
        out = np.zeros((PAD + STATES + 1, STATES))
        back = np.ones((lanes, STATES), np.float32)
        for t in range(steps - 1, -1, -1):
            if t < steps - 1:
                ahead = emit[x[t + 1]] * back / scale[t + 1]
                real = x[t + 1] != PAD
                out[PAD : PAD + STATES] += move * (forward[t][real].T @ ahead[real])
                back = ahead @ move.T
            forward[t] *= back
        out[-1] = forward[0].sum(0)
        flat = x.ravel()
        for s in range(STATES):
            out[:PAD, s] = np.bincount(flat, forward[..., s].ravel(), minlength=PAD + 1)[:PAD]
        return out

    def update(self, counts: np.ndarray) -> None:
        emit = counts[:PAD] + 0.01
        self.emit[:PAD] = emit / emit.sum(0)
        move = counts[PAD : PAD + STATES] + 0.01
        self.move = move / move.sum(1, keepdims=True)
        self.start = (counts[-1] + 0.01) / (counts[-1] + 0.01).sum()

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Of each whole sequence, all sequences advancing together; none is empty."""
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        flat, begins = np.concatenate(texts), (np.cumsum(sizes) - sizes)[order]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")  # sequences longer than t
        total, now = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        for t in range(sizes.max()):
            n = active[t]
            now = (now[:n] @ self.move if t else now) * self.emit[flat[begins[:n] + t]]
            scale = now.sum(1)
            total[:n] += np.log10(scale)
            now /= scale[:, None]
        out = np.zeros(len(texts))
        out[order] = total
        return out


def train(encoded: DataFrame, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over the symbols of all rows that are not held out."""
    spark, model = encoded.sparkSession, HiddenMarkovModel()
    texts = encoded.where(~F.col("held_out")).select("symbols")
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((PAD + STATES + 1, STATES))
            for batch in batches:
                for i in range(0, batch.num_rows, 1000):
                    parts = [np.frombuffer(t, "<u2") for t in batch.column(0).slice(i, 1000).to_pylist()]
                    padded = np.concatenate([np.pad(p, (0, -len(p) % SEGMENT), constant_values=PAD) for p in parts]).astype(np.int64)
                    lanes = padded.reshape(-1, SEGMENT).T
                    for k in range(0, lanes.shape[1], 8192):
                        total += shared.value.expected(np.ascontiguousarray(lanes[:, k : k + 8192]))
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *[pa.array(total[used, s]) for s in range(STATES)]], names=["place", *[f"s{s}" for s in range(STATES)]])

        sums = texts.mapInArrow(run, "place int, " + ", ".join(f"s{s} double" for s in range(STATES)))
        rows = sums.groupBy("place").agg(*[F.sum(f"s{s}") for s in range(STATES)]).collect()
        counts = np.zeros((PAD + STATES + 1, STATES))
        for row in rows:
            counts[row[0]] = row[1:]
        model.update(counts)
    return model


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the lower-cased words and one end token.  Rows where ``held_out`` is true are
    scored but not learned from.  ``base_score`` is the log10 probability under add-one word
    frequencies, ``score`` the one under the hidden Markov model.  Null and empty texts hold
    only the end token.  Words are told apart by a 64-bit hash.  Repeated rows count as often
    as they occur; without training rows every word is unknown.
    """
    checkpoint_dir(docs.sparkSession)
    table = docs.select(F.col(doc_id).alias("doc_id"), held_out.alias("held_out"), body(text).alias("body"))
    counts = count_words(table.where(~F.col("held_out"))).checkpoint()
    by_class = counts.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect()
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in by_class:
        class_tokens[row[0]], class_words[row[0]] = row[1], row[2]
    tokens, kinds = int(class_tokens.sum()), int(class_words.sum())
    common = F.col("n") >= tokens * COMMON
    found = counts.where(common).toArrow()
    vocabulary = Vocabulary(numbers(found["word"]), numbers(found["class"]), numbers(found["n"]), class_tokens, class_words)
    encoded = encode(table, vocabulary).checkpoint().withColumn("row", F.monotonically_increasing_id())
    shared = docs.sparkSession.sparkContext.broadcast(train(encoded))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = shared.value.log10_likelihood([np.frombuffer(t, "<u2") for t in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["row", "sequence_log"])

    sequence = encoded.select("row", "symbols").mapInArrow(run, "row bigint, sequence_log double")
    n = F.coalesce("n", F.lit(0))
    other = (
        encoded.select("row", F.explode("others").alias("word")).join(counts.where(~common).select("word", "n"), "word", "left")
        .groupBy("row").agg(F.sum(F.log10(n + 1)).alias("other_log"), F.sum((n > 0).cast("bigint")).alias("n_other"))
    )
    extra = F.coalesce("other_log", F.lit(0.0))
    return encoded.drop("symbols", "others").join(sequence, "row").join(other, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_other", F.lit(0))).alias("n_known"), F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("common_log") + extra - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (F.col("sequence_log") + F.col("rare_log") + extra).alias("score"),
    )
