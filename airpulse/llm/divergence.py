"""How far the sources of a language differ in the words they use, and which words set each apart.

Word counts come from sorted pointers: each slice of texts is cut into words, the pointers to
them are sorted, and runs of equal words give occurrences and documents.  Word shares are
smoothed and compared with integers only, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse.functions.ordering import checkpoint_dir
from airpulse.llm import pointers
from airpulse.llm.common import body

#: Words are runs of letters; bytes from 0x80 on belong to other alphabets' letters.
LETTERS = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Documents of its language that must hold a word.
DOCUMENTS = 10
#: Shares are whole billionths, with this many occurrences added to each word's.
SCALE, ADDED = 1_000_000_000, 2
#: Words listed for each source.
TOP = 10


def word_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, word, n, documents): partial counts of each task; sum them by their keys."""
    size = pointers.SLICE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in pointers.slices(batches, 2, size):
            langs, sources = (rows.column(i).dictionary_encode() for i in range(2))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            starts, lengths = texts.words(LETTERS)
            doc = np.searchsorted(texts.bounds, starts, side="right") - 1
            by_group = np.argsort(group[doc], kind="stable")  # so that runs of equal words list one source after the other
            starts, lengths, doc = starts[by_group], lengths[by_group], doc[by_group]
            order, new = pointers.sorted_words(texts, starts, lengths)
            doc = doc[order]
            owner = group[doc]
            new[1:] |= owner[1:] != owner[:-1]
            first = np.flatnonzero(new)
            fresh = new.copy()
            fresh[1:] |= doc[1:] != doc[:-1]
            if not len(first):
                continue
            words = texts.texts(starts[order[first]], lengths[order[first]])
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(owner[first] // len(sources.dictionary))), sources.dictionary.take(pa.array(owner[first] % len(sources.dictionary))), words,
                 pa.array(np.diff(np.append(first, len(order)))), pa.array(np.add.reduceat(fresh.astype(np.int64), first))],
                names=["lang", "source", "word", "n", "documents"],
            )

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"))], body(text).alias("body"))
    return named.mapInArrow(run, "lang string, source string, word string, n bigint, documents bigint")


def _share(n: Column | str, total: str, kept: str) -> Column:
    """1 + the word's share in billionths, rounded down; decimals hold products beyond 64 bits."""
    whole = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")
    return 1 + F.call_function("div", (F.lit(SCALE).cast("decimal(10,0)") * (whole(n) + F.lit(ADDED))), whole(total) + F.lit(2) * whole(kept)).cast("bigint")


def shares(n: np.ndarray, total: np.ndarray, kept: int) -> np.ndarray:
    """``_share`` of many counts at once, by long division in steps of a thousand, which 64 bits hold."""
    below = total + 2 * kept
    whole, rest = np.zeros(np.broadcast_shapes(n.shape, total.shape), np.int64), n + ADDED
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + digit
    return 1 + whole


def _pair_sums(words: DataFrame, langs: dict[str, tuple[list[str], np.ndarray, int]]) -> DataFrame:
    """(lang, source, item, value): each task's part of the distance of two sources.

    ``langs`` has each language's sources, their sizes and the number of kept words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 4000) for i in range(0, whole.num_rows, 4000)):
                for lang in batch.column(0).unique().to_pylist():
                    names, sizes, kept = langs[lang]
                    cells = batch.column(1).filter(pc.equal(batch.column(0), lang))
                    row = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
                    source, n = cells.flatten().flatten()
                    counts = np.zeros((len(names), len(cells)), np.int64)
                    counts[pc.index_in(source, value_set=pa.array(names)).to_numpy(), row] = n.to_numpy()
                    p = shares(counts, sizes[:, None], kept)
                    for i in range(len(names) - 1):
                        apart = p[i + 1 :] - p[i]
                        value = pa.array((apart * apart // (p[i + 1 :] + p[i])).sum(1))
                        one, others = pa.array([names[i]] * len(value)), pa.array(names[i + 1 :])
                        for source, item in ((one, others), (others, one)):
                            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(value)), source, item, value], names=["lang", "source", "item", "value"])

    return words.select("lang", "counts").mapInArrow(run, "lang string, source string, item string, value bigint")


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in ``docs``.

    Part ``pair`` gives its distance from each other source of the language, part ``term`` the
    ``TOP`` words that it uses more than the language does.  The distance of two shares p and
    q is (p - q)^2 / (p + q), rounded down.  Null text, lang and source count as empty; a
    source without words is compared all the same; repeated rows are separate documents; an
    empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    # One shuffle serves both groupings.
    cells = word_counts(docs, text, lang, source).repartition("lang", "word").groupBy("lang", "word", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    # A word's list has an entry for each source that uses it.
    words = cells.groupBy("lang", "word").agg(F.sum("documents").alias("documents"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts"))
    words = words.where(F.col("documents") >= DOCUMENTS).drop("documents").checkpoint()

    everyone = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"))]).distinct()
    cells = words.select("lang", "word", "total", F.inline("counts"))
    kept = words.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("total").alias("all"))
    sizes = everyone.join(cells.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left").join(kept, "lang", "left").fillna(0).checkpoint()

    # The list of sources is short: the result holds a row for every two of them.
    langs = {r.lang: ([s.source for s in r.s], np.array([s.size for s in r.s]), r.kept) for r in sizes.groupBy("lang", "kept").agg(F.collect_list(F.struct("source", "size")).alias("s")).collect()}
    sums = _pair_sums(words, langs).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sizes.select("lang", "source").join(sizes.select("lang", F.col("source").alias("item")), "lang").where("source != item").join(sums, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    used = cells.join(F.broadcast(sizes), ["lang", "source"]).select("lang", "source", "word", _share("n", "size", "kept").alias("p"), _share("total", "all", "kept").alias("q"))
    apart = used.where("p > q")
    far = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    terms = apart.select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"), far.alias("value"))
    rank = F.row_number().over(best).alias("rank")
    return pairs.select("*", rank).unionAll(terms.select("*", rank).where(F.col("rank") <= TOP))
