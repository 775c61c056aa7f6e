"""Phrases whose words occur together far more often than apart, the best of each language.

A phrase is worth its occurrences over those of its two halves, at the cut that speaks most
against it.  No phrase is worth more than its first (or last) two words allow, so growth is
best-first: counts of words and word pairs come first, then only pairs whose bound reaches
the score now sought are grown to three and four words.  Once enough phrases of at least
that score survive, a language is settled; else the score sought is lowered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse.functions.ordering import checkpoint_dir
from airpulse.llm import pointers
from airpulse.llm.common import body
from airpulse.llm.pointers import mixed

#: Phrases end at these characters, words at blanks too.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
INSIDE = np.array([b not in BREAKS + BLANKS for b in range(256)])
BREAK = np.array([b in BREAKS for b in range(256)])

LONGEST = 4
#: Occurrences that a phrase needs.
LEAST = 30
#: A phrase goes if a longer one holds it in at least this percentage of its occurrences.
COVERED = 80
SCALE = 2_000_000
#: Phrases listed for each language.
TOP = 2000
#: Bits of the filters that tell tasks which pairs to grow.  Pairs that share a bit cost work, never results.
FILTER = 1 << 26
WORDS = [f"w{i + 1}" for i in range(LONGEST)]


def _places(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """Bit of each pair of word hashes in a filter of so many bits, a power of two."""
    return (mixed(first * np.uint64(3) ^ second) & np.uint64(size - 1)).astype(np.int64)


def _has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and number of each distinct row of the hash columns."""
    joined = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        joined = mixed(joined + column)
    _, first, counts = np.unique(joined, return_index=True, return_counts=True)
    return first, counts


def _read(batches: Iterator[pa.RecordBatch], size: int):
    """For each slice of texts: its words' hashes, the number of words from each on to the end of its piece, and what names them."""
    for rows, texts in pointers.slices(batches, 1, size):
        langs = rows.column(0).dictionary_encode()
        starts, lengths = texts.words(INSIDE)
        if not len(starts):
            continue
        row = np.searchsorted(texts.bounds, starts, side="right") - 1
        piece = np.searchsorted(np.flatnonzero(BREAK[texts.bytes[: texts.size]]), starts) + row
        last = np.append(np.flatnonzero(piece[1:] != piece[:-1]), len(piece) - 1)
        follow = last[np.searchsorted(last, np.arange(len(piece)))] - np.arange(len(piece)) + 1
        lang = langs.indices.to_numpy()[row]
        seeds = np.array([xxhash.xxh64_intdigest(x) for x in langs.dictionary.to_pylist()], np.uint64)
        yield texts.hashes(starts, lengths, seeds[lang]), follow, (texts, starts, lengths, lang, langs.dictionary)


def _rows(words: list[np.ndarray], n: np.ndarray, lang=None, word=None) -> pa.RecordBatch:
    none = pa.nulls(len(n), pa.string())
    columns = [pa.array(w.view(np.int64)) for w in words] + [pa.array(n, pa.int64()), none if lang is None else lang, none if word is None else word]
    return pa.RecordBatch.from_arrays(columns, names=[*WORDS[: len(words)], "n", "lang", "word"])


def _short_counts(texts: DataFrame) -> DataFrame:
    """Counts by w1 and w2: pairs, single words with their text (w2 is 0), and each language's words in all (w1 is 0 too)."""
    held = pointers.SLICE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for h, follow, (texts, starts, lengths, lang, names) in _read(batches, held):
            all_ = np.bincount(lang, minlength=len(names))
            zero = np.zeros(len(all_), np.uint64)
            yield _rows([zero, zero], all_, names, pa.array([""] * len(all_)))
            first, n = _distinct(h)
            yield _rows([h[first], np.zeros(len(n), np.uint64)], n, names.take(pa.array(lang[first])), texts.texts(starts[first], lengths[first]))
            pairs = np.flatnonzero(follow > 1)
            first, n = _distinct(h[pairs], h[pairs + 1])
            yield _rows([h[pairs[first]], h[pairs[first] + 1]], n)

    counted = texts.mapInArrow(run, "w1 bigint, w2 bigint, n bigint, lang string, word string")
    return counted.groupBy("w1", "w2", "lang", "word").agg(F.sum("n").alias("n"))


def _filter(pairs: DataFrame) -> np.ndarray:
    """Bits of the pairs (w1, w2), gathered as at most ``FILTER`` / 64 numbers."""
    size = FILTER

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _places(*(batch.column(i).to_numpy().view(np.uint64) for i in range(2)), size)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array((np.uint64(1) << (at & 63).astype(np.uint64)).view(np.int64))], names=["at", "bits"])

    found = pairs.select("w1", "w2").mapInArrow(run, "at bigint, bits bigint").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint8)


def _long_counts(texts: DataFrame, frequent: np.ndarray, promising: np.ndarray) -> DataFrame:
    """Counts of phrases of three words or more (w4 may be 0), of frequent pairs only, whose first or last pair is promising."""
    held, shared = pointers.SLICE, texts.sparkSession.sparkContext.broadcast((frequent, promising))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, promising = shared.value
        for h, follow, _ in _read(batches, held):
            places = _places(h[:-1], h[1:], 8 * len(frequent))
            good = np.append(_has(frequent, places), False)
            grow = np.append(_has(promising, places), False)
            for size in range(3, LONGEST + 1):
                at = np.flatnonzero((follow >= size) & good)
                for k in range(1, size - 1):
                    at = at[good[at + k]]
                at = at[grow[at] | grow[at + size - 2]]
                words = [h[at + k] for k in range(size)]
                first, n = _distinct(*words)
                yield _rows([w[first] for w in words] + [np.zeros(len(n), np.uint64)] * (LONGEST - size), n)

    counted = texts.mapInArrow(run, ", ".join(f"{w} bigint" for w in WORDS) + ", n bigint, lang string, word string")
    return counted.groupBy(*WORDS).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)


def _per_cut(a: Column, parts: Column) -> Column:
    """The score of one cut, rounded down; decimals hold products beyond 64 bits."""
    return F.call_function("div", a.cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(7,0)"), parts.cast("decimal(20,0)")).cast("bigint")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (lang, words, a) with l, r and score; those with a part that was not counted cannot reach the score sought and go."""
    size = F.size("words")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    sides = F.array(F.struct(F.lit(0).alias("side"), F.slice("words", 1, F.col("cut")).alias("part")), F.struct(F.lit(1).alias("side"), F.slice("words", F.col("cut") + 1, size).alias("part")))
    halves = cuts.select("lang", "words", "a", "cut", F.inline(sides)).join(counts.select(F.col("words").alias("part"), F.col("a").alias("n")), "part")
    side = lambda i: F.sum(F.when(F.col("side") == i, F.col("n")))
    both = halves.groupBy("lang", "words", "a", "cut").agg(side(0).alias("l"), side(1).alias("r")).where("l is not null and r is not null")
    worst = F.min(F.struct(_per_cut(F.col("a"), F.col("l") + F.col("r")).alias("score"), "cut", "l", "r")).alias("w")
    return both.groupBy("lang", "words", "a").agg(worst, F.count(F.lit(1)).alias("cuts")).where(F.col("cuts") == F.size("words") - 1).select("lang", "words", "a", "w.l", "w.r", "w.score")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``TOP`` phrases of every language in ``docs``.

    ``a`` counts a phrase, ``l`` and ``r`` its halves at the cut of the lowest score, ``n`` all
    words of the language.  Phrases of two to four words lie within a piece of text between
    punctuation marks or line ends.  A null language is ``und``; a null text is empty; repeated
    rows count each time; an empty table gives no rows.  Words are told apart by 64-bit hashes.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), body(text).alias("body"))
    short = _short_counts(texts).where((F.col("n") >= LEAST) | (F.col("w1") == 0)).checkpoint()
    totals = short.where("w1 = 0").select("lang", F.col("n").alias("total"))
    words = short.where("w1 != 0 and w2 = 0").select("lang", F.array("w1").alias("words"), F.col("n").alias("a"), "word")
    first = words.select("lang", F.element_at("words", 1).alias("w1"), F.col("a").alias("n1"))
    last = words.select(F.element_at("words", 1).alias("w2"), F.col("a").alias("n2"))
    bound = F.greatest(_per_cut(F.col("n"), F.col("n") + F.col("n1")), _per_cut(F.col("n"), F.col("n") + F.col("n2")))
    pairs = short.where("w2 != 0").select("w1", "w2", "n").join(first, "w1").join(last, "w2")
    pairs = pairs.select("lang", "w1", "w2", F.col("n").alias("a"), F.col("n1").alias("l"), F.col("n2").alias("r"), _per_cut(F.col("n"), F.col("n1") + F.col("n2")).alias("score"), bound.alias("bound")).checkpoint()
    frequent, done, ahead = _filter(pairs), None, 2 * TOP
    two = pairs.select("lang", F.array("w1", "w2").alias("words"), "a", "l", "r", "score")
    open_ = [r.lang for r in pairs.select("lang").distinct().collect()]
    while open_:
        # The score sought: that of the pair at place ``ahead``, or any if a language has fewer.
        by_score = Window.partitionBy("lang").orderBy(F.col("score").desc())
        placed = pairs.where(F.col("lang").isin(open_)).withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= ahead)
        sought = {r.lang: r.score if r.n == ahead else 0 for r in placed.groupBy("lang").agg(F.min("score").alias("score"), F.count(F.lit(1)).alias("n")).collect()}
        reach = lambda column: F.element_at(F.create_map(*[F.lit(x) for item in sought.items() for x in item]), F.col("lang")) <= F.col(column)
        here = F.col("lang").isin(open_)
        grown = _long_counts(texts.where(here), frequent, _filter(pairs.where(here).where(reach("bound"))))
        long_ = grown.select(F.array_remove(F.array(*WORDS), 0).alias("words"), F.col("n").alias("a")).checkpoint()
        langs = first.where(here).select("lang", "w1")
        named = long_.withColumn("w1", F.element_at("words", 1)).join(langs, "w1").select("lang", "words", "a")
        counts = words.select("words", "a").unionAll(two.select("words", "a")).unionAll(long_)
        scored = two.where(here).unionAll(_scored(named, counts)).where(reach("score"))
        # Whatever covers a phrase also does so with one word more, so the next longer ones decide.
        size = F.size("words")
        inner = long_.select("a", F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words")).groupBy("words").agg(F.max("a").alias("longer"))
        left = scored.join(inner, "words", "left").where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True)))
        best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc())
        top = left.select("lang", "words", "a", "l", "r", "score", F.rank().over(best).alias("place")).where(F.col("place") <= TOP).checkpoint()
        found = {r.lang: r.n for r in top.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
        settled = [x for x in open_ if not sought[x] or found.get(x, 0) >= TOP]
        part = top.where(F.col("lang").isin(settled))
        done = part if done is None else done.unionAll(part)
        open_, ahead = [x for x in open_ if x not in settled], ahead * 8
    if done is None:
        return docs.sparkSession.createDataFrame([], "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint")
    spelled = done.select("*", F.posexplode("words").alias("at", "w1")).join(words.select(F.element_at("words", 1).alias("w1"), "word"), "w1")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase")
    named = spelled.groupBy("lang", "words", "a", "l", "r", "score").agg(phrase).join(totals, "lang")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= TOP)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
