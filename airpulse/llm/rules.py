"""Quality rules: counted text statistics and a decision list learned from labelled documents.

The list is learned by sequential covering.  A rule is a conjunction of thresholds on a few
ratios; it grows one condition at a time on two thirds of the labelled rows, is cut back on
the others, and the rows it covers are set aside before the next rule grows.  Every step is
one aggregation to a small histogram, and the result is an ordinary conditional expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.functions.ordering import checkpoint_dir

SYMBOLS = "#*$%&|<>"
#: Words of a window; windows that occur twice in a text mark their words as repeated.
WINDOW = 8
#: A text with fewer words, or with a larger percentage of repeated ones, fails whatever the list says.
LEAST_WORDS, MOST_REPEATED = 20, 30

#: Labelled documents that the list is learned from, at most.
EXAMPLES = 20_000
#: Thresholds tried for each ratio, halfway between such quantiles of the labelled rows.
STEPS = 32
RULES, CONDITIONS = 12, 4
#: A rule must hold for at least this share of the rows it covers, and this many of them.
PRECISION, SUPPORT = 0.8, 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks")


class Condition(NamedTuple):
    ratio: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.ratio) > self.threshold if self.above else F.col(self.ratio) <= self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more; windows start at consecutive words."""

    def starts(rows: Column) -> Column:
        same = lambda row, i: F.coalesce(F.get(rows, i)["hash"] == row["hash"], F.lit(False))
        return F.transform(F.filter(rows, lambda row, i: same(row, i - 1) | same(row, i + 1)), lambda row: row["at"])

    def covered(at: Column) -> Column:
        each = F.transform(at, lambda a, i: F.least(F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(each, F.lit(0), lambda total, n: total + n)

    rows = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return _bound(F.array_sort(_bound(rows, starts)), covered)


def _without(text: Column, characters: str, other: str = "") -> Column:
    """The text with each of the characters replaced; much cheaper than a pattern where most are absent."""
    for character in characters:
        text = F.call_function("replace", text, F.lit(character), F.lit(other))
    return text


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and ``COUNTS`` for every row of ``docs``, over its whole text.

    Words are runs of anything but blanks and line ends.  A null text has no words and all
    counts are zero.  Rows are neither joined nor merged, so repeated rows stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(_without(F.col("body"), "\t\n\x0b\f\r", " "), " "), "")
    cut = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body")).select("*", words.alias("words"))
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed = cut.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), lines.alias("lines"))
    n = F.size("hashes")
    starts = F.sequence(F.lit(0), F.greatest(n - WINDOW, F.lit(0)))
    windows = _bound(F.col("hashes"), lambda h: F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    repeated = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows"))).otherwise(0)
    counts = {
        "n_words": n,
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length("body") - F.length(_without(F.col("body"), SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated,
        "n_lines": F.size("lines"),
        "n_marks": F.length("body") - F.length(_without(F.col("body"), "!?")),
    }
    return hashed.withColumn("windows", windows).select("doc_id", *[counts[c].cast("bigint").alias(c) for c in COUNTS])


def ratios() -> dict[str, Column]:
    """What conditions compare, computed from ``COUNTS``; 0 where a text has no words."""
    share = lambda count, of: F.coalesce(F.try_divide(F.col(count), F.col(of)), F.lit(0.0))
    return {
        "words": F.col("n_words").cast("double"), "word_length": share("word_chars", "n_words"), "symbols": share("n_symbols", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"), "repeated_words": share("n_repeat_words", "n_words"),
        "lines": share("n_lines", "n_words"), "marks": share("n_marks", "n_words"),
    }


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _all_hold(rule) -> Column:
    held = F.lit(True)
    for condition in rule:
        held &= condition.column()
    return held


def _grow(rows: DataFrame, edges: dict[str, list[float]]) -> Rule:
    """Conditions added one by one, each the one of the largest information gain for bad rows."""
    rule: Rule = ()
    bins = [F.struct(F.lit(name).alias("ratio"), sum((F.col(name) > e).cast("int") for e in cuts).alias("bin")) for name, cuts in edges.items() if cuts]
    while bins and len(rule) < CONDITIONS:
        seen = rows.where(_all_hold(rule)).select("bad", F.explode(F.array(*bins)).alias("b")).groupBy("b.ratio", "b.bin")
        counted = {(r.ratio, r.bin): (r.bad, r.n - r.bad) for r in seen.agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")).collect()}
        first = next(name for name, cuts in edges.items() if cuts)
        p, n = (sum(c[k] for (name, _), c in counted.items() if name == first) for k in (0, 1))
        if not p or not n:
            break
        best = (0.0, None)
        for name, cuts in edges.items():
            under = [0, 0]
            for i, edge in enumerate(cuts):
                under = [u + c for u, c in zip(under, counted.get((name, i), (0, 0)))]
                for above, (good, bad) in ((False, under), (True, [p - under[0], n - under[1]])):
                    if good >= SUPPORT and good + bad < p + n:
                        gain = good * (math.log2(good / (good + bad)) - math.log2(p / (p + n)))
                        best = max(best, (gain, Condition(name, above, edge)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule += (best[1],)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The shortest beginning of the rule that is worth most on rows it did not grow on; empty if none is good."""
    heads = [rule[: i + 1] for i in range(len(rule))]
    if not heads:
        return ()
    sums = [F.count(F.when(_all_hold(head), F.lit(1))) for head in heads] + [F.count(F.when(_all_hold(head) & (F.col("bad") == 1), F.lit(1))) for head in heads]
    found = rows.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
    covered, bad = found[: len(heads)], found[len(heads) :]
    worth = [(b - (c - b)) / (c + 1) for b, c in zip(bad, covered)]
    best = max(range(len(heads)), key=lambda i: (worth[i], -i))
    return heads[best] if bad[best] and bad[best] >= PRECISION * covered[best] else ()


def learn(statistics: DataFrame, labels: DataFrame, doc_id: str = "doc_id", quality: str = "quality") -> list[Rule]:
    """Rules for bad documents, in order, from at most ``EXAMPLES`` labelled rows of ``text_statistics``.

    Examples are chosen by a hash of their id; of repeated ids the better label counts, and
    rows without an id or label take no part.  Without labels, or with labels of one kind,
    there are no rules.
    """
    checkpoint_dir(statistics.sparkSession)
    chosen = (
        labels.select(F.col(doc_id).alias("doc_id"), F.col(quality).alias("quality")).dropna().groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(EXAMPLES)
    )
    third = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("part")), F.lit(3)) == 0
    examples = statistics.where(~base_failed()).join(F.broadcast(chosen), "doc_id")
    rows = examples.select((F.col("quality") == 0).cast("int").alias("bad"), third.alias("check"), *[c.alias(name) for name, c in ratios().items()]).coalesce(4).checkpoint()
    names = list(ratios())
    quantiles = rows.agg(*[F.percentile_approx(n, [i / STEPS for i in range(STEPS + 1)]).alias(n) for n in names]).first()
    steps = {n: sorted(set(quantiles[n] or [])) for n in names}
    edges = {n: [(a + b) / 2 for a, b in zip(cuts, cuts[1:])] for n, cuts in steps.items()}
    rules: list[Rule] = []
    left = F.lit(True)
    while len(rules) < RULES:
        rest = rows.where(left)
        rule = _prune(rest.where("check"), _grow(rest.where("not check"), edges))
        if not rule:
            break
        rules.append(rule)
        left &= ~_all_hold(rule)
    return rules


def keeps(rules: list[Rule]) -> Column:
    """The decision list as a conditional expression over ``ratios``: true unless a rule holds."""
    verdict = None
    for rule in rules:
        verdict = F.when(_all_hold(rule), False) if verdict is None else verdict.when(_all_hold(rule), False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """``text_statistics`` rows with base_failed, kept and the number of the rule that decided (from 1, else null)."""
    number = F.coalesce(*[F.when(_all_hold(rule), i + 1) for i, rule in enumerate(rules)], F.lit(None).cast("int"))
    judged = statistics.select("doc_id", *COUNTS, base_failed().alias("base_failed"), *[c.alias(name) for name, c in ratios().items()])
    kept = ~F.col("base_failed") & keeps(rules)
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), F.when(~F.col("base_failed"), number).alias("rule"))


def quality_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's statistics and verdict, under rules learned from the labelled ones."""
    checkpoint_dir(docs.sparkSession)
    statistics = text_statistics(docs, doc_id, text).checkpoint()
    return judge(statistics, learn(statistics, labels))
