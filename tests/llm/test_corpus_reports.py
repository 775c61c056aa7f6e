"""Quality rules, source divergence and collocations against plain recounts of made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airpulse.llm import collocations, divergence, pointers, rules

SCHEMA = "doc_id bigint, text string, lang string, source string, word string, n int"
LOWER = {i: i + 32 for i in range(65, 91)}


def documents(spark, rows):
    return spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], SCHEMA)


def odd_texts(seed, n=120):
    """Texts of few, partly long words, with nulls, empty ones, repeats and one very long one."""
    rng = random.Random(seed)
    words = ["Ab", "cd", "É", "x1", "straßenbahnhaltestelle", "Straßenbahnhaltestellen", "a\x00b", "!", "the", "##", "中文", "abcdefgh", "abcdefghi"]
    gaps = [" ", " ", " ", "  ", "\t", "\n", ", ", ". ", "\r\n"]
    make = lambda k: "".join(rng.choice(words) + rng.choice(gaps) for _ in range(k))
    texts = [make(rng.randint(0, 60)) for _ in range(n)]
    return texts + [None, "", " \n ", "one", texts[0], texts[0], make(5000)]


def test_text_statistics_equal_a_recount(spark):
    texts = odd_texts(1) + ["a b c d e f g h " * 3, "a b c d e f g h i", "same line\nsame line\n \n "]
    got = {r.doc_id: r for r in rules.text_statistics(documents(spark, [(t, "en", "s") for t in texts])).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        words, windows = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list)
        for k in range(len(words) - 7):
            windows[tuple(words[k : k + 8])].append(k)
        repeated = {j for at in windows.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want


def test_rules_find_what_sets_bad_documents_apart(spark):
    rng = random.Random(2)
    text = lambda mark: " ".join("".join(rng.choices("abcdef", k=5 - len(mark))) + mark for _ in range(40))
    # Every third document is bad: marked words, or very short lines.
    rows = [(text("#") if i % 6 == 0 else text("").replace(" ", "\n") if i % 6 == 3 else text(""), "en", "s") for i in range(600)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(600)] + [(None, 1), (5, None), (7, 1)], "doc_id bigint, quality int")
    statistics = rules.text_statistics(docs)
    found = rules.learn(statistics, labels.where("doc_id % 4 != 2"))
    assert {c.ratio for rule in found for c in rule} == {"symbols", "lines"}
    judged = rules.judge(statistics, found).where("doc_id % 4 = 2").collect()
    assert judged and all(r.kept == (r.doc_id % 3 != 0) and not r.base_failed and (r.rule is None) == r.kept for r in judged)


def test_rules_without_labels_keep_what_passes_the_fixed_limits(spark):
    docs = documents(spark, [("word " * 19, "en", "s"), (" ".join(f"w{i}" for i in range(20)), "en", "s"), ("same " * 40, "en", "s"), (None, None, None)])
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [(r.base_failed, r.kept) for r in rules.quality_rules(docs, labels).orderBy("doc_id").collect()] == [(True, False), (False, True), (True, False), (True, False)]
    assert rules.quality_rules(docs.limit(0), labels).isEmpty()


@pytest.mark.parametrize("size", [1 << 24, 300])
def test_source_divergence_equals_a_recount(spark, monkeypatch, size):
    monkeypatch.setattr(pointers, "SLICE", size)
    rng = random.Random(3)
    rows = [(t, rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "b", "é", None])) for t in odd_texts(3)] + [("rare", "fr", "a"), (None, "fr", "b"), ("x", "it", "a")]
    counts, held = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or ""][source or ""].update(words)
        held[lang or ""].update(set(words))
    want, apart = set(), lambda p, q: (p - q) ** 2 // (p + q)
    for lang, sources in counts.items():
        kept = [w for w, n in held[lang].items() if n >= 10]
        share = lambda c: {w: 1 + 10**9 * (c[w] + 2) // (sum(c[v] for v in kept) + 2 * len(kept)) for w in kept}
        p, q = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(apart(p[s][w], p[o][w]) for w in kept), o) for o in sources if o != s]
            terms = [(-apart(p[s][w], q[w]), w) for w in kept if sources[s][w] and p[s][w] > q[w]]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:10])):
                want |= {(lang, s, part, o, -v, i + 1) for i, (v, o) in enumerate(sorted(found, key=lambda x: (x[0], x[1].encode())))}
    docs = documents(spark, rows)
    got = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(got) == len(want) and set(got) == want
    assert divergence.source_divergence(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("top,size", [(2000, 1 << 24), (7, 300)])
def test_collocations_equal_a_recount(spark, monkeypatch, top, size):
    monkeypatch.setattr(collocations, "TOP", top)
    monkeypatch.setattr(pointers, "SLICE", size)
    monkeypatch.setattr(collocations, "FILTER", 1 << 10)  # crowded filters must not change results
    rng = random.Random(4)
    rows = [(t, rng.choice(["en", "en", None, "und"]), "s") for t in odd_texts(4)] + [("Nice try of mine, " * 31, "en", "s"), ("x y", "de", "s")]
    counts, total = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(words[i : i + k] for i in range(len(words) - k + 1))
    want = set()
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if a >= 30 and len(p) > 1}
        inside = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * c[p[i : i + k]]}
        scored = []
        for p in phrases.keys() - inside:
            score, _, l, r = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -c[p], " ".join(p).encode(), l, r))
        want |= {(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])}
    docs = documents(spark, rows)
    got = [tuple(r) for r in collocations.collocations(docs).collect()]
    assert len(got) == len(want) and set(got) == want
    assert collocations.collocations(docs.limit(0)).isEmpty()
