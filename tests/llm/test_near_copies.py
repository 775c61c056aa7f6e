"""Near-duplicate documents, lines and vectors against brute force. All texts are made up for the tests."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from airpulse.llm import lines, neighbours, simhash
from airpulse.llm.components import connected_components

#: Extra columns whose names the operators also use inside.
SCHEMA = "doc_id bigint, text string, row int, fp string, copy_no int"


def made_up_texts(seed: int) -> list:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 120))) for _ in range(40)]
    for text in texts[:20]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts + [texts[0], "", None, " \n ", "one", "One", "x " * 20_000]


def groups(ids: list, linked) -> dict:
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}
    for i in ids:
        for j in ids:
            if i < j and root[i] != root[j] and linked(i, j):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if v == old else v for k, v in root.items()}
    return root


def expected_fingerprint(text: str) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_equal_brute_force(spark):
    texts = made_up_texts(1)
    df = spark.createDataFrame([(i, t, 0, "f", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    prints = {i: expected_fingerprint(t) for i, t in enumerate(texts)}
    want = groups(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == want
    kept = simhash.keep_one(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_sliced_links_equal_brute_force(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 12, dtype=np.uint64)
    values = np.concatenate([base, *[base ^ (np.uint64(1) << rng.integers(0, 64, 12, dtype=np.uint64)) for _ in range(14)]])
    starts = np.array([0, 1, 70, 100])
    roots = simhash.link_sorted(values, starts, radius)
    want = {}
    for a, b in zip(starts, [*starts[1:], len(values)]):
        want |= groups(list(range(a, b)), lambda i, j: int(values[i] ^ values[j]).bit_count() <= radius)
    assert roots.tolist() == [want[i] for i in range(len(values))]


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 8)
    values = [sum(1 << b for b in range(i)) for i in range(60)]  # a chain, each one bit from the next
    roots = connected_components(simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp bigint"), 3)).collect()
    assert {r.node for r in roots} == set(values) - {0} and {r.root for r in roots} == {0}


def test_components_ignore_nulls_and_loops(spark):
    edges = [(1, 2), (3, 2), (5, 5), (None, 4), (9, 8), (8, 7), (7, 9)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "x bigint, y bigint")).collect()}
    assert got == {2: 1, 3: 1, 8: 7, 9: 7}


def test_rows_without_id_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a b c d", 0, "", 0), (7, "a b c d", 0, "", 0), (7, "a b c d", 0, "", 0), (None, None, 0, "", 0)], SCHEMA)
    assert [r.component_id for r in simhash.near_duplicates(df).where(F.col("fingerprint") != "0" * 16).collect()] == [7, 7, 7]
    assert sorted(str(r.doc_id) for r in simhash.keep_one(df).collect()) == ["7", "None", "None"]
    assert lines.repeated_lines(df).count() == 4
    for operator in (simhash.near_duplicates, simhash.keep_one, lines.repeated_lines):
        assert operator(df.limit(0)).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(4)
    pool = [t for t in made_up_texts(2)[:60]]
    docs = [(i, "\n".join(rng.choices(pool + ["", "short"], k=6)), 0, "", 0) for i in range(30)] + [(30, None, 0, "", 0)]
    df = spark.createDataFrame(docs, SCHEMA)
    distinct = sorted({lines.normalized(x) for d in docs for x in (d[1] or "").split("\n")} - {""})
    sets = [{x.ljust(4, "\0")[i : i + 4] for i in range(max(len(x) - 3, 1))} for x in distinct]
    root = groups(list(range(len(distinct))), lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    seen, want = set(), {}
    for i, text, *_ in docs:
        want[i] = []
        for k, line in enumerate((text or "").split("\n")):
            if line := lines.normalized(line):
                group = root[distinct.index(line)]
                want[i] += [k] if group in seen else []
                seen.add(group)
    found = lines.repeated_lines(df)
    assert {r.doc_id: r.removed for r in found.collect()} == want
    cleaned = df.join(found.select("doc_id", "removed"), "doc_id").select("doc_id", lines.without_lines().alias("t")).collect()
    assert {r.doc_id: r.t for r in cleaned if r.t is not None} == {
        i: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in want[i]) for i, t, *_ in docs if t is not None
    }


def test_short_lines_with_one_changed_character_are_linked(spark):
    rng = random.Random(5)
    made_up = ["".join(rng.choices("abcdefghijklmnop", k=n)) for n in range(40, 79)]
    edited = [x[: len(x) // 2] + "#" + x[len(x) // 2 + 1 :] for x in made_up]
    df = spark.createDataFrame([(0, "\n".join(made_up), 0, "", 0), (1, "\n".join(edited), 0, "", 0)], SCHEMA)
    assert {r.doc_id: r.removed for r in lines.repeated_lines(df).collect()} == {0: [], 1: list(range(len(edited)))}


def test_lines_hashed_together_equal_lines_hashed_alone(monkeypatch):
    rng = random.Random(7)
    made_up = ["".join(rng.choices("abcä\U0001f600", k=n)) for n in [*range(1, 90), 700]] + ["a" * 50, "ab", "ab"]
    alone = [lines.bands([x])[0].tolist() for x in made_up]
    monkeypatch.setattr(lines, "PIECE", 100)
    assert lines.bands(made_up).tolist() == alone
    sizes, words = lines.sketches(made_up)
    for x, size, row in zip(made_up, sizes, words):
        distinct = set(lines.shingles(x).tolist())
        odd = [sum(h % lines.SKETCH_BITS == bit for h in distinct) % 2 for bit in range(lines.SKETCH_BITS)]
        assert size == len(distinct) and np.unpackbits(row.view(np.uint8)).tolist() == odd


def test_sketches_rule_out_no_similar_lines(spark):
    rng, pairs = random.Random(6), []
    for n in [*range(1, 200), 30_000]:
        x = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
        pairs += [(x, x[: n - k] + "#" * k) for k in (0, 1, n // 20, n // 10, n // 2)]
    sets = [[set(lines.shingles(t).tolist()) for t in pair] for pair in pairs]
    similar = np.array([len(p & q) >= 0.8 * len(p | q) for p, q in sets])
    flat = lambda text: (lambda size, bits: (size, *bits))(*lines.sketch(text))
    kind = "struct<size:bigint," + ",".join(f"{s}:bigint" for s in lines.SKETCH) + ">"
    df = spark.createDataFrame([(i, flat(x), flat(y)) for i, (x, y) in enumerate(pairs)], f"i int, p {kind}, q {kind}")
    possible = np.array([r[0] for r in df.orderBy("i").select(lines.may_be_similar("p", "q")).collect()])
    assert possible[similar].all() and not possible.all()


@pytest.mark.parametrize("bucket", [4096, 1])  # one and two hashes a table
def test_nearest_vectors(spark, monkeypatch, bucket):
    monkeypatch.setattr(neighbours, "BUCKET", bucket)
    rng = np.random.default_rng(0)
    x = rng.standard_normal((1500, 24))
    x[100:400] = x[7]  # many equal vectors
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(5000, None, 0), (5001, [0.0] * 24, 0), (5002, [float("nan")] * 24, 0), (5003, [None] + [1.0] * 23, 0), (5004, [1.0], 0), (None, [1.0] * 24, 0), (3, x[3].tolist(), 0)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, bucket int")
    found = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 50))
    hits = 0
    for q, near in found.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort([np.arange(len(x)), distance])[:10]
        assert [s for _, s in near] == pytest.approx([distance[v] for v, _ in near]) and len(near) == 10
        hits += len({v for v, _ in near} & set(best.tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert [v for v, _ in found[100]] == [7, *range(101, 110)]
    few = neighbours.nearest(df.where("vec_id < 4"), F.col("vec_id") == 0)
    assert [r.rank for r in few.orderBy("rank").collect()] == [1, 2, 3]
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0
