"""Scans, scores and token files on made-up texts; the credentials below are invented for the tests."""

import hashlib
import math
import os
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airpulse.llm import contamination, credentials, language_model, mixing, quality, tokens, toxicity

#: Extra columns whose names the operators also use inside.
SCHEMA = "doc_id bigint, text string, lang string, source string, score string, body int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def table(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang[i] if lang else "en", f"s{i % 4}", "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("slice_bytes", [10**6, 60])
def test_contamination_equals_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(contamination, "SLICE_BYTES", slice_bytes)
    rng = random.Random(3)
    word = lambda: rng.choice(["Ab", "cd", "é", "x1", "ÉL"])
    items = [("9", " ".join(word() for _ in range(14))), ("10", "cd, x1 ab."), ("11", None), ("12", ""), (None, "é é é é")]
    texts = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(40)] + [f"so {items[0][1].upper()} it ends", None, "", "cd"]
    df, bench = table(spark, texts), spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, split(t)[k : k + 10]) for i, t in items for k in range(max(len(split(t)) - 9, 1)) if split(t)]
    got = {r.doc_id: r for r in contamination.contamination(df, bench).collect()}
    clean = []
    for n, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    names |= {item} - {None}
        row, listed = got[n], ",".join(sorted(names))
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(names), bool(hit))
        assert row.items_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        clean += [n] * (not hit)
    assert sorted(r.doc_id for r in contamination.remove_contaminated(df, bench).collect()) == clean
    assert contamination.contamination(df, bench.limit(0)).where("contaminated").isEmpty()


def test_token_payload_round_trip_and_damage():
    rng = np.random.default_rng(1)
    for n in (0, 1, 129, 70_000):
        ids = (rng.zipf(1.4, n) % 50_000).astype(np.uint16)
        assert np.array_equal(tokens.decode(tokens.encode(ids)), ids)
    payload = bytearray(tokens.encode(ids))
    payload[-5] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        tokens.decode(bytes(payload))


def test_token_files_hold_the_tokenizers_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "SEGMENT", 50)
    rng = random.Random(5)
    texts = ["".join(rng.choices(list("ab's \n\té1. "), k=rng.randint(0, 60))) for _ in range(60)] + [None, "", "<|endoftext|> a", "it's  so"]
    path = tokens.new_folder(spark, f"tokens-{uuid.uuid4().hex}")
    tokens.write_tokens(table(spark, texts), path, TOKENIZER)
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    for text, row in zip(texts, tokens.read_tokens(spark, path, with_ids=True).orderBy("doc_id").collect()):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens.TextEncoder, "REMEMBERED", 3)
    encoder = tokens.TextEncoder(TOKENIZER)
    for text in ("a b c d e", "a b x", "x e y", "b b z", "a b c d e"):
        assert encoder.encode(pa.array([text.encode()]))[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_equals_the_library_on_odd_texts():
    texts = ["", " ", "a  b", "a \u00a0b", "a  \u00a0b", "a\n\nb \n c\r\nd  ", "it's 'start' (it's)", "É'll we're, ok... <|endoftext|> x", "½x ×y ÷z é, —, à1b2", "中文 word中 ɐɑ ß- -ß", " lead", "\tx\x1cy", "Ġx ĊĊ", "a " * 5000]
    encoder = tokens.TextEncoder(TOKENIZER)
    for _ in range(2):  # the second time with remembered words
        got = [x.tolist() for x in encoder.encode(pa.array([t.encode() for t in texts]))]
        assert got == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_credentials(spark):
    shared, own = "Qz7" * 9, "Zk4" * 9
    texts = ["é token = 'abcd1234' and AKIA" + "B" * 12, "password:short secret=longenough1", "0" * 40 + " g", None, "", f"{own} x"] + [f"see {shared} ok"] * 5
    got = {r.doc_id: r for r in credentials.scan_secrets(table(spark, texts)).collect()}
    assert got[0].spans == "assign:2:19,access:25:41" and got[1].spans == "assign:15:33" and got[2].spans == "hex:0:40"
    assert got[2].base_sha256 == hashlib.sha256(b"hex:0:40").hexdigest() and got[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[5].spans == "owned:0:27" and all(got[i].spans == "" for i in (3, 4, 6, 10))
    assert credentials.scan_secrets(table(spark, texts).limit(0)).count() == 0


def test_credentials_equal_a_recount(spark):
    rng = random.Random(8)  # all credentials here are made up
    bits = ["password: ", "api_key='", "tokeN=", "AKIA", "0123456789abcdef" * 2, "Zz9", " ", "é", '"', "ABCDEFGHIJKL", "f00d", "\n", "secret"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 60))) for _ in range(80)] + [("0123456789abcdef" * 2 + " ") * 3000, None]
    patterns = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8), ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    got = {r.doc_id: r for r in credentials.scan_secrets(table(spark, texts + texts[:3])).collect()}
    assert len(got) == len(texts) + 3
    for i, text in enumerate(texts):
        spans = [(m.start(), k, m.end()) for k, (_, p, group, least) in enumerate(patterns) for m in re.finditer(p, text or "") if len(m[group]) >= least]
        listed = ",".join(f"{patterns[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_paths_and_joined_words_are_no_credentials(spark):
    texts = ["docs/getting-started/install-v2", "covid-19-vaccination-centre", "release_notes_2024-01-31_final", "instructions20240101", "own gJ4kQ8vZ2mX7pL1sT9wB5"]  # made up
    assert [r.n_owned for r in credentials.scan_secrets(table(spark, texts)).orderBy("doc_id").collect()] == [0, 0, 0, 0, 1]


def test_candidates_beside_very_many_fixed_matches(spark):
    key, own = "0123456789abcdef" * 2, "gJ4kQ8vZ2mX7pL1sT9wB5"  # made up
    text = f"{own} " + f"{key} x{key}Q7z9K " * 50_000 + own
    got = credentials.scan_secrets(table(spark, [text])).first()
    assert (got.n_hex, got.n_owned) == (100_000, 2) and got.spans.startswith("owned:0:21,hex:22:54,hex:56:88")


def test_only_strings_of_several_owners_are_copied_examples(spark):
    inside, between = "Hx5" * 9, "Jw8" * 9  # made up
    rows = [(i, f"{inside} password={inside[:12]}", "one", f"r{i}") for i in range(12)] + [(20 + i, between, f"o{i % 2}", f"r{i}") for i in range(12)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, project string")
    by_owner = credentials.scan_secrets(df).collect()
    assert all((r.n_owned, r.n_copied) == (1, 0) for r in by_owner) and len(by_owner) == 24
    by_both = credentials.scan_secrets(df, repository="project").collect()
    assert all((r.n_owned, r.n_copied) == (int(r.doc_id < 20), 0) for r in by_both)


def test_word_scores_and_model_probabilities(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["The", "the", "a", "é", f"w{i}"], k=rng.randint(1, 150))) for i in range(60)] + [None, ""]
    got = language_model.score_texts(table(spark, texts), F.col("doc_id") % 5 == 0).collect()
    split = lambda t: (t or "").encode().lower().split() + [b" "]
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in split(t))
    total = sum(counts.values())
    for r in got:
        words = split(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r.score < 0
    model, x = language_model.HiddenMarkovModel(), [np.array([3, 5, 3]), np.array([7])]
    state = model.start * model.emit[3]
    for symbol in (5, 3):
        state = (state @ model.move) * model.emit[symbol]
    assert model.log10_likelihood(x) == pytest.approx([math.log10(state.sum()), math.log10((model.start * model.emit[7]).sum())])


def labelled(spark, n, mark):
    """Documents of which every third holds the mark, and their labels."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=40) + [mark] * (i % 3 == 0) + rng.choices(words, k=40)) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 != 0)) for i in range(n)] + [(None, 1, 1), (0, None, None)], "doc_id bigint, toxic int, quality int")
    return texts, labels


def test_toxicity_on_held_out_documents(spark):
    texts, labels = labelled(spark, 300, "nastyword nastyword")
    df, train = table(spark, texts + [None, ""]), F.col("doc_id") % 2 == 0
    index = toxicity.learn(df, labels, train)
    got = {r.doc_id: r for r in toxicity.toxicity(df, index).collect()}
    assert all(got[i].predicted == (i % 3 == 0) for i in range(300)) and got[300].predicted == got[301].predicted == 0
    assert toxicity.remove_toxic(df, index).count() == 202
    assert {r.score for r in toxicity.toxicity(df, toxicity.learn(df, labels.limit(0), train)).collect()} == {0.0}


def test_block_maxima_skip_no_nearer_example():
    rng = random.Random(8)
    words = [bytes([97 + i]) for i in range(12)]
    vectors = {i: {w: rng.randint(1, 4) for w in rng.sample(words, rng.randint(1, 6))} for i in range(400)}
    index = toxicity.ExampleIndex(vectors, dict.fromkeys(vectors, 0), {w: 1 + i / 5 for i, w in enumerate(words)}, 0.0)
    for _ in range(20):
        query = index.vector({w: 1 for w in rng.sample(words, 3)})
        every = sorted((sum(q * index.vector(vectors[i]).get(w, 0) for w, q in query.items()) for i in index.names), reverse=True)
        assert index.nearest(query, 15)[1] == pytest.approx(every[:15])


def test_quality_on_held_out_documents(spark):
    texts, labels = labelled(spark, 240, "$$$ %%% " * 30)
    df = table(spark, texts + [None, ""])
    network = quality.learn(df, labels, F.col("doc_id") % 2 == 0)
    got = {r.doc_id: r for r in quality.quality(df, network).collect()}
    assert sum(got[i].predicted == (i % 3 != 0) for i in range(1, 240, 2)) >= 114
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 242


def test_filters_read_the_last_bytes():
    network = quality.ByteNetwork()
    for n in range(1, 30):
        x, y = (network._windows(b"a" * (n - 1) + last) for last in (b"x", b"y"))
        assert not np.array_equal(x, y)


def test_mixing_meets_its_targets(spark):
    rng, pools = random.Random(9), {"en": ["the", "of", "and"], "de": ["der", "und", "von"]}
    lang = ["de" if i % 5 == 0 else "en" for i in range(400)]
    df = table(spark, [" ".join(rng.choices(pools[x], k=50)) for x in lang] + [None], [*lang, None])
    labels = spark.createDataFrame([(i,) for i in range(200)], "doc_id bigint")
    rows = mixing.mixing_rates(df, labels, targets={"en": 0.5, "de": 0.5}).collect()
    mass = Counter()
    for r in rows:
        for name, share in zip(r.domains, r.membership):
            mass[name] += share * r.rate * r.n_words
    assert mass["en"] == pytest.approx(mass["de"], rel=0.01) and min(r.rate for r in rows) >= 1
    mixed = mixing.mix(df, labels, targets={"en": 0.5, "de": 0.5})
    assert mixed.columns == df.columns and mixed.count() == sum(r.copies for r in rows)
    assert {r.rate for r in mixing.mixing_rates(df, labels.limit(0)).collect()} == {1.0}
    assert mixing.mix(df.limit(0), labels).count() == 0


def test_domains_may_have_any_name(spark):
    names = ["word", "Word", "a`b", "n"]
    df = table(spark, [f"{'xyzq'[i % 4] * 3} common {i}" for i in range(80)], [names[i % 4] for i in range(80)])
    labels = spark.createDataFrame([(i,) for i in range(80)], "doc_id bigint")
    got = mixing.mixing_rates(df, labels).collect()
    assert len(got) == 80 and all(r.domains == sorted(names) and r.domains[r.membership.index(max(r.membership))] == names[r.doc_id % 4] for r in got)
