"""SimHash groups, vector groups and test-set passages against brute force, with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stackwatch.llm import decontamination as dc
from stackwatch.llm import embedding_dedup, simhash_dedup, textbytes

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew ÉCLAIR naïve x7".split()


def components(n, links):
    root = list(range(n))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return [top(i) for i in range(n)]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    runs = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(30, 300))) for _ in range(12)]
    texts = [None, "", " \t", "One", "one", "a b\x0bC", "word " * 5000]
    for text in base:
        texts.append(text)
        for _ in range(3):
            words = text.split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [base[0], base[0]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "One", "x"), (None, base[0], "x")]
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    root = components(len(rows), links)
    smallest = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None) for r in set(root)}
    want = sorted((str(rows[i][0]), prints[i], smallest[root[i]]) for i in range(len(rows)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash_dedup.simhash_groups(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), r.component_id) for r in got) == want
    assert len(set(smallest.values())) < len(rows) - 20


def test_ball_collisions_are_the_same_when_cut(monkeypatch):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 62, 60, dtype=np.uint64)
    values = np.concatenate([values, values ^ np.uint64(0b1011 << 30), values[:20] ^ np.uint64(0b11111)])
    pairs = []
    for limit in (10**9, 20_000):
        monkeypatch.setattr(simhash_dedup, "VALUES_AT_ONCE", limit)
        found = [np.stack(p) for p in simhash_dedup.ball_collisions(values, np.full(len(values), 2), 64)]
        pairs.append(components(len(values), np.concatenate(found, axis=1).T.tolist()))
    distance = np.bitwise_count(values[:, None] ^ values[None, :])
    assert pairs[0] == pairs[1] == components(len(values), np.argwhere(distance <= 4).tolist())


@pytest.mark.parametrize("leaf_rows, block_rows", [(1000, 4000), (40, 25)])
def test_vector_groups_match_all_pairs(spark, monkeypatch, leaf_rows, block_rows):
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    rows = []
    for label in (0, 1):
        for centre in rng.normal(size=(30, 24)):
            for noise in (0, 0.05, 0.1):
                rows.append((len(rows), (centre + rng.normal(size=24) * noise).tolist(), label))
    hot = rng.normal(size=24)
    rows += [(len(rows) + i, (hot + rng.normal(size=24) * 0.05).tolist(), 1) for i in range(60)]
    rows += [(len(rows) + i, rows[0][1], 0) for i in range(5)]
    rows += [(len(rows) + i, v, 0) for i, v in enumerate([None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]])]
    rows += [(9000, rows[0][1], None), (1, rows[4][1], 0), (None, rows[0][1], 0)]
    good = [i for i, (_, v, l) in enumerate(rows) if l is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(i, j) for i in good for j in good if j < i and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]) and cosine(rows[i][1], rows[j][1]) >= 0.93]
    root = components(len(rows), links)
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    named = lambda r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None)
    want = sorted((str(rows[i][0]), int(degree[i]), named(root[i]), rows[i][0] == named(root[i])) for i in range(len(rows)))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_dedup.vector_groups(table).collect()
    assert sorted((str(r.vec_id), r.n_links, r.component_id, r.kept) for r in got) == want


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


@pytest.mark.parametrize("per_pass", [dc.PHRASES_PER_PASS, 20])
def test_passages_match_a_plain_search(spark, per_pass):
    rng = random.Random(8)
    items = [" ".join(rng.choices(WORDS, k=n)) for n in (30, 12, 10, 3, 1, 25)]
    items_rows = [*enumerate(items), (6, None), (7, " ., "), (1, items[0])]
    filler = lambda n: ", ".join(rng.choices(WORDS[:-3], k=n))
    texts = [None, "", "...", filler(400), f"{filler(50)} {items[0].upper()}! {filler(20)}", f"{filler(9)}\n{items[1][:-4]}", items[2], items[3], items[4], f"{items[5]} {items[5]} {items[0]}"]
    texts += [" ".join(items[0].split()[:9]), " ".join(items[0].split()[9:])]  # a passage may not run over two documents
    windows = {}
    for item, text in items_rows:
        words = plain_words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    want = []
    for doc_id, text in enumerate(texts):
        words, hit, found = plain_words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        want.append((doc_id, len(words), len(hit), sorted(found)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    phrases = dc.windows(spark.createDataFrame(items_rows, "item_id long, text string"))
    got = dc.search_index(dc.positional_index(docs).checkpoint(), phrases, per_pass=per_pass).withColumn("n_hit", dc.words_hit()).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in got) == want


def test_a_phrase_shared_by_many_items_is_spread_over_the_passes(spark, monkeypatch):
    sizes, make = [], dc.PhraseSet.__init__
    monkeypatch.setattr(dc.PhraseSet, "__init__", lambda self, phrases, items: sizes.append(len(phrases)) or make(self, phrases, items))
    phrases = dc.windows(spark.createDataFrame([(i, "choose the right answer") for i in range(100)], "item_id long, text string"))
    index = dc.positional_index(spark.createDataFrame([(1, "Now choose the right answer!")], "doc_id long, text string")).checkpoint()
    [found] = dc.search_index(index, phrases, per_pass=25).collect()
    assert sorted(found["items"]) == list(range(100)) and [tuple(h) for h in found.hits] == [(1, 5)]
    assert sum(sizes) == 100 and max(sizes) <= 50


def test_proximity_allows_words_in_between(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red very green blue"), (3, "red a b c d green blue")], "doc_id long, text string")
    phrases = dc.windows(spark.createDataFrame([(1, "red green blue")], "item_id long, text string"))
    index = dc.positional_index(docs).checkpoint()
    found = lambda slop: sorted(r.doc_id for r in dc.search_index(index, phrases, slop=slop).where("size(hits) > 0").collect())
    assert (found(0), found(1)) == ([1], [1, 2])


def test_proximity_looks_only_inside_a_document(spark):
    """The document before ends in a word of the phrase, close enough to be taken for it."""
    docs = spark.createDataFrame([(1, "some green"), (2, "red green blue")], "doc_id long, text string").coalesce(1)
    phrases = dc.windows(spark.createDataFrame([(1, "red green blue")], "item_id long, text string"))
    found = dc.search_index(dc.positional_index(docs).checkpoint(), phrases, slop=2).where("size(hits) > 0").collect()
    assert [(r.doc_id, [tuple(h) for h in r.hits]) for r in found] == [(2, [(0, 3)])]


def test_words_have_the_same_hash_wherever_they_stand(monkeypatch):
    """Also words longer than the stretch that is hashed at once; memory doesn't grow with the text."""
    monkeypatch.setattr(textbytes, "HASHED_BYTES", 64)
    textbytes._powers.cache_clear()
    words = ["a", "bc", "x" * 63, "y" * 64, "z" * 200, "a", "bc", "z" * 199 + "y", "z" * 200]

    def hashes(text):
        [piece] = textbytes.pieces(pa.array([text]), 1 << 30)
        return textbytes.hash_words(piece.data, textbytes.find_words(piece, textbytes.NOT_BLANK)).tolist()

    together = hashes(" ".join(words))
    assert together == [h for w in words for h in hashes(w)]
    assert len(set(together)) == len(set(words))
    monkeypatch.undo()
    textbytes._powers.cache_clear()
    assert hashes(" ".join(words)) == together
    hashes("word " * (1 << 21))
    assert sum(t.nbytes for t in textbytes._powers()) <= 16 * textbytes.HASHED_BYTES


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_dedup.simhash_groups(docs).count() == 0
    assert embedding_dedup.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in dc.search_index(dc.positional_index(some), dc.windows(items)).collect()] == [(1, 3, [], [])]
    assert dc.search_index(dc.positional_index(docs), dc.windows(items)).count() == 0
