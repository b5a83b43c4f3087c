"""Vector clusters, byte-pair tokens and target resampling against plain versions, over small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from stackwatch.llm import byte_pairs, centroids, jobs, target_resampling

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew ÉCLAIR naïve x7".split()
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def store(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_clusters(rows, k):
    """Cluster and squared distance by id, comparing every vector with every centroid, and the final centroids."""
    points = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    found = [points[i] for i in sorted(points, key=lambda i: sha256(f"1:{i}"))[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(found))
    for _ in range(3):
        members = {}
        for v in points.values():
            members.setdefault(nearest(v)[1], []).append(v)
        found = [[sum(x) // len(members[j]) for x in zip(*members[j])] if j in members else c for j, c in enumerate(found)]
    return {i: nearest(v) for i, v in points.items()}, found


def test_clusters_match_a_full_comparison(spark, scratch):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-3, 4, 64) / 8 + (i % 9)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)]  # equal vectors
    rows += [(400 + i, [float(i % 2)] * 64) for i in range(20)]  # many ties
    rows += [(500 + i, v) for i, v in enumerate([None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [float("nan")] * 64, [float("inf")] + [0.5] * 63])]
    base = store(spark, scratch, embeddings=([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, label int"))
    near, found = plain_clusters([(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows], 16)
    inertia = Counter()
    for distance, cluster in near.values():
        inertia[cluster] += distance
    want = [(i, c, d, inertia[c], sum(inertia.values()), sha256(",".join(map(str, found[c])))) for i, (d, c) in near.items()]
    got = jobs.vector_clusters(spark, base)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert dict(got.dtypes)["cluster"] == "int" and len(inertia) > 5


def test_the_search_by_neighbour_lists_finds_the_nearest_and_skips_some():
    rng = np.random.default_rng(1)
    index = centroids.CentroidIndex(rng.integers(-50, 50, (40, 6)) + 300 * rng.integers(0, 3, (40, 1)))
    points = rng.integers(-60, 700, (500, 6))
    cluster, distance = index.nearest(np.concatenate([points, index.centroids]))
    every = ((np.concatenate([points, index.centroids])[:, None] - index.centroids) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, cluster string, other int"
    rows = [(2, [1.0, 2.0], "old", 7), (1, [1.0, 2.0], "old", 8), (None, [9.0, 9.0], "old", 9), (4, [1e300, 0.0], "old", 1)]
    found, centres = centroids.cluster_vectors(spark.createDataFrame(rows, schema), 16, 2)
    assert sorted((r.other, r.distance) for r in found.collect()) == [(7, 0), (8, 0), (9, 0)] and len(centres) == 3
    found, centres = centroids.cluster_vectors(spark.createDataFrame([], schema), 16, 2)
    assert found.count() == 0 and len(centres) == 0 and found.columns == ["vec_id", "embedding", "other", "cluster", "distance"]


def odd_texts():
    rng = random.Random(1)
    parts = [*"abcXYZ019 \t\n\r'!?.-_é中", "́", "՘", "࢏", "\U0003d001", "　", "\x1c", "\x85", "\xa0", "​", "\U0001f600", "<|endoftext|>", "'ll", "  ", "the ", " of"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(1500)]
    return [None, "", "<|endoftext|>", "a" * 20_000, " " * 5000 + "x", "ab  " * 200_000, *texts, texts[0]]


def test_tokens_match_the_tokenizers_library(spark, scratch):
    texts = odd_texts()
    library, want = Tokenizer.from_file(TOKENIZER), []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(library.decode(ids, skip_special_tokens=False))))
    base = store(spark, scratch, documents=(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(map(tuple, jobs.document_tokens(spark, base).collect())) == want


def test_tokens_of_odd_tables(spark, monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    docs = spark.createDataFrame([("x", "a b", 1), ("y", None, 2)], "tokens string, text string, n int")
    encoded = byte_pairs.encode_texts(docs, definition)
    back = byte_pairs.decode_tokens(encoded.selectExpr("n", "if(n = 2, null, tokens) tokens", "'old' text"), definition)
    assert sorted((r.n, r.text) for r in back.collect()) == [(1, "a b"), (2, None)]
    assert byte_pairs.encode_texts(docs.limit(0), definition).count() == 0
    codec = byte_pairs.BytePairs(definition)
    assert codec.decode(np.array([64, 999_999, 65], "<u4").tobytes()) == codec.decode(np.array([64, 65], "<u4").tobytes())
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 3)
    monkeypatch.setattr(byte_pairs, "SPAN_CHARS", 5)
    text = " ".join(WORDS * 3) + "  \n x"
    assert byte_pairs.BytePairs(definition).encode(text) == codec.encode(text) and codec.decode(codec.encode(text)) == text
    with pytest.raises(ValueError):
        byte_pairs.BytePairs(definition.replace('"normalizer":null', '"normalizer":{"type":"Lowercase"}').replace('"normalizer": null', '"normalizer": {"type": "Lowercase"}'))


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % 10_000 for f in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]], len(words)


def plain_draw(docs, targets):
    every, wanted = Counter(), Counter()
    for _, text in docs:
        every.update(features(text)[0])
    for text in targets:
        wanted.update(features(text)[0])
    n, m = sum(every.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (n + 10_000) / ((every[b] + 1) * (m + 10_000))))
    scored = []
    for doc_id, text in docs:
        found, n_words = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(sha256(f"7:{doc_id}")[:8], 16)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    order = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(order[: 25 * len(order) // 100])}
    return sorted(((*r[:4], rank.get(r[0])) for r in scored), key=lambda r: r[0])


def test_draw_matches_a_sort_of_all(spark, scratch, monkeypatch):
    monkeypatch.setattr(target_resampling, "PIVOTS", 3)
    monkeypatch.setattr(target_resampling, "SPAN_BYTES", 50)
    rng = random.Random(3)
    docs = [(i, ", ".join(rng.choices(WORDS[: rng.randint(2, 17)], k=rng.randint(1, 60)))) for i in range(300)]
    docs += [(300 + i, t) for i, t in enumerate([None, "", " ?! ", "One", docs[0][1], "oak " * 20, "oak " * 19, "x" * 500])]
    targets = [" ".join(rng.choices(WORDS[:4], k=30)) for _ in range(10)] + [None, ""]
    base = store(spark, scratch, documents=([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int"), benchmark=(list(enumerate(targets)), "item_id long, text string"))
    got = sorted(map(tuple, jobs.target_sample(spark, base).collect()), key=lambda r: r[0])
    assert got == plain_draw(docs, targets)


def test_draw_with_equal_null_and_missing_rows(spark):
    text = " ".join(WORDS * 2)
    docs = spark.createDataFrame([(None, text)] * 5 + [(1, text)] * 3, "doc_id long, text string")
    targets = spark.createDataFrame([], "text string")
    got = target_resampling.resample_documents(docs, targets, percent=50).collect()
    assert len(got) == 8 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
    assert target_resampling.resample_documents(docs.limit(0), targets).count() == 0
