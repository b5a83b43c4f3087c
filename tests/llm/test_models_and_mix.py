"""Held-out accuracy of the classifiers, the source mix, and the whole document pipeline on small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from stackwatch.llm import language_id, mixing, quality

SYLLABLES = {"en": "the ing and tion wh ough er".split(), "de": "sch ung der lich keit über ß".split(), "fr": "eau que é les oi ment aux".split()}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)).capitalize() + "."


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.randint(3, 80)), lang) for i, lang in enumerate(["en", "de", "fr"] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("held_out", language_id.held_out(F.col("doc_id")))
    odd = spark.createDataFrame([(900, None, None, True), (901, "", None, True), (902, "12 %!", None, True)], docs.schema)
    model = language_id.train_language_model(docs.where("not held_out"))
    got = language_id.identify_languages(docs.union(odd).where("held_out"), model).collect()
    known = [r for r in got if r.doc_id < 900]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.95 * len(known) > 100
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 900} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language_id.train_language_model(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def quality_rows(rng, n):
    rows = []
    for i in range(n):
        body = text(rng, "en", rng.randint(20, 120))
        good = int(rng.random() < 0.7)
        rows.append((i, body if good else rng.choice([body.upper().replace(" ", "!! "), " ".join(w for w in body.split() for _ in range(6))]), good))
    return rows


def test_quality_of_held_out_texts(spark):
    rows = quality_rows(random.Random(2), 400)
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("held_out", language_id.held_out(F.col("doc_id")))
    model = quality.train_quality_model(docs.where("not held_out"))
    got = quality.score_quality(docs.where("held_out"), model).collect()
    assert sum((r.score >= 0.5) == r.quality for r in got) >= 0.95 * len(got) > 80
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality.score_quality(odd, model).collect()}
    assert scores[1] == scores[2] and 0 <= scores[3] <= 1
    assert [r.score for r in quality.score_quality(odd, b"").collect()] == [0.5] * 3


def test_targets_share_all_sizes_by_weight(spark):
    sources = spark.createDataFrame([("b", 600), ("a", 10), (None, 300), ("c", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    # a (weight 1) stops at 30, c (3) at 0; b (2) and the null source (1) share the other 880.
    assert got["a"] == 30 and got["c"] == 0
    assert abs(got["b"] - 880 * 2 / 3) < 1e-6 and abs(got[None] - 880 / 3) < 1e-6


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["hot"] * 4 + ["x", "y", None]), int(rng.paretovariate(1.5) * 10)) for i in range(6000)] + [(1, "hot", 5)] * 50 + [(7000, "z", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    mixed = mixing.mix_sources(docs, F.col("words")).cache()
    assert mixed.count() == len(rows)
    for r in mixed.groupBy("source").agg(F.sum(F.expr("mix_copies * words")).alias("taken"), F.max("mix_target").alias("target"), F.max("mix_copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 0.05 * r.target and r.most <= 3
    again = mixing.mix_sources(docs.orderBy("words").repartition(3), F.col("words"))
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))
    assert mixing.mix_sources(docs.limit(0), F.col("words")).count() == 0


def test_small_sources_come_near_their_targets(spark):
    """Sources of some 50 documents of very different sizes; the caller's columns have names that the mix could use itself."""
    rng = random.Random(9)
    rows = [(i, f"s{i % 12}", int(10 ** rng.uniform(1, 3.3)), "kept") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, place string").withColumn("document", F.col("doc_id"))
    mixed = mixing.mix_sources(docs, F.col("size")).cache()
    assert mixed.where("place = 'kept' and document = doc_id and mix_size = size").count() == len(rows)
    totals = mixed.groupBy("source").agg(F.sum(F.expr("mix_copies * size")).alias("taken"), F.max("mix_target").alias("target")).collect()
    assert max(abs(r.taken - r.target) / r.target for r in totals) <= 0.06


def test_groups_without_ids_of_their_own_are_told_apart(spark):
    rng = random.Random(6)
    texts = [text(rng, "en", 80) for _ in range(6)]
    rows = [(i, t, "en", "s", len(t)) for i, t in zip((None, None, None, 1, 1, 2), texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[3], (3, *rows[5][1:]), (None, *rows[4][1:])], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, rows))


def test_pipeline(spark, scratch):
    rng = random.Random(5)
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t, good in quality_rows(rng, 300) if good]
    labels = [(i, good) for i, _, good in quality_rows(random.Random(5), 300)]
    rejected = {i for i, good in labels if not good}
    rows += [(i, t, "en", "s0", len(t)) for i, t, good in quality_rows(random.Random(5), 300) if not good]
    item = " ".join(rng.sample([w + x for w in SYLLABLES["en"] for x in SYLLABLES["en"]], 12))
    rows += [
        (1000 + i, rows[0][1], "en", "s1", 1) for i in range(5)
    ] + [(2000, f"{text(rng, 'en', 30)} {item} {text(rng, 'en', 30)}", "en", "s1", 1), (2001, text(rng, "en", 60) + " password=abcdefgh12345678", "en", "s2", 1), rows[1], rows[1]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, scratch).checkpoint()
        assert after.columns[: len(docs.columns)] == docs.columns
        kept.append([r.doc_id for r in after.select("doc_id").collect()])
        docs = after
    good, single, clean, masked, mix = kept
    assert len(rejected & set(good)) <= 0.05 * len(rejected) and len(set(good)) >= 0.97 * (len({r[0] for r in rows}) - len(rejected))
    assert len(single) == len(set(single)) and not set(range(1000, 1005)) & set(single) and {rows[0][0], rows[1][0]} <= set(single)
    assert set(single) - set(clean) == {2000} and sorted(clean) == sorted(masked)
    assert set(mix) <= set(masked) and not docs.where("text like '%abcdefgh12345678%'").count()
