"""Corpus jobs: each applies one operator to a whole table of a folder and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.llm import byte_pairs, centroids
from stackwatch.llm import decontamination as dc
from stackwatch.llm import embedding_dedup, html_text, license_scan, mixing, quality, secret_scan, simhash_dedup, target_resampling, url_filter
from stackwatch.llm import language_id as lang
from stackwatch.llm.tables import read_corpus, written


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    sizes = read_corpus(spark, base_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    # The mix reads its documents several times; this way it reads their texts once.
    docs = written(sizes, "document-sizes")
    mixed = mixing.mix_sources(docs, F.col("size"))
    return mixed.select(
        "doc_id", "source", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_copies") * F.col("size")).alias("taken"), F.col("mix_copies").alias("copies"),
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in passages of the benchmark items."""
    index = written(dc.positional_index(read_corpus(spark, base_dir, "documents")), "word-index")
    found = dc.search_index(index, dc.windows(read_corpus(spark, base_dir, "benchmark")))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", dc.words_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = url_filter.site_rules(spark).unionByName(url_filter.host_patterns(spark))
    pages = read_corpus(spark, base_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    docs = license_scan.scan_licenses(read_corpus(spark, base_dir, "documents"))
    return docs.select("doc_id", "licenses", "license_sentences")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, their places, and a digest of the places of the plain patterns."""
    found = secret_scan.scan_secrets(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    plain = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.spans_text(plain), 256).alias("base_sha256"), secret_scan.spans_text(F.col("secrets")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors."""
    return embedding_dedup.vector_groups(read_corpus(spark, base_dir, "embeddings"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, by a network that learns from the documents that aren't held out."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = lang.train_language_model(docs.where(~lang.held_out(F.col("doc_id"))))
    return lang.identify_languages(docs.drop("lang"), model).select("doc_id", lang.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def labelled_documents(docs: DataFrame, labels: DataFrame, per_label: int = quality.TEXTS_PER_LABEL) -> DataFrame:
    """Texts with the quality that ``labels`` gives them: a bounded sample of the documents that aren't held out.

    The labels are drawn first, so only the chosen documents' texts are moved.
    Documents with contradicting labels are left out.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
    known = known.where((F.col("quality") == F.col("other")) & ~lang.held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = quality.bounded_sample(known, "quality", per_label)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labels of documents that aren't held out."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    model = quality.train_quality_model(labelled_documents(docs, read_corpus(spark, base_dir, "labels")))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", lang.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = html_text.extract_main_text(read_corpus(spark, base_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each document and the near-duplicate group it belongs to."""
    groups = simhash_dedup.simhash_groups(read_corpus(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def vector_clusters(spark: SparkSession, base_dir: str, k: int = 16, size: int = 64) -> DataFrame:
    """Cluster of each vector of ``size`` components, how far it is from the centroid, and how tight the clusters are."""
    vectors = read_corpus(spark, base_dir, "embeddings").select("vec_id", "embedding")
    assigned, found = centroids.cluster_vectors(vectors, k, size)
    assigned = assigned.drop("embedding")
    # One row for each cluster.
    tightness = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    tightness = tightness.join(F.broadcast(tightness.agg(F.sum("cluster_inertia").alias("inertia"))))
    digests = spark.createDataFrame([(i, centroids.centroid_digest(c)) for i, c in enumerate(found)], "cluster long, centroid_sha256 string")
    return assigned.join(F.broadcast(tightness), "cluster").join(F.broadcast(digests), "cluster").select(
        "vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of the tokens and of the text that they decode to.

    ``tokenizer`` is the path of a tokenizer file, by default ``byte_bpe_50k.json``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    encoded = byte_pairs.encode_texts(read_corpus(spark, base_dir, "documents").select("doc_id", "text"), definition).drop("text")
    return byte_pairs.decode_tokens(encoded, definition).select(
        "doc_id", F.floor(F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def target_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarter of the documents that is drawn for resembling the benchmark texts, in order, and the scores of all."""
    drawn = target_resampling.resample_documents(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
