"""The operators applied to the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import (
    articles,
    factorisation,
    filter_audit,
    mixing,
    near_text,
    near_vectors,
    packing,
    prefix_trie,
    quality,
    repeats,
    secret_scan,
    urls,
    web_archive,
)
from retailflow.llm.columns import stored, words


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    documents = _table(spark, folder, "documents")
    sized = documents.select("doc_id", "source", F.size(words(F.col("text"))).alias("size"))
    return (mixing.mix(sized, F.col("size"))
            .select("document.doc_id", "size", "source_size", "target", "taken"))


URL_RULES = (
    urls.UrlRule("allow", "org/"),
    urls.UrlRule("block", "example.org/es/"),
    urls.UrlRule("block", "example.org/en/1"),
    urls.UrlRule("allow", "com/fr/"),
    urls.UrlRule("block", "com/de/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled for training, and the rule that says so."""
    judged = urls.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "weight")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the base spans, and all spans."""
    found = secret_scan.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = [secret.kind for secret in secret_scan.KINDS]
    base = kinds[:len(secret_scan.BASE)]
    return found.select("document.doc_id", *(F.size(F.col("found")[k]).cast("long").alias(f"n_{k}") for k in base),
                        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
                        secret_scan.listed(kinds).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.judge(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("document.doc_id", *(F.col("counts")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048 tokens."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    packed = packing.pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("document.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive record tells it, after writing and reading the archive."""
    records = web_archive.archived(_table(spark, folder, "pages"))
    return records.select(F.when(F.col("record_id") != "", F.col("record_id")).cast("long").alias("page_id"),
                          "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share four fifths of their word pairs."""
    found = near_text.near_duplicates(_table(spark, folder, "documents"), shingle=2, similar=80)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), "kept")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.93 or more, within each label."""
    return near_vectors.near_duplicates(_table(spark, folder, "embeddings"), similar=0.93)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    found = articles.extract(_table(spark, folder, "pages"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, where each begins with up to five turns of the first of its hundred."""
    name = F.col("conv_id")
    head = F.crc32(name.cast("string").cast("binary")) % 6
    return prefix_trie.prefix_trie(_table(spark, folder, "conversations"), name - name % 100, head, longest=5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is by a classifier that has seen the labels of two thirds of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    documents = _table(spark, folder, "documents").select("doc_id", "text", "n_chars", held_out.alias("held_out"))
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    machine = factorisation.learn(documents, labels, "doc_id", metadata=["n_chars"])
    score = factorisation.score(documents, machine, metadata=["n_chars"])
    return (documents.select("doc_id", "held_out", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order, and which good or toxic documents go."""
    text, labels = F.coalesce("text", F.lit("")), _table(spark, folder, "labels")
    marked = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    split = _table(spark, folder, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
                                                      words(F.col("text")).alias("words"))
    measured = split.select(
        "doc_id", "part", F.sha2("text", 256).alias("content"), F.size("words").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"), F.regexp_count("text", F.lit("[A-Z]")).alias("n_upper"),
        F.length("text").alias("n_chars"), F.col("text").rlike("[#$%&*|]").alias("has_symbol"))
    documents = stored(measured.join(marked, "doc_id", "left").select(
        F.monotonically_increasing_id().alias("row"), "*", F.col("quality").eqNullSafe(1).alias("good_lost"),
        F.col("toxic").eqNullSafe(1).alias("toxic_lost")), "measured")
    failing = filter_audit.failing_rows(documents, {
        "A": F.col("n_words") < 50, "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_upper") > 5 * F.col("n_chars"), "D": F.col("has_symbol")})
    failing["E"] = filter_audit.repeated_rows(documents, "content", "doc_id")
    return filter_audit.audit(documents, failing, "part", ["good_lost", "toxic_lost"])
