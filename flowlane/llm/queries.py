"""The corpus operators applied to whole tables: each function takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.llm import (
    bpe, decontamination, exact_dedup, filter_audit, host_reputation, language_id, merkle, ngram_join, personal_data, quality, sharding, toxicity, warc,
)
from flowlane.llm.staging import is_held_out, read_table
from flowlane.session import run_folder

#: Hand-written verdicts that come before the estimated reputation.
URL_RULES = (
    host_reputation.Rule("allow", "org", "/"),
    host_reputation.Rule("block", "example.org", "/es/"),
    host_reputation.Rule("block", "example.org", "/en/1"),
    host_reputation.Rule("allow", "com", "/fr/"),
    host_reputation.Rule("block", "com", "/de/"),
)
#: Suffixes under which sites are registered, besides top-level domains.
SITE_SUFFIXES = ("example.com", "example.net", "example.org")
SHARDS = 40


def _taken_document(url: Column) -> Column:
    """The id of the document that was taken from a page, which the page's path names; else null."""
    taken = F.regexp_extract(host_reputation.path_of(url), r"^/\w+/(\d{1,18})", 1)
    return F.when(taken != "", taken).cast("long")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read the archives back: one row a record."""
    path = run_folder(spark, "archives")
    warc.write_warc(read_table(spark, folder, "pages"), path, key="page_id", url="url", payload="html")
    return warc.read_warc(spark, path, with_payload=False).select(
        F.col("record_key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity and its offending sentences; a quarter of the labels stays unseen."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~is_held_out("doc_id"))
    scored = toxicity.score(docs, toxicity.train(docs, labels), keep=["doc_id"])
    return scored.select("row.doc_id", "score", "offending").select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "offending")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark question, with the question and how much of it was found."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near copies: 4-word shingles, similarity of 0.85 or more."""
    return ngram_join.near_copies(read_table(spark, folder, "documents"), n=4, percent=85)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts and digest of the pattern matches, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs), keep=["doc_id"])
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    plain = F.filter("spans", lambda s: s["pattern"])
    counts = {f"n_{k}": F.size(F.filter(plain, lambda s: s["kind"] == k)).cast("long") for k in personal_data.PATTERN_KINDS}
    return found.select("row.doc_id", *[c.alias(n) for n, c in counts.items()], F.sha2(written(plain), 256).alias("base_sha256"), written("spans").alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, and whether to keep it; a quarter of the labels stays unseen.

    A document's site is the host of the page that it was taken from, and its section the first part of the page's path.
    """
    url = F.col("url")
    pages = read_table(spark, folder, "pages").select(
        _taken_document(url).alias("doc_id"), F.struct(host_reputation.host_of(url).alias("host"), F.regexp_extract(host_reputation.path_of(url), r"^/\w+", 0).alias("section")).alias("place"))
    places = pages.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("place").alias("place")).select("doc_id", "place.*")
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~is_held_out("doc_id")).select("doc_id", F.col("quality").alias("good"))
    scored = quality.score(docs, labels, quality.train(docs, labels), site="host", section="section", places=places)
    return scored.withColumns({"keep": F.col("score") >= 0.5, "held_out": is_held_out("doc_id")})


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules, else by its host's share of bad documents.

    A page's path names the document that was taken from it; the page is bad if
    that document is labelled toxic or of low quality.
    """
    pages = read_table(spark, folder, "pages")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, folder, "labels").select("doc_id", F.coalesce(bad, F.lit(False)).cast("long").alias("bad"))
    outcomes = pages.select("url", _taken_document(F.col("url")).alias("doc_id")).join(labels, "doc_id")
    return host_reputation.judge_pages(pages, outcomes, URL_RULES, SITE_SUFFIXES, max_bad_rate=0.3)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal every document to one of 40 shards, and say where it would be with one shard more."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; one row each with its token count and digests of both results."""
    coded = bpe.encode_texts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep=["doc_id"])
    return coded.select(
        "row.doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_dedup.exact_copies(read_table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash all documents into one root, one tree for each language, and check them against it.

    As a trial of the check, a seventh of the documents (by the CRC-32 of their ids) claims one
    character more than it has.
    """
    fields = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    is_tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = fields | {"n_chars": F.when(is_tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    manifest = merkle.build(read_table(spark, folder, "documents"), "doc_id", "lang", merkle.digest(*fields.values()), merkle.digest(*claimed.values()))
    return merkle.prove(manifest).select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), F.col("group_root").alias("subroot"), "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order that they can be applied in."""
    return filter_audit.audit(filter_audit.count_combinations(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a quarter of the documents stays unseen by the model."""
    docs = read_table(spark, folder, "documents")
    found = language_id.predict(docs, language_id.train(docs.where(~is_held_out("doc_id"))), keep=["doc_id"])
    return found.select("row.doc_id", is_held_out("row.doc_id").alias("held_out"), "lang_pred", "score")
