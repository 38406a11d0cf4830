"""The operators applied to whole tables of a data folder, one function per result.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``conversations`` and ``pages``
as Parquet. Every function reads all rows and whole texts.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from order_advisor.llm import chat, contamination, fingerprints, mixing, near_duplicates, quality, repeats, secrets, token_store, toxicity, warc
from order_advisor.sources.writers import stage_new, work_root

#: A document is called toxic, or good, from this score on.
SURE = 0.7


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a labelled document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def fitted_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model, fitted without the documents of fold 1 of 3."""
    labels = read(spark, data_dir, "labels").where(fold(3) != 1)
    return toxicity.fit_toxicity(read(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, whether its label was held out of the fit, and the
    sentences found toxic."""
    assessed = fitted_toxicity(spark, data_dir).assess(F.col("text"))
    docs = read(spark, data_dir, "documents").select("doc_id", assessed.alias("found"))
    return docs.select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), F.col("found.score").alias("score"),
        (F.col("found.score") >= SURE).cast("int").alias("predicted"), F.col("found.sentences").alias("sentences"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that benchmark items share with it, and those items."""
    found = contamination.find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, named by the least id in it."""
    docs = read(spark, data_dir, "documents")
    groups = near_duplicates.near_duplicates(docs)
    return docs.select("doc_id", near_duplicates.text_key(F.col("text")).alias("text_key")).join(groups, "text_key").select(
        "doc_id", "group_id", "n_docs", (F.col("doc_id") == F.col("group_id")).alias("kept")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    docs = read(spark, data_dir, "documents").select(
        F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "text").alias("key"), "doc_id", "source",
        mixing.word_count(F.col("text")).alias("size"),
    )
    docs = stage_new(docs, "document-sizes")
    return docs.select("row", "doc_id").join(mixing.plan_copies(docs), "row").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def token_table(docs: DataFrame) -> DataFrame:
    """Write the documents as token ids, read them back and give each one's place,
    length and checksum. The vocabulary is in the folder that TOKENIZER_DIR names."""
    spark = docs.sparkSession
    path = f"{work_root(spark)}/order_advisor/tokens/{uuid.uuid4().hex}"
    token_store.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids as stored: place, length and checksum."""
    return token_table(read(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: how many stand openly in it, by kind, and all places."""
    found = read(spark, data_dir, "documents").select("doc_id", secrets.scan_secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, secrets.KINDS), F.sha2(listed("found.base"), 256).alias("base_sha256"),
        listed("found.spans").alias("spans"), F.col("found.oversized").alias("oversized"),
    )


def chat_examples(turns: DataFrame) -> DataFrame:
    """Format conversations as examples, read them back and give a digest of each."""
    examples = stage_new(chat.format_conversations(turns), "chat-examples")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chat.read_back(examples).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )


def edit_fingerprints(texts: DataFrame) -> DataFrame:
    """How alike a text is to an edited version and to another text, by fingerprint.

    Takes ``doc_id``, ``text``, ``edited`` and ``next``.
    """
    printed = texts.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        *(fingerprints.text_fingerprint(F.col(name)).alias(alias) for name, alias in
          (("text", "fingerprint"), ("edited", "edited_fingerprint"), ("next", "next_fingerprint"))),
    )
    return printed.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.fingerprint_likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.fingerprint_likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, whether its label was held out of the fit, and its bad
    lines. The model is fitted without the documents of fold 2 of 4."""
    docs = read(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read(spark, data_dir, "labels").where(fold(4) != 2))
    return docs.select("doc_id", model.assess(F.col("text")).alias("found")).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), F.col("found.score").alias("score"),
        (F.col("found.score") >= SURE).cast("int").alias("predicted"), F.col("found.bad_lines").alias("bad_lines"),
    )


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier ones have already, and a digest of the rest."""
    kept = repeats.remove_repeats(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def web_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and list the captures."""
    path = f"{work_root(spark)}/order_advisor/archives/{uuid.uuid4().hex}"
    warc.write_archives(read(spark, data_dir, "pages"), path, dt.datetime.now(dt.UTC))
    return warc.assemble_captures(warc.read_records(spark, path).drop("payload")).select(
        warc.metadata_field("page-id").cast("bigint").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.kind").alias("record_type"), warc.metadata_field("first-page-id").cast("bigint").alias("refers_to"), "url",
    )
