"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept, as Parquet, and returns the
documents it keeps, with all their columns; the last one returns where the token ids of
each document are stored. Columns besides ``doc_id``, ``text`` and ``source`` are carried
along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_advisor.llm import mixing
from order_advisor.llm.contamination import find_contamination
from order_advisor.llm.near_duplicates import near_duplicates, text_key
from order_advisor.llm.queries import SURE, read, token_table
from order_advisor.llm.toxicity import fit_toxicity
from order_advisor.sources.writers import stage_new


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the model, fitted on all labels, isn't sure are toxic."""
    model = fit_toxicity(docs, read(spark, data_dir, "labels"))
    return docs.where(model.assess(F.col("text"))["score"] < SURE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group; equal texts are one group."""
    groups = near_duplicates(docs)
    copies = groups.where("text_key != kept_key").select("text_key")
    firsts = docs.select(
        text_key(F.col("text")).alias("text_key"), F.struct("*").alias("row"),
        F.struct(F.col("doc_id").isNull(), "doc_id").alias("place"),
    ).groupBy("text_key").agg(F.min_by("row", "place").alias("row"))
    return firsts.join(copies, "text_key", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents without any passage of a benchmark item."""
    texts = docs.select(text_key(F.col("text")).alias("doc_id"), "text")
    leaked = stage_new(
        find_contamination(texts, read(spark, data_dir, "benchmark")).where("n_hit > 0")
        .select(F.col("doc_id").alias("text_key")).distinct(),
        "contaminated",
    )
    rows = docs.select(text_key(F.col("text")).alias("text_key"), F.struct("*").alias("row"))
    return rows.join(leaked, "text_key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come to their target weights."""
    numbered = stage_new(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    sizes = numbered.select(
        "row", F.xxhash64("doc.doc_id", "doc.text").alias("key"), F.col("doc.source").alias("source"), mixing.word_count(F.col("doc.text")).alias("size")
    )
    plan = mixing.plan_copies(sizes).where("copies > 0").select("row", F.sequence(F.lit(1), "copies").alias("copy"))
    return numbered.join(plan, "row").select("doc", F.explode("copy")).select("doc.*")


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token ids; one row for each with its place and checksum."""
    return token_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token ids", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage_new(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
