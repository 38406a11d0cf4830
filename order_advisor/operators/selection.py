"""Selection: order each customer's candidates, keep one SKU per category, weight the
categories, cut to the top five and cap by segment, then shape the order lines.

Row order carries no meaning here: every ordering is an explicit rank column that
ends in a unique key, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from order_advisor.config import RunConfig
from order_advisor.functions import pad_code
from order_advisor.operators.signals import UNSEEN_TREND_RANK


def attach_category(cands: DataFrame, categories: DataFrame) -> DataFrame:
    """Add each SKU's category (``signals.sku_category``, one row per SKU)."""
    return cands.join(categories, "sku", "left").select(*cands.columns, "category")


def attach_trend(cands: DataFrame, trend: DataFrame) -> DataFrame:
    """Add the trend rank of the candidate's (route, SKU); unseen pairs rank last."""
    return cands.join(trend.select("route", "sku", "trend_rank"), ["route", "sku"], "left").select(
        *cands.columns, F.coalesce(F.col("trend_rank"), F.lit(UNSEEN_TREND_RANK)).alias("trend_rank")
    )


def rerank_by_trend(cands: DataFrame, trend: DataFrame) -> DataFrame:
    """Order each customer's candidates by trend class first, model rank second."""
    ranked = attach_trend(cands, trend)
    order = Window.partitionBy("customer_id").orderBy("trend_rank", "model_rank", "sku")
    return ranked.withColumn("combined_rank", F.row_number().over(order).cast("int"))


def best_per_category(cands: DataFrame) -> DataFrame:
    """One SKU per (customer, category): the smallest (trend_rank, model_rank).

    Candidates without a category drop out. A grouped ``min`` over a struct, so it
    combines map-side.
    """
    return (
        cands.where(F.col("category").isNotNull())
        .groupBy("customer_id", "category")
        .agg(F.min(F.struct("trend_rank", "model_rank", "sku")).alias("b"))
        .select(
            "customer_id", "category",
            F.col("b.sku").alias("sku"), F.col("b.trend_rank").alias("trend_rank"),
            F.col("b.model_rank").alias("model_rank"),
        )
    )


def attach_weight(recs: DataFrame, profile: DataFrame, weights: DataFrame, config: RunConfig) -> DataFrame:
    """Add the weight of the customer's (sub-type, category); unknown pairs get the default."""
    subtype = profile.select("customer_id", "business_subtype")
    w = weights.select("business_subtype", "category", "weight")
    return (
        recs.join(subtype, "customer_id", "left")
        .join(w, ["business_subtype", "category"], "left")
        .withColumn("weight", F.coalesce(F.col("weight"), F.lit(config.default_weight)).cast("int"))
        .drop("business_subtype")
    )


def top_categories(recs: DataFrame, config: RunConfig) -> DataFrame:
    """Number each customer's categories by (weight, category) from 1 and keep the best
    ``top_categories``; equal weights fall in alphabetical order."""
    order = Window.partitionBy("customer_id").orderBy("weight", "category")
    return recs.withColumn("rank", F.row_number().over(order).cast("int")).where(
        F.col("rank") <= F.lit(config.top_categories)
    )


def segment_cap(segment, config: RunConfig):
    """Most categories for a segment; any other value gets the default cap."""
    mapping = F.create_map(*[F.lit(x) for kv in config.cap_by_segment.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, segment), F.lit(config.default_cap)).cast("int")


def cap_by_segment(recs: DataFrame, segments: DataFrame, config: RunConfig) -> DataFrame:
    """Keep ranks within the customer's segment cap."""
    return (
        recs.join(segments.select("customer_id", "segment"), "customer_id", "left")
        .withColumn("cap", segment_cap(F.col("segment"), config))
        .where(F.col("rank") <= F.col("cap"))
    )


def order_lines(recs: DataFrame, config: RunConfig) -> DataFrame:
    """The nine columns of the order file: one case, no units, dated tomorrow."""
    return recs.select(
        F.lit(config.country).alias("Pais"),
        pad_code(F.col("company"), 4).alias("Compania"),
        pad_code(F.col("branch"), 2).alias("Sucursal"),
        F.col("customer_code").cast("string").alias("Cliente"),
        F.col("module").cast("int").alias("Modulo"),
        F.col("sku").cast("int").alias("Producto"),
        F.lit(1).alias("Cajas"),
        F.lit(0).alias("Unidades"),
        F.lit(config.order_date).alias("Fecha"),
    )
