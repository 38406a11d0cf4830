"""Business rules: which candidate (customer, SKU) pairs may be suggested.

A rule compares key columns with a set of keys, so it never adds or repeats a row. It can
remove the candidates that fail it, or mark them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_advisor.config import RunConfig


@dataclass(frozen=True)
class Rule:
    """Candidates pass when their ``on`` columns are among ``keys``; with ``listed`` false, when
    they aren't. A null in these columns is never among the keys."""

    on: tuple[str, ...]
    keys: DataFrame
    listed: bool = True

    def apply(self, cands: DataFrame) -> DataFrame:
        """The candidates that pass."""
        kind = "left_semi" if self.listed else "left_anti"
        return cands.join(self.keys.select(*self.on), list(self.on), kind).select(*cands.columns)

    def mark(self, cands: DataFrame, fails: str) -> DataFrame:
        """All candidates, with a column ``fails`` that is true for those that don't pass."""
        keys = self.keys.select(*self.on).distinct().withColumn("_listed", F.lit(True))
        found = F.col("_listed").isNotNull()
        return cands.join(keys, list(self.on), "left").select(*cands.columns, (~found if self.listed else found).alias(fails))


def route_recent(recent: DataFrame) -> Rule:
    """SKUs that the customer's route sold recently (``signals.recent_route_skus``)."""
    return Rule(("route", "sku"), recent)


def authorized(assortment: DataFrame) -> Rule:
    """Pairs that the authorised assortment allows for the customer's company."""
    return Rule(("company", "customer_code", "sku"), assortment.select(
        F.col("cod_compania").alias("company"), F.col("cod_cliente").alias("customer_code"), F.col("cod_articulo_magic").alias("sku"),
    ))


def in_stock(cover: DataFrame) -> Rule:
    """SKUs with enough stock cover at the customer's branch (``stock_cover.passes``)."""
    return Rule(("company", "branch", "sku"), cover.where(F.col("passes")))


def allowlist(skus: DataFrame) -> Rule:
    """SKUs on the list of active, priced SKUs (a catalog-sized list)."""
    return Rule(("sku",), skus.select(F.col("COD_SKUS").alias("sku")))


def denylist(skus: DataFrame) -> Rule:
    """SKUs that aren't on a deny list (one ``sku`` column)."""
    return Rule(("sku",), skus, listed=False)


def not_in(pairs: DataFrame) -> Rule:
    """Pairs that aren't in a table of (customer_id, sku) pairs, such as those suggested
    (``load_order_history``) or bought (``signals.recent_purchases``) recently."""
    return Rule(("customer_id", "sku"), pairs, listed=False)


def filter_route_recent(cands: DataFrame, recent: DataFrame) -> DataFrame:
    """Keep SKUs that the customer's route sold recently (``signals.recent_route_skus``)."""
    return route_recent(recent).apply(cands)


def _with_keys(cands: DataFrame, customers: DataFrame | None, keys: list[str]) -> DataFrame:
    """Candidates with the customer's ``keys``: as carried, or joined from ``customers``."""
    if all(k in cands.columns for k in keys):
        return cands
    return cands.join(customers.select("customer_id", *keys), "customer_id")


def filter_authorized(cands: DataFrame, assortment: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Keep pairs that the authorised assortment allows for the customer's company.

    The candidates carry ``company`` and ``customer_code``, or ``customers`` gives
    them (one row per customer).
    """
    keyed = _with_keys(cands, customers, ["company", "customer_code"])
    return authorized(assortment).apply(keyed).select(*cands.columns)


def filter_in_stock(cands: DataFrame, cover: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Keep SKUs with enough stock cover at the customer's branch (``stock_cover.passes``).

    The candidates carry ``company`` and ``branch``, or ``customers`` gives them.
    """
    keyed = _with_keys(cands, customers, ["company", "branch"])
    return in_stock(cover).apply(keyed).select(*cands.columns)


def filter_allowlist(cands: DataFrame, skus: DataFrame) -> DataFrame:
    """Keep SKUs on the list of active, priced SKUs."""
    return allowlist(skus).apply(cands)


def default_denylist(products: DataFrame, config: RunConfig) -> DataFrame:
    """SKUs that the product master lists for the country but never as active."""
    return (
        products.where(F.col("instancia") == F.lit(config.country))
        .groupBy(F.col("cod_articulo_magic").alias("sku"))
        .agg(F.bool_or(F.col("estado") == F.lit("A")).alias("any_active"))
        .where(~F.coalesce(F.col("any_active"), F.lit(False)))
        .select("sku")
    )


def filter_denylist(cands: DataFrame, skus: DataFrame) -> DataFrame:
    """Remove SKUs on a deny list (one ``sku`` column)."""
    return denylist(skus).apply(cands)


def suppress_recent_recs(cands: DataFrame, history: DataFrame) -> DataFrame:
    """Remove pairs suggested in the latest publications (``load_order_history``).

    A plain removal: when history covers every candidate, the result is empty.
    """
    return not_in(history).apply(cands)


def suppress_recent_purchases(cands: DataFrame, bought: DataFrame) -> DataFrame:
    """Remove pairs the customer bought recently (``signals.recent_purchases``)."""
    return not_in(bought).apply(cands)


def category_count(cands: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct candidate categories per customer (null categories not counted)."""
    return (
        cands.join(categories, "sku", "left")
        .groupBy("customer_id")
        .agg(F.count_distinct("category").alias("category_count"))
    )
