"""Typed readers: raw feed rows to the clean, English-named tables the operators use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_advisor.config import RunConfig
from order_advisor.functions import (
    apply_aliases,
    clean_label,
    customer_key,
    parse_iso_date,
    parse_yyyymmdd,
    sku_from_product_key,
)

SALES_COLUMNS = [
    "customer_id", "company", "branch", "route", "module", "customer_code", "sku", "sale_date",
    "month", "cases", "unit_cases", "net_amount", "brand", "category", "business_type",
    "business_subtype", "created_date", "batch_date",
]


def _batch_number(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


def as_batch(raw: DataFrame, day: dt.date) -> DataFrame:
    """Raw sales rows of any batches, taken together as the batch of ``day``."""
    return raw.withColumn("fecha_proceso", F.lit(_batch_number(day)))


def batches_between(raw: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Raw sales rows delivered from ``first`` to ``last``, both included."""
    return raw.where(F.col("fecha_proceso").between(_batch_number(first), _batch_number(last)))


def _typed_sales(raw: DataFrame, config: RunConfig, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current batch of the sales feed with parsed keys, dates and labels, and a reject reason.

    The SKU and the sale date are parsed by a generator of one row. Filters on its columns
    stay above it, so each row parses them once, and only rows that earlier joins kept.
    """
    batch = raw.where(F.col("fecha_proceso") == F.lit(_batch_number(config.batch_date)))
    parsed = batch.select("*", F.inline(F.array(F.struct(
        sku_from_product_key(F.col("id_producto")).alias("_sku"),
        parse_iso_date(F.col("fecha_liquidacion")).alias("_sale_date"),
    ))))
    if config.batch_date > config.run_date:
        parsed = parsed.where(~(F.col("_sale_date") > F.lit(config.run_date)) | F.col("_sale_date").isNull())
    reason: Column = (
        F.when(F.col("_sku").isNull(), F.lit("sku is not an integer"))
        .when(F.col("fecha_liquidacion").isNotNull() & F.col("_sale_date").isNull(), F.lit("sale date does not parse"))
    )
    return parsed.select(
        customer_key(config.country, F.col("cod_compania"), F.col("cod_cliente")).alias("customer_id"),
        F.col("cod_compania").alias("company"),
        F.col("cod_sucursal").alias("branch"),
        F.col("cod_ruta").alias("route"),
        F.col("cod_modulo").alias("module"),
        F.col("cod_cliente").alias("customer_code"),
        F.col("_sku").alias("sku"),
        F.col("_sale_date").alias("sale_date"),
        F.trunc(F.col("_sale_date"), "month").alias("month"),
        F.col("cant_cajafisicavta").alias("cases"),
        F.col("cant_cajaunitvta").alias("unit_cases"),
        F.col("imp_netovta").alias("net_amount"),
        apply_aliases(clean_label(F.col("desc_marca")), config.brand_aliases).alias("brand"),
        clean_label(F.col("desc_categoria")).alias("category"),
        F.col("desc_giro").alias("business_type"),
        F.col("desc_subgiro").alias("business_subtype"),
        parse_yyyymmdd(F.col("fecha_creacion_cliente")).alias("created_date"),
        parse_yyyymmdd(F.col("fecha_proceso")).alias("batch_date"),
        F.col("id_producto").alias("product_key"),
        F.col("fecha_liquidacion").alias("sale_date_text"),
        reason.alias("reject_reason"),
        *keep,
    )


def read_sales_feed(raw: DataFrame, config: RunConfig, keep: tuple[str, ...] = ()) -> DataFrame:
    """Today's batch of the sales feed: keys built, labels cleaned, dates parsed.

    The customer key is rebuilt from company and customer code, because the feed's
    own key pads the company inconsistently. Rows whose SKU or sale date cannot be
    read are left out; ``sales_quarantine`` returns them with the reason.
    Repeated rows are kept. Columns named in ``keep`` (added to the feed rows by an
    earlier join) are carried through.
    """
    return _typed_sales(raw, config, keep).where(F.col("reject_reason").isNull()).select(*SALES_COLUMNS, *keep)


def sales_quarantine(raw: DataFrame, config: RunConfig) -> DataFrame:
    """Rows of today's batch that ``read_sales_feed`` rejects, with the raw values and a reason."""
    return _typed_sales(raw, config).where(F.col("reject_reason").isNotNull()).select(
        "customer_id", "company", "branch", "route", "customer_code", "product_key", "sale_date_text",
        "cases", "net_amount", "batch_date", "reject_reason",
    )


def read_visit_plan(raw: DataFrame, config: RunConfig) -> DataFrame:
    """Visit plan with the customer key, parsed visit days and last visit; one row per feed row.

    ``visit_days`` keeps only the tokens of the ``;``-separated list that are exactly
    digits, in their order; ``visit_days_raw`` keeps the string as sent.
    """
    tokens = F.split(F.coalesce(F.col("dias_de_visita__c"), F.lit("")), ";")
    days = F.transform(
        F.filter(tokens, lambda t: t.rlike(r"^[0-9]+$")),
        lambda t: t.try_cast("int"),
    )
    return raw.select(
        customer_key(config.country, F.col("compania__c"), F.col("codigo_cliente__c")).alias("customer_id"),
        F.col("compania__c").alias("company"),
        F.col("sucursal__c").alias("branch"),
        F.col("codigo_cliente__c").alias("customer_code"),
        F.col("codigo_canal__c").alias("channel"),
        F.col("cod_ruta").alias("route"),
        F.col("cod_modulo").alias("module"),
        F.col("dias_de_visita__c").alias("visit_days_raw"),
        days.alias("visit_days"),
        F.col("periodo_de_visita__c").alias("cadence"),
        parse_iso_date(F.col("ultima_visita")).alias("last_visit"),
        F.col("eje_potencial__c").alias("potential"),
    )


def read_active_products(raw: DataFrame, config: RunConfig) -> DataFrame:
    """Active SKUs of the run's country, one description each (the smallest, if several)."""
    return (
        raw.where((F.col("estado") == F.lit("A")) & (F.col("instancia") == F.lit(config.country)))
        .groupBy(F.col("cod_articulo_magic").alias("sku"))
        .agg(F.min("desc_articulo").alias("description"))
    )


ORDER_FILE_PREFIX = "D_base_pedidos_"


def order_file_name(day: Column | dt.date) -> Column | str:
    """Name of the order file of a date: ``D_base_pedidos_<yyyy-MM-dd>.csv``."""
    if isinstance(day, dt.date):
        return f"{ORDER_FILE_PREFIX}{day.isoformat()}.csv"
    return F.concat(F.lit(ORDER_FILE_PREFIX), F.date_format(day, "yyyy-MM-dd"), F.lit(".csv"))


def order_file_date(file_name: Column) -> Column:
    """Date in an order file's name, or null when the name has none."""
    text = F.regexp_extract(file_name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", 1)
    return F.try_to_date(F.when(text != F.lit(""), text), "yyyy-MM-dd")


def load_order_history(history: DataFrame, config: RunConfig) -> DataFrame:
    """What the latest publications suggested: (customer_id, sku, order_date).

    The window is the ``history_publications`` latest publication dates strictly
    before tomorrow, not calendar days: gaps are skipped, and a file for tomorrow
    from an earlier run today is ignored, so reruns and backfills are safe.
    """
    dated = history.select(
        F.concat(F.lit(f"{config.country}|"), F.col("Compania"), F.lit("|"), F.col("Cliente")).alias("customer_id"),
        F.col("Producto").alias("sku"),
        order_file_date(F.col("source_file")).alias("order_date"),
    ).where(F.col("order_date") < F.lit(config.order_date))
    # Publication dates are one per day, so this list is bounded by the calendar.
    latest = (
        dated.select("order_date").distinct()
        .orderBy(F.col("order_date").desc()).limit(config.history_publications)
    )
    return dated.join(F.broadcast(latest), "order_date", "left_semi").select(
        "customer_id", "sku", "order_date"
    ).distinct()
