"""Preparation: scope the feeds, pick one visit row per shop, find who is due
tomorrow and gather all sales history of those shops.

All statistics of the later steps (model, trend, demand, weights) use only the
sales of the customers due tomorrow, as the production job does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_advisor.config import RunConfig
from order_advisor.functions import customer_key, days_between, iso_weekday, parse_iso_date


def _in_routes(route: Column, routes: tuple[int, ...] | None) -> Column:
    if routes is None:
        return route.isNotNull()
    return route.isin(list(routes))


def scope_visits(visits: DataFrame, config: RunConfig) -> DataFrame:
    """Raw visit-plan rows of the company, the route channel and the listed routes."""
    return visits.where(
        (F.col("compania__c") == F.lit(config.company))
        & (F.col("codigo_canal__c") == F.lit(config.channel))
        & _in_routes(F.col("cod_ruta"), config.routes)
    )


def scope_sales(sales: DataFrame, visits: DataFrame, config: RunConfig) -> DataFrame:
    """Raw sales rows of the company on a listed route or of a scoped customer.

    The customer test keeps the history of shops that moved to a listed route; a
    null route passes only through it. The two tests split the rows in two disjoint
    parts: rows on a listed route pass by a filter, and only the other rows meet
    the scoped customers in a semi join, so the rows of listed routes are never
    shuffled for it.
    """
    customers = scope_visits(visits, config).select(F.col("codigo_cliente__c").alias("cod_cliente"))
    company = sales.where(F.col("cod_compania") == F.lit(config.company))
    listed = F.coalesce(_in_routes(F.col("cod_ruta"), config.routes), F.lit(False))
    movers = company.where(~listed).join(customers, "cod_cliente", "left_semi").select(*sales.columns)
    return company.where(listed).unionByName(movers)


def latest_visit(visits: DataFrame, config: RunConfig) -> DataFrame:
    """One visit-plan row per in-scope shop: the one with the latest last visit.

    A missing last visit counts as ``missing_visit_days`` before the run date.
    Ties go to the smallest route, module, branch, visit days, cadence and
    potential (nulls first). Computed as a grouped ``min`` over a struct, so the
    map side combines repeated rows before the shuffle.
    """
    filled = F.coalesce(parse_iso_date(F.col("ultima_visita")), F.lit(config.days_before(config.missing_visit_days)))
    scoped = scope_visits(visits, config).select(
        customer_key(config.country, F.col("compania__c"), F.col("codigo_cliente__c")).alias("customer_id"),
        F.struct(
            (-F.unix_date(filled)).alias("recency"),
            F.col("cod_ruta").alias("route"),
            F.col("cod_modulo").alias("module"),
            F.col("sucursal__c").alias("branch"),
            F.col("dias_de_visita__c").alias("visit_days"),
            F.col("periodo_de_visita__c").alias("cadence"),
            F.col("eje_potencial__c").alias("potential"),
            F.col("compania__c").alias("company"),
            F.col("codigo_cliente__c").alias("customer_code"),
            filled.alias("last_visit"),
        ).alias("v"),
    )
    best = scoped.groupBy("customer_id").agg(F.min("v").alias("v"))
    return best.select(
        "customer_id",
        F.col("v.company").alias("company"),
        F.col("v.branch").alias("branch"),
        F.col("v.customer_code").alias("customer_code"),
        F.col("v.route").alias("route"),
        F.col("v.module").alias("module"),
        F.col("v.visit_days").alias("visit_days"),
        F.col("v.cadence").alias("cadence"),
        F.col("v.last_visit").alias("last_visit"),
        F.col("v.potential").alias("potential"),
    )


def cadence_passes(cadence: Column, days_since: Column, config: RunConfig) -> Column:
    """True when the cadence code allows a visit after ``days_since`` days; unknown codes fail."""
    out = F.lit(False)
    for code, min_days in config.cadence_min_days.items():
        ok = F.lit(True) if min_days is None else days_since > F.lit(min_days)
        out = F.when(cadence == F.lit(code), ok).otherwise(out)
    return F.coalesce(out, F.lit(False))


def due_customers(latest: DataFrame, config: RunConfig) -> DataFrame:
    """Shops to visit tomorrow.

    Tomorrow's ISO weekday must be a whole token of the visit-day list (no
    trimming, so ``13`` or `` 3`` do not match day 3), and the cadence must have
    elapsed since the last visit.
    """
    weekday = iso_weekday(F.lit(config.order_date))
    days_since = days_between(F.col("last_visit"), F.lit(config.run_date))
    on_day = F.coalesce(F.array_contains(F.split(F.col("visit_days"), ";"), weekday.cast("string")), F.lit(False))
    return latest.withColumn("days_since_visit", days_since).where(
        on_day & cadence_passes(F.col("cadence"), F.col("days_since_visit"), config)
    )


def map_segment(potential: Column, config: RunConfig) -> Column:
    """Commercial segment from the potential code; any other code gives the default."""
    mapping = F.create_map(*[F.lit(x) for kv in config.segment_by_potential.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, potential), F.lit(config.default_segment))


def attach_visits(sales: DataFrame, visits: DataFrame, config: RunConfig) -> DataFrame:
    """Sales of the company joined to one visit row per shop; the visit's route,
    module and branch replace the sale's, which are kept as ``sale_route`` and
    ``sale_branch``. Shops without a visit row drop out."""
    company = sales.where(F.col("company") == F.lit(config.company)).select(
        "customer_id", "sku", "sale_date", "cases", "net_amount",
        F.col("route").alias("sale_route"), F.col("branch").alias("sale_branch"),
    )
    return company.join(
        visits.select("customer_id", "route", "module", "branch", "visit_days", "cadence", "last_visit"),
        "customer_id",
    ).select(
        "customer_id", "sku", "sale_date", "cases", "net_amount", "route", "module", "branch",
        "sale_route", "sale_branch", "visit_days", "cadence", "last_visit",
    )


def attach_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the active product description to each row, without multiplying rows.

    ``products`` has one row per SKU (``read_active_products``); it is bounded by
    the catalog, so Spark may broadcast it under its size threshold.
    """
    return sales.join(products.select("sku", "description"), "sku", "left")


def attach_segments(visits: DataFrame, segments: DataFrame, config: RunConfig) -> DataFrame:
    """Segment of each shop from the segment file, or the default when it has none.

    Several differing values for one shop resolve to the smallest; values are kept
    as written.
    """
    found = (
        segments.where(F.col("new_segment").isNotNull())
        .groupBy(F.col("id_cliente").alias("customer_id"))
        .agg(F.min("new_segment").alias("file_segment"))
    )
    return visits.select("customer_id").join(found, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("file_segment"), F.lit(config.default_segment)).alias("segment"),
        F.col("file_segment").isNotNull().alias("from_file"),
    )


def demote_nonpositive(activity: DataFrame, config: RunConfig) -> DataFrame:
    """Per customer: the default segment when any sales line has a net amount of zero
    or less (returns, free goods), else the segment already attached.
    ``activity`` is ``signals.customer_activity``."""
    return activity.select(
        "customer_id",
        F.when(F.col("any_nonpositive"), F.lit(config.default_segment)).otherwise(F.col("segment")).alias("segment"),
        F.col("any_nonpositive").alias("demoted"),
    )


DUE_SALES_COLUMNS = [
    "customer_id", "company", "branch", "route", "module", "customer_code", "sku", "sale_date", "month",
    "cases", "unit_cases", "net_amount", "brand", "category", "business_type", "business_subtype",
    "created_date", "description", "segment", "visit_days", "cadence", "last_visit",
]


def due_sales(raw_sales: DataFrame, due: DataFrame, products: DataFrame, config: RunConfig) -> DataFrame:
    """All sales history of the shops due tomorrow, enriched with visit and product fields.

    ``raw_sales`` is the sales feed as sent. Its rows meet the due customers on the
    raw company and customer codes first, so the keys, dates and labels are parsed
    (``read_sales_feed``) only for the rows of shops due tomorrow. The visit row's
    route, module and branch replace the sale's; the segment comes from the visit's
    potential code. Repeated feed rows stay repeated.
    """
    from order_advisor.sources.readers import read_sales_feed

    visit = due.select(
        F.col("company").alias("cod_compania"),
        F.col("customer_code").alias("cod_cliente"),
        F.col("branch").alias("v_branch"),
        F.col("route").alias("v_route"),
        F.col("module").alias("v_module"),
        F.col("visit_days").alias("v_visit_days"),
        F.col("cadence").alias("v_cadence"),
        F.col("last_visit").alias("v_last_visit"),
        map_segment(F.col("potential"), config).alias("v_segment"),
    )
    carried = ("v_branch", "v_route", "v_module", "v_visit_days", "v_cadence", "v_last_visit", "v_segment")
    joined = raw_sales.where(F.col("cod_compania") == F.lit(config.company)).join(visit, ["cod_compania", "cod_cliente"])
    enriched = attach_products(read_sales_feed(joined, config, carried), products)
    return enriched.select(
        "customer_id", "company",
        F.col("v_branch").alias("branch"),
        F.col("v_route").alias("route"),
        F.col("v_module").alias("module"),
        "customer_code", "sku", "sale_date", "month", "cases", "unit_cases", "net_amount", "brand", "category",
        "business_type", "business_subtype", "created_date", "description",
        F.col("v_segment").alias("segment"),
        F.col("v_visit_days").alias("visit_days"),
        F.col("v_cadence").alias("cadence"),
        F.col("v_last_visit").alias("last_visit"),
    )


def drop_incomplete(due: DataFrame) -> DataFrame:
    """Rows usable for modelling: a sale date, a customer and a SKU."""
    return due.na.drop(subset=["sale_date", "customer_id", "sku"])


def model_groups(due: DataFrame, config: RunConfig) -> DataFrame:
    """Per route: customers and SKUs with dated sales, and the model group.

    A route with at least ``min_skus_per_group`` SKUs is its own group, named by its
    code; smaller routes share one pooled group.
    """
    return (
        drop_incomplete(due)
        .groupBy("route")
        .agg(F.count_distinct("customer_id").alias("customers"), F.count_distinct("sku").alias("skus"))
        .select(
            "route", "customers", "skus",
            F.when(F.col("skus") >= F.lit(config.min_skus_per_group), F.col("route").cast("string"))
            .otherwise(F.lit(config.pooled_group)).alias("model_group"),
        )
    )


def customers_without_sales(visits: DataFrame, sales: DataFrame) -> DataFrame:
    """Planned shops with no sales at all, and whether nobody on their route has sales.

    Starts from the visit plan, so routes without any sales are visible.
    """
    buyers = sales.select("customer_id").distinct().withColumn("has_sales", F.lit(True))
    marked = visits.select("customer_id", "route").join(buyers, "customer_id", "left")
    routes = marked.groupBy(F.col("route").alias("r_route")).agg(
        F.bool_or(F.col("has_sales").isNotNull()).alias("route_has_sales")
    )
    return (
        marked.where(F.col("has_sales").isNull())
        .join(routes, F.col("route").eqNullSafe(F.col("r_route")), "left")
        .select(
            "customer_id", "route",
            (~F.coalesce(F.col("route_has_sales"), F.lit(False))).alias("route_without_sales"),
        )
    )
