"""Signals computed from the due sales: recent assortment, sales trend, stock
cover, buying regularity, tenure, the customer profile and category weights.

Each is an aggregate keyed by something small (route and SKU, branch and SKU,
customer, sub-type and category), so Spark combines map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from order_advisor.config import RunConfig


def _recent(due: DataFrame, config: RunConfig, days: int) -> DataFrame:
    """Rows dated after ``D - days`` (no upper bound; null dates never count)."""
    return due.where(F.col("sale_date") > F.lit(config.days_before(days)))


def _trend_windows(config: RunConfig):
    d = config.trend_days
    sale = F.col("sale_date")
    cur = (sale > F.lit(config.days_before(d))) & (sale <= F.lit(config.run_date))
    prev = (sale > F.lit(config.days_before(2 * d))) & (sale <= F.lit(config.days_before(d)))
    return cur, prev


def customer_sku_activity(due: DataFrame, config: RunConfig) -> DataFrame:
    """Per (route, customer, SKU) of the due sales: the last sale date and the net sales
    of the two trend windows (with whether the window has rows).

    One aggregation that the rules share: the route-level activity, recent
    purchases and sales trend all derive from it, so the due sales are shuffled
    once for all of them.
    """
    cur, prev = _trend_windows(config)
    return due.groupBy("route", "customer_id", "sku").agg(
        F.max("sale_date").alias("last_sale"),
        F.sum(F.when(cur, F.col("net_amount"))).alias("current"),
        F.sum(F.when(prev, F.col("net_amount"))).alias("previous"),
        F.coalesce(F.bool_or(cur), F.lit(False)).alias("in_current"),
        F.coalesce(F.bool_or(prev), F.lit(False)).alias("in_previous"),
    )


def route_sku_activity(customer_sku: DataFrame) -> DataFrame:
    """Per (route, SKU): buyers (distinct customers with any row), last sale date and
    the trend window sums, from ``customer_sku_activity``."""
    return customer_sku.groupBy("route", "sku").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.max("last_sale").alias("last_sale"),
        F.sum("current").alias("current"),
        F.sum("previous").alias("previous"),
        F.bool_or("in_current").alias("in_current"),
        F.bool_or("in_previous").alias("in_previous"),
    )


def route_assortment(due: DataFrame, config: RunConfig, days: int = 14) -> DataFrame:
    """Sorted SKUs each route sold in the last ``days`` days."""
    return (
        _recent(due, config, days)
        .groupBy("route")
        .agg(F.sort_array(F.collect_set("sku")).alias("skus"))
        .select("route", "skus", F.size("skus").alias("n_skus"))
    )


def recent_route_skus(route_sku: DataFrame, config: RunConfig, days: int = 14) -> DataFrame:
    """(route, sku) pairs with a sale in the last ``days`` days, from ``route_sku_activity``."""
    return route_sku.where(F.col("last_sale") > F.lit(config.days_before(days))).select("route", "sku")


def recent_purchases(customer_sku: DataFrame, config: RunConfig) -> DataFrame:
    """(customer_id, sku) pairs bought in the last ``repurchase_days`` days, whatever the
    quantity or sign, from ``customer_sku_activity``."""
    return customer_sku.where(
        F.col("last_sale") > F.lit(config.days_before(config.repurchase_days))
    ).select("customer_id", "sku")


def branch_assortment(sales: DataFrame, config: RunConfig, recent_days: int = 3) -> DataFrame:
    """Sorted SKUs each branch sold, overall and on the ``recent_days`` days before the run date."""
    recent = (F.col("sale_date") >= F.lit(config.days_before(recent_days))) & (
        F.col("sale_date") <= F.lit(config.days_before(1))
    )
    return (
        sales.where(F.col("company") == F.lit(config.company))
        .groupBy("branch")
        .agg(
            F.sort_array(F.collect_set("sku")).alias("skus"),
            F.sort_array(F.collect_set(F.when(recent, F.col("sku")))).alias("recent_skus"),
        )
    )


TREND_CLASSES = (("S", 0), ("M", 1), ("B", 2))
UNSEEN_TREND_RANK = 3


def sales_trend(route_sku: DataFrame) -> DataFrame:
    """Net sales per (route, SKU) in the last ``trend_days`` days against the ones before,
    from ``route_sku_activity``.

    ``pct = (current - previous) / previous * 100``, -1 when previous is 0. Rising
    is ``S`` (rank 0), flat ``M`` (1), falling ``B`` (2); so a new SKU counts as
    falling, and a negative previous flips the sign. The class is taken from the
    exact decimal sums. Pairs without rows in either window are left out.
    """
    zero = F.lit(0).cast("decimal(28,2)")
    sums = route_sku.where(F.col("in_current") | F.col("in_previous")).select(
        "route", "sku",
        F.coalesce(F.col("current"), zero).cast("decimal(28,2)").alias("current"),
        F.coalesce(F.col("previous"), zero).cast("decimal(28,2)").alias("previous"),
    )
    change = F.col("current") - F.col("previous")
    sign = F.when(F.col("previous") == 0, F.lit(-1)).otherwise(
        F.signum(change) * F.signum(F.col("previous"))
    )
    trend = F.when(sign > 0, F.lit("S")).when(sign == 0, F.lit("M")).otherwise(F.lit("B"))
    pct = F.when(F.col("previous") == 0, F.lit(-1.0)).otherwise(
        change.cast("double") / F.col("previous").cast("double") * F.lit(100.0)
    )
    return sums.select(
        "route", "sku", "current", "previous", pct.alias("pct"), trend.alias("trend"),
        F.when(trend == "S", 0).when(trend == "M", 1).otherwise(2).alias("trend_rank"),
    )


def branch_stock_cases(stock: DataFrame) -> DataFrame:
    """Stock on hand per (company, branch, sku): identical repeated feed rows count once,
    differing rows are summed."""
    return (
        stock.distinct()
        .groupBy(
            F.col("cod_compania").alias("company"),
            F.col("cod_sucursal").alias("branch"),
            F.col("cod_articulo_magic").alias("sku"),
        )
        .agg(F.sum("stock_cf").cast("decimal(28,4)").alias("stock"))
    )


def stock_cover(due: DataFrame, stock: DataFrame, config: RunConfig, demand: str = "daily") -> DataFrame:
    """Days of stock cover per (company, branch, SKU).

    Demand is over due-sales rows dated on or after ``D - stock_days``:

    * ``daily`` - the mean over sale dates of the daily sum of cases, returns included;
    * ``line`` - the mean of the positive line quantities.

    ``passes`` when demand > 0 and stock / demand > ``min_cover_days``, tested exactly
    on the decimal sums; a missing stock row or no demand fails.
    """
    recent = due.where(F.col("sale_date") >= F.lit(config.days_before(config.stock_days)))
    keys = ["company", "branch", "sku"]
    if demand == "daily":
        daily = recent.groupBy(*keys, "sale_date").agg(F.sum("cases").alias("day_cases"))
        need = daily.groupBy(*keys).agg(
            F.sum("day_cases").alias("total"), F.count(F.lit(1)).alias("n")
        )
    elif demand == "line":
        need = recent.where(F.col("cases") > 0).groupBy(*keys).agg(
            F.sum("cases").alias("total"), F.count(F.lit(1)).alias("n")
        )
    else:
        raise ValueError(f"unknown demand formula {demand!r}")
    joined = branch_stock_cases(stock).join(need, keys, "full")
    demand_value = F.col("total").cast("double") / F.col("n").cast("double")
    cover = F.when(F.col("total") != 0, F.col("stock").cast("double") / demand_value)
    passes = (F.col("total") > 0) & (
        F.col("stock") * F.col("n") > F.col("total") * F.lit(config.min_cover_days)
    )
    return joined.select(
        *keys, "stock",
        demand_value.alias("demand"),
        cover.alias("cover"),
        F.coalesce(passes, F.lit(False)).alias("passes"),
    )


def stock_cover_last_dates(due: DataFrame, stockouts: DataFrame, config: RunConfig, n_dates: int = 3) -> DataFrame:
    """Older stock rule: unit-case stock on the run date against the mean daily unit
    cases on the SKU's last ``n_dates`` sale dates at the branch.

    Cover is 0 for zero stock and 1 when unknown; a row is kept when cover >= 1, or
    when stock is zero but the SKU has sales.
    """
    base = stockouts.where(
        (F.col("id_pais") == F.lit(config.country)) & (F.col("fecha_inventario") == F.lit(config.run_date))
    ).groupBy(F.col("id_sucursal").alias("branch"), F.col("id_articulo").alias("sku")).agg(
        F.first("cant_cajaunitaria", ignorenulls=True).alias("stock_units")
    )
    daily = due.where(F.col("sale_date").isNotNull()).groupBy("branch", "sku", "sale_date").agg(
        F.sum("unit_cases").alias("day_units")
    )
    last = Window.partitionBy("branch", "sku").orderBy(F.col("sale_date").desc())
    avg_units = (
        daily.withColumn("pos", F.row_number().over(last))
        .where(F.col("pos") <= n_dates)
        .groupBy("branch", "sku")
        .agg(F.avg(F.col("day_units").cast("double")).alias("avg_units"))
    )
    joined = base.join(avg_units, ["branch", "sku"], "left")
    raw = F.when(F.col("avg_units") != 0, F.col("stock_units").cast("double") / F.col("avg_units"))
    cover = F.when(F.col("stock_units") == 0, F.lit(0.0)).otherwise(F.coalesce(raw, F.lit(1.0)))
    kept = (cover >= 1) | ((F.col("stock_units") == 0) & F.col("avg_units").isNotNull())
    return joined.select(
        "branch", "sku", "stock_units", "avg_units", cover.alias("cover"),
        F.coalesce(kept, F.lit(False)).alias("kept"),
    )


REGULARITY_CLASSES = ("Irregular", "Riesgo", "Regular", "Frecuente", "Super")


def _latest_first(day):
    """Sort key putting the latest date first and null dates last."""
    return [day.isNull().alias("no_date"), (-F.unix_date(day)).alias("recency")]


#: What the visit plan says of a shop.
SHOP_FIELDS = ["company", "branch", "route", "module", "customer_code", "segment", "visit_days", "cadence", "last_visit"]


def customer_activity(due: DataFrame, shops: DataFrame | None = None) -> DataFrame:
    """One row per due customer, in one aggregation: the visit and export fields, the
    business type of the latest sale, the latest creation date, the active months and
    whether any line had a non-positive net amount.

    The active months are a set bounded by the calendar (one entry per month of
    history), whatever the customer's volume. Profile, tenure, regularity and
    demotion are projections of this table.

    The lines of one customer and month mostly differ in day, SKU and amount alone, so they
    are first brought down to one row with the latest day, which costs far less than the sets
    and structs do. With ``shops`` (one row per due shop), the visit fields are taken from there,
    and the lines needn't carry them.
    """
    carried = SHOP_FIELDS if shops is None else []
    fields = ["customer_id", *carried, "month", "business_type", "business_subtype", "created_date"]
    due = due.groupBy(*fields).agg(F.max("sale_date").alias("sale_date"), F.min("net_amount").alias("net_amount"))
    pick = F.struct(
        *_latest_first(F.col("sale_date")),
        F.col("business_type").isNull().alias("bt_null"),
        F.col("business_type").alias("business_type"),
        F.col("business_subtype").isNull().alias("bst_null"),
        F.col("business_subtype").alias("business_subtype"),
    )
    found = due.groupBy("customer_id").agg(
        *[F.first(name).alias(name) for name in carried],
        F.min(pick).alias("p"),
        F.max("created_date").alias("created_date"),
        F.collect_set("month").alias("months"),
        F.coalesce(F.bool_or(F.col("net_amount") <= F.lit(0)), F.lit(False)).alias("any_nonpositive"),
    )
    return found if shops is None else found.join(shops.select("customer_id", *SHOP_FIELDS), "customer_id")


def customer_profile(activity: DataFrame) -> DataFrame:
    """One row per due customer: export keys, visit fields, segment, and the business
    type and sub-type of the latest sale (so a shop that changed type gets its new one).
    ``activity`` is ``customer_activity``."""
    return activity.select(
        "customer_id", "company", "branch", "route", "module", "customer_code",
        F.col("p.business_type").alias("business_type"),
        F.col("p.business_subtype").alias("business_subtype"),
        "segment", "visit_days", "cadence", "last_visit",
    )


def customer_regularity(activity: DataFrame, config: RunConfig, slots: int = 12) -> DataFrame:
    """Buying regularity from active months (``activity`` is ``customer_activity``).

    Of each customer's ``slots`` latest active months (the current month, or a later
    one, takes a slot), ``m12`` counts those in the 12 full months before the current
    one and ``m6`` those in the last 6. First match wins: m6 < 4 Irregular, m6 < 6
    Riesgo, m12 <= 6 Regular, m12 < 12 Frecuente, else Super. ``regularity2`` is
    Irregular when m6 < 4, else Regular.
    """
    current = F.trunc(F.lit(config.run_date), "month")
    kept = F.slice(F.sort_array(F.col("months"), asc=False), 1, slots)

    def count_from(months_back: int):
        start = F.add_months(current, -months_back)
        return F.size(F.filter(kept, lambda m: (m >= start) & (m < current))).cast("int")

    counts = activity.select("customer_id", count_from(12).alias("m12"), count_from(6).alias("m6"))
    m6, m12 = F.col("m6"), F.col("m12")
    regularity = (
        F.when(m6 < 4, "Irregular").when(m6 < 6, "Riesgo").when(m12 <= 6, "Regular")
        .when(m12 < 12, "Frecuente").otherwise("Super")
    )
    return counts.select(
        "customer_id", "m12", "m6", regularity.alias("regularity"),
        F.when(m6 < 4, "Irregular").otherwise("Regular").alias("regularity2"),
    )


def customer_tenure(activity: DataFrame, config: RunConfig) -> DataFrame:
    """``new_client`` when the account was created within ``new_client_days`` of the run
    date (strictly after ``D - days``), ``old_client`` before, ``nf`` when unknown.
    ``activity`` is ``customer_activity``."""
    tenure = (
        F.when(F.col("created_date").isNull(), "nf")
        .when(F.col("created_date") > F.lit(config.days_before(config.new_client_days)), "new_client")
        .otherwise("old_client")
    )
    return activity.select("customer_id", "created_date", tenure.alias("tenure"))


def sku_category(due: DataFrame) -> DataFrame:
    """One category per SKU: that of its latest dated sale (ties: the smallest), so a SKU
    moved to a new category gets the new one. Each category's latest sale is found first."""
    pick = F.struct(*_latest_first(F.col("sale_date")), F.col("category").alias("category"))
    return (
        due.where(F.col("category").isNotNull())
        .groupBy("sku", "category")
        .agg(F.max("sale_date").alias("sale_date"))
        .groupBy("sku")
        .agg(F.min(pick).alias("p"))
        .select("sku", F.col("p.category").alias("category"))
    )


def category_weights(due: DataFrame) -> DataFrame:
    """Tiered weights per (business sub-type, category) from case volume; lower is better.

    Within a sub-type, categories are ordered by volume (descending, ties by name)
    at positions p = 1..n. With n <= 5 the weight is p. Otherwise positions 1-4 get
    1, 1, 2, 2 and each later position gets 3 when v4 <= v * m, else p + 2, where v4
    is the fourth volume and m is 4 when stddev_pop / mean <= 1.2, else 2.
    """
    volume = (
        due.where(F.col("business_subtype").isNotNull() & F.col("category").isNotNull())
        .groupBy("business_subtype", "category")
        .agg(F.sum("cases").cast("decimal(28,4)").alias("volume"))
    )
    by_sub = Window.partitionBy("business_subtype")
    ordered = by_sub.orderBy(F.col("volume").desc(), F.col("category").asc())
    ranked = volume.select(
        "business_subtype", "category", "volume",
        F.row_number().over(ordered).cast("int").alias("position"),
        F.count(F.lit(1)).over(by_sub).alias("n"),
        F.stddev_pop(F.col("volume").cast("double")).over(by_sub).alias("sd"),
        F.avg(F.col("volume").cast("double")).over(by_sub).alias("mean"),
    )
    ranked = ranked.withColumn("v4", F.max(F.when(F.col("position") == 4, F.col("volume"))).over(by_sub))
    ratio = F.try_divide(F.col("sd"), F.col("mean"))
    m = F.when(ratio <= F.lit(1.2), F.lit(4)).otherwise(F.lit(2))
    p = F.col("position")
    head = F.when(p <= 2, F.lit(1)).otherwise(F.lit(2))
    tail = F.when(F.col("v4") <= F.col("volume") * m, F.lit(3)).otherwise(p + 2)
    weight = F.when(F.col("n") <= 5, p).when(p <= 4, head).otherwise(tail)
    return ranked.select("business_subtype", "category", "volume", "position", weight.cast("int").alias("weight"))
