"""Planning around the daily job: visits ahead, sales lost to stock-outs, products that sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_advisor.config import RunConfig
from order_advisor.functions import days_between, iso_weekday
from order_advisor.operators.prepare import cadence_passes


def visit_calendar(latest: DataFrame, config: RunConfig, days: int = 28) -> DataFrame:
    """The planned visits of each shop (``prepare.latest_visit``) on the ``days`` days after the run date.

    A shop is visited on one of its weekdays once its cadence has elapsed. That visit then
    counts as its last one for the days after, so the days of a shop are gone through in
    order, within its own row.
    """
    ahead = F.sequence(F.lit(config.order_date), F.lit(config.days_before(-days)))

    def plan(state, day):
        since = days_between(state["last"], F.date_sub(day, 1))
        on_day = F.array_contains(F.split("visit_days", ";"), iso_weekday(day).cast("string"))
        visit = F.struct(day.alias("visit_date"), since.alias("days_since_visit"))
        return F.when(
            on_day & cadence_passes(F.col("cadence"), since, config),
            F.struct(day.alias("last"), F.concat(state["visits"], F.array(visit)).alias("visits")),
        ).otherwise(state)

    none_yet = F.array().cast("array<struct<visit_date:date,days_since_visit:int>>")
    visits = F.aggregate(ahead, F.struct(F.col("last_visit").alias("last"), none_yet.alias("visits")), plan)["visits"]
    return latest.select("customer_id", "route", "branch", "cadence", F.inline(visits)).select(
        "customer_id", "visit_date", "route", "branch", "cadence", "days_since_visit"
    )


def stockout_losses(stockouts: DataFrame, sales: DataFrame, config: RunConfig) -> DataFrame:
    """Unit cases that each branch would have sold of each SKU on this month's days without stock.

    Demand is the mean of the days with stock, days without a sale included. Days without a
    stock figure count as neither. ``sales`` is ``read_sales_feed``; its sales are summed by
    day before they meet the stock days.
    """
    key = ["branch", "sku", "sale_date"]
    days = stockouts.where(
        (F.col("id_pais") == config.country) & (F.col("id_periodo") == config.period) & F.col("cant_cajaunitaria").isNotNull()
    ).select(
        F.col("id_sucursal").alias("branch"), F.col("id_articulo").alias("sku"), F.col("fecha_inventario").alias("sale_date"),
        (F.col("cant_cajaunitaria") <= 0).alias("out"),
    ).distinct()
    sold = sales.groupBy(*key).agg(F.sum("unit_cases").alias("units"))
    return (
        days.join(sold, key, "left").groupBy("branch", "sku").agg(
            F.count_if("out").alias("days_out"), F.count_if(~F.col("out")).alias("days_in_stock"),
            F.coalesce(F.sum(F.when(~F.col("out"), F.col("units"))), F.lit(0)).cast("double").alias("units"),
        )
        .where("days_out > 0")
        .withColumn("daily_demand", F.try_divide("units", "days_in_stock"))
        .select(
            "branch", "sku", "days_out", "days_in_stock", "daily_demand",
            F.when(F.col("daily_demand") < 0, 0.0).otherwise(F.col("days_out") * F.col("daily_demand")).alias("lost_units"),
        )
    )


def baskets(sales: DataFrame, config: RunConfig) -> DataFrame:
    """The different sets of SKUs (``skus``, sorted) that customers bought on one day, and the
    number of such purchases. Returns and lines without cases don't count."""
    bought = sales.where((F.col("company") == config.company) & F.col("sale_date").isNotNull() & (F.col("cases") > 0))
    return (
        bought.groupBy("customer_id", "sale_date").agg(F.sort_array(F.collect_set("sku")).alias("skus"))
        .groupBy("skus").agg(F.count(F.lit(1)).alias("purchases"))
    )


def bought_together(sets: DataFrame) -> DataFrame:
    """Every pair of SKUs that a purchase holds, and how far that exceeds chance (``lift``).

    ``sets`` is ``baskets``, stored, since it is read three times. Equal sets are paired once.
    A set is paired one SKU at a time, so a large one never becomes a list of all its pairs.
    """
    held = sets.select(F.explode("skus").alias("sku"), "purchases").groupBy("sku").agg(F.sum("purchases").alias("n"))
    total = sets.agg(F.sum("purchases").cast("double")).scalar()
    pairs = (
        sets.select("skus", "purchases", F.posexplode("skus").alias("at", "sku_a"))
        .select("purchases", "sku_a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"))
        .groupBy("sku_a", "sku_b").agg(F.sum("purchases").alias("purchases"))
    )
    both = pairs.join(held.select(F.col("sku").alias("sku_a"), F.col("n").cast("double").alias("n_a")), "sku_a").join(
        held.select(F.col("sku").alias("sku_b"), F.col("n").cast("double").alias("n_b")), "sku_b"
    )
    n = F.col("purchases")
    return both.withColumn("total", total).select(
        "sku_a", "sku_b", "purchases", (n / F.col("total")).alias("support"), (n / F.col("n_a")).alias("confidence_ab"),
        (n / F.col("n_b")).alias("confidence_ba"), (n * F.col("total") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )
