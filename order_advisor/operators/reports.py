"""Reports and data checks over a run's inputs and results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from order_advisor.config import RunConfig
from order_advisor.functions import customer_key


#: SKUs of a ranking that count when later purchases are compared with it.
TOP = 5


def _combination(recs: DataFrame, value: str) -> DataFrame:
    """Per customer, the ``value`` column in rank order joined by ``-`` (at most five parts)."""
    parts = F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(value).cast("string").alias("v"))))
    return recs.groupBy("customer_id").agg(
        F.array_join(F.transform(parts, lambda s: s["v"]), "-").alias("combination")
    )


def category_combinations(recs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most common ordered category lists, ties by list; numbered from 1."""
    counts = _combination(recs, "category").groupBy("combination").agg(F.count(F.lit(1)).alias("customers"))
    best = counts.orderBy(F.col("customers").desc(), F.col("combination").asc()).limit(top)
    order = Window.orderBy(F.col("customers").desc(), F.col("combination").asc())
    return best.select(F.row_number().over(order).cast("int").alias("position"), "combination", "customers")


def running_totals(df: DataFrame, order: list, value: str) -> DataFrame:
    """Add ``position`` (1..n in ``order``), ``running`` (sum of ``value`` up to the row)
    and ``grand_total`` (sum of ``value`` over all rows).

    Distributed: rows are range-partitioned by ``order`` and checkpointed with their
    partition number, numbered and summed within each partition, and shifted by the
    counts and sums of the partitions before them (one row per partition). No step
    holds all rows in one task, however uneven the values.
    """
    from order_advisor.sources.writers import checkpoint

    parts = checkpoint(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parts.select(
        "*",
        F.row_number().over(within).alias("_pos"),
        F.sum(value).over(upto).alias("_sum"),
    )
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_sum_before"),
        F.sum("_total").over(Window.partitionBy()).alias("grand_total"),
    )
    # One row per partition of the sort, so the broadcast is bounded by the partition count.
    return local.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        (F.col("_n_before") + F.col("_pos")).cast("int").alias("position"),
        (F.col("_sum_before") + F.col("_sum")).alias("running"),
        "grand_total",
    )


def sku_combination_pareto(recs: DataFrame) -> DataFrame:
    """Ordered SKU lists by number of customers, with share and cumulative share.

    Positions and running sums come from ``running_totals`` over the aggregated
    lists (one row per distinct list), so no task holds them all.
    """
    counts = _combination(recs, "sku").groupBy("combination").agg(F.count(F.lit(1)).alias("customers"))
    ranked = running_totals(counts, [F.col("customers").desc(), F.col("combination").asc()], "customers")
    return ranked.select(
        "position", "combination", "customers",
        (F.col("customers") / F.col("grand_total")).alias("share"),
        (F.col("running") / F.col("grand_total")).alias("cumulative"),
        F.col("running").alias("cumulative_customers"),
        F.col("grand_total").alias("total_customers"),
    )


def run_summary(recs: DataFrame, pareto: DataFrame) -> DataFrame:
    """One row: customers, categories, SKUs, lines, SKU combinations and how many of
    those fall within 80% of customers (``5 * cumulative <= 4 * total``, exact)."""
    totals = recs.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("sku").alias("skus"),
        F.count(F.lit(1)).alias("lines"),
    )
    combos = pareto.agg(
        F.count(F.lit(1)).alias("combinations"),
        F.coalesce(
            F.sum(F.when(F.col("cumulative_customers") * 5 <= F.col("total_customers") * 4, 1).otherwise(0)),
            F.lit(0),
        ).cast("long").alias("within_80"),
    )
    # Both sides are one-row aggregates; they meet on a constant key.
    one = F.lit(1).alias("_one")
    return totals.select("*", one).join(combos.select("*", one), "_one").drop("_one")


def recommendation_coverage(recs: DataFrame) -> DataFrame:
    """Customers, lines and lines per customer by route, branch and segment, plus a total."""
    dimensions = {
        "route": F.col("route").cast("string"), "branch": F.col("branch").cast("string"),
        "segment": F.col("segment"), "all": F.lit(None).cast("string"),
    }
    each = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in dimensions.items()])
    return (
        recs.select("customer_id", F.explode(each).alias("of")).groupBy("of.dimension", "of.value")
        .agg(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("lines"))
        .withColumn("lines_per_customer", F.col("lines") / F.col("customers"))
    )


def ranking_overlap(model_recs: DataFrame, popular_recs: DataFrame) -> DataFrame:
    """Per route, the chosen lines of two rankings side by side, to watch what the model changes.

    Both inputs are analytics tables of the same run date (one row per customer and
    chosen category). The line sets meet in one full outer join on (customer, SKU),
    a key with at most a handful of rows, so a route holding most customers is only
    a hot group of the final aggregate, which combines map-side. ``overlap`` is the
    share of model lines that the popularity ranking also chose; ``jaccard`` divides
    the common lines by the lines of either. Both are null for a route without lines.
    """
    def lines(recs: DataFrame, flag: str) -> DataFrame:
        return recs.select("customer_id", "sku", "route", F.lit(True).alias(flag))

    both = lines(model_recs, "in_model").join(
        lines(popular_recs, "in_popularity").withColumnRenamed("route", "_route"), ["customer_id", "sku"], "full"
    )
    flagged = both.select(
        F.coalesce(F.col("route"), F.col("_route")).alias("route"),
        "customer_id",
        F.coalesce(F.col("in_model"), F.lit(False)).alias("in_model"),
        F.coalesce(F.col("in_popularity"), F.lit(False)).alias("in_popularity"),
    )
    per_route = flagged.groupBy("route").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_if("in_model").alias("model_lines"),
        F.count_if("in_popularity").alias("popularity_lines"),
        F.count_if(F.col("in_model") & F.col("in_popularity")).alias("common_lines"),
    )
    either = F.col("model_lines") + F.col("popularity_lines") - F.col("common_lines")
    return per_route.select(
        "route", "customers", "model_lines", "popularity_lines", "common_lines",
        F.when(F.col("model_lines") > 0, F.col("common_lines") / F.col("model_lines")).alias("overlap"),
        F.when(either > 0, F.col("common_lines") / either).alias("jaccard"),
    )


def duplicate_audit(lines: DataFrame) -> DataFrame:
    """Per (company, customer) of an order file: lines against distinct SKUs."""
    return lines.groupBy("Compania", "Cliente").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("Producto").alias("distinct_skus")
    ).withColumn("duplicated", F.col("lines") > F.col("distinct_skus"))


def rule_funnel(decided: DataFrame, stages: list[str]) -> DataFrame:
    """Rows, customers, SKUs and SKUs per customer that are left after each stage.

    ``decided`` has each candidate once with ``passed``, the number of ``stages`` that it
    passed. One grouping, by customer and by SKU, gives the counts of all stages.
    """
    reached = range(len(stages) + 1)
    each = decided.groupingSets([["customer_id"], ["sku"]], "customer_id", "sku").agg(
        (F.grouping("customer_id") == 0).alias("is_customer"), F.max("passed").alias("furthest"),
        *(F.count_if(F.col("passed") >= n).alias(f"rows_{n}") for n in reached),
    )
    left = lambda n: F.struct(
        F.lit(n + 1).alias("stage_order"), F.lit(["candidates", *stages][n]).alias("stage"),
        F.coalesce(F.sum(F.when(F.col("is_customer"), F.col(f"rows_{n}"))), F.lit(0)).alias("rows"),
        F.count_if(F.col("is_customer") & (F.col("furthest") >= n)).alias("customers"),
        F.count_if(~F.col("is_customer") & (F.col("furthest") >= n)).alias("skus"),
    )
    return each.agg(F.array(*map(left, reached)).alias("stages")).select(F.inline("stages")).withColumn(
        "skus_per_customer", F.when(F.col("customers") > 0, F.col("rows") / F.col("customers"))
    )


def pair_outcomes(decided: DataFrame, stages: list[str]) -> DataFrame:
    """For each candidate, the first of the ``stages`` that it didn't pass, or ``suggested``."""
    outcome = F.get(F.array(*map(F.lit, [*stages, "suggested"])), F.col("passed"))
    return decided.select("customer_id", "route", "sku", "model_rank", outcome.alias("outcome"))


def suggestion_uptake(history: DataFrame, sales: DataFrame, shops: DataFrame, config: RunConfig, days: int = 14) -> DataFrame:
    """Published lines per route and segment, and how many of them the shop took: it
    bought the SKU on the order date or in the ``days`` after it.

    ``shops`` gives the route and the segment (one row per shop); lines of other shops
    count under nulls. Returns and lines without cases aren't purchases, free goods are.
    """
    # One date per day, so the list of a shop and SKU is bounded by the calendar.
    bought = sales.where((F.col("cases") > 0) & F.col("sale_date").isNotNull()).groupBy("customer_id", "sku").agg(
        F.collect_set("sale_date").alias("dates")
    )
    lines = history.select(
        F.concat(F.lit(f"{config.country}|"), F.col("Compania"), F.lit("|"), F.col("Cliente")).alias("customer_id"),
        F.col("Producto").alias("sku"), F.to_date("Fecha").alias("order_date"),
    )
    taken = F.exists("dates", lambda day: day.between(F.col("order_date"), F.date_add("order_date", days)))
    return (
        lines.join(bought, ["customer_id", "sku"], "left").select("customer_id", taken.alias("taken"))
        .join(shops.select("customer_id", "route", "segment"), "customer_id", "left")
        .groupBy("route", "segment").agg(F.count(F.lit(1)).alias("lines"), F.count_if("taken").alias("taken"))
        .withColumn("share", F.col("taken") / F.col("lines"))
    )


def ranking_hits(bought: DataFrame, customers: DataFrame, model: DataFrame, popularity: DataFrame, top: int = TOP) -> DataFrame:
    """Per model group, how many later purchases two rankings had among each shop's ``top``.

    ``bought`` holds distinct (customer_id, sku) pairs; those of shops that ``customers``
    (customer_id, model_group) lacks don't count.
    """
    pairs = bought.join(customers, "customer_id")
    for name, ranks in (("model_hits", model), ("popularity_hits", popularity)):
        best = ranks.where(F.col("model_rank") <= top).select("customer_id", "sku", F.lit(1).alias(name))
        pairs = pairs.join(best, ["customer_id", "sku"], "left")
    hits = pairs.groupBy("model_group").agg(
        F.count(F.lit(1)).alias("bought_pairs"), F.count("model_hits").alias("model_hits"), F.count("popularity_hits").alias("popularity_hits")
    )
    counts = customers.groupBy("model_group").agg(F.count(F.lit(1)).alias("customers")).join(hits, "model_group", "left").na.fill(0)
    return counts.select(
        "model_group", "customers", "bought_pairs", "model_hits", "popularity_hits",
        F.try_divide("model_hits", "bought_pairs").alias("model_recall"),
        F.try_divide("popularity_hits", "bought_pairs").alias("popularity_recall"),
    )


def profile_columns(visits: DataFrame, sales: DataFrame, n_dates: int = 10) -> DataFrame:
    """Value counts of the scheduling fields of the visit plan (nulls as their own value)
    and the row counts of the latest ``n_dates`` sale dates."""
    stacked = visits.select(
        F.explode(F.array(
            F.struct(F.lit("cadence").alias("column_name"), F.col("cadence").alias("value")),
            F.struct(F.lit("visit_days").alias("column_name"), F.col("visit_days").alias("value")),
            F.struct(F.lit("potential").alias("column_name"), F.col("potential").alias("value")),
            F.struct(F.lit("route").alias("column_name"), F.col("route").cast("string").alias("value")),
        )).alias("c")
    ).select("c.column_name", "c.value")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    dates = (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date").agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("sale_date").desc()).limit(n_dates)
        .select(F.lit("sale_date").alias("column_name"), F.date_format("sale_date", "yyyy-MM-dd").alias("value"), "rows")
    )
    return counts.unionByName(dates)


def territory_profile(sales: DataFrame) -> DataFrame:
    """Per (company, branch) of the sales: SKUs, customers, routes and lines."""
    return sales.groupBy("company", "branch").agg(
        F.count_distinct("sku").alias("skus"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("route").alias("routes"),
        F.count(F.lit(1)).alias("lines"),
    )


def route_visit_patterns(visited_sales: DataFrame) -> DataFrame:
    """Shops on each pattern of visit days of each route.

    Takes sales with the visit row of their shop. Patterns are the texts as the plan has
    them; a missing one is a pattern of its own.
    """
    shops = visited_sales.select("customer_id", "route", "visit_days").distinct()
    return shops.groupBy("route", "visit_days").agg(F.count(F.lit(1)).alias("customers"))


def audit_inputs(manifest: DataFrame, config: RunConfig) -> DataFrame:
    """Flag listed feed files that are empty, tiny or stale on the run date.

    Folder entries (keys ending in ``/``) are skipped. A file is stale when the UTC
    date of its modification time is before the run date.
    """
    modified_day = F.to_date(F.to_utc_timestamp(F.col("LastModified"), F.current_timezone()))
    return manifest.where(~F.col("Key").endswith("/")).select(
        F.col("Key").alias("key"),
        F.col("Size").alias("size"),
        F.col("LastModified").alias("modified"),
        (F.col("Size") == 0).alias("is_empty"),
        (F.col("Size") < F.lit(config.min_file_bytes)).alias("is_tiny"),
        (modified_day < F.lit(config.run_date)).alias("is_stale"),
    ).withColumn("ok", ~(F.col("is_empty") | F.col("is_tiny") | F.col("is_stale")))


def _links(name: str, rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """How many ``rows`` have a ``key`` that ``known`` lacks. Rows are counted by key first, so a
    shop with very many of them meets the other feed once."""
    counted = rows.groupBy(F.col(key).alias("key")).agg(F.sum("rows").alias("rows"))
    names = known.select(F.col(key).alias("key"), F.lit(True).alias("found")).distinct()
    lacks = F.col("found").isNull()
    return counted.join(names, "key", "left").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(lacks, F.col("rows"))), F.lit(0)).alias("unmatched"),
        F.count(F.when(lacks, F.col("key"))).alias("unmatched_keys"),
    ).select(F.lit(name).alias("check_name"), "rows", "unmatched", "unmatched_keys")


def feed_links(
    sales: DataFrame, visits: DataFrame, products: DataFrame, segments: DataFrame, assortment: DataFrame, stock: DataFrame,
    allowlist: DataFrame, config: RunConfig,
) -> DataFrame:
    """Whether the feeds fit together: for each link between two of them, the rows that name a
    shop or product which the other one lacks. ``sales``, ``visits`` (one row per shop) and
    ``products`` are typed, the others as sent."""
    one = F.lit(1).alias("rows")
    sku = F.col("cod_articulo_magic").alias("sku")
    sold = sales.where(F.col("company") == config.company).groupBy("customer_id", "sku").agg(F.count(F.lit(1)).alias("rows"))
    allowed = assortment.where(F.col("cod_compania") == config.company).select(
        customer_key(config.country, F.col("cod_compania"), F.col("cod_cliente")).alias("customer_id"), sku, one
    )
    stocked = stock.where(F.col("cod_compania") == config.company).select(sku, one)
    shops = visits.select("customer_id", one)
    with_segment = segments.where(F.col("new_segment").isNotNull()).select(F.col("id_cliente").alias("customer_id"))
    checks = [
        _links("sales_shop", sold, "customer_id", visits),
        _links("sales_product", sold, "sku", products),
        _links("assortment_shop", allowed, "customer_id", visits),
        _links("assortment_product", allowed, "sku", products),
        _links("stock_product", stocked, "sku", products),
        _links("allowlist_product", allowlist.select(F.col("COD_SKUS").alias("sku"), one), "sku", products),
        _links("shop_assortment", shops, "customer_id", allowed),
        _links("shop_segment", shops, "customer_id", with_segment),
    ]
    return reduce(DataFrame.unionByName, checks)
