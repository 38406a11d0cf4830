"""Job entry points: one function ``(spark, data_dir) -> DataFrame`` per result.

``data_dir`` is a feed folder (``sales_feed``, ``visit_plan``, ``product_master``,
``customer_segments``, ``assortment``, ``branch_stock``, ``stockouts``,
``sku_allowlist``, ``order_history``, ``input_manifest``). The run date is the
session setting ``spark.orderAdvisor.runDate`` or else the newest batch of the
sales feed. Jobs that publish write under the session's checkpoint folder
(``spark.checkpoint.dir``); the order files of the daily jobs go to
``spark.orderAdvisor.ordersDir`` when it is set. With ``spark.orderAdvisor.strictInputs``
the daily jobs fail on empty, tiny or stale feed files.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from order_advisor.config import PILOT_ROUTES, RuleSet, RunConfig
from order_advisor.operators import model, planning, prepare, reports, rules, selection, signals
from order_advisor.plans.daily import DailyRun
from order_advisor.sources import writers
from order_advisor.sources.feeds import Feeds
from order_advisor.sources.published import DatedTable
from order_advisor.sources.readers import as_batch

log = logging.getLogger("order_advisor")

ORDERS_DIR_CONF = "spark.orderAdvisor.ordersDir"
STRICT_INPUTS_CONF = "spark.orderAdvisor.strictInputs"


def _run(spark: SparkSession, data_dir: str, rule_set: RuleSet | None = None) -> DailyRun:
    return DailyRun.open(spark, data_dir, rule_set)


def _popularity(spark: SparkSession, data_dir: str) -> DailyRun:
    return _run(spark, data_dir, RuleSet.production("popularity"))


def _stage_folder(run: DailyRun, label: str) -> str:
    return f"{writers.run_folder(run.feeds.spark, run.feeds.root)}/{label}/{run.config.run_date.isoformat()}"


def _staged(run: DailyRun, label: str) -> DailyRun:
    """Stage what the rules and signals read of the run's due sales, and continue from there."""
    run.stage_lines(_stage_folder(run, label))
    return run


def _model_run(spark: SparkSession, data_dir: str) -> DailyRun:
    """An ALS-ranked run for the jobs that fit or rate."""
    return _with_purchases(_run(spark, data_dir))


def _with_purchases(run: DailyRun) -> DailyRun:
    """Let the run stage the purchase days of its shops, but not the due sales: the model needs
    only four of their columns, and reads them once."""
    folder = _stage_folder(run, "model")
    run.stage_due(folder)
    run.use_due_sales(run.due_sales, f"{folder}/shared")
    return run


def _with_model(run: DailyRun) -> DailyRun:
    """Give the run the model of its inputs.

    It is fitted once and stored. Every later job with the same feed files, run date and
    settings reads it.
    """
    day = run.config.run_date
    inputs = run.feeds.state("sales_feed", "visit_plan", "product_master")
    key = hashlib.sha256(f"{inputs or uuid.uuid4()}\n{run.config}".encode()).hexdigest()[:16]
    table = _published(run, f"models/{key}")
    stored = table.day(_parse_datatype_string(model.FACTORS_SCHEMA), day)
    if stored is None:
        stored = table.publish((run if run.stage_dir else _with_purchases(run)).factors, day)
    run.use_model(stored)
    return run


def _rules_run(spark: SparkSession, data_dir: str) -> DailyRun:
    """A popularity-ranked run with staged due sales, for the rule and selection jobs."""
    return _staged(_popularity(spark, data_dir), "popularity")


# ---------------------------------------------------------------- sources


def read_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's batch of the sales feed, typed, keyed and cleaned; unusable rows left out."""
    return _run(spark, data_dir).sales


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of today's batch that cannot be used, with the reason."""
    return _run(spark, data_dir).quarantine


def read_visit_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit plan, typed, with the customer key and parsed visit days."""
    return _run(spark, data_dir).visit_plan


def read_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active SKUs of the country with one description each."""
    return _run(spark, data_dir).products


def load_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer, SKU, date) suggested in the latest publications before tomorrow."""
    return _run(spark, data_dir).history


def audit_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness flags of the listed feed files. Flagged files and an empty listing are
    logged; with ``spark.orderAdvisor.strictInputs`` they fail the job."""
    return _checked_inputs(_run(spark, data_dir))


def _checked_inputs(run: DailyRun) -> DataFrame:
    audit = reports.audit_inputs(run.feeds["input_manifest"], run.config)
    flagged = audit.where(~F.col("ok")).select("key")
    shown = [r["key"] for r in flagged.orderBy("key").limit(20).collect()]
    if shown:
        log.warning("%d input files flagged by the freshness check, first ones: %s", flagged.count(), shown)
    elif audit.isEmpty():
        log.warning("no input files are listed")
    if run.feeds.spark.conf.get(STRICT_INPUTS_CONF, "false").lower() == "true":
        require_fresh_inputs(audit)
    return audit


class StaleInputError(RuntimeError):
    """Raised by the freshness gate."""


def require_fresh_inputs(audit: DataFrame) -> None:
    """Fail the run when no file is listed or any listed file is empty, tiny or stale."""
    counts = audit.agg(F.count(F.lit(1)).alias("files"), F.count_if(~F.col("ok")).alias("flagged")).first()
    if counts["files"] == 0:
        raise StaleInputError("no input files are listed")
    if counts["flagged"]:
        bad = [r["key"] for r in audit.where(~F.col("ok")).select("key").limit(20).collect()]
        raise StaleInputError(f"{counts['flagged']} input files are empty, tiny or stale: {bad}")


def scope_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw visit-plan rows of the company, channel and routes of the run."""
    run = _run(spark, data_dir)
    return prepare.scope_visits(run.feeds["visit_plan"], run.config)


def scope_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales rows of the pilot routes and of their planned customers (all batches)."""
    run = _run(spark, data_dir)
    config = RunConfig(run_date=run.config.run_date, routes=PILOT_ROUTES)
    scoped = prepare.scope_sales(run.feeds["sales_feed"], run.feeds["visit_plan"], config)
    return scoped.select("cod_cliente", "cod_ruta", "fecha_liquidacion", "id_producto", "cant_cajafisicavta")


def extract_scoped_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the scoped visit plan and sales, the active products and this month's
    stock-out facts; returns the staged sales."""
    run = _run(spark, data_dir)
    config = run.config
    out = f"{writers.run_folder(spark, data_dir)}/extract/{config.run_date.isoformat()}"
    visits = prepare.scope_visits(run.feeds["visit_plan"], config)
    writers.stage_table(visits, f"{out}/visit_plan")
    sales = writers.stage_table(prepare.scope_sales(run.feeds["sales_feed"], run.feeds["visit_plan"], config), f"{out}/sales")
    products = run.feeds["product_master"].where(
        (F.col("estado") == F.lit("A")) & (F.col("instancia") == F.lit(config.country))
    ).select("cod_articulo_magic", "desc_articulo").distinct()
    writers.stage_table(products, f"{out}/active_products")
    stockouts = run.feeds["stockouts"].where(
        (F.col("id_pais") == F.lit(config.country)) & (F.col("id_periodo") == F.lit(config.period))
    )
    writers.stage_table(stockouts, f"{out}/stockouts")
    return sales


# ---------------------------------------------------------------- preparation


def latest_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One visit row per in-scope shop."""
    return _run(spark, data_dir).visits


def due_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops to visit tomorrow."""
    return _run(spark, data_dir).due


def map_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial segment of each planned shop from its potential code."""
    run = _run(spark, data_dir)
    return run.visits.select("customer_id", "potential", prepare.map_segment(F.col("potential"), run.config).alias("segment"))


def attach_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales joined to each shop's visit row; the visit's route, module and branch win."""
    run = _run(spark, data_dir)
    return prepare.attach_visits(run.sales, run.visits, run.config)


def attach_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with the active product description."""
    run = _run(spark, data_dir)
    return prepare.attach_products(run.sales, run.products).select("customer_id", "sku", "sale_date", "cases", "description")


def attach_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of each planned shop from the segment file."""
    run = _run(spark, data_dir)
    return prepare.attach_segments(run.visits, run.feeds["customer_segments"], run.config)


def demote_nonpositive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment with shops that had a non-positive sales line demoted."""
    run = _run(spark, data_dir)
    return prepare.demote_nonpositive(run.activity, run.config)


def customers_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned shops with no sales, and whether their whole route has none."""
    run = _run(spark, data_dir)
    return prepare.customers_without_sales(run.visits, run.sales)


def model_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model group of each route (its own, or the pool of small routes); also writes the
    due sales as one extract per group."""
    run = _run(spark, data_dir)
    folder = _stage_folder(run, "model")
    run.use_due_sales(writers.stage_table(run.due_sales, f"{folder}/due_sales"), f"{folder}/shared")
    _write_extracts(run)
    return run.groups


def _tag_groups(run: DailyRun) -> DataFrame:
    groups = run.groups.select("route", "model_group")
    return run.due_sales.join(groups, "route", "left").withColumn(
        "model_group", F.coalesce(F.col("model_group"), F.lit(run.config.pooled_group))
    )


def _write_extracts(run: DailyRun) -> DataFrame:
    """Write the due sales as one extract per model group, and read them back.

    Rows are brought together by group first, large groups in several parts, so that not
    every task writes a file for every group.
    """
    tagged = _tag_groups(run).hint("rebalance", "model_group")
    return _published(run, "extracts").publish(tagged, run.config.run_date, ("model_group",))


def _published(run: DailyRun, name: str, date_column: str = "run_date", fmt: str = "parquet") -> DatedTable:
    """A table that the jobs over one feed folder publish, under one known name."""
    return DatedTable(run.feeds.spark, f"{writers.run_folder(run.feeds.spark, run.feeds.root)}/{name}", date_column, fmt)


def write_group_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the due sales as one extract per model group and report what each holds."""
    return _write_extracts(_run(spark, data_dir)).groupBy("model_group").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers")
    )


def _write_weights(run: DailyRun) -> DataFrame:
    return _published(run, "weights", fmt="json").publish(run.weights, run.config.run_date)


def category_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiered category weights per business sub-type, saved as JSON and read back."""
    return _write_weights(_run(spark, data_dir))


def prepare_due_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preparation job: publish the visit backup, the enriched due sales, one
    extract per model group and the category weights; returns the due sales."""
    run = _run(spark, data_dir)
    day = run.config.run_date
    _published(run, "visit_backup").publish(prepare.scope_visits(run.feeds["visit_plan"], run.config), day)
    due = _published(run, "due_sales").publish(run.due_sales, day)
    run.use_due_sales(due)
    _write_extracts(run)
    _write_weights(run)
    return due


# ---------------------------------------------------------------- signals


def route_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted SKUs each route sold in the last 14 days."""
    run = _run(spark, data_dir)
    return signals.route_assortment(run.due_sales, run.config, run.rules.route_recent_days)


def branch_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted SKUs per branch, overall and on the three days before the run date."""
    run = _run(spark, data_dir)
    return signals.branch_assortment(run.sales, run.config)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net-sales trend per route and SKU."""
    return _run(spark, data_dir).trend


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of stock cover per branch and SKU."""
    return _run(spark, data_dir).cover


def stock_cover_last_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older stock rule over each SKU's last three sale dates at the branch."""
    run = _run(spark, data_dir)
    return signals.stock_cover_last_dates(run.due_sales, run.feeds["stockouts"], run.config)


def customer_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying regularity of each due customer."""
    return _run(spark, data_dir).regularity


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, old or unknown account age of each due customer."""
    return _run(spark, data_dir).tenure


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per due customer with export keys, business type and visit fields."""
    return _run(spark, data_dir).profile


def attach_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of each SKU from its latest sale."""
    return _run(spark, data_dir).categories


# ---------------------------------------------------------------- model


def popularity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SKU of each due customer's route, ranked by number of buyers."""
    return _popularity(spark, data_dir).popularity


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchase dates per customer and SKU."""
    return _run(spark, data_dir).frequency


def frequency_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model group, the maxima of the 1-D k-means clusters of purchase frequency."""
    return _run(spark, data_dir).clusters


def frequency_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-5 rating of each (customer, SKU) from its group's cluster maxima."""
    return _model_run(spark, data_dir).ratings


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense integer ids of the customers and SKUs of each model group."""
    return model.index_ids(_model_run(spark, data_dir).ratings)


def generate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model job: per-group implicit ALS ranking of every SKU for each customer,
    written as the candidates table of the run date (replacing the previous one)."""
    run = _with_model(_run(spark, data_dir))
    return _published(run, "candidates").publish(run.model_candidates, run.config.run_date)


def shortlist_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` SKUs that the model ranks first for each shop, as a rep's screen shows them."""
    return model.rank_factors(_with_model(_run(spark, data_dir)).factors, top=n)


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and SKU factor vectors of each group's fit."""
    return model.model_factors(_with_model(_run(spark, data_dir)).factors)


def als_raw_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant model on raw frequencies, ranking only never-bought SKUs."""
    return _model_run(spark, data_dir).raw_candidates


# ---------------------------------------------------------------- rules


def filter_route_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _popularity(spark, data_dir)
    recent = signals.recent_route_skus(run.route_sku, run.config, run.rules.route_recent_days)
    return rules.filter_route_recent(run.candidates, recent)


def filter_authorized(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _popularity(spark, data_dir)
    return rules.filter_authorized(run.candidates, run.feeds["assortment"], run.customers)


def filter_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _popularity(spark, data_dir)
    return rules.filter_in_stock(run.candidates, run.cover, run.customers)


def filter_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _popularity(spark, data_dir)
    return rules.filter_allowlist(run.candidates, run.feeds["sku_allowlist"])


def filter_denylist(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _popularity(spark, data_dir)
    deny = rules.default_denylist(run.feeds["product_master"], run.config)
    return rules.filter_denylist(run.candidates, deny)


def suppress_recent_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _popularity(spark, data_dir)
    return rules.suppress_recent_recs(run.candidates, run.history)


def suppress_recent_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _popularity(spark, data_dir)
    return rules.suppress_recent_purchases(run.candidates, signals.recent_purchases(run.customer_sku, run.config))


def category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct candidate categories per customer before the repurchase rule."""
    return _rules_run(spark, data_dir).category_count


def rerank_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _popularity(spark, data_dir)
    return selection.rerank_by_trend(run.candidates, run.trend)


def best_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rules_run(spark, data_dir).best


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rules_run(spark, data_dir).top.select("customer_id", "category", "sku", "weight", "rank")


def cap_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rules_run(spark, data_dir).capped.select("customer_id", "category", "sku", "rank", "segment", "cap")


def apply_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules job over popularity candidates: the analytics table, written by order date."""
    return _write_analytics(_rules_run(spark, data_dir), "rules")


def _write_analytics(run: DailyRun, job: str) -> DataFrame:
    return _published(run, f"{job}/analytics", "order_date").publish(run.analytics, run.config.order_date)


# ---------------------------------------------------------------- daily job


def _daily(spark: SparkSession, data_dir: str, rule_set: RuleSet, variant: str) -> DataFrame:
    """Run the daily job end to end and publish tomorrow's order file.

    Steps: check input freshness (flagged files are logged, or fail a strict run), stage
    the enriched due sales, rank candidates (staged when a model ranks them), apply the
    rules, write the analytics table and the order file of tomorrow (replacing an earlier
    one of that date) and print the run summary. What earlier runs published into the
    order folder counts as history, besides the history feed. Returns tomorrow's order
    lines as published.
    """
    run = _run(spark, data_dir, rule_set)
    day = run.config.run_date
    out = f"{writers.run_folder(spark, data_dir)}/{variant}"
    orders = spark.conf.get(ORDERS_DIR_CONF, None) or f"{out}/orders"
    published = writers.published_before(spark, orders, run.config.order_date, run.config.history_publications)
    if published is not None:
        run = DailyRun(run.feeds, run.config, rule_set, run.feeds["order_history"].unionByName(published))
    _checked_inputs(run)
    due = writers.stage_table(run.due_sales, f"{out}/due_sales/{day.isoformat()}")
    run.use_due_sales(due, f"{out}/shared/{day.isoformat()}")
    if rule_set.write_steps:
        _write_weights(run)
    if rule_set.write_steps or rule_set.ranking != "popularity":
        if rule_set.ranking == "als":
            _with_model(run)
        ranked = {"als": "model_candidates", "als_raw": "raw_candidates", "popularity": "popularity"}[rule_set.ranking]
        run.use_candidates(_published(run, f"{variant}/candidates").publish(getattr(run, ranked), day))
    analytics = _write_analytics(run, variant)
    lines_df = writers.publish_order_file(
        selection.order_lines(analytics, run.config), orders, run.config.order_date, run.feeds["order_history"]
    )
    pareto = reports.sku_combination_pareto(analytics)
    summary = reports.run_summary(analytics, pareto).first()
    print(f"order_advisor {variant} {run.config.order_date}: " + ", ".join(f"{k}={summary[k]}" for k in summary.asDict()))
    return lines_df.where(F.col("Fecha") == F.lit(run.config.order_date))


def suggest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job with the per-route ALS ranking."""
    return _daily(spark, data_dir, RuleSet.production("als"), "production")


def suggest_orders_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job with the deterministic popularity ranking."""
    return _daily(spark, data_dir, RuleSet.production("popularity"), "popularity")


def suggest_orders_deploy_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job with 30-day route recency, file segments and no stock rule."""
    return _daily(spark, data_dir, RuleSet.deploy(), "deploy")


def suggest_orders_three_step_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job with line-based stock demand and no allow-list."""
    return _daily(spark, data_dir, RuleSet.three_step(), "three_step")


def suggest_orders_raw_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job with the raw-frequency model and demoted segments."""
    return _daily(spark, data_dir, RuleSet.raw_frequency(), "raw_frequency")


def publish_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export tomorrow's order file from the analytics table; returns the whole order folder."""
    run = _rules_run(spark, data_dir)
    out = f"{writers.run_folder(spark, data_dir)}/publish"
    analytics = _write_analytics(run, "publish")
    lines = writers.publish_order_file(
        selection.order_lines(analytics, run.config), f"{out}/orders", run.config.order_date, run.feeds["order_history"]
    )
    summary = reports.run_summary(analytics, reports.sku_combination_pareto(analytics)).first()
    print(
        f"order_advisor publish {run.config.order_date}: customers={summary['customers']}, "
        f"categories={summary['categories']}, skus={summary['skus']}, combinations={summary['combinations']}"
    )
    return lines


def merge_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tomorrow's lines into the date-partitioned order history."""
    run = _popularity(spark, data_dir)
    out = writers.run_folder(spark, data_dir)
    lines = suggest_orders_by_popularity(spark, data_dir)
    return writers.merge_order_history(run.feeds["order_history"], lines, f"{out}/order_history", run.config.order_date)


# ---------------------------------------------------------------- reports


def _analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytics table, staged because the reports read it more than once."""
    return writers.stage_new(_rules_run(spark, data_dir).analytics, "analytics")


def category_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_combinations(_analytics(spark, data_dir))


def sku_combination_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sku_combination_pareto(_analytics(spark, data_dir)).select(
        "position", "combination", "customers", "share", "cumulative"
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _analytics(spark, data_dir)
    return reports.run_summary(recs, reports.sku_combination_pareto(recs))


def model_vs_popularity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, how many of the lines chosen with the ALS ranking the popularity
    ranking would also choose.

    Both rankings run over one staged copy of the due sales and one set of tables on
    shops and SKUs; the ALS candidates are staged before the rules, as in the daily job.
    """
    als = _with_model(_staged(_run(spark, data_dir, RuleSet.production("als")), "overlap"))
    day = als.config.run_date.isoformat()
    folder = f"{writers.run_folder(spark, data_dir)}/overlap/{day}"
    staged = writers.stage_table(als.model_candidates, f"{folder}/candidates")
    als.use_candidates(staged)
    return reports.ranking_overlap(als.analytics, als.ranked_by(RuleSet.production("popularity")).analytics)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recommendation_coverage(_analytics(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _rules_run(spark, data_dir)
    return reports.duplicate_audit(run.order_lines)


def rule_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rules_run(spark, data_dir).funnel


def explain_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every shop due tomorrow and every SKU of its route: ``suggested``, or the rule
    that removed it; shops without sales have one row that says so."""
    return _rules_run(spark, data_dir).outcomes


def suggestion_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and segment, the share of published lines that the shop bought within 14
    days after the order date, to see whether suggestions are taken."""
    run = _run(spark, data_dir)
    later = DailyRun(run.feeds.with_table("sales_feed", as_batch(run.feeds["sales_updates"], run.config.run_date)), run.config)
    shops = run.visits.withColumn("segment", prepare.map_segment(F.col("potential"), run.config))
    return reports.suggestion_uptake(run.feeds["order_history"], run.sales.unionByName(later.sales), shops, run.config)


def backtest_ranking(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Rank SKUs from the sales known ``days`` ago, with the model and by popularity, and
    count how many purchases since then are in each shop's top five."""
    run = _staged(_run(spark, data_dir), "backtest")
    cut = run.config.days_before(days)
    past = DailyRun(run.feeds, run.config)
    past.use_due_sales(run.due_sales.where(F.col("sale_date") <= F.lit(cut)), f"{run.stage_dir}-past")
    since = run.due_sales.where(
        (F.col("cases") > 0) & (F.col("sale_date") > F.lit(cut)) & (F.col("sale_date") <= F.lit(run.config.run_date))
    )
    groups = past.profile.select("customer_id", "route").join(past.groups.select("route", "model_group"), "route")
    return reports.ranking_hits(
        since.select("customer_id", "sku").distinct(), groups.select("customer_id", "model_group"),
        model.rank_factors(past.factors, top=reports.TOP), past.popularity,
    )


def suggest_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines for shops due tomorrow that have no sales yet, which the daily job leaves
    out: the SKUs that most shops of their route buy."""
    return _rules_run(spark, data_dir).first_orders


def plan_visit_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shops that each route has to visit on each of the next 28 days."""
    run = _run(spark, data_dir)
    return planning.visit_calendar(run.visits, run.config)


def stockout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """This month's days without stock per branch and SKU, and what would have sold on them."""
    run = _run(spark, data_dir)
    return planning.stockout_losses(run.feeds["stockouts"], run.sales, run.config)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many purchases hold each pair of SKUs, and how far that exceeds chance."""
    run = _run(spark, data_dir)
    return planning.bought_together(writers.stage_new(planning.baskets(run.sales, run.config), "baskets"))


def check_feed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each feed name a shop or product that another feed lacks."""
    run = _run(spark, data_dir)
    raw = [run.feeds[name] for name in ("customer_segments", "assortment", "branch_stock", "sku_allowlist")]
    return reports.feed_links(run.sales, run.visits, run.products, *raw, run.config)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return reports.profile_columns(run.visits, run.sales)


def territory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.territory_profile(_run(spark, data_dir).sales)


def route_visit_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shops each route visits on which days, to see how its week is planned.

    A shop counts once, so one of its sales is enough to meet its visit row.
    """
    run = _run(spark, data_dir)
    sales = run.sales.dropDuplicates(["company", "customer_id"])
    return reports.route_visit_patterns(prepare.attach_visits(sales, run.visits, run.config))


def replay_order_days(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Backfill the ``days`` runs ending on the run date, each suppressing what the
    earlier ones published; returns the published lines of all replayed dates."""
    from order_advisor.streaming.replay import replay_days

    feeds = Feeds(spark, data_dir)
    last = feeds.run_date()
    dates = [last - dt.timedelta(days=n) for n in range(days - 1, -1, -1)]
    return replay_days(spark, data_dir, dates, RuleSet.production("popularity"))


def run_order_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job on seven days in a row from the run date, each with the sales delivered
    until then and with all lines published before, so that no suggestion is repeated."""
    from order_advisor.streaming.replay import order_days

    return order_days(spark, data_dir, 7, RuleSet.production("popularity"))
