"""Daily runs on the small feeds: what they write, what they read again, and their gate."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from order_advisor import jobs
from order_advisor.config import CAP_BY_SEGMENT, RuleSet
from order_advisor.sources import writers
from order_advisor.sources.feeds import RUN_DATE_CONF, Feeds
from order_advisor.sources.published import DatedTable
from order_advisor.streaming.replay import order_days
from tests.rows import feeds_dir

PAIR = ["Cliente", "Producto"]


@pytest.fixture
def feeds(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def setting(spark):
    """Sets session settings for one test."""
    names = []

    def put(name, value):
        names.append(name)
        spark.conf.set(name, value)

    yield put
    for name in names:
        spark.conf.unset(name)


def test_consecutive_runs_never_repeat_a_suggestion(spark, feeds, scratch, setting):
    # Made up: the second day's batch holds the first one's sales, and all shops are due on both days.
    given = Feeds(spark, feeds)
    sales = given["sales_feed"].where("fecha_proceso = 20260224")
    tables = {name: given[name] for name in ("product_master", "assortment", "branch_stock", "sku_allowlist", "order_history", "input_manifest")}
    tables["sales_feed"] = sales.unionByName(sales.withColumn("fecha_proceso", F.lit(20260225)))
    tables["visit_plan"] = given["visit_plan"].withColumns({"dias_de_visita__c": F.lit("3;4"), "periodo_de_visita__c": F.lit("F1")})
    feeds_dir(spark, scratch, tables)
    setting(jobs.ORDERS_DIR_CONF, f"{scratch}/orders")
    published = []
    for day in ("2026-02-24", "2026-02-25"):
        setting(RUN_DATE_CONF, day)
        published.append({tuple(r) for r in jobs.suggest_orders_by_popularity(spark, scratch).select(*PAIR).collect()})
    assert all(published)
    assert not published[0] & published[1]


def test_a_shop_without_dated_sales_gets_as_many_lines_as_by_popularity(spark, feeds, scratch):
    shop = int(jobs.suggest_orders_by_popularity(spark, feeds).agg(F.min("Cliente")).first()[0])
    given = Feeds(spark, feeds)
    tables = {name: given[name] for name in ("visit_plan", "product_master", "assortment", "branch_stock", "sku_allowlist", "order_history", "input_manifest")}
    # Made up: none of this shop's sales has a date.
    dated = F.when(F.col("cod_cliente") != shop, F.col("fecha_liquidacion"))
    feeds_dir(spark, scratch, tables | {"sales_feed": given["sales_feed"].withColumn("fecha_liquidacion", dated)})
    counts = [
        {r["Cliente"]: r["count"] for r in job(spark, scratch).groupBy("Cliente").count().collect()}
        for job in (jobs.suggest_orders, jobs.suggest_orders_by_popularity)
    ]
    assert counts[0] == counts[1] and str(shop) in counts[0]


def test_first_orders_go_to_other_shops_than_the_daily_job(spark, data_root):
    folder = os.path.join(data_root, "odd")
    first = jobs.suggest_first_orders(spark, folder).toPandas()
    assert len(first) and not first.duplicated(PAIR).any()
    assert not set(first["Cliente"]) & set(jobs.suggest_orders_by_popularity(spark, folder).toPandas()["Cliente"])


def test_days_in_a_row_start_with_the_daily_job_and_repeat_nothing(spark, feeds):
    lines = order_days(spark, feeds, 3, RuleSet.production("popularity"))
    assert lines.groupBy("Compania", *PAIR).count().where("count > 1").isEmpty()
    first = lines.where(F.col("Fecha") == F.lit(dt.date(2026, 2, 25)))
    daily = jobs.suggest_orders_by_popularity(spark, feeds)
    assert first.exceptAll(daily).isEmpty() and daily.exceptAll(first).isEmpty()


def test_a_strict_run_fails_on_flagged_files(spark, feeds, setting):
    setting(jobs.STRICT_INPUTS_CONF, "true")
    with pytest.raises(jobs.StaleInputError):
        jobs.suggest_orders_by_popularity(spark, feeds)


def test_three_step_run_writes_weights_and_candidates(spark, feeds):
    assert not jobs.suggest_orders_three_step_rules(spark, feeds).isEmpty()
    out, day = writers.run_folder(spark, feeds), dt.date(2026, 2, 24)
    assert DatedTable(spark, f"{out}/weights", fmt="json").versions()[day]
    candidates = DatedTable(spark, f"{out}/three_step/candidates").versions()[day]
    assert spark.read.parquet(candidates).count() > 0


def test_raw_frequency_run_suggests_unbought_skus_within_the_cap(spark, feeds):
    lines = jobs.suggest_orders_raw_frequency(spark, feeds).toPandas()
    sales = jobs.prepare_due_sales(spark, feeds).toPandas()
    assert len(lines)
    bought = set(zip(sales["customer_code"].astype(str), sales["sku"]))
    assert not bought & set(zip(lines["Cliente"], lines["Producto"]))
    segments = sales.groupby("customer_code")["segment"].first()
    demoted = set(sales.loc[sales["net_amount"] <= 0, "customer_code"])
    for customer, count in lines.groupby("Cliente").size().items():
        segment = "OPTIMIZAR" if int(customer) in demoted else segments[int(customer)]
        assert count <= CAP_BY_SEGMENT[segment]


def test_every_pair_of_a_route_has_the_outcome_that_the_funnel_counts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    outcomes = jobs.explain_suggestions(spark, folder).toPandas()
    assert not outcomes.duplicated(["customer_id", "sku"]).any()
    funnel = jobs.rule_funnel(spark, folder).toPandas().sort_values("stage_order")
    dropped = -funnel["rows"].diff().iloc[1:].astype(int)
    counts = outcomes["outcome"].value_counts()
    assert {s: counts.get(s, 0) for s in funnel["stage"].iloc[1:]} == dict(zip(funnel["stage"].iloc[1:], dropped))
    assert counts.get("suggested", 0) == funnel["rows"].iloc[-1]
    due = {r[0] for r in jobs.due_customers(spark, folder).select("customer_id").collect()}
    assert due == set(outcomes["customer_id"])
