"""Sources and sinks round-trip; reruns replace instead of appending; plans stay JVM-side."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from order_advisor import jobs, schemas
from order_advisor.config import RuleSet
from order_advisor.operators import signals
from order_advisor.plans.daily import DailyRun
from order_advisor.sources import writers
from order_advisor.sources.feeds import Feeds, read_feed
from tests.compare import diff, spark_rows
from tests.rows import due_sales, sale


def _lines(spark, day, rows):
    return spark.createDataFrame(
        [("MX", "0030", "84", str(c), 1, s, 1, 0, day) for c, s in rows], schemas.ORDER_LINE
    )


def test_publish_replaces_only_its_date(spark, scratch):
    history = spark.createDataFrame(
        [("MX", "0030", "84", "1", 1, 7, 1, 0, "2026-02-20", "D_base_pedidos_2026-02-20.csv"),
         ("MX", "0030", "84", "1", 1, 8, 1, 0, "2026-02-25", "D_base_pedidos_2026-02-25.csv")],
        schemas.ORDER_HISTORY,
    )
    day = dt.date(2026, 2, 25)
    folder = f"{scratch}/orders"
    first = spark_rows(writers.publish_order_file(_lines(spark, day, [(1, 9), (2, 9)]), folder, day, history))
    again = writers.publish_order_file(_lines(spark, day, [(1, 9), (2, 9)]), folder, day, history)
    assert diff(first, spark_rows(again)) is None
    got = sorted((r["Fecha"].isoformat(), r["Cliente"], r["Producto"]) for r in again.collect())
    assert got == [("2026-02-20", "1", 7), ("2026-02-25", "1", 9), ("2026-02-25", "2", 9)]
    named = spark.read.option("header", True).csv(f"{folder}/D_base_pedidos_2026-02-25.csv")
    assert named.columns == ["Pais", "Compania", "Sucursal", "Cliente", "Modulo", "Producto", "Cajas", "Unidades", "Fecha"]
    assert sorted((r["Cliente"], r["Fecha"]) for r in named.collect()) == [("1", "2026-02-25"), ("2", "2026-02-25")]


def test_merge_history_is_idempotent(spark, scratch):
    history = spark.createDataFrame(
        [("MX", "0030", "84", "1", 1, 7, 1, 0, "2026-02-20", "D_base_pedidos_2026-02-20.csv"),
         ("MX", "0030", "84", "1", 1, 8, 1, 0, "2026-02-25", "D_base_pedidos_2026-02-25.csv")],
        schemas.ORDER_HISTORY,
    )
    day = dt.date(2026, 2, 25)
    path = f"{scratch}/history"
    once = spark_rows(writers.merge_order_history(history, _lines(spark, day, [(3, 5)]), path, day))
    twice = spark_rows(writers.merge_order_history(history, _lines(spark, day, [(3, 5)]), path, day))
    assert diff(once, twice) is None
    assert sorted((r[8], r[3], r[5], r[9]) for r in twice[1]) == [
        ("2026-02-20", "1", 7, "D_base_pedidos_2026-02-20.csv"),
        ("2026-02-25", "3", 5, "D_base_pedidos_2026-02-25.csv"),
    ]


def test_weights_json_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    run = DailyRun.open(spark, folder, RuleSet.production("popularity"))
    assert diff(spark_rows(run.weights), spark_rows(jobs.category_weights(spark, folder))) is None


def test_csv_feed_reads_with_declared_schema(spark, scratch):
    path = f"{scratch}/visit_plan.csv"
    with open(path, "w") as fh:
        fh.write(";".join(f.name for f in schemas.VISIT_PLAN.fields) + "\n")
        fh.write('30;112;42;2;1001;10011;"1;3;5";F1;2026-02-20;S1;\n')
    df = read_feed(spark, path, schemas.VISIT_PLAN)
    row = df.first()
    assert df.schema == schemas.VISIT_PLAN
    assert (row["sucursal__c"], row["dias_de_visita__c"], row["ultima_visita"]) == (112, "1;3;5", "2026-02-20")


def test_feeds_prefer_parquet_and_fall_back_to_csv(spark, data_root, scratch):
    shutil.copy(os.path.join(data_root, "sf0.001", "sales_feed.parquet"), f"{scratch}/sales_feed.parquet")
    with open(f"{scratch}/sku_allowlist.csv", "w") as fh:
        fh.write("COD_SKUS\n500001\n500002\n")
    feeds = Feeds(spark, scratch)
    assert feeds["sku_allowlist"].count() == 2
    assert feeds.run_date() == dt.date(2026, 2, 24)


def test_run_date_needs_no_sales_feed(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    for name in ("visit_plan", "input_manifest", "product_master", "order_history", "customer_segments"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), f"{scratch}/{name}.parquet")
    for job in (jobs.read_visit_plan, jobs.latest_visit, jobs.due_customers, jobs.scope_visits, jobs.map_segment, jobs.attach_segments,
                jobs.read_active_products, jobs.load_order_history, jobs.audit_input_files):
        assert diff(spark_rows(job(spark, scratch)), spark_rows(job(spark, src))) is None


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_plans_have_no_python_or_cartesian_steps(spark, data_root):
    run = DailyRun.open(spark, os.path.join(data_root, "sf0.001"), RuleSet.production("popularity"))
    plan = _plan(run.analytics)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_prune_columns_and_push_filters(spark, data_root):
    run = DailyRun.open(spark, os.path.join(data_root, "sf0.001"), RuleSet.production("popularity"))
    plan = run.due._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(compania__c), IsNotNull(codigo_canal__c), EqualTo(compania__c,30)" in plan
    assert "personalizacion" not in plan


def test_sales_are_parsed_only_for_shops_that_are_due(spark, data_root):
    plan = _plan(DailyRun.open(spark, os.path.join(data_root, "sf0.001")).due_sales)
    filters = [line for line in plan.splitlines() if "Filter " in line and "fecha_proceso" in line]
    assert filters and not any("RLIKE" in line for line in filters)


def test_lines_of_a_day_are_brought_together_before_sets_are_built(spark):
    activity = signals.customer_activity(due_sales(spark, [sale(net_amount=5), sale(net_amount=0), sale(sale_date=None)]))
    assert " HashAggregate(" in _plan(activity)
    assert activity.first()["any_nonpositive"]


def test_visit_patterns_join_one_sale_of_each_shop(spark, data_root):
    plan = _plan(jobs.route_visit_patterns(spark, os.path.join(data_root, "sf0.001")))
    join = plan.index("Join ")
    assert " HashAggregate(" in plan[join : plan.index("fecha_proceso", join)]


def test_repartitioned_feeds_give_the_same_orders(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    for name in schemas.FEEDS:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        df.repartition(7).write.parquet(f"{scratch}/{name}.parquet")
    a = DailyRun.open(spark, src, RuleSet.production("popularity")).order_lines
    b = DailyRun.open(spark, scratch, RuleSet.production("popularity")).order_lines
    assert diff(spark_rows(a), spark_rows(b)) is None


def test_freshness_gate_fails_on_flagged_files(spark, data_root):
    audit = jobs.audit_input_files(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(jobs.StaleInputError):
        jobs.require_fresh_inputs(audit)
    with pytest.raises(jobs.StaleInputError):
        jobs.require_fresh_inputs(audit.where(F.lit(False)))
    jobs.require_fresh_inputs(audit.where(F.col("ok")))


def test_the_audit_logs_flagged_files_and_fails_when_strict(spark, data_root, caplog):
    folder = os.path.join(data_root, "sf0.001")
    flagged = jobs.audit_input_files(spark, folder).where(~F.col("ok")).count()
    assert flagged and f"{flagged} input files flagged" in caplog.text
    spark.conf.set(jobs.STRICT_INPUTS_CONF, "true")
    try:
        with pytest.raises(jobs.StaleInputError):
            jobs.audit_input_files(spark, folder)
    finally:
        spark.conf.unset(jobs.STRICT_INPUTS_CONF)


def test_replay_suppresses_earlier_days(spark, data_root):
    lines = jobs.replay_order_days(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert not lines.duplicated(["Fecha", "Cliente", "Producto"]).any()
    by_day = {d: set(zip(g["Cliente"], g["Producto"])) for d, g in lines.groupby("Fecha")}
    days = sorted(by_day)
    assert len(days) >= 2
    for earlier, later in zip(days, days[1:]):
        assert not (by_day[earlier] & by_day[later])


def test_shared_tables_do_not_change_the_analytics(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    lazy = DailyRun.open(spark, src, RuleSet.production("popularity"))
    shared = DailyRun.open(spark, src, RuleSet.production("popularity"))
    shared.use_due_sales(writers.stage_table(shared.due_sales, f"{scratch}/due"), f"{scratch}/shared")
    assert diff(spark_rows(lazy.analytics), spark_rows(shared.analytics)) is None
    assert diff(spark_rows(lazy.funnel), spark_rows(shared.funnel)) is None


def test_rules_need_only_the_staged_columns_of_the_lines(spark, data_root, scratch):
    lazy = DailyRun.open(spark, os.path.join(data_root, "odd"), RuleSet.production("popularity"))
    staged = DailyRun.open(spark, os.path.join(data_root, "odd"), RuleSet.production("popularity"))
    staged.prepare(scratch)
    assert "visit_days" not in staged.due_sales.columns
    assert diff(spark_rows(lazy.analytics), spark_rows(staged.analytics)) is None


def test_rankings_of_one_run_share_its_tables(spark, data_root, scratch):
    run = DailyRun.open(spark, os.path.join(data_root, "odd"), RuleSet.production("als"))
    run.prepare(scratch)
    popular = run.ranked_by(RuleSet.production("popularity"))
    assert popular.activity is run.activity and popular.route_sku is run.route_sku
    alone = DailyRun.open(spark, os.path.join(data_root, "odd"), RuleSet.production("popularity"))
    assert diff(spark_rows(alone.analytics), spark_rows(popular.analytics)) is None


def test_results_survive_later_jobs(spark, data_root):
    feeds = f"{data_root}/sf0.001"
    first = [jobs.top_categories(spark, feeds), jobs.apply_business_rules(spark, feeds)]
    before = [spark_rows(df) for df in first]
    later = [jobs.cap_by_segment(spark, feeds), jobs.suggest_orders_by_popularity(spark, feeds)]
    assert all(df.count() for df in later)
    assert [spark_rows(df) for df in first] == before


def test_an_empty_rerun_replaces_the_day(spark, data_root, scratch):
    day = dt.date(2026, 2, 25)
    history = Feeds(spark, f"{data_root}/sf0.001")["order_history"]
    for name, lines in (("full", [(1, 9), (2, 9)]), ("empty", [])):
        given = _lines(spark, day, [(1, 9)]).limit(0) if not lines else _lines(spark, day, lines)
        orders = writers.publish_order_file(given, f"{scratch}/orders", day, history)
        assert orders.where(F.col("Fecha") == F.lit(day)).count() == len(lines), name
        merged = writers.merge_order_history(history, given, f"{scratch}/history", day)
        assert merged.where(F.col("Fecha") == F.lit(day)).count() == len(lines), name
