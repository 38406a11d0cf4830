"""Boundary cases of the business rules, on small rows made up for each test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from order_advisor import schemas
from order_advisor.config import RunConfig
from order_advisor.operators import model, prepare, reports, rules, selection, signals
from order_advisor.sources.readers import load_order_history, read_sales_feed
from tests.rows import CONFIG, D, candidates, day, due_sales, raw, sale, visit


def _due(spark, visits):
    latest = prepare.latest_visit(raw(spark, schemas.VISIT_PLAN, visits), CONFIG)
    return {r["customer_code"] for r in prepare.due_customers(latest, CONFIG).collect()}


def test_export_codes_are_padded(spark):
    recs = spark.createDataFrame(
        [(30, 7, 11, 100, 500001), (30, 112, 12, 101, 500002)],
        "company int, branch int, customer_code long, module int, sku int",
    )
    out = {(r["Compania"], r["Sucursal"], r["Cliente"]) for r in selection.order_lines(recs, CONFIG).collect()}
    assert out == {("0030", "07", "11"), ("0030", "112", "12")}


def test_segment_from_potential(spark):
    df = spark.createDataFrame([("S2",), ("S4",), ("S3",), (None,), ("s1",), (" S1",)], "potential string")
    got = [r[0] for r in df.select(prepare.map_segment(F.col("potential"), CONFIG)).collect()]
    assert got == ["DESARROLLAR", "MANTENER", "OPTIMIZAR", "OPTIMIZAR", "OPTIMIZAR", "OPTIMIZAR"]


def test_visit_day_must_be_a_whole_token(spark):
    visits = [
        visit(codigo_cliente__c=1, dias_de_visita__c="1;3;5"),
        visit(codigo_cliente__c=2, dias_de_visita__c="13"),
        visit(codigo_cliente__c=3, dias_de_visita__c=None),
        visit(codigo_cliente__c=4, dias_de_visita__c="1; 3"),
    ]
    assert _due(spark, visits) == {1}


@pytest.mark.parametrize("cadence,days,due", [
    ("F2", 13, False), ("F2", 14, True), ("F3", 20, False), ("F3", 21, True),
    ("F4", 27, False), ("F4", 28, True), ("F0", 100, False), (None, 100, False),
])
def test_cadence_thresholds(spark, cadence, days, due):
    visits = [visit(periodo_de_visita__c=cadence, ultima_visita=day(days).isoformat())]
    assert (_due(spark, visits) == {1}) is due


def test_missing_last_visit_counts_as_a_week(spark):
    assert _due(spark, [visit(ultima_visita=None, periodo_de_visita__c="F1")]) == {1}
    assert _due(spark, [visit(ultima_visita=None, periodo_de_visita__c="F2")]) == set()


@pytest.mark.parametrize("run_date,weekday", [(dt.date(2026, 2, 27), "6"), (dt.date(2026, 2, 28), "7"),
                                              (dt.date(2026, 3, 1), "1")])
def test_tomorrow_weekday_is_iso(spark, run_date, weekday):
    config = RunConfig(run_date=run_date)
    latest = prepare.latest_visit(raw(spark, schemas.VISIT_PLAN, [visit(dias_de_visita__c=weekday)]), config)
    assert prepare.due_customers(latest, config).count() == 1


def test_latest_visit_treats_missing_as_recent(spark):
    visits = [visit(ultima_visita=day(10).isoformat(), cod_ruta=1001), visit(ultima_visita=None, cod_ruta=1002)]
    row = prepare.latest_visit(raw(spark, schemas.VISIT_PLAN, visits), CONFIG).collect()
    assert len(row) == 1 and row[0]["route"] == 1002 and row[0]["last_visit"] == day(7)


def test_latest_visit_ties_go_to_smallest_route_nulls_first(spark):
    visits = [
        visit(cod_ruta=1002, cod_modulo=1), visit(cod_ruta=1001, cod_modulo=5), visit(cod_ruta=1001, cod_modulo=None),
    ]
    row = prepare.latest_visit(raw(spark, schemas.VISIT_PLAN, visits), CONFIG).first()
    assert (row["route"], row["module"]) == (1001, None)


def test_visit_route_wins_over_sale_route(spark):
    sales = spark.createDataFrame(
        [("MX|0030|1", 30, 1, 84, 500001)], "customer_id string, company int, route int, branch int, sku int"
    ).withColumn("sale_date", F.lit(D)).withColumn("cases", F.lit(1)).withColumn("net_amount", F.lit(1))
    visits = spark.createDataFrame(
        [("MX|0030|1", 2, 20, 112, "3", "F1", D)],
        "customer_id string, route int, module int, branch int, visit_days string, cadence string, last_visit date",
    )
    row = prepare.attach_visits(sales, visits, CONFIG).first()
    assert (row["route"], row["sale_route"], row["branch"], row["sale_branch"]) == (2, 1, 112, 84)


def test_tenure_boundary(spark):
    rows = [sale(customer_id="a", created_date=dt.date(2025, 2, 24)),
            sale(customer_id="b", created_date=dt.date(2025, 2, 25)),
            sale(customer_id="c", created_date=None)]
    activity = signals.customer_activity(due_sales(spark, rows))
    got = {r["customer_id"]: r["tenure"] for r in signals.customer_tenure(activity, CONFIG).collect()}
    assert got == {"a": "old_client", "b": "new_client", "c": "nf"}


def test_recent_means_after_fourteen_days_before(spark):
    due = due_sales(spark, [sale(sku=1, sale_date=dt.date(2026, 2, 10)), sale(sku=2, sale_date=dt.date(2026, 2, 11)),
                            sale(sku=4, sale_date=None)])
    cands = candidates(spark, [("MX|0030|1", 1001, s, s) for s in (1, 2, 3, 4)])
    customer_sku = signals.customer_sku_activity(due, CONFIG)
    recent = signals.recent_route_skus(signals.route_sku_activity(customer_sku), CONFIG)
    kept = {r["sku"] for r in rules.filter_route_recent(cands, recent).collect()}
    assert kept == {2}
    bought = signals.recent_purchases(customer_sku, CONFIG)
    left = {r["sku"] for r in rules.suppress_recent_purchases(cands, bought).collect()}
    assert left == {1, 3, 4}


def _history_row(day_: dt.date, sku: int) -> dict:
    return {"Pais": "MX", "Compania": "0030", "Sucursal": "84", "Cliente": "1", "Modulo": 1, "Producto": sku,
            "Cajas": 1, "Unidades": 0, "Fecha": day_.isoformat(), "source_file": f"D_base_pedidos_{day_.isoformat()}.csv"}


def test_history_is_the_fourteen_latest_publications_before_tomorrow(spark):
    # 15 earlier publications on alternate days, and one for tomorrow from an earlier run.
    days = [D - dt.timedelta(days=2 * n) for n in range(15)]
    rows = [_history_row(d, 500000 + n) for n, d in enumerate(days)] + [_history_row(D + dt.timedelta(days=1), 1)]
    hist = load_order_history(raw(spark, schemas.ORDER_HISTORY, rows), CONFIG)
    got = {r["sku"] for r in hist.collect()}
    assert got == {500000 + n for n in range(14)}


def test_history_suppression_edges(spark):
    cands = candidates(spark, [("MX|0030|1", 1001, 7, 1)])
    none = spark.createDataFrame([], "customer_id string, sku int, order_date date")
    assert rules.suppress_recent_recs(cands, none).count() == 1
    every = spark.createDataFrame([("MX|0030|1", 7, D)], "customer_id string, sku int, order_date date")
    assert rules.suppress_recent_recs(cands, every).count() == 0


def test_frequency_counts_distinct_dated_days(spark):
    due = due_sales(spark, [sale(sale_date=day(1)), sale(sale_date=day(1)), sale(sale_date=day(2)),
                            sale(sale_date=None)])
    groups = prepare.model_groups(due, CONFIG)
    row = model.purchase_frequency(due, groups).first()
    assert (row["frequency"], row["lines"]) == (2, 3)


def test_small_routes_are_pooled(spark):
    rows = [sale(route=1, sku=s) for s in range(9)] + [sale(route=2, sku=s) for s in range(10)]
    got = {r["route"]: r["model_group"] for r in prepare.model_groups(due_sales(spark, rows), CONFIG).collect()}
    assert got == {1: "pooled", 2: "2"}


def _trend(spark, rows):
    due = due_sales(spark, rows)
    return signals.sales_trend(signals.route_sku_activity(signals.customer_sku_activity(due, CONFIG)))


@pytest.mark.parametrize("current,previous,trend", [
    (150, 100, "S"), (100, 100, "M"), (50, 100, "B"), (80, 0, "B"), (50, -100, "B"), (-50, -100, "B"),
])
def test_trend_classes(spark, current, previous, trend):
    rows = [sale(net_amount=current, sale_date=day(1)), sale(net_amount=previous, sale_date=day(40))]
    row = _trend(spark, rows).first()
    assert row["trend"] == trend


def test_trend_windows(spark):
    rows = [sale(sku=1, sale_date=dt.date(2026, 1, 26), net_amount=5),
            sale(sku=2, sale_date=dt.date(2026, 1, 25), net_amount=5),
            sale(sku=3, sale_date=dt.date(2025, 12, 26), net_amount=5)]
    got = {r["sku"]: (float(r["current"]), float(r["previous"])) for r in _trend(spark, rows).collect()}
    assert got == {1: (5.0, 0.0), 2: (0.0, 5.0)}


def _stock(spark, amount):
    rows = [] if amount is None else [{"Fecha": D.isoformat(), "Database": "x", "cod_compania": 30,
                                       "cod_sucursal": 84, "cod_articulo_magic": 500001, "stock_cf": Decimal(amount)}]
    return raw(spark, schemas.BRANCH_STOCK, rows)


@pytest.mark.parametrize("demand,expected", [("daily", 15.0), ("line", 10.0)])
def test_demand_formulas(spark, demand, expected):
    rows = [sale(cases=4, sale_date=day(1)), sale(cases=6, sale_date=day(1)), sale(cases=20, sale_date=day(2))]
    row = signals.stock_cover(due_sales(spark, rows), _stock(spark, 45), CONFIG, demand).first()
    assert row["demand"] == pytest.approx(expected)


@pytest.mark.parametrize("stock,passes", [(45, False), (46, True), (None, False)])
def test_stock_cover_threshold(spark, stock, passes):
    rows = [sale(cases=15, sale_date=day(1))]
    row = signals.stock_cover(due_sales(spark, rows), _stock(spark, stock), CONFIG).first()
    assert row["passes"] is passes


def _months(first: dt.date, n: int) -> list[dt.date]:
    out, m = [], first
    for _ in range(n):
        out.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


@pytest.mark.parametrize("months,expected", [
    (_months(dt.date(2025, 2, 1), 12), ("Super", 12, 6)),
    (_months(dt.date(2025, 5, 1), 9), ("Frecuente", 9, 6)),
    (_months(dt.date(2025, 8, 1), 6), ("Regular", 6, 6)),
    (_months(dt.date(2025, 2, 1), 6) + _months(dt.date(2025, 10, 1), 4), ("Riesgo", 10, 4)),
    (_months(dt.date(2025, 2, 1), 6) + _months(dt.date(2025, 11, 1), 3), ("Irregular", 9, 3)),
    (_months(dt.date(2025, 2, 1), 13), ("Frecuente", 11, 6)),
])
def test_regularity_classes(spark, months, expected):
    rows = [sale(sale_date=m) for m in months]
    activity = signals.customer_activity(due_sales(spark, rows))
    row = signals.customer_regularity(activity, CONFIG).first()
    assert (row["regularity"], row["m12"], row["m6"]) == expected


@pytest.mark.parametrize("volumes,weights", [
    ([30, 20, 10], [1, 2, 3]),
    ([100, 90, 80, 40, 10, 9], [1, 1, 2, 2, 3, 8]),
    ([1000, 50, 40, 30, 15, 10], [1, 1, 2, 2, 3, 8]),
])
def test_category_weights(spark, volumes, weights):
    rows = [sale(category=f"C{i}", cases=v) for i, v in enumerate(volumes)]
    got = {r["category"]: r["weight"] for r in signals.category_weights(due_sales(spark, rows)).collect()}
    assert [got[f"C{i}"] for i in range(len(volumes))] == weights


def test_rising_sku_beats_better_model_rank(spark):
    cands = spark.createDataFrame(
        [("c", "AGUAS", 1, 2, 1), ("c", "AGUAS", 2, 0, 9)],
        "customer_id string, category string, sku int, trend_rank int, model_rank int",
    )
    assert selection.best_per_category(cands).first()["sku"] == 2


def test_equal_weights_fall_in_alphabetical_order(spark):
    recs = spark.createDataFrame([("c", "ZUMOS", 1, 2), ("c", "AGUAS", 2, 2)],
                                 "customer_id string, category string, sku int, weight int")
    got = {r["category"]: r["rank"] for r in selection.top_categories(recs, CONFIG).collect()}
    assert got == {"AGUAS": 1, "ZUMOS": 2}


@pytest.mark.parametrize("segment,kept", [("BLINDAR", 1), ("MANTENER", 2), ("DESARROLLAR", 3), ("OPTIMIZAR", 4),
                                          ("Mantener ", 5)])
def test_segment_caps(spark, segment, kept):
    recs = spark.createDataFrame([("c", f"K{r}", r, r) for r in range(1, 6)],
                                 "customer_id string, category string, sku int, rank int")
    segs = spark.createDataFrame([("c", segment)], "customer_id string, segment string")
    assert selection.cap_by_segment(recs, segs, CONFIG).count() == kept


@pytest.mark.parametrize("maxima,freqs,ratings", [
    ([2, 5, 9, 14, 30], [1, 2, 5, 9, 14], [1, 2, 3, 4, 5]),
    ([1, 2, 3], [1, 2, 3], [4, 5, 5]),
])
def test_ratings_from_maxima(spark, maxima, freqs, ratings):
    freq = spark.createDataFrame([("g", f"c{f}", 1, f) for f in freqs],
                                 "model_group string, customer_id string, sku int, frequency long")
    clusters = spark.createDataFrame([("g", list(reversed(maxima)))], "model_group string, maxima array<int>")
    got = {r["frequency"]: r["rating"] for r in model.frequency_ratings(freq, clusters).collect()}
    assert [got[f] for f in freqs] == ratings


def test_pareto_and_eighty_percent(spark):
    rows = [(f"a{i}", "X", 1, 1) for i in range(5)] + [(f"b{i}", "X", 2, 1) for i in range(3)] + \
        [(f"c{i}", "X", 3, 1) for i in range(2)]
    recs = spark.createDataFrame(rows, "customer_id string, category string, sku int, rank int")
    pareto = reports.sku_combination_pareto(recs)
    got = [round(r["cumulative"], 6) for r in pareto.orderBy("position").collect()]
    assert got == [0.5, 0.8, 1.0]
    summary = reports.run_summary(recs, pareto).first()
    assert (summary["combinations"], summary["within_80"]) == (3, 2)


def test_empty_run_summary_is_zeros(spark):
    recs = spark.createDataFrame([], "customer_id string, category string, sku int, rank int")
    summary = reports.run_summary(recs, reports.sku_combination_pareto(recs)).first()
    assert tuple(summary) == (0, 0, 0, 0, 0, 0)


def test_audit_flags(spark):
    ts = dt.datetime(2026, 2, 24, 5, 0)
    rows = [{"Key": "a", "Size": 0, "LastModified": ts}, {"Key": "b", "Size": 1023, "LastModified": ts},
            {"Key": "c", "Size": 1024, "LastModified": ts},
            {"Key": "d", "Size": 5000, "LastModified": dt.datetime(2026, 2, 23, 23, 0)},
            {"Key": "folder/", "Size": 0, "LastModified": ts}]
    got = {r["key"]: (r["is_empty"], r["is_tiny"], r["is_stale"], r["ok"])
           for r in reports.audit_inputs(raw(spark, schemas.INPUT_MANIFEST, rows), CONFIG).collect()}
    assert got == {"a": (True, True, False, False), "b": (False, True, False, False),
                   "c": (False, False, False, True), "d": (False, False, True, False)}


def test_sales_reader_quarantines_and_cleans(spark):
    base = {"id_cliente": "MX|30|5", "id_producto": "MX|0030|500001", "fecha_liquidacion": "2026/02/20",
            "cod_compania": 30, "cod_cliente": 5, "cant_cajafisicavta": Decimal(1), "fecha_proceso": 20260224,
            "desc_marca": "\tAQUANOVA  ", "desc_categoria": "  ", "fecha_creacion_cliente": 0}
    rows = [base, dict(base, id_producto="MX|0030|SINCOD"), dict(base, fecha_liquidacion="24-02-2026"),
            dict(base, fecha_proceso=20260223)]
    out = read_sales_feed(raw(spark, schemas.SALES_FEED, rows), CONFIG).collect()
    assert len(out) == 1
    row = out[0]
    assert (row["customer_id"], row["sku"], row["sale_date"], row["brand"], row["category"], row["created_date"]) == (
        "MX|0030|5", 500001, dt.date(2026, 2, 20), "AQUA NOVA", None, None)
