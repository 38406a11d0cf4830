"""Reports checked against plain Python counts over hand-made rows."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from order_advisor import jobs
from order_advisor.operators import reports
from tests.rows import CONFIG, candidates, due_sales, sale

COLUMNS = "customer_id string, sku int, route int"

# (customer, SKU, route) lines chosen by each ranking. Route 30 has popularity
# lines only, route 40 model lines only; customer c5 appears under one ranking.
MODEL = [
    ("c1", 10, 20), ("c1", 11, 20), ("c1", 12, 20),
    ("c2", 10, 20), ("c2", 13, 20),
    ("c5", 14, 20),
    ("c4", 10, 40), ("c4", 15, 40),
]
POPULAR = [
    ("c1", 10, 20), ("c1", 12, 20), ("c1", 16, 20),
    ("c2", 13, 20), ("c2", 10, 20),
    ("c3", 10, 30), ("c3", 11, 30),
]


def brute_force(model_lines, popular_lines):
    model_set, popular_set = set(model_lines), set(popular_lines)
    out = {}
    routes = defaultdict(set)
    for customer, _, route in model_set | popular_set:
        routes[route].add(customer)
    for route, customers in routes.items():
        m = {x for x in model_set if x[2] == route}
        p = {x for x in popular_set if x[2] == route}
        common = len(m & p)
        either = len(m | p)
        out[route] = (len(customers), len(m), len(p), common,
                      common / len(m) if m else None, common / either if either else None)
    return out


def test_ranking_overlap_matches_brute_force(spark):
    got = reports.ranking_overlap(spark.createDataFrame(MODEL, COLUMNS), spark.createDataFrame(POPULAR, COLUMNS))
    rows = {r["route"]: (r["customers"], r["model_lines"], r["popularity_lines"], r["common_lines"],
                         r["overlap"], r["jaccard"]) for r in got.collect()}
    want = brute_force(MODEL, POPULAR)
    assert rows.keys() == want.keys()
    for route, expected in want.items():
        assert rows[route][:4] == expected[:4]
        for a, b in zip(rows[route][4:], expected[4:]):
            assert (a is None and b is None) or a == pytest.approx(b)
    assert rows[30][4] is None and rows[40][4] == 0.0


def test_ranking_overlap_of_the_feeds_counts_each_ranking_lines(spark, data_root):
    data = f"{data_root}/odd"
    got = jobs.model_vs_popularity_overlap(spark, data).collect()
    als = jobs.suggest_orders(spark, data).count()
    popular = jobs.suggest_orders_by_popularity(spark, data).count()
    assert sum(r["model_lines"] for r in got) == als
    assert sum(r["popularity_lines"] for r in got) == popular
    assert all(0 <= r["common_lines"] <= min(r["model_lines"], r["popularity_lines"]) for r in got)


def test_visit_patterns_count_each_shop_once(spark):
    rows = [("a", 1, "1;4"), ("a", 1, "1;4"), ("b", 1, "1;4"), ("c", 1, "1; 4"), ("d", 1, None), ("e", 1, ""), ("f", 2, "1;4")]
    found = reports.route_visit_patterns(spark.createDataFrame(rows, "customer_id string, route int, visit_days string"))
    assert {(r.route, r.visit_days, r.customers) for r in found.collect()} == {
        (1, "1;4", 2), (1, "1; 4", 1), (1, None, 1), (1, "", 1), (2, "1;4", 1)
    }


def test_visit_patterns_add_up_to_the_visited_shops(spark, data_root):
    visited = jobs.attach_visits(spark, f"{data_root}/odd").select("customer_id").distinct().count()
    assert sum(r.customers for r in jobs.route_visit_patterns(spark, f"{data_root}/odd").collect()) == visited


def test_outcomes_and_funnel_come_from_the_stages_passed(spark):
    rows = [("a", 1, 10, 1, 2), ("a", 1, 11, 2, 1), ("b", 1, 10, 1, 0)]
    decided = spark.createDataFrame(rows, "customer_id string, route int, sku int, model_rank int, passed int")
    got = reports.pair_outcomes(decided, ["recent", "history"]).collect()
    assert sorted(tuple(r) for r in got) == [("a", 1, 10, 1, "suggested"), ("a", 1, 11, 2, "history"), ("b", 1, 10, 1, "recent")]
    assert sorted(tuple(r) for r in reports.rule_funnel(decided, ["recent", "history"]).collect()) == [
        (1, "candidates", 3, 2, 2, 1.5), (2, "recent", 2, 1, 2, 2.0), (3, "history", 1, 1, 1, 1.0)
    ]
    none = reports.rule_funnel(decided.limit(0), ["recent"]).collect()
    assert [tuple(r) for r in none] == [(1, "candidates", 0, 0, 0, None), (2, "recent", 0, 0, 0, None)]


def test_uptake_counts_purchases_from_the_order_date_to_two_weeks_after(spark):
    published = [(code, 7, "2026-02-01") for code in "112345"] + [("9", 7, "2026-02-01")]
    history = spark.createDataFrame(published, "Cliente string, Producto int, Fecha string").withColumn("Compania", F.lit("0030"))
    first = dt.date(2026, 2, 1)
    bought = [
        sale(customer_id="MX|0030|1", sku=7, sale_date=first), sale(customer_id="MX|0030|1", sku=7, sale_date=first),
        sale(customer_id="MX|0030|2", sku=7, sale_date=first + dt.timedelta(days=14), net_amount=0),
        sale(customer_id="MX|0030|3", sku=7, sale_date=first + dt.timedelta(days=15)),
        sale(customer_id="MX|0030|3", sku=7, sale_date=first - dt.timedelta(days=1)),
        sale(customer_id="MX|0030|4", sku=7, sale_date=first, cases=-1), sale(customer_id="MX|0030|4", sku=7, sale_date=None),
        sale(customer_id="MX|0030|5", sku=8, sale_date=first),
    ]
    shops = spark.createDataFrame([(f"MX|0030|{n}", 1, "BLINDAR") for n in range(1, 6)], "customer_id string, route int, segment string")
    got = reports.suggestion_uptake(history, due_sales(spark, bought), shops, CONFIG).collect()
    assert {(r["route"], r["segment"], r["lines"], r["taken"], r["share"]) for r in got} == {(1, "BLINDAR", 6, 3, 0.5), (None, None, 1, 0, 0.0)}


def test_hits_count_later_purchases_among_the_top_five(spark):
    customers = spark.createDataFrame([("a", "g"), ("b", "g"), ("c", "h")], "customer_id string, model_group string")
    bought = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("x", 1)], "customer_id string, sku int")
    model = candidates(spark, [("a", 1, 1, 1), ("a", 1, 2, 6), ("b", 1, 1, 5)])
    popular = candidates(spark, [("a", 1, 2, 5)])
    got = reports.ranking_hits(bought, customers, model, popular).collect()
    assert sorted(tuple(r) for r in got) == [("g", 2, 3, 2, 1, 2 / 3, 1 / 3), ("h", 1, 0, 0, 0, None, None)]
