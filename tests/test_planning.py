"""Planning operators against plain Python over hand-made rows."""

import datetime as dt
from decimal import Decimal
from itertools import combinations

import pytest

from order_advisor import schemas
from order_advisor.operators import planning, prepare
from tests.rows import CONFIG, D, day, due_sales, raw, sale, visit

LEAST_DAYS = {"F1": -1, "F2": 13, "F3": 20, "F4": 27}


def test_each_planned_visit_starts_the_cadence_again(spark):
    shops = [("F1", "1;3;5", 3), ("F2", "3", 13), ("F2", "2;4", 0), ("F3", "1", 40), ("F4", "5", 1), ("F0", "3", 50), ("F1", "13; 3", 5), ("F1", None, 5)]
    rows = [
        visit(codigo_cliente__c=n, periodo_de_visita__c=cadence, dias_de_visita__c=days, ultima_visita=day(ago).isoformat())
        for n, (cadence, days, ago) in enumerate(shops)
    ]
    want = set()
    for n, (cadence, days, ago) in enumerate(shops):
        last = day(ago)
        for on in (D + dt.timedelta(days=i) for i in range(1, 29)):
            since = (on - last).days - 1
            if str(on.isoweekday()) in (days or "").split(";") and since > LEAST_DAYS.get(cadence, 999):
                want.add((f"MX|0030|{n}", on, since))
                last = on
    latest = prepare.latest_visit(raw(spark, schemas.FEEDS["visit_plan"], rows), CONFIG)
    found = planning.visit_calendar(latest, CONFIG).collect()
    assert {(r.customer_id, r.visit_date, r.days_since_visit) for r in found} == want and len(found) == len(want)


def test_losses_count_only_days_with_a_stock_figure(spark):
    stock = {1: Decimal(5), 2: Decimal(0), 3: None, 4: Decimal(7), 5: Decimal(-1)}  # day of the month: stock; day 6 is missing
    rows = [
        {"id_pais": "MX", "id_periodo": "202602", "id_sucursal": 84, "id_articulo": sku, "fecha_inventario": dt.date(2026, 2, d), "cant_cajaunitaria": units}
        for d, units in stock.items() for sku in (500001, 500002) if sku == 500001 or d == 2
    ]
    sales = [sale(sale_date=dt.date(2026, 2, d), unit_cases=units) for d, units in ((1, 4), (1, 2), (2, 50), (3, 50), (6, 50))]
    found = planning.stockout_losses(raw(spark, schemas.FEEDS["stockouts"], rows), due_sales(spark, sales), CONFIG).collect()
    assert {r.sku: tuple(r)[2:] for r in found} == {500001: (2, 2, 3.0, 6.0), 500002: (1, 0, None, None)}


def test_pairs_of_products_equal_brute_force(spark):
    bought = {("a", 1): [1, 2, 3], ("a", 2): [1, 2, 3], ("b", 1): [2, 3], ("b", 2): [4], ("c", 1): [1, 4, 5, 2]}
    lines = [sale(customer_id=c, sale_date=day(d), sku=sku) for (c, d), skus in bought.items() for sku in skus + skus[:1]]
    lines += [sale(customer_id="b", sale_date=day(1), sku=9, cases=-1), sale(customer_id="b", sale_date=None, sku=9)]
    held = [set(skus) for skus in bought.values()]
    want = {}
    for a, b in combinations(range(1, 10), 2):
        if both := sum({a, b} <= skus for skus in held):
            n_a, n_b = sum(a in skus for skus in held), sum(b in skus for skus in held)
            want[a, b] = (both, both / 5, both / n_a, both / n_b, both * 5 / (n_a * n_b))
    found = {(r.sku_a, r.sku_b): tuple(r)[2:] for r in planning.bought_together(planning.baskets(due_sales(spark, lines), CONFIG)).collect()}
    assert found.keys() == want.keys()
    assert all(found[pair] == pytest.approx(want[pair]) for pair in want)
