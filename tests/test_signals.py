from order_advisor.operators import signals
from tests.rows import day, due_sales, sale


def test_the_latest_sale_of_a_month_gives_type_and_category(spark):
    rows = [
        sale(sale_date=day(3), business_type="A", category="OLD", net_amount=-1), sale(sale_date=day(2), business_type="B", category="NEW"),
        sale(sale_date=day(9), business_type="B", category="NEW"), sale(sale_date=None, business_type="0", category="0"),
    ]
    found = signals.customer_activity(due_sales(spark, rows)).first()
    assert found["p"]["business_type"] == "B" and found["months"] == [day(2).replace(day=1)] and found["any_nonpositive"]
    assert signals.sku_category(due_sales(spark, rows)).first()["category"] == "NEW"
