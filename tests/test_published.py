"""Published dates are replaced in one step, and earlier results stay readable."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from order_advisor import jobs, schemas
from order_advisor.sources import writers
from order_advisor.sources.published import DatedTable
from tests.compare import diff, spark_rows

DAY = dt.date(2026, 2, 25)
SCHEMA = "v int, day date"


def rows_of(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "v int")


def read(table):
    schema = table.spark.createDataFrame([], SCHEMA).schema
    return sorted((r.day.isoformat(), r.v) for r in table.read(schema).collect())


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_a_date_is_replaced_and_its_old_version_stays_readable(spark, scratch, fmt):
    table = DatedTable(spark, f"{scratch}/t", "day", fmt)
    assert table.is_new() and read(table) == []
    table.start(spark.createDataFrame([(1, dt.date(2026, 2, 20)), (2, DAY), (3, None)], SCHEMA))
    first = table.publish(rows_of(spark, 5, 6), DAY)
    second = table.publish(rows_of(spark, 7), DAY)
    assert sorted(r.v for r in first.collect()) == [5, 6] and [r.v for r in second.collect()] == [7]
    assert read(table) == [("2026-02-20", 1), ("2026-02-25", 7)]
    assert table.publish(rows_of(spark), DAY).collect() == []
    assert read(table) == [("2026-02-20", 1)] and table.latest(5, DAY) == [dt.date(2026, 2, 20)]


def test_a_run_that_stops_while_it_writes_leaves_the_old_date(spark, scratch):
    table = DatedTable(spark, f"{scratch}/t", "day")
    table.publish(rows_of(spark, 1, 2), DAY)
    # Some rows are written before one of them stops the run.
    broken = spark.range(20_000).repartition(4).select(F.when(F.col("id") == 19_000, F.raise_error(F.lit("stopped")).cast("int")).otherwise(1).alias("v"))
    with pytest.raises(Exception, match="stopped"):
        table.publish(broken, DAY)
    assert read(table) == [("2026-02-25", 1), ("2026-02-25", 2)]


def test_only_the_latest_publications_are_read(spark, scratch):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=n) for n in range(20)]
    line = [("MX", "0030", "84", "1", 1, 7, 1, 0)]
    for day in days[-3:]:
        lines = spark.createDataFrame([(*row, day) for row in line], schemas.ORDER_LINE)
        history = spark.createDataFrame(
            [(*row, d.isoformat(), f"D_base_pedidos_{d}.csv") for row in line for d in days[:-3]], schemas.ORDER_HISTORY
        )
        writers.publish_order_file(lines, f"{scratch}/orders", day, history)
    found = writers.published_before(spark, f"{scratch}/orders", days[-1], 14)
    assert sorted(r.Fecha for r in found.collect()) == [d.isoformat() for d in days[-15:-1]]
    assert len({name.rpartition("/")[0] for name in found.inputFiles()}) == 14


@pytest.mark.parametrize("job", [
    jobs.apply_business_rules, jobs.publish_order_lines, jobs.merge_order_history, jobs.category_weights, jobs.write_group_extracts,
    jobs.prepare_due_sales, jobs.generate_candidates, jobs.suggest_orders_by_popularity,
])
def test_a_second_call_leaves_the_first_result_readable(spark, data_root, job):
    first = job(spark, f"{data_root}/sf0.001")
    before = spark_rows(first)
    second = job(spark, f"{data_root}/sf0.001")
    assert before[1] and diff(before, spark_rows(first)) is None and diff(before, spark_rows(second)) is None
