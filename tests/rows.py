"""Builders of small DataFrames for unit tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from order_advisor import schemas
from order_advisor.config import RunConfig

D = dt.date(2026, 2, 24)
CONFIG = RunConfig(run_date=D)


def day(n: int) -> dt.date:
    """``n`` days before the run date."""
    return D - dt.timedelta(days=n)


def raw(spark, schema: T.StructType, rows: list[dict]):
    """A feed table with the declared schema; missing columns are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def visit(**kw) -> dict:
    row = {
        "compania__c": 30, "sucursal__c": 84, "codigo_cliente__c": 1, "codigo_canal__c": 2, "cod_ruta": 1001,
        "cod_modulo": 10010, "dias_de_visita__c": "3", "periodo_de_visita__c": "F1",
        "ultima_visita": day(3).isoformat(), "eje_potencial__c": "S1",
    }
    row.update(kw)
    return row


DUE_SALES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("company", T.IntegerType()),
    T.StructField("branch", T.IntegerType()),
    T.StructField("route", T.IntegerType()),
    T.StructField("module", T.IntegerType()),
    T.StructField("customer_code", T.LongType()),
    T.StructField("sku", T.IntegerType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("month", T.DateType()),
    T.StructField("cases", T.DecimalType(18, 4)),
    T.StructField("unit_cases", T.DecimalType(18, 4)),
    T.StructField("net_amount", T.DecimalType(18, 2)),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("business_type", T.StringType()),
    T.StructField("business_subtype", T.StringType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("description", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("visit_days", T.StringType()),
    T.StructField("cadence", T.StringType()),
    T.StructField("last_visit", T.DateType()),
])


def sale(**kw) -> dict:
    row = {
        "customer_id": "MX|0030|1", "company": 30, "branch": 84, "route": 1001, "module": 10010,
        "customer_code": 1, "sku": 500001, "sale_date": day(1), "cases": Decimal("1"),
        "unit_cases": Decimal("1"), "net_amount": Decimal("10"), "category": "AGUAS",
        "business_type": "BODEGA", "business_subtype": "BODEGA CHICA", "segment": "OPTIMIZAR",
        "visit_days": "3", "cadence": "F1", "last_visit": day(3),
    }
    row.update(kw)
    for k in ("cases", "unit_cases", "net_amount"):
        if row[k] is not None and not isinstance(row[k], Decimal):
            row[k] = Decimal(str(row[k]))
    if row.get("month") is None and row["sale_date"] is not None:
        row["month"] = row["sale_date"].replace(day=1)
    return row


def due_sales(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in DUE_SALES.fields) for r in rows], DUE_SALES)


def candidates(spark, rows: list[tuple]):
    """(customer_id, route, sku, model_rank) rows."""
    return spark.createDataFrame(rows, "customer_id string, route int, sku int, model_rank int")


def feeds_dir(spark, folder: str, tables: dict) -> str:
    """Write raw feed tables (name -> DataFrame) as Parquet into ``folder``."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def empty(spark, name: str):
    return spark.createDataFrame([], schemas.FEEDS[name])
