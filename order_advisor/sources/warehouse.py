"""Reading dimension tables and facts from a warehouse over JDBC.

The product master and the month's stock-out facts come from a warehouse. The
filter is sent to the database as part of the query, so only the rows of the run
leave it, and the read is split into ``partitions`` ranges of a numeric column when
one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_warehouse(
    spark: SparkSession,
    url: str,
    table: str,
    predicate: str | None = None,
    columns: list[str] | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Rows of ``table`` matching ``predicate`` (SQL of the source database)."""
    select = ", ".join(columns) if columns else "*"
    query = f"SELECT {select} FROM {table}" + (f" WHERE {predicate}" if predicate else "")
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column and bounds:
        reader = (
            reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    else:
        reader = reader.option("query", query)
    return reader.load()


def active_products_predicate(country: str) -> str:
    return f"estado = 'A' AND instancia = '{country}'"


def month_stockouts_predicate(country: str, period: str) -> str:
    return f"id_pais = '{country}' AND id_periodo = '{period}'"
