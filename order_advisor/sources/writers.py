"""Writing staged tables and the run's order lines.

Intermediate stages get a new folder for each call and replace nothing. What a run publishes
is a ``DatedTable``, where a rerun replaces its date and nothing else.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from order_advisor import schemas
from order_advisor.sources.published import DatedTable
from order_advisor.sources.readers import order_file_date, order_file_name

_LOCAL_WORK: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and outputs: the session's checkpoint folder.

    It comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
    Only a local session without one gets a fresh temporary folder; a cluster session
    without one is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for staged tables and outputs")
    key = id(sc)
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="order-advisor-")
        sc.setCheckpointDir(_LOCAL_WORK[key])
    return _LOCAL_WORK[key]


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the session's checkpoint folder and cut its lineage.

    A reliable checkpoint: the files live in the shared checkpoint folder, so a lost
    executor does not force a recomputation of everything upstream.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, data_dir: str) -> str:
    """Output folder of the runs over one feed folder, inside ``work_root``."""
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(data_dir.rstrip("/"))) or "feeds"
    digest = hashlib.sha1(data_dir.encode()).hexdigest()[:8]
    return f"{work_root(spark)}/order_advisor/{name}-{digest}"


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write a stage as Parquet into a new folder below ``path`` and continue from it.

    Reading back cuts the lineage, so a lost executor recomputes from the staged files
    instead of from the feeds. Every call gets a folder of its own: a later call, or
    another session on the same checkpoint folder, never replaces files that an earlier
    result still reads. The schema is kept, also when there are no rows.
    """
    path = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_new(df: DataFrame, label: str) -> DataFrame:
    """Stage a table that belongs to no feed folder, below ``work_root``."""
    return stage_table(df, f"{work_root(df.sparkSession)}/order_advisor/staged/{label}")


ORDER_COLUMNS = [f.name for f in schemas.ORDER_LINE.fields]


def as_history(lines: DataFrame) -> DataFrame:
    """Order lines in the shape of the order-history feed."""
    return lines.select(
        *ORDER_COLUMNS[:-1], F.date_format("Fecha", "yyyy-MM-dd").alias("Fecha"), order_file_name(F.col("Fecha")).alias("source_file")
    )


def _orders(spark: SparkSession, folder: str) -> DatedTable:
    return DatedTable(spark, f"{folder}/by_date", "Fecha", "csv")


def published_before(spark: SparkSession, folder: str, order_date: dt.date, publications: int) -> DataFrame | None:
    """The latest ``publications`` dates that earlier runs published into an order folder, as
    history; none for a new folder. Other dates aren't read."""
    table = _orders(spark, folder)
    return None if table.is_new() else as_history(table.read(schemas.ORDER_LINE, table.latest(publications, order_date)))


def publish_order_file(
    lines: DataFrame, folder: str, order_date: dt.date, history: DataFrame | None = None
) -> DataFrame:
    """Publish the order lines of ``order_date`` and return the whole order folder.

    The folder holds a table by date, of which only ``order_date`` is replaced. When it is new
    and ``history`` (the order-history feed) is given, it starts from the earlier dates of
    that history. The lines of the date are then copied to the name that the downstream
    system reads, ``D_base_pedidos_<date>.csv``: a folder with as many parts as tasks wrote
    it, complete when it holds ``_SUCCESS``.
    """
    table = _orders(lines.sparkSession, folder)
    if history is not None and table.is_new():
        table.start(_before(history, ORDER_COLUMNS[:-1], order_date))
    published = table.publish(lines.select(*ORDER_COLUMNS), order_date)
    named = published.withColumn("Fecha", F.lit(order_date)).write.mode("overwrite").option("header", True)
    named.csv(f"{folder}/{order_file_name(order_date)}")
    return table.read(schemas.ORDER_LINE)


def _before(history: DataFrame, columns: list[str], order_date: dt.date) -> DataFrame:
    """The history feed without the lines of ``order_date``, dated by its file names."""
    return history.select(*columns, order_file_date(F.col("source_file")).alias("Fecha")).where(F.col("Fecha") != F.lit(order_date))


HISTORY_COLUMNS = [f.name for f in schemas.ORDER_HISTORY.fields]


def merge_order_history(history: DataFrame, lines: DataFrame, path: str, order_date: dt.date) -> DataFrame:
    """Upsert the lines of ``order_date`` into a history table by date.

    Every other date is kept, and ``order_date`` is replaced in one step, so running the
    merge twice, or again after a failed run, gives the same table. The table starts from
    ``history`` when new.
    """
    table = DatedTable(lines.sparkSession, path, "Fecha")
    if table.is_new():
        table.start(_before(history, HISTORY_COLUMNS[:-2], order_date))
    schema = history.select(*HISTORY_COLUMNS[:-2]).schema
    table.publish(lines.select(*(F.col(f.name).cast(f.dataType) for f in schema.fields)), order_date)
    return table.read(schema.add("Fecha", T.DateType())).withColumn("source_file", order_file_name(F.col("Fecha")))
