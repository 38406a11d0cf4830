"""Reading the input feeds with declared schemas.

A feed folder holds one table per feed, as Parquet (``<name>.parquet``) or as a
delimited text export with a header (``<name>.csv``). Either way the declared
schema of ``order_advisor.schemas`` is applied; nothing is inferred.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from order_advisor import schemas
from order_advisor.functions import parse_yyyymmdd

RUN_DATE_CONF = "spark.orderAdvisor.runDate"


def read_feed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read a delimited export with a header row under a declared schema.

    Rows that do not fit the schema become nulls in the offending columns instead of
    failing the read; the typed readers downstream quarantine what they cannot use.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
        .csv(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table under a declared schema (columns are pruned by name)."""
    return spark.read.schema(schema).parquet(path)


class Feeds:
    """The feed tables of one run, found in one folder.

    ``Feeds(spark, root)["sales_feed"]`` returns the sales feed as a DataFrame with
    the declared schema. Parquet is used when ``<name>.parquet`` exists, else a
    ``<name>.csv`` export with separator ``sep``.
    """

    def __init__(self, spark: SparkSession, root: str, sep: str = ";"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sep = sep
        self._tables: dict[str, DataFrame] = {}
        self._replaced: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            schema = schemas.FEEDS[name]
            parquet = self.path(name)
            csv = f"{self.root}/{name}.csv"
            if _exists(self.spark, parquet) or not _exists(self.spark, csv):
                df = read_table(self.spark, parquet, schema)
            else:
                df = read_feed(self.spark, csv, schema, sep=self.sep)
            self._tables[name] = df
        return self._tables[name]

    def with_table(self, name: str, table: DataFrame) -> "Feeds":
        """The same feeds with another table in place of ``name``."""
        other = Feeds(self.spark, self.root, self.sep)
        other._tables, other._replaced = self._tables | {name: table}, self._replaced | {name}
        return other

    def run_date(self) -> dt.date:
        """The run date: set in the session as ``spark.orderAdvisor.runDate``, or else the
        newest batch date of the sales feed, or else, in a folder without that feed, the
        newest UTC date of a file in the input manifest.

        In Parquet the batch date comes from the statistics in the files' footers, so no row
        is read for it.
        """
        conf = self.spark.conf.get(RUN_DATE_CONF, None)
        if conf:
            return dt.date.fromisoformat(conf)
        if "sales_feed" in self._replaced or _exists(self.spark, f"{self.root}/sales_feed.csv"):
            found = self["sales_feed"].agg(F.max("fecha_proceso"))
        elif _exists(self.spark, self.path("sales_feed")):
            footers = self.spark.newSession()
            footers.conf.set("spark.sql.sources.useV1SourceList", "")
            footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
            found = footers.read.parquet(self.path("sales_feed")).agg(F.max("fecha_proceso"))
        else:
            utc = F.to_utc_timestamp("LastModified", F.current_timezone())
            found = self["input_manifest"].agg(F.date_format(F.max(utc), "yyyyMMdd").cast("int"))
        newest = found.first()[0]
        day = self.spark.range(1).select(parse_yyyymmdd(F.lit(newest).cast("int"))).first()[0]
        if day is None:
            raise ValueError(f"no batch date in {self.root}; set {RUN_DATE_CONF}")
        return day

    def state(self, *names: str) -> str | None:
        """What tells one delivery of these feeds from another: path, size, number of files and
        time of change. None when one of them isn't read from its own file."""
        if any(name in self._replaced for name in names):
            return None
        parts = []
        for name in names:
            path = self.path(name) if _exists(self.spark, self.path(name)) else f"{self.root}/{name}.csv"
            hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            held = fs.getContentSummary(hpath)
            parts.append(f"{path} {held.getLength()} {held.getFileCount()} {fs.getFileStatus(hpath).getModificationTime()}")
        return "\n".join(parts)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
