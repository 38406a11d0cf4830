"""Published tables: one version of each date, replaced in a single step."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# In the names of marks: every date of a version, and no version, for a date without rows.
_ALL, _NONE = "all", "none"


class DatedTable:
    """A table below ``path`` that is published date by date.

    Each publication of a date writes a folder of its own, and then an empty file whose name
    says that the date is now in this folder. Until that file is there, readers find the
    version before, also when a run is stopped while it writes. A DataFrame that was read
    earlier goes on reading the version that it found. Old versions stay; an expiry may
    delete folders that ``versions`` no longer names.
    """

    def __init__(self, spark: SparkSession, path: str, date_column: str = "run_date", fmt: str = "parquet"):
        self.spark, self.path, self.date_column, self.fmt = spark, path, date_column, fmt

    def _list(self, folder: str) -> list[str]:
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
        fs = hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(status.getPath().getName() for status in fs.listStatus(hadoop)) if fs.exists(hadoop) else []

    def _marks(self) -> list[tuple[str, str, str]]:
        """(number, date, version) of every publication, in order."""
        return [tuple(name.split("~")) for name in self._list("_published") if name.count("~") == 2]

    def _mark(self, day: str, version: str) -> None:
        number = 1 + max((int(n) for n, _, _ in self._marks()), default=0)
        mark = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_published/{number:010d}~{day}~{version}")
        mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(mark, True).close()

    def is_new(self) -> bool:
        """Whether nothing was published yet."""
        return not self._marks()

    def versions(self) -> dict[dt.date, str]:
        """The folder that holds each date now, for dates that have rows."""
        found = {}
        for _, day, version in self._marks():
            if version == _NONE:
                found.pop(dt.date.fromisoformat(day), None)
                continue
            names = self._list(f"version={version}") if day == _ALL else [f"{self.date_column}={day}"]
            days = [name.partition("=")[2] for name in names if name.startswith(f"{self.date_column}=")]
            found |= {dt.date.fromisoformat(d): f"{self.path}/version={version}/{self.date_column}={d}" for d in days if d[:1].isdigit()}
        return found

    def latest(self, n: int, before: dt.date) -> list[dt.date]:
        """The ``n`` latest dates before one, from the names of folders alone."""
        return sorted((day for day in self.versions() if day < before), reverse=True)[:n]

    def _write(self, df: DataFrame, folder: str, partition_by: tuple[str, ...]) -> None:
        df.write.option("header", True).partitionBy(*partition_by).format(self.fmt).save(folder)

    def start(self, df: DataFrame) -> None:
        """Fill a new table with all dates of ``df`` in one step."""
        version = uuid.uuid4().hex
        self._write(df.where(F.col(self.date_column).isNotNull()), f"{self.path}/version={version}", (self.date_column,))
        self._mark(_ALL, version)

    def publish(self, df: DataFrame, day: dt.date, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Replace a date by the rows of ``df``, also by none, and return them as published."""
        version, df = uuid.uuid4().hex, df.drop(self.date_column)
        folder = f"{self.path}/version={version}/{self.date_column}={day.isoformat()}"
        self._write(df, folder, partition_by)
        published = self._open(df.schema, [folder], folder)
        self._mark(day.isoformat(), _NONE if published.isEmpty() else version)
        return published

    def _open(self, schema: T.StructType, folders: list[str], base: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("header", True).option("basePath", base).format(self.fmt)
        return reader.load(folders).select(*schema.names)

    def read(self, schema: T.StructType, days: list[dt.date] | None = None) -> DataFrame:
        """The rows of some dates, or of all. ``schema`` includes the date column."""
        return self._open(schema, [folder for day, folder in sorted(self.versions().items()) if days is None or day in days], self.path)

    def day(self, schema: T.StructType, day: dt.date) -> DataFrame | None:
        """The rows of one date without the date column, or None when it has none."""
        folder = self.versions().get(day)
        return folder and self._open(schema, [folder], folder)
