"""Access to the operational tables as lazy DataFrames.

`RetailTables(spark, root)` reads `<root>/<table>.parquet` under the declared
schema. Nothing is read until an action runs, so Catalyst prunes columns and
pushes filters into every scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.session import ensure_work_dir
from tillroll.sources.schemas import TABLE_DDL, schema_of


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at path, or None if nothing was ever written there. Any other
    failure to read is an error, not an empty table."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class RetailTables:
    """The bundle of retail tables stored under one folder."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        ensure_work_dir(spark)
        self._overrides = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in TABLE_DDL:
            raise KeyError(f"unknown table {name!r}")
        return self.spark.read.schema(schema_of(name)).parquet(self.path(name))

    def with_tables(self, **frames: DataFrame) -> "RetailTables":
        """A copy of the bundle in which some tables are replaced by frames."""
        merged = dict(self._overrides)
        merged.update(frames)
        return RetailTables(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        return self.table(name)


def open_tables(spark: SparkSession, root: str) -> RetailTables:
    return RetailTables(spark, root)
