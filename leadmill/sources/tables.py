"""Read stored tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.sources.schemas import TABLES
from leadmill.sources.store import RUN_COLUMN, Store


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (never inferred).

    Catalyst prunes the columns a caller does not select and pushes its
    filters into the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


# The DataSource V2 Parquet reader, which can answer MIN/MAX/COUNT from file
# footers when ``spark.sql.parquet.aggregatePushdown`` is on.
PARQUET_V2 = "org.apache.spark.sql.execution.datasources.v2.parquet.ParquetDataSourceV2"


def column_max(spark: SparkSession, root: str, name: str, column: str):
    """Maximum of one column of a stored table, read from Parquet footers when
    aggregate pushdown is enabled (otherwise a one-column scan)."""
    df = spark.read.format(PARQUET_V2).schema(TABLES[name]).load(table_path(root, name))
    return df.agg(F.max(column)).head()[0]


def column_maxima(spark: SparkSession, root: str, names: list[str], column: str) -> dict[str, int]:
    """Maximum of ``column`` in each named table, in one job (footers when
    aggregate pushdown is on)."""
    parts = [spark.read.format(PARQUET_V2).schema(TABLES[n]).load(table_path(root, n))
             .agg(F.max(column).alias("m")).select(F.lit(n).alias("t"), "m") for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["t"]: int(r["m"] or 0) for r in union.collect()}


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).leads``.

    With ``runs_dir``, the output folder of a job, each table also holds the
    rows that the job's runs have added to it.
    """

    def __init__(self, spark: SparkSession, root: str, runs_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.runs_dir = runs_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        stored = read_table(self.spark, self.root, name)
        if self.runs_dir is None:
            return stored
        return stored.unionByName(Store(self.spark, self.runs_dir).read(name).drop(RUN_COLUMN))

    def column_max(self, name: str, column: str):
        return column_max(self.spark, self.root, name, column)

    def column_maxima(self, names: list[str], column: str) -> dict[str, int]:
        return column_maxima(self.spark, self.root, names, column)


def scan_table(spark: SparkSession, root: str, name: str = "leads") -> DataFrame:
    """Every row of a stored table exactly as stored, repeats included."""
    return read_table(spark, root, name)


def scan_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored leads exactly as stored, repeats included: the surrogate id, the
    lead key, name, email, company and creation time, with no trimming,
    re-casing or conversion."""
    return scan_table(spark, tables_dir, "leads").select(
        "id", "lead_id", "full_name", "email", "company", "created_at")
