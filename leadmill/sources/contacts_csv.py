"""CRM contact files: UTF-8, ';'-separated, header line, '\\n' line ends.

Spark's CSV writer defaults would write ``""`` for an empty string, escape
quotes with a backslash and trim values; the options below write empty
strings as empty fields, double inner quotes, keep outer spaces and quote a
field only when it needs it (separator, quote or line break inside).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadmill.operators.contacts import contact_columns, export_order
from leadmill.sources.files import SharedFolder

CSV_WRITE_OPTIONS = {
    "sep": ";", "header": "true", "quote": '"', "escape": '"', "emptyValue": "",
    "nullValue": "", "lineSep": "\n", "encoding": "UTF-8", "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "sep": ";", "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "encoding": "UTF-8", "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_contacts_csv(ranked: DataFrame, path: str, single_file: bool = True) -> int:
    """Write ranked contacts in export order; return the number written.

    Range-sorted partitions become ordered part files (part-00000,
    part-00001, ...), written in parallel. ``single_file``, as a CRM import
    needs, then joins them to one file without sorting or parsing them again;
    until it returns, the folder holds parts without a header line. The count
    comes from an observed metric of the write itself, not a second pass.
    """
    out = ranked.orderBy(*export_order()).select(*contact_columns(ranked))
    observed = Observation("contacts_written")
    options = {**CSV_WRITE_OPTIONS, "header": str(not single_file).lower()}
    (out.observe(observed, F.count(F.lit(1)).alias("contacts"))
     .write.mode("overwrite").options(**options).csv(path))
    written = int(observed.get["contacts"])
    if single_file:
        folder = SharedFolder(ranked.sparkSession, path)
        parts = sorted(folder.names(), key=lambda name: int(name.split("-")[1]))
        folder.join(parts, "part-00000.csv", CSV_WRITE_OPTIONS["sep"].join(out.columns))
    logging.getLogger(__name__).info("%d contacts written to %s", written, path)
    return written


def number_records(rows: DataFrame) -> DataFrame:
    """Add ``line_no``: 1-based record position across files in name order.

    Each file must be read whole by one task (multi-line CSV is never split),
    so a file's records are contiguous in one partition; only one row per
    file is combined centrally to compute the file offsets.
    """
    rows = (rows.withColumn("_file", F.input_file_name())
            .withColumn("_mid", F.monotonically_increasing_id()))
    per_file = rows.groupBy("_file").agg(F.min("_mid").alias("_first"),
                                          F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    line_no = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return (rows.join(F.broadcast(per_file.select("_file", "_first", "_offset")), "_file")
            .withColumn("line_no", line_no).drop("_file", "_mid", "_first", "_offset"))


def read_contacts_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a contact file (or ordered part files) back as strings with ``line_no``.

    Empty fields read as ''. ``line_no`` is the 1-based data line position
    across the files in name order.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    rows = number_records(spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path))
    return rows.select("line_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def export_date_text(run_date: dt.date | dt.datetime) -> str:
    """The run date as YYYYMMDD, zero-padded."""
    return run_date.strftime("%Y%m%d")


def write_dated_export(contacts: DataFrame, root: str, run_date: dt.date | dt.datetime) -> str:
    """Write contacts under ``root/export_date=YYYYMMDD``.

    Only that date's folder is overwritten, so a rerun on the same day replaces
    its own export, also by an empty one, and other days stay.
    """
    day = export_date_text(run_date)
    out = contacts.orderBy(*export_order()).select(*contact_columns(contacts))
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{root}/export_date={day}")
    return day


def read_dated_export(spark: SparkSession, root: str, day: str, columns: list[str]) -> DataFrame:
    """The rows of one dated export, with their ``export_date``."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(f"{root}/export_date={day}")
    return rows.select(F.lit(day).alias("export_date"),
                       *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
