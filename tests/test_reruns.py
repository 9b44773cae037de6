"""A second run replaces what the first one wrote, also when it has no rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadmill.functions.json_values import text_to_int
from leadmill.sources.contacts_csv import write_dated_export
from leadmill.sources.store import Store


def test_an_empty_rerun_leaves_no_old_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    columns = spark.range(1).select(F.col("id"), F.lit("x").alias("name"))
    store.write_run("things", columns, "run 1")
    store.write_run("things", columns, "run:2")
    store.write_run("things", columns.limit(0), "run 1")
    assert [tuple(r) for r in store.read("things", columns.schema).collect()] == [(0, "x", "run:2")]


def test_an_empty_export_replaces_the_same_day_only(spark, tmp_path):
    rows = spark.createDataFrame(
        [("a@b.c", "A", "B", 90, "1")], "EMAIL string, PRENOM string, NOM string, score int, lead_id string")
    write_dated_export(rows, str(tmp_path), dt.date(2025, 1, 6))
    write_dated_export(rows, str(tmp_path), dt.date(2025, 1, 7))
    write_dated_export(rows.limit(0), str(tmp_path), dt.date(2025, 1, 6))
    files = spark.read.option("header", True).option("sep", ";").csv(str(tmp_path))
    assert [r["export_date"] for r in files.collect()] == [20250107]


def test_long_integer_text_is_a_number(spark):
    row = spark.range(1).select(text_to_int(F.lit("0000000000080")).alias("n")).head()
    assert row["n"] == 80
