"""Lead submissions delivered as files: JSON lines or CSV.

Both readers use a declared schema, never inference, and keep what they
cannot read instead of dropping it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadmill.operators import intake
from leadmill.sources.contacts_csv import number_records
from leadmill.sources.schemas import LEAD_FIELDS

CSV_LEAD_SCHEMA = StructType([StructField(c, StringType(), True) for c in LEAD_FIELDS])
CORRUPT = "_corrupt_record"
# Text no field holds: with it as the NULL marker, an unquoted empty field
# reads as NULL while a quoted empty field ("") stays ''.
NULL_SENTINEL = "\u0000"


def read_leads_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of JSON text files: ``raw`` (the line unchanged) and
    the six lead fields when the line is one JSON object and the value is a
    JSON string, else NULL. Unreadable lines are kept with NULL fields."""
    lines = spark.read.text(path).withColumnRenamed("value", "payload")
    parsed = intake.payload_strings(intake.parse_payload(lines))
    return parsed.select(F.col("payload").alias("raw"), *LEAD_FIELDS)


def parse_lead_payloads(submissions: DataFrame) -> DataFrame:
    """The six lead fields of a submissions table's payload text, as given."""
    parsed = intake.payload_strings(intake.parse_payload(submissions))
    return parsed.drop(*intake.parsed_columns())


def read_leads_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read CSV lead files with a header under the declared six-column schema.

    Returns (records, malformed), each with ``line_no``, the record's 1-based
    position across the files in name order. A quoted empty field reads as '' and an
    empty unquoted field as NULL; quoted commas, quotes, line breaks and outer
    spaces are kept. Malformed records are returned apart, with their raw
    text, instead of being dropped silently.
    """
    schema = StructType([*CSV_LEAD_SCHEMA.fields, StructField(CORRUPT, StringType(), True)])
    rows = (spark.read.schema(schema)
            .options(header="true", sep=",", quote='"', escape='"', multiLine="true",
                     mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT,
                     nullValue=NULL_SENTINEL, emptyValue="", ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false", encoding="UTF-8")
            .csv(path))
    rows = number_records(rows).cache()
    good = rows.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = rows.filter(F.col(CORRUPT).isNotNull()).select("line_no", F.col(CORRUPT).alias("raw"))
    return good, bad
