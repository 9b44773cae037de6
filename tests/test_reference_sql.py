"""Queries against their reference SQL, run by DuckDB over the same tables.

Rows are compared as multisets: order is checked by the ordering tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest

TABLES = ["leads", "scores", "validations", "enrichments", "campaigns", "campaign_leads",
          "campaign_events", "submissions", "verifier_responses", "enrichment_responses",
          "scoring_responses"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


def test_lead_stats_on_empty_tables_is_one_zero_row(spark):
    from leadmill.operators.reports import lead_stats
    from leadmill.sources.schemas import LEADS, SCORES
    empty = lead_stats(spark.createDataFrame([], LEADS), spark.createDataFrame([], SCORES)).collect()
    assert [tuple(r) for r in empty] == [(0, 0, 0, None)]
