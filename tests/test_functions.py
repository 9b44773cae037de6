"""Column functions against plain Python versions: text clean-up, phones,
exact rounding, keys, global positions."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadmill.functions import text as T
from leadmill.functions.keys import lead_key
from leadmill.functions.numbers import rounded_mean
from leadmill.operators.ordering import with_positions
from tests.reference_rules import WS


def py_strip(s):
    return None if s is None else s.strip("".join(WS))


TEXTS = [None, "", "  a b  ", "\t Léa ", "\x1cname\x1f", "Strauß", " O'Neil;x ",
         "　全　", "a\nb\n", "İstanbul", "ǅ"]


def test_strip_and_case_rules(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "v string")
    rows = df.select("v", T.clean_email(F.col("v")).alias("e"), T.clean_first_name(F.col("v")).alias("f"),
                     T.clean_last_name(F.col("v")).alias("l")).collect()
    for r in rows:
        stripped = py_strip(r["v"])
        assert r["e"] == (None if stripped is None else stripped.lower())
        assert r["f"] == (stripped or "")
        assert r["l"] == (stripped or "").upper()
    assert {r["v"]: r["l"] for r in rows}["Strauß"] == "STRAUSS"


PHONES = {  # stored form and what the CRM gets
    None: "", "": "", "no digits": "", "+44 20 7946 0673": "", "0612345678901": "", "\u0660\u0666\u0661\u0662": "",
    "06 12 34 56 78": "33612345678", "01.99.00.32.84": "33199003284",
    "+33 6 12 34 56 78": "33612345678", "+33 (0)6 12 34 56 78": "330612345678", "0033 6 12 34 56 78": "", "33": "33",
}


def test_normalize_phone_rule(spark):
    df = spark.createDataFrame([(p,) for p in PHONES], "p string")
    assert {r["p"]: r["n"] for r in df.select("p", T.normalize_phone(F.col("p")).alias("n")).collect()} == PHONES


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(" \t  \x1c") + list("aZé0@.;")),
                        max_size=12), min_size=1, max_size=20))
def test_clean_email_is_idempotent_and_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(T.clean_email(F.col("v")).alias("v"))
    twice = once.select(T.clean_email(F.col("v")).alias("v"))
    assert [r["v"] for r in once.collect()] == [py_strip(v).lower() for v in values]
    assert once.collect() == twice.collect()


def half_away_tenths(total: int, count: int):
    if count == 0:
        return None
    return float((Decimal(total) / Decimal(count)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**9)), min_size=1, max_size=20))
def test_rounded_mean_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "s bigint, n bigint")
    got = [r["m"] for r in df.select(rounded_mean(F.col("s"), F.col("n")).alias("m")).collect()]
    assert got == [half_away_tenths(s, n) for s, n in pairs]


def test_rounded_mean_examples(spark):
    df = spark.createDataFrame([(321, 4), (1000, 20001), (-3, 2), (0, 0), (1, 20)], "s bigint, n bigint")
    got = [r["m"] for r in df.select(rounded_mean(F.col("s"), F.col("n")).alias("m")).collect()]
    assert got == [80.3, 0.0, -1.5, None, 0.1]


def test_lead_keys_are_deterministic_and_distinct(spark):
    ids = spark.range(0, 5000).repartition(7)
    keys = ids.select("id", lead_key(F.col("id")).alias("k"))
    again = spark.range(0, 5000).coalesce(1).select("id", lead_key(F.col("id")).alias("k"))
    a = {r["id"]: r["k"] for r in keys.collect()}
    assert a == {r["id"]: r["k"] for r in again.collect()}
    assert len(set(a.values())) == 5000
    assert all(re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", k) for k in a.values())


def test_positions_follow_a_total_order_across_partitions(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3001).alias("v"), "id").repartition(9)
    got = with_positions(df, [F.col("v").desc(), F.col("id").asc()]).collect()
    expected = sorted(((r["v"], r["id"]) for r in got), key=lambda t: (-t[0], t[1]))
    by_pos = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(1, 3001))
    assert [(r["v"], r["id"]) for r in by_pos] == expected


def test_salted_join_equals_plain_join_when_lookup_is_not_broadcast(spark):
    from leadmill.operators.lookups import skew_safe_join
    # Made-up rows: one company holds most of the big side.
    big = spark.createDataFrame([(i, "Hot Co" if i % 3 else f"Co {i % 7}") for i in range(3000)],
                                "submission_id bigint, company string")
    lookup = spark.createDataFrame([("Hot Co", "hot text"), ("Co 1", "one"), ("Co 2", None)],
                                   "company string, company_desc string")
    plain = big.join(lookup, "company", "left")
    salted = skew_safe_join(big, lookup, "company", "submission_id", max_bytes=0)
    assert sorted(map(tuple, salted.select(*plain.columns).collect())) == sorted(map(tuple, plain.collect()))
    broadcast = skew_safe_join(big, lookup, "company", "submission_id")
    assert broadcast.count() == 3000


def test_zoneless_literals_keep_wall_clock_in_any_session_zone(spark):
    import datetime as dt
    from leadmill.functions.timestamps import ntz
    value = dt.datetime(2025, 3, 30, 2, 30, 0)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        got = spark.range(1).select(ntz(value).alias("t")).head()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == value


def test_lookups_are_broadcast_only_under_the_measured_bound(spark):
    from leadmill.operators.lookups import measure_lookups, measured_size
    small = spark.createDataFrame([("a", "x" * 10), ("b", None)], "k string, v string")
    rows, size = measured_size(small)
    assert rows == 2 and size >= 11
    decided = measure_lookups({"fits": small, "too_big": small.select("k", "v")}, max_bytes=size)
    assert decided["fits"][1] is True
    assert measure_lookups({"t": small}, max_bytes=size - 1)["t"][1] is False
