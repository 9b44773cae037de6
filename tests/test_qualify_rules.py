"""The batch qualification job against a row-by-row Python version of its rules."""

from __future__ import annotations

import re

import pytest

from leadmill.plans.qualification import qualification
from tests import reference_rules as R

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_outcomes_match_row_by_row_rules(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = R.qualify(tables_dir)
    q = qualification(spark, tables_dir)
    got = {r["submission_id"]: r.asDict() for r in q.outcomes.collect()}
    assert set(got) == set(expected)
    mismatches = []
    for sid, exp in expected.items():
        row = got[sid]
        for key, value in exp.items():
            if row[key] != value:
                mismatches.append((sid, key, row[key], value))
    assert not mismatches, mismatches[:10]


def test_lead_keys_are_uuid_shaped_unique_and_only_on_stored_rows(spark, small_dir):
    rows = qualification(spark, small_dir).outcomes.collect()
    keys = [r["lead_id"] for r in rows if r["stored"]]
    assert all(UUID.match(k) for k in keys)
    assert len(keys) == len(set(keys))
    assert all(r["lead_id"] is None for r in rows if not r["stored"])


def test_lead_keys_do_not_depend_on_partitioning(spark, small_dir):
    q1 = qualification(spark, small_dir)
    first = {r["submission_id"]: r["lead_id"] for r in q1.outcomes.collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        q2 = qualification(spark, small_dir)
        second = {r["submission_id"]: r["lead_id"] for r in q2.outcomes.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert first == second


def test_payload_errors_match_rules(spark, odd_dir):
    q = qualification(spark, odd_dir)
    got = {r["submission_id"]: list(r["errors"]) for r in q.checked.select("submission_id", "errors").collect()}
    subs = {}
    for r in R.rows(odd_dir, "submissions"):
        subs.setdefault(r["submission_id"], r["payload"])
    expected = {sid: R.payload_errors(p) for sid, p in subs.items()}
    assert got == expected


def test_every_submission_gets_exactly_one_outcome(spark, odd_dir):
    q = qualification(spark, odd_dir)
    outcomes = q.outcomes
    assert outcomes.count() == outcomes.select("submission_id").distinct().count() \
        == q.raw_submissions.select("submission_id").distinct().count()


def test_company_pipeline_matches_rules(spark, odd_dir):
    from collections import defaultdict
    from leadmill.plans.qualification import company_pipeline
    expected_outcomes = R.qualify(odd_dir)
    subs = {}
    for r in R.rows(odd_dir, "submissions"):
        subs.setdefault(r["submission_id"], r["payload"])
    per = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for sid, outcome in expected_outcomes.items():
        if outcome["status"] == "invalid":
            continue
        c = per[R.strict_object(subs[sid])["company"]]
        c[0] += 1
        c[1] += outcome["status"] == "processed"
        if outcome["stored"]:
            c[2] += 1
            c[3] += bool(outcome["scoring_failed"])
            if outcome["score"] is not None:
                c[4] += outcome["score"]
                c[5] += 1
    got = {r["company"]: tuple(r)[1:] for r in company_pipeline(spark, odd_dir).collect()}

    def mean(total, n):
        if n == 0:
            return None
        exact = R.Decimal(total) / R.Decimal(n)
        return float(exact.quantize(R.Decimal("0.1"), rounding=R.ROUND_HALF_UP))

    assert got == {k: (v[0], v[1], v[2], v[3], mean(v[4], v[5])) for k, v in per.items()}


def test_verification_status_mix_matches_rules(spark, odd_dir):
    from collections import Counter
    from leadmill.plans.qualification import verification_status_mix
    latest_rows = R.latest_by(R.rows(odd_dir, "verifier_responses"), "email")
    decoded = [R.decode_verification(v["body"]) for v in latest_rows.values()]
    addresses = Counter(d[2] for d in decoded)
    deliverable = Counter(d[2] for d in decoded if d[0])
    catch_all = Counter(d[2] for d in decoded if d[2] == "accept_all")
    got = {r["status"]: tuple(r)[1:] for r in verification_status_mix(spark, odd_dir).collect()}
    assert got == {s: (n, deliverable[s], catch_all[s]) for s, n in addresses.items()}


def test_top_companies_is_the_head_of_the_pipeline(spark, odd_dir):
    from leadmill.plans.qualification import company_pipeline, top_companies
    every = sorted(((r["stored"], r["company"]) for r in company_pipeline(spark, odd_dir).collect()),
                   key=lambda t: (-t[0], t[1] is None, t[1] or ""))
    top = [(r["stored"], r["company"]) for r in top_companies(spark, odd_dir, k=5).collect()]
    assert top == every[:5]


def test_outcomes_are_the_same_when_lookups_are_too_big_to_broadcast(spark, odd_dir):
    expected = R.qualify(odd_dir)
    spark.conf.set("leadmill.broadcast.maxBytes", "0")
    try:
        got = {r["submission_id"]: {k: r[k] for k in expected[r["submission_id"]]}
               for r in qualification(spark, odd_dir).outcomes.collect()}
    finally:
        spark.conf.unset("leadmill.broadcast.maxBytes")
    assert got == expected


def test_qualification_funnel_matches_rules(spark, odd_dir):
    from collections import defaultdict
    from leadmill.plans.qualification import qualification_funnel
    first_day = {}
    for r in R.rows(odd_dir, "submissions"):
        day = r["received_at"].date()
        first_day[r["submission_id"]] = min(day, first_day.get(r["submission_id"], day))
    per_day = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for sid, outcome in R.qualify(odd_dir).items():
        c = per_day[first_day[sid]]
        c[0] += 1
        c[1] += outcome["status"] == "invalid"
        c[2] += outcome["status"] == "rejected"
        c[3] += outcome["status"] == "processed"
        c[4] += outcome["stored"]
        c[5] += bool(outcome["stored"] and outcome["scoring_failed"])
    got = {r["day"]: list(r)[1:] for r in qualification_funnel(spark, odd_dir).collect()}
    assert got == dict(per_day)
