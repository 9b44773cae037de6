"""Values of single steps, against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt

from leadmill.plans import qualification, reporting
from tests import reference_rules as R


def test_every_valid_submission_gets_the_run_time(spark, odd_dir):
    as_of = dt.datetime(2025, 3, 4, 5, 6, 7)
    rows = qualification.stamp_rows(spark, odd_dir, as_of).collect()
    valid = {r["submission_id"] for r in R.rows(odd_dir, "submissions") if not R.payload_errors(r["payload"])}
    assert sorted(tuple(r) for r in rows) == sorted((k, as_of, as_of) for k in valid)


def test_scoring_requests_hold_lead_and_research(spark, odd_dir):
    payloads = {r["submission_id"]: R.strict_object(r["payload"]) for r in R.rows(odd_dir, "submissions")}
    research = {k: R.decode_research(r["body"])
                for k, r in R.latest_by(R.rows(odd_dir, "enrichment_responses"), "company").items()}
    rows = qualification.scoring_requests(spark, odd_dir).collect()
    assert sorted(r.submission_id for r in rows) == sorted(
        k for k, r in R.qualify(odd_dir).items() if r["status"] == "processed")
    for r in rows:
        lead = payloads[r.submission_id]
        text = research.get(lead["company"], "")
        assert r.context == (None if text is None else text[:600])
        if text is None:
            assert r.request is None
            continue
        line = (f"Name: {lead['full_name']} | Role: {lead['role']} | Company: {lead['company']} | "
                f"Sector: {lead.get('sector', '')}")
        assert r.request.startswith(line) and text[:600] in r.request


def test_positions_follow_the_score(spark, odd_dir):
    scores, checks = {}, {}
    for r in R.rows(odd_dir, "scores"):
        scores.setdefault(r["lead_id"], []).append(r["score"])
    for r in R.rows(odd_dir, "validations"):
        checks[r["lead_id"]] = checks.get(r["lead_id"], 0) + 1
    expected = [(r["lead_id"], s) for r in R.rows(odd_dir, "leads") for s in scores.get(r["lead_id"], [None])
                for _ in range(checks.get(r["lead_id"], 1))]
    expected.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    rows = sorted(reporting.rank_scored_leads(spark, odd_dir).collect())
    assert [tuple(r) for r in rows] == [(n, *r) for n, r in enumerate(expected, 1)]
