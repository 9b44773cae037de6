"""The intermediate qualification queries against row-by-row Python rules,
on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from leadmill.plans import qualification as Q
from tests import reference_rules as R


@pytest.fixture(scope="module")
def world(odd_dir):
    subs = {}
    first_seen = {}
    for r in R.rows(odd_dir, "submissions"):
        subs.setdefault(r["submission_id"], r)
        t = r["received_at"]
        first_seen[r["submission_id"]] = min(t, first_seen.get(r["submission_id"], t))
    valid = {sid: R.strict_object(r["payload"]) for sid, r in subs.items() if not R.payload_errors(r["payload"])}
    latest_verifier = R.latest_by(R.rows(odd_dir, "verifier_responses"), "email")
    research = {k: R.decode_research(v["body"])
                for k, v in R.latest_by(R.rows(odd_dir, "enrichment_responses"), "company").items()}

    def deliverable(obj):
        answer = latest_verifier.get(R.lower_domain(obj["email"]))
        return answer is not None and R.decode_verification(answer["body"])[0]

    accepted = {sid for sid, obj in valid.items() if deliverable(obj)}
    return dict(subs=subs, first_seen=first_seen, valid=valid, latest_verifier=latest_verifier,
                research=research, accepted=accepted)


def test_lead_defaults(spark, odd_dir, world):
    got = {r["submission_id"]: tuple(r)[1:] for r in Q.lead_defaults(spark, odd_dir).collect()}
    expected = {sid: (o["full_name"], R.lower_domain(o["email"]), o["company"], o["role"],
                      o.get("sector", ""), o.get("source", "webhook")) for sid, o in world["valid"].items()}
    assert got == expected


def test_raw_payload_round_trips(spark, odd_dir, world):
    got = {r["submission_id"]: json.loads(r["raw_data"]) for r in Q.encode_raw_payload(spark, odd_dir).collect()}
    assert got == world["valid"]


def test_repeat_submitters(spark, odd_dir, world):
    per = defaultdict(list)
    for sid, obj in world["valid"].items():
        per[obj["email"].strip("".join(R.WS)).lower()].append(world["first_seen"][sid])
    expected = {e: (len(ts), min(ts), max(ts)) for e, ts in per.items() if len(ts) >= 2}
    got = {r["email"]: tuple(r)[1:] for r in Q.repeat_submitters(spark, odd_dir).collect()}
    assert got == expected


def test_verification_requests(spark, odd_dir, world):
    answered = {r["email"] for r in R.rows(odd_dir, "verifier_responses")}
    expected = {R.lower_domain(o["email"]) for o in world["valid"].values()} - answered
    assert {r["email"] for r in Q.verification_requests(spark, odd_dir).collect()} == expected


def test_replay_failed_verifications(spark, odd_dir, world):
    counts = defaultdict(set)
    causes = {}
    for sid, obj in world["valid"].items():
        if sid in world["accepted"]:
            continue
        email = R.lower_domain(obj["email"])
        answer = world["latest_verifier"].get(email)
        if answer is None:
            cause = "missing"
        else:
            o = R.strict_object(answer["body"])
            data = o.get("data") if o is not None else None
            numeric = isinstance(data, dict) and R.is_number(data.get("score"))
            cause = None if numeric else "unreadable"
        if cause:
            causes[email] = cause
            counts[email].add(sid)
    expected = {e: (causes[e], len(s)) for e, s in counts.items()}
    got = {r["email"]: (r["cause"], r["submissions"]) for r in Q.replay_failed_verifications(spark, odd_dir).collect()}
    assert got == expected


def test_research_requests_and_attachment(spark, odd_dir, world):
    companies = {world["valid"][sid]["company"] for sid in world["accepted"]}
    requests = {r["company"]: r["request"] for r in Q.enrichment_requests(spark, odd_dir).collect()}
    assert set(requests) == companies
    assert all(c in text for c, text in requests.items())
    got = {r["submission_id"]: r["company_desc"] for r in Q.attach_enrichment(spark, odd_dir).collect()}
    expected = {sid: world["research"].get(world["valid"][sid]["company"], "") for sid in world["accepted"]}
    assert got == expected
    context = {r["submission_id"]: r["context"] for r in Q.truncate_context(spark, odd_dir).collect()}
    assert context == {sid: (d[:600] if d is not None else None) for sid, d in expected.items()}


def test_lead_line(spark, odd_dir, world):
    got = {r["submission_id"]: r["text"] for r in Q.render_template(spark, odd_dir).collect()}

    def shown(v):
        return "None" if v is None else v

    expected = {sid: (f"Name: {shown(o['full_name'])} | Role: {shown(o['role'])} | "
                      f"Company: {shown(o['company'])} | Sector: {shown(o.get('sector', ''))}")
                for sid, o in world["valid"].items()}
    assert got == expected


def test_read_leads_json_keeps_every_row(spark, odd_dir):
    rows = R.rows(odd_dir, "submissions")
    got = sorted((r["submission_id"], r["raw"], r["email"]) for r in Q.read_leads_json(spark, odd_dir).collect())
    expected = []
    for r in rows:
        obj = R.strict_object(r["payload"])
        email = obj.get("email") if obj is not None and isinstance(obj.get("email"), str) else None
        expected.append((r["submission_id"], r["payload"], email))
    assert got == sorted(expected, key=lambda t: (t[0], t[1] or "", t[2] or ""))


def test_verifier_decode_and_flags(spark, odd_dir, world):
    expected = {e: R.decode_verification(a["body"]) for e, a in world["latest_verifier"].items()}
    got = {r["email"]: (r["deliverable"], r["hunter_score"], r["status"])
           for r in Q.decode_verification(spark, odd_dir).collect()}
    assert got == expected
    flags = {r["email"]: (r["is_catch_all"], r["deliverable"]) for r in Q.flag_catch_all(spark, odd_dir).collect()}
    assert flags == {e: (d[2] == "accept_all", d[0] and d[2] != "accept_all") for e, d in expected.items()}


def test_attached_scores(spark, odd_dir, world):
    scoring = {k: R.decode_score(v["body"])
               for k, v in R.latest_by(R.rows(odd_dir, "scoring_responses"), "submission_id").items()}
    got = {r["submission_id"]: (tuple(r[k] for k in R.SCORE_KEYS), r["failed"], r["bad_value"])
           for r in Q.attach_score(spark, odd_dir).collect()}
    expected = {}
    for sid in world["accepted"]:
        desc = world["research"].get(world["valid"][sid]["company"], "")
        expected[sid] = scoring[sid] if sid in scoring and desc is not None else (R.FAILED, True, False)
    assert got == expected
