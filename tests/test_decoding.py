"""Strict JSON decoding of payloads and recorded service answers, on built rows."""

from __future__ import annotations

import datetime as dt
import json

from leadmill.operators import intake
from leadmill.operators.responses import decode_enrichment, decode_scores, decode_verification, latest
from tests import reference_rules as R

T0 = dt.datetime(2025, 1, 1)


def _payload_rows(spark, payloads):
    rows = [(i, T0, "webhook", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "submission_id bigint, received_at timestamp_ntz, "
                                       "channel string, payload string")


PAYLOADS = [
    '{"full_name": "A B", "email": "a@b.example", "company": "C", "role": "R"}',
    ' {"full_name": "", "email": "a@B.EXAMPLE", "company": "", "role": ""}\n',
    '{"full_name": "A", "email": "a@b.example", "company": "C", "role": "R"} trailing',
    '{"full_name": "A", "email": "a@b.example", "company": "C", "role": "R"}]',
    "{'full_name': 'A', 'email': 'a@b.example', 'company': 'C', 'role': 'R'}",
    '[{"full_name": "A", "email": "a@b.example", "company": "C", "role": "R"}]',
    '{"full_name": "A", "email": "a@b.exa',
    "full_name=A",
    None,
    "",
    '{"full_name": 1, "email": "a@@b.example", "company": null, "role": "R"}',
    '{"email": "a b@c.example", "company": "C", "role": "R", "full_name": "A"}',
    '{"full_name": "A", "email": "@c.example", "company": "C", "role": "R"}',
    '{"full_name": "A", "email": "a@example", "company": "C", "role": "R"}',
    '{"full_name": "A", "email": "a@c..example", "company": "C", "role": "R"}',
    '{"full_name": "A", "email": "a@c.example\\u00a0", "company": "C", "role": "R"}',
    '{"full_name": "A", "email": "a@c.example", "company": "C", "role": "R", "sector": 3, "source": true}',
    '{"full_name": "A", "email": "a@c.example", "company": "C", "role": "R", "sector": null, "source": null}',
    '{"full_name": "A", "email": "a@c.example", "company": "C", "role": "R", "phone": 5, "x": {"y": []}}',
    '{"full_name": "A", "email": "a@c.example", "company": "C", "role": "R", "role": "S"}',
]


def test_check_payloads_matches_rules(spark):
    got = {r["submission_id"]: list(r["errors"]) for r in
           intake.check_payloads(_payload_rows(spark, PAYLOADS)).collect()}
    assert got == {i: R.payload_errors(p) for i, p in enumerate(PAYLOADS)}
    assert got[0] == [] and got[1] == []
    assert got[2] == got[3] == got[4] == got[5] == got[6] == got[7] == got[8] == ["not_json"]
    assert got[10] == ["full_name", "email", "company"]
    assert got[16] == ["sector", "source"]


def test_defaults_tell_absent_from_null(spark):
    rows = {r["submission_id"]: r for r in intake.check_payloads(_payload_rows(spark, PAYLOADS)).collect()}
    assert (rows[0]["sector"], rows[0]["source"]) == ("", "webhook")
    assert (rows[17]["sector"], rows[17]["source"]) == (None, None)
    assert rows[1]["email"] == "a@b.example"


def _responses(spark, key_type, rows):
    return spark.createDataFrame(
        [(i, k, T0 + dt.timedelta(minutes=m), b) for i, (k, m, b) in enumerate(rows)],
        f"response_id bigint, key {key_type}, fetched_at timestamp_ntz, body string")


VERIFIER = [
    ("ok@x.example", 0, '{"data":{"status":"valid","score":75}}'),
    ("low@x.example", 0, '{"data":{"status":"valid","score":69}}'),
    ("half@x.example", 0, '{"data":{"status":"accept_all","score":69.5}}'),
    ("err@x.example", 0, '{"errors":[{"code":429}]}'),
    ("nulldata@x.example", 0, '{"data":null}'),
    ("nullscore@x.example", 0, '{"data":{"score":null,"status":"valid"}}'),
    ("strscore@x.example", 0, '{"data":{"score":"90","status":"valid"}}'),
    ("text@x.example", 0, "gateway timeout"),
    ("nostatus@x.example", 0, '{"data":{"score":88}}'),
    ("retry@x.example", 0, '{"data":{"status":"valid","score":95}}'),
    ("retry@x.example", 5, "gateway timeout"),
    ("tie@x.example", 1, '{"data":{"status":"valid","score":10}}'),
    ("tie@x.example", 1, '{"data":{"status":"valid","score":99}}'),
]


def test_decode_verification_matches_rules(spark):
    df = _responses(spark, "string", VERIFIER).withColumnRenamed("key", "email")
    got = {r["email"]: (r["deliverable"], r["hunter_score"], r["status"])
           for r in decode_verification(df).collect()}
    latest_rows = R.latest_by([dict(email=k, fetched_at=T0 + dt.timedelta(minutes=m), response_id=i, body=b)
                               for i, (k, m, b) in enumerate(VERIFIER)], "email")
    assert got == {k: R.decode_verification(v["body"]) for k, v in latest_rows.items()}
    assert got["retry@x.example"] == (False, 0, "unknown")
    assert got["tie@x.example"] == (True, 99, "valid")
    assert got["half@x.example"] == (False, 70, "accept_all")


def test_flag_catch_all_rejects_only_when_asked(spark):
    df = _responses(spark, "string", VERIFIER).withColumnRenamed("key", "email")
    keep = {r["email"]: r for r in decode_verification(df).collect()}
    drop = {r["email"]: r for r in decode_verification(df, reject_catch_all=True).collect()}
    assert keep["half@x.example"]["is_catch_all"] is True
    assert keep["ok@x.example"]["deliverable"] and drop["ok@x.example"]["deliverable"]


RESEARCH = [
    ("Acme", 0, '{"choices":[{"message":{"content":"Acme makes \\u00e9 things"}}]}'),
    ("Empty", 0, '{"choices":[]}'),
    ("Null", 0, '{"choices":[{"message":{"content":null}}]}'),
    ("Error", 0, '{"error":{"message":"overloaded"}}'),
    ("Text", 0, "upstream error"),
    ("Later", 0, '{"choices":[{"message":{"content":"old"}}]}'),
    ("Later", 3, '{"choices":[{"message":{"content":"  new  "}}]}'),
]


def test_decode_enrichment_matches_rules(spark):
    df = _responses(spark, "string", RESEARCH).withColumnRenamed("key", "company")
    got = {r["company"]: r["company_desc"] for r in decode_enrichment(df).collect()}
    assert got == {"Acme": "Acme makes é things", "Empty": "", "Null": None, "Error": "",
                   "Text": "", "Later": "  new  "}


SCORING = [
    (1, 0, '{"score": 85, "tier": "A", "fit_score": 80, "intent_score": 70, "timing_score": 60, '
           '"rationale": "Fits.", "personalization_hook": "New site."}'),
    (2, 0, '```json\n{"score": 85, "tier": "A", "fit_score": 80, "intent_score": 70, "timing_score": 60, '
           '"rationale": "r", "personalization_hook": "h"}\n```'),
    (3, 0, 'Here you go: {"score": 85, "tier": "A", "fit_score": 80, "intent_score": 70, '
           '"timing_score": 60, "rationale": "r", "personalization_hook": "h"}'),
    (4, 0, "{'score': 85, 'tier': 'A', 'fit_score': 80, 'intent_score': 70, 'timing_score': 60, "
           "'rationale': 'r', 'personalization_hook': 'h'}"),
    (5, 0, '{"score": 85, "tier": "A", "fit_score": 80, "intent_score": 70, "timing_score": 60, '
           '"rationale": "r"}'),
    (6, 0, '{"score": 85, "tier": "A", "fit_score": 80, "intent_score": 70, "timing_score": 60, '
           '"rationale": "r", "personalization_hook": "h", "extra": 1}'),
    (7, 0, '{\n  "score": 79.5, "tier": "B", "fit_score": "80", "intent_score": null,\n'
           '  "timing_score": -0.5, "rationale": "r", "personalization_hook": "h"\n}'),
    (8, 0, '{"score": 140, "tier": "a", "fit_score": 1, "intent_score": 2, "timing_score": 3, '
           '"rationale": "r", "personalization_hook": "h"}'),
    (9, 0, '{"score": "eighty", "tier": "B", "fit_score": 1, "intent_score": 2, "timing_score": 3, '
           '"rationale": {"a": 1}, "personalization_hook": "h"}'),
    (10, 0, "I cannot score this lead."),
    (11, 0, '{"score": 10, "tier": "C", "fit_score": 1, "intent_score": 2, "timing_score": 3, '
            '"rationale": "r", "personalization_hook": "h"}'),
    (12, 0, '{"score": 79.4999999, "tier": "B", "fit_score": 2.5, "intent_score": -2.5, '
            '"timing_score": 1e2, "rationale": 7, "personalization_hook": true}'),
    (11, 2, "refused"),
]


def test_decode_scores_matches_rules(spark):
    df = _responses(spark, "bigint", SCORING).withColumnRenamed("key", "submission_id")
    got = {r["submission_id"]: (tuple(r[k] for k in R.SCORE_KEYS), r["failed"], r["bad_value"])
           for r in decode_scores(df).collect()}
    latest_rows = R.latest_by([dict(submission_id=k, fetched_at=T0 + dt.timedelta(minutes=m),
                                    response_id=i, body=b) for i, (k, m, b) in enumerate(SCORING)],
                              "submission_id")
    assert got == {k: R.decode_score(v["body"]) for k, v in latest_rows.items()}
    assert got[7] == ((80, "B", 80, None, -1, "r", "h"), False, False)
    assert got[8][0][:2] == (140, "a")
    assert got[9][2] is True
    assert got[11] == (R.FAILED, True, False)
    assert got[12] == ((79, "B", 3, -3, 100, "7", "true"), False, False)


def test_latest_counts_answers_and_breaks_ties_on_response_id(spark):
    df = _responses(spark, "string", VERIFIER).withColumnRenamed("key", "email")
    rows = {r["email"]: r for r in latest(df, "email", "responses").collect()}
    assert rows["retry@x.example"]["responses"] == 2
    assert rows["tie@x.example"]["response_id"] == 12


def _payload_texts():
    from hypothesis import strategies as st
    text = st.text(alphabet=st.sampled_from(list("ab@. \t é\u001cZ9_-")), max_size=10)
    value = st.one_of(text, st.none(), st.integers(-5, 5), st.booleans(), st.floats(-3, 3, allow_nan=False),
                      st.lists(st.integers(0, 3), max_size=2))
    keys = st.sampled_from(["full_name", "email", "company", "role", "sector", "source", "phone", "x"])
    obj = st.dictionaries(keys, value, max_size=8)
    wrapped = st.tuples(obj, st.sampled_from(["", " ", "\n", " x", "]", "}", ",1"]),
                        st.sampled_from(["", " ", "["]))
    return wrapped.map(lambda t: t[2] + json.dumps(t[0], ensure_ascii=bool(len(t[0]) % 2)) + t[1])


def test_generated_payloads_follow_the_rules(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=20, deadline=None)
    @given(st.lists(_payload_texts(), min_size=1, max_size=25))
    def check(payloads):
        got = {r["submission_id"]: list(r["errors"]) for r in
               intake.check_payloads(_payload_rows(spark, payloads)).collect()}
        assert got == {i: R.payload_errors(p) for i, p in enumerate(payloads)}

    check()
