"""Payloads are checked once, and only the answers that a batch needs are decoded."""

from __future__ import annotations

from leadmill.operators import qualify
from leadmill.operators.qualify import Qualification
from leadmill.operators.responses import decode_score_body
from leadmill.sources.tables import Tables


def test_stages_start_from_checked_payloads(spark, small_dir):
    t = Tables(spark, small_dir)
    answers = (t.verifier_responses, t.enrichment_responses, t.scoring_responses)
    first = Qualification(t.submissions, *answers)
    one = first.checked.filter("valid").limit(1).localCheckpoint()
    # No submissions are left to parse, yet the checked one is there.
    second = Qualification(t.submissions.limit(0), *answers, checked=one)
    assert [r.submission_id for r in second.outcomes.collect()] == [one.head().submission_id]


def test_a_batch_decodes_only_the_scores_of_its_accepted_leads(spark, small_dir, monkeypatch):
    t = Tables(spark, small_dir)
    decoded = []

    def decode(rows):
        decoded.append(rows)
        return decode_score_body(rows)

    monkeypatch.setattr(qualify, "decode_score_body", decode, raising=False)
    batch = t.submissions.filter("submission_id % 3 = 0")
    q = Qualification(batch, t.verifier_responses, t.enrichment_responses, t.scoring_responses)
    processed = q.outcomes.filter("status = 'processed'").count()
    assert [rows.count() for rows in decoded] == [processed]
    assert 0 < processed < t.scoring_responses.select("submission_id").distinct().count()
