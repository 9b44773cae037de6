"""Campaign enrolment, schedules, event folding and due touches on built rows."""

from __future__ import annotations

import datetime as dt

from leadmill.operators import campaigns as K
from leadmill.sources.schemas import CAMPAIGN_EVENTS, CAMPAIGN_LEADS, CAMPAIGNS

T0 = dt.datetime(2025, 3, 1)


def _campaigns(spark):
    rows = [(1, "camp-1", "All", None, "active", 3, 7, T0), (2, "camp-2", "SaaS", "SaaS", "active", 2, 2, T0),
            (3, "camp-3", "saas", "saas", "draft", 0, 7, T0), (4, "camp-4", "Energy", "Energy", "active", None, 5, T0),
            (5, "camp-5", "Gap", "SaaS", "active", 4, None, T0)]
    return spark.createDataFrame(rows, CAMPAIGNS)


def _members(spark):
    rows = [(1, "camp-1", "L1", 1, "pending", None, None, None), (2, "camp-2", "L1", 1, "pending", None, None, None),
            (3, "camp-2", "L1", 1, "pending", None, None, None), (4, "camp-1", "L2", 1, "pending", None, None, None),
            (5, "camp-4", "L3", 1, None, None, None, None), (6, "camp-9", "L4", 1, None, None, None, None),
            (7, None, "L5", 1, None, None, None, None)]
    return spark.createDataFrame(rows, CAMPAIGN_LEADS)


def _events(spark):
    d = lambda day: T0 + dt.timedelta(days=day)
    rows = [(1, d(1), "camp-1", "L1", "sent", None), (1, d(1), "camp-1", "L1", "sent", None),
            (2, d(9), "camp-1", "L1", "Sent", None), (3, d(2), "camp-1", "L1", "opened", None),
            (4, d(3), "camp-2", "L1", "sent", None), (5, d(5), "camp-2", "L1", "replied", None),
            (6, d(4), "camp-2", "L1", "replied", None), (7, d(2), "camp-1", "L2", "sent", None),
            (8, d(6), "camp-1", "L2", "bounced", "Mailbox full"), (9, d(6), "camp-1", "L2", "bounced", "later id"),
            (10, d(1), "camp-9", "L9", "sent", None)]
    return spark.createDataFrame(rows, CAMPAIGN_EVENTS)


def test_fold_events(spark):
    got = {(r["campaign_id"], r["lead_id"]): r for r in
           K.apply_campaign_events(_members(spark), _events(spark)).collect()}
    assert set(got) == {("camp-1", "L1"), ("camp-2", "L1"), ("camp-1", "L2"), ("camp-4", "L3"), ("camp-9", "L4")}
    c1l1 = got[("camp-1", "L1")]
    assert (c1l1["touch_number"], c1l1["status"], c1l1["last_sent_at"]) == (2, "sent", T0 + dt.timedelta(days=9))
    c2l1 = got[("camp-2", "L1")]
    assert (c2l1["status"], c2l1["first_replied_at"]) == ("replied", T0 + dt.timedelta(days=4))
    c1l2 = got[("camp-1", "L2")]
    assert (c1l2["status"], c1l2["bounce_reason"]) == ("bounced", "later id")
    assert (got[("camp-4", "L3")]["touch_number"], got[("camp-4", "L3")]["status"]) == (1, "pending")


def test_touch_schedule(spark):
    got = sorted((r["campaign_id"], r["lead_id"], r["touch"], r["planned_at"]) for r in
                 K.touch_schedule(_campaigns(spark), _members(spark), T0).collect())
    assert got == [("camp-1", "L1", 1, T0), ("camp-1", "L1", 2, T0 + dt.timedelta(days=7)),
                   ("camp-1", "L1", 3, T0 + dt.timedelta(days=14)),
                   ("camp-1", "L2", 1, T0), ("camp-1", "L2", 2, T0 + dt.timedelta(days=7)),
                   ("camp-1", "L2", 3, T0 + dt.timedelta(days=14)),
                   ("camp-2", "L1", 1, T0), ("camp-2", "L1", 2, T0 + dt.timedelta(days=2))]


def test_due_touches(spark):
    members = K.apply_campaign_events(_members(spark), _events(spark))
    got = {(r["campaign_id"], r["lead_id"]): r["next_touch"] for r in
           K.due_touches(_campaigns(spark), members, T0 + dt.timedelta(days=16)).collect()}
    assert got == {("camp-1", "L1"): 3, ("camp-4", "L3"): 1}
    early = K.due_touches(_campaigns(spark), members, T0 + dt.timedelta(days=10)).collect()
    assert [(r["campaign_id"], r["lead_id"], r["next_touch"]) for r in early] == [("camp-4", "L3", 1)]


def test_enrolment_matches_segments_and_is_idempotent(spark):
    leads = spark.createDataFrame([("L1", "SaaS"), ("L2", None), ("L3", "Energy"), ("L6", "saas")],
                                  "lead_id string, sector string")
    new = K.enrol_leads(leads, _campaigns(spark), _members(spark))
    got = sorted((r["campaign_id"], r["lead_id"]) for r in new.collect())
    assert got == [("camp-1", "L3"), ("camp-1", "L6"), ("camp-3", "L6"), ("camp-5", "L1")]
    existing = _members(spark).select(*K.PAIR).unionByName(new.select(*K.PAIR))
    assert K.enrol_leads(leads, _campaigns(spark), existing).count() == 0


def test_funnel(spark):
    members = K.apply_campaign_events(_members(spark), _events(spark))
    got = {r["campaign_id"]: tuple(r)[1:] for r in
           K.campaign_funnel(_campaigns(spark), _members(spark), members).collect()}
    assert got["camp-1"] == (2, 2, 0, 1, 0.0)
    assert got["camp-2"] == (1, 1, 1, 0, 1.0)
    assert got["camp-3"] == (0, 0, 0, 0, None)
