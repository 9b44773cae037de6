"""Cleaning stored tables, access requests and CRM changes, against plain Python."""

from __future__ import annotations

import json

from leadmill.operators.contacts import contact_changes


def test_changes_turn_the_last_export_into_the_present_one(spark):
    """The contacts are made up for the test."""
    last = spark.createDataFrame(
        [("a@x.example", "Ann", "LEE"), ("b@x.example", None, "ROE"), ("c@x.example", "Cy", "POE")],
        "EMAIL string, PRENOM string, NOM string")
    present = spark.createDataFrame(
        [("a@x.example", "Ann", "LEE", ""), ("b@x.example", "", "ROE", "33600000000"), ("d@x.example", "Di", "", "")],
        "EMAIL string, PRENOM string, NOM string, SMS string")
    rows = {r.EMAIL: tuple(r)[1:5] for r in contact_changes(last, present).collect()}
    assert rows == {"b@x.example": ("changed", "", "ROE", "33600000000"), "c@x.example": ("removed", "Cy", "POE", ""),
                    "d@x.example": ("added", "Di", "", "")}
    assert contact_changes(last, last).count() == 0
    assert contact_changes(present.limit(0), present).filter("change = 'added'").count() == 3
