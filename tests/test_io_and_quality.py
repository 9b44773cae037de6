"""Service calls, file intake, dated exports, the integrity report and deletions."""

from __future__ import annotations

import datetime as dt
import json
import os

from leadmill.functions.text import lower_email_domain
from leadmill.session import work_dir
from leadmill.sources.contacts_csv import read_dated_export, write_dated_export
from leadmill.sources.intake_files import read_leads_csv, read_leads_json
from tests import reference_rules as R


def _local(path):
    return path.replace("file:", "", 1)


def flaky_client():
    """A made-up service: answers JSON, refuses one address, times out on another."""
    def call(request):
        if request == "boom@x.example":
            raise TimeoutError("no answer")
        if request == "text@x.example":
            return "gateway timeout"
        return json.dumps({"data": {"email": request, "score": 80, "status": "valid"}})
    return call


def test_json_lines_keep_unreadable_text(spark):
    folder = _local(work_dir(spark, "test-jsonl"))
    lines = ['{"full_name": "A", "email": "a@b.example", "company": "C", "role": "R", "phone": 1}',
             "not json at all", '{"full_name": 5, "email": "x"}', "[1, 2]"]
    with open(os.path.join(folder, "leads.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_leads_json(spark, folder).collect()
    assert [r["raw"] for r in rows] == lines
    assert (rows[0]["full_name"], rows[0]["source"]) == ("A", None)
    assert rows[1]["email"] is None and rows[2]["full_name"] is None and rows[2]["email"] == "x"


def test_csv_intake_tells_null_from_empty_and_sets_malformed_aside(spark):
    folder = _local(work_dir(spark, "test-csv"))
    # Made-up records: quoted separators, inner quotes, a line break, an empty
    # string, a missing value and one record with too many fields.
    text = ('full_name,email,company,role,sector,source\n'
            '"Doe, Jane",jane@x.example,"Acme ""Labs""","Head\nof Sales","",\n'
            ' Bob ,bob@x.example,B,R,SaaS,form\n'
            'x,y,z,w,v,u,extra,more\n')
    with open(os.path.join(folder, "leads.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    good, bad = read_leads_csv(spark, folder)
    rows = sorted(good.collect(), key=lambda r: r["line_no"])
    assert tuple(rows[0])[:6] == ("Doe, Jane", "jane@x.example", 'Acme "Labs"', "Head\nof Sales", "", None)
    assert rows[1]["full_name"] == " Bob "
    assert good.count() + bad.count() == 3


def test_dated_export_rerun_replaces_only_its_day(spark):
    root = work_dir(spark, "test-dated")
    day1 = spark.createDataFrame([("a@x", "A", "B", 90, "L1")], "EMAIL string, PRENOM string, NOM string, score int, lead_id string")
    day2 = spark.createDataFrame([("b@x", "C", "D", 80, "L2")], "EMAIL string, PRENOM string, NOM string, score int, lead_id string")
    write_dated_export(day1, root, dt.date(2025, 1, 2))
    write_dated_export(day2, root, dt.date(2025, 1, 3))
    write_dated_export(day2, root, dt.date(2025, 1, 2))
    cols = ["EMAIL", "PRENOM", "NOM"]
    assert [r["EMAIL"] for r in read_dated_export(spark, root, "20250102", cols).collect()] == ["b@x"]
    assert [r["EMAIL"] for r in read_dated_export(spark, root, "20250103", cols).collect()] == ["b@x"]
    folders = sorted(n for n in os.listdir(_local(root)) if n.startswith("export_date="))
    assert folders == ["export_date=20250102", "export_date=20250103"]
