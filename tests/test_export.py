"""The CRM export on built rows: order of steps, de-duplication, phone
columns, ranking and the bytes of the contact file."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from leadmill.operators import contacts as C
from leadmill.session import work_dir
from leadmill.sources.contacts_csv import read_contacts_csv, write_contacts_csv
from leadmill.sources.schemas import LEADS, SCORES, VALIDATIONS

T0 = dt.datetime(2025, 1, 1)


def _lead(i, lead_id, email, first=None, last=None, phone=None, sector="SaaS"):
    return (i, lead_id, f"Name {i}", first, last, email, phone, None, "Co", "Role", None, sector,
            None, None, "webhook", "{}", T0, T0)


def _score(i, lead_id, score, tier):
    return (i, lead_id, score, tier, 1, 2, 3, "r", f"hook {i}", "m", T0)


def _validation(i, lead_id, deliverable):
    return (i, lead_id, "valid", 80, None, False, False, deliverable, T0)


@pytest.fixture()
def tables(spark):
    # Made-up leads for the test: two rows share an address in different case
    # and spacing, one has no '@', one name needs quoting in CSV.
    leads = [
        _lead(1, "L1", " Ann@Example.com ", " Ann ", "Strauß", "06 12 34 56 78"),
        _lead(2, "L2", "ann@example.com", "Annie", "Other"),
        _lead(3, "L3", "bob.example.com", "Bob", "B"),
        _lead(4, "L4", "carl@example.com", None, 'O"N;X'),
        _lead(5, "L5", "dora@example.com", "Dora", None),
        _lead(6, "L6", "ed@example.com", "Ed", "E"),
    ]
    scores = [_score(10, "L1", 70, "B"), _score(11, "L2", 90, "A"), _score(12, "L3", 95, "A"),
              _score(13, "L4", None, "A"), _score(14, "L5", 60, "C"), _score(15, "L6", 50, "B "),
              _score(16, "L1", 80, "A")]
    validations = [_validation(20, "L1", True), _validation(21, "L2", True), _validation(22, "L3", True),
                   _validation(23, "L4", True), _validation(24, "L5", True), _validation(25, "L6", None),
                   _validation(26, "L1", True)]
    return (spark.createDataFrame(leads, LEADS), spark.createDataFrame(scores, SCORES),
            spark.createDataFrame(validations, VALIDATIONS))


def test_exportable_rows_fan_out_and_filter_exactly(tables):
    rows = C.exportable_leads(*tables).collect()
    assert sorted((r["lead_row_id"], r["score_id"], r["validation_id"]) for r in rows) == [
        (1, 10, 20), (1, 10, 26), (1, 16, 20), (1, 16, 26), (2, 11, 21), (3, 12, 22), (4, 13, 23)]


def test_dedupe_keeps_best_score_with_null_first(tables):
    kept = {r["EMAIL"]: r for r in C.ranked_contacts(*tables).collect()}
    assert set(kept) == {"ann@example.com", "carl@example.com"}
    assert kept["ann@example.com"]["lead_row_id"] == 2
    assert kept["carl@example.com"]["score"] is None
    assert kept["carl@example.com"]["NOM"] == 'O"N;X'


def test_phone_columns_decided_before_at_filter(spark, tables):
    leads, scores, validations = tables
    no_phone = leads.withColumn("phone", leads["phone"].substr(100, 1))
    assert "SMS" not in C.export_contacts(no_phone, scores, validations).columns
    with_phone = C.export_contacts(leads, scores, validations)
    assert list(with_phone.columns) == ["EMAIL", "PRENOM", "NOM", "SMS", "LANDLINE_NUMBER", "WHATSAPP"]
    assert {r["EMAIL"]: r["SMS"] for r in with_phone.collect()} == {
        "ann@example.com": "", "carl@example.com": ""}


def test_rank_export_positions(tables):
    ranked = C.rank_export(C.ranked_contacts(*tables)).collect()
    assert [(r["position"], r["EMAIL"]) for r in sorted(ranked, key=lambda r: r["position"])] == [
        (1, "carl@example.com"), (2, "ann@example.com")]


def test_empty_tier_list_is_an_error(tables):
    with pytest.raises(ValueError):
        C.exportable_leads(*tables, tiers=[])


def test_contact_file_bytes_and_read_back(spark, tables):
    ranked = C.ranked_contacts(*tables)
    path = work_dir(spark, "test-contacts") + "/out"
    assert write_contacts_csv(ranked, path) == 2
    files = glob.glob(os.path.join(path.replace("file:", "", 1), "*.csv"))
    assert len(files) == 1
    with open(files[0], "rb") as fh:
        data = fh.read()
    assert data == ("EMAIL;PRENOM;NOM;SMS;LANDLINE_NUMBER;WHATSAPP\n"
                    'carl@example.com;;"O""N;X";;;\n'
                    "ann@example.com;Annie;OTHER;;;\n").encode("utf-8")
    back = read_contacts_csv(spark, path, C.contact_columns(ranked)).collect()
    assert [(r["line_no"], r["EMAIL"], r["PRENOM"], r["NOM"]) for r in sorted(back, key=lambda r: r["line_no"])] \
        == [(1, "carl@example.com", "", 'O"N;X'), (2, "ann@example.com", "Annie", "OTHER")]


def test_one_file_of_many_parts_has_the_bytes_of_the_sorted_list(spark):
    # Made-up contacts for the test; equal scores are ordered by lead_id.
    rows = [(f"p{i}@example.com", f"É;{i}", "N", i % 7 or None, f"L{i:05d}") for i in range(3000)]
    ranked = spark.createDataFrame(rows, "EMAIL string, PRENOM string, NOM string, score int, lead_id string")
    path = work_dir(spark, "test-joined") + "/out"
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small partitions apart
    try:
        assert write_contacts_csv(ranked, path, single_file=False) == 3000
        assert len(glob.glob(f"{path.replace('file:', '', 1)}/part-*.csv")) > 1
        assert write_contacts_csv(ranked, path) == 3000
        assert write_contacts_csv(ranked, path) == 3000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    (name,) = glob.glob(f"{path.replace('file:', '', 1)}/*.csv")
    expected = sorted(rows, key=lambda r: (r[3] is not None, -(r[3] or 0), r[4]))
    with open(name, encoding="utf-8", newline="") as file:
        assert file.read() == "EMAIL;PRENOM;NOM\n" + "".join(f'{r[0]};"{r[1]}";{r[2]}\n' for r in expected)
    assert write_contacts_csv(ranked.limit(0), path) == 0
    with open(name, encoding="utf-8") as file:
        assert file.read() == "EMAIL;PRENOM;NOM\n"
