"""Runs appear whole or not at all, ids are never shared, and paid answers are kept."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leadmill.plans import export
from leadmill.plans.live_job import remote_service, save_answers
from leadmill.sources.store import Store
from leadmill.sources.tables import Tables

TABLES = ("first", "second", "third")


@pytest.mark.parametrize("stop_before", range(4))
def test_a_stopped_run_shows_nothing(spark, tmp_path, stop_before):
    store, rows = Store(spark, str(tmp_path)), spark.range(3).select("id")

    def write(count: int, stop: int | None) -> None:
        with store.run("a") as run:
            for n, table in enumerate(TABLES):
                if n == stop:
                    raise InterruptedError
                run.write(table, rows.limit(count))
            if stop == len(TABLES):
                raise InterruptedError

    def seen() -> list[int]:
        return [store.read(table, rows.schema).count() for table in TABLES]

    with pytest.raises(InterruptedError):
        write(1, stop_before)
    assert seen() == [0, 0, 0]
    write(2, None)
    with pytest.raises(InterruptedError):
        write(3, stop_before)
    assert seen() == [2, 2, 2]  # a stopped rerun leaves the earlier run as it is
    write(3, None)
    assert seen() == [3, 3, 3]


def test_runs_at_the_same_time_share_no_id(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with ThreadPoolExecutor(6) as pool:
        firsts = list(pool.map(lambda n: (store.claim_ids(n, above=100), n), range(1, 40)))
    ids = [first + i for first, n in firsts for i in range(n)]
    assert len(ids) == len(set(ids)) == sum(range(40)) and min(ids) == 101


def test_ids_have_no_gaps_and_a_rerun_keeps_them(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = spark.range(0, 1000, numPartitions=7).select(F.lit(0).cast("long").alias("id"), F.col("id").alias("value"))

    def ids(run_id: str) -> list[int]:
        return sorted(r["id"] for r in store.read_run("things", run_id, rows.schema).collect())

    store.write_run_with_ids("things", rows, "a", above=50)
    assert ids("a") == list(range(51, 1051))
    store.write_run_with_ids("things", rows.limit(10), "b", above=50)
    assert ids("b") == list(range(1051, 1061))
    store.write_run_with_ids("things", rows, "a", above=50)
    assert ids("a") == list(range(51, 1051))


class Killed(BaseException):
    """Ends a worker in the middle of its calls."""


def test_answers_of_finished_tasks_are_not_paid_for_again(spark, tmp_path):
    requests = spark.createDataFrame([(f"k{i}", f"k{i}") for i in range(400)], "request_key string, request string")
    paid = tmp_path / "paid"
    paid.mkdir()

    def service(breaks: bool):
        def client():
            def call(request: str) -> str:
                with open(paid / request, "a") as calls:  # one letter per call
                    calls.write("x")
                if breaks and request == "k200":
                    raise Killed
                if request == "k7":
                    raise ValueError("no such key")
                return request.upper()
            return call
        return remote_service(client, partitions=40)

    with pytest.raises(PySparkException):
        save_answers(spark, requests, service(True), None, f"{tmp_path}/answers")
    before = len(list(paid.iterdir()))
    for _ in range(2):  # the second time there is nothing left to ask
        answers = save_answers(spark, requests, service(False), 5.0, f"{tmp_path}/answers")
        got = {r["request_key"]: (r["body"], r["error"]) for r in answers.collect()}
    assert answers.count() == len(got) == 400 and got["k7"] == (None, "ValueError: no such key") and got["k200"][0] == "K200"
    repeated = sum(len(f.read_text()) > 1 for f in paid.iterdir())
    assert before > 0 and repeated <= 4 * 15  # about ten calls for each of the four tasks that ran when the job stopped


def test_every_unverified_lead_is_stored_or_listed(spark, odd_dir):
    t = Tables(spark, odd_dir)
    verified = {r["lead_id"] for r in t.validations.select("lead_id").collect()}
    first: dict = {}
    for r in sorted(t.leads.filter("lead_id IS NOT NULL").collect(), key=lambda r: r["id"]):
        first.setdefault(r["lead_id"], r["email"])
    answered = {r["email"] for r in t.verifier_responses.select("email").collect()}
    expected: dict = {}
    for lead_id, email in first.items():
        if lead_id not in verified and email and "@" in email:
            name, _, domain = email.rpartition("@")
            expected.setdefault(f"{name}@{domain.lower()}", []).append(lead_id)
    got = {r["email"]: r["leads"] for r in export.unverified_leads(spark, odd_dir).collect()}
    assert got == {email: len(leads) for email, leads in expected.items() if email not in answered}


def test_erasing_one_key_leaves_all_other_files_as_they_are(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = spark.range(0, 400, numPartitions=8).select(
        F.when(F.col("id") % 10 != 3, F.col("id")).alias("key"), F.col("id").alias("value"))
    for run_id in ("01", "a/b c"):  # a run's name is text, also if it looks like a number or a path
        with store.run(run_id) as run:
            run.write("things", rows)
            run.write("others", rows.filter("value < 50"))

    def seen(table: str) -> list[tuple]:
        return sorted((r["run_id"], r["value"]) for r in store.read(table, rows.schema).collect())

    def contents() -> dict[str, bytes]:
        return {str(p): p.read_bytes() for p in tmp_path.rglob("*.parquet")}

    def erase(*keys) -> dict[str, tuple]:
        values = spark.createDataFrame([(k,) for k in keys], "key long")
        return {r["table_name"]: tuple(r)[1:] for r in store.erase({"things": values, "others": values}).collect()}

    files, expected = contents(), {t: seen(t) for t in ("things", "others")}
    for keys, report in [((60,), {"things": (2, 2, 14), "others": (0, 0, 4)}),
                         ((60, None, 9999), {"things": (0, 0, 16), "others": (0, 0, 4)}),
                         ((0, 61, 62), {"things": (6, 4, 12), "others": (2, 2, 2)})]:
        others = len([f for f in files if "/others/" in f])
        got = erase(*keys)
        assert {t: n[:2] for t, n in got.items()} == {t: n[:2] for t, n in report.items()}
        assert got["things"][2] == report["things"][2] and got["others"][1] + got["others"][2] == others
        expected = {t: [r for r in left if r[1] not in keys] for t, left in expected.items()}
        assert {t: seen(t) for t in expected} == expected
    after = contents()
    assert all(after[name] == data for name, data in files.items())
    assert len(store.replaced_files()) == 2 + 4 + 2
    store.write_run("things", rows.limit(5), "01")  # a rerun has all of its rows again
    assert len(store.read_run("things", "01", rows.schema).collect()) == 5


def test_erasures_at_the_same_time_both_take_effect(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = spark.range(0, 100, numPartitions=2).select("id")
    store.write_run("things", rows, "a")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: store.erase({"things": spark.createDataFrame([(i,)], "id long")}), range(4)))
    assert sorted(r["id"] for r in store.read("things", rows.schema).collect()) == list(range(4, 100))
