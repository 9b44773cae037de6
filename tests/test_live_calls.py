"""Qualification through service calls, with stand-in clients that need no network."""

from __future__ import annotations

import threading
import time
from leadmill.plans.live_job import  remote_service
from leadmill.sources.store import Store


def test_a_slow_call_fails_and_the_others_go_on(spark):
    def client():
        def call(request):
            if request == "slow":
                time.sleep(30)
            return "{}"
        return call

    requests = spark.createDataFrame([("1", "slow"), ("2", "quick")], "request_key string, request string")
    rows = {r.request_key: r for r in remote_service(client, partitions=1)(requests, 0.5).collect()}
    assert rows["1"].body is None and rows["1"].error.startswith("TimeoutError")
    assert rows["2"].body == "{}" and rows["2"].error is None


def test_calls_with_a_timeout_share_a_thread_until_one_is_left_behind(spark):
    def client():
        def call(request):
            if request == "slow":
                time.sleep(30)
            return str(threading.get_ident())
        return call

    requests = spark.createDataFrame([(str(i), "slow" if i == 5 else "quick") for i in range(10)],
                                     "request_key string, request string").coalesce(1)
    rows = {int(r.request_key): r for r in remote_service(client)(requests, 2.0).collect()}
    assert len({rows[i].body for i in range(5)}) == len({rows[i].body for i in range(6, 10)}) == 1
    assert rows[5].error.startswith("TimeoutError") and rows[4].body != rows[6].body
