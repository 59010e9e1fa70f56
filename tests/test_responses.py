"""Whole responses, made up for the tests: each broken one costs only itself."""

from __future__ import annotations

from pyspark.sql import functions as F

from threatlake.sources import responses

GOOD = ('{"query_status":"ok","data":[{"id":"1","pos":3,"ioc":"10.0.0.1:5","tags":["a\\"b"],"first_seen_utc":"2026-01-01"},'
        '{"id":"2","ioc":"x"}]}')
INDICATORS = [(GOOD, "read"), (GOOD[:len(GOOD) // 2], "failed"), (GOOD[:-1], "failed"), ('{"query_status":"no_result"}', "empty"),
              ('{"query_status":"refused","data":[{"id":"1"}]}', "failed"), (None, "failed"), ("", "failed"), ("[]", "failed")]
URLS = [('{"7":[{"id":"7","pos":0,"url":"http://x","url_status":"online","dateadded":"2026-01-01 10:00:00 UTC"}],"":[{"url":"http://y"}],"9":[]}', "read"),
        ("{}", "empty"), ("{", "failed"), (None, "failed"), ("busy", "failed")]


def landed(spark, bodies):
    return spark.createDataFrame([(i, body) for i, (body, _) in enumerate(bodies)], "fetch_id long, body string").selectExpr(
        "fetch_id", "timestamp'2026-01-05 06:00:00' AS fetched_at", "body")


def test_envelopes_decide_the_state_of_a_response(spark):
    for feed, bodies in (("ioc_feed", INDICATORS), ("url_feed", URLS)):
        found = responses.opened_responses(landed(spark, bodies), feed).orderBy("fetch_id").collect()
        assert [r["status"] for r in found] == [status for _, status in bodies]


def test_items_keep_their_text_and_invalid_ones_are_quarantined(spark, tmp_path):
    items = responses.take_in_responses(landed(spark, INDICATORS), "ioc_feed", str(tmp_path / "iocs"))
    assert sorted((r["fetch_id"], r["pos"], r["valid"], r["value"], r["tags"]) for r in items.collect()) == [
        (0, 1, False, None, None), (0, 3, True, "10.0.0.1:5", ['a"b'])]
    [rejected] = spark.read.json(str(tmp_path / "iocs" / "quarantine")).collect()
    assert (rejected["item"], rejected["reasons"]) == ('{"id":"2","ioc":"x"}', ["invalid first seen"])
    assert spark.read.parquet(str(tmp_path / "iocs" / "responses")).count() == len(INDICATORS)
    urls = responses.take_in_responses(landed(spark, URLS), "url_feed", str(tmp_path / "urls")).collect()
    assert sorted((r["valid"], r["value"]) for r in urls) == [(False, None), (True, "http://x")]


def test_responses_are_opened_once(spark, tmp_path):
    opened = spark.sparkContext.accumulator(0)

    def noted(body):
        opened.add(1)
        return body

    read = F.udf(noted, "string").asNondeterministic()
    responses.take_in_responses(landed(spark, INDICATORS).withColumn("body", read("body")), "ioc_feed", str(tmp_path / "iocs")).collect()
    assert opened.value == len(INDICATORS)
    states = spark.read.parquet(str(tmp_path / "iocs" / "responses")).orderBy("fetch_id").collect()
    assert [r["status"] for r in states] == [status for _, status in INDICATORS]
