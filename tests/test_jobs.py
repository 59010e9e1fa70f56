"""Whole jobs on the small and odd tables: invariants that must hold for any input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from threatlake.plans import addresses, quality, ransomware, urls
from threatlake.operators.cidr import addresses_in_networks
from threatlake.plans.tables import Tables
from threatlake.sources import records as rec
from threatlake.streaming import snapshots


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


CHECKED = {
    "cve_feed": "cve_checked", "kev_feed": "kev_checked", "c2_feed": "c2_checked",
    "url_feed": "url_checked", "ioc_feed": "ioc_checked", "breach_feed": "breach_checked",
    "ransom_post_feed": "post_checked",
}


def test_valid_plus_rejected_equals_landed(spark, folder):
    t = Tables(spark, folder)
    q = quality.quarantine(spark, folder)
    for table, attr in CHECKED.items():
        landed = t.items(table).count()
        checked = getattr(t, attr)
        valid = rec.valid(checked, ["fetch_id", "pos"]).count()
        rejected = q.filter(F.col("source") == table).count()
        assert valid + rejected == landed, table
    assert q.filter(F.size("reasons") == 0).count() == 0


def test_quarantine_never_holds_victim_fields(spark, folder):
    q = quality.quarantine(spark, folder).filter(F.col("source") == "ransom_post_feed")
    keys = {k for r in q.select("item").collect() for k in __import__("json").loads(r.item)}
    assert keys <= {"group_name", "activity", "country", "discovered", "published"}
    cols = set(ransomware.ransom_post_records(spark, folder).columns)
    assert not cols & {"post_title", "website", "post_url"}


def test_snapshot_diff_one_row_per_address_and_run(spark, folder):
    d = addresses.c2_snapshot_diff(spark, folder)
    assert d.count() == d.select("period_end", "ip_address").distinct().count()
    m = urls.merged_urls(spark, folder)
    assert m.count() == m.select("period_end", "url").distinct().count()


def test_stream_matches_batch_and_resumes(spark, folder, tmp_path):
    store = str(tmp_path / "store")
    first = snapshots.stream_snapshots(spark, folder, store)
    batch = (addresses.c2_snapshot_diff(spark, folder)
             .select(F.lit("c2").alias("source"), "period_end", F.col("ip_address").alias("key"), "is_new")
             .unionByName(urls.url_snapshot_diff(spark, folder).select(
                 F.lit("urls").alias("source"), "period_end", F.col("url").alias("key"), "is_new")))
    assert sorted(first.collect(), key=repr) == sorted(batch.collect(), key=repr)
    again = snapshots.stream_snapshots(spark, folder, store)   # resumes: nothing new to add
    assert sorted(again.collect(), key=repr) == sorted(batch.collect(), key=repr)


def test_plans_have_no_range_or_cross_joins(spark, small):
    from threatlake.plans import lookups, vulnerabilities

    jobs = [vulnerabilities.period_cves, vulnerabilities.time_to_kev, addresses.merged_ips,
            addresses.blocklisted_ips, addresses.enriched_ips, lookups.latest_lookups,
            urls.merged_urls, ransomware.group_activity]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in jobs:
            plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
            for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
                assert bad not in plan, (job.__name__, bad)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_lookup_service_reaches_the_scan(spark, small):
    from threatlake.plans.lookups import geo_lookups

    plan = geo_lookups(spark, small)._jdf.queryExecution().toString()
    assert "EqualTo(service,geo)" in plan


def test_blocklisted_addresses_are_found_for_every_run(spark, folder):
    t = Tables(spark, folder)
    each_run = addresses_in_networks(t.merged_ips.select("period_end", "ip_address"), "ip_address", t.networks)
    assert sorted(t.blocklisted_ips.collect()) == sorted(each_run.collect())
