"""Block lists against ``ipaddress.collapse_addresses``, and contacts with listed addresses."""

from __future__ import annotations

import datetime as dt
import ipaddress
import os

import pytest
from pyspark.sql import functions as F

from threatlake.functions.ip import with_ip, with_ip_text
from threatlake.operators.networks import fewest_networks
from threatlake.plans.addresses import merged_ips
from threatlake.plans.defence import blocklist_export, listed_contacts


def collapsed(texts) -> set[tuple[str, int]]:
    addresses = [ipaddress.ip_address(t) for t in set(texts)]
    return {(str(n.network_address), n.prefixlen) for version in (4, 6)
            for n in ipaddress.collapse_addresses(a for a in addresses if a.version == version)}


def networks_of(addresses, folder) -> set[tuple[str, int]]:
    found = with_ip_text(fewest_networks(addresses, ["run"], str(folder)), "family", "hi", "lo", "text").collect()
    assert all(r["addresses"] == 2 ** ((32 if r["family"] == 4 else 128) - r["prefix_len"]) for r in found)
    assert len(found) == len({(r["run"], r["text"]) for r in found})
    return {(r["text"], r["prefix_len"]) for r in found}


def test_networks_are_the_fewest(spark, tmp_path):
    texts = [f"10.0.{i // 256}.{i % 256}" for i in range(700) if i % 97] + ["255.255.255.255", "0.0.0.0", "0.0.0.1"]
    texts += [f"2001:db8::{i:x}" for i in range(3, 90)] + ["2001:0db8:0::5", "ffff:" * 7 + "ffff", "::", "::1", "::10.0.0.1"]
    rows = spark.createDataFrame([(1, t) for t in texts + texts[:9]], "run int, ip string")
    assert networks_of(with_ip(rows, "ip", ""), tmp_path / "n") == collapsed(texts)
    assert networks_of(with_ip(rows.limit(0), "ip", ""), tmp_path / "none") == set()


def test_full_blocks_join_further(spark, tmp_path):
    """Three blocks of 65,536 addresses and one address more, in both families."""
    v4 = spark.range(3 * 65536 + 1).select(F.lit(1).alias("run"), F.lit(4).alias("family"), F.lit(0).cast("long").alias("hi"),
                                           (F.col("id") + (10 << 24)).alias("lo"))
    v6 = v4.select("run", F.lit(6).alias("family"), F.lit(-2).cast("long").alias("hi"), (F.col("lo") - (10 << 24)).alias("lo"))
    assert networks_of(v4.union(v6), tmp_path / "n") == {
        ("10.0.0.0", 15), ("10.2.0.0", 16), ("10.3.0.0", 32),
        ("ffff:ffff:ffff:fffe::", 111), ("ffff:ffff:ffff:fffe::2:0", 112), ("ffff:ffff:ffff:fffe::3:0", 128)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_lists_hold_the_online_addresses(spark, data_dir, tmp_path, name):
    folder = os.path.join(data_dir, name)
    found = blocklist_export(spark, folder, str(tmp_path)).collect()
    online: dict[dt.datetime, list[str]] = {}
    for r in merged_ips(spark, folder).where("status = 'online'").collect():
        online.setdefault(r["period_end"], []).append(r["ip_address"])
    assert found and {p for p in online} == {r["period_end"] for r in found}
    for period, texts in online.items():
        assert {(r["network"], r["prefix_len"]) for r in found if r["period_end"] == period} == collapsed(texts)
        lines = spark.read.text(f"{tmp_path}/*/lists/period={period:%Y%m%d}").collect()
        assert {line for (line,) in lines} == {f"{n}/{length}" for n, length in collapsed(texts)}


def test_contacts_before_and_after_the_listing(spark):
    day = lambda n, hour=0: dt.datetime(2026, 3, n, hour)
    merged = spark.createDataFrame(
        [("192.0.2.1", day(9), "old"), ("192.0.2.1", day(16), None), ("192.0.2.2", day(2), "x")],
        "ip_address string, period_end timestamp, malware string")
    log = spark.createDataFrame(  # made up for the test
        [(1, "192.0.2.1", day(8, 23)), (1, "192.0.2.1", day(9)), (1, "192.0.2.1", day(9)), (2, "192.0.2.1", day(1)),
         (1, "192.0.2.9", day(9)), (None, "192.0.2.1", day(9)), (2, "192.0.2.2", None), (2, None, day(3))],
        "user_id long, ip_address string, seen_at timestamp")
    assert sorted(map(tuple, listed_contacts(log, merged).collect())) == [
        (1, "192.0.2.1", 3, day(8, 23), day(9), day(9), 1, None), (2, "192.0.2.1", 1, day(1), day(1), day(9), 1, None)]
