"""Address jobs on a few made-up rows, with results worked out by hand.

Two C2 addresses and one that only an indicator reports, on one run; an older answer and a failed one.
"""

from __future__ import annotations

import datetime as dt

import pytest
from test_runs_and_streams import at, land

from threatlake.plans import addresses, indicators, metrics, quality, vulnerabilities

RUN = at(1, 12)
END = dt.datetime(2026, 1, 12)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    land(spark, folder, "c2_feed", [
        (1, RUN, 0, "10.0.0.1", 443, "online", None, 1, "A", "NL", "2026-01-05 10:00:00", None, " Emotet"),
        (1, RUN, 1, "10.0.0.2", 80, "offline", None, 1, "A", "DE", "2026-01-06 10:00:00", "2026-01-07", "other"),
        (1, RUN, 2, "10.0.0.256", 80, "online", None, 1, "A", "DE", "2026-01-06 10:00:00", None, "bad address")])
    ioc = lambda i, kind, value, name: (2, RUN, i, str(i), value, "c2", kind, "m", name, 90, "2026-01-08 00:00:00", None, "r", None)
    land(spark, folder, "ioc_feed", [ioc(0, "ip:port", "10.0.0.1:443", "Emotet"), ioc(1, "ip:port", "[fd00::1]:8080", "Qakbot"),
                                     ioc(2, "ip:port", "not.an.address:1", "Qakbot"), ioc(3, "domain", "a.example", "Qakbot")])
    geo = '{"status":"success","country":"France","countryCode":"FR","city":"Paris","lat":48.9,"lon":2.4,"as":"AS1 A","query":"10.0.0.1"}'
    answers = [("geo", "10.0.0.1", geo), ("geo", "10.0.0.2", '{"status":"fail"}'),
               ("exposure", "10.0.0.1", '{"ip":"10.0.0.1","ports":[22,443],"vulns":["CVE-2026-0001"],"tags":[]}'),
               ("exposure", "10.0.0.2", '{"detail":"nothing"}'),
               ("reputation", "10.0.0.1", '{"ip":"10.0.0.1","classification":"malicious"}'),
               ("reputation", "fd00::1", '{"ip":"fd00::1","classification":"malicious"}')]
    land(spark, folder, "lookups", [(3, at(1, 5), i, *answer) for i, answer in enumerate(answers)])
    land(spark, folder, "cidr_lines", [(4, RUN, 0, "fd00::/16 ; X1"), (4, RUN, 1, "10.0.0.2/31 ; X2"), (4, RUN, 2, "; comment")])
    land(spark, folder, "kev_feed", [(5, RUN, 0, "CVE-2026-0001", "v", "p", "n", "2026-01-09", "d", "a", "2026-01-14", "Known", None)])
    for table in ("cve_feed", "url_feed", "phish_feed", "breach_feed", "ransom_post_feed", "ransom_group_feed"):
        land(spark, folder, table, [])
    spark.createDataFrame([("family", "emotet", "Emotet", ["T1"]), ("country", "NL", "Netherlands", []),
                           ("country", "DE", "Germany", [])], "kind string, code string, label string, members array<string>"
                          ).write.parquet(f"{folder}/label_dims.parquet")
    return str(folder)


def test_lookups_and_blocklist_enrich_addresses(spark, landing):
    found = {r["ip_address"]: r for r in addresses.enriched_ips(spark, landing).collect()}
    assert found.keys() == {"10.0.0.1", "10.0.0.2", "fd00::1"}
    first, second, third = (found[ip] for ip in ("10.0.0.1", "10.0.0.2", "fd00::1"))
    assert (first["country"], first["city"], first["asn"], first["ports"], first["known_cves"]) == (
        "France", "Paris", "AS1 A", [22, 443], ["CVE-2026-0001"])
    assert (first["reputation"], first["blocklisted"], first["techniques"], first["has_exposure"]) == ("malicious", False, ["T1"], True)
    assert (second["country"], second["city"], second["ports"], second["reputation"], second["blocklisted"]) == ("DE", None, [], None, True)
    assert (third["malware"], third["status"], third["blocklisted"], third["techniques"]) == ("Qakbot", "online", True, [])


def test_display_rows_and_places_follow(spark, landing):
    items = addresses.c2_items(spark, landing).orderBy("rank").collect()
    assert [(r["rank"], r["ip_address"], r["malware_family"]) for r in items] == [
        (1, "fd00::1", "Qakbot"), (2, "10.0.0.2", "other"), (3, "10.0.0.1", " Emotet")]
    assert [tuple(r) for r in addresses.ip_map_points(spark, landing).collect()] == [(END, "10.0.0.1", 48.9, 2.4, "France")]
    assert [(r["cve_id"], r["addresses"], r["in_catalog"], r["ransomware"]) for r in addresses.exposure_cves(spark, landing).collect()] == [
        ("CVE-2026-0001", 1, True, True)]


def test_two_signals_confirm_an_address(spark, landing):
    """The first has exposure and reputation, the last a blocklisted network and reputation, the second one signal."""
    assert [tuple(r) for r in addresses.cross_confirmed_ips(spark, landing).collect()] == [(END, 2, 3)]


def test_registry_and_catalog_rows(spark, landing):
    found = {(r["kind"], r["indicator"]): r["feeds"] for r in indicators.indicator_registry(spark, landing).collect()}
    assert found == {("ip", "10.0.0.1"): ["c2_feed", "ioc_feed"], ("ip", "10.0.0.2"): ["c2_feed"], ("ip", "fd00::1"): ["ioc_feed"],
                     ("domain", "a.example"): ["ioc_feed"]}
    [item] = vulnerabilities.kev_items(spark, landing).collect()
    assert (item["cve_id"], item["due_in_days"], item["ransomware_known_use"], item["epss_score"]) == ("CVE-2026-0001", 2, True, None)


def test_counts_of_one_run(spark, landing, tmp_path):
    last = metrics.report_kpis(spark, landing).orderBy("period_end").collect()[-1]
    assert (last["period_end"], last["c2_active_count"], last["kev_new_count"], last["kev_urgent_count"], last["malware_families_count"],
            last["cve_critical_count"], last["kev_new_trend_pct"]) == (END, 2, 1, 1, 1, 0, None)
    assert {r["country"]: r["count"] for r in last["top_countries"]} == {"NL": 1, "DE": 1}
    # Rows are counted for runs of the vulnerability feed, of which there is none here.
    assert quality.source_counts(spark, landing).count() == 0
    land(spark, tmp_path, "cve_feed", [(9, RUN, 0, None)])
    for table in ("c2_feed", "ioc_feed", "lookups", "cidr_lines", "kev_feed", "url_feed", "phish_feed", "breach_feed",
                  "ransom_post_feed", "ransom_group_feed", "label_dims"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{landing}/{table}.parquet")
    counts = {r["source"]: r["rows"] for r in quality.source_counts(spark, str(tmp_path)).collect()}
    assert counts == {"cves": 0, "kev": 1, "c2": 2, "urls": 0, "phish": 0, "iocs": 4, "breaches": 0, "ransom_posts": 0,
                      "ransom_groups": 0, "blocklist": 2}
