"""Spark jobs against DuckDB statements of the same rules, on the small and the odd tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from threatlake.plans import (addresses, breaches, lookups, metrics, ransomware, reference_sql,
                              urls, vulnerabilities)
from threatlake.streaming import activity

TABLES = ["cve_feed", "kev_feed", "breach_feed", "lookups", "ransom_post_feed", "url_feed",
          "phish_feed", "ransom_group_feed", "label_dims", "c2_feed", "ioc_feed"]

CASES = {
    "kev_records": (vulnerabilities.kev_records, reference_sql.KEV_RECORDS),
    "period_kev": (vulnerabilities.period_kev, reference_sql.PERIOD_KEV),
    "remediation_window": (vulnerabilities.remediation_window, reference_sql.REMEDIATION_WINDOW),
    "kev_counts": (vulnerabilities.kev_counts, reference_sql.KEV_COUNTS),
    "cve_records": (vulnerabilities.cve_records, reference_sql.CVE_RECORDS),
    "period_cves": (vulnerabilities.period_cves, reference_sql.PERIOD_CVES),
    "cve_severity_counts": (vulnerabilities.cve_severity_counts, reference_sql.CVE_SEVERITY_COUNTS),
    "time_to_kev": (vulnerabilities.time_to_kev, reference_sql.TIME_TO_KEV),
    "top_cves": (vulnerabilities.top_cves, reference_sql.TOP_CVES),
    "top_vendors": (vulnerabilities.top_vendors, reference_sql.TOP_VENDORS),
    "breach_records": (breaches.breach_records, reference_sql.BREACH_RECORDS),
    "period_breaches": (breaches.period_breaches, reference_sql.PERIOD_BREACHES),
    "top_breaches": (breaches.top_breaches, reference_sql.TOP_BREACHES),
    "breach_totals": (breaches.breach_totals, reference_sql.BREACH_TOTALS),
    "latest_lookups": (lookups.latest_lookups, reference_sql.LATEST_LOOKUPS),
    "ransom_post_records": (ransomware.ransom_post_records, reference_sql.RANSOM_POST_RECORDS),
    "period_posts": (ransomware.period_posts, reference_sql.PERIOD_POSTS),
    "ransomware_totals": (ransomware.ransomware_totals, reference_sql.RANSOMWARE_TOTALS),
    "sector_breakdown": (ransomware.sector_breakdown, reference_sql.SECTOR_BREAKDOWN),
    "url_records": (urls.url_records, reference_sql.URL_RECORDS),
    "url_snapshot_diff": (urls.url_snapshot_diff, reference_sql.URL_SNAPSHOT_DIFF),
    "phish_records": (urls.phish_records, reference_sql.PHISH_RECORDS),
    "breach_severity": (breaches.breach_severity, reference_sql.BREACH_SEVERITY),
    "breach_severity_breakdown": (breaches.breach_severity_breakdown,
                                  reference_sql.BREACH_SEVERITY_BREAKDOWN),
    "cvss_histogram": (vulnerabilities.cvss_histogram, reference_sql.CVSS_HISTOGRAM),
    "geo_lookups": (lookups.geo_lookups, reference_sql.GEO_LOOKUPS),
    "reputation_lookups": (lookups.reputation_lookups, reference_sql.REPUTATION_LOOKUPS),
    "epss_lookups": (lookups.epss_lookups, reference_sql.EPSS_LOOKUPS),
    "exposure_lookups": (lookups.exposure_lookups, reference_sql.EXPOSURE_LOOKUPS),
    "breach_check_lookups": (lookups.breach_check_lookups, reference_sql.BREACH_CHECK_LOOKUPS),
    "enriched_cves": (vulnerabilities.enriched_cves, reference_sql.ENRICHED_CVES),
    "exploit_priority": (vulnerabilities.exploit_priority, reference_sql.EXPLOIT_PRIORITY),
    "epss_high_priority": (vulnerabilities.epss_high_priority, reference_sql.EPSS_HIGH_PRIORITY),
    "enriched_kev": (vulnerabilities.enriched_kev, reference_sql.ENRICHED_KEV),
    "enrichment_keys": (vulnerabilities.enrichment_keys, reference_sql.ENRICHMENT_KEYS),
    "breach_items": (breaches.breach_items, reference_sql.BREACH_ITEMS),
    "group_activity": (ransomware.group_activity, reference_sql.GROUP_ACTIVITY),
    "merged_urls": (urls.merged_urls, reference_sql.MERGED_URLS),
    "top_urls": (urls.top_urls, reference_sql.TOP_URLS),
    "url_items": (urls.url_items, reference_sql.URL_ITEMS),
    "threat_type_share": (urls.threat_type_share, reference_sql.THREAT_TYPE_SHARE),
    "cwe_distribution": (vulnerabilities.cwe_distribution, reference_sql.CWE_DISTRIBUTION),
    "c2_records": (addresses.c2_records, reference_sql.C2_RECORDS),
    "c2_snapshot_diff": (addresses.c2_snapshot_diff, reference_sql.C2_SNAPSHOT_DIFF),
    "ioc_records": (addresses.ioc_records, reference_sql.IOC_RECORDS),
    "latest_ioc_per_ip": (addresses.latest_ioc_per_ip, reference_sql.LATEST_IOC_PER_IP),
    "merged_ips": (addresses.merged_ips, reference_sql.MERGED_IPS),
    "active_threat_counts": (urls.active_threat_counts, reference_sql.ACTIVE_THREAT_COUNTS),
    "malware_family_share": (addresses.malware_family_share, reference_sql.MALWARE_FAMILY_SHARE),
    "top_ips": (addresses.top_ips, reference_sql.TOP_IPS),
    "top_countries": (addresses.top_countries, reference_sql.TOP_COUNTRIES),
    "feed_overlap": (addresses.feed_overlap, reference_sql.FEED_OVERLAP),
    "malware_family_count": (addresses.malware_family_count, reference_sql.MALWARE_FAMILY_COUNT),
    "kpi_trends": (metrics.kpi_trends, reference_sql.KPI_TRENDS),
    "kpi_history": (metrics.kpi_history, reference_sql.KPI_HISTORY),
    "ransom_group_records": (ransomware.ransom_group_records, reference_sql.RANSOM_GROUP_RECORDS),
    "breach_spotlight": (breaches.breach_spotlight, reference_sql.BREACH_SPOTLIGHT),
    "backfill_history": (vulnerabilities.backfill_history, reference_sql.BACKFILL_HISTORY),
    "asn_share": (addresses.asn_share, reference_sql.ASN_SHARE),
    "open_ports_breakdown": (addresses.open_ports_breakdown, reference_sql.OPEN_PORTS_BREAKDOWN),
    "stream_weekly_activity": (activity.stream_weekly_activity,
                               reference_sql.STREAM_WEEKLY_ACTIVITY),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want_rel = con.sql(sql)
    df = job(spark, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in want_rel.columns]
    got = _rows(df.collect())
    want = _rows(want_rel.fetchall())
    assert len(got) == len(want)
    assert got == want


def test_sql_address_rule_matches_ipaddress():
    import ipaddress

    cases = ["192.0.2.1", "10.0.0.255", "256.1.1.1", "1.2.3", "01.2.3.4", " 1.2.3.4", "word", "",
             "2001:db8::1", "2001:DB8:0:0:0:0:0:1", "::", "::1", "1::", "::ffff:192.0.2.7",
             "fe80::1%eth0", "2001:db8:::1", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8:9",
             "1::2::3", ":1::2", "1::2:", "12345::1", "::192.0.2.1", "1:2:3:4:5:6:192.0.2.1",
             "1:2:3:4:5:6:7:192.0.2.1", "::ffff:01.2.3.4", "2001:db8:1:0::5d", "g::1"]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (x VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(c,) for c in cases])
    got = dict(con.sql(f"SELECT x, {reference_sql._valid_ip('x')} FROM t").fetchall())
    for c in cases:
        try:
            addr = ipaddress.ip_address(c)
            want = not (addr.version == 6 and addr.scope_id is not None)
        except ValueError:
            want = False
        assert got[c] == want, c
