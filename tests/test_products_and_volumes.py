"""Product risk and feed volumes against plain Python over the same records."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from threatlake.plans import quality, vulnerabilities
from threatlake.plans.tables import Tables

in_order = lambda rows: sorted(rows, key=lambda r: (r["fetched_at"], r["fetch_id"], r["pos"]))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_products_of_the_latest_versions(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    t = Tables(spark, folder)
    raw = {(r["fetch_id"], r["pos"]): r["cve"] for r in t.land.raw("cve_feed").collect()}
    latest, listed, scores, expected = {}, {}, {}, defaultdict(list)
    for r in in_order(t.cve_rows.collect()):
        if r["cve_id"] not in latest or r["last_modified_date"] > latest[r["cve_id"]]["last_modified_date"]:
            latest[r["cve_id"]] = r
    for r in in_order(t.kev_rows.collect()):
        listed.setdefault(r["cve_id"], r["known_ransomware_campaign_use"] == "Known")
    for r in in_order(t.epss.collect()):
        scores[r["cve_id"]] = r["epss_score"]
    for cve_id, r in latest.items():
        matches = [m for c in raw[r["fetch_id"], r["pos"]]["configurations"] or [] for n in c["nodes"] or [] for m in n["cpeMatch"] or []]
        for pair in {tuple((m["criteria"].lower().split(":") + [""] * 5)[3:5]) for m in matches if m["vulnerable"] and m["criteria"]}:
            if not {"", "*", "-"} & set(pair):
                expected[pair].append(cve_id)
    most = lambda values: max([v for v in values if v is not None], default=None)
    assert {tuple(r[:2]): tuple(r[2:]) for r in vulnerabilities.product_risk(spark, folder).collect()} == {
        pair: (len(ids), sum(latest[i]["cvss_v3_severity"] == "CRITICAL" for i in ids), sum(i in listed for i in ids),
               sum(listed.get(i, False) for i in ids), most(latest[i]["cvss_v3_score"] for i in ids), most(scores.get(i) for i in ids))
        for pair, ids in expected.items()}


def test_volumes_far_from_the_recent_mean(spark, small):
    found = quality.volume_anomalies(spark, small).collect()
    of = {(r["source"], r["run_date"]): r for r in found}
    days = sorted({r["run_date"] for r in found})
    assert len(found) == 8 * len(days)
    t = Tables(spark, small)
    assert sum(r["items"] for r in found if r["source"] == "ioc_feed") == t.ioc_records.count()
    for (source, day), r in of.items():
        before = [of[source, d]["items"] for d in days if d < day][-7:]
        mean = sum(before) / len(before) if before else None
        assert r["expected"] == (pytest.approx(mean) if before else None)
        if not mean:
            assert (r["change_pct"], r["anomaly"]) == (None, None)
            continue
        assert r["change_pct"] == pytest.approx((r["items"] - mean) / mean * 100)
        n, total = len(before), sum(before)
        assert r["anomaly"] == ("empty" if not r["items"] else "drop" if 2 * r["items"] * n < total
                                else "spike" if 2 * r["items"] * n > 3 * total else None)
