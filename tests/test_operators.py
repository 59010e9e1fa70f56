"""Operators on small made-up tables, checked against hand-computed or brute-force answers."""

from __future__ import annotations

import ipaddress
import random
from datetime import date, datetime

from pyspark.sql import functions as F

from threatlake.operators.asof import asof_join
from threatlake.operators.cidr import addresses_in_networks
from threatlake.operators.dedup import first_in_feed, greatest_then_first, last_in_feed
from threatlake.operators.merge import merge_ip_feeds, merge_url_feeds
from threatlake.operators.periods import assign_periods
from threatlake.operators.snapshots import diff_snapshots
from threatlake.sources.blocklist import check_networks
from threatlake.sources.landing import landed

FEED = "fetched_at timestamp, fetch_id long, pos long"


def _t(text):
    return datetime.fromisoformat(text)


def test_dedup_rules_break_ties_by_feed_order(spark):
    rows = [
        (_t("2026-01-12 00:00:00"), 1, 2, "k", 5),
        (_t("2026-01-12 00:00:00"), 1, 1, "k", 5),   # first in feed, ties on version
        (_t("2026-01-19 00:00:00"), 2, 0, "k", 3),   # last in feed
        (_t("2026-01-12 00:00:00"), 1, 3, "j", None),
    ]
    df = spark.createDataFrame(rows, FEED + ", key string, version int")
    first = {r.key: r.pos for r in first_in_feed(df, ["key"]).collect()}
    last = {r.key: r.pos for r in last_in_feed(df, ["key"]).collect()}
    best = {r.key: r.pos for r in greatest_then_first(df, ["key"], "version").collect()}
    assert first == {"k": 1, "j": 3}
    assert last == {"k": 0, "j": 3}
    assert best == {"k": 1, "j": 3}


def test_landed_copies_count_once(spark):
    rows = [(_t("2026-01-12 03:00:00"), 1, 0, "a"), (_t("2026-01-12 03:00:00"), 1, 0, "a"),
            (_t("2026-01-12 03:00:00"), 1, 1, "b")]
    out = landed(spark.createDataFrame(rows, FEED + ", v string"))
    assert out.count() == 2
    assert {r.run_date for r in out.collect()} == {date(2026, 1, 12)}


def _random_networks(rng):
    nets = []
    for _ in range(40):
        plen = rng.choice([8, 16, 20, 24, 28, 31, 32, 0])
        addr = ipaddress.IPv4Address(rng.getrandbits(32))
        nets.append(f"{addr}/{plen}")
    for _ in range(25):
        plen = rng.choice([0, 1, 32, 48, 56, 63, 64, 65, 96, 127, 128])
        addr = ipaddress.IPv6Address(rng.getrandbits(128))
        nets.append(f"{addr}/{plen}" if plen != 128 else str(addr))
    return nets


def test_address_in_network_matches_brute_force(spark):
    rng = random.Random(11)
    nets = _random_networks(rng)
    addresses = []
    for text in nets:  # addresses inside, at the edges and just outside each network
        n = ipaddress.ip_network(text, strict=False)
        addresses += [str(n.network_address), str(n.broadcast_address)]
        if int(n.network_address) > 0:
            addresses.append(str(n.network_address - 1))
    addresses += [str(ipaddress.IPv4Address(rng.getrandbits(32))) for _ in range(200)]
    addresses += [str(ipaddress.IPv6Address(rng.getrandbits(128))) for _ in range(200)]
    addresses += ["not an address", "1.2.3", "2001:db8:::1"]
    lines = [(_t("2026-01-12 00:00:00"), 1, i, f"{n} ; ID{i}") for i, n in enumerate(nets)]
    lines += [(_t("2026-01-12 00:00:00"), 1, 900, "# comment"), (_t("2026-01-12 00:00:00"), 1, 901, "")]
    networks = check_networks(landed(spark.createDataFrame(lines, FEED + ", line string")))
    networks = networks.filter(F.size("reasons") == 0)
    addr_df = spark.createDataFrame([(a,) for a in set(addresses)], "ip string")
    got = {r.ip for r in addresses_in_networks(addr_df, "ip", networks).collect()}
    parsed = [ipaddress.ip_network(n, strict=False) for n in nets]
    want = set()
    for a in set(addresses):
        try:
            ip = ipaddress.ip_address(a)
        except ValueError:
            continue
        if any(ip.version == n.version and ip in n for n in parsed):
            want.add(a)
    assert got == want


def test_blocklist_lines_parse_and_reject(spark):
    lines = ["192.0.2.77/24 ; X1", "  ; comment", "# c", "   ", "10.1.2.3", "2001:DB8:1::5/48;X",
             "300.1.1.1/8", "10.0.0.0/33", "10.0.0.0/ab", "2001:db8:zz::/48"]
    rows = [(_t("2026-01-12 00:00:00"), 1, i, ln) for i, ln in enumerate(lines)]
    out = check_networks(landed(spark.createDataFrame(rows, FEED + ", line string")))
    got = {r.pos: (r.network, r.prefix_len, len(r.reasons) == 0) for r in out.collect()}
    assert got[0] == ("192.0.2.0", 24, True)
    assert got[4] == ("10.1.2.3", 32, True)
    assert got[5] == ("2001:db8:1::", 48, True)
    assert not any(got[i][2] for i in (6, 7, 8, 9))
    assert 1 not in got and 2 not in got and 3 not in got


def test_assign_periods_is_inclusive_at_both_ends(spark):
    runs = spark.createDataFrame([(date(2026, 1, 12),), (date(2026, 1, 19),)], "run_date date")
    rows = [("a", _t("2026-01-12 00:00:00"), date(2026, 1, 12)),   # boundary: both periods
            ("b", _t("2026-01-05 00:00:00"), date(2026, 1, 12)),   # start of the first
            ("c", _t("2026-01-04 23:59:59"), date(2026, 1, 12)),   # before any period
            ("d", _t("2026-01-13 08:00:00"), date(2026, 1, 19)),   # only the second
            ("e", _t("2026-01-10 08:00:00"), date(2026, 1, 19))]   # landed after its only run
    df = spark.createDataFrame(rows, "id string, ts timestamp, run_date date")
    got = sorted((r.id, r.period_end.date().isoformat())
                 for r in assign_periods(df, "ts", runs, 7).collect())
    assert got == [("a", "2026-01-12"), ("a", "2026-01-19"), ("b", "2026-01-12"),
                   ("d", "2026-01-19")]


def test_diff_snapshots_marks_returning_keys_new(spark):
    rows = [(date(2026, 1, 12), "x"), (date(2026, 1, 12), "y"),
            (date(2026, 1, 19), "y"),
            (date(2026, 1, 26), "x"), (date(2026, 1, 26), "y")]
    df = spark.createDataFrame(rows, "run_date date, ip string")
    got = {(r.run_date.isoformat(), r.ip): r.is_new for r in diff_snapshots(df, "ip").collect()}
    assert got == {("2026-01-12", "x"): True, ("2026-01-12", "y"): True,
                   ("2026-01-19", "y"): False, ("2026-01-26", "x"): True,
                   ("2026-01-26", "y"): False}


def test_merge_ip_feeds_keeps_offline_and_adds_indicator_only(spark):
    pe = _t("2026-01-12 00:00:00")
    c2 = spark.createDataFrame(
        [(pe, "192.0.2.1", 443, "offline", "Emotet", _t("2026-01-01 00:00:00"), None, "DE", 1, "AS", True),
         (pe, "192.0.2.2", 80, "online", "Qakbot", _t("2026-01-02 00:00:00"), _t("2026-01-11 00:00:00"), None, None, None, False)],
        "period_end timestamp, ip_address string, port long, status string, malware string, "
        "first_seen timestamp, last_online timestamp, country string, as_number long, "
        "as_name string, is_new boolean")
    iocs = spark.createDataFrame(
        [(pe, "192.0.2.1", 8080, "Other", _t("2026-01-05 00:00:00"), None),
         (pe, "198.51.100.9", 53, "Cobalt", _t("2026-01-06 00:00:00"), _t("2026-01-07 00:00:00"))],
        "period_end timestamp, ip_address string, port long, malware_printable string, "
        "first_seen timestamp, last_seen timestamp")
    got = {r.ip_address: r for r in merge_ip_feeds(c2, iocs).collect()}
    assert got["192.0.2.1"].status == "offline" and got["192.0.2.1"].source == "feodo+threatfox"
    assert got["192.0.2.1"].last_online is None and got["192.0.2.1"].malware == "Emotet"
    assert got["192.0.2.2"].source == "feodo"
    new = got["198.51.100.9"]
    assert (new.status, new.source, new.is_new, new.country, new.malware) == (
        "online", "threatfox", None, None, "Cobalt")
    assert new.last_online == _t("2026-01-07 00:00:00") and new.port == 53


def test_merge_url_feeds_labels_first_match_only(spark):
    pe = _t("2026-01-12 00:00:00")
    base = spark.createDataFrame(
        [(pe, _t("2026-01-12 01:00:00"), 1, 0, "http://A.test/x/", "online", "malware_download", False),
         (pe, _t("2026-01-12 01:00:00"), 1, 1, "http://a.test/x", "online", "malware_download", True),
         (pe, _t("2026-01-12 01:00:00"), 1, 2, "http://b.test/", "offline", "", False)],
        "period_end timestamp, " + FEED + ", url string, url_status string, threat string, is_new boolean"
    ).withColumn("date_added", F.col("fetched_at")).withColumn("tags", F.array().cast("array<string>")) \
     .withColumn("host", F.lit(None).cast("string")).withColumn("reporter", F.lit(None).cast("string"))
    phish = spark.createDataFrame(
        [(pe, _t("2026-01-12 02:00:00"), 5, 0, "http://a.test/x"),
         (pe, _t("2026-01-12 02:00:00"), 5, 1, "http://c.test/p"),
         (pe, _t("2026-01-12 02:00:00"), 5, 2, "HTTP://C.TEST/p/")],
        "period_end timestamp, " + FEED + ", url string")
    got = {r.url: r for r in merge_url_feeds(base, phish).collect()}
    assert got["http://A.test/x/"].sources == ["urlhaus", "openphish"]
    assert got["http://a.test/x"].sources == ["urlhaus"]
    assert got["http://b.test/"].sources == ["urlhaus"]
    assert got["http://c.test/p"].sources == ["openphish"] and got["http://c.test/p"].is_new
    assert "HTTP://C.TEST/p/" not in got and len(got) == 4


def test_asof_join_takes_latest_answer_on_or_before(spark):
    answers = spark.createDataFrame(
        [(_t("2026-01-05 01:00:00"), 1, 0, date(2026, 1, 5), "k", "old"),
         (_t("2026-01-05 02:00:00"), 2, 0, date(2026, 1, 5), "k", "same-day-later"),
         (_t("2026-01-19 01:00:00"), 3, 0, date(2026, 1, 19), "k", "new")],
        FEED + ", run_date date, target string, answer string")
    requests = spark.createDataFrame(
        [("k", date(2026, 1, 4)), ("k", date(2026, 1, 12)), ("k", date(2026, 1, 19)), ("z", date(2026, 1, 19))],
        "key string, asked date")
    out = asof_join(requests, "key", "asked", answers, "target", ["answer"], prefix="a_")
    got = {(r.key, r.asked.isoformat()): (r.a_answer, r.a_answered) for r in out.collect()}
    assert got == {("k", "2026-01-04"): (None, False), ("k", "2026-01-12"): ("same-day-later", True),
                   ("k", "2026-01-19"): ("new", True), ("z", "2026-01-19"): (None, False)}


def test_check_contract_reports_every_failure(spark):
    from threatlake.plans.quality import check_contract

    contract = {
        "types": {"cve_id": "string", "score": "double", "severity": "string", "published": "timestamp"},
        "required": ["cve_id", "published"],
        "pattern": {"cve_id": r"^CVE-[0-9]{4}-[0-9]{4,}$"},
        "range": {"score": (0, 10)},
        "vocabulary": {"severity": ["CRITICAL", "HIGH", "MEDIUM", "LOW"]},
        "key": ["cve_id"],
    }
    rows = [("CVE-2026-0001", 9.8, "CRITICAL"), ("CVE-2026-0001", 11.0, "high"),
            ("cve-1", None, None), (None, 5.0, "LOW")]
    # published is left out on purpose: a missing column is one failure, not an error.
    df = spark.createDataFrame(rows, "cve_id string, score double, severity string")
    got = {(r.column, r.check): r.failures for r in check_contract(df, "cves", contract).collect()}
    assert got == {("published", "missing column"): 1, ("cve_id", "not null"): 1,
                   ("cve_id", "pattern"): 1, ("score", "range 0-10"): 1,
                   ("severity", "vocabulary"): 1, ("cve_id", "unique key"): 1}
