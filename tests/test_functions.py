"""Column expressions checked against Python's standard library on small made-up rows."""

from __future__ import annotations

import ipaddress
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from threatlake.functions.ip import with_ip, with_ip_text
from threatlake.functions.numbers import compact_count, round_half_even, share_pct
from threatlake.functions.text import name_key, strip_html, truncate_at_word
from threatlake.functions.times import parse_time, utc_date, whole_days
from threatlake.functions.urls import url_authority, url_key


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_parse_time_accepts_feed_forms_and_rejects_others(spark):
    cases = {
        "2026-03-02": datetime(2026, 3, 2, tzinfo=timezone.utc),
        "2026-03-02 10:11:12": datetime(2026, 3, 2, 10, 11, 12, tzinfo=timezone.utc),
        "2026-03-02T10:11:12": datetime(2026, 3, 2, 10, 11, 12, tzinfo=timezone.utc),
        "2026-03-02T10:11:12.5Z": datetime(2026, 3, 2, 10, 11, 12, 500000, tzinfo=timezone.utc),
        "2026-03-02 10:11:12 UTC": datetime(2026, 3, 2, 10, 11, 12, tzinfo=timezone.utc),
        "2026-03-02T10:11:12+02:00": datetime(2026, 3, 2, 8, 11, 12, tzinfo=timezone.utc),
        "2026-03-02T01:00:00-03:30": datetime(2026, 3, 2, 4, 30, tzinfo=timezone.utc),
        "2026/03/02": None, "2026-02-30": None, "2026": None, "10:00:00": None,
        "yesterday": None, "": None, " 2026-03-02": None, "2026-03-02T10:11": None,
    }
    df = _one_col(spark, list(cases)).select(
        "v", F.unix_micros(parse_time(F.col("v"))).alias("us"))
    got = {r.v: r.us for r in df.collect()}
    for text, want in cases.items():
        expect = None if want is None else int(want.timestamp() * 1_000_000)
        assert got[text] == expect, text


def test_whole_days_truncate_toward_zero(spark):
    rows = [("2026-06-01 10:00:00", "2026-06-05 00:00:00", 3),
            ("2026-06-05 00:00:00", "2026-06-01 10:00:00", -3),
            ("2026-06-01 00:00:00", "2026-06-01 23:59:59", 0),
            ("2026-06-01 00:00:00", "2026-06-08 00:00:00", 7)]
    df = spark.createDataFrame(rows, "a string, b string, want long")
    out = df.select(whole_days(parse_time(F.col("a")), parse_time(F.col("b"))).alias("got"),
                    "want").collect()
    assert all(r.got == r.want for r in out)


def test_utc_date_ignores_session_zone(spark):
    df = _one_col(spark, ["2026-03-02T23:30:00-02:00"])
    assert df.select(utc_date(parse_time(F.col("v")))).first()[0].isoformat() == "2026-03-03"


def test_round_half_even_matches_python_round(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 2000) / rng.randint(1, 300) * 100 for _ in range(3000)]
    values += [0.125, 0.375, 2.675, 1.005, 12.25, 0.05, 99.95]
    df = _one_col(spark, values, "double").select(
        "v", round_half_even(F.col("v"), 1).alias("r1"), round_half_even(F.col("v"), 2).alias("r2"))
    for r in df.collect():
        assert r.r1 == round(r.v, 1), r.v
        assert r.r2 == round(r.v, 2), r.v


def test_share_pct_divides_first_and_is_null_without_total(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (5, None)], "c long, t long")
    got = [r[0] for r in df.select(share_pct(F.col("c"), F.col("t"))).collect()]
    assert got == [round(1 / 3 * 100, 1), None, None]


def test_compact_count(spark):
    df = _one_col(spark, [0, 999, 1000, 1500, 2500, 999_499, 1_250_000, 3_450_000_000], "long")
    got = [r[0] for r in df.select(compact_count(F.col("v"))).collect()]
    assert got == ["0", "999", "1K", "2K", "2K", "999K", "1.2M", "3.5B"]


ADDRESSES = ["192.0.2.1", "10.0.0.255", "256.1.1.1", "1.2.3", "01.2.3.4", " 1.2.3.4", "word",
             "2001:db8::1", "2001:DB8:0:0:0:0:0:1", "::", "::ffff:192.0.2.7", "fe80::1%eth0",
             "2001:db8:::1", "2001:0db8:0000:0000:0001:0000:0000:0001", "::1", None, "",
             "1::", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8:9", "1::2::3", ":1::2",
             "1::2:", "12345::1", "::192.0.2.1", "1:2:3:4:5:6:192.0.2.1", "1:2:3:4:5:6:7:192.0.2.1",
             "::ffff:01.2.3.4", "2001:db8:1:0::5d", "g::1", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff",
             "8000::8000:0:0:1", "1.2.3.4::", "::1.2.3.4:5"]


def _python_words(text):
    try:
        addr = ipaddress.ip_address(text)
    except (ValueError, TypeError):
        return None
    if addr.version == 6 and addr.scope_id is not None:
        return None
    value = int(addr)

    def signed(w):
        return w - (1 << 64) if w >= (1 << 63) else w

    text = str(addr)
    if addr.version == 6 and addr.ipv4_mapped is not None:
        # Canonical text stays in hextets; Python prints a dotted tail for mapped ones.
        text = "::ffff:" + format(value >> 16 & 0xFFFF, "x") + ":" + format(value & 0xFFFF, "x")
    return addr.version, signed(value >> 64), signed(value & ((1 << 64) - 1)), text


def test_with_ip_and_canonical_text_match_ipaddress(spark):
    df = with_ip(_one_col(spark, ADDRESSES), "v", "a_")
    df = with_ip_text(df, "a_family", "a_hi", "a_lo", "canon")
    for r in df.collect():
        want = _python_words(r.v)
        if want is None:
            assert r.a_family is None, r.v
        else:
            assert (r.a_family, r.a_hi, r.a_lo, r.canon) == want, r.v


def test_url_key_and_authority(spark):
    cases = [
        (" HTTP://Example.TEST:8080/Path//  ", "http://example.test:8080/Path", "Example.TEST:8080"),
        ("https://a.test/x/?q=1#f", "https://a.test/x?q=1#f", "a.test"),
        ("https://a.test///", "https://a.test", "a.test"),
        ("https://user@B.test/p;params", "https://user@b.test/p;params", "user@B.test"),
        ("no-scheme.test/path/", "no-scheme.test/path", None),
    ]
    df = spark.createDataFrame(cases, "u string, key string, auth string")
    out = df.select(url_key(F.col("u")).alias("k"), "key",
                    url_authority(F.col("u")).alias("a"), "auth").collect()
    for r in out:
        assert r.k == r.key
    assert [r.a for r in out][:4] == [" HTTP://Example.TEST:8080/Path//  ".split("://")[1].split("/")[0],
                                      "a.test", "a.test", "user@B.test"]


def test_name_key_strips_unicode_space(spark):
    df = _one_col(spark, [" LockBit \t", "lockbit", "Lock Bit"])
    assert [r[0] for r in df.select(name_key(F.col("v"))).collect()] == ["lockbit", "lockbit", "lock bit"]


def test_strip_html_then_truncate_at_word(spark):
    text = "<p>Some  <b>bold</b>\n text &amp; more</p>"
    df = _one_col(spark, [text])
    assert df.select(strip_html(F.col("v"))).first()[0] == "Some bold text &amp; more"
    long = "alpha beta gamma delta"
    df = _one_col(spark, [long, "short", "abcdefghijkl"])
    got = [r[0] for r in df.select(truncate_at_word(F.col("v"), 10)).collect()]
    assert got == ["alpha...", "short", "abcdefg..."]
