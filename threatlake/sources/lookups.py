"""Landed answers of per-key lookup services (geo, exposure, reputation, EPSS, breach check).

A lookup row carries ``service``, ``target`` (the key that was asked about) and ``body``
(the JSON answer).  Bodies are parsed on the executors with ``from_json`` or the variant
functions; key presence (absent versus explicit null) is read from the variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANDING = ["fetch_id", "pos", "run_date", "fetched_at"]
DECIMAL_TEXT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _service(lookups: DataFrame, name: str) -> DataFrame:
    return lookups.filter(F.col("service") == name)


def _variant(body: Column) -> Column:
    return F.try_parse_json(body)


def geo_answers(lookups: DataFrame) -> DataFrame:
    """Successful geolocation answers as typed location rows (``ip`` is ``body.query``)."""
    schema = ("status STRING, country STRING, countryCode STRING, city STRING, lat DOUBLE, "
              "lon DOUBLE, isp STRING, `as` STRING, query STRING")
    parsed = _service(lookups, "geo").select(*LANDING, "target",
                                              F.from_json("body", schema).alias("b"))
    return parsed.filter(F.col("b.status") == "success").select(
        *LANDING, "target",
        F.col("b.query").alias("ip"), F.col("b.lat").alias("lat"), F.col("b.lon").alias("lon"),
        F.col("b.country").alias("country"), F.col("b.countryCode").alias("country_code"),
        F.col("b.city").alias("city"), F.col("b.isp").alias("isp"), F.col("b.as").alias("asn"))


def exposure_answers(lookups: DataFrame) -> DataFrame:
    """Exposure answers that have an ``ip`` field; a detail-only answer means not indexed."""
    schema = "ip STRING, ports ARRAY<BIGINT>, vulns ARRAY<STRING>, tags ARRAY<STRING>"
    parsed = _service(lookups, "exposure").select(
        *LANDING, "target",
        F.try_variant_get(_variant(F.col("body")), "$.ip", "variant").alias("_ip"),
        F.from_json("body", schema).alias("b"))
    return parsed.filter(F.col("_ip").isNotNull()).select(
        *LANDING, "target", F.col("target").alias("ip"),
        F.coalesce(F.col("b.ports"), F.array().cast("array<bigint>")).alias("ports"),
        F.coalesce(F.col("b.vulns"), F.array().cast("array<string>")).alias("vulns"),
        F.coalesce(F.col("b.tags"), F.array().cast("array<string>")).alias("tags"))


def reputation_answers(lookups: DataFrame) -> DataFrame:
    """Reputation answers with a present, non-null, non-empty classification (verbatim)."""
    parsed = _service(lookups, "reputation").select(
        *LANDING, "target",
        F.from_json("body", "classification STRING").alias("b"))
    return parsed.filter(F.coalesce(F.col("b.classification"), F.lit("")) != "").select(
        *LANDING, "target", F.col("target").alias("ip"),
        F.col("b.classification").alias("classification"))


def check_epss(lookups: DataFrame) -> DataFrame:
    """EPSS answers with ``reasons``: both numbers must be plain decimal text."""
    parsed = _service(lookups, "epss").select(
        *LANDING, "target", "body",
        F.from_json("body", "cve STRING, epss STRING, percentile STRING").alias("b"))
    ok_score = F.coalesce(F.col("b.epss").rlike(DECIMAL_TEXT), F.lit(False))
    ok_pct = F.coalesce(F.col("b.percentile").rlike(DECIMAL_TEXT), F.lit(False))
    return parsed.select(
        *LANDING, "target",
        F.col("b.cve").alias("cve_id"),
        F.col("b.epss").try_cast("double").alias("epss_score"),
        F.col("b.percentile").try_cast("double").alias("epss_percentile"),
        F.col("body").alias("item"),
        F.array_compact(F.array(
            F.when(~ok_score, F.lit("epss is not a decimal number")),
            F.when(~ok_pct, F.lit("percentile is not a decimal number")))).alias("reasons"))


def epss_scores(lookups: DataFrame) -> DataFrame:
    """Valid EPSS answers: ``cve_id``, ``epss_score``, ``epss_percentile``."""
    return check_epss(lookups).filter(F.size("reasons") == 0).drop("reasons", "item")


def breach_checks(lookups: DataFrame) -> DataFrame:
    """Breach cross-check answers: found count per requested domain.

    0 unless ``success`` is true; then ``found`` when it is an integer, else the length of
    ``result`` when it is a list, else 0.
    """
    v = _variant(F.col("body"))
    success = F.try_variant_get(v, "$.success", "boolean")
    found_v = F.try_variant_get(v, "$.found", "variant")
    result_v = F.try_variant_get(v, "$.result", "variant")
    found_is_int = F.schema_of_variant(found_v).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    result_is_list = F.schema_of_variant(result_v).startswith("ARRAY")
    found = (F.when(F.coalesce(success, F.lit(False)) == F.lit(False), F.lit(0).cast("long"))
              .when(F.coalesce(found_is_int, F.lit(False)), F.try_variant_get(v, "$.found", "bigint"))
              .when(F.coalesce(result_is_list, F.lit(False)),
                    F.size(F.try_variant_get(v, "$.result", "array<variant>")).cast("long"))
              .otherwise(F.lit(0).cast("long")))
    return _service(lookups, "breach_check").select(
        *LANDING, "target", F.col("target").alias("domain"), found.alias("found"))


def latest_answer_fields(lookups: DataFrame, service: str) -> DataFrame:
    """Every landed answer of one service, failed and empty ones included, with the fields
    the address signals read: ``has_ip`` and ``ports`` (exposure, ports null without an ip field) and
    ``classification`` (reputation, verbatim).  An as-of join against these gives "the
    latest answer as of a run date", which may be a failure."""
    rows = _service(lookups, service)
    if service == "exposure":
        has_ip = F.try_variant_get(_variant(F.col("body")), "$.ip", "variant").isNotNull()
        ports = F.from_json("body", "ports ARRAY<BIGINT>")["ports"]
        return rows.select(*LANDING, "target", has_ip.alias("has_ip"),
                           F.when(has_ip, F.coalesce(ports, F.array().cast("array<bigint>")))
                           .alias("ports"))
    if service == "reputation":
        return rows.select(*LANDING, "target", F.from_json("body", "classification STRING")
                           ["classification"].alias("classification"))
    raise ValueError(f"no signal fields for service {service!r}")
