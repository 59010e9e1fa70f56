"""DuckDB SQL stating what some queries return, over the landed tables as views.

Each constant is one self-contained statement over views named like the landed tables
(``cve_feed``, ``kev_feed``, ...).  They restate the rules independently of the Spark
plans so tests can compare the two; they are not used by any job.

Times: the feed time text is checked against the accepted shape, then cast with an explicit
offset (naive and `` UTC`` text is UTC) and returned as naive UTC timestamps.
"""

from __future__ import annotations

# Accepted feed time text: date, optional clock and fraction, optional zone.
_TIME_SHAPE = r"(\d{4}-\d{2}-\d{2})([ T](\d{2}:\d{2}:\d{2})(\.\d+)?)?(Z| UTC|[+-]\d{2}:\d{2})?"


def _ts(text: str) -> str:
    """SQL expression: feed time text -> naive UTC timestamp, null when invalid."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '{_TIME_SHAPE}') THEN timezone('UTC', try_cast("
        f"regexp_extract({text}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({text}, '^.{{10}}[ T](\\d{{2}}:\\d{{2}}:\\d{{2}})', 1), ''), "
        f"'00:00:00') || regexp_extract({text}, '^.{{10}}[ T].{{8}}(\\.\\d+)', 1) || "
        f"CASE WHEN regexp_matches({text}, '[+-]\\d{{2}}:\\d{{2}}$') THEN right({text}, 6) "
        f"ELSE '+00:00' END AS TIMESTAMPTZ)) END)")


def _round(x: str, decimals: int = 1) -> str:
    """Round half to even on the exact binary value, as a double."""
    return f"CAST(printf('%.{decimals}f', {x}) AS DOUBLE)"


def _whole_days(start: str, end: str) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


def _landed(table: str) -> str:
    """One row per landed item with its UTC run date and feed-order columns."""
    return (f"SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS run_date, "
            f"timezone('UTC', fetched_at) AS landed_at FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY fetch_id, pos ORDER BY fetched_at) = 1")


def _runs(table: str) -> str:
    return (f"SELECT DISTINCT CAST(CAST(timezone('UTC', fetched_at) AS DATE) AS TIMESTAMP) "
            f"AS period_end FROM {table}")


_CVE_ID = "^CVE-[0-9]{4}-[0-9]{4,}$"

KEV_RECORDS = f"""
WITH items AS ({_landed('kev_feed')}),
typed AS (
  SELECT fetch_id, pos, run_date, landed_at, cveID AS cve_id, vendorProject AS vendor_project,
         product, vulnerabilityName AS vulnerability_name, {_ts('dateAdded')} AS date_added,
         shortDescription AS short_description, requiredAction AS required_action,
         {_ts('dueDate')} AS due_date, knownRansomwareCampaignUse AS known_ransomware_campaign_use
  FROM items)
SELECT fetch_id, pos, run_date, cve_id, vendor_project, product, vulnerability_name, date_added,
       short_description, required_action, due_date, known_ransomware_campaign_use
FROM typed
WHERE regexp_matches(cve_id, '{_CVE_ID}') AND date_added IS NOT NULL AND due_date IS NOT NULL
  AND known_ransomware_campaign_use IN ('Known', 'Unknown')
"""

_PERIOD_KEV = f"""
items AS ({_landed('kev_feed')}),
kev AS (
  SELECT fetch_id, pos, run_date, landed_at, cveID AS cve_id, vendorProject AS vendor_project,
         product, {_ts('dateAdded')} AS date_added, {_ts('dueDate')} AS due_date,
         knownRansomwareCampaignUse AS known_ransomware_campaign_use
  FROM items),
valid AS (
  SELECT * FROM kev
  WHERE regexp_matches(cve_id, '{_CVE_ID}') AND date_added IS NOT NULL AND due_date IS NOT NULL
    AND known_ransomware_campaign_use IN ('Known', 'Unknown')),
kev_runs AS ({_runs('kev_feed')}),
period_kev AS (
  SELECT r.period_end, f.cve_id, f.vendor_project, f.product, f.date_added, f.due_date,
         f.known_ransomware_campaign_use
  FROM kev_runs r
  JOIN (SELECT * FROM valid QUALIFY row_number() OVER (
          PARTITION BY cve_id ORDER BY landed_at, fetch_id, pos) = 1) f
    ON f.run_date <= CAST(r.period_end AS DATE)
   AND f.date_added BETWEEN r.period_end - INTERVAL 7 DAY AND r.period_end)
"""

PERIOD_KEV = f"""
WITH {_PERIOD_KEV}
SELECT * FROM period_kev
"""

REMEDIATION_WINDOW = f"""
WITH {_PERIOD_KEV}
SELECT r.period_end, count(k.cve_id) AS rows,
       {_round(f"avg({_whole_days('k.date_added', 'k.due_date')})")} AS mean_days
FROM kev_runs r LEFT JOIN period_kev k ON k.period_end = r.period_end
GROUP BY r.period_end
"""

KEV_COUNTS = f"""
WITH {_PERIOD_KEV}
SELECT r.period_end, count(k.cve_id) AS new_kev,
       count(k.cve_id) FILTER (WHERE k.due_date <= r.period_end + INTERVAL 7 DAY) AS urgent,
       count(k.cve_id) FILTER (WHERE k.known_ransomware_campaign_use = 'Known') AS ransomware
FROM kev_runs r LEFT JOIN period_kev k ON k.period_end = r.period_end
GROUP BY r.period_end
"""

_CVE_TYPED = f"""
citems AS ({_landed('cve_feed')}),
cmetric AS (
  SELECT *, CASE WHEN len(coalesce(cve.metrics.cvssMetricV31, [])) > 0
                 THEN cve.metrics.cvssMetricV31[1]
                 WHEN len(coalesce(cve.metrics.cvssMetricV30, [])) > 0
                 THEN cve.metrics.cvssMetricV30[1] END AS m
  FROM citems),
ctyped AS (
  SELECT fetch_id, pos, run_date, landed_at, cve.id AS cve_id,
         {_ts('cve.published')} AS published_date,
         {_ts('cve.lastModified')} AS last_modified_date,
         m.cvssData.baseScore AS cvss_v3_score, m.cvssData.baseSeverity AS cvss_v3_severity,
         coalesce(list_filter(cve.descriptions, lambda d: d.lang = 'en')[1].value, '') AS description,
         coalesce(flatten(list_transform(coalesce(cve.weaknesses, []), lambda w: list_transform(
             list_filter(coalesce(w.description, []),
                         lambda d: d.lang = 'en' AND coalesce(d.value, '') <> ''),
             lambda d: d.value))), []) AS cwe_ids,
         list_filter(list_transform(
             flatten(flatten(list_transform(coalesce(cve.configurations, []), lambda c:
                 list_transform(coalesce(c.nodes, []), lambda n:
                     list_transform(coalesce(n.cpeMatch, []), lambda x: x.criteria))))),
             lambda s: string_split(s, ':')[4]), lambda v: coalesce(v, '') <> '')[1] AS vendor,
         coalesce(list_filter(list_transform(coalesce(cve.references, []), lambda r: r.url),
                              lambda u: coalesce(u, '') <> ''), []) AS "references"
  FROM cmetric),
cvalid AS (
  SELECT * FROM ctyped
  WHERE regexp_matches(cve_id, '{_CVE_ID}') AND published_date IS NOT NULL
    AND last_modified_date IS NOT NULL
    AND (cvss_v3_score IS NULL OR cvss_v3_score BETWEEN 0 AND 10)
    AND (cvss_v3_severity IS NULL OR cvss_v3_severity IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')))
"""

CVE_RECORDS = f"""
WITH {_CVE_TYPED}
SELECT fetch_id, pos, run_date, cve_id, published_date, last_modified_date, cvss_v3_score,
       cvss_v3_severity, description, cwe_ids, vendor, "references"
FROM cvalid
"""

_PERIOD_CVES = f"""
{_CVE_TYPED},
cve_runs AS ({_runs('cve_feed')}),
period_cves AS (
  SELECT r.period_end, c.cve_id, c.published_date, c.last_modified_date, c.cvss_v3_score,
         c.cvss_v3_severity, c.description, c.cwe_ids, c.vendor
  FROM cve_runs r
  JOIN cvalid c ON c.run_date <= CAST(r.period_end AS DATE)
   AND c.published_date BETWEEN r.period_end - INTERVAL 7 DAY AND r.period_end
  QUALIFY row_number() OVER (PARTITION BY r.period_end, c.cve_id
                             ORDER BY c.last_modified_date DESC, c.landed_at, c.fetch_id, c.pos) = 1)
"""

PERIOD_CVES = f"""
WITH {_PERIOD_CVES}
SELECT * FROM period_cves
"""

CVE_SEVERITY_COUNTS = f"""
WITH {_PERIOD_CVES},
counts AS (
  SELECT r.period_end,
         count(c.cve_id) FILTER (WHERE c.cvss_v3_severity = 'CRITICAL') AS critical,
         count(c.cve_id) FILTER (WHERE c.cvss_v3_severity = 'HIGH') AS high
  FROM cve_runs r LEFT JOIN period_cves c ON c.period_end = r.period_end
  GROUP BY r.period_end)
SELECT period_end, critical, high,
       CASE WHEN critical + high > 0
            THEN {_round('critical / (critical + high) * 100')} END AS critical_share
FROM counts
"""

TIME_TO_KEV = f"""
WITH {_PERIOD_CVES}, {_PERIOD_KEV},
pairs AS (
  SELECT c.period_end, {_whole_days('c.published_date', 'k.date_added')} AS days
  FROM period_cves c JOIN period_kev k ON k.period_end = c.period_end AND k.cve_id = c.cve_id
  WHERE c.cvss_v3_severity = 'CRITICAL')
SELECT r.period_end, count(p.days) AS sample_size,
       {_round('avg(p.days)')} AS mean_days, {_round('median(p.days)')} AS median_days
FROM cve_runs r LEFT JOIN pairs p ON p.period_end = r.period_end
GROUP BY r.period_end
"""

TOP_CVES = f"""
WITH {_PERIOD_CVES}
SELECT period_end,
       CAST(row_number() OVER (PARTITION BY period_end ORDER BY cvss_v3_score DESC NULLS FIRST,
            published_date DESC NULLS FIRST, cve_id ASC) AS INTEGER) AS rank,
       cve_id, cvss_v3_score, cvss_v3_severity, published_date, vendor
FROM period_cves
QUALIFY rank <= 10
"""

TOP_VENDORS = f"""
WITH {_PERIOD_CVES},
counts AS (
  SELECT period_end, vendor, count(*) AS count FROM period_cves
  WHERE vendor IS NOT NULL GROUP BY period_end, vendor)
SELECT period_end,
       CAST(row_number() OVER (PARTITION BY period_end ORDER BY count DESC,
            CAST(vendor AS BLOB)) AS INTEGER) AS rank,
       vendor, count
FROM counts
QUALIFY rank <= 10
"""

_PERIOD_BREACHES = f"""
bitems AS ({_landed('breach_feed')}),
btyped AS (
  SELECT fetch_id, pos, run_date, landed_at, Name AS name,
         CASE WHEN Title IS NULL OR Title = '' THEN Name ELSE Title END AS title,
         coalesce(Domain, '') AS domain, {_ts('BreachDate')} AS breach_date,
         {_ts('AddedDate')} AS added_date, coalesce(PwnCount, 0) AS pwn_count,
         coalesce(DataClasses, []) AS data_classes, coalesce(IsVerified, false) AS is_verified,
         coalesce(IsSensitive, false) AS is_sensitive, coalesce(Description, '') AS description
  FROM bitems),
bvalid AS (SELECT * FROM btyped WHERE breach_date IS NOT NULL AND added_date IS NOT NULL),
breach_runs AS ({_runs('breach_feed')}),
period_breaches AS (
  SELECT r.period_end, f.*
  FROM breach_runs r
  JOIN (SELECT * FROM bvalid QUALIFY row_number() OVER (
          PARTITION BY name ORDER BY landed_at, fetch_id, pos) = 1) f
    ON f.run_date <= CAST(r.period_end AS DATE)
   AND f.added_date BETWEEN r.period_end - INTERVAL 7 DAY AND r.period_end)
"""

BREACH_RECORDS = f"""
WITH {_PERIOD_BREACHES}
SELECT fetch_id, pos, run_date, name, title, domain, breach_date, added_date, pwn_count,
       data_classes, is_verified, is_sensitive, description
FROM bvalid
"""

PERIOD_BREACHES = f"""
WITH {_PERIOD_BREACHES}
SELECT period_end, name, title, domain, breach_date, added_date, pwn_count, data_classes,
       is_verified, is_sensitive, description
FROM period_breaches
"""

TOP_BREACHES = f"""
WITH {_PERIOD_BREACHES}
SELECT period_end,
       CAST(row_number() OVER (PARTITION BY period_end ORDER BY pwn_count DESC,
            landed_at, fetch_id, pos) AS INTEGER) AS rank,
       name, title, domain, pwn_count, added_date
FROM period_breaches
QUALIFY rank <= 10
"""

BREACH_TOTALS = f"""
WITH {_PERIOD_BREACHES}
SELECT r.period_end, count(b.name) AS breaches, coalesce(sum(b.pwn_count), 0) AS accounts
FROM breach_runs r LEFT JOIN period_breaches b ON b.period_end = r.period_end
GROUP BY r.period_end
"""

LATEST_LOOKUPS = f"""
WITH items AS ({_landed('lookups')}),
runs AS (SELECT DISTINCT run_date FROM items)
SELECT r.run_date, i.service, i.target, i.landed_at AS fetched_at, i.body
FROM runs r JOIN items i ON i.run_date <= r.run_date
QUALIFY row_number() OVER (PARTITION BY r.run_date, i.service, i.target
                           ORDER BY i.landed_at DESC, i.fetch_id DESC, i.pos DESC) = 1
"""

# White space at either end, Unicode spaces included.
_EDGE_SPACE = r"^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$"

_POSTS = f"""
pitems AS ({_landed('ransom_post_feed')}),
ptyped AS (
  SELECT fetch_id, pos, run_date, landed_at, group_name,
         CASE WHEN activity IS NULL OR activity IN ('', 'Not Found') THEN 'Unknown'
              ELSE activity END AS activity,
         country, {_ts('discovered')} AS discovered_ts, {_ts('published')} AS published_ts,
         published AS published_text
  FROM pitems),
pvalid AS (
  SELECT * FROM ptyped
  WHERE discovered_ts IS NOT NULL AND (published_text IS NULL OR published_ts IS NOT NULL)),
post_runs AS ({_runs('ransom_post_feed')}),
period_posts AS (
  SELECT r.period_end, p.fetch_id, p.pos, p.group_name,
         lower(regexp_replace(p.group_name, '{_EDGE_SPACE}', '', 'g')) AS group_key,
         p.activity, p.country, p.discovered_ts AS discovered,
         p.discovered_ts BETWEEN r.period_end - INTERVAL 7 DAY AND r.period_end AS in_period,
         true AS recent
  FROM post_runs r JOIN pvalid p ON p.run_date <= CAST(r.period_end AS DATE)
   AND p.discovered_ts BETWEEN r.period_end - INTERVAL 42 DAY AND r.period_end)
"""

RANSOM_POST_RECORDS = f"""
WITH {_POSTS}
SELECT fetch_id, pos, run_date, group_name, activity, country, discovered_ts AS discovered,
       published_ts AS published
FROM pvalid
"""

PERIOD_POSTS = f"""
WITH {_POSTS}
SELECT * FROM period_posts
"""

RANSOMWARE_TOTALS = f"""
WITH {_POSTS}
SELECT r.period_end, count(DISTINCT p.group_key) AS groups, count(p.fetch_id) AS victims
FROM post_runs r LEFT JOIN (SELECT * FROM period_posts WHERE in_period) p
  ON p.period_end = r.period_end
GROUP BY r.period_end
"""

SECTOR_BREAKDOWN = f"""
WITH {_POSTS},
counts AS (
  SELECT period_end, activity, count(*) AS count FROM period_posts WHERE in_period
  GROUP BY period_end, activity),
totals AS (SELECT period_end, sum(count) AS total FROM counts GROUP BY period_end)
SELECT c.period_end,
       CAST(row_number() OVER (PARTITION BY c.period_end ORDER BY c.count DESC,
            CAST(c.activity AS BLOB)) AS INTEGER) AS rank,
       c.activity, c.count, {_round('c.count / t.total * 100')} AS share
FROM counts c JOIN totals t ON t.period_end = c.period_end
QUALIFY rank <= 10
"""

_URLS = f"""
uitems AS ({_landed('url_feed')}),
utyped AS (
  SELECT fetch_id, pos, run_date, landed_at, id AS url_id, url, url_status,
         {_ts('dateadded')} AS date_added, threat, coalesce(tags, []) AS tags,
         CASE WHEN host IS NOT NULL THEN host
              WHEN strpos(url, '://') > 0 THEN regexp_extract(url, '://([^/]*)', 1) END AS host,
         reporter
  FROM uitems),
uvalid AS (SELECT * FROM utyped WHERE date_added IS NOT NULL AND url_status IN ('online', 'offline')),
snap AS (
  SELECT * FROM uvalid
  QUALIFY row_number() OVER (PARTITION BY run_date, url ORDER BY landed_at, fetch_id, pos) = 1),
snap_dates AS (SELECT DISTINCT run_date FROM snap),
prev_date AS (
  SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM snap_dates)
"""

URL_RECORDS = f"""
WITH {_URLS}
SELECT fetch_id, pos, run_date, url_id, url, url_status, date_added, threat, tags, host, reporter
FROM uvalid
"""

URL_SNAPSHOT_DIFF = f"""
WITH {_URLS}
SELECT CAST(s.run_date AS TIMESTAMP) AS period_end, s.url, s.url_status, s.date_added, s.threat,
       s.tags, s.host, s.reporter,
       NOT EXISTS (SELECT 1 FROM snap o WHERE o.run_date = d.prev AND o.url = s.url) AS is_new
FROM snap s JOIN prev_date d ON d.run_date = s.run_date
"""

PHISH_RECORDS = f"""
WITH items AS ({_landed('phish_feed')}),
trimmed AS (
  SELECT fetch_id, pos, run_date, regexp_replace(line, '{_EDGE_SPACE}', '', 'g') AS url FROM items)
SELECT fetch_id, pos, run_date, url FROM trimmed WHERE url <> ''
"""

# Data classes that make a breach critical, then high (exact, case-sensitive).
_CRITICAL_CLASSES = ("['Passwords', 'Credit cards', 'Bank account numbers', 'Social security numbers', "
                     "'PIN numbers', 'Partial credit card data', 'CVV numbers']")
_HIGH_CLASSES = ("['Health records', 'Medical records', 'Physical addresses', 'Private messages', "
                 "'Government issued IDs', 'Financial transactions', 'Tax records']")

_BREACH_SEVERITY = f"""
{_PERIOD_BREACHES},
severities AS (
  SELECT period_end, name,
         CASE WHEN list_has_any(data_classes, {_CRITICAL_CLASSES}) THEN 'CRITICAL'
              WHEN list_has_any(data_classes, {_HIGH_CLASSES}) THEN 'HIGH'
              WHEN len(data_classes) > 0 THEN 'MEDIUM' ELSE 'LOW' END AS severity
  FROM period_breaches)
"""

BREACH_SEVERITY = f"""
WITH {_BREACH_SEVERITY}
SELECT * FROM severities
"""

BREACH_SEVERITY_BREAKDOWN = f"""
WITH {_BREACH_SEVERITY},
counts AS (SELECT period_end, severity, count(*) AS count FROM severities GROUP BY ALL),
totals AS (SELECT period_end, count(*) AS total FROM severities GROUP BY ALL)
SELECT c.period_end, c.severity,
       CAST(list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], c.severity) AS INTEGER) AS "order",
       c.count, {_round('c.count / t.total * 100')} AS share
FROM counts c JOIN totals t ON t.period_end = c.period_end
"""

CVSS_HISTOGRAM = f"""
WITH {_PERIOD_CVES},
scores AS (SELECT period_end, cvss_v3_score AS x FROM period_cves WHERE cvss_v3_score IS NOT NULL),
stats AS (
  SELECT period_end, min(x) AS lo, max(x) AS hi,
         CASE WHEN max(x) = min(x) THEN 1.0 ELSE (max(x) - min(x)) / 4 END AS width
  FROM scores GROUP BY period_end HAVING count(*) >= 6),
bins AS (SELECT period_end, lo, width, b AS bin FROM stats, range(0, 4) t(b)),
counts AS (
  SELECT s.period_end, least(CAST(floor((s.x - st.lo) / st.width) AS BIGINT), 3) AS bin,
         count(*) AS count
  FROM scores s JOIN stats st ON st.period_end = s.period_end GROUP BY ALL)
SELECT b.period_end, CAST(b.bin AS INTEGER) AS bin, b.lo + b.bin * b.width AS lower,
       b.lo + b.bin * b.width + b.width AS upper, coalesce(c.count, 0) AS count
FROM bins b LEFT JOIN counts c ON c.period_end = b.period_end AND c.bin = b.bin
"""

_LOOKUP_ITEMS = f"litems AS ({_landed('lookups')})"

GEO_LOOKUPS = f"""
WITH {_LOOKUP_ITEMS}
SELECT fetch_id, pos, run_date, json_extract_string(body, '$.query') AS ip,
       try_cast(json_extract_string(body, '$.lat') AS DOUBLE) AS lat,
       try_cast(json_extract_string(body, '$.lon') AS DOUBLE) AS lon,
       json_extract_string(body, '$.country') AS country,
       json_extract_string(body, '$.countryCode') AS country_code,
       json_extract_string(body, '$.city') AS city, json_extract_string(body, '$.isp') AS isp,
       json_extract_string(body, '$.as') AS asn
FROM litems
WHERE service = 'geo' AND json_valid(body) AND json_extract_string(body, '$.status') = 'success'
"""

REPUTATION_LOOKUPS = f"""
WITH {_LOOKUP_ITEMS}
SELECT fetch_id, pos, run_date, target AS ip,
       json_extract_string(body, '$.classification') AS classification
FROM litems
WHERE service = 'reputation' AND json_valid(body)
  AND coalesce(json_extract_string(body, '$.classification'), '') <> ''
"""

_DECIMAL_TEXT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

_EPSS = f"""
{_LOOKUP_ITEMS},
eparsed AS (
  SELECT fetch_id, pos, run_date, landed_at, json_extract_string(body, '$.cve') AS cve_id,
         json_extract_string(body, '$.epss') AS e, json_extract_string(body, '$.percentile') AS p
  FROM litems WHERE service = 'epss'),
epss AS (
  SELECT fetch_id, pos, run_date, landed_at, cve_id, CAST(e AS DOUBLE) AS epss_score,
         CAST(p AS DOUBLE) AS epss_percentile
  FROM eparsed
  WHERE regexp_matches(coalesce(e, ''), '{_DECIMAL_TEXT}')
    AND regexp_matches(coalesce(p, ''), '{_DECIMAL_TEXT}'))
"""

EPSS_LOOKUPS = f"""
WITH {_EPSS}
SELECT fetch_id, pos, run_date, cve_id, epss_score, epss_percentile FROM epss
"""

EXPOSURE_LOOKUPS = f"""
WITH {_LOOKUP_ITEMS}
SELECT fetch_id, pos, run_date, target AS ip,
       coalesce(CAST(json_extract(body, '$.ports') AS BIGINT[]), []) AS ports,
       coalesce(CAST(json_extract(body, '$.vulns') AS VARCHAR[]), []) AS vulns,
       coalesce(CAST(json_extract(body, '$.tags') AS VARCHAR[]), []) AS tags
FROM litems
WHERE service = 'exposure' AND json_valid(body) AND json_extract(body, '$.ip') IS NOT NULL
"""

BREACH_CHECK_LOOKUPS = f"""
WITH {_LOOKUP_ITEMS}
SELECT fetch_id, pos, run_date, target AS domain,
       CASE WHEN NOT coalesce(json_type(body, '$.success') = 'BOOLEAN'
                              AND json_extract_string(body, '$.success') = 'true', false) THEN 0
            WHEN json_type(body, '$.found') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(body, '$.found') AS BIGINT)
            WHEN json_type(body, '$.result') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.result') AS BIGINT)
            ELSE 0 END AS found
FROM litems
WHERE service = 'breach_check'
"""

# Latest valid exploitation probability per (period_end, cve_id) for the period's CVEs.
_EPSS_AS_OF_CVES = f"""
{_EPSS},
cve_epss AS (
  SELECT c.period_end, c.cve_id, e.epss_score, e.epss_percentile
  FROM (SELECT DISTINCT period_end, cve_id FROM period_cves) c
  JOIN epss e ON e.cve_id = c.cve_id AND e.run_date <= CAST(c.period_end AS DATE)
  QUALIFY row_number() OVER (PARTITION BY c.period_end, c.cve_id
                             ORDER BY e.landed_at DESC, e.fetch_id DESC, e.pos DESC) = 1)
"""

_ENRICHED_CVES = f"""
{_PERIOD_CVES}, {_PERIOD_KEV}, {_EPSS_AS_OF_CVES},
enriched_cves AS (
  SELECT c.period_end, c.cve_id, {_round('c.cvss_v3_score')} AS score,
         k.cve_id IS NOT NULL AS is_kev,
         coalesce(k.known_ransomware_campaign_use = 'Known', false) AS is_ransomware,
         k.date_added AS kev_date_added, e.epss_score, e.epss_percentile,
         c.cwe_ids[1] AS cwe
  FROM period_cves c
  LEFT JOIN period_kev k ON k.period_end = c.period_end AND k.cve_id = c.cve_id
  LEFT JOIN cve_epss e ON e.period_end = c.period_end AND e.cve_id = c.cve_id)
"""

ENRICHED_CVES = f"""
WITH {_ENRICHED_CVES}
SELECT * FROM enriched_cves
"""

EXPLOIT_PRIORITY = f"""
WITH {_ENRICHED_CVES},
points AS (
  SELECT period_end, count(*) AS n FROM enriched_cves
  WHERE score IS NOT NULL AND epss_score IS NOT NULL GROUP BY period_end)
SELECT c.period_end, c.cve_id, c.score, c.epss_score,
       CASE WHEN c.epss_score > 0.5 THEN 'high' WHEN c.epss_score > 0.1 THEN 'medium'
            WHEN c.epss_score IS NOT NULL THEN 'low' END AS band,
       c.score IS NOT NULL AND c.epss_score IS NOT NULL AND coalesce(p.n, 0) >= 5 AS in_scatter
FROM enriched_cves c LEFT JOIN points p ON p.period_end = c.period_end
"""

EPSS_HIGH_PRIORITY = f"""
WITH {_PERIOD_CVES}, {_EPSS_AS_OF_CVES}
SELECT r.period_end, count(c.cve_id) AS rows,
       count(*) FILTER (WHERE coalesce(e.epss_score, 0) > 0.5) AS high
FROM cve_runs r
LEFT JOIN period_cves c ON c.period_end = r.period_end
LEFT JOIN cve_epss e ON e.period_end = c.period_end AND e.cve_id = c.cve_id
GROUP BY r.period_end
"""

ENRICHED_KEV = f"""
WITH {_PERIOD_KEV}, {_EPSS},
kev_epss AS (
  SELECT k.period_end, k.cve_id, e.epss_score
  FROM period_kev k
  JOIN epss e ON e.cve_id = k.cve_id AND e.run_date <= CAST(k.period_end AS DATE)
  QUALIFY row_number() OVER (PARTITION BY k.period_end, k.cve_id
                             ORDER BY e.landed_at DESC, e.fetch_id DESC, e.pos DESC) = 1)
SELECT k.period_end, k.cve_id, k.vendor_project, k.product, k.due_date, e.epss_score,
       k.known_ransomware_campaign_use = 'Known' AS ransomware_known_use
FROM period_kev k LEFT JOIN kev_epss e ON e.period_end = k.period_end AND e.cve_id = k.cve_id
"""

ENRICHMENT_KEYS = f"""
WITH {_PERIOD_CVES}, {_PERIOD_KEV},
top AS (
  SELECT period_end, cve_id FROM period_cves
  QUALIFY row_number() OVER (PARTITION BY period_end ORDER BY cvss_v3_score DESC NULLS FIRST,
                             published_date DESC NULLS FIRST, cve_id) <= 10)
SELECT period_end, cve_id FROM top
UNION
SELECT period_end, cve_id FROM period_kev
"""

BREACH_ITEMS = f"""
WITH {_BREACH_SEVERITY},
top AS (
  SELECT period_end, name, title, pwn_count, description,
         CAST(row_number() OVER (PARTITION BY period_end ORDER BY pwn_count DESC,
              landed_at, fetch_id, pos) AS INTEGER) AS rank
  FROM period_breaches QUALIFY rank <= 10),
cleaned AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(description, '<[^>]+>', '', 'g'),
                                          '[\\s\\x0B\\x{{85}}\\p{{Z}}]+', ' ', 'g'),
                           '{_EDGE_SPACE}', '', 'g') AS clean
  FROM top)
SELECT c.period_end, c.rank, c.name, c.title, s.severity,
       CASE WHEN c.pwn_count >= 1000000000 THEN printf('%.1f', c.pwn_count / 1e9) || 'B'
            WHEN c.pwn_count >= 1000000 THEN printf('%.1f', c.pwn_count / 1e6) || 'M'
            WHEN c.pwn_count >= 1000 THEN printf('%.0f', c.pwn_count / 1e3) || 'K'
            ELSE CAST(c.pwn_count AS VARCHAR) END AS accounts_short,
       CASE WHEN length(c.clean) <= 140 THEN c.clean
            WHEN strpos(left(c.clean, 137), ' ') > 0
            THEN regexp_extract(left(c.clean, 137), '^(.*) ', 1) || '...'
            ELSE left(c.clean, 137) || '...' END AS summary
FROM cleaned c JOIN severities s ON s.period_end = c.period_end AND s.name = c.name
"""

GROUP_ACTIVITY = f"""
WITH {_POSTS},
posts AS (
  SELECT pp.*, pv.landed_at,
         {_whole_days('pp.discovered', 'pp.period_end')} AS age
  FROM period_posts pp JOIN pvalid pv ON pv.fetch_id = pp.fetch_id AND pv.pos = pp.pos),
gitems AS ({_landed('ransom_group_feed')}),
profiles AS (
  SELECT lower(regexp_replace(name, '{_EDGE_SPACE}', '', 'g')) AS group_key,
         coalesce(_victim_count, 0) AS victim_count_lifetime,
         coalesce(type.raas, false) AS is_raas
  FROM gitems
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(name, '{_EDGE_SPACE}', '', 'g'))
                             ORDER BY landed_at DESC, fetch_id DESC, pos DESC) = 1),
activity AS (
  SELECT period_end, group_key,
         count(*) FILTER (WHERE in_period) AS posts,
         arg_min(group_name, (landed_at, fetch_id, pos)) FILTER (WHERE in_period) AS display_name,
         count(*) FILTER (WHERE age >= 0 AND age < 42 AND floor(age / 7) = 5) AS w0,
         count(*) FILTER (WHERE age >= 0 AND age < 42 AND floor(age / 7) = 4) AS w1,
         count(*) FILTER (WHERE age >= 0 AND age < 42 AND floor(age / 7) = 3) AS w2,
         count(*) FILTER (WHERE age >= 0 AND age < 42 AND floor(age / 7) = 2) AS w3,
         count(*) FILTER (WHERE age >= 0 AND age < 42 AND floor(age / 7) = 1) AS w4,
         count(*) FILTER (WHERE age >= 0 AND age < 42 AND floor(age / 7) = 0) AS w5
  FROM posts GROUP BY period_end, group_key
  HAVING count(*) FILTER (WHERE in_period) > 0)
SELECT a.period_end,
       CAST(row_number() OVER (PARTITION BY a.period_end ORDER BY a.posts DESC,
            CAST(a.group_key AS BLOB) NULLS FIRST) AS INTEGER) AS rank,
       a.group_key, a.display_name, a.posts, [a.w0, a.w1, a.w2, a.w3, a.w4, a.w5] AS weekly,
       coalesce(p.victim_count_lifetime, 0) AS victim_count_lifetime,
       coalesce(p.is_raas, false) AS is_raas
FROM activity a LEFT JOIN profiles p ON p.group_key = a.group_key
"""

_MERGED_URLS = f"""
{_URLS},
snapshot_diff AS (
  SELECT s.*, CAST(s.run_date AS TIMESTAMP) AS period_end,
         NOT EXISTS (SELECT 1 FROM snap o WHERE o.run_date = d.prev AND o.url = s.url) AS is_new
  FROM snap s JOIN prev_date d ON d.run_date = s.run_date),
phitems AS ({_landed('phish_feed')}),
phish AS (
  SELECT fetch_id, pos, run_date, landed_at,
         regexp_replace(line, '{_EDGE_SPACE}', '', 'g') AS url FROM phitems),
keyed_base AS (SELECT *, {{key}} AS k FROM snapshot_diff),
keyed_phish AS (
  SELECT *, CAST(run_date AS TIMESTAMP) AS period_end, {{key_p}} AS k FROM phish WHERE url <> ''
  QUALIFY row_number() OVER (PARTITION BY run_date, {{key_p}} ORDER BY landed_at, fetch_id, pos) = 1),
first_base AS (
  SELECT period_end, k, arg_min(url, (landed_at, fetch_id, pos)) AS first_url
  FROM keyed_base GROUP BY period_end, k),
merged_urls AS (
  SELECT b.period_end, b.url, b.url_status, b.date_added, b.threat, b.tags, b.host, b.reporter,
         b.is_new,
         CASE WHEN f.first_url IS NOT DISTINCT FROM b.url AND EXISTS (
                SELECT 1 FROM keyed_phish p WHERE p.period_end = b.period_end AND p.k = b.k)
              THEN ['urlhaus', 'openphish'] ELSE ['urlhaus'] END AS sources
  FROM keyed_base b JOIN first_base f ON f.period_end = b.period_end AND f.k IS NOT DISTINCT FROM b.k
  UNION ALL
  SELECT p.period_end, p.url, 'online', p.landed_at, 'phishing', CAST([] AS VARCHAR[]),
         NULL, NULL, true, ['openphish']
  FROM keyed_phish p
  WHERE NOT EXISTS (SELECT 1 FROM keyed_base b WHERE b.period_end = p.period_end AND b.k = p.k))
"""


def _url_key(col: str) -> str:
    """SQL expression: the URL matching key of ``col``."""
    t = f"regexp_replace({col}, '{_EDGE_SPACE}', '', 'g')"
    parts = r"(?s)^([^:/?#]+)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"
    path_parts = r"(?s)^([^?#]*)(\?[^#]*)?(#.*)?$"
    return (f"(CASE WHEN regexp_matches({t}, '{parts}') THEN "
            f"lower(regexp_extract({t}, '{parts}', 1)) || '://' || "
            f"lower(regexp_extract({t}, '{parts}', 2)) || "
            f"regexp_replace(regexp_extract({t}, '{parts}', 3), '/+$', '') || "
            f"regexp_extract({t}, '{parts}', 4) || regexp_extract({t}, '{parts}', 5) "
            f"ELSE regexp_replace(regexp_extract({t}, '{path_parts}', 1), '/+$', '') || "
            f"regexp_extract({t}, '{path_parts}', 2) || regexp_extract({t}, '{path_parts}', 3) END)")


_MERGED_URLS = _MERGED_URLS.replace("{key}", _url_key("url")).replace("{key_p}", _url_key("url"))

MERGED_URLS = f"""
WITH {_MERGED_URLS}
SELECT * FROM merged_urls
"""

_TOP_URLS = f"""
{_MERGED_URLS},
top_urls AS (
  SELECT period_end,
         CAST(row_number() OVER (PARTITION BY period_end ORDER BY len(sources) DESC NULLS FIRST,
              is_new DESC NULLS FIRST, date_added DESC NULLS FIRST, url) AS INTEGER) AS rank,
         url, sources, is_new, date_added, url_status, threat
  FROM merged_urls QUALIFY rank <= 50)
"""

TOP_URLS = f"""
WITH {_TOP_URLS}
SELECT * FROM top_urls
"""

URL_ITEMS = f"""
WITH {_TOP_URLS}
SELECT period_end, rank, url AS url_full,
       CASE WHEN length(url) <= 80 THEN url ELSE left(url, 77) || '...' END AS url_short,
       threat AS threat_type, sources
FROM top_urls
"""

THREAT_TYPE_SHARE = f"""
WITH {_MERGED_URLS},
vals AS (SELECT period_end, threat AS value FROM merged_urls
         WHERE threat IS NOT NULL AND threat NOT IN ('', '0')),
counts AS (SELECT period_end, value, count(*) AS count FROM vals GROUP BY ALL),
stats AS (SELECT period_end, sum(count) AS total, count(*) AS distinct_values, max(count) AS top
          FROM counts GROUP BY period_end)
SELECT c.period_end,
       CAST(row_number() OVER (PARTITION BY c.period_end ORDER BY c.count DESC,
            CAST(c.value AS BLOB)) AS INTEGER) AS rank,
       c.value, c.count, {_round('c.count / s.total * 100')} AS share
FROM counts c JOIN stats s ON s.period_end = c.period_end
WHERE NOT (s.distinct_values <= 2 AND s.top = 1)
QUALIFY rank <= 10
"""

CWE_DISTRIBUTION = f"""
WITH {_PERIOD_CVES},
occ AS (SELECT period_end, unnest(cwe_ids) AS cwe FROM period_cves),
counts AS (SELECT period_end, cwe, count(*) AS count FROM occ GROUP BY ALL),
totals AS (SELECT period_end, sum(count) AS total FROM counts GROUP BY ALL),
names AS (SELECT DISTINCT code, label FROM label_dims WHERE kind = 'cwe')
SELECT c.period_end,
       CAST(row_number() OVER (PARTITION BY c.period_end ORDER BY c.count DESC,
            CAST(c.cwe AS BLOB)) AS INTEGER) AS rank,
       c.cwe, CASE WHEN c.cwe = '' THEN 'Unclassified' ELSE coalesce(n.label, c.cwe) END AS name,
       c.count, {_round('c.count / t.total * 100')} AS share
FROM counts c JOIN totals t ON t.period_end = c.period_end
LEFT JOIN names n ON n.code = c.cwe
"""

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"({_OCTET}\.){{3}}{_OCTET}"
_HEX_GROUPS = "[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})*"


def _groups(side: str) -> str:
    return f"(CASE WHEN {side} = '' THEN 0 ELSE len(string_split({side}, ':')) END)"


def _valid_ip(x: str) -> str:
    """SQL expression: ``x`` is, verbatim, a dotted IPv4 address or a valid IPv6 address
    (compressed groups and an IPv4 tail allowed, no zone)."""
    # IPv6 with an IPv4 tail: the tail counts as two groups.
    h = (f"(CASE WHEN strpos({x}, '.') > 0 THEN "
         f"regexp_replace({x}, '[^:]*$', '') || '0:0' ELSE {x} END)")
    tail_ok = (f"(strpos({x}, '.') = 0 OR "
               f"regexp_full_match(regexp_extract({x}, '[^:]*$', 0), '{_IPV4}'))")
    left = f"split_part({h}, '::', 1)"
    right = f"split_part({h}, '::', 2)"
    side_ok = f"(SIDE = '' OR regexp_full_match(SIDE, '{_HEX_GROUPS}'))"
    compressed = (f"(strpos({h}, ':::') = 0 AND len(string_split({h}, '::')) = 2 AND "
                  f"{side_ok.replace('SIDE', left)} AND {side_ok.replace('SIDE', right)} AND "
                  f"{_groups(left)} + {_groups(right)} <= 7)")
    full = f"regexp_full_match({h}, '[0-9A-Fa-f]{{1,4}}(:[0-9A-Fa-f]{{1,4}}){{7}}')"
    v6 = (f"(strpos({x}, ':') > 0 AND regexp_full_match({x}, '[0-9A-Fa-f:.]+') AND {tail_ok} AND "
          f"CASE WHEN strpos({h}, '::') > 0 THEN {compressed} ELSE {full} END)")
    return f"coalesce(regexp_full_match({x}, '{_IPV4}') OR {v6}, false)"


_C2 = f"""
c2items AS ({_landed('c2_feed')}),
c2typed AS (
  SELECT fetch_id, pos, run_date, landed_at, ip_address, port, status, malware,
         {_ts('first_seen')} AS first_seen_ts, {_ts('last_online')} AS last_online_ts,
         last_online AS last_online_text, country, as_number, as_name
  FROM c2items),
c2valid AS (
  SELECT * FROM c2typed
  WHERE {_valid_ip('ip_address')} AND status IN ('online', 'offline')
    AND first_seen_ts IS NOT NULL AND (last_online_text IS NULL OR last_online_ts IS NOT NULL)),
c2snap AS (
  SELECT * FROM c2valid
  QUALIFY row_number() OVER (PARTITION BY run_date, ip_address ORDER BY landed_at, fetch_id, pos) = 1),
c2dates AS (
  SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev
  FROM (SELECT DISTINCT run_date FROM c2snap)),
c2_snapshot_diff AS (
  SELECT CAST(s.run_date AS TIMESTAMP) AS period_end, s.ip_address, s.port, s.status, s.malware,
         s.first_seen_ts AS first_seen, s.last_online_ts AS last_online, s.country,
         s.as_number, s.as_name,
         NOT EXISTS (SELECT 1 FROM c2snap o WHERE o.run_date = d.prev
                     AND o.ip_address = s.ip_address) AS is_new
  FROM c2snap s JOIN c2dates d ON d.run_date = s.run_date)
"""

C2_RECORDS = f"""
WITH {_C2}
SELECT fetch_id, pos, run_date, ip_address, port, status, malware, first_seen_ts AS first_seen,
       last_online_ts AS last_online, country, as_number, as_name
FROM c2valid
"""

C2_SNAPSHOT_DIFF = f"""
WITH {_C2}
SELECT * FROM c2_snapshot_diff
"""

_IOCS = f"""
iocitems AS ({_landed('ioc_feed')}),
ioctyped AS (
  SELECT fetch_id, pos, run_date, landed_at, coalesce(id, '') AS ioc_id,
         coalesce(ioc_type, '') AS ioc_type, ioc AS ioc_value,
         coalesce(threat_type, '') AS threat_type, coalesce(malware, '') AS malware,
         coalesce(malware_printable, '') AS malware_printable,
         coalesce(confidence_level, 0) AS confidence_level,
         {_ts('first_seen_utc')} AS first_seen, {_ts('last_seen_utc')} AS last_seen,
         last_seen_utc AS last_seen_text, coalesce(reporter, '') AS reporter,
         coalesce(tags, []) AS tags
  FROM iocitems),
iocvalid AS (
  SELECT * FROM ioctyped
  WHERE first_seen IS NOT NULL AND (last_seen_text IS NULL OR last_seen IS NOT NULL)),
ioc_addr AS (
  SELECT *,
         CASE WHEN regexp_full_match(ioc_value, '\\[(.*)\\]:[^:\\]]*')
              THEN regexp_extract(ioc_value, '^\\[(.*)\\]:[^:\\]]*$', 1)
              WHEN len(string_split(ioc_value, ':')) = 2 THEN split_part(ioc_value, ':', 1)
         END AS ip_address,
         try_cast(regexp_extract(ioc_value, '[^:]*$', 0) AS BIGINT) AS port
  FROM iocvalid WHERE ioc_type = 'ip:port'),
latest_ioc_per_ip AS (
  SELECT CAST(run_date AS TIMESTAMP) AS period_end, ip_address, port, ioc_value,
         malware_printable, first_seen, last_seen
  FROM ioc_addr WHERE ip_address IS NOT NULL AND {_valid_ip('ip_address')}
  QUALIFY row_number() OVER (PARTITION BY run_date, ip_address
                             ORDER BY first_seen DESC, landed_at, fetch_id, pos) = 1)
"""

IOC_RECORDS = f"""
WITH {_IOCS}
SELECT fetch_id, pos, run_date, ioc_id, ioc_type, ioc_value, threat_type, malware,
       malware_printable, confidence_level, first_seen, last_seen, reporter, tags
FROM iocvalid
"""

LATEST_IOC_PER_IP = f"""
WITH {_IOCS}
SELECT * FROM latest_ioc_per_ip
"""

_MERGED_IPS = f"""
{_C2}, {_IOCS},
merged_ips AS (
  SELECT coalesce(c.period_end, i.period_end) AS period_end,
         coalesce(c.ip_address, i.ip_address) AS ip_address,
         CASE WHEN c.ip_address IS NOT NULL THEN c.port ELSE i.port END AS port,
         CASE WHEN c.ip_address IS NOT NULL THEN c.status ELSE 'online' END AS status,
         CASE WHEN c.ip_address IS NOT NULL THEN c.malware ELSE i.malware_printable END AS malware,
         CASE WHEN c.ip_address IS NOT NULL THEN c.first_seen ELSE i.first_seen END AS first_seen,
         CASE WHEN c.ip_address IS NOT NULL THEN c.last_online ELSE i.last_seen END AS last_online,
         c.country, c.as_number, c.as_name, c.is_new,
         CASE WHEN c.ip_address IS NOT NULL AND i.ip_address IS NOT NULL THEN 'feodo+threatfox'
              WHEN c.ip_address IS NOT NULL THEN 'feodo' ELSE 'threatfox' END AS source
  FROM c2_snapshot_diff c FULL OUTER JOIN latest_ioc_per_ip i
    ON i.period_end = c.period_end AND i.ip_address = c.ip_address)
"""

MERGED_IPS = f"""
WITH {_MERGED_IPS}
SELECT * FROM merged_ips
"""

ACTIVE_THREAT_COUNTS = f"""
WITH {_MERGED_IPS}, {_MERGED_URLS},
periods AS (SELECT period_end FROM merged_ips UNION SELECT period_end FROM merged_urls)
SELECT p.period_end,
       (SELECT count(*) FROM merged_ips m WHERE m.period_end = p.period_end
        AND m.status = 'online') AS active_c2,
       (SELECT count(*) FROM snapshot_diff s WHERE s.period_end = p.period_end
        AND s.url_status = 'online') AS online_urls,
       (SELECT count(*) FROM merged_urls u WHERE u.period_end = p.period_end) AS url_pool
FROM periods p
"""

MALWARE_FAMILY_SHARE = f"""
WITH {_MERGED_IPS},
vals AS (SELECT period_end, malware AS value FROM merged_ips
         WHERE malware IS NOT NULL AND malware NOT IN ('', '0')),
counts AS (SELECT period_end, value, count(*) AS count FROM vals GROUP BY ALL),
stats AS (SELECT period_end, sum(count) AS total, count(*) AS distinct_values, max(count) AS top
          FROM counts GROUP BY period_end)
SELECT c.period_end,
       CAST(row_number() OVER (PARTITION BY c.period_end ORDER BY c.count DESC,
            CAST(c.value AS BLOB)) AS INTEGER) AS rank,
       c.value, c.count, {_round('c.count / s.total * 100')} AS share
FROM counts c JOIN stats s ON s.period_end = c.period_end
WHERE NOT (s.distinct_values <= 2 AND s.top = 1)
QUALIFY rank <= 10
"""

TOP_IPS = f"""
WITH {_MERGED_IPS}
SELECT period_end,
       CAST(row_number() OVER (PARTITION BY period_end ORDER BY is_new DESC NULLS FIRST,
            first_seen DESC NULLS FIRST, CAST(ip_address AS BLOB)) AS INTEGER) AS rank,
       ip_address, is_new, first_seen, status, malware, country, source
FROM merged_ips
QUALIFY rank <= 60
"""

TOP_COUNTRIES = f"""
WITH {_MERGED_IPS},
counts AS (SELECT period_end, country, count(*) AS count FROM merged_ips
           WHERE country IS NOT NULL GROUP BY ALL),
totals AS (SELECT period_end, sum(count) AS total FROM counts GROUP BY ALL),
names AS (SELECT DISTINCT code, label FROM label_dims WHERE kind = 'country')
SELECT c.period_end,
       CAST(row_number() OVER (PARTITION BY c.period_end ORDER BY c.count DESC,
            CAST(c.country AS BLOB)) AS INTEGER) AS rank,
       c.country,
       CASE WHEN c.country = '' THEN 'Unknown' ELSE coalesce(n.label, c.country) END AS country_name,
       c.count, {_round('c.count / t.total * 100')} AS share
FROM counts c JOIN totals t ON t.period_end = c.period_end
LEFT JOIN names n ON n.code = upper(c.country)
QUALIFY rank <= 10
"""

FEED_OVERLAP = f"""
WITH {_C2}, {_IOCS}
SELECT i.period_end, i.ip_address,
       CASE WHEN EXISTS (SELECT 1 FROM c2_snapshot_diff c WHERE c.period_end = i.period_end
                         AND c.ip_address = i.ip_address) THEN 'matched' ELSE 'new' END AS overlap
FROM latest_ioc_per_ip i
"""

MALWARE_FAMILY_COUNT = f"""
WITH {_IOCS}
SELECT CAST(r.run_date AS TIMESTAMP) AS period_end,
       count(DISTINCT v.malware_printable) FILTER (
           WHERE v.ioc_type IN ('domain', 'md5_hash', 'sha256_hash')) AS families
FROM (SELECT DISTINCT run_date FROM iocvalid) r
LEFT JOIN iocvalid v ON v.run_date = r.run_date
GROUP BY r.run_date
"""

_HEADLINES = f"""
{_PERIOD_CVES}, {_PERIOD_KEV}, {_MERGED_IPS}, {_MERGED_URLS}, {_POSTS},
metric_periods AS (
  SELECT DISTINCT CAST(CAST(timezone('UTC', fetched_at) AS DATE) AS TIMESTAMP) AS period_end
  FROM (SELECT fetched_at FROM cve_feed UNION ALL SELECT fetched_at FROM kev_feed
        UNION ALL SELECT fetched_at FROM c2_feed UNION ALL SELECT fetched_at FROM url_feed
        UNION ALL SELECT fetched_at FROM phish_feed UNION ALL SELECT fetched_at FROM ioc_feed
        UNION ALL SELECT fetched_at FROM ransom_post_feed)),
values_wide AS (
  SELECT p.period_end,
    (SELECT count(*) FROM period_cves c WHERE c.period_end = p.period_end
     AND c.cvss_v3_severity = 'CRITICAL') AS critical,
    (SELECT count(*) FROM period_kev k WHERE k.period_end = p.period_end) AS new_kev,
    (SELECT count(*) FROM merged_ips m WHERE m.period_end = p.period_end
     AND m.status = 'online') AS active_c2,
    (SELECT count(*) FROM snapshot_diff s WHERE s.period_end = p.period_end
     AND s.url_status = 'online') AS online_urls,
    (SELECT count(DISTINCT v.malware_printable) FROM iocvalid v
     WHERE CAST(v.run_date AS TIMESTAMP) = p.period_end
       AND v.ioc_type IN ('domain', 'md5_hash', 'sha256_hash')) AS families,
    (SELECT count(DISTINCT q.group_key) FROM period_posts q WHERE q.period_end = p.period_end
     AND q.in_period) AS groups,
    (SELECT count(*) FROM period_posts q WHERE q.period_end = p.period_end
     AND q.in_period) AS victims
  FROM metric_periods p),
headline AS (
  SELECT period_end, metric, CAST(value AS BIGINT) AS value
  FROM values_wide
  UNPIVOT (value FOR metric IN (critical, new_kev, active_c2, online_urls, families, groups,
                                victims)))
"""

KPI_TRENDS = f"""
WITH {_HEADLINES},
with_previous AS (
  SELECT period_end, metric, value,
         lag(value) OVER (PARTITION BY metric ORDER BY period_end) AS previous
  FROM headline)
SELECT period_end, metric, value, previous,
       CASE WHEN previous IS NULL OR previous = 0 THEN NULL
            ELSE {_round('(value - previous) / previous * 100', 2)} END AS trend_pct
FROM with_previous
"""

KPI_HISTORY = f"""
WITH {_HEADLINES}
SELECT period_end, metric,
       list(value) OVER (PARTITION BY metric ORDER BY period_end
                         ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS series
FROM headline
"""

RANSOM_GROUP_RECORDS = f"""
WITH gitems AS ({_landed('ransom_group_feed')})
SELECT fetch_id, pos, name, altname, lineage, description,
       coalesce(type.raas, false) AS is_raas, coalesce(_victim_count, 0) AS victim_count_lifetime
FROM gitems
"""

BREACH_SPOTLIGHT = f"""
WITH {_PERIOD_BREACHES}, {_LOOKUP_ITEMS},
top AS (
  SELECT period_end, name, domain,
         CAST(row_number() OVER (PARTITION BY period_end ORDER BY pwn_count DESC,
              landed_at, fetch_id, pos) AS INTEGER) AS rank
  FROM period_breaches QUALIFY rank <= 10),
checks AS (
  SELECT run_date, landed_at, fetch_id, pos, target AS domain,
         CASE WHEN NOT coalesce(json_type(body, '$.success') = 'BOOLEAN'
                                AND json_extract_string(body, '$.success') = 'true', false) THEN 0
              WHEN json_type(body, '$.found') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(body, '$.found') AS BIGINT)
              WHEN json_type(body, '$.result') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.result') AS BIGINT)
              ELSE 0 END AS found
  FROM litems WHERE service = 'breach_check'),
latest AS (
  SELECT t.period_end, c.found
  FROM top t JOIN checks c ON t.rank = 1 AND c.domain = t.domain
   AND c.run_date <= CAST(t.period_end AS DATE)
  QUALIFY row_number() OVER (PARTITION BY t.period_end
                             ORDER BY c.landed_at DESC, c.fetch_id DESC, c.pos DESC) = 1)
SELECT t.period_end, t.rank, t.name, t.domain,
       CASE WHEN t.rank <> 1 THEN NULL WHEN t.domain = '' THEN 0
            ELSE coalesce(l.found, 0) END AS cross_check
FROM top t LEFT JOIN latest l ON l.period_end = t.period_end
"""

BACKFILL_HISTORY = f"""
WITH {_CVE_TYPED}, {_PERIOD_KEV},
as_of AS (SELECT max(CAST(CAST(timezone('UTC', fetched_at) AS DATE) AS TIMESTAMP)) AS t
          FROM cve_feed),
periods AS (
  SELECT CAST(k AS INTEGER) AS period, a.t - (9 - k) * INTERVAL 7 DAY AS period_start,
         a.t - (8 - k) * INTERVAL 7 DAY AS period_end
  FROM as_of a, range(1, 9) r(k)),
first_kev AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY landed_at, fetch_id, pos) = 1)
SELECT DISTINCT p.period, p.period_end, 'cves' AS source, c.cve_id
FROM periods p JOIN cvalid c ON c.published_date BETWEEN p.period_start AND p.period_end
WHERE c.run_date <= CAST((SELECT t FROM as_of) AS DATE)
UNION ALL
SELECT p.period, p.period_end, 'kev' AS source, k.cve_id
FROM periods p JOIN first_kev k ON k.date_added BETWEEN p.period_start AND p.period_end
"""

STREAM_WEEKLY_ACTIVITY = f"""
WITH {_POSTS},
keyed AS (
  SELECT lower(regexp_replace(group_name, '{_EDGE_SPACE}', '', 'g')) AS group_key,
         (epoch_us(discovered_ts) - 1) / 86400000000.0 AS d
  FROM pvalid)
SELECT make_timestamp(CAST((4 + 7 * floor((d - 4) / 7) + 7) * 86400000000 AS BIGINT))
         AS window_end,
       group_key, count(*) AS posts
FROM keyed GROUP BY ALL
"""


def _share_rows(values: str) -> str:
    """Share breakdown of a (period_end, value) relation: skip null, '' and '0', top ten by
    count then value, nothing when at most two distinct values occur once each."""
    return f"""
vals AS (SELECT period_end, value FROM {values} WHERE value IS NOT NULL AND value NOT IN ('', '0')),
counts AS (SELECT period_end, value, count(*) AS count FROM vals GROUP BY ALL),
stats AS (SELECT period_end, sum(count) AS total, count(*) AS distinct_values, max(count) AS top
          FROM counts GROUP BY period_end)
SELECT c.period_end,
       CAST(row_number() OVER (PARTITION BY c.period_end ORDER BY c.count DESC,
            CAST(c.value AS BLOB)) AS INTEGER) AS rank,
       c.value, c.count, {_round('c.count / s.total * 100')} AS share
FROM counts c JOIN stats s ON s.period_end = c.period_end
WHERE NOT (s.distinct_values <= 2 AND s.top = 1)
QUALIFY rank <= 10
"""


ASN_SHARE = f"""
WITH {_MERGED_IPS}, {_LOOKUP_ITEMS},
top AS (
  SELECT period_end, ip_address FROM merged_ips
  QUALIFY row_number() OVER (PARTITION BY period_end ORDER BY is_new DESC NULLS FIRST,
          first_seen DESC NULLS FIRST, CAST(ip_address AS BLOB)) <= 60),
geo AS (
  SELECT run_date, landed_at, fetch_id, pos, target,
         json_extract_string(body, '$.as') AS asn
  FROM litems WHERE service = 'geo' AND json_extract_string(body, '$.status') = 'success'),
latest AS (
  SELECT t.period_end, g.asn AS value
  FROM top t JOIN geo g ON g.target = t.ip_address AND g.run_date <= CAST(t.period_end AS DATE)
  QUALIFY row_number() OVER (PARTITION BY t.period_end, t.ip_address
                             ORDER BY g.landed_at DESC, g.fetch_id DESC, g.pos DESC) = 1),
{_share_rows('latest')}
"""

OPEN_PORTS_BREAKDOWN = f"""
WITH {_MERGED_IPS}, {_LOOKUP_ITEMS},
exposure AS (
  SELECT run_date, landed_at, fetch_id, pos, target,
         CASE WHEN json_extract(body, '$.ip') IS NOT NULL
              THEN coalesce(CAST(json_extract(body, '$.ports') AS BIGINT[]), []) END AS ports
  FROM litems WHERE service = 'exposure'),
latest AS (
  SELECT m.period_end, m.ip_address, e.ports
  FROM merged_ips m JOIN exposure e ON e.target = m.ip_address
   AND e.run_date <= CAST(m.period_end AS DATE)
  QUALIFY row_number() OVER (PARTITION BY m.period_end, m.ip_address
                             ORDER BY e.landed_at DESC, e.fetch_id DESC, e.pos DESC) = 1),
gated AS (
  SELECT period_end FROM latest GROUP BY period_end
  HAVING count(*) FILTER (WHERE len(ports) > 0) >= 3),
port_values AS (
  SELECT l.period_end, CAST(unnest(l.ports) AS VARCHAR) AS value
  FROM latest l JOIN gated g ON g.period_end = l.period_end),
{_share_rows('port_values')}
"""
