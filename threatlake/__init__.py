"""threatlake: weekly threat-intelligence analytics as Spark DataFrame jobs.

Landed feed files (vulnerabilities, exploited-vulnerability catalog, command-and-control
addresses, malicious and phishing URLs, indicators of compromise, data breaches,
ransomware leak-site posts and group profiles, network blocklists and per-key lookup
answers) are validated, deduplicated, merged, enriched, ranked and aggregated per weekly
period.  Every job is a pure function from DataFrames to a DataFrame, so Catalyst plans
the whole pipeline and the same code runs on a laptop or a large cluster.
"""

__all__ = ["session"]
