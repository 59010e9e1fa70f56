"""License notices: plain phrases against brute force, and what the rules make of known wordings.

All texts are made up for the test.
"""

from __future__ import annotations

import re

from threatlake.llm import license_notices

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "the Mit\tlicense, the MIT-license; mit licence": ["mit"],
    "Licensed under the Apache License, Version 2.0 (the \"License\")": ["apache-2.0"],
    "under the terms of the GNU General Public License, version 3 or (at your option) any later version": ["gpl-3.0-or-later"],
    "This is GPLv2 code. Other files: LGPL v2.1": ["gpl-2.0", "lgpl-2.1"],
    "GNU Lesser General Public License v3.0": ["lgpl-3.0"],
    "© 2020 Someone. All rights reserved.": ["all-rights-reserved"],
    "shared under CC BY-NC-SA 4.0 or CC0": ["cc-by-nc-sa-4.0", "cc0-1.0"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "ein Haus mit Garten, driving license needed, limited public access": [],
    "émit license": [], "permit license": [], "license mit apache": [], "": [], None: [], " \n": [],
    "Apache License " * 300 + "General Public License": ["apache", "gpl"],
}


def test_labels_of_known_wordings(spark):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(NOTICES)], "doc_id long, text string, n_words int, notices string")
    found = {r["doc_id"]: r for r in license_notices.license_notices(docs.union(docs.where("doc_id = 0"))).collect()}
    assert {i: sorted({n["label"] for n in found[i]["notices"]}) for i in found} == dict(enumerate(NOTICES.values()))
    for i, text in enumerate(NOTICES):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        phrases = [(k, label) for k in range(len(words)) for phrase, label in license_notices.PHRASES.items()
                   if words[k:k + len(phrase.split())] == phrase.split()]
        assert (found[i]["n_words"], [tuple(p) for p in found[i]["phrases"]]) == (len(words), phrases)
    assert license_notices.license_notices(docs.limit(0)).count() == 0


def test_notices_lie_where_their_words_stand(spark):
    text = "one two Released under the MIT License three"
    [found] = license_notices.license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(n["first"], n["last"], n["confidence"]) for n in found["notices"]] == [(2, 6, 0.95)]


def test_there_are_hundreds_of_rules_in_order():
    rules = license_notices.signature_rules()
    assert len(rules) > 200 and [rule.place for rule in rules] == list(range(len(rules)))
    assert all(re.compile(rule.pattern) and f"@{rule.keyword}" in rule.pattern for rule in rules)
