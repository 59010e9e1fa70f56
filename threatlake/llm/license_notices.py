"""Find license notices in texts with ordered signature rules.

A text is seen as lower-case words of letters and digits, so ``CC BY-NC 4.0`` reads ``cc by nc 4 0``.
Only words that some rule waits for (``license``, ``gpl``, ``reserved``, ...) are looked at, each with
the words around it.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.llm.texts import let, lower_ascii, whole

#: What stands between words: ASCII other than letters and digits.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Words before and after a keyword that rules look at.
AROUND = 16

#: Label and signature, the more exact ones first. ``@`` stands before the keyword that a rule waits
#: for, and ``#3.0`` is a version in any spelling.
SIGNATURES = """
gpl-3.0-or-later  (?:gnu )?general public @license#3.0 or (?:at your option )?(?:any )?later
gpl-2.0-or-later  (?:gnu )?general public @license#2.0 or (?:at your option )?(?:any )?later
lgpl-3.0          (?:gnu )?lesser general public @license#3.0
lgpl-2.1          (?:gnu )?(?:lesser|library) general public @license#2.1
agpl-3.0          (?:gnu )?affero general public @license#3.0
gpl-3.0           (?:gnu )?general public @license#3.0
gpl-2.0           (?:gnu )?general public @license#2.0
lgpl-3.0          (?:gnu )?@lgpl#3.0
lgpl-2.1          (?:gnu )?@lgpl#2.1
agpl-3.0          (?:gnu )?@agpl#3.0
gpl-3.0           (?:gnu )?@gpl#3.0
gpl-2.0           (?:gnu )?@gpl#2.0
gpl-3.0           (?:gnu )?@gplv3
gpl-2.0           (?:gnu )?@gplv2
gfdl-1.3          (?:gnu )?free documentation @license#1.3
apache-2.0        apache(?: software)? @license#2.0
apache-2.0        apache#2.0 @license
apache-1.1        apache(?: software)? @license#1.1
mpl-2.0           mozilla public @license#2.0
mpl-1.1           mozilla public @license#1.1
epl-2.0           eclipse public @license#2.0
epl-1.0           eclipse public @license#1.0
eupl-1.2          european union public @license#1.2
cddl-1.0          common development and distribution @license#1.0
osl-3.0           open software @license#3.0
afl-3.0           academic free @license#3.0
artistic-2.0      artistic @license#2.0
artistic-1.0      artistic @license#1.0
bsl-1.0           boost software @license(?:#1.0)?
bsl-1.1           business source @license(?:#1.1)?
sspl-1.0          server side public @license(?:#1.0)?
ofl-1.1           (?:sil )?open font @license(?:#1.1)?
odbl-1.0          (?:open data commons )?open database @license(?:#1.0)?
ogl-3.0           open government @license(?:#3.0)?
cc0-1.0           @cc0(?:#1.0)?(?: universal)?
cc-by-nc-nd-4.0   @cc by nc nd#4.0
cc-by-nc-sa-4.0   @cc by nc sa#4.0
cc-by-nc-4.0      @cc by nc#4.0
cc-by-nd-4.0      @cc by nd#4.0
cc-by-sa-4.0      @cc by sa#4.0
cc-by-sa-3.0      @cc by sa#3.0
cc-by-4.0         @cc by#4.0
cc-by-3.0         @cc by#3.0
cc-by-nc-nd       creative @commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa       creative @commons attribution non ?commercial share ?alike
cc-by-nc          creative @commons attribution non ?commercial
cc-by-nd          creative @commons attribution no ?deriv(?:ative)?s
cc-by-sa          creative @commons attribution share ?alike
cc-by             creative @commons attribution
cc-by-nc-nd       @cc by nc nd
cc-by-nc-sa       @cc by nc sa
cc-by-nc          @cc by nc
cc-by-nd          @cc by nd
cc-by-sa          @cc by sa
cc-by             @cc by
bsd-4-clause      (?:4|four) clause bsd @license
bsd-3-clause      (?:3|three) clause bsd @license
bsd-3-clause      bsd (?:3|three) clause @license
bsd-3-clause      (?:new|modified) bsd @license
bsd-2-clause      (?:2|two) clause bsd @license
bsd-2-clause      bsd (?:2|two) clause @license
bsd-2-clause      simplified bsd @license
0bsd              (?:zero clause bsd|0bsd) @license
mit-0             mit (?:0|no attribution) @license
lgpl              (?:gnu )?(?:lesser|library) general public @license
lgpl              (?:gnu )?@lgpl
agpl              (?:gnu )?affero general public @license
agpl              (?:gnu )?@agpl
gfdl              (?:gnu )?free documentation @license
gpl               (?:gnu )?general public @license
gpl               (?:gnu )?@gpl
apache            apache(?: software)? @license
mpl               mozilla public @license
epl               eclipse public @license
isc               isc @license
zlib              zlib(?: libpng)? @license
bsd               bsd(?: style)? @license
mit               (?:mit|expat|x11)(?: style)? @license
unlicense         the @unlicense
public-domain     (?:in|into|to) the public @domain
proprietary       proprietary(?: software)? @license
all-rights-reserved  all rights @reserved
"""
#: How texts speak of a license, and the confidence that they speak of their own.
FORMS = [
    (r"(?:licensed|released|distributed|redistributed|published|available|provided|shared|offered) "
     r"(?:only )?under (?:the )?(?:terms of )?(?:the )?", 0.95),
    (r"(?:subject to|governed by|covered by|in accordance with|under the terms of) (?:the )?(?:terms of the )?", 0.85),
    ("", 0.7),
]
#: Phrases that are reported at every place, whatever the rules make of it.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Rule(NamedTuple):
    """A signature in one form. Of rules whose notices lie within each other the earlier one wins."""
    place: int
    label: str
    keyword: str
    pattern: str
    confidence: float


def version(number: str) -> str:
    """Pattern of a version as words: 3.0 is written "3", "v3", "3 0" or "version 3"."""
    major, minor = number.split(".")
    return rf"(?: version)?(?: v| ){major}" + (r"(?: 0)?" if minor == "0" else f" {minor}")


def signature_rules(signatures: str = SIGNATURES) -> list[Rule]:
    """All rules in their order: identifier tags, then every form of every signature."""
    table = [line.split(None, 1) for line in signatures.strip().splitlines()]
    tags = sorted({label for label, _ in table}, key=lambda label: (-len(label), label))
    found = [(label, "@spdx license identifier " + re.sub("[-.]", " ", label), 1.0) for label in tags]
    found += [(label, form + re.sub(r"#(\d\.\d)", lambda m: version(m[1]), signature), confidence)
              for form, confidence in FORMS for label, signature in table]
    return [Rule(place, label, re.search(r"@(\w+)", pattern)[1], f"(?<= ){pattern}(?= )", confidence)
            for place, (label, pattern, confidence) in enumerate(found)]


def passages(words: Column, keywords: list[str]) -> Column:
    """Array of (at, keyword, text): each keyword with the words around it, marked with ``@``.

    ``licence`` counts as ``license``.
    """
    at = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*keywords, "licence"), i)), lambda i: i.isNotNull())

    def passage(i: Column) -> Column:
        keyword = F.regexp_replace(F.get(words, i), "^licence$", "license")
        before = F.slice(words, F.greatest(i - AROUND, F.lit(0)) + 1, F.least(i, F.lit(AROUND)))
        text = F.concat(F.lit(" "), F.array_join(F.concat(before, F.array(F.concat(F.lit("@"), keyword)),
                                                          F.slice(words, i + 2, AROUND)), " "), F.lit(" "))
        return F.struct(i.alias("at"), keyword.alias("keyword"), text.alias("text"))

    return F.transform(at, passage)


def notices_at(passage: Column, rules: Column) -> Column:
    """Array of the notices that rules find at one keyword, with their first and last word."""
    def notice(rule: Column) -> Column:
        parts = F.split(F.regexp_substr(passage["text"], rule["pattern"]), "@")
        blanks = lambda text: F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))
        return F.struct((passage["at"] - blanks(parts[0])).alias("first"), (passage["at"] + blanks(parts[1])).alias("last"),
                        rule["place"].alias("place"), rule["label"].alias("label"), rule["confidence"].alias("confidence"))

    return F.transform(F.filter(rules, lambda rule: (rule["keyword"] == passage["keyword"])
                                & F.regexp_like(passage["text"], rule["pattern"])), notice)


def without_contained(found: Column) -> Column:
    """Drop notices that lie within one of an earlier rule; ``found`` has one array per keyword.

    Notices can only meet if their keywords are near, so each is compared with its neighbours.
    """
    def stands(notice: Column, near: Column) -> Column:
        return ~F.exists(near, lambda other: (other["place"] < notice["place"]) & (other["first"] <= notice["first"])
                         & (other["last"] >= notice["last"]))

    return F.flatten(F.transform(found, lambda own, k: let(
        F.flatten(F.slice(found, F.greatest(k - AROUND, F.lit(0)) + 1, 2 * AROUND + 1)),
        lambda near: F.filter(own, lambda notice: stands(notice, near)))))


def license_notices(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Notices of every row of ``docs`` (doc_id, text); other columns are ignored.

    ``n_words``; ``phrases``, the places of the plain phrases (first, label); ``notices``, what the rules
    found (first and last word, label, confidence), without those inside a notice of an earlier rule.
    Null and empty texts have no words and no notices. Repeated rows and ids come back as often as given.
    """
    rules = rules or signature_rules()
    keywords = sorted({rule.keyword for rule in rules})
    table = F.from_json(F.lit(json.dumps([rule._asdict() for rule in rules])),
                        "array<struct<place int, label string, keyword string, pattern string, confidence double>>")
    text = whole("text")
    has_keyword = text.rlike(rf"(?i)(?<![^{BETWEEN}])(?:{'|'.join(keywords)}|licence)(?![^{BETWEEN}])")
    words = F.filter(F.split(lower_ascii(text), f"[{BETWEEN}]+"), lambda word: word != "")

    def phrases(words: Column, around: Column) -> Column:
        def label(passage: Column) -> Column:
            ends = [(phrase.rpartition(" ")[0].split(), label) for phrase, label in PHRASES.items()]
            stands = lambda before: reduce(Column.__and__, [F.get(words, passage["at"] - len(before) + k) == word
                                                            for k, word in enumerate(before)])
            return F.coalesce(*[F.when(stands(before), F.struct((passage["at"] - len(before)).alias("first"),
                                                                F.lit(label).alias("label"))) for before, label in ends])
        return F.filter(F.transform(F.filter(around, lambda p: F.get(words, p["at"]) == "license"), label),
                        lambda place: place.isNotNull())

    def all_notices(words: Column) -> Column:
        return let(passages(words, keywords), lambda around: F.struct(
            phrases(words, around).alias("phrases"),
            let(F.transform(around, lambda p: notices_at(p, table)), without_contained).alias("notices")))

    return docs.select("doc_id", F.regexp_count(text, F.lit(f"[^{BETWEEN}]+")).cast("long").alias("n_words"),
                       F.when(has_keyword, let(words, all_notices)).alias("found")).select(
        "doc_id", "n_words", *[F.coalesce(f"found.{name}", F.array()).alias(name) for name in ("phrases", "notices")])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Labels and places of license notices for every row of ``documents``.

    ``score`` is the confidence of the surest notice, 0 without one.
    """
    found = license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").cast("long").alias("first_word"),
        F.array_max("phrases.first").cast("long").alias("last_word"),
        labels("phrases.label").alias("base_labels"), labels("phrases.label", "notices.label").alias("labels"),
        F.coalesce(F.array_max("notices.confidence"), F.lit(0.0)).alias("score"))
