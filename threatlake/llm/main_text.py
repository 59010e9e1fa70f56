"""The main text of web pages: the best-scoring contiguous region of words and tags.

Words score by the element they stand in and tags by their name, with weights counted from pages
that mark their own content with ``article`` or ``main``. One pass over a page finds the region
with the highest sum. Tags cost something, so menus and link lists fall outside.

Classes, ids and roles count too: words in elements that marked pages have outside their content score
below zero, and leave the region where they stand inside it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.llm.storage import stored
from threatlake.llm.texts import SPACES

#: Elements whose content is never text of the page. The first run on to the end of a page if they stay open.
HIDDEN = "script|style|title|noscript|textarea|iframe"
HIDDEN_IF_CLOSED = "template|select|option|button|svg|object"
#: What a tag holds after its name: quotes only open a value right after an equals sign.
REST = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})(?=[\s/>]){REST}>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<closed>{HIDDEN_IF_CLOSED})(?=[\s/>]){REST}(?<!/)>.*?</(?P=closed)\s*>"
    rf"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>{REST})>|<[!?/][^>]*>", re.S | re.I)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
#: Elements that hold others; words are told apart by the innermost of them.
HOLDERS = set("article main section div nav aside footer header form ul ol dl table figure blockquote body".split())
ASIDE = {"nav", "aside", "footer", "form"}
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: What is known of classes before any page is read: those made of these words only, one of the first list at
#: least, start as if PRIOR_WORDS words had been seen in them outside of content.
BESIDE = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
             "disqus footer menu nav navbar navigation newsletter notice popup promo related respond share sharing sidebar "
             "social sponsor sponsored subscribe widget".split())
NEUTRAL = set("area bar block box container content footer header inner item left list main page reader right section "
              "site top user wrap wrapper".split())
PRIOR_WORDS = 20
#: Log odds from which a class tells content from the rest; those around both kinds of words say nothing.
CLEAR = 1.5
#: A class counts if it holds so large a part of all words of marked pages. That bounds the table of weights.
LEAST_PART = 1e-5
WORD = re.compile(r"[^\x20\x09-\x0D]+")
CONTENT = {"article", "main"}
NAMES = INLINE | HOLDERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody pre hr html address caption".split())


def classes_of(rest: str) -> tuple[str, ...]:
    """Names in the class, id and role of a tag."""
    return tuple(name for found in NAMED.finditer(rest) for name in (found[1] or found[2] or found[3] or "").lower().split())


def tokens(page: str) -> Iterator[tuple[str, str, str, bool, tuple[str, ...]]]:
    """kind ("text" or "tag"), name of the tag or of the holder, raw text, whether in content, and classes around it.

    The name of words in elements beside the article starts with "aside". Classes are those of all open
    holders, the innermost first. Unclosed elements end with the one that holds them.
    """
    open_: list[tuple[str, bool, bool, tuple[str, ...]]] = [("body", False, False, ())]
    at = 0
    for found in [*TOKEN.finditer(page), None]:
        text = page[at:found.start() if found else len(page)]
        holder, aside, content, classes = open_[-1]
        if text:
            yield "text", f"aside {holder}" if aside else holder, text, content and not aside, classes
        if not found:
            return
        at = found.end()
        if not (name := (found["name"] or "").lower()):
            continue
        if name in HOLDERS or name == "head":
            if found["close"]:
                depth = next((d for d in range(len(open_) - 1, 0, -1) if open_[d][0] == name), None)
                if depth:
                    del open_[depth:]
            elif name != "body":
                own = name in ASIDE or name == "head" or name == "header" and not content
                open_.append((name, aside or own, content or name in CONTENT, classes_of(found["rest"]) + classes))
        yield "tag", name if name in NAMES else "other", "", open_[-1][2] and not open_[-1][1], ()


def stands_beside(name: str) -> bool:
    """Whether a class names a part beside the article, as far as its own words tell."""
    parts = set(re.split(r"[-_]+", name))
    return bool(parts & BESIDE) and parts <= BESIDE | NEUTRAL


def weigh(counts: dict[tuple[str, str, bool], int]) -> dict[tuple[str, str], float]:
    """Weights from how often words and tags stood in marked content and outside.

    A kind of words that no page shows counts as content, or not if it stands aside. A tag never
    scores above zero. Classes without clear odds get no weight.
    """
    weights = {}
    for kind, name in {key[:2] for key, n in counts.items() if n}:
        outside = counts.get((kind, name, False), 0) + (PRIOR_WORDS if kind == "class" and stands_beside(name) else 0)
        odds = log((counts.get((kind, name, True), 0) + 1) / (outside + 1))
        if kind != "class" or abs(odds) > CLEAR:
            weights[kind, name] = min(odds, -0.05) if kind == "tag" else odds
    return weights


def word_weight(name: str, classes: tuple[str, ...], weights: dict[tuple[str, str], float]) -> float:
    """Score of a word: by the innermost class that tells, else by its holder."""
    if name.startswith("aside"):
        return min(weights.get(("text", name), -1.0), -0.05)
    for one in classes:
        if ("class", one) in weights:
            return weights["class", one]
        if stands_beside(one):  # in no marked page, or hardly
            return -log(PRIOR_WORDS + 1)
    return weights.get(("text", name), 1.0)


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and end of the contiguous part with the highest sum; an empty one if none is above zero."""
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for at, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, region = total, (start, at + 1)
    return region


def main_text(page: str | None, weights: dict[tuple[str, str], float]) -> str:
    """Blocks of the best region, joined by line feeds; empty if no region scores above zero."""
    parts = list(tokens(page or ""))
    of_words = [word_weight(name, classes, weights) if kind == "text" else 0.0 for kind, name, _, _, classes in parts]
    scores = [weights.get((kind, name), -0.05) if kind == "tag" else weight * len(WORD.findall(text))
              for (kind, name, text, _, _), weight in zip(parts, of_words)]
    region = slice(*best_region(scores))
    blocks = [""]
    for (kind, name, text, _, _), weight in zip(parts[region], of_words[region]):
        if kind == "text":
            blocks[-1] += html.unescape(text) if weight >= 0 else ""
        elif name == "br":
            blocks[-1] += " "
        elif name not in INLINE:
            blocks.append("")
    return "\n".join(filter(None, (re.sub(SPACES, " ", b).strip(" ") for b in blocks)))


def learn_weights(pages: DataFrame) -> dict[tuple[str, str], float]:
    """Weights from all ``pages`` (html) that mark their content.

    Only classes with a fair part of all words come to the driver, so the table stays small.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for page in batch["html"].to_pylist():
                for kind, name, text, content, classes in tokens(page):
                    size = len(WORD.findall(text)) if kind == "text" else 1
                    for one in set(classes):
                        counts["class", one, content] += size
                    if not classes or name.startswith("aside"):
                        counts[kind, name, content] += size
                    counts["all", "", True] += size
            yield pa.RecordBatch.from_pylist([dict(kind=k, name=n, content=c, n=v) for (k, n, c), v in counts.items()],
                                             pa.schema([("kind", pa.string()), ("name", pa.string()),
                                                        ("content", pa.bool_()), ("n", pa.int64())]))

    marked = pages.select("html").where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    counts = stored(marked.mapInArrow(count, "kind string, name string, content boolean, n long")
                    .groupBy("kind", "name", "content").agg(F.sum("n").alias("n")), "tag-counts")
    words = counts.where("kind = 'all'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rows = counts.where((F.col("kind") != "all") & ((F.col("kind") != "class") | (F.col("n") >= LEAST_PART * words))).collect()
    return weigh({(r["kind"], r["name"], r["content"]): r["n"] for r in rows})


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    A null or empty page, or one without main text, has an empty text.
    """
    weights = learn_weights(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, weights) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extracted(spark.read.parquet(f"{folder}/pages.parquet"))
