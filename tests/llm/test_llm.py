"""Corpus operators against brute force, on rows made up for the tests.

The rows hold nulls, empty and blank texts, repeated rows and ids, ties and extra columns.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import combinations
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from threatlake.llm import (digest_index, host_rules, katz, main_text, mixing, near_duplicates,
                            pieces, quality_gam, shards, shared_lines)

SCHEMA = "doc_id long, text string, source string, digest string, shard int"
LINE = "A line of more than forty characters that stands everywhere"
BASE = " ".join(f"word{i}" for i in range(100))
TEXTS = [None, "", " \n\t", "Same Text", "same text", "SAME TEXT", "Ünlike", "ünlike", "one two three",
         BASE, BASE.replace("word50", "other"), BASE.replace("word20", "x").replace("word70", "y"), BASE + " more",
         *(f"{i}\n {LINE} \nend {i}" for i in range(6)), "a b c " * 40, "long " + "x" * 50_000]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(docs):
    """Also a repeated row, a repeated id with another text, and a null id."""
    return docs.union(docs.where("doc_id = 3")).union(
        docs.sparkSession.createDataFrame([(3, "another", "s1", "", 0), (None, "no id", None, "", 0)], SCHEMA))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_digest_index_keeps_the_largest_id_and_remembers_texts(spark, docs, tmp_path):
    index = digest_index.DigestIndex(spark, str(tmp_path / "index"), 2)
    found = {r["doc_id"]: r for r in index.admit(docs).collect()}
    for i, text in enumerate(TEXTS):
        same = [k for k, t in enumerate(TEXTS) if lower(t) == lower(text)]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))
        assert found[i]["digest"] == hashlib.sha256(lower(text).encode()).hexdigest()
    later = digest_index.DigestIndex(spark, str(tmp_path / "index"), 2).admit(
        spark.createDataFrame([(99, "SAME text"), (100, "new")], "doc_id long, text string"))
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in later.collect()} == {(99, 5, False), (100, 100, True)}


def test_exact_copies_go_with_all_columns_kept(spark, odd, empty, tmp_path):
    left = digest_index.without_copies(odd, digest_index.DigestIndex(spark, str(tmp_path / "index"), 2))
    assert left.columns == odd.columns
    texts = [lower(r["text"]) for r in left.collect()]
    assert sorted(texts) == sorted({lower(r["text"]) for r in odd.collect()})
    assert digest_index.without_copies(empty, digest_index.DigestIndex(spark, str(tmp_path / "b"), 2)).count() == 0


def test_shards_are_contiguous_gapless_and_even(spark, empty):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 50 + 8).alias("size"))
    found = shards.balanced_shards(rows, ["doc_id"], "size", 7).orderBy("doc_id").collect()
    assert [r["shard"] for r in found] == sorted(r["shard"] for r in found)
    sizes = Counter()
    for shard in range(7):
        own = [r for r in found if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        sizes[shard] = sum(r["size"] for r in own)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 58
    assert shards.balanced_shards(empty.selectExpr("doc_id", "1L AS size"), ["doc_id"], "size", 7).count() == 0


def test_rule_measures_equal_brute_force(odd, empty):
    for r in host_rules.host_rule_verdicts(odd.withColumn("source", F.col("text"))).collect():
        text = r["source"] or ""
        ws, lines = words(text), [line for line in text.split("\n") if words(line)]
        windows = Counter(zip(ws, ws[1:], ws[2:]))
        covered = {i + k for i in range(len(ws) - 2) if windows[tuple(ws[i:i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(ws), sum(map(len, ws)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(ws) < 50 or 2 * len(covered) > len(ws))
    assert host_rules.host_rule_verdicts(empty).count() == 0


def test_small_hosts_are_judged_by_the_common_rate(spark):
    rows = [("bad", True)] * 300 + [("good", False)] * 3000 + [("fine", False)] * 3000 + [("tiny", True)]
    rates = {r["host"]: r["rate"] for r in host_rules.host_rates(
        spark.createDataFrame(rows, "source string, failed boolean")).collect()}
    assert rates["bad"] > 0.9 > 0.75 > rates["tiny"] > rates["good"]


def test_shared_lines_stay_in_the_largest_document(docs, empty):
    found = {r["doc_id"]: r for r in shared_lines.without_shared_lines(
        docs, shared_lines.shared_line_bitmaps(docs)).collect()}
    holders = [i for i, t in enumerate(TEXTS) if LINE in (t or "")]
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [x for x in lines if LINE not in x or i == max(holders)]
        assert (found[i]["n_lines"], found[i]["n_dropped"], found[i]["text"]) == (
            len(lines), len(lines) - len(kept), "\n".join(kept))
    assert shared_lines.without_shared_lines(empty, shared_lines.shared_line_bitmaps(empty)).count() == 0


@pytest.mark.parametrize("ranges", [1, 7])
def test_lines_that_go_on_over_ranges(spark, ranges):
    """One line in all documents, others in up to nine, repeated rows, repeated lines and rows without an id."""
    line = lambda k: f"  Line {k} " + "x" * 40
    texts = {i: "\n".join([line("all"), *(line(k) for k in range(60) if i % 60 in range(k, k + k % 10)), "short", line("all")])
             for i in range(120)}
    rows = [*texts.items(), *list(texts.items())[:5], (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    holders: dict[str, set[int]] = {}
    for i, text in texts.items():
        for x in text.split("\n"):
            holders.setdefault(x, set()).add(i)
    kept = lambda i, text: "\n".join(x for x in text.split("\n") if i is None or x == "short" or len(holders[x]) < 5
                                     or i == max(holders[x]))
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = shared_lines.without_shared_lines(docs, shared_lines.shared_line_bitmaps(docs)).select("doc_id", "text").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert Counter(map(tuple, found)) == Counter((i, kept(i, text)) for i, text in rows)


def test_near_duplicates_equal_brute_force(docs, odd, empty):
    sets = {i: {tuple(ws[k:k + 5]) for k in range(max(1, len(ws) - 4))} if (ws := words(lower(t))) else set()
            for i, t in enumerate(TEXTS)}
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: (len(sets[i]), c, c == i) for i, c in component.items()} == {
        i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()}
    assert near_duplicates.near_duplicates(odd).count() == odd.count()
    assert near_duplicates.without_near_duplicates(empty).columns == empty.columns


def test_copies_with_a_similarity_of_four_fifths_go(spark):
    texts = [BASE, BASE.replace("word20", "x").replace("word70", "y")]  # 86 of 106 shingles in common
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["doc_id"] for r in near_duplicates.without_near_duplicates(docs).collect()] == [0]
    assert (1 - 0.8 ** near_duplicates.ROWS) ** near_duplicates.BANDS < 1e-6


def test_texts_that_share_an_id_are_judged_apart(spark):
    """Id 3 has a near copy of text 1 and a text without any."""
    rows = [(1, BASE), (3, BASE + " more"), (3, "nothing like it anywhere else"), (4, "nothing like it anywhere else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["n_shingles"]): (r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {(1, 96): (1, True), (3, 97): (1, False), (3, 1): (3, True), (4, 1): (3, False)}
    assert sorted(map(tuple, near_duplicates.without_near_duplicates(docs).collect())) == [rows[0], rows[2]]


@pytest.mark.parametrize("width", [1, 20, 60])
def test_large_groups_are_compared_in_blocks(spark, width):
    """Nodes are near if they are neighbours and no multiple of ``width`` lies between them."""
    rows = spark.range(60).selectExpr("7L AS grp", "id AS node", "60L AS n", "cast(cast(id AS string) AS binary) AS c")
    near = lambda values: np.array([[abs(int(a) - int(b)) < 2 and int(a) // width == int(b) // width for b in values]
                                    for a in values])
    found = {r["node"]: r["component"] for r in near_duplicates.groups_within(rows, "c", near, most=8, shared=4).collect()}
    assert {i: found.get(i, i) for i in range(60)} == {i: i // width * width for i in range(60)}


def test_mix_meets_targets_and_repeats_itself(spark, odd, empty):
    sizes = spark.range(6000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 3 > 0 THEN 'a' WHEN id % 2 = 0 THEN 'b' END AS source", "id % 97 AS size")
    taken = mixing.taken_copies(sizes, mixing.sampling_rule(sizes)).selectExpr(
        "doc_id", "source", "taken_copies", "target", "size * taken_copies AS taken").cache()
    by_source = taken.groupBy("source").agg(F.sum("taken").alias("got"), F.max("target").alias("target")).collect()
    assert all(abs(r["got"] - r["target"]) <= 100 for r in by_source)
    assert sum(r["target"] for r in by_source) == pytest.approx(1.5 * sizes.agg(F.sum("size")).first()[0])
    assert taken.agg(F.max("taken_copies")).first()[0] <= 2
    again = mixing.taken_copies(sizes, mixing.sampling_rule(sizes)).where("taken_copies > 0")
    assert again.select("doc_id").exceptAll(taken.where("taken_copies > 0").select("doc_id")).count() == 0
    assert mixing.mixed(odd).columns == odd.columns
    assert mixing.mixed(empty).count() == 0


def test_documents_are_drawn_by_chances_of_their_own(spark):
    """The chances solve their equation, and one walk through the ranks takes the same documents."""
    sizes = spark.range(900).selectExpr(
        "id AS doc_id", "CASE WHEN id % 3 > 0 THEN 'a' WHEN id % 2 = 0 THEN 'b' END AS source",
        "CASE WHEN id % 100 = 7 THEN 5000 ELSE id % 41 END AS size")
    rule = mixing.sampling_rule(sizes, near=0.0)
    assert rule.where("scale > 0").count() > 0
    rows = mixing.taken_copies(sizes, rule).collect()
    for source in {r["source"] for r in rows}:
        own = sorted((r for r in rows if r["source"] == source), key=lambda r: r["rank"])
        missing = own[0]["target"] - own[0]["copies"] * own[0]["source_size"]
        assert sum(r["chance"] * r["size"] for r in own) == pytest.approx(missing, abs=1e-6)
        assert all(r["chance"] == pytest.approx(min(1, r["scale"] * r["size"] ** 0.5)) for r in own)
        for r in own:
            takes = 0 < r["size"] <= missing
            assert r["taken_copies"] == r["copies"] + takes
            missing -= takes * r["size"]


def test_quality_model_learns_an_interaction():
    x = np.random.default_rng(1).random((4000, 3)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_gam.fit(x[:3000], y[:3000])
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.95
    assert np.allclose(quality_gam.fit(x[:0], y[:0]).score(x[:2]), 0.5)


def test_quality_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scored = quality_gam.document_quality(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right, all_ = scored.agg(F.count_if(F.expr("predicted = quality")), F.count("*")).first()
    assert right > 0.97 * all_


def test_quality_of_odd_rows(spark, odd, empty):
    labels = spark.createDataFrame([(1, 1), (1, None), (9, 0), (500, 1)], "doc_id long, quality int")
    assert quality_gam.scored(odd, quality_gam.train(odd, labels)).where("score between 0 and 1").count() == odd.count()
    assert quality_gam.good_documents(empty, labels).count() == 0


def test_language_model_scores(docs, odd, empty):
    found = {r["doc_id"]: r for r in katz.text_scores(docs).collect()}
    tokens = {i: [*words(lower(t)), None] for i, t in enumerate(TEXTS)}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(t for i, ts in tokens.items() if not held_out[i] for t in ts)
    space = sum(counts.values()) + len(counts) + 1
    for i, ts in tokens.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"]) == (held_out[i], len(ts), sum(counts[t] > 0 for t in ts))
        assert r["base_score"] == pytest.approx(sum(log10((counts[t] + 1) / space) for t in ts))
        assert r["score"] < 0
    assert katz.text_scores(odd).count() == odd.count()
    assert katz.text_scores(empty).count() == 0


def test_pairs_of_rare_words_count(spark):
    """Scores equal those of a model of all pairs, also of words with less than one in 65,000 tokens."""
    texts = ["fill " * 150_000, *(f"rare{i % 40} next{i % 40} fill w{i % 7} w{i % 5} only{i}" for i in range(60))]
    found = {r["doc_id"]: r["score"] for r in katz.text_scores(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()}
    tokens = {i: [*words(t), None] for i, t in enumerate(texts)}
    learnt = [ts for i, ts in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    single, pairs = Counter(t for ts in learnt for t in ts), Counter(p for ts in learnt for p in zip(["", *ts], ts))
    space = sum(single.values()) + len(single) + 1
    factor = [*katz.discounts(np.array([sum(n == c for n in pairs.values()) for c in range(1, 7)], float)), 1]

    def probability(before: str, word: str | None) -> float:
        after = {w: n for (b, w), n in pairs.items() if b == before}
        total = sum(after.values()) + 1
        if word in after:
            return factor[min(after[word], 6) - 1] * after[word] / total
        left = 1 - sum(factor[min(n, 6) - 1] * n for n in after.values()) / total
        return left / (1 - sum((single[w] + 1) / space for w in after)) * (single[word] + 1) / space

    for i in range(1, len(texts)):
        assert found[i] == pytest.approx(sum(log10(probability(*p)) for p in zip(["", *tokens[i]], tokens[i])))


def test_frequent_pairs_are_counted_before_they_are_sent(spark):
    docs = spark.createDataFrame([(i, "to be " * 5000) for i in range(4)], "doc_id long, text string").selectExpr(
        "*", "true AS learn").coalesce(1)
    rows = katz.dealt(docs, katz.Words(katz.word_counts(docs)), 3).collect()
    assert sum(len(r["word"]) // 2 for r in rows) == 4  # start to, to be, be to, be end
    assert sum(np.frombuffer(r["n"], np.uint32).sum() for r in rows) == 4 * 10_001
    assert sum(len(r["owner"]) // 2 for r in rows) == 4 * 4


@pytest.mark.parametrize("merged", [True, False])
def test_pieces_equal_the_library(merged):
    import sentencepiece
    proto = pieces.sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto.ParseFromString(file.read())
    if not merged:
        proto.trainer_spec.model_type = 1
        for piece in proto.pieces:  # the library adds scores up in single precision
            piece.score = max(piece.score, -32_000)
    model = proto.SerializeToString()
    coder, library = pieces.PieceCoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in [*filter(None, TEXTS), "  two  blanks ", "漢字 é 😀", "<s> \r\n\t x", "aaaaaaa", "thethethe"]:
        assert coder.encode(text) == library.encode(text)
        assert coder.decode(coder.encode(text)) == text


def test_pieces_of_odd_rows(spark, odd, empty):
    model = pieces.read_model(spark, None)
    assert pieces.encoded(odd, model).where("round_trip").count() == odd.count()
    assert pieces.encoded(empty, model).count() == 0


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>
        <div class="ad">Buy this now</div><article><h1>Big &amp; small</h1><p>First   <b>bold</b><br>words here
        <p>Second</p><aside>See also</aside><form><label>Your mail</label></form></article>
        <div class="comments"><p>Nice article, thank you so much for it</p></div><footer>&copy; site</footer></body>"""
    rows = [(1, "u", page), (1, None, page), (2, "u", None), (3, "u", ""), (4, "u", "<nav>menu</nav>"), (5, "u", "just words")]
    found = main_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    article = "Big & small\nFirst bold words here\nSecond"
    assert [r["text"] for r in found] == [article, article, "", "", "", "just words"]
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def extract(spark, *pages: str | None) -> list[str]:
    rows = [(i, None, page, "clash") for i, page in enumerate(pages)]
    found = main_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_odd_markup_costs_no_text(spark):
    """Quotes within values, self-closed and unclosed elements, and classes that only sound like adverts."""
    long = "<p>" + "many words " * 200_000 + "</p>"
    assert extract(
        spark, "<article><p class=it's>first words</p><p title=\"a>b\">second</p></article>",
        "<article><p>before</p><svg viewBox='0'/><p>after</p><svg><text>drawn</text></svg></article>",
        "<article><p>one</p><option>two<p>three</p></article>",
        '<article><p>plain text here</p><div class="social-history"><p>how people lived</p></div></article>',
        f"<nav>menu</nav><article>{long}</article>", "<article></article>") == [
        "first words\nsecond", "before\nafter", "one\ntwo\nthree",
        "plain text here\nhow people lived", ("many words " * 200_000).strip(), ""]


def test_classes_are_learnt_from_marked_pages(spark):
    """Marked pages have boxes of class x7 outside of their article and y7 inside; an unmarked page has both."""
    marked = "<div class=x7>" + "buy now " * 20 + "</div><article><div class='y7 z'><p>" + "good words " * 30 + "</p></div></article>"
    plain = "<div class=y7><p>The story begins here.</p><div class='x7'>Buy more</div><p>And it ends here.</p></div>"
    assert extract(spark, *[marked] * 5, plain)[-1] == "The story begins here.\nAnd it ends here."
    shop = "<article><div class=banner><p>" + "banners through the ages " * 20 + "</p></div></article>"
    assert extract(spark, *[shop] * 9)[0].startswith("banners through")


def test_no_region_scores_higher():
    rng = np.random.default_rng(4)
    for _ in range(300):
        scores = rng.integers(-5, 5, rng.integers(0, 15)).astype(float).tolist()
        start, end = main_text.best_region(scores)
        assert sum(scores[start:end]) == max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)), default=0)


def test_no_pages(spark):
    assert main_text.extracted(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
