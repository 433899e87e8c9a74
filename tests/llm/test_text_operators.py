"""Each operator against a plain version of its rule, on small rows made up here, odd ones included."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flightgauge.llm import (
    byte_bpe, components, decontamination, html_text, language_id, line_dedup, passages, quality, simhash,
    token_counts, topk,
)
from flightgauge.llm.pretokens import PATTERN
from flightgauge.llm.texts import bounded_sample

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, score string, n_words string"
RANDOM = np.random.default_rng(5)
WORDS = ["".join(RANDOM.choice(list("abcdefghijklmnop"), 6)) for _ in range(3000)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choice(WORDS, words))


def make(spark, texts, ids=None):
    """Documents with extra columns whose names clash with the operators' own."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", f"s{k % 4}", 1, "x", "y") for k, (i, t) in enumerate(zip(ids, texts))],
                                 SCHEMA).repartition(3)


ODD = [None, "", " \n ", "a", "!?", "Ünï çödé 漢字 🙂", "don't <|endoftext|> we'll  x\n\n y", "word " * 3000,
       "x" * 5000, "a b\tc", "The same.", "The same."]


def test_tokens_match_the_library_and_decode(spark):
    found = byte_bpe.encode_and_decode(make(spark, ODD)).collect()
    path = byte_bpe.vocabulary_path("byte_bpe_50k.tiktoken", None)
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.load(path).ranks, special_tokens={})
    assert len(found) == len(ODD)
    for r in found:
        text = ODD[r["doc_id"]] or ""
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == own.encode_ordinary(text)
        assert bytes(r["decoded"]).decode() == text and r["n_tokens"] == len(r["token_ids"]) // 4


def test_every_prefix_has_the_library_count(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    texts = [t for t in ODD if t is None or len(t) < 100]
    stored = token_counts.prefix_counts(make(spark, texts)).select(
        "doc_id", "prefix_tokens", token_counts.tokens_of_prefix(3).alias("three"),
        token_counts.longest_prefix(2).alias("fits")).collect()
    for r in stored:
        text = texts[r["doc_id"]] or ""
        want = [count(text[:i]) for i in range(len(text) + 1)]
        assert r["prefix_tokens"] == want and r["three"] == want[min(3, len(text))]
        assert r["fits"] == max(i for i, n in enumerate(want) if n <= 2)
    totals = token_counts.token_totals(make(spark, ODD), 1024).collect()
    assert all(r["n_tokens"] == count(ODD[r["doc_id"]] or "") for r in totals)


def test_benchmark_windows(spark, monkeypatch):
    item, short = prose(30), "alpha BETA gamma"
    texts = [*ODD, f"{prose(20)} {item.upper()}! {prose(20)}", f"{prose(400)} alpha, beta... gamma", " ".join(item.split()[:12])]
    tests = spark.createDataFrame([(7, item), (10, short), (None, short), (11, None), (12, "")], "item_id int, text string")
    for block in (decontamination.BLOCK_BYTES, 10):  # in one block, and in many
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = {r["doc_id"]: r for r in decontamination.find_contamination(make(spark, texts), tests)
                 .withColumn("n_hit", decontamination.hit_words()).withColumn("bad", decontamination.is_contaminated())
                 .collect()}
        n = len(ODD)
        assert [found[n + i]["n_hit"] for i in range(3)] == [30, 3, 0]
        assert found[n]["hit_items"] == ["7"] and found[n + 1]["hit_items"] == ["", "10"]
        assert found[n]["bad"] and not found[n + 1]["bad"] and found[0]["n_words"] == 0 and not found[0]["bad"]
    monkeypatch.undo()
    kept = decontamination.remove_contaminated(make(spark, texts), tests)
    assert kept.columns == make(spark, texts).columns and kept.count() == len(texts) - 1
    cut = {r["doc_id"]: r["text"] for r in decontamination.remove_spans(make(spark, texts), tests).collect()}
    assert item.split()[3].upper() not in cut[len(ODD)] and cut[0] is None


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    base = [prose(400) for _ in range(20)]
    texts = [*ODD, *base, *(b.replace(b.split()[9], "changed", 1) for b in base), *base[:5]]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    found = simhash.near_duplicates(make(spark, texts)).collect()
    assert {r["doc_id"]: (r["simhash"] % 2**64, r["component_id"]) for r in found} == dict(
        enumerate(zip(prints, group)))
    kept = simhash.keep_one_each(make(spark, [*texts, "no id"], [*range(len(texts)), None])).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted(set(group))
    assert sum(r["doc_id"] is None for r in kept) == 1


def test_components_of_a_long_chain(spark):
    links = spark.range(700).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components.connected_components(links.union(spark.createDataFrame([(9000, 9001), (5, 5)], links.schema)))
    assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(701)] + [(9000, 9000), (9001, 9000)]


def test_languages(spark):
    # Two made-up languages with alphabets that overlap.
    speak = lambda letters: " ".join("".join(RANDOM.choice(list(letters), 5)) for _ in range(60))
    texts = [speak("aeioubcd") if i % 2 else speak("aeiouxyz") for i in range(120)]
    docs = make(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "one").otherwise("two"))
    profiles = language_id.learn(docs.where("doc_id < 80"))
    found = {r["doc_id"]: r for r in language_id.identify(docs, profiles).collect()}
    assert all(r["lang_pred"] == ("one" if i % 2 else "two") and 0 <= r["score"] <= 1 for i, r in found.items())
    odd = {r["doc_id"]: r for r in language_id.identify(make(spark, ODD), profiles).collect()}
    assert [odd[i]["lang_pred"] for i in (0, 1, 2, 4)] == ["und"] * 4 and odd[3]["lang_pred"] != "und"
    nothing = language_id.learn(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_lines_on_many_sites(spark):
    notice, local = "All rights reserved by the publisher.", "This line is on a few sites only."
    rows = [(i, f"{prose(8)}\n{notice}\nOk.\n\n{local if i < 8 else prose(9)}", f"site{i % 16}") for i in range(60)]
    rows += [(100, None, "site1"), (101, "", None), (102, notice, None), (102, notice, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(4)
    for sites, gone in ((16, True), (17, False)):
        found = {r["doc_id"]: r for r in line_dedup.remove_spread_lines(docs, min_sites=sites).collect()}
        assert notice in found[0]["text"] and (notice not in found[1]["text"]) == gone
        assert "Ok." in found[0]["text"] and ("Ok." not in found[1]["text"]) == gone
        assert local in found[1]["text"] and "\n\n" in found[1]["text"]
        assert found[100]["text"] is None and found[101]["text"] == "" and found[102]["text"] == ("" if gone else notice)


def test_repeated_passages(spark):
    shared, near = prose(55), prose(80).split()
    changed = [*near[:40], "inserted", *near[40:]]
    texts = [*ODD[:9], f"{prose(200)} {shared} {prose(100)}", f"{prose(40)} {shared.upper()}, {prose(300)}",
             f"{prose(90)} {' '.join(near)} {prose(50)}", f"{' '.join(changed)} {prose(70)}", prose(300), prose(60),
             f"{prose(100)} {' '.join(shared.split()[:30])} {prose(100)}"]
    copy = prose(70)
    found = {r["doc_id"]: r for r in passages.repeated_passages(make(spark, [*texts, copy, copy])).collect()}
    assert set(found) == {9, 10, 11, 12, 16, 17}
    assert found[9]["other_id"] == 10 and found[9]["ranges"][0].asDict() == {"start": 200, "end": 255}
    assert found[11]["n_repeated"] >= 76 and found[16]["n_repeated"] == 70


def test_page_text(spark):
    page = """<html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body class="has-sidebar">
      <header>Site</header><nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Head &amp; line</h1><p>First <b>par</b>agraph.<p>Short.<aside>Ad</aside><p>Caf&eacute;&nbsp;1 &lt; 2
      <form>Mail <input></form><div id="comments"><p>A reader says</p></div></article><footer>End</footer></body></html>"""
    plain = f"<div class=menu>Home</div><p>{'Long text here. ' * 9}</p><p>Tail.</p><footer>x</footer>"
    texts = [page, plain, None, "", "<p>cut off <a hre", "just text", "<nav>only menu</nav>"]
    found = {r["doc_id"]: r for r in html_text.extract_text(make(spark, texts), "text", keep=["doc_id"]).collect()}
    assert [found[i]["text"] for i in range(7)] == [
        "Head & line First paragraph. Short. Café 1 < 2", "Long text here. " * 9 + "Tail.", "", "", "cut off", "just text", ""]
    assert found[0]["n_chars"] == len(found[0]["text"])


def test_quality_is_learned_from_document_labels(spark):
    # Bad documents hold one noisy passage among good ones.
    noise = " | ".join(prose(60).split())
    texts = [prose(150) + ("" if i % 3 else f" {noise} ") + prose(150) for i in range(240)]
    docs = make(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(161, None), (None, 1)],
                                   "doc_id bigint, quality int")
    found = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.learn(docs, labels)).collect()}
    assert len(found) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= 0.5) == (i % 3 > 0) for i in range(160, 240)]) > 0.95
    alike = quality.learn(docs, labels.where("quality = 1"))
    assert len({round(r["score"], 6) for r in quality.score(docs, alike).collect()}) == 1


@pytest.mark.parametrize("k", [3, 500])
def test_top_k_is_exact(spark, k):
    vectors = [RANDOM.normal(size=8).tolist() for _ in range(300)]
    vectors[7] = vectors[20] = vectors[40]
    rows = [*enumerate(vectors), (40, vectors[40]), (300, None), (301, [None] * 8), (302, [float("nan")] * 8),
            (303, [1.0]), (320, [0.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(5)
    kept = [(i, np.floor(np.pad(np.array(v, np.float32).astype(float), (0, 8 - len(v))) * 1024).astype(int))
            for i, v in rows if v and None not in v and v[0] == v[0]]
    want = []
    for place, (i, q) in enumerate(kept):
        if i % 20 == 0:
            best = sorted((-int(q @ v), j) for other, (j, v) in enumerate(kept) if other != place)[:k]
            want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    found = topk.top_k(df, F.col("vec_id") % 20 == 0, k)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_top_k_in_groups_of_queries(spark, monkeypatch):
    df = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos(F.col("id") * 3)).alias("embedding"))
    df = df.repartition(6).checkpoint()
    want = sorted(map(tuple, topk.top_k(df, F.lit(True), 4).collect()))
    monkeypatch.setattr(topk, "REMEMBERED", 2)
    assert len(want) == 800 and sorted(map(tuple, topk.top_k(df, F.lit(True), 4).collect())) == want


def test_quality_by_words_alone(spark):
    # Both kinds of text are alike in letters and word lengths, and share half their words.
    words = ["".join(RANDOM.choice(list("abcdefgh"), 5)) for _ in range(300)]
    texts = [" ".join(RANDOM.choice(words[:200] if i % 2 else words[100:], 150)) for i in range(400)]
    docs = make(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id int, quality int")
    found = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.learn(docs, labels)).collect()}
    assert np.mean([(found[i] >= 0.5) == i % 2 for i in range(300, 400)]) > 0.95


def test_empty_tables(spark):
    docs = make(spark, ["x"]).limit(0)
    tests = spark.createDataFrame([], "item_id int, text string")
    for found in (byte_bpe.encode(docs), token_counts.token_totals(docs, 5), simhash.near_duplicates(docs),
                  decontamination.find_contamination(docs, tests), line_dedup.remove_spread_lines(docs),
                  passages.repeated_passages(docs), html_text.extract_text(docs, "text")):
        assert found.count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert topk.top_k(vectors, F.col("vec_id") % 2 == 0).count() == 0


def test_copies_of_a_passage_beside_many_variants(spark):
    texts = []
    for _ in range(8):
        notice = prose(50).split()
        variant = " ".join([*notice[:16], "other", *notice[17:33], "names", *notice[34:]])
        texts += [f"{prose(60)} {passage} {prose(60)}" for passage in [" ".join(notice)] * 2 + [variant] * 20]
    found = {r["doc_id"]: r for r in passages.repeated_passages(make(spark, texts)).collect()}
    assert set(found) == set(range(len(texts)))
    assert all(found[i]["other_id"] == i + 1 and found[i + 1]["other_id"] == i for i in range(0, len(texts), 22))


def test_passages_linked_only_through_a_variant(spark):
    # Passages match if they differ in one word at most. One text alone links the twelve others with the last.
    texts = []
    for _ in range(6):
        notice = prose(60).split()
        changed = lambda *at, notice=notice: " ".join("changed" if i in at else word for i, word in enumerate(notice))
        texts += [f"{prose(60)} {passage} {prose(60)}"
                  for passage in [changed()] * 6 + [changed(15, 45)] * 6 + [changed(15), changed(15, 30)]]
    found = {r["doc_id"]: r["class_id"] for r in passages.repeated_passages(make(spark, texts)).collect()}
    assert found == {i: i - i % 14 for i in range(len(texts))}


def test_passage_classes_span_copies(spark):
    one, two, three = prose(60), prose(60), prose(60)
    a, d = f"{one} {prose(50)} {two}", f"{two} {prose(50)} {three}"
    texts = [a, a, f"{one} {prose(90)}", d, d, f"{prose(90)} {three}", prose(200), *[prose(80)] * 2]
    found = {r["doc_id"]: r["class_id"] for r in passages.repeated_passages(make(spark, texts)).collect()}
    assert found == {**dict.fromkeys(range(6), 0), 7: 7, 8: 7}


def test_documents_without_any_language_label_stay(spark):
    docs = make(spark, ["Some words.", None, "", "12 !?", "漢字"]).withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in found) == [(0, "und"), (4, "und")]


def test_every_occurrence_of_a_passage_counts(spark):
    shared = prose(60)
    texts = [f"{shared} {prose(80)} {shared} {prose(70)} {shared}", f"{prose(90)} {shared} {prose(40)}"]
    found = {r["doc_id"]: r["n_repeated"] for r in passages.repeated_passages(make(spark, texts)).collect()}
    assert found == {0: 180, 1: 60}


def test_line_ends_do_not_matter_for_boilerplate(spark):
    lines = ["Accept all cookies", "", "  ", "own {}", "", "All rights reserved"]
    text = lambda i, end: end.join(lines).format(i)
    texts = [text(i, "\r\n" if i % 2 else "\n") for i in range(24)] + ["Accept all cookies\t\n\nmore"]
    docs = make(spark, texts).withColumn("source", F.concat(F.lit("s"), "doc_id")).withColumn("doc", F.lit("clash"))
    found = {r["doc_id"]: r for r in line_dedup.remove_spread_lines(docs).collect()}
    sites = Counter(line.strip() for t in texts for line in set(map(str.strip, t.split("\n"))))
    for i, t in enumerate(texts):
        kept = [line for line in t.split("\n") if i == 0 or not line.strip() or sites[line.strip()] < 10]
        assert found[i]["text"] == "\n".join(kept) and found[i]["doc"] == "clash"
    assert found[1]["text"] == "\r\n  \r\nown 1\r\n\r" and found[24]["text"] == "\nmore"


BODY = ("Long text here. " * 9).strip()


@pytest.mark.parametrize("page, text", [
    # End tags that HTML lets one leave out, on elements that are left out.
    (f"<p class=notice>Note<p>{BODY}", BODY),
    (f"<ul><li class=ad>Ad<li>{BODY}</ul>", BODY),
    (f"<section><div class=notice>Note</section><p>{BODY}</p>", BODY),
    (f"<p>A <span class=ad>x <span>y</span> z</span> b {BODY}</p>", f"A b {BODY}"),
    # Short lines of the main text beside removed elements.
    (f"<h2 class=section-header>Head</h2><p>{BODY}</p>", f"Head {BODY}"),
    (f"<nav>Menu</nav><h1>Head</h1><div class=share>Share</div><p>{BODY}</p><div class=ad>Ad</div><p>Tail.</p><footer>End</footer>",
     f"Head {BODY} Tail."),
    (f"<main><h1>Title</h1><article><p>{BODY}</p></article><p>after</main>", f"Title {BODY} after"),
    # Reader comments, however their element is called.
    (f"<article><p>{BODY}</p><div class=comment-content>Bad</div><p>Tail</article><div class=post-comments>Worse</div>",
     f"{BODY} Tail"),
    ("<div>" * 20000 + "deep" + "</b>" * 20000, "deep"),
])
def test_main_text_of_pages(page, text):
    assert html_text.main_text(page) == text


def test_samples_of_huge_tables_are_not_empty(spark):
    df = spark.range(200_000).withColumnRenamed("id", "key")
    assert df.count() == bounded_sample(df, "key", 200_000).count()
    assert bounded_sample(df, "key", 20_000).count() == pytest.approx(20_000, rel=0.05)
    # A tenth of a table of 1,000,000,000 rows, of which 100 are wanted.
    part = spark.range(100_000_000).withColumnRenamed("id", "key")
    assert 1 <= bounded_sample(part, "key", 100, total=10**9).count() <= 30
