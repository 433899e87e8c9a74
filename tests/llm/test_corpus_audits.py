"""Vector codes, personal data and source divergence against plain versions of their rules, on rows made up here."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from flightgauge.llm import jobs, personal_data, source_divergence, vector_codes

RANDOM = np.random.default_rng(9)
SCHEMA = "doc_id bigint, text string, lang string, source string, spans string, term string"


def make(spark, rows):
    """Documents from (text, lang, source), with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, *r, "x", "y") for i, r in enumerate(rows)], SCHEMA).repartition(3)


def plain_codes(rows, size, rounds, parts=4):
    kept = sorted((i, np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int)) for i, v in rows)
    cut = {i: v.reshape(parts, -1) for i, v in kept}
    books = [[cut[i][p].tolist() for i, _ in kept[:size]] for p in range(parts)]
    pick = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part.tolist(), e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in cut.values():
                members[pick(v[p], books[p])[1]].append(v[p])
            for k, found in members.items():
                books[p][k] = [int(s) // len(found) for s in np.sum(found, axis=0)]
    best = {i: [pick(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: ([k for _, k in b], sum(e for e, _ in b)) for i, b in best.items()}


@pytest.mark.parametrize("size", [16, 500])
def test_vector_codes(spark, size):
    rows = [(i, RANDOM.normal(size=8).round(2).tolist()) for i in range(200)]
    rows[50:60] = [(i, rows[3][1]) for i in range(50, 60)]
    odd = [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [float("inf")] * 8)]
    df = spark.createDataFrame([(*r, "z") for r in rows + odd], "vec_id bigint, embedding array<float>, codes string").repartition(4)
    books, want = plain_codes(rows, size, 3)
    learned = vector_codes.learn_codebooks(df, size=size, rounds=3)
    assert learned.tolist() == books
    found = {r["vec_id"]: (r["codes"], r["error"]) for r in vector_codes.encode(df, learned).collect()}
    assert found == want
    assert vector_codes.decode(want[0][0], learned).shape == (8,)
    empty = vector_codes.learn_codebooks(df.limit(0))
    assert vector_codes.encode(df.limit(0), empty).count() == 0


def plain_entities(text):
    text = text or ""
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and sum(
            sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(re.sub(r"\D", "", m)))) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in checks.items()
            for m in re.finditer(pattern, text, re.A) if valid(m[0])]


def test_personal_data_matches_its_patterns(spark):
    # Invented addresses and numbers, and random strings of the characters that matter.
    texts = ["mail a@b.c_x@d.e, 1.2.3.4, 1.2.3.999 and 0001.2.3.4.5", "+1 (017) 555-7713 card 4111 1111 1111 1111",
             "🙂é a.b@c-d.ef +44 20 7946 0958.", "4111-1111-1111-1112", "9" * 20000, "a." * 20000 + "@b.c", None, "", "1.2.3.4"]
    texts += ["".join(RANDOM.choice(list("aB1234.5@-+ ()é"), 300)) for _ in range(200)]
    texts += ["".join(RANDOM.choice(list("0123456789 -"), 400)) for _ in range(50)]
    found = personal_data.find_personal_data(make(spark, [(t, "en", "s") for t in texts]), min_texts=10**6).collect()
    assert len(found) == len(texts)
    for r in found:
        assert [tuple(s) for s in r["spans"]] == plain_entities(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_words_that_reveal_an_entity(spark):
    words = ["".join(RANDOM.choice(list("abcdefghij"), 6)) for _ in range(300)]
    say = lambda n: " ".join(RANDOM.choice(words, n))
    texts = [f"{say(30)} Quillfeather +1 (017) 555-7713 {say(30)}" for _ in range(5)] + [say(60) for _ in range(200)]
    texts += [f"{say(20)} quillfeather {say(20)}", "unheard a@b.cd", "unheard a@b.cd", "unheard a@b.cd", None]
    docs = make(spark, [(t, "en", "s") for t in texts])
    assert [r["term"] for r in personal_data.disclosing_terms(docs, disclosure=0.9).collect()] == ["quillfeather"]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs, disclosure=0.9).collect()}
    start = texts[205].index("quillfeather")
    assert [tuple(s) for s in found[205]] == [("term", start, start + 12)]
    assert [s["kind"] for s in found[0]] == ["phone", "term"] and not any(found[i] for i in range(5, 205))
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs, disclosure=0.9).collect()}
    assert clean[0] == re.sub(r"\+1.*7713", "[phone]", texts[0]).replace("Quillfeather", "")
    assert clean[206] == "unheard [email]" and clean[209] is None and clean[7] == texts[7]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_words_are_counted_before_they_are_joined(spark):
    # Invented addresses. A common word must reach the join as one row, not once for each document.
    docs = make(spark, [(f"write to a{i % 2}@example.org about harvest {i}", "en", "s") for i in range(8)])
    plan = personal_data.disclosing_terms(docs)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    words = next(i for i, line in enumerate(plan) if "Generate explode" in line)
    above = next(line for line in reversed(plan[:words]) if "Project" not in line and "Filter" not in line)
    assert "Aggregate" in above
    counts = {r["term"]: r["all"] for r in personal_data.documents_of_words(docs).collect()}
    assert counts["harvest"] == 8


def plain_divergence(rows, least):
    terms = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    rows = [(terms(t), lang or "", source or "") for t, lang, source in rows]
    out = []
    for lang in {r[1] for r in rows}:
        mine = [(t, s) for t, l, s in rows if l == lang]
        seen = Counter(w for t, _ in mine for w in set(t))
        kept = [w for w, n in seen.items() if n >= least]
        counts = {s: Counter(w for t, s2 in mine if s2 == s for w in t if w in set(kept)) for s in {s for _, s in mine}}
        whole = sum(counts.values(), Counter())
        share = lambda c, w: 1 + 10**9 * (c[w] + 2) // (sum(c.values()) + 2 * len(kept))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s, c in counts.items():
            pairs = [(sum(f(share(c, w), share(d, w)) for w in kept), o) for o, d in counts.items() if o != s]
            above = [(f(share(c, w), share(whole, w)), w) for w in kept if c[w] and share(c, w) > share(whole, w)]
            for part, found in (("pair", pairs), ("term", above)):
                found = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found) if part == "pair" or i < 10]
    return sorted(out)


def test_source_divergence(spark, monkeypatch):
    words = ["a", "straße", "internationalisation", "internationalization", "internationa", "abcdefgh", "abcdefghi", "漢字",
             *("".join(RANDOM.choice(list("abCde"), RANDOM.integers(1, 20))) for _ in range(60))]
    chance = 1 / np.arange(1, len(words) + 1)
    rows = [(" ".join(RANDOM.choice(np.roll(words, i % 4), RANDOM.integers(0, 80), p=chance / chance.sum())),
             ["en", "de", None][i % 3], f"s{i % 4}" if i % 7 else None) for i in range(150)]
    rows += [(None, "en", "empty"), ("", None, None), ("12 !", "xx", "a"), ("one two", "xx", "b"), ("y" * 5000, "en", "s1"),
             ("y" * 5000, "en", "s1"), ("same", "en", "s1"), ("same", "en", "s1")]
    want = plain_divergence(rows, 5)
    for size in (source_divergence.SHARD_BYTES, 500):
        monkeypatch.setattr(source_divergence, "SHARD_BYTES", size)
        found = source_divergence.divergence(make(spark, rows), min_documents=5)
        assert sorted(map(tuple, found.collect())) == want
    assert source_divergence.divergence(make(spark, rows).limit(0)).count() == 0


def test_reports_hold_whole_results(spark, data_root):
    folder = f"{data_root}/odd"
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = jobs.personal_data_report(spark, folder).collect()
    assert {r["doc_id"] for r in found} == set(docs)
    for r in found:
        want = plain_entities(docs[r["doc_id"]])
        text = ",".join(f"{kind}:{start}:{end}" for kind, start, end in want)
        assert r["base_sha256"] == hashlib.sha256(text.encode()).hexdigest() and r["spans"].startswith(text)
        assert [r[f"n_{k}"] for k in personal_data.PATTERNS] == [[w[0] for w in want].count(k) for k in personal_data.PATTERNS]
    codes = jobs.vector_code_report(spark, folder).collect()
    vectors = {r["vec_id"]: r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    books, want = plain_codes([(i, r["embedding"]) for i, r in vectors.items() if r["embedding"] and all(
        x is not None and np.isfinite(x) for x in r["embedding"])], 256, 4)
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    by_label = Counter()
    for i, (_, error) in want.items():
        by_label[vectors[i]["label"]] += error
    assert {r["vec_id"]: tuple(r)[1:] for r in codes} == {
        i: ("".join(f"{c:02x}" for c in code), error, by_label[vectors[i]["label"]], digest) for i, (code, error) in want.items()}
