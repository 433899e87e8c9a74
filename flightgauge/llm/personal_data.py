"""Personal data in texts: fixed kinds, and the words that give them away.

Mail and IP addresses, card numbers and phone numbers are found by their patterns; of
the matches of a kind, those that break its rules (number ranges, check digits) are
dropped. These entities are protected, and so is what reveals them: a name beside a
phone number can tell as much as the number.

How much a word reveals is estimated from the whole corpus. An entity in a share p of
all documents carries -log p of information. Where a word occurs, the entity stands
near it in a share q of the documents, so the word reveals log(q / p) of that. Words
that reveal more than the threshold, and do so in enough different texts, are
disclosing terms and are treated as personal data wherever they occur.

Only built-in DataFrame functions are used. Positions count code points. Null texts
count as empty, repeated rows are documents of their own, and copies of one text
are no further evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightgauge import session
from flightgauge.operators.enrich import bounded_broadcast

#: A pattern may only start at the start of a run of its characters, or where the last match ended (\\G):
#: a later start can't match where the first one didn't. So long runs are read once. Possessive
#: repeats (++) match the same here and need no stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What every match of a kind holds, which is quick to look for.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": "[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]"}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Words have three letters or more; a letter is any character but ASCII's others.
_LETTER = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]"
WORD = _LETTER + "{3,}"
#: Characters on each side of an entity whose words stand near it.
NEAR = 80
#: Different texts in which a word must stand near an entity, and the share of the entity's information it must reveal.
MIN_TEXTS, DISCLOSURE = 3, 0.95
#: Terms and documents up to which the lists of disclosing terms are broadcast (about 50 bytes a row); longer ones are shuffled.
BROADCAST_ROWS = 200_000


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit is right: every second digit from the right counts double, less 9 beyond 9."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.ascii(d) - 48)
    counted = F.transform(values, lambda v, i: F.when(i % 2 == 0, v).when(v > 4, v * 2 - 9).otherwise(v * 2))
    return F.aggregate(counted, F.lit(0), lambda total, value: total + value) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern keeps its further rules."""
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


_NOTHING = "cast(array() as array<struct<start: int, end: int, match: string, before: string, after: string>>)"


def matches(text: Column, pattern: Column) -> Column:
    """All matches of a pattern: array of {start, end, match, before, after}, the last two being the text around it."""
    pieces = F.split(text, pattern, -1)
    found = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), pieces, lambda match, before: F.struct(
        match.alias("match"), F.right(before, F.lit(NEAR)).alias("before"), F.length(before).alias("gap")))
    after = F.slice(F.transform(pieces, lambda p: F.left(p, F.lit(NEAR))), F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0)))
    # There is one piece more than there are matches.
    found = F.zip_with(F.filter(found, lambda m: m["match"].isNotNull()), after, lambda m, a: F.struct(m.alias("m"), a.alias("after")))

    def add(done, one):
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + one["m"]["gap"]
        return F.concat(done, F.array(F.struct(
            start.alias("start"), (start + F.length(one["m"]["match"])).alias("end"), one["m"]["match"].alias("match"),
            one["m"]["before"].alias("before"), one["after"].alias("after"))))

    return F.aggregate(found, F.expr(_NOTHING), add)


def entities(text: Column, kind: str) -> Column:
    """The valid entities of a kind in a text, as ``matches`` gives them."""
    found = F.filter(matches(text, F.lit(PATTERNS[kind])), lambda m: is_valid(kind, m["match"]))
    return F.when(text.rlike(_HINTS[kind]), found).otherwise(F.expr(_NOTHING))


def _body(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The distinct words of a text, with a-z for A-Z."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)))


def _words_near(one: Column) -> Column:
    """The words around an entity, without those cut in two by the limit of ``NEAR`` characters."""
    before, after = one["before"], one["after"]
    whole = [F.when(F.length(before) < NEAR, before).otherwise(F.regexp_replace(before, f"^{_LETTER}+", "")),
             F.when(F.length(after) < NEAR, after).otherwise(F.regexp_replace(after, f"{_LETTER}+$", ""))]
    return words(F.concat_ws(" ", *whole))


def documents_of_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``term`` and ``all``: in how many documents each word occurs, one row for a word however common it is."""
    return docs.select(F.explode(words(_body(text))).alias("term")).groupBy("term").agg(F.count("*").alias("all"))


def disclosing_terms(docs: DataFrame, text: str = "text", min_texts: int = MIN_TEXTS,
                     disclosure: float = DISCLOSURE) -> DataFrame:
    """``term``: the words that reveal a protected entity almost as well as the entity itself."""
    body = _body(text)

    def with_words(kind: str) -> Column:
        # The word '' stands for the entity alone, so that its own documents are counted beside the pairs.
        return F.transform(entities(body, kind), lambda m: F.transform(
            F.concat(F.array(F.lit("")), _words_near(m)),
            lambda word: F.struct(F.concat(F.lit(f"{kind}:"), m["match"]).alias("entity"), word.alias("term"))))

    pairs = docs.select(F.xxhash64(body).alias("text"), F.explode(F.array_distinct(F.flatten(F.concat(*map(with_words, PATTERNS))))).alias("pair"))
    pairs = (pairs.groupBy("pair.entity", "pair.term", "text").agg(F.count("*").alias("documents"))
             .groupBy("entity", "term").agg(F.sum("documents").alias("near"), F.count("*").alias("texts"))
             .where(F.col("texts") >= min_texts).checkpoint())
    alone = pairs.where("term = ''").select("entity", F.col("near").alias("mentions"))
    near = pairs.where("term <> ''").join(alone, "entity")
    wanted = near.select("term").distinct()
    count = wanted.count()
    if not count:
        return wanted
    occurring = documents_of_words(docs, text).join(bounded_broadcast(wanted, count, BROADCAST_ROWS), "term")
    share = F.col("mentions") / F.lit(docs.count())
    return (near.join(occurring, "term").where((share < 1) & (F.col("near") / F.col("all") >= F.pow(share, F.lit(1 - disclosure))))
            .select("term").distinct())


def find_personal_data(docs: DataFrame, text: str = "text", min_texts: int = MIN_TEXTS,
                       disclosure: float = DISCLOSURE) -> DataFrame:
    """Add ``spans``, an array of {kind, start, end}: entities by kind and place, then disclosing terms (kind ``term``)."""
    session.checkpoint_root(docs.sparkSession)
    body = _body(text)
    terms = disclosing_terms(docs, text, min_texts, disclosure).checkpoint()
    # Texts with such terms, by a hash, since ids may be missing or repeated.
    hits = (docs.select(F.xxhash64(body).alias("__hash"), F.explode(words(body)).alias("term"))
            .join(bounded_broadcast(terms, terms.count(), BROADCAST_ROWS), "term")
            .groupBy("__hash").agg(F.collect_set("term").alias("__terms")).checkpoint())
    joined = docs.drop("spans").withColumn("__hash", F.xxhash64(body)).join(
        bounded_broadcast(hits, hits.count(), BROADCAST_ROWS), "__hash", "left")

    def span(kind: str):
        return lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))

    fixed = F.concat(*[F.transform(entities(body, kind), span(kind)) for kind in PATTERNS])
    pattern = F.concat(F.lit(f"(?i)(?<!{_LETTER})(?:"), F.array_join("__terms", "|"), F.lit(f")(?!{_LETTER})"))
    revealing = F.filter(F.transform(matches(body, pattern), span("term")), lambda t: ~F.exists(
        "__fixed", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    return (joined.withColumn("__fixed", fixed)
            .withColumn("spans", F.when(F.col("__terms").isNull(), F.col("__fixed")).otherwise(F.concat("__fixed", revealing)))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "spans"], "spans"))


def sanitise(docs: DataFrame, text: str = "text", min_texts: int = MIN_TEXTS, disclosure: float = DISCLOSURE) -> DataFrame:
    """The documents with each entity replaced by its kind, as in ``[email]``, and disclosing terms removed."""
    found = find_personal_data(docs, text, min_texts, disclosure)
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    body = _body(text)

    def cut(done, s):
        gap = F.substring(body, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["parts"], F.array(gap, mark)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    new = F.aggregate(ordered, start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(body, done["at"] + 1, F.length(body))))
    return found.withColumn(text, F.when(F.size("spans") > 0, new).otherwise(F.col(text))).drop("spans")
