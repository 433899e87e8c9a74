"""How far the sources of a language differ in their words, and by which words.

Words are counted by sorting pointers. Each shard of texts is one buffer; pointers to
the starts of its words are sorted by the words, eight bytes at a time: runs of equal
bytes are sorted on by the next eight, as in a multikey quicksort. Pointers of equal
words keep their order, which is that of sources and documents, so each run shows how
often a word stands in each source and in how many documents. Spark adds up the shards.

A language keeps the terms that enough of its documents have. The share of a term in a
group (a source within a language) is smoothed and scaled to an integer, and two
shares p and q differ by (p - q)^2 / (p + q), rounded down. All arithmetic is exact.

Null texts, languages and sources count as ''. Repeated rows are documents of their
own. An empty table gives no groups; a group without terms is compared all the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightgauge import session

#: Bytes of text sorted at once; a longer text is a shard of its own.
SHARD_BYTES = 8 << 20
#: Terms are runs of letters and of bytes beyond ASCII; only A-Z have another case.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_TERM = np.zeros(256, bool)
_IS_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: A term's share is counted in parts of this.
SCALE = 1_000_000_000


def _eight_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first eight bytes of each word as an integer that sorts alike; zeros fill short words."""
    views = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    short = np.maximum(8 - (ends - starts), 0).astype(np.uint64) * np.uint64(8)
    return views[starts].astype(np.uint64) >> short << short


def sort_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers in the order of their words, equal ones as they came, and where each run of equal words starts.

    ``data`` must go on for eight bytes after the last word.
    """
    keys = _eight_bytes(data, starts, ends)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.ones(len(order), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    depth = 8
    open_ = np.arange(len(order))
    while True:
        # Runs of several words that all go on; others are in place.
        alone = new[open_] & np.append(new, True)[open_ + 1]
        open_ = open_[~alone & (ends[order[open_]] - starts[order[open_]] >= depth)]
        if not len(open_):
            return order, np.flatnonzero(new)
        words = order[open_]
        keys = _eight_bytes(data, np.minimum(starts[words] + depth, ends[words]), ends[words])
        runs = np.cumsum(new[open_])
        inner = np.lexsort((keys, runs))
        keys, runs = keys[inner], runs[inner]
        order[open_] = words[inner]
        new[open_[1:]] |= (keys[1:] != keys[:-1]) & (runs[1:] == runs[:-1])
        depth += 8


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the slices that start at ``starts``, one slice after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def count_terms(texts: pa.Array, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of a shard by group: the term, its group, its occurrences and the documents with it."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.zeros(bounds[-1] - bounds[0] + 8, np.uint8)
    if len(data) > 8:
        data[:-8] = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]]
    bounds -= bounds[0]
    inside = np.concatenate([[False], _IS_TERM[data]])
    border = np.zeros(len(data), bool)  # a word ends where its text does
    border[bounds] = True
    starts = np.flatnonzero(inside[1:] & (border | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (border | ~inside[1:]))
    # Pointers by group, then by document.
    documents = np.argsort(groups, kind="stable")
    first = np.searchsorted(starts, bounds)
    sizes = np.diff(first)[documents]
    pointers = _gather(first[:-1][documents], sizes)
    owner = np.repeat(documents, sizes)
    starts, ends = starts[pointers], ends[pointers]
    order, runs = sort_pointers(data, starts, ends)
    owner = owner[order]
    new = np.zeros(len(order), bool)
    new[runs] = True
    new[1:] |= groups[owner[1:]] != groups[owner[:-1]]
    at = np.flatnonzero(new)
    another = new.copy()
    another[1:] |= owner[1:] != owner[:-1]
    word = order[at]
    sizes = ends[word] - starts[word]
    letters = np.ascontiguousarray(data[_gather(starts[word], sizes)])
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    terms = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    counts = np.diff(np.append(at, len(order)))
    documents = np.add.reduceat(another.astype(np.int64), at) if len(at) else counts
    return terms, groups[owner[at]], counts, documents


def _shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with texts of ``SHARD_BYTES`` or less, or one text."""
    bounds = np.frombuffer(batch.column(2).buffers()[1], np.int32)[batch.column(2).offset:][:batch.num_rows + 1]
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, int(bounds[at]) + SHARD_BYTES, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``term``, ``documents`` with it, and ``sources``: an array of {source, n} with its occurrences.

    The term '' stands for no term; it lists every source of a language with zero occurrences.
    """

    def run(batches):
        for batch in batches:
            for batch in _shards(batch) if batch.num_rows else ():
                langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
                pairs = langs.indices.to_numpy() * np.int64(len(sources.dictionary)) + sources.indices.to_numpy()
                _, rows, groups = np.unique(pairs, return_index=True, return_inverse=True)
                terms, owner, counts, documents = count_terms(batch.column(2), groups)
                rows, nothing = pa.array(np.concatenate([rows, rows[owner]])), np.zeros(len(rows), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.concat_arrays([pa.array([""] * len(nothing), pa.string()), terms]),
                     pa.array(np.concatenate([nothing, counts])), pa.array(np.concatenate([nothing, documents]))],
                    names=["lang", "source", "term", "n", "documents"])

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    found = texts.mapInArrow(run, "lang string, source string, term string, n bigint, documents bigint")
    return (found.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"),
                                         F.collect_list(F.struct("source", "n")).alias("sources")))


def _share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences among ``terms`` terms, in parts of ``SCALE``."""
    # Decimals, since the product of a count may exceed 64 bits.
    return F.expr(f"1 + (cast({SCALE} as decimal(10)) * ({n} + 2)) div ({total} + 2 * {terms})")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def divergence(docs: DataFrame, min_documents: int = 10, top_terms: int = 10, text: str = "text",
               lang: str = "lang", source: str = "source") -> DataFrame:
    """How far each source is from the others of its language, and the terms it uses more than the language does.

    Rows have ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has one row for each
    other source, with the difference summed over all kept terms; part ``term`` has the ``top_terms`` terms
    above their share in the language that differ most from it.
    """
    session.checkpoint_root(docs.sparkSession)
    kept = term_counts(docs, text, lang, source).where((F.col("documents") >= min_documents) | (F.col("term") == "")).checkpoint()
    terms = kept.where("term <> ''").withColumn("all", F.aggregate("sources", F.lit(0).cast("bigint"), lambda a, s: a + s["n"]))
    languages = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("all").alias("lang_total"))
    single = terms.select("lang", "term", "all", F.inline("sources"))
    totals = single.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("found"))
    groups = (kept.where("term = ''").select("lang", F.inline("sources")).drop("n")
              .join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
              .na.fill(0, ["total", "found", "v", "lang_total"])
              .withColumn("none", F.when(F.col("v") > 0, _share("0", "total", "v"))).checkpoint())
    shares = single.where("n > 0").join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "v"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [F.col("item"), F.col("value"), F.row_number().over(order).alias("rank")]
    above = shares.withColumn("q", _share("`all`", "lang_total", "v")).where("p > q")
    by_term = (above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                            _difference("p", "q").alias("value"))
               .select("lang", "source", "part", *ranked).where(F.col("rank") <= top_terms))
    by_pair = _pair_sums(shares, groups).select("lang", "source", F.lit("pair").alias("part"),
                                                F.col("other").alias("item"), "value").select("lang", "source", "part", *ranked)
    return by_pair.union(by_term)


def _pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``value``, the difference summed over all kept terms, for each ``source`` and ``other`` of a language.

    Most terms are missing from most sources, where all have the share ``none``. So the sum is taken
    as if no term stood in both sources, and only terms that do are corrected, one by one.
    """
    others = groups.select("lang", F.col("source").alias("other"), F.col("none").alias("other_none"),
                           F.col("found").alias("other_found"))
    pairs = groups.join(others, "lang").where("source <> other")
    # One side at a time, for each distinct share: the terms that have it, against a source without them.
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
    one_side = (alike.join(others, "lang").where("source <> other")
                .groupBy("lang", "source", "other").agg(F.sum(F.col("terms") * _difference("p", "other_none")).alias("side")))
    both = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("has"))
    both = (both.select("lang", "has", F.explode("has").alias("a"))
            .select("lang", "a", F.explode(F.filter("has", lambda b: b["source"] > F.col("a.source"))).alias("b")))
    corrected = (_difference("a.p", "b.p") - _difference("a.p", "b.none") - _difference("a.none", "b.p")
                 + _difference("a.none", "b.none"))
    both = both.groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("other")).agg(
        F.sum(corrected).alias("both"))
    swapped = one_side.select("lang", F.col("source").alias("other"), F.col("other").alias("source"),
                              F.col("side").alias("other_side"))
    sides = both.select("lang", F.explode(F.array(
        F.struct("source", "other", "both"),
        F.struct(F.col("other").alias("source"), F.col("source").alias("other"), "both"))).alias("x")).select("lang", "x.*")
    keys = ["lang", "source", "other"]
    neither = (F.col("v") - F.col("found") - F.col("other_found")) * _difference("none", "other_none")
    return (pairs.join(one_side, keys, "left").join(swapped, keys, "left").join(sides, keys, "left")
            .select(*keys, (F.coalesce("side", F.lit(0)) + F.coalesce("other_side", F.lit(0)) + F.coalesce("both", F.lit(0))
                            + F.coalesce(neither, F.lit(0))).cast("bigint").alias("value")))
