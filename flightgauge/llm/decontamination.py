"""Benchmark decontamination: find and remove benchmark passages in documents.

Texts are compared by their normalised words: A-Z lower-cased, then runs of
digits, a-z and characters beyond ASCII. A benchmark item gives one window for
each run of ``window`` consecutive words; a shorter item is one window whole.
The windows are broadcast as a hash set; a document's own windows are looked up
by rolling hash, and each hit is verified word for word.

The benchmark is worked through in blocks of bounded size, one broadcast and one
step over the documents each, so their number grows with the benchmark. Null or wordless texts
have no words and no hits; an item without an id counts under the id ``""``;
repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightgauge.llm.texts import map_texts, window_hashes, word_bounds, word_hashes

#: Most bytes of benchmark text whose windows are broadcast at once.
BLOCK_BYTES = 2_000_000
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FILTER_BITS = 22


class Windows:
    """The windows of some benchmark items, ready for lookups."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.items: dict[bytes, set[str]] = {}
        seen: dict[int, list[np.ndarray]] = {}
        for item, text in items:
            lower, starts, ends, hashes = words_of(text)
            size = min(window, len(starts))
            if not size:
                continue
            words = [lower[a:b] for a, b in zip(starts, ends, strict=True)]
            for i in range(len(words) - size + 1):
                self.items.setdefault(b" ".join(words[i:i + size]), set()).add(item)
            seen.setdefault(size, []).append(window_hashes(hashes, size))
        self.filters: dict[int, np.ndarray] = {}
        for size, hashes in seen.items():
            self.filters[size] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[size][_slot(np.concatenate(hashes))] = True

    def hits(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, the word ranges that windows cover, and the items they are from."""
        lower, starts, ends, hashes = words_of(text)
        ranges, items = [], set()
        for size, known in self.filters.items():
            for i in np.flatnonzero(known[_slot(window_hashes(hashes, size))]).tolist():
                words = [lower[a:b] for a, b in zip(starts[i:i + size], ends[i:i + size], strict=True)]
                found = self.items.get(b" ".join(words))
                if found:
                    ranges.append((i, i + size))
                    items |= found
        return len(starts), ranges, items


def _slot(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - _FILTER_BITS)


def words_of(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased text, its words' byte offsets, and their hashes."""
    lower = text.lower()  # of bytes: A-Z only
    data = np.frombuffer(lower, np.uint8)
    starts, ends = word_bounds(data, _IS_WORD)
    return lower, starts, ends, word_hashes(data, starts, ends)


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same coverage as sorted ranges that don't overlap or touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def benchmark_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in blocks of at most ``BLOCK_BYTES`` (or one longer item)."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.col(text).cast("string"))
    for name, value in rows.where(F.col(text).isNotNull()).toLocalIterator():
        data = value.encode("utf-8")
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((name, data))
        size += len(data)
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text",
                       item: str = "item_id", benchmark_text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``hit_ranges`` and ``hit_items`` to every document.

    ``hit_ranges`` (array of {start, end}) are the word ranges inside occurrences
    of benchmark windows, ``hit_items`` the sorted ids of the items they are from.
    """
    context = docs.sparkSession.sparkContext
    schema = "n_words bigint, hit_ranges array<struct<start:int,end:int>>, hit_items array<string>"
    kept = None if keep is None else [*dict.fromkeys([*keep, text])]
    found = docs
    for number, block in enumerate(benchmark_blocks(benchmark, item, benchmark_text)):
        shared = context.broadcast(block)

        def make(shared=shared):
            windows = Windows(shared.value, window)

            def compute(texts: list) -> dict[str, list]:
                rows = [windows.hits(t or b"") for t in texts]
                return {"n_words": [r[0] for r in rows],
                        "hit_ranges": [[{"start": a, "end": b} for a, b in merged(r[1])] for r in rows],
                        "hit_items": [sorted(r[2]) for r in rows]}
            return compute

        if number:
            found = found.withColumnsRenamed({"hit_ranges": "__ranges", "hit_items": "__items"})
            kept = None if kept is None else [*kept, "__ranges", "__items"]
        found = map_texts(found, make, schema, text, kept)
        if number:
            found = (found.withColumns({"hit_ranges": F.concat("__ranges", "hit_ranges"),
                                        "hit_items": F.array_sort(F.array_union("__items", "hit_items"))})
                     .drop("__ranges", "__items"))
            kept = None if kept is None else kept[:-2]
    return found if keep is None or text in keep else found.drop(text)


def hit_words(ranges: str = "hit_ranges") -> Column:
    """Number of words that the ranges cover, each counted once."""
    ordered = F.array_sort(ranges)
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(ordered, start, lambda s, r: F.struct(
        (s["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], s["upto"]))).alias("n"),
        F.greatest(s["upto"], r["end"]).alias("upto")), lambda s: s["n"].cast("bigint"))


def is_contaminated(min_share: float = 0.05) -> Column:
    """Whether benchmark windows cover at least ``min_share`` of a document's words."""
    return (hit_words() > 0) & (hit_words() / F.col("n_words") >= min_share)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, min_share: float = 0.05,
                        text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    found = find_contamination(docs.withColumn("__doc", F.struct(*[F.col(f"`{c}`") for c in docs.columns])),
                               benchmark, window, text, keep=["__doc"])
    return found.where(~is_contaminated(min_share)).select("__doc.*")


def cut_ranges(text: bytes | None, ranges: list) -> str | None:
    """``text`` without the words in ``ranges`` and what stands between them."""
    if text is None or not ranges:
        return None if text is None else text.decode("utf-8", "replace")
    _, starts, ends, _ = words_of(text)
    out, at = [], 0
    for a, b in merged([(r["start"], r["end"]) for r in ranges]):
        out.append(text[at:starts[a]])
        at = int(ends[b - 1])
    return b"".join([*out, text[at:]]).decode("utf-8", "replace")


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text") -> DataFrame:
    """Every document, its text without the passages inside benchmark windows."""
    found = find_contamination(docs, benchmark, window, text)
    cut = F.udf(lambda t, r: cut_ranges(None if t is None else t.encode("utf-8"), r), "string")
    clean = F.when(F.size("hit_ranges") > 0, cut(text, "hit_ranges")).otherwise(F.col(text))
    return found.withColumn(text, clean).select(*[F.col(f"`{c}`") for c in docs.columns if c in found.columns])
