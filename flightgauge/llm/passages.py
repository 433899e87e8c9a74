"""Passages that repeat, exactly or nearly, across documents.

A passage has ``PASSAGE_WORDS`` words or more and repeats if its five-word
shingles and those of a passage elsewhere have a Jaccard similarity of 0.8 or
more. Under a min-hash, a Cartesian tree over a text's shingles gives its compact
windows: the ranges of subsequences that share their smallest shingle, which is
their signature. Two texts with such a passage share the signature under most
hashes.

Signatures are counted first, so that unique ones, nearly all, go no further.
Each text with a shared signature is compared with the first and the last text
that have it, never with all. Pairs that share signatures often enough are
verified on the parts of their texts around these: their windows are joined by signature, which
gives the offsets at which the texts align, and each passage is checked shingle
by shingle along these.

The first text may hold a variant too far from what others share. So passages
whose signatures have a text without such a match get narrower keys, each of
several further min-hashes at once. Texts with the same key are compared with one
of them, another in each step, and in the end all with all, but for pairs that can
add nothing: texts of one class whose passages are known to repeat. A text that
matched is still compared with those that did not, as it may be their only link.
Many variants that stay apart thus need pairs by the square of their number.

Words are as in ``decontamination``: lower-cased runs of letters and digits.
Texts with the same words are worked on once. Null, empty and shorter texts have
no passages, rows without an id take no part, and rows with the same id are one
document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightgauge import session
from flightgauge.llm.components import connected_components
from flightgauge.llm.decontamination import hit_words, words_of
from flightgauge.llm.texts import map_texts, mix, powers, window_hashes

PASSAGE_WORDS, SHINGLE_WORDS, SIMILARITY = 50, 5, 0.8
#: Min-hashes, and shared signatures that make a pair of texts worth verifying.
HASHES, ENOUGH = 4, 2
_SEEDS = np.random.default_rng(11).integers(1, 2**63, HASHES, dtype=np.uint64)
#: Narrower keys of a passage, and min-hashes in each.
KEYS, KEY_HASHES = 8, 4
_KEY_SEEDS = np.random.default_rng(12).integers(1, 2**63, KEYS * KEY_HASHES, dtype=np.uint64)
_SIZE = PASSAGE_WORDS - SHINGLE_WORDS + 1  # shingles in the shortest passage
#: Pairs of one text that a task compares.
PAIRS_A_TASK = 1000
#: Up to so many ids are broadcast, to pick their texts before a shuffle. More are joined after it.
FEW_IDS = 1_000_000
_RANGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_PARTS = pa.list_(pa.struct([("start", pa.int32()), ("text", pa.binary())]))


def shingles(text: bytes) -> np.ndarray:
    """Hashes of a text's shingles, in order."""
    return window_hashes(words_of(text)[3], SHINGLE_WORDS)


def sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest (by ``pick``) of each ``size`` consecutive values, along the last axis."""
    width, last = 1, values.shape[-1] - size + 1
    while 2 * width <= size:
        values = pick(values[..., :-width], values[..., width:])
        width *= 2
    return pick(values[..., :last], values[..., size - width:size - width + last])


def minima(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the minimum of ``size`` positions changes: the row, the first such position, and the minimum."""
    least = sliding(np.minimum, hashes, size)
    change = np.ones(least.shape, bool)
    np.not_equal(least[:, 1:], least[:, :-1], out=change[:, 1:])
    rows, starts = np.nonzero(change)
    return rows, starts, least[rows, starts]


def min_hashes(found: np.ndarray) -> np.ndarray:
    """One row for each min-hash, of the hashes that order a text's shingles."""
    return mix(found ^ _SEEDS[:, None])


def signatures(found: np.ndarray) -> np.ndarray:
    """The distinct signatures of all passages of a text."""
    return np.unique(minima(min_hashes(found), _SIZE)[2])


def passage_keys(found: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Narrower keys of a text's passages with ``ENOUGH`` of the ``wanted`` signatures.

    Passages that follow each other and have the same key make one row: the key, a hash of all they hold, and a middle word.
    """
    rows = [np.zeros((3, 0), np.uint64)]
    inside = np.isin(sliding(np.minimum, min_hashes(found), _SIZE), wanted).sum(axis=0) >= ENOUGH
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        part = found[start:end + _SIZE - 1]
        least = sliding(np.minimum, mix(part ^ _KEY_SEEDS[:, None]), _SIZE).reshape(KEYS, KEY_HASHES, -1)
        joined = least[:, 0]
        for i in range(1, KEY_HASHES):
            joined = mix(joined) + least[:, i]
        first = np.flatnonzero(np.diff(joined, axis=1, prepend=~joined[:, :1]).ravel())
        last = np.append(first[1:], joined.size) - 1
        low, high = first % (end - start), last % (end - start) + _SIZE
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers(len(part)))])
        content = mix((sums[high] - sums[low]) * powers(len(part), inverse=True)[low])
        rows.append(np.array([joined.ravel()[first], content, (start + low + PASSAGE_WORDS // 2).astype(np.uint64)]))
    keys, content, places = np.concatenate(rows, axis=1)
    first = np.unique(mix(keys) + content, return_index=True)[1]
    return keys[first], content[first], places[first].astype(np.int64)


def compact_windows(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The compact windows of ``size`` positions or more: signatures, and rows (left, centre, right).

    Every subsequence from left..centre to centre..right has its minimum at the
    centre. Such windows are the top of each min-hash's Cartesian tree, whose
    nodes are the minima of all subsequences of just ``size`` positions. Of equal
    signatures, as repetitive texts have, the first window is kept.
    """
    rows, starts, values = minima(hashes, size)
    values, first = np.unique(values, return_index=True)
    first.sort()
    rows, starts = rows[first], starts[first]
    centres = starts + hashes[rows[:, None], starts[:, None] + np.arange(size)].argmin(axis=1)
    order = np.lexsort((centres, rows))
    rows, centres = rows[order], centres[order]
    signs = hashes[rows, centres]
    left, right, stack, row = [0] * len(rows), [hashes.shape[1] - 1] * len(rows), [], -1
    for i, (own, place, value) in enumerate(zip(rows.tolist(), centres.tolist(), signs.tolist(), strict=True)):
        if own != row:
            stack, row = [], own
        while stack and stack[-1][0] > value:
            right[stack.pop()[2]] = place - 1
        left[i] = stack[-1][1] + 1 if stack else 0
        stack.append((value, place, i))
    return signs, np.array([left, centres, right], np.int64).T


def _offsets(windows: tuple[np.ndarray, np.ndarray], b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How a text with these compact ``windows`` aligns with ``b``, and the signatures they share with their places in it.

    The offsets are those at which ``ENOUGH`` or more windows with equal signatures meet, the commonest first.
    """
    signs, ours = windows
    others, theirs = compact_windows(min_hashes(b), _SIZE)
    both, i, j = np.intersect1d(signs, others, assume_unique=True, return_indices=True)
    ours, theirs = ours[i], theirs[j]
    places = ours[:, 1]
    offsets = theirs[:, 1] - ours[:, 1]
    # Moved by its offset, a window covers the part of the other that lies in both.
    low = np.maximum(ours[:, 0] + offsets, theirs[:, 0])
    high = np.minimum(ours[:, 2] + offsets, theirs[:, 2])
    order = np.argsort(low, kind="stable")
    low, high, offsets = low[order], high[order], offsets[order]
    reach = np.maximum.accumulate(high) if len(high) else high
    group = np.cumsum(np.concatenate([[False], low[1:] > reach[:-1]])) if len(low) else low
    joined = np.bincount(group)[group] >= ENOUGH if len(low) else np.zeros(0, bool)
    offsets, counts = np.unique(offsets[joined], return_counts=True)
    return offsets[np.argsort(-counts, kind="stable")], both, places


def _align(a: np.ndarray, b: np.ndarray, offsets: np.ndarray, place: np.ndarray) -> None:
    """Fill ``place`` with where each shingle of ``a`` stands in ``b``, one to one, by the first offset that fits."""
    free = np.ones(len(b), bool)
    free[place[place >= 0]] = False
    for offset in offsets.tolist():
        start, end = max(0, -offset), min(len(a), len(b) - offset)
        if start < end:
            part = place[start:end]
            there = slice(start + offset, end + offset)
            fits = (a[start:end] == b[there]) & (part < 0) & free[there]
            part[fits] = np.arange(there.start, there.stop)[fits]
            free[there] &= ~fits


def shared_passages(a: np.ndarray, b: np.ndarray, windows: tuple[np.ndarray, np.ndarray] | None = None,
                    ) -> tuple[list[tuple[int, int]], list[tuple[int, int]], np.ndarray]:
    """Word ranges of the passages that two texts (as shingles) share, in each of them, and the signatures inside.

    ``windows`` are the compact windows of ``a``, if known.
    """
    nothing = [], [], np.zeros(0, np.uint64)
    if min(len(a), len(b)) < _SIZE:
        return nothing
    offsets, signs, places = _offsets(windows or compact_windows(min_hashes(a), _SIZE), b)
    if not len(offsets):
        return nothing
    place = np.full(len(a), -1, np.int64)
    _align(a, b, offsets, place)
    # A word put in or left out near a passage's end leaves a short piece at an offset of its own.
    order = np.argsort(b, kind="stable")
    rest = np.flatnonzero(place < 0)
    at = np.minimum(np.searchsorted(b[order], a[rest]), len(b) - 1)
    hit = b[order][at] == a[rest]
    near, counts = np.unique(order[at[hit]] - rest[hit], return_counts=True)
    near, known = near[counts >= 2], np.sort(offsets)
    close = np.searchsorted(known, near - SHINGLE_WORDS) < np.searchsorted(known, near + SHINGLE_WORDS, side="right")
    _align(a, b, near[close], place)
    known = place >= 0
    count = np.cumsum(np.concatenate([[0], known]))
    count = count[_SIZE:] - count[:-_SIZE]
    low = sliding(np.minimum, np.where(known, place, len(b)), _SIZE)
    high = sliding(np.maximum, place, _SIZE)
    span = np.maximum(high - low + 1, _SIZE)
    good = np.flatnonzero(count >= SIMILARITY * (_SIZE + span - count))
    # Ranges end with shingles that the other text has.
    at = np.arange(len(a))
    after = np.minimum.accumulate(np.where(known, at, len(a))[::-1])[::-1]
    before = np.maximum.accumulate(np.where(known, at, -1))
    starts, ends = after[good], before[good + _SIZE - 1] + 1
    edges = np.zeros(len(a) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    return _ranges(starts, ends), _ranges(low[good], high[good] + 1), signs[np.cumsum(edges)[places] > 0]


def may_share(text: np.ndarray, ordered: np.ndarray) -> bool:
    """Whether a passage's length of ``text`` has enough shingles of another text, given as ``ordered`` ones, to repeat there."""
    if min(len(text), len(ordered)) < _SIZE:
        return False
    at = np.minimum(np.searchsorted(ordered, text), len(ordered) - 1)
    count = np.cumsum(np.concatenate([[0], ordered[at] == text]))
    most = (count[_SIZE:] - count[:-_SIZE]).max()
    return most >= SIMILARITY * (2 * _SIZE - most)


def further_ranges(text: np.ndarray, ranges: list[tuple[int, int]], other: np.ndarray,
                   ordered: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges of ``text`` that repeat passages of ``other`` (``ordered``: its sorted shingles) too, besides ``ranges``."""
    rest, found, new = text.copy(), [], ranges
    while new:
        for start, end in new:
            # Values that stand nowhere else, so that these shingles match nothing again.
            rest[start:end - SHINGLE_WORDS + 1] = mix(~np.arange(start, end - SHINGLE_WORDS + 1, dtype=np.uint64))
        new = shared_passages(rest, other)[0] if may_share(rest, ordered) else []
        found += new
    return found


def _ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges of overlapping runs of shingles, merged."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]])[:len(starts)])
    last = np.append(new[1:], len(starts))[:len(new)] - 1
    return list(zip(starts[new].tolist(), (ends[last] + SHINGLE_WORDS - 1).tolist(), strict=True))


def parts_around(text: bytes, wanted: np.ndarray) -> list[tuple[int, bytes]]:
    """The parts of a text around passages with ``ENOUGH`` of the ``wanted`` signatures, each with its first word's index."""
    lower, starts, ends, hashes = words_of(text)
    found = min_hashes(window_hashes(hashes, SHINGLE_WORDS))
    if found.shape[1] < _SIZE:
        return []
    at = np.flatnonzero(np.isin(sliding(np.minimum, found, _SIZE), wanted).sum(axis=0) >= ENOUGH)
    new = np.flatnonzero(np.diff(at, prepend=-4 * PASSAGE_WORDS) > 3 * PASSAGE_WORDS)
    low = np.maximum(at[new] - PASSAGE_WORDS, 0)
    high = np.minimum(at[np.append(new[1:], len(at))[:len(new)] - 1] + 2 * PASSAGE_WORDS, len(hashes))
    return [(i, lower[starts[i]:ends[j - 1]]) for i, j in zip(low.tolist(), high.tolist(), strict=True)]


def restored(parts: list[dict], side: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a text's parts, and the index in the text of each word.

    Between parts stand values that no other ``side`` has, enough to keep passages from reaching over.
    """
    words = [words_of(part["text"])[3] for part in parts]
    size = sum(len(w) + _SIZE for w in words)
    found = mix(np.arange(size, dtype=np.uint64) + np.uint64((side + 1) << 40))
    index, at = np.arange(size), 0
    for part, own in zip(parts, words, strict=True):
        inside = window_hashes(own, SHINGLE_WORDS)
        found[at:at + len(inside)] = inside
        index[at:at + len(own) + _SIZE] += part["start"] - at
        at += len(own) + _SIZE
    return found[:size - _SIZE - SHINGLE_WORDS + 1], index


def _digest(hashes: np.ndarray) -> np.int64:
    return window_hashes(hashes, len(hashes)).view(np.int64)[0] if len(hashes) else np.int64(0)


def _members(about: DataFrame) -> DataFrame:
    """The texts (``words``) of each signature that several have, with the ``first`` and ``last`` of them."""
    # Brought together once, for the count and for the join.
    rows = about.select("words", F.explode("signatures").alias("signature")).repartition("signature")
    shared = rows.groupBy("signature").agg(F.min("words").alias("first"), F.max("words").alias("last"))
    return rows.join(shared.where("first < last"), "signature").distinct()


def _picked(texts: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``texts`` without those whose ``name`` is not among ``ids``, if these are few enough to tell before a shuffle."""
    return texts.join(F.broadcast(ids), name, "left_semi") if ids.count() <= FEW_IDS else texts


def _parts(members: DataFrame, firsts: DataFrame, texts: DataFrame) -> DataFrame:
    """``words`` and ``parts`` (what ``restored`` takes) of all texts with passages that others may have."""
    wanted = (members.groupBy("words").agg(F.collect_set("signature").alias("wanted")).where(F.size("wanted") >= ENOUGH)
              .join(firsts.select("words", F.col("first").alias("id")), "words").checkpoint())
    texts = _picked(texts, wanted.select("id"), "id")

    def run(batches):
        for batch in batches:
            out = []
            for words, wanted, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = parts_around(text, np.array(wanted, np.int64).view(np.uint64))
                if found:
                    out.append({"words": words, "parts": [{"start": at, "text": part} for at, part in found]})
            if out:
                yield pa.RecordBatch.from_pylist(out, pa.schema([("words", pa.int64()), ("parts", _PARTS)]))

    # Rows with the same id are one document.
    return (wanted.join(texts, "id").groupBy("id", "words").agg(F.first("wanted").alias("wanted"), F.max("text").alias("text"))
            .drop("id").mapInArrow(run, "words bigint, parts array<struct<start: int, text: binary>>"))


def _pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of the texts that share ``ENOUGH`` signatures of which one of them is the first or last text."""
    rows = members.select("signature", "words", F.explode(F.array("first", "last")).alias("other")).where("words <> other")
    pairs = rows.select("signature", F.least("words", "other").alias("a"), F.greatest("words", "other").alias("b"))
    # A pair may come from both its texts, so signatures are told apart by their least and greatest.
    return pairs.groupBy("a", "b").agg(F.min("signature").alias("x"), F.max("signature").alias("y")).where(
        "x < y" if ENOUGH > 1 else "true").select("a", "b")


def _with_parts(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """``pairs`` (stored) with the parts of both texts. The pairs of a text ``a`` that has many are dealt over several tasks."""
    parts = _picked(parts, pairs.select(F.explode(F.array("a", "b")).alias("words")).distinct(), "words")
    # Tasks are dealt before texts are joined, so that these are shuffled less often.
    spread = pairs.groupBy("a").agg(F.ceil(F.count("*") / PAIRS_A_TASK).cast("int").alias("tasks"))
    dealt = pairs.join(spread, "a").select("a", "b", F.pmod(F.xxhash64("b"), "tasks").cast("int").alias("task"))
    copies = parts.withColumnRenamed("words", "a").join(spread, "a").select(
        "a", F.col("parts").alias("a_parts"), F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
    both = dealt.join(parts.select(F.col("words").alias("b"), F.col("parts").alias("b_parts")), "b").join(copies, ["a", "task"])
    return both.select("a", "b", "a_parts", "b_parts")


def _verified(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Both texts of every pair that shares passages: ``words``, ``other``, ``ranges`` and the ``signatures`` inside."""
    def verify(batches):
        last = None
        for batch in batches:
            out = []
            for a, b, a_parts, b_parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if a != last:  # pairs of the same first text mostly follow each other
                    one, one_index = restored(a_parts)
                    one_ordered, windows, last = np.sort(one), None, a
                two, two_index = restored(b_parts, 1)
                two_ordered = np.sort(two)
                if not may_share(one, two_ordered):
                    continue
                windows = windows or compact_windows(min_hashes(one), _SIZE)
                ours, theirs, signs = shared_passages(one, two, windows)
                if ours:
                    signs = signs.view(np.int64)
                    ours, theirs = (ours + further_ranges(one, ours, two, two_ordered),
                                    theirs + further_ranges(two, theirs, one, one_ordered))
                    out += [(a, b, [(one_index[x], one_index[y - 1] + 1) for x, y in ours], signs),
                            (b, a, [(two_index[x], two_index[y - 1] + 1) for x, y in theirs], signs)]
            if out:
                words, others, ranges, signs = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.int64()), pa.array(others, pa.int64()),
                     pa.array([[{"start": x, "end": y} for x, y in r] for r in ranges], _RANGES),
                     pa.array(signs, pa.list_(pa.int64()))], names=["words", "other", "ranges", "signatures"])

    return _with_parts(pairs, parts).mapInArrow(
        verify, "words bigint, other bigint, ranges array<struct<start: int, end: int>>, signatures array<bigint>").checkpoint()


def _shared(rows: DataFrame) -> DataFrame:
    """The ``rows`` whose signature several have."""
    return rows.join(rows.groupBy("signature").agg(F.count("*").alias("size")).where("size > 1").drop("size"), "signature")


def _key_rows(members: DataFrame, found: DataFrame, parts: DataFrame) -> DataFrame:
    """``signature`` (a narrower key), ``content``, ``words`` and ``place`` of passages whose signatures have unmatched texts."""
    matched = found.select("words", F.col("other").alias("first"), F.explode("signatures").alias("signature"))
    unmatched = members.where("words <> first").join(matched, ["signature", "words", "first"], "left_anti")
    wanted = (members.join(unmatched.select("signature").distinct(), "signature", "left_semi")
              .groupBy("words").agg(F.collect_set("signature").alias("wanted")).where(F.size("wanted") >= ENOUGH))

    def run(batches):
        for batch in batches:
            for words, wanted, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found, index = restored(parts)
                keys, content, places = passage_keys(found, np.array(wanted, np.int64).view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(np.full(len(keys), words, np.int64)), pa.array(index[places])],
                    names=["signature", "content", "words", "place"])

    rows = wanted.join(parts, "words").mapInArrow(run, "signature bigint, content bigint, words bigint, place bigint")
    return _shared(rows.checkpoint().repartition("signature")).checkpoint()


def _ranges_by_start(found: DataFrame) -> DataFrame:
    """``words``, ``start``, ``end`` and ``other``: one range for each start, so no text has more ranges than words."""
    return (found.select("words", "other", F.explode("ranges").alias("range")).select("words", "other", "range.*")
            .groupBy("words", "start").agg(F.max("end").alias("end"), F.min("other").alias("other")))


def _unsettled(rows: DataFrame, found: DataFrame, keys: list[str], step: int) -> DataFrame:
    """The ``rows`` of groups (equal ``keys``) in which a pair can still add a link or a range.

    Where all passages are known to repeat, in texts of one class, none can. Adds each text's ``class``, whether its passage
    is ``open`` (not known to repeat), the group's ``size``, and one of its texts (``first``), another at each ``step``.
    """
    classes = connected_components(found.select(F.col("words").alias("a"), F.col("other").alias("b")))
    known = _ranges_by_start(found).groupBy("words").agg(F.collect_list(F.struct("start", "end")).alias("known"))
    inside = F.exists("known", lambda r: F.col("place").between(r["start"], r["end"]))
    about = known.join(classes.withColumnRenamed("node", "words"), "words")
    rows = rows.join(about, "words", "left").select(
        "signature", "content", "words", "place", F.coalesce("component", "words").alias("class"),
        (~F.coalesce(inside, F.lit(False))).alias("open")).repartition("signature")
    groups = rows.groupBy(keys).agg(
        F.min(F.struct(F.xxhash64("words", F.lit(step)), "words"))["words"].alias("first"), F.count("*").alias("size"),
        (F.max("open") | (F.min("class") < F.max("class"))).alias("unsettled"))
    return rows.join(groups.where("size > 1 and unsettled").drop("unsettled"), keys).checkpoint()


def _matches(about: DataFrame, firsts: DataFrame, texts: DataFrame) -> DataFrame:
    """All verified pairs that add a link or a range, as ``_verified`` gives them."""
    members = _members(about).checkpoint()
    parts = _parts(members, firsts, texts).checkpoint()
    tried = _pairs(members).checkpoint()
    found = _verified(tried, parts)
    rows, keys, limit = _key_rows(members, found, parts), ["signature", "content"], 0
    every = rows
    while True:
        rows = _unsettled(rows, found, keys, limit)
        if limit and rows.isEmpty():
            return found
        # All are compared with one text, another each time, and in full once their group is not above a growing size.
        others = rows.where((F.col("words") == F.col("first")) | (F.col("size") <= limit)).select(
            *keys, F.col("words").alias("other"), F.col("class").alias("other_class"), F.col("open").alias("other_open"))
        useful = F.col("open") | F.col("other_open") | (F.col("class") != F.col("other_class"))
        pairs = (rows.join(others, keys).where("words <> other").where(useful)
                 .select(F.least("words", "other").alias("a"), F.greatest("words", "other").alias("b"))
                 .distinct().join(tried, ["a", "b"], "left_anti").checkpoint())
        tried, found = tried.union(pairs), found.union(_verified(pairs, parts))
        if limit:
            rows, limit = rows.where(F.col("size") > limit).select("signature", "content", "words", "place"), 4 * limit
        else:  # Passages that are the same word for word are linked now, so one of them stands for all.
            rows = every.groupBy("signature", "content").agg(F.min(F.struct("words", "place")).alias("row")).select(
                "signature", "content", "row.*")
            keys, limit = ["signature"], 1


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages, one row each.

    ``n_words``, ``ranges`` (array of {start, end}: the words in repeated passages; they may overlap),
    ``n_repeated`` (how many these are), ``other_id``, a document that shares one, and ``class_id``, the
    smallest id among all documents that shared passages link with it, directly or through others.
    """
    session.checkpoint_root(docs.sparkSession)
    docs = docs.where(F.col(doc_id).isNotNull())

    def describe(texts: list) -> dict[str, list]:
        found = [words_of(t or b"")[3] for t in texts]
        return {"n_words": [len(h) for h in found], "words": [int(_digest(h)) for h in found],
                "signatures": [signatures(window_hashes(h, SHINGLE_WORDS)).view(np.int64) if len(h) >= PASSAGE_WORDS else None
                               for h in found]}

    about = map_texts(docs, lambda: describe, "n_words bigint, words bigint, signatures array<bigint>", text, keep=[doc_id])
    about = about.where(F.col("n_words") >= PASSAGE_WORDS).withColumnRenamed(doc_id, "id").checkpoint()
    firsts = about.groupBy("words").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").cast("binary").alias("text"))
    ids = firsts.select(F.col("words").alias("other"), F.col("first").cast("bigint").alias("other_id"))
    matches = _matches(about, firsts, texts).join(ids, "other")
    links = matches.join(ids.select(F.col("other").alias("words"), F.col("other_id").alias("own_id")), "words")
    classes = connected_components(links.select(F.col("own_id").alias("a"), F.col("other_id").alias("b")))
    ranges = (_ranges_by_start(matches.select("words", F.col("other_id").alias("other"), "ranges"))
              .select("words", "other", F.struct(F.col("start").cast("int").alias("start"),
                                                 F.col("end").cast("int").alias("end")).alias("range"))
              .groupBy("words").agg(F.collect_list("range").alias("found"), F.min("other").alias("other")))
    groups = firsts.join(ranges, "words", "left").where("first < last or found is not null")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end")))
    copy = F.when(F.col("id") == F.col("first"), F.col("last")).otherwise(F.col("first"))
    copied = F.col("first") < F.col("last")
    return (about.join(groups, "words").join(classes, F.col("first") == F.col("node"), "left")
            .select(F.col("id").alias(doc_id), "n_words",
                    F.when(copied, copy).otherwise(F.col("other")).alias("other_id"),
                    F.when(copied, whole).otherwise(F.array_sort("found")).alias("ranges"),
                    F.coalesce("component", "first").alias("class_id"))
            .withColumn("n_repeated", hit_words("ranges"))
            .select(doc_id, "n_words", "other_id", "ranges", "n_repeated", "class_id"))
