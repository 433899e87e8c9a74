"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A text's fingerprint has a bit set where over half of its word shingles' 64-bit
hashes have it. Equal fingerprints are merged first, so copies cost nothing
more. The distinct ones are laid out in tiles by the population counts of their
four 16-bit parts. Two fingerprints within ``radius`` bits differ by no more
than that in the sum of these counts, so other tile pairs are skipped; the rest
are compared exactly, by exclusive-or and bit count. Each tile pair reports a
spanning forest of its links, which connects the same documents as all of them.

Null, empty and wordless texts have fingerprint zero and are linked like any
other. Repeated rows are kept, each with the same component.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightgauge import session
from flightgauge.llm.components import connected_components
from flightgauge.llm.texts import map_texts

#: Fingerprints in a tile, on average at most.
TILE_ROWS = 2048
PARTS, PART_BITS = 4, 16
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` words, as a signed integer."""
    tokens = text.lower().split()  # of bytes: A-Z, and ASCII white space
    if not tokens:
        return 0
    line = b" ".join(tokens)
    size = min(words, len(tokens))
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()][:len(tokens) - size + 1]
    ends = [*spaces.tolist(), len(line)][size - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, ends, strict=True)], "<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256, dtype=np.int64)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = 3, seed: int = 42,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``simhash`` (long), the fingerprint of each whole text."""
    return map_texts(docs, lambda: lambda texts: {"simhash": [fingerprint(t or b"", words, seed) for t in texts]},
                     "simhash bigint", text, keep)


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between two arrays of fingerprints."""
    root: dict[int, int] = {}
    bits = right.view(np.uint64)[None, :]

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    forest = []
    for at in range(0, len(left), 256):
        near = np.bitwise_count(left[at:at + 256].view(np.uint64)[:, None] ^ bits) <= radius
        for i, j in zip(*(x.tolist() for x in np.nonzero(near)), strict=True):
            a, b = int(left[at + i]), int(right[j])
            if a != b and (x := find(a)) != (y := find(b)):
                root[x] = y
                forest.append((a, b))
    return forest


def link_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``simhash`` values within ``radius`` bits."""
    session.checkpoint_root(prints.sparkSession)
    counts = [F.bit_count(F.shiftrightunsigned("simhash", PART_BITS * i).bitwiseAND(F.lit(2**PART_BITS - 1)))
              for i in range(PARTS)]
    base = PART_BITS + 1
    key = sum((c * base**i for i, c in enumerate(counts)), F.lit(0))
    keyed = prints.select("simhash", key.cast("int").alias("key"))
    # At most 17**4 keys, however many fingerprints: small enough to broadcast.
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"))
    tiles = (keyed.join(F.broadcast(sizes), "key")
             .withColumn("part", F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int"))
             .groupBy("key", "part").agg(F.collect_list("simhash").alias("prints")).checkpoint())
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=PARTS)
             if sum(map(abs, s)) <= radius and s >= (0,) * PARTS]
    step = F.explode(F.array(*[F.struct(*[F.lit(x).alias(f"s{i}") for i, x in enumerate(s)]) for s in steps]))
    digit = lambda i: F.floor(F.col("key") / base**i) % base + F.col(f"step.s{i}")
    valid = [digit(i).between(0, PART_BITS) for i in range(PARTS)]
    other = sum((digit(i) * base**i for i in range(PARTS)), F.lit(0)).cast("int")
    names = tiles.select("key", "part")
    pairs = (names.withColumn("step", step).where(valid[0] & valid[1] & valid[2] & valid[3])
             .select("key", "part", other.alias("key2"))
             .join(names.select(F.col("key").alias("key2"), F.col("part").alias("part2")), "key2")
             .where("key <> key2 or part <= part2"))
    both = (pairs.join(tiles, ["key", "part"])
            .join(tiles.select(F.col("key").alias("key2"), F.col("part").alias("part2"),
                               F.col("prints").alias("prints2")), ["key2", "part2"]))

    def compare(batches):
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1), strict=True):
                links = near_pairs(a.values.to_numpy(), b.values.to_numpy(), radius)
                if links:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.int64()) for x in zip(*links, strict=True)], names=["a", "b"])

    return both.select("prints", "prints2").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                    radius: int = 2, seed: int = 42) -> DataFrame:
    """Every document's id, ``simhash`` and ``component_id``.

    ``component_id`` is the smallest id that is reachable over links between
    fingerprints that differ in at most ``radius`` bits.
    """
    session.checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, text, words, seed, keep=[doc_id]).checkpoint()
    prints = found.groupBy("simhash").agg(F.min(doc_id).alias("least")).checkpoint()
    parts = connected_components(link_fingerprints(prints, radius))
    named = prints.join(parts.withColumnRenamed("node", "simhash"), "simhash", "left")
    named = named.select("simhash", "least", F.coalesce("component", "simhash").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return found.join(named.join(least, "component").select("simhash", "component_id"), "simhash")


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                  radius: int = 2) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows without an id stay as they are, since nothing names them.
    """
    named = docs.where(F.col(doc_id).isNotNull())
    kept = near_duplicates(named, doc_id, text, words, radius).where(F.col(doc_id) == F.col("component_id"))
    one = named.dropDuplicates([doc_id]).join(kept.select(doc_id).distinct(), doc_id, "left_semi")
    return one.select(docs.columns).union(docs.where(F.col(doc_id).isNull()))
