"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A letter trigram's vector is the
product of its letters' vectors, each rotated by its place, so that order
counts. A text's vector is the sum over its trigrams, and a language's profile
the sum over its training texts, each scaled to length one, less the mean of all
profiles. A text gets the language whose profile has the largest cosine with it.

Letters are lower-cased; everything between words counts as one space. A null
text, or one without a letter, gets the language ``und`` and score 0. Ties go to
the language that sorts first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightgauge.llm.texts import bounded_sample, map_texts, mix

UNDETERMINED = "und"
DIMENSIONS = 1024
#: Labelled rows that the profiles are learned from, at most about.
TRAINING_ROWS = 20_000
#: Texts whose trigram counts are multiplied at once, and characters counted at once.
GROUP, PIECE = 256, 1 << 20
_letters: list[np.ndarray] = []


def _codes(text: str) -> np.ndarray:
    """The text's trigrams as integers of three 21-bit code points; 0 stands for a space."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    points[~_letters[0][points]] = 0
    again = np.flatnonzero((points[1:] == 0) & (points[:-1] == 0)) + 1
    points = np.delete(points, again)
    return (points[:-2] << 42) | (points[1:-1] << 21) | points[2:]


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigrams and their counts, gathered piece by piece for very long texts."""
    if len(text) <= PIECE:
        return np.unique(_codes(text), return_counts=True)
    parts = [np.unique(_codes(text[i:i + PIECE]), return_counts=True) for i in range(0, len(text), PIECE)]
    codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


def letter_vectors(points: np.ndarray, dimensions: int) -> np.ndarray:
    """The random +1/-1 vector of each code point, the same in every process."""
    blocks = np.arange(dimensions // 64, dtype=np.uint64)
    seeds = (points.astype(np.uint64)[:, None] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    bits = mix(mix(seeds + blocks * np.uint64(0xD1342543DE82EF95)))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def trigram_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Letters bound into trigrams: the product of the rotated letter vectors."""
    points, place = np.unique(np.stack([codes >> 42, (codes >> 21) & 0x1FFFFF, codes & 0x1FFFFF]),
                              return_inverse=True)
    first, second, third = place.reshape(3, -1)
    letters = letter_vectors(points, dimensions)
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]


def text_vectors(texts: list[str], dimensions: int) -> np.ndarray:
    """One row for each text: the sum of its trigrams' vectors, scaled to length one."""
    out = []
    for at in range(0, len(texts), GROUP):
        found = [trigrams(t) for t in texts[at:at + GROUP]]
        codes, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        counts = np.zeros((len(found), len(codes)), np.float32)
        counts[np.repeat(np.arange(len(found)), [len(f[0]) for f in found]), place] = \
            np.concatenate([f[1] for f in found])
        out.append(counts @ trigram_vectors(codes, dimensions).astype(np.float32))
    sums = np.concatenate(out)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


@dataclass
class Profiles:
    """Languages and their profile vectors, one row each, scaled to length one."""

    languages: list[str]
    vectors: np.ndarray


def learn(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          rows: int = TRAINING_ROWS, dimensions: int = DIMENSIONS) -> Profiles:
    """Profiles from texts with known languages (rows without either are left out).

    At most about ``rows`` rows are used, chosen by a hash of ``key``. The driver
    gets one vector for each language and task.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sample = bounded_sample(known.select(key, text, language), key, rows).select(text, language)

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, names = (batch.column(i).to_pylist() for i in (0, 1))
            for at in range(0, len(texts), GROUP):
                vectors = text_vectors(texts[at:at + GROUP], dimensions)
                for name, vector in zip(names[at:at + GROUP], vectors, strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "vector": [vector.tolist()]})

    parts = sample.mapInArrow(bundle, "lang string, vector array<double>")
    sums = (parts.select("lang", F.posexplode("vector").alias("at", "x")).groupBy("lang", "at")
             .agg(F.sum("x").alias("x")).groupBy("lang")
             .agg(F.array_sort(F.collect_list(F.struct("at", "x"))).alias("v")).orderBy("lang")
             .select("lang", "v.x").collect())
    if not sums:
        return Profiles([], np.zeros((0, dimensions)))
    vectors = np.array([r["x"] for r in sums])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    if len(vectors) > 1:
        vectors = vectors - vectors.mean(axis=0)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return Profiles([r["lang"] for r in sums], vectors.astype(np.float32))


def identify(docs: DataFrame, profiles: Profiles, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's profile (0 if negative)."""
    dimensions = profiles.vectors.shape[1]

    def make():
        def compute(texts: list) -> dict[str, list]:
            names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            read = [(t or b"").decode("utf-8", "replace") for t in texts]
            some = [i for i, t in enumerate(read) if profiles.languages and any(map(str.isalpha, t))]
            if some:
                cosines = text_vectors([read[i] for i in some], dimensions) @ profiles.vectors.T
                for i, best, score in zip(some, cosines.argmax(axis=1), cosines.max(axis=1), strict=True):
                    names[i], scores[i] = profiles.languages[best], float(min(max(score, 0.0), 1.0))
            return {"lang_pred": names, "score": scores}
        return compute

    return map_texts(docs, make, "lang_pred string, score double", text, keep)
