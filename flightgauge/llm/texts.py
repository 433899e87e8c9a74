"""Shared helpers: per-row work on whole texts, and fast word hashes.

``map_texts`` streams Arrow batches through a Python function that sees one
text column and adds columns beside the kept ones. Everything else here works
on the UTF-8 bytes of one text with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

BATCH_ROWS = 1000


def without(df: DataFrame, names: list[str]) -> list[str]:
    """Columns of ``df`` whose names do not clash (in any letter case) with ``names``."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def map_texts(df: DataFrame, make: Callable[[], Callable[[list], dict[str, list]]], schema: str,
              text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the columns of ``schema``, computed from the whole value of column ``text``.

    ``make`` runs once per task and returns a function from a list of texts
    (``bytes`` of UTF-8, or None for null) to a dict of equally long lists.
    ``keep`` names the input columns to pass on (default: all); one whose name
    clashes with a new column gives way to it.
    """
    added = StructType.fromDDL(schema)
    kept = [c for c in without(df, added.names) if keep is None or c in keep]
    source = df.select(*[F.col(f"`{c}`") for c in kept],
                       F.col(f"`{text}`").cast(StringType()).cast("binary").alias("__text"))
    out = StructType([df.schema[c] for c in kept] + added.fields)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                new = compute(batch.column(len(kept)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).cast(arrow.field(i).type) for i in range(len(kept))]
                    + [pa.array(new[f.name], type=arrow.field(f.name).type) for f in added.fields],
                    names=out.names)

    return source.mapInArrow(run, out)


def bounded_sample(df: DataFrame, key: str, rows: int, total: int | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` chosen by a hash of ``key`` (all, if fewer).

    The choice depends only on the keys, so it is the same in every run.
    """
    total = df.count() if total is None else total
    if total <= rows:
        return df
    # At least about a thousand of these parts are taken, so the share of a huge table does not round to nothing.
    parts = 1_000_000 * max(1, total // (1000 * rows))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(parts)) < rows * parts // total)


_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers, modulo 2**64, of the rolling hash's base or its inverse."""
    if len(_powers[inverse]) < n:
        factors = np.full(max(n, 1 << 17), _INVERSE if inverse else _BASE, np.uint64)
        factors[0] = 1
        _powers[inverse] = np.multiply.accumulate(factors)
    return _powers[inverse][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_bounds(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of bytes that ``is_word`` marks."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[data]
    change = np.flatnonzero(inside[1:] != inside[:-1])
    return change[::2], change[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[start:end]``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(data) + 1, inverse=True)[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive word hashes."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(len(words)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(len(words) + 1, inverse=True)[:len(words) - size + 1])
