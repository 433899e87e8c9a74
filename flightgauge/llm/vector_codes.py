"""Vectors compressed to one small code for each of their parts.

Components become integers, floor(scale * x), and vectors are cut into equal
consecutive parts. Each part position has a codebook, which starts as that part of
the vectors with the smallest ids and is refined by rounds of k-means; a part's code
is the index of its nearest entry.

Distances need no multiplication for each vector: a batch has few distinct integers
in a dimension, so their squared differences to all entries are tabulated once, and
the distance of a part is a sum of table rows, looked up by the integers' codes. All
arithmetic is on integers, so results do not depend on how rows are divided.

Vectors that are null or hold null or non-finite components are dropped; shorter
ones count as ending in zeros. Null ids come last. Repeated rows count each time. If
there are fewer vectors than entries, the codebooks are as small. Components
should stay below a million, so that no sum of squares exceeds 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightgauge.llm.texts import without

#: Rows whose distances to all entries are held at once.
CHUNK_ROWS = 2048


def integer_parts(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """The rows that take part, with their integer components as ``__v``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return vectors.where(F.col(vector).isNotNull() & finite).withColumn("__v", whole)


def _matrix(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of ``parts`` times ``width`` integers."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), parts * width), np.int64)
    out[np.arange(parts * width) < sizes[:, None]] = column.flatten().to_numpy()
    return out.reshape(len(column), parts, width)


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the first of equally near ones, and its squared distance."""
    sums = np.zeros((len(values), len(entries)), np.int64)
    for dimension in range(values.shape[1]):
        known, codes = np.unique(values[:, dimension], return_inverse=True)
        table = (known[:, None] - entries[:, dimension]) ** 2
        sums += table[codes]
    found = sums.argmin(axis=1)
    return found, sums[np.arange(len(values)), found]


def assign(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances of vectors, both by row and part."""
    codes = np.zeros(values.shape[:2], np.int64)
    errors = np.zeros(values.shape[:2], np.int64)
    for at in range(0, len(values), CHUNK_ROWS):
        chunk = slice(at, at + CHUNK_ROWS)
        for part, entries in enumerate(codebooks):
            codes[chunk, part], errors[chunk, part] = nearest(values[chunk, part], entries)
    return codes, errors


def _refined(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused ones stay."""
    parts, size, width = codebooks.shape

    def run(batches):
        sums = np.zeros((parts * size, width + 1), np.int64)
        for batch in batches:
            values = _matrix(batch.column(0), parts, width)
            codes, _ = assign(values, codebooks)
            for part in range(parts):
                counted = np.concatenate([values[:, part], np.ones((len(values), 1), np.int64)], axis=1)
                np.add.at(sums, part * size + codes[:, part], counted)
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.repeat(width + 1)), pa.array(np.tile(np.arange(width + 1), len(used))),
             pa.array(sums[used].ravel())], names=["entry", "place", "total"])

    found = rows.select("__v").mapInArrow(run, "entry bigint, place bigint, total bigint")
    # One row for each component of the codebooks, however many vectors there are.
    new, sums = codebooks.reshape(parts * size, width).copy(), np.zeros((parts * size, width + 1), np.int64)
    for entry, place, total in found.groupBy("entry", "place").agg(F.sum("total")).collect():
        sums[entry, place] = total
    used = sums[:, -1] > 0
    new[used] = sums[used, :-1] // sums[used, -1:]
    return new.reshape(codebooks.shape)


def learn_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 1024,
                    parts: int = 4, size: int = 256, rounds: int = 4) -> np.ndarray:
    """Integer codebooks, indexed by part, entry and position within the part."""
    rows = integer_parts(vectors, vector, scale)
    longest = rows.agg(F.max(F.size("__v"))).first()[0] or 0
    width = -(-longest // parts)
    first = rows.select("__v").orderBy(F.col(key).asc_nulls_last(), "__v").limit(size).collect()
    start = np.zeros((len(first), parts * width), np.int64)
    for i, (found,) in enumerate(first):
        start[i, :len(found)] = found
    codebooks = start.reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(first) else 0):
        codebooks = _refined(rows, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding", scale: int = 1024,
           keep: list[str] | None = None) -> DataFrame:
    """Add ``codes`` (array of int, one for each part) and ``error``, the squared distance to their entries."""
    parts, _, width = codebooks.shape
    added = StructType.fromDDL("codes array<int>, error bigint")
    kept = [c for c in without(vectors, added.names) if keep is None or c in keep]
    out = StructType([vectors.schema[c] for c in kept] + added.fields)
    arrow = to_arrow_schema(out)

    def run(batches):
        for batch in batches:
            codes, errors = assign(_matrix(batch.column(len(kept)), parts, width), codebooks)
            ends = pa.array(np.arange(0, codes.size + 1, parts, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).cast(arrow.field(i).type) for i in range(len(kept))]
                + [pa.ListArray.from_arrays(ends, pa.array(codes.ravel().astype(np.int32))).cast(arrow.field("codes").type),
                   pa.array(errors.sum(axis=1))], names=out.names)

    rows = integer_parts(vectors, vector, scale)
    return rows.select(*[F.col(f"`{c}`") for c in kept], "__v").mapInArrow(run, out)


def decode(codes: list[int], codebooks: np.ndarray, scale: int = 1024) -> np.ndarray:
    """The vector that a list of codes stands for."""
    return codebooks[np.arange(len(codes)), codes].ravel() / scale
