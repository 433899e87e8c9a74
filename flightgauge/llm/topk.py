"""Exact top-k inner-product search with the threshold algorithm.

Candidates are packed into blocks that hold, for each dimension, the list of
their rows sorted by that component. A query walks the lists from the end that
suits its sign, scores every row it meets in full, and stops once the best score
an unseen row could still have is below its k-th best. Each query keeps its best
rows from block to block in a task, so later blocks stop sooner, and the best
rows of all tasks are merged at the end. With many queries, each task searches for
a group of them, small enough to remember.

Components are turned into integers, floor(scale * x), so scores are exact; ties
go to the smaller id. Vectors that are null or hold null or non-finite
components take no part; shorter ones count as ending in zeros. A row is never
its own result, but a repeated row is a result like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightgauge import session

#: Rows in a block of candidates and of queries, and query blocks whose best rows a task remembers.
BLOCK_ROWS, QUERY_ROWS, REMEMBERED = 2048, 256, 500


def integer_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v`` (array of long) of the rows that take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull() & finite).select(
        F.col(key).cast("bigint").alias("id"), whole.alias("v"))


def _pack(rows: DataFrame, size: int, lists: bool) -> DataFrame:
    """Rows of each partition packed into blocks; ``lists`` adds the order of rows by each component."""

    def run(batches):
        number = 0
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                found = part.column(1).to_pylist()
                width = max(map(len, found))
                matrix = np.array([v + [0] * (width - len(v)) for v in found], np.int64).reshape(len(found), width)
                order = np.argsort(matrix, axis=0, kind="stable").astype(np.int32) if lists else matrix[:0]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64()),
                    "width": pa.array([width], pa.int32()),
                    "ids": [part.column(0).to_numpy().tobytes()], "matrix": [matrix.tobytes()],
                    "lists": [order.tobytes()]})
                number += 1

    return rows.mapInArrow(run, "block bigint, width int, ids binary, matrix binary, lists binary")


class Best:
    """The best rows that one query has met: scores and ids, best first."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(self.ids) == self.k:
            good = scores >= self.scores[-1]
            scores, ids = scores[good], ids[good]
        if len(ids):
            scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]


def threshold_search(query: np.ndarray, ids: np.ndarray, matrix: np.ndarray, lists: np.ndarray, best: Best) -> int:
    """Add a block's rows to ``best`` where they belong; returns how many rows were scored."""
    used = np.flatnonzero(query[:matrix.shape[1]])
    weights = query[used]
    if not len(used):
        best.add(np.zeros(len(ids), np.int64), ids)
        return len(ids)
    rows = len(ids)
    seen = np.zeros(rows, bool)
    depth, step = 0, 4
    up, down = used[weights > 0], used[weights < 0]
    while depth < rows:
        upto = min(rows, depth + step)
        met = np.zeros(rows, bool)
        met[lists[rows - upto:rows - depth, up]] = True
        met[lists[depth:upto, down]] = True
        new = np.flatnonzero(met & ~seen)
        seen |= met
        if len(new):
            best.add(matrix[new] @ query[:matrix.shape[1]], ids[new])
        depth, step = upto, step * 2
        bound = (matrix[lists[rows - depth, up], up] @ query[up]) + (matrix[lists[depth - 1, down], down] @ query[down])
        if len(best.ids) == best.k and best.scores[-1] > bound:
            break
    return int(seen.sum())


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
          scale: int = 1024) -> DataFrame:
    """The ``k`` other rows with the largest inner product for each row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``.
    """
    spark = vectors.sparkSession
    session.checkpoint_root(spark)
    slots = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = _pack(integer_vectors(vectors, key, vector, scale), BLOCK_ROWS, lists=True)
    queries = _pack(integer_vectors(vectors.where(is_query), key, vector, scale), QUERY_ROWS, lists=False).checkpoint()
    # Each block of candidates has one slot, and each block of queries visits every slot. Each group of
    # queries has slots of its own; groups are half full on average, so that none grows beyond the limit.
    count = queries.count()
    groups = 1 if count <= REMEMBERED else -(-2 * count // REMEMBERED)
    slot = F.pmod(F.xxhash64("block"), F.lit(slots)).cast("int")
    blocks = blocks.withColumn("slot", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(groups - 1)), lambda group: group * slots + slot))).repartition(slots * groups, "slot")
    group = F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int")
    visits = queries.select(F.col("block").alias("query_block"), F.col("width").alias("query_width"),
                            F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"),
                            F.explode(F.sequence(group * slots, group * slots + slots - 1)).alias("slot"))
    pairs = blocks.join(visits.repartition(slots * groups, "slot"), "slot")

    def search(batches):
        found: dict[int, tuple[np.ndarray, np.ndarray, list[Best]]] = {}

        def results():
            for block, (ids, matrix, best) in found.items():
                sizes = [len(b.ids) for b in best]
                own = (matrix * matrix).sum(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "query_block": np.full(sum(sizes), block, np.int64), "query": np.repeat(np.arange(len(ids)), sizes),
                    "query_id": np.repeat(ids, sizes), "own": np.repeat(own, sizes),
                    "id": np.concatenate([b.ids for b in best]), "score": np.concatenate([b.scores for b in best])})
            found.clear()

        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                matrix = np.frombuffer(row["matrix"], np.int64).reshape(len(ids), row["width"])
                lists = np.frombuffer(row["lists"], np.int32).reshape(matrix.shape)
                if row["query_block"] not in found:
                    if len(found) >= REMEMBERED:
                        yield from results()
                    own = np.frombuffer(row["query_ids"], np.int64)
                    found[row["query_block"]] = (own, np.frombuffer(row["queries"], np.int64).reshape(
                        len(own), row["query_width"]), [Best(k + 1) for _ in own])
                _, queries_, best = found[row["query_block"]]
                width = max(row["width"], row["query_width"])
                for query, one in zip(queries_, best, strict=True):
                    threshold_search(np.pad(query, (0, width - len(query))), ids, matrix, lists, one)
        yield from results()

    best = pairs.select("width", "ids", "matrix", "lists", "query_block", "query_width", "query_ids", "queries") \
        .mapInArrow(search, "query_block bigint, query bigint, query_id bigint, own bigint, id bigint, score bigint")
    # One entry with the query's own id and score is the query itself.
    mine = (F.col("id") == F.col("query_id")) & (F.col("score") == F.col("own"))
    order = Window.partitionBy("query_block", "query").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    itself = F.min(F.when(mine, F.col("place"))).over(Window.partitionBy("query_block", "query"))
    rank = F.col("place") - F.when(F.col("place") > F.col("itself"), 1).otherwise(0)
    return (ranked.withColumn("itself", itself).where(~F.col("place").eqNullSafe(F.col("itself")))
            .select("query_id", rank.cast("int").alias("rank"), "id", "score").where(F.col("rank") <= k))
