"""Removal of boilerplate lines that spread over many sites.

Every line is reduced to a hash, and the sites it occurs on to a HyperLogLog
sketch, merged by aggregation. Lines whose estimated number of sites is clearly
above the threshold are boilerplate; those near it get an exact distinct count.
A boilerplate line stays in one document, the one with the smallest id, and goes
from all others, so no text is lost altogether.

Only built-in DataFrame functions are used. Lines are compared without white space at
their ends, so it does not matter whether a text ends its lines in CR LF or LF. The number of sites alone decides, however short they are. Empty lines stay. Null texts
stay null, null sites count as no site, and a document whose lines all go keeps
an empty text. Rows with the same id are one document here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of a sketch's registers, and the relative distance from the threshold (five
#: standard errors of 1.04 / sqrt(registers)) within which sites are counted exactly.
SKETCH_BITS = 10
MARGIN = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)
#: ASCII white space, which may stand at the ends of a line.
SPACE = " \t\r\f\v"


def line_hash(line: Column) -> Column:
    """Hash of a line without white space at its ends."""
    return F.xxhash64(F.trim(line, F.lit(SPACE)))


def _is_filled(line: Column) -> Column:
    return F.trim(line, F.lit(SPACE)) != ""


def _lines(docs: DataFrame, doc_id: str, text: str, site: str) -> DataFrame:
    """The distinct lines, but for empty ones, of each document: ``doc``, ``site`` and ``line`` (a hash)."""
    hashes = F.transform(F.filter(F.split(text, "\n", -1), _is_filled), line_hash)
    return docs.select(F.col(doc_id).alias("doc"), F.col(site).alias("site"),
                       F.explode(F.array_distinct(hashes)).alias("line"))


def spread_lines(docs: DataFrame, min_sites: int = 10, doc_id: str = "doc_id",
                 text: str = "text", site: str = "source") -> DataFrame:
    """Lines (``line``, a hash) on ``min_sites`` sites or more, and the document (``keeper``) that keeps each."""
    lines = _lines(docs, doc_id, text, site)
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("site").cast("string"), F.lit(SKETCH_BITS))).alias("sites"),
        F.min("doc").alias("keeper")).where(F.col("sites") >= min_sites * (1 - MARGIN)).checkpoint()
    near = spread.where(F.col("sites") < min_sites * (1 + MARGIN))
    exact = (lines.join(near.select("line"), "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("exact")).where(F.col("exact") >= min_sites))
    clear = spread.where(F.col("sites") >= min_sites * (1 + MARGIN))
    return clear.select("line", "keeper").union(near.join(exact, "line").select("line", "keeper"))


def remove_spread_lines(docs: DataFrame, min_sites: int = 10, doc_id: str = "doc_id",
                        text: str = "text", site: str = "source") -> DataFrame:
    """Every document with its boilerplate lines removed, and ``n_lines_removed``."""
    spread = spread_lines(docs, min_sites, doc_id, text, site).checkpoint()
    gone = (_lines(docs, doc_id, text, site).select("doc", "line").join(spread, "line")
            .where(~F.col("doc").eqNullSafe(F.col("keeper")))
            .groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("line").alias("__gone")))
    lines = F.split(text, "\n", -1)
    kept = F.filter(lines, lambda x: ~F.array_contains("__gone", line_hash(x)))
    joined = docs.drop("n_lines_removed").join(gone, F.col(doc_id).eqNullSafe(F.col("__doc")), "left")
    new = F.when(F.col("__gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("__gone").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).cast("bigint")
    return joined.withColumns({"n_lines_removed": removed, text: new}).drop("__doc", "__gone")
