"""Jobs over the text tables of a data folder, each by one operator of this subpackage."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightgauge.llm import (
    byte_bpe, decontamination, html_text, language_id, line_dedup, passages, personal_data, quality, simhash,
    source_divergence, token_counts, topk, vector_codes,
)
from flightgauge.operators.enrich import BROADCAST_LIMIT_ROWS, bounded_broadcast
from flightgauge.sources.tables import Tables

TOKEN_LIMIT = 1024


def remainder(key: str, parts: int) -> F.Column:
    """crc32 of the key as text, modulo ``parts``: splits rows into training and held-out ones."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    tables = Tables(spark, folder)
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    model = quality.learn(tables.documents, tables.labels.where(~held_out))
    return (quality.score(tables.documents, model, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    found = topk.top_k(Tables(spark, folder).embeddings, F.col("vec_id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract_text(Tables(spark, folder).pages, keep=["page_id", "url"])
    return found.select("page_id", "url", "text", "n_chars")


def predicted_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = Tables(spark, folder).documents
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    profiles = language_id.learn(docs.where(~held_out))
    return (language_id.identify(docs, profiles, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with passages of 50 words or more that another document has too."""
    return passages.repeated_passages(Tables(spark, folder).documents)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token count of every document, and how much of it fits a context of 1,024 tokens."""
    counts = token_counts.token_totals(Tables(spark, folder).documents, TOKEN_LIMIT, keep=["doc_id"])
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                         "chars_in_budget")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words lie in passages of the benchmark, and of which items."""
    tables = Tables(spark, folder)
    found = decontamination.find_contamination(tables.documents, tables.benchmark, keep=["doc_id"])
    return (found.withColumn("n_hit", decontamination.hit_words())
            .select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                    decontamination.is_contaminated(0.05).alias("contaminated")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by its SimHash fingerprint."""
    found = simhash.near_duplicates(Tables(spark, folder).documents)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return token_digests(Tables(spark, folder).documents)


def token_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the token ids and the decoded bytes."""
    return (byte_bpe.encode_and_decode(docs, keep=["doc_id"])
            .select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that spread over ten sites or more."""
    return (line_dedup.remove_spread_lines(Tables(spark, folder).documents)
            .select("doc_id", "text", "n_lines_removed"))


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, its error and that of all vectors with its label, and a digest of the codebooks."""
    vectors = Tables(spark, folder).embeddings
    codebooks = vector_codes.learn_codebooks(vectors)
    found = vector_codes.encode(vectors, codebooks, keep=["vec_id", "label"])
    # Sums by label are merged in each task, so a label with many vectors sends as little as others.
    sums = found.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    joined = found.join(bounded_broadcast(sums, sums.count(), BROADCAST_LIMIT_ROWS),
                        F.col("label").eqNullSafe(F.col("__label")))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many pieces of personal data each document holds, and where."""
    found = personal_data.find_personal_data(Tables(spark, folder).documents)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, personal_data.PATTERNS), F.sha2(joined(fixed), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source is from the others of its language, and the terms that set it apart."""
    return source_divergence.divergence(Tables(spark, folder).documents)
