"""A corpus pipeline: from raw documents to token ids for language-model training.

``STAGES`` names the stages in order. Each function takes the session, the
documents its predecessor kept, and the folder of the other tables. ``run``
applies them to the ``documents`` table, writing each stage's result as Parquet
to the shared work folder and reading it again, so a lost executor repeats no
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightgauge import session
from flightgauge.llm import byte_bpe, decontamination, language_id, line_dedup, simhash
from flightgauge.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text has letters; ``lang`` is filled where it was null.

    Without any labels to learn languages from, it is filled with ``und``.
    """
    found = language_id.identify(docs, language_id.learn(docs)).where(F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that spread over ten sites or more from all documents but one."""
    clean = line_dedup.remove_spread_lines(docs, min_sites=10)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked within two bits."""
    return simhash.keep_one_each(docs, words=3, radius=2)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents with a twentieth of their words or more in benchmark passages."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a digest of the text they decode to."""
    found = byte_bpe.encode_and_decode(docs, keep=["doc_id"])
    return found.select("doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_boilerplate),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_copies),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over the ``documents`` table of ``folder``."""
    session.configure(spark)
    area = session.work_area(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{area}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
