"""From raw documents to a training mix: language, near duplicates, benchmark leaks, secrets, source weights.

Every stage takes (spark, docs, folder) and returns the documents that it keeps or changes;
``run`` writes each result to shared storage and reads it for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import decontamination, language_id, mixing, secret_scan, simhash_dedup
from cadenza.llm.common import id_remainder
from cadenza.session import new_run_dir, save_table
from cadenza.sources.tables import table

MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter and those whose language the model cannot tell; without any label to learn from, all stay."""
    model = language_id.train(docs.where(id_remainder("doc_id", 3) != 1))
    if not model.languages:
        return docs
    said = language_id.predict(docs, model)
    return said.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group; rows without an id stay."""
    return simhash_dedup.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks secrets; ``n_chars`` follows the new text."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix over forms, languages and sources, with each document's epoch."""
    return mixing.mix(docs, mixing.document_levels())


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("secret scans", without_secrets),
    ("mixing sources to target weights", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from the ``documents`` table of ``folder``."""
    docs, work = table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = save_table(stage(spark, docs, folder), f"{work}/{i}")
    return docs
