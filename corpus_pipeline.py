"""From raw documents to token ids: the stages of a training-data pipeline.

Each stage is a function of (spark, documents so far, folder of tables). Its
result is written as Parquet, and the next stage reads it; all but the last
return documents with their columns unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import jobs
from fleetlens.llm.corpus import keep_rows
from fleetlens.llm.exact_dedup import exact_duplicates
from fleetlens.llm.language import with_known_language
from fleetlens.llm.mixing import mixed_documents
from fleetlens.llm.pieces import encode_pieces
from fleetlens.llm.simhash import near_duplicates
from fleetlens.session import shared_dir


def identify_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are in no language the corpus knows."""
    return with_known_language(docs, jobs.document_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return keep_rows(docs, _keepers(exact_duplicates(docs)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are close."""
    return keep_rows(docs, _keepers(near_duplicates(docs, shingle_words=4, max_bits=4)))


def mix_to_targets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Use each document as often as the target shares of good, poor and toxic text ask for."""
    return mixed_documents(docs, jobs.text_domains(spark, base_dir), jobs.MIX_TARGETS)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, with the source bytes where each piece begins."""
    return encode_pieces(docs, jobs.tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_to_targets", mix_to_targets),
    ("tokenize", tokenize),
]


def _keepers(groups: DataFrame) -> DataFrame:
    return groups.where("kept").select(F.col("doc_id").alias("keep_id"), F.col("text_sha256").alias("keep_sha256"))


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; intermediate tables go to the shared checkpoint folder."""
    folder = shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
