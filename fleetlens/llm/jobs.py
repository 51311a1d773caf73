"""Corpus jobs: functions of (spark, folder of tables) with production settings.

Each reads the whole ``documents`` table, applies one operator of this package
and returns its result, a row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.corpus import read_documents
from fleetlens.llm.exact_dedup import exact_duplicates
from fleetlens.llm.importance import importance_sample
from fleetlens.llm.language import LanguageModel, fit_language_model, identify_language
from fleetlens.llm.licenses import scan_licenses
from fleetlens.llm.mixing import mixing_rates
from fleetlens.llm.personal_data import BASE_KINDS as PERSONAL_KINDS
from fleetlens.llm.personal_data import find_personal_data
from fleetlens.llm.pieces import encoding_digests
from fleetlens.llm.repeated_passages import repeated_passage_digests
from fleetlens.llm.secrets import BASE_KINDS as SECRET_KINDS
from fleetlens.llm.secrets import find_secrets
from fleetlens.llm.simhash import near_duplicates
from fleetlens.llm.token_counts import count_tokens

#: Shares of the tokens that text of each kind gets in the training mix.
MIX_TARGETS = {"good": 0.90, "poor": 0.08, "toxic": 0.02}


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A third of all ids, never learnt from, to measure accuracy on."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def document_language_model(docs: DataFrame) -> LanguageModel | None:
    """The language model of a corpus, learnt from its labelled documents that are not held out."""
    return fit_language_model(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, for routing to per-language processing."""
    docs = read_documents(spark, base_dir)
    found = identify_language(docs, document_language_model(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    found = exact_duplicates(read_documents(spark, base_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over four-word shingles differ in at most four bits."""
    found = near_duplicates(read_documents(spark, base_dir), shingle_words=4, max_bits=4)
    return found.select("doc_id", "fingerprint", "component_id")


def text_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that reviewers labelled, as ``doc_id`` and ``domain``: good, poor or toxic."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null")


def training_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text meet their target shares."""
    return mixing_rates(read_documents(spark, base_dir), text_domains(spark, base_dir), MIX_TARGETS)


def piece_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document's SentencePiece encoding, to verify a tokenised corpus."""
    return encoding_digests(read_documents(spark, base_dir), tokenizer_path("piece_bpe_32k.model"))


def _listed(findings: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def _finding_digests(found: DataFrame, base_kinds: tuple[str, ...], *more: Column) -> DataFrame:
    """Counts per base kind, a digest of the base findings, and all findings as text."""

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(_listed(of(*base_kinds)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
        *more,
    )


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, to redact it or leave the document out."""
    top_score = F.array_max(F.col("findings.score")).alias("top_score")
    return _finding_digests(find_personal_data(read_documents(spark, base_dir)), PERSONAL_KINDS, top_score)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, access ids, tokens and keys in every document, to redact and revoke them."""
    return _finding_digests(find_secrets(read_documents(spark, base_dir)), SECRET_KINDS)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, to budget a training run."""
    return count_tokens(read_documents(spark, base_dir), tokenizer_path("piece_bpe_32k.model"))


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, to keep to what its authors allow."""
    found = scan_licenses(read_documents(spark, base_dir))
    base, notices = F.col("places.label"), F.col("notices.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(F.col("places.word")).alias("first_word"),
        F.array_max(F.col("places.word")).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, notices)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.col("notices.containment")), F.lit(0.0)))
        .alias("score"),
    )


def unrepeated_text_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document an earlier one has already, and a digest of what is left without them."""
    return repeated_passage_digests(read_documents(spark, base_dir))


def target_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw the twentieth of the documents that reads most like the benchmark, to train on what is tested."""
    return importance_sample(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
