"""Every operator copes with NULLs, empty and long texts, repeated rows, empty tables and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import jobs
from fleetlens.llm.corpus import keep_rows
from fleetlens.llm.exact_dedup import exact_duplicates
from fleetlens.llm.fingerprints import document_fingerprints
from fleetlens.llm.language import fit_language_model, identify_language, with_known_language
from fleetlens.llm.licenses import scan_licenses
from fleetlens.llm.mixing import mixed_documents, mixing_rates
from fleetlens.llm.personal_data import find_personal_data
from fleetlens.llm.pieces import encode_pieces, encoding_digests
from fleetlens.llm.secrets import find_secrets
from fleetlens.llm.simhash import near_duplicates
from fleetlens.llm.token_counts import count_tokens

SCHEMA = """doc_id bigint, text string, lang string, source string, n_chars bigint, fingerprint string, row string,
bits string, kind string, recipe string, content string, domain string, tokens string"""


def _labelled(spark):
    return spark.createDataFrame([(1, "good"), (2, "poor"), (2, "poor"), (None, "good"), (99, "poor")], "doc_id bigint, domain string")


def _model(name="piece_bpe_32k.model"):
    return jobs.tokenizer_path(name)


OPERATORS = {
    "exact_duplicates": lambda s, d: exact_duplicates(d),
    "document_fingerprints": lambda s, d: document_fingerprints(d),
    "identify_language": lambda s, d: identify_language(d, fit_language_model(d)),
    "scan_licenses": lambda s, d: scan_licenses(d),
    "mixing_rates": lambda s, d: mixing_rates(d, _labelled(s), {"good": 0.9, "poor": 0.1}),
    "find_personal_data": lambda s, d: find_personal_data(d),
    "encode_pieces": lambda s, d: encode_pieces(d, _model()),
    "encoding_digests": lambda s, d: encoding_digests(d, _model()),
    "find_secrets": lambda s, d: find_secrets(d),
    "near_duplicates": lambda s, d: near_duplicates(d),
    "count_tokens": lambda s, d: count_tokens(d, _model()),
}


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up texts for the test.
    texts = [None, "", " ", "\n\n\n", "one", "one", "a b c d e", "x" * 300_000, "1 " * 100_000, "é\0ß   𝒳", "+1 1 (((" * 2000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(4, "one"), (4, "two"), (None, "lost"), (None, None)]
    extra = ["en", None, 3] + ["x"] * 8
    return spark.createDataFrame([(i, t, *extra) for i, t in rows], SCHEMA)


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(spark, odd, name):
    found = OPERATORS[name](spark, odd)
    ids = sorted(str(r["doc_id"]) for r in found.collect())
    assert ids == sorted(str(r["doc_id"]) for r in odd.select("doc_id").collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, odd, name):
    assert OPERATORS[name](spark, odd.where("doc_id = -1")).count() == 0


def test_filters_keep_columns(spark, odd):
    for kept in (with_known_language(odd, fit_language_model(odd)), mixed_documents(odd, _labelled(spark), {"good": 1.0})):
        assert kept.columns == odd.columns
        kept.write.format("noop").mode("overwrite").save()


def test_filters_leave_clashing_columns_alone(spark):
    names = ["_copy", "_kind", "_rate", "_n", "_words", "copy", "key", "row", "rate", "Doc_Id2"]
    rows = [(i, text, *[f"{name} {i}" for name in names]) for i, text in enumerate(["one", "two", None, "one"])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    keepers = docs.select(F.col("doc_id").alias("keep_id"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("keep_sha256"))
    mixed = mixed_documents(docs, _labelled(spark), {"good": 0.5, "poor": 0.5})
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())
    assert sorted(keep_rows(docs.union(docs), keepers).collect()) == sorted(docs.collect())


def test_texts_are_dealt_out_once_to_keep_rows(spark, odd, scratch_dir):
    for name, rows in (("docs", odd), ("keepers", odd.select(F.col("doc_id").alias("keep_id"), F.lit("").alias("keep_sha256")))):
        rows.write.parquet(f"{scratch_dir}/{name}")
    joined = keep_rows(spark.read.parquet(f"{scratch_dir}/docs"), spark.read.parquet(f"{scratch_dir}/keepers").hint("merge"))
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_exactly_one_of_repeated_rows_is_kept(odd):
    found = exact_duplicates(odd).where(F.col("text_sha256") == F.sha2(F.lit("one").cast("binary"), 256)).collect()
    assert [r["kept"] for r in found].count(True) == 1 and {r["keep_id"] for r in found} == {5}


def test_jobs_run_on_odd_tables(spark):
    docs = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = spark.read.parquet(f"{docs}/documents.parquet").count()
    for job in (jobs.exact_duplicate_groups, jobs.near_duplicate_groups, jobs.personal_data_spans, jobs.training_mix):
        assert job(spark, docs).count() == rows
