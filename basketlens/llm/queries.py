"""Queries that apply the text operators to the ``documents``, ``labels`` and ``pages`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from basketlens.llm.exact_dedup import exact_dedup
from basketlens.llm.jaccard_join import jaccard_join
from basketlens.llm.language import fit_languages, identify_language
from basketlens.llm.licences import fit_licence_model, scan_licences
from basketlens.llm.mixing import mix_sources
from basketlens.llm.packing import pack_documents
from basketlens.llm.toxicity import fit_toxicity, score_toxicity
from basketlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    fit_unigrams,
    fit_url_model,
    extract_page_texts,
)

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    packed = pack_documents(read_corpus_table(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "fixed"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication of whitespace-normalized text."""
    return exact_dedup(read_corpus_table(spark, data_dir)).withColumnRenamed(
        "text_digest", "text_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a fifth of the documents ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = identify_language(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join(read_corpus_table(spark, data_dir), n_words=3, threshold=0.9)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a URL word classifier with a page-text lexicon."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(
        pages, fit_url_model(pages, fit_unigrams(extract_page_texts(pages))), URL_RULES
    )


def mixed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document positions in a stream that interleaves sources, weighted by the square root of their size."""
    return mix_sources(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a quarter of the labels ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = col("toxic").cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_restored"
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence and locate the paragraphs that contain licence notices."""
    docs = read_corpus_table(spark, data_dir)
    return scan_licences(docs, fit_licence_model(docs))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
