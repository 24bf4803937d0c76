"""Queries that run each corpus operator with production parameters on a full table in a corpus directory."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.llm.bm25_search import search_top_k
from bourselake.llm.jaccard_join import find_similar_groups
from bourselake.llm.licenses import scan_licenses
from bourselake.llm.lm_scoring import score_texts
from bourselake.llm.main_text.extraction import extract_main_text
from bourselake.llm.minhash_dedup import find_near_duplicates
from bourselake.llm.mixing import mix_sources
from bourselake.llm.ngram_model import train_ngram_model
from bourselake.llm.reversed_search import rank_documents
from bourselake.llm.sentence_pieces import encode_pieces
from bourselake.llm.spot_signatures import group_by_fingerprint
from bourselake.llm.substring_dedup import remove_repeated_passages
from bourselake.llm.tables import read_corpus_table, repartition_if_small
from bourselake.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)

# The four most common licence notices, which the licence report also counts separately.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def statement(name: str) -> str:
    """Return the reference DuckDB SQL that computes all or part of a query's result."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def default_piece_model() -> str:
    """Return the path of the production SentencePiece model under TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the fold held out from training; rows with a null id never are."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def ngram_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    return find_similar_groups(_read_documents(spark, data_dir), width=3, threshold=0.9)


def bm25_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of each document whose id is divisible by 50."""
    queries = read_corpus_table(spark, data_dir, "documents").where("doc_id % 50 = 0")
    return search_top_k(
        _read_documents(spark, data_dir),
        queries.selectExpr("doc_id AS query_id", "text"),
        k=10,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model and a unigram baseline, both trained on 80% of the documents."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", _is_held_out(5).alias("held_out")
    )
    model = train_ngram_model(docs.where("NOT held_out"), order=3)
    return score_texts(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids and flag whether the encoding round-trips."""
    return encode_pieces(
        _read_documents(spark, data_dir).select("doc_id", "text"), default_piece_model()
    ).drop("text")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report each document's removed word count and a hash of its remaining text."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_words=20
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(
        repartition_if_small(read_corpus_table(spark, data_dir, "pages"))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "cast(length(text) AS bigint) AS n_chars"
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same word count with flattened source weights; one row per document and epoch."""
    return mix_sources(_read_documents(spark, data_dir)).rows


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, with the count and first and last positions of the four most common notices."""
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_PHRASES)
    )
    return (
        scan_licenses(_read_documents(spark, data_dir).select("doc_id", "text"))
        .withColumn("base", base_findings)
        .selectExpr(
            "doc_id",
            "n_words",
            "cast(size(base) AS bigint) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(sort_array(array_distinct(flatten(base.labels))), ',') AS base_labels",
            "array_join(licenses, ',') AS labels",
            "license_score AS score",
            "license_terms AS terms",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained on the labels of at most two thirds of them."""
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out(3))
    model = train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )
    scored = score_toxicity(
        _read_documents(spark, data_dir).select("doc_id", "text"), model, "score"
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def spot_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a SpotSigs fingerprint similarity of at least 0.8."""
    return group_by_fingerprint(_read_documents(spark, data_dir), threshold=0.8)


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents for every benchmark item and return the top 20 per item."""
    return rank_documents(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        k=20,
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a similarity of at least 0.8 on 4-word shingles, keeping the first per group."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), width=4, threshold=0.8
    )
