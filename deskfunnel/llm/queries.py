"""Queries that run each corpus operator with production settings on a data directory's tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    to_json,
)

from deskfunnel.llm import corpus, settings, toxicity
from deskfunnel.llm.chat import format_chats
from deskfunnel.llm.columns import text_or_empty
from deskfunnel.llm.decontamination import detect_contamination
from deskfunnel.llm.digests import format_spans, token_digests
from deskfunnel.llm.language import identify_languages, train_language_model
from deskfunnel.llm.pseudonyms import pseudonymise
from deskfunnel.llm.quality import judge_quality
from deskfunnel.llm.secret_scan import BASE_RULES, RULES, find_secrets
from deskfunnel.llm.simhash import near_duplicate_groups
from deskfunnel.llm.token_counts import count_tokens
from deskfunnel.llm.toxicity_training import train_toxicity_model

CONTEXT_TOKENS = 1024


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with turn spans and a loss mask."""
    return format_chats(corpus.read_conversations(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes fitted on the training split."""
    docs = corpus.read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~corpus.held_out()))
    return identify_languages(docs, model).select(
        "doc_id", corpus.held_out().alias("held_out"), "lang_pred", "score"
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base rule matches.

    Base rule spans cover the full match, so an assignment's span starts at the variable name.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, with_lead=rule.kind in base_kinds) for rule in RULES]
    return find_secrets(corpus.read_documents(spark, data_dir), rules).select(
        "doc_id",
        *[
            size(_filter_spans_by_kind("secrets", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(_filter_spans_by_kind("secrets", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(corpus.read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    tokenizer = settings.load_tokenizer(settings.ENCODING_TOKENIZER, tokenizer_dir)
    return token_digests(corpus.read_documents(spark, data_dir), tokenizer).drop(
        "token_ids"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum item coverage and match locations."""
    contamination_df = detect_contamination(
        corpus.read_documents(spark, data_dir), corpus.read_benchmark(spark, data_dir)
    )
    return contamination_df.select(
        "doc_id",
        "contaminated",
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        to_json("leaks").alias("leaks"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    tokenizer = settings.load_tokenizer(settings.COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(corpus.read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate removal metrics and filter result."""
    return judge_quality(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "remaining_share",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms, and return the text and PII spans."""
    pseudonymised_df = pseudonymise(
        corpus.read_documents(spark, data_dir), settings.get_pseudonym_key(spark)
    )
    return pseudonymised_df.select(
        "doc_id",
        "text",
        (size("pii") > 0).alias("has_pii"),
        size("pii").cast("long").alias("n_replaced"),
        format_spans(col("pii")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the training split's labels."""
    docs = corpus.read_documents(spark, data_dir)
    model = train_toxicity_model(
        docs, corpus.labels(spark, data_dir).filter(~corpus.held_out())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        corpus.held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def _filter_spans_by_kind(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))
