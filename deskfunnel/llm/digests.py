"""Compact summaries of operator results, for comparing runs without transferring full texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from deskfunnel.llm.bpe import BpeTokenizer, round_trip


def token_digests(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return each document's `token_ids`, `n_tokens`, and SHA-256 of the ids and the decoded text."""
    serialized_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return round_trip(docs, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
