"""Tokenizer and pseudonym key configuration for the named queries."""

import logging
import os
from pathlib import Path

from pyspark.sql import SparkSession

from deskfunnel.llm.bpe import BpeTokenizer

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.deskfunnel.pseudonymSecret"

_INSECURE_DEFAULT_KEY = "a public key for trial runs, which protects nothing"
_log = logging.getLogger(__name__)


def load_tokenizer(filename: str, tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load a tokenizer file from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return BpeTokenizer(Path(tokenizer_dir, filename))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key set in `PSEUDONYM_KEY_CONF`, or warn and fall back to an insecure default."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        _log.warning(
            "%s is not set, so anybody can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()
