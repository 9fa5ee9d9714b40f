"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows

# Names that collide with the operators' temporary columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "row",
    "label",
    "Words",
    "lines",
    "page",
    "cut",
    "digest",
    "first",
    "_salt",
    "a.b",
)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **columns: Sequence[str | None],
) -> DataFrame:
    """Build a documents DataFrame from `texts`. IDs default to a sequence starting at 0."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. In practice, different seeds share no word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghjklmnpqrvwxz", k=6)) for _ in range(num_words)
    )


def collect_sorted_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of `column`, ordered by `doc_id`."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def with_passthrough_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add passthrough columns, each containing its own name as a literal."""
    return docs.withColumns(
        {name: lit(name) for name in (*PASSTHROUGH_COLUMNS, *extra_columns)}
    )


def check_edge_case_rows(
    spark: SparkSession,
    operator: Callable[[DataFrame], DataFrame],
    output_col: str,
    long_text: str,
) -> dict:
    """Check the shared operator contract and return `output_col` for null, empty and long texts.

    The operator must preserve duplicate rows, null IDs and passthrough columns, overwrite any
    existing `output_col`, and return an empty result with the same column types for empty input.
    """
    texts = [None, "", "", long_text]
    ids = [None, 1, 1, 2]
    docs = with_passthrough_columns(
        make_documents(spark, texts, ids, source=[None] * 4), output_col
    )
    output = operator(docs).toArrow()

    assert Counter(output["doc_id"].to_pylist()) == Counter(ids)
    assert set(collect_sorted_rows(output.select(PASSTHROUGH_COLUMNS))) == {
        PASSTHROUGH_COLUMNS
    }
    assert output.column_names.count(output_col) == 1
    empty_output = operator(docs.limit(0)).toArrow()
    assert (empty_output.num_rows, empty_output.schema.types) == (
        0,
        output.schema.types,
    )

    case_names = {None: "null", 1: "empty", 2: "long"}
    return {case_names[row["doc_id"]]: row[output_col] for row in output.to_pylist()}
