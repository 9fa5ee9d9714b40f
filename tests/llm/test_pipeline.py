"""Tests for the corpus pipeline. The corpus, its toxic terms and its PII are synthetic."""

import pytest

import corpus_pipeline
from deskfunnel.llm import settings
from deskfunnel.llm.bpe import encode
from deskfunnel.llm.pseudonyms import pseudonymise
from tests.comparing import collect_sorted_rows
from tests.llm.texts import make_documents, generate_text, with_passthrough_columns

BENCHMARK_ITEM = generate_text(100, 20)
LONG_TEXT = generate_text(1, 50_000)
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 30)} gronk and flurb" for doc_id in range(100, 110)
}
CLEAN_DOCS = {doc_id: generate_text(doc_id, 30) for doc_id in range(200, 230)}
RETAINED_DOCS = {
    1: LONG_TEXT,
    3: None,
    6: "write to ann@example.com",
    7: "twice",
    None: "no id",
    **CLEAN_DOCS,
}
DROPPED_DOCS = {
    2: f"{LONG_TEXT} more",
    4: "",
    5: f"{generate_text(5, 40)} {BENCHMARK_ITEM}",
    **TOXIC_DOCS,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(*RETAINED_DOCS.items(), *DROPPED_DOCS.items(), (7, "twice"))
    docs = with_passthrough_columns(
        make_documents(spark, texts, ids), "score", "leaks", "pii", "token_ids"
    )
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in [*TOXIC_DOCS, *CLEAN_DOCS]
    ]
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark = spark.createDataFrame([(1, BENCHMARK_ITEM)], ["item_id", "text"])
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, data_dir):
    retained_df = make_documents(
        spark, list(RETAINED_DOCS.values()), list(RETAINED_DOCS)
    )
    pseudonymised_df = pseudonymise(retained_df, settings.get_pseudonym_key(spark))
    expected_df = encode(
        pseudonymised_df, settings.load_tokenizer(settings.ENCODING_TOKENIZER)
    )

    result_df = corpus_pipeline.run(spark, data_dir)
    columns = "doc_id", "token_ids"
    assert collect_sorted_rows(result_df.select(*columns)) == collect_sorted_rows(
        expected_df.select(*columns)
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in result_df.inputFiles()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_accepts_empty_input_and_preserves_schema(spark, data_dir, name, stage):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").filter("doc_id < 0")
    result_df = stage(spark, docs, data_dir)
    assert result_df.isEmpty()
    assert name == "bpe" or result_df.dtypes == docs.dtypes
