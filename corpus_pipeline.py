"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
the labels and the benchmark. All stages except the last preserve their input columns, regardless
of name. Null and empty texts are neither toxic nor contaminated; they are treated as duplicates
of each other, and the retained one has no tokens. Duplicate rows are reduced to one, and empty
input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.llm import corpus, settings
from deskfunnel.llm.decontamination import drop_contaminated
from deskfunnel.llm.digests import token_digests
from deskfunnel.llm.pseudonyms import pseudonymise
from deskfunnel.llm.simhash import drop_near_duplicates
from deskfunnel.llm.toxicity import drop_toxic
from deskfunnel.llm.toxicity_training import train_toxicity_model
from deskfunnel.session import build_session
from deskfunnel.sources.scratch import materialize, successive


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the training split of the labels."""
    labels = corpus.labels(spark, sf_dir).filter(~corpus.held_out())
    return drop_toxic(docs, train_toxicity_model(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, corpus.read_benchmark(spark, sf_dir))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. Text length is preserved, so `n_chars` remains valid."""
    return pseudonymise(docs, settings.get_pseudonym_key(spark), spans=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return token_digests(docs, settings.load_tokenizer(settings.ENCODING_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in shared scratch space, so losing an executor
    only reruns its tasks for one stage. Intermediate output is deleted once the next is written.
    """
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = corpus.read_documents(spark, sf_dir)
    with successive("corpus") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline and write the tokens to an output directory that must not already exist."""
    parser = ArgumentParser(description="Clean a corpus and encode it as tokens.")
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out", help="new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
