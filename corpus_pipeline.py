"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns, regardless of column names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.chunks import remove_duplicate_chunks
from lakeward.llm.decontamination import drop_contaminated
from lakeward.llm.quality import score_quality
from lakeward.llm.queries import (
    MIN_QUALITY,
    train_quality_model,
    read_documents,
    read_table,
    build_token_report,
)
from lakeward.llm.simhash import drop_near_duplicates
from lakeward.session import start_session
from lakeward.sources import files
from lakeward.sources.formats import PARQUET
from lakeward.sources.scratch import new_scratch_path, temporary_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the quality classifier rejects. Null text is scored as an empty string.

    If there are no usable labels to train on, the input is returned unchanged.
    """
    model = train_quality_model(spark, sf_dir)
    if not model.training_rows:
        return docs
    scored = score_quality(_wrap_rows(docs), model)
    return scored.filter(F.col("score") >= MIN_QUALITY).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Exact duplicates share a cluster, as do all blank texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, recompute ``n_chars``, and drop rows that become empty.

    Rows with nothing to remove are unchanged, including those with null or empty text.
    """
    deduped = remove_duplicate_chunks(_wrap_rows(docs)).filter(
        "n_removed = 0 OR n_removed < n_bytes"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.expr("IF(n_removed = 0, row.n_chars, length(text))")
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return deduped.select(row.alias("row")).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the benchmark by 5% or more. Rows without words are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), 13, min_percent=5
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE IDs, with digests of the IDs and decoded text. Null text has no IDs."""
    return build_token_report(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to the shared scratch directory as Parquet and read back for the
    next stage. A stage's scratch files, including its input, are deleted once its output is written.
    """
    docs = read_documents(spark, sf_dir)
    output_paths = []
    for name, stage in STAGES:
        output_paths.append(new_scratch_path(spark, name))
        with temporary_steps(spark):
            PARQUET.writer(stage(spark, docs, sf_dir)).save(output_paths[-1])
        docs = PARQUET.read(spark, output_paths[-1])
        if len(output_paths) > 1:
            files.remove_if_owned(spark, output_paths[-2])
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest all columns in ``row`` so outputs cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the tokens, as Parquet")
    options = parser.parse_args()
    run(start_session(), options.tables).write.parquet(options.output)
