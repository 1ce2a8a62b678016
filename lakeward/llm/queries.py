"""Predefined jobs over a folder with ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Texts and token lists are reported as SHA-256 digests to keep results small and easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import (
    bpe,
    chunks,
    decontamination,
    licenses,
    quality,
    repeats,
    search,
    simhash,
    toxicity,
)
from lakeward.llm.boosting import Forest
from lakeward.llm.license_templates import NAME_TEMPLATES
from lakeward.sources.formats import PARQUET

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5

# Predicates selecting the held-out documents, whose labels are excluded from training.
QUALITY_HELD_OUT = "crc32(CAST(doc_id AS string)) % 4 <=> 2"
TOXICITY_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 <=> 0"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return PARQUET.read(spark, f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents, repartitioning if there are fewer partitions than cores."""
    docs = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings and report per-document results."""
    return _build_removal_report(
        repeats.remove_repeats(_read_texts(spark, folder), length=400)
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report per-document results."""
    return _build_removal_report(
        chunks.remove_duplicate_chunks(_read_texts(spark, folder)), "text"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return build_token_report(_read_texts(spark, folder)).drop("input_ids")


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the top five inner products of each whose ID is divisible by 50."""
    vectors = search.quantize(read_table(spark, folder, "embeddings"), scale=256)
    return search.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a model trained on an 80% split by document ID."""
    docs = _read_texts(spark, folder)
    labels = _read_training_labels(spark, folder, "toxic", TOXICITY_HELD_OUT)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    return _build_score_report(scored, TOXICITY_HELD_OUT, MIN_TOXICITY)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each document names the MIT, Apache or GPL license, and all matched notices."""
    scanned = licenses.scan_licenses(_read_texts(spark, folder))
    name_matches = F.filter(
        "licenses", lambda match: match["template"] < len(NAME_TEMPLATES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("bigint").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        _format_labels(name_matches).alias("base_labels"),
        _format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained on a 75% split by document ID."""
    scored = quality.score_quality(
        _read_texts(spark, folder), train_quality_model(spark, folder)
    )
    return _build_score_report(scored, QUALITY_HELD_OUT, MIN_QUALITY)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap, matched benchmark items and longest match."""
    benchmark = read_table(spark, folder, "benchmark")
    overlap = decontamination.find_contamination(
        _read_texts(spark, folder), benchmark, 13, min_percent=5
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "CAST(coalesce(longest_match.words, 0) AS bigint) AS longest_match_words",
        "CAST(longest_match.start AS bigint) AS longest_match_start",
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its connected component.

    Documents are connected when their fingerprints have a Hamming distance of at most 2.
    """
    grouped = simhash.group_near_duplicates(
        _read_texts(spark, folder), shingle_words=3, max_distance=2
    )
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def train_quality_model(spark: SparkSession, folder: str) -> Forest:
    """Train the quality classifier on the folder's documents, excluding held-out labels."""
    labels = _read_training_labels(spark, folder, "quality", QUALITY_HELD_OUT)
    return quality.fit_quality_model(_read_texts(spark, folder), labels)


def build_token_report(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each document's ``input_ids``, their count and digest, and the decoded text digest."""
    tokenizer = bpe.Tokenizer.load(docs.sparkSession, tokenizer_path)
    return bpe.encode_and_decode(docs.select("doc_id", "text"), tokenizer).selectExpr(
        "doc_id",
        "CAST(size(input_ids) AS bigint) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "input_ids",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out_expr: str
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(f"NOT ({held_out_expr})")
    return labels.selectExpr("doc_id", f"{label_col} AS label")


def _build_score_report(
    scored: DataFrame, held_out_expr: str, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", F.expr(held_out_expr).alias("held_out"), "score", predicted
    )


def _build_removal_report(deduplicated: DataFrame, *extra_cols: str) -> DataFrame:
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(removed) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        *extra_cols,
    )


def _format_labels(matches: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")
