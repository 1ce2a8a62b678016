"""Compact document keys, so that per-document results can be shuffled without the text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.arrays import (
    build_list_array,
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    build_struct_array,
)
from lakeward.llm.tasks import Columns, materialize_stage, with_computed_columns
from lakeward.llm.texts import Texts

DOCUMENT_KEY = ["id", "tag"]
"""Two non-null longs that sort like ``doc_id`` (nulls last) and distinguish texts sharing an id."""

SPANS_TYPE = "array<struct<start: int, end: int>>"


def key_columns() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns, computed from ``doc_id`` and ``text``."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64("text", F.isnull("text"), F.isnull("doc_id")).alias("tag"),
    ]


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the documents to ``results``, which must have at most one row per `DOCUMENT_KEY`.

    The results are materialized first. Both sides of the join then read directly from a shuffle, so
    adaptive query execution can split a partition skewed by a heavily duplicated row.
    """
    keyed_docs, join_keys = _with_document_key(docs)
    # Avoid a broadcast join: array columns are many times larger in memory than on disk.
    keyed_results = (
        materialize_stage(results)
        .withColumnsRenamed(dict(zip(DOCUMENT_KEY, join_keys)))
        .hint("merge")
    )
    return (
        keyed_docs.drop(*results.drop(*DOCUMENT_KEY).columns)
        .join(keyed_results, join_keys, "left")
        .drop(*join_keys)
    )


def select_distinct_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document per `DOCUMENT_KEY` in ``keys_df``.

    Duplicates are dropped before the single shuffle.
    """
    keyed_docs, join_keys = _with_document_key(docs)
    return (
        keyed_docs.dropDuplicates(join_keys)
        .join(keys_df.select(*DOCUMENT_KEY).distinct().toDF(*join_keys), join_keys)
        .drop(*join_keys)
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte spans, given as rows of `DOCUMENT_KEY`, ``start`` and ``end``, from documents.

    Adds ``n_bytes`` (the original size), ``removed`` (the merged spans, in order), ``n_removed``
    and ``kept`` (the remaining bytes). ``text`` is replaced by ``kept`` decoded as a string, with
    U+FFFD for partially removed characters. A null text stays null, and its ``kept`` is empty.
    """
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("removed")
    )
    affected_text = F.when(F.col("removed").isNotNull(), F.col("text"))
    schema = f"removed {SPANS_TYPE}, n_removed bigint, kept binary"
    result = with_computed_columns(
        join_document_results(docs, spans_by_doc),
        _remove_block_spans,
        schema,
        affected_text,
        "removed",
    )
    original_text = F.coalesce("text", F.lit(""))
    is_changed = F.col("n_removed") > 0
    kept_bytes = F.col("kept")
    return result.withColumns(
        {
            "n_bytes": F.octet_length(original_text).cast("bigint"),
            "kept": F.when(is_changed, kept_bytes).otherwise(
                original_text.cast("binary")
            ),
            "text": F.when(
                is_changed, F.make_valid_utf8(kept_bytes.cast("string"))
            ).otherwise(result["text"]),
        }
    )


def _with_document_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the key columns under non-conflicting names, and return the DataFrame and those names."""
    existing_names, key_names = {
        column.lower() for column in docs.columns
    }, DOCUMENT_KEY
    while existing_names.intersection(key_names):
        key_names = [f"_{name}" for name in key_names]
    return docs.withColumns(dict(zip(key_names, key_columns()))), key_names


def _remove_block_spans(column: pa.Array, spans: pa.ListArray) -> Columns:
    texts = Texts.of(column)
    doc_indices = lengths_to_parent_indices(
        pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    doc_indices, starts, ends = merge_spans(
        doc_indices, *(x.to_numpy() for x in spans.flatten().flatten())
    )
    n_removed = np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64)
    kept_bytes = np.delete(
        texts.data, ranges(texts.offsets[doc_indices] + starts, ends - starts)
    )
    return {
        "removed": build_list_array(
            doc_indices, build_struct_array(start=starts, end=ends), len(texts)
        ),
        "n_removed": n_removed,
        "kept": Texts(
            kept_bytes, lengths_to_offsets(texts.lengths - n_removed)
        ).to_arrow(),
    }
