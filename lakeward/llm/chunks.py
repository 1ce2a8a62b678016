"""Passage-level deduplication with content-defined chunking.

Texts are split at local minima of a gear rolling hash (Xia et al., "Ddelta", 2014). A boundary
depends only on nearby bytes, so a passage produces the same chunks wherever it appears, and an
insertion affects only the surrounding chunks. Using the minimum hash of each window, rather than
every hash that matches a mask, bounds the chunk size without fixed-interval boundaries, which an
insertion would shift.

Only digests are shuffled and every step is an aggregation, so a chunk that appears in a third of
all documents costs no more than any other.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lakeward.llm.arrays import find_minima_positions, ranges, sliding_reduce
from lakeward.llm.documents import DOCUMENT_KEY, key_columns, remove_spans
from lakeward.llm.tasks import Columns, map_blocks
from lakeward.llm.texts import Texts

GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(512), "<u2")
"""A fixed random 16-bit number for each byte value."""

GEAR_WINDOW = 16
"""Window size in bytes. The hash shifts by one bit per byte, so older bytes no longer affect it."""

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_duplicate_chunks(
    docs: DataFrame, min_run: int = 120, min_size: int = 8, reach: int = 64
) -> DataFrame:
    """Keep the first occurrence of each chunk and remove passages made up of duplicate chunks.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text; texts that
    share an id are ordered by their hash. Duplicates are removed only in runs of at least
    ``min_run`` bytes, so that common phrases are not stripped from otherwise unique text. The
    defaults detect a passage of 50 typical words, except for a few words at each end.

    Rows with the same id and text count as one document. Null, empty and short texts are unchanged,
    long texts are chunked in full, and empty input produces empty output. The result columns are
    those of `remove_spans`; they overwrite columns of the same name, and all others pass through.
    """
    chunks = split_into_chunks(docs, min_size, reach)
    first_occurrence = F.min(F.struct(*DOCUMENT_KEY, "start", "end")).alias("first")
    unique_chunks = (
        chunks.groupBy("digest_high", "digest_low")
        .agg(first_occurrence)
        .select("first.*")
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    text_ends = docs.select(
        *key_columns(), size.alias("start"), size.alias("end")
    ).distinct()
    previous_end = F.lag("end", 1, 0).over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    )
    gaps = unique_chunks.union(text_ends).select(
        *DOCUMENT_KEY, previous_end.alias("start"), F.col("start").alias("end")
    )
    return remove_spans(
        docs, gaps.filter(F.col("end") - F.col("start") >= max(min_run, 1))
    )


def split_into_chunks(docs: DataFrame, min_size: int = 8, reach: int = 64) -> DataFrame:
    """Return one row per chunk with its `DOCUMENT_KEY`, byte range and 128-bit digest.

    Each window of ``reach`` bytes yields a candidate boundary, at the start of a word if it
    contains one and never inside a character. Where consecutive candidates are less than
    ``min_size`` bytes apart, as in repetitive text, only one in every ``min_size`` is kept.
    """
    schema = "id bigint, tag bigint, start int, end int, digest_high bigint, digest_low bigint"
    chunk_fn = partial(_chunk_block, min_size=min_size, reach=reach)
    return map_blocks(docs.select("text", *key_columns()), chunk_fn, schema, 1 << 18)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, using window doubling."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _chunk_block(block: pa.RecordBatch, min_size: int, reach: int) -> Columns:
    texts = Texts.of(block["text"])
    bounds = np.union1d(_find_chunk_boundaries(texts, min_size, reach), texts.offsets)
    starts, ends = bounds[:-1], bounds[1:]
    doc_indices = texts.owner_at(starts)
    digests = np.frombuffer(
        b"".join(map(xxh3_128_digest, texts.slices(starts, ends))), "<i8"
    )
    return {
        **{name: block[name].take(doc_indices) for name in DOCUMENT_KEY},
        "start": starts - texts.offsets[doc_indices],
        "end": ends - texts.offsets[doc_indices],
        "digest_high": digests[0::2],
        "digest_low": digests[1::2],
    }


def _find_chunk_boundaries(texts: Texts, min_size: int, reach: int) -> np.ndarray:
    # Pad each text so that its chunk boundaries do not depend on adjacent texts.
    padding = reach + min_size + GEAR_WINDOW
    data = np.insert(texts.data, np.repeat(texts.offsets, padding), 0)
    inside_word = ~_IS_WHITESPACE.take(data[:-1])
    inside_character = (data[1:] & 0xC0) == 0x80
    penalty = (inside_word.astype(np.uint32) + inside_character) << GEAR_WINDOW
    cost = penalty | gear_hashes(data)[:-1]
    candidates = (
        find_minima_positions(cost, sliding_reduce(np.minimum, cost, reach), reach) + 1
    )

    text_starts = texts.offsets[:-1] + padding * np.arange(1, len(texts) + 1)
    doc_indices = np.maximum(np.searchsorted(text_starts, candidates) - 1, 0)
    local_offsets = candidates - text_starts[doc_indices]
    in_bounds = np.flatnonzero(
        (local_offsets > 0) & (local_offsets < texts.lengths[doc_indices])
    )
    cluster_starts = np.flatnonzero(
        np.diff(candidates[in_bounds], prepend=0) >= min_size
    )
    selected = in_bounds[
        ranges(0, np.diff(cluster_starts, append=len(in_bounds))) % min_size == 0
    ]
    return texts.offsets[doc_indices[selected]] + local_offsets[selected]
