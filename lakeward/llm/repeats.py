"""Exact deduplication of long substrings by merging Burrows-Wheeler transforms (BWTs).

A single BWT over the whole corpus would need one shuffle per symbol of a repeat. Instead, the corpus
is partitioned to co-locate identical substrings, and each task merges the BWTs of its partition:

1. A *window* is a substring of the target length. Its *anchor* (minimizer) is the minimum hash over
   its substrings of a fixed shorter length, so identical windows have the same anchor. Consecutive
   windows that share an anchor form a *segment*.
2. Segments whose anchor occurs only once cannot contain a repeated window and are filtered out.
   Identical segments are deduplicated and weighted by their occurrence count.
3. Segments are shuffled by anchor. Each task builds one BWT per shard, merges them by interleave
   refinement, and finds repeated windows from the longest common prefix (LCP) intervals.
4. Segments with a skewed anchor, such as a common footer, are split again using longer anchors. At
   the last level an anchor covers its whole window, so no oversized group remains.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakeward.functions.columns import alias_expressions
from lakeward.llm.arrays import (
    changes,
    merge_spans,
    lengths_to_parent_indices,
    find_minima_positions,
    ranges,
    sliding_reduce,
)
from lakeward.llm.documents import DOCUMENT_KEY, key_columns, remove_spans
from lakeward.llm.suffixes import END, Transform, merge_transforms
from lakeward.llm.tasks import (
    Columns,
    map_blocks,
    map_groups,
    materialize_stage,
    materialize_compacted,
)
from lakeward.llm.texts import Texts
from lakeward.operators.joins import salted_lookup_join

_SEGMENT_KEY = ["anchor", "digest"]
_HASH_BASE = 0x9E3779B97F4A7C15
# Hashing uses eight bytes per input byte and is fastest when the hashes fit in the CPU cache.
_HASH_BLOCK_BYTES = 1 << 16
_BYTES_PER_OCCURRENCE = 48
_SEGMENTS_PER_MERGE = 512
_SHARDS_PER_MERGE = 8
_SLACK_DIVISOR = 16


def remove_repeats(
    docs: DataFrame, length: int = 400, max_group: int = 256
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including the first. They are detected on the original input and
    may overlap or share a document, but never cross document boundaries. Duplicate rows count as
    repeats of each other, so both texts are emptied. Texts that are null, empty or shorter than
    ``length`` are unchanged, and long texts are searched in full. Empty input yields empty output.
    The output columns are those of `remove_spans`. They overwrite existing columns of the same
    name; all others pass through.

    ``max_group`` is the maximum number of distinct segments per anchor. It bounds task memory and
    does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = docs.select(
        F.col("text").cast("binary"), *key_columns(), F.lit(1).alias("copies")
    )
    return remove_spans(
        docs, _find_repeated_spans(texts, length, length // 2, max_group)
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, slack: int, max_group: int
) -> DataFrame:
    """Return the `DOCUMENT_KEY`, ``start`` and ``end`` of each repeated span.

    Anchors are ``slack`` bytes shorter than windows.
    """
    occurrences = _find_candidate_segments(texts, length, slack)
    segments = _deduplicate_segments(occurrences, texts, max_group)
    is_skewed = F.col("crowded") & F.lit(slack > 0)
    repeats = map_groups(
        segments.filter(~is_skewed),
        "anchor",
        partial(_find_repeated_windows, length=length),
        "anchor bigint, digest bigint, first int, last int",
        _SEGMENTS_PER_MERGE,
    )
    skewed_segments = segments.filter(is_skewed).selectExpr(
        "text", "anchor AS id", "digest AS tag", "copies"
    )
    if not skewed_segments.isEmpty():
        skewed_spans = _find_repeated_spans(
            skewed_segments, length, slack // _SLACK_DIVISOR, max_group
        )
        # A segment's windows all overlap, so join just one merged span back to its occurrences.
        repeats = repeats.union(
            skewed_spans.groupBy(*DOCUMENT_KEY).agg(F.min("start"), F.max("end"))
        )
    spans = occurrences.join(repeats, _SEGMENT_KEY)
    return spans.selectExpr(
        *DOCUMENT_KEY, "start + first AS start", "start + last AS end"
    )


def _find_candidate_segments(texts: DataFrame, length: int, slack: int) -> DataFrame:
    """Locate segments whose anchor occurs more than once, without shuffling any text."""
    schema = (
        "id bigint, tag bigint, start int, end int, anchor bigint, digest bigint, copies bigint, "
        "periodic boolean"
    )
    split_block = partial(_split_into_segments, length=length, slack=slack)
    occurrences = materialize_stage(
        map_blocks(texts, split_block, schema, _HASH_BLOCK_BYTES)
    )
    size_bytes = occurrences.count() * _BYTES_PER_OCCURRENCE
    anchor_counts = occurrences.groupBy("anchor").agg(
        *alias_expressions(uses="sum(copies + int(periodic))")
    )
    repeated_anchors = materialize_compacted(
        anchor_counts.filter("uses > 1").select("anchor"), size_bytes
    )
    return materialize_compacted(
        occurrences.drop("periodic").join(repeated_anchors, "anchor", "left_semi"),
        size_bytes,
    )


def _deduplicate_segments(
    occurrences: DataFrame, texts: DataFrame, max_group: int
) -> DataFrame:
    """Return distinct segments with ``text``, ``copies`` and a ``crowded`` flag for anchor skew."""
    size_bytes = occurrences.count() * _BYTES_PER_OCCURRENCE
    segments = occurrences.groupBy(*_SEGMENT_KEY).agg(
        *alias_expressions(
            copies="sum(copies)", source="min(struct(id, tag, start, end))"
        )
    )
    segments = materialize_compacted(
        segments.select(*_SEGMENT_KEY, "copies", "source.*"), size_bytes
    )
    skewed_anchors = (
        segments.groupBy("anchor").count().filter(F.col("count") > max_group)
    )
    segment_struct = F.struct(
        "start", "end", *_SEGMENT_KEY, "copies", F.isnotnull("count").alias("crowded")
    )
    flagged = salted_lookup_join(
        segments, materialize_compacted(skewed_anchors, size_bytes), ["anchor"]
    )
    segments_by_doc = flagged.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(segment_struct).alias("wanted")
    )
    sources = texts.dropDuplicates(DOCUMENT_KEY).join(segments_by_doc, DOCUMENT_KEY)
    schema = "text binary, anchor bigint, digest bigint, copies bigint, crowded boolean"
    segment_texts = map_blocks(sources.select("text", "wanted"), _read_segments, schema)
    text_bytes = segments.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    return materialize_compacted(segment_texts, size_bytes + text_bytes)


def _split_into_segments(block: pa.RecordBatch, length: int, slack: int) -> Columns:
    texts = Texts.of(block["text"])
    hashes = _rolling_hashes(texts.data, length - slack)
    anchors = sliding_reduce(np.minimum, hashes, slack + 1)
    is_run_start = changes(anchors)
    is_run_start[texts.offsets[texts.offsets < len(is_run_start)]] = True
    run_starts = np.flatnonzero(is_run_start)
    last_valid_starts = texts.offsets[texts.owner_at(run_starts) + 1] - length
    run_ends = np.minimum(
        np.append(run_starts[1:], len(is_run_start)), last_valid_starts + 1
    )

    # Periodic text can keep the same anchor indefinitely, so cap segments at slack + 1 windows.
    segment_counts = np.maximum(run_ends - run_starts + slack, 0) // (slack + 1)
    starts = np.repeat(run_starts, segment_counts) + ranges(0, segment_counts) * (
        slack + 1
    )
    window_counts = np.minimum(np.repeat(run_ends, segment_counts) - starts, slack + 1)
    ends = starts + window_counts + length - 1

    # Two windows in a segment can be identical only if their anchor recurs within slack bytes.
    anchor_positions = find_minima_positions(hashes, anchors, slack + 1)
    repeat_positions = anchor_positions[
        ~changes(hashes[anchor_positions])
        & (np.diff(anchor_positions, prepend=0) <= slack)
    ]
    doc_indices = texts.owner_at(starts)
    digests = np.fromiter(map(xxh3_64_intdigest, texts.slices(starts, ends)), np.uint64)
    return {
        **{name: block[name].take(doc_indices) for name in (*DOCUMENT_KEY, "copies")},
        "start": starts - texts.offsets[doc_indices],
        "end": ends - texts.offsets[doc_indices],
        "anchor": anchors[starts].view(np.int64),
        "digest": digests.view(np.int64),
        "periodic": np.isin(anchors[starts], hashes[repeat_positions]),
    }


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every ``width``-byte substring using square-and-multiply."""
    byte_hashes = (data.astype(np.uint64) + 1) * np.uint64(_HASH_BASE)
    hashes, hashed_width = byte_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-hashed_width] * np.uint64(pow(_HASH_BASE, hashed_width, 2**64))
            + hashes[hashed_width:]
        )
        hashed_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + byte_hashes[hashed_width:]
            hashed_width += 1
    return hashes


def _read_segments(block: pa.RecordBatch) -> Columns:
    texts = Texts.of(block["text"])
    segments = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
    doc_offsets = np.repeat(
        texts.offsets[:-1], pc.list_value_length(block["wanted"]).to_numpy()
    )
    content = texts.slices(
        doc_offsets + segments["start"].to_numpy(),
        doc_offsets + segments["end"].to_numpy(),
    )
    return {"text": content, **dict(zip(segments.schema.names, segments.columns))}


def _find_repeated_windows(group: pa.RecordBatch, length: int) -> Columns:
    """Return the byte ranges ``[first, last)`` covered by repeated windows in each segment."""
    # Similar segments are adjacent, so assign shards round-robin to keep sorting fast. Their long
    # common prefixes are handled by the merge, whose cost does not depend on prefix length.
    shard_ids = np.arange(len(group)) % _SHARDS_PER_MERGE
    group = group.take(np.argsort(shard_ids, kind="stable"))
    segments = Texts.of(group["text"])
    symbol_type = np.min_scalar_type(int(segments.data.max()) + 1)
    symbols = np.insert(
        segments.data.astype(symbol_type) + 1, segments.offsets[1:], END
    )
    segment_starts = segments.offsets + np.arange(len(segments) + 1)
    shard_starts = segment_starts[np.flatnonzero(changes(np.sort(shard_ids)))]
    shards = [
        Transform.of(shard_symbols)
        for shard_symbols in np.split(symbols, shard_starts[1:])
    ]
    merged = merge_transforms(shards, length)

    interval_by_position = np.empty(len(symbols), np.int64)
    suffix_starts = np.concatenate(
        [shard.starts + offset for shard, offset in zip(shards, shard_starts)]
    )
    interval_by_position[suffix_starts] = np.cumsum(merged.common < length)[
        merged.places
    ]
    window_counts = segments.lengths - length + 1
    segment_indices, starts = lengths_to_parent_indices(window_counts), ranges(
        0, window_counts
    )
    intervals = interval_by_position[segment_starts[segment_indices] + starts]
    is_repeated = (
        np.bincount(intervals, group["copies"].to_numpy()[segment_indices])[intervals]
        > 1
    )
    starts = starts[is_repeated]
    segment_indices, starts, ends = merge_spans(
        segment_indices[is_repeated], starts, starts + length
    )
    return {
        **{name: group[name].take(segment_indices) for name in _SEGMENT_KEY},
        "first": starts,
        "last": ends,
    }
