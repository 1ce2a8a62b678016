"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. All
suffixes of the benchmark items are then searched at once: each tracks an interval of the suffix
array, which binary search narrows one word at a time until it is empty. This finds the longest
exact match at every position without shuffling any training text.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import alias_expressions
from lakeward.llm.arrays import (
    changes,
    count_pairs,
    build_list_array,
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    build_struct_array,
)
from lakeward.llm.documents import (
    DOCUMENT_KEY,
    SPANS_TYPE,
    key_columns,
    join_document_results,
)
from lakeward.llm.suffixes import END, build_suffix_array
from lakeward.llm.tasks import (
    Columns,
    map_blocks,
    materialize_stage,
    with_computed_columns,
)
from lakeward.llm.texts import ALPHANUMERIC, Words
from lakeward.operators.frames import union_all

SHARD_BYTES = 1 << 21

_CONTAMINATION_SCHEMA = (
    f"n_words bigint, hits {SPANS_TYPE}, item_ids array<string>, "
    "longest_match struct<words: int, start: int>"
)
_NOT_FOUND = -1

# Count the words covered by the spans, which are sorted by start and may overlap.
_COVERED_WORDS_SQL = """aggregate(hits, named_struct('words', 0L, 'reach', 0), (so_far, hit) ->
    named_struct(
        'words', so_far.words + greatest(hit.end - greatest(hit.start, so_far.reach), 0),
        'reach', greatest(hit.end, so_far.reach))).words"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Annotate each document with its matches against a benchmark of ``item_id`` and ``text`` rows.

    Words are runs of letters and digits, with A-Z lowercased. A match must cover at least
    ``window`` consecutive words of an item, or all of a shorter item. These columns are added,
    overwriting any of the same name:

    - ``n_words``; ``hits``, the sorted spans of matched words; ``n_hit``, the matched word count;
    - ``item_ids``, the distinct ids of the matched items, as sorted strings;
    - ``longest_match``, the ``words`` and ``start`` of the longest match (last on ties), or null;
    - ``contaminated``, true if there is a match and at least ``min_percent`` of the words matched.

    A null text has no words in either input. Items with a null id are matched but omitted from
    ``item_ids``, and all texts that share an id are searched. Each row of ``docs`` is evaluated
    independently and in full, and keeps its other columns. An empty benchmark matches nothing, and
    empty input produces empty output.

    The benchmark is broadcast in blocks of about ``block_bytes``. Each block requires one pass over
    the documents, and a join is needed only when there are multiple blocks.
    """
    blocks = _split_benchmark(benchmark, block_bytes)
    if len(blocks) == 1:
        annotated = _search_documents(docs, _broadcast_items(blocks[0]), window)
    else:
        annotated = join_document_results(
            docs, _search_documents_by_block(docs, blocks, window)
        )
    annotated = annotated.withColumn("n_hit", F.expr(_COVERED_WORDS_SQL))
    meets_threshold = f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"
    return annotated.withColumn("contaminated", F.expr(meets_threshold))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving all columns unchanged."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    annotated = find_contamination(wrapped, benchmark, window, min_percent)
    return annotated.filter("NOT contaminated").select("row.*")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = 1 << 23
) -> DataFrame:
    """Find the longest exact match in any document for each ``item_id``, with no minimum length.

    Returns the match length in ``words``, its ``doc_id`` and its ``start`` in that document. Ties
    are broken by lowest id, then earliest position. Items with no matching words are omitted.
    """
    schema = "item_id string, words int, id bigint, start int, doc_id bigint"
    texts = docs.select("text", "doc_id", *key_columns())

    def search(items: Broadcast) -> DataFrame:
        matches = map_blocks(
            texts, partial(_find_longest_in_shard, items=items), schema, SHARD_BYTES
        )
        best_match_sql = "min(struct(-words AS rank, id, start, doc_id))"
        return matches.groupBy("item_id").agg(*alias_expressions(best=best_match_sql))

    block_results = _for_each_block(_split_benchmark(benchmark, block_bytes), search)
    best_matches = block_results.groupBy("item_id").agg(
        *alias_expressions(best="min(best)")
    )
    return best_matches.selectExpr(
        "item_id", "-best.rank AS words", "best.doc_id", "best.start"
    )


@dataclass(frozen=True)
class _Items:
    """A block of benchmark items. Each word starts a suffix that extends to the end of its item."""

    vocabulary: pa.Array
    words: np.ndarray
    counts: np.ndarray
    ids: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> "_Items":
        words = Words.of(table["text"].combine_chunks(), ALPHANUMERIC)
        word_ids, vocabulary = words.numbered()
        return cls(
            vocabulary, word_ids, words.counts, table["item_id"].combine_chunks()
        )


class _Shard:
    """A word-level suffix array over a batch of documents."""

    def __init__(self, column: pa.Array):
        self.words = Words.of(column, ALPHANUMERIC)
        word_ids, self.vocabulary = self.words.numbered()
        self.symbols = np.insert(word_ids + 1, self.words.offsets[1:], END)
        self.document_starts = lengths_to_offsets(self.words.counts + 1)
        self.suffixes = build_suffix_array(self.symbols)

    def symbols_of(self, items: _Items) -> np.ndarray:
        symbol_map = pc.add(pc.index_in(items.vocabulary, self.vocabulary), 1)
        return symbol_map.fill_null(_NOT_FOUND).to_numpy()[items.words]

    def first_above(
        self, low: np.ndarray, high: np.ndarray, depth: int, symbols: np.ndarray
    ) -> np.ndarray:
        """Bisect each interval for the first suffix whose word at ``depth`` exceeds the symbol."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_greater = self.symbols[self.suffixes[mid] + depth] > symbols[active]
            high[active] = np.where(is_greater, mid, high[active])
            low[active] = np.where(is_greater, low[active], mid + 1)
            active = active[low[active] < high[active]]
        return low

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_starts, positions, "right") - 1


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = (
        benchmark.selectExpr("CAST(item_id AS string)", "text")
        .dropna(subset="text")
        .distinct()
    )
    size_sql = "sum(8 + octet_length(text) + coalesce(octet_length(item_id), 0))"
    n_blocks = math.ceil((items.selectExpr(size_sql).first()[0] or 0) / block_bytes)
    if n_blocks <= 1:
        return [items]
    items = materialize_stage(items)
    return [
        items.filter(f"pmod(xxhash64(item_id, text), {n_blocks}) = {n}")
        for n in range(n_blocks)
    ]


def _for_each_block(
    blocks: list[DataFrame], search: Callable[[Broadcast], DataFrame]
) -> DataFrame:
    """Run ``search`` on each block and union the results, holding one block in memory at a time."""
    results = []
    for block in blocks:
        items = _broadcast_items(block)
        results.append(materialize_stage(search(items)))
        items.destroy()
    return union_all(results)


def _broadcast_items(items: DataFrame) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(_Items.of(items.toArrow()))


def _search_documents(docs: DataFrame, items: Broadcast, window: int) -> DataFrame:
    search = partial(_search_shard, items=items, window=window)
    return with_computed_columns(
        docs, search, _CONTAMINATION_SCHEMA, "text", block_size=SHARD_BYTES
    ).withColumn(
        "item_ids", F.expr("sort_array(array_distinct(array_compact(item_ids)))")
    )


def _search_documents_by_block(
    docs: DataFrame, blocks: list[DataFrame], window: int
) -> DataFrame:
    def search(items: Broadcast) -> DataFrame:
        annotated = _search_documents(
            docs.select("text", *key_columns()), items, window
        )
        return annotated.drop("text").dropDuplicates(DOCUMENT_KEY)

    aggregations = alias_expressions(
        n_words="max(n_words)",
        hits="sort_array(array_distinct(flatten(collect_list(hits))))",
        item_ids="sort_array(array_distinct(flatten(collect_list(item_ids))))",
        longest_match="max(longest_match)",
    )
    return _for_each_block(blocks, search).groupBy(*DOCUMENT_KEY).agg(*aggregations)


def _search_shard(column: pa.Array, items: Broadcast, window: int) -> Columns:
    shard, n_docs = _Shard(column), len(column)
    match_lengths = np.zeros(len(shard.symbols), np.int64)
    doc_item_pairs = [np.empty((2, 0), np.int64)]
    for n_words, item_indices, low, high, at_min_length in _iter_matches(
        shard, items.value, window
    ):
        # Intervals for the same match length are identical or disjoint, so each is read only once.
        low, first_indices, interval_ids = np.unique(
            low, return_index=True, return_inverse=True
        )
        sizes = high[first_indices] - low
        positions = shard.suffixes[ranges(low, sizes)]
        match_lengths[positions] = n_words
        if at_min_length.any():
            interval_doc_pairs = count_pairs(
                lengths_to_parent_indices(sizes), shard.document_at(positions)
            )[:2]
            doc_item_pairs.append(
                _find_document_item_pairs(
                    *interval_doc_pairs,
                    *count_pairs(
                        interval_ids[at_min_length], item_indices[at_min_length]
                    )[:2],
                )
            )
    matched_docs, matched_items, _ = count_pairs(*np.hstack(doc_item_pairs))

    positions = np.flatnonzero(match_lengths)
    doc_indices = shard.document_at(positions)
    lengths = match_lengths[positions]
    starts = positions - shard.document_starts[doc_indices]
    longest_first = np.lexsort((lengths, doc_indices))[::-1]
    best = longest_first[changes(doc_indices[longest_first])]
    longest = build_struct_array(words=lengths[best], start=starts[best])
    hit_docs, hit_starts, hit_ends = merge_spans(doc_indices, starts, starts + lengths)
    return {
        "n_words": shard.words.counts,
        "hits": build_list_array(
            hit_docs, build_struct_array(start=hit_starts, end=hit_ends), n_docs
        ),
        "item_ids": build_list_array(
            matched_docs, items.value.ids.take(matched_items), n_docs
        ),
        "longest_match": longest.take(
            pc.index_in(np.arange(n_docs), pa.array(doc_indices[best]))
        ),
    }


def _find_longest_in_shard(block: pa.RecordBatch, items: Broadcast) -> Columns:
    block = block.sort_by("id")
    shard = _Shard(block["text"])
    # Track the suffix array intervals of each item's longest matches.
    longest = np.empty((4, 0), np.int64)
    for n_words, item_indices, low, high, _ in _iter_matches(
        shard, items.value, window=1
    ):
        finished = longest[:, ~np.isin(longest[0], item_indices)]
        longest = np.hstack(
            [finished, [item_indices, np.full_like(item_indices, n_words), low, high]]
        )
    item_indices, n_words, low, high = longest
    positions = np.array(
        [shard.suffixes[a:b].min() for a, b in zip(low, high)], np.int64
    )
    doc_indices = shard.document_at(positions)
    return {
        "item_id": items.value.ids.take(item_indices),
        "words": n_words,
        "start": positions - shard.document_starts[doc_indices],
        **{name: block[name].take(doc_indices) for name in ("id", "doc_id")},
    }


def _iter_matches(shard: _Shard, items: _Items, window: int) -> Iterator[tuple]:
    """For each match length, yield the item suffixes that still match and meet the minimum length.

    Each tuple holds the length in words, the item indices, the low and high bounds of the suffix
    array intervals, and a mask of the matches that have just reached the minimum length.
    """
    symbols = shard.symbols_of(items)
    item_indices = lengths_to_parent_indices(items.counts)
    suffix_lengths = items.counts[item_indices] - ranges(0, items.counts)
    min_lengths = np.minimum(items.counts, window)[item_indices]
    suffixes = np.arange(len(symbols))
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(shard.suffixes))
    n_words = 0
    while len(suffixes):
        targets = symbols[suffixes + n_words]
        low = shard.first_above(low, high, n_words, targets - 1)
        high = shard.first_above(low, high, n_words, targets)
        n_words += 1
        is_match = (low < high) & (min_lengths[suffixes] <= n_words)
        if is_match.any():
            matched = suffixes[is_match]
            yield n_words, item_indices[matched], low[is_match], high[
                is_match
            ], min_lengths[matched] == n_words
        can_extend = (low < high) & (suffix_lengths[suffixes] > n_words)
        suffixes = suffixes[can_extend]
        low = low[can_extend]
        high = high[can_extend]


def _find_document_item_pairs(
    doc_intervals: np.ndarray,
    doc_indices: np.ndarray,
    item_intervals: np.ndarray,
    items: np.ndarray,
) -> np.ndarray:
    """Return the distinct (document, item) pairs that share a suffix array interval."""
    sizes = np.bincount(doc_intervals)
    matched_docs = doc_indices[
        ranges(lengths_to_offsets(sizes)[item_intervals], sizes[item_intervals])
    ]
    return np.stack(
        count_pairs(matched_docs, np.repeat(items, sizes[item_intervals]))[:2]
    )
