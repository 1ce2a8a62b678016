"""Exact top-k inner product search with coarse-to-fine pruning on segment statistics.

When two vectors are split into segments of ``n`` components, their squared distance is at least the
sum of ``n * ((mean - mean')**2 + (std - std')**2)`` over the segments, and finer segments give a
tighter bound (Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear
embedding", 2012). The statistics preserve a vector's norm, so a lower bound on distance gives an
upper bound on the inner product. At each level, pairs whose bound is below the query's current k-th
best score are pruned. Exact inner products are computed only for pairs that pass every level.

Queries and candidates are both partitioned into blocks of bounded size. A task holds one query
block in memory and streams one candidate block, which avoids broadcasts and a row per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.arrays import lengths_to_parent_indices, ranges, run_lengths
from lakeward.llm.tasks import Columns, map_batches, materialize_stage

_MIN_SCORE = np.iinfo(np.int64).min
_PAIRS_PER_STEP = 1 << 20
_NUMBERS_PER_GATHER = 1 << 19
# Tolerance, relative to the squared norms, that covers floating-point rounding in the bounds.
_TOLERANCE = 1e-9


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Returns ``vec_id`` and ``vector``. Rows are dropped if they have a null ID or vector, a null or
    non-finite component, or a norm large enough that a score could overflow 64 bits.
    """
    scaled = f"transform(embedding, x -> {scale} * CAST(x AS double))"
    squared_norm = f"aggregate({scaled}, 0D, (total, x) -> total + x * x)"
    valid_embeddings = embeddings.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {squared_norm} < power(2, 62)"
    )
    return valid_embeddings.selectExpr(
        "vec_id", f"transform({scaled}, x -> floor(x)) AS vector"
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Both inputs must be in the format returned by `quantize`; other columns are ignored. Ties are
    broken by ascending ``vec_id``, and candidates with the query's own ID are excluded. Duplicate
    candidates count separately, and distinct vectors that share a query ID are ranked
    independently. Shorter vectors are zero-padded. A query with fewer than ``k`` candidates
    returns all of them, or no rows if there are none.
    """
    columns = "CAST(vec_id AS bigint)", "CAST(vector AS array<bigint>)"
    queries = materialize_stage(queries.selectExpr(*columns).distinct())
    candidates = materialize_stage(candidates.selectExpr(*columns))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    n_candidate_blocks = max(
        math.ceil(candidates.count() / block_rows),
        math.ceil(parallelism / n_query_blocks),
    )

    # Salting with the partition ID spreads even identical rows and is stable across task retries.
    query_block = f"pmod(xxhash64(vec_id, vector), {n_query_blocks})"
    candidate_block = (
        f"pmod(xxhash64(vec_id, vector, spark_partition_id()), {n_candidate_blocks})"
    )
    replicated = _replicate_to_tiles(
        queries, True, f"{query_block} * {n_candidate_blocks}", n_candidate_blocks, 1
    ).union(
        _replicate_to_tiles(
            candidates, False, candidate_block, n_query_blocks, n_candidate_blocks
        )
    )
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = replicated.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile", F.desc("is_query")
    )
    schema = "query_id bigint, variant bigint, vec_id bigint, score bigint"
    tile_top_k = map_batches(tiles, partial(_search_tiles, k=k), schema)
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = tile_top_k.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def segment_statistics(vectors: np.ndarray, n_segments: int) -> np.ndarray:
    """Return the mean and standard deviation of each segment.

    Values are scaled so that distances between output rows are lower bounds on the true distances.
    """
    segments = vectors.reshape(len(vectors), n_segments, -1)
    return math.sqrt(segments.shape[2]) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _replicate_to_tiles(
    rows: DataFrame, is_query: bool, first_tile_expr: str, n_tiles: int, stride: int
) -> DataFrame:
    return rows.selectExpr("*", f"{first_tile_expr} AS first").selectExpr(
        f"explode(sequence(first, first + {(n_tiles - 1) * stride}, {stride})) AS tile",
        f"{is_query} AS is_query",
        "vec_id",
        "vector",
        f"{'xxhash64(vector)' if is_query else '0L'} AS variant",
    )


@dataclass(frozen=True)
class _Vectors:
    """Vectors with a common power-of-two dimension, and their segment statistics at each level."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, dim: int) -> "_Vectors":
        """Build vectors from a batch, zero-padding or truncating to the query dimension ``dim``.

        Truncation does not affect scores, since the dropped components would be multiplied by zero.
        """
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        row_idx = lengths_to_parent_indices(lengths)
        col_idx = ranges(0, lengths)
        values = np.zeros((len(rows), dim), np.int64)
        in_bounds = col_idx < dim
        values[row_idx[in_bounds], col_idx[in_bounds]] = (
            rows["vector"].flatten().to_numpy()[in_bounds]
        )
        return cls(rows["vec_id"].to_numpy(), values)

    @cached_property
    def squared_lengths(self) -> np.ndarray:
        return np.square(self.values, dtype=np.float64).sum(axis=1)

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Segment statistics for each level, ordered from coarse to fine.

        Each level has four times as many segments as the previous one, down to two components each.
        """
        max_segments = self.values.shape[1] // 2
        segment_counts = [
            max_segments >> shift for shift in range(0, max_segments.bit_length(), 2)
        ]
        return [
            segment_statistics(self.values, count) for count in reversed(segment_counts)
        ]


class _TopK:
    """Tracks the top ``k`` candidates seen so far for each query in a block."""

    def __init__(self, rows: pa.RecordBatch, k: int):
        max_dim = pc.max(pc.list_value_length(rows["vector"])).as_py()
        self.width = 1 << max(max_dim - 1, 1).bit_length()
        self.queries = _Vectors.of(rows, self.width)
        self.variants = rows["variant"].to_numpy()
        self.scores = np.full((len(rows), k), _MIN_SCORE)
        self.ids = np.zeros((len(rows), k), np.int64)
        self.seen = 0

    def offer(self, rows: pa.RecordBatch) -> None:
        # Start with small batches to establish pruning thresholds early.
        while len(rows):
            batch_size = max(min(self.seen, _PAIRS_PER_STEP // len(self.scores)), 16)
            self._offer_step(_Vectors.of(rows.slice(0, batch_size), self.width))
            rows, self.seen = (
                rows.slice(min(batch_size, len(rows))),
                self.seen + batch_size,
            )

    def result(self) -> Columns:
        query_idx, rank_idx = np.nonzero(self.scores > _MIN_SCORE)
        return {
            "query_id": self.queries.ids[query_idx],
            "variant": self.variants[query_idx],
            "vec_id": self.ids[query_idx, rank_idx],
            "score": self.scores[query_idx, rank_idx],
        }

    def _offer_step(self, candidates: _Vectors) -> None:
        query_idx, candidate_idx = self._survivors(candidates)
        scores = _inner_products(
            self.queries.values, candidates.values, query_idx, candidate_idx
        )
        ids = candidates.ids[candidate_idx]
        kth_score = self.scores[query_idx, -1]
        is_better = (scores > kth_score) | (scores == kth_score) & (
            ids < self.ids[query_idx, -1]
        )
        self._keep(query_idx[is_better], ids[is_better], scores[is_better])

    def _survivors(self, candidates: _Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs whose upper bound reaches the query's k-th score at all levels."""
        squared_norm_sums = (
            self.queries.squared_lengths[:, None] + candidates.squared_lengths
        )
        max_squared_distance = (
            squared_norm_sums * (1 + _TOLERANCE) - 2.0 * self.scores[:, -1:]
        )
        is_active = self.queries.ids[:, None] != candidates.ids
        for query_stats, candidate_stats in zip(self.queries.levels, candidates.levels):
            # While many pairs remain, a dense matrix product is cheaper than gathering their rows.
            if 32 * np.count_nonzero(is_active) > is_active.size:
                is_active &= (
                    squared_norm_sums - 2 * (query_stats @ candidate_stats.T)
                    <= max_squared_distance
                )
            else:
                pairs = np.nonzero(is_active)
                lower_bound = squared_norm_sums[pairs] - 2 * _inner_products(
                    query_stats, candidate_stats, *pairs
                )
                is_active[pairs] = lower_bound <= max_squared_distance[pairs]
        return np.nonzero(is_active)

    def _keep(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_idx = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.append(np.repeat(updated_idx, k), query_idx)
        ids = np.append(self.ids[updated_idx], ids)
        scores = np.append(self.scores[updated_idx], scores)
        order = np.lexsort((ids, ~scores, query_idx))
        top_k_idx = order[run_lengths(query_idx[order])[0][:, None] + np.arange(k)]
        self.ids[updated_idx], self.scores[updated_idx] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )


def _inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of ``left[rows[i]]`` and ``right[right_rows[i]]`` for each ``i``."""
    n_chunks = len(rows) * left.shape[1] // _NUMBERS_PER_GATHER + 1
    chunks = zip(np.array_split(rows, n_chunks), np.array_split(right_rows, n_chunks))
    return np.concatenate([np.einsum("ij,ij->i", left[a], right[b]) for a, b in chunks])


def _search_tiles(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    def split_by_tile_and_side() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = 2 * batch["tile"].to_numpy() + batch["is_query"].to_numpy(
                zero_copy_only=False
            )
            yield from map(batch.slice, *run_lengths(group_keys))

    for _, tile in groupby(
        split_by_tile_and_side(), lambda rows: rows["tile"][0].as_py()
    ):
        sides = groupby(tile, lambda rows: rows["is_query"][0].as_py())
        has_queries, queries = next(sides)
        if has_queries:
            top_k = _TopK(pa.concat_batches(list(queries)), k)
            for _, candidates in sides:
                for rows in candidates:
                    top_k.offer(rows)
            yield top_k.result()
