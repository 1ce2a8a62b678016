import math
from itertools import pairwise

import numpy as np
import pytest

from lakeward.llm.queries import exact_top_k
from lakeward.llm.search import quantize, segment_statistics, top_inner_products
from lakeward.llm.sql import TOP_INNER_PRODUCTS
from lakeward.operators.frames import literal_frame
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import sort_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def assert_matches_brute_force(spark, queries, candidates, k, **options):
    expected = []
    for query_id, query in {(i, tuple(vector)) for i, vector in queries}:
        others = [(i, vector) for i, vector in candidates if i != query_id]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in others
        )
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        ]
    input_dfs = (
        literal_frame(spark, rows, VECTOR_SCHEMA) for rows in (queries, candidates)
    )
    assert sort_rows(top_inner_products(*input_dfs, k, **options)) == sort_rows(
        expected
    )


def test_distance_lower_bounds_tighten_with_more_segments():
    left, right = np.random.default_rng(1).integers(-99, 99, (2, 500, 64))
    bounds = [
        np.square(
            segment_statistics(left, count) - segment_statistics(right, count)
        ).sum(axis=1)
        for count in (1, 2, 8, 32, 64)
    ]
    assert all((coarse <= fine + 1e-6).all() for coarse, fine in pairwise(bounds))
    assert np.allclose(bounds[-1], np.square(left - right).sum(axis=1))


@pytest.mark.parametrize(
    "width, spread, noise", [(64, 0, 50), (20, 300, 3), (3, 0, 2), (8, 2**28, 2)]
)
def test_top_k_matches_brute_force(spark, width, spread, noise):
    rng = np.random.default_rng(width)
    centroids = rng.integers(-spread, spread + 1, (60, width))
    vectors = centroids[np.arange(1500) % 60] + rng.integers(
        -noise, noise, (1500, width)
    )
    rows = list(enumerate(vectors.tolist()))
    assert_matches_brute_force(spark, rows[::37], rows, k=5)


def test_handles_edge_case_rows_across_small_blocks(spark_at_scale):
    vectors = np.random.default_rng(2).integers(-2, 3, (40, 4)).tolist()
    edge_cases = [
        (0, [9, 9, 9, 9]),
        (50, []),
        (51, [7]),
        (52, [1] * 9),
        *[(53, [3, 3, 3, 3])] * 3,
    ]
    rows = [*enumerate(vectors), *edge_cases]
    assert_matches_brute_force(
        spark_at_scale, rows[::4] + edge_cases, rows, k=4, block_rows=5
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    rows = [(i, [-i, 1]) for i in range(count)]
    assert_matches_brute_force(spark, rows, rows, k=5)


def test_quantize_rounds_down_and_drops_invalid_rows(frame):
    invalid_vectors = [
        None,
        [0.5, None],
        [math.nan],
        [math.inf],
        [-math.inf, 0.0],
        [3e38],
    ]
    rows = [
        (7, [0.5, -0.001, 0.999]),
        (8, []),
        (None, [0.5]),
        *enumerate(invalid_vectors),
    ]
    embeddings_df = frame(rows, "vec_id bigint, embedding array<float>").selectExpr(
        "*", "1 AS x"
    )
    assert sort_rows(quantize(embeddings_df)) == [(7, [128, -1, 255]), (8, [])]


def test_sample_embeddings_match_sql_reference(spark, larger_tables):
    assert_same_rows(
        exact_top_k(spark, larger_tables), run_sql(TOP_INNER_PRODUCTS, larger_tables)
    )
