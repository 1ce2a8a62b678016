import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lakeward.llm.queries import simhash_near_dedup
from lakeward.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_pairs,
)
from lakeward.operators.frames import literal_frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
    tokenize_words,
)


def fingerprint(text):
    words = tokenize_words(text, rb"[^\x20\x09-\x0D]+")
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    clusters = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(list(clusters), 2):
        if (left ^ right).bit_count() <= 2:
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    for (doc_id, _), doc_fp in zip(rows, fingerprints):
        yield doc_id, doc_fp, min(
            (i for i, fp in docs_with_id if fp in clusters[doc_fp]), default=None
        )


def make_near_duplicate_chain(count):
    """Yield documents that each differ from the previous one by a word, forming long chains."""
    words = generate_text("base", 400).split()
    for i in range(count):
        words[i * 37 % len(words)] = f"edit{i}"
        yield 1000 - i, " ".join(words)


def test_connected_components_match_brute_force(spark_at_scale):
    extra_rows = [
        (1, "one"),
        (2, "ONE  two"),
        (3, "one\ttwo"),
        (4, "a b c d"),
        (5, generate_text(1, 80_000)),
    ]
    rows = [*make_near_duplicate_chain(120), *extra_rows, *EDGE_CASE_ROWS]
    expected = list(brute_force_clusters(rows))
    assert (
        10 < len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    )
    actual = group_near_duplicates(
        documents(spark_at_scale, rows), max_cell=8
    ).collect()
    assert sort_rows((i, fp % 2**64, root) for i, fp, root in actual) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "max_distance, max_cell", [(0, 512), (2, 512), (2, 10), (3, 60)]
)
def test_finds_all_near_duplicate_pairs_in_dense_cluster(spark, max_distance, max_cell):
    rng = random.Random(1)
    variable_bits = [0, 1, 2, 21, 22, 23, 42, 43, 50, 60, 62, 63]
    cluster = {
        sum(1 << bit for bit in rng.sample(variable_bits, i % 5)) for i in range(500)
    }
    fingerprints = [
        fp - 2**63 for fp in cluster | {rng.getrandbits(64) for _ in range(200)}
    ]
    df = literal_frame(spark, [(fp,) for fp in fingerprints], "fingerprint bigint")
    actual = {
        frozenset(pair)
        for pair in find_near_duplicate_pairs(df, max_distance, max_cell).collect()
    }
    pairs = combinations(fingerprints, 2)
    expected = {
        frozenset((a, b))
        for a, b in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }
    assert actual == expected


def test_grouping_ignores_extra_columns_and_handles_empty_input(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    extra_cols_df = docs.selectExpr(
        "*", "1 AS fingerprint", "2 AS component_id", "3 AS id", "4 AS first"
    )
    assert sort_rows(group_near_duplicates(extra_cols_df)) == sort_rows(
        group_near_duplicates(docs)
    )
    assert group_near_duplicates(docs.limit(0)).collect() == []


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(1, 300)
    rows = [
        (None, text),
        (7, text.upper().replace("É", "é").replace("Ü", "ü")),
        *[(5, text)] * 50,
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows + EDGE_CASE_ROWS))
    distinct_rows = set(EDGE_CASE_ROWS) - {(9002, ""), (9003, " \t\n"), (None, None)}
    assert sort_rows(deduped_df) == sort_rows([(5, text), *distinct_rows])


def test_sample_documents_match_brute_force(spark, sample_tables):
    rows = read_table_rows(sample_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{fp:016x}", root) for doc_id, fp, root in brute_force_clusters(rows)
    ]
    assert sort_rows(simhash_near_dedup(spark, sample_tables)) == sort_rows(expected)
