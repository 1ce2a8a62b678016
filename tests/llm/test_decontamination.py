import random
from collections import defaultdict
from itertools import combinations

import pytest

from lakeward.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from lakeward.llm.queries import benchmark_contamination
from lakeward.operators.frames import literal_frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    sha256,
    read_table_rows,
    tokenize_words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(rows, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tuple(tokenize_words(text))
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tuple(tokenize_words(text))
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids)
        ), contaminated


def assert_matches_brute_force(spark, rows, items, window, **options):
    benchmark_df = literal_frame(spark, items, BENCHMARK_SCHEMA)
    actual_df = find_contamination(
        documents(spark, rows), benchmark_df, window, **options
    )
    actual_df = actual_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert sort_rows(actual_df) == sort_rows(
        brute_force_contamination(rows, items, window)
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_dense_overlaps_match_brute_force(spark, block_bytes):
    rng = random.Random(1)

    def make_text(min_words, max_words):
        return " ".join(
            rng.choices(["a", "B", "é"], k=rng.randint(min_words, max_words))
        )

    items = [
        *((i, make_text(3, 12)) for i in range(5, 17)),
        (5, make_text(9, 9)),
        (None, make_text(9, 9)),
    ]
    rows = [(i, make_text(0, 60)) for i in range(80)] + EDGE_CASE_ROWS
    assert_matches_brute_force(
        spark, rows, [*items, (20, None), (21, "?!")], 5, block_bytes=block_bytes
    )


def test_contamination_depends_on_matched_word_ratio(spark):
    item = " ".join(f"w{i}" for i in range(13))
    rows = [
        (1, f"{item} {generate_text(1, 247)}"),
        (2, f"{item} {generate_text(1, 248)}"),
        (3, item.upper().replace(" ", ",\n")),
        (4, item.rpartition(" ")[0]),
        (5, f"w12 {generate_text(2, 400_000)} {item}"),
        (6, "a " * 50_000),
    ]
    items = [(1, item), (2, "a " * 20)]
    assert_matches_brute_force(spark, rows, items, 13)
    clean_df = drop_contaminated(
        documents(spark, rows), literal_frame(spark, items, BENCHMARK_SCHEMA)
    )
    assert sort_rows(clean_df.select("doc_id")) == [(2,), (4,), (5,)]


def test_reports_longest_match_position(spark, frame):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(["x", *words[:14], "y", *words[25:55], "z"])), (2, "nothing")]
    actual_df = find_contamination(
        documents(spark, rows), frame([(1, " ".join(words))], BENCHMARK_SCHEMA)
    )
    assert sort_rows(actual_df.select("doc_id", "longest_match", "hits")) == [
        (1, (30, 16), [(1, 15), (16, 46)]),
        (2, None, []),
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_longest_match_per_item_matches_brute_force(spark, frame, block_bytes):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices("abcd", k=i % 30))) for i in range(60)]
    items = [(i, " ".join(rng.choices("abcdz", k=i))) for i in range(16)] + [(16, "z")]
    expected = []
    for item_id, item in items:
        matches = [
            (start - end, doc_id, start)
            for doc_id, text in rows
            for start, end in combinations(range(len(text.split()) + 1), 2)
            if " ".join(text.split()[start:end]) in item
        ]
        expected += [
            (str(item_id), -neg_length, *location)
            for neg_length, *location in sorted(matches)[:1]
        ]
    actual_df = find_longest_matches(
        documents(spark, rows), frame(items, BENCHMARK_SCHEMA), block_bytes
    )
    assert sort_rows(actual_df) == sort_rows(expected)


def test_empty_benchmark_produces_no_matches(spark_at_scale):
    assert_matches_brute_force(spark_at_scale, EDGE_CASE_ROWS, [], 13)


def test_sample_documents_match_brute_force(spark, larger_tables):
    rows = read_table_rows(larger_tables, "documents", "doc_id", "text")
    items = read_table_rows(larger_tables, "benchmark", "item_id", "text")
    expected = [
        (*counts, len(matched_ids), sha256(",".join(matched_ids)), contaminated)
        for *counts, matched_ids, contaminated in brute_force_contamination(
            rows, items, 13
        )
    ]
    assert any(row[-1] for row in expected)
    actual = benchmark_contamination(spark, larger_tables).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
