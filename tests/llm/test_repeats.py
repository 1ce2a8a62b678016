import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm import suffixes
from lakeward.llm.arrays import ranges
from lakeward.llm.queries import suffix_array_dedup
from lakeward.llm.repeats import remove_repeats
from lakeward.llm.suffixes import END, Transform, merge_transforms, build_suffix_array
from lakeward.sources import files
from lakeward.sources.scratch import get_checkpoint_dir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    sha256,
    read_table_rows,
)

hypothesis_settings = settings(deadline=None, database=None)


def brute_force_remove_repeats(rows, length):
    """Yield each row's ID, byte count, removed byte count, removed span count and retained bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                removed_mask[i : i + length] = b"\x01" * length
        retained = bytes(
            byte for byte, removed in zip(text, removed_mask) if not removed
        )
        yield doc_id, len(text), sum(removed_mask), len(
            re.findall(b"\x01+", removed_mask)
        ), retained


def assert_matches_brute_force(spark, rows, length, **options):
    deduped_df = remove_repeats(documents(spark, rows), length, **options)
    actual_df = deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed)", "kept"
    )
    assert sort_rows(actual_df) == sort_rows(brute_force_remove_repeats(rows, length))


@hypothesis_settings
@given(st.lists(st.integers(0, 2)) | st.lists(st.integers(0, 2**40)))
def test_suffix_array_matches_sorted_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.lists(st.integers(1, 3)), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 12),
)
def test_merge_order_and_lcp_match_full_sort(shards, depth):
    encoded_shards = [
        bytes(symbol for text in shard for symbol in (*text, END)) for shard in shards
    ]
    transforms = [
        Transform.of(np.frombuffer(symbols, np.uint8)) for symbols in encoded_shards
    ]
    prefixes = [
        symbols[start:].partition(bytes([END]))[0][:depth]
        for symbols, transform in zip(encoded_shards, transforms)
        for start in transform.starts
    ]
    merged = merge_transforms(transforms, depth)
    ordered = [prefixes[row] for row in np.argsort(merged.places)]
    assert ordered == sorted(prefixes)
    assert [ordered[rank] for rank in merged.places] == prefixes
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]
    assert merged.common.tolist() == [0, *lcp_lengths]


def variants(count, size, alphabet, seed=0):
    """Return four shards of synthetic strings that differ from a base string by at most one symbol."""
    rng = np.random.default_rng(seed)
    texts = np.tile(rng.choice(alphabet, size + 1), (count, 1))
    texts[np.arange(count), rng.integers(size, size=count)] = rng.choice(
        alphabet, count
    )
    texts[:, -1] = END
    return [texts[shard::4].ravel().astype(np.uint16) for shard in range(4)]


@pytest.mark.parametrize("alphabet", [(1,), (1, 2), (254, 255), (1, 255, 256)])
@pytest.mark.parametrize("depth", [1, 7, 8, 9, 40, 200])
def test_merge_is_exact_for_long_common_prefixes(alphabet, depth):
    shards = variants(16, 90, alphabet, seed=depth)
    transforms = [Transform.of(symbols) for symbols in shards]
    prefixes = [
        "".join(map(chr, symbols[start : start + depth])).partition(chr(END))[0]
        for symbols, transform in zip(shards, transforms)
        for start in transform.starts
    ]
    merged = merge_transforms(transforms, depth)
    ordered = sorted(prefixes)
    assert [ordered[rank] for rank in merged.places] == prefixes
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]
    assert merged.common.tolist() == [0, *lcp_lengths]


@pytest.mark.parametrize("alphabet", [range(97, 123), (97,)])
def test_merge_bounds_row_moves_for_near_duplicates_and_periodic_texts(
    monkeypatch, alphabet
):
    move_counts = []

    def counting_ranges(starts, lengths):
        move_counts.append(lengths.sum())
        return ranges(starts, lengths)

    monkeypatch.setattr(suffixes, "ranges", counting_ranges)
    merged = merge_transforms(
        [Transform.of(shard) for shard in variants(100, 500, alphabet)], 400
    )
    assert 0 < sum(move_counts) < 3 * len(merged.places)


def test_removes_repeats_at_exact_byte_offsets(spark):
    passage = generate_text("passage", 200).encode("ascii", "ignore").decode()
    rows = [
        (1, f"{generate_text(1, 90)}<{passage[:400]}>{generate_text(2, 90)}"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{passage[500:899]}>"),
        (4, f"[{passage[500:899]}]"),
        (5, f"{generate_text(3, 99)}1{generate_text(4, 30)}2{generate_text(3, 99)}"),
        (6, "a" * 401),
        (7, "b" * 400),
        (8, "abc" * 134 + "a"),
        (9, generate_text(5, 300)[:300]),
        (10, generate_text(5, 300)[300:600]),
        (11, generate_text(5, 300)[:600]),
        (12, "é" + generate_text(6, 80) + "é"),
        (13, "ɩ" + generate_text(6, 80) + "è"),
        *[(14, generate_text(7, 80))] * 2,
        *[(None, generate_text(seed, 80)) for seed in (7, 8)],
        (15, generate_text(9, 60_000) + "xy" * 20_000),
        *EDGE_CASE_ROWS,
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [1, 7, 40])
def test_splits_skewed_anchors_without_missing_repeats(spark_at_scale, length):
    footer = generate_text("footer", 5)
    rows = [
        (i, f"{generate_text(i % 20, 2)} {footer} {generate_text(i % 25, 3)}")
        for i in range(30)
    ]
    assert_matches_brute_force(
        spark_at_scale, rows + EDGE_CASE_ROWS, length, max_group=2
    )


def test_checkpoints_avoid_small_files_with_many_shuffle_partitions(spark):
    def list_checkpoint_files():
        return set(
            files.glob_paths(
                spark, get_checkpoint_dir(spark), "lakeward-step-*/*.parquet"
            )
        )

    session, num_partitions = spark.newSession(), 24
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
    footer = generate_text("footer", 5)
    rows = [
        (i, f"{generate_text(i % 20, 6)} {footer} {generate_text(i % 25, 6)}")
        for i in range(60)
    ]
    existing_files = list_checkpoint_files()
    assert_matches_brute_force(session, rows + EDGE_CASE_ROWS, 40, max_group=2)
    assert 0 < len(list_checkpoint_files() - existing_files) < 2 * num_partitions


@pytest.mark.parametrize("length", [2, 9, 24])
def test_removes_repeats_within_periodic_texts(spark, length):
    rng = random.Random(length)

    def make_periodic_text(alphabet):
        units = (
            "".join(rng.choices(alphabet, k=rng.randint(1, length))) for _ in range(3)
        )
        return "".join(
            (unit * length)[: len(unit) + rng.randint(0, length)] for unit in units
        )

    rows = [
        (i, make_periodic_text(rng.sample(string.ascii_letters, 3))) for i in range(600)
    ]
    assert_matches_brute_force(spark, rows, length)


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    deduped_df = remove_repeats(
        documents(spark, [(1, "common é"), (2, "common è"), (3, None)]), 4
    )
    assert sort_rows(deduped_df.select("doc_id", "text")) == [
        (1, "�"),
        (2, "�"),
        (3, None),
    ]


def test_sample_documents_match_brute_force(spark, sample_tables):
    expected = brute_force_remove_repeats(
        read_table_rows(sample_tables, "documents", "doc_id", "text"), 400
    )
    expected_hashed = [(*stats, sha256(retained)) for *stats, retained in expected]
    assert sort_rows(suffix_array_dedup(spark, sample_tables)) == sort_rows(
        expected_hashed
    )
