from collections import defaultdict

import numpy as np

from lakeward.llm.chunks import (
    GEAR_TABLE,
    gear_hashes,
    remove_duplicate_chunks,
    split_into_chunks,
)
from lakeward.llm.queries import substring_dedup
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
)


def collect_chunks_by_id(spark, rows, partitions=3):
    texts = {doc_id: text.encode() for doc_id, text in rows}
    chunks = defaultdict(list)
    spans_df = split_into_chunks(documents(spark, rows, partitions)).select(
        "id", "start", "end"
    )
    for doc_id, start, end in sorted(spans_df.collect()):
        chunks[doc_id].append(texts[doc_id][start:end])
    return chunks


def test_vectorized_hash_matches_rolling_gear_hash():
    data = generate_text(1, 50).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_cover_each_text_regardless_of_partitioning(spark):
    cjk_text = "".join(chr(0x4E00 + i * i % 997) for i in range(900))
    rows = [*((i, generate_text(i, 1 + 7 * i)) for i in range(40)), (50, cjk_text)]
    rows += [(51, "a" * 5000), (52, "ha " * 900)]
    chunks = collect_chunks_by_id(spark, rows, partitions=1)
    assert chunks == collect_chunks_by_id(spark, rows[::-1], partitions=7)
    assert {
        i: "".join(chunk.decode() for chunk in doc_chunks)
        for i, doc_chunks in chunks.items()
    } == dict(rows)
    assert (
        max(len(chunk) for doc_chunks in chunks.values() for chunk in doc_chunks) < 100
    )


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(1, 3000)
    chunks = collect_chunks_by_id(
        spark, [(1, text), (2, f"{text[:500]}an insertion {text[500:]}")]
    )
    assert len(chunks[1]) > 300 and len(set(chunks[1]) - set(chunks[2])) <= 4


def test_removes_duplicate_passages_except_first_occurrence(spark_at_scale):
    passages = [generate_text(f"passage {i}", 51) for i in range(20)]
    shared_line = (
        "A short line that many documents share without being copies of each other."
    )
    passage_rows = [
        (i, f"{generate_text(i, 60)} {passages[i % 20]} {generate_text(-i - 1, 60)}")
        for i in range(60)
    ]
    clean_rows = [
        (i, f"{generate_text(i, 60)}\n{shared_line}\n{generate_text(-i - 1, 60)}")
        for i in range(60, 80)
    ]
    deduped_df = remove_duplicate_chunks(
        documents(spark_at_scale, passage_rows + clean_rows)
    )
    texts = dict(deduped_df.select("doc_id", "text").collect())
    for doc_id, text in passage_rows[:20] + clean_rows:
        assert texts[doc_id] == text
    for doc_id, text in passage_rows[20:]:
        assert len(text) - len(texts[doc_id]) > len(passages[doc_id % 20]) / 2
        assert texts[doc_id].startswith(generate_text(doc_id, 59).rstrip(",."))
        assert texts[doc_id].endswith(generate_text(-doc_id - 1, 60)[12:])


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    duplicate_text = generate_text(2, 100)
    rows = [
        (1, long_text),
        (None, long_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (3, f"{generate_text(3, 200)} " * 10),
    ]
    deduped_df = remove_duplicate_chunks(
        documents(spark, rows + EDGE_CASE_ROWS)
    ).select("doc_id", "text")
    actual = sort_rows(deduped_df)
    (deduped_text,) = [text for doc_id, text in actual if doc_id == 3]
    assert deduped_text.startswith(generate_text(3, 200)) and len(
        deduped_text
    ) < 2 * len(generate_text(3, 200))
    assert actual == sort_rows(
        [(1, long_text), (None, ""), *rows[2:4], (3, deduped_text), *EDGE_CASE_ROWS]
    )


def test_sample_documents_match_sequential_reference(spark, sample_tables):
    rows = sorted(read_table_rows(sample_tables, "documents", "doc_id", "text"))
    chunks = collect_chunks_by_id(spark, rows)
    seen = set()
    expected = []
    for doc_id, _ in rows:
        retained, duplicate_run = b"", b""
        for chunk in [*chunks[doc_id], None]:
            if chunk and chunk in seen:
                duplicate_run += chunk
            else:
                retained = (
                    retained
                    + (duplicate_run if len(duplicate_run) < 120 else b"")
                    + (chunk or b"")
                )
                duplicate_run = b""
            seen.add(chunk)
        expected.append((doc_id, retained.decode()))
    assert expected != rows
    actual_df = substring_dedup(spark, sample_tables).select("doc_id", "text")
    assert sort_rows(actual_df) == sort_rows(expected)
