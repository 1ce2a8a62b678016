"""The license notices in this file are synthetic test data and do not grant any license."""

import math
import random

import pytest

from lakeward.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from lakeward.llm.licenses import scan_licenses
from lakeward.llm.queries import license_scan
from lakeward.llm.sql import LICENSE_NAME_POSITIONS
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    tokenize_words,
)


def collect_license_labels_by_id(spark, rows):
    scanned_rows = scan_licenses(documents(spark, rows, partitions=1)).collect()
    return {row.doc_id: {match.label for match in row.licenses} for row in scanned_rows}


def test_indexed_scan_matches_sliding_window_reference(spark):
    rng = random.Random(1)
    vocabulary = dict(population="abcdefg", weights=[9, 8, 5, 3, 2, 1, 1])
    texts = [
        " ".join(rng.choices(**vocabulary, k=size)) for size in (1, 2, 2, 3, 4, 5, 7)
    ]
    templates = [
        LicenseTemplate(str(i), text, (text[-1],)) for i, text in enumerate(texts)
    ]
    rows = [(i, " ".join(rng.choices(**vocabulary, k=i % 17))) for i in range(300)]
    doc_freq = {word: sum(word in text for _, text in rows) for word in "abcdefg"}
    idf = {word: math.log(301 / (1 + count)) + 1 for word, count in doc_freq.items()}
    expected = []
    for doc_id, text in rows:
        words = dict(enumerate(text.split()))
        for template_index, template in enumerate(map(str.split, texts)):
            for start in range(-len(template), len(words)):
                match_mask = [
                    words.get(start + i) == word for i, word in enumerate(template)
                ]
                weights = [idf[word] for word in template]
                score = math.sumprod(weights, match_mask) / sum(weights)
                if match_mask[template.index(template[-1])] and score >= 0.6:
                    expected.append((doc_id, start, template_index, round(score, 9)))
    scanned_df = scan_licenses(documents(spark, rows), templates)
    matches_df = scanned_df.selectExpr("doc_id", "inline(licenses)")
    assert len(expected) > 1000
    actual = [(*row[:3], round(row.score, 9)) for row in matches_df.collect()]
    assert sort_rows(actual) == sort_rows(expected)


def test_detects_every_notice_embedded_in_text(spark):
    rows = [
        (i, f"{generate_text(i, 30)} {notice.text}. {generate_text(i, 9)}")
        for i, notice in enumerate(NOTICE_TEMPLATES)
    ]
    labels_by_id = collect_license_labels_by_id(spark, rows)
    assert all(
        notice.label in labels_by_id[i] for i, notice in enumerate(NOTICE_TEMPLATES)
    )


def test_fuzzy_match_requires_exact_key_phrases(spark):
    mit_notice = (
        "Permission is hereby granted, {}, to any company getting a copy of this software and "
        "associated documentation files"
    )
    rows = [
        (1, mit_notice.format("free of charge")),
        (2, mit_notice.format("for a charge")),
        (3, "CC BY-NC 4.0"),
        (4, "It ends with MIT"),
        (
            5,
            "License is how the next begins; a permit license; the apache helicopter license",
        ),
    ]
    assert collect_license_labels_by_id(spark, rows) == {
        1: {"mit"},
        2: set(),
        3: {"cc-by-nc"},
        4: set(),
        5: set(),
    }


def test_handles_edge_case_rows(spark_at_scale):
    rows = [(1, f"{generate_text(1, 200_000)} MIT\n-- license"), *EDGE_CASE_ROWS]
    actual_df = scan_licenses(documents(spark_at_scale, rows))
    expected = [
        (i, len(tokenize_words(text)), [200_000] if i == 1 else []) for i, text in rows
    ]
    assert sort_rows(
        actual_df.select("doc_id", "n_words", "licenses.start")
    ) == sort_rows(expected)


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("x", "some words", ("me words",))]
        )


def test_sample_documents_match_sql_reference(spark, larger_tables):
    actual = license_scan(spark, larger_tables).toArrow()
    assert_same_rows(actual, run_sql(LICENSE_NAME_POSITIONS, larger_tables))
    assert {"apache,apache-2.0", "gpl,gpl-3.0", "cc-by-nc"} <= set(
        actual["labels"].to_pylist()
    )
