import pytest

import corpus_pipeline
from lakeward.llm.queries import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    sha256,
    read_table_rows,
)

STAGES = [stage for _, stage in corpus_pipeline.STAGES]


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, frame, larger_tables
):
    result_df = corpus_pipeline.run(spark, larger_tables).select(
        "doc_id", "decoded_sha256"
    )
    texts = dict(read_table_rows(larger_tables, "documents", "doc_id", "text"))
    unchanged_ids = [
        i for i, digest in sorted(result_df.collect()) if digest == sha256(texts[i])
    ]
    assert len(unchanged_ids) > 0.6 * len(texts)

    first, second, third = [
        texts[i] for i in unchanged_ids if 2000 < len(texts[i]) < 3000
    ][:3]
    benchmark_text = max(
        (text for (text,) in read_table_rows(larger_tables, "benchmark", "text")),
        key=len,
    )
    # Synthetic cases: spam, an exact duplicate, a duplicated passage and benchmark contamination.
    injected_texts = [
        "BUY!! NOW!! " * 99,
        first,
        f"{second}\n{first[:900]}",
        f"{third}\n{benchmark_text}",
    ]
    schema = read_table(spark, larger_tables, "documents").schema
    rows = [
        (i, text, "en", "web", len(text))
        for i, text in enumerate([first, *injected_texts])
    ]
    for stage, expected_ids in zip(
        STAGES, ([0, 2, 3, 4], [0, 3, 4], [0, 3, 4], [0, 3])
    ):
        docs = stage(spark, frame(rows, schema), larger_tables)
        rows = sorted(docs.collect())
        assert (
            docs.dtypes == frame([], schema).dtypes
            and [row.doc_id for row in rows] == expected_ids
        )
    assert rows[0].text == first and rows[1].text.startswith(second)
    assert rows[1].n_chars == len(rows[1].text) < len(second) + 200
    encoded_df = STAGES[-1](spark, frame(rows, schema), larger_tables)
    expected = [(row.doc_id, sha256(row.text)) for row in rows]
    assert sort_rows(encoded_df.select("doc_id", "decoded_sha256")) == expected


@pytest.mark.parametrize("stage", STAGES)
def test_stages_handle_edge_case_rows_extra_columns_and_empty_input(
    spark, sample_tables, stage
):
    extra_cols = [
        "bigint(NULL) AS n_chars",
        "'mine' AS score",
        "'mine' AS row",
        "'mine' AS kept",
    ]
    docs = documents(
        spark, [(1, generate_text(1, 50_000)), *EDGE_CASE_ROWS]
    ).selectExpr("*", *extra_cols)
    result_df = stage(spark, docs, sample_tables)
    if stage is STAGES[-1]:
        assert result_df.count() == docs.count()
    else:
        assert result_df.dtypes == docs.dtypes and set(result_df.collect()) <= set(
            docs.collect()
        )
    assert stage(spark, docs.limit(0), sample_tables).collect() == []


def test_only_removes_duplicates_when_labels_and_benchmark_are_empty(
    spark, frame, folder
):
    documents(spark, EDGE_CASE_ROWS).write.parquet(f"{folder}/documents.parquet")
    frame([], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    frame([], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    result_df = corpus_pipeline.run(spark, folder).select("doc_id")
    assert sort_rows(result_df) == [(-(2**63),), (9001,), (9004,), (9004,), (None,)]
