"""Contract tests for all document operators: conflicting columns, empty input and query plans."""

import pytest

from lakeward.llm.bpe import Tokenizer, encode_texts
from lakeward.llm.chunks import remove_duplicate_chunks
from lakeward.llm.decontamination import drop_contaminated, find_contamination
from lakeward.llm.licenses import scan_licenses
from lakeward.llm.quality import fit_quality_model, score_quality
from lakeward.llm.repeats import remove_repeats
from lakeward.llm.simhash import drop_near_duplicates, with_fingerprints
from lakeward.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.comparison import get_query_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

CONFLICTING_COLUMNS = (
    "id tag _id _TAG start end copies anchor first row _stays label count features "
    "score Removed kept n_words hits item_ids licenses input_ids fingerprint a.b"
).split()


def make_labels(docs):
    return docs.selectExpr("doc_id", "int(doc_id % 2) AS label")


def make_benchmark(docs):
    return docs.filter("doc_id = 1").selectExpr("doc_id AS item_id", "text")


def quality(docs):
    return score_quality(docs, fit_quality_model(docs, make_labels(docs)))


def toxicity(docs):
    return score_toxicity(docs, fit_toxicity_model(docs, make_labels(docs)))


def encoding(docs):
    return encode_texts(docs, Tokenizer.load(docs.sparkSession))


def contamination(docs):
    return find_contamination(docs, make_benchmark(docs))


def decontamination(docs):
    return drop_contaminated(docs, make_benchmark(docs))


ROW_WISE_OPERATORS = [
    quality,
    toxicity,
    encoding,
    contamination,
    scan_licenses,
    with_fingerprints,
]
OPERATORS = [
    *ROW_WISE_OPERATORS,
    decontamination,
    remove_repeats,
    remove_duplicate_chunks,
    drop_near_duplicates,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_extra_columns_pass_through_or_are_replaced(spark, operator):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 99)),
            (2, generate_text(1, 99)),
            (3, generate_text(2, 99)),
            *EDGE_CASE_ROWS,
        ],
    )
    baseline_df = operator(docs)
    actual_df = operator(
        docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))
    )
    passthrough_cols = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in baseline_df.columns
    ]
    assert sorted(actual_df.columns) == sorted(baseline_df.columns + passthrough_cols)
    expected = [
        (*row, *["mine"] * len(passthrough_cols)) for row in baseline_df.collect()
    ]
    reordered_df = actual_df.select(
        *(f"`{name}`" for name in baseline_df.columns + passthrough_cols)
    )
    assert sort_rows(reordered_df) == sort_rows(expected)


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_invalid_utf8(spark, operator):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    invalid_text_expr = (
        "repeat(concat(CAST(unhex('FF00C320') AS string), id DIV 2), 200) AS text"
    )
    assert (
        operator(spark.range(4).selectExpr("id AS doc_id", invalid_text_expr))
        .drop("text")
        .collect()
    )


@pytest.mark.parametrize("operator", ROW_WISE_OPERATORS)
def test_filtered_plan_has_no_shuffle_and_evaluates_udf_once(
    spark, sample_tables, operator
):
    result_df = operator(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    last_col = result_df.columns[-1]
    plan = get_query_plan(
        result_df.filter(f"{last_col} IS NOT NULL AND doc_id > 5").select(
            "doc_id", last_col
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert (
        "GreaterThan(doc_id,5)" in plan and "struct<doc_id:bigint,text:string>" in plan
    )
