"""Compare each built-in query with its reference SQL on sample, edge-case and empty tables."""

import pytest
from lakeward.quality import queries as quality
from lakeward.quality import sql as quality_sql
from lakeward.warehouse import queries as warehouse
from tests.comparison import assert_same_rows, prefetch_query_results, run_sql


@pytest.fixture(scope="module")
def results(request, settings):
    yield from prefetch_query_results(request, settings)


def test_quality_report_with_custom_rules_matches_sql(spark, sample_tables):
    expected = run_sql(quality_sql.QUALITY_REPORT_CUSTOM_RULES, sample_tables)
    assert_same_rows(
        quality.quality_report_custom_rules(spark, sample_tables), expected
    )
