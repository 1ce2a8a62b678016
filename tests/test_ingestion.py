import csv
import gzip
import hashlib
import io
import json
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from lakeward.ingestion.landing import land_uploads
from lakeward.sources.zones import TableFolder
from tests.comparison import collect_sorted_rows
from tests.hostile import EDGE_CASE_TEXT

UPLOAD_CSV = 'id,note\r\n1,"a, b"\r\n2,"two\nlines"\r\n6,"say ""hi"""\r\n,NA\r\n,\r\n, \r\n'.encode()


def make_edge_case_csv(line_terminator: str) -> bytes:
    buffer = io.StringIO()
    rows = [
        (row_id, *pair)
        for row_id, pair in enumerate(zip(EDGE_CASE_TEXT, reversed(EDGE_CASE_TEXT)))
    ]
    multiline_row = (99, 'a field,\n1,"like",records\n' * 30, "")
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [("id", "a\nb", "c"), *rows, multiline_row]
    )
    return buffer.getvalue().encode()


def test_upload_overwrites_only_target_table_and_only_if_batch_succeeds(
    spark, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    a_csv = tmp_path / "a.csv"
    b_csv = tmp_path / "b.csv"
    a_csv.write_text("id\n1\n")
    b_csv.write_text("id\n2\n")
    land_uploads(spark, [str(a_csv), str(b_csv)], landing_dir)
    a_csv.write_text("id\n3\n")
    land_uploads(spark, [str(a_csv)], landing_dir)
    a_csv.write_text("id\n4\n")
    with pytest.raises(FileNotFoundError):
        land_uploads(spark, [str(a_csv), str(tmp_path / "missing.csv")], landing_dir)
    tables = TableFolder(spark, landing_dir)
    assert {name: collect_sorted_rows(tables[name]) for name in tables} == {
        "a": [(3,)],
        "b": [(2,)],
    }


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
