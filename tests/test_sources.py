from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from lakeward.parallel import run_concurrently
from lakeward.sources import files
from lakeward.sources.exports import export_csv
from lakeward.sources.formats import CSV
from lakeward.sources.scratch import (
    new_scratch_path,
    get_checkpoint_dir,
    temporary_steps,
    written,
)
from lakeward.sources.tables import (
    APPEND,
    MergeOnReadTable,
    KeyRangePartitioner,
    StoredTable,
)
from lakeward.sources.zones import TableFolder, Zone
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.hostile import EDGE_CASE_TEXT


def simulate_uncommitted_write(table, df):
    """Write all data files for an append, then abort before the commit."""
    with pytest.raises(InterruptedError), table.writing(APPEND) as output_path:
        df.write.parquet(output_path)
        raise InterruptedError


def test_append_adds_rows_and_replace_supersedes_previous_writes(spark, folder):
    table = StoredTable(spark, f"{folder}/odd [name]")
    assert collect_sorted_rows(table.read(if_missing="id bigint")) == []
    table.append(spark.range(1))
    table.append(spark.range(1, 2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0,), (10,), (11,)]
    assert table.highest("id") == 11
    assert table.superseded() == table.write_folders()[:2]


def test_append_is_idempotent_per_label(spark, folder):
    table = StoredTable(spark, folder)
    table.append(spark.range(1), "batch-0")
    table.append(spark.range(1), "batch-0")
    assert collect_sorted_rows(table.read()) == [(0,)]
    with pytest.raises(ValueError):
        table.append(spark.range(1), "../elsewhere")


def test_failed_writes_leave_table_unchanged(spark, folder):
    table = StoredTable(spark, folder)
    table.replace(spark.range(1))
    simulate_uncommitted_write(table, spark.range(5))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).filter("id < 8 OR raise_error('broken row') IS NULL")
        )
    with pytest.raises(ZeroDivisionError):
        table.append(spark.range(5), provided=[lambda: 1 / 0])
    assert collect_sorted_rows(StoredTable(spark, folder).read()) == [(0,)]
    assert table.superseded() == []


def test_partitions_are_pruned_across_writes(frame, spark, folder):
    table = StoredTable(spark, folder, partition_by=["month"])
    for rows in ([(1, "a"), (2, "b")], [], [(2, "c")]):
        table.append(frame(rows, "month int, text string"))
    february_df = table.read().filter("month = 2")
    assert collect_sorted_rows(february_df) == [(2, "b"), (2, "c")]
    assert "PartitionFilters: [isnotnull(month" in get_query_plan(february_df)


def test_upserts_keep_latest_row_per_key_across_compaction(frame, spark, folder):
    table = MergeOnReadTable(spark, folder, ["id"], fold_after=3)
    expected = {}
    for updates in ({1: "a", 2: "a"}, {2: "b"}, {2: None, 3: "c"}, {}, {1: "d"}):
        table.upsert(frame(updates.items(), "id bigint, text string"))
        expected |= updates
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert table.superseded() == table.write_folders()[:3]


def test_small_upserts_are_compacted_without_rewriting_base_data(frame, spark, folder):
    table = MergeOnReadTable(
        spark,
        folder,
        ["id"],
        ranges=KeyRangePartitioner("id", width=10_000),
        fold_after=8,
    )
    table.upsert(spark.range(200_000).selectExpr("id", "xxhash64(id) AS value"))
    (base_path,) = table.write_folders()
    for batch_id in range(50):
        updates_df = frame([(batch_id % 20, batch_id)], "id bigint, value bigint")
        table.upsert(updates_df, f"batch-{batch_id}")
        assert len(table.write_folders()) <= 16 and table.holds(f"batch-{batch_id}")
    assert table.write_folders()[0] == base_path and base_path not in table.superseded()
    pruned_df = table.read(near=updates_df)
    assert {Path(path).parent.name for path in pruned_df.inputFiles()} == {
        "key_range=0"
    }
    assert collect_sorted_rows(pruned_df.filter("id < 20")) == sorted(
        (n % 20, n) for n in range(30, 50)
    )
    assert (pruned_df.count(), table.read().count()) == (10_000, 200_000)
    assert table.read(near=updates_df.limit(0)).isEmpty()


def test_run_deletes_own_superseded_writes_and_lists_those_of_other_runs(
    spark, folder, next_run
):
    zone = Zone(spark, folder)
    zone.replace("t", spark.range(5))
    zone.replace("t", spark.range(2))
    assert (
        spark.read.parquet(zone.table("t").path).count() == 2 and zone.leftovers() == []
    )
    previous_run_paths = zone.table("t").write_folders()
    next_run()
    assert zone.replace("t", spark.range(1)).count() == 1
    assert zone.leftovers() == previous_run_paths


def test_remove_if_owned_ignores_unowned_paths(spark, tmp_path):
    nested_path = tmp_path / files.generate_owned_name() / "kept"
    nested_path.mkdir(parents=True)
    for path in (tmp_path, nested_path, f"{nested_path.parent}/.."):
        files.remove_if_owned(spark, str(path))
    assert nested_path.exists()


def test_repeated_export_writes_plain_csv_without_duplicates(spark, folder, next_run):
    for row_count in (5, 3):
        export_csv(spark.range(row_count), folder)
    assert collect_sorted_rows(spark.read.csv(folder, header=True)) == [
        ("0",),
        ("1",),
        ("2",),
    ]
    next_run()
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), folder)


def test_temporary_steps_cleans_up_files_from_worker_threads_on_exit(spark):
    outer_df = written(spark.range(1))
    with pytest.raises(InterruptedError), temporary_steps(spark):
        temp_dfs = run_concurrently(
            spark, lambda: written(outer_df), lambda: written(outer_df)
        )
        paths = [
            Path(urlparse(path).path) for df in temp_dfs for path in df.inputFiles()
        ]
        assert paths and all(path.exists() for path in paths)
        raise InterruptedError
    assert not any(path.exists() for path in paths) and written(outer_df).count() == 1


def test_csv_round_trip_preserves_values_except_empty_strings(frame, spark, folder):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    texts = [*EDGE_CASE_TEXT, "\r", "#", "z" * 50_000]
    rows = [(row_id, text, timestamp) for row_id, text in enumerate(texts)]
    source_df = frame(rows, "id int, text string, time timestamp_ntz")
    result_df = Zone(spark, folder, CSV).replace("notes", source_df)
    assert collect_sorted_rows(result_df) == [
        (row_id, text or None, timestamp) for row_id, text, _ in rows
    ]


def test_zone_discovers_committed_tables_in_any_layout(spark, tmp_path):
    zone = Zone(spark, str(tmp_path))
    (tmp_path / "one file.csv").write_text("id\n1\n")
    (tmp_path / "notes.txt").write_text("not a table")
    spark.range(2).write.parquet(str(tmp_path / "parts.parquet"))
    zone.replace("stored", spark.range(3))
    simulate_uncommitted_write(zone.table("unfinished"), spark.range(4))
    counts = {name: df.count() for name, df in zone.tables().items()}
    assert counts == {"one file": 1, "parts": 2, "stored": 3}


def test_csv_schema_inference_is_lossless(spark, tmp_path):
    # The phone and account numbers are synthetic test data.
    header = "id,phone,account,cost,received_at\n"
    account = "1234567890" * 4
    (tmp_path / "t.csv").write_text(
        f"{header}1,0101234,{account},1.5,2024-03-10 02:30:00\n"
    )
    (tmp_path / "headed.csv").write_text(header)
    (tmp_path / "blank.csv").write_text("")
    tables = TableFolder(spark, str(tmp_path))
    assert collect_sorted_rows(tables["t"]) == [
        (1, "0101234", account, 1.5, datetime(2024, 3, 10, 2, 30))
    ]
    assert tables["headed"].columns == tables["t"].columns
    assert tables["headed"].count() == tables["blank"].count() == 0


def test_missing_or_empty_folder_raises_file_not_found(spark, folder):
    with pytest.raises(FileNotFoundError):
        TableFolder(spark, f"{folder}/missing")
    with pytest.raises(FileNotFoundError):
        TableFolder(spark, folder).load()


@pytest.mark.parametrize("name", ["", "..", "../up", "a/b", "_hidden", "s3:bucket"])
def test_zone_rejects_path_traversal_and_invalid_table_names(spark, folder, name):
    with pytest.raises(ValueError):
        Zone(spark, folder).table(name)


def test_scratch_paths_use_configured_checkpoint_dir(spark, folder):
    conf = {"spark.checkpoint.dir": folder}
    session = SimpleNamespace(sparkContext=spark.sparkContext, conf=conf)
    get_checkpoint_dir(spark)
    first_path = new_scratch_path(session, "test")
    second_path = new_scratch_path(session, "test")
    assert first_path != second_path and Path(first_path).parent == Path(folder)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
