"""End-to-end pipeline tests for the library API and the CLI."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from lakeward.cli import main
from lakeward.hospital.model import PATIENT
from lakeward.hospital.tables import open_hospital_tables
from lakeward.parallel import TableSkipped
from lakeward.plans.curate import curate, curate_folder
from lakeward.plans.lake import Lake
from lakeward.privacy.keys import Key
from lakeward.privacy.policy import Policy
from lakeward.quality.publishing import ChecksFailed
from lakeward.quality.rules import Rules, TableRules
from lakeward.sources.formats import CSV
from lakeward.warehouse.staging import RowsRejected
from lakeward.warehouse.star import (
    check_star_keys,
    count_loaded_rows,
    read_star,
    stage_and_load,
)
from tests.comparison import collect_sorted_rows

RUN_TIME = datetime(2026, 1, 1)
STAGES = ["profiling", "quality", "security", "staging", "warehouse"]


def read_logged_statuses(lake):
    return [
        row[1:]
        for row in collect_sorted_rows(lake.run_log.read(), "log_id", "layer", "status")
    ]


def test_curate_logs_stages_protects_pii_and_keeps_keys_valid_and_counts_stable(
    spark, sample_tables, folder
):
    key, lake = Key.generate(), Lake(spark, folder)
    counts = collect_sorted_rows(curate(spark, sample_tables, folder, key, RUN_TIME))

    non_hospital_table_stages = [
        stage for stage, name, *_ in counts if name == "orders"
    ]
    assert non_hospital_table_stages == STAGES[:3]
    assert read_logged_statuses(lake) == [(stage, "success") for stage in STAGES]
    assert collect_sorted_rows(lake.audit.read(), "user_name", "action_name") == [
        ("system", "run_security")
    ]
    staged_df = lake.staging.zone.tables()["patients"]
    assert staged_df.filter(f"NOT startswith(national_id, '{key.id}:')").isEmpty()
    assert (
        lake.warehouse.read(PATIENT).filter("NOT endswith(last_name, '****')").isEmpty()
    )
    key_checks_df = check_star_keys(read_star(lake.warehouse))
    assert (
        collect_sorted_rows(
            key_checks_df, "dangling_count", "ambiguous_count", "status"
        )
        == [(0, 0, "PASS")] * 13
    )
    assert (
        collect_sorted_rows(
            curate(spark, sample_tables, folder, key, RUN_TIME + timedelta(1))
        )
        == counts
    )


def test_stop_on_failed_checks_skips_downstream_stages(spark, sample_tables, folder):
    with pytest.raises(ChecksFailed):
        curate(
            spark,
            sample_tables,
            folder,
            Key.generate(),
            RUN_TIME,
            stop_on_failed_checks=True,
        )
    assert read_logged_statuses(Lake(spark, folder)) == [
        ("profiling", "success"),
        ("quality", "success"),
        ("release", "failed"),
    ]


def test_failed_stage_retries_once_then_aborts_pipeline(spark, sample_tables, tmp_path):
    (tmp_path / "profiles").write_text("A file stands where the stage needs a folder.")
    with pytest.raises(Py4JJavaError):
        curate(spark, sample_tables, str(tmp_path), Key.generate(), RUN_TIME)
    assert (
        read_logged_statuses(Lake(spark, str(tmp_path)))
        == [("profiling", "failed")] * 2
    )


def test_curate_folder_isolates_table_failures_at_any_stage(spark, tmp_path):
    # Two tables are deliberately corrupt: one in its footer and one only in its row data.
    uploads = tmp_path / "uploads"
    lake = Lake(spark, f"{tmp_path}/lake")
    uploads.mkdir()
    (uploads / "cards.csv").write_text(
        "id,owner,number\n1,Ash,card-0001\n1,,card-0002\n"
    )
    (uploads / "blocked.csv").write_text("id\n1\n")
    (uploads / "unopenable.parquet").write_text("not Parquet")
    pq.write_table(
        pa.table({"id": range(1000)}), corrupt_path := uploads / "unreadable.parquet"
    )
    corrupt_path.write_bytes(b"PAR1" + b"\xff" * 200 + corrupt_path.read_bytes()[204:])
    Path(lake.secured.path).mkdir(parents=True)
    Path(lake.secured.table("blocked").path).write_text(
        "A file stands where a folder is needed."
    )
    rules = Rules({"cards": TableRules(("id",))})
    policy = Policy(("owner",), ("number",))

    with pytest.warns(TableSkipped):
        result = curate_folder(
            spark, str(uploads), lake.root, rules, policy, Key.generate()
        )
    results_by_table = {name: rest for name, *rest in collect_sorted_rows(result)}
    cards_result = results_by_table.pop("cards")
    assert cards_result == [
        "success",
        None,
        2,
        3,
        1,
        2,
        2,
        "completeness,uniqueness",
        1,
        2,
    ]
    assert list(results_by_table) == ["blocked", "unopenable", "unreadable"]
    for status, error, *metrics in results_by_table.values():
        assert status == "failed" and error and set(metrics) == {None}
    assert read_logged_statuses(lake) == [(stage, "success") for stage in STAGES[:3]]
    assert (
        "unreadable"
        in lake.run_log.read().filter("layer = 'profiling'").first().message
    )
    assert collect_sorted_rows(lake.audit.read(), "action_name") == [("run_security",)]


def test_nothing_is_loaded_if_staging_fails(spark, hostile_tables, folder):
    lake = Lake(spark, folder)
    tables = open_hospital_tables(spark, hostile_tables)
    with pytest.raises(RowsRejected):
        stage_and_load(tables, lake.staging, lake.warehouse, RUN_TIME, strict=True)
    assert not lake.warehouse.calendar.exists()


@pytest.fixture
def lakeward(spark, tmp_path):
    """Provide a runner that executes a CLI command on a new lake and returns its exit code."""
    return lambda *args: main(["--lake", f"{tmp_path}/lake", *map(str, args)], spark)


@pytest.fixture
def key_file(tmp_path):
    (tmp_path / "key").write_text(Key.generate().material.hex())
    return tmp_path / "key"


def test_cli_runs_pipeline_from_ingestion_to_dashboard(
    lakeward, key_file, spark, sample_tables, folder, capsys
):
    tables = open_hospital_tables(spark, sample_tables)
    for name, df in tables.items():
        CSV.writer(df.drop("received_at")).save(f"{folder}/{name}.csv")
    assert lakeward("ingest", *(f"{folder}/{name}.csv" for name in tables)) == 0
    for command in (
        ["secure", "--key", key_file],
        ["stage"],
        ["load"],
        ["dashboard"],
        ["verify"],
    ):
        assert lakeward(*command) == 0

    lake = Lake(spark, f"{folder}/lake")
    assert read_logged_statuses(lake) == [
        (s, "success") for s in ["ingestion", *STAGES[2:], "dashboard"]
    ]
    assert all(
        count > 0
        for (count,) in collect_sorted_rows(
            count_loaded_rows(lake.warehouse), "row_count"
        )
    )

    capsys.readouterr()
    assert lakeward("reconcile") == 0
    assert "|loaded" in (stdout := capsys.readouterr().out) and "fact_" not in stdout
    assert lakeward("reveal", "--user", "doctor", "--key", key_file) == 0
    stdout = capsys.readouterr().out
    for name, df in tables.items():
        expected_cell_count = min(df.count(), 10) * (len(df.columns) - 1)
        assert stdout.count(f"\n|{name}") == expected_cell_count


def test_cli_accepts_custom_tables_rules_and_policies(
    lakeward, key_file, tmp_path, capsys
):
    # The card number is synthetic.
    card_number = "card-0001" + "-0000" * 20
    (tmp_path / "cards.csv").write_text(
        f"id,number\n1,{card_number}\n1,{card_number}\n"
    )
    (tmp_path / "rules.json").write_text(
        json.dumps({"tables": {"cards": {"key": ["id"]}}})
    )
    (tmp_path / "policy.json").write_text(json.dumps({"encrypted": ["number"]}))
    input_args = ("--input", tmp_path)
    rules_args = ("--rules", tmp_path / "rules.json")
    privacy_args = ("--policy", tmp_path / "policy.json", "--key", key_file)

    assert lakeward("profile") == 1
    assert lakeward("check", *input_args, *rules_args) == 0
    assert lakeward("check", *input_args, *rules_args, "--strict") == 1
    assert lakeward("publish", *input_args, *rules_args) == 0
    assert lakeward("secure", *input_args, *privacy_args) == 0
    assert lakeward("reveal", "--user", "analyst", *privacy_args) == 1
    assert lakeward("scorecard") == lakeward("log") == 0
    assert "card-0001" not in capsys.readouterr().out
    assert lakeward("reveal", "--user", "doctor", *privacy_args) == 0
    assert card_number in capsys.readouterr().out

    (tmp_path / "new key").write_text(Key.generate().material.hex())
    assert lakeward("rotate-key", *privacy_args, "--new-key", tmp_path / "new key") == 0
    assert lakeward("reveal", "--user", "doctor", *privacy_args) == 0
    assert lakeward("cleanse", *input_args) == lakeward("discover", *input_args) == 0
    (proposed_rules_path,) = (tmp_path / "lake" / "proposed_rules").glob("*.json")
    assert (
        lakeward("check", *input_args, "--rules", proposed_rules_path, "--strict") == 1
    )
    assert lakeward("report", "matrix", "--latest") == lakeward("leftovers") == 0
    assert lakeward("export", "cards", tmp_path / "export", *input_args) == 0
    assert "card-0001" not in capsys.readouterr().out

    (tmp_path / "broken.parquet").write_text("Deliberately not Parquet.")
    assert lakeward("curate-folder", *input_args, *rules_args, *privacy_args) == 1
    captured = capsys.readouterr()
    assert "|cards" in captured.out and "Table broken failed" in captured.err


def test_cli_runs_streams_and_queries(lakeward, key_file, spark, sample_tables, folder):
    patients_df = open_hospital_tables(spark, sample_tables)["patients"]
    patients_df.write.parquet(f"{folder}/inboxes/patients")
    for job in ("secure_landing", "secure_landing", "patient_dimension"):
        assert (
            lakeward("stream", job, "--inboxes", f"{folder}/inboxes", "--key", key_file)
            == 0
        )
    assert lakeward("query", "runlog.recent_events", "--input", sample_tables) == 0
    with pytest.raises(SystemExit):
        lakeward("query", "runlog.unknown")

    lake = Lake(spark, f"{folder}/lake")
    assert (
        spark.read.parquet(f"{lake.streams}/secure_landing/secured").count()
        == patients_df.count()
    )
    assert lake.results.tables()["recent_events"].count() == 50
