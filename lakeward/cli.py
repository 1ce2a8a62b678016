"""Run a single pipeline stage, or the full pipeline, on a data lake."""

import argparse
import json
import sys
import warnings
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import cached_property
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from lakeward.analytics.dashboard import refresh_dashboard
from lakeward.cleansing.repairs import Repairs, cleanse_tables
from lakeward.functions.columns import quoted
from lakeward.functions.dates import as_utc, format_time_label, utc_now
from lakeward.hospital.model import STAGING_SCHEMAS
from lakeward.hospital.privacy import ACCESS, WAREHOUSE_POLICY
from lakeward.hospital.rules import QUALITY_RULES, CLEANSING_RULES
from lakeward.ingestion.jobs import (
    Ingested,
    ingest_database,
    ingest_uploads,
    stamped,
    store_typed,
)
from lakeward.operators.frames import count_rows, literal_frame, materialize_summary
from lakeward.parallel import TablesFailed, TableSkipped
from lakeward.plans.curate import curate, curate_folder
from lakeward.plans.lake import Lake
from lakeward.privacy.access import AccessDenied, Vault
from lakeward.privacy.keys import Key
from lakeward.privacy.policy import Policy
from lakeward.privacy.securing import (
    OldCopiesRemain,
    count_decryptable_tokens,
    describe_secured,
    rotate_key,
    secure_tables,
)
from lakeward.profiling.jobs import save_profiles
from lakeward.quality import summaries
from lakeward.quality.discovery import discover_foreign_keys, propose_rules
from lakeward.quality.publishing import ChecksFailed, publish_passing, require_passing
from lakeward.quality.reports import run_checks, summarize_reports
from lakeward.quality.rules import Rules
from lakeward.runlog import timeline
from lakeward.session import start_session
from lakeward.sources import files
from lakeward.sources.database import Database
from lakeward.sources.exports import export_csv
from lakeward.sources.scratch import temporary_steps
from lakeward.sources.tables import find_superseded_folders
from lakeward.sources.zones import TableFolder
from lakeward.streaming.hospital import HospitalStreams
from lakeward.warehouse.reconciliation import reconcile
from lakeward.warehouse.staging import RowsRejected, apply_policy_to_schemas
from lakeward.warehouse.star import (
    check_star_keys,
    count_loaded_rows,
    load_warehouse,
    read_star,
)

_STREAM_JOBS = [name for name in vars(HospitalStreams) if not name.startswith("_")]


def _ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"lakeward.{package}.queries"), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"no such query: {name}") from None


_OPTIONS = {
    "uploads": {
        "nargs": "+",
        "help": "headed CSV files, or folders of them, named after tables",
    },
    "query": {
        "type": _ready_made_query,
        "help": "package and name, such as quality.orphan_rows",
    },
    "job": {"choices": _STREAM_JOBS},
    "summary": {
        "choices": list(summaries.SUMMARIES_BY_NAME),
        "nargs": "?",
        "default": "scorecard",
    },
    "table": {"help": "name of a table in the input folder"},
    "folder": {"help": "new folder for the CSV files"},
    "--latest": {"action": "store_true", "help": "use the latest report only"},
    "--schemas": {
        "help": "JSON file of declared column types by table (default: infer all)"
    },
    "--single-line": {
        "action": "store_true",
        "help": "no field holds a line break, so many tasks can read one file",
    },
    "--repairs": {
        "help": "JSON file of fillers, dates and spellings (default: the hospital's)"
    },
    "--new-key": {"required": True, "help": "file of the key to move to"},
    "--inboxes": {
        "required": True,
        "help": "folder with one subfolder of arrivals per table",
    },
    "--connection": {
        "required": True,
        "help": "JSON file with a JDBC 'url' and its properties",
    },
    "--filter": {"default": "", "help": "take only tables whose name contains this"},
    "--input": {"help": "folder of CSV or Parquet tables (default: what was ingested)"},
    "--rules": {"help": "JSON file of quality rules (default: the hospital's)"},
    "--policy": {"help": "JSON file of protected columns (default: the hospital's)"},
    "--key": {
        "default": "lake.key",
        "help": "file of 64 hexadecimal digits (default: lake.key)",
    },
    "--user": {"required": True, "help": "who is asking"},
    "--strict": {
        "action": "store_true",
        "help": "fail instead of going on after a finding",
    },
}

_COMMANDS = {
    "ingest": ["uploads", "--schemas", "--single-line"],
    "ingest-database": ["--connection", "--filter"],
    "profile": ["--input"],
    "cleanse": ["--input", "--repairs"],
    "discover": ["--input"],
    "check": ["--input", "--rules", "--strict"],
    "publish": ["--input", "--rules"],
    "secure": ["--input", "--policy", "--key"],
    "rotate-key": ["--policy", "--key", "--new-key"],
    "stage": ["--policy", "--strict"],
    "load": ["--policy", "--strict"],
    "dashboard": [],
    "curate": ["--input", "--rules", "--policy", "--key", "--strict"],
    "curate-folder": ["--input", "--rules", "--policy", "--key"],
    "stream": ["job", "--inboxes", "--key"],
    "query": ["query", "--input"],
    "reveal": ["--user", "--policy", "--key"],
    "export": ["table", "folder", "--input"],
    "verify": [],
    "reconcile": ["--policy"],
    "report": ["summary", "--latest"],
    "scorecard": [],
    "log": [],
    "leftovers": [],
}

# Run log layer for each command that writes to the lake. The curate commands log their own stages.
_LAYERS = {
    "ingest": "ingestion",
    "ingest-database": "ingestion",
    "profile": "profiling",
    "cleanse": "cleansing",
    "check": "quality",
    "publish": "quality",
    "secure": "security",
    "rotate-key": "security",
    "stage": "staging",
    "load": "warehouse",
    "dashboard": "dashboard",
    "stream": "streaming",
    "query": "query",
}


class Commands:
    """CLI handlers, one method per command. Each returns a summary of bounded size to print."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark = spark
        self._options = options
        self._lake = Lake(spark, options.lake)
        self._time = as_utc(options.at or utc_now())

    def run(self, command: str) -> DataFrame:
        """Run a command, recording it in the run log if it writes to the lake."""
        handler = getattr(self, command.replace("-", "_"))
        return (
            self._lake.run_log.run(_LAYERS[command], handler)
            if command in _LAYERS
            else handler()
        )

    def ingest(self) -> DataFrame:
        """land raw CSV uploads, catalog them and store them as typed tables"""
        lake, options = self._lake, self._options
        ingested = ingest_uploads(
            self._spark,
            options.uploads,
            lake.landing,
            lake.catalog,
            schemas=self._json(options.schemas) if options.schemas else None,
            multi_line=not options.single_line,
        )
        return self._keep(ingested)

    def ingest_database(self) -> DataFrame:
        """land database tables over JDBC, catalog them and store them as typed tables"""
        lake = self._lake
        connection = self._json(self._options.connection)
        database = Database(self._spark, connection.pop("url"), connection)
        ingested = ingest_database(
            database, lake.landing, lake.catalog, self._options.filter
        )
        return self._keep(ingested)

    def profile(self) -> DataFrame:
        """profile every column of every table"""
        return save_profiles(self._input.load(), self._lake.profiles)

    def cleanse(self) -> DataFrame:
        """standardize whitespace, placeholders, dates and spellings, and write to the clean zone"""
        path = self._options.repairs
        cleansing_rules = Repairs(**self._json(path)) if path else CLEANSING_RULES
        return cleanse_tables(self._input.load(), cleansing_rules, self._lake.clean)

    def discover(self) -> DataFrame:
        """infer foreign keys and save them as proposed quality rules"""
        tables = self._input.load()
        foreign_keys_df = discover_foreign_keys(tables)
        rules_json = json.dumps(
            asdict(propose_rules(tables, foreign_keys_df)), indent=1
        )
        path = f"{self._lake.root}/proposed_rules/{format_time_label(utc_now())}.json"
        files.create_whole(self._spark, path, rules_json.encode())
        print(f"Rules for --rules are in {path}")
        return foreign_keys_df

    def check(self) -> DataFrame:
        """check completeness, keys and referential integrity, and save the report"""
        report_df = run_checks(
            self._input.load(), self._rules, self._lake.reports, self._time
        )
        if self._options.strict:
            require_passing(report_df)
        return report_df

    def publish(self) -> DataFrame:
        """publish the latest records of the tables that pass the quality checks"""
        tables = self._stamped(self._input)
        return publish_passing(
            tables, self._rules, self._lake.reports, self._lake.trusted
        )

    def secure(self) -> DataFrame:
        """mask and encrypt sensitive columns, and write every table to the secured zone"""
        lake = self._lake
        outcome = secure_tables(
            self._input, self._policy, self._key, lake.secured, lake.audit
        )
        return describe_secured(outcome.require_any(), self._policy)

    def rotate_key(self) -> DataFrame:
        """re-encrypt the secured zone with a new key"""
        lake = self._lake
        new_key = Key.read(self._spark, self._options.new_key)
        rotated = rotate_key(lake.secured, self._policy, self._key, new_key, lake.audit)
        return count_decryptable_tokens(rotated, self._policy, new_key)

    def stage(self) -> DataFrame:
        """refresh the staging tables from the secured zone"""
        secured = self._stamped(self._lake.secured.tables())
        schemas = apply_policy_to_schemas(STAGING_SCHEMAS, self._policy)
        staging = self._lake.staging
        return staging.balance(
            secured, staging.refresh(secured, schemas, self._options.strict)
        )

    def load(self) -> DataFrame:
        """load the star schema from staging; rerun with the same --at to resume"""
        staged = self._lake.staging.zone.tables()
        warehouse = self._lake.warehouse
        load_warehouse(
            staged, warehouse, self._time, self._policy.encrypted, self._options.strict
        )
        return count_loaded_rows(warehouse)

    def dashboard(self) -> DataFrame:
        """refresh the dashboard metrics and show the totals"""
        metrics_df = refresh_dashboard(
            self._lake.warehouse, self._lake.dashboard, self._time
        )
        return metrics_df.filter("month_key IS NULL AND segment IS NULL").drop(
            "month_key", "segment"
        )

    def curate(self) -> DataFrame:
        """profile, check, secure, stage and load"""
        return curate(
            self._spark,
            self._input.path,
            self._lake.root,
            self._key,
            self._time,
            rules=self._rules,
            policy=self._policy,
            stop_on_failed_checks=self._options.strict,
        )

    def curate_folder(self) -> DataFrame:
        """profile, check and secure arbitrary tables, continuing if a table fails"""
        paths = self._input.path, self._lake.root
        return curate_folder(
            self._spark, *paths, self._rules, self._policy, self._key, self._time
        )

    def stream(self) -> DataFrame:
        """run a streaming job on the data that has arrived since its last run"""
        jobs = HospitalStreams(self._spark, self._options.inboxes, self._lake.streams)
        name = self._options.job
        job = (
            jobs.secure_landing(self._key)
            if name == "secure_landing"
            else getattr(jobs, name)()
        )
        job.catch_up()
        return count_rows(row_count={name: job.result()})

    def query(self) -> DataFrame:
        """run a predefined query and store its result in the lake"""
        query = self._options.query
        result_df = self._lake.results.replace(
            query.__name__, query(self._spark, self._input.path)
        )
        print(f"The result is in {self._lake.results.path}")
        return count_rows(row_count={query.__name__: result_df})

    def reveal(self) -> DataFrame:
        """preview the first decrypted rows of each secured table for an authorized user"""
        vault = Vault(
            self._lake.secured, self._policy, self._key, ACCESS, self._lake.audit
        )
        return vault.preview(self._options.user).cells

    def export(self) -> DataFrame:
        """export a table as plain CSV with a header row"""
        name = self._options.table
        return count_rows(
            row_count={name: export_csv(self._input[name], self._options.folder)}
        )

    def verify(self) -> DataFrame:
        """check that every key in the star schema identifies exactly one row"""
        return check_star_keys(read_star(self._lake.warehouse))

    def reconcile(self) -> DataFrame:
        """reconcile secured admission and appointment rows against the fact tables"""
        lake = self._lake
        encrypted_cols = self._policy.encrypted
        staged = {
            name: df.drop(*encrypted_cols)
            for name, df in lake.staging.zone.tables().items()
        }
        schemas = apply_policy_to_schemas(STAGING_SCHEMAS, self._policy)
        secured = self._stamped(lake.secured.tables())
        return reconcile(secured, staged, lake.warehouse, schemas).totals

    def report(self) -> DataFrame:
        """summarize the saved quality reports"""
        options = self._options
        return summarize_reports(
            self._spark, self._lake.reports, options.summary, options.latest
        )

    def scorecard(self) -> DataFrame:
        """show the pass rate of every saved quality report"""
        return summarize_reports(self._spark, self._lake.reports, "scorecard")

    def log(self) -> DataFrame:
        """show the latest run log events"""
        return timeline.get_latest_events(self._lake.run_log.read())

    def leftovers(self) -> DataFrame:
        """list superseded folders from earlier runs that can be deleted"""
        folders = find_superseded_folders(self._spark, self._lake.root)
        return literal_frame(
            self._spark, [(folder,) for folder in folders], "folder string"
        )

    @cached_property
    def _input(self) -> TableFolder:
        folder = self._options.input or self._lake.loaded.path
        return TableFolder(self._spark, folder).require_tables()

    @cached_property
    def _rules(self) -> Rules:
        path = self._options.rules
        return Rules.from_dict(self._json(path)) if path else QUALITY_RULES

    @cached_property
    def _policy(self) -> Policy:
        path = self._options.policy
        return Policy.from_dict(self._json(path)) if path else WAREHOUSE_POLICY

    @cached_property
    def _key(self) -> Key:
        return Key.read(self._spark, self._options.key)

    def _stamped(self, folder: TableFolder) -> dict[str, DataFrame]:
        return {name: stamped(df, self._time) for name, df in folder.load().items()}

    def _json(self, path: str) -> dict:
        files.require_exists(self._spark, path)
        return json.loads(files.read_bytes(self._spark, path))

    def _keep(self, ingested: Ingested) -> DataFrame:
        store_typed(ingested.tables, self._lake.loaded, self._time)
        return ingested.columns


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeward", description=__doc__)
    parser.add_argument(
        "--lake", required=True, help="root folder, on storage all executors share"
    )
    parser.add_argument(
        "--at", type=datetime.fromisoformat, help="run time in UTC (default: now)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=getattr(Commands, name.replace("-", "_")).__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and print its full result.

    Returns 1 if the job aborted or skipped a table. Skipped tables are reported with their errors.
    """
    options = _parser().parse_args(argv)
    failed = False
    spark = spark or start_session()
    with warnings.catch_warnings(record=True) as caught, temporary_steps(spark):
        for category in (TableSkipped, OldCopiesRemain):
            warnings.simplefilter("always", category)
        try:
            result_df = materialize_summary(
                Commands(spark, options).run(options.command)
            )
            result_df.orderBy(*map(quoted, result_df.columns[:3])).show(
                result_df.count(), truncate=False
            )
        except (
            AccessDenied,
            ChecksFailed,
            OSError,
            RowsRejected,
            TablesFailed,
        ) as error:
            print(f"lakeward: {error}", file=sys.stderr)
            failed = True
    for warning in caught:
        print(f"lakeward: {warning.message}", file=sys.stderr)
    return int(failed or any(warning.category is TableSkipped for warning in caught))
