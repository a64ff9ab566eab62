"""The command line: `python -m chronomart --help`."""

import argparse
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from chronomart.plans import (
    audits,
    backfills,
    build,
    corrections,
    gates,
    incremental,
    ingestion,
    screening,
    snapshots,
    status,
)
from chronomart.quality.checks import run_checks
from chronomart.quality.freshness import check_freshness
from chronomart.quality.suites import SUITES
from chronomart.semantic import questions
from chronomart.semantic.model import UnresolvedNameError
from chronomart.semantic.sales import SALES, SALES_AT_TIME_OF_SALE
from chronomart.semantic.view import MetricView
from chronomart.session import map_concurrently, create_literal_df, union_all
from chronomart.sources import schemas
from chronomart.sources.feeds import Sources
from chronomart.sources.landing import read_landed_lines
from chronomart.storage.warehouse import Warehouse

MAX_DISPLAY_ROWS = 200
FAILING_STATUSES = ("error", "failed", "refused")


def _build(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """write every layer in full and record the checks"""
    build.build_warehouse(sources, warehouse, options.run_id, as_of=options.as_of)
    return status.build_inventory(warehouse)


def _run(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """extend the snapshots and merge the facts; the same run id resumes a stopped run"""
    build.run_warehouse(sources, warehouse, options.run_id, **_run_settings(options))
    return status.compute_health_metrics(warehouse)


def _gate(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """publish only the tables that pass their checks; the same run id retries the others"""
    return gates.gated_build(
        sources, warehouse, options.run_id, **_run_settings(options)
    )


def _audit(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """like run, but publish no mart if a blocking suite has an error; shows those suites' results"""
    blocking = options.block_on or list(SUITES)
    audit = audits.audited_run(
        sources, warehouse, options.run_id, blocking=blocking, **_run_settings(options)
    )
    return audit.results.where(audit.results.suite.isin(blocking))


def _run_settings(options: argparse.Namespace) -> dict:
    lookback = timedelta(days=options.lookback_days)
    return {
        "as_of": options.as_of,
        "full_refresh": options.full_refresh,
        "lookback": lookback,
    }


def _screen(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """build a new target from just the records that pass every check, and quarantine the others"""
    return screening.screen_and_build(sources, warehouse, options.run_id).results


def _backfill(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """rebuild a range of business dates in both facts"""
    backfills.backfill(sources, warehouse, options.first, options.last, options.run_id)
    return status.compute_health_metrics(warehouse)


def _settle(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """fold recently merged rows into their months, which makes reading faster"""
    build.compact_warehouse(warehouse)
    return status.build_inventory(warehouse)


def _check(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """run checks on the published tables"""
    models = build.read_stored_models(sources, warehouse, options.as_of)
    return build.check_warehouse(
        models, warehouse, options.run_id, options.suite or tuple(SUITES)
    )


def _freshness(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """tell whether the sources were loaded recently enough"""
    return check_freshness(sources, options.as_of)


def _load_csv(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """append the files <folder>/<source>/*.csv to the raw tables"""
    lines = read_landed_lines(sources.spark, options.folder)
    return union_all(
        map_concurrently(
            sources.spark,
            lambda name: ingestion.load_csv(lines, warehouse, name),
            schemas.RECORDS,
        )
    )


def _deliver(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """insert, correct and delete raw rows by id, and rebuild the marts from the result"""
    spark, records, deletes = sources.spark, {}, {}
    if options.folder:
        records, verdicts = corrections.parse_csv_files(
            read_landed_lines(spark, options.folder)
        )
        if not verdicts.where("status = 'refused'").isEmpty():
            return verdicts
    for name in {name for name, _ in options.delete}:
        requests = [
            (key, options.run_time) for table, key in options.delete if table == name
        ]
        columns = (
            f"{schemas.id_column(name)} BIGINT, _loaded_at {schemas.TIMESTAMP_TYPE}"
        )
        deletes[name] = create_literal_df(spark, requests, columns)
    delivery = corrections.Delivery(records, deletes)
    report = corrections.apply_corrections(
        delivery, warehouse, options.run_id, options.run_time
    )
    corrected = build.read_stored_sources(warehouse, options.run_time)
    build.run_warehouse(corrected, warehouse, options.run_id, as_of=options.as_of)
    return report.selectExpr("*", "if(refused > 0, 'refused', 'applied') AS status")


def _delete_request(text: str) -> tuple[str, int]:
    source, _, key = text.partition(":")
    if f"raw_{source}" not in schemas.RECORDS:
        raise argparse.ArgumentTypeError(f"there is no source called {source!r}")
    return f"raw_{source}", int(key)


def _load_lookups(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """replace the lookups by the files <folder>/<lookup>.csv, and check them"""
    return run_checks(
        SUITES["load_seed_tables"], ingestion.load_lookups(options.folder, warehouse)
    )


def _scrub(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """blank the personal data of erased customers"""
    snapshots.scrub_erased_customers(warehouse)
    return status.build_inventory(warehouse)


def _ask(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """answer a sales question in plain English"""
    model = SALES_AT_TIME_OF_SALE if options.at_time_of_sale else SALES
    view = MetricView(
        model, build.read_stored_models(sources, warehouse, options.as_of)
    )
    try:
        request = questions.parse_question(view, options.question, options.as_of.date())
    except UnresolvedNameError as refusal:
        raise SystemExit(f"can't answer: {refusal}") from refusal
    print(request)
    return questions.run_request(view, request)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chronomart", description="Build and query the sales warehouse."
    )
    parser.add_argument(
        "--inputs", help="the folder of feeds and lookups (the warehouse's raw tables)"
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the targets"
    )
    parser.add_argument("--target", default="dev", help="such as dev or prod")
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the latest arrival to see (now)",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="when ages are measured (the run time)",
    )
    parser.add_argument(
        "--output", help="a new folder for the whole report; only its start is shown"
    )
    parser.add_argument(
        "--format", default="parquet", choices=("parquet", "csv", "json")
    )
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    numbered = (_build, _run, _gate, _audit, _screen, _backfill, _deliver, _check)
    for action in (
        *numbered,
        _freshness,
        _load_csv,
        _load_lookups,
        _settle,
        _scrub,
        _ask,
    ):
        name = action.__name__.strip("_").replace("_", "-")
        commands[name] = subparsers.add_parser(name, help=action.__doc__)
        commands[name].set_defaults(action=action)
        if action in numbered:
            commands[name].add_argument(
                "run_id", type=int, help="a number of this run's own"
            )
    for name in ("load-csv", "load-lookups"):
        commands[name].add_argument("folder")
    for name in ("run", "gate", "audit"):
        commands[name].add_argument(
            "--full-refresh", action="store_true", help="rebuild the facts"
        )
        commands[name].add_argument(
            "--lookback-days", type=float, default=incremental.LOOKBACK.days
        )
    for bound in ("first", "last"):
        commands["backfill"].add_argument(
            bound, type=date.fromisoformat, help=f"the {bound} day to redo"
        )
    commands["audit"].add_argument(
        "--block-on", action="append", choices=SUITES, help="a suite (all of them)"
    )
    commands["deliver"].add_argument(
        "folder", nargs="?", help="holds the files <source>/*.csv"
    )
    commands["deliver"].add_argument(
        "--delete",
        nargs="+",
        action="extend",
        default=[],
        type=_delete_request,
        metavar="SOURCE:ID",
    )
    commands["check"].add_argument("--suite", action="append", choices=SUITES)
    commands["ask"].add_argument("question")
    commands["ask"].add_argument("--at-time-of-sale", action="store_true")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and show its report. The exit code is 1 if the report holds a failure."""
    options = _parser().parse_args(arguments)
    options.run_time = options.run_time or datetime.now()
    options.as_of = options.as_of or options.run_time
    spark = SparkSession.builder.getOrCreate()
    warehouse = Warehouse(spark, options.warehouse, options.target)
    if options.inputs:
        sources = Sources(spark, options.inputs, options.run_time)
    else:
        sources = build.read_stored_sources(warehouse, options.run_time)
    report = options.action(sources, warehouse, options)
    if options.output:
        report.write.format(options.format).save(options.output, header=True)
    report.show(MAX_DISPLAY_ROWS, truncate=False)
    failed = (
        "status" in report.columns
        and not report.where(f"status IN {FAILING_STATUSES}").isEmpty()
    )
    return int(failed)
