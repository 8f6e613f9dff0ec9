"""Command-line interface for running jobs and built-in queries."""

import argparse
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.specs import Accounts
from tableferry.plans import scan_validation, snapshot_checks, stocktaking
from tableferry.plans.cloning import clone_snapshots
from tableferry.plans.folder_validation import CheckOptions, validate_folders
from tableferry.plans.migration import migrate
from tableferry.plans.outcome import PairsFailed
from tableferry.plans.transfer import CopyOptions, preview_transfer, transfer
from tableferry.queries import catalog
from tableferry.session import build_session
from tableferry.sources.file_store import FileStore
from tableferry.sources.inventory import Inventory, read_specs
from tableferry.sources.workspace import Folder

Options = TypeVar("Options")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if any pair was rejected, errored or failed validation."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in catalog().items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.run(spark, args).show(truncate=False)
    except PairsFailed as error:
        error.failures.show(truncate=False)
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_transfer(spark: SparkSession, args: Namespace) -> DataFrame:
    inputs = *_load_specs_and_store(spark, args), _build_options(CopyOptions, args)
    if args.dry_run:
        return preview_transfer(
            *inputs, accounts=_build_accounts(args), output_dir=args.state_dir
        )
    report = transfer(*inputs, accounts=_build_accounts(args), state_dir=args.state_dir)
    return _announce_report(report.folder, report.summary)


def _run_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    inputs = *_load_specs_and_store(spark, args), _build_options(CheckOptions, args)
    report = validate_folders(
        *inputs, accounts=_build_accounts(args), output_dir=args.output_dir
    )
    return _announce_report(report.folder, report.verdicts)


def _run_validate_snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    report = snapshot_checks.validate_snapshots(
        *_load_specs_and_store(spark, args),
        accounts=_build_accounts(args),
        output_dir=args.output_dir,
    )
    return _announce_report(report.folder, report.verdicts)


def _run_find_external_references(spark: SparkSession, args: Namespace) -> DataFrame:
    return snapshot_checks.find_external_references(
        *_load_specs_and_store(spark, args),
        accounts=_build_accounts(args),
        output_dir=args.output_dir,
    )


def _run_clone(spark: SparkSession, args: Namespace) -> DataFrame:
    inputs = (
        *_load_specs_and_store(spark, args),
        FileStore(args.target),
        CopyOptions(args.concurrency),
    )
    return clone_snapshots(
        *inputs, accounts=_build_accounts(args), output_dir=args.output_dir
    )


def _run_migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    options = _build_options(CopyOptions, args), _build_options(CheckOptions, args)
    inputs = *_load_specs_and_store(spark, args), *options
    report = migrate(*inputs, accounts=_build_accounts(args), state_dir=args.state_dir)
    return _announce_report(report.folder, report.verdicts)


def _manifest(spark: SparkSession, args: Namespace) -> DataFrame:
    inputs = _load_specs_and_store(spark, args)
    return stocktaking.write_manifest(
        *inputs, accounts=_build_accounts(args), output_dir=args.output_dir
    )


def _run_inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    inventory = stocktaking.write_inventory(
        *_load_specs_and_store(spark, args),
        accounts=_build_accounts(args),
        output_dir=args.output_dir,
    )
    return spark.createDataFrame([(inventory.data_dir,)], "data_dir string")


def _run_validate_scans(spark: SparkSession, args: Namespace) -> DataFrame:
    inventory = Inventory(spark, args.data_dir)
    scans = (
        inventory.table("transfer_specs"),
        inventory.sides("rows"),
        inventory.sides("history"),
    )
    job = scan_validation.validate_scans
    if args.legacy_rules:
        job = scan_validation.validate_waves_by_legacy_rules
    on_failure = "report" if args.report_only else "raise"
    report = job(*scans, output_dir=args.output_dir, on_failure=on_failure)
    return _announce_report(report.folder, report.verdicts)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    result = catalog()[args.name](spark, args.data_dir)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _announce_report(folder: Folder, summary: DataFrame) -> DataFrame:
    print(f"The full report lies in {folder.path}")
    return summary


def _load_specs_and_store(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, FileStore]:
    return read_specs(spark, args.specs), FileStore(args.store)


def _build_accounts(args: Namespace) -> Accounts:
    return Accounts(args.src_account, args.dst_account)


def _build_options(options_cls: type[Options], args: Namespace) -> Options:
    return options_cls(
        **{field.name: getattr(args, field.name) for field in fields(options_cls)}
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tableferry")
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        formatter = argparse.ArgumentDefaultsHelpFormatter
        subparser = commands.add_parser(
            name, parents=parents, help=summary, formatter_class=formatter
        )
        subparser.set_defaults(run=run)
        return subparser

    pair_args = _build_pair_parser()
    copy_args = _build_copy_parser()
    validation_args = _build_validation_parser()
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output-dir", required=True, help="gets a new folder for each run"
    )
    input_args = ArgumentParser(add_help=False)
    input_args.add_argument("--data-dir", required=True, help="the inventory's folder")

    transfer_parser = add_command(
        "transfer", _run_transfer, "copy what is absent or older", pair_args, copy_args
    )
    transfer_parser.add_argument(
        "--dry-run", action="store_true", help="only say what would be copied"
    )
    add_command(
        "validate",
        _run_validate,
        "check the copies",
        pair_args,
        validation_args,
        output_args,
    )
    add_command(
        "migrate",
        _run_migrate,
        "copy, then check",
        pair_args,
        copy_args,
        validation_args,
    )
    add_command(
        "validate-snapshots",
        _run_validate_snapshots,
        "check live rows only",
        pair_args,
        output_args,
    )
    add_command(
        "outside-references",
        _run_find_external_references,
        "find files read from elsewhere",
        pair_args,
        output_args,
    )
    clone_parser = add_command(
        "clone",
        _run_clone,
        "copy only the live files of each source",
        pair_args,
        output_args,
    )
    clone_parser.add_argument(
        "--target", required=True, help="gets a folder for each clone"
    )
    clone_parser.add_argument(
        "--concurrency", type=int, default=CopyOptions.concurrency
    )
    add_command(
        "manifest", _manifest, "list the files of both sides", pair_args, output_args
    )
    add_command(
        "inventory",
        _run_inventory,
        "write the tables that queries read",
        pair_args,
        output_args,
    )
    scans_parser = add_command(
        "validate-scans",
        _run_validate_scans,
        "check an inventory",
        input_args,
        output_args,
    )
    scans_parser.add_argument(
        "--legacy-rules", action="store_true", help="judge as a sequential check"
    )
    scans_parser.add_argument(
        "--report-only", action="store_true", help="exit with 0 whatever is found"
    )
    commands.add_parser("queries", help="list the ready-made queries")
    query_parser = add_command(
        "query", _run_query, "run a ready-made query on an inventory", input_args
    )
    query_parser.add_argument("name", choices=catalog(), metavar="NAME")
    query_parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    return parser


def _build_pair_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--specs", required=True, help="the specs, as Parquet or as JSON lines"
    )
    parser.add_argument(
        "--store", required=True, help="folder or address template of the accounts"
    )
    parser.add_argument(
        "--src-account", default=Accounts.source, help="for specs that name none"
    )
    parser.add_argument("--dst-account", default=Accounts.destination, help="likewise")
    return parser


def _build_copy_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--state-dir", required=True, help="keeps plans and reports between runs"
    )
    parser.add_argument(
        "--concurrency", type=int, help="transfers in flight on the whole cluster"
    )
    parser.add_argument(
        "--buffer-mb", type=int, help="memory of one task for files in flight"
    )
    parser.add_argument(
        "--log-level", choices=("INFO", "WARNING", "ERROR"), help="of the job's log"
    )
    parser.add_argument(
        "--max-tries", type=int, help="per file, for errors that may pass"
    )
    parser.add_argument(
        "--compare-lengths", action="store_true", help="recopy cut-off files"
    )
    parser.set_defaults(**vars(CopyOptions()))
    return parser


def _build_validation_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--table-format", help="parquet, orc or any that Spark has a reader for"
    )
    parser.add_argument(
        "--groupings", nargs="+", help="what a spec's group_column may name"
    )
    parser.add_argument(
        "--any-grouping",
        dest="groupings",
        action="store_const",
        const=None,
        help="let trusted specs name any column or SQL expression",
    )
    parser.add_argument(
        "--partition-folders", action="store_true", help="read name=value folders"
    )
    parser.add_argument(
        "--commit-members", nargs="+", help="further members of commits to compare"
    )
    parser.add_argument(
        "--deep", dest="decode_all", action="store_true", help="decode all columns"
    )
    parser.set_defaults(**vars(CheckOptions()))
    return parser
