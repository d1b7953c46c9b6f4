"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from apron import catalog, commands
from apron.settings import DEFAULT_RULES
from apron.warehouse_reports import REPORTS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Writes are logged and errors propagate."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("apron").setLevel(logging.INFO)
    options.command(commands.CommandContext(options))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="apron", description="Airport ground operations jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: commands.Command, *arg_groups
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_group in arg_groups:
            add_group(subparser)
        return subparser

    daily = add_command(
        "daily",
        commands.run_daily,
        _add_source_args,
        _add_warehouse_args,
        _add_export_args,
        _add_run_date_args,
        _add_rules_args,
    )
    daily.add_argument(
        "--month", help="equipment month for silver; default: that of the run"
    )
    daily.add_argument(
        "--revision", type=int, default=1, help="raise it to redo a finished run"
    )
    daily.add_argument(
        "--stop-after", metavar="STEP", help="last step to run, e.g. silver_routes"
    )
    daily.add_argument(
        "--register", action="store_true", help="keep the tables' SQL names current"
    )

    bronze = add_command(
        "bronze",
        commands.run_bronze,
        _add_source_args,
        _add_warehouse_args,
        _add_run_date_args,
    )
    bronze.add_argument(
        "--idempotent",
        action="store_true",
        help="replace what this run date stored before",
    )
    for load_parser in (daily, bronze):
        load_parser.add_argument(
            "--horizon-days",
            type=int,
            help="hold back flights due more days ahead than this",
        )

    add_command(
        "silver",
        commands.run_silver,
        _add_warehouse_args,
        _add_month_args,
        _add_rules_args,
    )
    gold = add_command("gold", commands.run_gold, _add_warehouse_args, _add_export_args)
    for export_parser in (daily, gold):
        export_parser.add_argument(
            "--plain-csv", action="store_true", help="export without gzip"
        )
    add_command("gold-stand-time", commands.build_stand_time_gold, _add_warehouse_args)
    add_command(
        "refresh-gold",
        commands.refresh_gold,
        _add_warehouse_args,
        _add_run_date_args,
        _add_rules_args,
        _add_output_args,
    )
    add_command(
        "manifest",
        commands.record_manifest,
        _add_warehouse_args,
        _add_export_args,
        _add_output_args,
    )
    add_command("register", commands.register_tables, _add_warehouse_args)
    preview = add_command(
        "preview", commands.preview_gold, _add_warehouse_args, _add_output_args
    )
    preview.add_argument("--rows", type=int, default=20)

    add_command("compact", commands.compact_tables, _add_warehouse_args)
    add_command(
        "reconcile",
        commands.reconcile_sources,
        _add_source_args,
        _add_warehouse_args,
        _add_month_args,
        _add_output_args,
    )
    add_command("gate-airports", commands.publish_gate_airports, _add_warehouse_args)
    add_command(
        "backfill", commands.backfill_feeds, _add_source_args, _add_warehouse_args
    )
    add_command(
        "repair",
        commands.repair_month,
        _add_warehouse_args,
        _add_month_args,
        _add_output_args,
    )
    refile = add_command(
        "refile",
        commands.refile_sessions,
        _add_source_args,
        _add_warehouse_args,
        _add_rules_args,
    )
    refile.add_argument("--month", help="replace only this event month")
    add_command(
        "archive",
        commands.load_archive,
        _add_source_args,
        _add_warehouse_args,
        _add_rules_args,
    )
    merge = add_command(
        "merge-flights", commands.merge_flights, _add_source_args, _add_warehouse_args
    )
    merge.add_argument(
        "table", choices=["extract", "updates"], help="which flight table to merge"
    )
    add_command(
        "validate", commands.validate_flights, _add_source_args, _add_warehouse_args
    )
    add_command(
        "statements", commands.publish_statements, _add_warehouse_args, _add_rules_args
    )

    stream = add_command(
        "stream", commands.run_stream, _add_warehouse_args, _add_rules_args
    )
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "--landing", required=True, metavar="DIR", help="where files arrive"
    )
    stream.add_argument(
        "--every", help="keep running, e.g. '1 minute'; default: catch up and stop"
    )

    train = add_command(
        "train",
        commands.train_model,
        _add_source_args,
        _add_model_args,
        _add_rules_args,
        _add_output_args,
    )
    train.add_argument(
        "--cutoff", required=True, type=date.fromisoformat, help="first test date"
    )
    add_command(
        "predict",
        commands.apply_model,
        _add_source_args,
        _add_model_args,
        _add_rules_args,
        _add_output_args,
    )

    report = add_command(
        "report",
        commands.run_report,
        _add_warehouse_args,
        _add_rules_args,
        _add_output_args,
    )
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    report.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=date.today(),
        help="for models: the first date not to learn from; default: today",
    )

    query = add_command("query", commands.run_query, _add_output_args)
    query.add_argument("name", choices=catalog.queries(), metavar="NAME")
    query.add_argument(
        "--sources", required=True, metavar="DIR", help="folder of source tables"
    )
    add_command("list", commands.list_queries)
    return parser


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--sources", metavar="DIR", help="folder holding <table>.parquet"
    )
    group.add_argument(
        "--source-database", metavar="NAME", help="catalog database of the tables"
    )


def _add_warehouse_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, metavar="DIR", help="root of the layers"
    )
    parser.add_argument(
        "--environment", default="dev", help="prefix of the layer folders"
    )


def _add_export_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--export", required=True, metavar="DIR", help="parent of the CSV folder"
    )


def _add_run_date_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )


def _add_month_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--month", required=True, help="equipment month, e.g. may2026")


def _add_model_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("model", choices=commands.MODELS)
    parser.add_argument(
        "--model-dir", required=True, metavar="DIR", help="where it is saved"
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="new Parquet folder for the result; default: show its start",
    )


def _add_rules_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("rules")
    limit_kwargs = {"type": int, "nargs": 2, "metavar": ("LOW", "HIGH")}
    group.add_argument(
        "--source-zone", default=DEFAULT_RULES.source_zone, help="offset or region"
    )
    group.add_argument(
        "--local-zone", default=DEFAULT_RULES.local_zone, help="offset or region"
    )
    group.add_argument("--usage-limits", default=DEFAULT_RULES.usage, **limit_kwargs)
    group.add_argument(
        "--turnaround-limits", default=DEFAULT_RULES.turnaround, **limit_kwargs
    )
    group.add_argument(
        "--late-positive",
        action="store_true",
        help="count delays as minutes late, not early",
    )
    group.add_argument(
        "--clean-keys",
        action="store_true",
        help="repair case and padding of ids in silver",
    )
