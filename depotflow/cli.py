"""Command-line interface: generate order forms, ingest returned orders, or run a single query."""

import argparse
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import fields, replace
from pathlib import Path

from depotflow.plans.intake import run_order_intake
from depotflow.plans.replenishment import Replenishment
from depotflow.plans.run import resume_forms, run_replenishment
from depotflow.queries.catalog import QUERIES
from depotflow.rules import Rules
from depotflow.session import build_session
from depotflow.sinks.labels import GEORGIAN_LABELS
from depotflow.sinks.tables import Store
from depotflow.sources.tables import Tables


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("depotflow").setLevel(logging.INFO)
    arguments.command(arguments)


def _run_replenishment_command(arguments: argparse.Namespace) -> None:
    layout_tables = Tables(build_session(), arguments.layout)
    rules = _resolve_rules(layout_tables, arguments)
    run_replenishment(
        arguments.input,
        arguments.output,
        layout_tables,
        rules,
        arguments.labels,
        arguments.workbooks,
    )


def _run_forms_command(arguments: argparse.Namespace) -> None:
    tables = Tables(build_session(), arguments.tables)
    pipeline = Replenishment(tables, _resolve_rules(tables, arguments))
    store = Store(pipeline.spark, arguments.output)
    resume_forms(
        pipeline, store, labels=arguments.labels, workbooks=arguments.workbooks
    )


def _run_intake_command(arguments: argparse.Namespace) -> None:
    tables = Tables(build_session(), arguments.tables)
    rules = _resolve_rules(tables, arguments)
    run_order_intake(arguments.input, arguments.output, tables, rules, arguments.labels)


def _run_query_command(arguments: argparse.Namespace) -> None:
    result_df = QUERIES[arguments.name](build_session(), arguments.tables)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28} {query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="depotflow", description="Retail replenishment on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="check a delivery of files and write all forms"
    )
    run.add_argument("--input", required=True, help="folder of the delivered files")
    run.add_argument(
        "--layout", required=True, help="folder of the chain's three layout tables"
    )
    run.set_defaults(command=_run_replenishment_command)
    _add_form_options(run)

    forms = subparsers.add_parser(
        "forms", help="write, or finish writing, forms from stored tables"
    )
    forms.add_argument("--tables", required=True, help="folder of the input tables")
    forms.set_defaults(command=_run_forms_command)
    _add_form_options(forms)
    for subparser in (run, forms):
        subparser.add_argument(
            "--workbooks", action="store_true", help="write spreadsheets as well"
        )

    intake = subparsers.add_parser(
        "intake", help="turn returned spreadsheets into a pick list"
    )
    intake.add_argument(
        "--input", required=True, help="folder of the returned spreadsheets"
    )
    intake.add_argument("--tables", required=True, help="folder of the input tables")
    intake.set_defaults(command=_run_intake_command)
    _add_form_options(intake)

    query = subparsers.add_parser("query", help="run one ready-made query")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--tables", required=True, help="folder of the input tables")
    query.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    query.set_defaults(command=_run_query_command)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _add_form_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder that receives the results"
    )
    parser.add_argument(
        "--labels", type=_load_labels, help="'georgian', or a JSON file of headings"
    )
    group = parser.add_argument_group(
        "rules", "These override rules.json in the tables' folder."
    )
    for rule in fields(Rules):
        is_multi_value = isinstance(rule.default, tuple)
        group.add_argument(
            f"--{rule.name.replace('_', '-')}",
            type=float if is_multi_value else type(rule.default),
            nargs=len(rule.default) if is_multi_value else None,
            metavar="VALUE",
            help=f"standard: {rule.default}",
        )


def _resolve_rules(tables: Tables, arguments: argparse.Namespace) -> Rules:
    cli_values = {rule.name: getattr(arguments, rule.name) for rule in fields(Rules)}
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return replace(tables.stored_rules(), **overrides)


def _load_labels(choice: str) -> Mapping[str, str]:
    return (
        GEORGIAN_LABELS
        if choice == "georgian"
        else json.loads(Path(choice).read_text("utf-8"))
    )
