"""Load meter readings, publish them, and ask for measures from the command line."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame

from wattmill.config import DEFAULT_RULES, Period, Rules
from wattmill.functions.measures import MEASURE_NAMES
from wattmill.jobs import load, publish
from wattmill.jobs.ledger import IncrementalLoader
from wattmill.operators.dashboard import (
    DEFAULT_DATES,
    ValidationDates,
    compute_validation_measures,
)
from wattmill.operators.summaries import summarize
from wattmill.plans.catalog import get_named_queries
from wattmill.session import build_session
from wattmill.sources.database import Database, check_connection
from wattmill.sources.stored import StoredTable
from wattmill.streaming.ingest import CsvExportIngestJob, read_csv_export_stream

_NUMERIC_RULE_TYPES = {
    name: type(value)
    for name, value in asdict(DEFAULT_RULES).items()
    if isinstance(value, int | float)
}
_SHIFT_TARGET_TYPES = {shift.name: float for shift in DEFAULT_RULES.shifts}


def _list(options: Namespace) -> None:
    """List the named queries and what each is for."""
    for name, query in get_named_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _query(options: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(
        get_named_queries()[options.name](build_session(), options.data_dir), options
    )


def _load(options: Namespace) -> None:
    """Replace a stored table with the readings of a CSV file or folder, and show the quality reports."""
    spark = build_session()
    database = Database.from_environment() if options.to_database else None
    if options.to_database:
        if not database:
            raise SystemExit(
                "--to-database needs DB_URL, or DB_HOST and DB_NAME, in the environment"
            )
        check_connection(spark, database)
    try:
        loaded = load.load_exports(
            spark, options.source, options.table, strict=options.strict
        )
    except load.LoadRefused as refusal:
        raise SystemExit(str(refusal)) from None
    for name, report in loaded.reports.items():
        print(name)
        report.read().show(options.rows, truncate=60)
    if not loaded.table.partitions():
        raise SystemExit(f"{options.source} has no loadable readings")
    if database:
        publish.copy_star(loaded.table.read(), database)


def _import(options: Namespace) -> None:
    """Replace a stored table with an export in another of Spark's formats."""
    load.import_table(
        build_session().read.load(options.source, options.format), options.table
    )


def _append(options: Namespace) -> None:
    """Load the CSV files that the ledger does not have yet."""
    print(
        f"{IncrementalLoader(build_session(), options.folder).run(options.source)} new files"
    )


def _watch(options: Namespace) -> None:
    """Load CSV files as they land in a folder."""
    spark = build_session()
    job = CsvExportIngestJob(spark, options.folder)
    job.start(
        read_csv_export_stream(spark, options.source), every=options.every
    ).awaitTermination()


def _dashboard(options: Namespace) -> None:
    """Load CSV files, publish the star schema, and give its figures by plant, day and shift."""
    places = options.source, options.folder, options.database
    _write_or_show(
        publish.exports_to_dashboard(build_session(), *places, _build_rules(options)),
        options,
    )


def _measure(options: Namespace) -> None:
    """Compute measures of a stored table for a period and a grouping."""
    readings = StoredTable(build_session(), options.table).read()
    _write_or_show(
        summarize(
            readings,
            options.measures,
            options.by,
            _build_period(options.days),
            _build_rules(options),
        ),
        options,
    )


def _validate(options: Namespace) -> None:
    """Compute the dashboard's twenty validation measures for each meter of a stored table."""
    dates = DEFAULT_DATES
    if options.day:
        dates = ValidationDates(
            options.day, Period.month_of(options.day), Period.month_of(options.day)
        )
    dates = replace(
        dates,
        target_period=_build_period(options.target_days) or dates.target_period,
        month=Period.month_of(options.month) if options.month else dates.month,
    )
    readings = StoredTable(build_session(), options.table).read()
    _write_or_show(
        compute_validation_measures(readings, dates=dates, rules=_build_rules(options)),
        options,
    )


def _build_period(days: Sequence[date] | None) -> Period | None:
    return Period(days[0], days[-1]) if days else None


def _rule(setting: str) -> tuple[str, float]:
    name, _, value = setting.partition("=")
    kinds = _NUMERIC_RULE_TYPES | _SHIFT_TARGET_TYPES
    if name not in kinds:
        raise ArgumentTypeError(f"choose from {', '.join(kinds)}")
    return name, kinds[name](value)


def _build_rules(options: Namespace) -> Rules:
    chosen = dict(options.rule)
    shifts = [
        replace(shift, target_kwh=chosen.pop(shift.name, shift.target_kwh))
        for shift in DEFAULT_RULES.shifts
    ]
    return Rules(
        shifts=tuple(shifts),
        calendar=_build_period(options.calendar) or DEFAULT_RULES.calendar,
        **chosen,
    )


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False, vertical=len(result.columns) > 16)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wattmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], None], *arguments: str, delivers: bool = False
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run, rows=20)
        for argument in arguments:
            added.add_argument(argument)
        if delivers:
            added.add_argument("--rows", type=int, help="how many rows to show")
            added.add_argument(
                "--output",
                help="write the whole result to this new Parquet folder instead",
            )
        return added

    command(_list)
    query = command(_query, delivers=True)
    query.add_argument("name", choices=list(get_named_queries()), metavar="name")
    query.add_argument("data_dir")
    loading = command(_load, "source", "table")
    loading.add_argument(
        "--strict", action="store_true", help="change nothing if any file is not sound"
    )
    loading.add_argument(
        "--to-database",
        action="store_true",
        help="also copy readings and dimensions to the database",
    )
    command(_import, "source", "table").add_argument("--format", default="parquet")
    command(_append, "source", "folder")
    command(_watch, "source", "folder").add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    dashboard = command(_dashboard, "source", "folder", delivers=True)
    dashboard.add_argument("--database", default="energy")
    validate = command(_validate, "table", delivers=True)
    validate.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the day to check; its month is the others' default",
    )
    validate.add_argument(
        "--target-days",
        nargs=2,
        type=date.fromisoformat,
        help="the period of the target deviation",
    )
    validate.add_argument(
        "--month",
        type=date.fromisoformat,
        help="a day of the month to compare with the one before",
    )
    measure = command(_measure, "table", delivers=True)
    measure.add_argument(
        "measures",
        nargs="+",
        choices=MEASURE_NAMES,
        metavar="measure",
        help="any of %(choices)s",
    )
    measure.add_argument(
        "--by",
        nargs="+",
        default=[],
        help="columns, or reading_day, month_start, shift_name and the like",
    )
    measure.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="one day, or the first and the last",
    )
    for ruled in (dashboard, validate, measure):
        ruled.add_argument(
            "--calendar",
            nargs=2,
            type=date.fromisoformat,
            help="the calendar's first and last day",
        )
        ruled.add_argument(
            "--rule",
            action="append",
            default=[],
            type=_rule,
            metavar="NAME=VALUE",
            help=f"set a shift's target, or any of {', '.join(_NUMERIC_RULE_TYPES)}",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.run(options)
