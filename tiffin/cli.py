"""Run pipeline jobs and ad hoc queries, and inspect lakehouse tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from tiffin.config import PipelineConfig, load_config
from tiffin.plans import inspection
from tiffin.plans.erasure import validate_successor, erase_customers
from tiffin.plans.jobs import rebuild_dates
from tiffin.plans.pipeline import JOBS, Pipeline
from tiffin.queries.index import QUERIES, Query
from tiffin.session import build_session
from tiffin.storage.freshness import processed_message_count, pending_messages
from tiffin.storage.tables import LAYERS, Table

log = logging.getLogger(__name__)

REPORTS = {
    "counts": inspection.row_counts,
    "columns": inspection.describe_tables,
    "days": inspection.daily_totals,
    "gold": inspection.stored_reports,
    "lines": inspection.preview_lines,
    "reconciliation": inspection.reconcile_layers,
}


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if no time zone is given."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTION_PARSERS = {int: int, date: date.fromisoformat, datetime: _parse_timestamp}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Row counts and quality metrics are logged."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    arguments.action(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiffin", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, requires_config: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if requires_config:
            subparser.add_argument(
                "--config",
                type=_parse_config_arg,
                required=True,
                help="the pipeline's TOML file",
            )
        return subparser

    add_command("list", _cmd_list, requires_config=False)

    query_subparsers = add_command(
        "query", _query, requires_config=False
    ).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in QUERIES.items():
        _add_query_options(
            query_subparsers.add_parser(name, description=query.__doc__), query
        )

    run_parser = add_command("run", _cmd_run)
    run_parser.add_argument("jobs", nargs="+", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="the time of models and snapshots (default: today)",
    )

    backfill_parser = add_command("backfill", _cmd_backfill)
    backfill_parser.add_argument("first", type=date.fromisoformat)
    backfill_parser.add_argument("last", type=date.fromisoformat)

    erase_parser = add_command("erase", _cmd_erase)
    erase_parser.add_argument(
        "customers", help="a Parquet table with their ids in the column customer_id"
    )
    erase_parser.add_argument(
        "--into",
        type=_parse_config_arg,
        required=True,
        help="the TOML file of the pipeline that takes over",
    )

    report_parser = add_command("report", _cmd_report)
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "--rows", type=int, default=1000, help="how many rows to print"
    )

    show_parser = add_command("show", _cmd_show)
    show_parser.add_argument("layer", choices=LAYERS)
    show_parser.add_argument("table")
    show_parser.add_argument(
        "--top",
        metavar="COLUMN",
        help="begin with the rows that are greatest in this column",
    )
    show_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    add_command("superseded", _cmd_superseded)
    return parser


def _add_query_options(parser: argparse.ArgumentParser, query: Query) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "folder", nargs="?", help="holds the input tables, each as <name>.parquet"
    )
    source_group.add_argument(
        "--config",
        type=_parse_config_arg,
        help="read the lakehouse of this pipeline instead",
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    for name, default in _get_query_parameters(query).items():
        option = f"--{name.replace('_', '-')}"
        parser.add_argument(
            option,
            type=_OPTION_PARSERS[type(default)],
            default=default,
            help="default: %(default)s",
        )


def _get_query_parameters(query: Query) -> dict[str, object]:
    """Return the query parameters that can be set from the command line, with their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if type(parameter.default) in _OPTION_PARSERS
    }


def _parse_config_arg(path: str) -> PipelineConfig:
    try:
        return load_config(path)
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from None


def _build_pipeline(
    arguments: argparse.Namespace, as_of: datetime | None = None
) -> Pipeline:
    return Pipeline(
        build_session(settings=arguments.config.spark), arguments.config, as_of
    ).set_up()


def _cmd_list(_arguments: argparse.Namespace) -> None:
    """List the available jobs and queries."""
    jobs = (_format_summary(name, job.function) for name, job in JOBS.items())
    queries = (_format_summary(name, query) for name, query in QUERIES.items())
    print("\n".join(["Jobs:", *jobs, "Queries:", *queries]))


def _format_summary(name: str, function: Callable) -> str:
    return f"  {name:<31}{function.__doc__.splitlines()[0]}"


def _query(arguments: argparse.Namespace) -> None:
    """Run an ad hoc query against a directory of input tables or a lakehouse."""
    query = QUERIES[arguments.name]
    source = arguments.folder or _build_pipeline(arguments).lake
    result = query(
        build_session(),
        source,
        **{name: getattr(arguments, name) for name in _get_query_parameters(query)},
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _cmd_run(arguments: argparse.Namespace) -> None:
    """Run jobs on the lakehouse sequentially."""
    pipeline = _build_pipeline(arguments, arguments.as_of)
    for name in arguments.jobs:
        pipeline.run(name)


def _cmd_backfill(arguments: argparse.Namespace) -> None:
    """Backfill a range of order dates from the raw table, then rebuild the enriched and gold tables."""
    pipeline = _build_pipeline(arguments)
    start_date = arguments.first
    end_date = arguments.last
    daily_df = rebuild_dates(
        pipeline.lake, pipeline.dimensions(), start_date, end_date, pipeline.time_zone()
    )
    daily_df.filter(daily_df["order_date"].between(start_date, end_date)).orderBy(
        "order_date"
    ).show((end_date - start_date).days + 1)


def _cmd_erase(arguments: argparse.Namespace) -> None:
    """Migrate to a new lakehouse without the given customers, and list the directories that must be deleted."""
    source = _build_pipeline(arguments)
    target = Pipeline(source.spark, arguments.into)
    customers = source.spark.read.parquet(arguments.customers)
    validate_successor(source.lake, target.lake)
    erase_customers(
        source.lake,
        target.set_up().lake,
        customers,
        target.config.topic.open,
        source.labeller(),
        target.time_zone(),
    )
    print(source.lake.root.uri, source.lake.progress_root.absolute().uri, sep="\n")


def _cmd_report(arguments: argparse.Namespace) -> None:
    """Print a report on the stored tables."""
    REPORTS[arguments.name](_build_pipeline(arguments).lake).show(
        arguments.rows, truncate=False
    )


def _cmd_show(arguments: argparse.Namespace) -> None:
    """Print a preview of a table."""
    lake = _build_pipeline(arguments).lake
    table = Table(arguments.layer, arguments.table)
    if processed_message_count(lake, table) and (
        pending := pending_messages(lake, table)
    ):
        log.warning("%s is %d messages behind.", lake.name(table), pending)
    df = lake.read(table)
    if arguments.top:
        df = df.orderBy(arguments.top, ascending=False)
    df.show(arguments.rows, truncate=False)


def _cmd_superseded(arguments: argparse.Namespace) -> None:
    """List the directories that contain only superseded table data."""
    for folder in _build_pipeline(arguments).superseded_folders():
        print(folder.uri)
