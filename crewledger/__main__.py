"""Command-line interface. See ``python -m crewledger --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from crewledger.catalog import all_queries
from crewledger.plans.jobs import JOBS, REGULAR_JOBS, open_warehouse
from crewledger.session import build_session
from crewledger.sources.stored import StoredTable

REPORT_ROWS = 1_000


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    kwargs = {
        name: value
        for name in ("output_dir", "run_time", "interval")
        if (value := getattr(options, name))
    }
    if unexpected := set(kwargs) - set(inspect.signature(query).parameters):
        raise SystemExit(
            f"{options.name} takes no {' and no '.join(sorted(unexpected))}"
        )
    spark = build_session()
    result_df = query(spark, options.source_dir, **kwargs)
    if options.save_as:
        StoredTable(spark, options.save_as).replace(result_df)
    else:
        result_df.show(options.rows, truncate=False)


def _run_refresh(options: argparse.Namespace) -> None:
    warehouse = open_warehouse(
        build_session(), options.source_dir, options.output_dir, options.run_time
    )
    jobs = [JOBS[name] for name in options.jobs] or REGULAR_JOBS
    warehouse.refresh(jobs, force=options.force).orderBy("job_name", "table_name").show(
        REPORT_ROWS, truncate=False
    )


def _run_rebuild(options: argparse.Namespace) -> None:
    warehouse = open_warehouse(
        build_session(), options.source_dir, options.output_dir, options.run_time
    )
    print("Rebuilt", ", ".join(warehouse.rebuild(options.tables)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crewledger", description="Warehouse jobs for a crowd-work platform."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the queries").set_defaults(
        action=_list_queries
    )

    query = commands.add_parser(
        "query", help="run one query and show or store its rows"
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("source_dir")
    query.add_argument(
        "--output-dir", help="where a query that stores tables keeps them"
    )
    query.add_argument("--run-time", type=_parse_utc_time)
    query.add_argument(
        "--interval", help="keep a stream running, for example '1 minute'"
    )
    query.add_argument(
        "--save-as",
        metavar="FOLDER",
        help="store the result as a table instead of showing it",
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.set_defaults(action=_run_query)

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("source_dir")
    warehouse.add_argument("output_dir")
    warehouse.add_argument(
        "--run-time",
        type=_parse_utc_time,
        required=True,
        help="give the same one again to resume",
    )

    refresh = commands.add_parser(
        "refresh", parents=[warehouse], help="run all regular jobs or chosen ones"
    )
    refresh.add_argument("--jobs", nargs="+", choices=JOBS, default=[])
    refresh.add_argument(
        "--force",
        action="store_true",
        help="also run the jobs that have already finished",
    )
    refresh.set_defaults(action=_run_refresh)

    rebuild = commands.add_parser(
        "rebuild", parents=[warehouse], help="rebuild tables and those that read them"
    )
    rebuild.add_argument("--tables", nargs="+", required=True)
    rebuild.set_defaults(action=_run_rebuild)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    options.action(options)


if __name__ == "__main__":
    main()
