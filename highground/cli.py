"""Command-line interface: ``plan`` runs the evacuation job, ``query`` a built-in query, ``stream`` a streaming job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from highground.functions.rise import MAX_RISE, InvalidRiseError, parse_rise
from highground.operators.grids import FLAT_GRID
from highground.operators.sphere_grid import SphereGrid
from highground.operators.versions import AsOfDateError
from highground.plans.evacuation import run_evacuation
from highground.queries.catalogue import QUERIES
from highground.rules import DEFAULT_RISE, INTENDED_RULES, STANDARD_RULES
from highground.session import build_session
from highground.sources.readers import InputTables
from highground.sources.schemas import SchemaMismatchError
from highground.sources.stored import StateMismatchError
from highground.streaming.catalogue import STREAMS
from highground.streaming.job import MAX_FILES_PER_BATCH

RULES = {"standard": STANDARD_RULES, "intended": INTENDED_RULES}
GRIDS = {"flat": FLAT_GRID, "sphere": SphereGrid()}
REFUSED = 2


def metres(text: str) -> int:
    """Parse a sea-level rise option, accepting only an integer in the valid range."""
    return parse_rise(text, strict=True)


# argparse settings for each keyword parameter that a query can take.
QUERY_OPTIONS = {
    "rise": {
        "type": metres,
        "help": f"sea-level rise in whole metres, 0 to {MAX_RISE}",
    },
    "rises": {"type": metres, "nargs": "+", "help": "the rise of each scenario"},
    "lower": {"type": metres, "help": "the rise to compare from"},
    "higher": {"type": metres, "help": "the rise to compare with"},
    "day": {"type": date.fromisoformat, "help": "a UTC day as YYYY-MM-DD"},
    "output": {"help": "folder for the files that the query writes"},
    "buckets": {
        "type": int,
        "help": "number of buckets; as many as shuffle partitions if omitted",
    },
    "top": {"type": int, "help": "number of cities to rank"},
    "shelters": {"type": int, "help": "number of shelters to pick"},
    "hubs": {"type": int, "help": "number of hubs"},
    "size": {"type": int, "help": "points to draw from each tile"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. An invalid rise is rejected before Spark starts."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    parser = argparse.ArgumentParser(
        prog="highground", description="Evacuation planning under a sea-level rise."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _configure_plan_parser(
        subparsers.add_parser(
            "plan", help="plan who leaves which flooded place for where"
        )
    )
    _configure_query_parser(
        subparsers.add_parser("query", help="run a ready-made query over a data folder")
    )
    _configure_stream_parser(
        subparsers.add_parser(
            "stream", help="keep a stored table current from arriving files"
        )
    )
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except (
        InvalidRiseError,
        SchemaMismatchError,
        StateMismatchError,
        AsOfDateError,
    ) as error:
        print(f"refused: {error}", file=sys.stderr)
        return REFUSED
    return 0


def _configure_plan_parser(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("rise", help=QUERY_OPTIONS["rise"]["help"])
    parser.add_argument("--map", required=True, help="file or folder of map elements")
    parser.add_argument("--map-format", choices=("orc", "parquet"), default="orc")
    parser.add_argument(
        "--elevation", required=True, help="Parquet file or folder of elevation points"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which plan/ and population/ are replaced",
    )
    parser.add_argument("--rules", choices=RULES, default="standard")
    parser.add_argument("--grid", choices=GRIDS, default="flat")
    parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse a rise that is no integer instead of using 0",
    )
    parser.set_defaults(run=_run_plan)


def _run_plan(options: argparse.Namespace) -> None:
    rise = parse_rise(options.rise, options.strict)
    result = run_evacuation(
        build_session(f"evacuation at {rise} m"),
        options.map,
        options.elevation,
        options.output,
        rise,
        rules=RULES[options.rules],
        grid=GRIDS[options.grid],
        map_format=options.map_format,
        on_written=lambda path: print(f"wrote {path}"),
    )
    print(
        f"total evacuees: {'null' if result.total_evacuees is None else result.total_evacuees}"
    )


def _configure_query_parser(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="NAME")
    for name, query in QUERIES.items():
        doc = (inspect.getdoc(query) or name).replace("``", "")
        summary = doc.splitlines()[0].replace("%", "%%")
        cmd = subparsers.add_parser(
            name,
            help=summary,
            description=doc,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        cmd.add_argument("--data", required=True, help="folder of the input tables")
        cmd.add_argument(
            "--save",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
        for parameter in inspect.signature(query).parameters:
            if parameter in QUERY_OPTIONS:
                cmd.add_argument(
                    f"--{parameter}",
                    default=argparse.SUPPRESS,
                    **QUERY_OPTIONS[parameter],
                )
    parser.set_defaults(run=_run_query)


def _run_query(options: argparse.Namespace) -> None:
    query_kwargs = {
        parameter: value
        for parameter, value in vars(options).items()
        if parameter in QUERY_OPTIONS
    }
    result_df = QUERIES[options.name](
        build_session(options.name), options.data, **query_kwargs
    )
    if options.save:
        result_df.write.parquet(options.save)
        print(f"wrote {options.save}")
    else:
        result_df.show(truncate=40)


def _configure_stream_parser(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables that stay fixed while the job runs",
    )
    parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--state",
        required=True,
        help="folder of the job's checkpoint and tables; reuse it to resume",
    )
    parser.add_argument("--rise", default=DEFAULT_RISE, **QUERY_OPTIONS["rise"])
    parser.add_argument("--files-per-batch", type=int, default=MAX_FILES_PER_BATCH)
    parser.add_argument(
        "--every",
        help="keep looking at this interval, such as '1 minute', instead of ending",
    )
    parser.set_defaults(run=_run_stream)


def _run_stream(options: argparse.Namespace) -> None:
    job = STREAMS[options.name](
        InputTables(build_session(options.name), options.data),
        options.rise,
        options.state,
    )
    job.run(options.inbox, options.files_per_batch, options.every)
    job.result().show(truncate=40)
