"""Run a job or a query, or inspect the tables that a job has published."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast import catalog
from shelfcast.session import build_session
from shelfcast.sources.schemas import TABLE_SCHEMAS, InputError
from shelfcast.sources.store import TableStore
from shelfcast.streaming.runner import StreamOptions

# A flag is added to a job's command only if the job has a parameter of the same name.
_JOB_FLAGS = {
    "compression": {
        "choices": ["auto", "none", "gzip"],
        "help": "of the CSV files; auto means gzip above a million rows",
    },
    "tune": {
        "action": "store_true",
        "help": "search the prior grid and keep the winner",
    },
    "all_holidays": {
        "action": "store_true",
        "help": "model all special days, not only Christmas",
    },
    "keys": {
        "nargs": "*",
        "metavar": "COLUMN",
        "help": "the columns that identify a series",
    },
    "train_share": {
        "type": float,
        "help": "share of the days that train; the rest are held out",
    },
    "train_shares": {
        "nargs": "+",
        "type": float,
        "help": "shares of the days to retrain at",
    },
    "lower_window": {
        "type": int,
        "help": "first day of a holiday's window, such as -1",
    },
    "upper_window": {"type": int, "help": "last day of a holiday's window, such as 1"},
    "table": {
        "choices": TABLE_SCHEMAS,
        "metavar": "NAME",
        "help": "the table that the files hold",
    },
    "line_breaks": {"action": "store_true", "help": "quoted fields may span lines"},
    "horizon": {"type": int, "help": "days to forecast"},
    "threshold": {
        "type": float,
        "help": "share above the baseline that counts as drift",
    },
    "tolerance": {
        "type": float,
        "help": "share of the actual that a prediction may miss by",
    },
    "code_version": {"help": "recorded with every run, such as a commit hash"},
    "zip_files": {
        "action": "store_true",
        "help": "read ZIP files instead of source_archives",
    },
    "publish_inputs": {
        "action": "store_true",
        "help": "make the output an input for other jobs",
    },
}
_STREAM_FLAGS = {
    "trigger_interval": {
        "help": "keep running and poll this often, such as '1 minute'"
    },
    "max_bytes_per_batch": {"type": int, "help": "most input bytes in one batch"},
    "max_files_per_batch": {"type": int, "help": "most input files in one batch"},
    "lateness": {"help": "drop rows this far behind the newest day, such as '30 days'"},
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    action = arguments.pop("action")
    try:
        action(build_session(), **arguments)
    except (InputError, FileNotFoundError) as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0


def _execute_job(
    job: Callable[..., DataFrame], spark: SparkSession, **arguments: object
) -> None:
    stream_settings = {
        name: arguments.pop(name) for name in _STREAM_FLAGS if name in arguments
    }
    if stream_settings:
        arguments["options"] = StreamOptions(**stream_settings)
    job(spark, **arguments)
    _list_tables(spark, arguments["output_dir"], superseded=False)


def _run_query(
    spark: SparkSession, name: str, input_dir: str, output_dir: str | None, rows: int
) -> None:
    result = catalog.queries()[name](spark, input_dir)
    if output_dir:
        with TableStore(spark, output_dir).commit() as commit:
            result = commit.replace(name, result)
    result.show(rows, truncate=40)


def _list_tables(spark: SparkSession, folder: str, superseded: bool) -> None:
    store = TableStore(spark, folder)
    for table in store.tables():
        for path in store.superseded(table) if superseded else store.folders(table):
            print(f"{table}\t{path}")


def _show_table(spark: SparkSession, folder: str, table: str, rows: int) -> None:
    TableStore(spark, folder).read(table).show(rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str, action: Callable[..., None], doc: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(action=action)
        return command

    query = add_command(
        "query", _run_query, "Run a named query, and print or publish its rows."
    )
    queries = catalog.queries()
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(q)}" for name, q in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those listed below"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to print")
    _add_path_arguments(query, output_required=False)

    tables = add_command(
        "tables", _list_tables, "List the folders of a job's published tables."
    )
    tables.add_argument("folder")
    tables.add_argument(
        "--superseded", action="store_true", help="list those no longer in use"
    )

    show = add_command("show", _show_table, "Print rows of a published Parquet table.")
    show.add_argument("folder")
    show.add_argument("table")
    show.add_argument("--rows", type=int, default=20, help="how many rows to print")

    for name, job in catalog.jobs().items():
        command = add_command(name, partial(_execute_job, job), inspect.getdoc(job))
        _add_path_arguments(command, output_required=True)
        parameters = inspect.signature(job).parameters
        flags = {
            flag: kwargs for flag, kwargs in _JOB_FLAGS.items() if flag in parameters
        }
        for flag, kwargs in (
            flags | (_STREAM_FLAGS if "options" in parameters else {})
        ).items():
            option = "--" + flag.replace("_", "-")
            command.add_argument(option, default=argparse.SUPPRESS, **kwargs)
    return parser


def _add_path_arguments(
    command: argparse.ArgumentParser, output_required: bool
) -> None:
    command.add_argument(
        "--input",
        dest="input_dir",
        nargs="+",
        required=True,
        metavar="FOLDER",
        help="where the input tables are; the first folder that has a table counts",
    )
    command.add_argument(
        "--output",
        dest="output_dir",
        required=output_required,
        help="folder to publish to",
    )
