"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from grantmill.catalog import all_queries
from grantmill.operators.quality import RepeatedKeys
from grantmill.operators.specs import Spec
from grantmill.plans.extract import (
    extract_all_quarters,
    extract_late_releases,
    extract_window,
    fetch_window,
)
from grantmill.plans.load import (
    deduplicate_database_table,
    deduplicate_external_table,
    deduplicate_tables,
    load_table,
    merge_into_database,
    bootstrap_warehouse,
)
from grantmill.plans.merge import load_pending, run_window, transform_window
from grantmill.plans.open_schema import append_evolving, load_child_list
from grantmill.plans.pages import compact_replies
from grantmill.plans.withdraw import roll_back_window
from grantmill.schemas import CHILD_LISTS, TABLES, Table
from grantmill.session import build_session
from grantmill.sources import files
from grantmill.sources.database import Database
from grantmill.sources.export import export_json
from grantmill.sources.landing import IncompleteBatch, Landing
from grantmill.sources.replies import get_latest_attempts, read_reply_files
from grantmill.sources.service import Service, http_post
from grantmill.sources.tables import (
    read_all_stored,
    read_pages,
    read_releases,
    read_spec,
)
from grantmill.sources.warehouse import ConcurrentPublish, Warehouse

_TABLES = {table.name: table for table in TABLES}
_LISTS = {child_list.name: child_list for child_list in CHILD_LISTS}
_DAY = {"type": date.fromisoformat, "metavar": "DAY"}
_OPTIONS = {
    "data": {"metavar": "FOLDER", "help": "folder of the input tables"},
    "spec": {"help": "name of a stored spec, or path of a .json file"},
    "start": {**_DAY, "help": "first day of the window"},
    "end": {**_DAY, "help": "first day after the window"},
    "since": {**_DAY, "help": "first day of release to take"},
    "run_date": {**_DAY, "help": "day of landing"},
    "url": {"help": "address of the search service"},
    "source": {
        "metavar": "FOLDER",
        "help": "folder of saved replies, as <run date>/<window end>/*.json",
    },
    "landing": {"metavar": "FOLDER", "help": "root of the landing zone"},
    "warehouse": {"metavar": "FOLDER", "help": "root of the warehouse"},
    "output": {"metavar": "FOLDER", "help": "folder to write"},
    "table": {
        "choices": [*_TABLES, *_LISTS],
        "help": "a target table, or with --keys any list of the documents",
    },
    "keys": {
        "help": "the columns that identify an element of the list, joined by commas"
    },
    "key": {"help": "the column whose values must not repeat"},
    "list_name": {"help": "name of a list in the documents, declared or not"},
    "prefix": {"help": "what the names of the list's fields start with"},
    "name": {"help": "name of the table, stream or query"},
    "interval": {
        "help": "keep running, and look for new files this often, such as '5 minutes'"
    },
    "param": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "an argument of the query; join a list with commas",
    },
}
# Errors the user can fix, reported without a traceback because it would not help.
_EXPECTED_FAILURES = (
    ValueError,
    LookupError,
    OSError,
    AnalysisException,
    IncompleteBatch,
    RepeatedKeys,
    ConcurrentPublish,
)


def _load_spec(spark: SparkSession, data: str | None, spec: str) -> Spec:
    if spec.endswith(".json"):
        return Spec.from_json(files.read_text(spark, spec))
    if data is None:
        raise ValueError(f"give --data to look up the stored spec {spec!r}")
    return read_spec(spark, data, spec)


def _resolve_table(name: str, keys: str | None = None) -> Table:
    """Return the named target table, or define a child-list table that deduplicates each batch on `keys`."""
    if name in _TABLES and keys is None:
        return _TABLES[name]
    batch_key = tuple(keys.split(",")) if keys else ()
    if (
        name not in _LISTS
        or not batch_key
        or not set(batch_key) <= set(_LISTS[name].columns)
    ):
        raise ValueError(
            f"load one of {', '.join(_LISTS)} with --keys that name some of its columns"
        )
    return Table(name, batch_key[0], batch_key[-1], _LISTS[name], batch_key)


def _get_query(name: str) -> Callable:
    if name not in (queries := all_queries()):
        raise LookupError(
            f"there is no query {name!r}; `grantmill list` shows them all"
        )
    return queries[name]


def _get_parameter_defaults(func: Callable) -> dict[str, Any]:
    parameters = inspect.signature(func).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_as_default_type(default: Any, raw_value: str) -> Any:
    """Parse `raw_value` as the type of `default`: a date, a string, or a tuple of either."""
    if isinstance(default, tuple):
        return tuple(
            _parse_as_default_type(default[0], part) for part in raw_value.split(",")
        )
    return date.fromisoformat(raw_value) if isinstance(default, date) else raw_value


def _parse_keyword_arguments(
    func: Callable, assignments: Sequence[str]
) -> dict[str, Any]:
    defaults = _get_parameter_defaults(func)
    kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise LookupError(f"{func.__name__} has no argument {name!r}")
        kwargs[name] = _parse_as_default_type(defaults[name], raw_value)
    return kwargs


def extract(
    spark: SparkSession,
    data: str,
    spec: str,
    start: date,
    end: date,
    landing: str,
    run_date: date | None = None,
) -> None:
    """Extract the documents matching a spec to the landing zone for one window."""
    extract_window(
        read_releases(spark, data),
        _load_spec(spark, data, spec),
        start,
        end,
        Landing(spark, landing),
        run_date,
    )


def backfill(
    spark: SparkSession,
    data: str,
    spec: str,
    landing: str,
    run_date: date | None = None,
) -> None:
    """Extract the documents matching a spec to the landing zone for every quarter."""
    extract_all_quarters(
        read_releases(spark, data),
        _load_spec(spark, data, spec),
        Landing(spark, landing),
        run_date,
    )


def catch_up(
    spark: SparkSession,
    data: str,
    spec: str,
    landing: str,
    since: date | None = None,
    run_date: date | None = None,
) -> None:
    """Extract late-arriving documents that match a spec and were released after their quarter ended."""
    releases_df = read_releases(spark, data)
    loaded_spec = _load_spec(spark, data, spec)
    extract_late_releases(
        releases_df, loaded_spec, Landing(spark, landing), since, run_date
    )


def fetch(
    spark: SparkSession,
    url: str,
    spec: str,
    start: date,
    end: date,
    landing: str,
    data: str | None = None,
) -> None:
    """Fetch one window from a paginated search API and write the responses to the landing zone."""
    fetch_window(
        Service(spark, http_post(url)),
        _load_spec(spark, data, spec),
        start,
        end,
        Landing(spark, landing),
    )


def import_files(spark: SparkSession, source: str, landing: str) -> None:
    """Import dated response files saved by another tool into the landing zone."""
    Landing(spark, landing).land(read_reply_files(spark, source))


def land(spark: SparkSession, data: str, landing: str, end: date | None = None) -> None:
    """Write the latest attempt per response page and day to the landing zone, for one or all windows."""
    Landing(spark, landing).land(get_latest_attempts(read_pages(spark, data)), end)


def compact(
    spark: SparkSession, landing: str, output: str, end: date | None = None
) -> None:
    """Compact the documents in landed raw responses into Parquet, for one or all windows."""
    compact_replies(Landing(spark, landing).replies(end), output)


def adopt(spark: SparkSession, data: str, warehouse: str) -> None:
    """Bootstrap a warehouse from the four stored tables in a data directory and deduplicate them."""
    if any(map(Warehouse(spark, warehouse).has, _TABLES)):
        raise FileExistsError(f"{warehouse} already has target tables")
    deduplicate_tables(bootstrap_warehouse(warehouse, read_all_stored(spark, data)))


def transform(
    spark: SparkSession,
    landing: str,
    end: date,
    warehouse: str | None = None,
    run_date: date | None = None,
) -> None:
    """Merge one landed window into the four target tables in a warehouse or, by default, the database."""
    if warehouse:
        transform_window(
            Landing(spark, landing), end, Warehouse(spark, warehouse), run_date
        ).show()
    elif run_date:
        raise ValueError(
            "a database takes all runs of a window together; leave out --run-date"
        )
    else:
        merge_into_database(
            Landing(spark, landing), Database.from_environment(spark), end
        )


def resume(spark: SparkSession, landing: str, warehouse: str) -> None:
    """Merge every landed window that is new or has changed since it was loaded."""
    load_pending(Landing(spark, landing), Warehouse(spark, warehouse))


def quarter(
    spark: SparkSession,
    data: str,
    spec: str,
    start: date,
    end: date,
    landing: str,
    warehouse: str,
) -> None:
    """Extract one window and merge it into the four target tables."""
    releases_df = read_releases(spark, data)
    loaded_spec = _load_spec(spark, data, spec)
    run_window(
        releases_df,
        loaded_spec,
        start,
        end,
        Landing(spark, landing),
        Warehouse(spark, warehouse),
    ).show()


def load(
    spark: SparkSession,
    landing: str,
    table: str,
    keys: str | None = None,
    warehouse: str | None = None,
    end: date | None = None,
) -> None:
    """Append landed batches to a table in a warehouse or, by default, the database."""
    target = (
        Warehouse(spark, warehouse) if warehouse else Database.from_environment(spark)
    )
    load_table(Landing(spark, landing), _resolve_table(table, keys), target, end)


def load_list(
    spark: SparkSession,
    landing: str,
    list_name: str,
    prefix: str,
    keys: str,
    name: str,
    warehouse: str | None = None,
    end: date | None = None,
) -> None:
    """Append any child list of the landed documents, with all its fields, to a warehouse or database table."""
    target = (
        Warehouse(spark, warehouse) if warehouse else Database.from_environment(spark)
    )
    load_child_list(
        Landing(spark, landing), list_name, prefix, keys.split(","), target, name, end
    )


def evolve(
    spark: SparkSession, landing: str, end: date, warehouse: str, name: str
) -> None:
    """Append one landed window to a patent table with schema evolution, and print the added columns."""
    for field in append_evolving(
        Landing(spark, landing), end, Warehouse(spark, warehouse), name
    ):
        print(field.column)


def withdraw(spark: SparkSession, warehouse: str, end: date) -> None:
    """Roll back one loaded window in the four target tables, restoring the rows it replaced."""
    roll_back_window(Warehouse(spark, warehouse), end)


def clean(
    spark: SparkSession, warehouse: str | None = None, table: str | None = None
) -> None:
    """Deduplicate one or all four target tables in a warehouse or, by default, the database."""
    tables = [_resolve_table(table)] if table else TABLES
    if warehouse:
        deduplicate_tables(Warehouse(spark, warehouse), tables)
    else:
        for target_table in tables:
            deduplicate_database_table(Database.from_environment(spark), target_table)


def clean_foreign(spark: SparkSession, name: str, key: str) -> None:
    """Deduplicate any database table by key, preserving its schema."""
    deduplicate_external_table(Database.from_environment(spark), name, key)


def unused(spark: SparkSession, warehouse: str) -> None:
    """Print the warehouse directories that current tables no longer reference."""
    for folder in Warehouse(spark, warehouse).unused_folders():
        print(folder)


def export(spark: SparkSession, warehouse: str, name: str, output: str) -> None:
    """Export a warehouse table as JSON, overwriting the previous export."""
    export_json(Warehouse(spark, warehouse).read(name), output)


def stream(
    spark: SparkSession,
    name: str,
    data: str,
    warehouse: str,
    interval: str | None = None,
) -> None:
    """Incrementally update a streaming query's output table with the files added since its last run."""
    if not name.startswith("stream_"):
        raise LookupError(f"{name!r} is not a streaming query")
    _get_query(name)(spark, data, warehouse, interval).show()


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    param: list[str] | None = None,
) -> None:
    """Run a query and show its first rows, or write the full result to a new Parquet directory."""
    query_func = _get_query(name)
    result_df = query_func(
        spark, data, **_parse_keyword_arguments(query_func, param or [])
    )
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


COMMANDS = (
    extract,
    backfill,
    catch_up,
    fetch,
    import_files,
    land,
    compact,
    adopt,
    transform,
    resume,
    quarter,
    withdraw,
    load,
    load_list,
    evolve,
    clean,
    clean_foreign,
    unused,
    export,
    stream,
    query,
)


def _summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _list_queries(name: str | None) -> None:
    if name:
        print(inspect.getdoc(_get_query(name)))
        for param_name, default in _get_parameter_defaults(_get_query(name)).items():
            display_value = (
                ",".join(map(str, default))
                if isinstance(default, tuple)
                else default or ""
            )
            print(f"  --param {param_name}={display_value}")
        return
    for query_name, query_func in all_queries().items():
        print(f"{query_name:30}{_summary(query_func)}")


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function and one option per parameter after `spark`."""
    parser = argparse.ArgumentParser(
        prog="grantmill", description="Load and analyse patent documents on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    list_parser = subparsers.add_parser(
        "list", help="Name all queries, or describe one in full."
    )
    list_parser.add_argument("--name", **_OPTIONS["name"])
    list_parser.set_defaults(command=None)
    for command in COMMANDS:
        summary = _summary(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            required = parameter.default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{name.replace('_', '-')}", required=required, **_OPTIONS[name]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("grantmill").setLevel(logging.INFO)
    try:
        if command is None:
            _list_queries(**options)
        else:
            command(spark or build_session(), **options)
    except _EXPECTED_FAILURES as error:
        print(f"grantmill: {error}", file=sys.stderr)
        return 1
    return 0
