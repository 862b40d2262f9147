"""Load retail sales into a store, publish its report and dashboard, and query it."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tillbook.operators.feed_audit import rejected_rows
from tillbook.operators.panels import view_sales
from tillbook.operators.slices import ALL, create_single_slice
from tillbook.plans.dashboard import refresh_dashboard
from tillbook.plans.load import load_csv, run_load
from tillbook.plans.maintenance import compact_store, revalidate_sales, run_corrections
from tillbook.plans.report import compute_control_totals, refresh_report
from tillbook.plans.star_schema import publish_star_schema
from tillbook.queries.catalog import all_queries
from tillbook.rules import DEFAULT_RULES, CleaningRules
from tillbook.session import current_time, get_session
from tillbook.sources import csv_feed, csv_lines
from tillbook.sources.store import Store
from tillbook.streaming.feed import start_file_audit

log = logging.getLogger("tillbook")

# Argument definitions shared by the subcommands.
_ARGUMENTS = {
    "store": {"help": "root folder of the store"},
    "input": {"help": "file, folder or glob pattern"},
    "statement": {"help": "a Spark SQL statement"},
    "name": {"help": "a query, as named by the list command"},
    "data_dir": {"help": "folder of Parquet tables"},
    "--format": {"choices": ["csv", "parquet"], "default": "csv"},
    "--rules": {"type": Path, "help": "JSON file of cleaning rules"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the run's time stamp; default: now",
    },
    "--backfill": {
        "action": "store_true",
        "help": "also load sales behind the checkpoint",
    },
    "--every": {"help": "keep watching at this interval, such as '5 minutes'"},
    "--batch-bytes": {
        "type": int,
        "default": 64 * 1024**3,
        "help": "most input per micro-batch",
    },
    "--category": {"default": ALL, "help": "show only this product category"},
    "--gender": {"default": ALL, "help": "show only this gender"},
    "--months": {
        "type": int,
        "nargs": 2,
        "default": (1, 12),
        "metavar": ("FROM", "TO"),
    },
    "--slices": {"help": "Parquet table of saved filter settings"},
    "--output": {"help": "write the result as Parquet to this new folder"},
    "--set": {
        "type": date.fromisoformat,
        "dest": "day",
        "help": "move the checkpoint to this day",
    },
    "--max-writes": {
        "type": int,
        "default": 8,
        "help": "leave months with up to this many loads",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 on failure so that schedulers can detect it."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        filename=options.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    log.setLevel(logging.INFO)
    try:
        options.run(options)
    except (
        OSError,
        ValueError,
        RuntimeError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        log.error("%s failed: %s", options.command, error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--log-file", help="append the log to this file instead of printing it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print of each table"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    input_args = ("input", "--format", "--rules")
    filter_args = ("--category", "--gender", "--months")
    add_command("check", _check, "input")
    add_command("rejects", _rejects, *input_args, "--output")
    add_command("load", _load, "store", *input_args, "--run-time", "--backfill")
    add_command(
        "watch", _watch, "store", "input", "--rules", "--every", "--batch-bytes"
    )
    add_command("correct", _correct, "store", *input_args, "--run-time")
    add_command("revalidate", _revalidate, "store", "--rules", "--run-time")
    add_command("compact", _compact, "store", "--max-writes")
    add_command("checkpoint", _checkpoint, "store", "--set")
    add_command("report", _report, "store")
    add_command("dashboard", _dashboard, "store", "--slices", *filter_args)
    add_command("view", _view, "store", *filter_args, "--output")
    add_command("star", _star, "store")
    add_command("status", _status, "store")
    add_command("sql", _sql, "store", "statement", "--output")
    add_command("query", _query, "name", "data_dir", "--output")
    add_command("list", _list)
    return parser


def _check(options: Namespace) -> None:
    """Validate CSV files without loading them."""
    checks_df = csv_feed.check_delivery(get_session(), options.input).checks
    _show_tables(
        {
            "files": checks_df.orderBy(
                checks_df.status == csv_feed.ACCEPTED, "file_name"
            )
        },
        options,
    )


def _rejects(options: Namespace) -> None:
    """List the input records that cleaning would drop, with their rejection reasons."""
    _deliver(rejected_rows(_read_feed(options), _rules(options)), options)


def _load(options: Namespace) -> None:
    """Clean the input and append new sales to the store."""
    store = _open_store(options)
    rules = _rules(options)
    if options.format == "csv":
        load_csv(
            options.input, store, options.run_time, rules, backfill=options.backfill
        )
    else:
        run_load(
            _read_feed(options),
            store,
            options.run_time,
            rules,
            backfill=options.backfill,
        )


def _watch(options: Namespace) -> None:
    """Load and audit new CSV files from a watched folder (one folder per store)."""
    store = _open_store(options)
    reader = store.spark.readStream.option("maxBytesPerTrigger", options.batch_bytes)
    files_df = csv_lines.scan_files(reader, options.input)
    checkpoint_dir = f"{store.root}/watch_progress"
    rules = _rules(options)
    start_file_audit(
        files_df, store, checkpoint_dir, rules, options.every, load=True
    ).awaitTermination()


def _correct(options: Namespace) -> None:
    """Replace stored sales with their latest version from the input."""
    run_corrections(
        _read_feed(options), _open_store(options), options.run_time, _rules(options)
    )


def _revalidate(options: Namespace) -> None:
    """Apply new limits and age bands to the stored sales, quarantining those that now fail."""
    revalidate_sales(_open_store(options), _rules(options), options.run_time)


def _compact(options: Namespace) -> None:
    """Compact the small files created by incremental loads."""
    compact_store(_open_store(options), options.max_writes)


def _checkpoint(options: Namespace) -> None:
    """Print or set the high-water mark (the last processed sale date)."""
    store = _open_store(options)
    if options.day:
        store.save_high_water_mark(options.day)
    print(store.high_water_mark() or "none")


def _report(options: Namespace) -> None:
    """Refresh the run report and print its tables."""
    store = _open_store(options)
    refresh_report(store, current_time())
    _show_tables(store.report.read(), options)


def _dashboard(options: Namespace) -> None:
    """Refresh the dashboard tables for saved filters or a single ad hoc filter."""
    store = _open_store(options)
    if options.slices:
        slices_df = store.spark.read.parquet(options.slices)
    else:
        slices_df = create_single_slice(
            store.spark, options.category, options.gender, options.months
        )
    refresh_dashboard(store, slices_df, current_time())
    _show_tables({"slice_kpis": store.dashboard.read()["slice_kpis"]}, options)


def _view(options: Namespace) -> None:
    """Show all dashboard sales metrics for one filter without publishing them."""
    sales_df = _open_store(options).sales.read()
    _deliver(
        view_sales(sales_df, options.category, options.gender, options.months), options
    )


def _star(options: Namespace) -> None:
    """Publish a BI star schema: sales facts with calendar, category and customer dimensions."""
    publish_star_schema(_open_store(options))


def _status(options: Namespace) -> None:
    """Print the store's control totals and the current output paths for BI tools."""
    store = _open_store(options)
    _show_tables({"control totals": compute_control_totals(store)}, options)
    print(store.summary_export.path, store.quality_log_export.path, sep="\n")
    for table_set in (store.report, store.dashboard, store.star_schema):
        for folder in table_set.current_folders():
            print(folder)


def _sql(options: Namespace) -> None:
    """Run SQL over views such as sales, sales_summary, run_log and file_checks."""
    store = _open_store(options)
    store.register_views()
    _deliver(store.spark.sql(options.statement), options)


def _query(options: Namespace) -> None:
    """Run a predefined query against a data folder."""
    queries = all_queries()
    if options.name not in queries:
        raise ValueError(
            f"There is no query {options.name!r}; the list command names them all"
        )
    _deliver(queries[options.name](get_session(), options.data_dir), options)


def _list(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _open_store(options: Namespace) -> Store:
    return Store(get_session(), options.store)


def _rules(options: Namespace) -> CleaningRules:
    if not options.rules:
        return DEFAULT_RULES
    return CleaningRules.from_settings(
        json.loads(options.rules.read_text(encoding="utf-8"))
    )


def _read_feed(options: Namespace) -> DataFrame:
    if options.format == "parquet":
        return get_session().read.parquet(options.input)
    missing_markers = _rules(options).missing_markers
    return csv_feed.read_delivery(
        get_session(), options.input, missing_markers
    ).as_feed()


def _deliver(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _show_tables(tables: Mapping[str, DataFrame], options: Namespace) -> None:
    for name, df in tables.items():
        print(name)
        df.show(options.rows, truncate=False)
