"""Command-line interface. See ``python -m skyledger --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame

from skyledger.catalog import REPORTS, STREAMS, parse_settings
from skyledger.plans.alerts.checks import Alert
from skyledger.plans.store.directory import current_files, deciding_events
from skyledger.plans.store.flight_store import FlightStore
from skyledger.plans.store.monitoring import get_load_status
from skyledger.session import build_session
from skyledger.sources.inputs import read_input, stream_input
from skyledger.sources.loads import LoadTarget
from skyledger.sources.stage import CHECKSUM_FILE_PATTERN, TEMP_UPLOAD_PATTERN, Stage
from skyledger.sources.table import Table
from skyledger.streaming import ingest
from skyledger.streaming.job import StreamJob
from skyledger.streaming.monitor import AlertMonitor

# Path prefix of each source's files.
_LANDING_FOLDERS = {
    "flat": "flat-0001/",
    "nested": "nest-0001/",
    "orders": "ordr-0001/",
}

_OPTIONS = {
    "--data": {"required": True, "help": "the folder of input tables"},
    "--landing": {"required": True, "help": "the folder that files are delivered to"},
    "--store": {"required": True, "help": "the folder of stored tables"},
    "--out": {
        "help": "a new Parquet folder for the result; without it the first rows are shown"
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter",
    },
    "--once": {"action": "store_true", "help": "process what is waiting, then stop"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of quarantining it",
    },
    "--days": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "read only the positions observed on these days",
    },
    "--notices": {
        "metavar": "DATA",
        "help": "load what this folder's storage_events announce, instead of listing the files",
    },
    "--skip-temporaries": {
        "action": "store_const",
        "const": TEMP_UPLOAD_PATTERN,
        "default": CHECKSUM_FILE_PATTERN,
        "dest": "pass_over",
        "help": "pass over names that start with a dot or an underscore, and note them as such",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "in UTC; by default an hour earlier",
    },
    "--until": {"type": datetime.fromisoformat, "help": "in UTC; by default now"},
    "--every": {"help": "how often to look for new data, such as '30 seconds'"},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if "set" in args:
        try:
            args.settings = parse_settings((REPORTS | STREAMS)[args.name], args.set)
        except ValueError as error:
            parser.error(str(error))
    args.run(args)


def _list_jobs(_: argparse.Namespace) -> None:
    """List all reports and streaming jobs."""
    for command, functions in {"report": REPORTS, "stream": STREAMS}.items():
        for name, function in functions.items():
            print(f"{command} {name:31}{function.__doc__.splitlines()[0]}")


def _run_report(args: argparse.Namespace) -> None:
    """Run one report on a folder of input tables."""
    _write_or_show(
        REPORTS[args.name](build_session(), args.data, **args.settings), args
    )


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job that incrementally updates <store>/<name> from the input tables."""
    path = f"{args.store}/{args.name}"
    _await_streams(
        [STREAMS[args.name](build_session(), args.data, path, **args.settings)], args
    )


def _build_store(args: argparse.Namespace) -> None:
    """Build or update the flight store from the delivered files."""
    store = FlightStore(
        build_session(), args.landing, args.store, args.strict, args.pass_over
    )
    store.build().show()


def _follow(args: argparse.Namespace) -> None:
    """Incrementally update an existing flight store as feed files arrive."""
    store = FlightStore(
        build_session(), args.landing, args.store, pass_over=args.pass_over
    )
    if args.notices is None:
        _await_streams(ingest.store_jobs(store), args)
        return
    events = stream_input(store.spark, args.notices, "storage_events")
    load_jobs = [
        ingest.notified_feed_load(
            store.stage(feed.name), events, _LANDING_FOLDERS[feed.name], target
        )
        for feed, target in store.raw.items()
    ]
    _await_streams([*load_jobs, ingest.position_inserts(store)], args)


def _stream_orders(args: argparse.Namespace) -> None:
    """Stream files from <landing>/orders and upsert the latest version of each order detail."""
    history = _open_order_history(args)
    stage = Stage(build_session(), f"{args.landing}/orders", pass_over=args.pass_over)
    load_job = None
    if args.notices is not None:
        events = stream_input(stage.spark, args.notices, "storage_events")
        load_job = ingest.notified_order_load(
            stage, events, _LANDING_FOLDERS["orders"], history
        )
    _await_streams(
        [ingest.order_upsert(stage, history, f"{args.store}/order_details", load_job)],
        args,
    )


def _show_load_status(args: argparse.Namespace) -> None:
    """Report each source's loaded, failed and pending files from its ledger and storage events."""
    store = _open_flight_store(args)
    targets = {feed.name: target for feed, target in store.raw.items()}
    directory = current_files(deciding_events(_read_storage_events(args)))
    status_dfs = [
        get_load_status(
            _LANDING_FOLDERS[source],
            target.ledger(),
            directory,
            whole_files=source == "orders",
        )
        for source, target in (targets | {"orders": _open_order_history(args)}).items()
        if target.records.version
    ]
    if not status_dfs:
        raise SystemExit(f"nothing has been loaded into {args.store}")
    _write_or_show(reduce(DataFrame.union, status_dfs), args)


def _reload_files(args: argparse.Namespace) -> None:
    """Reload feed files that the storage events report as overwritten."""
    _open_flight_store(args).reload_rewritten(_read_storage_events(args))


def _show_alert_checks(args: argparse.Namespace) -> None:
    """Show the checks recorded by the alert_monitor_run stream, newest first."""
    monitor = AlertMonitor(
        build_session(), f"{args.store}/alert_monitor_run", Alert(), []
    )
    _write_or_show(monitor.checks_between(args.since, args.until), args)


def _run_sql(args: argparse.Namespace) -> None:
    """Run Spark SQL on the flight store's views and tables."""
    store = _open_flight_store(args)
    store.publish_views(args.days)
    store.publish_tables(args.days)
    _write_or_show(store.spark.sql(args.statement), args)


def _purge_deleted_files(args: argparse.Namespace) -> None:
    """Purge positions loaded from files that the storage events report as deleted."""
    _open_flight_store(args).purge_withdrawn(_read_storage_events(args))


def _show_table(args: argparse.Namespace) -> None:
    """Show or export any stored table."""
    _write_or_show(Table(build_session(), args.table).read(), args)


def _recluster_table(args: argparse.Namespace) -> None:
    """Compact a stored table after many small writes and list its unused folders."""
    table = Table(build_session(), args.table)
    table.recluster()
    print(*table.unused_folders(), sep="\n")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *options: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    path_options = ("--landing", "--store")
    trigger_options = ("--once", "--every")
    add_command("list", _list_jobs)
    report = add_command("report", _run_report, "--data", "--out", "--set")
    report.add_argument("name", choices=REPORTS, metavar="name")
    stream = add_command(
        "stream", _run_stream, "--data", "--store", "--set", *trigger_options
    )
    stream.add_argument("name", choices=STREAMS, metavar="name")
    add_command("build", _build_store, *path_options, "--strict", "--skip-temporaries")
    add_command(
        "follow",
        _follow,
        *path_options,
        *trigger_options,
        "--notices",
        "--skip-temporaries",
    )
    add_command(
        "follow-orders",
        _stream_orders,
        *path_options,
        *trigger_options,
        "--notices",
        "--skip-temporaries",
    )
    add_command("status", _show_load_status, *path_options, "--data", "--out")
    add_command("reload", _reload_files, *path_options, "--data")
    add_command("checks", _show_alert_checks, "--store", "--since", "--until", "--out")
    add_command("sql", _run_sql, *path_options, "--days", "--out").add_argument(
        "statement"
    )
    add_command("purge", _purge_deleted_files, *path_options, "--data")
    add_command("show", _show_table, "--out").add_argument("table")
    add_command("recluster", _recluster_table).add_argument("table")
    return parser


def _open_flight_store(args: argparse.Namespace) -> FlightStore:
    return FlightStore(build_session(), args.landing, args.store)


def _open_order_history(args: argparse.Namespace) -> LoadTarget:
    return LoadTarget(build_session(), f"{args.store}/order_history")


def _read_storage_events(args: argparse.Namespace) -> DataFrame:
    return read_input(build_session(), args.data, "storage_events")


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=60)


def _await_streams(jobs: Sequence[StreamJob], args: argparse.Namespace) -> None:
    if args.once:
        for job in jobs:
            job.catch_up()
        return
    for job in jobs:
        job.start(args.every)
    build_session().streams.awaitAnyTermination()
