"""Cross-check a roster against administrative registries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession

from cotejo.catalog import CODE_PAGE, PACKAGE
from cotejo.jobs import bundle, deliveries, headcounts, loading, submission, upload
from cotejo.reports import discover_reports
from cotejo.rules import CURRENT_LIMITS, LEGACY_LIMITS, Limits
from cotejo.session import build_session
from cotejo.sinks.database import Database
from cotejo.sinks.store import Store, replace
from cotejo.sources.delivery import StoredDelivery, read_table
from cotejo.sources.files import read_files
from cotejo.streaming import archives, records
from cotejo.streaming.runner import StreamConfig

_ARGUMENT_HELP = {
    "archives": "a folder of .tar.gz deliveries, or one such file",
    "input": "a folder of Parquet input tables",
    "landing": "the folder that new files arrive in",
    "output": "the folder that holds the published datasets",
}


def _get_limits_kwargs(args: argparse.Namespace) -> dict[str, Limits]:
    """Return the ``limits`` keyword argument, or an empty dict for commands without limits."""
    if "income" not in args:
        return {}
    return {"limits": Limits(*(getattr(args, field.name) for field in fields(Limits)))}


def _run_on_archives(job: Callable, store: Store, args: argparse.Namespace) -> None:
    active_list_kwargs = (
        {"active_lists": args.active_lists} if "active_lists" in args else {}
    )
    job(args.archives, store, **_get_limits_kwargs(args), **active_list_kwargs)


def _run_on_offices(job: Callable, store: Store, args: argparse.Namespace) -> None:
    tables = (
        read_table(store.spark, args.input, name)
        for name in ("paquetes", "cuits_oficinas")
    )
    job(args.archives, *tables, store)


def _run_on_input(job: Callable, store: Store, args: argparse.Namespace) -> None:
    job(args.input, store, **_get_limits_kwargs(args))


def _run_on_table(
    job: Callable, store: Store, args: argparse.Namespace, table: str
) -> None:
    job(read_table(store.spark, args.input, table), store)


def _run_on_archive_rows(job: Callable, store: Store, args: argparse.Namespace) -> None:
    job(read_files(store.spark, args.archives, PACKAGE), store)


def _run_on_landing(job: Callable, store: Store, args: argparse.Namespace) -> None:
    delivery_kwargs = (
        {"delivery": StoredDelivery(store.spark, args.input)} if "input" in args else {}
    )
    stream_config = StreamConfig(args.every, state_partitions=args.state_partitions)
    job(
        args.landing,
        store,
        pace=stream_config,
        **delivery_kwargs,
        **_get_limits_kwargs(args),
    ).awaitTermination()


_run_on_packages = partial(_run_on_table, table="paquetes")
_run_on_roster = partial(_run_on_table, table="b00")
_run_on_employment = partial(_run_on_table, table="empleo_dependiente")

# Maps each command to (job, runner, input argument names, default limits or None).
_JOBS = {
    "evaluate": (deliveries.evaluate, _run_on_archives, ["archives"], CURRENT_LIMITS),
    "by-header": (
        deliveries.evaluate_by_header,
        _run_on_archives,
        ["archives"],
        CURRENT_LIMITS,
    ),
    "cover-active": (
        deliveries.cover_active,
        _run_on_offices,
        ["archives", "input"],
        None,
    ),
    "summarize": (deliveries.summarize, _run_on_archives, ["archives"], LEGACY_LIMITS),
    "legacy": (
        deliveries.evaluate_first_records,
        _run_on_archives,
        ["archives"],
        CURRENT_LIMITS,
    ),
    "dump": (deliveries.dump_tables, _run_on_archives, ["archives"], None),
    "quarantine": (deliveries.quarantine, _run_on_archives, ["archives"], None),
    "merge-layouts": (
        deliveries.merge_vehicle_layouts,
        _run_on_archives,
        ["archives"],
        None,
    ),
    "load": (loading.load_archives, _run_on_archive_rows, ["archives"], None),
    "bundle": (bundle.publish_reports, _run_on_input, ["input"], CURRENT_LIMITS),
    "export-coverage": (bundle.export_coverage, _run_on_input, ["input"], None),
    "export-forms": (submission.export_forms, _run_on_roster, ["input"], None),
    "sketch": (headcounts.update_sketches, _run_on_input, ["input"], None),
    "refresh-offices": (loading.refresh_offices, _run_on_packages, ["input"], None),
    "merge-identities": (loading.merge_identities, _run_on_packages, ["input"], None),
    "merge-jobs": (loading.merge_job_records, _run_on_employment, ["input"], None),
    "watch-archives": (
        archives.watch_archives,
        _run_on_landing,
        ["landing"],
        CURRENT_LIMITS,
    ),
    "watch-jobs": (
        records.watch_jobs,
        _run_on_landing,
        ["landing", "input"],
        CURRENT_LIMITS,
    ),
    "watch-vehicles": (
        records.watch_vehicles,
        _run_on_landing,
        ["landing", "input"],
        CURRENT_LIMITS,
    ),
    "watch-benefits": (
        records.watch_benefits,
        _run_on_landing,
        ["landing", "input"],
        None,
    ),
    "watch-deaths": (records.watch_deaths, _run_on_landing, ["landing"], None),
}


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def _print_datasets(store: Store) -> None:
    for name in store.datasets:
        print(name, *store.paths(name), sep="\t")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, runner, *_ = _JOBS[args.command]
    store = Store(spark, args.output)
    runner(
        partial(job, code_page=args.code_page) if "code_page" in args else job,
        store,
        args,
    )
    _print_datasets(store)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish one of the named reports."""
    store = Store(spark, args.output)
    report_df = discover_reports()[args.name](spark, args.input)
    store.commit({args.name: replace(report_df, as_tsv=args.tsv)})
    _print_datasets(store)


def _run_upload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upload the tables of each archive to the database at spark.cotejo.jdbc.url."""
    url = spark.conf.get(upload.JDBC_URL_CONFIG_KEY, None)
    if not url:
        raise SystemExit(
            f"set {upload.JDBC_URL_CONFIG_KEY} to the JDBC URL of the database"
        )
    upload.upload(args.archives, Database(spark, url), args.code_page)


def _run_show(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the datasets in an output folder with their paths, or show the first rows of one."""
    store = Store(spark, args.output)
    if args.dataset:
        store.read(args.dataset).show(truncate=False)
    else:
        _print_datasets(store)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact each dataset in an output folder into a single plain directory."""
    store = Store(spark, args.output)
    store.compact()
    _print_datasets(store)


def _add_limit_arguments(parser: argparse.ArgumentParser, defaults: Limits) -> None:
    limits_group = parser.add_argument_group("limits")
    limits_group.add_argument(
        "--income", type=float, help="highest allowed amount (%(default)s)"
    )
    limits_group.add_argument(
        "--vehicles", type=int, help="most vehicles allowed (%(default)s)"
    )
    limits_group.add_argument(
        "--properties", type=int, help="most properties allowed (%(default)s)"
    )
    limits_group.add_argument(
        "--domestic-service-base",
        type=int,
        help="source code of domestic service (%(default)s)",
    )
    parser.set_defaults(**vars(defaults))


def _add_code_page_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--code-page", default=CODE_PAGE, help="of the text files (%(default)s)"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cotejo", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_source: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(help_source),
            description=_get_docstring_summary(help_source),
        )
        for argument in arguments:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        subparser.set_defaults(run=handler)
        return subparser

    for name, (job, _, input_args, limits) in _JOBS.items():
        subparser = add_command(name, _run_job, job, *input_args, "output")
        if limits:
            _add_limit_arguments(subparser, limits)
        if "code_page" in inspect.signature(job).parameters:
            _add_code_page_argument(subparser)
        if job is deliveries.summarize:
            subparser.add_argument(
                "--active-lists", help="a file or folder of active tax ids"
            )
        if "landing" in input_args:
            subparser.add_argument(
                "--every", help="keep running, at an interval such as '5 minutes'"
            )
            subparser.add_argument(
                "--state-partitions", type=int, help="fixed by the first run"
            )

    report_parser = add_command("report", _run_report, _run_report)
    report_parser.add_argument(
        "name", choices=discover_reports(), metavar="name", help="see 'cotejo list'"
    )
    for argument in ("input", "output"):
        report_parser.add_argument(argument, help=_ARGUMENT_HELP[argument])
    report_parser.add_argument(
        "--tsv", action="store_true", help="write tab-separated text"
    )
    _add_code_page_argument(add_command("upload", _run_upload, _run_upload, "archives"))
    add_command("show", _run_show, _run_show, "output").add_argument(
        "dataset", nargs="?"
    )
    add_command("compact", _run_compact, _run_compact, "output")
    subparsers.add_parser("list", help="List the named reports.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, report in sorted(discover_reports().items()):
            print(f"{name}\t{_get_docstring_summary(report)}")
    else:
        args.run(build_session(), args)
