"""Command-line interface. Run `python -m viewledger --help` for usage."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from viewledger.entities import ENTITY_BY_NAME, LoadMode
from viewledger.jobs import discover_jobs, get_job_settings, takes_warehouse
from viewledger.operators.compaction import TARGET_MEGABYTES, compact
from viewledger.plans.dashboard.slices import Page, evaluate_page
from viewledger.plans.staging.exchange import export_tables, import_staging
from viewledger.plans.staging.incremental import load_table
from viewledger.plans.staging.legacy import load_legacy_files
from viewledger.plans.star.build import STAR_TABLES, read_star
from viewledger.session import build_session
from viewledger.sources.database import Database
from viewledger.sources.legacy_lake import LegacyLake, WriteLog
from viewledger.sources.warehouse import LAKE, STAGING, Warehouse, open_lake


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _build_database(options: argparse.Namespace) -> Database:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return Database(options.url, properties, options.connections)


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse `NAME=VALUE`, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _list_jobs(options: argparse.Namespace) -> None:
    jobs = discover_jobs()
    if options.job:
        print(inspect.getdoc(jobs[options.job]))
        for name, default in get_job_settings(jobs[options.job]).items():
            print(f"\n--set {name}={json.dumps(default)}")
    else:
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = dict(options.settings)
    if unknown_settings := job_kwargs.keys() - get_job_settings(job).keys():
        raise SystemExit(
            f"{options.job} has no setting {', '.join(sorted(unknown_settings))}."
        )
    for name, value in job_kwargs.items():
        if type(value) is not type(default := get_job_settings(job)[name]):
            raise SystemExit(f"{name} takes a value like {json.dumps(default)}.")
    if options.warehouse and not takes_warehouse(job):
        raise SystemExit(
            f"{options.job} stores nothing. To read a warehouse, pass it as --data."
        )
    if options.warehouse:
        job_kwargs["warehouse_dir"] = options.warehouse
    _write_or_show(job(build_session(), options.data, **job_kwargs), options)


def _run_load(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    entity = ENTITY_BY_NAME[options.table]
    mode = options.mode or entity.mode
    key_columns = options.key or (entity.key if mode == entity.mode else [entity.id])
    if options.old_layout:
        source = options.old_layout(warehouse.spark, options.data)
        (batch,) = load_legacy_files(
            warehouse, {entity.loaded_as(mode, key_columns): source}
        )
    else:
        lake = open_lake(warehouse.spark, options.data)
        batch = load_table(lake, warehouse, entity.name, key_columns, mode)
    print(
        f"{batch.entity.staging_name}: {batch.row_count} read, {batch.rejected_count} rejected"
    )


def _slice(options: argparse.Namespace) -> None:
    page = Page(options.axes, options.channels, options.dates, options.videos)
    _write_or_show(evaluate_page(read_star(_open_warehouse(options)), page), options)


def _run_export(options: argparse.Namespace) -> None:
    row_counts = export_tables(
        _open_warehouse(options),
        _build_database(options),
        options.tables or STAR_TABLES,
    )
    for name, count in row_counts.items():
        print(f"{name}: {count} rows")


def _run_import(options: argparse.Namespace) -> None:
    entities = [ENTITY_BY_NAME[name] for name in options.tables]
    import_staging(_build_database(options), _open_warehouse(options), entities)


def _run_compaction(options: argparse.Namespace) -> None:
    table = _open_warehouse(options).find(options.layer, options.table)
    print(
        f"{options.table}: {len(compact(table, options.megabytes << 20))} partitions compacted"
    )


def _list_superseded(options: argparse.Namespace) -> None:
    for folder in _open_warehouse(options).superseded_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder for the result as Parquet; default: print it"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    jdbc_args = argparse.ArgumentParser(add_help=False)
    jdbc_args.add_argument("--url", required=True, help="JDBC address")
    jdbc_args.add_argument(
        "--properties", type=Path, help="JSON file with user, password and so on"
    )
    jdbc_args.add_argument(
        "--connections", type=int, default=8, help="how many to open at once"
    )

    parser = argparse.ArgumentParser(
        prog="viewledger", description="Video channel analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler, summary, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    jobs = discover_jobs()
    list_parser = add_command(
        "list", _list_jobs, "list the jobs and reports, or describe one"
    )
    list_parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")

    run_parser = add_command("run", _run_job, "run a job or report", output_args)
    run_parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="a name that `list` shows"
    )
    run_parser.add_argument(
        "--data", required=True, help="crawl folder or, for most reports, a warehouse"
    )
    run_parser.add_argument(
        "--warehouse", help="folder of the stored tables; default: a scratch folder"
    )
    run_parser.add_argument(
        "--set",
        dest="settings",
        type=_parse_setting,
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
    )

    load_parser = add_command(
        "load", _run_load, "catch one staging table up with a lake", warehouse_args
    )
    load_parser.add_argument("table", choices=ENTITY_BY_NAME)
    load_parser.add_argument(
        "--data", required=True, help="crawl folder, warehouse or old lake"
    )
    for flag, source_cls, summary in (
        ("--old-layout", LegacyLake, "--data has one file per table and day"),
        ("--write-log", WriteLog, "--data is the table of writes to such a lake"),
    ):
        load_parser.add_argument(
            flag,
            dest="old_layout",
            action="store_const",
            const=source_cls,
            help=summary,
        )
    load_parser.add_argument("--key", nargs="+", help="default: the table's own key")
    load_parser.add_argument(
        "--mode", type=LoadMode, choices=LoadMode, help="default: the table's own"
    )

    slice_parser = add_command(
        "slice", _slice, "compute the dashboard's measures", warehouse_args, output_args
    )
    slice_parser.add_argument(
        "--axes", nargs="*", default=[], help="dimension columns to group by"
    )
    for dimension in ("channels", "dates", "videos"):
        slice_parser.add_argument(
            f"--{dimension}", help=f"SQL condition that selects {dimension}"
        )

    export_parser = add_command(
        "export",
        _run_export,
        "copy stored tables to a database",
        warehouse_args,
        jdbc_args,
    )
    export_parser.add_argument(
        "tables", nargs="*", help="staging tables or models; default: the star"
    )

    import_parser = add_command(
        "import",
        _run_import,
        "take staging tables over from a database",
        warehouse_args,
        jdbc_args,
    )
    import_parser.add_argument("tables", nargs="+", choices=ENTITY_BY_NAME)

    compact_parser = add_command(
        "compact", _run_compaction, "merge a table's small files", warehouse_args
    )
    compact_parser.add_argument("layer", choices=(LAKE, STAGING, "quarantine"))
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--megabytes", type=int, default=TARGET_MEGABYTES, help="size of a file"
    )

    add_command(
        "superseded",
        _list_superseded,
        "list the old table versions that may be expired",
        warehouse_args,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("viewledger").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)
