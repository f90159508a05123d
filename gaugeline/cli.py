"""Submit jobs from the command line. The exit status is 1 if any file or archive had an error."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pandas import Timedelta
from pyspark.sql import DataFrame, SparkSession

from gaugeline import __version__
from gaugeline.plans.archives import load_spool
from gaugeline.plans.directories import backfill_landing, load_landing, validate_landing
from gaugeline.plans.exports import SeriesExport
from gaugeline.plans.maintenance import (
    audit_nulls,
    merge_sites,
    find_duplicate_sites,
    repartition,
)
from gaugeline.plans.packing import archive_landing, pack_landing, pack_spool
from gaugeline.schemas import SYNC, UPSERT
from gaugeline.session import build_session
from gaugeline.sources.database import Database
from gaugeline.sources.database_store import DatabaseStore
from gaugeline.sources.parquet_store import ParquetStore
from gaugeline.sources.spool import stream_spool
from gaugeline.sources.store import Store
from gaugeline.sources.tables import stream_with_schema, write_table
from gaugeline.streaming.archives import ArchiveIngest, QueueWorker
from gaugeline.streaming.job import Source, StreamingJob
from gaugeline.workspace import materialize, scratch_scope

MAX_ERRORS_SHOWN = 50


def _store(spark: SparkSession, args: argparse.Namespace) -> Store:
    if args.database:
        return DatabaseStore(
            Database(spark, **json.loads(args.database.read_text())), args.store
        )
    return ParquetStore(spark, args.store)


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate CSV files and their sidecars, without a store."""
    return validate_landing(spark, args.landing)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load folders in name order, each up to its first invalid file."""
    return load_landing(
        _store(spark, args),
        args.landing,
        SYNC if args.delete_first else UPSERT,
        args.dry_run,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert every valid file and quarantine the rest."""
    return backfill_landing(_store(spark, args), args.landing)


def _load_archives(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load all archives from a spool in one run."""
    return load_spool(_store(spark, args), args.spool)


def _run_stream(
    job: StreamingJob, source: Source, trigger_interval: str | None
) -> None:
    if trigger_interval is None:
        job.drain(source)
    else:
        job.run(source, Timedelta(trigger_interval).to_pytimedelta())


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load archives as they land in a spool."""
    job = ArchiveIngest(_store(spark, args), args.progress)
    _run_stream(job, stream_spool(spark, args.spool), args.every)
    return job.outcomes()


def _consume_queue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the archives referenced by recorded queue polls."""
    job = QueueWorker(_store(spark, args), args.spool, args.progress)
    _run_stream(job, stream_with_schema(spark, args.polls, "queue_polls"), args.every)


def _pack_landing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add newly landed files to a Parquet table."""
    print(f"{pack_landing(spark, args.landing, args.to)} files packed")


def _pack_spool(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new archives to a Parquet table."""
    print(f"{pack_spool(spark, args.spool, args.to)} archives packed")


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack each folder into an archive in a new spool."""
    keys = archive_landing(
        spark, args.landing, args.to, SYNC if args.delete_first else UPSERT
    )
    print(f"{keys.count()} archives written")


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every series as a CSV file and a sidecar."""
    export = SeriesExport(_store(spark, args).snapshot())
    print(f"{export.write(args.to)} files written")


def _merge_sites(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge duplicate sites whose IDs differ only in case or padding into the original site."""
    store = _store(spark, args)
    print(
        f"{merge_sites(store, find_duplicate_sites(store.snapshot().sites)).count()} sites merged"
    )


def _audit_nulls(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check every column of a store for nulls."""
    return audit_nulls(_store(spark, args).snapshot()).selectExpr(
        "*", "IF(null_rows > 0, 'has_null', 'ok') AS code"
    )


def _repartition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repartition the observations based on their current size."""
    repartition(_store(spark, args))


def _add_landing_options(command: argparse.ArgumentParser) -> None:
    group = command.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--folder",
        dest="landing",
        action="append",
        help="a folder that is one batch; may be repeated",
    )
    group.add_argument(
        "--landing",
        help="a folder of such folders, or a .parquet table of landed files",
    )


def _add_store_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--store",
        required=True,
        help="the store's folder; with --database, only for reports",
    )
    command.add_argument(
        "--database", type=Path, help="a JSON file with the settings of a JDBC database"
    )


def _add_spool_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--spool",
        required=True,
        help="a bucket or folder of archives, or a .parquet table",
    )


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--progress", required=True, help="the folder in which progress is recorded"
    )
    command.add_argument(
        "--every",
        help="keep running, and look for input this often, such as '1 minute'",
    )


def _add_packing_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--to", required=True, help="the table, whose name ends in .parquet"
    )


def _add_report_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--report", help="a new path to which the whole report is written as Parquet"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugeline", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, job, *option_groups) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("validate", _validate, _add_landing_options, _add_report_options)
    load = add_command(
        "load", _load, _add_landing_options, _add_store_options, _add_report_options
    )
    load.add_argument(
        "--delete-first",
        action="store_true",
        help="sync: replace all rows of each site and type",
    )
    load.add_argument(
        "--dry-run", action="store_true", help="check files and IDs, and change nothing"
    )
    add_command(
        "backfill",
        _backfill,
        _add_landing_options,
        _add_store_options,
        _add_report_options,
    )
    add_command(
        "load-archives",
        _load_archives,
        _add_spool_options,
        _add_store_options,
        _add_report_options,
    )
    add_command(
        "ingest",
        _ingest,
        _add_spool_options,
        _add_store_options,
        _add_stream_options,
        _add_report_options,
    )
    queue = add_command(
        "follow-queue",
        _consume_queue,
        _add_spool_options,
        _add_store_options,
        _add_stream_options,
    )
    queue.add_argument(
        "--polls",
        required=True,
        help="the folder to which polls are added as Parquet files",
    )
    add_command(
        "pack-landing", _pack_landing, _add_landing_options, _add_packing_options
    )
    add_command("pack-spool", _pack_spool, _add_spool_options, _add_packing_options)
    export = add_command("export", _export, _add_store_options)
    export.add_argument("--to", required=True, help="a folder that does not exist yet")
    archive = add_command("archive", _archive, _add_landing_options)
    archive.add_argument(
        "--to", required=True, help="a spool folder that does not exist yet"
    )
    archive.add_argument(
        "--delete-first",
        action="store_true",
        help="name the archives so that they are synced",
    )
    add_command("merge-sites", _merge_sites, _add_store_options)
    add_command("audit-nulls", _audit_nulls, _add_store_options, _add_report_options)
    add_command("repartition", _repartition, _add_store_options)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gaugeline").setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope(spark):
        report = args.job(spark, args)
        if report is None:
            return 0
        report = (
            write_table(report, args.report) if args.report else materialize(report)
        )
        errors = report.where("code != 'ok'").drop("file_text")
        error_count = errors.count()
        print(f"{report.count()} reported, {error_count} with a fault")
        if error_count:
            errors.orderBy(*errors.columns).show(MAX_ERRORS_SHOWN, truncate=False)
        return 1 if error_count else 0
