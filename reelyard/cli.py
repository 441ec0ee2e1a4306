"""Command-line interface. Run ``python -m reelyard --help`` for usage."""

import argparse
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelyard.enrichment.crawl import as_fetches, crawl, movie_urls, worklist
from reelyard.enrichment.wiki import enrich_stored_top
from reelyard.filesystem import HadoopFolder
from reelyard.functions.text import DUMP_TITLE_PREFIX, SITE
from reelyard.jobs import get_jobs_by_name, get_job_summary, accepts_warehouse
from reelyard.plans.ingest import delivered_records
from reelyard.plans.load import load_catalog, load_catalog_offline
from reelyard.plans.model import publish_model
from reelyard.plans.movies import movies_with_valid_id
from reelyard.plans.publishing import MODEL_KEYS, VIOLATIONS_TABLE
from reelyard.plans.staging import stage_records
from reelyard.revisions.refresh import apply_delivery
from reelyard.schemas import INPUT_TABLES
from reelyard.scratch import materialize
from reelyard.session import build_session
from reelyard.sinks.database import SqlDatabase
from reelyard.sinks.warehouse import Namespace, Warehouse
from reelyard.sources.landing import read_landing
from reelyard.sources.plain_files import READERS
from reelyard.sources.tables import read_table, table_path
from reelyard.sources.web import HttpFetcher

# Read credentials from environment variables to keep them out of process listings.
CREDENTIAL_VARIABLES = {
    "user": "REELYARD_JDBC_USER",
    "password": "REELYARD_JDBC_PASSWORD",
}

_DATA_HELP = "the folder with the input tables"
_WAREHOUSE_HELP = "the root folder of the stored tables"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a load fails validation."""
    parser = argparse.ArgumentParser(
        prog="reelyard", description="Load, check and enrich a film catalog on Spark."
    )
    commands = parser.add_subparsers(required=True)
    for add_command in (
        _add_load_parser,
        _add_stage_parsers,
        _add_import_parser,
        _add_crawl_parser,
        _add_run_parser,
        _add_list_parser,
        _add_tables_parser,
    ):
        add_command(commands)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    return options.command(options)


def _add_load_parser(commands) -> None:
    parser = commands.add_parser("load", help="load a landing folder into a warehouse")
    parser.add_argument("landing", help="the folder with the delivered archives")
    parser.add_argument("warehouse", help=_WAREHOUSE_HELP)
    parser.add_argument(
        "--run-id",
        help="names this delivery; a load started again under it skips finished stages",
    )
    parser.add_argument(
        "--jdbc-url", help="also copy the staging and live tables to this SQL database"
    )
    parser.add_argument(
        "--register-views",
        action="store_true",
        help="point views in Spark's catalog at the tables",
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--fetches",
        help="enrich from this Parquet log of fetches, not from the delivered dumps",
    )
    source_group.add_argument(
        "--crawl",
        type=float,
        metavar="RATE",
        help="enrich by crawling at RATE requests per second",
    )
    parser.add_argument(
        "--site", default=SITE, help="the encyclopedia's address (default: %(default)s)"
    )
    parser.add_argument(
        "--title-prefix",
        default=DUMP_TITLE_PREFIX,
        help="what the dumps put before each title",
    )
    parser.set_defaults(command=_handle_load)


def _handle_load(options: argparse.Namespace) -> int:
    spark = build_session("reelyard load")
    warehouse = Warehouse(spark, options.warehouse, options.run_id)
    if options.fetches:
        fetches = _read_with_schema(spark, "page_fetches", options.fetches)
        model = load_catalog(options.landing, warehouse, fetches, options.site)
    elif options.crawl:
        model = load_catalog(
            options.landing, warehouse, HttpFetcher(options.crawl), options.site
        )
    else:
        model = load_catalog_offline(options.landing, warehouse, options.title_prefix)

    if model is warehouse.refused:
        return _print_load_summary(model)
    if options.register_views:
        warehouse.register_views()
    if options.jdbc_url:
        credentials = {
            key: os.environ[env_var]
            for key, env_var in CREDENTIAL_VARIABLES.items()
            if env_var in os.environ
        }
        database = SqlDatabase(spark, options.jdbc_url, credentials)
        database.copy_namespace(warehouse.loading)
        database.copy_namespace(warehouse.live, MODEL_KEYS)
    return _print_load_summary(model)


def _print_load_summary(namespace: Namespace) -> int:
    if namespace is namespace.warehouse.refused:
        namespace.warehouse.audit.read(VIOLATIONS_TABLE).show(truncate=False)
        return 1
    _print_row_counts(namespace)
    return 0


def _add_stage_parsers(commands) -> None:
    stage_parser = commands.add_parser(
        "stage", help="only replace the staging tables from a landing folder"
    )
    stage_parser.add_argument("landing", help="the folder with the delivered archives")
    build_parser = commands.add_parser(
        "build", help="only build and publish the model from the staging tables"
    )
    enrich_parser = commands.add_parser(
        "enrich", help="only enrich the stored top 1000"
    )
    refresh_parser = commands.add_parser(
        "refresh", help="apply a delivery of revisions to the published model"
    )
    refresh_parser.add_argument("revisions", help="the delivery as a Parquet table")
    for parser, handler in (
        (stage_parser, _handle_stage),
        (build_parser, _handle_build),
        (enrich_parser, _handle_enrich),
        (refresh_parser, _handle_refresh),
    ):
        parser.add_argument("warehouse", help=_WAREHOUSE_HELP)
        parser.set_defaults(command=handler)
    for parser in (enrich_parser, refresh_parser):
        parser.add_argument(
            "--fetches", required=True, help="the Parquet log of fetches to enrich from"
        )
        parser.add_argument(
            "--site",
            default=SITE,
            help="the encyclopedia's address (default: %(default)s)",
        )


def _handle_stage(options: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session("reelyard stage"), options.warehouse)
    stage_records(
        delivered_records(read_landing(warehouse.spark, options.landing), warehouse),
        warehouse,
    )
    return _print_load_summary(warehouse.loading)


def _handle_build(options: argparse.Namespace) -> int:
    return _print_load_summary(
        publish_model(Warehouse(build_session("reelyard build"), options.warehouse))
    )


def _handle_enrich(options: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session("reelyard enrich"), options.warehouse)
    enrich_stored_top(
        warehouse,
        _read_with_schema(warehouse.spark, "page_fetches", options.fetches),
        options.site,
    )
    return _print_load_summary(warehouse.live)


def _handle_refresh(options: argparse.Namespace) -> int:
    spark = build_session("reelyard refresh")
    revisions = _read_with_schema(spark, "movie_revisions", options.revisions)
    fetches = _read_with_schema(spark, "page_fetches", options.fetches)
    return _print_load_summary(
        apply_delivery(
            revisions, Warehouse(spark, options.warehouse), fetches, options.site
        )
    )


def _read_with_schema(spark: SparkSession, table: str, location: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[table]).parquet(location)


def _add_import_parser(commands) -> None:
    parser = commands.add_parser(
        "import", help="make an input table from plain CSV or XML files"
    )
    parser.add_argument(
        "table", choices=READERS, help="the table to make, which must not exist yet"
    )
    parser.add_argument("files", help="a file, a folder or a glob")
    parser.add_argument("data", help=_DATA_HELP)
    parser.set_defaults(command=_handle_import)


def _handle_import(options: argparse.Namespace) -> int:
    df = READERS[options.table](build_session("reelyard import"), options.files)
    df.write.parquet(table_path(options.data, options.table))
    return 0


def _add_crawl_parser(commands) -> None:
    parser = commands.add_parser(
        "crawl", help="fetch the movies' new, failed and stale pages into page_fetches"
    )
    parser.add_argument("data", help=_DATA_HELP)
    parser.add_argument("warehouse", help=_WAREHOUSE_HELP)
    parser.add_argument(
        "--rate",
        type=float,
        required=True,
        help="requests per second, for the whole cluster",
    )
    parser.add_argument(
        "--site", default=SITE, help="the encyclopedia's address (default: %(default)s)"
    )
    parser.add_argument(
        "--waves",
        type=int,
        default=1,
        help="store the answers this many times in each pass",
    )
    parser.add_argument(
        "--run-id",
        help="names this crawl; one started again under it skips the stored waves",
    )
    parser.set_defaults(command=_handle_crawl)


def _handle_crawl(options: argparse.Namespace) -> int:
    spark = build_session("reelyard crawl")
    movies = movies_with_valid_id(read_table(spark, options.data, "movie_records"))
    fetch_log_path = table_path(options.data, "page_fetches")
    if HadoopFolder(spark, fetch_log_path).exists():
        urls = worklist(
            movies, read_table(spark, options.data, "page_fetches"), options.site
        )
    else:
        urls = movie_urls(movies, options.site)
    warehouse = Warehouse(spark, options.warehouse, options.run_id)
    responses = crawl(
        materialize(urls), HttpFetcher(options.rate), warehouse, waves=options.waves
    )
    as_fetches(responses).write.parquet(fetch_log_path, mode="append")
    return 0


def _add_run_parser(commands) -> None:
    parser = commands.add_parser("run", help="run one job on a folder of input tables")
    parser.add_argument(
        "job",
        choices=get_jobs_by_name(),
        metavar="job",
        help="one of the names that list prints",
    )
    parser.add_argument("data", help=_DATA_HELP)
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    parser.add_argument(
        "--warehouse", help="where the job keeps its tables, and a stream its progress"
    )
    parser.set_defaults(command=_handle_run)


def _handle_run(options: argparse.Namespace) -> int:
    job = get_jobs_by_name()[options.job]
    if options.warehouse and not accepts_warehouse(job):
        raise SystemExit(f"The job {options.job} takes no warehouse")
    spark = build_session(f"reelyard {options.job}")
    job_kwargs = (
        {"warehouse": Warehouse(spark, options.warehouse)} if options.warehouse else {}
    )
    result = job(spark, options.data, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
    return 0


def _add_list_parser(commands) -> None:
    commands.add_parser("list", help="name the jobs that run accepts").set_defaults(
        command=_handle_list
    )


def _handle_list(_: argparse.Namespace) -> int:
    for name, job in get_jobs_by_name().items():
        print(f"{name:32}{get_job_summary(job)}")
    return 0


def _add_tables_parser(commands) -> None:
    parser = commands.add_parser(
        "tables", help="show the current tables of a warehouse"
    )
    parser.add_argument("warehouse", help=_WAREHOUSE_HELP)
    parser.add_argument(
        "--unused",
        action="store_true",
        help="show the folders of all other table versions instead",
    )
    parser.set_defaults(command=_handle_tables)


def _handle_tables(options: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session("reelyard tables"), options.warehouse)
    if options.unused:
        for folder in warehouse.unused_folders():
            print(folder)
    else:
        for namespace in warehouse.namespaces:
            _print_row_counts(namespace)
    return 0


def _print_row_counts(namespace: Namespace) -> None:
    for table, version in namespace.tables().items():
        print(f"{namespace.name}.{table}: {version.rows} rows")
