"""Command-line interface for running a named job or ad-hoc SQL on a folder of tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from nightledger.catalog import JOBS
from nightledger.schema import TABLES
from nightledger.session import build_session
from nightledger.sources.csv_files import read_csv, write_csv
from nightledger.sources.delivery_files import read_delivery
from nightledger.sources.files import Folder
from nightledger.sources.store import TableStore
from nightledger.sources.tables import Source, read_tables, register_views
from nightledger.sources.warehouse import read_warehouse

# Command-line parsers for job parameters, keyed by type annotation.
_PARSERS = {int: int, float: float, str: str, str | None: str, date: date.fromisoformat}


def sql(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Run a Spark SQL statement with the source tables registered as views."""
    register_views(spark, source)
    return spark.sql(statement)


def _csv_tables(spark: SparkSession, folder: str) -> Source:
    files = Folder(spark, folder)
    return {
        name: read_csv(spark, f"{folder}/{name}.csv", table.ddl, line_end=None)
        for name, table in TABLES.items()
        if files.has(f"{name}.csv")
    }


def _delivery(spark: SparkSession, folder: str) -> Source:
    """Raw files, with the expected counts in the folder's ``manifest.csv`` if it has one."""
    manifest = None
    if Folder(spark, folder).has("manifest.csv"):
        schema = "path string, expected_rows bigint"
        manifest = read_csv(spark, f"{folder}/manifest.csv", schema, line_end=None)
    return {"import_lines": read_delivery(spark, folder, manifest)}


_SOURCES: dict[str, Callable[[SparkSession, str], Source]] = {
    "parquet": lambda _spark, folder: folder,
    "csv": _csv_tables,
    "delivery": _delivery,
    "store": TableStore,
    "warehouse": read_warehouse,
}


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "source", help="the folder or catalog database that holds the input"
    )
    common.add_argument(
        "--format", choices=_SOURCES, default="parquet", help="what it holds"
    )
    common.add_argument(
        "--updates", metavar="STORE", help="a store whose tables take precedence"
    )
    common.add_argument(
        "--save-csv", metavar="FOLDER", help="write the result to a new folder"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    parser = argparse.ArgumentParser(prog="nightledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in [*(job for group in JOBS.values() for job in group), sql]:
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__,
            parents=[common],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        job_parser.set_defaults(job=job)
        annotations = get_type_hints(job)
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
            if annotations[name] in _PARSERS:
                is_required = parameter.default is parameter.empty
                job_parser.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=_PARSERS[annotations[name]],
                    default=argparse.SUPPRESS,
                    required=is_required,
                    help=None if is_required else f"default: {parameter.default}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv`` and show or save its result."""
    options = vars(_build_parser().parse_args(argv))
    job, output_dir, num_rows = (
        options.pop(name) for name in ("job", "save_csv", "rows")
    )
    spark = SparkSession.getActiveSession() or build_session()
    source = _SOURCES[options.pop("format")](spark, options.pop("source"))
    if updates_path := options.pop("updates"):
        source = {**read_tables(spark, source), **TableStore(spark, updates_path)}
    result = job(spark, source, **options)
    if output_dir:
        write_csv(result, output_dir)
    else:
        result.show(num_rows, truncate=False)
