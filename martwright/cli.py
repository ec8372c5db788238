"""Run any job, audit, report or model of the library from the command line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from martwright.model.warehouse import CANCELLED, Source, open_warehouse
from martwright.session import build_session
from martwright.sources.store import TableStore
from martwright.streaming.runner import Pace

Jobs = dict[str, Callable[..., DataFrame]]

JOB_PACKAGES = (
    "sources",
    "plans",
    "audits",
    "reports",
    "analytics",
    "streaming",
    "learning",
)
# Jobs in these modules only read the warehouse, so they can run on a filtered view of it.
ANALYSIS_MODULES = (
    "martwright.reports",
    "martwright.analytics",
    "martwright.learning",
    "martwright.plans.publish",
    __name__,
)

# Option parsers keyed by parameter type annotation. All other types are parsed as JSON.
OPTION_PARSERS = {
    str: str,
    str | None: str,
    date: date.fromisoformat,
    Decimal: Decimal,
    Sequence[str]: lambda text: text.split(","),
    Pace: lambda text: Pace(**json.loads(text)),
}


def show(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Show a stored table, such as a published report or a quarantine table."""
    return TableStore(spark, source).read(table)


def sql(spark: SparkSession, source: Source, query: str) -> DataFrame:
    """Run a Spark SQL query over the seven modelled tables."""
    open_warehouse(spark, source).create_views()
    return spark.sql(query)


def discover_jobs() -> Jobs:
    """Return all jobs defined in ``JOB_PACKAGES``, keyed by name."""
    jobs = {}
    for package in (
        importlib.import_module(f"martwright.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return a module's public functions that take ``spark`` and ``source`` first and return a DataFrame."""
    return {
        name: member
        for name, member in vars(module).items()
        if _is_job(member, module.__name__)
    }


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run a job from ``offered`` (default: all warehouse jobs) and print its result or write it as Parquet."""
    options = vars(
        _build_parser(
            offered or {**discover_jobs(), "show": show, "sql": sql}
        ).parse_args(argv)
    )
    job, num_rows, master, output_path = map(
        options.pop, ("job", "rows", "master", "output")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    spark = build_session(master)
    if "open_cancelled" in options:
        filters = {
            name: options.pop(f"open_{name}")
            for name in ("cancelled", "first_day", "last_day")
        }
        options["source"] = open_warehouse(spark, options["source"], **filters)
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


def _build_parser(offered: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                converter = OPTION_PARSERS.get(parameter.annotation, json.loads)
                subparser.add_argument(
                    flag,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        if (
            job.__module__.startswith(ANALYSIS_MODULES)
            and parameters[0].annotation == Source
        ):
            _add_warehouse_options(subparser)
        subparser.add_argument(
            "--rows",
            type=int,
            default=50,
            help="rows of the result to print (default: 50)",
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet, instead of printing it",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets one"
        )
    return parser


def _add_warehouse_options(subparser: argparse.ArgumentParser) -> None:
    for bound in ("first", "last"):
        help_text = f"the {bound} purchase day to cover"
        converter = OPTION_PARSERS[date]
        subparser.add_argument(
            f"--{bound}-day",
            dest=f"open_{bound}_day",
            type=converter,
            metavar="DAY",
            help=help_text,
        )
    subparser.add_argument(
        "--cancelled",
        dest="open_cancelled",
        type=OPTION_PARSERS[Sequence[str]],
        default=CANCELLED,
        metavar="STATUSES",
        help="the statuses that are not sales, separated by commas (default: cancelled)",
    )
