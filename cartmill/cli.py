"""Command-line interface: `list`, `query`, `register`, `superseded`, and one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartmill.errors import CartmillError
from cartmill.job_list import PACKAGES, Job, all_jobs, jobs_of, summary
from cartmill.schemas import WAREHOUSE_TABLES
from cartmill.session import build_session
from cartmill.storage.warehouse import Warehouse
from cartmill.streaming.feed import AVAILABLE_NOW, TriggerConfig

log = logging.getLogger(__name__)

# argparse settings per job parameter. The flag is the hyphenated name: --source-dir for source_dir.
_FLAGS = {
    "source_dir": {"required": True, "help": "folder of the input tables"},
    "output_dir": {"required": True, "help": "folder of the lake and the warehouse"},
    "sql": {"required": True, "help": "a query in Spark SQL"},
    "database": {"required": True, "help": "a database of Spark's catalog"},
    "strict": {
        "action": "store_true",
        "help": "fail on bad data instead of setting it aside",
    },
    "require_keys": {
        "action": "store_true",
        "help": "fail if the source lacks keys that matter",
    },
    "batches": {"type": int, "help": "into how many batches the records are cut"},
    "run_id": {"help": "name of the run; give it again to resume"},
    "min_price": {"type": float, "help": "only products priced above this are kept"},
    "count": {"type": int, "help": "length of each list"},
    "min_gain": {"type": float, "help": "what a rule must add to a product's chance"},
    "min_baskets": {"type": int, "help": "carts that must bear a rule out"},
    "min_examples": {
        "type": int,
        "help": "buyers of each outcome that it takes to fit a model",
    },
    "seed": {"type": int, "help": "the same seed draws the same sample"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first UTC day that is not learned from",
    },
    "jdbc_url": {"help": "the database to publish to"},
    "jdbc_options": {
        "type": lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
        "help": "JSON file of Spark's JDBC options, such as user and password",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command and return the exit status."""
    options = vars(_parser().parse_args(argv))
    name = options.pop("job")
    if name == "list":
        print(_format_job_list())
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartmill").setLevel(logging.INFO)
    spark = build_session(options.pop("master", None))
    result_dir = options.pop("result", None)
    if trigger_options := {
        key: options.pop(key) for key in vars(AVAILABLE_NOW) if key in options
    }:
        options["pace"] = TriggerConfig(**trigger_options)
    try:
        result = _commands()[name](spark, **options)
    except CartmillError as error:
        log.error("%s failed: %s", name, error)
        return 1
    except KeyboardInterrupt:
        log.info("%s was stopped; what it had published stays", name)
        return 130
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=name != "superseded" and 40)
    return 0


def query(spark: SparkSession, source_dir: str, sql: str) -> DataFrame:
    """Run SQL against the base and derived tables published in `source_dir`."""
    warehouse = Warehouse.at(spark, source_dir)
    for table in filter(warehouse.has, WAREHOUSE_TABLES):
        warehouse.read(table).createOrReplaceTempView(table.name)
    return spark.sql(sql)


def register(spark: SparkSession, source_dir: str, database: str) -> DataFrame:
    """Register the tables published in `source_dir` in the Spark catalog for other tools to query.

    Run this after each refresh to point the catalog at the new table versions.
    """
    warehouse = Warehouse.at(spark, source_dir)
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    for table in filter(warehouse.has, WAREHOUSE_TABLES):
        warehouse.register(table, database)
    return spark.sql("SHOW TABLES IN IDENTIFIER(?)", [database])


def superseded(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the directories in `source_dir` whose tables were replaced by a later refresh.

    They can be deleted once no readers are using them.
    """
    writes = Warehouse.at(spark, source_dir).list_writes(WAREHOUSE_TABLES)
    return writes.where("superseded").drop("superseded")


def _commands() -> dict[str, Job]:
    return {
        "query": query,
        "register": register,
        "superseded": superseded,
        **all_jobs(),
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartmill",
        description="Run one of the shop's jobs, or `query` or `register` its tables.",
        epilog="`JOB --help` describes a job and its options.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    subparsers.add_parser("list", help="name all jobs")
    for name, job in _commands().items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    for name in parameters:
        if name in _FLAGS:
            parser.add_argument(f"--{name.replace('_', '-')}", **_FLAGS[name])
    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, help="most input files in one batch"
        )
        parser.add_argument(
            "--poll-seconds", type=int, help="keep running, and look this often"
        )
    parser.add_argument(
        "--result", help="new folder for the result as Parquet; else it is shown"
    )
    parser.add_argument("--master", help="Spark master, if spark-submit gives none")


def _format_job_list() -> str:
    lines = []
    for package in PACKAGES:
        lines.append(package)
        lines.extend(
            f"  {name:<31}{summary(job)}" for name, job in jobs_of(package).items()
        )
    return "\n".join(lines)
