"""Multi-stage pipeline jobs. Reuse a `run_id` to resume that run from its last checkpoint.

A failed stage is retried once after five seconds, unless the failure was caused by invalid input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from cartmill.exports.layouts import EXPORTS
from cartmill.plans import refresh
from cartmill.plans.stages import Journal, resolve_dependencies, run_stages
from cartmill.schemas import (
    BASE_TABLES,
    CATEGORY_SALES_SUMMARY,
    DERIVED_TABLES,
    USER_SUMMARIES,
    WAREHOUSE_TABLES,
    Table,
)
from cartmill.sources.tables import read_responses
from cartmill.storage.csv_files import read_csv
from cartmill.storage.scratch import materialize
from cartmill.storage.warehouse import Warehouse


def daily_full_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    require_keys: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run the daily full refresh of all eight tables from the API responses.

    Lands the responses as raw JSON, parses them, writes the three clean datasets, loads the base
    tables from them and rebuilds the five derived tables. Each table is overwritten as soon as its
    inputs are ready. With `require_keys`, a fatal row in `missing_source_keys` aborts the run
    before anything is overwritten.

    Returns control totals: the row count and monetary sum of each stored table.
    """
    warehouse = Warehouse.at(spark, output_dir)
    responses = read_responses(spark, source_dir)
    stages = refresh.build_refresh_stages(
        warehouse, responses, strict=strict, require_keys=require_keys
    )
    run_stages(stages, Journal(warehouse.folder, run_id))
    return refresh.control_totals(WAREHOUSE_TABLES, warehouse.read)


def daily_refresh_restart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str = "restart-drill",
) -> DataFrame:
    """Stop a refresh after the base tables are loaded, then resume it from persisted state only.

    This is a recovery drill on the raw collections. Once the run is complete, further attempts
    with the same `run_id` are no-ops.

    Returns each table's row count and the attempt that published it.
    """
    warehouse = Warehouse.at(spark, output_dir)
    lake = warehouse.folder
    _refresh_from_raw(spark, source_dir, lake.path, BASE_TABLES, run_id)
    _refresh_from_raw(spark, source_dir, lake.path, WAREHOUSE_TABLES, run_id)

    finished = Journal(lake, run_id).finished()
    attempt_by_stage = create_map(
        *(lit(part) for entry in finished.items() for part in entry)
    )
    return refresh.control_totals(WAREHOUSE_TABLES, warehouse.read).select(
        "table_name", attempt_by_stage[col("table_name")].alias("attempt"), "row_count"
    )


def raw_to_user_summaries(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run only the user branch: users, cart lines, user_transactions and user_summaries.

    Reads the raw users and carts; the product catalogue is not required. Returns user_summaries.
    """
    warehouse = _refresh_from_raw(
        spark, source_dir, output_dir, [USER_SUMMARIES], run_id, strict
    )
    return warehouse.read(USER_SUMMARIES)


def raw_to_category_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run only the product branch: products, cart lines and category_sales_summary.

    Reads the raw products and carts; the user registry is not required. Returns the summary.
    """
    target = CATEGORY_SALES_SUMMARY
    return _refresh_from_raw(
        spark, source_dir, output_dir, [target], run_id, strict
    ).read(target)


def free_superseded_writes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish last season's tables, overwrite them with this season's, and vacuum the old versions.

    Only writes made by this run are vacuumed; the `superseded` command lists those of earlier runs.
    Returns one row per table write: its `run`, its `row_count`, whether it is `superseded`, and
    the `rows_left` in storage.
    """
    warehouse = Warehouse.at(spark, output_dir)
    for build_stages in (refresh.stages_from_base, refresh.stages_from_raw):
        run_stages(build_stages(warehouse, source_dir), Journal(warehouse.folder, None))
    published = materialize(warehouse.list_writes(WAREHOUSE_TABLES).drop("folder"))
    for table in WAREHOUSE_TABLES:
        warehouse.free_superseded(table)
    remaining = warehouse.list_writes(WAREHOUSE_TABLES).withColumnRenamed(
        "row_count", "rows_left"
    )
    return published.join(remaining.drop("superseded", "folder"), ["table_name", "run"])


def export_derived_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the five derived tables from the base tables and export them as sorted CSV.

    Stored tables are unordered. When read in filename order, the exports are sorted by key, except
    for the category summary, which is sorted by sales descending.

    Returns each export's row count and monetary sum, as read back from the files.
    """
    warehouse = Warehouse.at(spark, output_dir)
    stages = refresh.build_export_stages(warehouse, source_dir, strict=strict)
    run_stages(stages, Journal(warehouse.folder, run_id))
    export_folder = warehouse.folder / EXPORTS
    return refresh.control_totals(
        DERIVED_TABLES, lambda table: read_csv(export_folder / table.name, table.schema)
    )


def _refresh_from_raw(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    targets: Sequence[Table],
    run_id: str | None,
    strict: bool = False,
) -> Warehouse:
    """Run one refresh attempt for `targets` and their upstream tables."""
    warehouse = Warehouse.at(spark, output_dir)
    stages = refresh.stages_from_raw(warehouse, source_dir, strict=strict)
    required_stages = resolve_dependencies(stages, (table.name for table in targets))
    run_stages(required_stages, Journal(warehouse.folder, run_id))
    return warehouse
