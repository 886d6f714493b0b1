"""Stage definitions for a full refresh. A stage that publishes a table is named after it.

responses ─> landing ─> parsed_* ─> clean files ─┐
                                                 ├─> base tables ─> derived tables ─> exports
raw collections ─────────────────────────────────┘
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from cartmill.exports import layouts
from cartmill.functions.money import money_sum
from cartmill.ingest import datasets, landing, loading
from cartmill.marts import publishing
from cartmill.operators.constraints import fail_on_any
from cartmill.plans.stages import Stage
from cartmill.schemas import (
    BASE_TABLES,
    CART_DETAILS,
    CARTS,
    CATEGORY_SALES_SUMMARY,
    DERIVED_TABLES,
    ENRICHED_TRANSACTIONS,
    MONEY,
    PRODUCTS,
    RAW_CARTS,
    RAW_PRODUCTS,
    RAW_USERS,
    USER_SUMMARIES,
    USER_TRANSACTIONS,
    USERS,
    Table,
)
from cartmill.sources.required_keys import find_missing_keys
from cartmill.sources.responses import (
    CARTS_COLLECTION,
    COLLECTIONS,
    PRODUCTS_COLLECTION,
    USERS_COLLECTION,
    ApiCollection,
    to_raw_collection,
)
from cartmill.sources.tables import read_table, read_tables
from cartmill.storage.csv_files import write_csv
from cartmill.storage.warehouse import Warehouse

_LANDING = "landing"


def build_refresh_stages(
    warehouse: Warehouse,
    responses: DataFrame,
    *,
    strict: bool = False,
    require_keys: bool = False,
) -> list[Stage]:
    """Build stages that land, parse and clean the responses, then overwrite all eight tables."""
    lake = warehouse.folder

    def land_responses() -> None:
        if require_keys:
            fail_on_any(
                find_missing_keys(responses).where("fatal"), "the source lacks keys"
            )
        landing.land(responses, lake, strict=strict)

    def build_parse_stage(collection: ApiCollection) -> Stage:
        def run() -> None:
            landed = landing.read_landed(lake, collection.name)
            loading.store_collection(warehouse, landed, collection, strict=strict)

        return Stage(collection.parsed.name, run, [_LANDING])

    def clean_and_load(
        table: Table, transform: Callable[..., DataFrame], *sources: ApiCollection
    ) -> list[Stage]:
        def clean() -> None:
            source_dfs = [
                to_raw_collection(warehouse.read(source.parsed)) for source in sources
            ]
            if strict and table == PRODUCTS:
                datasets.require_thumbnail_categories(source_dfs[-1])
            loading.write_clean_files(lake, table, transform(*source_dfs))

        def load() -> None:
            loading.load_base_table(
                warehouse, table, loading.read_clean_files(lake, table)
            )

        clean_stage = Stage(
            f"{table.name}_files", clean, [source.parsed.name for source in sources]
        )
        return [clean_stage, Stage(table.name, load, [clean_stage.name])]

    return [
        Stage(_LANDING, land_responses),
        *map(build_parse_stage, COLLECTIONS),
        *clean_and_load(
            USERS, datasets.users_dataset, USERS_COLLECTION, CARTS_COLLECTION
        ),
        *clean_and_load(
            PRODUCTS, datasets.products_dataset, PRODUCTS_COLLECTION, CARTS_COLLECTION
        ),
        *clean_and_load(CARTS, datasets.cart_lines_dataset, CARTS_COLLECTION),
        *_build_derived_stages(warehouse, strict),
    ]


def stages_from_raw(
    warehouse: Warehouse, source_dir: str, *, strict: bool = False
) -> list[Stage]:
    """Build stages that overwrite all eight tables from already landed, typed raw collections."""

    def build_base_stage(
        table: Table, transform: Callable[..., DataFrame], *sources: Table
    ) -> Stage:
        def run() -> None:
            source_dfs = read_tables(warehouse.spark, source_dir, *sources)
            loading.load_base_table(warehouse, table, transform(*source_dfs))

        return Stage(table.name, run)

    return [
        build_base_stage(USERS, datasets.users_dataset, RAW_USERS, RAW_CARTS),
        build_base_stage(PRODUCTS, datasets.products_dataset, RAW_PRODUCTS, RAW_CARTS),
        build_base_stage(CARTS, datasets.cart_lines_dataset, RAW_CARTS),
        *_build_derived_stages(warehouse, strict),
    ]


def stages_from_base(warehouse: Warehouse, source_dir: str) -> list[Stage]:
    """Build stages that copy the base tables from `source_dir` and rebuild the derived tables."""

    def build_copy_stage(table: Table) -> Stage:
        df = read_table(warehouse.spark, source_dir, table)
        return Stage(table.name, lambda: loading.load_base_table(warehouse, table, df))

    return [
        *map(build_copy_stage, BASE_TABLES),
        *_build_derived_stages(warehouse, strict=False),
    ]


def build_export_stages(
    warehouse: Warehouse, source_dir: str, *, strict: bool = False
) -> list[Stage]:
    """Build stages that rebuild and export derived tables from the base tables in `source_dir`."""
    base_dfs = {
        table.name: read_table(warehouse.spark, source_dir, table)
        for table in BASE_TABLES
    }

    def build_csv_stage(table: Table) -> Stage:
        def run() -> None:
            sorted_df = layouts.sort_for_export(warehouse.read(table), table)
            write_csv(sorted_df, warehouse.folder / layouts.EXPORTS, table.name)

        return Stage(f"{table.name}_export", run, [table.name])

    return [
        *_build_derived_stages(warehouse, strict, base_dfs),
        *map(build_csv_stage, DERIVED_TABLES),
    ]


def control_totals(
    tables: Sequence[Table], reader: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return each table's `row_count` and `money_sum`, the sum of its first monetary column."""

    def compute_totals(table: Table) -> DataFrame:
        amount = next(
            (col(f.name) for f in table.schema if f.dataType == MONEY), lit(0)
        )
        return reader(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            money_sum(amount).alias("money_sum"),
        )

    return reduce(DataFrame.union, map(compute_totals, tables))


def _build_derived_stages(
    warehouse: Warehouse, strict: bool, overrides: Mapping[str, DataFrame] | None = None
) -> list[Stage]:
    """Build the five derived-table stages. Inputs in `overrides` need no upstream stage."""
    overrides = overrides or {}

    def read_input(table: Table) -> DataFrame:
        return (
            overrides[table.name] if table.name in overrides else warehouse.read(table)
        )

    def build_stage(
        table: Table, publish: Callable[..., DataFrame], *inputs: Table
    ) -> Stage:
        def run() -> None:
            publish(warehouse, *map(read_input, inputs), strict=strict)

        return Stage(
            table.name, run, [dep.name for dep in inputs if dep.name not in overrides]
        )

    return [
        build_stage(
            USER_TRANSACTIONS, publishing.publish_user_transactions, CARTS, USERS
        ),
        build_stage(
            ENRICHED_TRANSACTIONS,
            publishing.publish_enriched_transactions,
            CARTS,
            PRODUCTS,
        ),
        build_stage(
            CATEGORY_SALES_SUMMARY, publishing.publish_category_summary, CARTS, PRODUCTS
        ),
        build_stage(
            USER_SUMMARIES, publishing.publish_user_summaries, USER_TRANSACTIONS
        ),
        build_stage(CART_DETAILS, publishing.publish_cart_details, USER_TRANSACTIONS),
    ]
