"""Interval join of carts to their buyer's registry records fetched up to a week later.

Spark's stream-stream join keeps all rows for a key in one task's state indefinitely, and guest
checkout is a hot key with a large share of all carts. Instead, both sides are written to a log
partitioned by week, and each micro-batch is joined to the weeks in range, with hot keys salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, unix_micros

from cartmill.functions.dates import DAY, SECOND, period_number
from cartmill.operators.joins import join_lookup
from cartmill.schemas import COUNT, FLAG, ID, TEXT, Table, record
from cartmill.session import empty_dataframe
from cartmill.storage.folders import Folder
from cartmill.storage.warehouse import Warehouse, conform_to_schema

_MAX_WAIT = 7 * DAY

SEEN_RECORDS = Table(
    "seen_buyer_records",
    record(is_cart=FLAG, seq=ID, user_id=ID, micros=COUNT, cart_id=ID, city=TEXT),
    key=("is_cart", "seq"),
)
LATE_DETAILS = Table(
    "late_user_details",
    record(
        cart_seq=ID, user_seq=ID, cart_id=ID, user_id=ID, city=TEXT, wait_seconds=COUNT
    ),
    key=("cart_seq", "user_seq"),
)


def union_buyer_records(raw_carts: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Union cart and registry records into one stream with only the columns the join needs."""
    micros = unix_micros("fetched_at").alias("micros")
    carts = raw_carts.select(
        lit(True).alias("is_cart"), "seq", "user_id", micros, col("id").alias("cart_id")
    )
    users = raw_users.select(
        lit(False).alias("is_cart"),
        "seq",
        col("id").alias("user_id"),
        micros,
        "address.city",
    )
    return carts.unionByName(users, allowMissingColumns=True).dropna(subset="user_id")


def store_batch(warehouse: Warehouse, records: DataFrame, version: int) -> None:
    """Write a micro-batch to the log, then append the new join matches it produces.

    Only partitions for the batch's weeks and adjacent weeks are listed or read, regardless of the
    stream's age or how late a record is. A replayed batch overwrites its previous log entries.
    """
    log_dir = warehouse.folder / SEEN_RECORDS.name
    batch_name = f"{version:010d}"
    weeks = _write_weekly_log(
        conform_to_schema(records, SEEN_RECORDS), log_dir, batch_name
    )
    week_dirs = [
        log_dir / str(n)
        for n in {week + offset for week in weeks for offset in (-1, 0, 1)}
    ]
    new_df = _read_log_partitions(
        log_dir, [log_dir / str(week) / batch_name for week in weeks]
    )
    history_df = _read_log_partitions(
        log_dir,
        [
            week / name
            for week in week_dirs
            for name in week.names()
            if name < batch_name
        ],
    )
    warehouse.append(LATE_DETAILS, _join_new_records(new_df, history_df), version)


def _write_weekly_log(
    records: DataFrame, log_dir: Folder, batch_name: str
) -> list[int]:
    """Write the records to `<log_dir>/<week>/<batch_name>` and return the week numbers written."""
    week = period_number(col("micros"), _MAX_WAIT)
    with log_dir.staging() as staging_dir:
        records.withColumn("week", week).write.partitionBy("week").parquet(
            staging_dir.path
        )
        weeks = [int(name.removeprefix("week=")) for name in staging_dir.names()]
        for week_number in weeks:
            with (log_dir / str(week_number)).staging() as week_staging_dir:
                (staging_dir / f"week={week_number}").move_to(
                    week_staging_dir / batch_name
                )
    return weeks


def _read_log_partitions(log_dir: Folder, partitions: list[Folder]) -> DataFrame:
    if not partitions:
        return empty_dataframe(log_dir.spark, SEEN_RECORDS.schema)
    return log_dir.spark.read.schema(SEEN_RECORDS.schema).parquet(
        *(part.pattern for part in partitions)
    )


def _join_new_records(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the cart-user matches where at least one side comes from `new_df`."""
    is_cart = col("is_cart")
    new_cart_matches = _join_carts_to_users(
        new_df.where(is_cart), history_df.union(new_df).where(~is_cart)
    )
    return new_cart_matches.union(
        _join_carts_to_users(history_df.where(is_cart), new_df.where(~is_cart))
    )


def _join_carts_to_users(carts: DataFrame, users: DataFrame) -> DataFrame:
    """Join on user id and week; registry records can match carts from the same or previous week."""
    week = period_number(col("micros"), _MAX_WAIT)
    carts = carts.select(
        "user_id", week.alias("week"), col("seq").alias("cart_seq"), "cart_id", "micros"
    )
    users = users.select(
        "user_id",
        explode(array(week, week - 1)).alias("week"),
        col("seq").alias("user_seq"),
        "city",
        col("micros").alias("user_micros"),
    )
    wait_micros = col("user_micros") - col("micros")
    within_interval = wait_micros.between(1, _MAX_WAIT)
    joined_df = join_lookup(
        carts, users, ["user_id", "week"], "inner", condition=within_interval
    )
    result_df = joined_df.withColumn("wait_seconds", period_number(wait_micros, SECOND))
    return result_df.select(LATE_DETAILS.columns)
