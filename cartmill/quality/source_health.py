"""API health checks: failed requests, duplicate responses and schema drift."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    lit,
    posexplode_outer,
    sha2,
    try_variant_get,
    unix_micros,
    when,
)

from cartmill.functions.dates import SECOND, period_number, utc_day
from cartmill.functions.json_values import json_type
from cartmill.functions.text import last_url_piece
from cartmill.operators.joins import join_lookup
from cartmill.sources.responses import (
    COLLECTIONS,
    is_from,
    parse_response_bodies,
    is_successful_response,
)
from cartmill.storage.scratch import materialize

# A successful request counts as a retry if it follows a failure within this delay range.
_EARLIEST_RETRY = 5 * SECOND
_LATEST_RETRY = 60 * SECOND


def pull_report(responses: DataFrame) -> DataFrame:
    """Count requests, failures and recovered failures per collection and UTC day."""
    requests = responses.select(
        "url", "fetched_at", (~is_successful_response()).alias("failed")
    )
    successes = requests.where(~col("failed"))
    failures = _with_recovery(requests.where("failed"), successes)
    return (
        failures.unionByName(successes, allowMissingColumns=True)
        .withColumns(
            {"collection": last_url_piece("url"), "pull_date": utc_day("fetched_at")}
        )
        .groupBy("collection", "pull_date")
        .agg(
            count("*").alias("pulls"),
            count_if("failed").alias("failed"),
            count_if("recovered").alias("recovered"),
        )
        .withColumn("healthy", col("failed") == col("recovered"))
    )


def find_duplicate_responses(responses: DataFrame) -> DataFrame:
    """Return successful responses that repeat a URL and body, with the first occurrence's ID.

    Bodies are compared by their SHA-256 digests, so each is read once and none is shuffled.
    """
    dedup_keys = ["url", "digest"]
    bodies = responses.where(is_successful_response() & isnotnull("body"))
    digests = materialize(
        bodies.select("response_id", "url", sha2("body", 256).alias("digest"))
    )
    duplicate_groups = (
        digests.groupBy(dedup_keys)
        .agg(
            F.min("response_id").alias("first_response_id"), count("*").alias("copies")
        )
        .where(col("copies") > 1)
    )
    return (
        join_lookup(digests, duplicate_groups, dedup_keys, "inner")
        .where(col("response_id") > col("first_response_id"))
        .select(
            "response_id",
            last_url_piece("url").alias("collection"),
            "first_response_id",
        )
    )


def profile_json_keys(responses: DataFrame) -> DataFrame:
    """Profile each JSON key and type: record count, missing-key count and first/last seen times."""
    known_responses = responses.where(reduce(operator.or_, map(is_from, COLLECTIONS)))
    records = try_variant_get("content", "$", "array<map<string,variant>>")
    fields = (
        parse_response_bodies(known_responses)
        .select("collection", "fetched_at", explode_outer(records).alias("record"))
        .dropna(subset="record")
        .select("collection", "fetched_at", posexplode_outer("record"))
    )
    # Count each record once, at its first field; an empty record explodes to a single null field.
    key_stats = materialize(
        fields.groupBy(
            "collection",
            col("key").alias("json_key"),
            json_type("value").alias("json_type"),
        ).agg(
            count("*").alias("records"),
            count_if(coalesce("pos", lit(0)) == 0).alias("first_members"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    # Safe to broadcast: one row for each of the three collections.
    totals = broadcast(
        key_stats.groupBy("collection").agg(F.sum("first_members").alias("total"))
    )
    records_with_key = F.sum("records").over(
        Window.partitionBy("collection", "json_key")
    )
    return (
        key_stats.dropna(subset="json_key")
        .join(totals, "collection")
        .select(
            "collection",
            "json_key",
            "json_type",
            "records",
            (col("total") - records_with_key).alias("lacking"),
            "first_seen",
            "last_seen",
        )
    )


def _with_recovery(failures: DataFrame, successes: DataFrame) -> DataFrame:
    """Add a `recovered` flag to each failure without joining it to every success for its URL.

    Time buckets are as long as the retry window, so a window spans the end of one bucket and the
    start of the next. Only that bucket's last success and the next bucket's first need checking.
    """
    fetched_us = unix_micros("fetched_at")
    window_us = _LATEST_RETRY - _EARLIEST_RETRY
    bucket = period_number(fetched_us, window_us)
    in_bucket = col("slot") == bucket
    success_bounds = (
        successes.withColumn("slot", explode(array(bucket, bucket - 1)))
        .groupBy("url", "slot")
        .agg(
            F.max(when(in_bucket, fetched_us)).alias("last_in_slot"),
            F.min(when(~in_bucket, fetched_us)).alias("first_in_next"),
        )
    )
    bucketed = failures.withColumn(
        "slot", period_number(fetched_us + _EARLIEST_RETRY, window_us)
    )
    recovered = (col("last_in_slot") >= fetched_us + _EARLIEST_RETRY) | (
        col("first_in_next") <= fetched_us + _LATEST_RETRY
    )
    joined = join_lookup(bucketed, success_bounds, ["url", "slot"])
    return joined.select(*failures.columns, recovered.alias("recovered"))
