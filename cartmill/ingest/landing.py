"""The lake's landing zone: valid responses are stored raw and invalid ones are quarantined.

    landing/raw/users.json/part-*.txt    {"response_id":7,"url":...,"fetched_at":...,"body":{...}}
    landing/quarantine/part-*.txt        the same, with the outcome and the body as a string
    landing/log/part-*.txt               the outcome of each response, without its body

Each response is written as one line, which keeps the files splittable at any size. If a collection
name is too long for the file system or contains a colon, its files are stored under
`landing/by_digest/<SHA-256 of the name>`.
"""

from __future__ import annotations

import hashlib
import logging
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    inline,
    instr,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    replace,
    sha2,
    struct,
    substr,
    substring_index,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from cartmill.errors import BadDataError, StorageError
from cartmill.schemas import API_RESPONSES, ID, INT, TEXT, record
from cartmill.session import empty_dataframe
from cartmill.sources.responses import HTTP_OK, parse_response_bodies
from cartmill.storage.folders import Folder

log = logging.getLogger(__name__)

_LANDING = "landing"
_QUARANTINE = "quarantine"
_LOG = "log"
_BY_DIGEST = "by_digest"
_LOG_ENTRY = record(
    response_id=ID, collection=TEXT, outcome=TEXT, raw_key=TEXT, record_count=INT
)
_ORIGIN = ("response_id", "url", "fetched_at")
_BODY_KEY = ',"body":'
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_RAW_KEY = "raw/%s.json"


def land(responses: DataFrame, lake: Folder, *, strict: bool = False) -> None:
    """Overwrite the lake's raw zone, quarantine and log with `responses`, parsing each body once.

    In strict mode, any invalid response raises `BadDataError` and leaves the lake unchanged.
    """
    classified = _classify_responses(responses)
    is_landed = col("outcome") == "landed"
    quarantine_json = _as_json(*_ORIGIN, "status_code", "outcome", "body")
    lines = array(
        when(is_landed, _line(sha2("collection", 256), _landed_json())).otherwise(
            _line(lit(_QUARANTINE), quarantine_json)
        ),
        _line(lit(_LOG), _as_json(*_LOG_ENTRY.fieldNames())),
    )
    with lake.staging() as staging_dir:
        zone = staging_dir / _LANDING
        classified.select(inline(lines)).write.partitionBy("target").text(zone.path)
        for name in (_LOG, _QUARANTINE):
            if (partition_dir := zone / f"target={name}").exists():
                partition_dir.move_to(zone / name)
        landed = _read_json(zone / _LOG, _LOG_ENTRY).where(is_landed)
        for (collection,) in landed.select("collection").distinct().toLocalIterator():
            _move_to_raw_key(zone, collection)
        if strict and (zone / _QUARANTINE).exists():
            raise BadDataError(f"nothing was landed: see {(zone / _QUARANTINE).path}")


def read_landed(lake: Folder, collection: str) -> DataFrame:
    """Read one collection's landed responses, with the columns of `api_responses`."""
    folder = lake / _LANDING / _BY_DIGEST / _digest(collection)
    if not folder.exists():
        folder = lake / _LANDING / (_RAW_KEY % collection)
    line = col("value")
    metadata_json = concat(substring_index(line, _BODY_KEY, 1), lit("}"))
    tail = substr(line, instr(line, _BODY_KEY) + len(_BODY_KEY))
    metadata = from_json(metadata_json, API_RESPONSES.schema, _JSON_OPTIONS)
    lines = _read_lines(folder)
    return lines.select(metadata.alias("origin"), tail.alias("tail")).select(
        *(f"origin.{name}" for name in _ORIGIN),
        lit(HTTP_OK).alias("status_code"),
        left("tail", length("tail") - 1).alias("body"),
    )


def read_quarantined(lake: Folder) -> DataFrame:
    """Read the quarantined responses, each with its `outcome`."""
    return _read_json(
        lake / _LANDING / _QUARANTINE, API_RESPONSES.extended(outcome=TEXT).schema
    )


def read_log(lake: Folder) -> DataFrame:
    """Read each response's `collection`, `outcome`, `raw_key` and `record_count` from the log.

    For landed responses, `stored_at` is the raw key, or the digest path if the file system does
    not support the collection name.
    """
    digest = sha2("collection", 256)
    uses_digest = isnotnull("raw_key") & digest.isin(
        (lake / _LANDING / _BY_DIGEST).names()
    )
    path = coalesce(when(uses_digest, concat(lit(f"{_BY_DIGEST}/"), digest)), "raw_key")
    return _read_json(lake / _LANDING / _LOG, _LOG_ENTRY).withColumn("stored_at", path)


def _classify_responses(responses: DataFrame) -> DataFrame:
    return parse_response_bodies(responses).select(
        *responses.columns,
        "collection",
        coalesce("fault", lit("landed")).alias("outcome"),
        when(isnull("fault"), format_string(_RAW_KEY, "collection")).alias("raw_key"),
        array_size(try_variant_get("content", "$", "array<variant>")).alias(
            "record_count"
        ),
    )


def _move_to_raw_key(zone: Folder, collection: str) -> None:
    """Move a collection's files from their digest-named partition directory to its raw key."""
    partition_dir = zone / f"target={_digest(collection)}"
    # Some file systems allow colons, but Hadoop's readers parse them as URI scheme separators.
    if ":" not in collection:
        with suppress(StorageError, Py4JJavaError):
            partition_dir.move_to(zone / (_RAW_KEY % collection))
            return
    log.warning(
        "no folder can be named for the collection %r; see %s", collection, _BY_DIGEST
    )
    partition_dir.move_to(zone / _BY_DIGEST / _digest(collection))


def _digest(collection: str) -> str:
    return hashlib.sha256(collection.encode()).hexdigest()


def _landed_json() -> Column:
    """Serialize a response's metadata and raw body as a single JSON line."""
    metadata = _as_json(*_ORIGIN)
    # Valid JSON only has line breaks between tokens, so replacing them with spaces is safe.
    body = replace(replace("body", lit("\n"), lit(" ")), lit("\r"), lit(" "))
    return concat(left(metadata, length(metadata) - 1), lit(_BODY_KEY), body, lit("}"))


def _as_json(*columns: str) -> Column:
    return to_json(struct(*columns), _JSON_OPTIONS)


def _line(target: Column, text: Column) -> Column:
    return struct(target.alias("target"), text.alias("text"))


def _read_json(folder: Folder, schema: StructType) -> DataFrame:
    parsed = from_json("value", schema, _JSON_OPTIONS)
    return _read_lines(folder).select(parsed.alias("line")).select("line.*")


def _read_lines(folder: Folder) -> DataFrame:
    if not folder.exists():
        return empty_dataframe(folder.spark, record(value=TEXT))
    # Glob the part files because Spark treats a folder such as `_health.json` as hidden.
    return folder.spark.read.text(f"{folder.pattern}/part-*")
