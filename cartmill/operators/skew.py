"""DataFrame size estimation and hot key (data skew) detection."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    posexplode,
    xxhash64,
)

from cartmill.operators.names import Names, as_list
from cartmill.session import shuffle_partitions

SALT_COUNT_COLUMN = "_pieces"

# A key is hot if its rows exceed this fraction of an average shuffle partition.
_HOT_SHARE_OF_PARTITION = 0.25
# Up to this size, processing the data in one task is faster than detecting hot keys.
_TRIVIAL_BYTES = 2 * 1024 * 1024
# Target sample size for the key columns, and the minimum sampling fraction.
_SAMPLE_BYTES = 512 * 1024
_MIN_SAMPLE_FRACTION = 0.001
# A key must be sampled at least this many times to be hot, regardless of sample size.
_MIN_SAMPLE_OCCURRENCES = 4


def estimated_bytes(rows: DataFrame) -> int:
    """Return the Spark optimizer's size estimate for `rows`, in bytes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(rows) <= _broadcast_limit(rows.sparkSession)


class HotKeys:
    """The values of `key` that are frequent enough in `rows` to cause skew.

    Detection runs once, on first use, by counting keys in a small sample. It only affects how rows
    are partitioned and never changes query results.
    """

    def __init__(self, rows: DataFrame | None, key: Names):
        self.key = as_list(key)
        self._rows = rows
        self._probe = _KeySample(rows, [self.key])

    @classmethod
    def together(cls, rows: DataFrame, *keys: Names) -> list[HotKeys]:
        """Create one `HotKeys` per key, sharing a single sampling pass over their columns."""
        instances = [cls(rows, key) for key in keys]
        sample = _KeySample(rows, [hot_keys.key for hot_keys in instances])
        for hot_keys in instances:
            hot_keys._probe = sample
        return instances

    @classmethod
    def of(cls, rows: DataFrame, key: Names | HotKeys) -> HotKeys:
        """Return `key` if it is already a `HotKeys`, otherwise create one for `rows`."""
        return key if isinstance(key, HotKeys) else cls(rows, key)

    @classmethod
    def none(cls, key: Names) -> HotKeys:
        """Create an empty instance for a key known to have no hot values."""
        return cls(None, key)

    @property
    def exist(self) -> bool:
        return self._pieces_by_hash is not None

    def with_pieces(self, rows: DataFrame) -> DataFrame:
        """Add `_pieces`, the number of salt buckets for each row's key (1 unless it is hot)."""
        if not self.exist:
            return rows.withColumn(SALT_COUNT_COLUMN, lit(1).cast("long"))
        key_cols = (
            col(name).cast(self._rows.schema[name].dataType) for name in self.key
        )
        is_hot = xxhash64(*key_cols) == col("_key_hash")
        joined = rows.join(broadcast(self._pieces_by_hash), is_hot, "left")
        return joined.select(
            *rows.columns, coalesce(SALT_COUNT_COLUMN, lit(1)).alias(SALT_COUNT_COLUMN)
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into hot-key rows and all remaining rows."""
        tagged_df = self.with_pieces(rows)
        is_hot = col(SALT_COUNT_COLUMN) > 1
        return tagged_df.where(is_hot).drop(SALT_COUNT_COLUMN), tagged_df.where(
            ~is_hot
        ).drop(SALT_COUNT_COLUMN)

    @cached_property
    def _pieces_by_hash(self) -> DataFrame | None:
        """The hash and salt count of each hot key, or None if there are no hot keys."""
        values = ", ".join(
            f"({h}L, {count}L)" for h, count in self._probe.hot_values(self.key)
        )
        if not values:
            return None
        return self._rows.sparkSession.sql(f"VALUES {values}").toDF(
            "_key_hash", SALT_COUNT_COLUMN
        )


@dataclass(frozen=True)
class _KeySample:
    """Value frequencies for each of `keys`, computed from a sample of `rows`."""

    rows: DataFrame | None
    keys: list[list[str]]

    def hot_values(self, key: list[str]) -> list[tuple[int, int]]:
        """Return a (hash, salt count) pair for each hot value of `key`."""
        key_rows = (
            row for row in self._all_hot_values if row.key == self.keys.index(key)
        )
        return [(row["_key_hash"], row[SALT_COUNT_COLUMN]) for row in key_rows]

    @cached_property
    def _all_hot_values(self) -> list[Row]:
        """The hot values of all keys, collected to the driver.

        Each accounts for more than `1 / total_buckets` of the sample, so a key has fewer than
        `total_buckets` hot values at any input size. This makes them safe to collect and broadcast.
        """
        if self.rows is None:
            return []
        spark = self.rows.sparkSession
        if estimated_bytes(self.rows) <= min(_TRIVIAL_BYTES, _broadcast_limit(spark)):
            return []
        total_buckets = math.ceil(shuffle_partitions(spark) / _HOT_SHARE_OF_PARTITION)
        keys_df = self.rows.select(
            *dict.fromkeys(name for key in self.keys for name in key)
        )
        fraction = min(
            1.0,
            max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(estimated_bytes(keys_df), 1)),
        )
        hashes = posexplode(array(*(xxhash64(*key) for key in self.keys)))
        sample_df = keys_df.sample(fraction, seed=0).select(
            hashes.alias("key", "_key_hash")
        )
        counts = sample_df.groupBy("key", "_key_hash").count()
        sample_size = counts.agg(F.sum("count") / len(self.keys)).scalar()
        salt_count = ceil(col("count") * total_buckets / sample_size)
        is_hot = (col(SALT_COUNT_COLUMN) > 1) & (
            col("count") >= _MIN_SAMPLE_OCCURRENCES
        )
        return counts.withColumn(SALT_COUNT_COLUMN, salt_count).where(is_hot).collect()


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
