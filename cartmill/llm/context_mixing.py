"""A byte-level language model using logistic context mixing (Mahoney, 2005), trained on Spark.

Each bit is predicted from contexts of several lengths. The predictions are mixed as logits using
weights selected by a gate, and an adaptive probability map (APM) refines the result.

Text is represented only as byte n-grams: each byte and its preceding context, packed into one
integer. Training and scoring therefore run on distinct n-grams, which are far fewer than bytes.
Each context has its own counts, which are kept in Spark tables and joined to the n-grams that
need them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, pmod, shiftright, when, xxhash64

from cartmill.llm.batches import from_bytes, mix_hash64, to_bytes
from cartmill.operators.joins import join_lookup
from cartmill.operators.skew import HotKeys
from cartmill.storage.scratch import checkpoint, materialize, materialized

# The gate is selected by bit position and the longest context's count, bucketed at these values.
_GATE_COUNTS = (1, 2, 4, 8, 32, 128, 1024)
_GATES = (len(_GATE_COUNTS) + 2) * 8
# For each partial-byte prefix, the APM has a knot at every integer logit up to this magnitude.
_MAX_LOGIT = 12
_KNOTS = 2 * _MAX_LOGIT + 2
_PRIOR_COUNT = 0.2
_LEARNING_RATE = 0.05
_STRETCH_BYTES = 1 << 19
_GRAMS_PER_SHARD = 1 << 16
_GRAMS_PER_STEP = 256
_GRAMS_AT_ONCE = 1 << 11


@dataclass(frozen=True)
class ModelShape:
    # Context lengths in bytes, ascending and at most 7.
    orders: tuple[int, ...] = (0, 1, 2, 3, 4)
    # Number of online learning passes over the training n-grams.
    passes: int = 2

    def grams(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the n-gram ending at each byte, in chunks. Each text is left-padded with zeros."""
        max_order = self.orders[-1]
        padded = np.concatenate([np.zeros(7, np.uint8), data])
        windows = np.ndarray(len(data), ">u8", padded, strides=(1,))
        for start in range(0, len(data), _STRETCH_BYTES):
            grams = windows[start : start + _STRETCH_BYTES] & _low_bytes_mask(
                max_order + 1
            )
            for pos in range(max_order):
                indices = offsets[:-1][np.diff(offsets) > pos] + pos - start
                grams[
                    indices[(indices >= 0) & (indices < len(grams))]
                ] &= _low_bytes_mask(pos + 1)
            yield grams


@dataclass(frozen=True)
class ContextMixer:
    shape: ModelShape
    # The mixing weights of every gate, followed by the APM knots.
    parameters: np.ndarray

    def bits(
        self, grams: np.ndarray, bit_counts: np.ndarray, leave_out: bool = False
    ) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last byte.

        `bit_counts` holds how often 0 and 1 followed each context, by n-gram, bit and order.
        With `leave_out`, one occurrence of the n-gram is excluded from its counts (leave-one-out).
        """
        costs = [np.empty(0)]
        for start in range(0, len(grams), _GRAMS_AT_ONCE):
            batch = grams[start : start + _GRAMS_AT_ONCE]
            batch_bit_counts = bit_counts[start : start + _GRAMS_AT_ONCE]
            mixed = self._apply(*self._mixer_inputs(batch, batch_bit_counts, leave_out))
            refined = mixed + self._apply(*self._map_inputs(batch, mixed))
            nats = np.logaddexp(0, np.where(_target_bits(batch), -refined, refined))
            costs.append(nats.reshape(-1, 8).sum(axis=1) / np.log(2))
        return np.concatenate(costs)

    def learn(
        self, grams: np.ndarray, counts: np.ndarray, bit_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one online AdaGrad pass and return the new parameters and their sample counts."""
        model = replace(self, parameters=self.parameters.astype(np.float64))
        size = len(self.parameters)
        grad_sq_sum = np.ones(size)
        support = np.zeros(size)
        for start in range(0, len(grams), _GRAMS_PER_STEP):
            batch = grams[start : start + _GRAMS_PER_STEP]
            frequencies = counts[start : start + _GRAMS_PER_STEP].repeat(8)
            batch_bit_counts = bit_counts[start : start + _GRAMS_PER_STEP]
            mixer_inputs = model._mixer_inputs(batch, batch_bit_counts, leave_out=True)
            mixed = model._apply(*mixer_inputs)
            map_inputs = model._map_inputs(batch, mixed)
            refined = mixed + model._apply(*map_inputs)
            for (indices, inputs), logits in (
                (mixer_inputs, mixed),
                (map_inputs, refined),
            ):
                errors = frequencies * (
                    _target_bits(batch) - 0.5 - 0.5 * np.tanh(logits / 2)
                )
                gradient = np.bincount(
                    indices.ravel(), (errors[:, None] * inputs).ravel(), size
                )
                grad_sq_sum += gradient**2
                model.parameters[:] += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
                support += np.bincount(
                    indices.ravel(), frequencies.repeat(indices.shape[1]), size
                )
        return model.parameters, support

    def _apply(self, indices: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.parameters[indices], inputs, dtype=np.float64)

    def _mixer_inputs(
        self, grams: np.ndarray, bit_counts: np.ndarray, leave_out: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bit's gate weight indices and the logit predicted by each order.

        Training uses leave-one-out counts. Otherwise the target would leak into the counts, the
        longest context would always look correct, and the mixer would overweight it on unseen text.
        """
        counts = bit_counts.reshape(-1, len(self.shape.orders), 2)
        zeros, ones = counts[..., 0], counts[..., 1]
        if leave_out:
            is_one = _target_bits(grams)[:, None]
            zeros = np.maximum(zeros - ~is_one, 0)
            ones = np.maximum(ones - is_one, 0)
        totals = (zeros + ones)[:, -2:]
        confidence = np.digitize(totals[:, -1], _GATE_COUNTS) + (totals[:, 0] > 0)
        gates = confidence * 8 + np.arange(len(totals)) % 8
        num_orders = len(self.shape.orders)
        logits = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        return gates[:, None] * num_orders + np.arange(num_orders), logits

    def _map_inputs(
        self, grams: np.ndarray, mixed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and interpolation weights of the two knots around each bit's logit."""
        upper_weight, lower = np.modf(mixed.clip(-_MAX_LOGIT, _MAX_LOGIT) + _MAX_LOGIT)
        knots = (
            _GATES * len(self.shape.orders)
            + _bit_prefixes(grams) * _KNOTS
            + lower.astype(int)
        )
        return knots[:, None] + [0, 1], np.stack(
            [1 - upper_weight, upper_weight], axis=1
        )


class GramCostLookup:
    """An in-memory n-gram index over a subset of the `gram_costs` table."""

    def __init__(self, costs: pa.Table):
        grams = _gram_array(costs)
        sort_order = grams.argsort()
        self._grams = grams[sort_order]
        # Append a zero-cost sentinel for missing n-grams (index -1).
        self.columns = {
            name: np.append(costs[name].to_numpy()[sort_order], np.float32(0))
            for name in ("bits", "left_out_bits")
        }
        # A direct-mapped hash table lets most lookups skip the binary search.
        self._guess_bits = len(grams).bit_length() + 1
        self._guesses = np.zeros(1 << self._guess_bits, np.int32)
        by_frequency = costs["uses"].to_numpy()[sort_order].argsort()
        self._guesses[self._hashes(self._grams[by_frequency])] = by_frequency

    def places(self, grams: np.ndarray) -> np.ndarray:
        """Return each n-gram's index into the `columns` arrays, or -1 if it is not found."""
        if not len(self._grams):
            return np.full(len(grams), -1)
        indices = self._guesses[self._hashes(grams)]
        misses = np.flatnonzero(self._grams[indices] != grams)
        candidates = self._grams.searchsorted(grams[misses], "right") - 1
        indices[misses] = np.where(
            self._grams[candidates] == grams[misses], candidates, -1
        )
        return indices

    def _hashes(self, grams: np.ndarray) -> np.ndarray:
        return (mix_hash64(grams) >> 64 - self._guess_bits).view(np.int64)


def gram_costs(gram_counts: DataFrame, shape: ModelShape) -> DataFrame:
    """Train a model and return `uses`, `bits` and `left_out_bits` for each distinct `gram`.

    Input rows hold an n-gram's frequency in the training texts (`count`, possibly 0) and in all
    texts (`uses`); rows for the same n-gram are summed. The n-grams are hash-partitioned into
    shards of bounded size. Each shard learns weights online, and these are averaged after every
    pass (McDonald, Hall and Mann, 2010). The costs do not depend on the input partitioning.
    """
    sums = (F.sum(name).alias(name) for name in ("count", "uses"))
    with materialized(gram_counts.groupBy("gram").agg(*sums)) as grams:
        is_train = col("count") > 0
        gram_hash = xxhash64("gram")
        sizes = grams.agg(count_if(is_train), count_if(~is_train)).first()
        num_train_shards, num_unseen_shards = (
            size // _GRAMS_PER_SHARD + 1 for size in sizes
        )
        shard_id = when(is_train, pmod(gram_hash, num_train_shards))
        shard_id = shard_id.otherwise(
            num_train_shards + pmod(gram_hash, num_unseen_shards)
        ).cast("int")
        with_counts = _with_context_counts(
            grams, shape, num_train_shards + num_unseen_shards
        )
        shards = checkpoint(
            with_counts.repartitionById(num_train_shards + num_unseen_shards, shard_id)
        )

    weights = np.full(_GATES * len(shape.orders), 1 / len(shape.orders))
    model = ContextMixer(shape, np.concatenate([weights, np.zeros(256 * _KNOTS)]))
    for _ in range(shape.passes):
        model = replace(
            model, parameters=_train_parameters(shards.where(is_train), model)
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _concat_batches(batches):
            inputs = _gram_array(shard), _context_count_array(shard, shape)
            costs = shard.select(["gram", "uses"])
            for name, leave_out in (("bits", False), ("left_out_bits", True)):
                bits = model.bits(*inputs, leave_out).astype(np.float32)
                costs = costs.append_column(name, pa.array(bits))
            yield from costs.to_batches()

    schema = "gram long, uses long, bits float, left_out_bits float"
    return materialize(shards.mapInArrow(score_partition, schema))


def _with_context_counts(
    grams: DataFrame, shape: ModelShape, num_shards: int
) -> DataFrame:
    """Join each n-gram to its context counts, adding one column per order."""
    suffixes = {f"ending_{order}": _gram_suffix(order + 1) for order in shape.orders}
    joined = keyed = grams.withColumns(suffixes)
    for order, join_key, hot_keys in zip(
        shape.orders, suffixes, HotKeys.together(keyed, *suffixes)
    ):
        counts = _count_context_bits(
            keyed.select(col(join_key).alias("gram"), "count"), num_shards
        )
        joined = join_lookup(
            joined, counts.toDF(join_key, f"followers_{order}"), hot_keys
        )
    return joined.drop(*suffixes)


def _count_context_bits(suffixes: DataFrame, num_shards: int) -> DataFrame:
    """Count the 0s and 1s following each bit's context, for each distinct `gram` of one length."""

    def count_bits(shard: pa.Table) -> pa.Table:
        shard = shard.take(_gram_array(shard).argsort())
        grams = _gram_array(shard)
        prefix_sums = np.append(0, shard["count"].to_numpy().cumsum())
        counts = np.empty((len(grams), 8, 2), np.float32)
        for bit in range(8):
            # After sorting, n-grams sharing the prefix before this bit are contiguous, 0s first.
            prefix = grams >> 8 - bit << 8 - bit
            half = 128 >> bit
            start, middle = prefix_sums[grams.searchsorted([prefix, prefix + half])]
            end = prefix_sums[grams.searchsorted(prefix + (2 * half - 1), "right")]
            counts[:, bit, 0], counts[:, bit, 1] = middle - start, end - middle
        packed = from_bytes(counts.ravel(), 16 * np.arange(len(grams) + 1))
        return pa.table({"gram": shard["gram"], "followers": packed.cast(pa.binary())})

    # Frequent contexts do not cause skew: each has at most 256 distinct n-grams.
    shard_id = pmod(xxhash64(shiftright("gram", 8)), num_shards)
    totals = (
        suffixes.groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("shard", shard_id)
    )
    return materialize(
        totals.groupBy("shard").applyInArrow(count_bits, "gram long, followers binary")
    )


def _train_parameters(shards: DataFrame, model: ContextMixer) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _concat_batches(batches):
            shard = shard.take(mix_hash64(_gram_array(shard)).argsort())
            bit_counts = _context_count_array(shard, model.shape)
            values, support = model.learn(
                _gram_array(shard), shard["count"].to_numpy(), bit_counts
            )
            indices = np.flatnonzero(support)
            yield pa.record_batch(
                {
                    "place": indices,
                    "value": values[indices],
                    "evidence": support[indices],
                }
            )

    shard_params = shards.mapInArrow(
        train_partition, "place long, value double, evidence double"
    )
    # Cast to single precision to mask rounding differences caused by shard summation order.
    mean = (F.sum(col("value") * col("evidence")) / F.sum("evidence")).cast("float")
    indices, values = shard_params.groupBy("place").agg(mean).toArrow().columns
    parameters = model.parameters.copy()
    parameters[indices.to_numpy()] = values.to_numpy()
    return parameters


def _concat_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's batches as a single table, or nothing if the partition is empty."""
    if non_empty := [batch for batch in batches if batch.num_rows]:
        yield pa.Table.from_batches(non_empty)


def _gram_array(table: pa.Table) -> np.ndarray:
    return table["gram"].to_numpy().view(np.uint64)


def _context_count_array(shard: pa.Table, shape: ModelShape) -> np.ndarray:
    packed = (
        to_bytes(shard[f"followers_{order}"].combine_chunks())[0]
        for order in shape.orders
    )
    return np.stack(
        [buffer.view(np.float32).reshape(-1, 8, 2) for buffer in packed], axis=2
    )


def _gram_suffix(num_bytes: int) -> Column:
    return col("gram").bitwiseAND(int(_low_bytes_mask(num_bytes).astype(np.int64)))


def _target_bits(grams: np.ndarray) -> np.ndarray:
    """Return the bits of each n-gram's last byte, most significant first."""
    return np.unpackbits(grams.astype(np.uint8)).view(bool)


def _bit_prefixes(grams: np.ndarray) -> np.ndarray:
    """Return the bits preceding each target bit in its byte, prefixed with a sentinel 1 bit."""
    return (
        (grams.astype(np.uint8)[:, None] | np.int64(256)) >> np.arange(8, 0, -1)
    ).ravel()


def _low_bytes_mask(num_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * num_bytes) - 1)
