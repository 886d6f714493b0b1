"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cartmill.llm.batches import from_bytes, slice_batches, lengths_to_offsets, to_bytes
from cartmill.llm.corpus import select_texts

_SLICE_BYTES = 4 << 20
_MAX_CACHE_BYTES = 48 << 20
# Uncached words are concatenated into groups of about this many bytes before tokenization.
_GROUP_BYTES = 2048
_GROUPS_PER_BATCH = 64
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into chunks of at most `capacity` ids.

    Only documents over `capacity` are split, and all their chunks but the first are full. Returns
    `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and
    `ids` (little-endian 32-bit integers). A null or empty text yields one chunk containing only
    `eos_id`. Every row is processed, even if its id is null or duplicated.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_json = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    encoder_type = (
        _WordCachingEncoder
        if _supports_word_caching(json.loads(tokenizer_json))
        else _Encoder
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_type(broadcast_json.value)
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield _pieces(batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(documents).mapInArrow(tokenize_batches, schema)


class _Encoder:
    def __init__(self, tokenizer_json: str):
        # A task has one core, and each extra thread would keep a cache that outlives the task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        ids, lengths = [np.empty(0, "<u4")], []
        for start in range(0, len(texts), _GROUPS_PER_BATCH):
            batch = texts[start : start + _GROUPS_PER_BATCH].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), "<u4"))
            lengths += map(len, id_lists)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))


class _WordCachingEncoder(_Encoder):
    """Produces the same ids as `_Encoder`, but caches them per word to avoid re-tokenizing."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        self._bytes_of_id = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes_of_id[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes(texts)
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[boundaries.searchsorted(text_offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        is_cache_miss = cache_indices < 0
        if is_cache_miss.any():
            new_words = words.filter(is_cache_miss)
            cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated groups, then split the ids per word by token byte length."""
        data, offsets = to_bytes(words)
        can_append = _word_starts(data)[offsets] & (np.diff(offsets, append=0) > 1)
        starts_group = ~can_append | (np.diff(offsets // _GROUP_BYTES, prepend=-1) > 0)
        ids, _ = super().encode(
            from_bytes(data, offsets[starts_group]).cast(pa.large_string())
        )
        id_offsets = lengths_to_offsets(self._bytes_of_id[ids]).searchsorted(offsets)
        return pa.LargeListArray.from_arrays(id_offsets, ids)


def _supports_word_caching(config: dict) -> bool:
    """Check for a plain byte-level BPE, where no token crosses a `_word_starts` boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not model.get("unk_token")
        and not any(map(model.get, ("continuing_subword_prefix", "end_of_word_suffix")))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            "!" <= char <= "~" for token in added_tokens for char in token["content"]
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)` marking spaces followed by non-whitespace."""
    is_visible = np.arange(256) > ord(" ")
    is_visible[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
    starts = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    starts[spaces] = is_visible[data[spaces + 1]]
    return starts


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = (
        np.arange(len(doc_index)) - lengths_to_offsets(chunk_counts)[doc_index]
    )
    chunk_lengths = np.where(
        chunk_index == 0, (doc_lengths[doc_index] - 1) % capacity + 1, capacity
    )
    offsets = lengths_to_offsets(chunk_lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_index],
            "length": chunk_lengths,
            "ids": from_bytes(ids, offsets).cast(pa.binary()),
        }
    )
