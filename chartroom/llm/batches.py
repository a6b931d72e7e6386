"""Shared helpers for Python tasks: Arrow batch chunking, tokenization and word hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Bytes of text a task processes at a time. Its arrays use about twenty times as much memory.
CHUNK_BYTES = 2 << 20

# The multipliers of the SplitMix64 finalizer, and its increment.
SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterable[pa.RecordBatch]


class TokenizedTexts(NamedTuple):
    """The flattened words of several texts, encoded as indices into a shared vocabulary."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    spellings: pa.Array


def chunk_batches(
    batches: Batches, column: str = "text", size: int = CHUNK_BYTES
) -> Iterator:
    """Split batches at row boundaries into chunks of up to ``size`` bytes of text plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // size)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace; the vocabulary holds 64-bit hashes."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(token_lists.flatten(), "")
    encoded = token_lists.flatten().filter(is_word).dictionary_encode()
    parent_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return TokenizedTexts(
        hash_strings(encoded.dictionary),
        encoded.indices.to_numpy(),
        np.bincount(parent_indices.astype(np.int64), minlength=len(token_lists)),
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array, reinterpreting uint64 hashes as int64 since Spark has no unsigned type."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), signed)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the length of each list."""
    return (
        pc.list_flatten(list_array).to_numpy(),
        pc.list_value_length(list_array).to_numpy(),
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across equal-length columns."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.concatenate([[len(columns[0]) > 0], changes]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * SPLITMIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * SPLITMIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise; the result depends on argument order."""
    return mix64(first * GOLDEN_GAMMA + second)
