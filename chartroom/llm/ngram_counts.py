"""Compute exact corpus-wide n-gram counts at every token without exploding to one row per token.

Texts are stored in blocks of a few megabytes. Each block's distinct n-grams are shuffled, as 64-bit
hashes with their local counts, to shards partitioned by hash range. Each shard sums the counts and
returns the totals to every block in request order.

No n-gram is pruned, and no count table is broadcast. Even the most frequent n-gram is sent only
once per block, so there is no hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, monotonically_increasing_id

from chartroom.llm.batches import (
    Batches,
    combine_hashes,
    chunk_batches,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_run_starts,
    mix64,
    split_words,
)
from chartroom.runtime import ScratchTables, get_shuffle_partitions

BLOCK_BYTES = 3 << 20
NGRAMS_PER_SHARD = 2_000_000

# Split the hash range into this many passes, so only one pass's shuffle data is on disk at a time.
PASSES = 3

# Sentinel hash for the end of a text. Start-of-text sentinels are 1, 2, ... by n-gram order.
END = 0


class TokenBlock:
    """One row of :func:`build_token_blocks`. Hash and count arrays have shape (order, n_tokens)."""

    def __init__(self, batch: pa.RecordBatch, row_index: int, order: int):
        self.row = {name: batch[name][row_index] for name in batch.schema.names}
        self.order = order
        self.trains = self.row["trains"].as_py()
        self.lengths = self.row["lengths"].values.to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    @classmethod
    def each(cls, batches: Batches, order: int) -> Iterator[TokenBlock]:
        """Iterate lazily over the blocks in a task's batches."""
        return (
            cls(batch, row_index, order)
            for batch in batches
            for row_index in range(len(batch))
        )

    @cached_property
    def ngrams(self) -> np.ndarray:
        """The hashes of the n-grams that end at each token."""
        vocabulary = self.row["vocabulary"].values.to_numpy().view(np.uint64)
        tokens = vocabulary[_decompress_ints(self.row["tokens"].as_py())]
        ngrams = np.empty((self.order, len(tokens)), np.uint64)
        ngrams[0] = mix64(tokens)
        for order_index in range(self.order - 1):
            context = np.roll(ngrams[order_index], 1)
            context[self.starts] = order_index + 1
            ngrams[order_index + 1] = combine_hashes(context, tokens)
        return ngrams

    def corpus_counts(self) -> np.ndarray:
        """Return each n-gram's count over all training texts. Requires :func:`with_ngram_counts`."""
        totals = np.concatenate(
            [_decompress_ints(part) for part in self.row["totals"].as_py()]
        )
        return _expand_to_keys(self.ngrams, totals)

    def own_counts(self) -> np.ndarray:
        """Return each n-gram's count within its own text."""
        text_salts = mix64(lengths_to_parent_indices(self.lengths).view(np.uint64))
        return np.stack(
            [_expand_to_keys(ngrams + text_salts) for ngrams in self.ngrams]
        )


def build_token_blocks(texts: DataFrame) -> DataFrame:
    """Pack rows of ``doc_id``, ``text`` and ``trains`` into blocks with one ``trains`` value each.

    A text's tokens are its words plus an end-of-text token. Materialize the result, because
    ``block`` ids are nondeterministic.
    """

    def pack_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, size=BLOCK_BYTES):
            for is_training in pc.unique(chunk["trains"]):
                rows = chunk.filter(pc.equal(chunk["trains"], is_training))
                words = split_words(rows["text"])
                vocabulary = np.insert(words.vocabulary, 0, END)
                tokens = np.insert(
                    words.codes + 1, lengths_to_offsets(words.lengths)[1:], 0
                )
                columns = {
                    "trains": [is_training.as_py()],
                    "n_tokens": [len(tokens)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                    "lengths": to_list_array(words.lengths + 1, [0, len(rows)]),
                    "vocabulary": to_list_array(vocabulary, [0, len(vocabulary)]),
                    "tokens": [_compress_ints(tokens)],
                }
                yield pa.record_batch(columns)

    schema = (
        f"trains boolean, n_tokens bigint, doc_ids array<{dict(texts.dtypes)['doc_id']}>, "
        "lengths array<bigint>, vocabulary array<bigint>, tokens binary"
    )
    return texts.mapInArrow(pack_blocks, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def with_ngram_counts(
    blocks: DataFrame, order: int, n_tokens: int, scratch: ScratchTables
) -> DataFrame:
    """Add corpus-wide n-gram ``totals`` to materialized blocks holding ``n_tokens`` in total."""
    min_shards = math.ceil(order * n_tokens / PASSES / NGRAMS_PER_SHARD)
    shards = max(min_shards, get_shuffle_partitions(blocks))
    totals_by_pass = {
        f"totals_{part}": scratch.keep(
            _build_count_requests(blocks, order, part, shards)
            .groupBy("shard")
            .applyInArrow(
                _resolve_count_requests,
                "block bigint, shard bigint, totals array<bigint>",
            )
            .groupBy("block")
            .applyInArrow(_merge_count_responses, "block bigint, totals binary")
        )
        for part in range(PASSES)
    }
    renamed_totals = [part.toDF("block", name) for name, part in totals_by_pass.items()]
    joined = reduce(
        lambda acc, part: acc.join(part, "block", "left"), renamed_totals, blocks
    )
    return joined.select(
        *blocks.columns, array_compact(array(*totals_by_pass)).alias("totals")
    )


def _build_count_requests(
    blocks: DataFrame, order: int, part: int, shards: int
) -> DataFrame:
    """Return distinct n-grams and their local training counts per block and shard for one pass."""

    def assign_shards(ngrams: np.ndarray) -> np.ndarray:
        return (((ngrams >> 32) * np.uint64(PASSES * shards)) >> 32).view(np.int64)

    def emit_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in TokenBlock.each(batches, order):
            ngrams = np.sort(
                block.ngrams[assign_shards(block.ngrams) // shards == part]
            )
            run_starts = find_run_starts(ngrams)
            counts = (
                np.diff(run_starts, append=len(ngrams)).astype(np.int32) * block.trains
            )
            shard_ids = assign_shards(ngrams[run_starts])
            offsets = np.append(find_run_starts(shard_ids), len(shard_ids))
            columns = {
                "block": np.full(len(offsets) - 1, block.row["block"].as_py()),
                "shard": shard_ids[offsets[:-1]],
                "ngrams": to_list_array(ngrams[run_starts], offsets),
                "counts": to_list_array(counts, offsets),
            }
            yield pa.record_batch(columns)

    schema = "block bigint, shard bigint, ngrams array<bigint>, counts array<int>"
    return blocks.drop("doc_ids").mapInArrow(emit_requests, schema)


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    (ngrams, lengths), (counts, _) = flatten_list_array(
        questions["ngrams"]
    ), flatten_list_array(questions["counts"])
    sort_indices = np.argsort(ngrams)
    run_starts = find_run_starts(ngrams[sort_indices])
    totals = np.empty(len(ngrams), np.int64)
    sums = np.add.reduceat(counts[sort_indices], run_starts, dtype=np.int64)
    totals[sort_indices] = np.repeat(sums, np.diff(run_starts, append=len(ngrams)))
    responses = to_list_array(totals, lengths_to_offsets(lengths))
    return questions.select(["block", "shard"]).append_column("totals", responses)


def _merge_count_responses(answers: pa.Table) -> pa.Table:
    totals, _ = flatten_list_array(answers.sort_by("shard")["totals"])
    return pa.table({"block": answers["block"][:1], "totals": [_compress_ints(totals)]})


def _expand_to_keys(keys: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Map each key to the entry of ``values`` at its dense rank, or by default to its frequency."""
    sort_indices = np.argsort(keys, axis=None)
    frequencies = np.diff(find_run_starts(keys.ravel()[sort_indices]), append=keys.size)
    expanded = np.empty(keys.size, np.int64)
    expanded[sort_indices] = np.repeat(
        frequencies if values is None else values, frequencies
    )
    return expanded.reshape(keys.shape)


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress small integers. Grouping bytes by significance yields runs of 0."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(byte_planes.T).view("<i8").ravel()
