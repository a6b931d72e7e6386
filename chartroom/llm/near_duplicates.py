"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each text gets a few small
collections of minhashes, each hashed into a half-key, and every pair of half-keys forms the key of
one table (Andoni and Indyk, 2006). Thus m collections yield m(m-1)/2 tables, and the defaults need
24 minhashes where standard banding would need 264.

1. Deduplicate texts with identical shingle sets into a single node.
2. Compare each node's full shingle set with that of its most frequent bucket representative.
3. Resolve buckets that still span multiple components with :mod:`chartroom.llm.set_join`.

No bucket is capped or expanded into pairs, and only texts that share a bucket are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from chartroom.llm.batches import (
    Batches,
    combine_hashes,
    chunk_batches,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_run_starts,
    mix64,
    split_words,
)
from chartroom.llm.corpus import document_key, to_keyed_rows, exclude_documents
from chartroom.llm.set_join import find_cross_group_edges
from chartroom.operators.graph.grouping import find_component_roots
from chartroom.operators.joins import join_few, salted_join
from chartroom.runtime import ScratchTables, materialize, shuffles_freed_early, spread


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``percent``, where a shingle is ``shingle_words`` consecutive words. Each text gets
    ``collections`` groups of ``collection_size`` minhashes.
    """

    shingle_words: int = 5
    percent: int = 80
    collections: int = 12
    collection_size: int = 2

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.percent,
            self.collections - 1,
            self.collection_size,
        )
        if min(sizes) < 1 or self.percent > 100:
            raise ValueError(f"{self} is out of range")

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair shares a bucket, i.e. at least two half-keys match.

        With the defaults it is 0.9999 at a similarity of 0.8 and 0.9999999 at 0.9.
        """
        p_match = similarity**self.collection_size
        m = self.collections
        return 1 - (1 - p_match) ** m - m * p_match * (1 - p_match) ** (m - 1)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``document``, doc_id, n_shingles, component_id, component_rows and ``kept`` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields
    one shingle; a null or wordless text yields none and never matches. Matches are transitive, and
    each component is identified by its smallest id, nulls last. That document and its duplicate
    rows are marked as kept. Ties between texts with the same id are broken by text hash.
    """
    texts = docs.select(document_key(), "text")
    sort_key = struct(isnull("document.doc_id").alias("nameless"), "document")
    with ScratchTables() as scratch, shuffles_freed_early(docs.sparkSession):
        sketches = scratch.keep(_compute_sketches(spread(texts), config))
        # Order by descending row count, then doc_id; the lowest node id represents its bucket.
        nodes = scratch.keep(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint", "half_keys")
            .agg(F.min(sort_key).alias("senior"), count("*").alias("rows"))
            .orderBy(desc("rows"), "senior")
            .withColumn("node", monotonically_increasing_id())
        )
        members = scratch.keep(
            nodes.join(
                find_component_roots(_find_similarity_edges(texts, nodes, config)),
                "node",
                "left",
            )
            .filter("root is not null or rows > 1")
            .select(
                "fingerprint", "senior", "rows", coalesce("root", "node").alias("root")
            )
        )
        components = members.groupBy("root").agg(
            F.min("senior")["document"].alias("keeper"),
            F.sum("rows").alias("component_rows"),
        )
        membership = join_few(members.select("fingerprint", "root"), components, "root")
        canonical_doc = coalesce("keeper", "document")
        return materialize(
            join_few(sketches, membership.drop("root"), "fingerprint", "left").select(
                "document",
                "document.doc_id",
                "n_shingles",
                canonical_doc["doc_id"].alias("component_id"),
                coalesce("component_rows", lit(1)).alias("component_rows"),
                (canonical_doc == col("document")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unchanged row per component, plus all rows without words."""
    duplicate_groups = find_near_duplicate_groups(docs, config).filter(
        "component_rows > 1"
    )
    repeated_keys = (
        duplicate_groups.filter("kept")
        .groupBy("document")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    deduplicated = join_few(
        to_keyed_rows(docs), repeated_keys, "document"
    ).dropDuplicates(["document"])
    remaining_docs = exclude_documents(
        docs,
        duplicate_groups.filter("not kept").select("document").union(repeated_keys),
    )
    return remaining_docs.union(deduplicated.select("row.*"))


def _find_similarity_edges(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges that put any two similar nodes sharing a bucket in one component."""
    with ScratchTables() as scratch:
        bucket_entries = scratch.keep(_assign_lsh_buckets(nodes, config))
        star_edges = scratch.keep(_build_star_edges(bucket_entries))
        scratch.free(bucket_entries)
        candidates = nodes.join(star_edges, "node", "left_semi").select(
            "node", "senior.document"
        )
        candidate_texts = join_few(texts, candidates, "document").dropDuplicates(
            ["node"]
        )
        shingle_sets = scratch.keep(_compute_shingles(candidate_texts, config))

        best_representative = max_by("leader", struct("tables", -col("leader"))).alias(
            "b"
        )
        pairs = (
            star_edges.filter("node != leader")
            .groupBy(col("node").alias("a"))
            .agg(best_representative)
        )
        intersection_size = size(array_intersect("of_a", "of_b")).cast("bigint")
        total_size = size("of_a").cast("bigint") + size("of_b")
        verified_edges = scratch.keep(
            salted_join(pairs, shingle_sets.toDF("b", "of_b"), "b")
            .join(shingle_sets.toDF("a", "of_a"), "a")
            .filter(
                (100 + config.percent) * intersection_size
                >= config.percent * total_size
            )
            .select("a", "b")
        )

        node_groups = scratch.keep(
            star_edges.join(
                find_component_roots(verified_edges), "node", "left"
            ).select("leader", "node", coalesce("root", "node").alias("group"))
        )
        split_flags = node_groups.groupBy("leader").agg(
            (F.min("group") < F.max("group")).alias("divided")
        )
        unresolved = join_few(
            node_groups, split_flags.filter("divided"), "leader", "left_semi"
        )
        unresolved = join_few(
            shingle_sets, unresolved.select("node", "group").distinct(), "node"
        )
        return materialize(
            verified_edges.union(find_cross_group_edges(unresolved, config.percent))
        )


def _assign_lsh_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a row for each ``node`` and each ``bucket`` it may share with another node.

    A bucket can be shared only if both of its half-keys are. Most texts share none, so filtering
    on their few half-keys first avoids generating the much larger number of pairs.
    """
    postings = nodes.select("node", posexplode("half_keys").alias("collection", "half"))
    shared_half_keys = (
        postings.groupBy("half").agg(count("*").alias("size")).filter("size > 1")
    )
    half_key_cols = [
        F.max(when(col("collection") == index, col("half")))
        for index in range(config.collections)
    ]
    bucket_keys = [
        when(left.isNotNull() & right.isNotNull(), xxhash64(left, right))
        for left, right in combinations(half_key_cols, 2)
    ]
    return (
        join_few(postings, shared_half_keys, "half", weight="size")
        .groupBy("node")
        .agg(array_compact(array(*bucket_keys)).alias("buckets"))
        .select("node", explode("buckets").alias("bucket"))
    )


def _build_star_edges(bucket_entries: DataFrame) -> DataFrame:
    """Count shared buckets (``tables``) per ``node`` and bucket representative (``leader``)."""
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    collisions = join_few(bucket_entries, shared_buckets, "bucket", weight="size")
    return collisions.groupBy("node", "leader").agg(count("*").alias("tables"))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingles, offsets = build_shingle_sets(chunk["text"], config.shingle_words)
            keys = half_keys(shingles, offsets, config)
            digests = [
                xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
            ]
            columns = {
                "document": chunk["document"],
                "fingerprint": pa.array(digests, pa.binary()),
                "n_shingles": np.diff(offsets),
                "half_keys": to_list_array(
                    keys.ravel(), np.arange(len(offsets)) * keys.shape[1]
                ),
            }
            yield pa.record_batch(columns)

    key_type = texts.schema["document"].dataType.simpleString()
    schema = f"document {key_type}, fingerprint binary, n_shingles bigint, half_keys array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _compute_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingle_sets = to_list_array(
                *build_shingle_sets(chunk["text"], config.shingle_words)
            )
            yield pa.record_batch({"node": chunk["node"], "shingles": shingle_sets})

    return texts.select("node", "text").mapInArrow(
        shingle_batches, "node bigint, shingles array<bigint>"
    )


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and their offsets."""
    words = split_words(texts)
    hashes = words.vocabulary[words.codes]
    text_indices = lengths_to_parent_indices(words.lengths)
    remaining_words = lengths_to_offsets(words.lengths)[1:][text_indices] - np.arange(
        len(hashes)
    )
    shingles = hashes
    for shift in range(1, shingle_size):
        shingles = combine_hashes(
            shingles, np.roll(hashes, -shift) * (remaining_words > shift)
        )
    is_complete = (
        remaining_words >= np.minimum(words.lengths, shingle_size)[text_indices]
    )
    shingles = shingles[is_complete]
    text_indices = text_indices[is_complete]
    for start, end in pairwise([*find_run_starts(text_indices), len(text_indices)]):
        shingles[start:end].sort()
    run_starts = find_run_starts(text_indices, shingles)
    return shingles[run_starts], lengths_to_offsets(
        np.bincount(text_indices[run_starts], minlength=len(texts))
    )


def half_keys(
    shingles: np.ndarray, offsets: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return one row per shingle set, containing the hash of each of its minhash collections."""
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    seeds = np.arange(
        1, config.collections * config.collection_size + 1, dtype=np.uint64
    )
    # Multiplying by an odd number permutes the 64-bit values.
    permutations = (mix64(seeds) | np.uint64(1)).reshape(config.collections, -1)
    keys = np.zeros((len(is_nonempty), config.collections), np.uint64)
    for collection, multipliers in enumerate(permutations):
        for multiplier in multipliers:
            minhashes = np.minimum.reduceat(shingles * multiplier, starts)
            keys[is_nonempty, collection] = combine_hashes(
                keys[is_nonempty, collection], minhashes
            )
    return keys
