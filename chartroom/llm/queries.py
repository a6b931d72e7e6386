"""Queries that run each operator with production settings on the full tables of a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    col,
    crc32,
    left,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from chartroom.llm import quality, token_ledger, toxicity
from chartroom.llm.corpus import read_table, text_or_empty
from chartroom.llm.decontamination import compute_benchmark_overlap
from chartroom.llm.extraction import extract_text
from chartroom.llm.language_model import score_texts
from chartroom.llm.mixing import MixConfig, plan_mix
from chartroom.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from chartroom.llm.sharding import assign_shards, shard_for_key
from chartroom.llm.surrogates import pseudonymize
from chartroom.llm.tokenizing import count_tokens, load_tokenizer
from chartroom.runtime import spread
from chartroom.sources.lake import Lake

MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_copies=2)
NUM_SHARDS = 40
TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"

# Bytes a record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 16

# Spark redacts the values of config keys that contain "secret".
SURROGATE_KEY_SETTING = "spark.chartroom.surrogates.secret"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return compute_benchmark_overlap(spread(docs), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized_df = pseudonymize(docs, spark.conf.get(SURROGATE_KEY_SETTING, None))
    return pseudonymized_df.select(
        "doc_id",
        "text",
        size("kinds").cast("bigint").alias("n_replaced"),
        array_join(sort_array(array_distinct("kinds")), ",").alias("kinds"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard if one is added."""
    manifest = with_manifest_columns(read_table(spark, data_dir, "documents"))
    manifest_columns = ["doc_id", "size", "text_crc32", "law"]
    sharded_df = assign_shards(
        manifest.select(*manifest_columns, "grown_shard"), NUM_SHARDS
    )
    return sharded_df.select(*manifest_columns, "shard", "slot", "grown_shard")


def with_manifest_columns(docs: DataFrame) -> DataFrame:
    """Add the columns a reader needs to verify a shard: size, checksum and sharding strategy."""
    columns = {
        "size": octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES,
        "text_crc32": crc32(text_or_empty().cast("binary")),
        "law": lit("key"),
        "grown_shard": shard_for_key(col("doc_id"), NUM_SHARDS + 1),
    }
    return docs.withColumns(columns)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    return score_texts(
        read_table(spark, data_dir, "documents"), _assign_fold(7) != 2
    ).scores


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_word_count = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "source",
        "copies",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the ones to keep."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=4))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", length("text").cast("bigint"))


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute corpus token totals by applying a series of change batches to a new ledger.

    All documents are inserted, one fifth of them as drafts with half their text and no language,
    which are then updated. One seventh are deleted and reinserted. Finally, the delete batch is
    replayed, which is a no-op.
    """
    lake = Lake.sandbox(spark, data_dir)
    tokenizer = load_tokenizer(TOKENIZER_FILE, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "text"
    )
    # A row with a null id belongs to no fold. It can never be updated, so it is inserted as is.
    is_draft = _assign_fold(5) == 0
    deleted_docs = docs.filter(_assign_fold(7) == 0)
    text = col("text")
    first_half = left(text, (length(text) / 2).cast("int"))
    initial_docs = docs.withColumns(
        {
            "text": when(is_draft, first_half).otherwise(text),
            "lang": when(is_draft, None).otherwise(col("lang")),
        }
    )
    token_ledger.commit_batch(lake, "insert", count_tokens(initial_docs, [tokenizer]))
    token_ledger.commit_batch(
        lake, "revise", count_tokens(docs.filter(is_draft), [tokenizer])
    )
    token_ledger.commit_batch(lake, "delete", deleted=deleted_docs)
    token_ledger.commit_batch(lake, "reinsert", count_tokens(deleted_docs, [tokenizer]))
    token_ledger.commit_batch(lake, "delete", deleted=deleted_docs)
    return token_ledger.totals(lake)


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text stats, failed quality rules and ``kept`` flag."""
    docs = spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    base_rules = lit([rule.measure for rule in quality.BASE_THRESHOLDS])
    return quality.assess_quality(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so that other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % num_folds
