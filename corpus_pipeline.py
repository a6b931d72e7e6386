"""From raw documents to a filtered, deduplicated, decontaminated, mixed and sharded corpus.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER

The corpus folder contains ``documents.parquet`` and ``benchmark.parquet``. Each stage's output is
written to shared storage and read by the next, so losing an executor does not rerun earlier stages.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from chartroom.llm.corpus import read_table
from chartroom.llm.decontamination import decontaminate
from chartroom.llm.mixing import mix
from chartroom.llm.near_duplicates import drop_near_duplicates
from chartroom.llm.quality import filter_by_quality
from chartroom.llm.queries import MIX_CONFIG, NUM_SHARDS, with_manifest_columns
from chartroom.llm.sharding import assign_shards, write_shards
from chartroom.runtime import ScratchTables, build_session, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with less than 5% benchmark overlap."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their original ID."""
    return mix(docs, MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot, and add the shard manifest columns."""
    return with_manifest_columns(assign_shards(docs, NUM_SHARDS))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus folder and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchTables() as scratch:
        for _, stage in upstream_stages:
            output_df = scratch.keep(stage(spark, docs, sf_dir))
            scratch.free(docs)
            docs = output_df
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.corpus), args.out)


if __name__ == "__main__":
    main()
