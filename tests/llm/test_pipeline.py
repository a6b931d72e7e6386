"""Per-stage and end-to-end tests of the corpus pipeline on documents with injected defects."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from chartroom.runtime import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    clashing_columns_preserved,
    generate_random_words,
    is_jvm_only_plan,
    with_clashing_columns,
    words,
)
from tests.support import make_df, collect_records, collect_tuples

CLEAN = range(60)
COPIES = range(100, 104)
LEAKS = range(200, 202)
JUNK = range(300, 306)


def write_corpus(output_dir, docs, benchmark_rows):
    docs.write.parquet(str(output_dir / "documents.parquet"))
    benchmark = make_df(
        docs.sparkSession, "item_id bigint, text string", benchmark_rows
    )
    benchmark.write.parquet(str(output_dir / "benchmark.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = Random(1)

    def make_text(length):
        return " the ".join(generate_random_words(rng, length // 2))

    benchmark_text, texts = make_text(30), {
        doc_id: make_text(rng.randrange(100, 200)) for doc_id in CLEAN
    }
    texts[0] = f"{make_text(20_000)} {benchmark_text}"
    texts |= zip(
        COPIES, [texts[1], texts[1].upper(), f"{texts[2]} more", f"more {texts[3]}"]
    )
    texts |= zip(
        LEAKS,
        [f"{make_text(100)} {benchmark_text}", f"{benchmark_text} {make_text(200)}"],
    )
    texts |= zip(
        JUNK, [None, "", " \n", "x" * 70_000, "buy now " * 50, make_text(80) + "#" * 80]
    )
    rows = [
        (n, text, ["en", None][n % 2], [None, "a", "b"][n % 3])
        for n, text in texts.items()
    ]
    rows += [rows[5], (None, make_text(50), None, None)]
    docs = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), docs, [(1, benchmark_text), (None, None)]
    )


@pytest.fixture(scope="module")
def stages(spark, corpus):
    """Return each stage's output and whether all of its writes used JVM-only plans."""
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    results = {}
    jvm_only_by_stage = {}
    original_write = DataFrameWriter.parquet
    jvm_only_flags = []

    def write_spy(writer, path):
        jvm_only_flags.append(is_jvm_only_plan(writer._df))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_spy)
        for name, stage in corpus_pipeline.STAGES:
            jvm_only_flags.clear()
            docs = results[name] = materialize(stage(spark, docs, corpus))
            jvm_only_by_stage[name] = all(jvm_only_flags)
    return results, jvm_only_by_stage


def test_each_filter_removes_only_its_target_documents(stages):
    expected = {
        "quality_rules": [None, *sorted([5, *CLEAN]), *COPIES, *LEAKS],
        "near_dedup": [None, *CLEAN, *LEAKS],
        "decontamination": [None, *CLEAN],
    }
    for name, ids in expected.items():
        assert [row.doc_id for row in collect_tuples(stages[0][name], "doc_id")] == ids


def test_all_stages_except_last_preserve_input_columns(spark, corpus, stages):
    for docs in list(stages[0].values())[:-1]:
        assert docs.dtypes == spark.read.parquet(f"{corpus}/documents.parquet").dtypes
        assert clashing_columns_preserved(collect_records(docs))


def test_mixing_upsamples_small_sources_and_sharding_preserves_all_rows(stages):
    def count_words_by_source(docs):
        return Counter(
            row.source for row in collect_tuples(docs) for _ in words(row.text)
        )

    *_, clean_df, mixed_df, sharded_df = stages[0].values()
    before = count_words_by_source(clean_df)
    after = count_words_by_source(mixed_df)
    assert (after["a"], after["b"]) == (2 * before["a"], 2 * before["b"])
    assert before[None] < after[None] < 2 * before[None]
    assert collect_tuples(sharded_df, "doc_id", "text") == collect_tuples(
        mixed_df, "doc_id", "text"
    )
    assert len(set(collect_tuples(sharded_df, "shard", "slot"))) == mixed_df.count()


def test_only_near_duplicate_detection_runs_python(stages):
    assert [name for name, is_jvm_only in stages[1].items() if not is_jvm_only] == [
        "near_dedup"
    ]


def test_full_run_matches_running_stages_sequentially(spark, corpus, stages):
    assert collect_tuples(corpus_pipeline.run(spark, corpus)) == collect_tuples(
        stages[0]["sharding"]
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    empty_corpus = write_corpus(tmp_path, make_df(spark, DOCUMENTS_SCHEMA, []), [])
    assert collect_records(corpus_pipeline.run(spark, empty_corpus)) == []
