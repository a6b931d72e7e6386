"""Test token counts against reference tokenizers and incremental totals against a full recount."""

from collections import defaultdict
from random import Random

import pytest
import sentencepiece
import tokenizers

from chartroom import Lake
from chartroom.llm.queries import TOKENIZER_FILE, token_totals
from chartroom.llm.token_ledger import JOURNAL, commit_batch, compact, totals
from chartroom.llm.tokenizing import Tokenizer, count_tokens, load_tokenizer
from chartroom.operators.joins import join_few
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
)
from tests.support import make_df, get_physical_plan, collect_records, collect_tuples

TOKEN_COUNTS_SCHEMA = "doc_id bigint, tokenizer string, source string, lang string, n_tokens long, n_bytes long"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def recounted(rows):
    groups = defaultdict(list)
    for _, tokenizer, source, lang, *metrics in rows:
        groups[source, lang, tokenizer].append((1, *metrics))
    return {
        (*group_key, *map(sum, zip(*metrics, strict=True)))
        for group_key, metrics in groups.items()
    }


def test_counts_match_reference_tokenizers(spark):
    file_names = ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"]
    hf_bpe, tiktoken_bpe, sp_bpe = map(load_tokenizer, file_names)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|> and <s> 1234",
        "Many  words,\n again. " * 9_000,
    ]
    counts = count_tokens(
        with_clashing_columns(documents(spark, texts)), [hf_bpe, tiktoken_bpe, sp_bpe]
    )
    hf_reference = tokenizers.Tokenizer.from_buffer(hf_bpe.content)
    hf_reference.encode_special_tokens = True
    sp_reference = sentencepiece.SentencePieceProcessor(model_proto=sp_bpe.content)
    encoders = {
        hf_bpe: hf_reference.encode,
        tiktoken_bpe: hf_reference.encode,
        sp_bpe: sp_reference.encode,
    }
    assert collect_tuples(counts, "doc_id", "tokenizer", "n_tokens", "n_bytes") == [
        (doc_id, tokenizer.version, len(encode(text or "")), len((text or "").encode()))
        for doc_id, text in enumerate(texts)
        for tokenizer, encode in encoders.items()
    ]


def test_long_whitespace_run_is_counted_and_version_depends_on_file_content(spark):
    tokenizer = load_tokenizer("byte_bpe_50k.tiktoken")
    counts = count_tokens(documents(spark, [" " * 1_100_000 + "x"]), [tokenizer])
    assert collect_tuples(counts, "n_tokens") == [(1_100_000,)]
    assert (
        Tokenizer(tokenizer.name, tokenizer.content[:-1]).version != tokenizer.version
    )


def test_totals_match_full_recount_after_each_batch(spark, lake):
    rng, active_rows = Random(1), []
    group_values = ["v1", "v2"], ["web", "books", None], ["en", None]
    column_values = [None, *range(25)], *group_values, range(9), range(99)
    for batch_number in range(5):
        counts = [tuple(map(rng.choice, column_values)) for _ in range(20)]
        counts += counts[:3]
        deleted_ids = [None, 999, *rng.choices(range(25), k=4)]
        batch = make_df(spark, TOKEN_COUNTS_SCHEMA, counts), make_df(
            spark, "doc_id bigint", zip(deleted_ids)
        )
        assert commit_batch(lake, f"batch {batch_number}", *batch)
        upserted_keys = {row[:2] for row in counts}
        active_rows = [
            r
            for r in active_rows
            if r[0] is None or not (r[0] in deleted_ids or r[:2] in upserted_keys)
        ]
        active_rows += counts
        assert set(collect_tuples(totals(lake))) == recounted(active_rows)


def test_batch_replay_is_idempotent(spark, lake):
    first_batch = make_df(
        spark,
        TOKEN_COUNTS_SCHEMA,
        [(1, "v1", "web", "en", 5, 20), (2, "v1", "books", "en", 7, 30)],
    )
    assert commit_batch(lake, "first", first_batch)
    assert commit_batch(lake, "second", deleted=first_batch.filter("doc_id = 2"))
    assert not commit_batch(lake, "first", first_batch)
    assert collect_tuples(totals(lake)) == [("web", "en", "v1", 1, 5, 20)]
    assert collect_tuples(lake.table(JOURNAL).read(), "doc_id", "tokens") == [
        (1, 5),
        (2, -7),
        (2, 7),
    ]


@pytest.mark.parametrize("table", ["tokens/journal", "tokens/totals"])
def test_retry_completes_interrupted_batch_without_double_counting(
    spark, lake, stopped_at, table
):
    original_df, updated_df = (
        make_df(spark, TOKEN_COUNTS_SCHEMA, [(1, "v1", "web", "en", n, 20)])
        for n in (5, 6)
    )
    commit_batch(lake, "insert", original_df)
    with stopped_at(table):
        commit_batch(lake, "revision", updated_df)
    assert collect_tuples(totals(lake), "tokens") == [(5,)]
    commit_batch(lake, "revision", updated_df)
    assert collect_tuples(totals(lake)) == [("web", "en", "v1", 1, 6, 20)]


def test_empty_ledger_and_empty_batch_have_no_totals(spark, lake):
    assert collect_records(totals(lake)) == []
    counts = count_tokens(documents(spark, []), [load_tokenizer("piece_bpe_32k.model")])
    assert commit_batch(lake, "nothing", counts)
    assert collect_records(totals(lake)) == []


def test_query_totals_cover_all_sample_documents(spark, corpus_dir, sample_documents):
    rows = sample_documents.values()
    expected = recounted(
        (0, 0, r["source"], r["lang"], len(r["text"].encode())) for r in rows
    )
    result = collect_tuples(token_totals(spark, corpus_dir))
    assert {(r.source, r.lang, 0, r.documents, r.bytes) for r in result} == expected
    assert all(row.bytes / 6 < row.tokens < row.bytes for row in result)


def test_query_matches_full_recount_after_retractions_and_replay(
    spark, tmp_path, monkeypatch
):
    commits = []

    def commit_spy(lake, *args, **kwargs):
        commits.append((lake, commit_batch(lake, *args, **kwargs)))

    monkeypatch.setattr("chartroom.llm.token_ledger.commit_batch", commit_spy)
    column_values = (
        [None, "", "one", "a few more words 😀"],
        ["en", "de", None],
        ["web", None],
    )
    rng, doc_ids = Random(1), [None, *range(40)] * 2
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *map(rng.choice, column_values)) for doc_id in doc_ids],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    counts = count_tokens(docs, [load_tokenizer(TOKENIZER_FILE)])
    rows = counts.select(
        "doc_id", "tokenizer", "source", "lang", "n_tokens", "n_bytes"
    ).collect()

    assert set(collect_tuples(token_totals(spark, str(tmp_path)))) == recounted(rows)
    assert [is_new for _, is_new in commits] == [True, True, True, True, False]
    journal = collect_records(commits[0][0].table(JOURNAL).read())
    signs = sorted(
        {(row["sequence"], "+" if row["documents"] > 0 else "-") for row in journal}
    )
    assert [sign for _, sign in signs] == ["+", "+", "-", "-", "+"]


def test_compaction_drops_history_but_preserves_totals_and_batch_names(
    spark, lake, stopped_at
):
    def make_counts_df(n_tokens, *doc_ids):
        return make_df(
            spark,
            TOKEN_COUNTS_SCHEMA,
            [(doc_id, "v1", "web", None, n_tokens, 1) for doc_id in doc_ids],
        )

    compact(lake)
    assert not lake.table(JOURNAL).exists
    commit_batch(lake, "first", make_counts_df(5, 9, 3, 3, 1, None))
    with stopped_at("tokens/totals"):
        commit_batch(
            lake,
            "second",
            make_counts_df(7, 9),
            make_df(spark, "doc_id bigint", [(1,)]),
        )
    compact(lake)

    compacted_rows = [
        (row["doc_id"], row["tokens"])
        for row in collect_records(lake.table(JOURNAL).read())
    ]
    assert compacted_rows == [(None, 5), (3, 10), (9, 7)]
    assert collect_tuples(totals(lake), "documents", "tokens") == [(4, 22)]
    assert not commit_batch(lake, "first", make_counts_df(5, 1))
    assert commit_batch(lake, "third", make_counts_df(1, 3))
    assert collect_tuples(totals(lake), "documents", "tokens") == [(3, 13)]


def test_batch_doc_id_range_is_pushed_down_to_journal_scan(spark, lake, monkeypatch):
    scan_plans = []

    def join_spy(journal, *args):
        scan_plans.append(get_physical_plan(journal))
        return join_few(journal, *args)

    monkeypatch.setattr("chartroom.llm.token_ledger.join_few", join_spy)
    rows = [(doc_id, "v1", "web", "en", 1, 1) for doc_id in range(20)]
    commit_batch(lake, "first", make_df(spark, TOKEN_COUNTS_SCHEMA, rows))
    commit_batch(
        lake, "second", deleted=make_df(spark, "doc_id string", [("9",), ("11",)])
    )
    assert "GreaterThanOrEqual(doc_id,9), LessThanOrEqual(doc_id,11)" in scan_plans[0]
    assert collect_tuples(totals(lake), "documents") == [(18,)]
