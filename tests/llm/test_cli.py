"""End-to-end tests for the corpus CLI. All texts and addresses are synthetic."""

import os
import shlex
from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartroom import Lake
from chartroom.llm.cli import main
from chartroom.llm.queries import SURROGATE_KEY_SETTING, TOKENIZER_FILE
from chartroom.llm.token_ledger import totals
from chartroom.llm.tokenizing import TOKENIZER_DIR_ENV_VAR
from tests.llm.support import generate_random_words
from tests.support import collect_tuples

STORY, EXAM = (" ".join(generate_random_words(Random(seed), 30)) for seed in range(2))
TEXTS = [STORY, f"{STORY} again", EXAM, "write to jo@example.org"]
TABLES = {
    "docs": {
        "doc_id": range(4),
        "text": TEXTS,
        "lang": ["en"] * 4,
        "source": list("aabb"),
    },
    "benchmark": {"item_id": [7], "text": [EXAM]},
    "phrases": {"text": ["Write to", "jo write", None]},
    "pages": {"html": ["<nav>Home</nav><p>News</p>"]},
    "remarks": {
        "doc_id": range(20),
        "text": ["fine day", "rusty day"] * 10,
        "toxic": [0, 1] * 10,
    },
}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``~`` to a temporary directory containing ``TABLES``."""
    monkeypatch.setattr("chartroom.llm.cli.build_session", lambda: spark)
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def read_sorted_column(path, column):
    return sorted(pq.read_table(path)[column].to_pylist())


@pytest.mark.parametrize(
    ("line", "name", "values"),
    [
        ("extract ~/pages ~/out", "text", ["News"]),
        ("filter ~/docs ~/out", "doc_id", [0, 1, 2]),
        ("filter ~/docs ~/out --report", "failed_rules", [[], [], [], ["words"]]),
        ("dedup ~/docs ~/out", "doc_id", [0, 2, 3]),
        ("decontaminate ~/docs ~/out --benchmark ~/benchmark", "doc_id", [0, 1, 3]),
        ("mix ~/docs ~/out --weights b=1 --max-copies 2", "doc_id", [2, 2, 3, 3]),
        ("shard ~/docs ~/out --shards 1", "slot", [0, 1, 2, 3]),
        (
            "score-fluency ~/docs ~/out --train-where 'doc_id = 0'",
            "n_known",
            [1, 1, 31, 31],
        ),
    ],
)
def test_command_writes_expected_output(run, tmp_path, line, name, values):
    assert run(line) == 0
    assert read_sorted_column(tmp_path / "out", name) == values


def test_saved_index_supports_exact_and_proximity_search(run, tmp_path):
    assert run("index ~/docs ~/index") == 0
    assert run("search ~/phrases ~/exact --index ~/index") == 0
    assert run("search ~/phrases ~/near --index ~/index --within 3") == 0
    assert read_sorted_column(tmp_path / "exact", "phrase") == ["Write to"]
    assert read_sorted_column(tmp_path / "near", "phrase") == ["Write to", "jo write"]


def test_saved_toxicity_model_scores_documents(run, tmp_path):
    assert run("score-toxicity ~/remarks ~/out --model ~/model") == 1
    assert run("train-toxicity ~/remarks ~/model --labels ~/remarks") == 0
    assert run("score-toxicity ~/remarks ~/out --model ~/model") == 0
    scores = pq.read_table(tmp_path / "out").to_pylist()
    assert Counter(row["predicted"] == row["doc_id"] % 2 for row in scores) == {
        True: 20
    }


def test_pseudonymize_requires_key(spark, run, tmp_path):
    assert run("pseudonymize ~/docs ~/out") == 1
    spark.conf.set(SURROGATE_KEY_SETTING, "test key")
    try:
        assert run("pseudonymize ~/docs ~/out") == 0
    finally:
        spark.conf.unset(SURROGATE_KEY_SETTING)
    assert set(TEXTS) - set(read_sorted_column(tmp_path / "out", "text")) == {TEXTS[3]}


def test_token_ledger_supports_incremental_batches(spark, run, tmp_path):
    tokenizer_path = shlex.quote(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], TOKENIZER_FILE)
    )
    command = f"count-tokens ~/docs ~/ledger --tokenizers {tokenizer_path} --batch"
    assert (
        run(f"{command} monday")
        == run(f"{command} tuesday --deleted ~/docs --compact")
        == 0
    )
    totals_df = totals(Lake(spark, str(tmp_path / "ledger")))
    assert collect_tuples(totals_df, "source", "documents") == [("a", 2), ("b", 2)]


def test_rejects_missing_input_and_existing_output(run, tmp_path):
    assert run("filter ~/absent ~/out") == run("filter ~/docs ~/docs") == 1
    assert read_sorted_column(tmp_path / "docs", "text") == sorted(TEXTS)
