"""Document token counting with public tokenizers."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from chartroom.errors import MissingInputError
from chartroom.llm.batches import Batches, chunk_batches
from chartroom.llm.corpus import text_or_empty
from chartroom.runtime import spread

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex for GPT-2 style BPE rank files.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# BPE merging is quadratic in the length of an unbroken run, and a million characters overflow
# tiktoken's regex engine. Whitespace and non-whitespace runs are therefore split at this length.
MAX_RUN_LENGTH = 20_000


class Tokenizer(NamedTuple):
    """The name and content of a vocabulary file, broadcast to the executors."""

    name: str
    content: bytes

    @property
    def version(self) -> str:
        """The file name and content hash, which keep counts from different vocabularies apart."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:12]}"


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a ``.tiktoken``, ``.json`` or ``.model`` file from ``folder`` or $TOKENIZER_DIR."""
    if Path(name).suffix not in (".tiktoken", ".json", ".model"):
        raise ValueError(f"{name} is no known kind of vocabulary file")
    if not (folder := folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise MissingInputError(
            f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Tokenizer(name, Path(folder, name).read_bytes())


def count_tokens(docs: DataFrame, vocabularies: Sequence[Tokenizer]) -> DataFrame:
    """Count the tokens in each document with each tokenizer.

    Returns doc_id, source, lang, n_bytes, ``tokenizer`` (the tokenizer version) and n_tokens.

    Texts are encoded in full. No special tokens are added, and special token literals are treated
    as ordinary text. Null or empty text has zero tokens. With a rank file, each split of a run
    longer than ``MAX_RUN_LENGTH`` may add a token to the count.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        [tuple(vocab) for vocab in vocabularies]
    )
    text = text_or_empty()
    n_bytes = octet_length(text).cast("bigint").alias("n_bytes")
    texts = spread(docs.select("doc_id", "source", "lang", n_bytes, text.alias("text")))

    def count_partition_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        counters = {
            vocab.version: _get_token_counter(vocab)
            for vocab in map(Tokenizer._make, vocab_broadcast.value)
        }
        for chunk in chunk_batches(batches):
            strings = chunk["text"].to_pylist()
            metadata = chunk.drop_columns("text")
            for version, counter in counters.items():
                batch = metadata.append_column(
                    "tokenizer", pa.repeat(version, len(chunk))
                )
                yield batch.append_column(
                    "n_tokens", pa.array(map(counter, strings), pa.int64())
                )

    schema = f"{texts.drop('text').schema.toDDL()}, tokenizer string, n_tokens bigint"
    return texts.mapInArrow(count_partition_tokens, schema)


def _get_token_counter(tokenizer: Tokenizer) -> Callable[[str], int]:
    if tokenizer.name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return lambda text: len(processor.encode(text))
    if tokenizer.name.endswith(".json"):
        model = tokenizers.Tokenizer.from_buffer(tokenizer.content)
        model.encode_special_tokens = True
        model.no_truncation()
        model.no_padding()
        return lambda text: len(model.encode(text, add_special_tokens=False))

    lines = map(bytes.split, tokenizer.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        tokenizer.name,
        pat_str=RANK_FILE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(part)) for part in _split_long_runs(text)
    )


def _split_long_runs(text: str) -> Iterator[str]:
    start = 0
    if len(text) > MAX_RUN_LENGTH:
        for run in re.finditer(r"\s+|\S+", text):
            for end in range(run.start() + MAX_RUN_LENGTH, run.end(), MAX_RUN_LENGTH):
                yield text[start:end]
                start = end
    yield text[start:]
