"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent factor vector, and each pair of terms in a text
contributes the dot product of their vectors. This captures interactions that a linear model
cannot, such as an insult and a group name that are toxic together but harmless on their own.

Spark hashes the terms of the labelled texts into a fixed number of buckets, and the model is
fitted to the sparse feature vectors of a bounded sample of those texts. Spark then scores the
corpus in a single pass without a shuffle.
"""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from chartroom.errors import ChartroomError
from chartroom.llm.batches import (
    Batches,
    chunk_batches,
    hash_strings,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_run_starts,
    split_words,
)
from chartroom.llm.corpus import text_or_empty, deterministic_uniform
from chartroom.llm.factorization import FactorizationMachine, fit_factorization_machine
from chartroom.operators.joins import join_few
from chartroom.runtime import ScratchTables, shuffles_freed_early, spread
from chartroom.sources.folder import Folder

PUNCTUATION_PATTERN = r"[^\pL\pN\pM ]+"

# Terms are hashed into 2^20 buckets, each with its own weight and latent factors.
HASH_BITS = 20

# Word prefixes are also used as terms, as a language-independent approximation of stemming. What
# the model learns about "idiots" then applies to "idiotic", even if no labelled text contains it.
STEM_LENGTH = 5

TOXICITY_THRESHOLD = 0.5
MODEL_FILE = "toxicity.json"


class ToxicityModel(NamedTuple):
    """A factorization machine and its hashed ``terms``, sorted in ascending order.

    All other hash buckets are omitted because their weights and factors are exactly zero.
    """

    terms: np.ndarray
    machine: FactorizationMachine


def train(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = 8,
    sample_rows: int = 100_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    The model is fitted to all terms of at most ``sample_rows`` distinct texts, sampled by hash.
    The sample is spilled to a temporary file on the driver, at four bytes per term.

    Examples are deduplicated by text and label, so duplicates do not use up the sample. Since a
    repeated label is more reliable, an example with n copies gets a sample weight of 1 + ln(n).

    Labels that are null, out of range or have no matching document are ignored. With no labels,
    the model scores every text as 1/3.
    """
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.select("doc_id", col("toxic").cast("int"))
    labelled = join_few(spread(docs.select("doc_id", "text")), valid_labels, "doc_id")
    deduplicated = labelled.groupBy(text_or_empty().alias("text"), "toxic").agg(
        count("*").alias("copies")
    )
    with_sample_key = deduplicated.withColumn(
        "draw", deterministic_uniform(lit(seed), col("text"), col("toxic"))
    )
    with tempfile.TemporaryFile() as file:
        with ScratchTables() as scratch, shuffles_freed_early(docs.sparkSession):
            examples, num_examples = scratch.keep_and_count(
                _hash_examples(with_sample_key)
            )
            if num_examples > sample_rows:
                sample_keys = examples.select("draw").orderBy("draw").limit(sample_rows)
                examples = examples.filter(
                    col("draw") <= sample_keys.agg(F.max("draw")).first()[0]
                )
            sample = _DiskBackedSample(examples, file)
        sample_weights = 1 + np.log(sample.copies)
        bias, weights, factors = fit_factorization_machine(
            sample, sample.toxic, sample_weights, 1 << HASH_BITS, rank, seed
        )
    terms = np.flatnonzero(weights.any(axis=1) | factors.any(axis=1)).astype(np.int32)
    machine = FactorizationMachine(
        bias, weights[terms].astype(float), factors[terms].astype(float)
    )
    return ToxicityModel(terms, machine)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's doc_id, toxicity probability ``score`` and ``predicted`` label.

    The score depends only on the full text. A text that is null or has no known terms is scored
    from the model's bias alone.
    """

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            row_indices, features = _to_feature_indices(
                *_extract_distinct_terms(chunk["text"]), model.terms
            )
            scores = model.machine.probabilities(row_indices, features, len(chunk))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    texts = spread(docs.select("doc_id", "text"))
    scored = texts.mapInArrow(
        score_batches, f"doc_id {texts.dtypes[0][1]}, score double"
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save a model to a folder, raising ``FileExistsError`` if it already contains one."""
    arrays = {"hash_bits": HASH_BITS, "terms": model.terms, **model.machine._asdict()}
    payload = json.dumps(
        {name: np.asarray(values).tolist() for name, values in arrays.items()}
    )
    if not Folder(spark, path).publish_text(MODEL_FILE, payload):
        raise FileExistsError(f"{path} holds a model already")


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model saved by :func:`save_model`."""
    payload = json.loads(Folder(spark, path).read_text(MODEL_FILE))
    if payload.get("hash_bits") != HASH_BITS:
        raise ChartroomError(
            f"the model in {path} hashes its terms differently; train it again"
        )
    terms = np.array(payload["terms"], np.int32)
    weights, factors = (np.atleast_2d(payload[name]) for name in ("weights", "factors"))
    if not len(terms):
        weights = factors = np.zeros((0, 1))
    return ToxicityModel(terms, FactorizationMachine(payload["bias"], weights, factors))


def _extract_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, hashed term) pairs for lowercased words and their stems."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), PUNCTUATION_PATTERN, " ")
    )
    stems = hash_strings(pc.utf8_slice_codeunits(words.spellings, 0, STEM_LENGTH))
    buckets = (np.stack([words.vocabulary, stems]) >> (64 - HASH_BITS)).view(np.int64)
    pairs = np.sort(
        lengths_to_parent_indices(words.lengths) << HASH_BITS | buckets[:, words.codes],
        axis=None,
    )
    row_indices, terms = np.divmod(pairs[find_run_starts(pairs)], 1 << HASH_BITS)
    return row_indices, terms.astype(np.int32)


def _to_feature_indices(
    row_indices: np.ndarray, terms: np.ndarray, known_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row index, feature index) pairs, dropping unknown terms, which contribute zero."""
    is_known = np.isin(terms, known_terms, kind="table")
    return row_indices[is_known], np.searchsorted(known_terms, terms[is_known])


def _hash_examples(labelled: DataFrame) -> DataFrame:
    def hash_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            row_indices, terms = _extract_distinct_terms(chunk["text"])
            offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(chunk)))
            packed = [row.tobytes() for row in np.split(terms, offsets[1:-1])]
            metadata = chunk.select(["toxic", "copies", "draw"])
            yield metadata.append_column("terms", pa.array(packed, pa.binary()))

    return labelled.mapInArrow(
        hash_terms, "toxic int, copies bigint, draw double, terms binary"
    )


class _DiskBackedSample(Sequence):
    """The hashed terms of each example, ordered by the sampling key ``draw``.

    Terms are fetched one partition at a time and spilled to ``file`` so that long texts do not
    accumulate in memory.
    """

    def __init__(self, examples: DataFrame, file: BinaryIO):
        entries = [
            (row.draw, row.toxic, row.copies, file.tell(), file.write(row.terms))
            for row in examples.toLocalIterator()
        ]
        columns = (
            np.array([entry[1:] for entry in sorted(entries)], np.int64)
            .reshape(-1, 4)
            .T
        )
        self.toxic, self.copies, self._starts, self._sizes = columns
        self._file = file

    def __len__(self) -> int:
        return len(self.toxic)

    def __getitem__(self, index: int) -> np.ndarray:
        self._file.seek(self._starts[index])
        return np.frombuffer(self._file.read(self._sizes[index]), np.int32)
