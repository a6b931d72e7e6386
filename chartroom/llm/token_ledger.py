"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

A batch never recounts the corpus. It appends signed rows to a journal: -1 with the old counts of
every document that it deletes or updates, +1 with the new counts. These deltas are then summed
into the totals::

    <lake>/tokens/journal/  doc_id, source, lang, tokenizer, documents, tokens, bytes, sequence
    <lake>/tokens/totals/   source, lang, tokenizer, documents, tokens, bytes

Each table records its applied batches in the same atomic commit as their rows. Replaying a batch
is a no-op, and a batch that was interrupted between the two commits is completed.

A batch scans the journal only within its own id range, so new documents with increasing ids skip
all earlier rows. :func:`compact` keeps the journal proportional to the corpus, not its history.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chartroom.operators.frames import union_all
from chartroom.operators.joins import join_few
from chartroom.runtime import ScratchTables
from chartroom.sources.formats import Parquet
from chartroom.sources.lake import Lake
from chartroom.sources.table import Table, TableSpec

GROUP = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("documents", "tokens", "bytes")


def _schema(*names: str) -> StructType:
    data_types = [StringType() if name in GROUP else LongType() for name in names]
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in zip(names, data_types, strict=True)
        ]
    )


class _SortedById(Parquet):
    """Parquet sorted by ``doc_id``, so each file covers a narrow id range for data skipping."""

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        df.orderBy(*partition_by, "doc_id").write.partitionBy(*partition_by).parquet(
            path
        )


JOURNAL = TableSpec(
    "tokens",
    "journal",
    _schema("doc_id", *GROUP, *METRIC_COLUMNS, "sequence"),
    ("sequence",),
)
TOTALS = TableSpec("tokens", "totals", _schema(*GROUP, *METRIC_COLUMNS))


def commit_batch(
    lake: Lake,
    batch: str,
    counts: DataFrame | None = None,
    deleted: DataFrame | None = None,
) -> bool:
    """Apply the named batch idempotently and return whether it was new.

    ``counts`` is the output of :func:`~chartroom.llm.tokenizing.count_tokens`. Rows are upserted
    by ``doc_id`` and tokenizer version, and an update may also change the source and language.
    Each ``doc_id`` in ``deleted`` is removed for all tokenizer versions before the upserts are
    applied. Deleting an unknown id is a no-op.

    Rows with duplicate ids in a batch are all counted, and are later updated or deleted together.
    Rows with a null id are counted permanently. A null source or language forms its own group.
    """
    journal = lake.table(JOURNAL)
    is_new = batch not in journal.receipts
    if is_new:
        with ScratchTables() as scratch:
            entries = (
                journal.read([])
                if counts is None
                else scratch.keep(_to_journal_entries(counts))
            )
            deltas = [entries]
            if journal.exists:
                deltas.append(_build_retractions(journal.read(), entries, deleted))
            sequenced_deltas = union_all(deltas).withColumn(
                "sequence", lit(journal.version)
            )
            journal.append(sequenced_deltas, {batch: journal.version})
    _apply_pending_deltas(journal, lake.table(TOTALS))
    return is_new


def compact(lake: Lake) -> None:
    """Rewrite the journal as net counts per document, in files sorted by id.

    Totals and the names of applied batches are preserved. Any partially committed batch is
    completed first. This is a no-op if the ledger has no batches.
    """
    journal = lake.table(replace(JOURNAL, format=_SortedById()))
    if journal.exists:
        _apply_pending_deltas(journal, lake.table(TOTALS))
        net_counts = _sum_deltas(journal.read(), ("doc_id", *GROUP))
        journal.overwrite(net_counts.withColumn("sequence", lit(journal.version)))


def totals(lake: Lake) -> DataFrame:
    """Return the document, token and UTF-8 byte totals for each non-empty group."""
    return lake.table(TOTALS).read()


def _apply_pending_deltas(journal: Table, totals_table: Table) -> None:
    """Apply the deltas of batches that are in the journal but not yet in the totals."""
    pending_batches = {
        name: version
        for name, version in journal.receipts.items()
        if name not in totals_table.receipts
    }
    if pending_batches:
        deltas = journal.read([(sequence,) for sequence in pending_batches.values()])
        totals_table.overwrite(
            _sum_deltas(union_all([totals_table.read(), deltas]), GROUP),
            pending_batches,
        )


def _to_journal_entries(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "doc_id", *GROUP, "1L as documents", "n_tokens as tokens", "n_bytes as bytes"
    )


def _build_retractions(
    journal: DataFrame, entries: DataFrame, deleted: DataFrame | None
) -> DataFrame:
    """Negate the net counts of updated or deleted documents, shuffling only their journal rows."""
    changes = entries.selectExpr("doc_id", "tokenizer", "false as deleted")
    if deleted is not None:
        changes = union_all([changes, deleted.selectExpr("doc_id", "true as deleted")])
    changes = changes.withColumn("doc_id", col("doc_id").cast("bigint"))
    changed_docs = changes.groupBy("doc_id").agg(
        collect_set("tokenizer").alias("recounted"), F.max("deleted").alias("deleted")
    )
    min_id, max_id = changes.agg(F.min("doc_id"), F.max("doc_id")).first()
    entries_in_range = journal.filter(col("doc_id").between(min_id, max_id))
    stale_entries = join_few(entries_in_range, changed_docs, "doc_id").filter(
        "deleted or array_contains(recounted, tokenizer)"
    )
    return _sum_deltas(stale_entries, ("doc_id", *GROUP)).withColumns(
        {name: -col(name) for name in METRIC_COLUMNS}
    )


def _sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = deltas.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in METRIC_COLUMNS]
    )
    return sums.filter("documents != 0")
